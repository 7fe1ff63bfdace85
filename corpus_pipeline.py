"""From raw documents to packed training sequences, stage by stage.

Each stage reads what the stage before it stored, so a run can be checked and
taken up again between stages.  All stages but the last return documents in the
columns of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.llm.jobs import BYTE_BPE
from staylens.llm.line_spread import remove_spread_lines
from staylens.llm.near_duplicates import drop_near_duplicates
from staylens.llm.packing import pack_documents
from staylens.llm.personal_data import redact_personal_data
from staylens.llm.quality import keep_good_documents
from staylens.llm.tokens import tokenizer_file
from staylens.sources.storage import new_run_dir
from staylens.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the quality rules, and failing lines from the others."""
    return keep_good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop lines that many sites share."""
    return remove_spread_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by its kind."""
    return redact_personal_data(docs)


def packing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents' tokens into sequences; each piece carries its ids."""
    return pack_documents(docs, tokenizer_file(BYTE_BPE), with_ids=True)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root`` and return the packed pieces."""
    folder = new_run_dir(spark, "corpus_pipeline")
    docs = read_table(spark, root, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}_{name}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
