"""Corpus jobs over a folder of tables: each takes (spark, root) and returns its whole result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.llm import (
    bin_slack, chunk_signatures, credentials, filter_audit, forced_boundaries, line_spread, near_duplicates, packing, personal_data,
    quality, token_files,
)
from staylens.llm.tokens import tokenizer_file
from staylens.sources.storage import new_run_dir
from staylens.sources.tables import read_table

BYTE_BPE, WORD_BPE = "byte_bpe_50k.json", "word_bpe_49k.json"


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return packing.pack_documents(documents(spark, root), tokenizer_file(BYTE_BPE))


def encode_by_forced_boundaries(spark: SparkSession, root: str) -> DataFrame:
    """Digests of all documents' ids and decoded texts under the word-based vocabulary."""
    return forced_boundaries.round_trip_digests(documents(spark, root), tokenizer_file(WORD_BPE))


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.quality_report(documents(spark, root))


def store_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in newly written token files, read back from them."""
    path = new_run_dir(spark, "token_files")
    token_files.write_token_files(documents(spark, root), path, tokenizer_file(BYTE_BPE), metadata=["source", "lang"])
    return token_files.read_token_index(spark, path)


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.find_personal_data(documents(spark, root))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their runs of three words."""
    return near_duplicates.near_duplicate_groups(documents(spark, root), shingle_words=3, min_percent=85)


def find_credentials(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, with a digest of those that stand alone."""
    return credentials.credential_digests(documents(spark, root))


def remove_spread_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that many sites share."""
    return line_spread.remove_spread_lines(documents(spark, root))


def compare_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document, held against an edited copy and the next document."""
    return chunk_signatures.compare_with_next(documents(spark, root))


def audit_filters(spark: SparkSession, root: str) -> DataFrame:
    """What each of five quality filters removes from each source, in every order of the filters."""
    return filter_audit.audit_filters(documents(spark, root), read_table(spark, root, "labels"))


def pack_tightly(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into as few sequences of 2048 tokens as possible, cutting only longer ones."""
    return bin_slack.pack_tightly(documents(spark, root), tokenizer_file(BYTE_BPE))
