"""The corpus pipeline from documents to packed sequences, on a small table made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline as C

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, part string, tokens int"


def _text(seed, words=120):
    rng = np.random.default_rng(seed)
    made_up = ["".join(rng.choice(list("abcdefghiklmnoprstu"), 6)) for _ in range(words)]
    return "\n".join(" ".join(made_up[i:i + 12]) for i in range(0, words, 12))


def _rows():
    texts = [_text(seed) for seed in range(12)]
    texts[1] += "\nwrite to made.up@example.com today"
    texts += [texts[0], texts[2] + " end", None, "", "too short", "² " * 40, _text(99, 30_000)]
    rows = [(n, t, None, "s" if n % 2 else None, None, "x", n) for n, t in enumerate(texts)]
    return [*rows, rows[3]]  # one row twice


@pytest.fixture(autouse=True)
def _tokenizers(tokenizer_path):
    """Packing needs the tokenizer files."""
    tokenizer_path(C.BYTE_BPE)


def test_stages_keep_clean_documents_and_pack_them_whole(spark, scratch):
    spark.createDataFrame(_rows(), SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    columns = docs.columns
    for name, stage in C.STAGES[:-1]:
        path = f"{scratch}/{name}"
        stage(spark, docs, scratch).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == columns, name
    kept = {r.doc_id: r.text for r in docs.collect()}
    # Copies leave one of their group; empty, short and repetitive texts go.
    assert docs.count() == len(kept) == 13
    assert set(kept) - {0, 2, 12, 13} == {1, 3, 4, 5, 6, 7, 8, 9, 10, 11, 18}
    assert kept[18] == _text(99, 30_000) and "made.up@example.com" not in kept[1]

    pieces = C.packing(spark, docs, scratch)
    totals = pieces.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("whole"))
    assert {r.doc_id for r in totals.where("n = whole").collect()} == set(kept)
    assert pieces.where(F.size("ids") != F.col("length")).count() == 0


@pytest.mark.parametrize("stage", [s for _, s in C.STAGES], ids=[n for n, _ in C.STAGES])
def test_an_empty_table_gives_an_empty_table(spark, scratch, stage):
    assert stage(spark, spark.createDataFrame([], SCHEMA), scratch).count() == 0


def test_long_texts_make_more_groups(spark):
    from staylens.llm.packing import pack_documents

    docs = spark.createDataFrame([(n, _text(n)) for n in range(40)], "doc_id long, text string")
    path = C.tokenizer_file(C.BYTE_BPE)
    for limit, groups in ((10**6, 1), (4_000, 5)):
        pieces = pack_documents(docs, path, with_ids=True, group_characters=limit)
        assert pieces.select(F.shiftright("sequence_id", 32)).distinct().count() >= groups
        assert pieces.agg(F.count_distinct("doc_id")).first()[0] == 40
