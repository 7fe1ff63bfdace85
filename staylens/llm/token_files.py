"""Token ids as Parquet list columns, in document order, made for selective reads.

Documents are range-partitioned by id and each part is tokenized and written as
one file.  Ids are dictionary encoded, with delta encoding where a dictionary
grows too large; row groups are small enough to skip and pages carry an index,
so a reader can fetch the lengths alone, or the tokens of a few documents,
without touching the rest.  ``part`` and ``first`` give each document's place:
the tokens before its part are a sum over one row per part, which needs only
the metadata columns.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.llm.tokens import text_encoder

END_ID = 0

# How the files are laid out: format version 2 brings delta encoding; sizes are in bytes and rows.
FILE_LAYOUT = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.block.size": str(32 * 1024 * 1024),
    "parquet.page.size": str(256 * 1024),
    "parquet.page.row.count.limit": "1000",
}


def _tokenize(tokenizer_path: str, end_id: int):
    """Appends part, first, n_tokens and tokens to batches that hold a text column."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, before, encoder = TaskContext.get().partitionId(), 0, text_encoder(tokenizer_path)
        for batch in batches:
            ids = encoder.encode_all(batch.column("text").to_pylist(), end_id)
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int64)
            values = np.concatenate(ids).astype(np.int32) if ids else np.zeros(0, np.int32)
            columns = {name: batch.column(name) for name in batch.schema.names if name != "text"}
            yield pa.RecordBatch.from_pydict(columns | {
                "part": pa.array(np.full(len(ids), part, dtype=np.int32)),
                "first": pa.array(before + ends[:-1]),
                "n_tokens": pa.array(np.diff(ends)),
                "tokens": pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values)),
            })
            before += int(ends[-1])

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID,
                      metadata: Sequence[str] = ()) -> None:
    """Write every document's ids, ended by ``end_id``, to a new folder in ascending order of doc_id.

    Rows of one id follow each other by text; null ids come first; null and empty
    texts hold just the end id.  ``metadata`` names columns to store beside the
    tokens; the others are left out.  An empty table gives an empty folder of the same columns.
    """
    kept = [c for c in dict.fromkeys(metadata) if c not in ("doc_id", "text", "part", "first", "n_tokens", "tokens")]
    docs = docs.select("doc_id", "text", *kept)
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    stored = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    ordered.mapInArrow(
        _tokenize(tokenizer_path, end_id), f"{stored}, part int, first long, n_tokens long, tokens array<int>"
    ).write.options(**FILE_LAYOUT).parquet(path)


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column(1)
        values, ends = lists.values.to_numpy().astype("<u4"), lists.offsets.to_numpy()
        sums = [crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])]
        rest = {name: batch.column(name) for name in batch.schema.names if name != "tokens"}
        yield pa.RecordBatch.from_pydict(rest | {"ids_crc32": pa.array(sums, pa.int64())})


def read_token_index(spark: SparkSession, path: str, checksums: bool = True) -> DataFrame:
    """Each stored document's place in the token stream: doc_id, start, n_tokens and, if asked for, ids_crc32.

    ``start`` counts the ids of all documents before it.  Without checksums only metadata columns are read.
    """
    files = spark.read.parquet(path)
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("held"))
    before = F.sum("held").over(Window.orderBy("part")) - F.col("held")
    parts = parts.select("part", before.alias("before"))  # one row per file
    rows = files.select("doc_id", "tokens", "part", "first", "n_tokens")
    if checksums:
        kind = files.schema["doc_id"].dataType.simpleString()
        rows = rows.mapInArrow(_checksums, f"doc_id {kind}, part int, first long, n_tokens long, ids_crc32 long")
    last = ["ids_crc32"] if checksums else []
    return rows.join(parts, "part").select("doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", *last)
