"""Context-triggered piecewise hashing: fingerprints that stay alike when part of a text changes.

A rolling hash of a few bytes sets chunk boundaries by content, so an edit
moves only the boundaries near it.  Each chunk adds one character to the
signature, and the last of 64 characters covers all that is left.  A fingerprint reads ``size:signature:signature``, the second one at
twice the block size; two fingerprints are compared by edit distance where
their block sizes match.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIGNATURE = 64
MIN_BLOCK = 3
ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", dtype=np.uint8)
# Signatures without this many characters in common in one place count as unlike.
COMMON_RUN = 4
# Text that one task compares with its next documents, about.
RANGE_BYTES = 32 * 1024 * 1024

# A random number for each byte value, the same on every machine.
_BYTES = np.random.default_rng(7).integers(0, 2**32, 256, dtype=np.uint32)
_ODD = np.uint32(2654435761)


def _signature(rolling: np.ndarray, block: int) -> str:
    cuts = np.flatnonzero(rolling % np.uint32(block) == block - 1) + 1
    starts = np.concatenate([[0], cuts[cuts < len(rolling)]])[:SIGNATURE]
    # The rolling values depend on the order of bytes, so their mixed sum does too.
    mixed = (rolling ^ (rolling >> np.uint32(15))) * _ODD
    return ALPHABET[np.add.reduceat(mixed, starts, dtype=np.uint32) >> np.uint32(26)].tobytes().decode()


def fingerprint(text: str) -> str:
    """The fingerprint of a text; an empty text has empty signatures."""
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    if not len(data):
        return f"{MIN_BLOCK}::"
    rolling = _BYTES[data]
    for reach in (1, 2, 4):  # after these steps each value covers eight bytes
        ahead = rolling.copy()
        ahead[reach:] += rolling[:-reach] * np.uint32(pow(int(_ODD), reach, 2**32))
        rolling = ahead
    rolling = rolling ^ (rolling >> np.uint32(16))
    block = MIN_BLOCK
    while block * SIGNATURE < len(data):
        block *= 2
    return f"{block}:{_signature(rolling, block)}:{_signature(rolling, 2 * block)}"


def likeness(a: Column, b: Column) -> Column:
    """Likeness of two fingerprints from 0 to 1: the share of signature characters that need no edit."""
    one, two = F.split(a, ":"), F.split(b, ":")
    size, other = one[0].cast("long"), two[0].cast("long")

    def alike(x: Column, y: Column) -> Column:
        longer, shorter = F.greatest(F.length(x), F.length(y)), F.least(F.length(x), F.length(y))
        starts = F.sequence(F.lit(1), F.greatest(F.length(x) - COMMON_RUN + 1, F.lit(1)))
        common = (shorter < COMMON_RUN) | F.exists(starts, lambda i: F.contains(y, F.substring(x, i, F.lit(COMMON_RUN))))
        return F.when(longer == 0, 1.0).when(common, 1 - F.levenshtein(x, y) / longer).otherwise(0.0)

    return (
        F.when(a == b, 1.0)
        .when(size == other, F.greatest(alike(one[1], two[1]), alike(one[2], two[2])))
        .when(size == 2 * other, alike(one[1], two[2]))
        .when(other == 2 * size, alike(one[2], two[1]))
        .otherwise(0.0)
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint of every whole text; null texts count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t or "") for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "fingerprint": pa.array(found, pa.string())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint string")


def _neighbours(docs: DataFrame, range_bytes: int) -> DataFrame:
    """doc_id, text, part and guest: documents in ranges of ids, each range ending with the next range's first.

    A range is one partition of about ``range_bytes`` of text, sorted by guest, doc_id and text.
    Bounds are ids that exist, so the first document of a range is known without a second pass
    over the texts.  Null ids come before all others.
    """
    spark = docs.sparkSession
    lowest = -(2**63)
    docs = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(lowest)).alias("place"), "text")
    size, least = docs.agg(F.sum(F.octet_length("text")), F.min("place")).first()
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), (size or 0) // range_bytes + 1)
    # As many values as there are ranges, whatever the number of documents.
    shares = docs.agg(F.percentile_approx("place", [i / ranges for i in range(ranges)], 100 * ranges)).first()[0]
    bounds = np.unique(np.array([least or 0, *(shares or [])], dtype=np.int64))

    @F.pandas_udf("part int, first boolean")
    def seat(place: pd.Series) -> pd.DataFrame:
        part = np.searchsorted(bounds, place.to_numpy(), side="right") - 1
        return pd.DataFrame({"part": part, "first": bounds[part] == place.to_numpy()})

    docs = docs.withColumn("at", seat("place"))
    own = F.struct(F.col("at.part").alias("part"), F.lit(False).alias("guest"))
    before = F.struct(F.pmod(F.col("at.part") - 1, F.lit(len(bounds))).alias("part"), F.lit(True).alias("guest"))
    rows = docs.withColumn("seat", F.explode(F.when(F.col("at.first"), F.array(own, before)).otherwise(F.array(own))))
    rows = rows.select("doc_id", "text", "seat.part", "seat.guest", "place").repartitionById(len(bounds), F.col("part"))
    return rows.sortWithinPartitions("guest", "place", "text").drop("place")


def compare_with_next(docs: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """How fingerprints react to edits: each document against an edited copy and against the next document.

    The edited copy has its last half (rounded down) replaced by as many characters
    from the start of the next document in ascending order of doc_id, or all of them;
    the first follows the last.  Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next (likeness from 0 to 1), one row per
    input row.  Null texts count as empty, rows of one id follow each other by text,
    null ids come first, and other columns are left out.  A text of any length has signatures
    of at most 64 characters.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last document, its part and its fingerprint, until the next one is known
        for batch in batches:
            rows = []
            for doc_id, text, part, guest in zip(*(batch.column(i).to_pylist() for i in range(4))):
                text = text or ""
                if guest and (held is None or held[2] != part):
                    continue  # one guest is enough
                mark = fingerprint(text)
                if held is not None:
                    old_id, old, _, old_mark = held
                    half = len(old) // 2
                    edited = old[:len(old) - half] + text[:half]
                    rows.append((old_id, len(old), hashlib.sha256(edited.encode()).hexdigest(), old_mark, fingerprint(edited), mark))
                held = None if guest else (doc_id, text, part, mark)
            columns = list(zip(*rows)) or [[]] * 6
            kinds = (batch.schema.types[0], pa.int64(), *[pa.string()] * 4)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "next_fingerprint"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    marks = _neighbours(docs, range_bytes).mapInArrow(
        run, f"doc_id {kind}, n_chars long, " + ", ".join(f"{n} string" for n in names[2:]))
    return marks.select(
        *names[:5], likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
