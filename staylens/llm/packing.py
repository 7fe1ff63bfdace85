"""Packing documents into training sequences of a fixed length with little padding.

Documents are tokenized where they are read and cut into pieces of at most one
sequence.  Documents are dealt at random into groups of a bounded expected
size, and each group is packed on its own by first-fit decreasing: the longest
piece first, each into the first sequence that still has room.  A tournament
tree over the sequences' free room finds that sequence in logarithmic time.
Groups are independent, so the work spreads evenly whatever the documents'
sources or ids are, and only the last sequences of a group hold padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.tokens import text_encoder

SEQUENCE_TOKENS = 2048
END_ID = 1

# Expected documents in a group: enough small pieces to fill every gap, little enough for one task's memory.
GROUP_DOCUMENTS = 4096
# Expected characters in a group whose pieces carry their ids, which take about a byte a character.
GROUP_CHARACTERS = 32_000_000


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each length and its offset there; every length must be at most ``capacity``."""
    n = len(lengths)
    leaves = 1 << max(n - 1, 0).bit_length()
    room = [capacity] * (2 * leaves)  # room[k] is the most room among the bins below node k
    bins, offsets = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
    for item in np.argsort(-lengths, kind="stable").tolist():
        size, node = int(lengths[item]), 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def _cut(tokenizer_path: str, capacity: int, end_id: int, groups: int, with_ids: bool):
    """Turns batches of (doc_id, text) into batches of pieces, each with its document's random group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        # The seed depends on the task alone, so a task that is run again deals its documents alike.
        dealer = np.random.default_rng(TaskContext.get().partitionId())
        encoder = text_encoder(tokenizer_path)
        for batch in batches:
            ids = encoder.encode_all(batch.column(1).to_pylist(), end_id)
            tokens = np.array([len(x) for x in ids], dtype=np.int64)
            pieces = -(-tokens // capacity)
            row = np.repeat(np.arange(len(ids)), pieces)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
            cut = [ids[r][s:s + capacity] for r, s in zip(row.tolist(), start.tolist())]
            columns = {
                "doc_id": batch.column(0).take(pa.array(row)),
                "start": pa.array(start),
                "length": pa.array([len(c) for c in cut], pa.int64()),
                "ids_crc32": pa.array([crc32(c) for c in cut], pa.int64()),
                "doc_tokens": pa.array(tokens[row]),
                "pack_group": pa.array(dealer.integers(0, groups, len(ids))[row]),
            }
            if with_ids:
                ends = np.cumsum([0, *map(len, cut)], dtype=np.int32)
                values = np.concatenate(cut).astype(np.int32) if cut else np.zeros(0, np.int32)
                columns["ids"] = pa.ListArray.from_arrays(pa.array(ends), pa.array(values))
            yield pa.RecordBatch.from_pydict(columns)

    return run


def _pack(capacity: int):
    def run(table: pa.Table) -> pa.Table:
        bins, offsets = first_fit_decreasing(table["length"].to_numpy(), capacity)
        group = table["pack_group"].to_numpy()
        table = table.append_column("sequence_id", pa.array((group << 32) + bins))
        return table.append_column("offset", pa.array(offsets)).drop_columns(["pack_group"])

    return run


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    group_documents: int = GROUP_DOCUMENTS,
    with_ids: bool = False,
    group_characters: int = GROUP_CHARACTERS,
) -> DataFrame:
    """Pack every document's tokens, each document ended by ``end_id``, into sequences.

    Returns one row per piece: doc_id, start (position in its document), length,
    ids_crc32 (of the ids as little-endian unsigned 32-bit integers), doc_tokens,
    sequence_id and offset (position in its sequence, without gaps from 0), and
    the piece's ``ids`` if asked for.  Null and empty texts hold just the end id.
    Rows are packed one by one, so repeated rows and null ids are kept as they
    are; other columns are left out; an empty table gives no rows.  With ids, long
    texts make for groups of fewer documents, so that a group stays small enough for one task.
    """
    docs = docs.select("doc_id", "text")
    if with_ids:
        size = docs.agg(F.count(F.lit(1)).alias("documents"), F.sum(F.length("text")).alias("characters")).first()
        groups = max(-(-size.documents // group_documents), -(-(size.characters or 0) // group_characters), 1)
    else:
        groups = -(-max(docs.count(), 1) // group_documents)
    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long"
    ids = ", ids array<int>" if with_ids else ""
    pieces = docs.mapInArrow(
        _cut(tokenizer_path, capacity, end_id, groups, with_ids), f"{columns}, pack_group long{ids}")
    return pieces.groupBy("pack_group").applyInArrow(
        _pack(capacity), f"{columns}{ids}, sequence_id long, offset long")


def padding_share(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row: the number of sequences, and the share of their room that holds no token."""
    full = F.count_distinct("sequence_id")
    return pieces.agg(full.alias("sequences"), (1 - F.sum("length") / (full * capacity)).alias("padding"))
