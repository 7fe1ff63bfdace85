"""Packing documents into as few training sequences as possible by minimum bin slack.

Documents that fit into a sequence stay whole; longer ones are cut into full
sequences and one shorter piece.  Sequences are filled one after another: each
takes the longest piece left, and then the combination of other pieces that
leaves the least room.  A subset-sum search finds it, with the reachable
totals held as the bits of one number.

Only lengths matter for this, and there are at most as many as a sequence has
tokens.  A combination is therefore used as often as its lengths allow before
the next search, so a group of many thousand pieces needs about as many
searches as it has different lengths.  Pieces are dealt at random into groups
of a bounded size that are packed apart; only a group's last sequences hold padding.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.tokens import text_encoder
from staylens.operators.joins import materialize

SEQUENCE_TOKENS = 2048
END_ID = 0
# Pieces packed together: so many that the last, partly filled sequences don't matter, at some 50 bytes each.
GROUP_PIECES = 1 << 16


def fullest_combination(held: dict[int, int], room: int) -> Counter:
    """The lengths, with how often each is taken, whose sum comes closest to ``room`` without exceeding it.

    ``held`` gives how many pieces of each length there are, longest first; among
    equally full combinations, one with long pieces is found.
    """
    within = (1 << (room + 1)) - 1
    reached, steps = 1, []  # bit t is set if the pieces looked at so far can add up to t
    for length, count in held.items():
        for _ in range(min(count, room // length)):
            more = reached | (reached << length & within)
            if more == reached:
                break
            steps.append((length, reached))
            reached = more
        if reached >> room:
            break
    total, taken = reached.bit_length() - 1, Counter()
    for length, before in reversed(steps):
        if not before >> total & 1:
            taken[length] += 1
            total -= length
    return taken


def least_slack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each length and its offset there; every length must be from 1 to ``capacity``."""
    order = np.argsort(-lengths, kind="stable")
    sizes, first, counts = np.unique(-lengths[order], return_index=True, return_counts=True)
    held = {-s: c for s, c in zip(sizes.tolist(), counts.tolist())}
    place = {-s: f for s, f in zip(sizes.tolist(), first.tolist())}  # the next piece of each length in ``order``
    bins, offsets, used = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    while held:
        longest = next(iter(held))
        held[longest] -= 1
        taken = fullest_combination(held, capacity - longest)
        held[longest] += 1
        taken[longest] += 1
        times, offset = min(held[s] // n for s, n in taken.items()), 0
        for size, n in taken.items():
            for _ in range(n):
                pieces = order[place[size]:place[size] + times]
                bins[pieces], offsets[pieces] = np.arange(used, used + times), offset
                place[size] += times
                offset += size
            held[size] -= n * times
            if not held[size]:
                del held[size]
        used += times
    return bins, offsets


def _cut(tokenizer_path: str, capacity: int, end_id: int, with_ids: bool):
    """Turns batches of (doc_id, text) into batches of pieces; only a document's first piece is ever shorter than the others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path)
        for batch in batches:
            ids = encoder.encode_all(batch.column(1).to_pylist(), end_id)
            tokens = np.array([len(x) for x in ids], dtype=np.int64)
            pieces = -(-tokens // capacity)
            row = np.repeat(np.arange(len(ids)), pieces)
            number = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            end = tokens[row] - (pieces[row] - 1 - number) * capacity
            start = np.maximum(end - capacity, 0)
            cut = [ids[r][s:e] for r, s, e in zip(row.tolist(), start.tolist(), end.tolist())]
            columns = {
                "doc_id": batch.column(0).take(pa.array(row)),
                "piece": pa.array(number, pa.int32()),
                "start": pa.array(start),
                "length": pa.array(end - start),
                "ids_crc32": pa.array([crc32(c) for c in cut], pa.int64()),
            }
            if with_ids:
                columns["ids"] = pa.array([c.view("<i4") for c in cut], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)

    return run


def _pack(capacity: int):
    def run(table: pa.Table) -> pa.Table:
        bins, offsets = least_slack(table["length"].to_numpy(), capacity)
        sequence = (table["pack_group"].to_numpy() << 32) + bins
        table = table.drop_columns(["pack_group"])
        return table.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offsets))

    return run


def pack_tightly(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    group_pieces: int = GROUP_PIECES,
    with_ids: bool = False,
) -> DataFrame:
    """Pack every document's tokens, each document ended by ``end_id``, into sequences of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, piece (its number in the document, from 0), start
    (position in its document), length, ids_crc32 (of the ids as little-endian
    unsigned 32-bit integers), sequence_id and offset (position in its sequence, without
    gaps from 0), and the piece's ``ids`` if asked for.  Null and empty texts hold just the
    end id.  Rows are packed one by one, so repeated rows and null ids are kept as they are;
    other columns are left out; an empty table gives no rows.
    """
    docs = docs.select("doc_id", "text")
    columns = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    pieces = docs.mapInArrow(_cut(tokenizer_path, capacity, end_id, with_ids), columns + (", ids array<int>" if with_ids else ""))
    # Stored with their numbers, so a task that runs again deals the same pieces into the same groups.
    pieces = materialize(pieces.withColumn("row", F.monotonically_increasing_id()))
    groups = -(-max(pieces.count(), 1) // group_pieces)
    dealt = pieces.drop("ids").withColumn("pack_group", F.pmod(F.xxhash64("row"), F.lit(groups)))
    packed = dealt.groupBy("pack_group").applyInArrow(
        _pack(capacity), f"{columns}, row long, sequence_id long, offset long")
    if with_ids:
        packed = packed.join(pieces.select("row", "ids"), "row")
    return packed.drop("row")


def training_sequences(pieces: DataFrame) -> DataFrame:
    """sequence_id and ids of every sequence, put together from pieces that carry their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))
