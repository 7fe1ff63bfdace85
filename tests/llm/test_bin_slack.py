"""Tight packing: whole documents, no gaps, and hardly more sequences than the tokens need."""

import random
from itertools import combinations
from zlib import crc32

import numpy as np
from pyspark.sql import functions as F

from staylens.llm.bin_slack import END_ID, fullest_combination, least_slack, pack_tightly, training_sequences
from staylens.llm.tokens import load_tokenizer
from tests.llm.conftest import prose

BYTE_BPE = "byte_bpe_50k.json"


def test_fullest_combination_equals_trying_all():
    rng = random.Random(1)
    for _ in range(300):
        lengths = sorted((rng.randint(1, 40) for _ in range(rng.randint(0, 9))), reverse=True)
        held, room = {s: lengths.count(s) for s in lengths}, rng.randint(0, 60)
        taken = fullest_combination(held, room)
        sums = [sum(c) for k in range(len(lengths) + 1) for c in combinations(lengths, k)]
        assert sum(s * n for s, n in taken.items()) == max(s for s in sums if s <= room)
        assert all(n <= held[s] for s, n in taken.items())


def check_bins(lengths, capacity):
    """The number of bins, once every bin is known to be filled without gaps or overflow."""
    bins, offsets = least_slack(lengths, capacity)
    end = {}
    for b, o, s in sorted(zip(bins.tolist(), offsets.tolist(), lengths.tolist())):
        assert o == end.get(b, 0)
        end[b] = o + s
    assert all(e <= capacity for e in end.values())
    return len(end)


def test_bins():
    rng = np.random.default_rng(2)
    assert check_bins(np.zeros(0, np.int64), 10) == 0
    assert check_bins(np.array([6, 5, 5, 4]), 10) == 2
    assert check_bins(np.full(1000, 7), 10) == 1000
    for lengths in (rng.integers(1, 2049, 20_000), rng.integers(300, 900, 20_000), np.minimum(rng.geometric(1 / 400, 20_000), 2048)):
        assert check_bins(lengths, 2048) <= 1.01 * max(-(-lengths.sum() // 2048), (lengths > 1024).sum())


def test_documents_come_back_whole(spark, make_docs, odd_texts, tokenizer_path):
    rng = random.Random(4)
    texts = odd_texts + [prose(rng, rng.randrange(1, 900)) for _ in range(300)]
    docs = make_docs(texts).withColumns({"piece": F.lit("x"), "ids": F.lit(1)})
    docs = docs.union(docs.where("doc_id < 3")).union(docs.where("doc_id = 5").withColumn("doc_id", F.lit(None).cast("long")))
    path = tokenizer_path(BYTE_BPE)
    packed = pack_tightly(docs, path, group_pieces=100, with_ids=True)
    rows = packed.toPandas()
    tokenizer = load_tokenizer(path)
    for doc_id, text in enumerate(texts):
        mine = rows[rows.doc_id == doc_id].sort_values(["piece", "sequence_id"])
        whole = [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID]
        copies = 2 if doc_id < 3 else 1
        assert mine.piece.tolist() == [k for k in range(-(-len(whole) // 2048)) for _ in range(copies)]
        assert all(length == 2048 for length in mine.length[mine.piece > 0])
        for r in mine.itertuples():
            part = whole[r.start:r.start + r.length]
            assert list(r.ids) == part and r.ids_crc32 == crc32(np.array(part, "<u4"))
    assert rows.doc_id.isna().sum() == 1
    sequences = {r.sequence_id: r.ids for r in training_sequences(packed).collect()}
    assert sum(map(len, sequences.values())) == rows.length.sum() and max(map(len, sequences.values())) <= 2048
    for r in rows.itertuples():
        assert sequences[r.sequence_id][r.offset:r.offset + r.length] == list(r.ids)


def test_empty_table(make_docs, tokenizer_path):
    assert pack_tightly(make_docs([]), tokenizer_path(BYTE_BPE)).count() == 0
