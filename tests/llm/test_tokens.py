"""Packing, token files and both encoders against the tokenizers library."""

import hashlib
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from staylens.llm.forced_boundaries import boundary_encoder, decode_documents, encode_documents, round_trip_digests
from staylens.llm.packing import first_fit_decreasing, pack_documents, padding_share
from staylens.llm.token_files import read_token_index, write_token_files
from staylens.llm.tokens import text_encoder

BYTE, WORD = "byte_bpe_50k.json", "word_bpe_49k.json"


@pytest.mark.parametrize(("name", "make"), [(BYTE, text_encoder), (WORD, boundary_encoder)])
def test_ids_equal_the_tokenizers(tokenizer_path, odd_texts, name, make):
    tokenizer, encoder = Tokenizer.from_file(tokenizer_path(name)), make(tokenizer_path(name))
    rng = np.random.default_rng(4)
    bits = [" ", "  ", "\n", "\t", "\x85", "\xa0", "\x1c", "'s", "'", "é", "é", "Σ", "İ", "²", "7", "!", "the", "Qx", "\r\n", "<|endoftext|>"]
    texts = [t or "" for t in odd_texts] + ["".join(rng.choice(bits, rng.integers(1, 12))) for _ in range(1500)]
    for text in texts:
        assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text[:80])


def test_forced_cuts_fall_between_bytes_that_no_token_joins(tokenizer_path):
    encoder = boundary_encoder(tokenizer_path(WORD))
    assert encoder.fragments("the") == ["the"]
    for word in ("xqjzw", "abcabc!?"):
        parts = encoder.fragments(word)
        assert "".join(parts) == word
        assert all((a[-1], b[0]) not in encoder.joined for a, b in zip(parts, parts[1:]))


def test_round_trip_digests(make_docs, odd_texts, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD))
    docs = make_docs(odd_texts)
    found = {r.doc_id: r for r in round_trip_digests(docs, tokenizer_path(WORD)).collect()}
    encoded = encode_documents(docs, tokenizer_path(WORD))
    decoded = {r.doc_id: r.text for r in decode_documents(encoded, tokenizer_path(WORD)).collect()}
    for i, text in enumerate(odd_texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        back = tokenizer.decode(ids, skip_special_tokens=False)
        assert found[i].n_tokens == len(ids) and decoded[i] == back
        assert found[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert found[i].decoded_sha256 == hashlib.sha256(back.encode()).hexdigest()


def test_first_fit_decreasing_equals_a_plain_search():
    rng = np.random.default_rng(9)
    for n in (0, 1, 2, 57):
        lengths = rng.integers(1, 101, n)
        bins, offsets = first_fit_decreasing(lengths, 100)
        used = [0] * n
        for i in np.argsort(-lengths, kind="stable"):
            b = next(b for b in range(n) if used[b] + lengths[i] <= 100)
            assert (bins[i], offsets[i]) == (b, used[b])
            used[b] += lengths[i]


def test_every_id_is_packed_once(make_docs, odd_texts, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE))
    packed = pack_documents(make_docs([*odd_texts, *["A short text."] * 300]), tokenizer_path(BYTE), with_ids=True)
    rows = packed.collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        documents[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
    for i, text in enumerate(odd_texts):
        ids = [x for r in sorted(documents[i], key=lambda r: r.start) for x in r.ids]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert {r.doc_tokens for r in documents[i]} == {len(ids)}
    for pieces in sequences.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 2048
    assert padding_share(packed).first().padding < 0.05


def test_packing_an_empty_table(make_docs, tokenizer_path):
    assert pack_documents(make_docs([]), tokenizer_path(BYTE)).count() == 0


def test_token_files_keep_order_and_ids(spark, make_docs, odd_texts, tokenizer_path, scratch):
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE))
    docs = make_docs(odd_texts).orderBy("text")
    write_token_files(docs, f"{scratch}/a", tokenizer_path(BYTE), metadata=["source", "tokens", "no_clash"][:2])
    found = {r.doc_id: r for r in read_token_index(spark, f"{scratch}/a").collect()}
    start = 0
    for i, text in enumerate(odd_texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert (found[i].start, found[i].n_tokens) == (start, len(ids))
        assert found[i].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    write_token_files(make_docs([]), f"{scratch}/b", tokenizer_path(BYTE))
    assert read_token_index(spark, f"{scratch}/b").count() == 0


def test_lengths_are_read_without_tokens(spark, make_docs, tokenizer_path, scratch):
    write_token_files(make_docs(["a b", "c"]), scratch, tokenizer_path(BYTE))
    plan = read_token_index(spark, scratch, checksums=False)._jdf.queryExecution().executedPlan().toString()
    assert "tokens:array" not in plan.replace("n_tokens", "")
