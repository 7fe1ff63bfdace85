"""BPE encoding by forced boundaries, and decoding.

Merging never joins two bytes that no vocabulary token holds side by side, so a
text can be cut between them with certainty, its fragments encoded alone and
the ids concatenated.  No token of a word-based vocabulary holds white space,
which gives the first cuts; within a word, the table of byte pairs gives the
rest.  Fragments repeat a lot, so each worker remembers their ids.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
import string
import struct
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staylens.llm.tokens import byte_alphabet, load_tokenizer

# Words and runs of letters that a worker remembers before it starts afresh; bounds its memory, not the result.
REMEMBERED = 500_000

# Characters that str.split() cuts at although they aren't white space in Unicode.
_SEPARATORS = re.compile(r"[\x1c-\x1f]")


# Capital letters whose lower case depends on their place or has two characters.
_CASE_BY_CONTEXT = {"\u03a3", "\u0130"}


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class ForcedBoundaryEncoder:
    """Encodes and decodes whole texts exactly as the tokenizer of a BPE file does."""

    def __init__(self, path: str):
        from tokenizers.models import BPE

        self.tokenizer = load_tokenizer(path)
        self._normalizer, self._splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        vocabulary, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        merges = [tuple(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        plain = [t.removesuffix(suffix) for t in vocabulary]
        self.joined = {pair for token in plain for pair in zip(token, token[1:])}
        spaces = {c for c, b in byte_alphabet().items() if chr(b).isspace() and b < 128}
        self._words = not any(spaces & set(token) for token in plain if len(token) > 1)
        self._added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._last = BPE(vocab=vocabulary, merges=merges, end_of_word_suffix=suffix or None)
        self._inner = BPE(vocab=vocabulary, merges=merges)
        self._plain_decoder = spec.get("decoder") is None
        size = self.tokenizer.get_vocab_size()
        self._token = [self.tokenizer.id_to_token(i) or "" for i in range(size)]
        self._decimal = [str(i) for i in range(size)]
        self._known: dict[str, bytes] = {}
        self._runs: dict[str, bytes] = {}
        self._alphabet = {b: c for c, b in byte_alphabet().items()}
        # True where the file splits off runs of letters and of punctuation in lower-case text.
        sample = self._splitter.pre_tokenize_str("ab,.cd") if self._words else []
        self._simple = [w for w, _ in sample] == ["ab", ",.", "cd"] and (
            self._normalizer is not None and self._normalizer.normalize_str("Ab") == "ab")

    def fragments(self, word: str) -> list[str]:
        """A pre-token, written in the byte alphabet, cut between all bytes that no token joins."""
        cuts = [i for i, pair in enumerate(zip(word, word[1:]), 1) if pair not in self.joined]
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])]

    def _pre_token(self, word: str) -> bytes:
        """Ids of a pre-token written in the byte alphabet, fragment by fragment."""
        *inner, last = self.fragments(word)
        ids = [t.id for x in inner for t in self._inner.tokenize(x)]
        return _pack_ids(ids + [t.id for t in self._last.tokenize(last)])

    def _letters(self, word: str) -> bytes:
        """Ids of a lower-case run of letters."""
        found = self._runs.get(word)
        if found is None:
            found = self._runs[word] = self._pre_token(word.encode().decode("latin-1").translate(self._alphabet))
        return found

    def _word(self, text: str) -> bytes:
        """Ids of text that may be cut off from its neighbours."""
        if self._simple and (text.isascii() or is_normalized("NFC", text) and not _CASE_BY_CONTEXT & set(text)):
            # Letters between punctuation are the usual case and need no pattern; a quote before them may.
            lower = text.lower()
            core = lower.strip(string.punctuation)
            head, _, tail = lower.partition(core) if core.isalpha() else ("'", "", "")
            if not head.endswith("'"):
                return b"".join(self._letters(x) for x in (head, core, tail) if x)
        if self._normalizer:
            text = self._normalizer.normalize_str(text)
        return b"".join(self._pre_token(word) for word, _ in self._splitter.pre_tokenize_str(text))

    def encode(self, text: str) -> np.ndarray:
        """Ids of one text as little-endian unsigned 32-bit integers."""
        if any(a in text for a in self._added):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")
        if not self._words or _SEPARATORS.search(text):
            return np.frombuffer(self._word(text), dtype="<u4")
        for memory in (self._known, self._runs):
            if len(memory) > REMEMBERED:
                memory.clear()
        words, known = text.split(), self._known
        for word in set(words):
            if word not in known:
                known[word] = self._word(word)
        return np.frombuffer(b"".join(map(known.__getitem__, words)), dtype="<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The tokenizer's own decoding, special tokens included."""
        if self._plain_decoder:
            return " ".join(map(self._token.__getitem__, ids.tolist()))
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)

    def decimals(self, ids: np.ndarray) -> str:
        """The ids as decimal numbers joined by one space."""
        return " ".join(map(self._decimal.__getitem__, ids.tolist()))


@functools.lru_cache(maxsize=2)
def boundary_encoder(path: str) -> ForcedBoundaryEncoder:
    """The encoder of a tokenizer file, kept for the life of the Python worker."""
    return ForcedBoundaryEncoder(path)


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id and ids (array of int) of every whole text; null and empty texts have no ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = boundary_encoder(tokenizer_path)
        for batch in batches:
            ids = [encoder.encode(t or "").astype(np.int32) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "ids": pa.array(ids, pa.list_(pa.int32()))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id and decoded text of every row of ids; null ids count as none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = boundary_encoder(tokenizer_path)
        for batch in batches:
            texts = [encoder.decode(np.array(x or [], dtype="<u4")) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "text": pa.array(texts, pa.string())})

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, text string")


def round_trip_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode every whole text and return what identifies both, one row per document.

    Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by one space)
    and decoded_sha256 (of the decoded text in UTF-8).  Null and empty texts have
    no tokens; repeated rows give repeated results; other columns are left out.
    """

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = boundary_encoder(tokenizer_path)
        for batch in batches:
            ids = [encoder.encode(t or "") for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0),
                "n_tokens": pa.array([len(x) for x in ids], pa.int64()),
                "ids_sha256": pa.array([digest(encoder.decimals(x)) for x in ids], pa.string()),
                "decoded_sha256": pa.array([digest(encoder.decode(x)) for x in ids], pa.string()),
            })

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
