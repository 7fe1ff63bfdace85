"""Exact encoding of whole texts with a byte-level BPE tokenizer file, at several times the tokenizer's speed.

The tokenizer's own encoder also tracks offsets, which costs most of its time.
When a file holds a plain byte-level BPE whose ids follow the order of its
merges, the same vocabulary is handed to the leaner ``tiktoken`` encoder; the
ids are equal.  Any other file, and any text that spells out one of the file's
added tokens, goes through the tokenizer itself.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterable

import numpy as np

# How byte-level tokenizers split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The same without the look-ahead, which only matters where white space follows white space.
SINGLE_SPACE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s"""

_SPACE_PAIRS = ("  ", "\n\n", "\n ", " \n")
_OTHER_SPACE = re.compile(r"[\t\x0b-\r\x1c-\x1f\x85\xa0  -     　]")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_alphabet() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte, mapped to the byte."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def load_tokenizer(path: str):
    """The tokenizer of a file with truncation, padding and its own threads turned off."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _merge_ranks(path: str) -> dict[bytes, int] | None:
    """The vocabulary as bytes with ids for ranks, or None where ids don't say the order of merges."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    model, split = spec["model"], spec.get("pre_tokenizer") or {}
    plain = (
        model.get("type") == "BPE" and spec.get("normalizer") is None and split.get("type") == "ByteLevel"
        and split.get("use_regex", True) and not split.get("add_prefix_space")
        and not any(model.get(k) for k in ("end_of_word_suffix", "continuing_subword_prefix", "dropout", "byte_fallback"))
    )
    if not plain:
        return None
    vocabulary = model["vocab"]
    merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(set(merged)) or len(merged) + 256 != len(vocabulary):
        return None
    alphabet = byte_alphabet()
    return {bytes(alphabet[c] for c in token): i for token, i in vocabulary.items()}


class TextEncoder:
    """Encodes texts to arrays of token ids, equal to the tokenizer's ids without special tokens."""

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self._added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._lean = None
        if ranks := _merge_ranks(path):
            import tiktoken

            self._lean, self._single = (
                tiktoken.Encoding("file", pat_str=p, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
                for p in (SPLIT_PATTERN, SINGLE_SPACE_PATTERN)
            )

    def encode(self, text: str) -> np.ndarray:
        """Ids of one text as little-endian unsigned 32-bit integers."""
        if self._lean is None or any(a in text for a in self._added):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        elif any(p in text for p in _SPACE_PAIRS) or _OTHER_SPACE.search(text):
            ids = self._lean(text)
        else:
            ids = self._single(text)
        return np.array(ids, dtype="<u4")

    def encode_all(self, texts: Iterable[str | None], end_id: int | None = None) -> list[np.ndarray]:
        """Ids of each text (None counts as empty), each followed by ``end_id`` if that is given."""
        end = np.array([] if end_id is None else [end_id], dtype="<u4")
        return [np.concatenate([self.encode(t or ""), end]) for t in texts]


@functools.lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, kept for the life of the Python worker."""
    return TextEncoder(path)
