import os
import random

import pytest

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def rows_of(texts, first=0):
    """Rows of a documents table with the given texts."""
    return [(first + i, t, "en", f"site{i % 3}", len(t or "")) for i, t in enumerate(texts)]


def prose(rng, words, vocabulary=4000):
    """Made-up prose: numbered words in lines."""
    text = " ".join(f"w{rng.randrange(vocabulary):x}q" for _ in range(words))
    return text.replace(" w1", "\nw1", 3)


@pytest.fixture(scope="session")
def odd_texts():
    """Texts that operators trip over: null, empty, blank, repeated, very long, unusual characters."""
    rng = random.Random(3)
    return [
        None, "", " \n\t ", "One.", "One.", "\n\n\n", "ΣΑΣ İstanbul ½ ² Ⅷ́   x\x1cy\x85z", "🙂 emoji 🙂🙂 end ",
        "tab\tand  two  spaces \n \n x", "<|endoftext|> and <|startoftext|>", "a" * 5000, prose(rng, 30_000), prose(rng, 50) + "\r\n",
        "don't we'll 'tis '''s", "\0 null \0", "word " * 3000, "1 " * 200, "@" * 300, "0" * 3000, "." * 500,
    ]


@pytest.fixture(scope="session")
def make_docs(spark):
    def make(texts, first=0):
        return spark.createDataFrame(rows_of(texts, first), SCHEMA)
    return make


@pytest.fixture(scope="session")
def tokenizer_path():
    def path(name):
        if not TOKENIZERS:
            pytest.skip("TOKENIZER_DIR is not set")
        return os.path.join(TOKENIZERS, name)
    return path
