"""Conversations rebuilt from messages that quote what they answer.

Quoted lines are parsed by level.  Every quoted passage is hashed in normal form,
whole, by paragraph and by line, and joined to the same units of the messages that
wrote them.  Each unit is hashed alone and together with the quotes below it, level
by level, so deeper quotes tell apart threads in which the same words were written.
Following parents gives the conversation and the place of each reply in it.  The
conversations hold every message's own words only, without the lines that mail programs
put above a quote to name its writer.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.operators.joins import Intermediates

_MARKS = re.compile(r"(?:[ \t]*> ?)*")
_SPACE = " \t\n\x0b\f\r"
# Lines that name the writer of the quote below them, as mail programs put it in several languages.
_WRITER = re.compile(
    r"(?:\b(?:wrote|writes|a écrit|escribió|ha scritto|escreveu|napisał(?:\(a\))?|написала?|пишет)|\b(?:schrieb|schreef|skrev)\b[^:]*)\s*:\s*$")
# How such a line begins, and the upper part of one that takes two lines.
_OPENING = r"\s*(?:On|Am|Le|El|Il|Op|Em|Den|W dniu)\b"
_WHOLE, _UPPER = re.compile(_OPENING), re.compile(_OPENING + r".*[0-9].*[^.!?:\s]\s*$")
# A quoted unit: its key, how many deeper levels the key covers, its size class from large to small, its lines and its length.
_UNIT = pa.struct([("key", pa.binary()), ("depth", pa.int32()), ("rank", pa.int32()), ("first", pa.int32()), ("last", pa.int32()), ("chars", pa.int32())])

Line = tuple[int, str]


def _lines(text: str) -> list[Line]:
    """Level of quotation and content of each line."""
    marks = [(_MARKS.match(x)[0], x) for x in re.split("\r?\n", text)]
    return _without_writers([(m.count(">"), x[len(m):]) for m, x in marks])


def _without_writers(lines: list[Line]) -> list[Line]:
    """Without the line, or the two lines, that name the writer of the deeper quote right below."""
    out: list[Line] = []
    below = 0  # level of the next line with words
    cut = None  # level of a removed line that began in the line above it
    for depth, x in reversed(lines):
        if below > depth and _WRITER.search(x):
            cut = None if _WHOLE.match(x) else depth
        elif cut == depth and _UPPER.match(x):
            cut = None
        else:
            cut = None
            below = depth if x.strip() else below
            out.append((depth, x))
    return out[::-1]


def _normal(parts: list[str]) -> str:
    """The same for passages that differ in case, spacing and wrapping only."""
    return " ".join(" ".join(parts).lower().split())


def _key(*parts: bytes) -> bytes:
    return blake2b(b"\0".join(parts), digest_size=16).digest()


def _contexts(lines: list[Line], level: int) -> list[tuple[int, bytes]]:
    """Keys of no context, of the quotes at ``level``, of those and the next deeper ones, and so on, each with its number of levels.

    Beyond four levels only doubled numbers have a key, so a long thread doesn't multiply the keys of its lines.
    """
    at, out = defaultdict(list), [b""]
    for depth, x in lines:
        if depth >= level and x.strip():
            at[depth].append(x)
    for depth in range(level, max(at, default=0) + 1):
        out.append(_key(out[-1], _normal(at[depth]).encode()))
    return [(n, key) for n, key in enumerate(out) if n < 4 or n & (n - 1) == 0]


def _paragraphs(lines: list[Line], level: int) -> list[list[int]]:
    """Places of the lines of each paragraph at one level."""
    out: list[list[int]] = [[]]
    for i, (depth, x) in enumerate(lines):
        if depth == level and x.strip():
            out[-1].append(i)
        elif out[-1]:
            out.append([])
    return [p for p in out if p]


def written_keys(lines: list[Line]) -> list[bytes]:
    """Keys of a message's own words: whole, and each part that a reply may quote, in every context."""
    paragraphs = _paragraphs(lines, 0)
    units = [[i for p in paragraphs for i in p], *paragraphs, *([i] for p in paragraphs for i in p)]
    texts = list(dict.fromkeys(_normal([lines[i][1] for i in u]).encode() for u in units if u))
    return [_key(kind, c, t) for _, c in _contexts(lines, 1) for kind, some in ((b"whole", texts[:1]), (b"part", texts)) for t in some]


def quoted_units(lines: list[Line]) -> list[dict]:
    """What a message quotes at the first level: all of it, each passage between its own words, paragraphs and lines."""
    passages: dict[int, list[list[int]]] = defaultdict(list)
    own = [0]
    for depth, x in lines:
        own.append(own[-1] + (depth == 0 and bool(x.strip())))
    for p in _paragraphs(lines, 1):
        passages[own[p[0]]].append(p)
    everywhere, out, seen = _contexts(lines, 2), [], set()

    def add(rank: int, places: list[int], contexts: list[tuple[int, bytes]]) -> None:
        if tuple(places) in seen:
            return
        seen.add(tuple(places))
        text = _normal([lines[i][1] for i in places])
        for depth, context in contexts:
            for part, kind in enumerate((b"whole", b"part")):
                out.append({"key": _key(kind, context, text.encode()), "depth": depth, "rank": 2 * rank + part,
                            "first": places[0], "last": places[-1], "chars": len(text)})

    if passages:
        add(0, [i for some in passages.values() for p in some for i in p], everywhere)
    for number, some in passages.items():
        near = _contexts([x for x, n in zip(lines, own) if n == number], 2)
        contexts = near if len(near) > 1 else everywhere
        add(1, [i for p in some for i in p], contexts)
        for p in some:
            add(2, p, contexts)
            for i in p:
                add(3, [i], contexts)
    return out


def best_parent(matches: list[dict]):
    """The message that most of the quoted text points to; ``matches`` are quoted units with the first of their ``writers``.

    Large units go before the smaller ones inside them, and for each the longest chain of
    deeper quotes decides.  Words that many messages wrote count for less; the later message wins a tie.
    """
    weights: dict = defaultdict(float)
    taken: set[int] = set()
    for m in sorted(matches, key=lambda m: (m["rank"] // 2, -m["depth"], m["rank"])):
        if m["first"] not in taken:
            taken.update(range(m["first"], m["last"] + 1))
            weights[m["first_id"]] += m["chars"] / m["writers"]
    return max(weights, key=lambda i: (weights[i], i))


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parsed = [_lines(t) for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_pydict({
            "message_id": batch.column(0),
            "text": pa.array(["\n".join(x for depth, x in p if not depth).strip(_SPACE) for p in parsed], pa.string()),
            "wrote": pa.array([written_keys(p) for p in parsed], pa.list_(pa.binary())),
            "quotes": pa.array([quoted_units(p) for p in parsed], pa.list_(_UNIT)),
        })


def _choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0)
        yield pa.RecordBatch.from_pydict({
            "message_id": ids, "parent_id": pa.array([best_parent(m) for m in batch.column(1).to_pylist()], ids.type)})


def link_quotations(messages: DataFrame) -> DataFrame:
    """Conversations in reply order from messages (message_id, text), one row per message.

    Ids rise with time.  Returns message_id, conversation_id (the id of its first
    message), parent_id (null for that one), depth (replies before it) and text
    (without quotes).  A reply may quote all or part of what it answers, or several
    messages in turn; its parent is the one that most of its quotes point to.  Where one
    passage was written several times, an earlier message that quotes the same
    context, to the deepest level compared, is the parent, else the first that wrote it.
    A message that quotes nothing known starts a conversation.  Null texts count as
    empty; rows that repeat an id count once; rows without an id and other columns are left out.
    """
    store = Intermediates(messages.sparkSession)
    text = F.coalesce("text", F.lit(""))
    rows = messages.where("message_id is not null").groupBy("message_id").agg(F.min(text).alias("text"))
    kind = messages.schema["message_id"].dataType.simpleString()
    unit = "struct<key: binary, depth: int, rank: int, first: int, last: int, chars: int>"
    rows = store.put(rows.mapInArrow(_parse, f"message_id {kind}, text string, wrote array<binary>, quotes array<{unit}>"))
    # One origin per key: a popular passage adds no pairs.
    origins = rows.select("message_id", F.explode("wrote").alias("key")).groupBy("key").agg(
        F.min("message_id").alias("first_id"), F.count("*").alias("writers"))
    quotes = rows.select("message_id", F.explode("quotes").alias("q")).select("message_id", "q.*")
    found = quotes.join(origins, "key").where(F.col("first_id") < F.col("message_id"))
    found = found.groupBy("message_id").agg(F.collect_list(F.struct("depth", "rank", "first", "last", "chars", "first_id", "writers")).alias("found"))
    parents = found.mapInArrow(_choose, f"message_id {kind}, parent_id {kind}")
    parents = store.put(rows.select("message_id").join(parents, "message_id", "left"))

    # Every reply looks twice as far up in each round and rests once it has found a first message.
    # Parents are earlier, so there are no circles.
    settled = parents.where("parent_id is null").select("message_id", F.col("message_id").alias("top"), F.lit(0).alias("depth"))
    active = ways = parents.where("parent_id is not null").select("message_id", F.col("parent_id").alias("top"), F.lit(1).alias("depth"))
    while not active.isEmpty():
        above = ways.select(F.col("message_id").alias("top"), F.col("top").alias("higher"), F.col("depth").alias("more"))
        looked = store.put(active.join(above, "top", "left"))
        here = looked.where("higher is null").select("message_id", "top", "depth")
        active = looked.where("higher is not null").select(
            "message_id", F.col("higher").alias("top"), (F.col("depth") + F.col("more")).alias("depth"))
        settled = settled.union(here)
        ways = settled.where("depth > 0").union(active)
    up = settled
    return rows.select("message_id", "text").join(parents, "message_id").join(up.select("message_id", "top", "depth"), "message_id").select(
        "message_id", F.col("top").alias("conversation_id"), "parent_id", F.col("depth").cast("long"), "text")
