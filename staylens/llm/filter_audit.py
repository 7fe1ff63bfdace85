"""What each quality filter removes, and how much of that the other filters would remove anyway.

A document either fails a filter or not, whatever was applied before, so all
that a sequence of filters does to a part of the corpus follows from one small
table: how many documents each set of filters (a coalition) removes.  It has 32
rows a part for five filters, however many documents there are.

The Shapley value shares the removed documents out fairly.  It comes from the
Hart and Mas-Colell potential of the game in which a coalition is worth what it
removes: the potential of a coalition follows from those of the coalitions with
one filter less, and a filter's share is the potential of all filters minus that
of all others.  What one step of one order removes is the difference between two coalitions.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.operators.joins import Intermediates

# Filters by letter, in the order of their bits in a coalition.
FILTERS = "ABCDE"
ALL = (1 << len(FILTERS)) - 1
ORDERS = ["".join(p) for p in permutations(FILTERS)]

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 2
CODE_SYMBOLS = b"#$%&*|"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_failures(text: str) -> int:
    """The filters A to D that a text fails, as bits."""
    raw = text.encode()
    words = raw.split()  # bytes are split at ASCII white space only
    count = lambda characters: len(raw) - len(raw.translate(None, characters))
    failed = (
        len(words) < MIN_WORDS,
        100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
        100 * count(CAPITALS) > MAX_CAPITALS_PERCENT * len(text),
        count(CODE_SYMBOLS) > 0,
    )
    return sum(f << bit for bit, f in enumerate(failed))


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t or "" for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "part": batch.column("part"),
            "text_key": pa.array([blake2b(t.encode(), digest_size=16).digest() for t in texts], pa.binary()),
            "failed": pa.array([text_failures(t) for t in texts], pa.int32()),
        })


def filter_failures(docs: DataFrame, store: Intermediates) -> DataFrame:
    """doc_id, part and failed (the filters that the document fails, as bits), one row per input row."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), "text")
    rows = store.put(rows.mapInArrow(_judge, f"doc_id {kind}, part string, text_key binary, failed int"))
    # Rows meet the first holder of their text by text and id together, so a text with many copies has no task of its own.
    first = rows.groupBy("text_key").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id"))["doc_id"].alias("doc_id"))
    first = first.select(F.col("text_key").alias("k"), F.col("doc_id").alias("id"), F.lit(0).alias("copy"))
    same = (F.col("text_key") == F.col("k")) & F.col("doc_id").eqNullSafe(F.col("id"))
    copy = F.coalesce("copy", F.lit(1 << FILTERS.index("E")))
    return rows.join(first, same, "left").select("doc_id", "part", (F.col("failed") + copy).alias("failed"))


def coalition_table(failures: DataFrame, labels: DataFrame) -> DataFrame:
    """part and games: for each coalition, in order, how many documents, good ones and toxic ones it removes."""
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    counts = failures.join(marks, "doc_id", "left").groupBy("part", "failed").agg(
        F.count("*").alias("docs"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))
    sets = counts.withColumn("coalition", F.explode(F.sequence(F.lit(0), F.lit(ALL))))
    hit = F.col("failed").bitwiseAND(F.col("coalition")) != 0
    removed = [F.coalesce(F.sum(F.when(hit, F.col(c))), F.lit(0)).alias(c) for c in ("docs", "good", "toxic")]
    sets = sets.groupBy("part", "coalition").agg(*removed, F.sum("docs").alias("all"))
    return sets.groupBy("part").agg(
        F.max("all").alias("all"), F.array_sort(F.collect_list(F.struct("coalition", "docs", "good", "toxic"))).alias("games"))


def _coalition(letters: Column) -> Column:
    """The coalition of the filters named in a text."""
    return sum(F.contains(letters, F.lit(f)).cast("int") * (1 << bit) for bit, f in enumerate(FILTERS))


def _potentials(games: Column) -> Column:
    """The potential of every coalition, in order, times the number of orders, which makes all of them whole numbers."""
    bits = F.lit([1 << b for b in range(len(FILTERS))])

    def extend(known: Column, coalition: Column) -> Column:
        members = F.filter(bits, lambda b: b.bitwiseAND(coalition) != 0)
        without = F.aggregate(members, F.lit(0).cast("long"), lambda total, b: total + F.get(known, coalition - b))
        worth = F.get(games, coalition)["docs"] * factorial(len(FILTERS))
        return F.array_append(known, F.call_function("div", worth + without, F.size(members)))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ALL)), F.array(F.lit(0).cast("long")), extend)


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every step of every order of the five filters, for every part of the corpus.

    A document fails A with under 200 words, B if less than half of its words are
    distinct, C if over 2 % of its characters are capitals A-Z, D if it holds a code
    symbol, and E if a document with a smaller id has the same text.  ``source`` names
    its part; null is the empty string, as it is for texts.

    Returns part, filter_order and step (1 to 5), and counts of documents: kept after
    the step, removed by it, redundant (failing its filter, but removed before),
    unique_fails (failing no other filter), good_lost and toxic_lost (removed by it and
    labelled so), and shapley (what its filter removes, summed over all orders).

    Rows with the same id and text are no copies of each other.  Documents without an id
    come after all others.  A document counts as good or toxic if any of its label rows
    says so; labels of unknown documents and null labels don't count.  Other columns are
    ignored, and an empty table has no parts.
    """
    store = Intermediates(docs.sparkSession)
    parts = store.put(coalition_table(filter_failures(docs, store), labels))
    steps = parts.withColumn("potential", _potentials(F.col("games"))).withColumn("filter_order", F.explode(F.lit(ORDERS)))
    steps = steps.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
    own = _coalition(F.substring("filter_order", F.col("step"), F.lit(1)))
    steps = steps.withColumns({"before": _coalition(F.substring("filter_order", F.lit(1), F.col("step") - 1)), "own": own})

    before, after = F.get("games", F.col("before")), F.get("games", F.col("before") + F.col("own"))
    alone, others, every = F.get("games", F.col("own")), F.get("games", ALL - F.col("own")), F.get("games", F.lit(ALL))
    removed = after["docs"] - before["docs"]
    return steps.select(
        "part", "filter_order", "step",
        (F.col("all") - after["docs"]).alias("kept"),
        removed.alias("removed"),
        (alone["docs"] - removed).alias("redundant"),
        (every["docs"] - others["docs"]).alias("unique_fails"),
        (after["good"] - before["good"]).alias("good_lost"),
        (after["toxic"] - before["toxic"]).alias("toxic_lost"),
        (F.get("potential", F.lit(ALL)) - F.get("potential", ALL - F.col("own"))).alias("shapley"),
    )
