"""Near-duplicate documents by SetSketch registers, confirmed on full shingle sets.

Each document's set of word shingles becomes a sketch: for each register the
smallest of exponentially distributed hashes, kept only as its place on an
exponential scale.  Registers of two sketches merge by maximum and agree about
as often as the sets are alike, so bands of registers bring likely pairs
together.  A pair's likeness is then estimated by maximum likelihood from how
many registers are larger, equal and smaller, and what remains is decided on the full sets.

Documents with equal sets form one class, and only classes are compared.  In a
bucket of many classes each one is held against the most central first.
Where this leaves several groups, two classes can only be linked if they share
a shingle that most of the others lack, or if both are short enough; only such
pairs are compared.  A large group of edited copies thus costs about as many
comparisons as it has members, and no link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.shingles import shingle_set
from staylens.operators.components import connected_components
from staylens.operators.joins import Intermediates

SHINGLE_WORDS = 5
MIN_PERCENT = 80

# Bands of registers: two sets with likeness 0.8 share a band with probability 0.9999.
BANDS, BAND_SIZE = 28, 5
REGISTERS = BANDS * BAND_SIZE
# The base of the registers' scale, and the largest register.
BASE, TOP = 1.02, 65_000
# A pair is dropped before full comparison when its estimate is this many standard errors too low.
SAFE_ERRORS = 5
# So many classes show what a large group of similar texts has in common.  Results don't depend on it.
CORE_SETS = 100

_FACTORS = np.random.default_rng(3).integers(0, 2**63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """Registers of each non-empty set, one row per set."""
    values = np.concatenate(sets)
    starts = np.cumsum([0, *(len(s) for s in sets[:-1])])
    least = np.empty((len(sets), REGISTERS), dtype=np.uint64)
    for r, factor in enumerate(_FACTORS):
        least[:, r] = np.minimum.reduceat(values * factor, starts)
    smallest = -np.log1p(-(least.astype(np.float64) + 1) / 2.0**64.000001)
    return np.clip(np.floor(1 - np.log(smallest) / np.log(BASE)), 0, TOP).astype("<u2")


def estimate(one: np.ndarray, two: np.ndarray, n_one: np.ndarray, n_two: np.ndarray) -> np.ndarray:
    """The most likely likeness of each pair of sketches, given the sizes of their sets."""
    larger, smaller = (one > two).sum(axis=1), (one < two).sum(axis=1)
    u, v = n_one / (n_one + n_two), n_two / (n_one + n_two)
    most = np.minimum(u / v, v / u)
    share = np.linspace(0, 1, 201)[:, None] * most  # candidates for each pair

    def chance(x: np.ndarray) -> np.ndarray:
        return np.maximum(-np.log1p(-np.maximum(x, 0) * (BASE - 1) / BASE) / np.log(BASE), 1e-12)

    over, under = chance(u - v * share), chance(v - u * share)
    even = np.maximum(1 - over - under, 1e-12)
    fit = larger * np.log(over) + smaller * np.log(under) + (REGISTERS - larger - smaller) * np.log(even)
    return np.take_along_axis(share, fit.argmax(axis=0)[None], axis=0)[0]


def _class_id(shingles: np.ndarray) -> bytes:
    return blake2b(shingles.tobytes(), digest_size=16).digest()


def _sketches(size: int):
    """doc_id, n, class_id, registers and bands of each document; documents without words have only their size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):  # a few texts at a time stay in the processor's cache
                part = batch.slice(at, 64)
                sets = [shingle_set(t, size) for t in part.column(1).to_pylist()]
                full = [i for i, s in enumerate(sets) if len(s)]
                ids, marks, bands = ([None] * len(sets) for _ in range(3))
                for i, row in zip(full, sketch([sets[i] for i in full]) if full else ()):
                    ids[i], marks[i] = _class_id(sets[i]), row.tobytes()
                    bands[i] = [
                        int.from_bytes(blake2b(bytes([b]) + row[b * BAND_SIZE:(b + 1) * BAND_SIZE].tobytes(), digest_size=8).digest(), "little", signed=True)
                        for b in range(BANDS)
                    ]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column(0), "n": pa.array([len(s) for s in sets], pa.int64()),
                    "class_id": pa.array(ids, pa.binary()), "registers": pa.array(marks, pa.binary()),
                    "bands": pa.array(bands, pa.list_(pa.int64())),
                })

    return run


def _likely(percent: int):
    """Keeps the pairs whose sizes allow the likeness and whose estimate comes near it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = percent / 100 - SAFE_ERRORS * (percent / 100 * (1 - percent / 100) / REGISTERS) ** 0.5
        for batch in batches:
            if batch.num_rows:
                n = [batch.column(c).to_numpy() for c in ("n_left", "n_right")]
                marks = [np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u2").reshape(-1, REGISTERS) for c in ("r_left", "r_right")]
                able = 100 * np.minimum(*n) >= percent * np.maximum(*n)
                good = able & (estimate(*marks, *n) >= least)
                yield batch.select(["left", "right"]).filter(pa.array(good))

    return run


def _likely_pairs(classes: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs of classes (left, right) whose sketches don't rule out a link."""
    side = lambda name: classes.select(
        F.col("class_id").alias(name), F.col("n").alias(f"n_{name}"), F.col("registers").alias(f"r_{name}"))
    return pairs.join(side("left"), "left").join(side("right"), "right").mapInArrow(
        _likely(percent), "left binary, right binary")


def _full_sets(classes: DataFrame, docs: DataFrame, needed: DataFrame, size: int) -> DataFrame:
    """class_id and shingles of the needed classes, computed again from the text of one document of each."""
    members = classes.join(needed, "class_id", "left_semi").select("doc_id", "class_id")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(t, size) for t in batch.column(1).to_pylist()]
            same = [_class_id(s) == c for s, c in zip(found, batch.column(0).to_pylist())]
            yield pa.RecordBatch.from_pydict({
                "class_id": batch.column(0),
                "shingles": pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64())),
            }).filter(pa.array(same, pa.bool_()))

    texts = docs.join(members, docs["doc_id"].eqNullSafe(members["doc_id"])).select("class_id", "text")
    return texts.mapInArrow(sets, "class_id binary, shingles array<long>")


def _linked(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are alike enough."""
    # Rows that repeat an id may bring a class twice; its links are the same.
    both = pairs.join(full.select(F.col("class_id").alias("left"), F.col("shingles").alias("a")), "left").join(
        full.select(F.col("class_id").alias("right"), F.col("shingles").alias("b")), "right")
    common = F.size(F.array_intersect("a", "b"))
    return both.where(100 * common >= percent * (F.size("a") + F.size("b") - common)).select("left", "right").distinct()


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("left", "right")).alias("class_id")).distinct()


def _homes(members: DataFrame) -> DataFrame:
    """class_id and home: the most central class within two buckets' reach, which nearly all of a large group share."""
    best = members.groupBy("class_id").agg(F.max(F.struct("reach", "centre")).alias("best"))
    seen = members.select("bucket", "class_id").join(best, "class_id")
    seen = seen.select("bucket", "class_id").join(seen.groupBy("bucket").agg(F.max("best").alias("best")), "bucket")
    return seen.groupBy("class_id").agg(F.max("best")["centre"].alias("home"))


def _core(home: tuple, sets: pd.DataFrame) -> pd.DataFrame:
    """The shingles that most of the given sets hold."""
    values, counts = np.unique(np.concatenate(sets["shingles"].to_numpy()), return_counts=True)
    return pd.DataFrame({"home": [home[0]], "core": [values[2 * counts > len(sets)]]})


def _unsettled(placed: DataFrame, homes: DataFrame, full: DataFrame, percent: int, store: Intermediates) -> DataFrame:
    """The pairs (left, right) of classes in different groups that may still be linked.

    Let two sets have nothing in common outside some third set, the core of their home, and let neither
    share more than m shingles with it.  Their intersection is then no larger than m, which settles nearly
    all pairs by size alone.  All other pairs share a shingle outside the core, and one of the first
    few such shingles of each, in one order for all sets of a home.  This holds for any core and order; a core
    found from ``CORE_SETS`` classes of each home, and the order from rare to frequent among all of them, leave few
    pairs.  Classes with different homes meet in their buckets.
    """
    own = placed.select("class_id", "component").distinct().join(homes, "class_id")
    sets = full.dropDuplicates(["class_id"])
    turn = F.row_number().over(Window.partitionBy("home").orderBy("class_id"))
    some = homes.withColumn("turn", turn).where(F.col("turn") <= CORE_SETS).select("home", "class_id")
    cores = store.put(some.join(sets, "class_id").select("home", "shingles").groupBy("home").applyInPandas(
        _core, "home binary, core array<long>"))
    own = own.join(cores, "home").join(sets, "class_id").select(
        "class_id", "component", "home", F.size("shingles").alias("n"), F.array_except("shingles", "core").alias("added"))
    own = store.put(own.withColumn("shared", F.col("n") - F.size("added")))

    def pairs(one: DataFrame, two: DataFrame, on: list[str], more=F.lit(True)) -> DataFrame:
        both = one.alias("x").join(two.alias("y"), on).where((F.col("x.component") != F.col("y.component")) & more)
        return both.select(F.least("x.class_id", "y.class_id").alias("left"), F.greatest("x.class_id", "y.class_id").alias("right"))

    by_added = own.select("class_id", "component", "home", "n", F.explode("added").alias("shingle"))
    holders = by_added.groupBy("home", "shingle").agg(F.count("*").alias("held"))
    rare_first = F.row_number().over(Window.partitionBy("class_id").orderBy("held", "shingle"))
    first_few = F.floor(F.col("n") * (100 - percent) / 100) + 1
    by_added = store.put(by_added.join(holders, ["home", "shingle"]).withColumn("turn", rare_first).where(
        (F.col("turn") <= first_few) & (F.col("held") > 1)).drop("turn", "held"))
    alike = (100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n")) & (F.col("x.class_id") < F.col("y.class_id"))
    by_added = pairs(by_added, by_added, ["home", "shingle"], alike)

    # The largest partner that what a class shares with its home allows; sizes meet in steps of 2 %.
    step = lambda size: F.floor(F.log(size) / np.log(1.02))
    sized = own.withColumn("most", F.floor(F.col("shared") * (100 + percent) / percent) - F.col("n")).where(
        100 * F.col("most") >= percent * F.col("n")).drop("added")
    held = own.groupBy("home", "component").agg(F.count("*").alias("held"))
    main = held.groupBy("home").agg(F.max(F.struct("held", "component"))["component"].alias("main"))
    apart = sized.join(main, "home").where("component != main").withColumn(
        "step", F.explode(F.sequence(step(F.col("n") * percent / 100) - 1, step(F.col("most")))))
    by_size = pairs(apart, sized.withColumn("step", step(F.col("n"))), ["home", "step"],
                    (F.col("y.n") <= F.col("x.most")) & (F.col("x.n") <= F.col("y.most")))

    away = placed.join(homes, "class_id").select("bucket", "class_id", "component", "home")
    # One of two different homes is not the bucket's most frequent one.
    held = away.groupBy("bucket", "home").agg(F.count("*").alias("held"))
    usual = held.groupBy("bucket").agg(F.max(F.struct("held", "home"))["home"].alias("usual"))
    others = away.join(usual, "bucket").where("home != usual").drop("usual")
    by_bucket = pairs(others, away, ["bucket"], F.col("x.home") != F.col("y.home"))
    return by_added.union(by_size).union(by_bucket).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """The group of near-duplicates of every document, one row per input row.

    Two documents are linked when 100 times the size of their sets' intersection is at
    least ``min_percent`` times that of their union; linked documents share a group.
    Returns doc_id, n_shingles (size of the document's set of runs of
    ``shingle_words`` words), component_id (the smallest doc_id of its group) and
    kept (whether that is its own).  Null, empty and blank texts have an empty set
    and are linked with nothing.  Rows that repeat an id are each given their group;
    null ids belong to groups but never name one that has others.  Other columns are left out.
    """
    store = Intermediates(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = store.put(docs.mapInArrow(
        _sketches(shingle_words), f"doc_id {kind}, n long, class_id binary, registers binary, bands array<long>"))
    classes = store.put(rows.where(F.col("class_id").isNotNull()).groupBy("class_id").agg(
        F.min_by(F.struct("doc_id", "n", "registers", "bands"), "doc_id").alias("one"),
        F.first("n").alias("n"), F.first("registers").alias("registers"), F.first("bands").alias("bands"),
    ).select("class_id", "one.doc_id", "n", "registers", "bands"))

    # Buckets with more than one class, each class against the bucket's centre: the class that shares the most
    # buckets with the most others.  Edited copies of a text differ from each other more than from the text.
    members = classes.select("class_id", F.explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(F.count("*").alias("held")).where("held > 1")
    members = store.put(members.join(buckets, "bucket"))
    reach = members.groupBy("class_id").agg(F.sum("held").alias("reach"))
    members = members.join(reach, "class_id")
    centres = members.groupBy("bucket").agg(F.max(F.struct("reach", "class_id")).alias("c")).select(
        "bucket", "c.reach", F.col("c.class_id").alias("centre"))
    members = store.put(members.drop("reach").join(centres, "bucket"))
    first = members.where("class_id != centre").select(
        F.least("centre", "class_id").alias("left"), F.greatest("centre", "class_id").alias("right")).distinct()
    likely = store.put(_likely_pairs(classes, first, min_percent))
    full = store.put(_full_sets(classes, docs, _ends(likely), shingle_words))
    links = store.put(_linked(likely, full, min_percent))
    store.drop(full)
    groups = connected_components(links).withColumnRenamed("node", "class_id")
    groups = store.put(classes.select("class_id").join(groups, "class_id", "left").select(
        "class_id", F.coalesce("component", "class_id").alias("component")))

    # Buckets whose classes are still in several groups.
    members = members.where("held > 2")
    placed = members.join(groups, "class_id").select("bucket", "class_id", "component")
    several = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    placed = store.put(placed.join(several, "bucket", "left_semi"))
    homes = store.put(_homes(members.join(several, "bucket", "left_semi")))
    needed = homes.select(F.explode(F.array("class_id", "home")).alias("class_id")).distinct()
    full = store.put(_full_sets(classes, docs, needed, shingle_words))
    rest = store.put(_likely_pairs(classes, _unsettled(placed, homes, full, min_percent, store), min_percent))
    more = store.put(_linked(rest, full, min_percent))
    store.drop(full)
    if not more.isEmpty():
        side = lambda name: groups.select(F.col("class_id").alias(name), F.col("component").alias(f"{name}_group"))
        joined = connected_components(
            more.join(side("left"), "left").join(side("right"), "right"), "left_group", "right_group")
        groups = store.put(groups.join(joined.select(F.col("node").alias("component"), F.col("component").alias("joined")), "component", "left").select(
            "class_id", F.coalesce("joined", "component").alias("component")))

    found = rows.select("doc_id", F.col("n").alias("n_shingles"), "class_id").join(groups, "class_id", "left")
    named = classes.join(groups, "class_id").groupBy("component").agg(F.min("doc_id").alias("least_id"))
    own = F.coalesce("least_id", "doc_id")
    return found.join(named, "component", "left").select(
        "doc_id", "n_shingles", own.alias("component_id"), own.eqNullSafe(F.col("doc_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """One document of each group of near-duplicates, with the input's columns.

    Rows are judged one by one, so different texts that share an id both stay; the smallest id of a group is kept.
    Documents without an id can't be named as copies and stay.
    """
    # The row numbers are stored with the rows, so every later step sees the same ones.
    rows = Intermediates(docs.sparkSession).put(docs.where("doc_id is not null").select(
        F.struct("doc_id", F.monotonically_increasing_id().alias("row")).alias("key"), F.struct("*").alias("doc")))
    groups = near_duplicate_groups(rows.select(F.col("key").alias("doc_id"), F.col("doc.text").alias("text")), shingle_words, min_percent)
    kept = groups.where("kept").select(F.col("doc_id.row").alias("row"))
    named = rows.withColumn("row", F.col("key.row")).join(kept, "row", "left_semi").select("doc.*")
    return named.union(docs.where("doc_id is null"))
