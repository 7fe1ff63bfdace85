"""Hard negatives for training embeddings: vectors of another label that score almost as high as a true match.

Each anchor first gets its positives, the best-scoring vectors of its own label.
Vectors of other labels whose score lies in a window below a positive's are its negatives:
close enough to teach something, not so close that they are probably mislabelled.

All vectors are dealt into blocks of a bounded size, and every anchor meets every
block.  A task sorts a block's vectors before the anchors that visit it, builds a cover
tree of the vectors and lets the anchors stream past, so it never holds more than
one block and a few anchors.  The best finds of all blocks are then merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.cover_tree import CoverTree
from staylens.operators.joins import materialize

POSITIVES = 5
NEGATIVES = 10
LOW_PERCENT, HIGH_PERCENT = 30, 90
# Vectors are rounded down to whole multiples of 1 / SCALE, so that scores are exact and equal on every machine.
SCALE = 256
# Rounded components stay within these bounds, which keeps the scores of a block within 64 bits.
LARGEST = 1 << 18
# Components of all vectors of a block: 64 MB.
BLOCK_VALUES = 1 << 23
QUERIES_AT_ONCE = 512
_ANY = 1 << 62


def _rounded(rows: DataFrame, scale: int) -> DataFrame:
    """vec_id, label and vector of the rows that take part."""
    whole = F.transform("embedding", lambda x: F.floor(F.greatest(
        F.least(x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select("vec_id", "label", whole.alias("vector"))


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """One row per list, filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _visit(width: int, k: int, same_label: bool):
    """Reads sorted rows, each block's vectors before its queries, and returns what every query finds there."""

    def answers(tree: CoverTree, part: pa.RecordBatch) -> pa.RecordBatch:
        ids = part.column("vec_id").to_numpy()
        low, high = (np.stack(part.column(c).to_numpy(zero_copy_only=False)) for c in ("low", "high"))
        there, found, scores = tree.best(
            _matrix(part.column("vector"), width), part.column("label").to_numpy(zero_copy_only=False), ids, low, high, k, same_label)
        query, window, _ = np.nonzero(there)
        return pa.RecordBatch.from_pydict({
            "anchor_id": ids[query], "window": window.astype(np.int32), "found_id": found[there], "score": scores[there]})

    def plant(parts: list[pa.RecordBatch]) -> CoverTree:
        rows = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
        ids = rows.column("vec_id").to_numpy()
        first = np.flatnonzero(np.diff(ids, prepend=ids[0] - 1))  # of rows that repeat an id, the first counts
        return CoverTree(ids[first], rows.column("label").to_numpy(zero_copy_only=False)[first], _matrix(rows.column("vector"), width)[first])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, tree = None, [], None
        for batch in batches:
            marks = 2 * batch.column("block").to_numpy() + batch.column("low").is_valid().to_numpy(zero_copy_only=False)
            edges = [0, *(np.flatnonzero(np.diff(marks)) + 1).tolist(), len(marks)]
            for start, end in zip(edges, edges[1:]):
                if start == end:
                    continue
                if marks[start] // 2 != block:
                    block, held, tree = marks[start] // 2, [], None
                if marks[start] % 2 == 0:
                    held.append(batch.slice(start, end - start))
                elif tree or held:
                    tree, held = tree or plant(held), []
                    for at in range(start, end, QUERIES_AT_ONCE):
                        yield answers(tree, batch.slice(at, min(QUERIES_AT_ONCE, end - at)))

    return run


def best_matches(vectors: DataFrame, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best-scoring vectors for each window of every query: anchor_id, window, found_id, score, rank.

    ``vectors`` holds vec_id, label and vector; ``queries`` also has low and high, the bounds of
    each window.  Only vectors with the query's label count, or only those with another.
    """
    size = vectors.agg(F.count("*").alias("rows"), F.max(F.size("vector")).alias("width")).first()
    width = max(size["width"] or 0, 1)
    blocks = max(-(-size["rows"] * width // BLOCK_VALUES), 1)
    none = F.lit(None).cast("array<long>")
    stored = vectors.select("vec_id", "label", "vector", none.alias("low"), none.alias("high"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"))
    visits = queries.select("vec_id", "label", "vector", "low", "high", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    # Nulls come first, so a block's vectors are read before its queries.
    rows = stored.union(visits).repartitionById(blocks, F.col("block")).sortWithinPartitions("block", F.col("low").isNotNull(), "vec_id", "label", "vector")
    found = rows.mapInArrow(_visit(width, k, same_label), "anchor_id long, window int, found_id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "found_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    low_percent: int = LOW_PERCENT,
    high_percent: int = HIGH_PERCENT,
    scale: int = SCALE,
) -> DataFrame:
    """The best negatives for every anchor and each of its positives.

    ``rows`` holds vec_id, embedding and label, and ``is_anchor`` says which rows are anchors.
    Scores are inner products of the vectors times ``scale``, rounded down.  An anchor's positives are its
    ``positives`` best other rows of the same label; the negatives of each are the ``negatives``
    best rows of another label that score from ``low_percent`` to ``high_percent`` of it.  Equal scores
    go by the smaller id, and there are fewer where no more exist.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.
    Rows without an id, a label or a whole, finite vector take no part.  Of rows that repeat an
    id, the one with the smallest label and vector counts.  Shorter vectors are filled up
    with zeros, and components beyond 1024 (at the usual scale) count as that.  Other columns are ignored;
    an empty table gives no rows.
    """
    vectors = materialize(_rounded(rows, scale))
    anchors = _rounded(rows.where(is_anchor), scale).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("one"))
    anchors = materialize(anchors.select("vec_id", "one.*"))
    anything = [F.array(F.lit(-_ANY)).alias("low"), F.array(F.lit(_ANY)).alias("high")]
    matches = materialize(best_matches(vectors, anchors.select("*", *anything), positives, same_label=True))

    windows = matches.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("best"))
    bound = lambda edge, percent: F.transform("best", lambda b: edge(b["score"] * percent / 100))
    asked = anchors.join(windows.withColumnRenamed("anchor_id", "vec_id"), "vec_id").select(
        "vec_id", "label", "vector", bound(F.ceil, low_percent).alias("low"), bound(F.floor, high_percent).alias("high"))
    # Windows are filled up to one number for all anchors; the extra ones hold nothing.
    fill = lambda c, x: F.slice(F.concat(c, F.array_repeat(F.lit(x).cast("long"), positives)), 1, positives).alias(c)
    asked = asked.select("vec_id", "label", "vector", fill("low", 1), fill("high", 0))
    found = best_matches(vectors, asked, negatives, same_label=False)
    own = matches.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(own, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
