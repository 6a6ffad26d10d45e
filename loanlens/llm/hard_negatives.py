"""Rows of another label that are almost as near to an anchor as its own kind.

Anchors are compared with all rows in blocks of both.  In a block, a threshold
starts high and is lowered until enough rows are found for every anchor.  Rows
are listed by dimension, but not under their leading dimensions as long as these
are too short to reach the threshold alone; a row is dropped as soon as what is
left of it and of the anchors is too short to make up for a low partial score.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens import scratch

# Rows and anchors compared with each other in one task.
BLOCK_ROWS = 4096
BLOCK_ANCHORS = 1024

# Dimensions that are listed and added up together.
SPAN = 8

# Thresholds, as shares of the greatest score that counts; after the last one all rows are looked at.
LEVELS = (0.95, 0.8, 0.6, 0.4)


def _matrix(vectors: pa.ChunkedArray, scale: int, width: int) -> np.ndarray:
    """One row of whole numbers for each vector, filled up with zeros to ``width``."""
    lists = vectors.combine_chunks()
    sizes = np.diff(np.asarray(lists.offsets))
    values = np.floor(np.asarray(lists.flatten()).astype(np.float64) * scale)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = values
    return out


def _lengths(vectors: np.ndarray) -> np.ndarray:
    """The length of what stands before each span of dimensions, and at last of the whole vector."""
    squares = np.add.reduceat(vectors**2, np.arange(0, vectors.shape[1], SPAN), axis=1)
    return np.sqrt(np.concatenate([np.zeros((len(vectors), 1)), np.cumsum(squares, axis=1)], axis=1)) * (1 + 1e-9)


class RowLists:
    """Rows listed by spans of dimensions."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, self.lengths = vectors, _lengths(vectors)

    def reaching(self, anchors: np.ndarray, lengths: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All rows whose product with any anchor may reach that anchor's ``least``, and their products with all anchors."""
        whole = np.maximum(lengths[:, -1], 1e-300)
        shortest = (least / whole).min()
        spans = self.lengths.shape[1] - 1
        # Leading spans under which a row needs no entry: they are too short to reach any threshold.
        omitted = (self.lengths[:, 1:] < shortest).sum(axis=1)
        rows = np.argsort(omitted, kind="stable")
        rows = rows[: np.searchsorted(omitted[rows], spans)]
        scores = np.zeros((len(anchors), len(rows)))
        for span in reversed(range(spans)):
            n = int(np.searchsorted(omitted[rows], span, side="right"))
            part = slice(span * SPAN, (span + 1) * SPAN)
            scores[:, :n] += anchors[:, part] @ self.vectors[rows[:n], part].T
            possible = scores[:, :n] + lengths[:, span, None] * self.lengths[rows[:n], span] >= least[:, None]
            kept = np.concatenate([np.flatnonzero(possible.any(axis=0)), np.arange(n, len(rows))])
            if len(kept) < 0.8 * len(rows):
                rows, scores = rows[kept], scores[:, kept]
        rest = omitted[rows]
        rows = np.sort(rows[(scores + lengths[:, rest] * self.lengths[rows, rest] >= least[:, None]).any(axis=0)])
        return rows, anchors @ self.vectors[rows].T


def nearest_in_windows(rows: np.ndarray, anchors: np.ndarray, allowed: np.ndarray, windows: np.ndarray, k: int) -> list[tuple[int, int, int, int]]:
    """(anchor, window, row, score) of the ``k`` first rows in each window of scores.

    ``allowed`` says which rows count for which anchor; ``windows`` holds the lowest
    and highest score of each window of each anchor, NaN for none.  Rows come by
    score, highest first, and ties in the order of ``rows``.
    """
    lists, lengths, found = RowLists(rows), _lengths(anchors), []
    highest = np.where(np.isnan(windows[:, :, 1]), -np.inf, windows[:, :, 1]).max(axis=1, initial=-np.inf)
    top = np.minimum(highest, lengths[:, -1] * lists.lengths[:, -1].max(initial=0))
    open_windows = ~np.isnan(windows[:, :, 0])
    for level in (*LEVELS, None):
        left = np.flatnonzero(open_windows.any(axis=1))
        if not len(left):
            break
        lowest = np.where(open_windows[left], windows[left, :, 0], np.inf).min(axis=1)
        least = np.maximum(lowest, np.where(top[left] > 0, top[left] * level, -np.inf)) if level else lowest
        near, scores = lists.reaching(anchors[left], lengths[left], least)
        usable = allowed[np.ix_(left, near)] & (scores >= least[:, None])
        for i, anchor in enumerate(left.tolist()):
            for window in np.flatnonzero(open_windows[anchor]).tolist():
                low, high = windows[anchor, window]
                fits = np.flatnonzero(usable[i] & (scores[i] >= low) & (scores[i] <= high))
                if len(fits) >= k or low >= least[i]:
                    open_windows[anchor, window] = False
                    best = fits[np.argsort(-scores[i, fits], kind="stable")[:k]]
                    found += [(anchor, window, int(near[j]), int(scores[i, j])) for j in best]
    return found


def _table(found: dict[str, np.ndarray]) -> pa.Table:
    return pa.table({name: pa.array(values, pa.int64()) for name, values in found.items()})


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    least_percent: int = 30,
    most_percent: int = 90,
    scale: int = 256,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """Hard negatives of the rows where ``is_anchor`` holds, for each of their nearest rows of the same label.

    Scores are inner products of vectors in whole steps of 1/``scale``, rounded
    down; higher ones come first, ties by id.  An anchor's positives are its first
    other rows of its label; a positive's negatives are the first rows of other
    labels with ``least_percent`` to ``most_percent`` of its score.  Returns
    anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score.

    Rows without id, label or vector, or with a component that is NULL or not
    finite, take no part.  Shorter vectors count as filled up with zeros.  Repeated
    rows are rows of their own.  Scores are exact up to 2 to the power of 53.
    """
    spark = vectors.sparkSession
    named = vectors.select(F.col(vec_id).cast("bigint").alias("id"), F.col(label).cast("bigint").alias("label"), F.col(vector).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    unusable = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    folder = scratch.new_folder(spark, "vectors")
    # The row numbers are written down, so that they stay the same in every later pass.
    named.dropna(subset=["id", "label", "vector"]).where(~unusable).withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)
    total, chosen, width = rows.agg(F.count("*"), F.count_if("is_anchor"), F.max(F.size("vector"))).first()
    row_blocks, anchor_blocks = max(1, math.ceil(total / BLOCK_ROWS)), max(1, math.ceil(chosen / BLOCK_ANCHORS))
    width = max(SPAN, math.ceil((width or 0) / SPAN) * SPAN)

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    # The number above the 33rd bit is that of the task; adding it deals small tasks' rows evenly too.
    spread = F.col("row") + F.shiftright("row", 33) * 7
    others = rows.drop("is_anchor").select("*", (spread % row_blocks).cast("int").alias("i"), every(anchor_blocks).alias("j")).groupBy("i", "j")

    def against(anchors: DataFrame, compare, schema: str) -> DataFrame:
        dealt = anchors.select("*", every(row_blocks).alias("i"), F.pmod(F.xxhash64("row"), F.lit(anchor_blocks)).cast("int").alias("j"))
        return dealt.groupBy("i", "j").cogroup(others).applyInArrow(compare, schema)

    def read(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        return (*(np.asarray(table[c].combine_chunks()) for c in ("id", "label", "row")), _matrix(table["vector"], scale, width))

    def find_positives(anchors: pa.Table, others: pa.Table) -> pa.Table:
        others = others.sort_by([("id", "ascending"), ("row", "ascending")])
        (_, labels, own, near), (ids, other_labels, numbers, far) = read(anchors), read(others)
        allowed = (labels[:, None] == other_labels) & (own[:, None] != numbers)
        whole = np.tile([-np.inf, np.inf], (len(own), 1, 1))
        a, _, b, score = np.array(nearest_in_windows(far, near, allowed, whole, positives), dtype=np.int64).reshape(-1, 4).T
        return _table({"row": own[a], "positive_id": ids[b], "positive_row": numbers[b], "score": score})

    anchors = rows.where("is_anchor").drop("is_anchor")
    first = Window.partitionBy("row").orderBy(F.desc("score"), "positive_id", "positive_row")
    found = against(anchors, find_positives, "row bigint, positive_id bigint, positive_row bigint, score bigint")
    found = found.withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= positives)
    own = found.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("nth", "positive_id", "score"))).alias("positives"))
    with_positives = anchors.join(own, "row").checkpoint()

    def find_negatives(anchors: pa.Table, others: pa.Table) -> pa.Table:
        others = others.sort_by([("id", "ascending"), ("row", "ascending")])
        (anchor_ids, labels, own, near), (ids, other_labels, _, far) = read(anchors), read(others)
        known = anchors["positives"].to_pylist()
        windows = np.full((len(known), positives, 2), np.nan)
        for i, of_anchor in enumerate(known):
            for k, p in enumerate(of_anchor):
                low, high = -(-least_percent * p["score"] // 100), most_percent * p["score"] // 100
                if low <= high:
                    windows[i, k] = low, high
        a, w, b, score = np.array(nearest_in_windows(far, near, labels[:, None] != other_labels, windows, negatives), dtype=np.int64).reshape(-1, 4).T
        positive = [known[i][k] for i, k in zip(a.tolist(), w.tolist(), strict=True)]
        return _table(
            {
                "row": own[a],
                "nth": w,
                "anchor_id": anchor_ids[a],
                "positive_id": np.array([p["positive_id"] for p in positive], dtype=np.int64),
                "negative_id": ids[b],
                "positive_score": np.array([p["score"] for p in positive], dtype=np.int64),
                "negative_score": score,
            }
        )

    schema = "row bigint, nth bigint, anchor_id bigint, positive_id bigint, negative_id bigint, positive_score bigint, negative_score bigint"
    best = Window.partitionBy("row", "nth").orderBy(F.desc("negative_score"), "negative_id")
    ranked = against(with_positives, find_negatives, schema).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= negatives).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
