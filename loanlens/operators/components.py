"""Connected components of links between numbered nodes, without gathering an unbounded number of them anywhere."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens import scratch

# Links that one task holds.  As soon as no more are left, a single task finishes.
LINKS_AT_ONCE = 2_000_000


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every linked node but the smallest of each component, and that smallest node."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    one, other, label = at[: len(a)], at[len(a) :], np.arange(len(nodes))
    while (apart := label[one] != label[other]).any():
        one, other = one[apart], other[apart]
        high, low = np.maximum(label[one], label[other]), np.minimum(label[one], label[other])
        np.minimum.at(label, high, low)
        while (nearer := label[label])[label != nearer].size:
            label = nearer
    inner = label != np.arange(len(nodes))
    return nodes[inner], nodes[label[inner]]


def _as_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of a task as stars, which connect the same nodes with the fewest links."""
    parts, held = [], 0

    def joined() -> tuple[np.ndarray, np.ndarray]:
        return stars(*(np.concatenate([np.asarray(p[k]) for p in parts]) for k in (0, 1)))

    for batch in batches:
        parts.append((batch["a"], batch["b"]))
        held += batch.num_rows
        if held >= LINKS_AT_ONCE:
            parts = [joined()]
            held = len(parts[0][0])
            if held >= LINKS_AT_ONCE // 2:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in parts[0]], names=["a", "b"])
                parts, held = [], 0
    if parts:
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in joined()], names=["a", "b"])


def _towards_smallest(links: DataFrame, among: str) -> DataFrame:
    """Links the neighbours of every node (the larger or the smaller ones) to the smallest of them and itself."""
    smallest = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    joined = links.join(smallest, "a")
    if among == "larger":
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return joined.where("b < a").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(smallest.select("a", F.col("low").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that every linked node reaches: node, component.

    ``links`` has long columns a and b.  Every task first replaces its links by
    stars.  While more links are left than one task holds, alternating star
    contractions halve the distance to the smallest node each time, so long chains
    take few rounds.
    """
    scratch.checkpoint_root(links.sparkSession)
    links = links.where("a <> b").select("a", "b").mapInArrow(_as_stars, "a bigint, b bigint").checkpoint()
    before, left = None, links.count()
    while left > LINKS_AT_ONCE:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # The larger neighbours of a node move to the smallest one; then the smaller neighbours do.
        large = _towards_smallest(both, "larger").where("a > b").distinct()
        links = _towards_smallest(large, "smaller").where("a > b").distinct().checkpoint()
        left, state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
    else:
        links = links.coalesce(1).mapInArrow(_as_stars, "a bigint, b bigint").checkpoint()
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
