"""Hard negatives equal those of a comparison of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanlens.llm import hard_negatives
from loanlens.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, note string"


def plain(rows, anchors):
    usable = [
        (i, [math.floor(256 * float(np.float32(x))) for x in v], label)
        for i, v, label, _ in rows
        if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)
    ]

    def ranked(anchor, others):
        scored = [(-sum(a * b for a, b in zip(anchor[1], o[1])), o[0]) for o in others]
        return sorted(scored)

    out = []
    for anchor in usable:
        if anchor[0] % anchors:
            continue
        same = ranked(anchor, [o for o in usable if o is not anchor and o[2] == anchor[2]])[:5]
        other = ranked(anchor, [o for o in usable if o[2] != anchor[2]])
        for positive, positive_id in same:
            fits = [(s, i) for s, i in other if 30 * -positive <= 100 * -s <= 90 * -positive]
            out += [(anchor[0], positive_id, n, i, -positive, -s) for n, (s, i) in enumerate(fits[:10], 1)]
    return sorted(out)


def clustered(n: int, dims: int, seed: int):
    """Made-up vectors of length 1 around a few centres, labelled by centre but for every seventh."""
    random = np.random.default_rng(seed)
    centres = random.normal(size=(4, dims))
    vectors = centres[np.arange(n) % 4] + random.normal(size=(n, dims)) * random.uniform(0.1, 1.5, size=(n, 1))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    return [(i, [float(x) for x in v], (i + (i % 7 == 0)) % 4, None) for i, v in enumerate(vectors)]


@pytest.mark.parametrize("block", [4096, 60])
def test_equals_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", max(5, block // 10))
    rows = clustered(400, 19, 1)
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0).collect()
    assert sorted(map(tuple, got)) == plain(rows, 20)


def test_odd_rows(spark):
    # Made-up rows: copies, opposite and zero vectors, and values that cannot be compared.
    rows = [(0, [1.0, 0.0], 1, "a"), (1, [1.0, 0.0], 1, "b"), (2, [-1.0, 0.0], 1, None), (3, [0.0, 0.0], 2, None), (20, [0.5, 0.5], 2, None)]
    rows += [(n, [0.6, 0.1], 2, None) for n in range(4, 18)] + [(18, [0.6], 3, None), (40, [1.0, 0.0], 9, "alone")]
    rows += [(60, None, 1, None), (None, [1.0, 0.0], 1, None), (80, [1.0, 0.0], None, None), (100, [math.nan, 1.0], 1, None), (120, [None, 1.0], 1, None)]
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0).collect()
    want = plain([(i, v + [0.0] if v is not None and len(v) == 1 else v, label, note) for i, v, label, note in rows], 20)
    assert sorted(map(tuple, got)) == want and want
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 20 == 0).count() == 0


def test_repeated_rows_count_each(spark):
    rows = [(0, [1.0, 0.0], 1, None)] * 2 + [(1, [0.5, 0.1], 2, None)] * 3
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    assert sorted((r["anchor_id"], r["positive_id"], r["rank"], r["negative_id"]) for r in got) == sorted([(0, 0, n, 1) for n in (1, 2, 3)] * 2)
