"""Ranked documents equal those of scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from loanlens.llm import ranked_search
from loanlens.llm.ranked_search import ranked_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id bigint, text string, score string", "item_id bigint, text string"


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, k=10):
    counted = [(i, Counter(terms(t))) for i, t, _ in docs if i is not None]
    n_docs = sum(1 for _, c in counted if c)
    n_terms = sum(sum(c.values()) for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    out = []
    for item_id, text in set(items):
        scored = []
        for doc_id, c in counted:
            m = 25 + 75 * sum(c.values()) * n_docs // max(n_terms, 1)
            weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) for t in c}
            score = sum(weight[t] * (1000000000 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if t in c)
            if score > 0:
                scored.append((-score, doc_id))
        out += [(item_id, n, doc_id, -score) for n, (score, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


def test_equals_scoring_of_all_documents(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "ITEMS_AT_ONCE", 7)
    draw = random.Random(3)
    vocabulary = [f"w{n}" for n in range(150)] + ["Été", "ÉTÉ", "N0"]

    def text(n):
        return " ".join(draw.choice(vocabulary[: draw.choice([5, 40, 153])]) + draw.choice(["", ",", "-x", "_"]) for _ in range(n))

    docs = [(n, text(draw.choice([0, 3, 30, 300])), None) for n in range(300)]
    docs += [(1000 + n, docs[5][1].upper(), None) for n in range(15)]
    items = [(n, text(draw.choice([1, 8, 100]))) for n in range(20)]
    got = ranked_documents(spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(items, ITEMS)).collect()
    assert sorted(map(tuple, got), key=str) == plain(docs, items)


def test_odd_rows(spark):
    docs = [(1, "Alpha beta", "x"), (2, None, None), (3, "", None), (None, "alpha", None), (4, "alpha " * 50_000, None), (4, "alpha " * 50_000, None), (5, "!?", None)]
    items = [(1, "alpha alpha"), (1, "alpha alpha"), (1, "beta"), (2, None), (3, "..."), (None, "Beta gamma")]
    tables = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)
    assert sorted(map(tuple, ranked_documents(*tables).collect()), key=str) == plain(docs, items)
    assert ranked_documents(tables[0].limit(0), tables[1]).count() == 0
    assert ranked_documents(tables[0], tables[1].limit(0)).count() == 0
