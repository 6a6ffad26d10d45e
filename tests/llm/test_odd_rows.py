"""Odd tables: boilerplate, repeated and NULL ids, no rules, clashing columns, and the pipeline over all of them."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from loanlens.llm import line_frequency, mixing, packing, page_text, repeated_passages, similar_documents, url_rules

NOTICE = "Subscribe   to our NEWS today"


def prose(pick, n=40):
    return " ".join(f"{pick.choice('bcdfgh')}{pick.randrange(3000)}" for _ in range(n))


def test_boilerplate_lines_go_and_depleted_documents_are_rejected(spark):
    pick = random.Random(1)
    # Made-up pages of one site that share a notice, one that is little else, and one of another site.
    own = [prose(pick) for _ in range(30)]
    rows = [(i, f"{text}\n{NOTICE if i % 2 else NOTICE.lower()}\n\nEnd {i}", "site") for i, text in enumerate(own)]
    rows += [(98, f"just these few words\n{NOTICE}\n{NOTICE}", "site"), (99, f"{own[0]}\n{NOTICE}", "other"), (100, None, None)]
    judged = line_frequency.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    found = {r["doc_id"]: (r["text_left"], r["words_left"], r["kept"]) for r in judged.collect()}
    assert all(found[i] == (f"{text}\n\nEnd {i}", 42, True) for i, text in enumerate(own))
    assert found[98] == ("just these few words", 4, False)
    assert found[99] == (f"{own[0]}\n{NOTICE}", 45, True) and found[100] == (None, 0, False)


def test_template_longer_than_the_text_in_it_is_boilerplate(spark):
    pick = random.Random(4)
    # Made-up pages: a template of six lines around three lines of text, and many copies of one page on another site.
    template = [prose(pick, 20) for _ in range(6)]
    own = ["\n".join(prose(pick, n) for _ in range(3)) for n in [20] * 30 + [4] * 10]
    rows = [(i, "\n".join([*template[:3], text, *template[3:]]), "site") for i, text in enumerate(own)]
    rows += [(100 + i, "\n".join(template), "copies") for i in range(30)]
    judged = line_frequency.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    found = {r["doc_id"]: (r["text_left"], r["kept"]) for r in judged.collect()}
    assert all(found[i] == (text, i < 30) for i, text in enumerate(own))
    assert all(found[100 + i] == ("\n".join(template), True) for i in range(30))


def test_no_url_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.b/c"), (None, None)], "page_id long, url string")
    none = spark.createDataFrame([(None, "/", "block"), ("b", "/", None)], "host string, path string, verdict string")
    assert sorted(tuple(r)[2:] for r in url_rules.judge_urls(pages, none, default="block").collect()) == [("", "", None, "block"), ("a.b", "/c", None, "block")]


def test_repeated_and_missing_ids(spark):
    text = prose(random.Random(2))
    # One text under ids 5 and 6, id 5 twice, and rows without an id.
    docs = spark.createDataFrame([(i, text, i) for i in (6, 5, 5, None, None)] + [(7, None, None)], "doc_id long, text string, key long")
    similar = sorted(similar_documents.similar_documents(docs).collect(), key=str)
    assert [tuple(r) for r in similar] == [(5, 36, 5), (5, 36, 5), (6, 36, 5), (7, 0, 7), (None, 36, None), (None, 36, None)]
    removed = sorted(((r["doc_id"], r["n_removed"]) for r in repeated_passages.without_repeats(docs).collect()), key=str)
    assert removed == [(5, 0), (5, 0), (6, 40), (7, 0), (None, 0), (None, 0)]
    assert packing.packed_tokens(docs).select(F.explode("doc_ids")).count() == 6


def test_different_texts_under_one_id(spark):
    pick = random.Random(5)
    a, b, c = (prose(pick, n) for n in (40, 20, 30))
    # Made-up texts: id 5 has a short text of its own and two that quote id 1 at different places, id 6 quotes one of them.
    rows = [(1, a), (5, b), (5, f"{c} {a}"), (5, f"{a} x"), (6, f"y {c}")]
    for parts in (1, 5):
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)
        kept = {(r["doc_id"], r["n_removed"], r["text"]) for r in repeated_passages.without_repeats(docs).collect()}
        assert kept == {(1, 0, a), (5, 0, b), (5, 40, c), (5, 40, "x"), (6, 30, "y")}


def test_sources_without_weight_give_nothing(spark):
    docs = spark.createDataFrame([(i, "a", i % 3) for i in range(30)], "doc_id long, text string, source long")
    weights = spark.createDataFrame([(0, 1.0), (1, None)], "source long, weight double")
    mixed = mixing.mix_sources(docs, weights, F.lit(10), F.lit(None).cast("double"))
    taken = {r["source"]: r["taken"] for r in mixed.groupBy("source").agg(F.sum(F.expr("epochs * size + extra")).alias("taken")).collect()}
    assert taken == {0: 200, 1: 0, 2: 0}


def test_page_columns_with_clashing_names(spark):
    pages = spark.createDataFrame([(1, None, "<p>x", "y", 3), (1, None, None, None, None)], "page_id long, url string, html string, text string, n_chars long")
    assert sorted(tuple(r) for r in page_text.page_texts(pages).select("text", "n_chars").collect()) == [("", 0), ("x", 1)]


def test_pipeline_over_odd_documents(spark, tmp_path):
    pick = random.Random(3)
    item = prose(pick, 30)
    texts = [prose(pick, 60) for _ in range(20)]
    # A copy, a text that quotes a benchmark item, blanks, and a long text.
    texts += [texts[0], f"{prose(pick)} {item} {prose(pick)}", None, "", " \n", prose(pick, 20_000)]
    rows = [(i, t, None, (None, "a", "b")[i % 3], None, "x") for i, t in enumerate(texts)] + [(3, texts[3], "en", "a", 1, "y"), (None, prose(pick), None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, row string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (None, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).select(F.explode("doc_ids").alias("doc_id")).distinct()
    assert {r[0] for r in packed.collect()} == {*range(20), 25, None}
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0, name
