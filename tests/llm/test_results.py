"""Operators against direct loops over the same small rows, odd rows included."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from loanlens.llm import jobs
from tests.llm import plain

SCHEMA = "doc_id bigint, text string, lang string, source string, row string, first string"


def made_up_rows():
    """Invented texts: copies, near copies, shared passages, licence lines, junk, blanks and a long text."""
    pick = random.Random(5)
    vocabulary = ["".join(pick.choices("abcdeéñ", k=pick.randint(2, 6))) for _ in range(400)]

    def prose(n):
        return " ".join(pick.choices(vocabulary, k=n))

    passage, notice = prose(40), "Released under the MIT License."
    texts = [prose(n) for n in (1, 3, 5, 12, 13, 60, 200)] * 2
    texts += [None, "", " \n\t ", "a " * 300, "#$% " * 20, "Apache\nLicense, GNU General Public License!", prose(30_000)]
    texts += [f"{prose(50)}\n{passage} {prose(20)}\n{notice}" for _ in range(40)]
    original = prose(120).split()
    for k in range(30):
        copy = list(original)
        for _ in range(k % 4):
            copy[pick.randrange(120)] = "changed" + str(k)
        texts.append(" ".join(copy).upper() if k % 5 == 0 else " ".join(copy))
    return [(i, t, "en", ("a", None, "b", "a")[i % 4], "x", None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{path}/documents.parquet")
    urls = [None, "", "x", "HTTP://A.Example.NET/en/1?q#f", "http://example.net", "http://x.org/fr/", "http://org/fr/a", "http://badexample.com/de/"]
    urls += ["http://example.com/de/x", "http://a.b.example.com/de/", "http://example.com?/de/", "http://:80/", "http://example.com./de/"] * 2
    pages = [(i, u, "<p>x", "x") for i, u in enumerate(urls)]
    spark.createDataFrame(pages, "page_id bigint, url string, html string, key string").write.parquet(f"{path}/pages.parquet")
    return path


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("empty"))
    spark.createDataFrame([], SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([], "page_id bigint, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path


def by_id(df, n):
    return {r[0]: tuple(r[1:n]) for r in df.collect()}


def test_license_places(spark, folder, rows):
    found = jobs.license_scan(spark, folder)
    assert by_id(found, 6) == plain.licenses([r[:2] for r in rows])
    assert found.where(F.col("n_base") > 0).where("labels NOT LIKE '%mit%' AND labels NOT LIKE '%gpl%'").count() == 0


def test_text_statistics(spark, folder, rows):
    judged = jobs.document_quality(spark, folder)
    assert by_id(judged, 7) == {i: plain.statistics(t) for i, t, *_ in rows}
    assert judged.where("kept AND base_failed").count() == 0


def test_similar_documents(spark, folder, rows):
    assert by_id(jobs.similar_document_groups(spark, folder), 3) == plain.similar([r[:2] for r in rows])


def test_repeated_passages(spark, folder, rows):
    assert by_id(jobs.repeated_passages(spark, folder), 4) == plain.without_repeats([r[:2] for r in rows])


def test_url_verdicts(spark, folder):
    found = jobs.url_verdicts(spark, folder).collect()
    pages = {r["page_id"]: r["url"] for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    assert {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in found} == {i: plain.judge_url(u, jobs.URL_RULES) for i, u in pages.items()}


def test_mix_meets_its_targets(spark, folder):
    mixed = jobs.source_mix(spark, folder).cache()
    assert mixed.where("taken < 0 OR taken > 2 * size").count() == 0
    sources = mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.sum("size").alias("size")).collect()
    assert sum(r["target"] for r in sources) == pytest.approx(1.5 * sum(r["size"] for r in sources))
    assert all(abs(r["taken"] - r["target"]) <= 2 for r in sources)
    again = jobs.source_mix(spark, folder)
    assert by_id(again.select("doc_id", "taken"), 2) == by_id(mixed.select("doc_id", "taken"), 2)


@pytest.mark.parametrize(
    "job",
    [
        jobs.license_scan,
        jobs.source_mix,
        jobs.benchmark_overlap,
        jobs.packed_tokens,
        jobs.url_verdicts,
        jobs.repeated_passages,
        jobs.document_language,
        jobs.page_main_text,
        jobs.similar_document_groups,
        jobs.document_quality,
    ],
)
def test_empty_tables_give_no_rows(spark, empty_folder, job):
    assert job(spark, empty_folder).count() == 0
