"""Packing, language, page text and benchmark passages."""

from __future__ import annotations

import os
import time
from collections import defaultdict
from itertools import combinations

import numpy as np

from loanlens.llm import decontamination, jobs, packing, page_text
from tests.conftest import tables_dir


def test_packed_rows_give_the_documents_back(spark):
    # Made-up texts, among them one longer than several rows.
    texts = [None, "", "one two", "tabs\t\tand  runs \n of space", "née Ñandú 中文 🙂", "word " * 500, "<|endoftext|>"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = packing.packed_tokens(df, length=64).collect()
    encoder = packing.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    parts = defaultdict(dict)
    for r in rows:
        ids, positions = np.frombuffer(r["input_ids"], "<u2"), np.frombuffer(r["position_ids"], "<u2")
        assert len(ids) == len(positions) == 64
        for doc, part, a, b in zip(r["doc_ids"], r["parts"], r["cu_seqlens"], r["cu_seqlens"][1:]):
            assert positions[a:b].tolist() == list(range(b - a))
            parts[doc][part] = ids[a:b]
    decoded = {d: encoder.decode(np.concatenate([p[k] for k in sorted(p)])) for d, p in parts.items()}
    assert decoded == {i: t or "" for i, t in enumerate(texts)}


def test_best_fit_decreasing_fills_bins():
    assert packing.best_fit_decreasing(np.array([5, 7, 3, 5, 10]), 10).tolist() == [2, 1, 1, 2, 0]


def test_language_of_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(tables_dir("sf0.01"), "documents.parquet"))
    predicted = jobs.document_language(spark, tables_dir("sf0.01")).where("held_out").join(docs.where("length(text) > 100 AND lang IS NOT NULL"), "doc_id")
    assert predicted.where("lang_pred = lang").count() >= 0.97 * predicted.count() > 0


def test_main_text():
    # A made-up page with everything around its article.
    page = """<html><body class="has-sidebar"><header>Site</header><nav><a href="/">Home</a></nav><div id="cookie-notice">We use cookies</div>
    <div class="content"><h1>Title &amp; more</h1><p>Some <b>bo</b>ld text that is long enough to count,<br>with many more words.<p>Short.</div>
    <div class="sidebar"><p>Other stories of the day</p></div><form>Search</form>
    <section class="comments"><article><p>I liked this long article very much, thank you for writing it.</p></article></section><footer>c</footer>"""
    assert page_text.main_text(page) == "Title & more\n\nSome bold text that is long enough to count, with many more words.\n\nShort."
    assert [page_text.main_text(x) for x in (None, "", "<script>x</script>", "plain  text", "<p>a<p>b")] == ["", "", "", "plain text", "a\n\nb"]


def test_main_text_in_several_parts():
    # A made-up article whose text lies in two divs, a section and between them, beside links.
    texts = [f"Part {i} " + "tells a number of things in plain words, " * 7 for i in range(8)]
    a, b, c = ("".join(f"<p>{x}</p>" for x in texts[i : i + n]) for i, n in ((0, 3), (3, 3), (7, 1)))
    links = "<div><a href=/1>Another page</a> <a href=/2>One more page</a></div>"
    page = f"<body><div><div>{a}</div>{links}<div>{b}</div>{texts[6]}<section>{c}</section></div>{links}</body>"
    assert page_text.main_text(page) == "\n\n".join(x.strip() for x in texts)


def test_main_text_whatever_its_class():
    # Made-up articles named after their subjects, or like furniture though nothing else is there.
    text = "A sentence about loans, roads and dams that goes on for a while. " * 3
    for around in ('<article class="post category-search">', '<div class="post tag-social">', '<div class="social">', '<section id="related">'):
        page = f'<body><p>Aside.</p>{around}<h2>Title</h2><p>{text}</p><p>{text}</p></div></section></article><div class="comments"><p>{text * 9}</p></div></body>'
        assert page_text.main_text(page).endswith(f"Title\n\n{text.strip()}\n\n{text.strip()}")


def test_malformed_pages_end_soon():
    started = time.monotonic()
    for page in ("<a" * 500_000, '<a "' * 200_000, "<b>" * 30_000 + "x" + "</i>" * 30_000, "<p>x<b>" * 20_000, "<header>" * 30_000, "<!-- " * 100_000):
        page_text.main_text(page)
    assert time.monotonic() - started < 60
    assert page_text.main_text("<p>a</p><script>if (a > b) c") == page_text.main_text("<p>a</p><!-- b > c") == "a"
    assert page_text.main_text("<p>one</p> two < three") == "one\n\ntwo < three"


def test_everyday_phrases_remove_nothing(spark):
    # Made-up items of one word and of four and five words.
    docs = spark.createDataFrame([(1, "yes"), (2, "yes it is so"), (3, "yes it is so, indeed"), (4, None)], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "Yes"), (2, "yes it is so"), (3, "yes it is so indeed"), (4, None)], "item_id bigint, text string")
    assert sorted(r["doc_id"] for r in decontamination.without_overlaps(docs, items).collect()) == [1, 2, 4]
    assert decontamination.benchmark_overlaps(docs, items).count() == 6


def test_benchmark_passage_with_replaced_words(spark):
    item = [f"w{i}" for i in range(40)]
    altered = [w if i % 11 else "other" for i, w in enumerate(item)]
    # Made-up documents: quoted, quoted with replaced words, unrelated, too short a quote.
    texts = ["a b " + " ".join(item).upper() + ".", "x " + ", ".join(altered), "nothing of it", " ".join(item[:9]), None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "short")], "item_id bigint, text string")
    found = {(r["doc_id"], r["item_id"]): r["n_equal"] for r in decontamination.benchmark_overlaps(docs, benchmark, items_at_once=1).collect()}
    assert found.keys() == {(0, 7), (1, 7)} and found[0, 7] == 40
    assert sorted(r["doc_id"] for r in decontamination.without_overlaps(docs, benchmark).collect()) == [2, 3, 4]
    wide = docs.selectExpr("*", "doc_id AS item_id", "NULL AS row").unionByName(docs.selectExpr("*", "doc_id AS item_id", "NULL AS row"))
    left = decontamination.without_overlaps(wide, benchmark, items_at_once=1)
    assert left.columns == wide.columns and sorted(r["item_id"] for r in left.collect()) == [2, 2, 3, 3, 4, 4]


def test_whole_items_with_replaced_words_and_short_items(spark):
    def replaced(n, places):
        return " ".join("other" if i in places else f"w{n}x{i}" for i in range(n))

    # Made-up documents: items of 15 and 18 words with one and four words replaced, and items of two words and of one.
    quotes = [(15, {i}) for i in range(15)] + [(18, set(x)) for x in combinations(range(18), 4)]
    texts = [f"so {replaced(*q)} it goes" for q in quotes] + ["a short Question?", "short of a question", "shorter"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    items = [(15, replaced(15, ())), (18, replaced(18, ())), (2, "Short question"), (1, "shorter"), (0, "")]
    found = decontamination.benchmark_overlaps(docs, spark.createDataFrame(items, "item_id bigint, text string")).collect()
    last = len(quotes)
    assert {(r["doc_id"], r["item_id"], r["n_equal"]) for r in found} == {(i, n, n - len(x)) for i, (n, x) in enumerate(quotes)} | {(last, 2, 2), (last + 2, 1, 1)}


def test_long_benchmark_items_are_indexed_in_several_blocks(spark):
    benchmark = spark.range(3).selectExpr("id AS item_id", "repeat('word ', 1000000) AS text")
    blocks = decontamination.item_blocks(benchmark, 13, 20_000, "item_id", "text")
    assert sorted(block.item_ids for block in blocks) == [[0], [1], [2]]
