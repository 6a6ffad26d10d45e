"""Passages of benchmark items in training documents, found even where words were replaced."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm import words
from loanlens.llm.text_columns import TERM, count_words

# Compared places of a run of words; a replaced word at any other place does not hide the run.  However 13 equal
# words and replaced ones, at most a quarter of all, are mixed, one of these fits between the replaced words.
MASKS = ("11010111", "1110001011", "100111011", "11111001", "1101111", "1011111")

# Bytes of text compared at a time.
SLICE_BYTES = 1 << 21

# Bytes of item texts indexed at a time, unless one item alone is longer; an index takes some fifteen times as much memory.
ITEM_BYTES = 1 << 23

SCHEMA = "doc_id bigint, item_id bigint, first_word bigint, n_words bigint, n_equal bigint"


@dataclass
class ItemBlock:
    """Words of some benchmark items one after the other, and by mask the hashes and places of their masked runs.

    Items of fewer than ``least_words`` words have no masked runs but one of all their words.
    """

    item_ids: list[int | None]
    offsets: np.ndarray
    tokens: np.ndarray
    vocabulary: np.ndarray
    least_words: int
    seeds: dict[str, tuple[np.ndarray, np.ndarray]]


def _masked(tokens: np.ndarray, mask: str, places: np.ndarray) -> np.ndarray:
    total = np.zeros(len(places), dtype=np.uint64)
    for k, compared in enumerate(mask):
        if compared == "1":
            total = total * np.uint64(0x9E3779B97F4A7C15) + tokens[places + k]
    return words.mix(total)


def _places(offsets: np.ndarray, width: int) -> np.ndarray:
    """Places from which ``width`` words lie in one row."""
    row_ends = np.repeat(offsets[1:], np.diff(offsets))
    return np.flatnonzero(np.arange(offsets[-1]) + width <= row_ends)


def index_items(item_ids: list[int | None], texts: list[str | None], least_words: int) -> ItemBlock:
    tokens, offsets = words.word_hashes(pa.array(texts, pa.string()), lower=True, separators=words.MARKS)
    least_words = max(least_words, *map(len, MASKS))
    sizes = np.diff(offsets)
    long = np.repeat(sizes >= least_words, sizes)
    runs = {mask: places[long[places]] for mask in MASKS for places in [_places(offsets, len(mask))]}
    runs |= {"1" * int(n): offsets[:-1][sizes == n] for n in np.unique(sizes) if 0 < n < least_words}
    seeds = {}
    for mask, places in runs.items():
        hashes = _masked(tokens, mask, places)
        order = np.argsort(hashes, kind="stable")
        seeds[mask] = hashes[order], places[order]
    return ItemBlock(item_ids, offsets, tokens, np.unique(tokens), least_words, seeds)


def _best_stretch(equal: np.ndarray) -> tuple[int, int]:
    """The stretch with most equal words of which at most a quarter differ; it begins and ends with equal words."""
    sums = np.concatenate([[0], np.cumsum(np.where(equal, 1, -3))])
    counts = np.concatenate([[0], np.cumsum(equal)])
    starts = np.searchsorted(-np.minimum.accumulate(sums), -sums)  # the first from which the sum is not negative
    end = int(np.argmax(counts - counts[starts]))
    inside = starts[end] + np.flatnonzero(equal[starts[end] : end])
    return (int(inside[0]), int(inside[-1]) + 1) if len(inside) else (0, 0)


def _find(block: ItemBlock, tokens: np.ndarray, offsets: np.ndarray, least_words: int) -> Iterator[tuple[int, int, int, int, int]]:
    """(row, item, first word in the row, words, equal words) of every overlap."""
    if not len(tokens) or not len(block.vocabulary):
        return
    at = np.minimum(np.searchsorted(block.vocabulary, tokens), len(block.vocabulary) - 1)
    known = block.vocabulary[at] == tokens
    rows = words.rows_of(offsets)
    found = [np.zeros((0, 3), dtype=np.int64)]
    for mask, (hashes, item_places) in block.seeds.items():
        places = _places(offsets, len(mask))
        for k, compared in enumerate(mask):
            if compared == "1":
                places = places[known[places + k]]
        seeds = _masked(tokens, mask, places)
        first, last = np.searchsorted(hashes, seeds, "left"), np.searchsorted(hashes, seeds, "right")
        hits = np.repeat(np.arange(len(places)), last - first)
        nth = np.arange(len(hits)) - np.repeat(np.cumsum(last - first) - (last - first), last - first)
        at_item, at_row = item_places[first[hits] + nth], places[hits]
        items = np.searchsorted(block.offsets, at_item, "right") - 1
        found.append(np.unique(np.stack([rows[at_row], items, at_row - at_item], axis=1), axis=0))
    for row, item, shift in np.unique(np.concatenate(found), axis=0).tolist():
        size = int(block.offsets[item + 1] - block.offsets[item])
        begin = max(int(block.offsets[item]), int(offsets[row]) - shift)
        end = min(int(block.offsets[item + 1]), int(offsets[row + 1]) - shift)
        equal = block.tokens[begin:end] == tokens[begin + shift : end + shift]
        start, stop = _best_stretch(equal)
        n_equal = int(equal[start:stop].sum())
        if n_equal >= (size if size < block.least_words else least_words):
            yield row, item, begin + start + shift - int(offsets[row]), stop - start, n_equal


def item_blocks(benchmark: DataFrame, least_words: int, items_at_once: int, item_id: str, item_text: str) -> Iterator[ItemBlock]:
    """The benchmark's items with text, indexed in blocks that fit a task's memory."""
    text = F.col(item_text).cast("string")
    items = benchmark.select(F.col(item_id).cast("bigint").alias("item_id"), text.alias("text"), F.octet_length(text).alias("size")).where("text IS NOT NULL")
    ids, texts, held = [], [], 0
    for row in items.toLocalIterator():
        if texts and (len(texts) >= items_at_once or held + row["size"] > ITEM_BYTES):
            yield index_items(ids, texts, least_words)
            ids, texts, held = [], [], 0
        ids.append(row["item_id"])
        texts.append(row["text"])
        held += row["size"]
    if texts:
        yield index_items(ids, texts, least_words)


def benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    least_words: int = 13,
    items_at_once: int = 20_000,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Stretches of at least ``least_words`` equal words that documents share with benchmark items.

    Words are runs of letters and digits, compared without case of A-Z.  Runs of
    words that agree at the places of a mask are hits; around each, document
    and item are compared word by word, and the stretch with most equal words
    counts, at most a quarter of it replaced.  Items of fewer words are found
    where all their words stand in a row, even a single one.  Returns doc_id, item_id, the
    stretch's first word in the document (from 0), its length and equal words,
    for every place found.  Items go to the tasks in blocks of
    at most ``items_at_once`` and of bounded size, each over all documents, so
    benchmarks may be of any size.
    NULL and short texts overlap with nothing; NULL ids stay NULL; repeated rows
    are reported each.
    """
    spark = docs.sparkSession
    narrow = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("string").alias("text"))

    def against(block: ItemBlock) -> DataFrame:
        shared = spark.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            block = shared.value
            for batch in words.slices(batches, "text", SLICE_BYTES):
                tokens, offsets = words.word_hashes(batch["text"], lower=True, separators=words.MARKS)
                ids = batch["doc_id"].to_pylist()
                found = [(ids[row], block.item_ids[item], *rest) for row, item, *rest in _find(block, tokens, offsets, least_words)]
                if found:
                    columns = zip(*found, strict=True)
                    names = ["doc_id", "item_id", "first_word", "n_words", "n_equal"]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

        return narrow.mapInArrow(run, SCHEMA)

    found = [against(block) for block in item_blocks(benchmark, least_words, items_at_once, item_id, item_text)]
    return reduce(DataFrame.unionByName, found, spark.createDataFrame([], SCHEMA))


def items_of_length(benchmark: DataFrame, least: int, item_text: str = "text") -> DataFrame:
    """The items that have at least ``least`` words."""
    return benchmark.where(count_words(F.col(item_text).cast("string"), TERM) >= least)


def without_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    least_words: int = 13,
    items_at_once: int = 20_000,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    least_item_words: int = 5,
) -> DataFrame:
    """The rows of ``docs`` whose text has no such stretch, all columns unchanged.

    Items of fewer than ``least_item_words`` words remove nothing: everyday words
    and phrases prove no leak.  ``benchmark_overlaps`` reports them too.
    """
    benchmark = items_of_length(benchmark, least_item_words, item_text)

    def against(docs: DataFrame, block: ItemBlock) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(block)

        @F.arrow_udf("boolean")
        def is_clean(texts: pa.Array) -> pa.Array:
            clean = [np.zeros(0, dtype=bool)]
            for batch in words.slices(iter([pa.RecordBatch.from_arrays([texts], names=["text"])]), "text", SLICE_BYTES):
                tokens, offsets = words.word_hashes(batch["text"], lower=True, separators=words.MARKS)
                found = [row for row, *_ in _find(shared.value, tokens, offsets, least_words)]
                clean.append(~np.isin(np.arange(batch.num_rows), found))
            return pa.array(np.concatenate(clean))

        return docs.where(is_clean(F.col(text).cast("string")))

    return reduce(against, item_blocks(benchmark, least_words, items_at_once, item_id, item_text), docs)
