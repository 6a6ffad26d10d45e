"""Passages that stand in an earlier document too, removed word by word.

A passage that two documents share may begin at any place of either.  Short runs
of words are hashed only at the places of a difference cover: residues such that
any two places reach one of them together by the same shift.  So a shared passage
always has a run that both documents hash, and only what lies around shared runs
is compared in full.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loanlens import scratch
from loanlens.llm import words
from loanlens.llm.text_columns import WORD

# Any difference between two places, modulo 7, is one between two of these.
COVER_PERIOD = 7
COVER = (0, 1, 3)

# A place in a text with the text's hash above it, so that texts under one id keep theirs apart.
_PLACE_BITS = 32

# Runs only point at passages to compare, so 48 bits of their hashes are enough.
_RUN_SHIFT = np.uint64(16)


def _runs(tokens: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, place in the row and hash of every run of words that starts at a place of the cover."""
    rows = words.rows_of(offsets)
    places = np.arange(len(tokens)) - offsets[:-1][rows]
    chosen = np.flatnonzero(np.isin(places % COVER_PERIOD, COVER) & (np.arange(len(tokens)) + width <= offsets[1:][rows]))
    if not len(chosen):
        return chosen, chosen, np.zeros(0, dtype=np.int64)
    return rows[chosen], places[chosen], (words.window_hashes(tokens, width)[chosen] >> _RUN_SHIFT).view(np.int64)


def _known_key(ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    return words.mix(ids.view(np.uint64) * np.uint64(3) ^ values.view(np.uint64)).view(np.int64)


def shared_runs(texts: DataFrame, width: int) -> DataFrame:
    """Runs at cover places that several documents have: doc_id, runs (their hashes).

    Runs that several documents of a batch share are known at once, and one
    document stands for them in the shuffle, however many have them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text"):
            rows, _, hashes = _runs(*words.word_hashes(batch["text"]), width)
            ids = np.asarray(batch["doc_id"], dtype=np.int64)[rows]
            first = words.first_holders(ids, hashes)
            shared = np.isin(hashes, hashes[ids != first])
            # The first document's run travels on for all of them, so that other batches meet it.
            keys, owners = hashes[ids == first], pa.array(ids[ids == first])
            yield words.with_known(keys, owners, *words.grouped(ids[shared], hashes[shared]), names=["key", "doc_id", "known"])

    same = Window.partitionBy("key")
    several = F.min("doc_id").over(same) < F.max("doc_id").over(same)
    matched = texts.mapInArrow(run, "key bigint, doc_id bigint, known array<bigint>").select("*", several.alias("several"))
    run_of_row = F.when(F.col("known").isNull(), F.col("key"))
    return (
        matched.where("several OR known IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.collect_set(run_of_row).alias("matched"), F.flatten(F.collect_list("known")).alias("known"))
        .select("doc_id", F.array_union("matched", "known").alias("runs"))
    )


def repeated_windows(texts: DataFrame, runs: DataFrame, window: int, width: int) -> DataFrame:
    """Windows that also stand in a document with a smaller id: doc_id and two lists of where they start.

    Each entry is a place in the text below the text's ``version``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text"):
            batch = batch.filter(batch["runs"].is_valid())
            if not batch.num_rows:
                continue
            tokens, offsets = words.word_hashes(batch["text"])
            rows, places, hashes = _runs(tokens, offsets, width)
            shared_rows = np.repeat(np.arange(batch.num_rows), np.asarray(pa.compute.list_value_length(batch["runs"])))
            shared = _known_key(shared_rows, np.asarray(batch["runs"].flatten()))
            hit = np.isin(_known_key(rows, hashes), shared)
            # A window may be repeated only if a shared run lies within it.
            near = np.zeros(len(tokens) + 1, dtype=np.int64)
            at = offsets[:-1][rows[hit]] + places[hit]
            np.add.at(near, np.maximum(at - (window - width), offsets[:-1][rows[hit]]), 1)
            np.add.at(near, at + 1, -1)
            row_of = words.rows_of(offsets)
            starts = np.flatnonzero((np.cumsum(near)[:-1] > 0) & (np.arange(len(tokens)) + window <= offsets[1:][row_of]))
            if not len(starts):
                continue
            hashes = words.window_hashes(tokens, window)[starts].view(np.int64)
            ids = np.asarray(batch["doc_id"], dtype=np.int64)[row_of[starts]]
            places = starts - offsets[:-1][row_of[starts]] + (np.asarray(batch["version"])[row_of[starts]] << _PLACE_BITS)
            known = ids != words.first_holders(ids, hashes)
            yield words.with_known(
                hashes[~known], pa.array(ids[~known]), *words.grouped(ids[known], places[known]), names=["key", "doc_id", "place", "known"], place=places[~known]
            )

    found = texts.join(runs, "doc_id", "left").mapInArrow(run, "key bigint, doc_id bigint, place bigint, known array<bigint>")
    # What changes from row to row stands together and first, which compresses best in the shuffle.
    found = found.select("key", "place", "doc_id", "known")
    earlier = F.min("doc_id").over(Window.partitionBy("key")) < F.col("doc_id")
    return (
        found.withColumn("earlier", earlier)
        .where("earlier OR known IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.collect_list(F.when(F.col("known").isNull(), F.col("place"))).alias("places"), F.flatten(F.collect_list("known")).alias("known"))
    )


def without_repeats(docs: DataFrame, window: int = 13, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document without the words that windows of ``window`` words repeat from documents with smaller ids.

    Windows are judged on the input, whatever is removed around them.  Returns
    doc_id, n_words, n_removed and text, the kept words joined by single spaces.
    NULL, empty and short texts lose nothing; neither do rows with a NULL id,
    which also make no other row lose words; rows that repeat an id do not repeat
    one another, and each loses what its own text repeats from smaller ids.
    """
    width = window - COVER_PERIOD + 1
    if width < 3:
        raise ValueError("windows need at least 9 words")
    scratch.checkpoint_root(docs.sparkSession)
    narrow = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("string").alias("text"))
    texts = narrow.select("*", F.hash("text").cast("bigint").alias("version"))
    known = texts.where("doc_id IS NOT NULL")
    places = repeated_windows(texts, shared_runs(known, width), window, width)
    word = re.compile(WORD)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text"):
            sizes, removed, kept = [], [], []
            columns = (batch["text"].to_pylist(), batch["version"].to_pylist(), batch["places"], batch["known"])
            for value, version, places, known in zip(*columns, strict=True):
                found = word.findall(value or "")
                sizes.append(len(found))
                if places.is_valid:
                    keep = np.ones(len(found), dtype=bool)
                    starts = np.concatenate([np.asarray(places.values), np.asarray(known.values)]).astype(np.int64)
                    starts = starts[starts >> _PLACE_BITS == version] & ((1 << _PLACE_BITS) - 1)
                    for k in range(window):
                        keep[starts + k] = False
                    found = [w for w, k in zip(found, keep.tolist(), strict=True) if k]
                removed.append(sizes[-1] - len(found))
                kept.append(" ".join(found))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                names=["doc_id", "n_words", "n_removed", "text"],
            )

    return texts.join(places, "doc_id", "left").mapInArrow(run, "doc_id bigint, n_words bigint, n_removed bigint, text string")
