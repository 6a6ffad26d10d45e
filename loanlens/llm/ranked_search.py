"""The best documents for each of a list of questions, ranked by the terms they share.

A term's weight falls with the documents that hold it, and its score in a
document rises with its occurrences there and falls with the document's length.
Documents are looked at some at a time: those with the same of a question's
terms form a group with a mask of them, and groups are scored from the greatest
score that their mask allows downwards, until no other group can do better than
what was found before.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens import scratch
from loanlens.llm import words

# Questions that tasks hold at once, and the bytes of their texts.
ITEMS_AT_ONCE = 20_000
ITEM_BYTES = 4_000_000

# Weights and shares of a term's score are whole numbers of thousandths and millionths.
WEIGHT_UNIT = 1000
SHARE_UNIT = 1_000_000_000

# How much of a document's length counts, in percent, and how fast repeated terms lose value, in eighths.
LENGTH_PERCENT = 75
SATURATION = 8


@dataclass
class Questions:
    """Questions as places in a sorted list of term hashes, with how often each term occurs in them."""

    item_ids: list[int | None]
    vocabulary: np.ndarray
    terms: list[tuple[np.ndarray, np.ndarray]]
    first: int


@dataclass
class Corpus:
    """What the whole corpus says about documents and about each term of the vocabulary."""

    documents: int
    terms: int
    weights: np.ndarray


def _question_blocks(items: DataFrame, item_id: str, text: str) -> Iterator[Questions]:
    """The distinct questions in blocks that fit a task's memory."""
    value = F.col(text).cast("string")
    found = items.select(F.col(item_id).cast("bigint").alias("item_id"), value.alias("text")).where("text IS NOT NULL").distinct()
    ids, texts, held, first = [], [], 0, 0

    def block() -> Questions:
        tokens, offsets = words.word_hashes(pa.array(texts, pa.string()), lower=True, separators=words.MARKS)
        vocabulary, at = np.unique(tokens, return_inverse=True)
        parts = [np.unique(at[a:b], return_counts=True) for a, b in zip(offsets, offsets[1:], strict=False)]
        return Questions(ids, vocabulary, parts, first)

    for row in found.toLocalIterator():
        if texts and (len(texts) >= ITEMS_AT_ONCE or held >= ITEM_BYTES):
            yield block()
            first, ids, texts, held = first + len(ids), [], [], 0
        ids.append(row["item_id"])
        texts.append(row["text"])
        held += len(row["text"])
    if texts:
        yield block()


def _known_terms(batch: pa.RecordBatch, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Terms of every row, and the pairs of vocabulary term and row that occur, in order, with their occurrences.

    A pair is one number: the term's place in the vocabulary times the rows, plus the row.
    """
    tokens, offsets = words.word_hashes(batch["text"], lower=True, separators=words.MARKS)
    at = np.minimum(np.searchsorted(vocabulary, tokens), len(vocabulary) - 1)
    known = vocabulary[at] == tokens
    pairs, counts = np.unique(at[known] * batch.num_rows + words.rows_of(offsets)[known], return_counts=True)
    return np.diff(offsets), pairs, counts


def corpus_counts(docs: DataFrame, vocabulary: np.ndarray) -> Corpus:
    """Counts over all documents: those with a term, all terms, and the documents that hold each term."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        totals = np.zeros(len(vocabulary) + 2, dtype=np.int64)
        for batch in words.slices(batches, "text"):
            sizes, pairs, _ = _known_terms(batch, vocabulary)
            totals[:-2] += np.bincount(pairs // batch.num_rows, minlength=len(vocabulary))
            totals[-2:] += np.count_nonzero(sizes), sizes.sum()
        met = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(met, pa.int64()), pa.array(totals[met])], names=["term", "n"])

    totals = np.zeros(len(vocabulary) + 2, dtype=np.int64)
    for row in docs.mapInArrow(run, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).collect():
        totals[row["term"]] = row["n"]
    shared.unpersist()
    documents, terms = int(totals[-2]), int(totals[-1])
    weights = [math.floor(WEIGHT_UNIT * math.log((2 * documents + 2) / (2 * held + 1))) for held in totals[:-2].tolist()]
    return Corpus(documents, terms, np.array(weights, dtype=np.int64))


class _Scorer:
    """Scores of the documents of one batch for any question."""

    def __init__(self, batch: pa.RecordBatch, questions: Questions, corpus: Corpus):
        sizes, self.pairs, counts = _known_terms(batch, questions.vocabulary)
        self.rows = batch.num_rows
        relative = 100 - LENGTH_PERCENT + LENGTH_PERCENT * sizes * corpus.documents // max(corpus.terms, 1)
        terms, rows = self.pairs // self.rows, self.pairs % self.rows
        self.values = corpus.weights[terms] * (SHARE_UNIT * counts // (1000 * counts + SATURATION * relative[rows]))
        self.bounds = np.searchsorted(self.pairs, np.arange(len(questions.vocabulary) + 1) * self.rows)
        self.most = np.zeros(len(questions.vocabulary), dtype=np.int64)
        np.maximum.at(self.most, terms, self.values)

    def groups(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The rows that hold any of the terms, the number of each one's group, and the mask of terms of each group."""
        masks = np.zeros((self.rows, -(-len(terms) // 64)), dtype=np.uint64)
        for k, term in enumerate(terms.tolist()):
            masks[self.pairs[self.bounds[term] : self.bounds[term + 1]] - term * self.rows, k // 64] |= np.uint64(1 << k % 64)
        rows = np.flatnonzero(masks.any(axis=1))
        keys = masks[rows, 0] if masks.shape[1] == 1 else masks[rows].view(f"V{8 * masks.shape[1]}")[:, 0]
        _, first, group = np.unique(keys, return_index=True, return_inverse=True)
        held = np.unpackbits(masks[rows[first]].view(np.uint8), axis=1, bitorder="little")[:, : len(terms)]
        return rows, group, held

    def scores(self, rows: np.ndarray, terms: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        wanted = terms[None, :] * self.rows + rows[:, None]
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.values[at], 0) @ repeats

    def best(self, terms: np.ndarray, repeats: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores that hold the ``k`` best of at least ``least``, ties included."""
        rows, group, held = self.groups(terms)
        limits = held @ (self.most[terms] * repeats)
        order = np.argsort(-limits, kind="stable")
        by_group = np.argsort(group, kind="stable")
        ends = np.cumsum(np.bincount(group, minlength=len(limits)))
        starts = ends - np.bincount(group, minlength=len(limits))
        found, scores, done, step = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)], 0, 4
        while done < len(order) and limits[order[done]] >= max(least, 1):
            chosen = order[done : done + step]
            chosen = chosen[limits[chosen] >= least]
            found.append(rows[np.concatenate([by_group[starts[g] : ends[g]] for g in chosen])])
            scores.append(self.scores(found[-1], terms, repeats))
            met = np.concatenate(scores)
            if len(met) >= k:
                least = max(least, int(np.partition(met, len(met) - k)[len(met) - k]))
            done, step = done + step, 2 * step
        found, met = np.concatenate(found), np.concatenate(scores)
        keep = met >= max(least, 1)
        return found[keep], met[keep]


def ranked_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item: item_id, rank (from 1), doc_id, score.

    Terms are runs of letters and digits in whole texts, A-Z like a-z.  Equal
    scores rank by doc_id.  Items that occur twice with the same text are one;
    items that share an id only are ranked each.  NULL texts have no terms, rows
    with a NULL doc_id take no part, repeated documents rank each.  Items go to
    the tasks in blocks of bounded size, each over all documents.
    """
    spark = docs.sparkSession
    narrow = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("string").alias("text")).where("doc_id IS NOT NULL")
    folder = scratch.new_folder(spark, "ranked-documents")
    schema = "item bigint, item_id bigint, doc_id bigint, score bigint"
    spark.createDataFrame([], schema).write.parquet(folder)

    for questions in _question_blocks(items, item_id, item_text):
        if not len(questions.vocabulary):
            continue
        shared = spark.sparkContext.broadcast((questions, corpus_counts(narrow, questions.vocabulary)))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            questions, corpus = shared.value
            best = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))] * len(questions.terms)
            for batch in words.slices(batches, "text"):
                scorer, ids = _Scorer(batch, questions, corpus), np.asarray(batch["doc_id"])
                for i, (terms, repeats) in enumerate(questions.terms):
                    if not len(scorer.pairs) or not len(terms):
                        continue
                    held, scores = best[i]
                    rows, more = scorer.best(terms, repeats, k, int(scores[-1]) if len(scores) == k else 1)
                    if len(rows):
                        held, scores = np.concatenate([held, ids[rows]]), np.concatenate([scores, more])
                        order = np.lexsort((held, -scores))[:k]
                        best[i] = held[order], scores[order]
            sizes = [len(held) for held, _ in best]
            item = np.repeat(np.arange(len(best)), sizes)
            columns = [pa.array(item + questions.first), pa.array(questions.item_ids, pa.int64()).take(pa.array(item))]
            columns += [pa.array(np.concatenate([b[n] for b in best])) for n in (0, 1)]
            yield pa.RecordBatch.from_arrays(columns, names=["item", "item_id", "doc_id", "score"])

        narrow.mapInArrow(run, schema).write.mode("append").parquet(folder)
        shared.unpersist()

    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = spark.read.schema(schema).parquet(folder).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")
