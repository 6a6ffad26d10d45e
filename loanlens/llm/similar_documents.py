"""Groups of documents that share most of their five-word shingles, found exactly.

Two sets of shingles that are alike enough share some of their rarest shingles
(a prefix), and nearly all shingles of either occur in another document too.
The second fact leaves few sets to look at; the first finds their partners.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loanlens import scratch
from loanlens.llm import words
from loanlens.operators.components import connected_components

# Shingles are compared by 48 bits of their hashes: chance agreement within a pair of sets is negligible.
_TOKEN_SHIFT = np.uint64(16)

# Sets compared with each other in one task, and their shingles.
BLOCK_SETS = 700
BLOCK_TOKENS = 1_000_000

# Tables of links and groups are read by one task for so many rows, but by some at least.
ROWS_AT_ONCE = 250_000
LEAST_TASKS = 8

# Lists of at most this many ids are sent to every task; longer ones are joined by shuffle.
BROADCAST_IDS = 2_000_000


def _kept(table: DataFrame) -> DataFrame:
    """The table from the checkpoint folder, in no more parts than its rows need: each part leaves files in every shuffle."""
    table = table.checkpoint()
    return table.coalesce(max(LEAST_TASKS, math.ceil(table.count() / ROWS_AT_ONCE)))


def _shingle_sets(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row and token of every distinct shingle, and size and id of every row's set; equal sets have equal ids."""
    tokens, offsets = words.word_hashes(batch["text"], lower=True)
    rows, shingles = words.distinct_shingles(tokens, offsets, width)
    sizes = np.bincount(rows, minlength=batch.num_rows)
    sums = np.zeros(batch.num_rows, dtype=np.uint64)
    np.add.at(sums, rows, words.mix(shingles))
    return rows, (shingles >> _TOKEN_SHIFT).view(np.int64), sizes, words.mix(sums + sizes.astype(np.uint64)).view(np.int64)


def document_sets(docs: DataFrame, width: int) -> DataFrame:
    """Size and id of every document's shingle set: doc_id, n, set; a document without words has no set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text"):
            _, _, sizes, ids = _shingle_sets(batch, width)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(ids, pa.int64(), mask=sizes == 0)], names=["doc_id", "n", "set"]
            )

    return docs.mapInArrow(run, "doc_id bigint, n bigint, set bigint")


def _least_common(size: Column, percent: int) -> Column:
    """Shingles that a set of this size has in common with any set that is alike enough."""
    return F.floor((size * percent + 99) / 100)


def lonely_shingles(docs: DataFrame, width: int, sampled: int) -> DataFrame:
    """How many of each set's sampled shingles no other set has: set, lonely.

    Sampled are shingles whose hash has a remainder below ``sampled`` by 64, the
    same ones in every set.  Tasks look at some documents at a time; a shingle
    found in several sets there is known to be shared, and one notice of it is
    sent on, so that a shingle of a third of all documents gives few rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text"):
            rows, tokens, _, ids = _shingle_sets(batch, width)
            _, first = np.unique(ids, return_index=True)
            keep = np.isin(rows, first) & ((tokens & 63) < sampled)
            sets, tokens = ids[rows[keep]], tokens[keep]
            distinct, at, counts = np.unique(tokens, return_inverse=True, return_counts=True)
            alone, notices = counts[at] == 1, distinct[counts > 1]
            owners = pa.concat_arrays([pa.array(sets[alone], pa.int64()), pa.nulls(len(notices), pa.int64())])
            yield pa.RecordBatch.from_arrays([owners, pa.array(np.concatenate([tokens[alone], notices]), pa.int64())], names=["set", "token"])

    same = Window.partitionBy("token")
    # A set met in several tasks sends the shingle as often; its rows count as one together.
    one_set = (F.min("set").over(same) == F.max("set").over(same)) & (F.count("*").over(same) == F.count("set").over(same))
    rows = docs.mapInArrow(run, "set bigint, token bigint").select("set", F.when(one_set, 1 / F.count("*").over(same)).alias("part"))
    return rows.where("part IS NOT NULL").groupBy("set").agg(F.sum("part").alias("lonely"))


def comparable_sets(docs: DataFrame, sizes: DataFrame, width: int, percent: int) -> DataFrame:
    """Sets that can be alike another one, with their shared shingles from rare to frequent: set, n, tokens, prefix.

    Such a set has at most ``100 - percent`` of 100 shingles to itself.  Half of
    all shingles (at 75 percent) show that for nearly all sets that are unlike any
    other; only the rest is looked at in full.
    """
    lonely = lonely_shingles(docs, width, min(64, -(-128 * (100 - percent) // 100)))
    spare = F.col("n") - _least_common(F.col("n"), percent)
    left = sizes.join(lonely, "set", "left").where(F.coalesce("lonely", F.lit(0.0)) < spare + 0.5)
    ids = left.select(F.col("first_id").alias("doc_id")).checkpoint()
    few = ids.count() <= BROADCAST_IDS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text"):
            rows, tokens, sizes, sets = _shingle_sets(batch, width)
            kept, lists = words.grouped(rows, tokens)
            yield pa.RecordBatch.from_arrays([pa.array(sets[kept]), pa.array(sizes[kept], pa.int64()), lists], names=["set", "n", "tokens"])

    again = docs.join(F.broadcast(ids) if few else ids, "doc_id", "left_semi").mapInArrow(run, "set bigint, n bigint, tokens array<bigint>")
    candidates = again.groupBy("set").agg(F.first("n").alias("n"), F.first("tokens").alias("tokens")).checkpoint()
    tokens = candidates.select("set", "n", F.explode("tokens").alias("token"))
    holders = tokens.groupBy("token").agg(F.count("*").alias("holders")).where("holders > 1")
    ranked = tokens.join(holders, "token").groupBy("set", "n").agg(F.sort_array(F.collect_list(F.struct("holders", "token"))).alias("ranked"))
    found = ranked.select("set", "n", F.transform("ranked", lambda x: x["token"]).alias("tokens"))
    found = found.where(F.size("tokens") >= _least_common(F.col("n"), percent))
    prefix = F.slice("tokens", F.lit(1), (F.size("tokens") - _least_common(F.col("n"), percent) + 1).cast("int"))
    return found.withColumn("prefix", prefix).checkpoint()


def _alike(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of sets that are alike enough."""
    one, other = (sets.select(F.col("set").alias(k), F.col("n").alias(f"n_{k}"), F.col("tokens").alias(f"tokens_{k}")) for k in "ab")
    common = F.size(F.array_intersect("tokens_a", "tokens_b"))
    sized = pairs.join(one.select("a", "n_a"), "a").join(other.select("b", "n_b"), "b").where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
    full = sized.select("a", "b").join(one, "a").join(other, "b").withColumn("common", common)
    return full.where(100 * F.col("common") >= percent * (F.col("n_a") + F.col("n_b") - F.col("common"))).select("a", "b")


def _links_in_block(table: pa.Table, percent: int) -> pa.Table:
    """Links between sets of different labels in one block, as few as join the same labels."""
    ids, labels, sizes = (np.asarray(table[k].combine_chunks()) for k in ("set", "label", "n"))
    tokens = table["tokens"].combine_chunks()
    rows = np.repeat(np.arange(len(ids)), np.diff(np.asarray(tokens.offsets)))
    distinct, columns, counts = np.unique(np.asarray(tokens.flatten()), return_inverse=True, return_counts=True)
    common = np.zeros((len(ids), len(ids)), dtype=np.float32)
    useful = np.flatnonzero(counts > 1)
    place = np.full(len(distinct), -1)
    place[useful] = np.arange(len(useful))
    columns = place[columns]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    for first in range(0, len(useful), 2048):
        part = slice(*np.searchsorted(columns, [first, first + 2048]))
        held = np.zeros((len(ids), 2048), dtype=np.float32)
        held[rows[part], columns[part] - first] = 1
        common += held @ held.T
    alike = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    found, joined = [], {label: label for label in labels.tolist()}

    def root(label: int) -> int:
        while joined[label] != label:
            joined[label] = label = joined[joined[label]]
        return label

    for i, j in np.argwhere(np.triu(alike & (labels[:, None] != labels[None, :]), 1)):
        a, b = root(int(labels[i])), root(int(labels[j]))
        if a != b:
            joined[a] = b
            found.append((int(ids[i]), int(ids[j])))
    return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([x for _, x in found], pa.int64())})


def set_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect exactly the sets that all pairs alike enough would connect.

    Sets with the same prefix and size form a group.  Groups that share a prefix
    shingle are candidates.  First every set is compared with the first group of
    each of its shingles, which joins most copies.  Where a shingle's sets are not
    all joined by then, they are compared pair by pair, in blocks of bounded size.
    """
    groups = sets.groupBy("prefix", "n").agg(F.min("set").alias("group"))
    members = sets.select("set", "n", "prefix").join(groups, ["prefix", "n"]).select("set", "group")
    members = _kept(members)
    tokens = members.where("set = group").select("set").join(sets, "set").select(F.col("set").alias("group"), F.explode("prefix").alias("token"))
    tokens = _kept(tokens.join(tokens.groupBy("token").agg(F.min("group").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "token"))
    near = tokens.where("group > first").select("group", F.col("first").alias("b")).distinct()
    pairs = members.join(near, "group").select(F.col("set").alias("a"), "b").unionByName(members.where("set > group").select(F.col("set").alias("a"), F.col("group").alias("b")))
    links = _kept(_alike(pairs, sets, percent))

    joined = connected_components(links)
    labelled = members.join(joined.withColumnRenamed("node", "set"), "set", "left").select("set", "group", F.coalesce("component", "set").alias("label"))
    labelled = _kept(labelled)
    by_group = labelled.groupBy("group").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    by_token = tokens.join(by_group, "group").groupBy("token").agg(F.min("low").alias("low"), F.max("high").alias("high")).where("low < high")
    unclear = tokens.join(by_token.select("token"), "token").select(F.col("group").alias("a"), F.col("first").alias("b"))
    clusters = connected_components(unclear).select(F.col("node").alias("group"), F.col("component").alias("cluster"))
    alone = by_group.where("low < high").select("group").join(clusters, "group", "left_anti").select("group", F.col("group").alias("cluster"))
    clustered = labelled.join(clusters.unionByName(alone), "group").join(sets.select("set", "n", "tokens"), "set")
    parts = clustered.groupBy("cluster").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum(F.size("tokens")) / BLOCK_TOKENS)).cast("int").alias("parts")
    )
    own = F.pmod(F.xxhash64("set"), F.col("parts")).cast("int")
    blocks = clustered.join(parts, "cluster").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    # One text for all three, so that the blocks of a cluster are dealt to different tasks.
    block = F.concat_ws("/", "cluster", F.least("own", "other"), F.greatest("own", "other")).alias("block")
    late = blocks.select(block, "set", "label", "n", "tokens").groupBy("block").applyInArrow(lambda table: _links_in_block(table, percent), "a bigint, b bigint")
    return links.unionByName(late.checkpoint())


def similar_documents(docs: DataFrame, percent: int = 75, shingle_words: int = 5, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with its group of similar ones: doc_id, n_shingles, component_id.

    A document's set holds its distinct runs of ``shingle_words`` words (A-Z in
    lower case), or its whole text if that is shorter.  Documents link if their
    sets have ``percent`` of all their shingles in common; ``component_id`` is the
    smallest id that links reach.  Documents without words link with nothing.
    Repeated rows repeat; rows with a NULL id link with nothing.
    """
    scratch.checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("string").alias("text"))
    of_document = document_sets(docs, shingle_words).withColumn("set", F.when(F.col("doc_id").isNotNull(), F.col("set"))).checkpoint()
    sizes = of_document.where("set IS NOT NULL").groupBy("set").agg(F.first("n").alias("n"), F.min("doc_id").alias("first_id"))
    sets = comparable_sets(docs.where("doc_id IS NOT NULL"), sizes, shingle_words, percent)
    joined = connected_components(set_links(sets, percent)).withColumnRenamed("node", "set")
    labelled = sizes.join(joined, "set", "left").select("set", "first_id", F.coalesce("component", "set").alias("component"))
    first_ids = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    answers = labelled.join(first_ids, "component").select("set", "component_id")
    return of_document.join(answers, "set", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("set").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )
