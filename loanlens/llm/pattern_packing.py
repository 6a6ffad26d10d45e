"""Token ids of whole documents in as few sequences of one length as possible.

Only the histogram of lengths is planned with: how often each pattern of two or
three lengths that fill a sequence exactly should occur is fitted to it by
non-negative least squares, and what the rounded counts leave over is packed
into the best fitting rooms.  The plan has a few thousand entries however many
documents there are, and every piece finds its own place in it.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens import scratch
from loanlens.llm import words
from loanlens.llm.packing import Encoder

# Texts tokenized at a time, in bytes.
SLICE_BYTES = 1 << 21

# At most so many counts of lengths per task are sent to every task; more are joined by shuffle.
BROADCAST_COUNTS = 1_000_000

TOKENIZED = "doc_id bigint, piece int, start bigint, length int, ids binary, part int, nth bigint"


@dataclass
class Plan:
    """Where the pieces of every length go, as runs of pieces with neighbouring numbers.

    A run begins with piece number ``first`` of its ``length`` and fills sequences
    from ``sequence`` on, ``each`` pieces in every one from ``offset`` on.
    """

    left: np.ndarray
    sequences: int = 0
    runs: list[tuple[int, int, int, int, int]] = field(default_factory=list)
    _used: dict[int, int] = field(default_factory=lambda: defaultdict(int))

    def place(self, length: int, pieces: int, each: int, sequence: int, offset: int) -> None:
        self.runs.append((length, self._used[length], each, sequence, offset))
        self._used[length] += pieces
        self.left[length] -= pieces

    def lookup(self) -> dict[str, np.ndarray]:
        """The runs as columns, by length and first piece."""
        table = np.array(sorted(self.runs), dtype=np.int64).reshape(-1, 5)
        return dict(zip(("length", "first", "each", "sequence", "offset"), table.T, strict=True))


def full_patterns(present: np.ndarray) -> np.ndarray:
    """All pairs and triples of lengths in ``present`` (flags by length) that fill a sequence; pairs begin with 0."""
    capacity = len(present) - 1
    usable = present.copy()
    usable[0] = True
    small = np.flatnonzero(usable[: capacity // 3 + 1])
    found = []
    for a in small:
        b = np.arange(max(a, 1), (capacity - a) // 2 + 1)
        c = capacity - a - b
        fits = usable[b] & usable[c] & (c < capacity)
        found.append(np.stack([np.full(int(fits.sum()), a), b[fits], c[fits]], axis=1))
    return np.concatenate(found)


def fit_counts(histogram: np.ndarray, patterns: np.ndarray, sweeps: int = 2000) -> np.ndarray:
    """How often to use each pattern: non-negative counts whose lengths come closest to ``histogram``.

    Coordinate descent: each sweep solves for patterns without a length in
    common, those that gain most.  It ends when no count would change by half a
    copy, or after ``sweeps``; what is not fitted by then is packed otherwise.
    """
    counts = np.zeros(len(patterns))
    left = histogram.astype(float)
    left[0] = 0
    a, b, c = patterns.T
    # A length that occurs twice in a pattern counts four times in its squared norm, three times nine.
    norms = (a > 0) * (1 + 2 * (a == b) + 2 * (a == c)) + 2.0 + 2 * (b == c)
    for _ in range(sweeps if len(patterns) else 0):
        steps = np.maximum((left[a] + left[b] + left[c]) / norms, -counts)
        gains = np.abs(steps)
        likely = np.flatnonzero(gains >= max(0.5, 0.2 * gains.max()))
        if not len(likely):
            break
        taken, chosen = np.zeros(len(left), dtype=bool), []
        for p in likely[np.argsort(-gains[likely], kind="stable")[:4096]]:
            lengths = patterns[p]
            if not taken[lengths].any():
                taken[lengths[lengths > 0]] = True
                chosen.append(p)
        counts[chosen] += steps[chosen]
        for k in range(3):
            np.subtract.at(left, patterns[chosen, k], steps[chosen])
        left[0] = 0
    return counts


def plan_sequences(histogram: np.ndarray) -> Plan:
    """Places for all pieces, given how many there are of each length up to the capacity."""
    capacity = len(histogram) - 1
    plan = Plan(histogram.astype(np.int64).copy())
    if plan.left[capacity]:
        plan.sequences = int(plan.left[capacity])
        plan.place(capacity, plan.sequences, 1, 0, 0)
    patterns = full_patterns(plan.left > 0)
    counts = np.floor(fit_counts(plan.left, patterns)).astype(np.int64)
    for p in np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]:
        _use_pattern(plan, patterns[p], int(counts[p]))
    _pack_rest(plan, capacity)
    return plan


def _use_pattern(plan: Plan, pattern: np.ndarray, copies: int) -> None:
    """Fills up to ``copies`` sequences with the pattern, as far as its lengths last."""
    lengths, each = np.unique(pattern[pattern > 0], return_counts=True)
    copies, offset = int(min(copies, (plan.left[lengths] // each).min())), 0
    if copies:
        for length, n in zip(lengths.tolist(), each.tolist(), strict=True):
            plan.place(length, copies * n, n, plan.sequences, offset)
            offset += n * length
        plan.sequences += copies


def _pack_rest(plan: Plan, capacity: int) -> None:
    """Best fit, longest first, with all sequences of equal room and all pieces of equal length taken together."""
    rooms: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by free room: first sequence and number of sequences
    for length in range(capacity, 0, -1):
        while plan.left[length]:
            pieces = int(plan.left[length])
            room = min((r for r, spans in rooms.items() if spans and r >= length), default=capacity)
            each = room // length
            filled = max(1, pieces // each)
            if room in rooms and rooms[room]:
                sequence, n = rooms[room].pop()
                filled = min(filled, n)
                if n > filled:
                    rooms[room].append((sequence + filled, n - filled))
            else:
                sequence, plan.sequences = plan.sequences, plan.sequences + filled
            each = min(each, pieces)
            plan.place(length, filled * each, each, sequence, capacity - room)
            if room > each * length:
                rooms[room - each * length].append((sequence, filled))


def tokenized_pieces(docs: DataFrame, ranks_file: str, length: int, end_id: int) -> DataFrame:
    """The ids of all documents, cut where they exceed ``length``, numbered by length within each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, part = Encoder(ranks_file), TaskContext.get().partitionId()
        met = np.zeros(length + 1, dtype=np.int64)
        for batch in words.slices(batches, "text", SLICE_BYTES):
            rows: list[tuple] = []
            for key, value in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                ids = np.array([*encoder.encode(value or ""), end_id], dtype="<u4")
                cuts = [0, *range(len(ids) % length or length, len(ids) + 1, length)]
                rows += [(key, k, a, b - a, ids[a:b].tobytes()) for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
            sizes = np.array([r[3] for r in rows], dtype=np.int64)
            order = np.argsort(sizes, kind="stable")
            nth = np.empty(len(rows), dtype=np.int64)
            nth[order] = np.arange(len(rows)) - np.searchsorted(sizes[order], sizes[order]) + met[sizes[order]]
            met += np.bincount(sizes, minlength=length + 1)
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
            columns += [pa.array(np.full(len(rows), part), pa.int32()), pa.array(nth)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids", "part", "nth"])

    return docs.mapInArrow(run, TOKENIZED)


def pack_documents(
    docs: DataFrame,
    ranks_file: str | None = None,
    length: int = 2048,
    end_id: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Every piece of every document with its place: doc_id, piece, start, length, ids, sequence_id, offset.

    A document is its ids and one ``end_id``.  Only longer ones than ``length`` are
    cut: the first piece takes what is left over, all others are full.  ``start``
    counts the document's ids before the piece, ``ids`` holds its own as
    little-endian 32-bit numbers.  The pieces of a sequence stand side by side
    from offset 0 on and never exceed ``length``.

    NULL and empty texts are the ``end_id`` alone; a NULL id stays NULL; repeated
    rows are packed as often as they occur; an empty table gives no rows.  The ids
    are written once to the session's checkpoint folder, so that a lost task never
    changes the numbers that the plan relies on.  ``ranks_file`` is a byte-pair
    vocabulary, by default ``byte_bpe_50k.tiktoken`` in TOKENIZER_DIR.
    """
    spark = docs.sparkSession
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    narrow = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("string").alias("text"))
    folder = scratch.new_folder(spark, "token-pieces")
    # Ids hardly repeat, so a dictionary of them would only cost memory.
    tokenized_pieces(narrow, ranks_file, length, end_id).write.option("compression", "zstd").option("parquet.enable.dictionary", "false").parquet(folder)
    pieces = spark.read.schema(TOKENIZED).parquet(folder)

    counts = pieces.groupBy("part", "length").agg(F.count("*").alias("n")).checkpoint()
    histogram = np.zeros(length + 1, dtype=np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():
        histogram[row["length"]] = row["n"]
    runs = plan_sequences(histogram).lookup()

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        size, number = np.asarray(lengths).astype(np.int64), np.asarray(numbers)
        # Runs are sorted by length and first number: find the last one that begins at or before the piece.
        shift = 44
        at = np.searchsorted((runs["length"] << shift) + runs["first"], (size << shift) + number, side="right") - 1
        within = number - runs["first"][at]
        sequence = runs["sequence"][at] + within // runs["each"][at]
        offset = runs["offset"][at] + within % runs["each"][at] * size
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], names=["sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begun = counts.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")).checkpoint()
    if begun.count() <= BROADCAST_COUNTS:
        begun = F.broadcast(begun)
    placed = pieces.join(begun, ["part", "length"]).withColumn("place", place("length", F.col("before") + F.col("nth")))
    return placed.select("doc_id", "piece", "start", "length", "ids", "place.sequence_id", "place.offset")
