"""Token ids of whole documents, packed into rows of one length for training.

Every task tokenizes its own rows and packs them in bins of documents, so no
row leaves its task and a lost task is simply run again.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm import words

# How the vocabulary's makers split text into pieces before merging bytes.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
SPLIT_PATTERN = PIECES + r"|\s+(?!\S)|\s+"
# The same for texts without runs of white space, and faster for having no look-ahead.
SINGLE_SPACE_PATTERN = PIECES + r"|\s"

SCHEMA = (
    "sequence_id string, doc_ids array<bigint>, parts array<int>, cu_seqlens array<int>, "
    "input_ids binary, position_ids binary"
)

_RUN_OF_SPACES = re.compile(r"\s\s")


class Encoder:
    """Byte-pair ids of texts, for vocabularies whose ids fit 16 bits."""

    def __init__(self, ranks_file: str):
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        if len(ranks) >= 1 << 16:
            raise ValueError("ids of this vocabulary do not fit 16 bits")
        self.end_of_text = len(ranks)
        self._bpe = tiktoken.Encoding("any", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._single = tiktoken.Encoding("single", pat_str=SINGLE_SPACE_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        return (self._bpe if _RUN_OF_SPACES.search(text) else self._single).encode_ordinary(text)

    def decode(self, ids: np.ndarray) -> str:
        return self._bpe.decode([int(i) for i in ids if i != self.end_of_text])


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of every item: longest first, each into the fullest bin that still has room.

    A segment tree over free capacities, holding how many open bins have each,
    finds the smallest sufficient one in a logarithmic number of steps.
    """
    width = 1 << int(capacity).bit_length()
    tree = [0] * (2 * width)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(free: int, change: int) -> None:
        node = free + width
        while node:
            tree[node] += change
            node >>= 1

    def smallest_from(free: int) -> int:
        """The smallest capacity of at least ``free`` that an open bin has, or -1."""
        node = free + width
        if tree[node]:
            return free
        while node > 1:
            if not node & 1 and tree[node + 1]:
                node += 1
                while node < width:
                    node = 2 * node if tree[2 * node] else 2 * node + 1
                return node - width
            node >>= 1
        return -1

    out, bins = np.zeros(len(sizes), dtype=np.int64), 0
    for item in np.argsort(-sizes, kind="stable"):
        size = int(sizes[item])
        free = smallest_from(size)
        if free < 0:
            free, at, bins = capacity, bins, bins + 1
        else:
            at = open_bins[free].pop()
            add(free, -1)
        out[item] = at
        if free > size:
            open_bins[free - size].append(at)
            add(free - size, 1)
    return out


def _pack(pieces: list[tuple[int | None, int, np.ndarray]], length: int, padding: int, name: str) -> pa.RecordBatch:
    """One row of ids for each bin; ids after the last segment are padding."""
    sizes = np.array([len(ids) for _, _, ids in pieces])
    bins = best_fit_decreasing(sizes, length)
    order = np.argsort(bins, kind="stable")
    rows: dict[str, list] = {k: [] for k in ("sequence_id", "doc_ids", "parts", "cu_seqlens", "input_ids", "position_ids")}
    for number, members in enumerate(np.split(order, np.flatnonzero(np.diff(bins[order])) + 1)):
        ends = np.cumsum(sizes[members])
        ids = np.full(length, padding, dtype="<u2")
        ids[: ends[-1]] = np.concatenate([pieces[i][2] for i in members])
        positions = np.zeros(length, dtype="<u2")
        positions[: ends[-1]] = np.arange(ends[-1]) - np.repeat(ends - sizes[members], sizes[members])
        rows["sequence_id"].append(f"{name}-{number}")
        rows["doc_ids"].append([pieces[i][0] for i in members])
        rows["parts"].append([pieces[i][1] for i in members])
        rows["cu_seqlens"].append([0, *ends.tolist()])
        rows["input_ids"].append(ids.tobytes())
        rows["position_ids"].append(positions.tobytes())
    types = [pa.string(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(rows.values(), types, strict=True)], names=list(rows))


def packed_tokens(
    docs: DataFrame,
    ranks_file: str | None = None,
    length: int = 2048,
    bin_tokens: int = 1 << 21,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Rows of ``length`` token ids that together hold every document once.

    A document is its ids and one end-of-text id.  Documents longer than a row
    are cut into parts 0, 1, … whose ids in order give the document again.
    ``cu_seqlens`` holds where each segment starts and the last one ends,
    ``doc_ids`` and ``parts`` say what it is, and ``position_ids`` restart at 0
    with each segment.  Both id columns hold ``length`` little-endian 16-bit
    numbers; what follows the last segment is padding with the end-of-text id.

    Every task packs about ``bin_tokens`` tokens at a time, which bounds its
    memory.  NULL and empty texts give a segment of the end-of-text id alone; a
    NULL id stays NULL; repeated rows are packed as often as they occur; an
    empty table gives no rows.  ``ranks_file`` is a byte-pair vocabulary of fewer
    than 65,536 ids, by default ``byte_bpe_50k.tiktoken`` in TOKENIZER_DIR.
    """
    if not 0 < length < 1 << 16:
        raise ValueError("length must be between 1 and 65535")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = Encoder(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
        task, packed, pieces, held = TaskContext.get().partitionId(), 0, [], 0
        for batch in words.slices(batches, "text", 1 << 21):
            for key, value in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                ids = np.array([*encoder.encode(value or ""), encoder.end_of_text], dtype="<u2")
                for part in range(0, len(ids), length):
                    pieces.append((key, part // length, ids[part : part + length]))
                held += len(ids)
                if held >= bin_tokens:
                    yield _pack(pieces, length, encoder.end_of_text, f"{task}-{packed}")
                    packed, pieces, held = packed + 1, [], 0
        if pieces:
            yield _pack(pieces, length, encoder.end_of_text, f"{task}-{packed}")

    narrow = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return narrow.mapInArrow(run, SCHEMA)
