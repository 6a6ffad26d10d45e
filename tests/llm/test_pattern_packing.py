"""Packed pieces give back every document, fill sequences without gaps and waste little room."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from loanlens.llm import pattern_packing
from loanlens.llm.pattern_packing import pack_documents, plan_sequences

SCHEMA = "doc_id bigint, text string, ids string, part string"


def fewest_sequences(sizes: list[int], capacity: int) -> int:
    """By trying all ways to pack a few pieces."""
    best = len(sizes)

    def place(k: int, rooms: list[int]) -> None:
        nonlocal best
        if len(rooms) >= best:
            return
        if k == len(sizes):
            best = len(rooms)
            return
        for i in range(len(rooms)):
            if rooms[i] >= sizes[k]:
                place(k + 1, rooms[:i] + [rooms[i] - sizes[k]] + rooms[i + 1 :])
        place(k + 1, rooms + [capacity - sizes[k]])

    place(0, [])
    return best


def first_fit(sizes: list[int], capacity: int) -> int:
    """Sequences used when each piece, longest first, goes into the first with room."""
    rooms: list[int] = []
    for size in sizes:
        at = next((i for i, room in enumerate(rooms) if room >= size), len(rooms))
        rooms[at:] = [(rooms[at] if at < len(rooms) else capacity) - size, *rooms[at + 1 :]]
    return len(rooms)


def placed(histogram: np.ndarray) -> dict[int, list[tuple[int, int]]]:
    """(offset, length) of all pieces by sequence."""
    runs, sequences = plan_sequences(histogram).lookup(), {}
    for length in np.flatnonzero(histogram).tolist():
        for number in range(histogram[length]):
            at = np.flatnonzero((runs["length"] == length) & (runs["first"] <= number))[-1]
            each, within = runs["each"][at], number - runs["first"][at]
            sequences.setdefault(int(runs["sequence"][at] + within // each), []).append((int(runs["offset"][at] + within % each * length), length))
    return sequences


@pytest.mark.parametrize("seed", range(30))
def test_plan_places_every_piece_once(seed):
    draw = random.Random(seed)
    capacity = draw.choice([1, 2, 12, 30])
    histogram = np.array([0] + [draw.choice([0, 0, 1, 3, 60 if seed % 2 else 1]) for _ in range(capacity)])
    sequences = placed(histogram)
    for pieces in sequences.values():
        ends = [offset + length for offset, length in sorted(pieces)]
        assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= capacity
    sizes = np.repeat(np.arange(capacity + 1), histogram)
    longest_first = sorted(sizes.tolist(), reverse=True)
    assert len(sequences) <= 1.05 * first_fit(longest_first, capacity) + 1
    if len(sizes) <= 9:
        assert len(sequences) <= fewest_sequences(longest_first, capacity) + 1


def test_patterns_fill_a_histogram_made_of_them():
    histogram = np.zeros(101, dtype=np.int64)
    for pattern, copies in (((10, 20, 70), 900), ((45, 55), 500), ((30, 30, 40), 700), ((50, 50), 20), ((100,), 3)):
        for length in pattern:
            histogram[length] += copies
    assert plan_sequences(histogram).sequences <= 2123 + 2


@pytest.mark.parametrize("counts_at_once", [pattern_packing.BROADCAST_COUNTS, 0])
def test_documents_come_back(spark, monkeypatch, counts_at_once):
    monkeypatch.setattr(pattern_packing, "BROADCAST_COUNTS", counts_at_once)
    draw = random.Random(5)
    texts = [" ".join(draw.choice(["loan", "Año", "日本", "<|endoftext|>"[:5], "\n\n"]) for _ in range(draw.choice([1, 20, 300]))) for _ in range(150)]
    texts += [None, "", "x" * 60_000, "same text", "same text"]
    docs = [(n, t, None, None) for n, t in enumerate(texts)]
    rows = pack_documents(spark.createDataFrame(docs, SCHEMA).repartition(3), length=256).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    by_document, by_sequence = {}, {}
    for r in rows:
        by_document.setdefault(r["doc_id"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        assert len(r["ids"]) == 4 * r["length"]
    for key, text, *_ in docs:
        pieces = sorted(by_document[key], key=lambda r: r["piece"])
        ids = [int(i) for r in pieces for i in np.frombuffer(r["ids"], dtype="<u4")]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [r["start"] for r in pieces] == np.cumsum([0] + [r["length"] for r in pieces])[:-1].tolist()
        assert all(r["length"] == 256 for r in pieces[1:])
    for pieces in by_sequence.values():
        ends = np.cumsum([length for _, length in sorted(pieces)]).tolist()
        assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert pack_documents(spark.createDataFrame([], SCHEMA)).count() == 0
