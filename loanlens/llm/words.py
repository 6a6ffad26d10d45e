"""Word and word-window hashes of whole Arrow text columns, computed with numpy.

A word is a run of bytes other than the separators: by default space and the
control characters 9 to 13, so UTF-8 letters of any script count.  Hashes are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute

# Bytes hashed at a time; bounds the memory of the 8-byte arrays below.
BLOCK_BYTES = 1 << 19

_U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
# Everything in ASCII but letters and digits.
MARKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 output bits."""
    h = (h ^ (h >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U64(27))) * _U64(0x94D049BB133111EB)
    return h ^ (h >> _U64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=_U64) * _U64(0xD1342543DE82EF95))
_LOWERED_VALUES = _BYTE_VALUES.copy()
_LOWERED_VALUES[65:91] = _BYTE_VALUES[97:123]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=_U64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_BASE, 1)
_INVERSE_POWERS = _powers(_BASE_INVERSE, 1)


def _ensure_powers(n: int) -> None:
    global _POWERS, _INVERSE_POWERS
    if len(_POWERS) < n:
        n = max(n, BLOCK_BYTES + 4096)
        _POWERS, _INVERSE_POWERS = _powers(_BASE, n), _powers(_BASE_INVERSE, n)


def word_hashes(texts: pa.Array, lower: bool = False, separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each row's words begin (one more entry than rows).

    NULL and blank texts have no words.  With ``lower``, A-Z hash like a-z.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[0] == offsets[-1]:
        return np.zeros(0, dtype=_U64), np.zeros(len(texts) + 1, dtype=np.int64)
    raw = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]]
    edges = offsets - offsets[0]
    inside = ~separators[raw]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = edges[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(raw))]
    starts[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    values = _LOWERED_VALUES if lower else _BYTE_VALUES
    out = np.empty(len(starts), dtype=_U64)
    first = 0
    while first < len(starts):
        at = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, at + BLOCK_BYTES, side="right")))
        n = int(ends[last - 1] - at)
        _ensure_powers(n + 1)
        sums = np.zeros(n + 1, dtype=_U64)
        np.cumsum(values[raw[at : at + n]] * _POWERS[:n], out=sums[1:])
        a, b = starts[first:last] - at, ends[first:last] - at
        out[first:last] = (sums[b] - sums[a]) * _INVERSE_POWERS[a]
        first = last
    return mix(out), np.searchsorted(starts, edges)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of ``width`` consecutive words from every place; the last ``width - 1`` places have none."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=_U64)
    total = np.zeros(n, dtype=_U64)
    for k in range(width):
        total = total * _U64(_BASE) + words[k : k + n]
    return mix(total)


def rows_of(offsets: np.ndarray) -> np.ndarray:
    """The row number of every word."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``most_bytes`` of text, or of one row."""
    for batch in batches:
        sizes = np.cumsum(np.asarray(pa.compute.binary_length(batch[column]).fill_null(0), dtype=np.int64) + 64)
        first = 0
        while first < len(sizes):
            begun = sizes[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(sizes, begun + most_bytes, side="right")))
            yield batch.slice(first, last - first)
            first = last


def distinct_shingles(words: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of the distinct windows of ``width`` words in every row, sorted by both.

    A row with fewer words, but at least one, has its whole sequence as its only window.
    """
    lengths = np.diff(offsets)
    rows = rows_of(offsets)
    places = np.flatnonzero(np.arange(len(words)) + width <= offsets[1:][rows])
    hashes = window_hashes(words, width)[places] if len(places) else np.zeros(0, dtype=_U64)
    short = np.flatnonzero((lengths > 0) & (lengths < width))
    whole = [window_hashes(words[offsets[r] : offsets[r + 1]], int(lengths[r]))[0] + _U64(lengths[r]) for r in short]
    rows = np.concatenate([rows[places], short])
    hashes = np.concatenate([hashes, np.array(whole, dtype=_U64)])
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return rows[new], hashes[new]


def grouped(owners: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, pa.ListArray]:
    """Each run of equal owners once, and the list of its values."""
    starts = np.flatnonzero(np.concatenate([[True], owners[1:] != owners[:-1]])) if len(owners) else np.zeros(0, dtype=np.int64)
    offsets = pa.array(np.append(starts, len(owners)), pa.int32())
    return owners[starts], pa.ListArray.from_arrays(offsets, pa.array(values, pa.int64()))


def first_holders(owners: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For every entry, the smallest owner that has its value here."""
    order = np.lexsort((owners, values))
    starts = np.ones(len(order), dtype=bool)
    starts[1:] = values[order][1:] != values[order][:-1]
    first = np.empty(len(order), dtype=np.int64)
    first[order] = owners[order][starts][np.cumsum(starts) - 1]
    return first


def with_known(keys: np.ndarray, owners: pa.Array, known_owners: np.ndarray, known: pa.ListArray, names: list[str], **more: np.ndarray) -> pa.RecordBatch:
    """Rows to be matched by key, then one row per owner with the list of what is known of it already."""
    n, m = len(keys), len(known)
    columns = [pa.concat_arrays([pa.array(keys, pa.int64()), pa.array(known_owners, pa.int64())])]
    columns.append(pa.concat_arrays([owners.cast(pa.int64()), pa.array(known_owners, pa.int64())]))
    columns += [pa.concat_arrays([pa.array(v, pa.int64()), pa.nulls(m, pa.int64())]) for v in more.values()]
    columns.append(pa.concat_arrays([pa.nulls(n, pa.list_(pa.int64())), known.cast(pa.list_(pa.int64()))]))
    return pa.RecordBatch.from_arrays(columns, names=names)
