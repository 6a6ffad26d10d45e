"""Language of texts by unigram models over a fixed vocabulary of word pieces.

A word's probability in a language is the sum over all ways to cut it into
pieces of the vocabulary, each cut weighing the product of its pieces'
probabilities; a text's is the product over its words.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm import words

UNDETERMINED = "und"

# Words of at most this many letters, word start included, are scored together with those as long.
SHORT = 24

# Longer words are scored so many at a time, and their pieces looked up for so many letters at a time.
LONG_WORDS = 1000
LONG_LETTERS = 256

# Words whose scores a task remembers at a time.
MOST_WORDS = 300_000

_WORD_START = "▁"


@dataclass
class PieceModel:
    """Per-language log priors and probabilities of the pieces, looked up by hash."""

    languages: list[str]
    log_priors: np.ndarray
    piece_hashes: np.ndarray
    probabilities: np.ndarray
    longest: int
    unknown: float = 1e-8


def _letters(word: str) -> str:
    word = word.lower()
    return word if word.isalpha() else "".join(filter(str.isalpha, word))


def _append_letter(total: np.ndarray, letter: np.ndarray) -> np.ndarray:
    return total * np.uint64(0x9E3779B97F4A7C15) + letter + np.uint64(1)


def _hash_codes(codes: np.ndarray) -> np.ndarray:
    total = np.zeros(len(codes), dtype=np.uint64)
    for k in range(codes.shape[1]):
        total = _append_letter(total, codes[:, k])
    return words.mix(total)


def _codes(texts: list[str], length: int) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le"), dtype="<u4").reshape(-1, length).astype(np.uint64)


def _vocabulary(model_file: str) -> list[str]:
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
    return ["" if any(f(i) for f in special) else model.id_to_piece(i) for i in range(model.get_piece_size())]


def _default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def train(
    docs: DataFrame,
    docs_per_language: int = 2000,
    model_file: str | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
) -> PieceModel:
    """Piece probabilities of every language in ``lang``, from about ``docs_per_language`` documents each.

    The sample is drawn by a hash of ``doc_id``, so reruns learn the same model.
    Tasks count pieces; only one number per language and piece reaches the
    driver.  Rows without text or language teach nothing.
    """
    model_file = model_file or _default_model()
    labelled = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    pieces = _vocabulary(model_file)
    counts = np.zeros((len(pieces), len(languages)))
    if languages:
        drawn = (F.xxhash64("id", F.lit("language sample")).bitwiseAND(F.lit((1 << 40) - 1)) / F.lit(float(1 << 40)))
        share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, docs_per_language / sizes[k]))])
        sample = labelled.where(drawn < share[F.col("lang")]).select("lang", "text")

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=model_file)
            seen: dict[str, Counter] = {}
            for batch in batches:
                for language, value in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
                    of_language = seen.setdefault(language, Counter())
                    for ids in model.encode([_letters(w) for w in value.split()], num_threads=1):
                        of_language.update(ids)
            for language, found in seen.items():
                yield pa.RecordBatch.from_pydict({"lang": [language] * len(found), "piece": list(found), "n": list(found.values())})

        found = sample.mapInArrow(count, "lang string, piece bigint, n bigint").groupBy("lang", "piece").agg(F.sum("n").alias("n"))
        for row in found.toLocalIterator():
            counts[row["piece"], languages.index(row["lang"])] = row["n"]
    usable = np.array([bool(p) for p in pieces])
    smoothed = (counts + 0.1) * usable[:, None]
    probabilities = smoothed / smoothed.sum(axis=0, keepdims=True)
    hashes = np.zeros(len(pieces), dtype=np.uint64)
    by_length: dict[int, list[int]] = {}
    for i, piece in enumerate(pieces):
        if piece:
            by_length.setdefault(len(piece), []).append(i)
    for length, ids in by_length.items():
        hashes[ids] = _hash_codes(_codes([pieces[i] for i in ids], length))
    order = np.flatnonzero(usable)[np.argsort(hashes[usable])]
    priors = np.log(np.array([sizes[k] for k in languages], dtype=float) / max(1, sum(sizes.values())))
    return PieceModel(languages, priors, hashes[order], probabilities[order], max(by_length, default=1))


def _find_pieces(model: PieceModel, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash, where the model's pieces would hold it, and whether they do."""
    at = np.minimum(np.searchsorted(model.piece_hashes, hashes), len(model.piece_hashes) - 1)
    return at, model.piece_hashes[at] == hashes


def _long_scores(model: PieceModel, texts: list[str]) -> np.ndarray:
    """Log probabilities of words of any length, the longest word first.

    Only the forward values that a piece can still reach are kept, divided by the
    latest one now and then, so that they don't vanish.
    """
    longest = model.longest
    lengths = np.array([len(t) for t in texts])
    padded = ["\0" * (longest - 1) + t for t in texts]
    no_piece = len(model.probabilities)
    probabilities = np.vstack([model.probabilities, np.zeros(len(model.languages))])
    # recent[-k]: probability of all letters but the last k - 1, over all their segmentations.
    recent = np.zeros((longest, len(texts), len(model.languages)))
    recent[-1] = 1
    logs = np.zeros(recent.shape[1:])
    for first in range(0, int(lengths[0]), LONG_LETTERS):
        width = longest - 1 + min(LONG_LETTERS, int(lengths[0]) - first)
        going = int((lengths > first).sum())
        codes = _codes([t[first : first + width].ljust(width, "\0") for t in padded[:going]], width)
        # pieces[-k]: for every letter of the block, the piece of k letters that ends there.
        pieces = np.full((longest, going, width - longest + 1), no_piece, dtype=np.int32)
        totals = np.zeros((going, width), dtype=np.uint64)
        for k in range(1, longest + 1):
            totals = _append_letter(totals[:, : width - k + 1], codes[:, k - 1 :])
            at, hit = _find_pieces(model, words.mix(totals[:, longest - k :]))
            pieces[-k][hit] = at[hit]
        for letter in range(pieces.shape[2]):
            n = int((lengths > first + letter).sum())
            total = recent[-1, :n] * model.unknown + (recent[:, :n] * probabilities[pieces[:, :n, letter]]).sum(axis=0)
            recent[:-1, :n] = recent[1:, :n]
            recent[-1, :n] = total
            if letter % 8 == 7:
                logs[:n] += np.log(total)
                recent[:, :n] /= total
    return logs + np.log(recent[-1])


def word_scores(model: PieceModel, texts: list[str]) -> np.ndarray:
    """Log probability of every word in every language; words without letters score 0."""
    out = np.zeros((len(texts), len(model.languages)))
    groups: dict[int, tuple[list[int], list[str]]] = {}
    long = []
    for i, word in enumerate(texts):
        letters = _letters(word)
        if len(letters) >= SHORT:
            long.append((i, _WORD_START + letters))
        elif letters:
            rows, same = groups.setdefault(len(letters) + 1, ([], []))
            rows.append(i)
            same.append(_WORD_START + letters)
    for length, (rows, same) in groups.items():
        codes = _codes(same, length)
        # forward[k]: probability of the first k letters over all their segmentations.
        forward = [np.ones((len(rows), len(model.languages)))]
        # pieces[k]: the letters from k up to the current end, not yet mixed into a hash.
        pieces = np.zeros((length, len(rows)), dtype=np.uint64)
        for end in range(1, length + 1):
            total = forward[end - 1] * model.unknown
            for start in range(max(0, end - model.longest), end):
                pieces[start] = _append_letter(pieces[start], codes[:, end - 1])
                at, found = _find_pieces(model, words.mix(pieces[start]))
                hit = np.flatnonzero(found)
                total[hit] += forward[start][hit] * model.probabilities[at[hit]]
            forward.append(total)
        out[rows] = np.log(forward[length])
    long.sort(key=lambda x: -len(x[1]))
    for k in range(0, len(long), LONG_WORDS):
        rows, same = zip(*long[k : k + LONG_WORDS], strict=True)
        out[list(rows)] = _long_scores(model, list(same))
    return out


def predict(docs: DataFrame, model: PieceModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The most probable language of every whole text: doc_id, lang_pred and its posterior probability, score.

    Texts that are NULL or have no letter, and all texts if the model knows no
    language, are ``und`` with score 0.  Repeated rows repeat; NULL ids stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        known: dict[str, int] = {}
        scores = np.zeros((0, len(model.languages)))
        for batch in words.slices(batches, "text", 1 << 21):
            split = [(value or "").split() for value in batch["text"].to_pylist()]
            new = list(set().union(*split) - known.keys())
            if len(known) + len(new) > MOST_WORDS:
                known, new = {}, list(set().union(*split))
                scores = scores[:0]
            known.update(zip(new, range(len(scores), len(scores) + len(new)), strict=True))
            scores = np.concatenate([scores, word_scores(model, new)])
            labels, certainty = [], []
            for row in split:
                total = scores[np.fromiter(map(known.__getitem__, row), dtype=np.int64, count=len(row))].sum(axis=0)
                if total.any():
                    total += model.log_priors
                    labels.append(model.languages[int(np.argmax(total))])
                    certainty.append(float(1 / np.exp(total - total.max()).sum()))
                else:
                    labels.append(UNDETERMINED)
                    certainty.append(0.0)
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch["doc_id"], "lang_pred": pa.array(labels, pa.string()), "score": pa.array(certainty, pa.float64())}
            )

    narrow = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return narrow.mapInArrow(run, "doc_id bigint, lang_pred string, score double")
