"""Word scores equal the sum over all ways to cut a word into pieces."""

from __future__ import annotations

import math
import random
import time
from fractions import Fraction

import numpy as np

from loanlens.llm import language


def made_up_model(pieces: list[str]) -> tuple[language.PieceModel, dict]:
    draw = np.random.default_rng(3)
    hashes = np.array([language._hash_codes(language._codes([p], len(p)))[0] for p in pieces])
    order = np.argsort(hashes)
    chances = draw.random((len(pieces), 2)) / len(pieces)
    return language.PieceModel(["x", "y"], np.log([0.5, 0.5]), hashes[order], chances[order], max(map(len, pieces))), dict(zip(pieces, chances, strict=True))


def cuts(word: str):
    if not word:
        yield []
    for k in range(1, len(word) + 1):
        for rest in cuts(word[k:]):
            yield [word[:k], *rest]


def exact_log(word: str, chances: dict, lang: int, unknown: float) -> float:
    forward = [Fraction(1)]
    for end in range(1, len(word) + 1):
        total = forward[-1] * Fraction(unknown)
        for start in range(max(0, end - 30), end):
            if word[start:end] in chances:
                total += forward[start] * Fraction(chances[word[start:end]][lang])
        forward.append(total)
    top, bottom = forward[-1].numerator, forward[-1].denominator
    return math.log(top) - math.log(bottom)


def test_scores_sum_all_segmentations():
    model, chances = made_up_model(["▁", "▁a", "a", "b", "ab", "ba", "bab", "▁ab", "aabbaabbaabbaabbaabbaabbaabb"])
    short = ["a", "ab", "babab", "abcab", "bbbabaabab"]
    for word, scores in zip(short, language.word_scores(model, short), strict=True):
        for lang in range(2):
            # One unknown letter at a time is a piece of its own, beside the known one.
            total = sum(
                math.prod((chances[p][lang] if p in chances else 0) + (model.unknown if len(p) == 1 else 0) for p in cut) for cut in cuts("▁" + word)
            )
            assert math.isclose(scores[lang], math.log(total), rel_tol=1e-9)
    pick = random.Random(1)
    long = ["".join(pick.choice("aabbc") for _ in range(n)) for n in (22, 23, 24, 25, 48, 255, 256, 300, 521)] + ["c" * 60, "aabb" * 30]
    for word, scores in zip(long, language.word_scores(model, long), strict=True):
        assert all(math.isclose(scores[lang], exact_log("▁" + word, chances, lang, model.unknown), rel_tol=1e-9) for lang in range(2)), word


def test_very_long_words_end_soon():
    model, _ = made_up_model(["▁", "a", "b", "ab"])
    started = time.monotonic()
    assert np.isfinite(language.word_scores(model, ["ab" * 50_000, "", "1", "a"])).all()
    assert time.monotonic() - started < 20
