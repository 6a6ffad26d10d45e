"""Cleaning rules on many generated values, against the plain-Python statement of the rules."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from loanlens import schema as S
from loanlens.functions import cleaning as C
from tests.plain_rules import clean_value

NUMBER_ALPHABET = "0123456789+-.eE ,xN\t"
DATE_ALPHABET = "0123456789/ :APM-x"


def generated(alphabet: str, n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        k = rng.randint(0, 12)
        out.append("".join(rng.choice(alphabet) for _ in range(k)))
    # Shapes close to valid values, so that the accepted side is exercised too.
    for _ in range(n):
        m, d, y = rng.randint(0, 13), rng.randint(0, 32), rng.randint(0, 10999)
        out.append(f"{m}/{d}/{y:0{rng.choice([2, 4, 5])}d}" + rng.choice(["", " 12:00:00 AM", "x"]))
        out.append(f"{rng.choice(['', '-', '+'])}{rng.randint(0, 10**6)}{rng.choice(['', '.', '.5', '.25e3', 'E-2'])}")
    return out


def check(spark, name: str, values: list[str]):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(C.typed_value(name, "s")).collect()]
    for v, g in zip(values, got):
        want = clean_value(name, v)
        if isinstance(want, float) and isinstance(g, float) and want != g:
            assert abs(want - g) <= 1e-9 * max(1.0, abs(want)), (v, g, want)
        else:
            assert g == want, (v, g, want)


def test_amount_rule_on_generated_text(spark):
    check(spark, "loans_held", generated(NUMBER_ALPHABET, 1500, 7))


def test_rate_rule_on_generated_text(spark):
    check(spark, S.RATE_COLUMN, generated(NUMBER_ALPHABET, 500, 11))


def test_date_rule_on_generated_text(spark):
    check(spark, "board_approval_date", generated(DATE_ALPHABET, 1500, 13))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=" ab\t", max_size=6), min_size=1, max_size=20))
def test_text_rule(spark, values):
    check(spark, "country", values)
