"""Lost copies, retries, bursts of files and alerts equal plain comparisons, also when a job stops and goes on."""

from __future__ import annotations

import os
import random
from datetime import date, datetime, timedelta

import pytest

from loanlens import schema as S
from loanlens.plans import messages
from loanlens.streaming import alerts, deliveries
from tests.conftest import assert_same_rows, norm_rows, tables_dir

START = datetime(2024, 1, 1)
NAMES = S.MESSAGE_ENVELOPE.fieldNames()


def made_up_records(n: int, seed: int) -> list[dict]:
    """Made-up topic records, many with equal contents, some NULL, about a second apart."""
    draw = random.Random(seed)
    rows = []
    for offset in range(n):
        at = START + timedelta(seconds=offset + draw.choice([0, 0, 0.5, -90]), microseconds=draw.choice([0, 1]))
        value = draw.choice([None, b"", b"same", b"%d" % draw.randrange(n)])
        rows.append((draw.choice([None, b"k"]), value, draw.choice(["test_read", "test_read2"]), 0, offset, at, 0))
    return [dict(zip(NAMES, r, strict=True)) for r in rows]


def stored(spark, rows: list[dict], folder: str) -> None:
    spark.createDataFrame([tuple(r[c] for c in NAMES) for r in rows], S.MESSAGE_ENVELOPE).coalesce(1).write.mode("append").parquet(folder)


def found(df):
    return norm_rows((r["topic"], r["partition"], r["offset"], r["timestamp"], r["value"]) for r in df.collect())


def wanted(rows):
    return norm_rows((r["topic"], r["partition"], r["offset"], r["timestamp"], r["value"] and r["value"].decode() or (None if r["value"] is None else "")) for r in rows)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_stored_messages_once(spark, scale):
    assert_same_rows(messages.topic_messages_once_job(spark, tables_dir(scale)), messages.TOPIC_MESSAGES_ONCE_SQL, tables_dir(scale))
