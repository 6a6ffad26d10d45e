"""Topic record jobs equal their SQL statements."""

from __future__ import annotations

import pytest

from loanlens.plans import messages as P
from tests.conftest import assert_same_rows, tables_dir

CASES = [
    ("decode_messages_job", "DECODE_MESSAGES_SQL"),
    ("topic_window_counts_job", "TOPIC_WINDOW_COUNTS_SQL"),
    ("topic_archive_job", "TOPIC_ARCHIVE_SQL"),
    ("topic_relay_job", "TOPIC_RELAY_SQL"),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES)
def test_job_matches_sql(spark, job, sql, scale):
    folder = tables_dir(scale)
    assert_same_rows(getattr(P, job)(spark, folder), getattr(P, sql), folder)
