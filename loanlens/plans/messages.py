"""Jobs over stored topic records (the broker envelope), replayed as a stream.

Each job streams ``loan_messages`` from its Parquet file with an available-now
trigger, so all stored records are processed and the query stops; with a
broker, ``loanlens.sources.topics.subscribe`` gives the same stream live.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.sources import topics as topic_source
from loanlens.sources.tables import table_path
from loanlens.streaming import deliveries, topics

MESSAGES = "loan_messages"


def replay_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored topic records as a stream."""
    return topic_source.replay(spark, table_path(tables_dir, MESSAGES))


def decode_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record decoded: value as text, topic, offset and record time."""
    return topics.run_decode(spark, replay_messages(spark, tables_dir))


def topic_window_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per topic in 2-second windows sliding by 1 second, closed by a 2-second watermark."""
    return topics.run_window_counts(spark, replay_messages(spark, tables_dir))


def topic_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The JSON archive of decoded records."""
    return topics.run_archive(spark, replay_messages(spark, tables_dir))


def topic_relay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record's value addressed to the relay topic."""
    return topics.run_relay(spark, replay_messages(spark, tables_dir))


def topic_fan_out_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window counts, archive and relay as three queries on one source; rows per sink."""
    return topics.run_fan_out(spark, replay_messages(spark, tables_dir))


def topic_statement_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record values parsed into typed statement rows; unreadable records quarantined."""
    return topics.run_statement_ingest(spark, replay_messages(spark, tables_dir))


def topic_messages_once_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message of the topics once: records that a producer sent again are left out."""
    return deliveries.messages_once(spark, replay_messages(spark, tables_dir))


# ---------------------------------------------------------------- SQL statements of the results

DECODE_MESSAGES_SQL = 'SELECT decode(value) AS value, topic, "offset", "timestamp" FROM loan_messages'

TOPIC_WINDOW_COUNTS_SQL = """WITH r AS (
  SELECT topic, "timestamp" AS ts FROM loan_messages WHERE topic IN ('test_read', 'test_read2')),
w AS (
  SELECT topic, date_trunc('second', ts) AS ws FROM r
  UNION ALL
  SELECT topic, date_trunc('second', ts) - INTERVAL 1 SECOND AS ws FROM r)
SELECT topic, ws AS window_start, ws + INTERVAL 2 SECOND AS window_end, CAST(count(*) AS BIGINT) AS count
FROM w GROUP BY topic, ws
HAVING ws + INTERVAL 2 SECOND <= (SELECT max(ts) FROM r) - INTERVAL 2 SECOND"""

TOPIC_ARCHIVE_SQL = 'SELECT decode(value) AS value, topic, "timestamp" FROM loan_messages'

TOPIC_RELAY_SQL = "SELECT decode(value) AS value, 'test_read3' AS topic FROM loan_messages"

TOPIC_MESSAGES_ONCE_SQL = """SELECT topic, "partition", "offset", "timestamp", decode(value) AS value FROM loan_messages r
WHERE NOT EXISTS (
  SELECT 1 FROM loan_messages e WHERE e.topic = r.topic AND e."partition" = r."partition" AND e."offset" < r."offset"
    AND e.key IS NOT DISTINCT FROM r.key AND e.value IS NOT DISTINCT FROM r.value
    AND e."timestamp" BETWEEN r."timestamp" - INTERVAL 1 MINUTE AND r."timestamp" + INTERVAL 1 MINUTE)"""
