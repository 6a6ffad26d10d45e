"""Streams of topic records: decoding, window counts, archive, relay, fan-out and
parsing statement lines with a quarantine for unreadable records."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from loanlens import schema as S
from loanlens import scratch
from loanlens.operators.statement import clean_columns
from loanlens.streaming import runs

# The topics the loan statements are published on, and the relay target.
INPUT_TOPICS = ["test_read", "test_read2"]
RELAY_TOPIC = "test_read3"

# A field after its comma: runs without quotes and commas, and quoted runs, of which the last may lack its end.
FIELD = r',((?:[^",]++|"[^"]*+(?:"|\z))*+)'


def decode_messages(stream: DataFrame) -> DataFrame:
    """Value as UTF-8 text, with topic, offset and record time."""
    return stream.select(F.col("value").cast("string").alias("value"), "topic", "offset", "timestamp")


def of_topics(stream: DataFrame, topics: list[str]) -> DataFrame:
    """Records of the given topics (a subscription when replaying stored records)."""
    return stream.where(F.col("topic").isin(topics))


def topic_window_counts(
    stream: DataFrame, size: str = "2 seconds", slide: str = "1 second", delay: str = "2 seconds"
) -> DataFrame:
    """Records per topic in sliding windows on record time; append mode closes a window
    once the watermark, ``delay`` behind the newest record, passes its end."""
    return (
        stream.withWatermark("timestamp", delay)
        .groupBy("topic", F.window("timestamp", size, slide).alias("window"))
        .agg(F.count("*").alias("count"))
        .select(
            "topic",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "count",
        )
    )


def archive_records(stream: DataFrame) -> DataFrame:
    """Decoded value, topic and record time, as archived."""
    return stream.select(F.col("value").cast("string").alias("value"), "topic", "timestamp")


def relay_records(stream: DataFrame, topic: str = RELAY_TOPIC) -> DataFrame:
    """Every record's value as text, addressed to ``topic``."""
    return stream.select(F.col("value").cast("string").alias("value"), F.lit(topic).alias("topic"))


def start_topic_sink(records: DataFrame, servers: str, topic: str, checkpoint: str) -> StreamingQuery:
    """Publishes ``records`` (value, topic) to ``topic``; the option overrides the
    ``topic`` column (needs the Kafka connector)."""
    return (
        records.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .start()
    )


def split_fields(line: Column) -> Column:
    """The fields of a CSV line, split at commas outside double quotes; quoted fields without their quotes."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), F.lit(1))
    bare = F.transform(fields, lambda x: F.when(x == '""', "").when(F.startswith(x, F.lit('"')), F.regexp_replace(x, '"("?)', "$1")).otherwise(x))
    return bare


OUTCOME = "outcome"
PARSED = "parsed"
QUARANTINED = "quarantined"


def classify_statement_lines(stream: DataFrame) -> DataFrame:
    """Every record with its outcome: parsed into the 33 cleaned fields, or quarantined
    with its raw value.

    A record is quarantined when its value is NULL or empty, is a header line,
    or does not have exactly 33 fields.  Columns: topic, offset, the 33 fields
    (NULL for quarantined records), value (NULL for parsed records) and
    ``outcome``.  One frame for both outcomes lets a single query read the
    source once and write both.
    """
    text = F.col("value").cast("string")
    decoded = stream.select("topic", "offset", text.alias("value"), F.regexp_replace(text, r"\r\z", "").alias("_line"))
    marked = decoded.select("topic", "offset", "value", "_line", split_fields(F.col("_line")).alias("_fields"))
    readable = (
        (F.col("_line") != "")
        & (F.trim(F.get("_fields", F.lit(0))) != S.HEADER_FIRST_FIELD)
        & (F.size("_fields") == len(S.STATEMENT_COLUMNS))
    )
    ok = F.coalesce(readable, F.lit(False))
    split = marked.select(
        "topic",
        "offset",
        *[F.when(ok, F.get("_fields", F.lit(i))).alias(c) for i, c in enumerate(S.STATEMENT_COLUMNS)],
        F.when(~ok, F.col("value")).alias("value"),
        F.when(ok, F.lit(PARSED)).otherwise(F.lit(QUARANTINED)).alias(OUTCOME),
    )
    return clean_columns(split, S.STATEMENT_COLUMNS)


def parse_statement_lines(stream: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits records into typed statement rows and a quarantine (topic, offset, value)."""
    classified = classify_statement_lines(stream)
    rows = classified.where(F.col(OUTCOME) == PARSED).select("topic", "offset", *S.STATEMENT_COLUMNS)
    quarantine = classified.where(F.col(OUTCOME) == QUARANTINED).select("topic", "offset", "value")
    return rows, quarantine


DECODED_SCHEMA = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

TOPIC_WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("count", T.LongType()),
    ]
)

ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

RELAY_SCHEMA = T.StructType([T.StructField("value", T.StringType()), T.StructField("topic", T.StringType())])


def _dirs(spark: SparkSession, label: str, work_dir: str | None) -> tuple[str, str]:
    base = work_dir or scratch.new_folder(spark, label)
    return os.path.join(base, "out"), os.path.join(base, "checkpoint")


def run_decode(spark: SparkSession, source: DataFrame, work_dir: str | None = None) -> DataFrame:
    """Decodes every record into files; returns what was written."""
    out, ck = _dirs(spark, "decoded", work_dir)
    runs.run_to_end(runs.start_append(decode_messages(source), out, ck))
    return spark.read.schema(DECODED_SCHEMA).parquet(out)


def run_window_counts(spark: SparkSession, source: DataFrame, work_dir: str | None = None) -> DataFrame:
    """Counts records per topic window in append mode; returns the closed windows."""
    out, ck = _dirs(spark, "topic-windows", work_dir)
    counts = topic_window_counts(of_topics(source, INPUT_TOPICS))
    runs.run_to_end(runs.start_append(counts, out, ck))
    return spark.read.schema(TOPIC_WINDOW_SCHEMA).parquet(out)


def run_archive(spark: SparkSession, source: DataFrame, work_dir: str | None = None) -> DataFrame:
    """Archives decoded records as JSON files with a checkpoint; returns the archive."""
    out, ck = _dirs(spark, "archive", work_dir)
    runs.run_to_end(runs.start_append(archive_records(source), out, ck, fmt="json"))
    return spark.read.schema(ARCHIVE_SCHEMA).options(**runs.JSON_TIMESTAMPS).json(out)


def run_relay(spark: SparkSession, source: DataFrame, work_dir: str | None = None) -> DataFrame:
    """Addresses every record to the relay topic and keeps the relayed records in files
    (with a broker, ``start_topic_sink`` publishes them instead)."""
    out, ck = _dirs(spark, "relay", work_dir)
    runs.run_to_end(runs.start_append(relay_records(source), out, ck))
    return spark.read.schema(RELAY_SCHEMA).parquet(out)


def start_statement_ingest(source: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Starts one query that appends parsed rows to ``path/outcome=parsed`` and
    quarantined records to ``path/outcome=quarantined``; the file sink and its
    checkpoint make both exactly-once, and the source is read once."""
    classified = classify_statement_lines(source)
    writer = (
        classified.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy(OUTCOME)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


STATEMENT_ROW_SCHEMA = T.StructType(
    [T.StructField("topic", T.StringType()), T.StructField("offset", T.LongType())] + list(S.CLEAN_STATEMENT.fields)
)


def read_ingested(spark: SparkSession, path: str, outcome: str = PARSED) -> DataFrame:
    """Parsed rows (or, with ``QUARANTINED``, the quarantined records) written by
    ``start_statement_ingest``.

    The sink folder is read at its root so that its commit log decides which
    files count; the outcome filter prunes to one partition directory.
    """
    schema = T.StructType(
        list(STATEMENT_ROW_SCHEMA.fields)
        + [T.StructField("value", T.StringType()), T.StructField(OUTCOME, T.StringType())]
    )
    rows = spark.read.schema(schema).parquet(path).where(F.col(OUTCOME) == outcome)
    if outcome == PARSED:
        return rows.select(*STATEMENT_ROW_SCHEMA.fieldNames())
    return rows.select("topic", "offset", "value")


def run_statement_ingest(spark: SparkSession, source: DataFrame, work_dir: str | None = None) -> DataFrame:
    """Ingests every record: typed rows appended to a table, unreadable records to a
    quarantine; returns the typed rows."""
    out, ck = _dirs(spark, "statement-ingest", work_dir)
    runs.run_to_end(start_statement_ingest(source, out, ck))
    return read_ingested(spark, out, PARSED)


def run_fan_out(spark: SparkSession, source: DataFrame, work_dir: str | None = None) -> DataFrame:
    """Runs the window counts, the JSON archive and the relay as three queries on one
    source definition, each with its own checkpoint; returns rows written per sink."""
    base = work_dir or scratch.new_folder(spark, "fan-out")
    sinks = {
        "window_counts": (topic_window_counts(of_topics(source, INPUT_TOPICS)), "parquet", TOPIC_WINDOW_SCHEMA),
        "archive": (archive_records(source), "json", ARCHIVE_SCHEMA),
        "relay": (relay_records(source), "parquet", RELAY_SCHEMA),
    }
    started = {
        name: runs.start_append(
            df,
            os.path.join(base, name),
            os.path.join(base, f"{name}-checkpoint"),
            fmt=fmt,
        )
        for name, (df, fmt, _) in sinks.items()
    }
    for q in started.values():
        runs.run_to_end(q)
    counts = None
    for name, (_, fmt, schema) in sinks.items():
        path = os.path.join(base, name)
        df = spark.read.schema(schema).options(**runs.JSON_TIMESTAMPS).json(path) if fmt == "json" else spark.read.schema(schema).parquet(path)
        c = df.agg(F.count("*").alias("rows")).select(F.lit(name).alias("sink"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def file_lines_as_messages(spark: SparkSession, folder: str, topic: str = "test_read") -> DataFrame:
    """One message per text line of the files in ``folder``, header lines included.

    Lines split at line feeds only, so a line feed inside a quoted field also
    splits and a carriage return stays in the value.
    """
    lines = spark.read.option("lineSep", "\n").text(folder)
    return lines.select(F.col("value"), F.lit(topic).alias("topic"))


def publish_messages(messages: DataFrame, servers: str) -> None:
    """Writes (value, topic) rows to the broker (needs the Kafka connector)."""
    messages.write.format("kafka").option("kafka.bootstrap.servers", servers).save()
