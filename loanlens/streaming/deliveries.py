"""What became of records and files on their way: lost copies, retried messages, bursts of files.

Each job keeps records only until time has passed them: ``lateness`` is how much
later than newer ones they may come.  The last records stay undecided until the
stream is said to have ``ended``.  Rerunning with the same ``work_dir`` resumes
from its checkpoint.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens import schema as S
from loanlens import scratch
from loanlens.sources.csv_files import RAW_WITH_OVERFLOW, STATEMENT_CSV, source_file_name
from loanlens.sources.topics import ANY_AGE
from loanlens.streaming import runs

MESSAGE_SCHEMA = T.StructType(
    [f for f in S.MESSAGE_ENVELOPE.fields if f.name in ("topic", "partition", "offset", "timestamp")] + [T.StructField("value", T.StringType())]
)

DELIVERY_SCHEMA = "first_landing timestamp, last_landing timestamp, files bigint, records bigint"


def _run(spark: SparkSession, label: str, work_dir: str | None, sources: dict[str, tuple[DataFrame, str]], build: Callable[..., DataFrame], schema, ended: bool) -> DataFrame:
    """Appends the result of ``build`` over the named sources, each with its time column, to files; returns them all."""
    base = work_dir or scratch.new_folder(spark, label)
    marks = {os.path.join(base, f"{name}-ends"): column for name, (_, column) in sources.items()}
    streams = [runs.with_end_marks(stream, column, folder) for (stream, column), folder in zip(sources.values(), marks, strict=True)]
    out = os.path.join(base, "out")
    runs.run_ended(lambda: runs.start_append(build(*streams), out, os.path.join(base, "checkpoint")), marks, ended)
    return spark.read.schema(schema).parquet(out)


def without_copy(records: DataFrame, copies: DataFrame, within: str = "5 seconds", lateness: str = "10 minutes") -> DataFrame:
    """Records of which no copy has the same value, byte for byte, and a time from the record's own to ``within`` later.

    Both sides are kept only as long as a partner may still come.  NULL equals NULL.
    """

    def content(value: str) -> F.Column:
        return F.coalesce(F.sha2(value, 256), F.lit(""))

    sent = records.withColumn("content", content("value")).withWatermark("timestamp", lateness)
    arrived = copies.select(content("value").alias("copied"), F.col("timestamp").alias("arrived_at")).withWatermark("arrived_at", lateness)
    in_time = (F.col("arrived_at") >= F.col("timestamp")) & (F.col("arrived_at") <= F.col("timestamp") + F.expr(f"INTERVAL {within}"))
    both = sent.join(arrived, (F.col("content") == F.col("copied")) & in_time, "left_outer").where("arrived_at IS NULL")
    return both.select("topic", "partition", "offset", "timestamp", F.col("value").cast("string").alias("value"))


def relay_audit(spark: SparkSession, records: DataFrame, copies: DataFrame, work_dir: str | None = None, ended: bool = True) -> DataFrame:
    """Watches the streams of records and of their relayed copies; returns the records whose copy did not come in time."""
    sources = {"records": (records, "timestamp"), "copies": (copies, "timestamp")}
    return _run(spark, "relay-audit", work_dir, sources, without_copy, MESSAGE_SCHEMA, ended)


@F.arrow_udf(T.ArrayType(T.LongType()))
def _retried(sent: pa.Array, within: pa.Array) -> pa.Array:
    """The offsets that have a smaller one within the given microseconds, of lists of (time, offset)."""
    found = []
    for records, span in zip(sent.to_pylist(), within.to_pylist(), strict=True):
        earlier: list[int] = []
        retries = []
        for record in sorted(records, key=lambda r: r["offset"]):
            at = bisect_left(earlier, record["time"] - span)
            if at < len(earlier) and earlier[at] <= record["time"] + span:
                retries.append(record["offset"])
            insort(earlier, record["time"])
        found.append(retries)
    return pa.array(found, pa.list_(pa.int64()))


def first_sent(records: DataFrame, minutes: int = 1, lateness: str = "10 minutes") -> DataFrame:
    """Records without the retries: those with an equal record of the same topic and partition, a smaller offset and
    a time at most ``minutes`` before or after.

    Equal records meet in windows that reach so far around their own span of time, so that content
    which is sent all the time is spread over many windows.
    """
    windows = F.window("timestamp", f"{3 * minutes} minutes", f"{minutes} minutes").alias("around")
    timed = records.withWatermark("timestamp", lateness)
    sent = F.collect_list(F.struct(F.unix_micros("timestamp").alias("time"), "offset")).alias("sent")
    equal = timed.groupBy("topic", "partition", "key", "value", windows).agg(sent)
    span = 60_000_000 * minutes
    begin = F.unix_micros("around.start") + span
    own = F.filter("sent", lambda r: (r["time"] >= begin) & (r["time"] < begin + span) & ~F.array_contains("retried", r["offset"]))
    marked = equal.where(F.exists("sent", lambda r: (r["time"] >= begin) & (r["time"] < begin + span)))
    kept = marked.withColumn("retried", _retried("sent", F.lit(span))).select("topic", "partition", "value", F.inline(own))
    return kept.select("topic", "partition", "offset", F.timestamp_micros("time").alias("timestamp"), F.col("value").cast("string").alias("value"))


def messages_once(spark: SparkSession, records: DataFrame, work_dir: str | None = None, ended: bool = True) -> DataFrame:
    """Passes on each message of a topic stream once, however often its producer sent it."""
    return _run(spark, "messages-once", work_dir, {"records": (records, "timestamp")}, first_sent, MESSAGE_SCHEMA, ended)


def bursts(rows: DataFrame, gap: str = "10 minutes", lateness: str = "1 day") -> DataFrame:
    """Deliveries of files to a folder: each lands less than ``gap`` after the one before.  ``rows`` holds file,
    landed_at and one row for every record, the header included."""
    folder = F.regexp_replace("file", "/[^/]*$", "").alias("folder")
    timed = rows.withWatermark("landed_at", lateness).groupBy(folder, F.session_window("landed_at", gap).alias("delivery"))
    found = timed.agg(F.max("landed_at").alias("last_landing"), F.collect_set("file").alias("files"), F.count("file").alias("rows"))
    files = F.size("files").cast("bigint")
    return found.select(F.col("delivery.start").alias("first_landing"), "last_landing", files.alias("files"), (F.col("rows") - files).alias("records"))


def file_delivery_bursts(
    spark: SparkSession, folder: str, gap: str = "10 minutes", landings: DataFrame | None = None, work_dir: str | None = None, ended: bool = True
) -> DataFrame:
    """Groups the CSV files dropped into ``folder`` into deliveries, with files and data records of each.

    A file lands at its modification time, which stores keep in milliseconds, or
    at the time that a log of ``landings`` (file_name, logged_at) has for it.
    """
    reader = spark.readStream.schema(RAW_WITH_OVERFLOW).options(**{**STATEMENT_CSV, "header": "false"}).option("maxFileAge", ANY_AGE)
    landed = F.col("_metadata.file_modification_time").alias("landed_at")
    rows = reader.csv(folder).select(F.col("_metadata.file_path").alias("file"), source_file_name(), landed)

    def found(stream: DataFrame) -> DataFrame:
        if landings is not None:
            stream = stream.join(landings, "file_name", "left").withColumn("landed_at", F.coalesce("logged_at", "landed_at"))
        return bursts(stream, gap)

    return _run(spark, "deliveries", work_dir, {"files": (rows, "landed_at")}, found, DELIVERY_SCHEMA, ended)
