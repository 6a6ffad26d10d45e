"""Alerts on loans whose status changes or whose statements stop, kept right as files arrive late or again."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens import scratch
from loanlens.operators import keys
from loanlens.streaming import runs
from loanlens.streaming.files import usable_statements

STATUSES = T.StructType([T.StructField("loan_number", T.StringType()), T.StructField("end_of_period", T.DateType()), T.StructField("loan_status", T.StringType())])

ALERT = T.StructType([T.StructField("alert", T.StringType()), T.StructField("period", T.DateType()), T.StructField("old_status", T.StringType()), T.StructField("new_status", T.StringType())])

ALERTS_OF_LOAN = T.StructType([T.StructField("loan_number", T.StringType()), T.StructField("last_period", T.DateType()), T.StructField("alerts", T.ArrayType(ALERT))])

# A loan is silent after so many months without a statement.
SILENT_MONTHS = 2


def alerts_of_loans(statuses: DataFrame) -> DataFrame:
    """All alerts of each loan, given its status at every period; a silence of the future is listed too."""
    periods = Window.partitionBy("loan_number").orderBy("end_of_period")
    before, after = F.lag("loan_status").over(periods), F.lead("end_of_period").over(periods)
    seen = statuses.select("*", before.alias("before"), after.alias("after"), F.row_number().over(periods).alias("nth"))
    silent_from = F.last_day(F.add_months(F.trunc("end_of_period", "month"), SILENT_MONTHS))
    nothing = F.lit(None).cast("string")
    changed = F.when((F.col("nth") > 1) & ~F.col("before").eqNullSafe(F.col("loan_status")), F.struct(F.lit("status").alias("alert"), F.col("end_of_period").alias("period"), F.col("before").alias("old_status"), F.col("loan_status").alias("new_status")))
    silent = F.when(F.col("after").isNull() | (F.col("after") > silent_from), F.struct(F.lit("silent").alias("alert"), silent_from.alias("period"), F.col("loan_status").alias("old_status"), nothing.alias("new_status")))
    found = seen.select("loan_number", "end_of_period", F.array_compact(F.array(changed, silent)).alias("alerts"))
    return found.groupBy("loan_number").agg(F.max("end_of_period").alias("last_period"), F.flatten(F.collect_list("alerts")).alias("alerts"))


def loan_alerts(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Brings the alerts up to date with the files in ``folder``: loan_number, alert, period, old_status, new_status.

    'status': the status differs from that at the loan's period before.  'silent':
    no statement came in the two months after one, though some loan has one from
    the second of them or later; the period is that month's last day.  Where a
    period has several rows, the smallest comparing all columns counts.

    Statuses are kept per loan and period.  Each micro-batch writes those that it
    changed and, anew, all alerts of the loans concerned, which replace earlier
    ones.  Unusable records go to ``quarantine`` under ``work_dir``; rerunning with
    the same ``work_dir`` resumes from its checkpoints.
    """
    work_dir = work_dir or scratch.new_folder(spark, "loan-alerts")
    statuses, alerts = os.path.join(work_dir, "statuses"), os.path.join(work_dir, "alerts")

    def raise_alerts(batch_id: int) -> None:
        touched = spark.read.parquet(os.path.join(statuses, f"{runs.BATCH_PREFIX}{batch_id}")).select("loan_number").distinct()
        known = runs.latest_changes(spark, statuses, STATUSES, ["loan_number", "end_of_period"]).join(touched, "loan_number", "left_semi")
        alerts_of_loans(known).write.mode("overwrite").parquet(os.path.join(alerts, f"{runs.BATCH_PREFIX}{batch_id}"))

    picked = keys.one_row_per_key(usable_statements(spark, folder, work_dir), ["loan_number", "end_of_period"])
    changes = picked.select("loan_number", "end_of_period", "loan_status")
    runs.run_to_end(runs.start_changes(changes, statuses, os.path.join(work_dir, "checkpoint"), then=raise_alerts))
    current = runs.latest_changes(spark, alerts, ALERTS_OF_LOAN, ["loan_number"])
    newest = current.agg(F.last_day(F.max("last_period")).alias("newest"))
    listed = current.select("loan_number", F.inline("alerts")).join(F.broadcast(newest))
    return listed.where("alert = 'status' OR period <= newest").drop("newest")
