"""Keys of statement rows: de-duplication, gap-free serial numbers, key checks, latest rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens import scratch

# monotonically_increasing_id keeps the partition index above bit 33 and the
# position within the partition below it.
_ROW_BITS = 33


def deduplicate(df: DataFrame) -> DataFrame:
    """One row per distinct row; NULL equals NULL.  Partial aggregation collapses repeats map-side."""
    return df.dropDuplicates()


def number_rows(
    df: DataFrame,
    order_by: list[str],
    name: str = "serial_no",
    min_ranges: int = 0,
) -> DataFrame:
    """Numbers the rows 1..N without gaps, ascending by ``order_by`` with NULLs last.

    The rows are range-partitioned and sorted on the order columns followed by
    every other column, so even a key shared by a large share of the rows is
    split over many tasks and the numbering is deterministic.  The sorted
    partitions are checkpointed to the shared checkpoint folder, so partition
    boundaries stay fixed.  A row's number is the number of rows in the ranges
    before its own, a table of one row per range, and its position there.

    The number of ranges is the session's shuffle partition count, or
    ``min_ranges`` if larger (callers pass the input's split count, so ranges
    stay about split-sized however large the input grows).
    """
    spark = df.sparkSession
    scratch.checkpoint_root(spark)
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), min_ranges)
    rest = [c for c in df.columns if c not in order_by]
    keys = [F.col(f"`{c}`").asc_nulls_last() for c in order_by + rest]
    ordered = df.repartitionByRange(ranges, *keys).sortWithinPartitions(*keys)
    fixed = ordered.checkpoint(eager=True)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        fixed.groupBy(F.spark_partition_id().alias("_range"))
        .agg(F.count("*").alias("n"))
        .select("_range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_offset"))
        .checkpoint()
    )
    row = F.monotonically_increasing_id()
    placed = fixed.select(
        F.shiftright(row, _ROW_BITS).cast("int").alias("_range"), row.bitwiseAND(F.lit((1 << _ROW_BITS) - 1)).alias("_place"), "*"
    )
    serial = (F.col("_offset") + F.col("_place") + 1).alias(name)
    return placed.join(F.broadcast(offsets), "_range").select(serial, *[F.col(f"`{c}`") for c in df.columns])


def assert_numbered(df: DataFrame, key: str) -> None:
    """Raises unless ``key`` numbers the rows 1..N, rising within each partition of ``df``.

    Each partition's numbers must fill the span after those of the one before, so
    no row is shuffled; one row per partition is compared.
    """
    spans = df.groupBy(F.spark_partition_id().alias("part")).agg(
        F.min(key).alias("low"), F.max(key).alias("high"), F.count(key).alias("numbered"), F.count("*").alias("n")
    )
    previous = F.coalesce(F.lag("high").over(Window.orderBy("low")), F.lit(0))
    filled = (F.col("low") == previous + 1) & (F.col("high") == previous + F.col("n")) & (F.col("numbered") == F.col("n"))
    if spans.select(F.coalesce(filled, F.lit(False)).alias("filled")).where("NOT filled").count():
        raise ValueError(f"{key} does not number the rows without gaps")


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Key values that are NULL or occur on more than one row, with their row counts.

    The NULL key is reported whenever some row has it.
    """
    counted = df.groupBy(key).agg(F.count("*").alias("count"))
    return counted.where((F.col("count") >= 2) | F.col(key).isNull())


def assert_key(df: DataFrame, key: str) -> None:
    """Raises if ``key`` is NULL or repeated anywhere in ``df``."""
    if key_violations(df, key).limit(1).count() > 0:
        raise ValueError(f"{key} is not a key: it is NULL or repeated")


def _sort_key(columns: list[str]) -> list[Column]:
    # NULL after any value: whether a value is NULL is compared before the value.
    return [part for i, c in enumerate(columns) for part in (F.col(f"`{c}`").isNull().alias(f"n{i}"), F.col(f"`{c}`").alias(f"v{i}"))]


def one_row_per_key(df: DataFrame, keys: list[str], latest: str | None = None, undated: bool = False) -> DataFrame:
    """One row for each combination of ``keys``: that with the greatest ``latest``, if given;
    ties go to the row that is smallest comparing all columns left to right, NULL after any value.

    Rows with NULL in a key are ignored, and those with NULL in ``latest`` too, unless
    ``undated`` rows count as the earliest.  This is one aggregation
    with a struct minimum, so it combines map-side and a hot key does not gather
    its rows in one task.
    """
    cols = df.columns
    first = [F.coalesce(F.negative(F.unix_date(F.col(latest))), F.lit(2**31 - 1)).alias("p")] if latest else []
    for c in keys + ([latest] if latest and not undated else []):
        df = df.where(F.col(c).isNotNull())
    # The keys are equal on all rows compared.
    rest = [c for c in cols if c not in keys]
    best = df.groupBy(*keys).agg(F.min(F.struct(*first, *_sort_key(rest))).alias("best"))
    return best.select([F.col(f"`{c}`") if c in keys else F.col(f"best.v{rest.index(c)}").alias(c) for c in cols])


def latest_row_per_key(df: DataFrame, key: str, period: str) -> DataFrame:
    """Each key's row at its greatest ``period``; see ``one_row_per_key``."""
    return one_row_per_key(df, [key], latest=period)
