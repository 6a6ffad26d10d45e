"""Jobs over the keyed database copy of the statement (the ledger).

The ledger is typed already and keyed by serial_no.  These jobs select and
profile it, change rows, export it as delimited text and lay it out in
partitioned and bucketed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens import schema as S
from loanlens import scratch
from loanlens.functions.dates import date_parts, utc_date
from loanlens.functions.numbers import to_decimal
from loanlens.functions.text import drop_delimiters
from loanlens.operators import changes, filters, profile, ranking
from loanlens.sinks import files, layouts
from loanlens.sources.tables import read_table, table_path

LEDGER = "loan_ledger"


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LEDGER)


def loans_of_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """India's ledger rows with the country column renamed Country."""
    return filters.loans_of_country(_ledger(spark, tables_dir), "India", rename_to="Country")


def loans_of_countries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows of the seven report countries."""
    return filters.loans_of_countries(_ledger(spark, tables_dir), S.RATE_REPORT_COUNTRIES)


def ibrd_loans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows whose loan number matches IBRD%."""
    return filters.loans_like(_ledger(spark, tables_dir), "IBRD%")


def rows_missing_period_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of ledger rows without a statement period."""
    return profile.rows_missing_count(_ledger(spark, tables_dir), "end_of_period")


def amounts_to_decimal_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """serial_no and the twelve amounts as DECIMAL(20,3)."""
    ledger = _ledger(spark, tables_dir)
    return ledger.select("serial_no", *[to_decimal(c).alias(c) for c in S.AMOUNT_COLUMNS])


def period_date_parts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """serial_no with the UTC date of the period and its year, month and day."""
    d = utc_date("end_of_period")
    y, m, day = date_parts(d)
    return _ledger(spark, tables_dir).select(
        "serial_no",
        d.alias("end_of_period_date"),
        y.cast("int").alias("end_of_period_year"),
        m.cast("int").alias("end_of_period_month"),
        day.cast("int").alias("end_of_period_day"),
    )


def preview_first_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten ledger rows with the smallest serial_no."""
    return ranking.preview(_ledger(spark, tables_dir), 10, "serial_no", ["serial_no", "loan_number", "country"])


def row_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of ledger rows."""
    return profile.row_count(_ledger(spark, tables_dir))


def loans_held_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average, minimum and maximum of loans held over the ledger."""
    return profile.column_stats(_ledger(spark, tables_dir), "loans_held")


def _changed(spark: SparkSession, changed: DataFrame, label: str) -> DataFrame:
    path = scratch.new_folder(spark, label)
    files.write_parquet(changed, path)
    return spark.read.schema(changed.schema).parquet(path)


def delete_by_serial_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger without the rows whose serial_no is 10, written to a new location."""
    ledger = _ledger(spark, tables_dir)
    return _changed(spark, changes.delete_where(ledger, F.col("serial_no") == 10), "deleted-serial")


def delete_missing_borrower_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger without rows that have no borrower, written to a new location."""
    ledger = _ledger(spark, tables_dir)
    return _changed(spark, changes.delete_missing(ledger, "borrower"), "deleted-borrower")


def rename_country_value_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger with country India renamed Bharat, written to a new location."""
    ledger = _ledger(spark, tables_dir)
    updated = changes.update_where(ledger, F.col("country") == "India", {"country": F.lit("Bharat")})
    return _changed(spark, updated, "renamed-country")


def append_with_new_column(first: DataFrame, second: DataFrame, path: str) -> DataFrame:
    """Writes ``first``, appends ``second`` (which may carry extra columns) and reads
    the table with the merged schema; earlier rows read new columns as NULL."""
    files.write_parquet(first, path)
    second.write.mode("append").parquet(path)
    return first.sparkSession.read.option("mergeSchema", "true").parquet(path)


def evolved_schema_append_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Denmark rows, then India rows with a new constant column of 5, read with the merged schema."""
    ledger = _ledger(spark, tables_dir)
    denmark = filters.loans_of_country(ledger, "Denmark")
    india = filters.with_constant(filters.loans_of_country(ledger, "India"), "constant", 5, "int")
    merged = append_with_new_column(denmark, india, scratch.new_folder(spark, "evolved"))
    return merged.select(*ledger.columns, "constant")


def export_text(df: DataFrame, path: str) -> None:
    """Writes ``df`` as header-less \\x01-separated text after removing line feeds,
    carriage returns and \\x01 from every text value, so each record is one line."""
    cleaned = df.select(
        [
            (drop_delimiters(f.name) if f.dataType.simpleString() == "string" else F.col(f"`{f.name}`")).alias(f.name)
            for f in df.schema.fields
        ]
    )
    files.write_delimited(cleaned, path)


def export_ledger_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger exported as \\x01-separated text and read back with its schema."""
    ledger = _ledger(spark, tables_dir)
    path = scratch.new_folder(spark, "ledger-text")
    export_text(ledger, path)
    return files.read_delimited(spark, path, ledger.schema)


def query_catalog_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registers the ledger as a catalog table and counts its rows with SQL."""
    name = f"{scratch.work_database(spark)}.{scratch.new_name('ledger')}"
    layouts.register_table(spark, name, table_path(tables_dir, LEDGER))
    return spark.sql(f"SELECT count(*) AS rows FROM {name}")


def closed_date_partitioned_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger written in year/month/day directories of its closing date, read back."""
    ledger = layouts.with_date_partitions(_ledger(spark, tables_dir), "closed_date_most_recent")
    path = scratch.new_folder(spark, "by-closing-date")
    layouts.write_partitioned(ledger, path, ["year", "month", "day"], mode="overwrite", together=2)
    return layouts.read_partitioned(spark, path, ledger.schema)


def country_bucketed_ledger_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger saved as a catalog table in 4 buckets on country, read back."""
    ledger = _ledger(spark, tables_dir)
    name = f"{scratch.work_database(spark)}.{scratch.new_name('ledger_by_country')}"
    layouts.save_bucketed(ledger, name, 4, "country")
    return spark.table(name).select(*ledger.columns)


def region_partitioned_country_bucketed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger saved with region partitions, each hashed into 10 buckets on country."""
    ledger = _ledger(spark, tables_dir)
    name = f"{scratch.work_database(spark)}.{scratch.new_name('ledger_by_region')}"
    layouts.save_bucketed(ledger, name, 10, "country", partition_by=["region"])
    return spark.table(name).select(*ledger.columns)


# ---------------------------------------------------------------- SQL statements of the results

_STRING_COLUMNS = ["loan_number"] + [c for c in S.TEXT_COLUMNS if c != "loan_number"]

LOANS_OF_COUNTRY_SQL = "SELECT " + ", ".join(
    ['"serial_no"'] + [('"country" AS "Country"' if c == "country" else f'"{c}"') for c in S.STATEMENT_COLUMNS]
) + " FROM loan_ledger WHERE country = 'India'"

LOANS_OF_COUNTRIES_SQL = (
    "SELECT * FROM loan_ledger WHERE country IN ('India', 'China', 'Japan', 'World', 'Zimbabwe', 'Bolivia', 'Nepal')"
)

IBRD_LOANS_SQL = "SELECT * FROM loan_ledger WHERE loan_number LIKE 'IBRD%'"

ROWS_MISSING_PERIOD_SQL = "SELECT CAST(count(*) AS BIGINT) AS rows_missing FROM loan_ledger WHERE end_of_period IS NULL"

AMOUNTS_TO_DECIMAL_SQL = "SELECT serial_no, " + ", ".join(
    f'TRY_CAST("{c}" AS DECIMAL(20,3)) AS "{c}"' for c in S.AMOUNT_COLUMNS
) + " FROM loan_ledger"

PERIOD_DATE_PARTS_SQL = """SELECT serial_no, d AS end_of_period_date,
  CAST(year(d) AS INTEGER) AS end_of_period_year, CAST(month(d) AS INTEGER) AS end_of_period_month,
  CAST(day(d) AS INTEGER) AS end_of_period_day
FROM (SELECT serial_no, CAST(timezone('UTC', end_of_period) AS DATE) AS d FROM loan_ledger)"""

PREVIEW_FIRST_ROWS_SQL = "SELECT serial_no, loan_number, country FROM loan_ledger ORDER BY serial_no LIMIT 10"

ROW_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS rows FROM loan_ledger"

LOANS_HELD_STATS_SQL = """SELECT avg(loans_held) AS avg_loans_held, min(loans_held) AS min_loans_held,
  max(loans_held) AS max_loans_held FROM loan_ledger"""

DELETE_BY_SERIAL_SQL = "SELECT * FROM loan_ledger WHERE NOT coalesce(serial_no = 10, false)"

DELETE_MISSING_BORROWER_SQL = "SELECT * FROM loan_ledger WHERE borrower IS NOT NULL"

RENAME_COUNTRY_VALUE_SQL = "SELECT " + ", ".join(
    ['"serial_no"']
    + [
        ("CASE WHEN country = 'India' THEN 'Bharat' ELSE country END AS country" if c == "country" else f'"{c}"')
        for c in S.STATEMENT_COLUMNS
    ]
) + " FROM loan_ledger"

EVOLVED_SCHEMA_APPEND_SQL = """SELECT *, CAST(NULL AS INTEGER) AS constant FROM loan_ledger WHERE country = 'Denmark'
UNION ALL
SELECT *, CAST(5 AS INTEGER) AS constant FROM loan_ledger WHERE country = 'India'"""

EXPORT_LEDGER_TEXT_SQL = "SELECT " + ", ".join(
    ['"serial_no"']
    + [
        (
            f"replace(replace(replace(\"{c}\", chr(10), ''), chr(13), ''), chr(1), '') AS \"{c}\""
            if c in _STRING_COLUMNS
            else f'"{c}"'
        )
        for c in S.STATEMENT_COLUMNS
    ]
) + " FROM loan_ledger"

QUERY_CATALOG_TABLE_SQL = ROW_COUNT_SQL

CLOSED_DATE_PARTITIONED_SQL = """SELECT * EXCLUDE (d), CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
  CAST(day(d) AS INTEGER) AS day
FROM (SELECT *, CAST(timezone('UTC', closed_date_most_recent) AS DATE) AS d FROM loan_ledger)"""

COUNTRY_BUCKETED_LEDGER_SQL = "SELECT * FROM loan_ledger"

REGION_PARTITIONED_COUNTRY_BUCKETED_SQL = "SELECT * FROM loan_ledger"
