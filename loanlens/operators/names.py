"""Names that differ by a few letters, and one name for each group of them.

Two names with at most k edits between them share one of k + 1 pieces of the
shorter one, moved by at most k places.  So names meet by equal pieces, in an
ordinary join, and only those that meet are compared letter by letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.operators.components import connected_components

MOST_EDITS = 2

# Letters of the shorter name for each edit that is allowed.
LETTERS_PER_EDIT = 10


def _edits(length: Column) -> Column:
    return F.least(F.floor(length / LETTERS_PER_EDIT), F.lit(MOST_EDITS)).cast("int")


def _piece(length: Column, edits: Column, n: Column) -> tuple[Column, Column]:
    """Where piece ``n`` of a name of this length begins, from 0, and how long it is."""
    start, end = (F.floor(k * length / (edits + 1)).cast("int") for k in (n, n + 1))
    return start, end - start


def _own_pieces(name: Column) -> Column:
    length = F.length(name)
    edits = _edits(length)

    def piece(n: Column) -> Column:
        start, size = _piece(length, edits, n)
        return F.struct(length.alias("length"), n.alias("nth"), F.substring(name, start + 1, size).alias("piece"))

    return F.transform(F.sequence(F.lit(0), edits), piece)


def _met_pieces(name: Column) -> Column:
    """The pieces by which ``name`` can meet names that are as long or a little shorter."""

    def of_length(shorter: Column) -> Column:
        length = F.length(name) - shorter
        edits = _edits(length)

        def moved(n: Column) -> Column:
            start, size = _piece(length, edits, n)
            places = F.filter(F.sequence(start - edits, start + edits), lambda p: (p >= 0) & (p + size <= F.length(name)))
            return F.transform(places, lambda p: F.struct(length.alias("length"), n.alias("nth"), F.substring(name, p + 1, size).alias("piece")))

        return F.when((edits > 0) & (edits >= shorter), F.flatten(F.transform(F.sequence(F.lit(0), edits), moved)))

    return F.array_distinct(F.flatten(F.array_compact(F.transform(F.sequence(F.lit(0), F.lit(MOST_EDITS)), of_length))))


def similar_names(names: DataFrame, name: str = "name") -> DataFrame:
    """Pairs (a, b) of hashes of distinct names that few enough edits turn into each other."""
    known = names.select(F.col(name).alias("name"), F.xxhash64(name).alias("id")).where(F.length("name") >= LETTERS_PER_EDIT)
    short = known.select(F.col("id").alias("a"), F.col("name").alias("shorter"), F.inline(_own_pieces(F.col("name"))))
    long = known.select(F.col("id").alias("b"), F.col("name").alias("longer"), F.inline(_met_pieces(F.col("name"))))
    met = short.join(long, ["length", "nth", "piece"]).where("a <> b")
    edits = F.levenshtein("shorter", "longer", MOST_EDITS)
    return met.where((edits >= 0) & (edits <= _edits(F.length("shorter")))).select("a", "b").distinct()


def name_variants(rows: DataFrame, column: str = "borrower") -> DataFrame:
    """Per distinct value: its rows, the values in its group, and the group's most frequent value.

    Values are compared in lower case with single spaces.  They link with at most
    two edits, one per full ten letters of the shorter value; links form groups.
    NULL is ignored.  Ties go to the smallest value.
    """
    counts = rows.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("rows"))
    values = counts.withColumn("name", F.regexp_replace(F.lower(column), r"\s+", " ")).withColumn("node", F.xxhash64("name"))
    joined = connected_components(similar_names(values.select("name").distinct()))
    grouped = values.join(joined, "node", "left").withColumn("group", F.coalesce("component", "node"))
    best = F.min(F.struct(F.negative("rows").alias("n"), F.col(column).alias("value")))["value"]
    proposed = grouped.groupBy("group").agg(F.count("*").alias("variants"), best.alias("proposed_name"))
    return grouped.join(proposed, "group").select(column, "rows", "variants", "proposed_name")
