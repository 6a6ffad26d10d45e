"""Allow and block rules on hosts and paths, applied to any number of urls in one sorted sweep.

A host's labels in reverse order (``com.example.blog.``) make a key of which the
keys of all parent domains are prefixes, so a rule covers one interval of the
sorted keys and intervals nest.  Urls and rules are sorted together; at every
url the rules opened last, one per number of labels, are the stack of those that
can still be active.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens import scratch

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; empty if there is none."""
    return F.coalesce(F.translate(F.regexp_extract(url, _URL, 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def reversed_host(host: Column) -> Column:
    return F.when(host == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit(".")))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", page_id: str = "page_id", url: str = "url") -> DataFrame:
    """The longest rule that fits each url, and its verdict: page_id, url, host, path, rule, verdict.

    ``rules`` has columns host, path and verdict.  A rule fits its host and all
    subdomains, for paths that start with its own; the one with most characters
    wins, of equal ones that with the longer host.  Urls that no rule fits get
    ``default`` and a NULL rule.  NULL urls and urls without ``://`` have an empty
    host and path; repeated rows repeat.  All rules of one host travel together.
    """
    scratch.checkpoint_root(pages.sparkSession)
    by_host = (
        rules.where(F.col("host").isNotNull() & F.col("verdict").isNotNull())
        .select(F.translate("host", _UPPER, _LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
        .groupBy("host")
        .agg(F.collect_set(F.struct("path", "verdict")).alias("rules"))
        .select(reversed_host(F.col("host")).alias("key"), F.struct(reversed_host(F.col("host")).alias("key"), "host", "rules").alias("opened"))
        .withColumn("depth", F.length(F.regexp_replace("key", r"[^.]+", "")))
    )
    depths = [r[0] for r in by_host.select("depth").distinct().orderBy("depth").collect()]
    urls = pages.select(F.col(page_id).alias("page_id"), F.col(url).cast("string").alias("url")).select(
        "page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")
    )
    urls = urls.withColumn("key", reversed_host(F.col("host"))).withColumn("is_url", F.lit(True))
    both = urls.unionByName(by_host.withColumn("is_url", F.lit(False)), allowMissingColumns=True)
    order = ["key", "is_url", "path", "url", "page_id"]
    ranges = both.repartitionByRange(*order).withColumn("range", F.spark_partition_id()).checkpoint()

    def opened(depth: int) -> Column:
        return F.when(F.col("depth") == depth, F.col("opened"))

    # Each range of keys starts with the rules opened last in the ranges before it.
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    last = ranges.groupBy("range").agg(*[F.max_by(opened(d), F.when(F.col("depth") == d, F.col("key"))).alias(f"last_{d}") for d in depths], F.count("*").alias("n"))
    carried = last.select("range", *[F.last(f"last_{d}", ignorenulls=True).over(earlier).alias(f"carried_{d}") for d in depths])
    so_far = Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    swept = ranges.select("*", *[F.last(opened(d), ignorenulls=True).over(so_far).alias(f"here_{d}") for d in depths])
    swept = swept.where("is_url").join(F.broadcast(carried), "range")  # one row per range
    stack = [F.coalesce(f"here_{d}", f"carried_{d}") for d in depths]

    def fitting(active: Column) -> Column:
        fits = F.filter(active["rules"], lambda r: F.startswith(F.col("path"), r["path"]))
        sized = F.transform(
            fits,
            lambda r: F.struct(
                (F.length(active["host"]) + F.length(r["path"])).alias("length"),
                F.length(active["host"]).alias("host_length"),
                F.concat(active["host"], r["path"]).alias("rule"),
                r["verdict"].alias("verdict"),
            ),
        )
        return F.when(F.startswith(F.col("key"), active["key"]), sized)

    empty = F.array().cast("array<struct<length:int,host_length:int,rule:string,verdict:string>>")
    found = F.array_max(F.concat(empty, *[F.coalesce(fitting(x), empty) for x in stack]))
    return swept.select("page_id", "url", "host", "path", found.alias("found")).select(
        "page_id", "url", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", F.lit(default)).alias("verdict")
    )
