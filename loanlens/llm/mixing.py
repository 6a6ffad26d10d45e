"""A training mix that gives every source its share of words, best documents first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens import scratch

# Tables of at most this many sources are sent to every task; larger ones are joined by shuffle.
BROADCAST_SOURCES = 50_000

# Documents of a source are ranked in parts of about this many.
PART_ROWS = 4096


def share_words(sources: DataFrame, share: float, most_epochs: float) -> DataFrame:
    """Adds ``target``: words of each source, by weight, no source above ``most_epochs`` times its size.

    ``sources`` has one row per source with ``source_size`` and ``weight``.  What
    a source cannot take goes to the others by their weights, again and again
    until none is above its limit; only sums reach the driver.
    """
    limit = F.col("source_size") * F.lit(float(most_epochs))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    wanted = min(share, most_epochs) * total
    level = 0.0
    while True:
        full = limit <= F.lit(level) * F.col("weight")
        taken, weight = sources.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        if not weight:
            return sources.withColumn("target", F.when(F.col("weight") > 0, limit).otherwise(0.0))
        raised = (wanted - (taken or 0.0)) / weight
        if raised <= level * (1 + 1e-12):
            return sources.withColumn("target", F.least(limit, F.lit(level) * F.col("weight")))
        level = raised


def _with_sources(df: DataFrame, sources: DataFrame, few: bool) -> DataFrame:
    small = F.broadcast(sources) if few else sources
    return df.join(small.withColumnRenamed("source", "of_source"), F.col("source").eqNullSafe(F.col("of_source")), "left").drop("of_source")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    quality: Column,
    share: float = 1.5,
    most_epochs: float = 2.0,
    seed: int = 17,
    doc_id: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """How many words of each document a mix takes: the rows of ``docs`` in ``row``, with columns beside it.

    ``weights`` has one row (source, weight) per source; a source that it lacks,
    or whose weight is NULL or not above 0, gives nothing.  The sources' targets
    add up to ``share`` times all words and stay within ``most_epochs`` times
    their sizes.  Each source first gives as many complete epochs as its target
    holds.  The rest comes from a weighted draw without replacement: documents
    rank by ``-ln(u) / quality`` with u from a hash of their id, and are taken in
    that order until the words are enough; the last one gives only the words
    still missing, and rows that tie with it share them.

    Returns row, doc_id, source, size, source_size, target, epochs (complete
    copies) and extra (words beyond them).  NULL sources are one source; NULL ids
    are drawn alike; a quality that is NULL or not above 0 counts as the lowest.
    Reruns agree.
    """
    chance = (F.xxhash64(F.col(doc_id), F.lit(seed)).bitwiseAND(F.lit((1 << 52) - 1)) + F.lit(0.5)) / F.lit(float(1 << 52))
    chance = F.coalesce(chance, F.lit(0.5))
    scored = docs.select(
        F.struct("*").alias("row"),
        F.col(doc_id).alias("doc_id"),
        F.col(source).alias("source"),
        F.coalesce(size, F.lit(0)).cast("bigint").alias("size"),
        # 1 - exp(-key) orders like the key -ln(u) / quality and lies between 0 and 1.
        (1 - F.pow(chance, 1 / F.greatest(F.coalesce(quality, F.lit(0.0)), F.lit(1e-3)))).alias("rank"),
    )
    scratch.checkpoint_root(docs.sparkSession)
    ranks = scored.select("source", "size", "rank").checkpoint()
    sizes = ranks.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    known = weights.select(F.col("source").alias("of_source"), F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight"))
    sources = (
        sizes.join(known, F.col("source").eqNullSafe(F.col("of_source")), "left")
        .select("source", "source_size", "rows", F.coalesce("weight", F.lit(0.0)).cast("double").alias("weight"))
        .checkpoint()
    )
    few = sources.count() <= BROADCAST_SOURCES
    targets = (
        share_words(sources, share, most_epochs)
        .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("rest", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("bigint"))
        .withColumn("parts", F.ceil(F.col("rows") / PART_ROWS))
        .checkpoint()
    )
    # Sums of parts of the ranking find the part that reaches the rest; only its rows are sorted.
    placed = _with_sources(ranks, targets.select("source", "rest", "parts"), few).withColumn("part", F.floor(F.col("rank") * F.col("parts")))
    by_part = Window.partitionBy("source").orderBy("part")
    reached = (
        placed.groupBy("source", "part", "rest")
        .agg(F.sum("size").alias("words"))
        .withColumn("before", F.sum("words").over(by_part) - F.col("words"))
        .where((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("words") > F.col("rest")))
        .select("source", F.col("part").alias("last_part"), "before")
    )
    by_rank = Window.partitionBy("source").orderBy("rank")
    last = (
        _with_sources(placed, reached, few)
        .where(F.col("part") == F.col("last_part"))
        .groupBy("source", "rest", "before", "rank")
        .agg(F.sum("size").alias("words"), F.count("*").alias("ties"))
        .withColumn("before", F.col("before") + F.sum("words").over(by_rank) - F.col("words"))
        .where((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("words") > F.col("rest")))
        .select("source", F.col("rank").alias("last_rank"), ((F.col("rest") - F.col("before")) / F.col("ties")).alias("last_words"))
    )
    plan = targets.select("source", "source_size", "target", "epochs", "rest").join(
        last.withColumnRenamed("source", "of_source"), F.col("source").eqNullSafe(F.col("of_source")), "left"
    )
    plan = plan.drop("of_source").checkpoint()
    extra = (
        F.when(F.col("rest") <= 0, 0)
        .when(F.col("last_rank").isNull() | (F.col("rank") < F.col("last_rank")), F.col("size"))
        .when(F.col("rank") == F.col("last_rank"), F.least(F.col("size"), F.floor("last_words")))
        .otherwise(0)
    )
    return _with_sources(scored, plan, few).select(
        "row", "doc_id", "source", "size", "source_size", "target", F.col("epochs").cast("int").alias("epochs"), extra.cast("bigint").alias("extra")
    )
