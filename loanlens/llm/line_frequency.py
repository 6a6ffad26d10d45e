"""Document quality: repetition within a text, and lines that too many documents of a host share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens import scratch
from loanlens.llm.text_columns import SPACE, let, split_words, without

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5

# Tables of at most this many common lines, over all hosts, are sent to every task.
BROADCAST_LINES = 1_000_000


def repeated_window_words(words: Column) -> Column:
    """Number of words that lie in a window of five words found twice or more in the array."""

    def hashes(w: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(w) - (WINDOW_WORDS - 1))
        return F.transform(starts, lambda i: F.xxhash64(*[F.element_at(w, (i + k).cast("int")) for k in range(WINDOW_WORDS)]))

    def covered(h: Column) -> Column:
        placed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("at"))))

        def places(p: Column) -> Column:
            def like(x: Column, other: Column) -> Column:
                return F.coalesce(F.get(p, other)["h"] == x["h"], F.lit(False))

            flagged = F.transform(p, lambda x, i: F.when(like(x, i - 1) | like(x, i + 1), x["at"]))
            return F.sort_array(F.filter(flagged, lambda x: x.isNotNull()))

        def words_in(starts: Column) -> Column:
            widths = F.transform(
                starts, lambda x, i: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(starts, i + 1) - x, F.lit(WINDOW_WORDS)))
            )
            return F.aggregate(widths, F.lit(0), lambda total, x: total + x)

        return let(let(placed, places), words_in)

    return F.when(F.size(words) <= WINDOW_WORDS, 0).otherwise(
        let(hashes(words), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))
    )


def text_statistics(text: Column) -> Column:
    """Word, character, symbol and repetition counts of a whole text as one struct of longs."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(f"[^{SPACE}]"))
    return let(
        split_words(text),
        lambda words: F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.length(without(text, SPACE)).cast("bigint").alias("word_chars"),
            F.length(without(text, f"^{SYMBOLS}")).cast("bigint").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
            repeated_window_words(words).cast("bigint").alias("n_repeat_words"),
        ),
    )


def _normalised(line: Column) -> Column:
    """A line in lower case with single spaces; ``line`` is in lower case already."""
    return F.trim(F.regexp_replace(line, f"[{SPACE}]+", " "))


def line_facts(text: Column) -> Column:
    """The lines of a text that have words: hash of the line in lower case with single spaces, and its number of words."""
    lines = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), "\n", -1), lambda line: line.rlike(f"[^{SPACE}]"))
    return F.transform(
        lines,
        lambda line: let(
            _normalised(line),
            lambda x: F.struct(F.xxhash64(x).alias("line"), (F.length(without(x, "^ ")) + 1).alias("words")),
        ),
    )


def without_lines(text: Column, gone: Column) -> Column:
    """The text without the lines whose hashes are in the array ``gone``; all others stay as they are."""
    kept = F.filter(F.split(text, "\n", -1), lambda line: ~F.array_contains(gone, F.xxhash64(_normalised(F.lower(line)))))
    return F.array_join(kept, "\n")


def _per_host(lines: DataFrame) -> DataFrame:
    return lines.groupBy("host").agg(F.collect_list("line").alias("common"), F.first("documents").alias("documents"))


def _with_common(df: DataFrame, common: DataFrame) -> DataFrame:
    """Adds each host's common lines; the table of them goes to every task while it is small."""
    small = common.agg(F.coalesce(F.sum(F.size("common")), F.lit(0))).first()[0] <= BROADCAST_LINES
    return df.join(F.broadcast(common) if small else common, "host", "left")


def common_lines(docs: DataFrame, most_share: float, least_documents: int) -> DataFrame:
    """Lines that stand in too many documents of a host.

    ``docs`` has columns host and lines, the distinct line hashes of a document.
    Documents of a host with the same lines are copies and count as one, so that
    the text of a page with many copies is no boilerplate.  Returns host, common
    (an array of lines) and documents.  A host has at most its mean number of
    lines per document, divided by ``most_share``, of them.
    """
    too_many = (F.col("holders") >= least_documents) & (F.col("holders") > F.col("documents") * most_share)
    different = docs.select("host", F.sort_array("lines").alias("lines")).distinct().checkpoint()
    per_host = different.groupBy("host").agg(F.count("*").alias("documents"))
    holders = different.select("host", F.explode("lines").alias("line")).groupBy("host", "line").agg(F.count("*").alias("holders"))
    frequent = holders.where(F.col("holders") >= least_documents)
    return _per_host(frequent.join(per_host, "host").where(too_many)).checkpoint()


def judge_documents(
    docs: DataFrame,
    most_share: float = 0.005,
    least_documents: int = 20,
    least_left: float = 0.2,
    least_words: int = 10,
    doc_id: str = "doc_id",
    text: str = "text",
    host: str = "source",
) -> DataFrame:
    """Statistics of every document and whether to keep it: the rows of ``docs`` in ``row``, with columns beside it.

    Base rule (``base_failed``): fewer than ``least_words`` words, or more than a
    fifth of them in windows of five words that repeat.  Other documents are
    judged by what is left without boilerplate: lines held by at least
    ``least_documents`` documents and over ``most_share`` of the host's documents,
    counting documents with the same lines once.  A document is rejected if fewer
    than ``least_left`` of its words, or than ``least_words``, are left
    (``words_left``).  ``text_left`` is the text without the boilerplate.

    NULL and blank texts fail; NULL hosts are one host; repeated rows are judged
    each; NULL ids stay NULL.
    """
    scratch.checkpoint_root(docs.sparkSession)
    judged = docs.select(
        F.struct("*").alias("row"),
        F.col(doc_id).alias("doc_id"),
        F.xxhash64(F.col(host)).alias("host"),
        F.col(text).cast("string").alias("text"),
    )
    lines = judged.select("host", line_facts(F.col("text")).alias("facts")).select(
        "host", F.array_distinct(F.transform("facts", lambda x: x["line"])).alias("lines")
    )
    common = common_lines(lines.where(F.size("lines") > 0), most_share, least_documents)
    lost = F.aggregate(
        F.filter(line_facts(F.col("text")), lambda x: F.array_contains(F.col("common"), x["line"])),
        F.lit(0),
        lambda total, x: total + x["words"],
    )
    judged = _with_common(judged, common.select("host", "common")).select(
        "row",
        "doc_id",
        text_statistics(F.col("text")).alias("s"),
        F.when(F.col("common").isNull(), 0).otherwise(lost).alias("lost"),
        F.when(F.col("common").isNull(), F.col("text")).otherwise(without_lines(F.col("text"), F.col("common"))).alias("text_left"),
    )
    judged = judged.select("row", "doc_id", "s.*", (F.col("s.n_words") - F.col("lost")).alias("words_left"), "text_left")
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    depleted = (F.col("words_left") < least_words) | (F.col("words_left") < least_left * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & ~depleted)
