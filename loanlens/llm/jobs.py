"""Jobs that apply the corpus operators to the tables of a folder, each (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.llm import (
    decontamination,
    language,
    licenses,
    line_frequency,
    mixing,
    packing,
    page_text,
    pattern_packing,
    ranked_search,
    similar_documents,
    url_rules,
)
from loanlens.llm import repeated_passages as passages
from loanlens.llm.text_columns import count_words, without
from loanlens.sources.tables import read_table

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# host, path, verdict
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence statements of all documents: where the three common phrases stand, and the labels of all signatures."""
    found = licenses.license_statements(read_table(spark, tables_dir, "documents"), PHRASES)
    starts = F.transform("places", lambda p: p["first"].cast("bigint"))
    base = F.array_distinct(F.transform("places", lambda p: p["label"]))
    certainties = F.transform("statements", lambda s: s["certainty"])
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(F.sort_array(base), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union(base, F.transform("statements", lambda s: s["label"]))), ",").alias("labels"),
        F.coalesce(F.array_max(certainties), F.when(F.size("places") > 0, 0.6), F.lit(0.0)).alias("score"),
    )


def text_quality(text: Column) -> Column:
    """Between 0 and 1, lower the more of a text is neither letters nor white space."""
    return 1 / (1 + 10 * F.length(without(text, r"\p{L}\s")) / F.greatest(F.length(text), F.lit(1)))


def source_weights(docs: DataFrame) -> DataFrame:
    """The sources in code point order, NULL last, with weights 5, 2 and 1 in turn."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(SOURCE_WEIGHTS)
    return docs.select("source").distinct().select("source", F.get(F.array(*map(F.lit, SOURCE_WEIGHTS)), turn).alias("weight"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A mix of 150% of all words in which sources weigh 5, 2 and 1 in turn and none gives more than two epochs."""
    docs = read_table(spark, tables_dir, "documents")
    mixed = mixing.mix_sources(docs, source_weights(docs), count_words(F.col("text")), text_quality(F.col("text")))
    taken = F.col("epochs") * F.col("size") + F.col("extra")
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "source")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of benchmark items in the documents, replaced words included."""
    return decontamination.benchmark_overlaps(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def packed_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as rows of 2048 token ids."""
    return packing.packed_tokens(read_table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document goes in sequences of 2048 tokens, with a checksum of its ids."""
    placed = pattern_packing.pack_documents(read_table(spark, tables_dir, "documents"))
    return placed.select("doc_id", "piece", "start", F.col("length").cast("bigint").alias("length"), F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best by the terms they share."""
    return ranked_search.ranked_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's url judged by the allow and block rules."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, tables_dir, "pages"), rules)


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled three quarters that are not held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, tables_dir, "documents")
    predicted = language.predict(docs, language.train(docs.where(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every page."""
    return page_text.page_texts(read_table(spark, tables_dir, "pages"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is worth keeping."""
    judged = line_frequency.judge_documents(read_table(spark, tables_dir, "documents"))
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "words_left"]
    return judged.select(*names)


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return similar_documents.similar_documents(read_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without passages of 13 words and more that an earlier document has, as a digest of the kept words."""
    kept = passages.without_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
