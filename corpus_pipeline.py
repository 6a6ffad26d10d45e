"""From raw documents to packed training rows.

Five stages run one after the other, each over all that the one before kept:
documents of poor quality go, one of each group of similar documents stays,
documents that quote a benchmark go, sources are mixed, and the mix is packed
into rows of token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens import scratch
from loanlens.llm import decontamination, jobs, line_frequency, mixing, packing, similar_documents
from loanlens.llm.text_columns import count_words
from loanlens.sources.tables import read_table

# Lists of at most this many ids are sent to every task; longer ones are joined by shuffle.
BROADCAST_IDS = 2_000_000

# Sources weigh by their words to this power, so that small ones gain a little.
SIZE_POWER = 0.9


def _small(ids: DataFrame) -> DataFrame:
    ids = ids.checkpoint()
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep, without the boilerplate lines of their hosts."""
    row = F.col("row").withField("text", F.col("text_left"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("text_left").cast(docs.schema["n_chars"].dataType))
    return line_frequency.judge_documents(docs).where("kept").select(row.alias("row")).select("row.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of similar ones.

    Rows with the same id are one document, of which one row stays.  Rows
    without an id stay.
    """
    groups = similar_documents.similar_documents(docs).where("doc_id IS NOT NULL")
    ids = groups.groupBy("doc_id").agg(F.min("component_id").alias("first"), F.count("*").alias("rows"))
    ids = ids.where("doc_id <> first OR rows > 1").checkpoint()
    repeated = ids.where("doc_id = first").select("doc_id")
    one_each = docs.join(_small(repeated), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return docs.join(_small(ids.select("doc_id")), "doc_id", "left_anti").unionByName(one_each).select(*docs.columns)


def drop_benchmark_quotes(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.without_overlaps(docs, read_table(spark, tables_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Half as many words again as the documents have, as whole documents, each once or more often.

    The last document drawn from a source is whole too, so that a source may
    exceed its target by less than that document.
    """
    size = count_words(F.col("text"))
    weights = docs.groupBy("source").agg(F.pow(F.sum(size).cast("double"), F.lit(SIZE_POWER)).alias("weight"))
    mixed = mixing.mix_sources(docs, weights, size, jobs.text_quality(F.col("text")))
    copies = F.col("epochs") + (F.col("extra") > 0).cast("int")
    return mixed.where(copies > 0).select("row", F.explode(F.sequence(F.lit(1), copies)).alias("copy")).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Rows of token ids that hold all documents of the mix."""
    return packing.packed_tokens(docs)


STAGES = [
    ("quality rules", keep_good),
    ("similar documents", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_quotes),
    ("source mix", mix),
    ("packed tokens", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``; what each keeps is written to the checkpoint folder and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        folder = scratch.new_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
