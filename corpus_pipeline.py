"""Turn raw documents into packed training sequences, one stored stage after the other.

Each stage takes the documents its predecessor kept and, but for the last,
returns documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import decontaminate, jobs, language, secret_scan, simhash
from tidewater.session import new_run_dir
from tidewater.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled documents teach.

    Texts without letters go, and texts that no language's model shortens.
    """
    found = language.predict(jobs.language_model(docs), F.col("text"))
    known = (F.col("_found.lang") != language.UNKNOWN) & (F.col("_found.bits_per_symbol") < 6)
    return docs.withColumn("_found", found).where(known).drop("_found")


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies.

    All texts without words, NULL ones included, count as copies of one another.
    """
    groups = simhash.near_duplicates(docs, shingle_words=3, max_distance=3)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark; texts without words stay."""
    leaks = decontaminate.contaminated(docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti")


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep every document and replace the secrets in its text; NULL and empty texts stay as they are."""
    forest = secret_scan.train_forest(secret_scan.starter_findings(spark))
    # The document goes along in one column, so none of its own is mistaken for what the scan adds.
    cleaned = secret_scan.scan(docs.select("text", F.struct("*").alias("doc")), forest)
    changes = {"text": F.col("cleaned"), "n_chars": F.when(F.size("found") == 0, F.col("doc.n_chars")).otherwise(
        F.length("cleaned").cast("long"))}
    return cleaned.select(*(changes.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the token ids of every document in training sequences; a text without words is its end id alone."""
    return jobs.pack_documents(docs)


STAGES = [
    ("language", known_languages),
    ("near_duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns what the last one stored."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
