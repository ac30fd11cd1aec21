"""The package's operators applied to the tables of a data folder.

Every job takes the session and the folder and works on whole tables:
``documents``, ``pages``, ``embeddings`` and ``benchmark``.  Tokenizer files
are looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import (
    decontaminate,
    html_text,
    language,
    merkle,
    packing,
    repeats,
    secret_scan,
    simhash,
    superminhash,
    token_store,
    topk,
    whitening,
)
from tidewater.session import new_run_dir
from tidewater.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page, without anything around the article."""
    return html_text.extract_main_text(read_table(spark, data_dir, "pages"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash over three-word shingles and the group of near copies it is in."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to a compressed store and report each document as read back from it."""
    path = new_run_dir(spark, "token-store")
    token_store.write_store(read_table(spark, data_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_store.read_store(spark, path).select(
        "doc_id", "start", F.expr("length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each tokenized document goes in training sequences of 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def pack_documents(documents: DataFrame) -> DataFrame:
    pieces = packing.token_pieces(documents, tokenizer_file("byte_bpe_50k.json"), capacity=2048, end_id=0)
    return packing.pack(pieces, capacity=2048)


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in documents, by position, length, hash and score."""
    forest = secret_scan.train_forest(secret_scan.starter_findings(spark))
    return secret_scan.secrets(read_table(spark, data_dir, "documents"), forest)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages that documents hold, also with some words replaced."""
    return decontaminate.contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    vectors = topk.scaled_vectors(read_table(spark, data_dir, "embeddings"), scale=256)
    return topk.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def held_out() -> F.Column:
    """A quarter of the documents, by id, that no language is learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def language_model(documents: DataFrame) -> language.LanguageModel:
    return language.learn(documents.where(~held_out()))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, told from its text alone."""
    documents = read_table(spark, data_dir, "documents")
    found = language.identify(documents, language_model(documents))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "bits_per_symbol")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words left after long passages of earlier documents are removed, as counts and a digest."""
    kept = repeats.remove_repeats(read_table(spark, data_dir, "documents"), window_words=13)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word shingles, and the one kept of each."""
    return superminhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=5, percent=85)


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector along the eight largest principal components, scaled to variance one."""
    vectors = topk.scaled_vectors(read_table(spark, data_dir, "embeddings"), scale=1024)
    return whitening.whiten(vectors.select("vec_id", F.transform("v", lambda x: x + 100_000).alias("v")), k=8)


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash trees over all documents by language, and whether each document still proves to be in them.

    One document in seven is checked in a changed form, with one character
    more in its count, so the proofs are seen to fail where they should.
    """
    def leaf(n_chars: Column) -> Column:
        return merkle.hashed_fields("doc_id", "source", "lang", n_chars, "text")

    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    records = read_table(spark, data_dir, "documents").select(
        F.col("lang").alias("grp"), F.col("doc_id").alias("key"), leaf(F.col("n_chars")).alias("hash"),
        F.when(changed, leaf(F.col("n_chars") + 1)).alias("changed"))
    found = merkle.manifest(records, ["changed"])
    return found.select(
        F.col("key").alias("doc_id"), "leaf", "subroot", "root", merkle.siblings_digest(F.col("proof")).alias("proof_sha256"),
        merkle.folded(F.coalesce("changed", "leaf"), F.col("proof")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
