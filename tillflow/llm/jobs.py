"""Ready-to-run jobs over the tables of a data folder, one function for each operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm import (bpe, exact_dedup, html_text, licenses, mixing, near_dedup, sharding, token_files, toxicity,
                          vector_codes)
from tillflow.session import read_table, run_dir


def word_vocabulary() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all documents, with sources weighted 3, 1, 2 in turn, takes of each."""
    return (mixing.mix_sources(read_table(spark, data_dir, "documents"))
            .select("doc_id", "size", "source_size", "target", "taken"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    return bpe.round_trip(read_table(spark, data_dir, "documents"), word_vocabulary())


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the one that stays of those with the same text."""
    return exact_dedup.mark_copies(read_table(spark, data_dir, "documents"))


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids, ended by id 1, to files and read back where each lies."""
    path = f"{run_dir(spark, 'token-files')}/ids"
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path, word_vocabulary(), end_id=1)
    return token_files.read_token_files(spark, path)


def _held_out():
    """Rows that no model learns from: a quarter of the documents by the checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def fitted_toxicity(spark: SparkSession, data_dir: str) -> toxicity.CompressionClassifier:
    """The classifier trained on labelled documents that aren't held out."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic").where(~_held_out())
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return toxicity.fit(docs.join(labels, "doc_id"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, and whether it was held out from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return (toxicity.score(docs, fitted_toxicity(spark, data_dir))
            .select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "score", "predicted"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their two-word shingles."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"), width=2, similarity=0.8)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_text(read_table(spark, data_dir, "pages"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names, and where."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of all documents with near-equal bytes, cut along source, language and length."""
    return (sharding.shard(read_table(spark, data_dir, "documents"), shards=8)
            .withColumn("law", F.lit("bytes")).withColumn("grown_shard", F.lit(None).cast("int"))
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte codes of all embeddings, with the errors that they bring."""
    return vector_codes.compress(read_table(spark, data_dir, "embeddings")).select(
        "vec_id", "code", "error", "label_error", "codebooks_sha256")
