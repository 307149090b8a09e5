"""Corpus jobs: each takes a session and a data folder and returns a DataFrame.

A data folder holds ``documents``, ``embeddings``, ``benchmark`` and
``labels`` as ``<table>.parquet``. Every job reads its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolake.llm import (decontamination, embedding_links, lexical_search, mixing, quality,
                            repeated_passages, sharding, shingle_join, token_files, toxicity,
                            word_runs)
from chronolake.sources.tables import table_path

END_ID = 2


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def token_index(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of all documents, written as binary files and read back."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_files.read_documents(
        token_files.write_tokens(read(spark, data_dir, "documents"), vocabulary, END_ID))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and from which items."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, read(spark, data_dir, "benchmark"))
    hits = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return found.select("doc_id", "found").select(
        "doc_id", F.col("found.n_words").alias("n_words"), hits.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "found.items").cast("binary"), 256).alias("items_sha256"),
        (hits > 0).alias("contaminated"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word runs."""
    return shingle_join.similar_documents(read(spark, data_dir, "documents")).select(
        "doc_id", "n_shingles", "component_id")


def fold(number: int, folds: int = 5) -> Column:
    """True for documents whose id falls in one of the folds; a null id is in fold 0."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds == number


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learned without the labels of fold 0."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    score = toxicity.fit(docs, read(spark, data_dir, "labels"), ~fold(0))
    return docs.select("doc_id", fold(0).alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in 24 shards of near-equal bytes."""
    docs = read(spark, data_dir, "documents").select(
        "doc_id", sharding.text_size().alias("size"), sharding.text_key().alias("group_key"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    placed = docs.join(sharding.shard_groups(docs.select("group_key", "size")), "group_key")
    return sharding.slots(placed, ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups among all embeddings with a cosine of 0.9 or more."""
    return embedding_links.linked_vectors(read(spark, data_dir, "embeddings"))


def labelled_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domain of each labelled document: its language and quality mark."""
    docs = read(spark, data_dir, "documents").select("doc_id", "lang")
    return read(spark, data_dir, "labels").join(docs, "doc_id").select(
        "doc_id", F.concat("lang", F.lit("/"), F.col("quality").cast("string")).alias("domain"))


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate of every document in a mix that raises small domains."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return mixing.rated_documents(docs, labelled_domains(spark, data_dir)).select(
        "doc_id", "mix.*", mixing.copies("mix.rate").alias("copies"))


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share, as word ranges."""
    found = repeated_passages.repeated_passages(read(spark, data_dir, "documents"))
    words = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return found.select("doc_id", words.alias("n_repeated"), "spans")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that fit the words of each benchmark item best."""
    return lexical_search.ranked_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents, learned without the labels of fold 0."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    score = quality.fit(docs, read(spark, data_dir, "labels"), ~fold(0))
    return docs.select("doc_id", fold(0).alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))


def run_report(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in each text: how many, the one that repeats most often, and digests of
    all runs and of the text without its repetitions. Without runs the columns of the one are null."""
    found = docs.select("doc_id", word_runs.word_runs("text").alias("found")).select("doc_id", "found.*")
    # Compared as exact fractions; of equal ones the first stays.
    most = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines).cast("binary"), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
