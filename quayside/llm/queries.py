"""Corpus jobs over a folder of tables: each takes a session and the folder and returns a
DataFrame with one row per document (or per piece or match) and its digest columns."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import (clustering, decontamination, language, lines, near_duplicates, packing, quality, repeats,
                          resampling, scoring, secrets, token_counts)
from quayside.tables import read_table


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Each document with its fingerprint (hex) and the smallest doc_id of its group."""
    found = near_duplicates.near_duplicates(read_table(spark, tables, "documents"), shingle=3, max_bits=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's pieces with their place in sequences of at most 1024 tokens."""
    return packing.pack(read_table(spark, tables, "documents"), tokenizer_path(), capacity=1024, end_id=2)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language per document; a third of the documents is held out of training."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    tagger = language.train_tagger(docs.where(~held_out))
    return (language.identify(docs.select("doc_id", "text"), tagger)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Text statistics and verdict of the quality rules per document."""
    return quality.quality_rules(read_table(spark, tables, "documents"))


def documents_without_boilerplate(spark: SparkSession, tables: str) -> DataFrame:
    """Documents without the lines that ten or more sources share."""
    docs = read_table(spark, tables, "documents").select("doc_id", "source", "text")
    return lines.remove_boilerplate(docs, min_sites=10)


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that contain a benchmark item, with how much of it and in how many tiles."""
    return decontamination.benchmark_leaks(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and positions of secrets per document; ``base_sha256`` digests the known forms."""
    found = secrets.secret_spans(read_table(spark, tables, "documents"))
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    told = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    known = F.filter("spans", lambda s: s["kind"] != secrets.ENTROPY)
    return found.select("doc_id", *[of(k).alias(f"n_{k}") for k in secrets.FORMS],
                        F.sha2(told(known), 256).alias("base_sha256"), told(F.col("spans")).alias("spans"))


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Exact token count per document, and whether it exceeds a 1024-token sequence."""
    found = token_counts.token_counts(read_table(spark, tables, "documents"), tokenizer_path())
    return found.withColumn("over_limit", F.col("n_tokens") > 1024)


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Language-model scores per document; a tenth of the documents is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return scoring.score_texts(read_table(spark, tables, "documents"), held_out)


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without 400-byte strings that occur again anywhere."""
    found = repeats.remove_repeats(read_table(spark, tables, "documents"), length=400)
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_like_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's likeness to the benchmark texts; the drawn tenth has a rank."""
    return resampling.resample(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"),
                               percent=10, min_words=20, seed=2024, longest=1, n_buckets=10_000)


def embedding_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster of each 64-component embedding, with a digest of its centroid."""
    found = clustering.cluster_vectors(read_table(spark, tables, "embeddings"), k=8, rounds=10, size=64, seed=3)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
