"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_folder) and works on all documents the stage before it
kept; its result is written as Parquet and read again by the next. All stages but the last
return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import decontamination, language, lines, near_duplicates, packing
from quayside.llm.queries import tokenizer_path
from quayside.llm.storage import stored
from quayside.llm.text import keep_columns
from quayside.tables import read_table


def rest_of(docs: DataFrame, *used: str) -> Column:
    """All columns of ``docs`` but ``used``, as one."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in used])


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents without any recognisable language; fills in missing languages.

    If no document has a language to learn from, only texts without a letter can be told
    to have none; the others stay, their language unknown.
    """
    tagger = language.train_tagger(docs)
    if tagger is None:
        return docs.where(language.has_letter(F.col("text")))
    # The row goes along as one column, so none of its columns is taken for a result.
    tagged = language.identify(docs.select("text", rest_of(docs, "text").alias("rest")), tagger)
    kept = tagged.where(F.col("lang_pred") != language.UNKNOWN)
    return keep_columns(kept.select("text", "rest.*", F.col("lang_pred").alias("_found"))
                        .withColumn("lang", F.coalesce("lang", "_found")), docs)


def own_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Takes boilerplate lines out of the texts; every document stays."""
    used = ("doc_id", "source", "text")
    cleaned = (lines.remove_boilerplate(docs.select(*used, rest_of(docs, *used).alias("rest")), min_sites=10)
               .select(*used, "rest.*"))
    return keep_columns(cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)), docs)


def one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps one document of every group of near duplicates."""
    return near_duplicates.one_per_group(docs, shingle=3, max_bits=3)


def no_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    return decontamination.without_leaks(docs, read_table(spark, tables, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Places the documents' tokens in sequences of at most 1024."""
    return packing.pack(docs, tokenizer_path(), capacity=1024, end_id=2)


STAGES = [
    ("language", known_language),
    ("line dedup", own_lines),
    ("near duplicates", one_of_each),
    ("decontamination", no_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Applies all stages to the documents table in ``tables``."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
