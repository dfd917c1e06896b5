"""Removing boilerplate lines that many sites share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.storage import stored
from quayside.llm.text import keep_columns, let

# Registers of a sketch, as a power of two: about 1.6 % standard error.
SKETCH_LG_K = 12
# Estimates this far from the threshold, in relative terms, are replaced by exact counts.
NEAR = 0.07


def _row_key(id_col: str, text_col: str) -> Column:
    """Names a row across the join; rows without an id are named by their text."""
    return F.coalesce(F.col(id_col).cast("string"), F.concat(F.lit("text:"), F.sha1(F.coalesce(text_col, F.lit("")))))


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def site_spread(docs: DataFrame, min_sites: int, site_col: str = "source", text_col: str = "text") -> DataFrame:
    """(line_hash, sites) of the lines that stand on at least ``min_sites`` distinct sites.

    Copies of a whole text don't spread its lines: a text that stands on several sites adds
    one site to the count of each of its lines, as any other text does. The count is therefore
    the smaller of two: the sites a line stands on, and its witnesses. The witness of a text is
    its site, or the text itself if several sites have it. Blank lines and null sites don't count.

    A HyperLogLog sketch of each is kept per line hash; sketches merge, so a line that a third
    of all documents carry reaches the shuffle as one row per task. Lines whose estimate is
    near ``min_sites`` are counted exactly.
    """
    texts = (docs.select(F.col(site_col).cast("string").alias("site"), F.xxhash64(text_col).alias("text_hash"),
                         F.transform(F.filter(F.split(text_col, "\n"), lambda x: F.trim(x) != ""), _line_hash).alias("lines"))
             .where(F.col("site").isNotNull()))
    copied = stored(texts.groupBy("text_hash").agg(F.min("site").alias("low"), F.max("site").alias("high"))
                    .where("low <> high").select(F.col("text_hash").alias("copied")), "copied-texts")
    lines = (texts.join(copied, texts["text_hash"] == copied["copied"], "left")
             .select("site", F.coalesce("copied", F.xxhash64("site")).alias("witness"), F.explode("lines").alias("line_hash")))

    def sketched(col: str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(col, SKETCH_LG_K))

    estimates = stored(lines.groupBy("line_hash").agg(F.least(sketched("site"), sketched("witness")).alias("sites"))
                       .where(F.col("sites") >= min_sites * (1 - NEAR)), "spread")
    clear = estimates.where(F.col("sites") > min_sites * (1 + NEAR))
    near = estimates.where(F.col("sites") <= min_sites * (1 + NEAR)).select("line_hash")
    counted = (lines.join(near, "line_hash", "left_semi").groupBy("line_hash")
               .agg(F.least(F.count_distinct("site"), F.count_distinct("witness")).alias("sites"))
               .where(F.col("sites") >= min_sites))
    return clear.unionByName(counted)


def remove_boilerplate(docs: DataFrame, min_sites: int = 10, site_col: str = "source",
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text_col``, in unchanged row order and
    number, plus ``n_lines_removed``.

    A line is boilerplate if it stands on ``min_sites`` sites or more (compared without
    blanks at its ends), where copies of a whole text count as one; see :func:`site_spread`.
    Every such line goes, so a document without lines of its own becomes an empty text.
    Copies that differ in a line are different texts. Null texts stay null, repeated rows
    stay repeated, and an input column named ``n_lines_removed`` is replaced.
    """
    spread = site_spread(docs, min_sites, site_col, text_col).select("line_hash")
    marks = (docs.select(_row_key(id_col, text_col).alias("_key"), F.explode(F.split(text_col, "\n")).alias("_line"))
             .select("_key", _line_hash(F.col("_line")).alias("line_hash"))
             .join(spread, "line_hash", "left_semi")
             .groupBy("_key").agg(F.collect_set("line_hash").alias("_drop"))
             .withColumnRenamed("_key", "_marked"))
    keyed = docs.drop("n_lines_removed").withColumn("_key", _row_key(id_col, text_col))
    joined = keyed.join(marks, keyed["_key"] == marks["_marked"], "left")

    def cut(lines: Column) -> Column:
        kept = F.filter(lines, lambda x: ~F.array_contains(F.col("_drop"), _line_hash(x)))
        return F.struct(F.array_join(kept, "\n").alias("text"), (F.size(lines) - F.size(kept)).alias("n"))

    text = F.col(text_col)
    result = joined.withColumn("_cut", F.when(F.col("_drop").isNotNull(), let(F.split(text, "\n"), cut)))
    return (keep_columns(result.withColumn(text_col, F.coalesce("_cut.text", text))
                         .withColumn("_n", F.when(text.isNotNull(), F.coalesce("_cut.n", F.lit(0))).otherwise(0).cast("long")),
                         keyed.drop("_key").withColumn("_n", F.lit(0)))
            .withColumnRenamed("_n", "n_lines_removed"))
