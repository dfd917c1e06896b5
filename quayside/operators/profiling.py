"""Profiles of landed records: per-day and per-file counts, lateness, skew, re-deliveries.

Reports that need both row and distinct-row counts aggregate twice: first over every
column (the distinct rows, each with its multiplicity), then over the report key. The
first aggregate runs partially before its shuffle, so heavy copies collapse map-side;
the second is keyed by a small key and is cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.dates import MICROS_PER_DAY, utc_date_parts
from quayside.functions.text import fold_code
from quayside.operators.transform import quoted

DAY = ["year", "month", "day"]


def _with_day(df: DataFrame, date_col: str = "date") -> DataFrame:
    year, month, day = utc_date_parts(quoted(date_col), df.schema[date_col].dataType)
    return df.withColumns({"year": year, "month": month, "day": day})


def distinct_with_counts(df: DataFrame) -> DataFrame:
    """Each distinct row once, with ``copies`` = how many times it occurs."""
    return df.groupBy(*[quoted(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("copies"))


def late_micros(date_col: str = "date", loaded_col: str = "loaded_at") -> Column:
    return F.unix_micros(F.col(loaded_col)) - F.unix_micros(F.col(date_col))


def daily_partition_stats(records: DataFrame, date_col: str = "date") -> DataFrame:
    """Per UTC day of date: rows, distinct rows, distinct accounts and late rows.

    A late row was loaded 24 hours or more after its date; null dates form one group.
    """
    counted = _with_day(distinct_with_counts(records), date_col)
    late = F.coalesce(late_micros(date_col) >= F.lit(MICROS_PER_DAY), F.lit(False))
    return counted.groupBy(*DAY).agg(
        F.sum("copies").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("account_id").alias("accounts"),
        F.coalesce(F.sum(F.when(late, F.col("copies"))), F.lit(0)).cast("long").alias("late_rows"))


def duplicate_report(records: DataFrame, file_col: str = "src_file") -> DataFrame:
    """Per landed file: rows, distinct rows and exact duplicate rows."""
    counted = distinct_with_counts(records)
    return (counted.groupBy(file_col)
            .agg(F.sum("copies").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .withColumn("duplicate_rows", F.col("rows") - F.col("distinct_rows")))


def late_arrival_report(records: DataFrame, date_col: str = "date") -> DataFrame:
    """Histogram of whole days between date and load (floored; early rows are negative)."""
    lag = late_micros(date_col)
    lag_days = ((lag - F.pmod(lag, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("long")
    return (records.where(F.col(date_col).isNotNull())
            .groupBy(lag_days.alias("lag_days")).agg(F.count(F.lit(1)).alias("rows")))


def hot_key_report(records: DataFrame, key: str = "account_id", k: int = 10) -> DataFrame:
    """The ``k`` keys with most rows, ties to the smaller key, with their share of all rows.

    Counting is a two-phase aggregate, so a key holding a large share of rows is
    pre-counted in every task before the shuffle. The total is a scalar subquery.
    """
    total = records.select(F.count(F.lit(1))).scalar()
    counts = (records.where(F.col(key).isNotNull())
              .groupBy(key).agg(F.count(F.lit(1)).alias("rows")))
    top = counts.orderBy(F.desc("rows"), F.asc(key)).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("rows"), F.asc(key))).cast("int").alias("rank"),
        key, "rows", (F.col("rows") / total).alias("share"))


def relanded_records(records: DataFrame) -> DataFrame:
    """Records (row_id) delivered under two or more distinct landed files."""
    return (records.where(F.col("row_id").isNotNull())
            .groupBy("row_id").agg(F.count_distinct("src_file").alias("files"),
                                   F.min("loaded_at").alias("first_loaded_at"),
                                   F.max("loaded_at").alias("last_loaded_at"))
            .where(F.col("files") >= 2))


def amended_row_ids(records: DataFrame) -> DataFrame:
    """Records whose (kind, amount) changed between deliveries; nulls compare equal."""
    return (records.groupBy("row_id")
            .agg(F.count_distinct(F.struct("kind", "amount")).alias("versions"),
                 F.min("loaded_at").alias("first_loaded_at"),
                 F.max("loaded_at").alias("last_loaded_at"))
            .where(F.col("versions") >= 2))


def category_variants(records: DataFrame, columns: tuple[str, ...] = ("kind", "region", "currency")) -> DataFrame:
    """Every raw spelling of each code column, its trimmed lower-case form and row count."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), quoted(c).cast("string").alias("raw_value"))
                      for c in columns])
    exploded = records.select(F.inline(pairs))
    return (exploded.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))
            .select("column_name", "raw_value", fold_code(F.col("raw_value")).alias("normalized"), "rows"))


def reconcile_publish_counts(records: DataFrame, published: DataFrame, date_col: str = "date",
                             stamp_col: str = "processed_date") -> DataFrame:
    """Per UTC day: landed rows, distinct rows expected after stamping, rows published."""
    unstamped = records.drop(*[c for c in records.columns if c.lower() == stamp_col.lower()])
    landed = _with_day(distinct_with_counts(unstamped), date_col).groupBy(*DAY).agg(
        F.sum("copies").cast("long").alias("source_rows"), F.count(F.lit(1)).alias("expected_rows"),
        F.lit(0).cast("long").alias("published_rows"))
    found = published.groupBy(*[F.col(c).cast("int").alias(c) for c in DAY]).agg(
        F.lit(0).cast("long").alias("source_rows"), F.lit(0).cast("long").alias("expected_rows"),
        F.count(F.lit(1)).alias("published_rows"))
    both = landed.unionByName(found).groupBy(*DAY).agg(
        F.sum("source_rows").cast("long").alias("source_rows"),
        F.sum("expected_rows").cast("long").alias("expected_rows"),
        F.sum("published_rows").cast("long").alias("published_rows"))
    return both.withColumn("ok", F.col("published_rows") == F.col("expected_rows"))
