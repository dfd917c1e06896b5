"""Records that land more than once: latest versions, version histories and change feeds.

A record is all rows of one key. Its rows are ordered by landing time; rows that landed at the same
instant by their columns, one after the other in table order. Spark compares structs just so: null is
lowest, NaN highest, -0.0 equals 0.0, text goes by bytes, arrays and structs element by element.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.dates import utc_date
from quayside.functions.text import fold_code
from quayside.operators.transform import quoted

KEY, LANDED = "row_id", "loaded_at"
STAMP = "processed_date"
CONTENT = ("date", "account_id", "kind", "region", "amount", "currency", "score", "tags", "attrs", "note")


def version_order(df: DataFrame, landed: str = LANDED, ignore: Sequence[str] = (STAMP,)) -> Column:
    """The place of a row among the rows of its record, as a value that compares."""
    return F.struct(quoted(landed), *[quoted(c) for c in df.columns if c not in (landed, *ignore)])


def latest_versions(df: DataFrame, key: str = KEY, landed: str = LANDED, ignore: Sequence[str] = (STAMP,)) -> DataFrame:
    """One row per record: its last one, taken whole.

    A maximum over rows, so every task first reduces its own rows to one per record, and a
    record landed millions of times moves as a handful of rows.
    """
    row = F.struct(version_order(df, landed, ignore).alias("place"), *[quoted(c) for c in ignore if c in df.columns])
    last = df.groupBy(quoted(key).alias("_key")).agg(F.max(row).alias("row"))
    return last.select(*[(F.col("row")[c] if c in ignore else F.col("row")["place"][c]).alias(c) for c in df.columns])


def record_history(df: DataFrame, key: str = KEY, landed: str = LANDED, content: Sequence[str] = CONTENT,
                   ignore: Sequence[str] = (STAMP,)) -> DataFrame:
    """Every version of each record with the span in which it was valid.

    A record's first row opens version 1, and each row whose content differs from the row before
    opens the next; ``valid_to`` is null for the last. Rows of one landing time count once. They are
    reduced to that before the shuffle, so the windows hold at most one row per record and landing time.
    """
    row = F.struct(version_order(df, landed, ignore).alias("place"))
    landings = df.groupBy(quoted(key).alias(key), quoted(landed).alias("valid_from")).agg(F.max(row).alias("row"))
    landings = landings.select(key, "valid_from", F.struct(*[F.col("row")["place"][c].alias(c) for c in content]).alias("content"))
    ordered = Window.partitionBy(quoted(key)).orderBy("valid_from")
    before = F.lag("content").over(ordered)
    opened = landings.withColumn("_same", F.col("content").eqNullSafe(before)).where(~F.col("_same"))
    return opened.select(quoted(key), F.row_number().over(ordered).alias("version"), "valid_from",
                         F.lead("valid_from").over(ordered).alias("valid_to"), "content.*")


def changed_records(old: DataFrame, new: DataFrame, key: str = KEY, landed: str = LANDED,
                    content: Sequence[str] = CONTENT, ignore: Sequence[str] = (STAMP,)) -> DataFrame:
    """The change feed from one state of a table to another: records added, removed or changed.

    Each record counts with its latest row. ``changed_columns`` names the content columns that
    differ, for changed records only; the content shown is the new one, or the old one of a removed
    record. A record that only landed again gives no row.
    """
    def side(df: DataFrame, name: str) -> DataFrame:
        latest = latest_versions(df, key, landed, ignore)
        return latest.select(quoted(key).alias(f"{name}_key"), F.struct(*[quoted(c) for c in content]).alias(name))

    before, after = side(old, "_old"), side(new, "_new")
    both = before.join(after, F.col("_old_key").eqNullSafe(F.col("_new_key")), "full_outer")
    differing = F.array_compact(F.array(*[F.when(~F.col("_old")[c].eqNullSafe(F.col("_new")[c]), F.lit(c)) for c in content]))
    change = (F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed")
              .when(F.size(differing) > 0, "changed"))
    shown = F.coalesce("_new", "_old")
    return (both.withColumn("change", change).where(F.col("change").isNotNull())
            .select(F.coalesce("_new_key", "_old_key").alias(key), "change",
                    F.when(F.col("change") == "changed", differing).alias("changed_columns"),
                    *[shown[c].alias(c) for c in content]))


def daily_amounts(records: DataFrame) -> DataFrame:
    """Records and total amount per UTC day, kind and currency.

    Each record counts once, with its latest row; codes are compared without outer white space
    and case. Currencies are not converted. ``amount`` is null where no record has one.
    """
    day = utc_date(F.col("date"), records.schema["date"].dataType)
    return (latest_versions(records)
            .groupBy(day.alias("day"), fold_code(F.col("kind")).alias("kind"), fold_code(F.col("currency")).alias("currency"))
            .agg(F.count(F.lit(1)).alias("records"), F.count_if(F.col("amount").isNull()).alias("without_amount"),
                 F.sum("amount").cast("decimal(28,2)").alias("amount")))


def missing_deliveries(records: DataFrame, file_col: str = "src_file", landed: str = LANDED) -> DataFrame:
    """Spans of UTC days in which a system landed nothing, after its first delivery and up to the
    last delivery of any system.

    The system is the second part of the file's path; files without one count as one system,
    null. Rows are reduced to one per system and day before anything is ordered.
    """
    system = F.get(F.split(quoted(file_col), "/"), F.lit(1))
    days = records.select(system.alias("system"), utc_date(quoted(landed)).alias("day")).where("day IS NOT NULL").distinct()
    end = days.select(F.max("day")).scalar()
    following = F.lead("day").over(Window.partitionBy("system").orderBy("day"))
    gaps = days.select("system", F.date_add("day", 1).alias("first_day"), following.alias("next_day")).withColumn(
        "last_day", F.coalesce(F.date_sub("next_day", 1), end))
    return gaps.where("first_day <= last_day").select(
        "system", "first_day", "last_day", (F.datediff("last_day", "first_day") + 1).cast("long").alias("days"),
        F.col("next_day").isNull().alias("ongoing"))
