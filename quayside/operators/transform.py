"""The record transform: stamp, calendar parts, exact dedup, date order.

``transform_records`` is one lazy plan: a projection (stamp and calendar parts fused into
the scan's codegen stage), a distinct over every column (partial aggregation before the
hash shuffle, so copies collapse map-side), and a range-partitioned sort on date.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.dates import utc_date_parts
from quayside.functions.rows import row_fingerprint


def quoted(name: str) -> Column:
    """Column reference that survives dots and spaces in the name."""
    return F.col("`" + name.replace("`", "``") + "`")


def set_columns(df: DataFrame, new: dict[str, Column]) -> DataFrame:
    """Replace columns whose names match a key ignoring case, in place; append the rest."""
    lowered = {k.lower(): k for k in new}
    placed: set[str] = set()
    out = []
    for name in df.columns:
        key = lowered.get(name.lower())
        if key is None:
            out.append(quoted(name))
        elif key not in placed:
            out.append(new[key].alias(key))
            placed.add(key)
    out += [new[k].alias(k) for k in new if k not in placed]
    return df.select(*out)


def as_instant(at: datetime | date | str | None) -> datetime:
    """An instant: ``at`` itself (naive values and plain dates are UTC), or now."""
    if at is None:
        return datetime.now(timezone.utc)
    if isinstance(at, str):
        at = datetime.fromisoformat(at.strip().replace("Z", "+00:00"))
    elif not isinstance(at, datetime):
        at = datetime(at.year, at.month, at.day)
    return at if at.tzinfo else at.replace(tzinfo=timezone.utc)


def stamp_processed(df: DataFrame, at: datetime | str | None = None,
                    col: str = "processed_date") -> DataFrame:
    """Set ``processed_date`` to one instant for every row, replacing any old value.

    Without ``at`` the instant is taken once, when the plan is built, so every row of
    the run (and every retried task) carries the same value.
    """
    stamp = F.lit(as_instant(at)).cast("timestamp")
    return set_columns(df, {col: stamp})


def derive_date_parts(df: DataFrame, date_col: str = "date", strict: bool = False) -> DataFrame:
    """Add int ``year``, ``month`` (1-12) and ``day`` (1-31), the UTC calendar parts of date.

    A null date gives three nulls and the row stays. Existing columns of these names,
    in any case, are replaced. A text date that cannot be read gives nulls too, unless
    ``strict``, which makes it fail the query instead.
    """
    dtype = df.schema[date_col].dataType
    year, month, day = utc_date_parts(quoted(date_col), dtype, strict)
    return set_columns(df, {"year": year, "month": month, "day": day})


def derive_year(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Add the UTC calendar ``year`` of date."""
    return set_columns(df, {"year": utc_date_parts(quoted(date_col), df.schema[date_col].dataType)[0]})


def derive_month(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Add the UTC calendar ``month`` (1-12) of date."""
    return set_columns(df, {"month": utc_date_parts(quoted(date_col), df.schema[date_col].dataType)[1]})


def derive_day(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Add the UTC ``day`` of month (1-31) of date."""
    return set_columns(df, {"day": utc_date_parts(quoted(date_col), df.schema[date_col].dataType)[2]})


def dedup_rows(df: DataFrame) -> DataFrame:
    """Keep one row of each set of rows equal in every column.

    Spark's grouping compares nulls as equal, NaN as equal to NaN and -0.0 as equal to
    0.0 (also inside structs and arrays), and text byte by byte. The aggregate runs in
    two phases, so repeated copies, however many, collapse before the shuffle. Map
    columns, which Spark cannot group, are compared as their entries sorted by key, so
    two maps with the same entries are equal whatever their order.
    """
    maps = [f.name for f in df.schema.fields if isinstance(f.dataType, T.MapType)]
    if not maps:
        return df.dropDuplicates()
    keys = {f"_map_key_{i}": F.array_sort(F.map_entries(quoted(m))) for i, m in enumerate(maps)}
    others = [c for c in df.columns if c not in maps]
    return df.withColumns(keys).dropDuplicates(others + list(keys)).drop(*keys)


def date_order(df: DataFrame, date_col: str = "date") -> list[Column]:
    """Sort keys: date ascending with nulls first, then a row hash.

    The hash only breaks ties, so that the range partitioner can split one heavily
    repeated date across several tasks instead of sending it to one.
    """
    return [quoted(date_col).asc_nulls_first(), row_fingerprint(df).asc()]


def sort_by_date(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Globally order rows by date ascending, nulls first; ties in any order.

    The tie-breaking hash is computed once per row as a column, so neither the range
    partitioner nor the sort comparator hashes whole rows again.
    """
    tie = "_date_order_tie"
    keyed = df.withColumn(tie, row_fingerprint(df))
    return keyed.orderBy(quoted(date_col).asc_nulls_first(), F.col(tie).asc()).drop(tie)


def transform_records(df: DataFrame, date_col: str = "date",
                      at: datetime | str | None = None) -> DataFrame:
    """Stamp, add UTC calendar parts, drop exact duplicates, order by date.

    The dedup runs after stamping, so copies that differed only in an old
    ``processed_date`` collapse, while re-landed or amended copies stay.
    """
    return sort_by_date(stamped_distinct(df, date_col, at), date_col)


def stamped_distinct(df: DataFrame, date_col: str = "date",
                     at: datetime | str | None = None,
                     stamp_col: str = "processed_date") -> DataFrame:
    """:func:`transform_records` without the final ordering, for partitioned writes.

    The new stamp is one constant and the calendar parts are functions of date, so
    deduplicating first on the other columns gives the same rows as deduplicating the
    stamped rows, while four fewer columns travel through the shuffle.
    """
    old_stamp = [c for c in df.columns if c.lower() == stamp_col.lower()]
    old_parts = [c for c in df.columns if c.lower() in ("year", "month", "day")]
    order = [stamp_col if c in old_stamp else c for c in df.columns
             if c not in old_stamp[1:] and c not in old_parts]
    if not old_stamp:
        order.append(stamp_col)
    distinct = dedup_rows(df.drop(*old_stamp, *old_parts))
    stamped = derive_date_parts(stamp_processed(distinct, at, stamp_col), date_col)
    parts = [c for c in stamped.columns if c not in order]
    return stamped.select(*[quoted(c) for c in order + parts])
