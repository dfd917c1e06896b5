"""Approximate statistics: sketches that merge partial results, so hot keys cost nothing extra.

``approx_count_distinct`` is HyperLogLog++ and ``percentile_approx`` a mergeable
quantile summary; both aggregate partially in every task before the shuffle and keep
a bounded state per group, whatever the group's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.dates import utc_date_parts
from quayside.operators import runs
from quayside.operators.transform import quoted

DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def approx_distinct_per_day(records: DataFrame, key: str = "account_id", date_col: str = "date",
                            rsd: float = 0.02) -> DataFrame:
    """Estimated distinct non-null ``key`` values per UTC day (relative std. error ``rsd``)."""
    year, month, day = utc_date_parts(quoted(date_col), records.schema[date_col].dataType)
    return (records.groupBy(year.alias("year"), month.alias("month"), day.alias("day"))
            .agg(F.approx_count_distinct(quoted(key), rsd).cast("double").alias("accounts_est")))


def approx_date_quantiles(records: DataFrame, date_col: str = "date",
                          quantiles: list[float] = DECILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of non-null dates; the rank error is about N / ``accuracy``."""
    qs = F.percentile_approx(quoted(date_col), quantiles, accuracy)
    values = records.where(quoted(date_col).isNotNull()).agg(qs.alias("values"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in quantiles]).alias("q"), F.col("values").alias("date_q"))
    return values.select(F.inline(pairs)).select(F.col("q").cast("double"), F.col("date_q"))


def heavy_hitters(records: DataFrame, key: str = "account_id", min_share: float = 0.01,
                  tracked: int = 10_000) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their estimated share.

    One aggregate over one scan: a frequent-items sketch that follows ``tracked`` keys and a
    row count. A share is off by a few parts in ``tracked`` at most. Null keys only count in
    the total.
    """
    most = min(tracked, int(1 / min_share) + 1)
    found = records.select(quoted(key).alias("key")).agg(
        F.expr(f"approx_top_k(key, {most + 1}, {tracked})").alias("top"), F.count(F.lit(1)).alias("total"))
    return (found.select(F.explode("top").alias("t"), "total")
            .select(F.col("t.item").alias(key), (F.col("t.count") / F.col("total")).alias("share_est"))
            .where(quoted(key).isNotNull() & (F.col("share_est") >= F.lit(min_share))))


def approx_run_duration_percentiles(attempts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of finished run durations per pipeline."""
    finished = runs.finished_runs(runs.run_outcomes(attempts))
    return (finished.groupBy("pipeline").agg(
        F.count(F.lit(1)).alias("finished_runs"),
        F.percentile_approx("duration_s", [0.5, 0.95], accuracy).alias("p"))
        .select("pipeline", "finished_runs", F.col("p")[0].alias("p50_s"), F.col("p")[1].alias("p95_s")))


def sample_rows(records: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample: every row kept independently with probability ``fraction``.

    A row is drawn by a seeded hash of its file name and its position in that file, so the
    sample is the same however the files are split over tasks. ``records`` must be read from
    Parquet files. Every UTC day is sampled at the same rate.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"), F.lit(1 << 40))
    return records.where(draw < F.lit(int(fraction * (1 << 40))))
