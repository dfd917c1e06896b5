"""Exact ranks within groups that stay balanced when one group holds most rows.

A window partitioned by the group key sends each group to one task, so a group with a
third of all rows is sorted by one task. Here rows are instead range-partitioned on
(group, order), which splits a large group across many tasks, and sorted inside each
task. ``monotonically_increasing_id`` then numbers the rows of each task in that order;
the per-(task, group) row counts form a table of at most (tasks + groups) rows whose
prefix sums, over tasks in key order, turn local numbers into ranks within the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.transform import quoted

RANK = "_rank"
GROUP_SIZE = "_group_size"


def rank_within_groups(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """``df`` with ``_rank`` (1-based position of the row in its group, by ``order``) and
    ``_group_size``. ``order`` should make rows unique within a group for a total order.

    The tagged rows are checkpointed to the shared checkpoint folder, so both uses of the
    numbering see the same rows, and lost executors do not renumber them.
    """
    group = [quoted(c) for c in group_cols]
    keys = [g.asc_nulls_first() for g in group] + list(order)
    ordered = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    tagged = ordered.select("*", F.spark_partition_id().alias("_pid"),
                            F.monotonically_increasing_id().alias("_mid")).checkpoint()
    stats = tagged.groupBy("_pid", *group).agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    earlier = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    offsets = stats.select(
        F.col("_pid").alias("_o_pid"), *[g.alias(f"_o_{c}") for g, c in zip(group, group_cols)],
        "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_n").over(whole).alias(GROUP_SIZE))
    cond = tagged["_pid"] == offsets["_o_pid"]
    for c in group_cols:
        cond = cond & tagged[c].eqNullSafe(offsets[f"_o_{c}"])
    joined = tagged.join(offsets, cond, "inner")
    rank = F.col("_before") + F.col("_mid") - F.col("_first") + F.lit(1)
    return joined.select(*[quoted(c) for c in df.columns], rank.alias(RANK), F.col(GROUP_SIZE))


def running_sum_within_groups(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                              value: Column, name: str = "_running") -> DataFrame:
    """``df`` with ``name`` = sum of ``value`` over the rows of its group up to and including it.

    Same balance as :func:`rank_within_groups`: a range sort splits large groups over
    tasks, each task sums its own slice (a window keyed by task and group, so a hot
    group is spread over many windows), and per-task totals prefix-summed over tasks
    carry the sum across task boundaries.
    """
    group = [quoted(c) for c in group_cols]
    keys = [g.asc_nulls_first() for g in group] + list(order)
    tagged = (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
              .select("*", value.alias("_v"), F.spark_partition_id().alias("_pid")).checkpoint())
    local = Window.partitionBy("_pid", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    within = tagged.withColumn("_local", F.sum("_v").over(local))
    totals = tagged.groupBy("_pid", *group).agg(F.sum("_v").alias("_t"))
    earlier = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(F.col("_pid").alias("_o_pid"), *[g.alias(f"_o_{c}") for g, c in zip(group, group_cols)],
                            F.coalesce(F.sum("_t").over(earlier), F.lit(0)).alias("_before"))
    cond = within["_pid"] == offsets["_o_pid"]
    for c in group_cols:
        cond = cond & within[c].eqNullSafe(offsets[f"_o_{c}"])
    joined = within.join(offsets, cond, "inner")
    return joined.select(*[quoted(c) for c in df.columns], (F.col("_before") + F.col("_local")).alias(name))
