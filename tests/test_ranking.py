"""Balanced ranks and running sums against plain Python, with a hot group and nulls."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from quayside.operators.ranking import GROUP_SIZE, RANK, rank_within_groups, running_sum_within_groups


def rows():
    random.seed(3)
    out = []
    for i in range(3000):
        group = "hot" if i % 3 else random.choice(["a", "b", None])
        out.append((i, group, random.randint(0, 50)))
    return out


def test_rank_within_groups_matches_sorting(spark):
    df = spark.createDataFrame(rows(), "id long, g string, v long").repartition(7)
    got = {r.id: (r[RANK], r[GROUP_SIZE]) for r in
           rank_within_groups(df, ["g"], [F.col("v").asc(), F.col("id").asc()]).collect()}
    groups = {}
    for i, g, v in rows():
        groups.setdefault(g, []).append((v, i))
    for g, members in groups.items():
        for rank, (_, i) in enumerate(sorted(members), start=1):
            assert got[i] == (rank, len(members))


def test_running_sum_matches_prefix_sums(spark):
    df = spark.createDataFrame(rows(), "id long, g string, v long").repartition(5)
    got = {r.id: r._running for r in
           running_sum_within_groups(df, ["g"], [F.col("v").asc(), F.col("id").asc()], F.col("v")).collect()}
    groups = {}
    for i, g, v in rows():
        groups.setdefault(g, []).append((v, i))
    for members in groups.values():
        total = 0
        for v, i in sorted(members):
            total += v
            assert got[i] == total
