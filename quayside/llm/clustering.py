"""Centroid clustering of vectors in whole numbers.

Vectors are turned into integers, so distances, sums and centroids are exact and a run gives the
same clusters on any number of machines. Distances are array expressions over literal centroids;
new centroids come from sums of the components, one column each, combined in every task
before one row per cluster moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.storage import stored

GRID = 1024  # steps per unit


def whole_components(vector: Column, size: int) -> Column:
    """The components in steps of 1/1024, rounded down; null for a vector that can't be clustered.

    That is one that is null, has another number of components than ``size``, or has a
    component that is null, NaN or infinite.
    """
    usable = (F.size(vector) == size) & F.forall(
        vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * GRID).cast("long")))


def nearest(vector: Column, centroids: list[list[int]]) -> Column:
    """(distance, cluster) of the nearest centroid by squared distance; ties to the smaller number."""
    def distance(centroid: list[int]) -> Column:
        literal = F.array(*[F.lit(c).cast("long") for c in centroid])
        squares = F.zip_with(vector, literal, lambda a, b: (a - b) * (a - b))
        return F.aggregate(squares, F.lit(0).cast("long"), lambda total, square: total + square)

    return F.array_min(F.array(*[F.struct(distance(c).alias("distance"), F.lit(i).alias("cluster"))
                                 for i, c in enumerate(centroids)]))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> list[list[int]]:
    """``k`` vectors drawn by a hash of seed and id, or all if there are fewer."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    return [r["v"] for r in vectors.select("v", key.alias("key")).orderBy("key", "v").limit(k).collect()]


def moved_centroids(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid replaced by the mean of its vectors, rounded down; those without any stay."""
    size = len(centroids[0])
    placed = vectors.select("v", nearest(F.col("v"), centroids)["cluster"].alias("cluster"))
    sums = placed.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"),
                                         *[F.sum(F.get("v", F.lit(i))).alias(f"s{i}") for i in range(size)])
    moved = list(centroids)
    for row in sums.collect():
        moved[row["cluster"]] = [row[f"s{i}"] // row["n"] for i in range(size)]
    return moved


def cluster_vectors(table: DataFrame, k: int = 8, rounds: int = 10, size: int = 64, seed: int = 3,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, cluster, distance, cluster_inertia, inertia, centroid) of every vector that can be clustered.

    ``distance`` is the squared distance to the cluster's final ``centroid``, in steps of 1/1024;
    the inertias are its sums over the cluster and over all vectors. Vectors that are null, of
    another size or not finite are left out, repeated rows are clustered each, and an
    empty table gives an empty result. Other columns of ``table`` are not returned.
    """
    vectors = table.select(F.col(id_col).alias("id"), whole_components(F.col(vector_col), size).alias("v"))
    vectors = stored(vectors.where(F.col("v").isNotNull()), "cluster-vectors")
    centroids = first_centroids(vectors, k, seed) or [[0] * size]
    for _ in range(rounds):
        centroids = moved_centroids(vectors, centroids)
    placed = stored(vectors.select("id", F.inline(F.array(nearest(F.col("v"), centroids)))), "cluster-members")
    inertia = {r["cluster"]: r["inertia"] for r in placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    of = lambda values, kind: F.get(F.array(*[F.lit(v).cast(kind) for v in values]), F.col("cluster"))
    return placed.select(
        F.col("id").alias(id_col), "cluster", "distance",
        of([inertia.get(i, 0) for i in range(len(centroids))], "long").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        F.split(of([",".join(map(str, c)) for c in centroids], "string"), ",").cast("array<long>").alias("centroid"))
