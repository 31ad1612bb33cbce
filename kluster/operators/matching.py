"""Matches the clusters of two runs, so that a refit can keep the older numbers."""

from __future__ import annotations

import math
from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def centroid_distances(new: DataFrame, old: DataFrame, k: int) -> list[list[float]]:
    """Euclidean distance of every new centroid to every old one, as ``k x k`` numbers.

    Both tables have ``cluster, bucket, value``.  They meet once, by bucket, and the
    differences are summed where the buckets lie.
    """

    def wide(centroids: DataFrame, name: str) -> DataFrame:
        values = (F.max(F.when(F.col("cluster") == c, F.col("value"))).alias(f"{name}{c}") for c in range(k))
        return centroids.groupBy("bucket").agg(*values)

    both = wide(new, "new").join(wide(old, "old"), "bucket", "full").fillna(0.0)
    squares = [F.sum(F.pow(F.col(f"new{i}") - F.col(f"old{j}"), F.lit(2))) for i in range(k) for j in range(k)]
    row = both.agg(*(F.coalesce(s, F.lit(0.0)) for s in squares)).first()
    return [[math.sqrt(row[i * k + j]) for j in range(k)] for i in range(k)]


def closest_pairing(distances: list[list[float]]) -> tuple[int, ...]:
    """For each new cluster a different old one, so that the distances add up to the least.

    Sums that differ only by rounding are equal, and the first pairing in order is taken.
    All pairings are tried, which suits the handful of clusters that a person reads about.
    """
    sums = {p: math.fsum(row[j] for row, j in zip(distances, p)) for p in permutations(range(len(distances)))}
    least = min(sums.values())
    return next(p for p, total in sums.items() if total - least <= 1e-9 * least)
