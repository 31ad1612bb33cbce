"""Cluster statistics, top terms and the nested report.

These accept assignments and centroids from any of the algorithms.  Cluster
ids always come from ``range(k)`` (or the model's centres), never from the
rows, so an empty cluster still gets a row with size 0 and error 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WEIGHT_DIGITS = 9
TOP_N = 10


def cluster_ids(spark: SparkSession, k: int) -> DataFrame:
    """``cluster`` 0..k-1."""
    return spark.range(k).select(F.col("id").cast("int").alias("cluster"))


def cluster_sizes_errors(assignments: DataFrame, k: int, weight: str | None = None) -> DataFrame:
    """``cluster, size, error`` for every cluster 0..k-1.

    ``assignments`` has ``cluster`` and ``sq_dist``; ``weight`` names an optional
    multiplicity column (each row counts that many times).
    """
    w = F.lit(1).cast("bigint") if weight is None else F.col(weight).cast("bigint")
    agg = assignments.groupBy("cluster").agg(
        F.sum(w).alias("size"), F.sum(w * F.col("sq_dist")).alias("error")
    )
    ids = cluster_ids(assignments.sparkSession, k)
    return ids.join(F.broadcast(agg), "cluster", "left").select(
        "cluster",
        F.coalesce("size", F.lit(0)).cast("bigint").alias("size"),
        F.coalesce("error", F.lit(0.0)).alias("error"),
    )


def fill_clusters(stats: DataFrame, k: int) -> DataFrame:
    """``cluster, size, error`` for every cluster 0..k-1 from per-cluster stats rows."""
    ids = cluster_ids(stats.sparkSession, k)
    return ids.join(F.broadcast(stats), "cluster", "left").select(
        "cluster",
        F.coalesce("size", F.lit(0)).cast("bigint").alias("size"),
        F.coalesce("error", F.lit(0.0)).alias("error"),
    )


def top_features(weights: DataFrame, n: int = TOP_N, value_col: str = "value") -> DataFrame:
    """The n largest distinct positive weights per cluster, each with its lowest bucket.

    Weights are compared after rounding to 9 decimals, so buckets with tied
    weights collapse to one (the lowest bucket).  Returns
    ``cluster, rank, bucket, weight``.  The per-cluster limit is a window
    group limit, so no cluster's full weight list is sorted.
    """
    pos = weights.where(F.col(value_col) > 0).withColumn("rounded", F.round(value_col, WEIGHT_DIGITS))
    distinct = pos.groupBy("cluster", "rounded").agg(
        F.min("bucket").alias("bucket"), F.min_by(F.col(value_col), F.col("bucket")).alias("weight")
    )
    order = Window.partitionBy("cluster").orderBy(F.col("rounded").desc())
    ranked = distinct.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= n).select("cluster", "rank", "bucket", "weight")


def top_terms(top: DataFrame, lookup: DataFrame, k: int | DataFrame) -> DataFrame:
    """Word list per cluster in rank order: ``cluster, terms``.

    ``top`` comes from :func:`top_features` (at most n rows per cluster, so it
    is broadcast to the lookup) and ``lookup`` maps ``bucket`` to ``term``.
    ``k`` gives the clusters to report, as a count or a table of ``cluster``.
    """
    named = lookup.select("bucket", "term").join(F.broadcast(top), "bucket")
    lists = named.groupBy("cluster").agg(
        F.sort_array(F.collect_list(F.struct("rank", "term"))).alias("ranked")
    )
    ids = cluster_ids(top.sparkSession, k) if isinstance(k, int) else k.select("cluster")
    return ids.join(F.broadcast(lists), "cluster", "left").select(
        "cluster",
        F.coalesce(F.col("ranked.term"), F.array().cast("array<string>")).alias("terms"),
    )


def report_rows(algorithm: str, sizes: DataFrame, terms: DataFrame) -> DataFrame:
    """Flat report: ``algorithm, cluster_id, size, error, wsse, terms``, ids from 1.

    ``sizes`` has ``cluster, size, error`` (one row per cluster) and ``terms``
    has ``cluster, terms``.  The total is a window over the k rows.
    """
    joined = sizes.join(terms, "cluster", "left")
    total = F.sum("error").over(Window.partitionBy(F.lit(1)))
    return joined.select(
        F.lit(algorithm).alias("algorithm"),
        (F.col("cluster") + 1).cast("int").alias("cluster_id"),
        F.col("size").cast("bigint").alias("size"),
        F.col("error").cast("double").alias("error"),
        total.cast("double").alias("wsse"),
        F.coalesce("terms", F.array().cast("array<string>")).alias("terms"),
    )


def nested_report(rows: DataFrame) -> DataFrame:
    """One-row nested report from :func:`report_rows`.

    ``algorithm, WSSE, clusters array<struct<id, size, error, terms>>`` ordered by id.
    """
    item = F.struct(
        F.col("cluster_id").alias("id"),
        F.col("size").alias("size"),
        F.col("error").alias("error"),
        F.col("terms").alias("terms"),
    )
    return rows.groupBy("algorithm").agg(
        F.max("wsse").alias("WSSE"), F.sort_array(F.collect_list(item)).alias("clusters")
    )
