"""Joins clusters pair by pair into a tree, each time the pair that adds the least squared error."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Buckets whose values one task holds as a dense table at a time.
BUCKETS_TOGETHER = 1000


def dot_products(means: DataFrame, k: int) -> np.ndarray:
    """The dot product of every two of k vectors ``cluster, bucket, value``.

    Each task multiplies the values of its own buckets, and only k x k sums leave it.
    """

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, k))
        for batch in batches:
            for start in range(0, batch.num_rows, BUCKETS_TOGETHER):
                part = batch.slice(start, BUCKETS_TOGETHER)
                clusters, values = part.column("clusters"), part.column("values")
                table = np.zeros((part.num_rows, k))
                table[np.repeat(np.arange(part.num_rows), clusters.value_lengths()), clusters.flatten()] = values.flatten()
                total += table.T @ table
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"at": at, "product": total.ravel()[at]})

    rows = F.sort_array(F.collect_list(F.struct("cluster", "value")))  # at most k of them
    by_bucket = means.groupBy("bucket").agg(rows.alias("r")).select(F.col("r.cluster").alias("clusters"), F.col("r.value").alias("values"))
    sums = by_bucket.mapInArrow(multiply, "at bigint, product double").groupBy("at").agg(F.sum("product").alias("product"))
    products = np.zeros(k * k)
    for row in sums.collect():  # at most k x k rows
        products[row["at"]] = row["product"]
    return products.reshape(k, k)


def join_order(products: np.ndarray, sizes: list[int]) -> list[tuple[int, int, int, float]]:
    """``kept, absorbed, members, cost`` of every join until one cluster is left.

    ``products`` are the dot products of the clusters' means; clusters of size 0 take no part.
    Joining m and n members costs ``m * n / (m + n)`` times the squared distance of their means.
    Of costs equal to 6 decimals, the lowest kept and then the lowest absorbed number is taken.
    """
    products, size = products.astype(float), np.array(sizes, dtype=float)
    joins = []
    for _ in range(np.count_nonzero(size) - 1):
        norms = np.diag(products)
        distances = np.maximum(norms[:, None] + norms - 2 * products, 0)
        both = size[:, None] + size
        costs = np.divide(size[:, None] * size, both, out=np.zeros_like(both), where=both > 0) * distances
        present = np.triu(np.outer(size > 0, size > 0), 1)
        kept, absorbed = divmod(int(np.argmin(np.where(present, costs.round(6), np.inf))), len(size))
        members = size[kept] + size[absorbed]
        joins.append((kept, absorbed, int(members), float(costs[kept, absorbed])))
        for table in (products, products.T):
            table[kept] = (size[kept] * table[kept] + size[absorbed] * table[absorbed]) / members
        size[kept], size[absorbed] = members, 0
    return joins
