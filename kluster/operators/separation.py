"""How well a grouping separates its documents, from sums per cluster.

The squared distances from a vector to all vectors of a cluster add up to
``n * x.x - 2 * x.S + Q``, where ``n``, ``S`` and ``Q`` are the cluster's size, its summed vector
and its summed squared lengths.  So one pass over the documents gives the silhouette, and no
two documents are ever compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kluster.operators.vectors import wide_table_fits

#: Mean squared distances are compared after rounding to so many digits, which hides errors of the sums.
DIGITS = 9


def separation(weights: DataFrame, labels: DataFrame, k: int) -> DataFrame:
    """One row: ``clusters, largest_share, spread, silhouette``.

    ``weights`` are vectors in long form (``doc_id, bucket, weight``), ``labels`` has the
    ``cluster`` (0 to k - 1) of every document, those with an empty vector included.  ``spread``
    sums the squared distances to the cluster means.  The silhouette uses squared distances; a
    document alone in its cluster counts 0, and with a single cluster there is none.
    """
    labelled = weights.join(labels.select("doc_id", "cluster"), "doc_id")
    sums = labelled.groupBy("bucket").agg(
        *[F.sum(F.when(F.col("cluster") == c, F.col("weight"))).alias(f"s{c}") for c in range(k)]
    )
    buckets = sums.agg(F.count(F.lit(1)), *[F.sum(F.col(f"s{c}") * F.col(f"s{c}")) for c in range(k)]).first()
    side = F.broadcast(sums) if wide_table_fits(buckets[0], k) else sums
    dots = weights.join(side, "bucket").groupBy("doc_id").agg(
        F.sum(F.col("weight") * F.col("weight")).alias("xx"),
        *[F.coalesce(F.sum(F.col("weight") * F.col(f"s{c}")), F.lit(0.0)).alias(f"d{c}") for c in range(k)],
    )
    documents = labels.select("doc_id", "cluster").join(dots, "doc_id", "left").fillna(0.0)
    totals = {r.cluster: r for r in documents.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.sum("xx").alias("q")).collect()}

    def mean_to(c: int):
        """Mean squared distance to the members of a cluster, without the document itself."""
        n, q = totals[c].n, totals[c].q
        others = F.when(F.col("cluster") == c, F.lit(n - 1)).otherwise(F.lit(n))
        total = F.greatest(n * F.col("xx") - 2 * F.col(f"d{c}") + q, F.lit(0.0))
        return F.when(others > 0, F.round(total / others, DIGITS))

    own = F.coalesce(*[F.when(F.col("cluster") == c, mean_to(c)) for c in totals])
    nearest = F.array_min(F.array(*[F.when(F.col("cluster") != c, mean_to(c)) for c in totals]))
    larger = F.greatest("own", "nearest")
    width = F.when(F.col("own").isNull() | (larger == 0), 0.0).otherwise((F.col("nearest") - F.col("own")) / F.nullif(larger, F.lit(0.0)))
    silhouette = F.avg(width) if len(totals) > 1 else F.lit(None).cast("double")
    rows = sum(t.n for t in totals.values())
    spread = sum(t.q - (buckets[c + 1] or 0.0) / t.n for c, t in totals.items())
    measured = documents.select(own.alias("own"), nearest.alias("nearest")).agg(silhouette.alias("silhouette"))
    return measured.select(
        F.lit(len(totals)).alias("clusters"),
        F.lit(max((t.n for t in totals.values()), default=0) / max(rows, 1)).alias("largest_share"),
        F.lit(float(max(spread, 0.0))).alias("spread"),
        "silhouette",
    )


def adjusted_rand_index(counts: dict[tuple[int, int], int]) -> float:
    """Agreement of two groupings of the same members, from how many are in each pair of clusters.

    1 for equal groupings, about 0 for unrelated ones.
    """

    def pairs(sizes) -> int:
        return sum(n * (n - 1) // 2 for n in sizes)

    first: dict[int, int] = {}
    second: dict[int, int] = {}
    for (i, j), n in counts.items():
        first[i] = first.get(i, 0) + n
        second[j] = second.get(j, 0) + n
    a, b, everything = pairs(first.values()), pairs(second.values()), pairs([sum(counts.values())])
    expected = a * b / everything if everything else 0.0
    most = (a + b) / 2
    return 1.0 if most == expected else (pairs(counts.values()) - expected) / (most - expected)
