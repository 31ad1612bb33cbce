"""A small weighted sample on which any clustering costs nearly the same as on all lines.

Lines far from the mean carry most of a clustering's squared error, so a line's share of the
sample is half by its squared distance from the mean and half equal for all.  Each line draws
a number from its key and the seed; the highest ratios of share to number are kept, and the
first ratio left out sets the weights (priority sampling), so every weighted sum estimates
the sum over all lines without bias.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kluster.operators.features import term_counts
from kluster.workdir import materialize, new_folder

WHOLE = "decimal(38,0)"


def mean_distances(lines: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """``keys..., spread``: each line's squared distance from the mean word counts, times ``n`` squared.

    The sums are of whole numbers, so the order of rows cannot change them.
    """
    counts = materialize(term_counts(lines, keys), new_folder(lines.sparkSession, "sample-counts"))
    totals = counts.groupBy("bucket").agg(F.sum("count").cast(WHOLE).alias("total"))
    of_mean = totals.agg(F.sum(F.col("total") * F.col("total")).cast(WHOLE)).first()[0] or 0
    # there are no more totals than hash buckets
    products = counts.join(F.broadcast(totals), "bucket").groupBy(*keys).agg(
        F.sum(F.col("count") * F.col("count")).cast(WHOLE).alias("squares"), F.sum(F.col("count") * F.col("total")).cast(WHOLE).alias("shared")
    )
    size = F.lit(n).cast("decimal(19,0)")
    own = (F.col("squares") * size * size - F.col("shared") * size * 2).cast(WHOLE)
    rows = lines.select(*keys).join(products, list(keys), "left")
    return rows.select(*keys, (F.coalesce(own, F.lit(0)) + F.lit(of_mean)).cast(WHOLE).alias("spread"))


def weighted_sample(lines: DataFrame, keys: Sequence[str], size: int, seed: int) -> DataFrame:
    """At most ``size`` lines with a positive ``weight``: ``keys..., weight``.

    ``keys`` identify a line.  With no more lines than ``size``, all are returned with weight 1.
    """
    n = lines.count()
    if n <= size:
        return lines.select(*keys, F.lit(1.0).alias("weight"))
    spark = lines.sparkSession
    spreads = materialize(mean_distances(lines, keys, n), new_folder(spark, "mean-distances"))
    total = float(spreads.agg(F.sum("spread")).first()[0]) or 1.0
    share = 0.5 / n + 0.5 * F.col("spread").cast("double") / total
    drawn = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) + 1) / float(2**53)
    ratios = spreads.select(*keys, share.alias("share"), (share / drawn).alias("ratio"))
    order = [F.col("ratio").desc(), *keys]
    first = materialize(ratios.orderBy(*order).limit(size + 1), new_folder(spark, "highest-ratios"))
    left_out = first.agg(F.min("ratio")).first()[0]
    return first.orderBy(*order).limit(size).select(*keys, F.greatest(F.lit(1.0), left_out / F.col("share")).alias("weight"))
