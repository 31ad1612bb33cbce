"""How strongly two things occur together, from counts of both, either and neither."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def log_likelihood(both: Column, only_first: Column, only_second: Column, neither: Column) -> Column:
    """The log-likelihood ratio of a two-by-two table of counts; 0 for independent ones."""
    first, no_first = both + only_first, only_second + neither
    second, no_second = both + only_second, only_first + neither
    total = (first + no_first).cast("double")

    def part(count: Column, row: Column, column: Column) -> Column:
        return F.when(count > 0, count * F.log(count * total / (row.cast("double") * column))).otherwise(0.0)

    parts = [(both, first, second), (only_first, first, no_second), (only_second, no_first, second), (neither, no_first, no_second)]
    return 2 * sum((part(*p) for p in parts), F.lit(0.0))


def strongest(scored: DataFrame, group: str, name: str, k: int) -> DataFrame:
    """The k rows of each group with the highest ``score``, with their ``rank``; equal ones by name."""
    order = Window.partitionBy(group).orderBy(F.round("score", 6).desc(), name)
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
