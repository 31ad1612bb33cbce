"""Approximate statistics with bounded memory and a stated error.

* distinct counts: Spark's HyperLogLog++ (``approx_count_distinct``)
* quantiles: Spark's Greenwald-Khanna summary (``percentile_approx``)
* frequent items: a mergeable Misra-Gries summary per partition
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def misra_gries_partials(words: DataFrame, word_col: str, counters: int) -> DataFrame:
    """Per-partition Misra-Gries summaries: ``word, count`` with at most ``counters`` rows per task.

    Each task keeps at most ``counters`` words.  After adding a batch's word
    counts it subtracts the (counters+1)-th largest count from all and drops
    the non-positive ones (the mergeable-summary step), so every kept count
    undercounts its word by at most ``n / (counters + 1)`` for the task's ``n``
    words.  Summing the summaries of all tasks keeps that bound for the total.
    """

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = pd.Series(dtype="int64")
        for pdf in batches:
            batch = pdf[word_col].value_counts()
            kept = kept.add(batch, fill_value=0).astype("int64")
            if len(kept) > counters:
                cut = kept.nlargest(counters + 1).iloc[-1]
                kept = kept - cut
                kept = kept[kept > 0]
        yield pd.DataFrame({"word": kept.index.astype(str), "count": kept.values.astype("int64")})

    return words.select(F.col(word_col)).mapInPandas(summarize, "word string, count bigint")


def frequent_items(words: DataFrame, word_col: str, support: float, error: float) -> DataFrame:
    """Words whose count is at least ``support * N``, with counts off by less than ``error * N``.

    Returns ``word, approx_count``.  A word is reported when its summary count
    reaches ``(support - error) * N``, so every word at the support is
    reported; the count is the summary count plus half the error band.
    Memory per task is ``2 / error`` words, whatever the vocabulary.
    """
    counters = int(2.0 / error) + 1
    n = words.count()
    partial = misra_gries_partials(words, word_col, counters)
    merged = partial.groupBy("word").agg(F.sum("count").alias("est"))
    # undercount is at most N / (counters + 1) < error * N / 2
    band = n / (counters + 1)
    keep = F.col("est") >= F.lit(support * n - band)
    return merged.where(keep).select("word", F.round(F.col("est") + F.lit(band / 2)).cast("bigint").alias("approx_count"))
