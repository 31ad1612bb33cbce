"""Feature extraction: tokens, hashed term counts, IDF, TF-IDF and the word lookup.

Vectors are kept in *long form*: one row per document and non-empty bucket.
Every step is then a built-in explode, join or aggregate, cost follows the
non-zeros, and a 2^20-wide vector is never materialised.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kluster.functions.text import NUM_FEATURES, bucket, split_on_space


def tokenize(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Add ``tokens`` (split on single spaces) and ``n_tokens`` to each line."""
    tokens = split_on_space(text_col)
    return lines.withColumn("tokens", tokens).withColumn(
        "n_tokens", F.coalesce(F.size("tokens"), F.lit(0)).cast("int")
    )


def token_occurrences(lines: DataFrame, keys: Sequence[str], text_col: str = "value") -> DataFrame:
    """One row per token occurrence: ``keys..., token``."""
    return lines.select(*keys, F.explode(split_on_space(text_col)).alias("token"))


def term_counts(
    lines: DataFrame,
    keys: Sequence[str],
    text_col: str = "value",
    num_features: int = NUM_FEATURES,
) -> DataFrame:
    """Hashed word counts: one row per document and bucket holding a token.

    ``count`` is the number of the document's tokens in the bucket, colliding
    words added.  Documents without tokens have no rows.  The aggregation is
    partial on the map side, so a document's repeated words are summed before
    any shuffle.
    """
    occ = token_occurrences(lines, keys, text_col)
    return occ.groupBy(*keys, bucket("token", num_features).alias("bucket")).agg(
        F.count(F.lit(1)).alias("count")
    )


def idf_expr(m: F.Column, df: F.Column) -> F.Column:
    """Inverse document frequency ``ln((m + 1) / (df + 1))``."""
    return F.log((m.cast("double") + 1.0) / (df.cast("double") + 1.0))


def fit_idf(counts: DataFrame, num_docs: int) -> DataFrame:
    """Document frequency and IDF per occupied bucket.

    ``counts`` is long-form term counts with a ``bucket`` column and one row
    per document and bucket.  ``num_docs`` is the number of documents ``m``,
    all of them, documents without tokens included.
    """
    df = counts.groupBy("bucket").agg(F.count(F.lit(1)).alias("df"))
    m = F.lit(int(num_docs)).cast("bigint")
    return df.select("bucket", "df", idf_expr(m, F.col("df")).alias("idf"))


def tfidf(counts: DataFrame, idf: DataFrame) -> DataFrame:
    """Multiply each count by its bucket's IDF; buckets with IDF 0 give no row.

    The IDF table has at most one row per bucket of the feature space, so its
    size is bounded by the feature width; the planner broadcasts it when it is
    small and shuffles otherwise.
    """
    joined = counts.join(idf.select("bucket", "idf"), "bucket")
    return joined.where(F.col("idf") != 0).withColumn("weight", F.col("count") * F.col("idf"))


def bucket_words(lines: DataFrame, text_col: str = "value", num_features: int = NUM_FEATURES) -> DataFrame:
    """Occurrences of every distinct token per bucket: ``bucket, token, occurrences``."""
    occ = lines.select(F.explode(split_on_space(text_col)).alias("token"))
    return occ.groupBy("token").agg(F.count(F.lit(1)).alias("occurrences")).withColumn(
        "bucket", bucket("token", num_features)
    )


def term_lookup(words: DataFrame) -> DataFrame:
    """Map each occupied bucket to one readable word.

    ``words`` comes from :func:`bucket_words`.  The word is the bucket's most
    frequent token, ties to the one that sorts first by code point (Spark
    compares strings by UTF-8 bytes, which orders code points the same way).
    """
    best = F.min_by(F.col("token"), F.struct(-F.col("occurrences"), F.col("token")))
    return words.groupBy("bucket").agg(
        best.alias("term"),
        F.max("occurrences").alias("occurrences"),
        F.count(F.lit(1)).cast("int").alias("words"),
    )


def bucket_collisions(words: DataFrame) -> DataFrame:
    """Buckets shared by two or more distinct tokens, with the tokens ranked.

    A bucket holds at most as many tokens as the corpus vocabulary maps to it;
    the list is what the report shows, so it is built in full.
    """
    ranked = F.sort_array(F.collect_list(F.struct(-F.col("occurrences"), F.col("token"))))
    grouped = words.groupBy("bucket").agg(
        F.count(F.lit(1)).cast("int").alias("n_words"),
        ranked.alias("ranked"),
        F.sum("occurrences").alias("occurrences"),
    )
    return grouped.where(F.col("n_words") >= 2).select(
        "bucket",
        "n_words",
        F.col("ranked.token").alias("words"),
        F.col("occurrences").cast("bigint").alias("occurrences"),
    )


def compact_feature_space(counts: DataFrame) -> DataFrame:
    """Renumber occupied buckets densely: ``bucket, idx (0..V-1), df``.

    The table has one row per occupied bucket, at most the feature width, so the
    single ordered pass that numbers it is bounded regardless of corpus size.
    Distances between vectors are unchanged by the renumbering.
    """
    df = counts.groupBy("bucket").agg(F.count(F.lit(1)).alias("df"))
    return df.select(
        "bucket",
        (F.row_number().over(Window.orderBy("bucket")) - 1).cast("int").alias("idx"),
        "df",
    )
