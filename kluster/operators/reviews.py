"""Review delivery log: ingest, quarantine, merge versions, prepare the corpus.

The log repeats rows (exact copies), re-delivers reviews as later edited
versions, and carries null or blank texts.  A *version* is a distinct
``(review_id, ingested_at)``; rows sharing that pair are copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kluster.functions.text import WHITE_SPACE, clean_text, is_blank, word_count
from kluster.sources.reviews import REVIEW_COLUMNS

VERSION_KEY = ["review_id", "ingested_at"]
MIN_WORDS = 50


def rejection_reason(text: Column | str = "text") -> Column:
    """'null_text', 'blank_text' or null (accepted)."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.isNull(), F.lit("null_text")).when(is_blank(text), F.lit("blank_text"))


def ingest(reviews: DataFrame) -> DataFrame:
    """Accepted versions, each once: rows with usable text, copies collapsed.

    All columns keep their values.  De-duplicating on the version key is a
    partial aggregation, so a version delivered many times costs one row per
    task in the shuffle.
    """
    accepted = reviews.where(rejection_reason().isNull())
    return accepted.dropDuplicates(VERSION_KEY).select(*REVIEW_COLUMNS)


def quarantine(reviews: DataFrame) -> DataFrame:
    """Rejected versions with the reason and the number of copies delivered."""
    rejected = reviews.withColumn("reason", rejection_reason()).where(F.col("reason").isNotNull())
    return rejected.groupBy(*VERSION_KEY).agg(
        F.first("reason").alias("reason"), F.count(F.lit(1)).alias("copies")
    )


def merge_versions(accepted: DataFrame, columns: list[str] = REVIEW_COLUMNS) -> DataFrame:
    """One current row per review: the accepted version with the latest ``ingested_at``.

    ``max_by`` is a partial aggregate, so merging is order-independent,
    idempotent, and works the same on one batch or many.
    """
    latest = F.max_by(F.struct(*columns), F.col("ingested_at"))
    return accepted.groupBy("review_id").agg(latest.alias("r")).select("r.*")


def merge_into(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into a current table by review_id; the later version wins.

    Both inputs have the review columns.  An older version never replaces a
    newer one, and merging the same rows again changes nothing.
    """
    return merge_versions(current.select(*REVIEW_COLUMNS).unionByName(updates.select(*REVIEW_COLUMNS)))


def current_reviews(reviews: DataFrame, columns: list[str] = REVIEW_COLUMNS) -> DataFrame:
    """The current table of reviews, with the given columns.

    Copies of a version are equal, so taking the latest version also collapses them, and
    one shuffle of the given columns is enough.
    """
    return merge_versions(reviews.where(rejection_reason().isNull()), columns)


def cleaned(reviews: DataFrame, unicode: bool = False) -> DataFrame:
    """Add ``cleaned`` and ``n_words`` (cleaned word count)."""
    # exploding the one text keeps a later filter on n_words from cleaning it a second time
    once = reviews.withColumn("cleaned", F.explode(F.array(clean_text("text", unicode))))
    return once.withColumn("n_words", word_count("cleaned"))


def prepare_corpus(current: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Prepared corpus: ``review_id, value, n_words`` for reviews over ``min_words`` words."""
    c = cleaned(current)
    return c.where(F.col("n_words") > min_words).select("review_id", F.col("cleaned").alias("value"), "n_words")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """First day of the timestamp's month in UTC."""
    return F.trunc(utc_date(ts), "month")


def first_category(categories: Column | str) -> Column:
    """Main category: text before the first comma, without white space around it; 'unknown' when missing."""
    categories = F.col(categories) if isinstance(categories, str) else categories
    first = F.regexp_replace(F.substring_index(categories, ",", 1), f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")
    return F.when(categories.isNull() | (first == ""), F.lit("unknown")).otherwise(first)
