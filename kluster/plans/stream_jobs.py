"""Streaming jobs run to completion over the review log table.

Each function streams the ``reviews`` table through its Structured Streaming
job (see :mod:`kluster.streaming.reviews`) into a fresh store folder and returns
the job's final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kluster import workdir
from kluster.plans import corpus_jobs
from kluster.streaming import reviews as sr


def _source(tables_dir: str) -> str:
    """The reviews table, be it one file or a folder of files.

    A stream takes a plain path for a folder, so the table is named by a pattern.
    """
    return f"{tables_dir}/reviews.parque[t]"


def stream_ingest_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current reviews table kept by the streaming ingest (quarantine on the side)."""
    current, _ = sr.ingest_stream(spark, _source(tables_dir), workdir.new_folder(spark, "stream-ingest"))
    return current


def stream_assign_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming labels of current prepared reviews against the mode W corpus centroids."""
    store = workdir.new_folder(spark, "stream-assign")
    return sr.assign_stream(spark, _source(tables_dir), store, corpus_jobs.mode_w_centroids(spark, tables_dir), corpus_jobs.K)


def stream_term_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming per-word document frequency over current reviews."""
    return sr.term_df_stream(spark, _source(tables_dir), workdir.new_folder(spark, "stream-df"))


def stream_business_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming daily distinct reviews per business, late rows included."""
    return sr.business_daily_stream(spark, _source(tables_dir), workdir.new_folder(spark, "stream-daily"))
