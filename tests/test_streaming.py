"""Streaming jobs end equal to their batch versions, whatever the batch split.

The review rows are the real log, re-split here into several files that are
fed in shuffled order, one file per micro-batch.
"""

import random

import pytest
from pyspark.sql import functions as F

from kluster import workdir
from kluster.operators import reviews as rv
from kluster.plans import corpus_jobs, review_jobs
from kluster.sources.reviews import read_reviews
from kluster.streaming import reviews as sr


@pytest.fixture(scope="module")
def split_log(spark, data_root):
    """The sf0.001 log written as 6 files in a shuffled order of rows."""
    log = read_reviews(spark, f"{data_root}/sf0.001/reviews.parquet")
    rows = log.collect()
    random.Random(3).shuffle(rows)
    folder = workdir.new_folder(spark, "test-stream-src")
    for i in range(6):
        part = rows[i::6]
        spark.createDataFrame(part, log.schema).coalesce(1).write.parquet(f"{folder}/part{i}")
    return folder, log


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def _stream_source(spark, folder):
    # every part folder streams as its own micro-batch
    return folder + "/*"


def test_ingest_stream_equals_batch(spark, split_log):
    folder, log = split_log
    store = workdir.new_folder(spark, "test-stream-ingest")
    current, quarantine = sr.ingest_stream(spark, _stream_source(spark, folder), store, max_files_per_trigger=1)
    cols = ["review_id", "stars", "text", "ingested_at"]
    assert _rows(current, cols) == _rows(rv.current_reviews(log), cols)
    qcols = ["review_id", "ingested_at", "reason", "copies"]
    assert _rows(quarantine, qcols) == _rows(rv.quarantine(log), qcols)
    again, _ = sr.ingest_stream(spark, _stream_source(spark, folder), store, max_files_per_trigger=1)
    assert _rows(again, cols) == _rows(current, cols)


def test_term_df_stream_equals_batch(spark, split_log):
    folder, log = split_log
    store = workdir.new_folder(spark, "test-stream-df")
    got = sr.term_df_stream(spark, _stream_source(spark, folder), store, max_files_per_trigger=1)
    words = sr.review_words(rv.current_reviews(log)).groupBy("word").agg(F.count("*").alias("df"))
    assert _rows(got, ["word", "df"]) == _rows(words, ["word", "df"])


def test_business_daily_stream_equals_batch(spark, split_log):
    folder, log = split_log
    store = workdir.new_folder(spark, "test-stream-daily")
    got = sr.business_daily_stream(spark, _stream_source(spark, folder), store, max_files_per_trigger=1)
    accepted = rv.ingest(log).select("business_id", rv.utc_date("posted_at").alias("day"), "review_id").distinct()
    expect = accepted.groupBy("business_id", "day").agg(F.count("*").alias("reviews"))
    assert _rows(got, ["business_id", "day", "reviews"]) == _rows(expect, ["business_id", "day", "reviews"])


def test_assign_stream_equals_batch(spark, split_log, data_root):
    folder, log = split_log
    run = corpus_jobs.mode_w_run(spark, f"{data_root}/sf0.001")
    store = workdir.new_folder(spark, "test-stream-assign")
    got = sr.assign_stream(spark, _stream_source(spark, folder), store, run.lloyd.centroids, 5, max_files_per_trigger=1)
    expect = sr.label_documents(rv.current_reviews(log), run.lloyd.centroids, 5)
    assert _rows(got, ["review_id", "cluster"]) == _rows(expect, ["review_id", "cluster"])
    batch = review_jobs.review_labels(spark, f"{data_root}/sf0.001")
    assert _rows(batch, ["review_id", "cluster"]) == _rows(expect, ["review_id", "cluster"])


def test_table_jobs_read_a_log_that_is_a_folder_of_files(spark, split_log, data_root):
    """Every file of the reviews table counts, whatever its name."""
    from kluster.plans import stream_jobs

    _, log = split_log
    tables = workdir.new_folder(spark, "test-tables")
    log.repartition(3).write.parquet(f"{tables}/reviews.parquet")
    single = f"{data_root}/sf0.001"
    corpus_jobs.read_corpus_lines(spark, single).write.parquet(f"{tables}/review_lines.parquet")
    for job, cols in (
        (stream_jobs.stream_ingest_reviews, ["review_id", "stars", "text", "ingested_at"]),
        (stream_jobs.stream_term_document_frequency, ["word", "df"]),
        (stream_jobs.stream_business_daily_counts, ["business_id", "day", "reviews"]),
        (stream_jobs.stream_assign_reviews, ["review_id", "cluster"]),
    ):
        rows = _rows(job(spark, tables), cols)
        assert rows and rows == _rows(job(spark, single), cols), job.__name__
