"""What jobs write beside the rows they return, and runs of requests."""

import math
from collections import Counter
from pathlib import Path

import pytest
from helpers import corpus_of
from pyspark.sql import functions as F

from kluster import workdir
from kluster.operators.stats import nested_report
from kluster.operators.vectors import build_space
from kluster.plans import corpus_quality, requests, review_jobs
from kluster.plans.library_jobs import library_run
from kluster.plans.requests import cluster_request_outcomes, run_cluster_requests
from kluster.sources.corpus import read_corpus_files, with_doc_ids


def rows(df):
    return Counter(str(r) for r in df.collect())


@pytest.fixture
def tables(data_root):
    return f"{data_root}/sf0.001"


def test_review_jobs_write_what_they_return(spark, tables, scratch):
    accepted = review_jobs.ingest_reviews(spark, tables, f"{scratch}/ingest")
    assert rows(spark.read.parquet(f"{scratch}/ingest/reviews")) == rows(accepted)
    assert rows(spark.read.parquet(f"{scratch}/ingest/quarantine")) == rows(review_jobs.quarantine_reviews(spark, tables))
    for job in (review_jobs.merge_review_versions, review_jobs.orphan_review_references, corpus_quality.validate_corpus_lines):
        path = f"{scratch}/{job.__name__}"
        result = job(spark, tables, path)
        assert result.count() > 0
        assert rows(spark.read.parquet(path)) == rows(result)


def test_jobs_can_write_to_the_same_place_again(spark, tables, scratch):
    first = rows(review_jobs.ingest_reviews(spark, tables, f"{scratch}/ingest"))
    (Path(scratch) / "ingest/reviews/_SUCCESS").unlink()  # as if the job had been stopped while writing
    assert rows(review_jobs.ingest_reviews(spark, tables, f"{scratch}/ingest")) == first
    assert rows(spark.read.parquet(f"{scratch}/ingest/reviews")) == first


def test_reviews_are_merged_into_the_stored_table(spark, tables, scratch):
    log, path = spark.read.parquet(f"{tables}/reviews.parquet"), f"{scratch}/current"
    everything = rows(review_jobs.merge_review_versions(spark, tables))
    half = F.crc32("review_id") % 2 == 0
    for name, part in (("early", log.where(half | (F.col("ingested_at") < "2017-06-01"))), ("late", log.where(~half))):
        part.write.parquet(f"{scratch}/{name}/reviews.parquet")
    for name in ("early", "late", "late", "early"):
        merged = rows(review_jobs.merge_review_versions(spark, f"{scratch}/{name}", path))
    assert merged == rows(spark.read.parquet(path)) == everything


def test_a_replacement_that_was_stopped_is_finished(spark, scratch):
    path = f"{scratch}/table"
    workdir.store(spark.range(3), path, "numbers")
    workdir.store(spark.range(5), path, "numbers")
    (aside,) = Path(scratch).glob("table.before-*")
    assert spark.read.parquet(str(aside)).count() == 3
    Path(path).rename(str(aside).replace(".before-", ".next-"))  # both tables wait beside the path
    assert workdir.stored(spark, path).count() == 5
    assert workdir.stored(spark, f"{scratch}/nothing") is None


def test_prepared_corpus_is_written_as_text(spark, tables, scratch):
    prepared = review_jobs.prepare_review_corpus(spark, tables, f"{scratch}/corpus")
    assert rows(read_corpus_files(spark, f"{scratch}/corpus").select("value")) == rows(prepared.select("value"))


def made_up_lines(spark):
    texts = ["a b c", "a b", "c c d", "a", ""]
    return spark.createDataFrame([("corpus/part", i + 1, t) for i, t in enumerate(texts)], "file_path string, line_no bigint, value string")


@pytest.mark.parametrize("mode", ["K", "B"])
def test_single_cluster_is_centred_on_the_mean(spark, mode):
    run = library_run(with_doc_ids(made_up_lines(spark)), mode, 1, 5)
    weights = run.weights.collect()
    squares = sum(r.weight**2 for r in weights)
    sums = Counter()
    for r in weights:
        sums[r.bucket] += r.weight
    (only,) = run.report.collect()
    assert only.size == 5
    assert math.isclose(only.error, squares - sum(v * v for v in sums.values()) / 5, rel_tol=1e-9)
    assert math.isclose(run.cost, only.error, rel_tol=1e-9)


def test_requests_on_the_same_files_share_their_vectors(spark, monkeypatch, scratch):
    built = []
    monkeypatch.setattr(requests, "build_space", lambda lines, mode: built.append(mode) or build_space(lines, mode))
    columns = "request_id bigint, input_path string, mode string, num_clusters int, iterations int, random_state bigint, output_path string"
    asked = [(1, "corpus/", "W", 2, 1, None, "a.json"), (2, "corpus/part-0.txt", "W", 1, 0, None, "b.json"), (3, "corpus/", "W", 9, 1, None, "c.json")]
    lines = corpus_of(spark, ["a b", "b c c", "d"])
    ended = requests.run_requests(spark, spark.createDataFrame(asked, columns), lines, scratch).collect()
    assert {r.request_id: (r.run_status, r.members) for r in ended} == {1: ("finished", 3), 2: ("finished", 3), 3: ("failed", None)}
    assert built == ["W"]


def test_lines_of_one_file_are_numbered_by_many_tasks(spark):
    lines = spark.range(1, 2001).selectExpr("'f' AS file_path", "id AS line_no", "'x' AS value")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold"), spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sizes = with_doc_ids(lines).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before[0])
        spark.conf.set("spark.sql.adaptive.enabled", before[1])
    assert len(sizes) > 3 and max(r["count"] for r in sizes) < 1000
