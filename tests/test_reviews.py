"""Review log jobs on small rows built here, odd rows included.

All review texts, ids and names below are made up for the tests.
"""

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from kluster.operators import reviews as rv
from kluster.plans import review_jobs
from kluster.sources.reviews import BUSINESS_SCHEMA, REVIEW_SCHEMA, read_reviews

T0 = dt.datetime(2017, 3, 1, 12, 0, 0)


def ts(days=0, hours=0):
    return T0 + dt.timedelta(days=days, hours=hours)


LONG = " ".join(f"word{i}" for i in range(60))

ROWS = [
    # id, user, business, stars, useful, funny, cool, text, posted, ingested
    ("r1", "u1", "b1", 4, 0, 0, 0, "Great Pizza!  " + LONG, ts(), ts(0, 2)),
    ("r1", "u1", "b1", 4, 0, 0, 0, "Great Pizza!  " + LONG, ts(), ts(0, 2)),  # exact copy
    ("r1", "u1", "b1", 2, 3, 0, 0, "Great Pizza! Update: meh " + LONG, ts(), ts(5)),  # later edit
    ("r2", "u2", "b1", None, 0, 0, 0, None, ts(1), ts(1, 1)),  # null text
    ("r3", "u2", "b2", 5, 0, 0, 0, " \t  ", ts(2), ts(2, 1)),  # blank text
    ("r4", "u3", "b9", 3, 0, 0, 0, "short one", ts(3), ts(400)),  # late, unknown business
    ("r5", "u3", "b2", 1, 0, 0, 0, "Second version", ts(4), ts(10)),
    ("r5", "u3", "b2", 1, 0, 0, 0, None, ts(4), ts(20)),  # newer but rejected
    ("r6", "u4", "b2", 5, 0, 0, 0, LONG.upper(), ts(4), ts(4, 3)),
]


@pytest.fixture
def log(spark):
    return spark.createDataFrame(ROWS, REVIEW_SCHEMA)


def test_ingest_and_quarantine_partition_the_log(log):
    accepted = rv.ingest(log).collect()
    rejected = rv.quarantine(log).collect()
    assert sorted((r.review_id, r.ingested_at) for r in accepted) == sorted(
        [("r1", ts(0, 2)), ("r1", ts(5)), ("r4", ts(400)), ("r5", ts(10)), ("r6", ts(4, 3))]
    )
    assert {(r.review_id, r.reason, r.copies) for r in rejected} == {
        ("r2", "null_text", 1),
        ("r3", "blank_text", 1),
        ("r5", "null_text", 1),
    }


def test_merge_keeps_latest_accepted_and_is_idempotent(log):
    current = rv.current_reviews(log)
    rows = {r.review_id: r for r in current.collect()}
    assert set(rows) == {"r1", "r4", "r5", "r6"}
    assert rows["r1"].stars == 2 and rows["r1"].ingested_at == ts(5)
    assert rows["r5"].text == "Second version"
    again = rv.merge_into(current, rv.ingest(log)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, current.collect()))


def test_merge_does_not_depend_on_batches(spark, log):
    whole = sorted(map(tuple, rv.current_reviews(log).collect()))
    parts = log.randomSplit([0.5, 0.5], seed=7)
    step = rv.merge_versions(rv.ingest(parts[1]))
    step = rv.merge_into(step, rv.ingest(parts[0]))
    assert sorted(map(tuple, step.collect())) == whole


def test_prepare_corpus(log):
    prepared = {r.review_id: r for r in rv.prepare_corpus(rv.current_reviews(log)).collect()}
    assert set(prepared) == {"r1", "r6"}
    assert prepared["r1"].value.startswith("great pizza update meh word0")
    assert prepared["r6"].value == LONG
    assert prepared["r6"].n_words == 60


def test_utc_month_ignores_session_time_zone(spark):
    # 2017-02-01 04:30 UTC is still January 31 in New York
    micros = int(dt.datetime(2017, 2, 1, 4, 30, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    df = spark.range(1).select(F.timestamp_micros(F.lit(micros)).alias("t"))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = df.select(rv.utc_month("t").alias("m"), rv.utc_date("t").alias("d")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.d == dt.date(2017, 2, 1)
    assert row.m == dt.date(2017, 2, 1)


def test_first_category(spark):
    df = spark.createDataFrame([("Pizza, Italian",), (None,), ("",), ("  Bars ,x",)], "c string")
    got = [r.cat for r in df.select(rv.first_category("c").alias("cat")).collect()]
    assert got == ["Pizza", "unknown", "unknown", "Bars"]


def test_main_category_loses_all_white_space_around_it(spark):
    rows = [("\t\u00a0 Buffets \u2003, Food",), (" \t,x",), (None,), ("Ice Cream",)]
    got = spark.createDataFrame(rows, "c string").select(rv.first_category("c").alias("c")).collect()
    assert [r.c for r in got] == ["Buffets", "unknown", "unknown", "Ice Cream"]


def test_merge_shuffles_once_and_only_what_is_asked_for(spark, data_root):
    log = read_reviews(spark, f"{data_root}/sf0.001/reviews.parquet")
    plan = rv.current_reviews(log, ["business_id", "stars"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert all("text" not in line for line in plan.splitlines() if "partial_max_by" in line)


def test_cluster_terms_by_month_equal_brute_force(spark, data_root):
    tables = f"{data_root}/sf0.001"
    month = {r.review_id: r.posted_at.strftime("%Y-%m-01") for r in review_jobs.merge_review_versions(spark, tables).collect()}
    cluster = {r.review_id: r.cluster for r in review_jobs.assign_reviews_to_clusters(spark, tables).collect()}
    texts = {r.review_id: r.value.split(" ") for r in review_jobs.prepare_review_corpus(spark, tables).collect()}
    df = Counter(w for words in texts.values() for w in set(words))
    groups = defaultdict(list)
    for i, words in texts.items():
        groups[month[i], cluster[i]].append(words)
    expected = {}
    for key, members in groups.items():
        counts = Counter(w for words in members for w in words)
        scores = {w: n * math.log((len(texts) + 1) / (df[w] + 1)) for w, n in counts.items()}
        ranked = sorted((-round(s, 9), w) for w, s in scores.items() if s > 0)[:10]
        expected |= {(*key, i + 1): (w, len(members)) for i, (_, w) in enumerate(ranked)}
    got = review_jobs.review_cluster_terms_by_month(spark, tables).collect()
    assert {(str(r.month), r.cluster, r["rank"]): (r.term, r.reviews) for r in got} == expected


def test_texts_are_cleaned_once(log):
    plan = rv.prepare_corpus(rv.current_reviews(log))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("A-Za-z0-9_") == 1


def test_category_terms_hold_counts_per_category_only(spark, log, scratch):
    log.write.parquet(f"{scratch}/reviews.parquet")
    spark.createDataFrame([], BUSINESS_SCHEMA).write.parquet(f"{scratch}/businesses.parquet")
    top = review_jobs.category_top_terms(spark, scratch)
    plan = top._jdf.queryExecution().optimizedPlan().toString()
    assert "review_id" not in plan and "business_id" not in plan
    expected = [("unknown", i, word, pytest.approx(math.log(1.5))) for i, word in enumerate(["great", "meh", "pizza", "update"], 1)]
    assert sorted(map(tuple, top.collect())) == expected
