"""Approximate statistics stay within their stated error on real review words."""

import collections

from pyspark.sql import functions as F

from kluster.operators import sketches
from kluster.plans import review_jobs


def test_frequent_items_bounds(spark, data_root):
    words = review_jobs._current_words(spark, f"{data_root}/sf0.01")
    exact = collections.Counter({r.word: r["count"] for r in words.groupBy("word").count().collect()})
    n = sum(exact.values())
    got = {r.word: r.approx_count for r in sketches.frequent_items(words.repartition(5), "word", 0.001, 0.0005).collect()}
    for w, c in exact.items():
        if c >= 0.001 * n:
            assert w in got, w
        if c < 0.0005 * n:
            assert w not in got, w
    for w, est in got.items():
        assert abs(est - exact[w]) <= 0.0005 * n


def test_distinct_reviewers_within_bounds(spark, data_root):
    tables = f"{data_root}/sf0.01"
    est = {r.business_id: r for r in review_jobs.approx_business_distinct_reviewers(spark, tables).collect()}
    current = review_jobs.merge_review_versions(spark, tables)
    exact = {r.business_id: r for r in current.groupBy("business_id").agg(F.countDistinct("user_id").alias("n"), F.count("*").alias("c")).collect()}
    assert set(est) == set(exact)
    close = 0
    for b, e in exact.items():
        assert est[b].reviews == e.c
        assert abs(est[b].reviewers - e.n) <= max(2, 0.10 * e.n)
        close += abs(est[b].reviewers - e.n) <= max(2, 0.05 * e.n)
    assert close >= 0.99 * len(exact)


def test_quantiles_within_rank_error(spark, data_root):
    tables = f"{data_root}/sf0.01"
    q = {r.q: r.words for r in review_jobs.review_length_quantiles(spark, tables).collect()}
    from kluster.operators import reviews as rv

    values = sorted(r.n_words for r in rv.cleaned(review_jobs.merge_review_versions(spark, tables)).where("text is not null").collect())
    n = len(values)
    import math

    for p, w in q.items():
        target = math.ceil(p * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == w]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n
    assert q[0.5] <= q[0.9] <= q[0.99]


def test_distinct_words_within_five_percent(spark, data_root):
    tables = f"{data_root}/sf0.01"
    row = review_jobs.approx_distinct_words(spark, tables).first()
    words = review_jobs._current_words(spark, tables)
    exact = words.distinct().count()
    assert abs(row.distinct_words - exact) <= 0.05 * exact
    assert row.exact_tokens == words.count()
