import math
from collections import defaultdict
from pathlib import Path

import bruteforce as bf
import pytest

from kluster.operators.vectors import MARKER_BUCKET
from kluster.plans import centroid_upkeep as upkeep


def refreshed(centroids, weights, months):
    """Month, cluster and its numbers, by folding in one review at a time."""
    for month in sorted(months):
        joined = defaultdict(list)
        for vector in months[month]:
            cluster, distance = bf.nearest(vector, centroids)
            joined[cluster].append((vector, distance))
        before = [dict(c) for c in centroids]
        for c, old in enumerate(before):
            new = joined[c]
            if new:
                total = {b: weights[c] * v for b, v in old.items()}
                for vector, _ in new:
                    for b, v in vector.items():
                        total[b] = total.get(b, 0) + v
                weights[c] += len(new)
                centroids[c] = {b: v / weights[c] for b, v in total.items()}
            average = sum(d for _, d in new) / len(new) if new else None
            yield month, c, len(new), average, math.sqrt(bf.sq_dist(old, centroids[c])), weights[c]


def rows_of(report):
    return {(str(r.month), r.cluster): tuple(r)[2:] for r in report.collect()}


def check(report, expected):
    got = rows_of(report)
    assert got.keys() == {e[:2] for e in expected}
    for month, cluster, n, average, *others in expected:
        found = got[month, cluster]
        assert (found[0], found[1] is None) == (n, average is None)
        assert (found[1] or 0, *found[2:]) == pytest.approx((average or 0, *others), rel=1e-6, abs=1e-6)


MONTHS = {
    "2018-01-01": [{1: 2.0}, {1: 4.0, 2: 1.0}, {9: 7.0}],
    "2018-02-01": [{9: 8.0, 3: 1.0}],
    "2018-04-01": [{1: 3.0}, {1: 3.0}, {2: 9.0}],
}


def invented(spark, months):
    centroids, weights = [{1: 1.0}, {9: 3.0, 2: 1.0}, {4: 100.0}], [2, 0, 5]
    start = upkeep.first_state(
        spark.createDataFrame([(c, b, v) for c, x in enumerate(centroids) for b, v in x.items()], "cluster int, bucket int, value double"),
        spark.createDataFrame(list(enumerate(weights)), "cluster int, size bigint"),
    )
    rows = [(m, f"{m}-{i}", b, v) for m in months for i, x in enumerate(MONTHS[m]) for b, v in {MARKER_BUCKET: 0.0, **x}.items()]
    vectors = spark.createDataFrame(rows, "month string, doc_id string, bucket int, val double")
    return vectors, start, list(refreshed(centroids, weights, {m: MONTHS[m] for m in months}))


def test_months_equal_folding_in_one_review_at_a_time(spark, scratch):
    vectors, start, expected = invented(spark, MONTHS)
    check(upkeep.update_by_month(vectors, start, 3, f"{scratch}/state"), expected)


def test_a_stopped_run_goes_on_and_applies_no_month_twice(spark, scratch):
    vectors, start, expected = invented(spark, MONTHS)
    state = f"{scratch}/state"
    for months in range(3):
        assert len(rows_of(upkeep.update_by_month(vectors, start, 3, state, budget=1))) == 3 * (months + 1)
    check(upkeep.update_by_month(vectors, start, 3, state), expected)
    # a state that was left unfinished is computed again
    (last,) = [p for p in Path(state, "months").iterdir() if p.name.endswith("2018-04-01")]
    (last / "_SUCCESS").unlink()
    check(upkeep.update_by_month(vectors, start, 3, state), expected)


def test_new_months_continue_from_the_stored_ones(spark, scratch):
    state = f"{scratch}/state"
    vectors, start, expected = invented(spark, list(MONTHS)[:2])
    check(upkeep.update_by_month(vectors, start, 3, state), expected)
    vectors, start, expected = invented(spark, MONTHS)
    check(upkeep.update_by_month(vectors, start, 3, state), expected)
    check(upkeep.update_by_month(vectors.limit(0), start, 3, state), expected)
    assert upkeep.update_by_month(vectors.limit(0), start, 3, f"{scratch}/empty").collect() == []


def test_reviews_equal_brute_force(spark, data_root):
    tables = f"{data_root}/sf0.001"
    lines = [(r.file_path, r.line_no, r.value) for r in spark.read.parquet(f"{tables}/review_lines.parquet").collect()]
    centroids, _, sizes, *_ = bf.lloyd(lines, 5, 20)
    latest = {}
    for r in spark.read.parquet(f"{tables}/reviews.parquet").collect():
        if (r.text or "").strip() and (r.review_id not in latest or latest[r.review_id].ingested_at < r.ingested_at):
            latest[r.review_id] = r
    months = defaultdict(list)
    for r in latest.values():
        words = bf.clean(r.text)
        if len(words.split()) > 50:
            months[r.posted_at.strftime("%Y-%m-01")].append({b: float(n) for b, n in bf.count_vector(words).items()})
    check(upkeep.refresh_centroids_by_month(spark, tables), list(refreshed(centroids, sizes, months)))
