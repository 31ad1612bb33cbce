import random
from itertools import permutations

import bruteforce as bf
import pytest

from kluster.operators.matching import centroid_distances, closest_pairing
from kluster.plans import cluster_refit, corpus_jobs


def centroid_rows(spark, centroids):
    rows = [(c, b, float(v)) for c, x in enumerate(centroids) for b, v in x.items()]
    return spark.createDataFrame(rows, "cluster int, bucket int, value double")


def test_centroid_distances_equal_plain_sums(spark):
    rng = random.Random(3)
    new, old = ([{rng.randrange(9): rng.uniform(0, 5) for _ in range(n)} for n in (4, 0, 6)] for _ in range(2))
    got = centroid_distances(centroid_rows(spark, new), centroid_rows(spark, old), 3)
    assert got == [pytest.approx([bf.sq_dist(n, o) ** 0.5 for o in old]) for n in new]


def test_pairing_has_the_least_sum_and_the_first_order():
    # the nearest old centroid of both is 0, but only one may take it
    assert closest_pairing([[1.0, 2.0], [0.5, 9.0]]) == (1, 0)
    assert closest_pairing([[0.1 + 0.2, 0.3], [0.3, 0.3]]) == (0, 1)
    assert closest_pairing([[0.0] * 3] * 3) == (0, 1, 2)
    assert closest_pairing([[4.0]]) == (0,)


def test_refit_equals_brute_force(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    lines = [(r.file_path, r.line_no, r.value) for r in spark.read.parquet(f"{tables}/review_lines.parquet").collect()]
    old = bf.lloyd(lines, 5, 20)[0]
    latest = {}
    for r in spark.read.parquet(f"{tables}/reviews.parquet").collect():
        if (r.text or "").strip() and (r.review_id not in latest or latest[r.review_id].ingested_at < r.ingested_at):
            latest[r.review_id] = r
    texts = {i: bf.clean(r.text) for i, r in latest.items()}
    ids = sorted(i for i, text in texts.items() if len(text.split()) > 50)
    new, labels, *_ = bf.lloyd([("", n, texts[i]) for n, i in enumerate(ids)], 5, 20)
    numbers = min(permutations(range(5)), key=lambda p: round(sum(bf.sq_dist(new[i], old[j]) ** 0.5 for i, j in enumerate(p)), 9))

    got = {r.review_id: r for r in cluster_refit.refit_clusters_keep_numbers(spark, tables, scratch).collect()}
    assert got.keys() == set(ids)
    for n, i in enumerate(ids):
        cluster, distance = labels["", n]
        vector = {b: float(c) for b, c in bf.count_vector(texts[i]).items()}
        assert (got[i].previous, got[i].cluster) == (bf.nearest(vector, old)[0], numbers[cluster])
        assert got[i].sq_dist == pytest.approx(distance, abs=1e-6)
    pairing = spark.read.parquet(f"{scratch}/pairing").collect()
    assert {r.fitted: r.cluster for r in pairing} == dict(enumerate(numbers))
    stored = {(r.cluster, r.bucket): r.value for r in spark.read.parquet(f"{scratch}/centroids").collect() if r.value}
    assert stored == pytest.approx({(numbers[c], b): v for c, x in enumerate(new) for b, v in x.items() if v})


def test_centroids_of_a_finished_run_are_read_from_its_state(spark, data_root, monkeypatch):
    tables = f"{data_root}/sf0.001"
    fitted = {(r.cluster, r.bucket): r.value for r in corpus_jobs.mode_w_run(spark, tables).lloyd.centroids.collect()}

    def refuse(*_):
        raise AssertionError("the corpus must not be read again")

    monkeypatch.setattr(corpus_jobs, "mode_w_run", refuse)
    assert {(r.cluster, r.bucket): r.value for r in corpus_jobs.mode_w_centroids(spark, tables).collect()} == fitted


def test_too_few_reviews(spark, scratch):
    documents = spark.createDataFrame([("a", "", 0, "one two"), ("b", "", 0, "two one")], "doc_id string, file_path string, line_no bigint, value string")
    with pytest.raises(ValueError):
        cluster_refit.refit(documents, centroid_rows(spark, [{1: 1}, {2: 1}]), 2, 3, 42, scratch)
