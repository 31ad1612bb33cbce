"""The single steps of word-count clustering, and the figures of its clusters, against brute force."""

from collections import Counter, defaultdict

import bruteforce as bf
import pytest

from kluster.plans import corpus_jobs as jobs


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def lines(spark, tables):
    return [(r.file_path, r.line_no, r.value) for r in spark.read.parquet(f"{tables}/review_lines.parquet").collect()]


@pytest.fixture(scope="module")
def vectors(lines):
    return {(f, n): {b: float(c) for b, c in bf.count_vector(value).items()} for f, n, value in lines}


def test_distances_to_the_seeds(spark, tables, lines, vectors):
    seeds = bf.lloyd(lines, 5, 0)[0]
    got = {(r.file_path, r.line_no, r.cluster): (r.sq_dist, r.dist) for r in jobs.centroid_distances(spark, tables).collect()}
    expected = {(*key, c): bf.sq_dist(v, seed) for key, v in vectors.items() for c, seed in enumerate(seeds)}
    assert {key: d for key, (d, _) in got.items()} == pytest.approx(expected, abs=1e-6)
    assert {key: d**2 for key, (_, d) in got.items()} == pytest.approx(expected, abs=1e-6)


def test_nearest_seed_and_first_update(spark, tables, lines):
    nearest = bf.lloyd(lines, 5, 0)[1]
    got = {(r.file_path, r.line_no): (r.cluster, r.sq_dist) for r in jobs.assign_nearest(spark, tables).collect()}
    assert {key: c for key, (c, _) in got.items()} == {key: c for key, (c, _) in nearest.items()}
    assert {key: d for key, (_, d) in got.items()} == pytest.approx({key: d for key, (_, d) in nearest.items()}, abs=1e-6)
    updated = {(c, b): v for c, x in enumerate(bf.lloyd(lines, 5, 1)[0]) for b, v in x.items() if v}
    assert {(r.cluster, r.bucket): r.value for r in jobs.update_centroids(spark, tables).collect()} == pytest.approx(updated)


def test_sizes_and_errors_of_the_clusters(spark, tables, lines):
    _, nearest, sizes, errors, _ = bf.lloyd(lines, 5, 20)
    of_lines = Counter(c for c, _ in nearest.values())
    all_errors = [sum(d for c, d in nearest.values() if c == cluster) for cluster in range(5)]
    assert {tuple(r) for r in jobs.cluster_sizes(spark, tables).collect()} == {(c, sizes[c], of_lines[c]) for c in range(5)}
    got = sorted(jobs.cluster_errors(spark, tables).collect())
    assert [r.error for r in got] == pytest.approx(errors, abs=1e-6)
    assert [r.error_all_lines for r in got] == pytest.approx(all_errors, abs=1e-6)
    assert tuple(jobs.total_wsse(spark, tables).first()) == pytest.approx((sum(errors), sum(all_errors)))


def test_summed_weights_of_the_clusters(spark, tables, lines, vectors):
    nearest = bf.lloyd(lines, 5, 20)[1]
    idf = bf.idf_table([bf.count_vector(value) for *_, value in lines])
    sums, counts = defaultdict(float), Counter()
    for key, vector in vectors.items():
        for b, c in vector.items():
            if idf[b]:
                sums[nearest[key][0], b] += c * idf[b]
                counts[nearest[key][0], b] += 1
    got = {(r.cluster, r.bucket): r for r in jobs.cluster_feature_sums(spark, tables).collect()}
    assert {key: r.weight_sum for key, r in got.items()} == pytest.approx(dict(sums))
    assert {key: r.lines for key, r in got.items()} == counts
