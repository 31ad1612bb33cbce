"""The weighted sample of the corpus."""

from collections import Counter

import numpy as np
from helpers import corpus_of

from kluster.operators.sampling import mean_distances, weighted_sample
from kluster.plans import cluster_jobs


def vectors_of(values):
    counted = [Counter(v.split(" ")) for v in values]
    place = {w: i for i, w in enumerate(sorted(set().union(*counted)))}
    x = np.zeros((len(values), len(place)))
    for row, words in zip(x, counted, strict=True):
        row[[place[w] for w in words]] = list(words.values())
    return x


def test_distances_from_the_mean(spark):
    values = ["a b b", "a c", "a a a b", "a c"]
    got = {r.line_no: float(r.spread) for r in mean_distances(corpus_of(spark, values), ["line_no"], 4).collect()}
    x = vectors_of(values)
    expected = ((x - x.mean(0)) ** 2).sum(1) * 16
    assert np.allclose([got[i + 1] for i in range(4)], expected)


def test_clusterings_cost_the_same_on_the_sample(spark, data_root):
    tables = f"{data_root}/sf0.1"
    lines = spark.read.parquet(f"{tables}/review_lines.parquet").collect()
    place = {(r.file_path, r.line_no): i for i, r in enumerate(lines)}
    sample = cluster_jobs.weighted_corpus_sample(spark, tables).collect()
    at, weight = [place[r.file_path, r.line_no] for r in sample], np.array([r.weight for r in sample])
    assert len(lines) > len(set(at)) == len(at) == cluster_jobs.SAMPLE_SIZE
    assert weight.min() > 0 and abs(weight.sum() / len(lines) - 1) < 0.1

    x, rng = vectors_of([r.value for r in lines]), np.random.default_rng(3)

    def costs(centres):
        return np.maximum((x * x).sum(1)[:, None] + (centres * centres).sum(1) - 2 * x @ centres.T, 0)

    for k in range(1, 11):
        centres = x[rng.choice(len(x), k, replace=False)]
        for _ in range(3):
            nearest = costs(centres).argmin(1)
            centres = np.array([x[nearest == c].mean(0) if (nearest == c).any() else centres[c] for c in range(k)])
        cost = costs(centres).min(1)
        assert abs((cost[at] * weight).sum() / cost.sum() - 1) < 0.1, k


def test_row_order_does_not_matter_and_small_tables_stay_whole(spark):
    lines = corpus_of(spark, [f"a b{i % 7} " * (i % 5) + "x" for i in range(80)] + ["", "same", "same"])
    keys = ["file_path", "line_no"]
    runs = [sorted(map(tuple, weighted_sample(t, keys, 20, 42).collect())) for t in (lines, lines.orderBy("value").repartition(3))]
    assert runs[0] == runs[1] and len(runs[0]) == 20
    assert [r.weight for r in weighted_sample(lines, keys, 83, 42).collect()] == [1.0] * 83
    assert weighted_sample(lines.limit(0), keys, 5, 42).collect() == []
