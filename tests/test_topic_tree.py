import random
from itertools import combinations

import bruteforce as bf
import numpy as np
import pytest

from kluster.operators.agglomerate import dot_products, join_order
from kluster.plans import cluster_jobs


def plain_joins(groups):
    """Kept, absorbed, members, cost and mean of every join, from the vectors of each group."""

    def mean(vectors):
        return {b: sum(v.get(b, 0) for v in vectors) / len(vectors) for b in set().union(*vectors)}

    groups = {c: vectors for c, vectors in groups.items() if vectors}
    means = {c: mean(vectors) for c, vectors in groups.items()}

    def cost(i, j):
        m, n = len(groups[i]), len(groups[j])
        return m * n / (m + n) * bf.sq_dist(means[i], means[j])

    costs = {pair: cost(*pair) for pair in combinations(sorted(groups), 2)}
    while costs:
        kept, absorbed = min(costs, key=lambda pair: (round(costs[pair], 6), pair))
        paid = costs[kept, absorbed]
        groups[kept] = groups[kept] + groups.pop(absorbed)
        means[kept] = mean(groups[kept])
        yield kept, absorbed, len(groups[kept]), paid, means[kept]
        costs = {pair: c for pair, c in costs.items() if absorbed not in pair and kept not in pair}
        costs |= {pair: cost(*pair) for other in groups if other != kept for pair in [tuple(sorted((kept, other)))]}


def test_joins_equal_comparing_all_pairs(spark):
    rng = random.Random(2)
    groups = {c: [{rng.randrange(9): rng.uniform(0.1, 3) for _ in range(4)} for _ in range(rng.randrange(5))] for c in range(14)}
    groups[3] = []
    groups[5] = groups[9] = [{1: 2.0}]
    rows = [(c, b, sum(v.get(b, 0) for v in g) / len(g)) for c, g in groups.items() for b in set().union(*g)]
    products = dot_products(spark.createDataFrame(rows, "cluster int, bucket int, value double"), 14)
    got = join_order(products, [len(g) for g in groups.values()])
    expected = list(plain_joins(groups))
    assert [j[:3] for j in got] == [j[:3] for j in expected]
    assert [j[3] for j in got] == pytest.approx([j[3] for j in expected], abs=1e-9)
    assert join_order(np.zeros((2, 2)), [0, 4]) == []


def test_tree_equals_brute_force(spark, data_root):
    tables = f"{data_root}/sf0.001"
    lines = [(r.file_path, r.line_no, r.value) for r in spark.read.parquet(f"{tables}/review_lines.parquet").collect()]
    k = 30
    labels = bf.lloyd(lines, k, 20, mode="T")[1]
    counts = {(f, n): bf.count_vector(value) for f, n, value in lines}
    idf = bf.idf_table(list(counts.values()))
    members = {}
    for key, vector in counts.items():
        pairs = {b: c for b, c in vector.items() if idf[b]}
        members[bf.signature(pairs)] = labels[key][0], {b: c * idf[b] for b, c in pairs.items()}
    groups = {c: [v for cluster, v in members.values() if cluster == c] for c in range(k)}
    lookup = bf.term_lookup([value for *_, value in lines])
    expected = list(plain_joins(groups))
    got = sorted(cluster_jobs.topic_tree(spark, tables, k).collect(), key=lambda r: -r.clusters)
    assert [r.clusters for r in got] == list(range(len(expected), 0, -1))
    for row, (kept, absorbed, n, cost, mean) in zip(got, expected, strict=True):
        assert (row.kept, row.absorbed, row.members) == (kept, absorbed, n)
        assert row.cost == pytest.approx(cost, abs=1e-6)
        assert row.terms == bf.top_terms(mean, lookup)


def test_no_lines(spark, scratch):
    spark.createDataFrame([], "file_path string, line_no bigint, value string").write.parquet(f"{scratch}/review_lines.parquet")
    assert cluster_jobs.topic_tree(spark, scratch).collect() == []
