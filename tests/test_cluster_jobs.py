import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import bruteforce as bf
import pytest

from kluster.operators.separation import adjusted_rand_index, separation
from kluster.plans import cluster_jobs


def separation_of_all_pairs(vectors, clusters):
    """Clusters, largest share, spread and silhouette, by comparing every two vectors."""
    members = defaultdict(list)
    for i, c in clusters.items():
        members[c].append(i)
    spread, widths = 0.0, []
    for ids in members.values():
        mean = defaultdict(float)
        for i in ids:
            for b, w in vectors[i].items():
                mean[b] += w / len(ids)
        spread += sum(bf.sq_dist(vectors[i], mean) for i in ids)
    for i, c in clusters.items():
        means = {o: [bf.sq_dist(vectors[i], vectors[j]) for j in ids if j != i] for o, ids in members.items()}
        if not means[c] or len(members) == 1:
            widths.append(0.0)
            continue
        a, b = sum(means[c]) / len(means[c]), min(sum(d) / len(d) for o, d in means.items() if o != c)
        widths.append((b - a) / max(a, b) if max(a, b) > 1e-9 else 0.0)
    silhouette = sum(widths) / len(widths) if len(members) > 1 else None
    return len(members), max(map(len, members.values())) / len(clusters), spread, silhouette


def separated(spark, vectors, clusters, k):
    weights = spark.createDataFrame([(i, b, w) for i, v in vectors.items() for b, w in v.items()], "doc_id bigint, bucket int, weight double")
    return tuple(separation(weights, spark.createDataFrame(list(clusters.items()), "doc_id bigint, cluster int"), k).first())


def test_separation_equals_comparing_all_pairs(spark):
    rng = random.Random(4)
    vectors = {i: {rng.randrange(12): rng.uniform(0.5, 3) for _ in range(rng.randrange(6))} for i in range(80)}
    vectors[80] = vectors[81] = {3: 1.5}
    some = {i: rng.choice([0, 1, 1, 2, 4]) for i in vectors}
    some[7] = 3  # alone in its cluster
    for clusters in (some, dict.fromkeys(vectors, 2), {80: 0, 81: 1}):
        expected = separation_of_all_pairs(vectors, clusters)
        chosen = {i: vectors[i] for i in clusters}
        assert separated(spark, chosen, clusters, 6) == pytest.approx(expected, abs=1e-6)


def test_adjusted_rand_index_equals_counting_pairs():
    rng = random.Random(6)
    for _ in range(50):
        first, second = ([rng.randrange(3) for _ in range(12)] for _ in range(2))
        together = Counter((first[i] == first[j], second[i] == second[j]) for i, j in combinations(range(12), 2))
        both, one, other, none = (together[key] for key in ((True, True), (True, False), (False, True), (False, False)))
        below = (both + one) * (one + none) + (both + other) * (other + none)
        expected = 2 * (both * none - one * other) / below if below else 1.0
        assert adjusted_rand_index(Counter(zip(first, second))) == pytest.approx(expected)
        assert adjusted_rand_index(Counter(zip(first, [5 - c for c in first]))) == 1
    assert adjusted_rand_index({(0, 0): 1}) == 1


@pytest.fixture(scope="module")
def lines(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.001/review_lines.parquet").collect()
    return sorted((r.file_path, r.line_no, r.value) for r in rows)


def test_modes_are_measured_like_brute_force(spark, data_root, lines):
    got = {r.mode: r for r in cluster_jobs.compare_cluster_modes(spark, f"{data_root}/sf0.001").collect()}
    assert {m: r.algorithm for m, r in got.items()} == {"W": "K-Means", "T": "K-Means", "K": "K-Means", "B": "Bisecting K-Means"}
    counts = [bf.count_vector(value) for *_, value in lines]
    idf = bf.idf_table(counts)
    vectors = {i: {b: n * idf[b] for b, n in v.items() if idf[b]} for i, v in enumerate(counts)}
    for mode in ("W", "T"):
        _, clusters, *_ = bf.lloyd(lines, 8, 20, mode=mode)
        expected = separation_of_all_pairs(vectors, {i: clusters[path, no][0] for i, (path, no, _) in enumerate(lines)})
        assert tuple(got[mode])[2:] == pytest.approx(expected, rel=1e-6)
    for mode in ("K", "B"):
        assert 1 < got[mode].clusters <= 8 and 0 < got[mode].largest_share < 1 and -1 <= got[mode].silhouette <= 1


def test_seeds_are_ranked_like_brute_force(spark, data_root, lines):
    got = cluster_jobs.cluster_seed_stability(spark, f"{data_root}/sf0.001").collect()
    runs = {seed: bf.lloyd(lines, 5, 20, seed) for seed in range(42, 52)}
    errors = {seed: sum(run[3]) for seed, run in runs.items()}
    assert {r.seed: r.wsse for r in got} == pytest.approx(errors, rel=1e-9)
    order = cluster_jobs.rank_by_error(errors)
    assert sorted(got, key=lambda r: r["rank"]) == sorted(got, key=lambda r: order.index(r.seed))
    distinct = {bf.signature(bf.count_vector(value)): (path, no) for path, no, value in lines}.values()
    best = runs[order[0]][1]
    for r in got:
        counts = Counter((runs[r.seed][1][line][0], best[line][0]) for line in distinct)
        assert r.agreement == pytest.approx(adjusted_rand_index(counts))
        assert r["rank"] > 1 or r.agreement == 1


def test_errors_that_differ_by_rounding_are_ties():
    assert cluster_jobs.rank_by_error({3: 100.0 + 1e-8, 1: 100.0, 2: 100.0 - 1e-8, 0: 101.0}) == [1, 2, 3, 0]


def test_phrases_equal_brute_force(spark, data_root, lines):
    _, clusters, *_ = bf.lloyd(lines, 5, 20)
    texts = {(clusters[path, no][0], value) for path, no, value in lines}
    pairs = defaultdict(Counter)
    for cluster, value in texts:
        tokens = bf.split_on_space(value)
        pairs[cluster].update((u, v) for u, v in zip(tokens, tokens[1:]) if u and v)
    expected = {}
    for cluster, counts in pairs.items():
        n, first, second = sum(counts.values()), Counter(), Counter()
        for (u, v), a in counts.items():
            first[u] += a
            second[v] += a
        scored = []
        for (u, v), a in counts.items():
            if a > 1 and a * n > first[u] * second[v]:
                b, c = first[u] - a, second[v] - a
                d = n - a - b - c
                cells = [(a, a + b, a + c), (b, a + b, b + d), (c, c + d, a + c), (d, c + d, b + d)]
                score = 2 * sum(x * math.log(x * n / (r * s)) for x, r, s in cells if x)
                scored.append((-round(score, 6), f"{u} {v}", a))
        expected |= {(cluster, i + 1): (phrase, -s, a) for i, (s, phrase, a) in enumerate(sorted(scored)[:10])}
    got = {(r[0], r[1]): tuple(r[2:]) for r in cluster_jobs.cluster_phrases(spark, f"{data_root}/sf0.001").collect()}
    assert len(got) >= 10
    assert {key: (g[0], g[2]) for key, g in got.items()} == {key: (e[0], e[2]) for key, e in expected.items()}
    assert all(g[1] == pytest.approx(expected[key][1], abs=1e-5) for key, g in got.items())
