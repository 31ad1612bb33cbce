"""Lloyd k-means: hand-worked cases and a brute-force model on the corpus."""

import math
import random

import pytest
from helpers import corpus_of

import bruteforce as bf
from kluster.operators import lloyd as ll
from kluster.operators.vectors import build_space
from kluster.plans.clustering import line_assignments, lloyd_run


def centroids_of(spark, rows):
    """Explicit centroids from (cluster, word, value) triples."""
    return spark.createDataFrame([(c, bf.bucket(w), float(v)) for c, w, v in rows], "cluster int, bucket int, value double")


def report(run):
    return {r.cluster_id: r for r in run.report.collect()}


def test_duplicates_count_once_and_ties_collapse(spark):
    docs = ["pizza pizza great", "great pizza pizza", "pizza great", "sushi sushi service", "sushi service service"]
    lines = corpus_of(spark, docs)
    start = centroids_of(spark, [(0, "pizza", 2), (0, "great", 1), (1, "sushi", 2), (1, "service", 1)])
    once = report(lloyd_run(lines, "W", 2, 1, initial=start))
    assert [once[1].size, once[2].size] == [2, 2]
    assert math.isclose(once[1].error, 0.5) and math.isclose(once[2].error, 1.0)
    assert math.isclose(once[1].wsse, 1.5)
    assert once[1].terms == ["pizza", "great"] and once[2].terms == ["sushi"]
    every = report(lloyd_run(lines, "W", 2, 1, initial=start, distinct=False))
    assert [every[1].size, every[2].size] == [3, 2]
    assert math.isclose(every[1].error, 2 / 3) and math.isclose(every[1].wsse, 5 / 3)
    assert every[1].terms == ["pizza", "great"] and every[2].terms == ["sushi"]


@pytest.mark.parametrize(
    "iterations,sizes,errors,wsse",
    [(0, [1, 3], [0, 104], 104), (1, [2, 2], [1, 40], 41), (2, [3, 1], [6.75, 16], 22.75), (3, [3, 1], [14 / 3, 0], 14 / 3), (5, [3, 1], [14 / 3, 0], 14 / 3)],
)
def test_reported_centroids_lag_the_last_assignment(spark, iterations, sizes, errors, wsse):
    lines = corpus_of(spark, [" ".join(["w"] * n) for n in (1, 2, 4, 12)])
    start = centroids_of(spark, [(0, "w", 1), (1, "w", 2)])
    got = report(lloyd_run(lines, "W", 2, iterations, initial=start))
    assert [got[1].size, got[2].size] == sizes
    assert math.isclose(got[1].error, errors[0], abs_tol=1e-9) and math.isclose(got[2].error, errors[1], abs_tol=1e-9)
    assert math.isclose(got[1].wsse, wsse, abs_tol=1e-9)


def test_equal_distances_go_to_the_lower_cluster(spark):
    lines = corpus_of(spark, ["w", "w w", "w w w"])
    start = centroids_of(spark, [(0, "w", 1), (1, "w", 3)])
    run = lloyd_run(lines, "W", 2, 0, initial=start)
    got = report(run)
    assert [got[1].size, got[2].size] == [2, 1] and math.isclose(got[1].wsse, 1.0)
    line2 = [r for r in run.assignments.collect() if r.line_no == 2][0]
    assert line2.cluster == 0


def test_empty_cluster_keeps_its_centroid(spark):
    lines = corpus_of(spark, ["w", "w w w"])
    start = centroids_of(spark, [(0, "w", 1), (1, "w", 100)])
    run = lloyd_run(lines, "W", 2, 1, initial=start)
    got = report(run)
    assert [got[1].size, got[2].size] == [2, 0]
    assert [got[1].error, got[2].error] == [2.0, 0.0]
    values = {r.cluster: r.value for r in run.lloyd.centroids.collect()}
    assert values == {0: 2.0, 1: 100.0}
    assert got[2].terms == ["w"]


def test_too_few_distinct_vectors(spark):
    lines = corpus_of(spark, ["w", "w w w", "w"])
    with pytest.raises(ValueError):
        lloyd_run(lines, "W", 3, 1)


def test_seeds_do_not_depend_on_ids_or_order(spark):
    values = [f"word{i % 7} w{i % 3} x" for i in range(30)]
    a = ll.init_centroids(build_space(corpus_of(spark, values)), 4, 42).collect()
    b = ll.init_centroids(build_space(corpus_of(spark, list(reversed(values)), "other/file.txt")), 4, 42).collect()
    assert [r.signature for r in a] == [r.signature for r in b]


def _compare_with_bruteforce(spark, data_root, sf, mode, distinct):
    table = spark.read.parquet(f"{data_root}/{sf}/review_lines.parquet")
    rows = [(r.file_path, r.line_no, r.value) for r in table.collect()]
    cents, line_assign, sizes, errors, trace = bf.lloyd(rows, 5, 20, 42, mode, distinct)
    lookup = bf.term_lookup([r[2] for r in rows])
    from kluster.sources.corpus import with_doc_ids

    run = lloyd_run(with_doc_ids(table), mode, 5, 20, 42, distinct, trace=True)
    got = report(run)
    for c in range(5):
        assert got[c + 1].size == sizes[c]
        assert math.isclose(got[c + 1].error, errors[c], rel_tol=1e-9, abs_tol=1e-6)
        assert got[c + 1].terms == bf.top_terms(cents[c], lookup)
    for r in run.assignments.collect():
        cluster, sq = line_assign[(r.file_path, r.line_no)]
        assert r.cluster == cluster
        assert math.isclose(r.sq_dist, sq, rel_tol=1e-9, abs_tol=1e-6)
    for mine, theirs in zip(run.lloyd.trace, trace):
        assert mine["round"] == theirs["round"] and mine["moved"] == theirs["moved"]
        assert mine["empty_clusters"] == theirs["empty_clusters"]
        assert math.isclose(mine["wsse"], theirs["wsse"], rel_tol=1e-9)
    wsses = [t["wsse"] for t in run.lloyd.trace]
    assert all(b <= a * (1 + 1e-9) for a, b in zip(wsses, wsses[1:]))


def test_word_counts_match_bruteforce(spark, data_root):
    _compare_with_bruteforce(spark, data_root, "sf0.001", "W", True)


def test_all_rows_match_bruteforce(spark, data_root):
    _compare_with_bruteforce(spark, data_root, "sf0.001", "W", False)


def test_tfidf_matches_bruteforce(spark, data_root):
    _compare_with_bruteforce(spark, data_root, "sf0.001", "T", True)


def test_odd_tables_match_bruteforce(spark, data_root):
    _compare_with_bruteforce(spark, data_root, "odd", "W", True)


def test_resume_gives_the_uninterrupted_result(spark, data_root):
    from kluster import workdir
    from kluster.sources.corpus import read_corpus_table, with_doc_ids

    lines = with_doc_ids(read_corpus_table(spark, f"{data_root}/sf0.001/review_lines.parquet"))
    full = sorted(lloyd_run(lines, "W", 5, 20).report.collect())
    for stop in (0, 1, 2):
        state = workdir.new_folder(spark, "test-resume")
        first = lloyd_run(lines, "W", 5, 20, state_dir=state, round_budget=stop)
        assert first.lloyd.rounds <= stop or first.lloyd.complete
        resumed = lloyd_run(lines, "W", 5, 20, state_dir=state)
        assert sorted(resumed.report.collect()) == full


def test_repartitioning_changes_nothing(spark, data_root):
    from kluster.sources.corpus import read_corpus_table, with_doc_ids

    lines = with_doc_ids(read_corpus_table(spark, f"{data_root}/sf0.001/review_lines.parquet"))
    a = sorted(lloyd_run(lines, "W", 5, 20).report.collect())
    b = sorted(lloyd_run(lines.repartition(3).orderBy("value"), "W", 5, 20).report.collect())
    assert [(r.cluster_id, r.size, r.terms) for r in a] == [(r.cluster_id, r.size, r.terms) for r in b]
    for x, y in zip(a, b):
        assert math.isclose(x.error, y.error, rel_tol=1e-9)


def test_resume_after_a_stop_while_a_round_was_written(spark, data_root):
    from kluster import workdir
    from kluster.sources.corpus import read_corpus_table, with_doc_ids

    lines = with_doc_ids(read_corpus_table(spark, f"{data_root}/sf0.001/review_lines.parquet"))
    full = sorted(lloyd_run(lines, "W", 5, 20).report.collect())
    for stop in (0, 1):
        state = workdir.new_folder(spark, "test-torn")
        if stop:
            lloyd_run(lines, "W", 5, 20, state_dir=state, round_budget=stop)
        # what a stopped write leaves: a folder without the mark of completion
        workdir.write_text(spark, f"{state}/round={stop + bool(stop):06d}/part-0.parquet", "torn")
        assert sorted(lloyd_run(lines, "W", 5, 20, state_dir=state).report.collect()) == full


@pytest.mark.parametrize("distinct", [True, False])
def test_many_clusters_are_scored_in_blocks(spark, monkeypatch, distinct):
    rng = random.Random(8)
    values = [" ".join(rng.choice("abcdefghijkl") for _ in range(rng.randrange(1, 9))) for _ in range(150)]
    lines = corpus_of(spark, values)
    space = build_space(lines, "W")
    monkeypatch.setattr(ll, "CLUSTERS_IN_BLOCK", 7)
    # two jobs of several blocks each
    monkeypatch.setattr(ll, "wide_table_columns", lambda _: 16)
    result = ll.lloyd(space, 30, 4, distinct=distinct)
    _, expected, sizes, errors, _ = bf.lloyd([("corpus/part-0.txt", i + 1, v) for i, v in enumerate(values)], 30, 4, distinct=distinct)
    got = line_assignments(space, result.assignments).collect()
    assert {(r.file_path, r.line_no): r.cluster for r in got} == {key: a[0] for key, a in expected.items()}
    stats = {r.cluster: (r.size, r.error) for r in result.stats.collect()}
    assert {c: s for c, (s, _) in stats.items()} == {c: s for c, s in enumerate(sizes) if s}
    assert sum(e for _, e in stats.values()) == pytest.approx(sum(errors))


def test_runs_made_together_equal_separate_runs(spark):
    rng = random.Random(3)
    space = build_space(corpus_of(spark, [" ".join(rng.choices("abcdefgh", k=rng.randrange(1, 9))) for _ in range(80)]), "W")
    starts = [(2, 42), (5, 42), (3, 7)]
    together = ll.lloyd(space, 10, 6, initial=ll.start_centroids(space, starts), runs=[k for k, _ in starts])
    labels = {(r.cluster, r.member): r.sq_dist for r in together.assignments.collect()}
    stats = {r.cluster: (r.size, r.error) for r in together.stats.collect()}
    first = 0
    for k, seed in starts:
        alone = ll.lloyd(space, k, 6, seed)
        for r in alone.assignments.collect():
            assert labels.pop((first + r.cluster, r.member)) == pytest.approx(r.sq_dist)
        for r in alone.stats.collect():
            assert stats.pop(first + r.cluster) == (r.size, pytest.approx(r.error))
        first += k
    assert not labels and not stats
    with pytest.raises(ValueError, match="distinct"):
        ll.start_centroids(space, [(2, 42), (81, 42)])
