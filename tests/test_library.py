"""Library k-means and bisecting k-means: invariants, not exact groupings."""

import math

import pytest
from kluster.plans.library_jobs import library_run, tfidf_vectors
from kluster.sources.corpus import read_corpus_table, with_doc_ids


@pytest.fixture(scope="module")
def lines(spark, data_root):
    return with_doc_ids(read_corpus_table(spark, f"{data_root}/sf0.01/review_lines.parquet"))


@pytest.mark.parametrize("mode", ["K", "B"])
def test_sizes_errors_and_cost(spark, lines, mode):
    run = library_run(lines, mode, 8, 20, 42)
    rows = run.report.collect()
    assert 1 <= len(rows) <= 8
    assert sum(r.size for r in rows) == lines.count()
    total = sum(r.error for r in rows)
    assert math.isclose(rows[0].wsse, total, rel_tol=1e-9)
    assert math.isclose(total, run.cost, rel_tol=1e-6)
    assert rows[0].algorithm == ("K-Means" if mode == "K" else "Bisecting K-Means")
    for r in rows:
        assert len(r.terms) <= 10 and len(set(r.terms)) == len(r.terms)
        if r.size == 0:
            assert r.terms == []


def test_well_separated_groups_are_recovered(spark):
    from helpers import corpus_of

    group_a = [" ".join(["alpha"] * (3 + i % 2) + ["beta"] * 2) for i in range(10)]
    group_b = [" ".join(["gamma"] * (3 + i % 2) + ["delta"] * 2) for i in range(10)]
    lines = corpus_of(spark, group_a + group_b)
    run = library_run(lines, "K", 2, 20, 42)
    labels = {r.doc_id: r.cluster for r in run.assignments.collect()}
    ids = [r.doc_id for r in lines.orderBy("line_no").collect()]
    assert len({labels[i] for i in ids[:10]}) == 1
    assert len({labels[i] for i in ids[10:]}) == 1
    assert labels[ids[0]] != labels[ids[10]]


def test_weights_stay_with_their_document(spark):
    from helpers import corpus_of

    weights = tfidf_vectors(corpus_of(spark, ["a b b", "b c", "d"])).weights
    plan = weights.groupBy("doc_id").sum("weight")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan
