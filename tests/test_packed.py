"""Packed vectors: nearest centroids and the sums of a round, without Spark, and how rounds are planned."""

from collections import Counter

import bruteforce as bf
import numpy as np
import pyarrow as pa
import pytest
from helpers import corpus_of
from pyspark.sql import functions as F

from kluster.functions.text import bucket as hashed
from kluster.operators import lloyd as ll
from kluster.operators.packed import Centroid, Scorer, cluster_sums, count_words, squeezed, unsqueezed
from kluster.operators.vectors import build_space


def centroid(values, size=1.0):
    return Centroid(np.array(sorted(values), np.int32), np.array([values[b] for b in sorted(values)], float), size)


@pytest.mark.parametrize("block", [1, 2, 3])
def test_sums_of_a_batch(block):
    vectors = [{3: 2}, {}, {3: 1, 7: 1}]
    lists = {
        "buckets": [[-1, *v] for v in vectors],
        "counts": [[1, *v.values()] for v in vectors],
        "idfs": [[0.0, *(1.0 for _ in v)] for v in vectors],
    }
    columns = {"member": pa.array([1, 2, 3]), "lines": pa.array([1, 4, 1])}
    columns |= {name: pa.array(x, pa.list_(t)) for (name, x), t in zip(lists.items(), (pa.int32(), pa.int64(), pa.float64()))}
    # the slice leaves out a first row, as batches may begin within their lists
    batch = pa.RecordBatch.from_pydict(columns)
    batch = pa.Table.from_batches([batch.slice(0, 1), batch]).combine_chunks().to_batches()[0].slice(1)
    now = Scorer([centroid({3: 4.0}, 2.0), centroid({3: 2.0}), centroid({})], 8, block)
    before = Scorer([centroid({}), centroid({3: 9.0}), centroid({7: 9.0})], 8, block)
    rows = next(cluster_sums([batch], now, before, distinct=False)).to_pylist()
    got = {(r["cluster"], r["bucket"]): (r["s"], r["err"], r["moved"]) for r in rows}
    # the first two centroids are equal, so the lower one wins
    assert got == {(0, -1): (2, 2.0, 0), (0, 3): (3, 0.0, 0), (0, 7): (1, 0.0, 0), (2, -1): (4, 0.0, 1)}


def test_a_task_returns_one_row_per_cluster_and_bucket():
    tokens = pa.RecordBatch.from_pydict({"lines": pa.array([1, 2]), "tokens": pa.array([[3, 5, 3], []], pa.list_(pa.int32()))})
    (batch,) = count_words([tokens], 8)
    now = Scorer([centroid({3: 2.0}), centroid({})], 8, 2)
    (sums,) = cluster_sums([batch, batch.slice(1), batch], now, None, distinct=False)
    got = {(r["cluster"], r["bucket"]): (r["s"], r["err"]) for r in sums.to_pylist()}
    assert sums.num_rows == len(got)
    assert got == {(0, -1): (2, 2.0), (0, 3): (4, 0.0), (0, 5): (2, 0.0), (1, -1): (6, 0.0)}


def test_a_round_reads_one_row_per_member(spark):
    space = build_space(corpus_of(spark, ["a b c", "b c d", "c b a", ""]), "W")
    assert space.packed.count() == 3
    centroids = ll.read_centroids(ll.sums_from_centroids(ll.seed_centroids(space, ll.init_centroids(space, 2)), 2))
    plan = ll.new_sums(space, centroids)._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan and "Join" not in plan and "Generate" not in plan


def test_ids_can_be_text(spark):
    lines = corpus_of(spark, ["a a", "b"]).withColumn("doc_id", F.concat(F.lit("review "), F.col("line_no")))
    space = build_space(lines, "W")
    assigned = ll.assign(space, ll.seed_centroids(space, ll.init_centroids(space, 2)), 2).collect()
    assert {(r.member, r.sq_dist) for r in assigned} == {("review 1", 0.0), ("review 2", 0.0)}


def test_texts_are_scored_where_they_lie(spark):
    texts = ["a a b", "b", "", None, "c  c", "zz"]
    documents = spark.createDataFrame([(i % 2, i, t) for i, t in enumerate(texts)], "shop int, id int, value string")
    centroids = [{"a": 2.0, "b": 1.0}, {"b": 3.0}, {"c": 2.5}]
    hashes = spark.createDataFrame([(w,) for w in ("a", "b", "c", "zz", "")], "w string").select("w", hashed("w"))
    buckets = dict(map(tuple, hashes.collect()))
    vectors = [{buckets[w]: v for w, v in c.items()} for c in centroids]
    table = spark.createDataFrame([(c, b, v) for c, x in enumerate(vectors) for b, v in x.items()], "cluster int, bucket int, value double")
    labels = ll.nearest_to_texts(documents, ["shop", "id"], table, 3)
    plan = labels._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan and "Generate" not in plan
    got = {r.id: (r.shop, r.cluster, pytest.approx(r.sq_dist)) for r in labels.collect()}
    words = [Counter(buckets[w] for w in (t.split(" ") if t is not None else [])) for t in texts]
    assert got == {i: (i % 2, *bf.nearest(w, vectors)) for i, w in enumerate(words)}


def test_centroids_are_sent_compressed():
    rng = np.random.default_rng(1)
    bucket = rng.permutation(np.arange(0, 60000, 6, dtype=np.int32))
    columns = [rng.integers(0, 5, len(bucket)).astype(np.int32), bucket, rng.integers(1, 4, len(bucket)).astype(float)]
    batch = pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["cluster", "bucket", "total"])
    (sent,) = next(squeezed([batch])).column("part").to_pylist()
    assert len(sent) < batch.nbytes / 4
    assert sorted(zip(*map(list, unsqueezed(sent)))) == sorted(zip(*map(list, columns)))
