"""Modes K and B: library k-means and bisecting k-means on TF-IDF vectors.

Every document counts (repeats included).  Reports rank each cluster's terms
by the summed TF-IDF vectors of its members, and errors use the centre the
model predicts for each document.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kluster import workdir
from kluster.functions.text import NUM_FEATURES
from kluster.operators import features as feat
from kluster.operators import library as lib
from kluster.operators import stats
from kluster.operators.vectors import wide_table_fits
from kluster.plans.clustering import ALGORITHM_NAMES, save_report, validate_arguments, word_lookup
from kluster.plans.corpus_jobs import corpus

K = 8
ITERATIONS = 20
SEED = 42


@dataclass
class LibraryRun:
    report: DataFrame
    assignments: DataFrame  # key, cluster, sq_dist
    model: object  # None for a single cluster
    model_dir: str | None
    n_centres: int
    cost: float
    weights: DataFrame
    mapping: DataFrame


def tfidf_long(lines: DataFrame, key: str = "doc_id", text_col: str = "value", num_features: int = NUM_FEATURES):
    """``(counts, weights)`` long tables with IDF over all given documents."""
    counts = feat.term_counts(lines, [key], text_col, num_features)
    m = lines.count()
    weights = feat.tfidf(counts, feat.fit_idf(counts, m))
    return counts, weights


@dataclass
class TfidfVectors:
    """What library runs on the same documents share."""

    ids: DataFrame
    weights: DataFrame  # key, bucket, weight
    mapping: DataFrame
    vectors: DataFrame
    lookup: DataFrame


def tfidf_vectors(lines: DataFrame, key: str = "doc_id", text_col: str = "value", num_features: int = NUM_FEATURES) -> TfidfVectors:
    """TF-IDF vectors of documents and what reports on them need.

    Texts are dealt out by key once.  The counts keep that partitioning, and the IDF, at most one
    row per bucket, is broadcast, so what is done per document later moves no weights.
    """
    spark = lines.sparkSession
    counts = workdir.checkpointed(feat.term_counts(lines.select(key, text_col).repartition(key), [key], text_col, num_features))
    idf = workdir.materialize(feat.fit_idf(counts, lines.count()), workdir.new_folder(spark, "idf"))
    weights = feat.tfidf(counts, F.broadcast(idf) if wide_table_fits(num_features, 1) else idf).select(key, "bucket", "weight")
    mapping = workdir.checkpointed(feat.compact_feature_space(counts))
    ids = lines.select(key)
    vectors = lib.sparse_vectors(weights, ids, mapping, max(mapping.count(), 1), key)
    # every step of a fit runs one task per partition, so small partitions are put together
    vectors = workdir.checkpointed(vectors.repartition(key).sortWithinPartitions(key), keep_partitioning=False)
    return TfidfVectors(ids, weights, mapping, vectors, word_lookup(lines, num_features, text_col))


def library_run(
    lines: DataFrame,
    mode: str,
    k: int,
    iterations: int,
    seed: int = 42,
    model_dir: str | None = None,
    key: str = "doc_id",
    text_col: str = "value",
    num_features: int = NUM_FEATURES,
    prepared: TfidfVectors | None = None,
) -> LibraryRun:
    """Fit a library model on TF-IDF vectors of ``lines`` and build its report.

    The library's models need at least two clusters.  A single one needs no model: its
    centre is the mean of all vectors.  ``prepared`` are the vectors of ``lines``, if there are any yet.
    """
    validate_arguments(mode, k, iterations)
    if mode not in ("K", "B"):
        raise ValueError("library runs take mode K or B")
    spark = lines.sparkSession
    prepared = prepared or tfidf_vectors(lines, key, text_col, num_features)
    ids, weights, mapping, vectors = prepared.ids, prepared.weights, prepared.mapping, prepared.vectors
    if k == 1:
        mean = (F.sum("weight") / F.lit(max(lines.count(), 1))).alias("value")
        centre = weights.groupBy("bucket").agg(mean).select(F.lit(0).alias("cluster"), "bucket", "value")
        everything = ids.withColumn("cluster", F.lit(0))
        report, assignments = score(centre, 1, everything, weights, ids, prepared.lookup, mode, key)
        cost = assignments.agg(F.sum("sq_dist")).first()[0]
        return LibraryRun(report, assignments, None, None, 1, cost, weights, mapping)
    kind = "kmeans" if mode == "K" else "bisecting"
    if model_dir and workdir.exists(spark, f"{model_dir}/_COMPLETE"):
        # the same input and parameters were fitted before: load, do not refit
        model, mapping = lib.load_model(spark, model_dir, kind)
    else:
        if mode == "K":
            model = lib.fit_kmeans(vectors, k, iterations, seed)
        else:
            model = lib.fit_bisecting(vectors, k, iterations, seed)
        model_dir = model_dir or workdir.new_folder(spark, "model")
        lib.save_model(model, mapping, model_dir)
        workdir.write_text(spark, f"{model_dir}/cost.json", json.dumps({"cost": lib.training_cost(model)}))
        workdir.write_text(spark, f"{model_dir}/_COMPLETE", "")
    return score_with_model(spark, model, mapping, vectors, weights, ids, prepared.lookup, mode, model_dir, key)


def score_with_model(spark, model, mapping, vectors, weights, ids, lookup, mode, model_dir, key="doc_id") -> LibraryRun:
    centres = lib.centre_table(spark, model, mapping)
    n = len(model.clusterCenters())
    predictions = lib.predict(model, vectors, key)
    report, assignments = score(centres, n, predictions, weights, ids, lookup, mode, key)
    cost = json.loads(workdir.read_text(spark, f"{model_dir}/cost.json"))["cost"]
    return LibraryRun(report, assignments, model, model_dir, n, cost, weights, mapping)


def score(centres, n, predictions, weights, ids, lookup, mode, key) -> tuple[DataFrame, DataFrame]:
    """Report rows and assignments of documents whose clusters are known."""
    assignments = lib.distances_to_predicted(weights, ids, predictions, centres, n, key)
    assignments = workdir.checkpointed(assignments)
    sizes = stats.cluster_sizes_errors(assignments, n)
    sums = weights.join(assignments.select(key, "cluster"), key).groupBy("cluster", "bucket").agg(
        F.sum("weight").alias("value")
    )
    top = stats.top_features(sums)
    terms = stats.top_terms(top, lookup, n)
    return stats.report_rows(ALGORITHM_NAMES[mode], sizes, terms), assignments


def model_folder(spark: SparkSession, tables_dir: str, mode: str) -> str:
    """Folder of the saved model fitted on this corpus with the standard parameters."""
    return workdir.run_folder(
        spark,
        "kmeans" if mode == "K" else "bisecting",
        [f"{tables_dir}/review_lines.parquet"],
        k=K,
        iterations=ITERATIONS,
        seed=SEED,
        features=NUM_FEATURES,
    )


def _corpus_run(spark, tables_dir, mode):
    return library_run(corpus(spark, tables_dir), mode, K, ITERATIONS, SEED, model_dir=model_folder(spark, tables_dir, mode))


def cluster_tfidf_kmeans(spark: SparkSession, tables_dir: str, report_path: str | None = None) -> DataFrame:
    """Mode K report rows, also written as JSON: library k-means (k=8) on the corpus TF-IDF."""
    return save_report(_corpus_run(spark, tables_dir, "K").report, report_path)


def cluster_tfidf_bisecting(spark: SparkSession, tables_dir: str, report_path: str | None = None) -> DataFrame:
    """Mode B report rows, also written as JSON: bisecting k-means (k=8) on the corpus TF-IDF."""
    return save_report(_corpus_run(spark, tables_dir, "B").report, report_path)


def _model_summary(run: LibraryRun) -> DataFrame:
    sizes = stats.cluster_sizes_errors(run.assignments, run.n_centres)
    norms = lib.centre_table(run.assignments.sparkSession, run.model, run.mapping).groupBy("cluster").agg(
        F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("norm")
    )
    return sizes.join(F.broadcast(norms), "cluster", "left").select(
        "cluster", "size", F.col("error").alias("cost"), F.coalesce("norm", F.lit(0.0)).alias("norm")
    )


def fit_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save library k-means; one row per centre with size, cost and norm."""
    return _model_summary(_corpus_run(spark, tables_dir, "K"))


def fit_bisecting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save bisecting k-means; one row per leaf with size, cost and norm."""
    return _model_summary(_corpus_run(spark, tables_dir, "B"))


def _predict_saved(spark, tables_dir, mode, kind):
    lines = corpus(spark, tables_dir)
    folder = model_folder(spark, tables_dir, mode)
    if not workdir.exists(spark, f"{folder}/_COMPLETE"):
        library_run(lines, mode, K, ITERATIONS, SEED, model_dir=folder)
    model, mapping = lib.load_model(spark, folder, kind)
    counts, weights = tfidf_long(lines)
    ids = lines.select("doc_id")
    vectors = lib.sparse_vectors(weights.select("doc_id", "bucket", "weight"), ids, mapping, mapping.count())
    centres = lib.centre_table(spark, model, mapping)
    predictions = lib.predict(model, vectors)
    labelled = lib.distances_to_predicted(weights, ids, predictions, centres, len(model.clusterCenters()))
    return labelled.join(lines.select("doc_id", "file_path", "line_no"), "doc_id").select(
        "file_path", "line_no", "cluster", "sq_dist"
    )


def predict_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label every line with the saved k-means model's nearest centre."""
    return _predict_saved(spark, tables_dir, "K", "kmeans")


def predict_bisecting_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label every line with the saved bisecting model's leaf (walking its tree)."""
    return _predict_saved(spark, tables_dir, "B", "bisecting")


def bisecting_cluster_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every node of the fitted bisecting tree with parent, size and cost."""
    run = _corpus_run(spark, tables_dir, "B")
    return lib.bisecting_tree(spark, run.model_dir)
