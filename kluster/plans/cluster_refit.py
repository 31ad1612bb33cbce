"""Refits the review clusters and keeps their numbers, so that reports stay comparable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kluster import workdir
from kluster.operators import lloyd as ll
from kluster.operators.matching import centroid_distances, closest_pairing
from kluster.plans import corpus_jobs
from kluster.plans.clustering import lloyd_run
from kluster.plans.review_jobs import prepare_review_corpus, review_documents


def refit(documents: DataFrame, old: DataFrame, k: int, iterations: int, seed: int, output_dir: str) -> DataFrame:
    """Clusters ``documents`` anew: ``doc_id, previous, cluster, sq_dist``.

    ``old`` holds the k centroids in use, ``cluster, bucket, value``.  Each new cluster takes the
    number of the old centroid it is paired with.  ``previous`` is the document's nearest old
    centroid.  The new centroids are stored as ``centroids`` in ``output_dir`` and the pairs, with
    their distances, as ``pairing``.  Fewer than k distinct documents raise ``ValueError``.
    """
    spark = documents.sparkSession
    run = lloyd_run(documents, "W", k, iterations, seed)
    distances = centroid_distances(run.lloyd.centroids, old, k)
    numbers = closest_pairing(distances)
    pairs = [(new, number, distances[new][number]) for new, number in enumerate(numbers)]
    pairing = workdir.store(spark.createDataFrame(pairs, "fitted int, cluster int, distance double"), f"{output_dir}/pairing", "pairing")
    number = F.element_at(F.array(*map(F.lit, numbers)), F.col("cluster") + 1).alias("cluster")
    workdir.store(run.lloyd.centroids.select(number, "bucket", "value"), f"{output_dir}/centroids", "centroids")
    before = ll.assign(run.space, old, k).select("member", F.col("cluster").alias("previous"))
    now = run.lloyd.assignments.select("member", number, "sq_dist")
    return run.space.docs.join(before.join(now, "member"), "member").select("doc_id", "previous", "cluster", "sq_dist")


def refit_clusters_keep_numbers(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every prepared review's cluster before and after a refit on today's reviews, under lasting numbers."""
    old = corpus_jobs.mode_w_centroids(spark, tables_dir)
    documents = review_documents(prepare_review_corpus(spark, tables_dir))
    folder = output_dir or workdir.new_folder(spark, "refit")
    result = refit(documents, old, corpus_jobs.K, corpus_jobs.ITERATIONS, corpus_jobs.SEED, folder)
    return result.withColumnRenamed("doc_id", "review_id")
