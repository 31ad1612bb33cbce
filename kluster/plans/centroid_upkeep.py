"""Keeps cluster centroids current as reviews arrive, month by month.

A centroid stands for the mean of the documents behind it, so it is stored with their number,
its weight.  A month's reviews are assigned to the centroids as they stood before the month,
and then pull them to the new mean.  The state after each month is a table of its own.  A job
that was stopped, or that finds newer months, goes on after the last stored one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kluster import workdir
from kluster.functions.text import NUM_FEATURES
from kluster.operators import features as feat
from kluster.operators import reviews as rv
from kluster.operators import stats
from kluster.operators.lloyd import nearest_centroids
from kluster.operators.vectors import MARKER_BUCKET, wide_table_fits
from kluster.plans import corpus_jobs
from kluster.sources.reviews import read_reviews

#: One row per cluster and bucket, with the change since the month before.  A cluster's marker
#: row holds its weight, and the number and summed squared distance of the month's documents.
STATE = "cluster int, bucket int, value double, change double, n bigint, sq_dist double"


def first_state(centroids: DataFrame, sizes: DataFrame) -> DataFrame:
    """State before the first month, from ``cluster, bucket, value`` and ``cluster, size``."""
    weights = sizes.select("cluster", F.lit(MARKER_BUCKET).alias("bucket"), F.col("size").cast("double").alias("value"))
    rows = centroids.where("value != 0").select("cluster", "bucket", "value").unionByName(weights)
    return rows.select("*", F.lit(0.0).alias("change"), F.lit(0).cast("bigint").alias("n"), F.lit(0.0).alias("sq_dist"))


def fold_in(state: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The state after some more documents.

    ``vectors`` has ``doc_id, bucket, val``, with a marker row of value 0 per document.  The
    table of centroids has at most one row per cluster and bucket of the feature space.
    """
    is_marker = F.col("bucket") == MARKER_BUCKET
    fits = wide_table_fits(NUM_FEATURES, k)
    nearest = nearest_centroids(vectors.where(~is_marker), vectors.where(is_marker), "doc_id", state.where(~is_marker), k, fits)
    added = vectors.join(nearest, "doc_id").groupBy("cluster", "bucket").agg(
        F.sum("val").alias("added"),
        F.count(F.when(is_marker, 1)).alias("n"),
        F.sum(F.when(is_marker, F.col("sq_dist"))).alias("sq_dist"),
    )
    old = state.select("cluster", "bucket", F.col("value").alias("old"))
    both = old.join(added, ["cluster", "bucket"], "full").fillna(0).withColumn("is_marker", is_marker)
    of_cluster = Window.partitionBy("cluster")
    weight = F.max(F.when(F.col("is_marker"), F.col("old"))).over(of_cluster)
    arrived = F.max(F.when(F.col("is_marker"), F.col("n"))).over(of_cluster)
    both = both.withColumn("weight", weight).withColumn("arrived", arrived)
    mean = (F.col("weight") * F.col("old") + F.col("added")) / (F.col("weight") + F.col("arrived"))
    value = F.when(F.col("is_marker"), F.col("old") + F.col("n")).when(F.col("arrived") > 0, mean).otherwise(F.col("old"))
    change = F.when(F.col("is_marker"), 0.0).otherwise(F.col("value") - F.col("old"))
    return both.withColumn("value", value).select("cluster", "bucket", "value", change.alias("change"), "n", "sq_dist")


def stored_months(spark: SparkSession, state_dir: str) -> list[str]:
    """Months whose state is complete, in order."""
    names = workdir.list_names(spark, f"{state_dir}/months")
    return [n.removeprefix("month=") for n in names if workdir.exists(spark, f"{state_dir}/months/{n}/_SUCCESS")]


def update_by_month(vectors: DataFrame, start: DataFrame, k: int, state_dir: str, budget: int | None = None) -> DataFrame:
    """Folds every month that is not stored yet into the centroids, and reports all stored months.

    ``vectors`` has the string ``month`` besides the columns :func:`fold_in` takes.  ``start`` is
    used only by a new ``state_dir``.  ``budget`` limits how many months this call adds.
    Months up to the last stored one are never applied again.
    """
    spark = vectors.sparkSession
    if not workdir.exists(spark, f"{state_dir}/start/_SUCCESS"):
        start.write.mode("overwrite").parquet(f"{state_dir}/start")
    done = stored_months(spark, state_dir)
    new = vectors.where(F.col("month") > done[-1]) if done else vectors
    # months lie together, so that each one reads its own files only
    folder = workdir.new_folder(spark, "monthly-vectors")
    new.repartitionByRange("month", "doc_id").write.partitionBy("month").parquet(folder)
    months = sorted(n.removeprefix("month=") for n in workdir.list_names(spark, folder) if n.startswith("month="))
    for month in months[:budget]:
        last = f"{state_dir}/months/month={done[-1]}" if done else f"{state_dir}/start"
        state = spark.read.schema(STATE).parquet(last)
        arrived = spark.read.schema(new.drop("month").schema).parquet(f"{folder}/month={month}")
        # a run that was stopped while writing left a month without its end mark
        fold_in(state, arrived, k).write.mode("overwrite").parquet(f"{state_dir}/months/month={month}")
        done.append(month)
    workdir.remove_own_folder(spark, folder)
    if not done:
        return spark.createDataFrame([], "month date, cluster int, reviews bigint, avg_sq_dist double, moved double, weight bigint")
    states = spark.read.option("basePath", f"{state_dir}/months").schema(f"{STATE}, month string")
    is_marker = F.col("bucket") == MARKER_BUCKET
    per_month = states.parquet(*(f"{state_dir}/months/month={m}" for m in done)).groupBy("month", "cluster").agg(
        F.sum("n").alias("reviews"),
        F.sum("sq_dist").alias("sq_dist"),
        F.sqrt(F.sum(F.col("change") * F.col("change"))).alias("moved"),
        F.max(F.when(is_marker, F.col("value"))).cast("bigint").alias("weight"),
    )
    average = F.when(F.col("reviews") > 0, F.col("sq_dist") / F.nullif("reviews", F.lit(0)))
    return per_month.select(F.col("month").cast("date").alias("month"), "cluster", "reviews", average.alias("avg_sq_dist"), "moved", "weight")


def monthly_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word-count vectors of the prepared reviews with their posting month."""
    current = rv.current_reviews(read_reviews(spark, f"{tables_dir}/reviews.parquet"), ["review_id", "posted_at", "text"])
    month = rv.utc_month("posted_at").cast("string").alias("month")
    prepared = rv.cleaned(current).where(F.col("n_words") > rv.MIN_WORDS).select(month, F.col("review_id").alias("doc_id"), "cleaned")
    counts = feat.term_counts(prepared, ["month", "doc_id"], "cleaned")
    markers = prepared.select("month", "doc_id", F.lit(MARKER_BUCKET).alias("bucket"), F.lit(0.0).alias("val"))
    return counts.select("month", "doc_id", "bucket", F.col("count").cast("double").alias("val")).unionByName(markers)


def refresh_centroids_by_month(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per month and cluster: the reviews that joined it, their distance, and how far they moved its centroid.

    Starts from the centroids of the mode W run on the corpus.  The state of every month stays
    in ``state_dir``, by default a folder named by the input files.
    """
    inputs = [f"{tables_dir}/{name}.parquet" for name in ("review_lines", "reviews")]
    state_dir = state_dir or workdir.run_folder(spark, "monthly-centroids", inputs, k=corpus_jobs.K)
    run = corpus_jobs.mode_w_run(spark, tables_dir).lloyd
    start = first_state(run.centroids, stats.fill_clusters(run.stats, corpus_jobs.K))
    return update_by_month(monthly_vectors(spark, tables_dir), start, corpus_jobs.K, state_dir)
