"""Structured Streaming jobs over the review delivery log.

The log is read with ``readStream`` and its declared schema, in any order and
any split into micro-batches.  Each job keeps its output as a change log: a
micro-batch with id ``b`` writes only the rows it changes as version ``b`` and
marks it complete last, and readers combine the versions (latest row per key,
or sums).  A batch replayed after a restart finds its version complete and does
nothing, and a half-written version is never read, so stops lose nothing and
duplicate nothing.  The streaming checkpoint records which input files were
consumed.

Jobs:

* :func:`ingest_stream` - quarantine rejected rows and upsert the current
  reviews table (latest accepted version per review id)
* :func:`assign_stream` - keep a cluster label per current prepared review
* :func:`term_df_stream` - keep per-word document frequency over current reviews
* :func:`business_daily_stream` - daily distinct reviews per business, with late
  rows counted on the day they were posted (Spark's own state store)
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kluster import workdir
from kluster.functions.text import NUM_FEATURES
from kluster.operators import lloyd as ll
from kluster.operators import reviews as rv
from kluster.sources.reviews import REVIEW_SCHEMA


def review_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The delivery log as a stream of parquet files with the declared schema.

    ``source`` is a folder of files or a path pattern.
    """
    reader = spark.readStream.schema(REVIEW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


# ---------------------------------------------------------------------------
# change logs


class ChangeLog:
    """A table kept as a log of per-micro-batch changes under one folder.

    Batch ``b`` writes only the rows it changes to ``v=<b>`` and marks the
    version complete last; readers combine the complete versions (latest row
    per key, or sums), so a batch's write grows with the batch, not with the
    table.  A replayed batch finds its version complete and writes nothing.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema

    def _complete(self) -> list[int]:
        out = []
        for name in workdir.list_names(self.spark, self.path):
            if name.startswith("v=") and workdir.exists(self.spark, f"{self.path}/{name}/_COMPLETE"):
                out.append(int(name[2:]))
        return sorted(out)

    def has(self, version: int) -> bool:
        return workdir.exists(self.spark, f"{self.path}/v={version:012d}/_COMPLETE")

    def changes(self, before: int | None = None) -> DataFrame:
        """Every logged change row of the complete versions older than ``before``."""
        paths = [f"{self.path}/v={v:012d}/data" for v in self._complete() if before is None or v < before]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def write(self, version: int, df: DataFrame) -> None:
        base = f"{self.path}/v={version:012d}"
        df.write.mode("overwrite").parquet(f"{base}/data")
        workdir.write_text(self.spark, f"{base}/_COMPLETE", "")


QUARANTINE_SCHEMA = "review_id string, ingested_at timestamp, reason string, copies bigint"
LABEL_LOG_SCHEMA = "review_id string, cluster int, sq_dist double, batch bigint, live boolean"


def current_table(log: ChangeLog, before: int | None = None) -> DataFrame:
    """The current reviews: latest logged version per review id."""
    return rv.merge_versions(log.changes(before))


def quarantine_table(log: ChangeLog, before: int | None = None) -> DataFrame:
    """Rejected versions with their copies summed over all batches."""
    return log.changes(before).groupBy("review_id", "ingested_at").agg(
        F.first("reason").alias("reason"), F.sum("copies").cast("bigint").alias("copies")
    )


def ingest_stream(spark: SparkSession, source: str, store: str, max_files_per_trigger: int | None = None, on_merged: Callable | None = None):
    """Run the ingest stream until the source is drained; return ``(current, quarantine)`` tables.

    Each micro-batch logs its rejected rows, and for the review ids it touches
    the merged current rows (an older version arriving late never wins).
    ``on_merged(batch_id, before, after, touched)`` lets dependent jobs update
    their own tables from the same micro-batch; ``before`` and ``after`` are the
    touched reviews' current rows before and after the batch.
    """
    current = ChangeLog(spark, f"{store}/current", REVIEW_SCHEMA)
    quarantine = ChangeLog(spark, f"{store}/quarantine", QUARANTINE_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if current.has(batch_id):
            return
        batch = batch.persist()
        accepted = rv.ingest(batch)
        touched = accepted.select("review_id").distinct()
        before = current_table(current, before=batch_id).join(touched, "review_id", "left_semi")
        after = workdir.materialize(rv.merge_into(before, accepted), workdir.new_folder(spark, "stream-merge"))
        if on_merged is not None:
            on_merged(batch_id, before, after, touched)
        quarantine.write(batch_id, rv.quarantine(batch))
        current.write(batch_id, after)
        batch.unpersist()

    query = (
        review_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{store}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_table(current), quarantine_table(quarantine)


# ---------------------------------------------------------------------------
# jobs that follow the current table


def label_documents(current_rows: DataFrame, centroids: DataFrame, k: int, num_features: int = NUM_FEATURES) -> DataFrame:
    """Cluster label of each current review that has more than 50 cleaned words."""
    return ll.nearest_to_texts(rv.prepare_corpus(current_rows), ["review_id"], centroids, k, num_features=num_features)


def assign_stream(spark: SparkSession, source: str, store: str, centroids: DataFrame, k: int, max_files_per_trigger: int | None = None) -> DataFrame:
    """Label reviews as they stream in; a newer version replaces the label.

    The centroids are loaded once and never refitted.  For each micro-batch only
    the reviews it touches are relabelled: each gets a log row with its new
    label, or a tombstone when its current version is no longer prepared.
    """
    labels = ChangeLog(spark, f"{store}/labels", LABEL_LOG_SCHEMA)
    cents = workdir.materialize(centroids.select("cluster", "bucket", "value"), f"{store}/centroids")

    def relabel(batch_id, before, after, touched):
        if labels.has(batch_id):
            return
        fresh = label_documents(after, cents, k)
        rows = touched.join(fresh, "review_id", "left").select(
            "review_id", "cluster", "sq_dist", F.lit(batch_id).cast("bigint").alias("batch"),
            F.col("cluster").isNotNull().alias("live"),
        )
        labels.write(batch_id, rows)

    ingest_stream(spark, source, store, max_files_per_trigger, relabel)
    latest = labels.changes().groupBy("review_id").agg(F.max_by(F.struct("cluster", "sq_dist", "live"), "batch").alias("l"))
    return latest.where(F.col("l.live")).select("review_id", "l.cluster", "l.sq_dist")


def review_words(rows: DataFrame) -> DataFrame:
    """Distinct cleaned words per review: ``review_id, word``."""
    c = rv.cleaned(rows)
    return c.select("review_id", F.explode(F.split("cleaned", " ")).alias("word")).where(F.col("word") != "").distinct()


def term_df_stream(spark: SparkSession, source: str, store: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-word document frequency over current reviews, kept up to date.

    A micro-batch logs -1 for each word of a version it replaces and +1 for each
    word of the new current version; the table is the sum of the log, so only
    touched reviews are read.
    """
    table = ChangeLog(spark, f"{store}/df", "word string, d bigint")

    def update(batch_id, before, after, touched):
        if table.has(batch_id):
            return
        old_words = review_words(before).select("word", F.lit(-1).cast("bigint").alias("d"))
        new_words = review_words(after).select("word", F.lit(1).cast("bigint").alias("d"))
        delta = old_words.unionByName(new_words).groupBy("word").agg(F.sum("d").alias("d"))
        table.write(batch_id, delta.where(F.col("d") != 0))

    ingest_stream(spark, source, store, max_files_per_trigger, update)
    totals = table.changes().groupBy("word").agg(F.sum("d").cast("bigint").alias("df"))
    return totals.where(F.col("df") > 0)


def business_daily_stream(spark: SparkSession, source: str, store: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily distinct reviews per business from the stream, late rows included.

    A review counts once on each (business, posting day) where it has an
    accepted version.  Spark's state store keeps the (business, day, review)
    triples already seen and the running counts; with no watermark, late rows
    are never dropped.  Updated counts go to a change log of micro-batches and
    the table is their latest value per key.
    """
    stream = review_stream(spark, source, max_files_per_trigger)
    accepted = stream.where(rv.rejection_reason().isNull())
    triples = accepted.select("business_id", rv.utc_date("posted_at").alias("day"), "review_id").dropDuplicates(
        ["business_id", "day", "review_id"]
    )
    counts = triples.groupBy("business_id", "day").agg(F.count(F.lit(1)).alias("reviews"))
    changes = f"{store}/changes"

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes}/batch={batch_id:012d}")

    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", f"{store}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not workdir.list_names(spark, changes):
        return spark.createDataFrame([], "business_id string, day date, reviews bigint")
    log = spark.read.schema("business_id string, day date, reviews bigint").parquet(changes)
    return log.groupBy("business_id", "day").agg(F.max("reviews").alias("reviews"))
