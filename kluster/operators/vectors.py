"""Document vectors for clustering, deduplicated into members.

A :class:`VectorSpace` holds the corpus as long-form vectors, grouped into
*members*: documents with equal vectors share one member (mode W and T Lloyd
runs count identical vectors once).  Every member keeps its line count, so a
run can instead weight each member by its lines and count every line.

Tables:

* ``packed``: ``member, lines, file_path, line_no, buckets, counts, idfs`` - one row per member with
  its vector in parallel arrays, as :mod:`~kluster.operators.packed` takes it.
* ``features``: ``member, bucket, count, val, idf, lines`` - the same with one row per member
  and non-zero bucket, plus one marker row with ``bucket = -1`` and ``count = 1, val = 0``.  The
  marker makes every member, even one with an empty vector, appear in per-member aggregates, and
  its sums give cluster sizes.
* ``members``: ``member, signature, lines, file_path, line_no`` - one row per
  distinct vector; ``file_path, line_no`` name its first line.
* ``docs``: ``doc_id, file_path, line_no, member`` - every input line.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kluster.functions.text import NUM_FEATURES, bucket, split_on_space
from kluster.operators.features import idf_expr
from kluster.operators.packed import MARKER, count_documents, count_words, sign, unpack, weigh
from kluster.workdir import materialize, new_folder, planned_as_written

#: A table is broadcast only when an upper bound of its size is below this.
MAX_BROADCAST_BYTES = 256 * 1024 * 1024

MARKER_BUCKET = MARKER

#: Columns of packed vectors after those that name them.
ARRAY_TYPES = "buckets binary, counts binary, idfs binary"


def wide_table_fits(buckets: int, k: int) -> bool:
    """Whether a table with k values for each of ``buckets`` buckets may be broadcast."""
    return buckets * (8 * k + 24) <= MAX_BROADCAST_BYTES


def wide_table_columns(buckets: int) -> int:
    """The greatest k for which such a table may be broadcast."""
    return (MAX_BROADCAST_BYTES // max(buckets, 1) - 24) // 8


def signature_of(pairs: F.Column | str) -> F.Column:
    """Text form of a sparse vector: ``bucket:count`` in ascending bucket order, joined by ','.

    ``pairs`` is an array of structs that begin with ``bucket, count``.
    """
    ordered = F.sort_array(pairs)
    pieces = F.transform(ordered, lambda p: F.concat_ws(":", p["bucket"].cast("string"), p["count"].cast("string")))
    return F.coalesce(F.array_join(pieces, ","), F.lit(""))


def line_signatures(counts: DataFrame, lines: DataFrame, key: str = "doc_id") -> DataFrame:
    """Signature per line; lines without any non-zero bucket get ''."""
    sig = counts.groupBy(key).agg(
        signature_of(F.collect_list(F.struct("bucket", "count"))).alias("signature")
    )
    return lines.join(sig, key, "left").withColumn("signature", F.coalesce("signature", F.lit("")))


def distinct_members(signed: DataFrame) -> DataFrame:
    """One row per distinct signature with its line count and first line.

    The aggregation is partial on the map side, so a signature shared by a large
    share of the corpus still sends one row per task into the shuffle.
    """
    first = F.min(F.struct("file_path", "line_no", "doc_id"))
    grouped = signed.groupBy("signature").agg(F.count(F.lit(1)).alias("lines"), first.alias("first"))
    return grouped.select(
        F.col("first.doc_id").alias("member"),
        "signature",
        "lines",
        F.col("first.file_path").alias("file_path"),
        F.col("first.line_no").alias("line_no"),
    )


def _typed(df: DataFrame, *columns: str) -> str:
    """The given columns with their types, as a schema."""
    return ", ".join(f"{c} {df.schema[c].dataType.simpleString()}" for c in columns)


def unpacked(packed: DataFrame) -> DataFrame:
    """One row per entry of each packed vector, markers included."""
    rows = packed.select("member", "lines", "buckets", "counts", "idfs")
    return rows.mapInArrow(unpack, f"{_typed(packed, 'member')}, bucket int, count bigint, val double, idf double, lines bigint")


def document_frequencies(packed: DataFrame, num_features: int) -> DataFrame:
    """``bucket, df``: in how many packed vectors each bucket occurs."""
    parts = packed.select("buckets", "counts", "idfs").mapInArrow(lambda batches: count_documents(batches, num_features), "bucket int, df bigint")
    return parts.groupBy("bucket").agg(F.sum("df").alias("df"))


@dataclass
class VectorSpace:
    """Corpus vectors grouped into distinct members (see module docstring)."""

    packed: DataFrame
    docs: DataFrame
    mode: str
    num_features: int
    idf: DataFrame | None = None

    @cached_property
    def features(self) -> DataFrame:
        return unpacked(self.packed)

    @cached_property
    def members(self) -> DataFrame:
        signed = self.packed.mapInArrow(sign, f"{_typed(self.packed, 'member')}, lines bigint, file_path string, line_no bigint, signature string")
        signed = signed.select("member", "signature", "lines", "file_path", "line_no")
        return materialize(signed, new_folder(self.packed.sparkSession, "members"))

    @cached_property
    def occupied(self) -> int:
        """How many buckets any member has."""
        return document_frequencies(self.packed, self.num_features).count()

    def member_count(self) -> int:
        return self.packed.count()

    def centroid_broadcast_ok(self, k: int) -> bool:
        """Whether a wide centroid table (one row per bucket, k values) may be broadcast."""
        return wide_table_fits(min(self.occupied, self.num_features), k)


def build_space(
    lines: DataFrame,
    mode: str = "W",
    num_features: int = NUM_FEATURES,
    partitions: int | None = None,
    text_col: str = "value",
) -> VectorSpace:
    """Build count (``W``) or TF-IDF (``T``) vectors for every line and group them.

    ``lines`` has ``doc_id, file_path, line_no`` and the text column.  The lines
    are dealt out by ``doc_id`` once, and each task counts the words of its own
    lines, so no words are shuffled.  Equal vectors are found by their digests.

    In ``T`` mode the vector value is ``count * idf`` with IDF over all lines,
    buckets with IDF 0 are left out, and the signature covers only the buckets
    that remain.
    """
    if mode not in ("W", "T"):
        raise ValueError(f"vector mode must be 'W' or 'T', not {mode!r}")
    spark = lines.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = lines.select("doc_id", F.col("file_path").cast("string"), F.col("line_no").cast("bigint"), text_col).repartition(partitions, "doc_id")
    hashed = F.coalesce(F.transform(split_on_space(text_col), lambda token: bucket(token, num_features)), F.array().cast("array<int>"))
    schema = f"{_typed(texts, 'doc_id', 'file_path', 'line_no')}, {ARRAY_TYPES}"
    tokens = texts.select("doc_id", "file_path", "line_no", hashed.alias("tokens"))
    vectors = materialize(tokens.mapInArrow(lambda batches: count_words(batches, num_features), schema), new_folder(spark, "word-counts"))

    idf = None
    if mode == "T":
        m = F.lit(vectors.count())
        idf = document_frequencies(vectors, num_features).select("bucket", "df", idf_expr(m, F.col("df")).alias("idf"))
        idf = materialize(idf, new_folder(spark, "idf"))
        # at most one row per bucket of the feature space
        found = idf.select("bucket", "idf").toArrow()
        idf_of = np.zeros(num_features + 1)
        idf_of[found["bucket"].to_numpy()] = found["idf"].to_numpy()
        sent = spark.sparkContext.broadcast(idf_of)
        vectors = materialize(vectors.mapInArrow(lambda batches: weigh(batches, sent.value), schema), new_folder(spark, "weighted-counts"))

    keyed = vectors.withColumn("digest", F.sha2(F.concat("buckets", "counts"), 256))
    # partial on the map side, so a vector shared by a large share of the lines still sends one row per task
    groups = keyed.groupBy("digest").agg(F.count(F.lit(1)).alias("lines"), F.min(F.struct("file_path", "line_no", "doc_id")).alias("first"))
    groups = materialize(groups.select("digest", "lines", F.col("first.doc_id").alias("member")), new_folder(spark, "distinct-vectors"))
    # a vector may be that of a large share of all lines: this join keeps adaptive skew splitting
    docs = keyed.select("doc_id", "file_path", "line_no", "digest").join(groups.select("digest", "member"), "digest").drop("digest")
    docs = materialize(docs, new_folder(spark, "line-members"))
    packed = vectors.join(groups.select(F.col("member").alias("doc_id"), "lines"), "doc_id").withColumnRenamed("doc_id", "member")
    packed = packed.select("member", "lines", "file_path", "line_no", "buckets", "counts", "idfs")
    # scoring takes long for its few bytes, so small partitions are not put together
    with planned_as_written(spark):
        packed = materialize(packed, new_folder(spark, "packed-vectors"))
    return VectorSpace(packed=packed, docs=docs, mode=mode, num_features=num_features, idf=idf)
