"""Finds repeated passages by content-defined chunks.

A gear hash rolls over the bytes of a text.  A chunk ends where the hash is larger than
at every other place within ``REACH`` bytes, so cuts depend on nearby bytes only: after an
insertion the cuts of the two texts fall in step again within a few dozen bytes.  Chunks
are compared by a 128-bit digest.  Every chunk that occurred earlier (in a smaller
document id, or earlier in the same document) is a repetition, and neighbouring ones join
into a passage.  Passages shorter than ``MIN_BYTES`` are chance and are left out, unless
they are a whole text.

Null and empty texts have no chunks.  A document is identified by its id and its text: rows
that repeat both stand at the same place and are no repetitions of each other, while rows
that share only the id, or have none, are documents of their own.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

REACH = 20
MIN_BYTES = 64

#: One random number per byte value.
GEAR = np.random.default_rng(7).integers(2**63, size=256, dtype=np.uint64)

CHUNKS = "array<struct<first:int,last:int,a:bigint,b:bigint>>"
CHUNKS_ARROW = pa.struct([("first", pa.int32()), ("last", pa.int32()), ("a", pa.int64()), ("b", pa.int64())])


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash of the 32 bytes up to each place: every older byte counts twice as much."""
    h = GEAR[data]
    for width in (1, 2, 4, 8, 16):
        h[width:] += h[:-width].copy() << np.uint64(width)
    return h


def greatest_around(h: np.ndarray, reach: int) -> np.ndarray:
    """For each place, the greatest value within ``reach`` places before it, itself included."""
    width = 1
    while width < reach + 1:
        step = min(width, reach + 1 - width)
        h = np.concatenate([h[:step], np.maximum(h[step:], h[:-step])])
        width += step
    return h


def cuts(data: np.ndarray, reach: int = REACH) -> np.ndarray:
    """Ends of the chunks of a text, its own end included."""
    n = len(data)
    if n <= 2 * reach:
        return np.array([n] if n else [], dtype=np.int64)
    h = gear_hashes(data)
    before = greatest_around(h, reach)
    after = greatest_around(h[::-1], reach)[::-1]
    # equal neighbours, as in a run of one byte, are no cut
    top = (h == before) & (h == after)
    top[1:] &= h[1:] != h[:-1]
    ends = np.flatnonzero(top) + 1
    return np.append(ends[ends < n], n)


def chunk_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        counts, columns = [0], [[], [], [], []]
        for text in texts:
            data = (text.as_py() or "").encode()
            last = cuts(np.frombuffer(data, dtype=np.uint8)).tolist()
            first = [0, *last[:-1]] if last else []
            columns[0] += first
            columns[1] += last
            columns[2] += [xxhash.xxh3_128_digest(data[i:k]) for i, k in zip(first, last, strict=True)]
            counts.append(len(last))
        digests = np.frombuffer(b"".join(columns[2]), dtype=np.int64).reshape(-1, 2)
        fields = [np.array(columns[0], np.int32), np.array(columns[1], np.int32), digests[:, 0], digests[:, 1]]
        chunks = pa.StructArray.from_arrays([pa.array(f) for f in fields], fields=list(CHUNKS_ARROW))
        yield pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), chunks)


def chunks_of(text: Column) -> Column:
    """Places in bytes, the last exclusive, and digests of a text's chunks."""
    return F.arrow_udf(chunk_batches, CHUNKS)(text)


def repeated_passages(documents: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Passages that occurred earlier: ``doc_id, first_byte, last_byte, first_doc_id, text_key``.

    ``last_byte`` is exclusive, and ``first_doc_id`` is the earliest document with the
    passage's first chunk.  ``text_key`` is the hash of the text, which tells rows of one id apart.
    """
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_key"), chunks_of(F.col("text")).alias("chunks"))
    # the outer form: for the plain one the planner adds a filter that cuts every text twice
    chunks = texts.select("doc_id", "text_key", F.element_at("chunks", -1)["last"].alias("n_bytes"), F.inline_outer("chunks"))
    chunks = chunks.where("a is not null").withColumn("ends_text", F.col("last") == F.col("n_bytes")).drop("n_bytes")
    place = F.struct("doc_id", "text_key", "first")
    shared = chunks.groupBy("a", "b").agg(F.min(place).alias("start"), F.count(F.lit(1)).alias("n")).where("n > 1")
    later = chunks.join(shared.select("a", "b", "start"), ["a", "b"]).where(place > F.col("start"))
    later = later.select("doc_id", "text_key", "first", "last", "ends_text", F.col("start.doc_id").alias("first_doc_id")).distinct()
    order = Window.partitionBy("doc_id", "text_key").orderBy("first", "last")
    apart = F.coalesce(F.col("first") > F.lag("last").over(order), F.lit(True)).cast("int")
    passages = later.withColumn("apart", apart).withColumn("passage", F.sum("apart").over(order))
    joined = passages.groupBy("doc_id", "text_key", "passage").agg(
        F.min("first").alias("first_byte"), F.max("last").alias("last_byte"), F.min_by("first_doc_id", "first").alias("first_doc_id"),
        F.bool_or("ends_text").alias("ends_text"),
    )
    whole = (F.col("first_byte") == 0) & F.col("ends_text")
    long_enough = F.col("last_byte") - F.col("first_byte") >= min_bytes
    return joined.where(whole | long_enough).select("doc_id", "first_byte", "last_byte", "first_doc_id", "text_key")


def find_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where documents repeat passages of earlier documents."""
    return repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
