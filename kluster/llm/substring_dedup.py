"""Deletes every repeated byte string of 100 bytes or more, by refining suffix buckets.

Suffixes are sorted into buckets by their first bytes.  A bucket is refined by looking at
the bucket of the suffix some bytes later: the pair stands for a prefix of twice the
length, and the new identifiers serve the next refinement.  Identifiers are computed from
the pair itself, so refining needs no exchange between tasks.

Only suffixes that can matter are exchanged.  Every 100-byte string picks one place in
itself, its anchor: the one whose first 32 bytes have the smallest identifier.  Equal
strings pick the same place, so the steps are:

1. Buckets of 32 bytes are counted at the anchors only.  Strings whose anchor is alone in
   its bucket occur once.
2. Strings with the same anchor start at neighbouring places and form a run.  Runs with
   equal bytes are repetitions of the first one, as a whole.
3. Buckets are refined to 66 bytes.  Where one holds different runs, their first copies are
   refined to full depth, and each 100-byte string is compared on its own.

A string is a repetition if it also starts earlier: in a smaller document id, or earlier in
the same document.  Overlaps count, and strings never cross documents.  Null and empty
texts have no bytes.  Rows that repeat both id and text are the same document and get the
same result; of rows that repeat only the id, one counts as earlier.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kluster.workdir import materialize, new_folder, remove_own_folder

LENGTH = 100
ANCHOR = 32
HALF = (LENGTH - ANCHOR) // 2

#: Documents whose rows are handed on at once.
TOGETHER = 50

#: Two independent identifiers of single bytes; together they name strings by 128 bits.
BYTE_IDS = np.random.default_rng(10).integers(2**63, size=(2, 256), dtype=np.uint64)
MIX = np.uint64(0x9E3779B97F4A7C15)

#: A document is identified by its id and its text.
DOCUMENT = ["doc_id", "text_key"]


def paired(first: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Identifiers of pairs of identifiers."""
    x = first >> np.uint64(31)
    x ^= first
    x *= MIX
    x += later
    return x


def bucket_ids(ids: np.ndarray, width: int, depth: int) -> np.ndarray:
    """Refines buckets of ``width`` bytes to ``depth`` bytes, for every place that has so many."""
    while width < depth:
        step = min(width, depth - width)
        ids = paired(ids[:-step], ids[step:])
        width += step
    return ids


def bucket_ids_at(places: np.ndarray, ids: np.ndarray, width: int, depth: int) -> np.ndarray:
    """The same as ``bucket_ids``, for some places only."""
    if width == depth:
        return ids[places]
    half = width
    while 2 * half < depth:
        half *= 2
    return paired(bucket_ids_at(places, ids, width, half), bucket_ids_at(places + depth - half, ids, width, half))


def anchors(ids: np.ndarray) -> np.ndarray:
    """The anchor of every 100-byte string, from the buckets of 32 bytes."""
    # the place in the low half lets the leftmost of equal ones win
    least = (ids >> np.uint64(32) << np.uint64(32)) | np.arange(len(ids), dtype=np.uint64)
    width, reach = 1, LENGTH - ANCHOR + 1
    while width < reach:
        step = min(width, reach - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return (least & np.uint64(2**32 - 1)).astype(np.int64)


class Text:
    """The suffix buckets of one text of at least 100 bytes."""

    def __init__(self, text: str):
        self.data = np.frombuffer(text.encode(), dtype=np.uint8)
        self.short = bucket_ids(BYTE_IDS[0][self.data], 1, ANCHOR)
        self.anchors = anchors(self.short)

    def runs(self) -> tuple[np.ndarray, np.ndarray]:
        """First and last starts of the strings that share an anchor."""
        new = np.flatnonzero(np.diff(self.anchors)) + 1
        return np.append(0, new), np.append(new, len(self.anchors)) - 1

    @cached_property
    def other(self) -> np.ndarray:
        """A second, independent set of 32-byte buckets."""
        return bucket_ids(BYTE_IDS[1][self.data], 1, ANCHOR)

    def full(self, starts: np.ndarray) -> list[np.ndarray]:
        """128-bit identifiers of the 100-byte strings at ``starts``."""
        return [bucket_ids_at(starts, ids, ANCHOR, LENGTH) for ids in (self.short, self.other)]

    def among(self, places: np.ndarray) -> np.ndarray:
        """For each place of the text, whether it is one of ``places``."""
        chosen = np.zeros(len(self.data), dtype=bool)
        chosen[places[places < len(chosen)]] = True
        return chosen


def anchor_rows(text: Text, _: np.ndarray) -> dict[str, np.ndarray]:
    """Per run: its first start, and the 32-byte bucket of its anchor."""
    first, _ = text.runs()
    return {"first": first, "bucket": text.short[text.anchors[first]]}


def half_runs(text: Text) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs cut in two, so that a longer bucket fits into all strings of a half: first and last start, bucket.

    Strings of the later half hold the 66 bytes from the anchor on, those of the earlier
    half the 66 bytes up to the anchor's end.
    """
    first, last = text.runs()
    anchor = text.anchors[first]
    reach = anchor - HALF
    later, earlier = np.maximum(first, reach) <= last, first < reach
    bucket_at = np.concatenate([reach[earlier], anchor[later]])
    return (
        np.concatenate([first[earlier], np.maximum(first, reach)[later]]),
        np.concatenate([np.minimum(last, reach - 1)[earlier], last[later]]),
        bucket_ids_at(bucket_at, text.short, ANCHOR, ANCHOR + HALF),
    )


def run_rows(text: Text, places: np.ndarray) -> dict[str, np.ndarray]:
    """For the halves of the runs that start at ``places``: first and last start, bucket, and the identifiers of all their bytes."""
    first, last, bucket = half_runs(text)
    starts, _ = text.runs()
    chosen = text.among(places)[starts[np.searchsorted(starts, first, "right") - 1]]
    first, last = first[chosen], last[chosen]
    # a run's first and last string overlap, so together they are all of its bytes
    a, b = (paired(x, y) + (last - first).astype(np.uint64) for x, y in zip(text.full(first), text.full(last), strict=True))
    return {"first": first, "last": last, "bucket": bucket[chosen], "a": a, "b": b}


def string_rows(text: Text, places: np.ndarray) -> dict[str, np.ndarray]:
    """Start and identifiers of every single string in the halves that start at ``places``."""
    first, last, _ = half_runs(text)
    chosen = text.among(places)[first]
    first, count = first[chosen], (last - first)[chosen] + 1
    starts = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
    a, b = text.full(starts)
    return {"first": starts, "a": a, "b": b}


def rows_of_texts(
    texts: DataFrame, keys: list[str], fields: list[str], compute: Callable[[Text, np.ndarray], dict[str, np.ndarray]]
) -> DataFrame:
    """One row per element that ``compute`` finds in a text: the text's ``keys`` and the fields, all numbers.

    ``texts`` has the keys, ``text`` and the array ``places``.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, TOGETHER):
                part = batch.slice(i, TOGETHER)
                found, index = [], []
                for k, (text, places) in enumerate(zip(part["text"], part["places"], strict=True)):
                    if len(text.as_buffer()) >= LENGTH:
                        found.append(compute(Text(text.as_py()), places.values.to_numpy()))
                        index.append(np.full(len(found[-1]["first"]), k))
                if found:
                    columns = [np.concatenate([f[name] for f in found]).astype(np.uint64).view(np.int64) for name in fields]
                    documents = part.select(keys).take(pa.array(np.concatenate(index)))
                    yield pa.RecordBatch.from_arrays([*documents.columns, *map(pa.array, columns)], [*keys, *fields])

    return texts.mapInArrow(of, ", ".join(f"{name} bigint" for name in [*keys, *fields]))


def at_places(texts: DataFrame, places: DataFrame) -> DataFrame:
    """The texts that ``places`` (``locator, first``) refers to, with an array of their places.

    Should two documents have the same locator, both get the places of both, which costs
    time but changes no result.
    """
    chosen = places.groupBy("locator").agg(F.collect_set("first").alias("places"))
    # what is chosen grows with the corpus: one plan for every size, which splits skewed partitions
    return texts.withColumn("locator", locator(*DOCUMENT)).join(chosen.hint("merge"), "locator").select(*DOCUMENT, "text", "places")


def locator(doc_id: str, text_key: str) -> Column:
    """One number to find a document by."""
    return F.xxhash64(doc_id, text_key)


def joined_to(texts: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Joins by document; a missing id is a value like any other."""
    found = found.withColumnsRenamed({"doc_id": "found_doc", "text_key": "found_key"})
    same = F.col("doc_id").eqNullSafe(F.col("found_doc")) & (F.col("text_key") == F.col("found_key"))
    # what is found grows with the corpus: one plan for every size, which splits skewed partitions
    return texts.join(found.hint("merge"), same, how)


def place() -> Column:
    return F.struct(*DOCUMENT, "first")


def repetitions(rows: DataFrame, last: str) -> DataFrame:
    """The bytes of rows whose identifiers ``a, b`` occurred at an earlier place: ``doc_id, text_key, first, end``.

    ``last`` names the column with the start of a row's last string.
    """
    firsts = rows.groupBy("a", "b").agg(F.min(place()).alias("start"), F.count(F.lit(1)).alias("n")).where("n > 1")
    later = rows.join(firsts.select("a", "b", "start"), ["a", "b"]).where(place() > F.col("start"))
    return later.select(*DOCUMENT, "first", (F.col(last) + LENGTH).alias("end"))


@contextmanager
def shuffle_files_removed(spark: SparkSession) -> Iterator[None]:
    """Lets every enclosed job remove its shuffle files at its end.

    Otherwise they stay until the garbage of the submitting process is collected, which
    here adds up to several times the input.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def repeated_bytes(texts: DataFrame) -> DataFrame:
    """Maximal stretches of repeated bytes: ``doc_id, text_key, spans`` with ``first, end`` in order.

    ``texts`` has ``doc_id, text_key, text``.  The result is stored, and the larger tables on
    the way to it are deleted as soon as they are no longer needed.
    """
    spark = texts.sparkSession
    folders = {name: new_folder(spark, name) for name in ("anchors", "runs", "apart", "copies", "strings", "repeated", "spans")}

    whole = texts.select(locator(*DOCUMENT).alias("locator"), "text", F.array().cast("array<bigint>").alias("places"))
    starts = materialize(rows_of_texts(whole, ["locator"], ["first", "bucket"], anchor_rows), folders["anchors"])
    shared = starts.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    runs = rows_of_texts(at_places(texts, starts.join(shared, "bucket")), DOCUMENT, ["first", "last", "bucket", "a", "b"], run_rows)
    runs = materialize(runs, folders["runs"])
    remove_own_folder(spark, folders["anchors"])

    copies = runs.groupBy("bucket", "a", "b").agg(F.min(place()).alias("start"))
    mixed = copies.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    apart = copies.join(mixed, "bucket").select(locator("start.doc_id", "start.text_key").alias("locator"), "start.first")
    apart = materialize(apart, folders["apart"])
    repeated = materialize(repetitions(runs, "last"), folders["copies"])
    remove_own_folder(spark, folders["runs"])
    strings = materialize(rows_of_texts(at_places(texts, apart), DOCUMENT, ["first", "a", "b"], string_rows), folders["strings"])
    repeated = repeated.unionByName(materialize(repetitions(strings, "first"), folders["repeated"])).distinct()
    remove_own_folder(spark, folders["strings"])

    by_place = Window.partitionBy(*DOCUMENT).orderBy("first", "end")
    before = F.max("end").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    marked = repeated.withColumn("gap", F.coalesce(F.col("first") > before, F.lit(True)).cast("int"))
    numbered = marked.withColumn("span", F.sum("gap").over(by_place.rowsBetween(Window.unboundedPreceding, 0)))
    spans = numbered.groupBy(*DOCUMENT, "span").agg(F.min("first").alias("first"), F.max("end").alias("end"))
    spans = spans.groupBy(*DOCUMENT).agg(F.array_sort(F.collect_list(F.struct("first", "end"))).alias("spans"))
    spans = materialize(spans, folders["spans"])
    for name in ("apart", "copies", "repeated"):
        remove_own_folder(spark, folders[name])
    return spans


def cut(texts: pa.Array, firsts: pa.Array, ends: pa.Array) -> pa.Array:
    """The bytes of the texts outside the spans."""
    kept = []
    for text, first, end in zip(texts, firsts, ends, strict=True):
        data = (text.as_py() or "").encode()
        kept.append(b"".join(data[i:k] for i, k in zip([0, *(end.as_py() or [])], [*(first.as_py() or []), len(data)], strict=True)))
    return pa.array(kept, pa.binary())


def remove_repeated_bytes(documents: DataFrame) -> DataFrame:
    """``doc_id, text, spans, kept`` per row: what was removed, and the bytes that are left.

    ``kept`` is binary, because a repetition can end inside a character.
    """
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))
    with shuffle_files_removed(documents.sparkSession):
        spans = repeated_bytes(texts)
    found = joined_to(texts, spans, "left")
    kept = F.arrow_udf(cut, "binary")("text", F.col("spans.first"), F.col("spans.end"))
    return found.select("doc_id", "text", F.coalesce("spans", F.array()).alias("spans"), kept.alias("kept"))


def deduplicate_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without byte strings of 100 bytes that occurred earlier."""
    cleaned = remove_repeated_bytes(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    n_bytes = F.octet_length("text").cast("bigint")
    return cleaned.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
