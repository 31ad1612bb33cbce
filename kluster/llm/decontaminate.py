"""Finds benchmark passages in training documents, also with some words replaced.

Both sides are split into lower-case words.  Spaced seeds are fixed masks over a
stretch of words: only the selected positions are hashed, so two stretches still meet
when words at the other positions differ.  Every meeting of a document and a benchmark
item fixes how the two texts line up.  The words around it are then compared one by
one, and the overlap counts if 13 aligned words in a row hold at most two that differ.
The two masks together meet every such overlap.

Every task holds the benchmark's words.  The benchmark is therefore processed in blocks
of a bounded size, with one pass over the documents per block.

Null and empty texts match nothing.  Items of 5 to 12 words are found only as an exact
sequence, and shorter ones never.  Repeated rows give repeated results.  A repeated item
id stands for every text that it has.
"""

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MASKS = ["1000101111", "111100101"]

#: Aligned words that must be found in a row, and how many of them may differ.
OVERLAP = 13
MAX_DIFFERENT = 2
MIN_ITEM = 5

#: Benchmark words that one pass over the documents looks for, about.
WORDS_IN_BLOCK = 500_000

#: Documents whose words are compared with the benchmark in one vector operation.
TOGETHER = 100

MATCHES = "array<struct<item_id:bigint,first_word:int,n_words:int,n_equal:int>>"
MATCHES_ARROW = pa.list_(
    pa.struct([("item_id", pa.int64()), ("first_word", pa.int32()), ("n_words", pa.int32()), ("n_equal", pa.int32())])
)

words_of = re.compile(r"\w+").findall


def seed_keys(ids: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """Where the mask's selected words are all known, and the hashes of those words."""
    selected = [i for i, c in enumerate(mask) if c == "1"]
    n = max(0, len(ids) - len(mask) + 1)
    known, places = ids > 0, np.ones(n, dtype=bool)
    for i in selected:
        places &= known[i : i + n]
    at = np.flatnonzero(places)
    keys = np.zeros(len(at), dtype=np.uint64)
    for i in selected:
        keys = (keys ^ ids[at + i].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    return at, keys


class Benchmark:
    """The words and seeds of one block of benchmark items."""

    def __init__(self, items: list[tuple[int, str]]):
        self.vocabulary: dict[str, int] = {}
        self.items = []
        seeds: dict[str, list[tuple[np.ndarray, np.ndarray, int]]] = {}
        for item_id, text in items:
            words = words_of(text.lower())
            if len(words) < MIN_ITEM:
                continue
            ids = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words])
            for mask in MASKS if len(words) >= OVERLAP else ["1" * len(words)]:
                seeds.setdefault(mask, []).append((*seed_keys(ids, mask), len(self.items)))
            self.items.append((item_id, ids))
        self.seeds = {}
        for mask, found in seeds.items():
            keys = np.concatenate([k for _, k, _ in found])
            order = np.argsort(keys, kind="stable")
            at = np.concatenate([a for a, _, _ in found])[order]
            item = np.concatenate([np.full(len(a), n) for a, _, n in found])[order]
            self.seeds[mask] = keys[order], at, item

    def find(self, texts: list[str]) -> list[list[tuple[int, int, int, int]]]:
        """``item_id, first_word, n_words, n_equal`` of every overlap, per text."""
        ids, starts = [], [0]
        for text in texts:
            words = words_of(text.lower())
            ids += map(self.vocabulary.get, words, repeat(0))
            ids += [0] * OVERLAP  # unknown words part the texts
            starts.append(len(ids))
        ids, starts = np.array(ids, dtype=np.int64), np.array(starts)
        pairs = set()
        for mask, (keys, at, item) in self.seeds.items():
            here, found = seed_keys(ids, mask)
            low, high = np.searchsorted(keys, found, "left"), np.searchsorted(keys, found, "right")
            text_of = np.searchsorted(starts, here, "right") - 1
            for i in np.flatnonzero(high > low):
                offsets = here[i] - at[low[i] : high[i]]
                pairs.update(zip(repeat(int(text_of[i])), item[low[i] : high[i]].tolist(), offsets.tolist()))
        matches: list[list[tuple[int, int, int, int]]] = [[] for _ in texts]
        for k, n, offset in sorted(pairs):
            item_id, item = self.items[n]
            start = int(starts[k])
            for first, last, n_equal in overlaps(ids[start : starts[k + 1] - OVERLAP], item, offset - start):
                matches[k].append((item_id, first, last - first, n_equal))
        return matches


def overlaps(ids: np.ndarray, item: np.ndarray, offset: int) -> list[tuple[int, int, int]]:
    """Stretches where ``item``, laid over ``ids`` at ``offset``, agrees well enough: first, last, equal words."""
    begin, end = max(0, offset), min(len(ids), offset + len(item))
    equal = ids[begin:end] == item[begin - offset : end - offset]
    length, different = (OVERLAP, MAX_DIFFERENT) if len(item) >= OVERLAP else (len(item), 0)
    sums = np.concatenate([[0], np.cumsum(equal)])
    good = np.flatnonzero(sums[length:] - sums[:-length] >= length - different)
    found = []
    for part in np.split(good, np.flatnonzero(np.diff(good) > length) + 1):
        if len(part):
            places = np.flatnonzero(equal[part[0] : part[-1] + length]) + part[0]
            found.append((begin + int(places[0]), begin + int(places[-1]) + 1, len(places)))
    return found


def benchmark_blocks(benchmark: DataFrame, words_in_block: int = WORDS_IN_BLOCK) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's items in blocks of about ``words_in_block`` words, one block at a time."""
    items = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), "text").where("text is not null").distinct()
    total = items.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0
    blocks = 1 + total // words_in_block
    for block in range(blocks if total else 0):
        yield [tuple(row) for row in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()]


def with_matches(documents: DataFrame, items: list[tuple[int, str]], text_col: str = "text") -> DataFrame:
    """``documents`` with the array column ``matches`` for one block of the benchmark."""
    shared = documents.sparkSession.sparkContext.broadcast(items)  # bounded by the size of a block

    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        block = Benchmark(shared.value)
        names = [f.name for f in MATCHES_ARROW.value_type]
        for texts in batches:
            found = []
            for i in range(0, len(texts), TOGETHER):
                found += block.find([t or "" for t in texts[i : i + TOGETHER].to_pylist()])
            yield pa.array([[dict(zip(names, m, strict=True)) for m in matches] for matches in found], MATCHES_ARROW)

    return documents.withColumn("matches", F.arrow_udf(find, MATCHES)(text_col))


def find_overlaps(documents: DataFrame, benchmark: DataFrame, words_in_block: int = WORDS_IN_BLOCK) -> DataFrame:
    """Every benchmark overlap: ``doc_id, item_id, first_word, n_words, n_equal``.

    Words are counted from 0 in the document.  Documents without overlap have no row.
    """
    spark = documents.sparkSession
    found = spark.createDataFrame([], "doc_id bigint, item_id bigint, first_word int, n_words int, n_equal int")
    for items in benchmark_blocks(benchmark, words_in_block):
        # the outer form: for the plain one the planner adds a filter that compares every text twice
        matched = with_matches(documents.select("doc_id", "text"), items).select("doc_id", F.inline_outer("matches"))
        found = found.unionByName(matched.where("n_words is not null"))
    return found


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, words_in_block: int = WORDS_IN_BLOCK) -> DataFrame:
    """The documents that overlap with no benchmark item, with their columns unchanged."""
    for items in benchmark_blocks(benchmark, words_in_block):
        rows = documents.select(F.struct(*documents.columns).alias("row"), F.col("text").alias("text"))
        documents = with_matches(rows, items).where(F.size("matches") == 0).select("row.*")
    return documents


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document repeats a passage of the table ``benchmark``."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return find_overlaps(documents, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
