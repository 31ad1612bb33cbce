r"""Finds stretches of a text that repeat the same few words over and over.

A run is a stretch of words with a smallest period q (words q apart are equal) that holds
the period at least four times and has at least six words; no neighbouring word extends it.
Runs are found by matching parts of a text within the text itself:

1. All suffixes of the text are sorted by prefix doubling.  On the way, equal blocks of 2, 4,
   8, ... words become intervals of the suffix array.
2. Blocks that start at a multiple of their width look for their next and their previous
   occurrence nearby: the values beside their own start in the interval, which a wavelet
   tree over the suffix array finds.
3. Close occurrences of a block form a progression, whose step is a candidate period.  Words
   one step apart are then compared to find where the run begins and ends.

A run with period q holds a block of more than q and at most 2q words whose neighbouring
occurrence is exactly q away, so no run is missed.

Words are separated by ASCII white space.  Null and empty texts have no words and no runs.
Every text is handled on its own and whole, so repeated rows get the same result.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A run has at least so many words, and at least so many times its period.
MIN_WORDS = 6
MIN_REPEATS = 4

#: Texts are sorted together until they have so many words.
TOGETHER = 20_000

Run = tuple[int, int, int]
RUN_TYPE = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])


class WaveletTree:
    """Answers questions on slices of an array of numbers below the array's length."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in reversed(range(len(values).bit_length())):
            one = (values >> bit & 1).astype(bool)
            ones = np.zeros(len(values) + 1, dtype=np.int64)
            np.cumsum(one, out=ones[1:])
            self.levels.append((bit, ones, len(values) - ones[-1]))
            values = np.concatenate([values[~one], values[one]])

    def count_below(self, first: np.ndarray, last: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values of each slice are smaller than its limit."""
        below = np.zeros_like(first)
        for bit, ones, zeros in self.levels:
            one = (limit >> bit & 1).astype(bool)
            a, b = ones[first], ones[last]
            below += np.where(one, last - first - (b - a), 0)
            first, last = np.where(one, zeros + a, first - a), np.where(one, zeros + b, last - b)
        return below

    def smallest(self, first: np.ndarray, last: np.ndarray, k: np.ndarray) -> np.ndarray:
        """The value of each slice that has k smaller ones."""
        value = np.zeros_like(first)
        for bit, ones, zeros in self.levels:
            a, b = ones[first], ones[last]
            without = last - first - (b - a)
            one = k >= without
            k = np.where(one, k - without, k)
            value |= one.astype(np.int64) << bit
            first, last = np.where(one, zeros + a, first - a), np.where(one, zeros + b, last - b)
        return value


def sort_suffixes(words: np.ndarray, widest: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in the order of their first ``widest`` words, and the blocks that occur twice or more.

    A block is ``start, width, first, last``: the suffixes that begin with it are the slice
    from ``first`` to ``last`` of the sorted ones.
    """
    n = len(words)
    suffixes, rank = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
    # suffixes that share their beginning with others, and their slots in the order
    open_ones = slots = np.arange(n)
    key, width, blocks = words, 1, []
    while len(open_ones):
        order = np.argsort(key, kind="stable")
        open_ones, key = open_ones[order], key[order]
        suffixes[slots] = open_ones
        starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        sizes = np.diff(np.append(starts, len(key)))
        size = np.repeat(sizes, sizes)
        rank[open_ones] = np.repeat(slots[starts], sizes)
        shared = size > 1
        open_ones, slots, size = open_ones[shared], slots[shared], size[shared]
        if width > 1:
            at = open_ones % width == 0
            first = rank[open_ones[at]]
            blocks.append(np.stack([open_ones[at], np.full(len(first), width), first, first + size[at]]))
        if 2 * width > widest:
            break
        later = open_ones + width
        inside = later < n
        key = rank[open_ones] * (n + 1)
        key[inside] += rank[later[inside]] + 1
        width *= 2
    return suffixes, np.concatenate(blocks, axis=1) if blocks else np.zeros((4, 0), dtype=np.int64)


def candidate_periods(words: np.ndarray, longest: int) -> np.ndarray:
    """Pairs of a place and a period that may hold there, from blocks that occur again nearby."""
    suffixes, (start, width, first, last) = sort_suffixes(words, longest * 2 // MIN_REPEATS)
    if not len(start):
        return np.zeros((2, 0), dtype=np.int64)
    tree = WaveletTree(suffixes)
    own = tree.count_below(first, last, start)
    found = []
    for step in (1, -1):
        has = (own + step >= 0) & (own + step < last - first)
        other = tree.smallest(first[has], last[has], own[has] + step)
        period = np.abs(other - start[has])
        near = (2 * period >= width[has]) & (period < width[has])
        found.append(np.stack([start[has][near], period[near]]))
    return np.concatenate(found, axis=1)


def stretches(words: np.ndarray, period: int) -> Iterator[Run]:
    """Maximal stretches with this period that are long enough for a run."""
    equal = np.zeros(len(words) - period + 2, dtype=np.int8)
    equal[1:-1] = words[period:] == words[:-period]
    edges = np.flatnonzero(np.diff(equal))
    for first, last in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
        if last - first + period >= max(MIN_WORDS, MIN_REPEATS * period):
            yield first, last - first + period, period


def find_runs(texts: list[list[bytes]]) -> list[list[Run]]:
    """Runs of each text, given as its words, ordered by start and period."""
    numbers, bounds = [], [0]
    for words in texts:
        known: dict[bytes, int] = {}
        # texts share no numbers, so nothing matches across them
        numbers += [known.setdefault(w, bounds[-1] + len(known)) for w in words]
        bounds.append(len(numbers))
    joined = np.array(numbers, dtype=np.int64)
    place, period = candidate_periods(joined, max(map(len, texts), default=0))
    text = np.searchsorted(bounds, place, "right") - 1
    periods = defaultdict(set)
    for t, p in zip(text.tolist(), period.tolist(), strict=True):
        periods[t].add(p)
    runs: list[list[Run]] = [[] for _ in texts]
    for t, candidates in periods.items():
        smallest: dict[tuple[int, int], int] = {}
        for p in sorted(candidates):  # a multiple of the period gives the same stretch
            for start, length, _ in stretches(joined[bounds[t] : bounds[t + 1]], p):
                smallest.setdefault((start, length), p)
        runs[t] = sorted((start, length, p) for (start, length), p in smallest.items())
    return runs


def collapsed(words: list[bytes], runs: list[Run]) -> str:
    """The words without repetitions: of every run only the first period stays."""
    if runs:
        dropped = np.zeros(len(words), dtype=bool)
        for start, length, period in runs:
            dropped[start + period : start + length] = True
        words = [words[i] for i in np.flatnonzero(~dropped).tolist()]
    return b" ".join(words).decode()


def _results(texts: list[list[bytes]]) -> pa.Array:
    runs = find_runs(texts)
    ends = np.cumsum([0, *map(len, runs)], dtype=np.int32)
    flat = np.array([run for of_text in runs for run in of_text], dtype=np.int64).reshape(-1, 3).T
    lists = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(map(pa.array, flat), fields=list(RUN_TYPE)))
    return pa.StructArray.from_arrays([lists, pa.array(map(collapsed, texts, runs), pa.string())], ["runs", "collapsed"])


def search_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        texts, n_words = [], 0
        for text in batch:
            texts.append((text.as_py() or "").encode().split())
            n_words += len(texts[-1])
            if n_words >= TOGETHER:
                yield _results(texts)
                texts, n_words = [], 0
        if texts:
            yield _results(texts)


def periodic_runs(text: Column) -> Column:
    """A text column's ``runs`` (``start, length, period``, in words) and its ``collapsed`` text, as a struct."""
    kind = "struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"
    return F.arrow_udf(search_batches, kind)(text)


def find_periodic_runs(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """``documents`` with ``runs`` and ``collapsed``; columns of these names are replaced."""
    kept = [F.col(c) for c in documents.columns if c not in ("runs", "collapsed")]
    # the row travels as one column, so that no name in it can clash
    found = documents.select(F.struct(*kept).alias("row"), periodic_runs(F.col(text_col)).alias("found"))
    return found.select("row.*", "found.runs", "found.collapsed")
