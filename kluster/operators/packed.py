"""Scores packed vectors against centroids, in arrays.

A packed vector is one row with parallel arrays: its buckets in ascending order, their counts and
their IDF.  The first entry is the marker bucket, whose IDF of 0 keeps it out of all products.  So
no row is empty, and the marker's sums are the sizes of the clusters.  Tables hold the arrays as
bytes, which reach Python as they are; Spark would copy arrays value by value.  Word counts have
null in place of IDF, which stands for 1 at all other buckets.

Tasks hold one Arrow batch and one block of clusters at a time.  What they return is summed over
all their batches, so a round of k-means shuffles sums instead of members.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ROUND_DIGITS = 6

#: Columns after ``member``, which has the type of the documents' ids.
NEAREST = "cluster int, sq_dist double, w bigint, lines bigint"
SUMS = "cluster int, bucket int, s bigint, idf double, err double, moved bigint"

#: The arrays of a packed vector, by column.
ARRAYS = {"buckets": np.int32, "counts": np.int32, "idfs": np.float64}
MARKER = -1

#: Rows of sums that a task holds before it adds up or returns them.
HELD_SUMS = 2_000_000


@dataclass(frozen=True)
class Centroid:
    """``total / size`` at each of its buckets, and 0 elsewhere."""

    buckets: np.ndarray
    total: np.ndarray
    size: float

    def equals(self, other: Centroid | None) -> bool:
        if other is None or self.size != other.size:
            return False
        return np.array_equal(self.buckets, other.buckets) and np.array_equal(self.total, other.total)


class Scorer:
    """Finds the nearest of some centroids; ``block`` limits how many are laid out at a time.

    ``runs`` splits the centroids into consecutive groups of these sizes.  Each group is a run of
    its own, so every vector has a nearest centroid in each.
    """

    def __init__(self, centroids: list[Centroid], num_features: int, block: int, runs: Sequence[int] = ()):
        self.centroids, self.block = centroids, block
        self.ends = np.cumsum(runs or [len(centroids)])
        self.run_of = np.searchsorted(self.ends, np.arange(len(centroids)), side="right")
        used = np.unique(np.concatenate([c.buckets for c in centroids]))
        # buckets that no centroid has share the last column, which stays 0
        self.column = np.full(num_features + 1, len(used), np.int32)
        self.column[used] = np.arange(len(used))
        self.width = len(used) + 1
        self.squares = [float(np.dot(c.total, c.total)) for c in centroids]
        self.only = self._laid_out(0) if len(centroids) <= block else None

    def _laid_out(self, first: int) -> np.ndarray:
        part = self.centroids[first : first + self.block]
        table = np.zeros((len(part), self.width))
        for row, c in zip(table, part):
            row[self.column[c.buckets]] = c.total
        return table

    def nearest(self, bucket: np.ndarray, val: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cluster and squared distance of each vector, a row for each run.

        Rounded distances decide, ties go to the lower cluster.
        """
        columns = self.column[bucket].astype(np.intp)  # the marker, -1, reads the last entry, which no bucket has
        own = np.add.reduceat(val * val, starts)
        product = np.empty(len(val))
        shape = len(self.ends), len(starts)
        cluster, distance, least = np.zeros(shape, np.int32), np.zeros(shape), np.full(shape, np.inf)
        for first in range(0, len(self.centroids), self.block):
            for c, row in enumerate(self._laid_out(first) if self.only is None else self.only, first):
                n, run = self.centroids[c].size, self.run_of[c]
                np.take(row, columns, out=product, mode="clip")  # this mode fills the array without a copy
                np.multiply(product, val, out=product)
                sq = own + self.squares[c] / (n * n) - 2.0 * np.add.reduceat(product, starts) / n
                sq = np.maximum(sq, 0.0)
                rounded = np.floor(sq * 10**ROUND_DIGITS + 0.5)
                closer = rounded < least[run]
                cluster[run, closer], distance[run, closer], least[run, closer] = c, sq[closer], rounded[closer]
        return cluster, distance


def _values(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of arrays, or of arrays as bytes, and where each array starts."""
    if pa.types.is_list(column.type):
        offsets = column.offsets.to_numpy()
        return column.flatten().to_numpy(zero_copy_only=False), offsets[:-1] - offsets[0]
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(kind)
    return values, (offsets[:-1] - offsets[0]) // values.itemsize


def _entries(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Bucket, count and IDF of all entries of a batch, and where each vector starts."""
    (bucket, starts), (count, _) = (_values(batch.column(name), ARRAYS[name]) for name in ("buckets", "counts"))
    idfs = batch.column("idfs")
    idf = (bucket != MARKER).astype(float) if idfs.null_count else _values(idfs, ARRAYS["idfs"])[0]
    return bucket, count, idf, starts


def _packed(columns: dict[str, pa.Array], entries: Iterable[np.ndarray], starts: np.ndarray) -> pa.RecordBatch:
    """The given columns with the arrays of one vector per row, as bytes; null for an array that isn't given."""
    columns = columns | {name: pa.nulls(len(starts), pa.binary()) for name in ARRAYS}
    for (name, kind), values in zip(ARRAYS.items(), entries):
        values = np.ascontiguousarray(values, kind)
        offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int64)
        data = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(values)])
        columns = columns | {name: data.cast(pa.binary())}
    return pa.RecordBatch.from_pydict(columns)


def _word_counts(batch: pa.RecordBatch, num_features: int) -> tuple[np.ndarray, ...]:
    """Bucket and count of every document's words, the marker first, and where each document starts.

    The batch's last column has the buckets of all tokens.
    """
    tokens = batch.column(batch.num_columns - 1)
    bucket = tokens.flatten().to_numpy().astype(np.int64)
    document = np.repeat(np.arange(batch.num_rows), np.diff(tokens.offsets.to_numpy()))
    # one number per document and bucket; the marker comes first in each document
    width = num_features + 1
    numbers, count = np.unique(np.concatenate([np.arange(batch.num_rows) * width, document * width + bucket + 1]), return_counts=True)
    bucket = numbers % width - 1
    return bucket, count, np.flatnonzero(bucket == MARKER)


def count_words(batches: Iterable[pa.RecordBatch], num_features: int) -> Iterator[pa.RecordBatch]:
    """Packs every document's word counts, given the buckets of all its tokens as the last column."""
    for batch in batches:
        if batch.num_rows:
            bucket, count, starts = _word_counts(batch, num_features)
            yield _packed(dict(zip(batch.schema.names[:-1], batch.columns)), (bucket, count), starts)


def count_documents(batches: Iterable[pa.RecordBatch], num_features: int) -> Iterator[pa.RecordBatch]:
    """``bucket, df``: in how many of a task's vectors each bucket occurs."""
    df = np.zeros(num_features, np.int64)
    for batch in batches:
        if batch.num_rows:
            bucket, *_ = _entries(batch)
            df += np.bincount(bucket[bucket != MARKER], minlength=num_features)
    used = np.flatnonzero(df)
    yield pa.RecordBatch.from_pydict({"bucket": used.astype(np.int32), "df": df[used]})


def weigh(batches: Iterable[pa.RecordBatch], idf_of: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The same vectors with the IDF of each bucket; those with IDF 0 are left out.

    The last entry of ``idf_of`` is the marker's and 0.
    """
    for batch in batches:
        if batch.num_rows:
            bucket, count, _, starts = _entries(batch)
            idf = idf_of[bucket]
            kept = (idf != 0) | (bucket == MARKER)
            others = {name: batch.column(name) for name in batch.schema.names if name not in ARRAYS}
            yield _packed(others, (bucket[kept], count[kept], idf[kept]), (np.cumsum(kept) - 1)[starts])


def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Puts a column ``signature`` in place of the arrays: ``bucket:count`` in bucket order, joined by ','."""
    for batch in batches:
        if batch.num_rows:
            bucket, count, _, starts = _entries(batch)
            inside = bucket != MARKER
            texts = (pa.array(x[inside]).cast(pa.string()) for x in (bucket, count))
            ends = np.append(starts, len(bucket)) - np.arange(len(starts) + 1)
            pieces = pa.LargeListArray.from_arrays(pa.array(ends), pc.binary_join_element_wise(*texts, ":"))
            others = {name: batch.column(name) for name in batch.schema.names if name not in ARRAYS}
            yield pa.RecordBatch.from_pydict(others | {"signature": pc.binary_join(pieces, ",").cast(pa.string())})


def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per entry of each vector, markers included: ``member, bucket, count, val, idf, lines``."""
    for batch in batches:
        if batch.num_rows:
            bucket, count, idf, starts = _entries(batch)
            row = pa.array(np.repeat(np.arange(len(starts)), np.diff(starts, append=len(bucket))))
            columns = {"bucket": bucket, "count": count.astype(np.int64), "val": count * idf, "idf": idf}
            yield pa.RecordBatch.from_pydict({"member": batch.column("member").take(row), **columns, "lines": batch.column("lines").take(row)})


def nearest_rows(batches: Iterable[pa.RecordBatch], scorer: Scorer, distinct: bool) -> Iterator[pa.RecordBatch]:
    """The nearest centroid of every vector in each run: ``member`` and the columns of ``NEAREST``."""
    for batch in batches:
        if batch.num_rows:
            bucket, count, idf, starts = _entries(batch)
            lines = batch.column("lines").to_numpy()
            for cluster, distance in zip(*scorer.nearest(bucket, count * idf, starts)):
                columns = [cluster, distance, np.ones_like(lines) if distinct else lines, lines]
                yield pa.RecordBatch.from_arrays([batch.column("member"), *map(pa.array, columns)], ["member", "cluster", "sq_dist", "w", "lines"])


def nearest_to_tokens(batches: Iterable[pa.RecordBatch], scorer: Scorer, num_features: int) -> Iterator[pa.RecordBatch]:
    """The nearest centroid of every document, given the ``buckets`` of all its tokens as the last column, which ``cluster, sq_dist`` replace."""
    for batch in batches:
        if batch.num_rows:
            bucket, count, starts = _word_counts(batch, num_features)
            (cluster,), (distance,) = scorer.nearest(bucket, np.where(bucket == MARKER, 0.0, count), starts)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(cluster), pa.array(distance)], [*batch.schema.names[:-1], "cluster", "sq_dist"])


def squeezed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Centroid rows ``cluster, bucket, total`` as compressed tables, one per batch, with each bucket as the step from the one before."""
    for batch in batches:
        if batch.num_rows:
            cluster, bucket, total = (x.to_numpy() for x in batch.columns)
            order = np.lexsort((bucket, cluster))
            columns = [cluster[order], np.diff(bucket[order], prepend=np.int32(0)), total[order]]
            sink = pa.BufferOutputStream()
            part = pa.RecordBatch.from_arrays([*map(pa.array, columns)], batch.schema.names)
            with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_batch(part)
            yield pa.RecordBatch.from_arrays([pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["part"])


def unsqueezed(part: bytes) -> tuple[np.ndarray, ...]:
    """The columns of a table that :func:`squeezed` made."""
    cluster, step, total = (c.to_numpy() for c in pa.ipc.open_stream(part).read_all().columns)
    return cluster, np.cumsum(step, dtype=np.int32), total


def cluster_sums(batches: Iterable[pa.RecordBatch], now: Scorer, before: Scorer | None, distinct: bool) -> Iterator[pa.RecordBatch]:
    """A task's sums of the counts per nearest centroid and bucket, with the columns of ``SUMS``.

    The marker's rows also have the summed squared distances and the number of vectors that were
    nearest to another centroid ``before``.
    """
    number = np.zeros(len(now.column), np.int64)
    held = []
    for batch in batches:
        if not batch.num_rows:
            continue
        bucket, count, idf, starts = _entries(batch)
        val = count * idf
        clusters, distances = now.nearest(bucket, val, starts)
        moved = np.zeros(clusters.shape) if before is None else before.nearest(bucket, val, starts)[0] != clusters
        w = np.ones(len(starts), np.int64) if distinct else batch.column("lines").to_numpy()
        length = np.diff(starts, append=len(bucket))
        weight = count * np.repeat(w, length)
        # the batch's own buckets, numbered from 0; the marker, -1, has the last number
        seen = np.zeros(len(number), bool)
        seen[bucket] = True
        used = np.flatnonzero(seen)
        number[used] = np.arange(len(used))
        column = number[bucket]
        idf_of = np.zeros(len(used))
        idf_of[column] = idf
        used[-1] = -1
        parts = []
        for cluster, distance, other, end in zip(clusters, distances, moved, now.ends):
            error, changed = (np.bincount(cluster, x, end) for x in (w * distance, other))
            of_entry = np.repeat(cluster, length)
            lowest, highest = cluster.min(), cluster.max()
            for first in range(lowest, highest + 1, now.block):
                inside = slice(None) if highest < lowest + now.block else (of_entry >= first) & (of_entry < first + now.block)
                total = np.bincount((of_entry[inside] - first) * len(used) + column[inside], weight[inside])
                at = np.flatnonzero(total)
                of, place = first + at // len(used), at % len(used)
                marker = place == len(used) - 1
                columns = [of.astype(np.int32), used[place].astype(np.int32), total[at].astype(np.int64), idf_of[place]]
                parts.append([*columns, np.where(marker, error[of], 0.0), np.where(marker, changed[of], 0).astype(np.int64)])
        held += parts
        if sum(len(part[0]) for part in held) > HELD_SUMS:
            held = [_added_up(held)]
            if len(held[0][0]) > HELD_SUMS // 2:
                yield _sums(held.pop())
    if held:
        yield _sums(_added_up(held))


def _added_up(parts: list[list[np.ndarray]]) -> list[np.ndarray]:
    """The rows of all parts with one row per cluster and bucket."""
    cluster, bucket, s, idf, err, moved = map(np.concatenate, zip(*parts))
    key = (cluster.astype(np.int64) << 32) + bucket
    order = np.argsort(key, kind="stable")
    first = np.flatnonzero(np.diff(key[order], prepend=key.min() - 1))
    one = order[first]
    return [cluster[one], bucket[one], *(np.add.reduceat(x[order], first) if x is not idf else idf[one] for x in (s, idf, err, moved))]


def _sums(part: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*map(pa.array, part)], ["cluster", "bucket", "s", "idf", "err", "moved"])
