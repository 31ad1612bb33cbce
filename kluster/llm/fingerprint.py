"""Fingerprints of documents that stay similar when a document is edited.

Context-triggered piecewise hashing: a hash of the last eight bytes rolls over the text, and
wherever it falls below a threshold a piece ends.  Boundaries depend on nearby text only, so an
edit changes the pieces it touches and no others.  Each piece gives one character, and the
characters in order are the text's signature.

The threshold follows from the block size, the average length of a piece.  It is the power of
two that gives 32 to 64 pieces at the text's length, and smaller only where repetitive text has
fewer than 16.  A fingerprint ``size:signature:coarse`` also holds the
signature at twice the block size, so that texts whose sizes differ by one step can be compared
at the size they share.  Likeness is one minus the edit distance of these signatures, relative
to the longer one.  Signatures without three neighbouring pieces in common are not alike.

Whole texts are read, as UTF-8.  A signature has at most 128 pieces, as texts that repeat
themselves can end a piece at every byte; the last piece then holds the rest.  Null and
empty texts have the fingerprint ``2::``, and are alike only to each other.  Equal texts have
equal fingerprints, whatever row they are in.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Pieces that a text of average variety has at least, and that every text should have.
USUAL_PIECES = 32
LEAST_PIECES = 16
MOST_PIECES = 128
#: Pieces in a row that two signatures must share, unless one of them is shorter.
SHARED = 3
#: Smallest block size, as a power of two.
LEAST_BITS = 1

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"

BYTE_HASHES = np.random.default_rng(13).integers(2**63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FACTOR = 0x9E3779B97F4A7C15


def rolling_hash(data: np.ndarray) -> np.ndarray:
    """A hash of each eight neighbouring bytes."""
    hashes, factor = BYTE_HASHES[data], FACTOR
    for width in (1, 2, 4):  # two hashes side by side make one of twice the width
        hashes = hashes[:-width] * np.uint64(factor) + hashes[width:]
        factor = factor * factor % 2**64
    hashes ^= hashes >> np.uint64(32)
    return hashes * np.uint64(FACTOR)


def signature(data: bytes, ends: np.ndarray) -> str:
    """One character per piece; ``ends`` are the pieces' ends but for the last."""
    bounds = [0, *ends[: MOST_PIECES - 1].tolist(), len(data)]
    return "".join([ALPHABET[zlib.crc32(data[a:b]) & 63] for a, b in zip(bounds, bounds[1:]) if a < b])


def fingerprint_of(text: str) -> str:
    data = text.encode()
    hashes = rolling_hash(np.frombuffer(data, dtype=np.uint8)) if len(data) >= 8 else np.zeros(0, dtype=np.uint64)
    bits = max((len(data) // USUAL_PIECES).bit_length() - 1, LEAST_BITS)
    while bits > LEAST_BITS and np.count_nonzero(hashes < np.uint64(2 ** (64 - bits))) < LEAST_PIECES:
        bits -= 1
    fine = np.flatnonzero(hashes < np.uint64(2 ** (64 - bits)))
    coarse = fine[hashes[fine] < np.uint64(2 ** (63 - bits))]
    return f"{2**bits}:{signature(data, fine + 8)}:{signature(data, coarse + 8)}"


def fingerprint_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield pa.array([fingerprint_of(t.as_py() or "") for t in texts], pa.string())


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text column."""
    return F.arrow_udf(fingerprint_batches, "string")(text)


def signature_likeness(a: Column, b: Column) -> Column:
    """Likeness of two signatures of one block size, from 0 to 1."""

    def in_a_row(s: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.length(s) - SHARED + 1), lambda i: F.substring(s, i, SHARED))

    longer, shorter = F.greatest(F.length(a), F.length(b)), F.least(F.length(a), F.length(b))
    distinct = (shorter >= SHARED) & ~F.arrays_overlap(in_a_row(a), in_a_row(b))
    return F.when(a == b, 1.0).when(distinct, 0.0).otherwise(1 - F.levenshtein(a, b) / longer)


def likeness(first: Column, second: Column) -> Column:
    """Likeness of two fingerprints, from 0 to 1; 0 if their block sizes are too far apart."""
    a, b = F.split(first, ":"), F.split(second, ":")
    size_a, size_b = a[0].cast("bigint"), b[0].cast("bigint")
    return (
        F.when(first == second, 1.0)
        .when(size_a == size_b, F.greatest(signature_likeness(a[1], b[1]), signature_likeness(a[2], b[2])))
        .when(size_a == 2 * size_b, signature_likeness(a[1], b[2]))
        .when(2 * size_a == size_b, signature_likeness(a[2], b[1]))
        .otherwise(0.0)
    )
