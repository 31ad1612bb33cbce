r"""Groups documents with nearly the same words: b-bit MinHash, then exact confirmation.

A document's shingles are its distinct runs of ``width`` words.  128 minimum hashes per
document give 32 band keys; documents that share a key are candidates.  Of the minima
only the lowest bit is kept, packed into two integers.  Equal minima agree in that bit
and different ones do so half of the time, so the count of differing bits estimates the
similarity, and candidates far below the threshold are dropped.  The others are
confirmed on their full shingle sets.

Documents with the same set are one node of the graph, however many there are.  Within a
bucket every node is first compared with one centre only.  Nodes that this does not
connect with the centre are then held against the others that met the same centre, so no
link between groups is lost.  Only pairs that can be links leave that join: a parity sketch
(one bit per shingle hash, flipped by every shingle that falls on it) gives a lower bound
of how many shingles two sets do not share.

Two sets of similarity 0.8 share no band with a probability below one in ten million.

Words are what lies between the characters space, \\t, \\n, \\v, \\f and \\r; A to Z count as lower
case.  A text with fewer words than ``width`` is one shingle.  Null, empty and blank texts
have no shingle and are linked with nothing.  Repeated rows are linked like other copies.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kluster.workdir import materialize, new_folder

WIDTH = 5
PERCENT = 80

MINIMA, ROWS_IN_BAND = 128, 4

#: Candidates whose estimate is lower than the threshold by this much are dropped: five
#: standard deviations of the estimate at the threshold.
MARGIN = 0.27

#: 64-bit words of a parity sketch.
PARITY_WORDS = 16

#: Nodes apart from their centre that one task compares with the others at a time.
BLOCK = 1000

SKETCH = "struct<set_id:binary,n_shingles:int,low_bits:array<bigint>,bands:array<bigint>>"
SKETCH_ARROW = pa.struct(
    [("set_id", pa.binary()), ("n_shingles", pa.int32()), ("low_bits", pa.list_(pa.int64())), ("bands", pa.list_(pa.int64()))]
)

RANDOM = np.random.default_rng(20)
FACTORS = RANDOM.integers(2**63, size=MINIMA, dtype=np.uint64) | np.uint64(1)
OFFSETS = RANDOM.integers(2**63, size=MINIMA, dtype=np.uint64)
MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a bound."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 200_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str, width: int, hashes: WordHashes) -> np.ndarray:
    """Hashes of the text's distinct shingles, sorted."""
    words = text.encode().lower().split()  # on bytes: ASCII letters and ASCII white space only
    if not words:
        return np.empty(0, dtype=np.uint64)
    ids = np.fromiter(map(hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    width = min(width, len(words))
    n = len(ids) - width + 1
    shingles = mixed(ids[:n] + np.uint64(width))
    for k in range(1, width):
        shingles = mixed(shingles + ids[k : k + n])
    return np.unique(shingles)


def sketch(shingles: np.ndarray) -> tuple[bytes, int, list[int], list[int]]:
    """Set id, size, packed low bits and band keys of a shingle set."""
    if not len(shingles):
        return b"", 0, [], []
    minima = np.full(MINIMA, 2**64 - 1, dtype=np.uint64)
    for i in range(0, len(shingles), 4096):  # long texts in parts, to bound the table of hashes
        part = shingles[i : i + 4096, None] * FACTORS + OFFSETS
        minima = np.minimum(minima, part.min(axis=0))
    minima = mixed(minima)
    bands = np.arange(MINIMA // ROWS_IN_BAND, dtype=np.uint64)
    for row in minima.reshape(-1, ROWS_IN_BAND).T:
        bands = mixed(bands + row)
    bits = np.packbits((minima & np.uint64(1)).astype(np.uint8)).view(np.int64)
    return xxhash.xxh3_128_digest(shingles.tobytes()), len(shingles), bits.tolist(), bands.view(np.int64).tolist()


def sketches(text: Column, width: int) -> Column:
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = WordHashes()
        names = [f.name for f in SKETCH_ARROW]
        for texts in batches:
            rows = [sketch(shingle_set(t.as_py() or "", width, hashes)) for t in texts]
            yield pa.array([dict(zip(names, r, strict=True)) for r in rows], SKETCH_ARROW)

    return F.arrow_udf(of, SKETCH)(text)


def parity(shingles: np.ndarray) -> np.ndarray:
    """Parity sketch of a shingle set."""
    places = (shingles % np.uint64(64 * PARITY_WORDS)).astype(np.int64)
    return np.packbits(np.bincount(places, minlength=64 * PARITY_WORDS) % 2 == 1).view(np.int64)


def full_sets(text: Column, width: int) -> Column:
    """All shingle hashes of a text, and their parity sketch."""
    arrays = pa.list_(pa.int64())

    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = WordHashes()
        for texts in batches:
            sets = [shingle_set(t.as_py() or "", width, hashes) for t in texts]
            columns = [pa.array([s.view(np.int64) for s in sets], arrays), pa.array([parity(s) for s in sets], arrays)]
            yield pa.StructArray.from_arrays(columns, ["shingles", "parity"])

    return F.arrow_udf(of, "struct<shingles:array<bigint>,parity:array<bigint>>")(text)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a, b``); the component is its smallest node.

    Every node takes the smallest label around it, and then the label of its label, so
    that labels cross long chains in few steps.
    """
    spark = edges.sparkSession
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = materialize(both, new_folder(spark, "edges"))
    labels = materialize(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("component")), new_folder(spark, "labels"))
    while True:
        around = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        nearer = labels.join(around, F.col("node") == F.col("a")).select("node", "component", F.least("component", "near").alias("near"))
        onward = labels.select(F.col("node").alias("near"), F.col("component").alias("far"))
        moved = nearer.join(onward, "near").select("node", F.least("near", "far").alias("component"), (F.least("near", "far") != F.col("component")).alias("changed"))
        moved = materialize(moved, new_folder(spark, "labels"))
        labels = moved.select("node", "component")
        if not moved.where("changed").head(1):
            return labels


def may_be_similar(a: Column, b: Column, percent: int) -> Column:
    """Whether the similarity estimated from two packed signatures can reach the threshold."""
    different = F.bit_count(a[0].bitwiseXOR(b[0])) + F.bit_count(a[1].bitwiseXOR(b[1]))
    return 1 - 2 * different / MINIMA >= percent / 100 - MARGIN


def can_be_linked(a: str, b: str, percent: int) -> Column:
    """False only if the parity sketches prove that two sets share too little.

    Sets of similarity s differ in (1 - s) / (1 + s) of their summed sizes.
    """
    different = sum(F.bit_count(F.col(f"{a}.parity")[i].bitwiseXOR(F.col(f"{b}.parity")[i])) for i in range(PARITY_WORDS))
    return (100 + percent) * different <= (100 - percent) * (F.col(f"{a}.size") + F.col(f"{b}.size"))


def pairs_beside_centres(members: DataFrame, sets: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` that can be links and that comparing with centres left in different components.

    At least one of the two is apart from a centre that both met.  A centre's members are
    compared in blocks, so that many tasks share a large group.
    """
    own = components.select("node", "component")
    of_centre = components.select(F.col("node").alias("centre"), F.col("component").alias("main"))
    met = members.where("node != centre").select("centre", "node").distinct().join(own, "node", "left").join(of_centre, "centre", "left")
    met = met.select("centre", "node", F.coalesce("component", "node").alias("component"), F.coalesce("main", "centre").alias("main"))
    met = materialize(met, new_folder(members.sparkSession, "placed"))
    apart = met.where("component != main")
    blocks = apart.groupBy("centre").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    sketched = sets.select("node", "parity", F.size("shingles").alias("size"))
    left = apart.join(blocks, "centre").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int")).join(sketched, "node")
    right = met.join(blocks, "centre").join(sketched, "node").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    same_block = (F.col("l.centre") == F.col("r.centre")) & (F.col("l.block") == F.col("r.block"))
    both = left.alias("l").join(right.alias("r"), same_block & (F.col("l.component") != F.col("r.component")) & can_be_linked("l", "r", percent))
    return both.select(F.least("l.node", "r.node").alias("a"), F.greatest("l.node", "r.node").alias("b")).distinct()


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` of nodes whose full sets are similar enough."""
    first = sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a"))
    second = sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b"))
    both = pairs.join(first, "a").join(second, "b")
    common = F.size(F.array_intersect("set_a", "set_b"))
    links = both.where(100 * common >= percent * (F.size("set_a") + F.size("set_b") - common)).select("a", "b")
    return materialize(links, new_folder(pairs.sparkSession, "links"))


def group_documents(documents: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``doc_id, text_key, n_shingles, component, component_id`` for every row of ``documents``.

    Documents are linked if their sets' intersection is at least ``percent`` % of the
    union.  ``component_id`` is the smallest document id that links lead to.
    ``text_key`` is ``xxhash64(text)`` and tells rows with the same id apart.
    ``component`` is the group itself, also where ids are null or repeat; it is null for
    texts without shingles, which are in no group.
    """
    spark = documents.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        return materialize(df, new_folder(spark, name))

    documents = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    sketched = stored(documents.select("doc_id", "text_key", sketches(F.col("text"), width).alias("s")).select("doc_id", "text_key", "s.*"), "sketches")
    # one node per distinct set
    nodes = sketched.where("n_shingles > 0").groupBy("set_id").agg(
        F.min(F.struct("doc_id", "text_key")).alias("sample"), F.min("doc_id").alias("first_doc"),
        F.first("low_bits").alias("low_bits"), F.first("bands").alias("bands"),
    )
    nodes = stored(nodes.withColumn("node", F.monotonically_increasing_id()), "nodes")

    members = nodes.select("node", "low_bits", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = stored(members.join(shared, "bucket"), "buckets")
    # An original shares more bands with its copies than they do among themselves, so the
    # node that meets the most others is the centre.
    met = members.groupBy("node").agg(F.sum("size").alias("met"))
    centres = members.join(met, "node").groupBy("bucket").agg(F.max(F.struct("met", "node", "low_bits")).alias("c"))
    members = stored(members.join(centres, "bucket").select("bucket", "node", "low_bits", F.col("c.node").alias("centre"), F.col("c.low_bits").alias("centre_bits")), "buckets")
    near = may_be_similar(F.col("low_bits"), F.col("centre_bits"), percent)
    pairs = members.where((F.col("node") != F.col("centre")) & near).select(F.col("node").alias("a"), F.col("centre").alias("b")).distinct()
    pairs = stored(pairs, "pairs")

    chosen = nodes.join(members.select("node").distinct(), "node", "left_semi").select("node", "sample.*")
    texts = documents.select(F.col("doc_id").alias("d"), F.col("text_key").alias("k"), "text")
    sets = chosen.join(texts, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_key") == F.col("k")))
    sets = stored(sets.dropDuplicates(["node"]).select("node", full_sets(F.col("text"), width).alias("s")).select("node", "s.*"), "sets")

    links = confirmed(pairs, sets, percent)
    components = connected_components(links)
    more = confirmed(pairs_beside_centres(members, sets, components, percent), sets, percent)
    if more.head(1):
        components = connected_components(links.unionByName(more))

    grouped = nodes.select("node", "set_id", "first_doc").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = grouped.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    by_set = grouped.join(smallest, "component").select("set_id", "component", "component_id")
    return sketched.join(by_set, "set_id", "left").select("doc_id", "text_key", "n_shingles", "component", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicates(documents: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept``: of every group the smallest id is kept."""
    grouped = group_documents(documents, width, percent)
    return grouped.select(
        "doc_id", F.col("n_shingles").cast("bigint").alias("n_shingles"), "component_id",
        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def keep_one_of_each_group(documents: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``documents`` without near copies: of each group one row stays.

    It is the one with the smallest id, and of several texts under that id the one with the
    smallest text key.  Rows without an id stay only if no row of their group has one.  Texts
    without words are in no group and stay.  Rows that repeat both id and text stay once.
    """
    grouped = group_documents(documents, width, percent)
    places = grouped.groupBy("component", "doc_id", "text_key").agg(F.count(F.lit(1)).alias("n_rows"))
    places = materialize(places, new_folder(documents.sparkSession, "groups"))
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key", "n_rows")
    firsts = places.where("component is not null").groupBy("component").agg(F.min(place).alias("p")).select("p.doc_id", "p.text_key", "p.n_rows")
    kept = firsts.unionByName(places.where("component is null").select("doc_id", "text_key", "n_rows"))
    kept = materialize(kept, new_folder(documents.sparkSession, "kept"))
    rows = documents.select(F.struct(*documents.columns).alias("row"), F.xxhash64("text").alias("row_key"))
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("row_key") == F.col("text_key"))
    repeated = kept.where("n_rows > 1")
    if not repeated.head(1):
        return rows.join(kept, same, "left_semi").select("row.*")
    # only rows that repeat are shuffled once more
    once = rows.join(repeated, same).dropDuplicates(["doc_id", "text_key"]).select("row.*")
    return rows.join(kept.where("n_rows = 1"), same, "left_semi").select("row.*").unionByName(once)


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), width=2)
