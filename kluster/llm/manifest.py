"""Merkle manifest of a dataset: one digest for all rows, and a proof of membership for each.

Every row is a leaf.  Leaves of one tree (such as a language) are ordered, and two
neighbouring nodes at a time are hashed into one until a single root is left; a last node
without a neighbour is hashed alone.  The roots of the trees form one more tree in the same
way.  All digests are lower-case hexadecimal SHA-256, also where they are hashed again.

A row's witness is its path to the root: the sibling digests ``before`` and ``after`` it at
every level.  Witnesses are built incrementally.  Nodes are appended from left to right;
complete subtrees stay open until their sibling is complete too, which adds one entry to the
witness of every row below.  Tasks do this for blocks of 4096 neighbouring rows, and the
blocks' roots are appended to the next level in the same way, so no task and no group grows
with the table.

Rows without an order value come first.  Rows with equal order values are ordered by
their digest.  Rows without a tree value form a tree of their own.  An empty table gives an
empty manifest.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from kluster.workdir import materialize, new_folder

#: Levels that one task builds in one go, over blocks of two to this power nodes.
LEVELS = 12

PATH = ArrayType(StructType().add("before", "string").add("after", "string"))


def row_digest(*columns: Column) -> Column:
    """Digest of some values, each written as its length in bytes, a colon and the value, or as ``-`` if null."""

    def written(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(written, columns)).cast("binary"), 256)


def append_nodes(digests: list[bytes], height: int) -> tuple[np.ndarray, np.ndarray, bytes]:
    """Appends nodes to an empty tree: the siblings before and after each node by level, and the root.

    The finished tree has ``height`` levels above its nodes.
    """
    before, after = np.zeros((2, len(digests), height), dtype="S64")
    subtrees: list[tuple[int, int, int, bytes]] = []  # complete, but still without a sibling: level, first, end, digest

    def add(level: int, first: int, end: int, digest: bytes) -> None:
        while subtrees and subtrees[-1][0] == level:
            _, start, _, left = subtrees.pop()
            after[start:first, level] = digest
            before[first:end, level] = left
            digest, first, level = hashlib.sha256(left + digest).hexdigest().encode(), start, level + 1
        subtrees.append((level, first, end, digest))

    for i, digest in enumerate(digests):
        add(0, i, i + 1, digest)
    while subtrees[-1][0] < height:  # no further sibling comes
        level, first, end, digest = subtrees.pop()
        add(level + 1, first, end, hashlib.sha256(digest).hexdigest().encode())
    return before, after, subtrees[0][3]


def append_block(block: pa.Table, levels: int) -> pa.Table:
    """The nodes of one block with their ``path`` within it and the block's ``root``."""
    block = block.take(pa.array(np.argsort(block["position"].to_numpy())))
    height = min(levels, (block["size"][0].as_py() - 1).bit_length())
    before, after, root = append_nodes([d.encode() for d in block["digest"].to_pylist()], height)
    siblings = [pa.array(side.ravel().tolist(), pa.binary()).cast(pa.string()) for side in (before, after)]
    ends = pa.array(np.arange(block.num_rows + 1, dtype=np.int32) * height)
    paths = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(siblings, ["before", "after"]))
    return block.append_column("path", paths).append_column("root", pa.array([root.decode()] * block.num_rows))


def numbered(nodes: DataFrame, order: Column) -> DataFrame:
    """Adds each node's ``position`` in its tree, from 0 on, and the tree's ``size``.

    ``nodes`` has ``tree`` and ``digest``.  Nodes are sorted across tasks; a table of one row
    per task and tree then tells how many nodes of the tree lie in earlier tasks.
    """
    spark = nodes.sparkSession
    nodes = materialize(nodes.withColumn("tie", F.monotonically_increasing_id()), new_folder(spark, "nodes"))
    by = ["tree", order, "digest", "tie"]
    in_order = nodes.repartitionByRange(*by).sortWithinPartitions(*by).drop("tie").withColumn("slot", F.monotonically_increasing_id())
    in_order = materialize(in_order, new_folder(spark, "ordered-nodes")).withColumn("task", F.expr("slot >> 33"))
    tasks = in_order.groupBy(F.col("tree").alias("of_tree"), F.col("task").alias("of_task")).agg(
        F.min("slot").alias("first_slot"), F.count(F.lit(1)).alias("n")
    )
    tree = Window.partitionBy("of_tree")
    earlier = F.sum("n").over(tree.orderBy("of_task").rowsBetween(Window.unboundedPreceding, -1))
    tasks = tasks.select(
        "of_tree", "of_task", (F.coalesce(earlier, F.lit(0)) - F.col("first_slot")).alias("shift"), F.sum("n").over(tree).alias("size")
    )
    same = F.col("tree").eqNullSafe(F.col("of_tree")) & (F.col("task") == F.col("of_task"))
    return in_order.join(tasks, same).withColumn("position", F.col("slot") + F.col("shift")).drop("of_tree", "of_task", "task", "slot", "shift")


def with_paths(nodes: DataFrame, levels: int) -> DataFrame:
    """Adds each node's ``path`` to its tree's ``root``; ``nodes`` has ``tree, position, size, digest``."""
    schema = StructType([*nodes.schema.fields]).add("path", PATH).add("root", "string")
    block = F.expr(f"position >> {levels}")
    appended = nodes.groupBy("tree", block).applyInArrow(lambda table: append_block(table, levels), schema)
    appended = materialize(appended, new_folder(nodes.sparkSession, "witnesses"))
    size = F.expr(f"(max(size) + {2**levels - 1}) >> {levels}")
    blocks = appended.groupBy("tree", block.alias("position")).agg(size.alias("size"), F.min("root").alias("digest"))
    if (blocks.agg(F.max("size")).first()[0] or 0) < 2:
        return appended
    above = with_paths(blocks, levels).select(
        F.col("tree").alias("of_tree"), F.col("position").alias("block"), F.col("path").alias("further"), F.col("root").alias("top")
    )
    joined = appended.join(above, F.col("tree").eqNullSafe(F.col("of_tree")) & (block == F.col("block")))
    return joined.select(*nodes.columns, F.concat("path", "further").alias("path"), F.col("top").alias("root"))


def build_manifest(rows: DataFrame, tree: str = "lang", order: str = "doc_id", digest: str = "leaf", levels: int = LEVELS) -> DataFrame:
    """``rows`` with their witness ``path``, the ``subroot`` of their tree and the ``root`` of the dataset.

    ``digest`` names the column with each row's digest.  All columns travel along, so leave
    out texts; columns with the names of new ones are replaced.  A task appends 2 to the power
    ``levels`` nodes at a time.
    """
    spark = rows.sparkSession
    kept = [c for c in rows.columns if c not in ("path", "subroot", "root")]
    nodes = rows.select(F.struct(*kept).alias("row"), F.col(tree).cast("string").alias("tree"), F.col(digest).alias("digest"))
    leaves = with_paths(numbered(nodes, F.col(f"row.{order}")), levels)
    # the trees' roots are the leaves of one last tree, in the order of the trees' names
    roots = leaves.groupBy(F.col("tree").alias("name")).agg(F.min("root").alias("digest"))
    top = with_paths(numbered(roots.withColumn("tree", F.lit(None).cast("string")), F.col("name")), levels)
    top = materialize(top.select("name", F.col("path").alias("further"), F.col("root").alias("top")), new_folder(spark, "roots"))
    joined = leaves.join(top, F.col("tree").eqNullSafe(F.col("name")))
    return joined.select("row.*", F.concat("path", "further").alias("path"), F.col("root").alias("subroot"), F.col("top").alias("root"))


def fold(digest: Column, path: Column) -> Column:
    """The root that a row's digest and its witness lead to; it is the dataset's root only for an unchanged row."""
    return F.aggregate(path, digest, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]).cast("binary"), 256))


def path_digest(path: Column) -> Column:
    """One digest for a whole witness."""
    siblings = F.transform(path, lambda s: F.concat(s["before"], s["after"]))
    return F.sha2(F.array_join(siblings, "").cast("binary"), 256)
