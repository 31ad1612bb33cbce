"""Reading and writing the clustering corpus: text files of one document per line.

A corpus is a folder of UTF-8 text files.  Each line is one document.  In
DataFrame form a corpus is ``(file_path string, line_no bigint, value string)``
with 1-based line numbers, and :func:`with_doc_ids` adds a stable ``doc_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINE_KEY = ["file_path", "line_no"]

#: Parts into which the join of lines with their file's number splits each file.
FILE_PARTS = 64


def read_corpus_files(spark: SparkSession, path: str) -> DataFrame:
    """Read every text file under ``path`` line by line.

    Lines are split on ``\\n`` only, so a carriage return before it stays in the
    value, and empty lines are kept.  Large files are read in parallel blocks;
    each line's number is its position in its block plus the number of lines in
    the earlier blocks of the same file, so no file is ever read by one task.
    """
    raw = (
        spark.read.option("lineSep", "\n")
        .text(path)
        .select(
            "value",
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("pos"),
        )
    )
    in_block = Window.partitionBy("file_path", "block_start").orderBy("pos")
    numbered = raw.withColumn("pos_in_block", F.row_number().over(in_block))
    blocks = raw.groupBy("file_path", "block_start").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = blocks.select(
        "file_path",
        "block_start",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"),
    )
    return numbered.join(offsets, ["file_path", "block_start"]).select(
        "file_path",
        (F.col("offset") + F.col("pos_in_block")).cast("bigint").alias("line_no"),
        "value",
    )


def read_corpus_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a corpus kept as a parquet table of ``(file_path, line_no, value)``."""
    return spark.read.parquet(path).select("file_path", "line_no", "value")


def with_doc_ids(lines: DataFrame) -> DataFrame:
    """Add ``doc_id``: a bigint unique per (file_path, line_no), stable across runs.

    Files are numbered by their sorted path (a table with one row per file) and
    the id packs that number above the line number: ``file_no * 2^32 + line_no``.
    Re-running over the same files gives the same ids, and no hash collision can
    merge two documents.  A file's lines are joined in parts, so a large file is
    shared by many tasks.
    """
    files = lines.select("file_path").distinct()
    numbered = files.select(
        "file_path",
        (F.dense_rank().over(Window.orderBy("file_path")) - 1).cast("bigint").alias("file_no"),
    )
    parts = numbered.withColumn("file_part", F.explode(F.sequence(F.lit(0), F.lit(FILE_PARTS - 1))))
    in_parts = lines.withColumn("file_part", F.pmod("line_no", F.lit(FILE_PARTS)).cast("int"))
    return in_parts.join(parts, ["file_path", "file_part"]).select(
        *lines.columns,
        (F.shiftleft(F.col("file_no"), 32) + F.col("line_no")).alias("doc_id"),
    )


def write_corpus_files(lines: DataFrame, path: str, text_col: str = "value") -> None:
    """Write a corpus as UTF-8 text files, one document per line.

    Values must not contain a line feed; prepared corpora never do.  ``path`` must not exist yet.
    """
    lines.select(F.col(text_col).alias("value")).write.option(
        "lineSep", "\n"
    ).text(path)
