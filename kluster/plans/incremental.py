"""Document frequencies kept current as corpus files arrive.

The store is a folder of versions.  Each version holds ``df`` (``bucket, df``)
and ``files`` (``file_path, lines``), the files already counted.  Adding a file
counts only that file's lines, merges its per-bucket counts into the stored
table and writes the next version; the store never rescans old files.  A
version becomes visible only once both of its tables are complete, so a stop
in the middle leaves the previous version in force.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kluster import workdir
from kluster.functions.text import NUM_FEATURES
from kluster.operators import features as feat
from kluster.sources.corpus import read_corpus_table


def _versions(spark: SparkSession, store: str) -> list[int]:
    out = []
    for name in workdir.list_names(spark, store):
        if name.startswith("v=") and workdir.exists(spark, f"{store}/{name}/COMPLETE"):
            out.append(int(name[2:]))
    return sorted(out)


def latest(spark: SparkSession, store: str) -> tuple[DataFrame, DataFrame, int]:
    """``(df table, files table, version)`` of the newest complete version."""
    versions = _versions(spark, store)
    if not versions:
        empty_df = spark.createDataFrame([], "bucket int, df bigint")
        empty_files = spark.createDataFrame([], "file_path string, lines bigint")
        return empty_df, empty_files, 0
    v = versions[-1]
    base = f"{store}/v={v:06d}"
    return spark.read.parquet(f"{base}/df"), spark.read.parquet(f"{base}/files"), v


def add_file(spark: SparkSession, store: str, file_path: str, lines: DataFrame, num_features: int = NUM_FEATURES) -> bool:
    """Merge one corpus file's document frequencies into the store.

    ``lines`` holds that file's lines (``file_path, line_no, value``).  Returns
    False, changing nothing, when the file was added before.
    """
    df_old, files_old, v = latest(spark, store)
    if files_old.where(F.col("file_path") == file_path).limit(1).count() > 0:
        return False
    counts = feat.term_counts(lines, ["file_path", "line_no"], "value", num_features)
    df_new = counts.groupBy("bucket").agg(F.count(F.lit(1)).alias("df"))
    merged = df_old.unionByName(df_new).groupBy("bucket").agg(F.sum("df").cast("bigint").alias("df"))
    n_lines = lines.count()
    files = files_old.unionByName(spark.createDataFrame([(file_path, n_lines)], "file_path string, lines bigint"))
    base = f"{store}/v={v + 1:06d}"
    merged.write.mode("overwrite").parquet(f"{base}/df")
    files.write.mode("overwrite").parquet(f"{base}/files")
    workdir.write_text(spark, f"{base}/COMPLETE", "")
    return True


def idf_table(spark: SparkSession, store: str) -> DataFrame:
    """``bucket, df, idf, m`` from the newest version; m is the total line count."""
    df, files, _ = latest(spark, store)
    m = files.agg(F.sum("lines")).first()[0] or 0
    return df.select("bucket", "df", feat.idf_expr(F.lit(m), F.col("df")).alias("idf"), F.lit(m).cast("bigint").alias("m"))


def update_idf_with_new_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed the corpus files to a new store one at a time, newest path first, then
    offer the first file again (which changes nothing), and return the final IDF table."""
    lines = read_corpus_table(spark, f"{tables_dir}/review_lines.parquet")
    paths = [r.file_path for r in lines.select("file_path").distinct().orderBy(F.col("file_path").desc()).collect()]
    store = workdir.new_folder(spark, "idf-store")
    for p in paths:
        add_file(spark, store, p, lines.where(F.col("file_path") == p))
    if paths:
        add_file(spark, store, paths[0], lines.where(F.col("file_path") == paths[0]))
    return idf_table(spark, store)
