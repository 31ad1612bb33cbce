r"""Deletes runs of lines that already occurred earlier in the corpus.

Every line of every document starts a suffix: the lines from there to the document's
end.  The suffixes are sorted into buckets of equal beginnings by prefix doubling.  Buckets of
equal first lines come first; the bucket of a suffix together with that of the suffix one, two
or four lines on then gives the buckets for up to twice as many lines.  Suffixes that are alone
in their bucket drop out.  This stops at ``min_lines``: a bucket with two or more suffixes at
that depth is exactly an interval of the suffix array whose common prefix has at least
``min_lines`` lines, and longer prefixes would not change what is deleted.  A
common prefix of fewer lines counts if it has ``min_words`` words, because a line can be a
whole paragraph.  Blank lines alone never count, as they only set paragraphs apart.  All
members but the first are later copies, and overlapping copies join into maximal repeated runs.

"Earlier" means a smaller document id, or an earlier line of the same document.  Lines
are separated by ``\n`` and compared exactly.  Rows that repeat both id and text are the
same document and get the same result, so they never delete each other; of rows that
repeat only the id, one counts as earlier.  Null and empty texts stay as they are.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kluster.workdir import materialize, new_folder

#: Runs that are shorter by both measures are left alone: single lines such as licence notes
#: repeat legitimately.
MIN_LINES = 3
MIN_WORDS = 50

#: A document is identified by its id and its text.
DOCUMENT = ["doc_id", "text_key"]


def lines_of(text: Column) -> Column:
    return F.split(text, "\n")


def line_suffixes(documents: DataFrame) -> DataFrame:
    """One row per line: ``id, doc_id, text_key, line, words`` and its 128-bit fingerprint ``a, b``.

    Ids of one document's lines follow each other.
    """
    rows = documents.where("text != ''").select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    lines = rows.select(*DOCUMENT, F.posexplode(lines_of(F.col("text"))).alias("line", "value"))
    return lines.select(
        F.monotonically_increasing_id().alias("id"), *DOCUMENT, "line", F.regexp_count("value", F.lit(r"\S++")).alias("words"),
        F.xxhash64("value").alias("a"), F.xxhash64(F.lit(1), "value").alias("b"),
    )


def shared_buckets(suffixes: DataFrame) -> DataFrame:
    """Buckets of suffixes that agree in ``a, b``, without those of a single suffix.

    Returns ``id, doc_id, text_key, line, words, bucket``.  A bucket is named by its smallest
    member, so further steps compare names and need no fingerprints.
    """
    buckets = suffixes.groupBy("a", "b").agg(F.min("id").alias("bucket"), F.max("id").alias("other"))
    buckets = buckets.where("bucket != other").select("a", "b", "bucket")
    return suffixes.join(buckets, ["a", "b"]).select("id", *DOCUMENT, "line", "words", "bucket")


def repeated_windows(documents: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS) -> DataFrame:
    """Runs that occur twice or more: ``doc_id, text_key, line, depth, bucket``.

    A run has ``depth`` lines from ``line`` on: ``min_lines`` with a word, or fewer with ``min_words`` words.
    Runs of one depth and bucket are equal.
    """
    spark = documents.sparkSession

    def stored(df: DataFrame) -> DataFrame:
        return materialize(df, new_folder(spark, "line-suffixes"))

    def windows(suffixes: DataFrame, depth: int) -> DataFrame:
        return suffixes.select(*DOCUMENT, "line", F.lit(depth).alias("depth"), "bucket")

    def joined(first: DataFrame, rest: DataFrame, n: int) -> DataFrame:
        """Suffixes with their bucket for ``n`` lines beside the bucket of what follows these lines."""
        # the line is compared too: beyond the end of a document the ids go on with the next one
        later = rest.select(
            (F.col("id") - n).alias("id"), (F.col("line") - n).alias("line"), F.col("words").alias("more"), F.col("bucket").alias("b")
        )
        pairs = first.withColumnRenamed("bucket", "a").join(later, ["id", "line"])
        return pairs.withColumn("words", F.col("words") + F.col("more")).drop("more")

    buckets = {1: stored(shared_buckets(stored(line_suffixes(documents))))}
    for depth in range(2, min_lines + 1):
        half = 1 << (depth - 1).bit_length() - 1  # the greatest power of two below the depth
        buckets[depth] = stored(shared_buckets(stored(joined(buckets[half], buckets[depth - half], half))))
    short = [windows(buckets[depth].where(F.col("words") >= min_words), depth) for depth in range(1, min_lines)]
    return reduce(DataFrame.unionByName, short, windows(buckets[min_lines].where("words > 0"), min_lines))


def repeated_runs(documents: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS) -> DataFrame:
    """Maximal runs of lines that occurred earlier: ``doc_id, text_key, runs``.

    ``runs`` is an ordered array of ``first, last``, lines from 0 and the last exclusive.
    """
    windows = repeated_windows(documents, min_lines, min_words)
    place = F.struct(*DOCUMENT, "line")
    firsts = windows.groupBy("depth", "bucket").agg(F.min(place).alias("first_place"))
    later = windows.join(firsts, ["depth", "bucket"]).where(place > F.col("first_place"))
    # rows that repeat a document give the same lines
    later = later.groupBy(*DOCUMENT, "line").agg((F.col("line") + F.max("depth")).alias("end"))
    by_line = Window.partitionBy(*DOCUMENT).orderBy("line")
    reached = F.max("end").over(by_line.rowsBetween(Window.unboundedPreceding, -1))
    starts_run = F.coalesce(F.col("line") > reached, F.lit(True))
    numbered = later.withColumn("starts_run", starts_run.cast("int")).withColumn("run", F.sum("starts_run").over(by_line))
    runs = numbered.groupBy(*DOCUMENT, "run").agg(F.min("line").alias("first"), F.max("end").alias("last"))
    return runs.groupBy(*DOCUMENT).agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("runs"))


def without_runs(lines: Column, runs: Column) -> Column:
    """The lines between the runs, in order."""
    firsts = F.concat(runs["first"], F.array(F.size(lines)))
    lasts = F.concat(F.array(F.lit(0)), runs["last"])
    return F.flatten(F.zip_with(lasts, firsts, lambda last, first: F.slice(lines, last + 1, first - last)))


def remove_repeated_lines(documents: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS) -> DataFrame:
    """``documents`` with repeated runs deleted from ``text``, and ``n_removed_lines``."""
    runs = materialize(repeated_runs(documents, min_lines, min_words), new_folder(documents.sparkSession, "line-runs"))
    kept = [c for c in documents.columns if c != "n_removed_lines"]
    # the row travels as one column, so that no name in it can clash
    rows = documents.select(F.struct(*kept).alias("row"), F.xxhash64("text").alias("row_key"))
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("row_key") == F.col("text_key"))
    shorter = F.array_join(without_runs(lines_of(F.col("row.text")), F.col("runs")), "\n")
    text = F.when(F.col("runs").isNull(), F.col("row.text")).otherwise(shorter).alias("text")
    removed = F.coalesce(F.aggregate("runs", F.lit(0), lambda n, r: n + r["last"] - r["first"]), F.lit(0))
    columns = [text if c == "text" else F.col("row")[c].alias(c) for c in kept]
    # runs grow with the corpus: one plan for every size, which splits skewed partitions
    return rows.join(runs.hint("merge"), same, "left").select(*columns, removed.alias("n_removed_lines"))


def deduplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the runs of lines that occurred earlier in the corpus.

    Runs count from three lines or 50 words on.
    """
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(documents)
