"""Checks and profiles of the corpus before clustering.

They size the corpus, confirm files were read whole, list lines that break the
corpus rules and find repeated lines, without changing the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kluster import workdir
from kluster.functions.text import DUCKDB_SPLIT_ON_SPACE
from kluster.operators import features as feat
from kluster.operators.vectors import distinct_members, line_signatures
from kluster.sources.corpus import LINE_KEY, read_corpus_table, with_doc_ids

MIN_WORDS = 50


def _lines(spark, tables_dir):
    return read_corpus_table(spark, f"{tables_dir}/review_lines.parquet")


def corpus_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row sizing the corpus: lines, tokens, distinct words and vectors, oddities."""
    lines = with_doc_ids(_lines(spark, tables_dir))
    tok = feat.tokenize(lines)
    per_line = tok.agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("n_tokens").alias("tokens"),
        F.count(F.when(F.col("value") == "", 1)).alias("empty_lines"),
        F.count(F.when(F.array_contains("tokens", ""), 1)).alias("lines_with_empty_token"),
        F.count(F.when(F.col("value").rlike("[\\t\\r]"), 1)).alias("lines_with_control"),
        F.count(F.when(F.col("value").rlike("[^\\x00-\\x7F]"), 1)).alias("non_ascii_lines"),
        F.max("n_tokens").alias("max_tokens"),
    ).first()
    occ = feat.token_occurrences(lines, ["doc_id"])
    distinct_tokens = occ.select("token").distinct().count()
    pairs = occ.distinct().count()
    counts = feat.term_counts(lines, ["doc_id"])
    occupied = counts.select("bucket").distinct().count()
    signed = line_signatures(counts, lines.select("doc_id", "file_path", "line_no"))
    signatures = distinct_members(signed).count()
    row = (
        per_line.lines,
        per_line.tokens or 0,
        distinct_tokens,
        pairs,
        signatures,
        per_line.empty_lines,
        per_line.lines_with_empty_token,
        per_line.lines_with_control,
        per_line.non_ascii_lines,
        per_line.max_tokens or 0,
        occupied,
    )
    return spark.createDataFrame(
        [row],
        "lines bigint, tokens bigint, distinct_tokens bigint, line_token_pairs bigint, "
        "distinct_signatures bigint, empty_lines bigint, lines_with_empty_token bigint, "
        "lines_with_control bigint, non_ascii_lines bigint, max_tokens int, occupied_buckets bigint",
    )


def corpus_file_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per corpus file: lines, numbering gaps, empty lines, tokens and longest line."""
    tok = feat.tokenize(_lines(spark, tables_dir))
    g = tok.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
        F.count(F.when(F.col("value") == "", 1)).alias("empty_lines"),
        F.sum("n_tokens").alias("tokens"),
        F.max(F.length("value")).cast("int").alias("max_chars"),
    )
    return g.select(
        "file_path",
        "lines",
        "first_line",
        "last_line",
        (F.col("last_line") - F.col("first_line") + 1 - F.col("lines")).alias("missing_lines"),
        "empty_lines",
        F.col("tokens").cast("bigint").alias("tokens"),
        "max_chars",
    )


def line_problems(value: F.Column) -> F.Column:
    """Sorted names of the corpus rules a line breaks (empty array when none)."""
    words = F.regexp_count(value, F.lit("[^ ]+"))
    bad_char = value.rlike("[^\\p{L}\\p{N}_ ]") | (F.lower(value) != value)
    spacing = value.startswith(" ") | value.endswith(" ") | value.contains("  ")
    checks = [
        F.when(bad_char, F.lit("bad_char")),
        F.when(value == "", F.lit("empty")),
        F.when(words <= MIN_WORDS, F.lit("short")),
        F.when(spacing, F.lit("spacing")),
    ]
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def validate_corpus_lines(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Lines breaking the corpus rules, with every rule they break, written as a table."""
    lines = _lines(spark, tables_dir)
    out = lines.select(*LINE_KEY, line_problems(F.col("value")).alias("problems"))
    return workdir.store(out.where(F.size("problems") > 0), output_path, "line-problems")


def exact_duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line texts that occur more than once, with their count and first place."""
    lines = _lines(spark, tables_dir)
    g = lines.groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct(*LINE_KEY)).alias("first")
    )
    return g.where(F.col("copies") >= 2).select("value", "copies", "first.file_path", "first.line_no")


def document_frequency_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred tokens found in the most lines, with their IDF."""
    lines = with_doc_ids(_lines(spark, tables_dir))
    m = lines.count()
    occ = feat.token_occurrences(lines, ["doc_id"]).where(F.col("token") != "")
    df = occ.distinct().groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    top = df.orderBy(F.col("df").desc(), "token").limit(100)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("df").desc(), "token")).cast("int"))
    return ranked.select("rank", "token", "df", feat.idf_expr(F.lit(m), F.col("df")).alias("idf"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the tables as views) stating what the checks
# above return; the tests compare the Spark jobs with them.

CORPUS_FILE_STATS_SQL = (
    "SELECT file_path, count(*) AS lines, min(line_no) AS first_line, max(line_no) AS last_line, "
    "max(line_no) - min(line_no) + 1 - count(*) AS missing_lines, count(*) FILTER (WHERE value = '') AS empty_lines, "
    "sum(len(" + DUCKDB_SPLIT_ON_SPACE.replace("{col}", "value") + "))::BIGINT AS tokens, "
    "max(length(value))::INTEGER AS max_chars FROM review_lines GROUP BY file_path"
)

EXACT_DUPLICATE_LINES_SQL = (
    "SELECT value, count(*) AS copies, arg_min(file_path, (file_path, line_no)) AS file_path, "
    "arg_min(line_no, (file_path, line_no)) AS line_no FROM review_lines GROUP BY value HAVING count(*) >= 2"
)

DOCUMENT_FREQUENCY_TOP_WORDS_SQL = (
    "WITH t AS (SELECT DISTINCT file_path, line_no, unnest(" + DUCKDB_SPLIT_ON_SPACE.replace("{col}", "value")
    + ") AS token FROM review_lines), df AS (SELECT token, count(*) AS df FROM t WHERE token <> '' GROUP BY token) "
    "SELECT (row_number() OVER (ORDER BY df DESC, token))::INTEGER AS rank, token, df, "
    "ln(((SELECT count(*) FROM review_lines) + 1.0) / (df + 1.0)) AS idf FROM df ORDER BY df DESC, token LIMIT 100"
)

VALIDATE_CORPUS_LINES_SQL = (
    "SELECT file_path, line_no, problems FROM (SELECT file_path, line_no, list_filter(["
    "CASE WHEN regexp_matches(value, '[^\\pL\\pN_ ]') OR lower(value) <> value THEN 'bad_char' END, "
    "CASE WHEN value = '' THEN 'empty' END, "
    "CASE WHEN len(regexp_extract_all(value, '[^ ]+')) <= 50 THEN 'short' END, "
    "CASE WHEN value LIKE ' %' OR value LIKE '% ' OR contains(value, '  ') THEN 'spacing' END], lambda x: x IS NOT NULL) "
    "AS problems FROM review_lines) WHERE len(problems) > 0"
)
