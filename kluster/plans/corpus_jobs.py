"""Jobs over the prepared corpus table ``review_lines`` (one document per line).

Every function takes a session and the folder holding the tables and returns a
DataFrame.  Lloyd jobs use the standard parameters of the clustering reports:
k=5, 20 iterations, seed 42, 2^20 hash buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kluster import workdir
from kluster.functions.text import (
    DUCKDB_CLEAN_ASCII,
    DUCKDB_SPLIT_ON_SPACE,
    DUCKDB_TOKEN_BUCKETS,
    NUM_FEATURES,
    clean_text,
    word_count,
)
from kluster.operators import features as feat
from kluster.operators import lloyd as ll
from kluster.operators import stats
from kluster.operators.vectors import VectorSpace, build_space, distinct_members, line_signatures
from kluster.plans.clustering import ClusterRun, line_assignments, lloyd_run, save_report
from kluster.sources.corpus import LINE_KEY, read_corpus_table, with_doc_ids
from kluster.sources.report import read_report, write_report

K = 5
ITERATIONS = 20
SEED = 42


def corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus lines with doc ids: ``file_path, line_no, value, doc_id``."""
    return with_doc_ids(read_corpus_table(spark, f"{tables_dir}/review_lines.parquet"))


# ---------------------------------------------------------------------------
# reading, tokens and features


def read_corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every corpus line unchanged, with a doc id stable across reruns."""
    return corpus(spark, tables_dir).select("file_path", "line_no", "value", "doc_id")


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each line, split on single spaces as the clustering jobs do."""
    lines = read_corpus_table(spark, f"{tables_dir}/review_lines.parquet")
    return feat.tokenize(lines).select("file_path", "line_no", "tokens", "n_tokens")


def term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashed word counts: one row per line and non-empty bucket."""
    lines = read_corpus_table(spark, f"{tables_dir}/review_lines.parquet")
    return feat.term_counts(lines, LINE_KEY).select("file_path", "line_no", "bucket", "count")


def _counts_and_m(spark, tables_dir):
    lines = read_corpus_table(spark, f"{tables_dir}/review_lines.parquet")
    counts = feat.term_counts(lines, LINE_KEY)
    m = lines.count()
    return counts, m


def fit_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document frequency and IDF of every occupied bucket over all lines."""
    counts, m = _counts_and_m(spark, tables_dir)
    return feat.fit_idf(counts, m)


def tfidf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF vector of every line: count times IDF, zero weights left out."""
    counts, m = _counts_and_m(spark, tables_dir)
    idf = feat.fit_idf(counts, m)
    return feat.tfidf(counts, idf).select("file_path", "line_no", "bucket", "weight")


def term_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readable word behind each occupied bucket."""
    lines = read_corpus_table(spark, f"{tables_dir}/review_lines.parquet")
    return feat.term_lookup(feat.bucket_words(lines))


def bucket_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buckets shared by two or more distinct words."""
    lines = read_corpus_table(spark, f"{tables_dir}/review_lines.parquet")
    return feat.bucket_collisions(feat.bucket_words(lines))


def compact_feature_space(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense renumbering of the occupied buckets (``bucket, idx, df``)."""
    lines = read_corpus_table(spark, f"{tables_dir}/review_lines.parquet")
    return feat.compact_feature_space(feat.term_counts(lines, LINE_KEY))


def filter_min_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with more than 50 words after cleaning."""
    lines = read_corpus_table(spark, f"{tables_dir}/review_lines.parquet")
    n = word_count(clean_text("value"))
    return lines.select("file_path", "line_no", n.alias("n_words")).where(F.col("n_words") > 50)


# ---------------------------------------------------------------------------
# members, seeds and one step of Lloyd


def distinct_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines collapsed by equal count vector, with line count and first line."""
    lines = corpus(spark, tables_dir)
    counts = feat.term_counts(lines, ["doc_id"])
    signed = line_signatures(counts, lines.select("doc_id", "file_path", "line_no"))
    return distinct_members(signed).select("signature", "lines", "file_path", "line_no")


def _space(spark, tables_dir, mode="W"):
    return build_space(corpus(spark, tables_dir), mode, NUM_FEATURES)


def init_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The k=5 seed vectors for seed 42, in seed order."""
    space = _space(spark, tables_dir)
    return ll.init_centroids(space, K, SEED).select("cluster", "signature", "file_path", "line_no")


def _seeded(spark, tables_dir):
    space = _space(spark, tables_dir)
    seeds = ll.seed_centroids(space, ll.init_centroids(space, K, SEED))
    return space, seeds


def centroid_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance from every line to every seed centroid."""
    space, seeds = _seeded(spark, tables_dir)
    per_member = ll.distances(space, seeds, K)
    dists = F.explode(
        F.array(*[F.struct(F.lit(c).alias("cluster"), F.col(f"sq{c}").alias("sq_dist")) for c in range(K)])
    )
    long = per_member.select("member", dists.alias("d")).select("member", "d.cluster", "d.sq_dist")
    return space.docs.join(long, "member").select(
        "file_path", "line_no", "cluster", "sq_dist", F.sqrt("sq_dist").alias("dist")
    )


def assign_nearest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest seed centroid of every line (ties to the lower cluster)."""
    space, seeds = _seeded(spark, tables_dir)
    return line_assignments(space, ll.assign(space, seeds, K)).select("file_path", "line_no", "cluster", "sq_dist")


def update_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centroids after one update from the seed assignment."""
    space, seeds = _seeded(spark, tables_dir)
    return ll.update_centroids(space, seeds, K).where(F.col("value") != 0)


# ---------------------------------------------------------------------------
# full runs


def run_state(spark: SparkSession, tables_dir: str, mode: str, k: int = K, distinct: bool = True, seed: int = SEED) -> str:
    """Saved-state folder of a Lloyd run on this corpus with these parameters."""
    return workdir.run_folder(
        spark,
        "lloyd",
        [f"{tables_dir}/review_lines.parquet"],
        mode=mode,
        k=k,
        iterations=ITERATIONS,
        seed=seed,
        distinct=distinct,
        features=NUM_FEATURES,
    )


def keyed_run(spark: SparkSession, tables_dir: str, mode: str, distinct: bool = True, trace: bool = False) -> ClusterRun:
    """Lloyd run on the corpus whose rounds are saved under :func:`run_state`."""
    state = None if trace else run_state(spark, tables_dir, mode, K, distinct)
    return lloyd_run(corpus(spark, tables_dir), mode, K, ITERATIONS, SEED, distinct, state_dir=state, trace=trace)


def several_runs(spark: SparkSession, tables_dir: str, space: VectorSpace, starts: list[tuple[int, int]]) -> ll.LloydResult:
    """Mode W runs from several starts ``(k, seed)`` together, with clusters numbered one run after another."""
    files = [f"{tables_dir}/review_lines.parquet"]
    state = workdir.run_folder(spark, "lloyd-runs", files, starts=starts, iterations=ITERATIONS, features=NUM_FEATURES)
    ks = [k for k, _ in starts]
    return ll.lloyd(space, sum(ks), ITERATIONS, state_dir=state, initial=ll.start_centroids(space, starts), runs=ks)


def mode_w_run(spark: SparkSession, tables_dir: str, distinct: bool = True, trace: bool = False) -> ClusterRun:
    return keyed_run(spark, tables_dir, "W", distinct, trace)


def mode_w_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported mode W centroids, ``cluster, bucket, value``; the corpus is read only if the run isn't saved yet."""
    saved = ll.saved_centroids(spark, run_state(spark, tables_dir, "W"), K, ITERATIONS)
    return mode_w_run(spark, tables_dir).lloyd.centroids if saved is None else saved


def cluster_wordcount_lloyd(
    spark: SparkSession, tables_dir: str, report_path: str | None = None, assignments_path: str | None = None
) -> DataFrame:
    """Mode W report rows: Lloyd k-means on word counts, identical vectors once.

    Also writes the JSON report and every line's cluster, by default to fresh folders.
    """
    run = mode_w_run(spark, tables_dir)
    workdir.store(run.assignments, assignments_path, "assignments")
    return save_report(run.report, report_path)


def cluster_wordcount_lloyd_all_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mode W report rows where every line counts, repeats included."""
    return mode_w_run(spark, tables_dir, distinct=False).report


def cluster_tfidf_lloyd(spark: SparkSession, tables_dir: str, report_path: str | None = None) -> DataFrame:
    """Mode T report rows, also written as JSON: Lloyd k-means on TF-IDF weights."""
    return save_report(keyed_run(spark, tables_dir, "T").report, report_path)


def cluster_tfidf_lloyd_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final mode T cluster of every line with its squared distance."""
    run = keyed_run(spark, tables_dir, "T")
    return run.assignments.select("file_path", "line_no", "cluster", "sq_dist")


def lloyd_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final mode W cluster of every line with its squared distance."""
    return mode_w_run(spark, tables_dir).assignments.select("file_path", "line_no", "cluster", "sq_dist")


def lloyd_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported mode W centroids as non-zero bucket values."""
    return mode_w_centroids(spark, tables_dir).where(F.col("value") != 0).select("cluster", "bucket", "value")


def lloyd_round_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-round error, members moved and empty clusters of the mode W run."""
    run = mode_w_run(spark, tables_dir, trace=True)
    return spark.createDataFrame(
        [(t["round"], t["wsse"], t["moved"], t["empty_clusters"]) for t in run.lloyd.trace],
        "round int, wsse double, moved bigint, empty_clusters int",
    )


def lloyd_tfidf_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported mode T centroids as non-zero bucket weights."""
    run = keyed_run(spark, tables_dir, "T")
    return run.lloyd.centroids.where(F.col("value") != 0).select("cluster", "bucket", "value")


def lloyd_tfidf_round_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-round error, members moved and empty clusters of the mode T run."""
    run = keyed_run(spark, tables_dir, "T", trace=True)
    return spark.createDataFrame(
        [(t["round"], t["wsse"], t["moved"], t["empty_clusters"]) for t in run.lloyd.trace],
        "round int, wsse double, moved bigint, empty_clusters int",
    )


def _member_stats(run: ClusterRun) -> DataFrame:
    a = run.lloyd.assignments
    agg = a.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("members"),
        F.sum("lines").alias("lines"),
        F.sum("sq_dist").alias("error"),
        F.sum(F.col("lines") * F.col("sq_dist")).alias("error_all_lines"),
    )
    ids = stats.cluster_ids(a.sparkSession, K)
    return ids.join(F.broadcast(agg), "cluster", "left").select(
        "cluster",
        F.coalesce("members", F.lit(0)).cast("bigint").alias("members"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("error", F.lit(0.0)).alias("error"),
        F.coalesce("error_all_lines", F.lit(0.0)).alias("error_all_lines"),
    )


def cluster_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct members and lines per mode W cluster, empty clusters included."""
    return _member_stats(mode_w_run(spark, tables_dir)).select("cluster", "members", "lines")


def cluster_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Squared error per mode W cluster, over distinct members and over all lines."""
    return _member_stats(mode_w_run(spark, tables_dir)).select("cluster", "error", "error_all_lines")


def total_wsse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total squared error of the mode W run, over members and over all lines."""
    s = _member_stats(mode_w_run(spark, tables_dir))
    return s.agg(F.sum("error").alias("wsse"), F.sum("error_all_lines").alias("wsse_all_lines"))


def cluster_feature_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed TF-IDF vector of each mode W cluster's lines."""
    lines = corpus(spark, tables_dir)
    run = mode_w_run(spark, tables_dir)
    counts = feat.term_counts(lines, ["doc_id"])
    m = lines.count()
    weights = feat.tfidf(counts, feat.fit_idf(counts, m))
    labelled = weights.join(run.assignments.select("doc_id", "cluster"), "doc_id")
    return labelled.groupBy("cluster", "bucket").agg(
        F.sum("weight").alias("weight_sum"), F.count(F.lit(1)).alias("lines")
    ).where(F.col("weight_sum") != 0)


def top_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten largest distinct centroid weights per mode W cluster."""
    return stats.top_features(mode_w_centroids(spark, tables_dir))


def top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top words per mode W cluster in rank order."""
    run = mode_w_run(spark, tables_dir)
    return stats.top_terms(stats.top_features(run.lloyd.centroids), run.lookup, K)


def cluster_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nested mode W report as one row."""
    return stats.nested_report(mode_w_run(spark, tables_dir).report)


def report_json_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the mode W report as JSON, read it back and flatten it."""
    report = stats.nested_report(mode_w_run(spark, tables_dir).report)
    path = workdir.new_folder(spark, "report") + "/report.json"
    write_report(report, path)
    back = read_report(spark, path)
    return back.select("algorithm", "WSSE", F.explode("clusters").alias("c")).select(
        "algorithm", "WSSE", "c.id", "c.size", "c.error", "c.terms"
    )


#: completed rounds before the simulated stop in :func:`resume_lloyd_after_stop`
STOP_AFTER_ROUND = 3


def resume_lloyd_after_stop(spark: SparkSession, tables_dir: str, report_path: str | None = None) -> DataFrame:
    """Stop a mode W run after a few rounds, restart it, finish it and write its report.

    The first call computes only ``STOP_AFTER_ROUND`` rounds and returns without
    a report; the second call with the same state folder resumes from the last
    saved round, so no round is applied twice or skipped.
    """
    lines = corpus(spark, tables_dir)
    state = workdir.new_folder(spark, "lloyd-resume")
    stopped = lloyd_run(lines, "W", K, ITERATIONS, SEED, state_dir=state, round_budget=STOP_AFTER_ROUND)
    if stopped.report is not None and stopped.lloyd.rounds > STOP_AFTER_ROUND:
        raise RuntimeError("the stopped run went past its round budget")
    return save_report(lloyd_run(lines, "W", K, ITERATIONS, SEED, state_dir=state).report, report_path)


ELBOW_CLUSTERS = range(2, 11)


def elbow_wsse_by_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mode W total error for k = 2..10, all runs in one pass over the vectors a round."""
    schema = "k int, wsse double, empty_clusters int"
    space = build_space(corpus(spark, tables_dir), "W", NUM_FEATURES)
    most = space.member_count()
    ks = [k for k in ELBOW_CLUSTERS if k <= most]
    if not ks:
        return spark.createDataFrame([], schema)
    result = several_runs(spark, tables_dir, space, [(k, SEED) for k in ks])
    run_of = [run for run, k in enumerate(ks) for _ in range(k)]
    errors: list[list[float]] = [[] for _ in ks]
    for row in result.stats.collect():  # one row per cluster with members
        errors[run_of[row.cluster]].append(row.error)
    return spark.createDataFrame([(k, float(sum(e)), k - len(e)) for k, e in zip(ks, errors)], schema)


def nearest_lines_to_centroid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three lines closest to each mode W centroid, with their text."""
    lines = corpus(spark, tables_dir)
    run = mode_w_run(spark, tables_dir)
    order = Window.partitionBy("cluster").orderBy("sq_dist", "file_path", "line_no")
    ranked = run.assignments.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= 3)
    return ranked.join(lines.select("doc_id", "value"), "doc_id").select(
        "cluster", "rank", "file_path", "line_no", "sq_dist", "value"
    )


def cluster_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty lines farthest from their mode W centroid."""
    lines = corpus(spark, tables_dir)
    run = mode_w_run(spark, tables_dir)
    top = run.assignments.orderBy(F.col("sq_dist").desc(), "file_path", "line_no").limit(20)
    order = Window.orderBy(F.col("sq_dist").desc(), "file_path", "line_no")
    ranked = top.withColumn("rank", F.row_number().over(order).cast("int"))
    tokens = feat.tokenize(lines).select("doc_id", "n_tokens")
    return ranked.join(tokens, "doc_id").select("rank", "file_path", "line_no", "cluster", "sq_dist", "n_tokens")



# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the tables as views) stating what the feature
# queries above return; the tests compare the Spark jobs with them.

_TOKENS_SQL = (
    "WITH line_tokens AS (SELECT file_path, line_no, unnest("
    + DUCKDB_SPLIT_ON_SPACE.replace("{col}", "value")
    + ") AS token FROM review_lines), toks AS (SELECT DISTINCT token FROM line_tokens), "
    "buckets AS (" + DUCKDB_TOKEN_BUCKETS + "), "
    "counts AS (SELECT file_path, line_no, bucket, count(*) AS count FROM line_tokens JOIN buckets USING (token) "
    "GROUP BY file_path, line_no, bucket), "
    "m AS (SELECT count(*) AS m FROM review_lines), "
    "idf AS (SELECT bucket, count(*) AS df, ln((m.m + 1.0) / (count(*) + 1.0)) AS idf FROM counts, m GROUP BY bucket, m.m) "
)

TOKENIZE_LINES_SQL = (
    "SELECT file_path, line_no, " + DUCKDB_SPLIT_ON_SPACE.replace("{col}", "value") + " AS tokens, "
    "len(" + DUCKDB_SPLIT_ON_SPACE.replace("{col}", "value") + ") AS n_tokens FROM review_lines"
)

TERM_COUNTS_SQL = _TOKENS_SQL + "SELECT file_path, line_no, bucket, count FROM counts"

FIT_IDF_SQL = _TOKENS_SQL + "SELECT bucket, df, idf FROM idf"

TFIDF_WEIGHTS_SQL = (
    _TOKENS_SQL + "SELECT file_path, line_no, bucket, count * idf AS weight FROM counts JOIN idf USING (bucket) WHERE idf <> 0"
)

TERM_LOOKUP_SQL = (
    _TOKENS_SQL + ", occ AS (SELECT token, bucket, count(*) AS occurrences FROM line_tokens JOIN buckets USING (token) "
    "GROUP BY token, bucket) "
    "SELECT bucket, arg_min(token, (-occurrences, token)) AS term, max(occurrences) AS occurrences, "
    "count(*)::INTEGER AS words FROM occ GROUP BY bucket"
)

BUCKET_COLLISIONS_SQL = (
    _TOKENS_SQL + ", occ AS (SELECT token, bucket, count(*) AS occurrences FROM line_tokens JOIN buckets USING (token) "
    "GROUP BY token, bucket) "
    "SELECT bucket, count(*)::INTEGER AS n_words, list(token ORDER BY occurrences DESC, token) AS words, "
    "sum(occurrences)::BIGINT AS occurrences FROM occ GROUP BY bucket HAVING count(*) >= 2"
)

COMPACT_FEATURE_SPACE_SQL = (
    _TOKENS_SQL + "SELECT bucket, (row_number() OVER (ORDER BY bucket) - 1)::INTEGER AS idx, df FROM idf"
)

DISTINCT_VECTORS_SQL = (
    _TOKENS_SQL + ", sig AS (SELECT l.file_path, l.line_no, "
    "coalesce(string_agg(c.bucket || ':' || c.count, ',' ORDER BY c.bucket), '') AS signature "
    "FROM review_lines l LEFT JOIN counts c ON l.file_path = c.file_path AND l.line_no = c.line_no "
    "GROUP BY l.file_path, l.line_no) "
    "SELECT signature, count(*) AS lines, arg_min(file_path, (file_path, line_no)) AS file_path, "
    "arg_min(line_no, (file_path, line_no)) AS line_no FROM sig GROUP BY signature"
)

INIT_CENTROIDS_SQL = (
    "WITH d AS (" + DISTINCT_VECTORS_SQL + ") "
    "SELECT (row_number() OVER (ORDER BY md5('42:' || signature)) - 1)::INTEGER AS cluster, signature, file_path, line_no "
    "FROM d ORDER BY md5('42:' || signature) LIMIT 5"
)

FILTER_MIN_WORDS_SQL = (
    "SELECT file_path, line_no, n_words FROM (SELECT file_path, line_no, "
    "CASE WHEN " + DUCKDB_CLEAN_ASCII.replace("{col}", "value") + " = '' THEN 0 ELSE len(string_split("
    + DUCKDB_CLEAN_ASCII.replace("{col}", "value") + ", ' ')) END::INTEGER AS n_words FROM review_lines) WHERE n_words > 50"
)
