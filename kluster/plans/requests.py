"""Run clustering jobs from a table of user requests.

Each request names a corpus path, a mode (``W``, ``T``, ``K`` or ``B``), a
number of clusters, iterations, an optional random state and an output path.
All requests are validated first, as one DataFrame expression, before any
corpus is read.  Accepted requests then run one after another; identical
parameter sets run once and their report is written to every output path that
asked for it, and runs on the same files share their vectors.  A run that fails (for example k larger than the number of
distinct vectors) is recorded and the others go on.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cache
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kluster import workdir
from kluster.operators.stats import nested_report
from kluster.operators.vectors import build_space, line_signatures
from kluster.sources.corpus import read_corpus_table, with_doc_ids
from kluster.sources.report import write_report
from kluster.sources.reviews import read_run_requests

DEFAULT_RANDOM_STATE = 42


def rejection(requests: DataFrame) -> Column:
    """The first failed check of a request, or null when it is valid."""
    mode = F.col("mode")
    k = F.col("num_clusters")
    it = F.col("iterations")
    inp = F.col("input_path")
    return (
        F.when(mode.isNull() | ~mode.isin("W", "T", "K", "B"), F.lit("mode must be exactly W, T, K or B"))
        .when(inp.isNull() | (F.trim(inp) == ""), F.lit("input_path is missing"))
        .when(F.col("output_path").isNull(), F.lit("output_path is missing"))
        .when(k.isNull() | (k < 1), F.lit("num_clusters must be at least 1"))
        .when(it.isNull() | (it < 0), F.lit("iterations must be at least 0"))
        .when((mode == "B") & (it < 1), F.lit("mode B needs at least 1 iteration"))
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """``request_id, status, effective_random_state, reason`` plus the request's fields."""
    reason = rejection(requests)
    accepted = reason.isNull()
    return requests.select(
        "*",
        F.when(accepted, F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        F.when(accepted, F.coalesce(F.col("random_state"), F.lit(DEFAULT_RANDOM_STATE)).cast("bigint")).alias(
            "effective_random_state"
        ),
        reason.alias("reason"),
    )


def corpus_for(lines: DataFrame, input_path: str) -> DataFrame:
    """Corpus lines under a requested path: one file, or every file below a folder."""
    path = input_path.strip()
    if path.endswith("/"):
        return lines.where(F.col("file_path").startswith(path))
    return lines.where((F.col("file_path") == path) | F.col("file_path").startswith(path + "/"))


class RequestInput:
    """The lines of some corpus files, and what runs on them share.  Each part is built once, when a run needs it."""

    def __init__(self, lines: DataFrame):
        from kluster.plans.clustering import word_lookup
        from kluster.plans.library_jobs import tfidf_vectors

        spark = lines.sparkSession
        self.lines = lines
        self.lookup = _once(lambda: workdir.materialize(word_lookup(lines), workdir.new_folder(spark, "request-words")))
        self.spaces = {mode: _once(lambda mode=mode: build_space(lines, mode)) for mode in ("W", "T")}
        self.vectors = _once(lambda: tfidf_vectors(lines))
        self.distinct = _once(self._count_distinct)

    def _count_distinct(self) -> int:
        weights = self.vectors().weights.select("doc_id", "bucket", F.col("weight").alias("count"))
        return line_signatures(weights, self.lines.select("doc_id")).select("signature").distinct().count()


def _once(build):
    """A function that calls ``build`` the first time only, also if several threads ask at the same time."""
    lock, built = Lock(), cache(build)

    def get():
        with lock:
            return built()

    return get


def run_one(given: RequestInput, mode: str, k: int, iterations: int, seed: int, folder: str | None = None) -> DataFrame:
    """Run one validated request and return its flat report rows.

    ``folder`` keeps the run's saved state (Lloyd rounds or the fitted model), so
    the same request on the same files resumes or reuses it.
    """
    from kluster.plans.clustering import lloyd_run
    from kluster.plans.library_jobs import library_run

    if mode in ("W", "T"):
        run = lloyd_run(given.lines, mode, k, iterations, seed, state_dir=folder, space=given.spaces[mode](), lookup=given.lookup())
        return run.report
    if k > given.distinct():
        raise ValueError(f"k={k} but only {given.distinct()} distinct vectors")
    return library_run(given.lines, mode, k, iterations, seed, model_dir=folder, prepared=given.vectors()).report


def run_requests(
    spark: SparkSession,
    requests: DataFrame,
    corpus_lines: DataFrame,
    output_root: str,
    corpus_path: str | None = None,
    parallel_runs: int = 3,
) -> DataFrame:
    """Validate, then run every accepted request, writing reports under ``output_root``.

    Returns the validation table with how each run ended: ``run_status`` ('finished' or
    'failed'), ``members`` and ``wsse`` as the report adds them up, and the ``message`` of a
    failure in full.  All are null for rejected requests.  With ``corpus_path`` (the files behind
    ``corpus_lines``) each run's state is kept in a folder keyed by those files
    and the request's parameters.  Up to ``parallel_runs`` distinct runs go at
    the same time from separate threads.
    """
    checked = validate_requests(requests)
    todo = checked.where(F.col("status") == "accepted").select(
        "request_id", "input_path", "mode", "num_clusters", "iterations", "effective_random_state", "output_path"
    ).orderBy("request_id").collect()

    files = workdir.materialize(corpus_lines.select("file_path").distinct(), workdir.new_folder(spark, "request-files"))
    # paths that lead to the same files are the same input
    paths = {r.input_path.strip() for r in todo}
    found = {path: tuple(sorted(x.file_path for x in corpus_for(files, path).collect())) for path in paths}
    inputs = {names: RequestInput(corpus_for(corpus_lines, path)) for path, names in found.items()}

    def key_of(r):
        return (found[r.input_path.strip()], r.mode, r.num_clusters, r.iterations, r.effective_random_state)

    def run(key):
        names, mode, k, iterations, seed = key
        try:
            folder = None
            if corpus_path:
                folder = workdir.run_folder(spark, "request", [corpus_path], key=list(key))
            report = run_one(inputs[names], mode, k, iterations, seed, folder)
            return workdir.materialize(report, workdir.new_folder(spark, "request-report"))
        except Exception as exc:  # recorded per request; the other runs go on
            return exc

    # identical parameter sets run once; independent runs share the cluster
    keys = list(dict.fromkeys(key_of(r) for r in todo))
    with ThreadPoolExecutor(max_workers=parallel_runs) as pool:
        done = dict(zip(keys, pool.map(run, keys)))
    totals = {
        key: tuple(report.agg(F.sum("size"), F.max("wsse")).first())
        for key, report in done.items()
        if not isinstance(report, Exception)
    }
    outcomes = []
    for r in todo:
        result = done[key_of(r)]
        if isinstance(result, Exception):
            outcomes.append((r.request_id, "failed", None, None, f"{type(result).__name__}: {result}"))
        else:
            write_report(nested_report(result), f"{output_root}/{r.output_path}")
            outcomes.append((r.request_id, "finished", *totals[key_of(r)], None))
    runs = spark.createDataFrame(outcomes, "request_id bigint, run_status string, members bigint, wsse double, message string")
    return checked.join(runs, "request_id", "left")


def stored_runs(spark: SparkSession, tables_dir: str, output_root: str | None) -> DataFrame:
    """Runs the table of requests on the corpus and stores how each ended."""
    requests = read_run_requests(spark, f"{tables_dir}/run_requests.parquet")
    lines = with_doc_ids(read_corpus_table(spark, f"{tables_dir}/review_lines.parquet"))
    out = output_root or workdir.new_folder(spark, "requests")
    result = run_requests(spark, requests, lines, out, corpus_path=f"{tables_dir}/review_lines.parquet")
    return workdir.store(result, f"{out}/run_status", "run_status")


def run_cluster_requests(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Validate the requests table, run the accepted requests on the corpus and
    write their reports; one row per request with its status.

    Reports go below ``output_root`` (by default a fresh folder), and so does the
    table ``run_status``, which tells how each run ended, with failures in full.
    """
    return stored_runs(spark, tables_dir, output_root).select("request_id", "status", "effective_random_state", "reason")


def cluster_request_outcomes(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """How the run of every accepted request ended: its members and total error, or why it failed.

    Writes what :func:`run_cluster_requests` writes.
    """
    runs = stored_runs(spark, tables_dir, output_root).where("status = 'accepted'")
    return runs.select("request_id", "run_status", "members", "wsse", "message")
