"""End-to-end clustering runs over a corpus DataFrame.

Four modes, chosen per run with ``<corpus> <mode> <k> <iterations>``:

* ``W``: Lloyd k-means on hashed word counts
* ``T``: Lloyd k-means on hashed TF-IDF weights
* ``K``: library k-means (k-means|| start) on TF-IDF
* ``B``: library bisecting k-means on TF-IDF

Arguments are validated before any input is read.  A run returns its flat
report rows and per-document assignments, and can write the JSON report and
the assignments table to caller-chosen paths.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from kluster import workdir
from kluster.functions.text import NUM_FEATURES
from kluster.operators import features as feat
from kluster.operators import stats
from kluster.operators.lloyd import LloydResult, lloyd
from kluster.operators.vectors import VectorSpace, build_space
from kluster.sources.report import write_report

MODES = ("W", "T", "K", "B")
ALGORITHM_NAMES = {"W": "K-Means", "T": "K-Means", "K": "K-Means", "B": "Bisecting K-Means"}


def validate_arguments(mode, k, iterations) -> None:
    """Raise ``ValueError`` unless mode, k and iterations describe a runnable job."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {', '.join(MODES)}, not {mode!r}")
    if k is None or int(k) < 1:
        raise ValueError("the number of clusters must be at least 1")
    if iterations is None or int(iterations) < 0:
        raise ValueError("iterations must be at least 0")
    if mode == "B" and int(iterations) < 1:
        raise ValueError("bisecting k-means needs at least 1 iteration")


@dataclass
class ClusterRun:
    """Result of a clustering run."""

    report: DataFrame  # algorithm, cluster_id, size, error, wsse, terms
    assignments: DataFrame  # doc_id, file_path, line_no, cluster, sq_dist
    space: VectorSpace | None = None
    lloyd: LloydResult | None = None
    lookup: DataFrame | None = None
    model: object | None = None


def save_report(report: DataFrame, path: str | None = None) -> DataFrame:
    """Write report rows as one JSON report to ``path`` (or a fresh folder) and return the rows."""
    folder = workdir.new_folder(report.sparkSession, "report")
    rows = workdir.materialize(report, f"{folder}/rows")
    write_report(stats.nested_report(rows), path or f"{folder}/report.json")
    return rows


def word_lookup(lines: DataFrame, num_features: int = NUM_FEATURES, text_col: str = "value") -> DataFrame:
    """Bucket-to-word table of a corpus (``bucket, term, occurrences, words``)."""
    return feat.term_lookup(feat.bucket_words(lines, text_col, num_features))


def line_assignments(space: VectorSpace, member_assign: DataFrame) -> DataFrame:
    """Spread member assignments to every line: ``doc_id, file_path, line_no, cluster, sq_dist``."""
    return space.docs.join(member_assign.select("member", "cluster", "sq_dist"), "member").select(
        "doc_id", "file_path", "line_no", "cluster", "sq_dist"
    )


def lloyd_run(
    lines: DataFrame,
    mode: str,
    k: int,
    iterations: int,
    seed: int = 42,
    distinct: bool = True,
    num_features: int = NUM_FEATURES,
    state_dir: str | None = None,
    round_budget: int | None = None,
    trace: bool = False,
    text_col: str = "value",
    initial: DataFrame | None = None,
    space: VectorSpace | None = None,
    lookup: DataFrame | None = None,
) -> ClusterRun:
    """Lloyd k-means in mode ``W`` or ``T`` with the report ranked from the centroids.

    ``lines`` has ``doc_id, file_path, line_no`` and the text column.  With
    ``distinct=True`` identical vectors count once in sizes, errors and means.
    ``initial`` gives explicit starting centroids (``cluster, bucket, value``).
    Runs on the same lines can share their ``space`` and word ``lookup``.
    """
    validate_arguments(mode, k, iterations)
    if mode not in ("W", "T"):
        raise ValueError("Lloyd runs take mode W or T")
    if space is None:
        space = build_space(lines, mode, num_features, text_col=text_col)
    result = lloyd(
        space, k, iterations, seed, distinct, state_dir, initial=initial, round_budget=round_budget, trace=trace
    )
    if lookup is None:
        lookup = word_lookup(lines, num_features, text_col)
    if not result.complete:
        return ClusterRun(None, None, space, result, lookup)
    sizes = stats.fill_clusters(result.stats, k)
    top = stats.top_features(result.centroids)
    terms = stats.top_terms(top, lookup, k)
    report = stats.report_rows(ALGORITHM_NAMES[mode], sizes, terms)
    return ClusterRun(report, line_assignments(space, result.assignments), space, result, lookup)
