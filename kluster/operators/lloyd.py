"""Lloyd k-means over distributed long-form vectors.

Semantics:

* Members are the distinct vectors of a :class:`~kluster.operators.vectors.VectorSpace`,
  each weighted 1 (identical vectors count once) or by its line count.
* Seeds are the first k distinct signatures ordered by the MD5 hex digest of
  ``"<seed>:<signature>"``: reproducible, and independent of row order and ids.
* Round 0 assigns every member to its nearest seed.  Each of the ``iterations``
  rounds then sets every centroid with members to their weighted mean (a
  centroid without members keeps its value) and reassigns.  The reported
  centroids are the ones used by the last assignment.
* Nearest means the smallest squared Euclidean distance rounded to 6 decimals,
  ties to the lower cluster number.

Each round is one pass over the packed members (:mod:`~kluster.operators.packed`).  A task scores
its members against all centroids and returns its part of the new sums, so the shuffle is bounded
by ``k x buckets`` per batch.  The centroids of a run, at most k values per occupied bucket, are
sent to every task.  The sums are written as parquet in a state folder after every round; that
cuts lineage, survives lost executors, and lets a stopped run resume from its last completed round.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kluster import workdir
from kluster.functions.text import NUM_FEATURES, bucket, split_on_space
from kluster.operators.packed import (
    ARRAYS,
    NEAREST,
    ROUND_DIGITS,
    SUMS,
    Centroid,
    Scorer,
    cluster_sums,
    nearest_rows,
    nearest_to_tokens,
    squeezed,
    unsqueezed,
)
from kluster.operators.vectors import MARKER_BUCKET, VectorSpace, unpacked, wide_table_columns

#: Clusters whose values a task lays out at a time at most.  More are scored in blocks.
CLUSTERS_IN_BLOCK = 25


# ---------------------------------------------------------------------------
# seeds


def seed_order(members: DataFrame, seed: int) -> DataFrame:
    """Members with their seed ordering key ``md5("<seed>:<signature>")``."""
    key = F.md5(F.concat(F.lit(f"{int(seed)}:"), F.col("signature")))
    return members.withColumn("seed_key", key)


def init_centroids(space: VectorSpace, k: int, seed: int = 42) -> DataFrame:
    """The k seed members: ``cluster, member, signature, file_path, line_no``.

    Only the first k keys are kept (a bounded top-k, not a full sort).  Raises
    ``ValueError`` when there are fewer than k distinct vectors.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    distinct = space.member_count()
    if distinct < k:
        raise ValueError(f"k={k} but only {distinct} distinct vectors")
    top = seed_order(space.members, seed).orderBy("seed_key").limit(k)
    number = F.row_number().over(Window.orderBy("seed_key")) - 1  # over these k rows only
    seeds = top.select(number.alias("cluster"), "member", "signature", "file_path", "line_no")
    return workdir.materialize(seeds, workdir.new_folder(space.members.sparkSession, "seeds"))


def seed_centroids(space: VectorSpace, seeds: DataFrame) -> DataFrame:
    """Centroid table ``cluster, bucket, value`` of the seed members' vectors."""
    chosen = space.packed.join(F.broadcast(seeds.select("cluster", "member")), "member")
    entries = unpacked(chosen.drop("member").withColumnRenamed("cluster", "member"))
    return entries.where(F.col("bucket") != MARKER_BUCKET).select(F.col("member").alias("cluster"), "bucket", F.col("val").alias("value"))


def start_centroids(space: VectorSpace, starts: Sequence[tuple[int, int]]) -> DataFrame:
    """Starting centroids of several runs ``(k, seed)``, their clusters numbered one run after another.

    Each run has the seeds that :func:`init_centroids` picks for it.  For :func:`lloyd` with ``runs``.
    """
    spark, most = space.members.sparkSession, {}
    for k, seed in starts:
        most[seed] = max(k, most.get(seed, 1))
    place = F.row_number().over(Window.orderBy("seed_key")) - 1  # over the few rows of one seed only
    tops = [seed_order(space.members, seed).orderBy("seed_key").limit(k).select(F.lit(seed).alias("seed"), place.alias("place"), "member") for seed, k in most.items()]
    first = np.cumsum([0, *(k for k, _ in starts)])
    numbers = [(seed, c, int(first[run]) + c) for run, (k, seed) in enumerate(starts) for c in range(k)]
    numbers = spark.createDataFrame(numbers, "seed int, place int, cluster int")
    seeds = reduce(DataFrame.unionByName, tops).join(F.broadcast(numbers), ["seed", "place"]).select("cluster", "member")
    seeds = workdir.materialize(seeds, workdir.new_folder(spark, "seeds"))
    if seeds.count() < first[-1]:
        raise ValueError(f"k={max(most.values())} but only {space.member_count()} distinct vectors")
    return seed_centroids(space, seeds)


# ---------------------------------------------------------------------------
# one assignment
#
# Centroids reach the SQL scorers as a *wide* table: one row per bucket with columns
# ``S0..S{k-1}`` holding each centroid's value times its size, plus one row for
# the marker bucket whose ``S`` columns hold the sizes and whose ``Q`` columns
# hold the sums of squared ``S`` values.  A round's saved state (member count
# sums) turns into this table without any division, and explicit centroids are
# the special case of size 1.


def _wide_from_sums(sums: DataFrame, k: int) -> DataFrame:
    """Wide table from sums rows ``cluster, bucket, s, idf`` (marker rows carry sizes)."""
    is_marker = F.col("bucket") == MARKER_BUCKET
    scaled = F.col("idf") * F.col("s")
    per_bucket = sums.where(~is_marker).groupBy("bucket").agg(
        *[F.max(F.when(F.col("cluster") == c, scaled)).alias(f"S{c}") for c in range(k)]
    )
    per_bucket = per_bucket.select(
        "bucket", *[f"S{c}" for c in range(k)], *[F.lit(None).cast("double").alias(f"Q{c}") for c in range(k)]
    )
    marker = sums.agg(
        *[F.max(F.when(is_marker & (F.col("cluster") == c), F.col("s"))).alias(f"S{c}") for c in range(k)],
        *[
            F.coalesce(F.sum(F.when(~is_marker & (F.col("cluster") == c), scaled * scaled)), F.lit(0.0)).alias(f"Q{c}")
            for c in range(k)
        ],
    ).select(F.lit(MARKER_BUCKET).alias("bucket"), *[f"S{c}" for c in range(k)], *[f"Q{c}" for c in range(k)])
    return per_bucket.unionByName(marker)


def sums_from_centroids(centroids: DataFrame, k: int) -> DataFrame:
    """Explicit centroids ``cluster, bucket, value`` as sums rows of size 1."""
    spark = centroids.sparkSession
    rows = centroids.select(
        "cluster",
        "bucket",
        F.col("value").cast("double").alias("s"),
        F.lit(1.0).alias("idf"),
        F.lit(None).cast("double").alias("err"),
    )
    markers = spark.range(k).select(
        F.col("id").cast("int").alias("cluster"),
        F.lit(MARKER_BUCKET).alias("bucket"),
        F.lit(1.0).alias("s"),
        F.lit(1.0).alias("idf"),
        F.lit(None).cast("double").alias("err"),
    )
    return rows.unionByName(markers)


def centroids_from_sums(sums: DataFrame) -> DataFrame:
    """Centroid values ``cluster, bucket, value = idf * s / size`` from sums rows."""
    is_marker = F.col("bucket") == MARKER_BUCKET
    sizes = sums.where(is_marker).select("cluster", F.col("s").alias("size"))
    means = sums.where(~is_marker).join(F.broadcast(sizes), "cluster")
    return means.select("cluster", "bucket", (F.col("idf") * F.col("s") / F.col("size")).alias("value"))


def _nearest(sq: list[F.Column]) -> F.Column:
    """struct(rounded, cluster, sq_dist) of the smallest rounded distance, ties low."""
    cands = [
        F.struct(F.round(d, ROUND_DIGITS).alias("r"), F.lit(c).alias("cluster"), d.alias("sq_dist"))
        for c, d in enumerate(sq)
    ]
    return cands[0] if len(cands) == 1 else F.least(*cands)


def _distances(x2: F.Column, dots: list[F.Column], sizes: list[F.Column], norms: list[F.Column]) -> list[F.Column]:
    """Squared distances ``x.x + q / size^2 - 2 (x.S) / size`` for each centroid."""
    return [
        F.greatest(x2 + q / (n * n) - 2.0 * d / n, F.lit(0.0)) for d, n, q in zip(dots, sizes, norms)
    ]


def _weight_sql(distinct: bool) -> str:
    return "CAST(1 AS BIGINT)" if distinct else "CAST(f.lines AS BIGINT)"


def _scored_sql(features: str, wide: str, k: int, distinct: bool, broadcast: bool) -> str:
    """SQL scoring every member feature row against the centroids of a wide table.

    Adds ``w`` (member weight), ``sq0..`` (squared distance to each centroid),
    ``cluster`` and ``sq_dist``.  The window is per member.  The
    member's marker row picks up the sizes and squared norms (its value is 0, so
    it adds nothing to the dot products).  Distances are
    ``x.x + q / size^2 - 2 (x.S) / size`` and the nearest centroid is the
    smallest distance rounded to 6 decimals, ties to the lower cluster.
    """
    hint = f"/*+ BROADCAST({wide}) */ " if broadcast else ""
    aggs = ", ".join(
        ["sum(f.val * f.val) OVER m AS _x2"]
        + [f"sum(f.val * coalesce(x.S{c}, 0D)) OVER m AS _d{c}" for c in range(k)]
        + [f"max(CASE WHEN f.bucket = {MARKER_BUCKET} THEN x.S{c} END) OVER m AS _n{c}" for c in range(k)]
        + [f"max(CASE WHEN f.bucket = {MARKER_BUCKET} THEN x.Q{c} END) OVER m AS _q{c}" for c in range(k)]
    )
    sq = ", ".join(f"greatest(_x2 + _q{c} / (_n{c} * _n{c}) - 2D * _d{c} / _n{c}, 0D) AS sq{c}" for c in range(k))
    cands = [f"named_struct('r', round(sq{c}, {ROUND_DIGITS}), 'cluster', {c}, 'sq_dist', sq{c})" for c in range(k)]
    best = cands[0] if k == 1 else f"least({', '.join(cands)})"
    sq_cols = ", ".join(f"sq{c}" for c in range(k))
    return f"""
SELECT member, bucket, count, idf, lines, w, {sq_cols}, b.cluster AS cluster, b.sq_dist AS sq_dist FROM (
  SELECT *, {best} AS b FROM (
    SELECT member, bucket, count, idf, lines, w, {sq} FROM (
      SELECT {hint}f.member, f.bucket, f.count, f.idf, f.lines, {_weight_sql(distinct)} AS w, {aggs}
      FROM {features} f LEFT JOIN {wide} x ON f.bucket = x.bucket
      WINDOW m AS (PARTITION BY f.member))))"""


def _view(df: DataFrame, prefix: str) -> str:
    """Register a DataFrame under a fresh temporary view name."""
    name = f"{prefix}_{uuid.uuid4().hex}"
    df.createOrReplaceTempView(name)
    return name


def features_view(space: VectorSpace) -> str:
    """The space's member features as a temporary view (registered once)."""
    name = getattr(space, "_view_name", None)
    if name is None:
        name = _view(space.features, "kluster_features")
        space._view_name = name
    return name


def score_with(space: VectorSpace, wide: DataFrame, k: int, distinct: bool = True) -> DataFrame:
    """Member feature rows scored against a wide centroid table (see ``_scored_sql``)."""
    spark = space.features.sparkSession
    wide_name = _view(wide, "kluster_wide")
    try:
        # the statement is analysed here, so the view is no longer needed afterwards
        return spark.sql(_scored_sql(features_view(space), wide_name, k, distinct, space.centroid_broadcast_ok(k)))
    finally:
        spark.catalog.dropTempView(wide_name)


def scored_rows(space: VectorSpace, centroids: DataFrame, k: int, distinct: bool = True) -> DataFrame:
    """:func:`score_with` for explicit centroids ``cluster, bucket, value``."""
    return score_with(space, _wide_from_sums(sums_from_centroids(centroids, k), k), k, distinct)


def distances(space: VectorSpace, centroids: DataFrame, k: int, distinct: bool = True) -> DataFrame:
    """Squared distance of each member to each of a few centroids: ``member, cluster, sq_dist, w, lines, sq0..``."""
    scored = scored_rows(space, centroids, k, distinct)
    return scored.where(F.col("bucket") == MARKER_BUCKET).drop("bucket", "count", "idf")


def read_centroids(sums: DataFrame) -> dict[int, Centroid]:
    """Centroids by cluster from sums rows ``cluster, bucket, s, idf``, at most k values per bucket.

    They reach Spark's driver compressed, as a run reads them anew after every round.
    """
    table = sums.select("cluster", "bucket", (F.when(F.col("bucket") == MARKER_BUCKET, 1.0).otherwise(F.col("idf")) * F.col("s")).alias("total"))
    parts = [unsqueezed(bytes(row.part)) for row in table.mapInArrow(squeezed, "part binary").collect()]
    if not parts:
        return {}
    cluster, bucket, total = map(np.concatenate, zip(*parts))
    order = np.lexsort((bucket, cluster))
    cluster, bucket, total = cluster[order], bucket[order], total[order]
    # the marker comes first in each cluster
    starts = np.flatnonzero(bucket == MARKER_BUCKET)
    return {
        int(cluster[a]): Centroid(bucket[a + 1 : b], total[a + 1 : b], float(total[a]))
        for a, b in zip(starts, np.append(starts[1:], len(bucket)))
    }


def _scorer(spark: SparkSession, num_features: int, centroids: dict[int, Centroid], runs: Sequence[int] = ()):
    """Makes the scorer of k centroids in each task that calls it."""
    block = max(1, min(CLUSTERS_IN_BLOCK, wide_table_columns(num_features)))
    sent = spark.sparkContext.broadcast([centroids[c] for c in range(len(centroids))])
    return lambda: Scorer(sent.value, num_features, block, runs)


def nearest(space: VectorSpace, centroids: dict[int, Centroid], distinct: bool = True, runs: Sequence[int] = ()) -> DataFrame:
    """Nearest centroid per member, or per member and run: ``member, cluster, sq_dist, w, lines``."""
    scorer = _scorer(space.packed.sparkSession, space.num_features, centroids, runs)
    member = space.packed.schema["member"].dataType.simpleString()
    packed = space.packed.select("member", "lines", *ARRAYS)
    return packed.mapInArrow(lambda batches: nearest_rows(batches, scorer(), distinct), f"member {member}, {NEAREST}")


def new_sums(
    space: VectorSpace, now: dict[int, Centroid], before: dict[int, Centroid] | None = None, distinct: bool = True, runs: Sequence[int] = ()
) -> DataFrame:
    """Per (cluster, bucket) weighted count sums of the members nearest to each centroid.

    Returns ``cluster, bucket, s, idf, err, moved``: for ``bucket = -1``, ``s`` is the
    cluster's total member weight, ``err`` its weighted squared error and ``moved`` how many of
    its members were nearest to another of the centroids ``before``, if these are given.
    Counts and weights are integers, so the sums are exact and the same on
    every run whatever the partitioning.
    """
    spark, width = space.packed.sparkSession, space.num_features
    scorer, earlier = _scorer(spark, width, now, runs), before and _scorer(spark, width, before, runs)
    packed = space.packed.select("lines", *ARRAYS)
    parts = packed.mapInArrow(lambda batches: cluster_sums(batches, scorer(), earlier and earlier(), distinct), SUMS)
    return parts.groupBy("cluster", "bucket").agg(
        F.sum("s").cast("double").alias("s"), F.max("idf").alias("idf"), F.sum("err").alias("err"), F.sum("moved").alias("moved")
    )


def assign(space: VectorSpace, centroids: DataFrame, k: int, distinct: bool = True) -> DataFrame:
    """:func:`nearest` for explicit centroids ``cluster, bucket, value``."""
    return nearest(space, read_centroids(sums_from_centroids(centroids, k)), distinct)


def update_centroids(space: VectorSpace, centroids: DataFrame, k: int, distinct: bool = True) -> DataFrame:
    """One update: assign to ``centroids``, then take member means (empty clusters keep theirs)."""
    sums = new_sums(space, read_centroids(sums_from_centroids(centroids, k)), distinct=distinct)
    filled = sums.where(F.col("bucket") == MARKER_BUCKET).select("cluster")
    kept = centroids.join(F.broadcast(filled), "cluster", "left_anti").select("cluster", "bucket", "value")
    return centroids_from_sums(sums).unionByName(kept)


# ---------------------------------------------------------------------------
# the loop


@dataclass
class LloydResult:
    """Outcome of a Lloyd run.

    ``centroids`` are the reported centroids (those of the last assignment),
    ``assignments`` the last assignment per member and ``stats`` its
    ``cluster, size, error`` for the clusters with members.  ``trace`` has one
    entry per assignment round when the run was traced.
    """

    centroids: DataFrame
    assignments: DataFrame
    stats: DataFrame
    rounds: int
    state_dir: str
    trace: list[dict] | None = None
    complete: bool = True


STATE_SCHEMA = "cluster int, bucket int, s double, idf double, err double, moved bigint"


def _round_path(state_dir: str, r: int) -> str:
    return f"{state_dir}/round={r:06d}"


def _saved_rounds(spark: SparkSession, state_dir: str) -> list[int]:
    done = []
    for name in workdir.list_names(spark, state_dir):
        if name.startswith("round=") and workdir.exists(spark, f"{state_dir}/{name}/_SUCCESS"):
            done.append(int(name.split("=", 1)[1]))
    return sorted(done)


def _read_state(spark: SparkSession, state_dir: str, r: int) -> DataFrame:
    """A saved state's sums rows."""
    return spark.read.schema(STATE_SCHEMA).parquet(_round_path(state_dir, r))


def _filled(spark: SparkSession, state_dir: str, r: int) -> list[int]:
    """Clusters that have members in a saved state."""
    return [x.cluster for x in _read_state(spark, state_dir, r).where(F.col("bucket") == MARKER_BUCKET).select("cluster").collect()]


def _centroid_rounds(spark: SparkSession, state_dir: str, saved: list[int], k: int) -> dict[int, int]:
    """The saved round that holds each cluster's current centroid: the last one in which it had members."""
    rounds = {c: 0 for c in range(k)}
    for r in saved:
        rounds |= {c: r for c in _filled(spark, state_dir, r)}
    return rounds


def saved_centroids(spark: SparkSession, state_dir: str, k: int, iterations: int) -> DataFrame | None:
    """The reported centroids of a finished run, from its saved state alone; None if it isn't finished."""
    saved = _saved_rounds(spark, state_dir)
    if not saved or (saved[-1] < iterations and not workdir.exists(spark, f"{state_dir}/converged.json")):
        return None
    return centroids_from_sums(_current_sums(spark, state_dir, _centroid_rounds(spark, state_dir, saved, k)))


def _current_sums(spark: SparkSession, state_dir: str, sources: dict[int, int]) -> DataFrame:
    """Sums rows giving each cluster's current centroid, from the rounds that hold them."""
    by_round: dict[int, list[int]] = {}
    for c, j in sources.items():
        by_round.setdefault(j, []).append(c)
    parts = [_read_state(spark, state_dir, j).where(F.col("cluster").isin(*cs)) for j, cs in sorted(by_round.items())]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def lloyd(
    space: VectorSpace,
    k: int,
    iterations: int,
    seed: int = 42,
    distinct: bool = True,
    state_dir: str | None = None,
    initial: DataFrame | None = None,
    round_budget: int | None = None,
    trace: bool = False,
    runs: Sequence[int] = (),
) -> LloydResult:
    """Run Lloyd k-means, resuming from ``state_dir`` if it holds saved rounds.

    ``distinct=True`` counts each distinct vector once; ``False`` weights each by
    its number of lines.  ``initial`` gives explicit starting centroids
    (``cluster, bucket, value``) instead of seeds.  ``round_budget`` limits how
    many rounds this call computes; the run can be continued by calling again
    with the same ``state_dir``.

    ``runs`` makes several runs at once, each round in one pass over the members.  It tells how
    many of the k clusters of ``initial`` belong to each run, one run after another.  A member
    then has an assignment in every run, and the trace adds the runs up.

    Round ``r``'s state holds the member sums of assignment ``r - 1``; state 0
    holds the seeds.  Each round is one job that scores members against the
    current centroids and writes the next state.  Once a round leaves the sums
    unchanged, later rounds cannot change them either, so the run stops there
    and records the round it converged in; the stats of the final assignment
    are then already in the last state.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    if iterations < 0:
        raise ValueError("iterations must be at least 0")
    spark = space.packed.sparkSession
    state_dir = state_dir or workdir.new_folder(spark, "lloyd")

    saved = _saved_rounds(spark, state_dir)
    meta_path = f"{state_dir}/converged.json"
    converged_at = None
    if workdir.exists(spark, meta_path):
        converged_at = json.loads(workdir.read_text(spark, meta_path))["round"]
    if not saved:
        if initial is None:
            initial = seed_centroids(space, init_centroids(space, k, seed))
        seeds = sums_from_centroids(initial.select("cluster", "bucket", "value"), k)
        seeds.withColumn("moved", F.lit(None).cast("bigint")).write.mode("overwrite").parquet(_round_path(state_dir, 0))
        saved = [0]
    sources = _centroid_rounds(spark, state_dir, saved, k)
    r = saved[-1]

    last = read_centroids(_read_state(spark, state_dir, r))
    now = read_centroids(_current_sums(spark, state_dir, sources)) if r else last
    before = None
    trace_rows = [] if trace else None
    budget = iterations if round_budget is None else round_budget
    while r < iterations and converged_at is None and budget > 0:
        # a run that was stopped while writing left a round without its end mark
        new_sums(space, now, before if trace else None, distinct, runs).write.mode("overwrite").parquet(_round_path(state_dir, r + 1))
        state = _read_state(spark, state_dir, r + 1)
        found = read_centroids(state)
        if trace:
            trace_rows.append(_round_stats(state, r, k))
        sources |= {c: r + 1 for c in found}
        # unchanged sums give unchanged centroids, so no later round can move anything
        settled = found.keys() == last.keys() and all(c.equals(last[i]) for i, c in found.items())
        before, now, last = now, now | found, found
        r += 1
        budget -= 1
        if settled:
            converged_at = r
            workdir.write_text(spark, meta_path, json.dumps({"round": r}))

    complete = r >= iterations or converged_at is not None
    centroids = centroids_from_sums(_current_sums(spark, state_dir, sources))
    final = nearest(space, now, distinct, runs)
    if converged_at is not None and r > 0:
        stats = _read_state(spark, state_dir, r).where(F.col("bucket") == MARKER_BUCKET).select(
            "cluster", F.col("s").cast("bigint").alias("size"), F.col("err").alias("error")
        )
    else:
        stats = final.groupBy("cluster").agg(F.sum("w").alias("size"), F.sum(F.col("w") * F.col("sq_dist")).alias("error"))
    if trace and complete:
        trace_rows.append(_round_stats(new_sums(space, now, before, distinct, runs), r, k))
        # rounds skipped after convergence repeat the converged state exactly
        trace_rows += [dict(trace_rows[-1], round=extra, moved=0) for extra in range(r + 1, iterations + 1)]
    return LloydResult(centroids, final, stats, r, state_dir, trace_rows, complete)


def _round_stats(sums: DataFrame, r: int, k: int) -> dict:
    """The trace's entry for the assignment of round ``r``, from its sums."""
    rows = sums.where(F.col("bucket") == MARKER_BUCKET).select("err", "moved").collect()
    moved = sum(x.moved for x in rows) if r else None
    return {"round": r, "wsse": float(sum(x.err for x in rows)), "moved": moved, "empty_clusters": k - len(rows)}


# ---------------------------------------------------------------------------
# scoring new documents against fixed centroids


def nearest_to_texts(
    documents: DataFrame, columns: Sequence[str], centroids: DataFrame, k: int, text_col: str = "value", num_features: int = NUM_FEATURES
) -> DataFrame:
    """Nearest of k fixed centroids for every text, by its hashed word counts: the given columns, ``cluster, sq_dist``.

    Each task counts the words of its own texts, so none are shuffled.  Same nearest rule as the Lloyd rounds.
    """
    scorer = _scorer(documents.sparkSession, num_features, read_centroids(sums_from_centroids(centroids, k)))
    hashed = F.transform(split_on_space(text_col), lambda token: bucket(token, num_features))
    kept = documents.select(*columns)
    tokens = documents.select(*columns, F.coalesce(hashed, F.array().cast("array<int>")).alias("buckets"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema), "cluster int", "sq_dist double"])
    return tokens.mapInArrow(lambda batches: nearest_to_tokens(batches, scorer(), num_features), schema)


def nearest_centroids(vectors: DataFrame, ids: DataFrame, key: str, centroids: DataFrame, k: int, broadcast_ok: bool = True) -> DataFrame:
    """Nearest of k fixed centroids for every document: ``key, cluster, sq_dist``.

    ``vectors`` is long form (``key, bucket, val``) and ``ids`` lists every
    document; each document gets a marker row, so one without any bucket still
    gets the centroid nearest the origin, and the marker picks up the centroid
    norms.  Buckets a document has that no centroid has still add their squared
    values.  Same nearest rule as the Lloyd rounds; one aggregation per document.
    """
    wide = _wide_from_sums(sums_from_centroids(centroids, k), k)
    if broadcast_ok:
        wide = F.broadcast(wide)
    markers = ids.select(key, F.lit(MARKER_BUCKET).alias("bucket"), F.lit(0.0).alias("val"))
    rows = vectors.select(key, "bucket", "val").unionByName(markers).join(wide, "bucket", "left")
    is_marker = F.col("bucket") == MARKER_BUCKET
    per_doc = rows.groupBy(key).agg(
        F.sum(F.col("val") * F.col("val")).alias("x2"),
        *[F.sum(F.col("val") * F.coalesce(F.col(f"S{c}"), F.lit(0.0))).alias(f"d{c}") for c in range(k)],
        *[F.max(F.when(is_marker, F.col(f"S{c}"))).alias(f"n{c}") for c in range(k)],
        *[F.max(F.when(is_marker, F.col(f"Q{c}"))).alias(f"q{c}") for c in range(k)],
    )
    sq = _distances(
        F.col("x2"),
        [F.col(f"d{c}") for c in range(k)],
        [F.col(f"n{c}") for c in range(k)],
        [F.col(f"q{c}") for c in range(k)],
    )
    best = _nearest(sq)
    return per_doc.select(key, best.alias("b")).select(
        key, F.col("b.cluster").alias("cluster"), F.col("b.sq_dist").alias("sq_dist")
    )
