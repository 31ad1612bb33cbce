"""Jobs that judge and describe the clusters of the corpus: modes, seeds and phrases."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kluster import workdir
from kluster.functions.text import NUM_FEATURES, split_on_space
from kluster.operators import lloyd as ll
from kluster.operators import stats
from kluster.operators.agglomerate import dot_products, join_order
from kluster.operators.association import log_likelihood, strongest
from kluster.operators.sampling import weighted_sample
from kluster.operators.separation import adjusted_rand_index, separation
from kluster.operators.vectors import build_space
from kluster.plans import corpus_jobs as corpus
from kluster.plans import library_jobs as library
from kluster.plans.clustering import ALGORITHM_NAMES, MODES, line_assignments, lloyd_run, word_lookup
from kluster.sources.corpus import LINE_KEY

PHRASES = 10
FINE_CLUSTERS = 200
SAMPLE_SIZE = 1000

#: Starts of the stability report.
SEEDS = range(42, 52)


def cluster_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten two-word phrases that stand out in each mode W cluster.

    Two neighbouring words stand out if they meet more often than their own counts suggest.
    Lines with equal text count once.
    """
    lines = corpus.corpus(spark, tables_dir).select("doc_id", "value")
    labels = corpus.mode_w_run(spark, tables_dir).assignments.select("doc_id", "cluster")
    tokens = split_on_space("value")
    texts = lines.join(labels, "doc_id").select("cluster", "value").distinct().select("cluster", tokens.alias("tokens")).where(F.size("tokens") > 1)
    neighbours = F.arrays_zip(
        F.slice("tokens", F.lit(1), F.size("tokens") - 1).alias("u"), F.slice("tokens", F.lit(2), F.size("tokens") - 1).alias("v")
    )
    pairs = texts.select("cluster", F.explode(neighbours).alias("p")).select("cluster", "p.u", "p.v").where("u != '' and v != ''")
    counts = pairs.groupBy("cluster", "u", "v").agg(F.count(F.lit(1)).alias("a"))
    counts = workdir.materialize(counts, workdir.new_folder(spark, "phrases"))
    first = counts.groupBy("cluster", "u").agg(F.sum("a").alias("with_u"))
    second = counts.groupBy("cluster", "v").agg(F.sum("a").alias("with_v"))
    total = counts.groupBy("cluster").agg(F.sum("a").alias("n"))
    table = counts.where("a > 1").join(first, ["cluster", "u"]).join(second, ["cluster", "v"]).join(F.broadcast(total), "cluster")  # one row per cluster
    a, with_u, with_v, n = (F.col(c) for c in ("a", "with_u", "with_v", "n"))
    table = table.where(a.cast("double") * n > with_u.cast("double") * with_v)
    score = log_likelihood(a, with_u - a, with_v - a, n - with_u - with_v + a)
    scored = table.select("cluster", F.concat_ws(" ", "u", "v").alias("phrase"), score.alias("score"), a.alias("occurrences"))
    return strongest(scored, "cluster", "phrase", PHRASES).select("cluster", "rank", "phrase", "score", "occurrences")


def mode_assignments(spark: SparkSession, tables_dir: str, mode: str, k: int) -> DataFrame:
    """Every line's cluster after a run in one of the four modes."""
    lines = corpus.corpus(spark, tables_dir)
    if mode in ("W", "T"):
        state = corpus.run_state(spark, tables_dir, mode, k)
        run = lloyd_run(lines, mode, k, corpus.ITERATIONS, corpus.SEED, state_dir=state)
    else:
        folder = library.model_folder(spark, tables_dir, mode) if k == library.K else None
        run = library.library_run(lines, mode, k, corpus.ITERATIONS, corpus.SEED, model_dir=folder)
    return run.assignments.select("doc_id", "cluster")


def compare_cluster_modes(spark: SparkSession, tables_dir: str, k: int = library.K) -> DataFrame:
    """How well each of the four modes separates the corpus lines, all measured on their TF-IDF vectors."""
    _, weights = library.tfidf_long(corpus.corpus(spark, tables_dir))
    weights = workdir.materialize(weights.select("doc_id", "bucket", "weight"), workdir.new_folder(spark, "line-weights"))

    def measured(mode: str) -> DataFrame:
        labels = workdir.materialize(mode_assignments(spark, tables_dir, mode, k), workdir.new_folder(spark, f"labels-{mode}"))
        row = separation(weights, labels, k)
        return row.select(F.lit(mode).alias("mode"), F.lit(ALGORITHM_NAMES[mode]).alias("algorithm"), "*")

    return workdir.materialize(reduce(DataFrame.unionByName, map(measured, MODES)), workdir.new_folder(spark, "modes"))


def cluster_seed_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten mode W runs from different starts, ranked by error, and how far each agrees with the best.

    The runs go together, in one pass over the vectors a round.  Agreement is the adjusted Rand
    index over the distinct members.
    """
    space = build_space(corpus.corpus(spark, tables_dir), "W", NUM_FEATURES)
    result = corpus.several_runs(spark, tables_dir, space, [(corpus.K, seed) for seed in SEEDS])
    seed_of = F.lit(SEEDS[0]) + F.floor(F.col("cluster") / corpus.K).cast("int")
    labels = result.assignments.select(seed_of.alias("seed"), "member", "cluster", "sq_dist")
    labels = workdir.materialize(labels, workdir.new_folder(spark, "seed-labels"))
    runs = [tuple(r) for r in labels.groupBy("seed").agg(F.sum("sq_dist")).collect()]
    order = rank_by_error(dict(runs))
    best = labels.where(F.col("seed") == order[0]).select("member", F.col("cluster").alias("best"))
    # at most k x k rows per seed
    met = labels.join(best, "member").groupBy("seed", "cluster", "best").agg(F.count(F.lit(1)).alias("n")).collect()
    counts = {seed: {(r.cluster, r.best): r.n for r in met if r.seed == seed} for seed in order}
    rows = [(seed, order.index(seed) + 1, error, adjusted_rand_index(counts[seed])) for seed, error in runs]
    return spark.createDataFrame(rows, "seed bigint, rank int, wsse double, agreement double")


def rank_by_error(errors: dict[int, float]) -> list[int]:
    """Seeds by ascending error; errors that differ only by rounding are equal and go by seed."""
    order: list[int] = []
    left = sorted(errors, key=errors.__getitem__)
    while left:
        least = errors[left[0]]
        tied = sorted(seed for seed in left if errors[seed] - least <= 1e-9 * abs(least))
        order += tied
        left = [seed for seed in left if seed not in tied]
    return order


def weighted_corpus_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At most a thousand weighted corpus lines on which word-count clusterings cost nearly what they cost on all."""
    return weighted_sample(corpus.corpus(spark, tables_dir), LINE_KEY, SAMPLE_SIZE, corpus.SEED)


def topic_tree(spark: SparkSession, tables_dir: str, k: int = FINE_CLUSTERS, lines_path: str | None = None) -> DataFrame:
    """Joins k fine mode T clusters pair by pair until one is left; one row per join, with the joined topic's terms.

    A reader picks a number of topics by the column ``clusters`` and follows the joins up to there.
    The starting cluster of every line is stored at ``lines_path``, by default in a fresh folder.
    """
    lines = corpus.corpus(spark, tables_dir)
    space = build_space(lines, "T", NUM_FEATURES)
    k = min(k, space.member_count())
    schema = "clusters int, kept int, absorbed int, members bigint, cost double"
    if k == 0:
        return spark.createDataFrame([], f"{schema}, terms array<string>")
    run = ll.lloyd(space, k, corpus.ITERATIONS, corpus.SEED, state_dir=corpus.run_state(spark, tables_dir, "T", k))
    labels = workdir.materialize(run.assignments.select("member", "cluster", "sq_dist"), workdir.new_folder(spark, "fine-clusters"))
    workdir.store(line_assignments(space, labels), lines_path, "topic-lines")
    sizes = [0] * k
    for row in labels.groupBy("cluster").count().collect():  # at most k rows
        sizes[row.cluster] = row["count"]
    members = space.features.where("val != 0").join(labels, "member")
    sums = members.groupBy("cluster", "bucket").agg(F.sum("val").alias("total"))
    sums = workdir.materialize(sums, workdir.new_folder(spark, "topic-sums"))
    size_of = F.element_at(F.lit(sizes), F.col("cluster") + 1)
    joins = join_order(dot_products(sums.select("cluster", "bucket", (F.col("total") / size_of).alias("value")), k), sizes)

    below = {c: [c] for c in range(k)}
    rows, parts = [], []
    for left, (kept, absorbed, n, cost) in zip(range(len(joins), 0, -1), joins):
        below[kept] = below[kept] + below.pop(absorbed)
        rows.append((left, kept, absorbed, n, cost))
        parts += [(c, left, n) for c in below[kept]]
    tree = spark.createDataFrame(rows, schema)
    parts = spark.createDataFrame(parts, "cluster int, clusters int, members bigint")  # at most k x k / 2 rows
    mean = (F.sum("total") / F.first("members")).alias("value")
    means = sums.join(F.broadcast(parts), "cluster").groupBy(F.col("clusters").alias("cluster"), "bucket").agg(mean)
    terms = stats.top_terms(stats.top_features(means), word_lookup(lines), tree.select(F.col("clusters").alias("cluster")))
    return tree.join(terms.withColumnRenamed("cluster", "clusters"), "clusters")
