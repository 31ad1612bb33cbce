"""Jobs over the review delivery log and its reference tables.

From the raw log they ingest, quarantine and merge review versions, prepare
the one-review-per-line corpus, cluster it, and report on reviews, reviewers,
businesses and delivery delays.  Every function takes a session and the folder
holding the tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kluster import workdir
from kluster.functions.text import DUCKDB_CLEAN_ASCII, DUCKDB_WHITE_SPACE
from kluster.operators import features as feat
from kluster.operators import lloyd as ll
from kluster.operators import reviews as rv
from kluster.operators import sketches
from kluster.plans import corpus_jobs
from kluster.plans.clustering import lloyd_run
from kluster.plans.library_jobs import library_run
from kluster.sources.corpus import write_corpus_files
from kluster.sources.report import write_report
from kluster.sources.reviews import REVIEW_COLUMNS, read_businesses, read_reviewers, read_reviews
from kluster.operators.stats import nested_report

DAY_MICROS = 86_400_000_000


def _reviews(spark, tables_dir):
    return read_reviews(spark, f"{tables_dir}/reviews.parquet")


def _current(spark, tables_dir, columns=REVIEW_COLUMNS):
    return rv.current_reviews(_reviews(spark, tables_dir), columns)


def _prepared(spark, tables_dir):
    return rv.prepare_corpus(_current(spark, tables_dir))


# ---------------------------------------------------------------------------
# ingest, quarantine, merge, prepare


def ingest_reviews(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Accepted review versions, each delivered version once, values unchanged.

    Writes the tables ``reviews`` and ``quarantine`` to ``output_dir``, by default a fresh folder.
    A job that was stopped can be run again on the same folder.
    """
    output_dir = output_dir or workdir.new_folder(spark, "ingest")
    workdir.store(quarantine_reviews(spark, tables_dir), f"{output_dir}/quarantine", "quarantine")
    return workdir.store(rv.ingest(_reviews(spark, tables_dir)), f"{output_dir}/reviews", "reviews")


def quarantine_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected review versions with the reason and number of copies."""
    return rv.quarantine(_reviews(spark, tables_dir))


def merge_review_versions(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """One current row per review, its latest accepted version, written as a table.

    If ``output_path`` already holds such a table, the log is merged into it: reviews that the log
    no longer has stay, and merging the same log again changes nothing.
    """
    current, before = _current(spark, tables_dir), workdir.stored(spark, output_path)
    return workdir.store(current if before is None else rv.merge_into(before, current), output_path, "current-reviews")


def prepare_review_corpus(spark: SparkSession, tables_dir: str, corpus_path: str | None = None) -> DataFrame:
    """Current reviews cleaned into corpus lines of more than 50 words.

    Also writes the lines as text files to ``corpus_path``, by default a fresh folder.
    """
    prepared = workdir.store(_prepared(spark, tables_dir), None, "prepared")
    write_corpus_files(prepared, corpus_path or workdir.new_folder(spark, "corpus"))
    return prepared


def _versions(spark, tables_dir):
    return _reviews(spark, tables_dir).dropDuplicates(rv.VERSION_KEY)


def clean_review_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned text and word count of every delivered version (ASCII words)."""
    return rv.cleaned(_versions(spark, tables_dir)).select("review_id", "ingested_at", "cleaned", "n_words")


def clean_review_text_unicode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned text keeping letters and digits of every script."""
    return rv.cleaned(_versions(spark, tables_dir), unicode=True).select(
        "review_id", "ingested_at", "cleaned", "n_words"
    )


# ---------------------------------------------------------------------------
# audits and reports on the log


def review_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews delivered in two or more versions: when, and what changed."""
    v = _versions(spark, tables_dir)
    first = F.min_by(F.struct("stars", "text"), "ingested_at")
    last = F.max_by(F.struct("stars", "text"), "ingested_at")
    g = v.groupBy("review_id").agg(
        F.count(F.lit(1)).cast("int").alias("versions"),
        F.min("ingested_at").alias("first_ingested"),
        F.max("ingested_at").alias("last_ingested"),
        first.alias("f"),
        last.alias("l"),
    )
    return g.where(F.col("versions") >= 2).select(
        "review_id",
        "versions",
        "first_ingested",
        "last_ingested",
        F.col("f.stars").alias("stars_first"),
        F.col("l.stars").alias("stars_last"),
        (~F.col("f.text").eqNullSafe(F.col("l.text"))).alias("text_changed"),
    )


def late_review_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery delay per posting month: versions, late ones and the longest delay."""
    v = _versions(spark, tables_dir)
    delay = F.unix_micros("ingested_at") - F.unix_micros("posted_at")
    d = v.select(rv.utc_month("posted_at").alias("month"), delay.alias("delay"))
    return d.groupBy("month").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count(F.when(F.col("delay") > 3 * DAY_MICROS, 1)).alias("late"),
        F.count(F.when(F.col("delay") > 30 * DAY_MICROS, 1)).alias("late_30d"),
        F.floor(F.max("delay") / F.lit(DAY_MICROS)).cast("int").alias("max_delay_days"),
    )


def monthly_review_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current reviews, reviewers, businesses and average stars per posting month."""
    c = _current(spark, tables_dir, ["user_id", "business_id", "stars", "posted_at"])
    c = c.withColumn("month", rv.utc_month("posted_at"))
    return c.groupBy("month").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.countDistinct("user_id").alias("reviewers"),
        F.countDistinct("business_id").alias("businesses"),
        F.avg("stars").alias("avg_stars"),
    )


def reviews_per_business(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current review count and average stars per business, with its listing."""
    per = _current(spark, tables_dir, ["business_id", "stars"]).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("avg_stars")
    )
    biz = read_businesses(spark, f"{tables_dir}/businesses.parquet").select(
        "business_id", "name", "city", F.col("review_count").alias("listed_review_count")
    )
    return per.join(biz, "business_id", "left").select(
        "business_id", "name", "city", "reviews", "avg_stars", "listed_review_count"
    )


def reviewer_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reviewer: current reviews, businesses, first and last posting, stars."""
    per = _current(spark, tables_dir, ["user_id", "business_id", "posted_at", "stars"]).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.countDistinct("business_id").alias("businesses"),
        F.min("posted_at").alias("first_posted"),
        F.max("posted_at").alias("last_posted"),
        F.avg("stars").alias("avg_stars"),
    )
    people = read_reviewers(spark, f"{tables_dir}/reviewers.parquet").select(
        "user_id", "name", F.col("review_count").alias("listed_review_count")
    )
    return per.join(people, "user_id", "left").select(
        "user_id", "name", "reviews", "businesses", "first_posted", "last_posted", "avg_stars", "listed_review_count"
    )


def orphan_review_references(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Current reviews naming a business or reviewer missing from the reference tables, written as a table."""
    c = _current(spark, tables_dir, ["review_id", "business_id", "user_id"])
    biz = read_businesses(spark, f"{tables_dir}/businesses.parquet").select(
        "business_id", F.lit(True).alias("known_business")
    )
    people = read_reviewers(spark, f"{tables_dir}/reviewers.parquet").select(
        "user_id", F.lit(True).alias("known_user")
    )
    j = c.join(biz, "business_id", "left").join(people, "user_id", "left")
    out = j.select(
        "review_id",
        "business_id",
        "user_id",
        F.col("known_business").isNull().alias("missing_business"),
        F.col("known_user").isNull().alias("missing_user"),
    )
    return workdir.store(out.where(F.col("missing_business") | F.col("missing_user")), output_path, "orphans")


def near_duplicate_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current reviews whose cleaned words form the same multiset.

    The grouping key is the sorted word list.  The output row of a group lists
    all its review ids, so a group's ids are gathered in one place by design.
    """
    c = rv.cleaned(_current(spark, tables_dir)).where(F.col("n_words") > 0)
    key = F.array_join(F.array_sort(F.split("cleaned", " ")), " ")
    g = c.groupBy(key.alias("bag")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sort_array(F.collect_list("review_id")).alias("review_ids"),
        F.max("n_words").alias("n_words"),
    )
    return g.where(F.col("reviews") >= 2).select(
        F.col("review_ids")[0].alias("first_review_id"), "review_ids", "reviews", "n_words"
    )


def review_text_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row profile of the delivered versions' texts."""
    raw = _reviews(spark, tables_dir)
    rows = raw.count()
    v = rv.cleaned(_versions(spark, tables_dir))
    prof = v.agg(
        F.count(F.lit(1)).alias("versions"),
        F.countDistinct("review_id").alias("reviews"),
        F.count(F.when(F.col("text").isNull(), 1)).alias("null_text"),
        F.count(F.when(rv.rejection_reason() == "blank_text", 1)).alias("blank_text"),
        F.count(F.when(F.col("text").rlike("[\\n\\r]"), 1)).alias("with_line_break"),
        F.count(F.when(F.col("text").rlike("[^\\x00-\\x7F]"), 1)).alias("non_ascii"),
        F.count(F.when(F.col("text").isNotNull() & (F.col("n_words") <= 50), 1)).alias("short"),
        F.max("n_words").cast("int").alias("max_words"),
        F.max(F.length("text")).cast("int").alias("max_chars"),
    )
    return prof.select(
        "versions",
        "reviews",
        (F.lit(rows) - F.col("versions")).cast("bigint").alias("repeated_rows"),
        "null_text",
        "blank_text",
        "with_line_break",
        "non_ascii",
        "short",
        "max_words",
        "max_chars",
    )


# ---------------------------------------------------------------------------
# clustering the prepared reviews


def review_documents(prepared: DataFrame) -> DataFrame:
    """Prepared reviews as clustering documents keyed by review id.

    Review ids take no part in seeding (seeds are ordered by vector
    signature), so they only label the documents.
    """
    return prepared.select(
        F.col("review_id").alias("doc_id"), F.lit("").alias("file_path"), F.lit(0).cast("bigint").alias("line_no"), "value"
    )


def cluster_review_log(spark: SparkSession, reviews: DataFrame, out_dir: str, mode: str = "W", k: int = 5, iterations: int = 20, seed: int = 42):
    """From a raw delivery log to a clustering report, writing every stage.

    Writes under ``out_dir``: the quarantine table, the merged reviews table,
    the prepared corpus as text files, the JSON report and the per-review
    assignments.  Returns the flat report rows.
    """
    from kluster.plans.clustering import validate_arguments

    validate_arguments(mode, k, iterations)
    rv.quarantine(reviews).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    current = workdir.materialize(rv.current_reviews(reviews), f"{out_dir}/reviews")
    prepared = workdir.materialize(rv.prepare_corpus(current), f"{out_dir}/prepared")
    write_corpus_files(prepared, f"{out_dir}/corpus")
    docs = review_documents(prepared)
    if mode in ("W", "T"):
        run = lloyd_run(docs, mode, k, iterations, seed)
        report, labels = run.report, run.assignments.select(F.col("doc_id").alias("review_id"), "cluster", "sq_dist")
    else:
        run = library_run(docs, mode, k, iterations, seed, model_dir=f"{out_dir}/model")
        report, labels = run.report, run.assignments.select(F.col("doc_id").alias("review_id"), "cluster", "sq_dist")
    report = workdir.materialize(report, f"{out_dir}/report_rows")
    write_report(nested_report(report), f"{out_dir}/report.json")
    labels.write.mode("overwrite").parquet(f"{out_dir}/assignments")
    return report


def cluster_reviews_wordcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw log to mode W report: ingest, merge, prepare, Lloyd on word counts."""
    out = workdir.new_folder(spark, "review-run-W")
    return cluster_review_log(spark, _reviews(spark, tables_dir), out, "W", 5, 20, 42)


def cluster_reviews_tfidf_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw log to mode K report: ingest, merge, prepare, library k-means on TF-IDF."""
    out = workdir.new_folder(spark, "review-run-K")
    return cluster_review_log(spark, _reviews(spark, tables_dir), out, "K", 8, 20, 42)


def cluster_reviews_tfidf_lloyd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw log to mode T report: ingest, merge, prepare, Lloyd on TF-IDF."""
    out = workdir.new_folder(spark, "review-run-T")
    return cluster_review_log(spark, _reviews(spark, tables_dir), out, "T", 5, 20, 42)


def cluster_reviews_bisecting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw log to mode B report: ingest, merge, prepare, bisecting k-means on TF-IDF."""
    out = workdir.new_folder(spark, "review-run-B")
    return cluster_review_log(spark, _reviews(spark, tables_dir), out, "B", 8, 20, 42)


def review_labels(spark: SparkSession, tables_dir: str, columns: list[str] = ["review_id"]) -> DataFrame:
    """Prepared reviews scored against the mode W centroids of the corpus lines: the given review columns, ``cluster, sq_dist``.

    ``cleaned`` is the prepared text.
    """
    centroids = corpus_jobs.mode_w_centroids(spark, tables_dir)
    needed = [c for c in REVIEW_COLUMNS if c in columns or c == "text"]
    prepared = rv.cleaned(_current(spark, tables_dir, needed)).where(F.col("n_words") > rv.MIN_WORDS)
    return ll.nearest_to_texts(prepared, columns, centroids, corpus_jobs.K, "cleaned")


def assign_reviews_to_clusters(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Nearest mode W corpus centroid of every prepared review (no refit), written as a table."""
    return workdir.store(review_labels(spark, tables_dir), output_path, "review-labels")


def cluster_star_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews and star ratings behind each review cluster."""
    lc = review_labels(spark, tables_dir, ["stars"])
    agg = lc.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("stars").alias("avg_stars"),
        F.count(F.when(F.col("stars").isNull(), 1)).alias("stars_null"),
        F.count(F.when(F.col("stars") == 5, 1)).alias("five"),
        F.count("stars").alias("rated"),
    )
    ids = spark.range(corpus_jobs.K).select(F.col("id").cast("int").alias("cluster"))
    j = ids.join(F.broadcast(agg), "cluster", "left")
    return j.select(
        "cluster",
        F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews"),
        "avg_stars",
        F.coalesce("stars_null", F.lit(0)).cast("bigint").alias("stars_null"),
        F.when(F.col("rated") > 0, F.col("five") / F.col("rated")).alias("five_star_share"),
    )


def _with_category(spark, tables_dir, df):
    biz = read_businesses(spark, f"{tables_dir}/businesses.parquet").select("business_id", "categories")
    return df.join(biz, "business_id", "left").withColumn("category", rv.first_category("categories"))


def cluster_category_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each business category in each review cluster.

    Reviews are counted per (cluster, business) before the businesses table is
    joined, so a business holding many reviews is one row in that join.
    """
    per_business = review_labels(spark, tables_dir, ["business_id"]).groupBy("cluster", "business_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    lc = _with_category(spark, tables_dir, per_business)
    per = lc.groupBy("cluster", "category").agg(F.sum("n").alias("reviews"))
    total = F.sum("reviews").over(Window.partitionBy("cluster"))
    return per.select("cluster", "category", "reviews", (F.col("reviews") / total).alias("share"))


def business_cluster_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each business's reviews spread over clusters, and the dominant one."""
    lc = review_labels(spark, tables_dir, ["business_id"])
    per = lc.groupBy("business_id", "cluster").agg(F.count(F.lit(1)).alias("n"))
    g = per.groupBy("business_id").agg(
        F.sum("n").alias("reviews"),
        F.count(F.lit(1)).cast("int").alias("clusters"),
        F.min_by(F.struct("cluster", "n"), F.struct(-F.col("n"), F.col("cluster"))).alias("dom"),
    )
    return g.select(
        "business_id",
        F.col("reviews").cast("bigint").alias("reviews"),
        "clusters",
        F.col("dom.cluster").alias("dominant_cluster"),
        (F.col("dom.n") / F.col("reviews")).alias("dominant_share"),
    )


def category_top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten words of highest summed TF-IDF in each business category's prepared reviews.

    Reviews get their category before their words are listed.  So a task counts words per category,
    not per review or business, and its table of counts stays small.
    """
    prepared = rv.cleaned(_current(spark, tables_dir, ["business_id", "text"])).where(F.col("n_words") > rv.MIN_WORDS)
    docs = _with_category(spark, tables_dir, prepared.select("business_id", F.split("cleaned", " ").alias("words")))
    docs = workdir.materialize(docs.select("category", "words"), workdir.new_folder(spark, "category-words"))
    m = docs.count()
    df = docs.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    tf = docs.select("category", F.explode("words").alias("word")).groupBy("category", "word").agg(F.count(F.lit(1)).alias("tf"))
    scored = tf.join(df, "word").select(
        "category", "word", (F.col("tf") * feat.idf_expr(F.lit(m), F.col("df"))).alias("score")
    )
    order = Window.partitionBy("category").orderBy(F.col("score").desc(), "word")
    ranked = scored.where(F.col("score") > 0).withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= 10).select("category", "rank", "word", "score")


def review_cluster_terms_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten top words of each review cluster per posting month, by summed TF-IDF over all reviews.

    Words are counted per month and cluster before the join with the vocabulary.
    """
    labelled = review_labels(spark, tables_dir, ["posted_at", "cleaned"])
    labelled = labelled.select(rv.utc_month("posted_at").alias("month"), "cluster", F.split("cleaned", " ").alias("words"))
    labelled = workdir.materialize(labelled, workdir.new_folder(spark, "labelled"))
    m = labelled.count()
    df = labelled.select(F.explode(F.array_distinct("words")).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    counts = labelled.select("month", "cluster", F.explode("words").alias("term")).groupBy("month", "cluster", "term").agg(F.count(F.lit(1)).alias("tf"))
    scored = counts.join(df, "term").withColumn("score", F.col("tf") * feat.idf_expr(F.lit(m), F.col("df"))).where("score > 0")
    order = Window.partitionBy("month", "cluster").orderBy(F.round("score", 9).desc(), "term")
    top = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= 10)
    sizes = labelled.groupBy("month", "cluster").agg(F.count(F.lit(1)).alias("reviews"))
    return top.join(sizes, ["month", "cluster"]).select("month", "cluster", "rank", "term", "score", "reviews")


# ---------------------------------------------------------------------------
# approximate statistics


def _current_words(spark, tables_dir):
    c = rv.cleaned(_current(spark, tables_dir))
    return c.select(F.explode(F.split("cleaned", " ")).alias("word")).where(F.col("word") != "")


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of the current reviews' vocabulary, with the exact word total."""
    c = rv.cleaned(_current(spark, tables_dir))
    words = c.select("n_words", F.explode(F.split("cleaned", " ")).alias("word")).where(F.col("word") != "")
    return words.agg(
        F.approx_count_distinct("word", rsd=0.01).alias("distinct_words"),
        F.count(F.lit(1)).alias("exact_tokens"),
    )


def review_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of cleaned review length."""
    c = rv.cleaned(_current(spark, tables_dir)).where(F.col("text").isNotNull())
    qs = [0.5, 0.9, 0.99]
    q = c.agg(F.percentile_approx("n_words", qs, 10000).alias("w"))
    return q.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(x) for x in qs]).alias("q"), F.col("w").alias("words"))).alias("z")
    ).select(F.col("z.q").alias("q"), F.col("z.words").cast("int").alias("words"))


def approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of the current reviews with at least 0.1% of all words, counts within 0.05%."""
    return sketches.frequent_items(_current_words(spark, tables_dir), "word", 0.001, 0.0005)


def approx_business_distinct_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct reviewers per business, with exact review counts."""
    c = _current(spark, tables_dir)
    return c.groupBy("business_id").agg(
        F.approx_count_distinct("user_id", rsd=0.01).alias("reviewers"), F.count(F.lit(1)).alias("reviews")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the tables as views) stating what the review
# queries above return; the tests compare the Spark jobs with them.

_BLANK = "regexp_replace(text, '[" + DUCKDB_WHITE_SPACE + "]', '', 'g') = ''"
_CLEAN = DUCKDB_CLEAN_ASCII.replace("{col}", "text")
_N_WORDS = "CASE WHEN cleaned IS NULL OR cleaned = '' THEN 0 ELSE len(string_split(cleaned, ' ')) END::INTEGER"
_UTC_MONTH = "date_trunc('month', (posted_at AT TIME ZONE 'UTC'))::DATE"

INGEST_REVIEWS_SQL = (
    "SELECT DISTINCT review_id, user_id, business_id, stars, useful, funny, cool, text, posted_at, ingested_at "
    "FROM reviews WHERE text IS NOT NULL AND NOT (" + _BLANK + ")"
)

QUARANTINE_REVIEWS_SQL = (
    "SELECT review_id, ingested_at, CASE WHEN text IS NULL THEN 'null_text' ELSE 'blank_text' END AS reason, "
    "count(*) AS copies FROM reviews WHERE text IS NULL OR " + _BLANK + " GROUP BY ALL"
)

MERGE_REVIEW_VERSIONS_SQL = (
    "SELECT * FROM (" + INGEST_REVIEWS_SQL + ") "
    "QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) = 1"
)

CLEAN_REVIEW_TEXT_SQL = (
    "SELECT review_id, ingested_at, cleaned, " + _N_WORDS + " AS n_words FROM "
    "(SELECT DISTINCT review_id, ingested_at, " + _CLEAN + " AS cleaned FROM reviews)"
)

PREPARE_REVIEW_CORPUS_SQL = (
    "SELECT review_id, cleaned AS value, n_words FROM (SELECT review_id, cleaned, " + _N_WORDS + " AS n_words FROM "
    "(SELECT review_id, " + _CLEAN + " AS cleaned FROM (" + MERGE_REVIEW_VERSIONS_SQL + "))) WHERE n_words > 50"
)

REVIEW_VERSION_HISTORY_SQL = (
    "SELECT review_id, count(*)::INTEGER AS versions, min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested, "
    "arg_min({'s': stars, 't': text}, ingested_at).s AS stars_first, arg_max({'s': stars, 't': text}, ingested_at).s AS stars_last, "
    "arg_min({'s': stars, 't': text}, ingested_at).t IS DISTINCT FROM arg_max({'s': stars, 't': text}, ingested_at).t AS text_changed "
    "FROM (SELECT DISTINCT * FROM reviews) GROUP BY review_id HAVING count(*) >= 2"
)

LATE_REVIEW_REPORT_SQL = (
    "SELECT month, count(*) AS versions, count(*) FILTER (WHERE delay > 3 * 86400000000) AS late, "
    "count(*) FILTER (WHERE delay > 30 * 86400000000) AS late_30d, floor(max(delay) / 86400000000)::INTEGER AS max_delay_days "
    "FROM (SELECT " + _UTC_MONTH + " AS month, epoch_us(ingested_at) - epoch_us(posted_at) AS delay "
    "FROM (SELECT DISTINCT * FROM reviews)) GROUP BY month"
)

MONTHLY_REVIEW_VOLUME_SQL = (
    "SELECT " + _UTC_MONTH + " AS month, count(*) AS reviews, count(DISTINCT user_id) AS reviewers, "
    "count(DISTINCT business_id) AS businesses, avg(stars) AS avg_stars FROM (" + MERGE_REVIEW_VERSIONS_SQL + ") GROUP BY month"
)

REVIEWS_PER_BUSINESS_SQL = (
    "SELECT r.business_id, b.name, b.city, r.reviews, r.avg_stars, b.review_count AS listed_review_count FROM "
    "(SELECT business_id, count(*) AS reviews, avg(stars) AS avg_stars FROM (" + MERGE_REVIEW_VERSIONS_SQL + ") "
    "GROUP BY business_id) r LEFT JOIN businesses b USING (business_id)"
)

REVIEWER_ACTIVITY_SQL = (
    "SELECT r.user_id, p.name, r.reviews, r.businesses, r.first_posted, r.last_posted, r.avg_stars, "
    "p.review_count AS listed_review_count FROM (SELECT user_id, count(*) AS reviews, count(DISTINCT business_id) AS businesses, "
    "min(posted_at) AS first_posted, max(posted_at) AS last_posted, avg(stars) AS avg_stars FROM ("
    + MERGE_REVIEW_VERSIONS_SQL + ") GROUP BY user_id) r LEFT JOIN reviewers p USING (user_id)"
)

ORPHAN_REVIEW_REFERENCES_SQL = (
    "SELECT review_id, business_id, user_id, missing_business, missing_user FROM (SELECT c.review_id, c.business_id, c.user_id, "
    "b.business_id IS NULL AS missing_business, p.user_id IS NULL AS missing_user FROM (" + MERGE_REVIEW_VERSIONS_SQL + ") c "
    "LEFT JOIN businesses b ON c.business_id = b.business_id LEFT JOIN reviewers p ON c.user_id = p.user_id) "
    "WHERE missing_business OR missing_user"
)

NEAR_DUPLICATE_REVIEWS_SQL = (
    "SELECT min(review_id) AS first_review_id, list(review_id ORDER BY review_id) AS review_ids, count(*) AS reviews, "
    "max(n_words)::INTEGER AS n_words FROM (SELECT review_id, array_to_string(list_sort(string_split(cleaned, ' ')), ' ') AS bag, "
    + _N_WORDS + " AS n_words FROM (SELECT review_id, " + _CLEAN + " AS cleaned FROM (" + MERGE_REVIEW_VERSIONS_SQL + ")) "
    "WHERE cleaned <> '') GROUP BY bag HAVING count(*) >= 2"
)

REVIEW_TEXT_PROFILE_SQL = (
    "SELECT count(*) AS versions, count(DISTINCT review_id) AS reviews, (SELECT count(*) FROM reviews) - count(*) AS repeated_rows, "
    "count(*) FILTER (WHERE text IS NULL) AS null_text, count(*) FILTER (WHERE text IS NOT NULL AND " + _BLANK + ") AS blank_text, "
    "count(*) FILTER (WHERE regexp_matches(text, '[\\n\\r]')) AS with_line_break, "
    "count(*) FILTER (WHERE regexp_matches(text, '[^\\x00-\\x7F]')) AS non_ascii, "
    "count(*) FILTER (WHERE text IS NOT NULL AND n_words <= 50) AS short, max(n_words)::INTEGER AS max_words, "
    "max(length(text))::INTEGER AS max_chars FROM (SELECT *, " + _N_WORDS + " AS n_words FROM "
    "(SELECT *, " + _CLEAN + " AS cleaned FROM (SELECT DISTINCT * FROM reviews)))"
)

CATEGORY_TOP_TERMS_SQL = (
    "WITH docs AS (SELECT p.review_id, p.value, CASE WHEN b.categories IS NULL OR trim(split_part(b.categories, ',', 1)) = '' "
    "THEN 'unknown' ELSE trim(split_part(b.categories, ',', 1)) END AS category FROM (" + PREPARE_REVIEW_CORPUS_SQL + ") p "
    "JOIN (" + MERGE_REVIEW_VERSIONS_SQL + ") c USING (review_id) LEFT JOIN businesses b ON c.business_id = b.business_id), "
    "words AS (SELECT review_id, category, unnest(string_split(value, ' ')) AS word FROM docs), "
    "df AS (SELECT word, count(DISTINCT review_id) AS df FROM words GROUP BY word), "
    "tf AS (SELECT category, word, count(*) AS tf FROM words GROUP BY category, word), "
    "scored AS (SELECT category, word, tf * ln(((SELECT count(*) FROM docs) + 1.0) / (df + 1.0)) AS score "
    "FROM tf JOIN df USING (word)) "
    "SELECT category, rank, word, score FROM (SELECT category, word, score, "
    "row_number() OVER (PARTITION BY category ORDER BY score DESC, word)::INTEGER AS rank FROM scored WHERE score > 0) WHERE rank <= 10"
)
