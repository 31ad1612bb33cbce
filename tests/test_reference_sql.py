"""Spark jobs against their DuckDB reference SQL on the same tables."""

import datetime as dt
import math

import duckdb
import pytest

from kluster.plans import corpus_jobs, corpus_quality, review_jobs

CASES = [
    (corpus_jobs.tokenize_lines, corpus_jobs.TOKENIZE_LINES_SQL),
    (corpus_jobs.term_counts, corpus_jobs.TERM_COUNTS_SQL),
    (corpus_jobs.fit_idf, corpus_jobs.FIT_IDF_SQL),
    (corpus_jobs.tfidf_weights, corpus_jobs.TFIDF_WEIGHTS_SQL),
    (corpus_jobs.term_lookup, corpus_jobs.TERM_LOOKUP_SQL),
    (corpus_jobs.bucket_collisions, corpus_jobs.BUCKET_COLLISIONS_SQL),
    (corpus_jobs.compact_feature_space, corpus_jobs.COMPACT_FEATURE_SPACE_SQL),
    (corpus_jobs.distinct_vectors, corpus_jobs.DISTINCT_VECTORS_SQL),
    (corpus_jobs.init_centroids, corpus_jobs.INIT_CENTROIDS_SQL),
    (corpus_jobs.filter_min_words, corpus_jobs.FILTER_MIN_WORDS_SQL),
    (corpus_quality.corpus_file_stats, corpus_quality.CORPUS_FILE_STATS_SQL),
    (corpus_quality.exact_duplicate_lines, corpus_quality.EXACT_DUPLICATE_LINES_SQL),
    (corpus_quality.document_frequency_top_words, corpus_quality.DOCUMENT_FREQUENCY_TOP_WORDS_SQL),
    (corpus_quality.validate_corpus_lines, corpus_quality.VALIDATE_CORPUS_LINES_SQL),
    (review_jobs.ingest_reviews, review_jobs.INGEST_REVIEWS_SQL),
    (review_jobs.quarantine_reviews, review_jobs.QUARANTINE_REVIEWS_SQL),
    (review_jobs.merge_review_versions, review_jobs.MERGE_REVIEW_VERSIONS_SQL),
    (review_jobs.clean_review_text, review_jobs.CLEAN_REVIEW_TEXT_SQL),
    (review_jobs.prepare_review_corpus, review_jobs.PREPARE_REVIEW_CORPUS_SQL),
    (review_jobs.review_version_history, review_jobs.REVIEW_VERSION_HISTORY_SQL),
    (review_jobs.late_review_report, review_jobs.LATE_REVIEW_REPORT_SQL),
    (review_jobs.monthly_review_volume, review_jobs.MONTHLY_REVIEW_VOLUME_SQL),
    (review_jobs.reviews_per_business, review_jobs.REVIEWS_PER_BUSINESS_SQL),
    (review_jobs.reviewer_activity, review_jobs.REVIEWER_ACTIVITY_SQL),
    (review_jobs.orphan_review_references, review_jobs.ORPHAN_REVIEW_REFERENCES_SQL),
    (review_jobs.near_duplicate_reviews, review_jobs.NEAR_DUPLICATE_REVIEWS_SQL),
    (review_jobs.review_text_profile, review_jobs.REVIEW_TEXT_PROFILE_SQL),
    (review_jobs.category_top_terms, review_jobs.CATEGORY_TOP_TERMS_SQL),
]

#: the scale-0.01 tables and the small copy with nulls, repeated rows and repeated keys
FOLDERS = ["sf0.01", "odd"]

TABLES = ["review_lines", "reviews", "businesses", "reviewers", "run_requests"]


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if isinstance(v, float) else v) for v in row)


def _same_value(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


_CONNECTIONS = {}


def duck(data_root, folder):
    if folder not in _CONNECTIONS:
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_root}/{folder}/{t}.parquet'")
        _CONNECTIONS[folder] = con
    return _CONNECTIONS[folder]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    df = job(spark, f"{data_root}/{folder}")
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    rel = duck(data_root, folder).sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    want = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    assert len(got) == len(want)
    float_cols = {i for i, row in enumerate(want[:1]) for i, v in enumerate(row) if isinstance(v, float)}
    key_cols = [i for i in range(len(df.columns)) if i not in float_cols]
    got.sort(key=lambda r: _key([r[i] for i in key_cols]))
    want.sort(key=lambda r: _key([r[i] for i in key_cols]))
    for g, w in zip(got, want):
        assert all(_same_value(a, b) for a, b in zip(g, w)), (g, w)
