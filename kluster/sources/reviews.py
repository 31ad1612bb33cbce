"""The review delivery log, read with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REVIEW_COLUMNS = [
    "review_id",
    "user_id",
    "business_id",
    "stars",
    "useful",
    "funny",
    "cool",
    "text",
    "posted_at",
    "ingested_at",
]

REVIEW_SCHEMA = (
    "review_id string, user_id string, business_id string, stars int, useful int, "
    "funny int, cool int, text string, posted_at timestamp, ingested_at timestamp"
)

BUSINESS_SCHEMA = (
    "business_id string, name string, address string, city string, state string, "
    "postal_code string, latitude double, longitude double, stars double, "
    "review_count int, is_open int, categories string"
)

REVIEWER_SCHEMA = (
    "user_id string, name string, review_count int, useful int, fans int, "
    "member_since timestamp, average_stars double, elite string"
)

RUN_REQUEST_SCHEMA = (
    "request_id bigint, requested_at timestamp, requested_by string, input_path string, "
    "mode string, num_clusters int, iterations int, random_state bigint, output_path string"
)


def read_reviews(spark: SparkSession, path: str) -> DataFrame:
    """The delivery log with the declared column types (no inference)."""
    return spark.read.schema(REVIEW_SCHEMA).parquet(path)


def read_businesses(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(BUSINESS_SCHEMA).parquet(path)


def read_reviewers(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REVIEWER_SCHEMA).parquet(path)


def read_run_requests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RUN_REQUEST_SCHEMA).parquet(path)
