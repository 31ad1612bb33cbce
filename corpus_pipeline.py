"""Turns raw documents into training tokens, stage by stage.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is what the stage before it kept
and ``sf_dir`` the folder of tables, and returns a DataFrame.  Between stages the
documents are written as Parquet, so a lost executor costs one stage at most.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kluster.llm import bpe, decontaminate, line_dedup, near_dedup, quality
from kluster.workdir import materialize, new_folder


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules and come from an acceptable host."""
    return quality.keep_good_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete runs of lines that occurred earlier, and documents that have nothing else.

    ``n_chars`` follows the shorter text.
    """
    shorter = line_dedup.remove_repeated_lines(docs)
    left = shorter.where((F.col("n_removed_lines") == 0) | F.col("text").rlike(r"\S"))
    n_chars = F.when(F.col("n_removed_lines") == 0, F.col("n_chars")).otherwise(F.char_length("text").cast("bigint"))
    return left.withColumn("n_chars", n_chars).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 80 % of its five-word shingles."""
    return near_dedup.keep_one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of the table ``benchmark``."""
    return decontaminate.remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left, and the bytes they decode to: ``doc_id, n_tokens, token_ids, decoded``."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE)
    coded = bpe.encode_documents(docs.select("doc_id", "text"), vocabulary)
    return coded.select("doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"), "token_ids", "decoded")


STAGES = [
    ("quality", drop_poor_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), new_folder(spark, f"stage-{name}"))
    return docs
