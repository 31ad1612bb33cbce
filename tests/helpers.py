"""Shared helpers for building small corpora in tests."""

from kluster.sources.corpus import with_doc_ids


def corpus_of(spark, values, file_path="corpus/part-0.txt"):
    """A corpus DataFrame with one line per value, numbered from 1."""
    rows = [(file_path, i + 1, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "file_path string, line_no bigint, value string")
    return with_doc_ids(df)


def by_key(rows, *keys):
    return {tuple(getattr(r, k) for k in keys) if len(keys) > 1 else getattr(r, keys[0]): r for r in rows}
