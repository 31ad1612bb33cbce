"""Corpus files, the JSON report and the incremental IDF store, on files written here.

The texts below are made up for the tests.
"""

import math
import os

from pyspark.sql import functions as F

from kluster import workdir
from kluster.operators import features as feat
from kluster.operators.stats import nested_report
from kluster.plans import incremental
from kluster.sources.corpus import read_corpus_files, with_doc_ids


def test_read_corpus_files_numbers_lines_and_keeps_odd_ones(spark, scratch):
    files = {
        "a.txt": "first line\n\nthird line\r\nfourth  line \n",
        "b.txt": "only\tone",
        "c.txt": "\n\n",
    }
    for name, text in files.items():
        with open(os.path.join(scratch, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    got = read_corpus_files(spark, scratch).collect()
    rows = {(os.path.basename(r.file_path), r.line_no): r.value for r in got}
    expect = {}
    for name, text in files.items():
        parts = text.split("\n")
        if text.endswith("\n"):
            parts = parts[:-1]
        for i, v in enumerate(parts):
            expect[(name, i + 1)] = v
    assert rows == expect
    ids = with_doc_ids(read_corpus_files(spark, scratch)).select("doc_id").collect()
    assert len({r.doc_id for r in ids}) == len(expect)


def test_text_file_is_replaced(spark):
    path = workdir.new_folder(spark, "test-text") + "/note.txt"
    for text in ("first", "the second, longer text", ""):
        workdir.write_text(spark, path, text)
        assert workdir.read_text(spark, path) == text
    assert workdir.list_names(spark, os.path.dirname(path)) == ["note.txt"]


def test_incremental_idf_equals_batch_in_any_order(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.001/review_lines.parquet")
    # spread the lines over three made-up file names to have several files
    spread = lines.withColumn("file_path", F.concat(F.lit("corpus/part-"), (F.col("line_no") % 3).cast("string")))
    expect = {r.bucket: r for r in feat.fit_idf(feat.term_counts(spread, ["file_path", "line_no"]), spread.count()).collect()}
    paths = sorted(r.file_path for r in spread.select("file_path").distinct().collect())
    for order in (paths, list(reversed(paths))):
        store = workdir.new_folder(spark, "test-idf")
        for p in order + order[:1]:
            incremental.add_file(spark, store, p, spread.where(F.col("file_path") == p))
        got = {r.bucket: r for r in incremental.idf_table(spark, store).collect()}
        assert set(got) == set(expect)
        for b, r in got.items():
            assert r.df == expect[b].df and r.m == spread.count()
            assert math.isclose(r.idf, expect[b].idf, rel_tol=1e-12)
