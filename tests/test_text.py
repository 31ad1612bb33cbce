"""Tokenizing, cleaning and hashing rules on small cases written out here."""

import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from kluster.functions.text import bucket, clean_text, split_on_space, word_count

TOKEN_CASES = [
    ("a b", ["a", "b"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a b  ", ["a", "b"]),
    ("", [""]),
    (" ", []),
    ("   ", []),
    ("A\tb", ["A\tb"]),
    ("a b\r", ["a", "b\r"]),
    ("a b c", ["a b", "c"]),
]


def test_split_on_space_matches_java_split(spark):
    df = spark.createDataFrame([(v,) for v, _ in TOKEN_CASES] + [(None,)], "v string")
    got = {r.v: r.t for r in df.select("v", split_on_space("v").alias("t")).collect()}
    for value, tokens in TOKEN_CASES:
        assert got[value] == tokens, value
        assert bf.split_on_space(value) == tokens
    assert got[None] is None


def test_bucket_values(spark):
    expected = {
        "": 1035612,
        "a": 489554,
        "the": 890270,
        "food": 121133,
        "pizza": 814255,
        "great": 138356,
        "sushi": 466571,
        "service": 810545,
        "café": 173620,
        "erchtz": 489554,
    }
    df = spark.createDataFrame([(t,) for t in expected], "t string")
    got = {r.t: r.b for r in df.select("t", bucket("t").alias("b")).collect()}
    assert got == expected
    assert {t: bf.bucket(t) for t in expected} == expected


@pytest.mark.parametrize(
    "text,ascii_clean,unicode_clean",
    [
        ("Café_1 ß!", "caf_1", "café_1 ß"),
        ("  Hello,\tWORLD!!\n\nnew line ", "hello world new line", "hello world new line"),
        ("!!!!!!", "", ""),
        ("5 stars", "5 stars", "5 stars"),
        ("Ñandú 🔥 fire", "and fire", "ñandú fire"),
        ("", "", ""),
        (" \t ", "", ""),
    ],
)
def test_clean_text(spark, text, ascii_clean, unicode_clean):
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(
        clean_text("t").alias("a"),
        clean_text("t", unicode=True).alias("u"),
        word_count(clean_text("t")).alias("n"),
    ).first()
    assert row.a == ascii_clean == bf.clean(text)
    assert row.u == unicode_clean == bf.clean(text, unicode=True)
    assert row.n == (len(ascii_clean.split(" ")) if ascii_clean else 0)


def test_clean_null_and_idempotent(spark):
    df = spark.createDataFrame([(None,), ("Mixed CASE, words!  twice",)], "t string")
    rows = df.select(clean_text("t").alias("c"), word_count(clean_text("t")).alias("n")).collect()
    assert rows[0].c is None and rows[0].n == 0
    again = spark.createDataFrame([(rows[1].c,)], "t string").select(clean_text("t").alias("c")).first().c
    assert again == rows[1].c == "mixed case words twice"


def test_bucket_matches_bruteforce_on_corpus_words(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.001/review_lines.parquet")
    words = lines.select(F.explode(split_on_space("value")).alias("t")).distinct()
    rows = words.select("t", bucket("t").alias("b")).collect()
    assert rows
    for r in rows:
        assert r.b == bf.bucket(r.t), r.t


def test_unicode_cleaning_is_idempotent_for_capitals_that_grow(spark):
    df = spark.createDataFrame([("\u0130stanbul \u0130!",)], "t string")
    once = df.select(clean_text("t", unicode=True).alias("t"))
    assert once.first().t == "istanbul i"
    assert once.select(clean_text("t", unicode=True).alias("t")).first().t == "istanbul i"
