import random

from pyspark.sql import functions as F

from kluster.llm.fingerprint import fingerprint, fingerprint_of, likeness


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(n))


def compare(spark, pairs):
    rows = spark.createDataFrame([(i, *pair) for i, pair in enumerate(pairs)], "i int, a string, b string")
    prints = rows.select("i", fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b"))
    return [r.x for r in prints.select("i", likeness(F.col("a"), F.col("b")).alias("x")).orderBy("i").collect()]


def test_edits_lower_likeness_little_by_little(spark):
    text = prose(1, 2000)
    half, third = len(text) // 2, len(text) // 3
    pairs = [
        (text, text),
        (text, "new words in front " + text),
        (text, text[:half] + "a sentence in the middle" + text[half:]),
        (text, text[:half] + prose(2, 1000)),
        (text, text[third:]),
        (text, prose(3, 2000)),
        (text, prose(1, 20)),
    ]
    same, front, middle, replaced, shortened, other, short = compare(spark, pairs)
    assert same == 1
    assert min(front, middle) > 0.9
    assert 0.35 < replaced < 0.65
    assert 0.5 < shortened < 0.8
    assert other == short == 0


def test_texts_of_neighbouring_block_sizes_are_compared(spark):
    text = prose(4, 400)
    sizes = {}
    for n in range(len(text), 400, -20):
        sizes.setdefault(int(fingerprint_of(text[:n]).split(":")[0]), text[:n])
    (large, a), (small, b) = list(sizes.items())[:2]
    assert large == 2 * small
    forth, back = compare(spark, [(a, b), (b, a)])
    assert forth == back > 0.4


def test_odd_rows(spark):
    odd = [None, "", "a", "é", "a" * 100_000, "ab cd " * 50_000, prose(5, 40_000)]
    assert compare(spark, [(t, t) for t in odd]) == [1.0] * len(odd)
    assert compare(spark, [(None, ""), ("", "a")]) == [1.0, 0.0]
    assert all(len(fingerprint_of(t or "")) < 300 for t in odd)
    rows = spark.createDataFrame([], "a string")
    assert rows.select(fingerprint(F.col("a"))).collect() == []
