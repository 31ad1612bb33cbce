"""Term counts, IDF, TF-IDF, the word lookup and collisions."""

import math

from helpers import by_key, corpus_of

import bruteforce as bf
from kluster.operators import features as feat


def test_term_counts_collide_and_sum(spark):
    lines = corpus_of(spark, ["a erchtz erchtz", "a erchtz", "", "b a b"])
    counts = feat.term_counts(lines, ["line_no"]).collect()
    got = {(r.line_no, r.bucket): r["count"] for r in counts}
    assert got[(1, 489554)] == 3
    assert got[(2, 489554)] == 2
    assert got[(3, bf.bucket(""))] == 1
    assert got[(4, bf.bucket("b"))] == 2 and got[(4, 489554)] == 1
    per_line = {}
    for (line, _), c in got.items():
        per_line[line] = per_line.get(line, 0) + c
    assert per_line == {1: 3, 2: 2, 3: 1, 4: 3}


def test_idf_and_tfidf(spark):
    lines = corpus_of(spark, ["a b b", "a c", "a a a b"])
    counts = feat.term_counts(lines, ["line_no"])
    idf = by_key(feat.fit_idf(counts, lines.count()).collect(), "bucket")
    assert idf[bf.bucket("a")].idf == 0.0
    assert math.isclose(idf[bf.bucket("b")].idf, math.log(4 / 3), rel_tol=1e-12)
    assert math.isclose(idf[bf.bucket("c")].idf, math.log(2), rel_tol=1e-12)
    w = feat.tfidf(counts, feat.fit_idf(counts, lines.count())).where("line_no = 1").collect()
    assert len(w) == 1 and w[0].bucket == bf.bucket("b")
    assert math.isclose(w[0].weight, 0.575364, abs_tol=1e-6)


def test_term_lookup_and_collisions(spark):
    # 'a' and 'erchtz' share a bucket; 'erchtz' is more frequent once repeated
    lines = corpus_of(spark, ["a erchtz erchtz", "zeta zeta", "a a"])
    words = feat.bucket_words(lines)
    lookup = by_key(feat.term_lookup(words).collect(), "bucket")
    assert lookup[489554].term == "a"
    assert lookup[489554].occurrences == 3 and lookup[489554].words == 2
    coll = feat.bucket_collisions(words).collect()
    assert len(coll) == 1
    assert coll[0].bucket == 489554 and coll[0].words == ["a", "erchtz"] and coll[0].occurrences == 5


def test_term_lookup_tie_goes_to_code_point_order(spark):
    lines = corpus_of(spark, ["erchtz a"])
    lookup = by_key(feat.term_lookup(feat.bucket_words(lines)).collect(), "bucket")
    assert lookup[489554].term == "a"


def test_compact_feature_space_is_dense_and_ordered(spark):
    lines = corpus_of(spark, ["x y z", "y z", "q"])
    rows = feat.compact_feature_space(feat.term_counts(lines, ["line_no"])).orderBy("bucket").collect()
    assert [r.idx for r in rows] == list(range(len(rows)))
    assert {r.bucket: r.df for r in rows}[bf.bucket("y")] == 2


def test_features_match_bruteforce_on_corpus(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.001/review_lines.parquet")
    rows = table.collect()
    counts = feat.term_counts(table, ["file_path", "line_no"]).collect()
    got = {}
    for r in counts:
        got.setdefault((r.file_path, r.line_no), {})[r.bucket] = r["count"]
    for r in rows:
        expect = bf.count_vector(r.value)
        assert got.get((r.file_path, r.line_no), {}) == expect
