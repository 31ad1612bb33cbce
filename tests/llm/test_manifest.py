import hashlib

import pytest
from pyspark.sql import functions as F

from kluster.llm import manifest


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def levels_of(nodes):
    """All levels of a tree, from its leaves to its root."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([digest("".join(last[i : i + 2])) for i in range(0, len(last), 2)])
    return levels


def path_of(levels, i):
    found = []
    for level in levels[:-1]:
        before, after = (level[i - 1], "") if i % 2 else ("", level[i + 1] if i + 1 < len(level) else "")
        found.append((before, after))
        i //= 2
    return found


@pytest.mark.parametrize("block_levels", [1, 3, 12])
def test_paths_equal_those_of_whole_trees(spark, block_levels):
    sizes = {None: 1, "de": 2, "en": 37, "é": 16, "z": 3}
    rows = [(i * 7 % 64, lang, digest(f"{lang}{i * 7 % 64}"), "clash") for lang, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "doc_id bigint, lang string, leaf string, root string").repartition(5)
    got = manifest.build_manifest(table, levels=block_levels).collect()
    assert len(got) == sum(sizes.values())

    leaves = {lang: sorted((r[0], r[2]) for r in rows if r[1] == lang) for lang in sizes}
    trees = {lang: levels_of([leaf for _, leaf in nodes]) for lang, nodes in leaves.items()}
    names = [None, "de", "en", "z", "é"]
    top = levels_of([trees[lang][-1][0] for lang in names])
    for r in got:
        position = leaves[r.lang].index((r.doc_id, r.leaf))
        assert [tuple(s) for s in r.path] == path_of(trees[r.lang], position) + path_of(top, names.index(r.lang))
        assert (r.subroot, r.root) == (trees[r.lang][-1][0], top[-1][0])


def test_fold_finds_changed_rows(spark):
    rows = spark.createDataFrame([(i, "en", f"text {i}") for i in range(10)], "doc_id bigint, lang string, text string")
    leaves = rows.select("doc_id", "lang", manifest.row_digest(F.col("doc_id"), F.col("text")).alias("leaf"))
    changed = manifest.row_digest(F.col("doc_id"), F.lit("other"))
    proofs = manifest.build_manifest(leaves)
    checked = proofs.select(manifest.fold(F.col("leaf"), F.col("path")) == F.col("root"), manifest.fold(changed, F.col("path")) == F.col("root"))
    assert {tuple(r) for r in checked.collect()} == {(True, False)}


def test_odd_rows(spark):
    row = spark.range(1).select(manifest.row_digest(F.lit(None).cast("string"), F.lit(""), F.lit("é"), F.lit(-5)).alias("d"))
    assert row.first().d == digest("-0:2:é2:-5")
    schema = "doc_id bigint, lang string, leaf string"
    assert manifest.build_manifest(spark.createDataFrame([], schema)).collect() == []
    repeated = spark.createDataFrame([(None, None, "a"), (None, None, "a"), (1, None, "b")], schema)
    got = manifest.build_manifest(repeated).collect()
    assert {r.root for r in got} == {digest(digest("aa") + digest("b"))}
    alone = manifest.build_manifest(spark.createDataFrame([(1, "en", "a")], schema)).first()
    assert (alone.path, alone.subroot, alone.root) == ([], "a", "a")
