import random
import re

from kluster.llm import near_dedup


def plain_groups(documents, width, percent):
    """Components of all pairs compared on plain sets of words."""
    sets = []
    for _, text in documents:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = max(1, len(words) - width + 1) if words else 0
        sets.append({tuple(words[i : i + width]) for i in range(n)})
    parent = list(range(len(documents)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                parent[root(i)] = root(j)
    smallest = {}
    for i, (doc_id, _) in enumerate(documents):
        smallest[root(i)] = min(smallest.get(root(i), doc_id), doc_id)
    return {(d, len(sets[i]), smallest[root(i)]) for i, (d, _) in enumerate(documents)}


def result(spark, documents, width):
    table = spark.createDataFrame(documents, "doc_id bigint, text string")
    return {(r.doc_id, r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(table, width).collect()}


def test_groups_equal_comparing_all_pairs(spark):
    rng = random.Random(4)
    vocabulary = [f"W{i}é" for i in range(400)]
    documents = []
    for _ in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([3, 8, 60, 200]))]
        for _ in range(rng.randrange(1, 12)):  # copies near and beyond the threshold
            rate = rng.choice([0, 0.02, 0.04, 0.06])
            documents.append(" ".join(rng.choice(vocabulary) if rng.random() < rate else w for w in base))
    documents += ["", " \t", None, "one", "ONE", "one two", "one\ntwo", " ", "É é"]
    rng.shuffle(documents)
    documents = list(enumerate(documents))
    for width in (2, 5):
        assert result(spark, documents, width) == plain_groups(documents, width, 80)


def test_chain_of_links_is_one_group(spark):
    words = [f"w{i}" for i in range(140)]
    documents = [(50 - i, " ".join(words[i * 4 : i * 4 + 60])) for i in range(20)]
    assert {c for _, _, c in result(spark, documents, 2)} == {31}


def test_filter_keeps_one_whole_row_of_each_group(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(3, text, 1), (1, text + " x", 2), (2, "other words entirely", 3), (4, None, 4), (5, "", 5), (None, text, 6)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, node int")
    kept = near_dedup.keep_one_of_each_group(table)
    assert kept.columns == table.columns
    assert sorted(r.node for r in kept.collect()) == [2, 3, 4, 5]


def test_filter_tells_groups_apart_where_ids_are_null_or_repeat(spark):
    def text(name):
        return " ".join(f"{name}{i}" for i in range(50))

    rows = [(None, text("a")), (None, text("b")), (None, text("b") + " end"), (7, text("c")), (7, text("d")), (8, text("d"))]
    rows += [(9, text("e"))] * 3 + [(None, text("f"))] * 2 + [(10, " ")] * 2
    kept = near_dedup.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, r.text[:1]) for r in kept) == [(0, "a"), (0, "b"), (0, "f"), (7, "c"), (7, "d"), (9, "e"), (10, " ")]


def test_empty_table(spark):
    assert result(spark, [], 2) == set()
    assert near_dedup.keep_one_of_each_group(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
