import random
from itertools import combinations

from kluster.llm import decontaminate as dc


def plain_overlap(document, item):
    """Whether any alignment has 13 words in a row with at most two that differ."""
    d, w = dc.words_of(document.lower()), dc.words_of(item.lower())
    return any(
        sum(a == b for a, b in zip(d[i : i + 13], w[j : j + 13], strict=False)) >= 11
        for i in range(len(d) - 12)
        for j in range(len(w) - 12)
    )


def test_every_pair_of_replaced_words_is_tolerated():
    item = [f"w{i}" for i in range(13)]
    block = dc.Benchmark([(1, " ".join(item))])
    for pair in combinations(range(13), 2):
        text = " ".join("other" if i in pair else w for i, w in enumerate(item))
        [[found]] = block.find([text])
        assert found[0] == 1 and found[3] == 11, pair


def test_matches_equal_comparing_all_alignments():
    rng = random.Random(11)
    few = [f"x{i}" for i in range(6)]
    items = [(i, " ".join(rng.choice(few) for _ in range(rng.randrange(13, 22)))) for i in range(12)]
    block = dc.Benchmark(items)
    texts = []
    for _ in range(150):
        words = rng.choice(items)[1].split()[rng.randrange(4) :]
        words = [rng.choice(few) if rng.random() < 0.15 else w for w in words]
        texts.append(" ".join([rng.choice(few) for _ in range(rng.randrange(5))] + words))
    for text, found in zip(texts, block.find(texts), strict=True):
        assert {m[0] for m in found} == {i for i, item in items if plain_overlap(text, item)}


def test_position_of_an_overlap():
    passage = "The quick brown fox jumps over the lazy dog while nobody is looking at it"
    block = dc.Benchmark([(5, passage)])
    text = "Before that, " + passage.replace("lazy", "sleepy").upper() + "! After that."
    assert block.find(["none", text, ""]) == [[], [(5, 2, 15, 14)], []]


def test_short_items_match_only_exactly():
    block = dc.Benchmark([(1, "one two three four five six"), (2, "one two three four")])
    assert block.find(["zero one two three four five six seven"]) == [[(1, 1, 6, 6)]]
    assert block.find(["zero one two three four other six seven"]) == [[]]


def tables(spark):
    a, b = (" ".join(f"{c}{i}" for i in range(20)) for c in "ab")
    benchmark = spark.createDataFrame([(1, a), (1, a), (2, b), (3, None), (4, "")], "item_id bigint, text string")
    long = "filler " * 60_000
    rows = [(1, f"x {a}", 0), (2, f"{long}{b}", 0), (3, None, 0), (4, "", 0), (5, "clean text", 0), (5, "clean text", 0), (6, f"{a} {b}", 0)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, matches int"), benchmark


def test_blocks_give_the_same_result_as_one_pass(spark):
    documents, benchmark = tables(spark)
    expected = [(1, 1, 1), (2, 2, 60_000), (6, 1, 0), (6, 2, 20)]
    for size in (dc.WORDS_IN_BLOCK, 5):
        found = dc.find_overlaps(documents, benchmark, size).collect()
        assert sorted((r.doc_id, r.item_id, r.first_word) for r in found) == expected
        clean = dc.remove_contaminated(documents, benchmark, size)
        assert clean.columns == documents.columns
        assert sorted(r.doc_id for r in clean.collect()) == [3, 4, 5, 5]


def test_empty_tables(spark):
    documents, benchmark = tables(spark)
    assert dc.find_overlaps(documents.limit(0), benchmark).collect() == []
    assert dc.find_overlaps(documents, benchmark.limit(0)).collect() == []
    assert dc.remove_contaminated(documents, benchmark.limit(0)).count() == 7
