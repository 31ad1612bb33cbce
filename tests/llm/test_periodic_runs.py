import random

from kluster.llm import periodic_runs


def runs_by_definition(words):
    """Every maximal stretch, straight from the definition of a run."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def invented_texts():
    """Texts made up for the test: random words of small alphabets with runs planted in them."""
    rng = random.Random(7)
    for _ in range(400):
        words = rng.choices("abc"[: rng.randint(1, 3)], k=rng.randint(0, 60))
        for _ in range(rng.randint(0, 3)):
            root = rng.choices("abcdefgh", k=rng.randint(1, 12))
            at = rng.randint(0, len(words))
            words[at:at] = (root * 9)[: rng.randint(len(root), 9 * len(root))]
        yield words


def test_runs_equal_their_definition(spark):
    texts = list(invented_texts())
    documents = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    got = {r.doc_id: r for r in periodic_runs.find_periodic_runs(documents.repartition(3)).collect()}
    assert sum(len(r.runs) for r in got.values()) > 300
    for i, words in enumerate(texts):
        runs = runs_by_definition(words)
        assert [tuple(run) for run in got[i].runs] == runs
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)


def test_odd_rows(spark):
    long_root = [f"w{i}" for i in range(5000)]
    texts = [None, "", " \n\t ", "one", "é é é\té\né  é", "ha " * 100_000, " ".join(long_root * 4), " ".join(long_root * 3), "ha " * 100_000]
    documents = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id bigint, text string, runs string")
    got = {r.doc_id: r for r in periodic_runs.find_periodic_runs(documents).collect()}
    assert [[tuple(run) for run in got[i].runs] for i in range(len(texts))] == [
        [], [], [], [], [(0, 6, 1)], [(0, 100_000, 1)], [(0, 20_000, 5000)], [], [(0, 100_000, 1)],
    ]
    assert [got[i].collapsed for i in range(6)] == ["", "", "", "one", "é", "ha"]
    assert got[6].collapsed == " ".join(long_root)
    assert periodic_runs.find_periodic_runs(documents.limit(0)).collect() == []
