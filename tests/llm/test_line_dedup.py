import random

from kluster.llm import line_dedup


def plain_dedup(documents, n):
    """Delete every window of n lines that occurred at an earlier place."""
    seen, result = set(), {}
    for doc_id, text in sorted(documents):
        lines = text.split("\n")
        drop = set()
        for i in range(len(lines) - n + 1):
            window = tuple(lines[i : i + n])
            if window in seen:
                drop.update(range(i, i + n))
            seen.add(window)
        result[doc_id] = "\n".join(line for i, line in enumerate(lines) if i not in drop), len(drop)
    return result


def test_equals_comparing_all_windows(spark):
    rng = random.Random(2)
    documents = [(i, "\n".join(rng.choice("abcde") for _ in range(rng.randrange(1, 25)))) for i in range(60)]
    documents += [(100 + i, "\n".join(f"l{k}" for k in range(i, 40))) for i in range(4)]
    table = spark.createDataFrame(documents, "doc_id bigint, text string")
    for n in (1, 2, 3, 5):
        got = {r.doc_id: (r.text, r.n_removed_lines) for r in line_dedup.remove_repeated_lines(table, n).collect()}
        assert got == plain_dedup(documents, n), n


def plain_dedup_by_words(documents, n, min_words):
    """Delete every window of n lines, or of fewer lines with enough words, that occurred earlier."""
    seen, result = set(), {}
    for doc_id, text in sorted(documents):
        lines = text.split("\n")
        drop = set()
        for i in range(len(lines)):
            for depth in range(1, min(n, len(lines) - i) + 1):
                window = tuple(lines[i : i + depth])
                if len(" ".join(window).split()) >= (1 if depth == n else min_words):
                    if window in seen:
                        drop.update(range(i, i + depth))
                    seen.add(window)
        result[doc_id] = "\n".join(line for i, line in enumerate(lines) if i not in drop), len(drop)
    return result


def test_short_runs_of_many_words_are_deleted(spark):
    rng = random.Random(5)
    lines = ["", "a", "b", "c d", "e f g", "h i j k", "l  m\tn o p"]
    documents = [(i, "\n".join(rng.choice(lines) + rng.choice(["", " x", " y", f" {i}"]) for _ in range(rng.randrange(1, 12)))) for i in range(80)]
    table = spark.createDataFrame(documents, "doc_id bigint, text string")
    for n, min_words in ((3, 5), (3, 8), (4, 7)):
        got = {r.doc_id: (r.text, r.n_removed_lines) for r in line_dedup.remove_repeated_lines(table, n, min_words).collect()}
        assert got == plain_dedup_by_words(documents, n, min_words), (n, min_words)


def test_a_repeated_paragraph_is_deleted_and_a_licence_line_stays(spark):
    paragraph, licence = " ".join(f"w{i}" for i in range(50)), "free to use under the licence below"
    rows = [(i, f"own {i}\n{paragraph}\nmore {i}\n{licence}") for i in range(3)]
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == {0: rows[0][1], 1: f"own 1\nmore 1\n{licence}", 2: f"own 2\nmore 2\n{licence}"}


def test_blank_lines_between_paragraphs_stay(spark):
    rows = [(1, "title one\n\n\n\nbody one"), (2, "title two\n\n\n\nbody two"), (3, "a\n \n\t\n\nb")]
    got = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.text) for r in got) == rows


def test_odd_rows_have_defined_results(spark):
    text = "a\nb\nc"
    rows = [(1, None, 7), (1, "", 7), (2, text, 7), (2, text, 7), (3, f"x\n{text}\ny", 7), (None, "p\nq\nr", 7), (None, "p\nq\nr", 7)]
    rows += [(9, "p\nq\nr\n" + "\n".join(str(i) for i in range(20_000)), 7)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, runs int")
    got = line_dedup.remove_repeated_lines(table)
    assert got.columns == ["doc_id", "text", "runs", "n_removed_lines"]
    got = got.collect()
    assert len(got) == len(rows)
    assert [r.text for r in got if r.doc_id == 2] == [text, text]
    assert [r.text for r in got if r.doc_id == 3] == ["x\ny"]
    assert [r.text for r in got if r.doc_id is None] == ["p\nq\nr"] * 2
    assert [r.n_removed_lines for r in got if r.doc_id == 9] == [3]
    assert {r.text for r in got if r.doc_id == 1} == {None, ""}


def test_empty_table(spark):
    assert line_dedup.remove_repeated_lines(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
