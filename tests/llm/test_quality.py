import random
import re

import pytest

from kluster.llm import quality


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines, repeats = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeats += line in lines
            lines.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeats, len(covered)


def test_measures_equal_plain_counts():
    rng = random.Random(3)
    for size in (2, 3, 40):
        pieces = ["é", "#a", "b", "c|", " x", "\x1c", *"defg"][: size + 1]
        for _ in range(300):
            text = "".join(rng.choice(pieces) + rng.choice(["", " ", "\n", "\t", " \r\n", "\v"]) for _ in range(rng.randrange(60)))
            assert quality.measure(text) == plain_measures(text), text


def test_windows_are_numbered_exactly_when_the_vocabulary_is_large():
    words = [str(i).encode() for i in range(9000)]
    assert quality.repeated_words(words) == 0
    assert quality.repeated_words(words + words[100:107]) == 14


GOOD = "one two three four five six seven eight nine ten eleven"


def documents(spark):
    rows = [(i, "short", "bad.example", i) for i in range(60)]
    rows += [(100, GOOD, "bad.example", 0), (200, GOOD, "good.example", 0), (200, GOOD, "good.example", 0)]
    rows += [(300 + i, GOOD, f"h{i}.example", 0) for i in range(20)]
    rows += [(400, GOOD, None, 0), (401, None, None, 0), (402, "", "good.example", 0), (None, GOOD, "good.example", 0)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, n_words bigint")


def test_hosts_that_fail_far_more_than_others_are_rejected(spark):
    got = quality.judge_documents(documents(spark)).collect()
    kept = sorted(r.doc_id or -1 for r in got if r.kept)
    assert kept == sorted([-1, 200, 200, 400, *range(300, 320)])
    assert len(got) == 87


def test_a_host_is_compared_with_the_other_hosts(spark):
    def verdicts(failures):
        """Verdicts on hosts of 100 documents with so many failures each."""
        rows = [(f"h{i}", k < n) for i, n in enumerate(failures) for k in range(100)]
        judged = spark.createDataFrame(rows, "host string, base_failed boolean")
        return [r.host_kept for r in quality.host_verdicts(judged).orderBy("host").collect()]

    assert verdicts([8, 10, 12, 15, 60]) == [True, True, True, True, False]
    assert verdicts([8, 10, 12, 15, 19]) == [True] * 5
    assert verdicts([80, 90, 85]) == [True] * 3


def test_failure_rate_is_shrunk_by_the_fitted_prior(spark):
    judged = spark.createDataFrame(
        [("a", True)] + [("b", False)] * 3 + [("b", True)] + [("c", False)] * 10, "host string, base_failed boolean"
    )
    got = {r.host: r.failure_rate for r in quality.host_verdicts(judged).collect()}
    mean = (1 + 0.25 + 0) / 3
    variance = ((1 - mean) ** 2 + (0.25 - mean) ** 2 + mean**2) / 3
    weight = max(1, mean * (1 - mean) / variance - 1)
    assert got["b"] == pytest.approx((1 + mean * weight) / (4 + weight))


def test_filter_keeps_whole_rows_and_agrees_with_the_verdicts(spark):
    table = documents(spark)
    kept = quality.keep_good_documents(table)
    assert kept.columns == table.columns
    verdicts = quality.judge_documents(table).where("kept").select("doc_id")
    assert sorted(r.doc_id or -1 for r in kept.collect()) == sorted(r.doc_id or -1 for r in verdicts.collect())


def test_texts_ridden_with_symbols_fail_and_count_against_their_host(spark):
    rows = [(i, f"{GOOD} # | {i}", "tables.example") for i in range(60)] + [(60, GOOD, "tables.example")]
    rows += [(100 + i, f"{GOOD} #", f"h{i}.example") for i in range(20)]  # one symbol in twelve words
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = quality.judge_documents(table).collect()
    assert not any(r.base_failed for r in got)
    assert sorted(r.doc_id for r in got if r.kept) == list(range(100, 120))
    assert sorted(r.doc_id for r in quality.keep_good_documents(table).collect()) == list(range(100, 120))


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string, source string")
    assert quality.judge_documents(empty).collect() == []
    assert quality.keep_good_documents(empty).collect() == []
