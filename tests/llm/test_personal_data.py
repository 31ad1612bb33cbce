"""Personal data against plain pattern search.  All of it is made up for the test."""

import random
import re

from kluster.llm import personal_data as pd


def luhn(digits):
    twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(n - 9 if n > 9 else n for n in twice) % 10 == 0


def plain_spans(text):
    found = [("email", m) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            found.append(("ip", m))
    for kind, pattern in (("card", r"[0-9]([\x20-]?[0-9])+"), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]")):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if 16 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 8 <= len(digits) <= 15:
                found.append((kind, m))
    return ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, m in found)


def scan(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = pd.find_personal_data(rows).select("doc_id", pd.joined_spans(list(pd.FORMATS)).alias("known"), pd.joined_spans(["context"]).alias("context"))
    return {r.doc_id: r for r in got.collect()}


def test_fixed_formats_equal_plain_search(spark):
    rng = random.Random(9)
    pieces = ["a.b", "@", "mail", ".com", "-", "+", "+1", " (", ") ", "555", "0199", " ", "4111 1111 1111 1111", "192.168", ".0", ".255", ".256",
              "1", "00012", "é", "😀", "\n", "4539578763621486", "_x", "%"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(30))) for _ in range(3000)]
    texts += [None, "", "1" * 100_000, "a@b" + ".c" * 50_000, "+1" + " 2" * 50_000, "x" * 3_000, "a/b" * 50_000, "id:" * 50_000, "Luhn 4111-1111-1111-1111."]
    got = scan(spark, texts)
    for i, text in enumerate(texts):
        assert got[i].known == plain_spans(text or ""), (text or "")[:100]


def test_labels_of_known_data_reveal_other_formats(spark):
    known = [f"Tel: +1 555 010 {1000 + i} please" for i in range(20)]
    other = ["😀 tel: 555-0134, thanks", "see page: 12", "page: 4111 1111 1111 1111", "colour: red"] + [f"page: {i}" for i in range(30)]
    got = scan(spark, known + other)
    assert {i: r.context for i, r in got.items() if r.context} == {20: "context:7:15"}


def test_words_before_known_data_reveal_identifiers_in_running_text(spark):
    known = [f"Please call me at +1 555 010 {1000 + i} today." for i in range(20)]
    known += [f"My account number {v} is new" for v in ("4111 1111 1111 1111", "4539578763621486", "5555555555554444", "5105105105105100", "4012888888881881", "4222222222222220")]
    known += [f"the id = user{i}@mail.example" for i in range(9)]
    other = ["So call  me at 555 0134.", "an account number 123, closed", "its id = 44 (old)", "we met at noon", "the id # heading", "chapter 12"]
    other += [f"we met at {i} and left room {i}" for i in range(100, 160)]
    got = scan(spark, known + other)
    spans = {(known + other)[i]: r.context for i, r in got.items() if r.context}
    assert spans == {other[0]: "context:15:23", other[1]: "context:18:21", other[2]: "context:9:11"}


def test_words_that_mostly_stand_before_ordinary_words_reveal_nothing(spark):
    known = [f"From the +1 555 010 {1000 + i}, my code: +1 555 020 {1000 + i}" for i in range(20)]
    other = ["from the 555-0134", "my code: 555-0134"] + ["The end of the day, from the start.\nFrom the top"] * 20
    got = scan(spark, known + other)
    assert {i: r.context for i, r in got.items() if r.context} == {21: "context:9:17"}


def test_repeated_rows_and_clashing_names(spark):
    rows = [(1, "mail a@b.c", "x"), (1, "mail a@b.c", "x")]
    got = pd.find_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string, row string")).collect()
    assert [len(r.email) for r in got] == [1, 1]


def test_empty_table(spark):
    assert scan(spark, []) == {}


def test_places_in_a_text_with_many_values(spark):
    text = " ".join(f"mail user{i}@example.org or call +1 555 {i:07d}," for i in range(1, 1500))  # made up for the test
    found = pd.find_personal_data(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).first()
    for spans in (found.email, found.phone):
        assert len(spans) == 1499
        assert all(text[s.start : s.end] == s.value for s in spans)
