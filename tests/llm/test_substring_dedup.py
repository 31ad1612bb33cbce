import random

from kluster.llm import substring_dedup as sd


def plain_dedup(documents):
    """Mark the bytes of every 100-byte string that was seen at an earlier place."""
    seen, result = set(), {}
    for doc_id, text in sorted(documents):
        data = text.encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            string = data[i : i + 100]
            if string in seen:
                gone[i : i + 100] = b"\x01" * 100
            seen.add(string)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        result[doc_id] = bytes(b for b, g in zip(data, gone, strict=True) if not g), spans
    return result


def prose(rng, n):
    return "".join(rng.choice("abcdefgh é漢") for _ in range(n))


def test_equals_comparing_all_strings(spark):
    rng = random.Random(6)
    parts = [prose(rng, rng.choice([60, 99, 100, 101, 130, 300])) for _ in range(25)] + ["a" * 150, "ab" * 90, "abc" * 120]
    documents = []
    for i in range(150):
        pieces = [rng.choice(parts)[rng.choice([0, 0, 1, 7]) :] if rng.random() < 0.7 else prose(rng, rng.randrange(1, 200)) for _ in range(rng.randrange(1, 6))]
        documents.append((i, "".join(pieces)))
    table = spark.createDataFrame(documents, "doc_id bigint, text string")
    got = {r.doc_id: (bytes(r.kept), len(r.spans)) for r in sd.remove_repeated_bytes(table).collect()}
    assert got == plain_dedup(documents)


def test_odd_rows(spark):
    text = prose(random.Random(8), 150)
    rows = [(1, None, 0), (1, "", 0), (2, text, 0), (2, text, 0), (3, text, 0), (None, text[:120], 0), (4, "short", 0), (5, "short", 0), (6, "x" * 100_000, 0)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, spans int")
    got = [(r.doc_id, len(r.kept), [tuple(s) for s in r.spans]) for r in sd.remove_repeated_bytes(table).collect()]
    size, begin = len(text.encode()), len(text[:120].encode())
    # a missing id sorts before all others
    left = size - begin
    expected = [(None, begin, []), (1, 0, []), (1, 0, []), (2, left, [(0, begin)]), (2, left, [(0, begin)]), (3, 0, [(0, size)])]
    expected += [(4, 5, []), (5, 5, []), (6, 1, [(1, 100_000)])]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_empty_table(spark):
    assert sd.remove_repeated_bytes(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
