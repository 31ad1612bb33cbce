import random

import numpy as np

from kluster.llm import chunk_dedup as cd


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdefghijklmnoprstuwé") for _ in range(rng.randrange(2, 9))) for _ in range(n))


def ends(text):
    return cd.cuts(np.frombuffer(text.encode(), dtype=np.uint8)).tolist()


def test_gear_hash_equals_rolling_one_byte_at_a_time():
    data = np.frombuffer(prose(random.Random(1), 50).encode(), dtype=np.uint8)
    rolled, h = [], 0
    for i, byte in enumerate(data):
        h = ((h << 1) + int(cd.GEAR[byte])) % 2**64
        left_behind = (int(cd.GEAR[data[i - 32]]) << 32) % 2**64 if i >= 32 else 0
        h = (h - left_behind) % 2**64
        rolled.append(h)
    assert cd.gear_hashes(data).tolist() == rolled


def test_cuts_fall_in_step_after_an_insertion():
    text = prose(random.Random(2), 400)
    moved = {e - 9 for e in ends("inserted " + text)}
    assert len({e for e in ends(text) if e > 100} ^ {e for e in moved if e > 100}) == 0


def test_repeated_passages_are_found_and_clean_documents_are_not(spark):
    rng = random.Random(3)
    passages = [prose(rng, 51) for _ in range(40)]
    rows = [(i, prose(rng, 80)) for i in range(100)]
    for i, passage in enumerate(passages):
        rows += [(200 + i, f"{prose(rng, 30)} {passage} {prose(rng, 30)}"), (300 + i, f"{passage}\n{prose(rng, 9)}")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = cd.repeated_passages(table).collect()
    assert {(r.doc_id, r.first_doc_id) for r in found} == {(300 + i, 200 + i) for i in range(40)}
    for r in found:
        text = dict(rows)[r.doc_id].encode()[r.first_byte : r.last_byte]
        assert text in dict(rows)[r.first_doc_id].encode()


def test_odd_rows(spark):
    text = prose(random.Random(4), 60)
    rows = [(1, None, 0), (2, "", 0), (3, text, 0), (3, text, 0), (4, text, 0), (5, "a" * 100_000, 0), (6, "a" * 100_000, 0), (7, "short", 0), (8, "short", 0)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, chunks int")
    found = cd.repeated_passages(table).collect()
    assert sorted((r.doc_id, r.first_byte, r.last_byte, r.first_doc_id) for r in found) == [
        (4, 0, len(text.encode()), 3), (6, 0, 100_000, 5), (8, 0, 5, 7),
    ]


def test_rows_with_null_or_repeated_ids_are_documents_of_their_own(spark):
    rng = random.Random(6)
    shared = prose(rng, 60)
    for doc_id in (None, 1):
        rows = [(doc_id, f"{prose(rng, 20)} {shared}"), (doc_id, f"{prose(rng, 20)} {shared} {prose(rng, 20)}")]
        [found] = cd.repeated_passages(spark.createDataFrame(rows * 2, "doc_id bigint, text string")).collect()
        assert found.doc_id == doc_id and found.first_doc_id == doc_id
        assert found.last_byte - found.first_byte > len(shared.encode()) - 120


def plain_passages(rows, min_bytes):
    """Bytes of chunks seen at an earlier place, per document, in stretches that are long enough or a whole text."""
    seen, found = set(), set()
    for doc_id, text in sorted(set(rows)):
        data, last_end, stretches = text.encode(), 0, []
        for end in ends(text):
            chunk = data[last_end:end]
            if chunk in seen:
                if stretches and stretches[-1][1] == last_end:
                    stretches[-1][1] = end
                else:
                    stretches.append([last_end, end])
            seen.add(chunk)
            last_end = end
        found |= {(doc_id, i, k) for i, k in stretches if k - i >= min_bytes or k - i == len(data)}
    return found


def test_passages_equal_comparing_all_chunks(spark):
    rng = random.Random(8)
    parts = [prose(rng, rng.randrange(1, 40)) for _ in range(30)]
    rows = [(i, " ".join(rng.choice(parts) for _ in range(rng.randrange(1, 6)))) for i in range(200)]
    got = cd.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {(r.doc_id, r.first_byte, r.last_byte) for r in got} == plain_passages(rows, cd.MIN_BYTES)


def test_empty_table(spark):
    assert cd.repeated_passages(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
