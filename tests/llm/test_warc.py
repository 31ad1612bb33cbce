import base64
import hashlib
from datetime import UTC, datetime

from kluster.llm import warc


def pages_of(spark, rows):
    return spark.createDataFrame(rows, "page_id bigint, url string, html string")


def records_of(spark, path):
    return {r.page_id: r for r in warc.page_records(warc.read_archives(spark, path)).collect()}


def inner_record(payload, length=None):
    return f"WARC/1.0\r\nContent-Length: {len(payload) if length is None else length}\r\n\r\n{payload}\r\n\r\n"


def test_round_trip_over_many_blocks_with_magic_in_payloads(spark, tmp_path):
    # made-up payloads that contain whole, truncated and misleading records
    tricky = [
        "WARC/1.0\r\n",
        "x" + inner_record("abc") + inner_record("WARC/1.1"),
        inner_record("abc"),
        inner_record("abc", 900) + "y" * 50,
        "WARC/1.",
        "\r\n\r\n",
        None,
        "",
        "é漢😀" * 3000,
    ]
    rows = [(i, f"http://h/{i}\r\nX: 1", tricky[i % len(tricky)] and f"{i}{tricky[i % len(tricky)]}") for i in range(400)]
    warc.write_archives(pages_of(spark, rows).coalesce(2), f"{tmp_path}/warc")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    try:
        got = records_of(spark, f"{tmp_path}/warc")
        payloads = {warc_id(r): bytes(r.payload) for r in warc.read_archives(spark, f"{tmp_path}/warc").collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(got) == len(rows)
    first = {}
    for i, _, html in rows:
        data = (html or "").encode()
        kept = first.setdefault(data, i)
        assert got[i].payload_bytes == len(data)
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if kept == i else ("revisit", kept))
        assert payloads[i] == (data if kept == i else b"")


def warc_id(record):
    return int(record.header.split("<urn:page:")[1].split(">")[0])


def test_small_payloads_can_stay_responses(spark, tmp_path):
    rows = [(2, None, "same"), (1, None, "same"), (4, "u", "longer"), (3, "u", "longer"), (3, "u", "longer"), (None, "u", "longer")]
    warc.write_archives(pages_of(spark, rows), f"{tmp_path}/warc", min_shared_bytes=5, compression="gzip")
    got = warc.page_records(warc.read_archives(spark, f"{tmp_path}/warc")).collect()
    kinds = sorted((r.page_id or 0, r.record_type, r.refers_to) for r in got)
    assert kinds == [(0, "revisit", 3), (1, "response", None), (2, "response", None), (3, "response", None), (3, "response", None), (4, "revisit", 3)]


def test_what_follows_a_damaged_record_is_left_out(spark, tmp_path):
    good = inner_record("one") + inner_record("two")
    damaged = inner_record("three", 999) + inner_record("four")
    (tmp_path / "warc").mkdir()
    (tmp_path / "warc" / "a.warc").write_bytes((good + damaged).encode())
    (tmp_path / "warc" / "b.warc").write_bytes(b"junk" + good.encode())
    (tmp_path / "warc" / "c.warc").write_bytes(b"WARC/1.0\r\nContent-Length: 2\r\n\r\n\xff\xfe\r\n\r\n")
    got = warc.read_archives(spark, f"{tmp_path}/warc").collect()
    assert sorted(bytes(r.payload) for r in got) == [b"one", b"two", b"\xff\xfe"]


def test_dates_are_utc_in_any_session(spark, tmp_path):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        warc.write_archives(pages_of(spark, [(1, "u", "x")]), f"{tmp_path}/warc")
        [record] = warc.read_archives(spark, f"{tmp_path}/warc").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    written = datetime.fromisoformat(record.header.split("WARC-Date: ")[1].split("\r\n")[0])
    assert abs((datetime.now(UTC) - written).total_seconds()) < 600


def test_empty_table(spark, tmp_path):
    warc.write_archives(pages_of(spark, []), f"{tmp_path}/warc")
    assert warc.read_archives(spark, f"{tmp_path}/warc").collect() == []
