r"""Writes pages as WARC archives and reads archives back with verified record boundaries.

Writing: every page becomes one record of a ``.warc`` file.  A payload that several
pages share is stored once, as the response of the smallest page id; the others
become revisit records that refer to it.

Reading: archives are read in blocks, in parallel.  ``WARC/1.`` can also occur inside a
payload, so every occurrence is only a candidate.  Its content length gives the offset
where its successor must begin.  Candidates that follow each other without a gap form
runs, pointer jumping over the runs finds all candidates that can be reached from the
start of the file, and the others are part of a payload.

Records after a damaged one cannot be reached and are left out, as is a record cut off
by the end of its file.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kluster.workdir import materialize, new_folder

MAGIC = "WARC/1."
BREAK = "\r\n"
END_OF_HEADER = BREAK * 2
END_OF_RECORD = BREAK * 2

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: Base-32 digits as numbers are written, and as RFC 4648 writes them.
NUMBER_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base 32: ten hexadecimal digits are eight base-32 digits."""
    hexadecimal = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(hexadecimal, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.upper(F.concat(*parts)), NUMBER_DIGITS, BASE32_DIGITS)


def header_line(name: str, value: Column) -> Column:
    """``name: value``, or nothing for a null value; line breaks cannot enter a header."""
    clean = F.regexp_replace(value.cast("string"), r"[\r\n]+", " ")
    return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit(BREAK)), F.lit(""))


def write_archives(pages: DataFrame, path: str, min_shared_bytes: int = 0, compression: str = "none") -> None:
    """Write ``page_id, url, html`` as WARC files under ``path``, one record per row.

    Payloads of at least ``min_shared_bytes`` that repeat are stored once.  A null html
    is an empty payload.  Rows that repeat the smallest page id of a payload are all
    responses.  With ``compression`` ``gzip`` a file is smaller but read by one task.
    """
    spark = pages.sparkSession
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("payload"), base32_sha1(payload.cast("binary")).alias("digest"))
    large = pages.where(F.octet_length("payload") >= min_shared_bytes).select("page_id", "digest")
    shared = large.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id"))
    shared = shared.where(F.col("first_id") < F.col("last_id")).select("digest", "first_id")
    # stored first, so that the planner knows the size and moves the payloads only if it must
    shared = materialize(shared, new_folder(spark, "shared-payloads"))
    revisit = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    revisit &= F.octet_length("payload") >= min_shared_bytes
    stored = F.when(revisit, "").otherwise(F.col("payload"))
    record = F.concat(
        F.lit(f"{MAGIC}1{BREAK}"),
        header_line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header_line("WARC-Record-ID", F.format_string("<urn:page:%s>", F.coalesce(F.col("page_id").cast("string"), F.lit("")))),
        header_line("WARC-Date", F.lit(datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))),
        header_line("WARC-Target-URI", F.col("url")),
        header_line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        header_line("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        header_line("WARC-Refers-To", F.when(revisit, F.format_string("<urn:page:%s>", "first_id"))),
        header_line("X-Payload-Length", F.octet_length("payload")),
        header_line("Content-Type", F.lit("text/html; charset=utf-8")),
        header_line("Content-Length", F.octet_length(stored)),
        F.lit(BREAK),
        stored,
    )
    # the text writer ends each row with the separator that ends a WARC record
    records = pages.join(shared, "digest", "left").select(record.alias("value"))
    records.write.option("lineSep", END_OF_RECORD).option("compression", compression).text(path)


def header_field(header: Column, name: str) -> Column:
    """Value of a header field, null if it is missing."""
    return F.nullif(F.regexp_extract(header, rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1), F.lit(""))


def header_of(segment: Column) -> Column:
    return F.substring_index(segment, END_OF_HEADER, 1)


def content_length(header: Column) -> Column:
    return header_field(header, "Content-Length").try_cast("bigint")


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """The archives cut at every magic: ``file, block, pos, segment``.

    ``segment`` is what follows the magic, up to the next one.  The first segment of a
    file is what comes before its first magic.  The cut table is stored, because the
    numbers of rows are only stable within one scan.
    """
    cut = spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("pos"),
        F.col("value").alias("segment"),
    )
    folder = new_folder(spark, "warc-segments")
    cut.write.option("compression", "zstd").parquet(folder)
    return spark.read.parquet(folder)


def find_candidates(segments: DataFrame) -> DataFrame:
    """Offsets of every candidate record: ``file, block, pos, start, end, next``.

    ``end`` is where the next magic follows, and ``next`` is where the record's
    successor must begin, null without a readable content length.  A segment's offset is
    the total length of those before it in its block and in earlier blocks.
    """
    header = header_of(F.col("segment"))
    record = len(MAGIC) + F.octet_length(header) + len(END_OF_HEADER) + content_length(header) + len(END_OF_RECORD)
    sizes = segments.select(
        "file", "block", "pos",
        (F.octet_length("segment") + len(MAGIC)).cast("bigint").alias("size"),
        record.alias("record_size"),
    )
    sizes = materialize(sizes, new_folder(segments.sparkSession, "warc-sizes"))
    blocks = sizes.groupBy("file", "block").agg(F.sum("size").alias("block_size"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file", "block", F.coalesce(F.sum("block_size").over(earlier), F.lit(0)).alias("block_offset"))
    in_block = Window.partitionBy("file", "block").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    placed = sizes.withColumn("offset", F.coalesce(F.sum("size").over(in_block), F.lit(0))).join(blocks, ["file", "block"])
    # a segment begins after its magic; the first one of a file has none and gets a negative start
    start = F.col("block_offset") + F.col("offset") - len(MAGIC)
    return placed.select(
        "file", "block", "pos",
        start.alias("start"), (start + F.col("size")).alias("end"), (start + F.col("record_size")).alias("next"),
    )


def find_runs(candidates: DataFrame) -> DataFrame:
    """Adds ``run``: the start of the gapless run of records that a candidate lies in.

    A run begins at a candidate that its predecessor does not lead to, at the first of a
    block, and wherever a record from elsewhere leads.
    """
    order = Window.partitionBy("file", "block").orderBy("start")
    linked = candidates.withColumns({
        "follows": F.coalesce(F.lag("next").over(order) == F.col("start"), F.lit(False)),
        "leaves": F.coalesce(F.lead("start").over(order) != F.col("next"), F.lit(True)),
    })
    targets = linked.where("leaves").select("file", F.col("next").alias("start"), F.lit(True).alias("target")).distinct()
    marked = linked.join(targets, ["file", "start"], "left")
    head = F.when(~F.col("follows") | F.col("target").isNotNull(), F.col("start"))
    run = F.last(head, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return marked.select(*candidates.columns, run.alias("run"))


def reachable_runs(runs: DataFrame) -> DataFrame:
    """The runs that can be reached from the start of their file: ``file, run``.

    Pointer jumping: in each step the reached runs also reach what they point to, and
    every pointer moves on to its target's pointer, so the steps grow with the logarithm
    of the number of runs in a file.
    """
    spark = runs.sparkSession
    # a run's last record leads out of it
    links = runs.groupBy("file", "run").agg(F.max_by("next", "start").alias("to"))
    links = materialize(links, new_folder(spark, "warc-links"))
    starts = links.select("file", "run")
    reached, known = starts.where("run = 0"), -1
    while (now := reached.count()) > known:
        known = now
        onward = links.join(reached, ["file", "run"]).select("file", F.col("to").alias("run")).join(starts, ["file", "run"], "left_semi")
        reached = materialize(reached.unionByName(onward).distinct(), new_folder(spark, "warc-reached"))
        beyond = links.select("file", F.col("run").alias("to"), F.col("to").alias("beyond"))
        links = links.join(beyond, ["file", "to"]).select("file", "run", F.col("beyond").alias("to"))
        links = materialize(links, new_folder(spark, "warc-links"))
    return reached


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the WARC files under ``path``: ``file, header, payload``.

    ``payload`` is the record's content as binary, byte for byte.
    """
    segments = read_segments(spark, path)
    runs = materialize(find_runs(find_candidates(segments)), new_folder(spark, "warc-runs"))
    reached = reachable_runs(runs).withColumn("real", F.lit(True))
    judged = runs.join(reached, ["file", "run"], "left")
    # Nearly every segment is one whole record.  The others are few: pieces of payloads that
    # contain a magic, and damaged records.
    by_start = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, 0)
    owner = F.last(F.when(F.col("real"), F.struct("start", "next")), ignorenulls=True).over(by_start)
    other = judged.where("real is null or next is null or next != end")
    other = other.select("file", "block", "pos", "start", "end", owner.alias("owner"))
    other = materialize(other, new_folder(spark, "warc-pieces"))

    key = ["file", "block", "pos"]
    whole = segments.join(other, key, "left_anti").select("file", "segment")
    pieces = segments.join(other.where("start < owner.next"), key).groupBy("file", "owner").agg(
        F.array_sort(F.collect_list(F.struct("start", "segment"))).alias("pieces"), F.max("end").alias("end")
    )
    joined = pieces.where("end = owner.next").select("file", F.array_join("pieces.segment", MAGIC).alias("segment"))
    header = header_of(F.col("segment"))
    payload = F.substring(F.col("segment").cast("binary"), F.octet_length(header) + len(END_OF_HEADER) + 1, content_length(header).cast("int"))
    return whole.unionByName(joined).select("file", header.alias("header"), payload.alias("payload"))


def page_of(uri: Column) -> Column:
    return F.regexp_extract(uri, r"<urn:page:(-?\d+)>", 1).try_cast("bigint")


def page_records(records: DataFrame) -> DataFrame:
    """What archives say of each page: size and digest of its full payload, and where it is stored.

    A response is measured on the payload that was read; a revisit has none and carries
    the figures of the payload it refers to.
    """
    kind, digest = header_field(F.col("header"), "WARC-Type"), header_field(F.col("header"), "WARC-Payload-Digest")
    is_response = kind == "response"
    return records.select(
        page_of(header_field(F.col("header"), "WARC-Record-ID")).alias("page_id"),
        F.when(is_response, F.octet_length("payload")).otherwise(header_field(F.col("header"), "X-Payload-Length").try_cast("bigint")).alias("payload_bytes"),
        F.when(is_response, base32_sha1(F.col("payload"))).otherwise(F.substring_index(digest, ":", -1)).alias("payload_digest"),
        kind.alias("record_type"),
        page_of(header_field(F.col("header"), "WARC-Refers-To")).alias("refers_to"),
    )


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all ``pages`` as WARC archives, read them back in blocks, and list their records."""
    path = new_folder(spark, "archives")
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), path)
    return page_records(read_archives(spark, path))
