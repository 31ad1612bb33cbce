"""Finds credentials in texts: keyword prefilter, anchored patterns, checksums.

An Aho-Corasick automaton finds every place where a credential can begin.  The
pattern of that keyword is then tried at exactly that place, so a text without
keywords costs one linear scan.  Tokens with an embedded checksum are kept only if
the checksum is right.  Long runs of hexadecimal digits have no keyword and are
found by their length.

Spans are ``kind, start, end`` in code points, the end exclusive.  Within a kind they
run from left to right without overlaps.  A null or empty text has no spans.  Rows
are independent: repeated rows give repeated results, and extra columns are kept.
"""

import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:int,end:int>>"
SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

#: Order of kinds that start at the same place.
KINDS = ["assign", "access", "hex", "token"]

ASSIGNMENT = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX_RUN = re.compile(r"[0-9a-f]{24,}")
#: Service tokens: a prefix, 30 random characters and their CRC-32 in six base-62 digits.
CHECKED_TOKEN = re.compile(r"(?:gh[oprsu]|npm)_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")

BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

KEYWORDS = {
    **dict.fromkeys(["password", "passwd", "secret", "token", "apikey", "api_key"], "assign"),
    "akia": "access",
    **dict.fromkeys(["gho_", "ghp_", "ghr_", "ghs_", "ghu_", "npm_"], "token"),
}

LOWER_ASCII = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def lowered(text: str) -> str:
    """Lower case at unchanged positions; only the ASCII letters matter to the keywords."""
    low = text.lower()
    return low if len(low) == len(text) else text.translate(LOWER_ASCII)


def checksum_holds(body: str, check: str) -> bool:
    """Whether ``check`` is the CRC-32 of ``body`` in base 62."""
    n, digits = zlib.crc32(body.encode()), ""
    for _ in range(len(check)):
        n, digit = divmod(n, 62)
        digits = BASE62[digit] + digits
    return n == 0 and digits == check


def accepted(kind: str, match: re.Match) -> bool:
    if kind == "assign":
        return len(match[1]) >= 6
    if kind == "access":
        return len(match[0]) >= 20
    return checksum_holds(match[1], match[2])


PATTERNS = {"assign": ASSIGNMENT, "access": ACCESS_KEY, "token": CHECKED_TOKEN}


def keyword_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        automaton.add_word(word, (len(word) - 1, kind))
    automaton.make_automaton()
    return automaton


def find_spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """Spans of one text, ordered by start and then by kind."""
    spans = [("hex", *m.span()) for m in HEX_RUN.finditer(text)]
    free = dict.fromkeys(PATTERNS, 0)  # where each kind's last match ended, accepted or not
    for last, (back, kind) in automaton.iter(lowered(text)):
        start = last - back
        if start >= free[kind] and (match := PATTERNS[kind].match(text, start)):
            free[kind] = match.end()
            if accepted(kind, match):
                spans.append((kind, start, match.end()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def spans_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    automaton = keyword_automaton()
    for texts in batches:
        found = [find_spans(t.as_py() or "", automaton) for t in texts]
        yield pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans] for spans in found], SPANS_ARROW)


def joined_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined in their order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def find_secrets(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """``documents`` with the array column ``secrets`` (replaced if it exists)."""
    return documents.withColumn("secrets", F.arrow_udf(spans_of, SPANS)(text_col))


def scan_documents_for_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials of every document: counts by kind, all spans, and a digest.

    The digest covers the three kinds without a checksum, so it stays the same when
    further token formats are added.
    """
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    unchecked = F.filter("secrets", lambda s: s["kind"] != "token")
    return find_secrets(documents).select(
        "doc_id",
        *(count_kind(F.col("secrets"), kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(joined_spans(unchecked).cast("binary"), 256).alias("base_sha256"),
        joined_spans(F.col("secrets")).alias("spans"),
    )
