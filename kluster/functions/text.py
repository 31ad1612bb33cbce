"""Column expressions for tokenizing, cleaning and hashing text.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Default width of the hashed feature space (2^20 buckets).
NUM_FEATURES = 1 << 20

#: Java regex for one Unicode white-space character (space, tab, line breaks,
#: no-break space and the rest of the White_Space property).
WHITE_SPACE = r"\p{IsWhite_Space}"
NOT_WHITE_SPACE = r"\P{IsWhite_Space}"

#: Characters removed from each word in the default (ASCII) cleaning.
ASCII_NON_WORD = r"[^A-Za-z0-9_\p{IsWhite_Space}]"

#: Characters removed from each word in the Unicode cleaning: anything that is
#: not a letter, a number or an underscore.
UNICODE_NON_WORD = r"[^\p{L}\p{N}_\p{IsWhite_Space}]"


def split_on_space(text: Column | str) -> Column:
    """Split a line on the single space character the way the clustering jobs do.

    Empty tokens before or between spaces are kept, empty tokens at the end are
    dropped, an empty line gives ``['']`` and a line of only spaces gives ``[]``.
    Tabs, carriage returns, case and punctuation stay inside tokens.  Null text
    gives null.
    """
    text = F.col(text) if isinstance(text, str) else text
    # rtrim with an explicit set removes only U+0020, never tabs or CR.
    trimmed = F.rtrim(text, F.lit(" "))
    return (
        F.when(text.isNull(), F.lit(None).cast("array<string>"))
        .when(text == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def clean_text(text: Column | str, unicode: bool = False) -> Column:
    """Clean a text as the corpus preparation does.

    The text is split on runs of Unicode white space; each word loses every
    character that is not a word character (ASCII letter, digit or underscore
    by default; any letter, number or underscore with ``unicode=True``), is
    lower-cased, and is dropped if nothing is left.  The result joins the
    remaining words with single spaces ('' when none).  Null stays null.

    Removing characters never merges two words, because white space is kept
    until the final normalisation, so the whole text is cleaned at once.
    """
    text = F.col(text) if isinstance(text, str) else text
    if unicode:
        # lower-casing a capital can add a combining mark, which must go as well
        stripped = F.regexp_replace(F.lower(text), UNICODE_NON_WORD, "")
    else:
        stripped = F.lower(F.regexp_replace(text, ASCII_NON_WORD, ""))
    single = F.regexp_replace(stripped, WHITE_SPACE + "+", " ")
    return F.btrim(single, F.lit(" "))


def word_count(cleaned: Column | str) -> Column:
    """Number of words in a cleaned text (0 for '' or null)."""
    cleaned = F.col(cleaned) if isinstance(cleaned, str) else cleaned
    # named only once, as a filter would clean the text again for every mention
    return F.coalesce(F.array_size(F.array_remove(F.split(cleaned, " ", -1), "")), F.lit(0)).cast("int")


def bucket(token: Column | str, num_features: int = NUM_FEATURES) -> Column:
    """Hash bucket of a token.

    32-bit Murmur3 with seed 42 over the token's UTF-8 bytes (Spark's ``hash``),
    as a non-negative remainder modulo ``num_features``.  This is the bucket the
    classic RDD-based ``HashingTF`` uses; ``pyspark.ml.feature.HashingTF`` uses a
    different hash and must not be mixed with it.
    """
    token = F.col(token) if isinstance(token, str) else token
    return F.pmod(F.hash(token), F.lit(int(num_features))).cast("int")


def is_blank(text: Column | str) -> Column:
    """True when a non-null text has no character outside Unicode white space."""
    text = F.col(text) if isinstance(text, str) else text
    return text.isNotNull() & ~text.rlike(NOT_WHITE_SPACE)


# ---------------------------------------------------------------------------
# The same rules in DuckDB SQL, for checking Spark results outside Spark.

#: DuckDB expression: a text split as ``split_on_space`` does (``{col}`` is the text).
DUCKDB_SPLIT_ON_SPACE = (
    "CASE WHEN {col} IS NULL THEN NULL WHEN {col} = '' THEN [''] "
    "WHEN rtrim({col}, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim({col}, ' '), ' ') END"
)

#: RE2 class of Unicode white space (the White_Space property).
DUCKDB_WHITE_SPACE = "\\t\\n\\x0b\\x0c\\r \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}"

#: DuckDB expression: ``clean_text`` in ASCII mode (``{col}`` is the text).
DUCKDB_CLEAN_ASCII = (
    "trim(regexp_replace(lower(regexp_replace({col}, '[^A-Za-z0-9_" + DUCKDB_WHITE_SPACE + "]', '', 'g')), "
    "'[" + DUCKDB_WHITE_SPACE + "]+', ' ', 'g'), ' ')"
)

#: DuckDB query over a relation ``toks(token)`` giving ``token, bucket``: 32-bit
#: Murmur3, seed 42, over the UTF-8 bytes with each tail byte mixed as its own
#: sign-extended block, then the remainder modulo 2^20.
DUCKDB_TOKEN_BUCKETS = """
SELECT token, h6 % 1048576 AS bucket FROM (
  SELECT token,
    encode(token) AS e,
    octet_length(e) AS n,
    list_transform(range(n), lambda i: ('0x' || substr(hex(e), 2 * i + 1, 2))::BIGINT) AS b,
    list_concat(
      list_transform(range(n // 4), lambda j: b[4 * j + 1] + b[4 * j + 2] * 256 + b[4 * j + 3] * 65536 + b[4 * j + 4] * 16777216),
      list_transform(range(4 * (n // 4), n), lambda i: CASE WHEN b[i + 1] >= 128 THEN b[i + 1] + 4294967040 ELSE b[i + 1] END)
    ) AS ks,
    list_transform(ks, lambda k:
      ((((((k::HUGEINT * 3432918353) % 4294967296)::BIGINT << 15) | (((k::HUGEINT * 3432918353) % 4294967296)::BIGINT >> 17)) & 4294967295)::HUGEINT * 461845907) % 4294967296
    ) AS mixed,
    list_reduce(list_prepend(42::HUGEINT, mixed), lambda h, k:
      ((((xor(h::BIGINT, k::BIGINT) << 13) | (xor(h::BIGINT, k::BIGINT) >> 19)) & 4294967295)::HUGEINT * 5 + 3864292196) % 4294967296
    )::BIGINT AS h0,
    xor(h0, n) AS h1,
    xor(h1, h1 >> 16) AS h2,
    ((h2::HUGEINT * 2246822507) % 4294967296)::BIGINT AS h3,
    xor(h3, h3 >> 13) AS h4,
    ((h4::HUGEINT * 3266489909) % 4294967296)::BIGINT AS h5,
    xor(h5, h5 >> 16) AS h6
  FROM toks
)
"""
