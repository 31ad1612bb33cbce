r"""Finds personal data in texts: fixed formats, and identifiers learnt from their context.

Fixed formats are e-mail addresses, IP addresses, payment cards and phone numbers.
Further identifiers are found by bootstrapping, with the known entities as seeds.  A
lexical pattern is the last one, two or three words in front of a value, as in ``call me at
555-0134``, ``tel: 555-0134`` or ``id = 44``; spaces and a separator may stand between.
Patterns and the values they introduce form a graph that is scored in turns: a pattern is
worth the average of its distinct values, a value that is no seed is worth its best
pattern.  Identifier-like values behind trusted patterns are reported as kind ``context``.
Words that mostly stand before ordinary words, such as ``the``, take no part.

All of it is built from column functions, joins and aggregations.  Spans are in code
points, the end exclusive; within a kind they run from left to right without overlaps.
Null and empty texts have none.  Rows are judged one by one, so repeated rows get the
same spans.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kluster.workdir import materialize, new_folder

#: Possessive quantifiers match the same texts as plain ones here, and never backtrack.
#: What stands before a match keeps long runs of its characters from being tried again and again.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Without this a text cannot match the format.
NEEDED = {"email": "@", "ip": ".", "card": "", "phone": "+"}

OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

#: A value that words may introduce: a token with a digit or an @ before any separator, or
#: any token after a label with its separator.  Groups of digits after single spaces belong to it, closing
#: punctuation does not.
VALUE = (
    r"(?:(?<=\p{L}[:=#]\x20?[\"'(]?)|(?<![^\s\"'<>,;():=#\[\]{}*|])(?=[^\s\"'<>,;():=#\[\]{}*|0-9@]*+[0-9@]))"
    r"[\p{L}\p{N}+@_](?:[^\s\"'<>,;)]*[\p{L}\p{N}_])?+(?:(?<=[0-9])\x20[0-9]++(?:-[0-9]++)*+(?!\p{L}))*+"
)
#: Up to three words at the end of what stands before a value.
WORDS_BEFORE = r"(?<![\p{L}\p{N}_'-])((?:\p{L}[\p{L}\p{M}_'-]*+\s++){0,2}\p{L}[\p{L}\p{M}_'-]*+)[\s.:=#\"'(]*+\z"
#: Characters before a value in which these words are looked for.
NEARBY = 100

#: Matches whose places are added up in one list.  Lists are copied as they grow, so long ones are
#: built from parts.
PART = 200

TURNS = 3
#: A pattern is trusted from this score on, if it introduces so many distinct seeds.
TRUSTED = 0.8
LEAST_SEEDS = 5
#: Of all places where a pattern's words stand, the least share that introduces values.
LEAST_INTRODUCING = 0.5

#: Words with nothing but white space between them.
WORD = r"\p{L}[\p{L}\p{M}_'-]*+(?![\p{N}@])"
WORDS_IN_A_ROW = rf"(?<![\p{{L}}\p{{N}}_'-]){WORD}(?:\s++{WORD})*+"

SPANS = "array<struct<start:int,end:int,value:string>>"
PLACED = "array<struct<start:int,end:int,value:string,before:string>>"


def matches_of(text: Column, pattern: str, needed: str = "") -> Column:
    """The substrings that match, or null for a text that lacks what every match needs."""
    return F.when(F.contains(text, F.lit(needed)), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))


def placed(matches: Column, text: Column, pattern: str) -> Column:
    """Adds the places to all matches of ``pattern``, and the ``NEARBY`` characters before each.

    Splitting by the same pattern gives the text between the matches, and the lengths of
    both add up to the places.
    """
    none = F.array().cast(PLACED)
    start = F.struct(F.lit(0).alias("end"), F.lit("").alias("tail"), none.alias("spans"))

    def tail(*parts: Column) -> Column:
        return F.substring(F.concat(*parts), -NEARBY, NEARBY)

    def add(found: Column, match: Column) -> Column:
        start = found["end"] + F.char_length(match["gap"])
        end = start + F.char_length(match["value"])
        span = F.struct(start.alias("start"), end.alias("end"), match["value"].alias("value"), tail(found["tail"], match["gap"]).alias("before"))
        return F.struct(end.alias("end"), tail(found["tail"], match["gap"], match["value"]).alias("tail"), F.concat(found["spans"], F.array(span)).alias("spans"))

    gaps = F.slice(F.split(text, pattern, -1), 1, F.size(matches))
    pairs = F.zip_with(matches, gaps, lambda m, g: F.struct(m.alias("value"), g.alias("gap")))
    firsts = F.sequence(F.lit(1), F.size(matches), F.lit(PART))
    # as the element of an array, a value is computed once and not for every use
    parts = F.transform(F.array(pairs), lambda whole: F.transform(firsts, lambda i: F.slice(whole, i, PART)))[0]

    def add_part(found: Column, part: Column) -> Column:
        added = F.array(F.aggregate(part, found.withField("spans", none), add))
        return F.transform(added, lambda a: a.withField("spans", F.concat(found["spans"], F.array(a["spans"]))))[0]

    whole = start.withField("spans", F.array().cast(f"array<{PLACED}>"))
    return F.when(F.size(matches) > 0, F.flatten(F.aggregate(parts, whole, add_part, lambda found: found["spans"]))).otherwise(none)


def luhn_holds(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""

    def worth(i: Column) -> Column:
        digit = F.substring(F.reverse(digits), i, 1).cast("int")
        doubled = F.when(i % 2 == 0, digit * 2).otherwise(digit)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    places = F.sequence(F.lit(1), F.length(digits))
    return F.aggregate(F.transform(places, worth), F.lit(0), lambda a, b: a + b) % 10 == 0


def accepted(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), luhn_holds(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def with_spans(texts: DataFrame) -> DataFrame:
    """``key, row`` and one array of spans per fixed format and for ``introduced`` values.

    The latter have the ``words`` before them.

    ``texts`` has ``key, text``.  The matches are a step of their own, because the places
    refer to them several times.
    """
    patterns = FORMATS | {"introduced": VALUE}
    found = texts.select("*", *(matches_of(F.col("text"), p, NEEDED.get(kind, "")).alias(kind) for kind, p in patterns.items()))

    def spans(kind: str) -> Column:
        all_spans = placed(F.col(kind), F.col("text"), patterns[kind])
        if kind == "introduced":
            words = F.transform(all_spans, lambda s: s.withField("words", F.lower(F.regexp_extract(s["before"], WORDS_BEFORE, 1))).dropFields("before"))
            return F.filter(words, lambda s: s["words"] != "")
        return F.transform(F.filter(all_spans, lambda s: accepted(kind, s["value"])), lambda s: s.dropFields("before"))

    return found.select("key", F.monotonically_increasing_id().alias("row"), *(spans(kind).alias(kind) for kind in patterns))


def introduced_values(found: DataFrame) -> DataFrame:
    """Every value with each pattern before it: ``row, pattern, value, start, end, seed``."""

    def placed_at(place: str, spans: Column, words: Callable[[Column], Column]) -> Column:
        return F.transform(spans, lambda s: F.struct(s[place].alias("at"), s["start"], s["end"], s["value"], words(s).alias("words")))

    known = placed_at("start", F.concat(*FORMATS), lambda s: F.lit(None).cast("string"))
    introduced = placed_at("end", F.col("introduced"), lambda s: s["words"])
    some = found.where(F.size("introduced") > 0)
    spans = some.select("row", F.explode(F.concat(introduced, known)).alias("s"))
    # of the known spans that start before a value's end, the one that reaches farthest overlaps it if any does
    by_place = Window.partitionBy("row").orderBy("s.at", F.col("s.words").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    farthest = F.max(F.when(F.col("s.words").isNull(), F.struct("s.end", "s.value"))).over(by_place)
    spans = spans.withColumn("farthest", farthest).where("s.words is not null")
    seed = F.when(F.col("farthest.end") > F.col("s.start"), F.col("farthest"))
    words = F.split("s.words", r"\s+")
    patterns = F.transform(F.sequence(F.lit(1), F.size(words)), lambda n: F.array_join(F.slice(words, -n, n), " "))
    return spans.select(
        "row",
        F.explode(patterns).alias("pattern"),
        F.coalesce(seed["value"], "s.value").alias("value"),
        "s.start",
        "s.end",
        seed.isNotNull().alias("seed"),
    )


def commonplace_patterns(values: DataFrame, texts: DataFrame) -> DataFrame:
    """Patterns with enough seeds to be trusted that mostly stand before ordinary words.

    ``texts`` has ``text``.  All places of one to three words in a row are counted, once the
    table of patterns has sorted out the others.
    """
    spark = values.sparkSession
    used = values.groupBy("pattern").agg(F.count(F.lit(1)).alias("introducing"), F.count_if("seed").alias("seeds"))
    used = materialize(used.where(F.col("seeds") >= LEAST_SEEDS), new_folder(spark, "used-patterns"))
    rows = texts.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(WORDS_IN_A_ROW), F.lit(0))).alias("words"))
    words = rows.select(F.split("words", r"\s+").alias("words"))

    def ending_at(word: Column, i: Column) -> Column:
        before, first = F.get("words", i - 1), F.get("words", i - 2)
        two = F.concat_ws(" ", before, word)
        return F.array(word, F.when(i > 0, two), F.when(i > 1, F.concat_ws(" ", first, two)))

    places = words.select(F.explode(F.flatten(F.transform("words", ending_at))).alias("pattern"))
    counts = places.join(used.select("pattern"), "pattern").groupBy("pattern").agg(F.count(F.lit(1)).alias("places"))
    return used.join(counts, "pattern").where(F.col("introducing") < LEAST_INTRODUCING * F.col("places")).select("pattern")


def trusted_patterns(values: DataFrame, texts: DataFrame) -> DataFrame:
    """Patterns whose values are personal data, by scoring the graph of patterns and values."""
    spark = values.sparkSession
    values = values.join(commonplace_patterns(values, texts), "pattern", "left_anti")
    graph = materialize(values.groupBy("pattern", "value").agg(F.max("seed").alias("seed")), new_folder(spark, "pattern-graph"))
    worth = graph.withColumn("worth", F.col("seed").cast("double"))
    for turn in range(TURNS):
        # one more value than there are keeps patterns with few values below the threshold
        patterns = worth.groupBy("pattern").agg(
            (F.sum("worth") / (F.count(F.lit(1)) + 1)).alias("score"), F.count_if("seed").alias("seeds")
        )
        patterns = materialize(patterns, new_folder(spark, "patterns"))
        if turn < TURNS - 1:
            best = graph.join(patterns, "pattern").groupBy("value").agg(F.max("score").alias("best"))
            worth = graph.join(best, "value").withColumn("worth", F.when(F.col("seed"), 1.0).otherwise(F.col("best")))
    return patterns.where((F.col("score") >= TRUSTED) & (F.col("seeds") >= LEAST_SEEDS)).select("pattern")


def find_personal_data(documents: DataFrame, key: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The key and one array of spans per kind: ``email, ip, card, phone, context``."""
    spark = documents.sparkSession
    texts = documents.select(F.col(key).alias("key"), F.col(text_col).alias("text"))
    found = materialize(with_spans(texts), new_folder(spark, "personal-data"))
    values = introduced_values(found)
    unseen = values.where(~F.col("seed")).join(trusted_patterns(values, texts), "pattern").groupBy("row").agg(
        F.array_sort(F.collect_set(F.struct("start", "end", "value"))).alias("context")
    )
    context = F.coalesce("context", F.array().cast(SPANS)).alias("context")
    return found.join(unseen, "row", "left").select(F.col("key").alias(key), *FORMATS, context)


def joined_spans(kinds: list[str]) -> Column:
    """``kind:start:end`` of all spans by kind and then by start, comma-joined."""

    def of(kind: str) -> Column:
        return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    return F.array_join(F.concat(*map(of, kinds)), ",")


def scan_documents_for_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts and a digest of the fixed formats, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select(
        "doc_id",
        *(F.size(kind).cast("bigint").alias(f"n_{kind}") for kind in FORMATS),
        F.sha2(joined_spans(list(FORMATS)).cast("binary"), 256).alias("base_sha256"),
        joined_spans([*FORMATS, "context"]).alias("spans"),
    )
