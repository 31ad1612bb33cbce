"""Quality rules for documents, and verdicts on the hosts they come from.

Every document gets counts of its words, symbols, repeated lines and repeated word
windows, and fails if it is too short, repeats itself too much or is ridden with
symbols.  ``base_failed`` tells of the first two rules only.  Failures are then summed by
host.  Most hosts have few documents, so their plain failure rates are
noisy: an empirical beta prior, fitted to the rates of all hosts, shrinks them
towards the mean rate of all hosts.  Documents of a host whose shrunk rate lies far above that
mean are rejected along with it.

A null or empty text has no words and fails.  Documents without a host are judged on
their own text only.  Repeated rows count as often as they occur.  An empty table
gives an empty result.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kluster.workdir import materialize, new_folder

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
WINDOW = 5

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
#: Symbols per hundred words; prose stays below, leftovers of markup and tables do not.
MAX_SYMBOL_PERCENT = 10
#: A host is rejected when its expected share of failures exceeds the mean of all hosts by more than this.
MAX_EXCESS = 0.3


def repeated_words(words: list[bytes]) -> int:
    """Words inside a window of five that occurs twice or more in the list."""
    if len(words) <= WINDOW:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), dtype=np.int64, count=len(words))
    n = len(words) - WINDOW + 1
    window = ids[:n]
    distinct = len(numbers)
    for k in range(1, WINDOW):  # number windows of k + 1 words exactly, without hashing
        window = window * len(numbers) + ids[k : k + n]
        distinct *= len(numbers)
        if distinct * len(numbers) >= 2**63:
            window = np.unique(window, return_inverse=True)[1]
            distinct = n
    order = np.argsort(window)
    equal = window[order[1:]] == window[order[:-1]]
    repeated = np.zeros(n, dtype=bool)
    repeated[order[1:][equal]] = True
    repeated[order[:-1][equal]] = True
    if not repeated.any():
        return 0
    covered = np.zeros(len(words), dtype=bool)
    for k in range(WINDOW):
        covered[k : k + n] |= repeated
    return int(covered.sum())


def measure(text: str) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one text."""
    words = text.encode().split()  # on bytes, white space is exactly SPACES
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def measure_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        rows = [measure(t.as_py() or "") for t in texts]
        columns = np.array(rows, dtype=np.int64).reshape(-1, len(MEASURES)).T
        yield pa.StructArray.from_arrays([pa.array(c) for c in columns], MEASURES)


def text_measures(text: Column) -> Column:
    """Word, symbol and repetition counts of a text column, as a struct."""
    return F.arrow_udf(measure_batches, f"struct<{','.join(f'{name}:bigint' for name in MEASURES)}>")(text)


def fails_rules(n_words: Column, n_repeat_words: Column) -> Column:
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def is_poor(measures: Column) -> Column:
    """Whether a text fails any rule, the one on symbols included."""
    n_words = measures["n_words"]
    return fails_rules(n_words, measures["n_repeat_words"]) | (100 * measures["n_symbols"] > MAX_SYMBOL_PERCENT * n_words)


def host_verdicts(judged: DataFrame, max_excess: float = MAX_EXCESS, failed: str = "base_failed") -> DataFrame:
    """One row per host: ``host, n_docs, n_failed, failure_rate, host_kept``.

    ``judged`` has ``host`` and the boolean column that ``failed`` names.  The beta prior's mean is
    the mean of the hosts' rates, and its weight in documents follows from their
    variance by the method of moments; with equal rates or a single host it is one
    document.
    """
    hosts = judged.where(F.col("host").isNotNull()).groupBy("host").agg(
        F.count(F.lit(1)).alias("n_docs"), F.count_if(failed).alias("n_failed")
    )
    rate = F.col("n_failed") / F.col("n_docs")
    spread = F.col("mean") * (1 - F.col("mean"))
    weight = F.when(F.col("variance") > 0, F.greatest(spread / F.col("variance") - 1, F.lit(1.0))).otherwise(1.0)
    prior = hosts.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("variance")).select("mean", weight.alias("weight"))
    shrunk = (F.col("n_failed") + F.col("mean") * F.col("weight")) / (F.col("n_docs") + F.col("weight"))
    return (
        hosts.join(F.broadcast(prior))  # the prior is one row
        .withColumn("failure_rate", shrunk)
        .select("host", "n_docs", "n_failed", "failure_rate", (F.col("failure_rate") - F.col("mean") <= max_excess).alias("host_kept"))
    )


def judge_documents(documents: DataFrame, key: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Measures and verdict per row: the key, ``host``, the measures, ``base_failed`` and ``kept``."""
    spark = documents.sparkSession
    measured = documents.select(key, F.col(host_col).alias("host"), text_measures(F.col(text_col)).alias("m"))
    base_failed = fails_rules(F.col("m.n_words"), F.col("m.n_repeat_words"))
    judged = measured.select(key, "host", "m.*", base_failed.alias("base_failed"), is_poor(F.col("m")).alias("poor"))
    # a few numbers per document, read twice: for the hosts and for the result
    judged = materialize(judged, new_folder(spark, "quality"))
    hosts = host_verdicts(judged, failed="poor").select("host", "host_kept")
    kept = ~F.col("poor") & F.coalesce("host_kept", F.lit(True))
    return judged.join(hosts, "host", "left").select(key, "host", *MEASURES, "base_failed", kept.alias("kept"))


def keep_good_documents(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that pass, with their columns unchanged.

    The verdict depends on the text and the host alone, so the rules are applied in
    place and only rejected hosts are looked up.
    """
    m = text_measures(F.col("text"))
    judged = documents.select(F.col("source").alias("host"), m.alias("m")).select("host", is_poor(F.col("m")).alias("poor"))
    hosts = host_verdicts(judged, failed="poor")
    rejected = materialize(hosts.where(~F.col("host_kept")).select("host"), new_folder(documents.sparkSession, "hosts"))
    checked = documents.select(F.struct(*documents.columns).alias("row"), m.alias("m"))
    good = checked.where(~is_poor(F.col("m")))
    return good.join(rejected, F.col("row.source") == F.col("host"), "left_anti").select("row.*")


def judge_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document; its host is the column ``source``."""
    judged = judge_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return judged.select("doc_id", *MEASURES, "base_failed", "kept")
