"""Text quality rules whose failures are also judged per host.

Every document is measured and checked against rules. A host's failure rate is the mean
of a beta posterior: its own failures and documents, plus a prior fitted to all hosts by
the method of moments. A host with few documents thus stays near the usual rate, and one
with many speaks for itself. A document is dropped if it fails a rule, or if its host's
rate exceeds ``max_host_rate``.

Only DataFrame functions are used; repeated windows are found by sorting hashes within
the row, so no text or window is shuffled.

Defined results for odd rows: a null, empty or blank text has no words and fails; null
hosts are judged as one host; repeated rows count as often as they occur; an empty table
gives no rows; a single host shrinks to its own rate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.shrinkage import beta_prior
from keyflow.llm.tables import read_table, store, word_array

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\f\r"
WINDOW = 8  # words of a passage that counts as repeated
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# Further rules: symbols per word, and lines that repeat an earlier one.
MAX_SYMBOLS_PER_WORD = 0.5
MAX_DUPLICATE_LINE_SHARE = 0.5
# Above this rate most of a host's documents fail.
DEFAULT_MAX_HOST_RATE = 0.5


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row, not once per mention."""
    return F.transform(F.array(value), use)[0]


def n_symbols(text: Column) -> Column:
    return F.length(text) - F.length(F.translate(text, SYMBOLS, ""))


def n_duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0)
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def _covered(windows: Column) -> Column:
    """Words inside windows whose hash occurs twice or more, from all window hashes."""
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(ordered: Column) -> Column:
        def same(x: Column, j: Column) -> Column:
            return F.coalesce(F.get(ordered, j)["h"] == x["h"], F.lit(False))

        twice = F.filter(ordered, lambda x, j: same(x, j - 1) | same(x, j + 1))
        return F.array_sort(F.transform(twice, lambda x: x["i"]))

    # Each start covers up to the next one, or the whole window.
    start = F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last"))
    return F.aggregate(
        let(placed, repeated),
        start,
        lambda seen, i: F.struct(
            (seen["words"] + F.least(i - seen["last"], F.lit(WINDOW))).alias("words"), i.alias("last")
        ),
        lambda seen: seen["words"],
    )


def n_repeated_words(words: Column) -> Column:
    """Words in 8-word windows that the text holds twice or more, the first included."""

    def count(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - WINDOW)
        hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + j) for j in range(WINDOW)]))
        covered = let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), _covered(h)).otherwise(0))
        return F.when(F.size(w) > WINDOW, covered).otherwise(0)

    return let(words, count)


def measure(docs: DataFrame, host: str) -> DataFrame:
    """Measures and rule failures of every text; the texts themselves are left out."""
    text = F.coalesce(F.col("text"), F.lit(""))
    measured = docs.select(
        "doc_id",
        F.col(host).alias("host"),
        let(
            word_array(text),
            lambda w: F.struct(F.size(w).cast("long").alias("n_words"), n_repeated_words(w).cast("long").alias("n_repeat_words")),
        ).alias("w"),
        F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
        n_symbols(text).cast("long").alias("n_symbols"),
        n_duplicate_lines(text).cast("long").alias("n_dup_lines"),
        F.size(F.split(text, "\n")).alias("n_lines"),
    ).select("*", "w.*").drop("w")
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    other_failed = (F.col("n_symbols") > MAX_SYMBOLS_PER_WORD * F.col("n_words")) | (
        F.col("n_dup_lines") > MAX_DUPLICATE_LINE_SHARE * F.col("n_lines")
    )
    return measured.withColumn("base_failed", base_failed).withColumn("failed", base_failed | other_failed)


def host_rates(measured: DataFrame) -> DataFrame:
    """Shrunken failure rate per host: ``host, documents, failures, host_rate``."""
    hosts = store(
        measured.groupBy("host").agg(
            F.count(F.lit(1)).alias("documents"), F.sum(F.col("failed").cast("long")).alias("failures")
        ),
        "host_rules",
    )
    mean, weight = beta_prior(hosts, "documents", "failures")
    return hosts.withColumn("host_rate", (F.col("failures") + weight * mean) / (F.col("documents") + weight))


def judge(docs: DataFrame, host: str = "source", max_host_rate: float = DEFAULT_MAX_HOST_RATE) -> DataFrame:
    """Every document's measures, its host's rate and whether it is ``kept``."""
    measured = store(measure(docs, host), "host_rules")
    rates = store(host_rates(measured), "host_rules").select(F.col("host").alias("__host"), "host_rate")
    return (
        measured.join(rates, measured["host"].eqNullSafe(rates["__host"]))
        .drop("__host")
        .withColumn("kept", ~F.col("failed") & (F.col("host_rate") <= max_host_rate))
    )


def documents_by_host_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule measures and verdict of every document, with its source as the host."""
    return judge(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "host", "host_rate",
    )
