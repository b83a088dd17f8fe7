"""Word counts over a text log.

The classic job: lower-case every line, split it into words, count each word over
the whole log. Repeated deliveries of a line count once; null lines are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.functions.text import tokenize, tokenize_unicode
from keyflow.functions.wire import bytes_to_long, from_utf8, long_to_bytes, to_utf8
from keyflow.operators.ordered import DEFAULT_ROWS_PER_BUCKET, Agg, bucket_width, running
from keyflow.plans.strict import check
from keyflow.session import apply_job_settings, run_folder
from keyflow.sources.file_log import save_table, write_keyed_log
from keyflow.sources.logs import read_log, records
from keyflow.sources.versioned import VersionedTable

TOP_K = 20
# Frequent words: reported at or above this share of all words, and estimated
# within this share of all words.
FREQUENT_SHARE = 0.001
ESTIMATE_ERROR_SHARE = 0.0001


# --- transforms (DataFrame in, DataFrame out) -------------------------------------

def tokens_of(lines: DataFrame) -> DataFrame:
    """(seq, pos, word) for every kept piece of every non-null line."""
    return lines.where(F.col("value").isNotNull()).select(
        "seq", F.posexplode(tokenize(F.col("value"))).alias("pos", "word")
    )


def count_words(lines: DataFrame) -> DataFrame:
    """(word, n) over the lines; partial counts are made before the shuffle."""
    words = lines.where(F.col("value").isNotNull()).select(F.explode(tokenize(F.col("value"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def count_unicode_words(lines: DataFrame) -> DataFrame:
    words = lines.where(F.col("value").isNotNull()).select(
        F.explode(tokenize_unicode(F.col("value"))).alias("word")
    )
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def top_k(counts: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k most frequent words, ties by word; a distributed top-k, then ranks
    over at most k rows."""
    top = counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("word").asc()))
    return top.select(rank.cast("int").alias("rank"), "word", "n")


def running_counts(tokens: DataFrame, width: int) -> DataFrame:
    """For every word occurrence in (seq, pos) order, the word's count so far."""
    return running(
        tokens, ["word"], ["seq", "pos"], [Agg("n", "count", F.lit(1))], width=width
    ).select("seq", "pos", "word", "n")


def merge_counts(base: DataFrame, batch: DataFrame) -> DataFrame:
    """Add a batch's word counts into a stored count table."""
    return (
        base.alias("b")
        .join(batch.alias("c"), "word", "full")
        .select("word", (F.coalesce("b.n", F.lit(0)) + F.coalesce("c.n", F.lit(0))).alias("n"))
    )


def encode_counts(counts: DataFrame) -> DataFrame:
    """Counts in the log wire format: UTF-8 word as key, 8-byte big-endian count."""
    return counts.select(
        "word", to_utf8(F.col("word")).alias("word_bytes"), long_to_bytes(F.col("n")).alias("n_bytes")
    )


def decode_counts(encoded: DataFrame) -> DataFrame:
    return encoded.select(
        from_utf8(F.col("word_bytes")).alias("word"), "word_bytes", "n_bytes",
        bytes_to_long(F.col("n_bytes")).alias("n"),
    )


# --- jobs (spark, tables_dir) -> DataFrame ------------------------------------------

def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records(read_log(spark, tables_dir, "line_log"), "value")


def word_count(spark: SparkSession, tables_dir: str, on_error: str = "skip") -> DataFrame:
    """Count every lower-cased word of the text log; writes the table keyed by word."""
    apply_job_settings(spark)
    lines = _lines(spark, tables_dir)
    check("word_count", lines.where(F.col("value").isNull()).withColumn("reason", F.lit("null_value")), on_error)
    counts = count_words(lines)
    return save_table(counts, f"{run_folder(spark, 'word_count')}/counts")


def line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per word of every line, with its 0-based position in the line."""
    apply_job_settings(spark)
    return tokens_of(_lines(spark, tables_dir))


def running_word_counts(
    spark: SparkSession, tables_dir: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """Every word occurrence in log order with that word's count so far."""
    apply_job_settings(spark)
    log = read_log(spark, tables_dir, "line_log")
    width = bucket_width(log, rows_per_bucket=rows_per_bucket, rows=F.size(tokenize(F.col("value"))))
    return running_counts(tokens_of(records(log, "value")), width)


def word_count_unicode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts where letters of every script are word characters."""
    apply_job_settings(spark)
    return count_unicode_words(_lines(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """The k most frequent words with their counts and ranks."""
    apply_job_settings(spark)
    return top_k(count_words(_lines(spark, tables_dir)), k)


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct words (HyperLogLog++, about 1% standard error).

    Copies of a line cannot change a distinct count, so no de-duplication shuffle
    runs: the estimate is one partial sketch per task, merged once.
    """
    apply_job_settings(spark)
    log = read_log(spark, tables_dir, "line_log").where(F.col("value").isNotNull())
    words = log.select(F.explode(tokenize(F.col("value"))).alias("word"))
    return words.agg(F.approx_count_distinct("word", rsd=0.01).cast("double").alias("distinct_words"))


def approx_word_counts(
    spark: SparkSession,
    tables_dir: str,
    share: float = FREQUENT_SHARE,
    tracked: int = 200_000,
) -> DataFrame:
    """Frequent words and their counts in bounded memory.

    Pass 1 keeps a frequent-items sketch of at most ``tracked`` items per task
    (``approx_top_k``) and returns its top candidates; their number is bounded by
    ``4 / share``, which is what makes the driver fetch safe. Pass 2 recounts only
    those candidates (an ``IN`` filter over a bounded set, so at most that many
    groups), and reports the words at or above ``share`` of all words.
    """
    apply_job_settings(spark)
    words = tokens_of(_lines(spark, tables_dir)).select("word")
    k = int(4 / share)
    row = words.agg(
        F.expr(f"approx_top_k(word, {k}, {tracked})").alias("top"), F.count(F.lit(1)).alias("total")
    ).first()
    total = row["total"]
    candidates = [item["item"] for item in (row["top"] or [])]
    exact = (
        words.where(F.col("word").isin(candidates))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n_est"))
    )
    return exact.where(F.col("n_est") * F.lit(1.0 / share) >= F.lit(total))


def word_counts_encoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the counts as a keyed log in the wire format and read them back."""
    apply_job_settings(spark)
    encoded = encode_counts(count_words(_lines(spark, tables_dir)))
    written = write_keyed_log(
        encoded.select("word_bytes", "n_bytes"),
        f"{run_folder(spark, 'word_counts_encoded')}/log",
        key="word_bytes",
        order_by=(),
    )
    return decode_counts(written)


def word_count_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep a stored count table current by merging newly arrived lines into it.

    The log is cut at its median ``seq``; the first part is counted and stored as
    version 1, the second merged as batch 2. Merging batch 2 again is a no-op.
    """
    apply_job_settings(spark)
    lines = _lines(spark, tables_dir)
    cut = read_log(spark, tables_dir, "line_log").agg(F.percentile_approx("seq", 0.5, 10000)).first()[0]
    table = VersionedTable(spark, f"{run_folder(spark, 'word_count_upsert')}/counts")
    table.create(count_words(lines.where(F.col("seq") <= cut)), batch_id=1)
    batch = count_words(lines.where(F.col("seq") > cut))
    table.merge(2, lambda base: merge_counts(base, batch))
    table.merge(2, lambda base: merge_counts(base, batch))
    return table.read()


def line_log_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row's key and value as UTF-8 bytes, and the value decoded back."""
    apply_job_settings(spark)
    log = read_log(spark, tables_dir, "line_log")
    return log.select(
        "seq",
        to_utf8(F.col("key")).alias("key_bytes"),
        to_utf8(F.col("value")).alias("value_bytes"),
        from_utf8(to_utf8(F.col("value"))).alias("value_text"),
    )


def trending_words(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """The k words of each UTC week (from Monday) whose use rose most against the week
    before. A week's count also enters the next week as its count before, so one
    aggregation yields both; Spark keeps k words per task before it ranks a week."""
    apply_job_settings(spark)
    log = read_log(spark, tables_dir, "line_log")
    lines = records(log, "value", "ts").where(F.col("value").isNotNull())
    week = F.date_trunc("week", "ts").cast("date")
    words = lines.select(week.alias("week"), F.explode(tokenize(F.col("value"))).alias("word")).where("word <> ''")
    counts = words.groupBy("week", "word").agg(F.count(F.lit(1)).alias("c"))
    both = F.array(
        F.struct("week", F.col("c").alias("n"), F.lit(0).alias("n_before")),
        F.struct(F.date_add("week", 7).alias("week"), F.lit(0).alias("n"), F.col("c").alias("n_before")),
    )
    weeks = counts.select("word", F.inline(both)).groupBy("week", "word").agg(F.sum("n").alias("n"), F.sum("n_before").alias("n_before"))
    first = log.agg(F.min(week)).first()[0]
    rising = weeks.withColumn("rise", F.col("n") - F.col("n_before")).where((F.col("rise") >= 1) & (F.col("week") > F.lit(first)))
    rank = F.row_number().over(Window.partitionBy("week").orderBy(F.desc("rise"), "word"))
    return rising.withColumn("rank", rank).where(F.col("rank") <= k).select("week", "rank", "word", "n", "n_before", "rise")


# --- SQL stating the result (DuckDB over the raw logs, registered as views) ----------------------

WORD_COUNT_SQL = r"""
WITH lines AS (SELECT DISTINCT seq, value FROM line_log WHERE value IS NOT NULL)
SELECT word, count(*) AS n FROM (
  SELECT unnest(regexp_extract_all(lower(value), '\w+')) AS word FROM lines
  UNION ALL
  SELECT '' AS word FROM lines WHERE value = '' OR regexp_matches(lower(value), '^\W+\w'))
GROUP BY word
"""

TOP_WORDS_SQL = r"""
WITH lines AS (SELECT DISTINCT seq, value FROM line_log WHERE value IS NOT NULL),
counts AS (
  SELECT word, count(*) AS n FROM (
    SELECT unnest(regexp_extract_all(lower(value), '\w+')) AS word FROM lines
    UNION ALL
    SELECT '' AS word FROM lines WHERE value = '' OR regexp_matches(lower(value), '^\W+\w'))
  GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM counts ORDER BY n DESC, word LIMIT 20
"""


TRENDING_WORDS_SQL = r"""
WITH lines AS (SELECT DISTINCT seq, value, CAST(date_trunc('week', ts) AS DATE) AS week FROM line_log),
counts AS (
  SELECT week, word, count(*) AS n
  FROM (SELECT week, unnest(regexp_extract_all(lower(value), '\w+')) AS word FROM lines WHERE value IS NOT NULL)
  GROUP BY ALL),
rises AS (
  SELECT c.week, c.word, c.n, coalesce(b.n, 0) AS n_before, c.n - coalesce(b.n, 0) AS rise
  FROM counts c LEFT JOIN counts b ON b.word = c.word AND b.week = c.week - 7
  WHERE c.week > (SELECT min(week) FROM lines))
SELECT week, CAST(row_number() OVER (PARTITION BY week ORDER BY rise DESC, word) AS INTEGER) AS rank, word, n, n_before, rise
FROM rises WHERE rise >= 1 QUALIFY rank <= 20"""
