"""Users per current favourite colour, with retraction.

Raw lines read ``user,colour``. A line is a valid choice when it has a comma and its
colour (the second comma-separated field, lower-cased, untrimmed) is allowed. A
user's current colour is their last valid choice; invalid lines change nothing. A
new choice retracts the old one, and a colour whose users all left keeps a zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.functions.text import contains_text, delimited_field, in_allow_list, lowercase
from keyflow.functions.wire import long_to_bytes, to_utf8
from keyflow.operators.ordered import DEFAULT_ROWS_PER_BUCKET, Agg, bucket_width, previous_in_key, running
from keyflow.operators.tables import regroup_deltas
from keyflow.plans.strict import check
from keyflow.session import apply_job_settings, run_folder
from keyflow.sources.file_log import latest_per_key, save_table, write_keyed_log
from keyflow.sources.logs import read_log, records

# The colours a user may choose.
ALLOWED_COLOURS = ("green", "blue", "red")


def check_choices(lines: DataFrame, allowed=ALLOWED_COLOURS) -> DataFrame:
    """Adds ``user``, ``colour`` and ``reason`` (null for a valid choice, else
    null_value, no_comma or colour_not_allowed)."""
    value = F.col("value")
    colour = lowercase(delimited_field(value, 1))
    reason = (
        F.when(value.isNull(), "null_value")
        .when(~contains_text(value, ","), "no_comma")
        .when(~in_allow_list(colour, allowed), "colour_not_allowed")
    )
    return lines.select(
        "*",
        lowercase(delimited_field(value, 0)).alias("user"),
        colour.alias("colour"),
        reason.alias("reason"),
    )


def choices_of(lines: DataFrame, allowed=ALLOWED_COLOURS) -> DataFrame:
    """Valid choices: (seq, user, colour)."""
    return check_choices(lines, allowed).where(F.col("reason").isNull()).select("seq", "user", "colour")


def current_of(choices: DataFrame) -> DataFrame:
    """Each user's last valid choice: (user, colour, seq)."""
    return latest_per_key(choices, ["user"], ["seq"]).select("user", "colour", "seq")


def counts_of(choices: DataFrame, keep_empty: bool = True) -> DataFrame:
    """Users per current colour. With ``keep_empty`` every colour ever chosen has a
    row, 0 when all its users moved away. All three steps aggregate partially
    before their shuffle, so hot users and the few colours cost little."""
    current = current_of(choices).groupBy("colour").agg(F.count(F.lit(1)).alias("n"))
    if not keep_empty:
        return current
    chosen = choices.select("colour").distinct()
    return chosen.join(current, "colour", "left").select("colour", F.coalesce("n", F.lit(0)).alias("n"))


def deltas_of(choices: DataFrame, width: int) -> DataFrame:
    """(seq, delta, user, colour): +1 for a choice, -1 for the colour it replaces."""
    return regroup_deltas(choices, "user", "colour", width=width)


def running_counts_of(deltas: DataFrame, width: int) -> DataFrame:
    """A colour's count after every change; within one seq the -1 comes first."""
    ran = running(deltas, ["colour"], ["seq", "delta"], [Agg("n", "sum", F.col("delta"))], width=width)
    return ran.select("seq", "delta", "colour", F.col("n").cast("long").alias("n"))


# --- jobs -------------------------------------------------------------------------------

def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records(read_log(spark, tables_dir, "choice_log"), "value")


def colour_choice_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean raw lines into the intermediate log of choices keyed by user."""
    apply_job_settings(spark)
    return write_keyed_log(
        choices_of(_lines(spark, tables_dir)),
        f"{run_folder(spark, 'colour_choice_log')}/choices",
        key="user",
    )


def bad_choice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines the preference job cannot use, with the reason."""
    apply_job_settings(spark)
    bad = check_choices(_lines(spark, tables_dir)).where(F.col("reason").isNotNull())
    return save_table(bad.select("seq", "value", "reason"), f"{run_folder(spark, 'bad_choice_lines')}/quarantine")


def current_choices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's current favourite colour."""
    apply_job_settings(spark)
    return current_of(choices_of(_lines(spark, tables_dir)))


def colour_deltas(
    spark: SparkSession, tables_dir: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """Count changes per colour, retracting a user's earlier colour."""
    apply_job_settings(spark)
    log = read_log(spark, tables_dir, "choice_log")
    return deltas_of(choices_of(records(log, "value")), bucket_width(log, rows_per_bucket=rows_per_bucket))


def without_colour(lines: DataFrame) -> DataFrame:
    """Lines that end a strict run: null ones, and those with nothing but commas after
    the first comma."""
    value = F.col("value")
    reason = F.when(value.isNull(), "null_value").when(value.rlike(r"^[^,]*,+\z"), "no_colour")
    return lines.select("seq", "value", reason.alias("reason")).where(F.col("reason").isNotNull())


def preference_counts(spark: SparkSession, tables_dir: str, on_error: str = "skip") -> DataFrame:
    """Users per current colour, emptied colours at zero.

    Writes the cleaned choices as an intermediate log keyed by user, reads it back
    as the table of current choices and writes the counts keyed by colour.
    """
    apply_job_settings(spark)
    check("preference_counts", without_colour(_lines(spark, tables_dir)), on_error)
    folder = run_folder(spark, "preference_counts")
    choices = write_keyed_log(choices_of(_lines(spark, tables_dir)), f"{folder}/choices", key="user")
    return save_table(counts_of(choices), f"{folder}/counts")


def current_colour_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per current colour, only colours that still have users."""
    apply_job_settings(spark)
    return counts_of(choices_of(_lines(spark, tables_dir)), keep_empty=False)


def _running_counts(log: DataFrame, path: str, rows_per_bucket: int) -> DataFrame:
    """Running counts of a choice log. The count changes are stored at ``path`` first:
    both running aggregates read their input more than once."""
    width = bucket_width(log, rows_per_bucket=rows_per_bucket)
    return running_counts_of(save_table(deltas_of(choices_of(records(log, "value")), width), path), width)


def running_colour_counts(
    spark: SparkSession, tables_dir: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """A colour's user count after every retraction and addition, in log order.

    There are only a few colours, so each is a hot key: the running sum is cut into
    seq buckets (see :mod:`keyflow.operators.ordered`).
    """
    apply_job_settings(spark)
    log = read_log(spark, tables_dir, "choice_log")
    return _running_counts(log, f"{run_folder(spark, 'running_colour_counts')}/changes", rows_per_bucket)


def preference_count_update_log(
    spark: SparkSession, tables_dir: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """The preference job's output log: every count change keyed by colour, the
    count as 8 big-endian bytes."""
    apply_job_settings(spark)
    log = read_log(spark, tables_dir, "choice_log")
    folder = run_folder(spark, "preference_count_update_log")
    ran = _running_counts(log, f"{folder}/changes", rows_per_bucket)
    updates = ran.select(
        "seq", "delta", to_utf8(F.col("colour")).alias("key"), long_to_bytes(F.col("n")).alias("value")
    )
    return write_keyed_log(updates, f"{folder}/log", order_by=("seq", "delta"))


def daily_colour_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per current colour at the end of each UTC day.

    Choices are reduced to each user's last one of a day. A day on which a user's colour
    moves adds one to the new colour and takes one from the old; the counts are running
    sums of these changes over the days.
    """
    apply_job_settings(spark)
    lines = records(read_log(spark, tables_dir, "choice_log"), "value", "ts")
    choices = check_choices(lines).where(F.col("reason").isNull()).select("seq", "user", "colour", F.to_date("ts").alias("day"))
    daily = choices.groupBy("user", "day").agg(F.max(F.struct("seq", "colour")).alias("last"))
    by_day = Window.partitionBy("user").orderBy("day")
    held = F.max("last").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))["colour"]
    before = F.max("last").over(by_day.rowsBetween(Window.unboundedPreceding, -1))["colour"]
    moves = F.array(F.struct(held.alias("colour"), F.lit(1).alias("n")), F.struct(before.alias("colour"), F.lit(-1).alias("n")))
    changes = daily.select("day", moves.alias("moves")).select("day", F.inline("moves")).where("colour is not null")
    # Every day with a choice lists every colour ever chosen; both are few.
    days = choices.groupBy("day").agg(F.lit(0).alias("n"))
    colours = [r["colour"] for r in choices.select("colour").distinct().collect()]
    grid = days.select("day", F.explode(F.array(*map(F.lit, colours)).cast("array<string>")).alias("colour"), "n")
    sums = changes.unionByName(grid).groupBy("day", "colour").agg(F.sum("n").alias("n"))
    return sums.select("day", "colour", F.sum("n").over(Window.partitionBy("colour").orderBy("day")).alias("n"))


def colour_switch_rates(spark: SparkSession, tables_dir: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """How often each user's current colour changes to another, per week of the log."""
    apply_job_settings(spark)
    log = read_log(spark, tables_dir, "choice_log")
    span = log.agg((F.unix_micros(F.max("ts")) - F.unix_micros(F.min("ts"))) / 1e6).first()[0]
    width = bucket_width(log, rows_per_bucket=rows_per_bucket)
    choices = previous_in_key(choices_of(records(log, "value")), ["user"], ["seq"], ["colour"], width=width)
    switches = choices.groupBy("user").agg(F.count_if(F.col("previous.colour") != F.col("colour")).alias("n_switches"))
    rate = F.col("n_switches") * 604800 / F.lit(span) if span else F.lit(None).cast("double")
    return switches.withColumn("switches_per_week", rate)


# --- SQL stating the result (DuckDB over the raw logs, registered as views) ----------------------

_CHOICES_SQL = r"""
lines AS (SELECT DISTINCT seq, value FROM choice_log),
choices AS (
  SELECT seq, lower(split_part(value, ',', 1)) AS "user", lower(split_part(value, ',', 2)) AS colour
  FROM lines
  WHERE value IS NOT NULL AND contains(value, ',')
    AND lower(split_part(value, ',', 2)) IN ('green', 'blue', 'red'))"""

PREFERENCE_COUNTS_SQL = "WITH " + _CHOICES_SQL + r"""
SELECT colour, count(*) FILTER (WHERE rn = 1) AS n FROM (
  SELECT colour, row_number() OVER (PARTITION BY "user" ORDER BY seq DESC) AS rn FROM choices)
GROUP BY colour"""

CURRENT_CHOICES_SQL = "WITH " + _CHOICES_SQL + r"""
SELECT "user", colour, seq FROM choices
QUALIFY row_number() OVER (PARTITION BY "user" ORDER BY seq DESC) = 1"""

BAD_CHOICE_LINES_SQL = r"""
WITH lines AS (SELECT DISTINCT seq, value FROM choice_log)
SELECT seq, value,
  CASE WHEN value IS NULL THEN 'null_value'
       WHEN NOT contains(value, ',') THEN 'no_comma'
       ELSE 'colour_not_allowed' END AS reason
FROM lines
WHERE value IS NULL OR NOT contains(value, ',')
   OR lower(split_part(value, ',', 2)) NOT IN ('green', 'blue', 'red')"""

RUNNING_COLOUR_COUNTS_SQL = "WITH " + _CHOICES_SQL + r""",
prev AS (
  SELECT *, lag(colour) OVER (PARTITION BY "user" ORDER BY seq) AS before FROM choices),
deltas AS (
  SELECT seq, -1 AS delta, before AS colour FROM prev WHERE before IS NOT NULL
  UNION ALL
  SELECT seq, 1 AS delta, colour FROM prev)
SELECT seq, CAST(delta AS INTEGER) AS delta, colour,
       CAST(sum(delta) OVER (PARTITION BY colour ORDER BY seq, delta
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS n
FROM deltas"""

DAILY_COLOUR_COUNTS_SQL = r"""
WITH choices AS (
  SELECT DISTINCT seq, lower(split_part(value, ',', 1)) AS "user", lower(split_part(value, ',', 2)) AS colour, CAST(ts AS DATE) AS day
  FROM choice_log WHERE contains(value, ',') AND lower(split_part(value, ',', 2)) IN ('green', 'blue', 'red')),
held AS (
  SELECT d.day, c."user", arg_max(c.colour, c.seq) AS colour
  FROM (SELECT DISTINCT day FROM choices) d JOIN choices c ON c.day <= d.day GROUP BY ALL)
SELECT d.day, k.colour, count(h."user") AS n
FROM (SELECT DISTINCT day FROM choices) d CROSS JOIN (SELECT DISTINCT colour FROM choices) k
LEFT JOIN held h ON h.day = d.day AND h.colour = k.colour GROUP BY ALL"""

COLOUR_SWITCH_RATES_SQL = "WITH " + _CHOICES_SQL + r""",
steps AS (SELECT "user", colour, lag(colour) OVER (PARTITION BY "user" ORDER BY seq) AS before FROM choices)
SELECT "user", count(*) FILTER (WHERE before <> colour) AS n_switches,
       n_switches * 604800 / ((SELECT epoch_us(max(ts)) - epoch_us(min(ts)) FROM choice_log) / 1e6) AS switches_per_week
FROM steps GROUP BY ALL"""
