"""Checks of the raw logs: a profile of each, and where strict runs stop."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.plans import balances, preferences, words
from keyflow.plans.strict import BadRecord
from keyflow.session import apply_job_settings, run_folder
from keyflow.sources.file_log import save_table
from keyflow.sources.logs import SCHEMAS, read_log, records


def profile_log(log: DataFrame, name: str) -> DataFrame:
    """One row: rows, distinct records, repeated deliveries, null keys and values
    among records, and the time range.

    Rows are first reduced per ``seq`` (partially, before the shuffle) and the
    per-record rows are then summed, so no distinct set is held anywhere.
    """
    per_record = log.groupBy("seq").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.col("key").isNull().cast("int")).alias("null_key"),
        F.max(F.col("value").isNull().cast("int")).alias("null_value"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
    )
    return per_record.agg(
        F.lit(name).alias("log_name"),
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_records"),
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("long").alias("repeated"),
        F.coalesce(F.sum("null_key"), F.lit(0)).cast("long").alias("null_keys"),
        F.coalesce(F.sum("null_value"), F.lit(0)).cast("long").alias("null_values"),
        F.min("min_ts").alias("min_ts"),
        F.max("max_ts").alias("max_ts"),
    )


def strict_run_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the jobs in strict mode and report the record that stopped each, with the
    number of records before it. Jobs without such a record have no row."""
    apply_job_settings(spark)
    runs = (
        ("line_log", words.word_count), ("choice_log", preferences.preference_counts), ("txn_log", balances.account_balances)
    )
    stops = []
    for name, job in runs:
        try:
            job(spark, tables_dir, on_error="fail")
        except BadRecord as bad:
            before = read_log(spark, tables_dir, name).where(F.col("seq") < bad.seq).select("seq").distinct().count()
            stops.append((bad.job, bad.seq, bad.value, bad.reason, before))
    return spark.createDataFrame(stops, "job string, seq long, value string, reason string, n_before long")


def log_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per raw log; written as a table."""
    apply_job_settings(spark)
    parts = [profile_log(read_log(spark, tables_dir, name), name) for name in SCHEMAS]
    report = reduce(DataFrame.unionByName, parts)
    return save_table(report, f"{run_folder(spark, 'log_quality_report')}/report")


LOG_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS log_name, count(*) AS n_rows, count(DISTINCT seq) AS n_records,
  count(*) - count(DISTINCT seq) AS repeated,
  count(DISTINCT seq) FILTER (WHERE key IS NULL) AS null_keys,
  count(DISTINCT seq) FILTER (WHERE value IS NULL) AS null_values,
  min(ts) AS min_ts, max(ts) AS max_ts FROM {name}"""
    for name in SCHEMAS
)

def outcomes_of(name: str, log: DataFrame) -> DataFrame:
    """``outcome, n_rows``: what became of every row of a log in the applications."""
    copies = log.groupBy("seq").agg((F.count(F.lit(1)) - 1).alias("n"))
    repeated = copies.agg(F.sum("n").alias("n_rows")).select(F.lit("repeated_delivery").alias("outcome"), "n_rows")
    if name == "txn_log":
        judged = balances.sends(log)
        # Records that are not the first of their send.
        records_less_sends = copies.agg(F.count(F.lit(1)).alias("n")).union(judged.agg(-F.count(F.lit(1))))
        retried = records_less_sends.agg(F.sum("n").alias("n_rows")).select(F.lit("retried_send").alias("outcome"), "n_rows")
        repeated = repeated.unionByName(retried)
    elif name == "choice_log":
        judged = preferences.check_choices(records(log, "value"))
    else:
        missing = {"purchase_log": ("key", "value"), "line_log": ("value",), "profile_log": ()}[name]
        reason = F.coalesce(*[F.when(F.col(c).isNull(), f"null_{c}") for c in missing], F.lit(None).cast("string"))
        judged = records(log, "key", "value").withColumn("reason", reason)
    used = judged.groupBy(F.coalesce("reason", F.lit("used")).alias("outcome")).agg(F.count(F.lit(1)).alias("n_rows"))
    return repeated.where("n_rows > 0").unionByName(used)


def record_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many rows of each log the applications used, and how many they dropped for which
    reason. Fails if a log's rows are not all accounted for."""
    apply_job_settings(spark)
    logs = {name: read_log(spark, tables_dir, name) for name in SCHEMAS}
    parts = [outcomes_of(name, log).select(F.lit(name).alias("log_name"), "outcome", "n_rows") for name, log in logs.items()]
    report = save_table(reduce(DataFrame.unionByName, parts), f"{run_folder(spark, 'record_outcomes')}/report")
    told = {r["log_name"]: r["n"] for r in report.groupBy("log_name").agg(F.sum("n_rows").alias("n")).collect()}
    for name, log in logs.items():
        if told.get(name, 0) != (rows := log.count()):
            raise RuntimeError(f"{name} has {rows} rows, but {told.get(name, 0)} outcomes")
    return report

