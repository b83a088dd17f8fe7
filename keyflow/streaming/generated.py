"""Transactions made by the stream source itself, and balances whose state stays bounded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.operators.ordered import number_in_order
from keyflow.plans.balances import generated_value
from keyflow.sources.logs import read_log
from keyflow.streaming import apps
from keyflow.streaming.feed import run_segments, state_partitions
from keyflow.streaming.jobs import Run


def transaction_stream(
    accounts: DataFrame, n_accounts: int, seed: int = 42, start: str = "2026-03-02 00:00:00", step_ms: int = 100
) -> DataFrame:
    """An endless stream of transactions, one per account and micro-batch.

    ``accounts`` holds a ``key`` and its place ``idx`` from 0. Spark's rate source numbers
    the records; everything else follows from the number, so a replayed batch is the same
    and nothing has to be written before it is read.
    """
    numbers = (
        accounts.sparkSession.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", n_accounts)
        .option("numPartitions", accounts.sparkSession.sparkContext.defaultParallelism)
        .load()
        .select(F.col("value").alias("seq"), (F.col("value") % n_accounts).alias("idx"))
    )
    return numbers.join(accounts, "idx").select(
        "seq", "key", generated_value(F.col("seq"), F.col("key"), seed, start, step_ms).alias("value"),
        F.lit(0).cast("long").alias("producer_id"), F.col("seq").alias("producer_seq"),
    )


def generated_balances_streaming(spark: SparkSession, tables_dir: str, rounds: int = 10) -> DataFrame:
    """Load-test the balance application: every account of the log gets one repeatable
    transaction per micro-batch, made by the stream source. The application is restarted
    for each of the ``rounds``."""
    run = Run(spark, tables_dir, "generated_balances_streaming")
    keys = read_log(spark, tables_dir, "txn_log").where(F.col("key").isNotNull()).select("key").distinct()
    accounts = number_in_order(keys, ["key"], run.path("accounts"), "idx")
    n = accounts.count()
    if n:
        application = run.starter(apps.account_balances, transaction_stream(accounts, n), "balances")
        with state_partitions(spark):
            for _ in range(rounds):
                application().awaitTermination()
    return apps.account_balances_table(spark, run.path("balances"))


def account_balances_bounded_state(spark: SparkSession, tables_dir: str, disorder: str = "10 minutes") -> DataFrame:
    """Balances kept current while the transaction log streams in, remembering sent
    identities only as long as records may still arrive out of order. Retries repeat their
    record time, so the balances equal those of a job that remembers every identity."""
    run = Run(spark, tables_dir, "account_balances_bounded_state")
    feed = run.feed("txn_log")

    def balances(txns: DataFrame, checkpoint: str, output: str) -> StreamingQuery:
        return apps.account_balances(txns, checkpoint, output, disorder)

    run_segments([feed], [run.starter(balances, feed.stream(spark), "balances")])
    return apps.account_balances_table(spark, run.path("balances"))
