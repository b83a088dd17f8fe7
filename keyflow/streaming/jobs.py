"""The streaming jobs run over stored logs.

Every job publishes its log in seq-ordered segments (see :mod:`keyflow.streaming.feed`)
and runs the application of :mod:`keyflow.streaming.apps` over them, restarting it from
its checkpoint after every segment. Each function returns what the output holds at the
end: the final table of a changelog, or every row of an append log.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from keyflow.functions.enrich import format_enriched
from keyflow.functions.wire import bytes_to_long, floor_at_epoch, format_instant, long_to_bytes, to_utf8
from keyflow.operators.ordered import Agg
from keyflow.plans.balances import balance_json, decode, decode_balance_value
from keyflow.plans.enrichment import purchases_of
from keyflow.plans.profiles import profiles_of
from keyflow.session import apply_job_settings, run_folder
from keyflow.sources.file_log import hadoop_fs, read_changelog, save_table, write_batch
from keyflow.sources.logs import SCHEMAS, read_log, records
from keyflow.streaming import apps
from keyflow.streaming import state as st
from keyflow.streaming.feed import (
    HALVES,
    LogFeed,
    read_stream,
    run_segments,
    seq_cuts,
    ship_package_by_value,
    state_partitions,
    use_streaming_settings,
)

# Segments the replayed log is published in; each is one or more micro-batches.
SEGMENTS = 3
# Largest lookup table, in bytes of key and value text, that is broadcast to every
# executor; a larger one is joined by shuffling the stream instead.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


class Run:
    """Folders of one run of a streaming job."""

    def __init__(self, spark: SparkSession, tables_dir: str, job: str):
        apply_job_settings(spark)
        use_streaming_settings(spark)
        ship_package_by_value()
        self.spark, self.tables_dir, self.folder = spark, tables_dir, run_folder(spark, job)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def feed(self, name: str, parts: int = SEGMENTS) -> LogFeed:
        log = read_log(self.spark, self.tables_dir, name)
        return LogFeed(log, self.path(f"source/{name}"), seq_cuts([log], parts))

    def enrichment_feed(self, parts: int = SEGMENTS) -> LogFeed:
        """Both logs as one file log: a segment of purchases and the profile changes of the
        same seq range are published together, so each user's records reach the query in
        seq order."""
        purchases, profiles = (read_log(self.spark, self.tables_dir, n) for n in ("purchase_log", "profile_log"))
        cuts = seq_cuts([purchases, profiles], parts)
        return LogFeed(apps.both_sides(purchases, profiles), self.path("source/purchases_and_profiles"), cuts)

    def starter(self, app: Callable[..., StreamingQuery], stream: DataFrame, name: str) -> Callable[[], StreamingQuery]:
        """Starts ``app`` with the same paths each time."""
        return lambda: app(stream, self.path(f"checkpoints/{name}"), self.path(name))


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Mark a stored table for a broadcast join if its text is below ``BROADCAST_MAX_BYTES``."""
    text = [F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in table.columns]
    size = table.agg(F.sum(sum(text[1:], text[0]))).first()[0] or 0
    return F.broadcast(table) if size <= BROADCAST_MAX_BYTES else table


def append_rows(rows: DataFrame, checkpoint: str, output: str) -> StreamingQuery:
    """Append a stream to a file log; the sink's commit log makes every file count once."""
    return (
        rows.writeStream.outputMode("append").format("parquet").option("path", output)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


# --- word counts ------------------------------------------------------------------

def _streaming_word_count(spark: SparkSession, tables_dir: str, job: str, parts: int) -> DataFrame:
    run = Run(spark, tables_dir, job)
    feed = run.feed("line_log", parts)
    run_segments([feed], [run.starter(apps.word_count, feed.stream(spark), "counts")])
    return apps.word_count_table(spark, run.path("counts"))


def word_count_streaming(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts kept current while the text log streams in; each batch's changed
    counts go to a changelog, whose final table is returned."""
    return _streaming_word_count(spark, tables_dir, "word_count_streaming", SEGMENTS)


def word_count_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The streaming word count stopped at the median seq and resumed from its
    checkpoint: nothing is read twice or skipped."""
    return _streaming_word_count(spark, tables_dir, "word_count_resume", HALVES)


def word_count_update_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The word count's output log as the streaming job emits it: per batch, every
    changed count keyed by word (UTF-8) with the count as 8 big-endian bytes."""
    run = Run(spark, tables_dir, "word_count_update_log")
    feed = run.feed("line_log")
    updates = apps.word_counts(feed.stream(spark)).select(
        "word", "n", to_utf8(F.col("word")).alias("key"), long_to_bytes(F.col("n")).alias("value")
    )
    run_segments([feed], [run.starter(_changelog, updates, "updates")])
    log = read_changelog(spark, run.path("updates"))
    return log.select("batch_id", "word", bytes_to_long(F.col("value")).alias("n"), "key", "value")


def _changelog(changes: DataFrame, checkpoint: str, output: str) -> StreamingQuery:
    return apps.start(changes, checkpoint, apps.to_changelog(output))


def stream_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the text log unchanged into another log, stopping half way and resuming
    from the checkpoint."""
    run = Run(spark, tables_dir, "stream_copy")
    feed = run.feed("line_log", HALVES)
    run_segments([feed], [run.starter(append_rows, feed.stream(spark), "copy")])
    return spark.read.schema(SCHEMAS["line_log"]).parquet(run.path("copy"))


# --- balances -----------------------------------------------------------------------

def _quarantine(txns: DataFrame) -> DataFrame:
    """Records that cannot be decoded. Only they stay in the de-duplication's state."""
    bad = decode(txns).where(F.col("reason").isNotNull())
    return bad.select("seq", "key", "value", "reason").dropDuplicates(["seq"])


def account_balances_streaming(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balances kept current while the transaction log streams in. Retries are
    recognised however far apart (their identities stay in state), invalid records
    go to a quarantine log, and each batch's changed balances to a changelog."""
    run = Run(spark, tables_dir, "account_balances_streaming")
    feed = run.feed("txn_log")
    txns = feed.stream(spark)
    run_segments(
        [feed],
        [run.starter(apps.account_balances, txns, "balances"), run.starter(append_rows, _quarantine(txns), "quarantine")],
    )
    return apps.account_balances_table(spark, run.path("balances"))


class PlannedStop(RuntimeError):
    """Ends a run between writing a batch and committing it."""


def account_balances_exactly_once(
    spark: SparkSession, tables_dir: str, fail_after_batch: int | None = 1
) -> DataFrame:
    """The streaming balance job with an exactly-once file log.

    Each micro-batch's changed balances, encoded as JSON, overwrite ``batch_id=N``.
    The run fails once right after writing batch ``fail_after_batch`` and before the
    batch is committed, then restarts from its checkpoint: the batch is replayed from
    the same offsets and state, and its folder is overwritten, not appended to.
    """
    return _exactly_once(Run(spark, tables_dir, "account_balances_exactly_once"), fail_after_batch)[0]


def _exactly_once(run: Run, fail_after_batch: int | None) -> tuple[DataFrame, list[int]]:
    """The final balances, and the batches that were written but not committed."""
    feed, out, stopped = run.feed("txn_log"), run.path("balances"), []
    encoded = apps.balance_changes(feed.stream(run.spark)).select(
        "account", balance_json(F.col("txn_count"), F.col("balance"), F.col("last_time")).alias("value")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, batch_id)
        if fail_after_batch is not None and not stopped and batch_id >= fail_after_batch:
            stopped.append(batch_id)
            raise PlannedStop(f"stopping after writing batch {batch_id}, before its commit")

    with state_partitions(run.spark):
        for i in range(feed.segments):
            feed.publish(i)
            before = len(stopped)
            try:
                apps.start(encoded, run.path("checkpoints/balances"), write).awaitTermination()
            except StreamingQueryException:
                if len(stopped) == before:
                    raise
                apps.start(encoded, run.path("checkpoints/balances"), write).awaitTermination()
    last = apps.latest_rows(run.spark, out, "account")
    return last.select("account", *decode_balance_value(F.col("value"))), stopped


def first_sends(txns: DataFrame, columns: list[str], schema) -> DataFrame:
    block = F.floor(F.col("producer_seq") / F.lit(st.BLOCK)).cast("long").alias("__block")
    return txns.select(*columns, block).groupBy("producer_id", "__block").applyInPandasWithState(
        st.first_sends_of_block, schema, st.SEND_STATE, "append", GroupStateTimeout.NoTimeout
    )


def dedupe_transactions_streaming(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop retries and repeated deliveries as the transaction log streams in: the
    first row (smallest seq) of each identity is passed on, every later copy is
    dropped, however late. Seen identities are kept in checkpointed state."""
    run = Run(spark, tables_dir, "dedupe_transactions_streaming")
    feed, schema = run.feed("txn_log"), SCHEMAS["txn_log"]
    passed = first_sends(feed.stream(spark), schema.fieldNames(), schema)
    run_segments([feed], [run.starter(append_rows, passed, "passed")])
    return spark.read.schema(schema).parquet(run.path("passed"))


def _running_balances(txns: DataFrame, checkpoint: str, output: str, **trigger) -> StreamingQuery:
    decoded = decode(txns).where(F.col("reason").isNull()).select("seq", "account", "amount", "txn_time")
    adds = [
        Agg("txn_count", "count", F.lit(1)), Agg("balance", "sum", F.col("amount")), Agg("max_time", "max", F.col("txn_time"))
    ]
    return apps.running_updates(decoded, ["account"], ["seq"], adds, checkpoint, output, **trigger)


def _running_balances_table(spark: SparkSession, output: str) -> DataFrame:
    return apps.running_updates_table(spark, output).select(
        "seq", "account", "amount", "txn_time", "txn_count", F.col("balance").cast("long").alias("balance"),
        floor_at_epoch(F.col("max_time")).alias("last_time"),
    )


def running_balances_streaming(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One balance update per transaction, not per batch, while the log streams in.

    Stage 1 keeps the first send of every identity and appends the raw record to an
    intermediate log; stage 2 reads that log as a stream and adds each transaction to
    its account's count, balance and latest time.
    """
    run = Run(spark, tables_dir, "running_balances_streaming")
    feed = run.feed("txn_log")
    raw = T.StructType([f for f in SCHEMAS["txn_log"].fields if f.name in ("seq", "key", "value", "producer_id", "producer_seq")])
    stage1 = run.starter(append_rows, first_sends(feed.stream(spark), raw.fieldNames(), raw), "sends")
    make_dirs(spark, run.path("sends"))
    stage2 = run.starter(_running_balances, read_stream(spark, run.path("sends"), raw), "balances")
    run_segments([feed], [stage1, stage2])
    return _running_balances_table(spark, run.path("balances"))


def live_balances(spark: SparkSession, tables_dir: str, rounds: int = 10) -> DataFrame:
    """Make transactions and follow the balances at the same time.

    Each round appends one transaction per account of the log, with a random amount and
    the clock time at which it is made. The balance job runs meanwhile and writes an
    update per transaction.
    """
    run = Run(spark, tables_dir, "live_balances")
    names = save_table(
        read_log(spark, tables_dir, "txn_log").where(F.col("key").isNotNull()).select("key").distinct(), run.path("names")
    )
    source, schema = run.path("transactions"), "seq long, key string, value string"
    make_dirs(spark, source)
    with state_partitions(spark):
        job = _running_balances(
            read_stream(spark, source, schema), run.path("checkpoints/balances"), run.path("balances"), processingTime="0 seconds"
        )
        try:
            for i in range(rounds):
                value = F.to_json(
                    F.struct(
                        F.col("key").alias("name"), F.floor(F.rand() * 100).cast("int").alias("amount"),
                        format_instant(F.current_timestamp()).alias("time"),
                    )
                )
                made = names.select(F.lit(i).cast("long").alias("seq"), "key", value.alias("value"))
                made.repartition("key").write.mode("append").parquet(source)
            job.processAllAvailable()
        finally:
            job.stop()
    return _running_balances_table(spark, run.path("balances")).select(
        "account", "txn_count", "amount", "txn_time", "balance", "last_time"
    )


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, hpath = hadoop_fs(spark, path)
    fs.mkdirs(hpath)


# --- colour preferences ---------------------------------------------------------------

def _streaming_preferences(spark: SparkSession, tables_dir: str, job: str, parts: int) -> DataFrame:
    run = Run(spark, tables_dir, job)
    feed = run.feed("choice_log", parts)
    run_segments([feed], [run.starter(apps.preference_counts, feed.stream(spark), "counts")])
    return apps.preference_counts_table(spark, run.path("counts"))


def preference_counts_streaming(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Colour counts kept current, with retraction, while the choice log streams in.
    Each user's current colour is keyed state; each batch's changed counts, zeros
    included, go to a changelog."""
    return _streaming_preferences(spark, tables_dir, "preference_counts_streaming", SEGMENTS)


def preference_counts_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The streaming colour count stopped at the median seq and resumed from its
    checkpoint; choices after the restart still retract colours chosen before it."""
    return _streaming_preferences(spark, tables_dir, "preference_counts_resume", HALVES)


def running_colour_counts_streaming(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One colour-count update per retraction and addition, not per batch.

    Stage 1 turns choices into count changes (state: each user's colour) and appends
    them to an intermediate log; stage 2 reads that log as a second stream, with its
    own checkpoint, and adds each change to its colour's count.
    """
    run = Run(spark, tables_dir, "running_colour_counts_streaming")
    feed = run.feed("choice_log")
    stage1 = run.starter(append_rows, apps.colour_changes(feed.stream(spark)), "deltas")
    make_dirs(spark, run.path("deltas"))

    def count(deltas: DataFrame, checkpoint: str, output: str) -> StreamingQuery:
        return apps.running_updates(deltas, ["colour"], ["seq", "delta"], [Agg("n", "sum", F.col("delta"))], checkpoint, output)

    stage2 = run.starter(count, read_stream(spark, run.path("deltas"), st.DELTA_SCHEMA), "counts")
    run_segments([feed], [stage1, stage2])
    counts = apps.running_updates_table(spark, run.path("counts"))
    return counts.select("seq", "delta", "colour", F.col("n").cast("long").alias("n"))


# --- enrichment -------------------------------------------------------------------------

def _streaming_enrichment(spark: SparkSession, tables_dir: str, job: str, parts: int) -> DataFrame:
    run = Run(spark, tables_dir, job)
    feed = run.enrichment_feed(parts)
    run_segments([feed], [run.starter(apps.purchase_enrichment, feed.stream(spark), "enriched")])
    return apps.purchase_enrichment_table(spark, run.path("enriched")).drop("in_inner")


def purchase_enrichment_streaming(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases enriched from a profile table that changes while the job runs: both
    logs stream in as one, each user's current profile is keyed state, and the left
    and inner results go to two output logs."""
    return _streaming_enrichment(spark, tables_dir, "purchase_enrichment_streaming", SEGMENTS)


def purchase_enrichment_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The streaming enrichment stopped at the median seq and resumed from its
    checkpoint; purchases after the restart still see profiles learned before it."""
    return _streaming_enrichment(spark, tables_dir, "purchase_enrichment_resume", HALVES)


def enrich_purchases_streaming_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A purchase stream enriched from a profile table loaded once, in full, before
    the stream starts (a stream-static join). The table is stored first; it is
    broadcast only when its stored size is below ``BROADCAST_MAX_BYTES``."""
    run = Run(spark, tables_dir, "enrich_purchases_streaming_snapshot")
    table = save_table(
        profiles_of(records(read_log(spark, tables_dir, "profile_log"), "key", "value")).select("user", "profile"),
        run.path("profiles"),
    )
    feed = run.feed("purchase_log")
    purchases = purchases_of(feed.stream(spark).dropDuplicates(["seq"]))
    enriched = purchases.join(broadcast_if_small(table), "user", "left").select(
        "seq", "user", "purchase", "profile", format_enriched(F.col("purchase"), F.col("profile")).alias("enriched")
    )
    run_segments([feed], [run.starter(append_rows, enriched, "enriched")])
    schema = "seq bigint, user string, purchase string, profile string, enriched string"
    return spark.read.schema(schema).parquet(run.path("enriched"))


# --- services -----------------------------------------------------------------------------

def application_restarts(spark: SparkSession, tables_dir: str, starts: int = 3) -> DataFrame:
    """Run the four applications as services, each started several times while its log
    grows. From one start to the next only the input, checkpoint and output paths stay.
    What a start finds of a large log is read segment by segment, so that no micro-batch
    exceeds the cap.

    One row per application and start: the records read first in it, and the size and
    total of the output table afterwards.
    """
    run = Run(spark, tables_dir, "application_restarts")
    applications = {
        "word_count": (run.feed("line_log", starts), apps.word_count, apps.word_count_table, F.sum("n")),
        "preference_counts": (run.feed("choice_log", starts), apps.preference_counts, apps.preference_counts_table, F.sum("n")),
        "account_balances": (run.feed("txn_log", starts), apps.account_balances, apps.account_balances_table, F.sum("txn_count")),
        "purchase_enrichment": (
            run.enrichment_feed(starts), apps.purchase_enrichment, apps.purchase_enrichment_table, F.count_if("in_inner")),
    }
    report = []
    with state_partitions(spark):
        for name, (feed, app, table, total) in applications.items():
            unseen = F.lit(True)
            for i in range(starts):
                # A large log has several segments per start, a tiny one fewer than starts.
                first, end = (k * max(feed.segments, starts) // starts for k in (i, i + 1))
                for segment in range(first, end):
                    feed.publish(segment)
                    stream = read_stream(spark, feed.path, feed.log.schema)
                    app(stream, run.path(f"checkpoints/{name}"), run.path(name)).awaitTermination()
                # Later segments have greater positions.
                arrived = spark.read.schema(feed.log.schema).parquet(feed.path).select("seq").where(unseen).distinct()
                new, last = arrived.agg(F.count("seq"), F.max("seq")).first()
                unseen = unseen if last is None else F.col("seq") > last
                rows, sum_ = table(spark, run.path(name)).agg(F.count(F.lit(1)), total).first()
                report.append((name, i + 1, new, rows, sum_ or 0))
    return spark.createDataFrame(report, "application string, start_no int, n_records long, out_rows long, out_total long")
