"""The streaming applications as services.

Each function takes an input stream, a checkpoint path and an output path, starts the
application and returns its query. Started again with the same paths, also by another
process, it continues where it stopped. By default a start handles what has arrived and
ends; pass a trigger such as ``processingTime="10 seconds"`` to keep it running.

Input streams hold the log columns (``seq``, ``key``, ``value`` ...), from whatever source
the caller reads them; see :func:`keyflow.streaming.feed.read_stream`. Outputs are
changelogs of numbered batches: a batch that is replayed after a failure replaces its own
folder. The ``*_table`` functions read an output as one table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.functions.enrich import format_enriched
from keyflow.functions.text import tokenize
from keyflow.functions.wire import floor_at_epoch
from keyflow.operators.ordered import Agg, bucket_width, combine, running
from keyflow.plans.balances import decode
from keyflow.plans.preferences import ALLOWED_COLOURS, choices_of
from keyflow.session import apply_job_settings
from keyflow.sources.file_log import latest_per_key, read_changelog, save_table, write_batch
from keyflow.streaming import state as st
from keyflow.streaming.feed import ship_package_by_value, use_streaming_settings
from keyflow.streaming.totals import BucketedTotals


def start(
    changes: DataFrame, checkpoint: str, write: Callable[[DataFrame, int], None], mode: str = "update", **trigger
) -> StreamingQuery:
    """Start a query that hands every micro-batch to ``write`` with its number."""
    apply_job_settings(changes.sparkSession)
    use_streaming_settings(changes.sparkSession)
    writer = changes.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def to_changelog(output: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, output, batch_id)

    return write


def latest_rows(spark: SparkSession, output: str, key: str) -> DataFrame:
    """An output changelog as a table: the row of each key's last batch."""
    return latest_per_key(read_changelog(spark, output), [key], ["batch_id"]).drop("batch_id")


# --- word counts ------------------------------------------------------------------


def words_in(lines: DataFrame) -> DataFrame:
    """The words of a stream of lines; repeated deliveries count once."""
    kept = lines.dropDuplicates(["seq"]).where(F.col("value").isNotNull())
    return kept.select(F.explode(tokenize(F.col("value"))).alias("word"))


def word_counts(lines: DataFrame) -> DataFrame:
    return words_in(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count(lines: DataFrame, checkpoint: str, output: str, **trigger) -> StreamingQuery:
    """Keep a changelog of word counts."""
    return start(word_counts(lines), checkpoint, to_changelog(output), **trigger)


def word_count_table(spark: SparkSession, output: str) -> DataFrame:
    return latest_rows(spark, output, "word").select("word", "n")


# --- colour preferences ---------------------------------------------------------------


def colour_changes(lines: DataFrame, allowed: Sequence[str] = ALLOWED_COLOURS) -> DataFrame:
    """Count changes per colour; each user's current colour is keyed state."""
    return changes_of_choices(choices_of(lines, allowed))


def changes_of_choices(choices: DataFrame) -> DataFrame:
    ship_package_by_value()
    return st.apply_to_buckets(choices.select("seq", "user", "colour"), "user", st.colour_changes, st.DELTA_SCHEMA, st.CHOICE_STATE)


def preference_counts(
    lines: DataFrame, checkpoint: str, output: str, allowed: Sequence[str] = ALLOWED_COLOURS, **trigger
) -> StreamingQuery:
    """Keep a changelog of users per current colour, emptied colours at zero."""
    counts = colour_changes(lines, allowed).groupBy("colour").agg(F.sum("delta").cast("long").alias("n"))
    return start(counts, checkpoint, to_changelog(output), **trigger)


def preference_counts_table(spark: SparkSession, output: str) -> DataFrame:
    return latest_rows(spark, output, "colour").select("colour", "n")


# --- balances -----------------------------------------------------------------------


def one_copy_per_send(txns: DataFrame, disorder: str | None = None) -> DataFrame:
    """Pass every sent transaction on once.

    By default all identities stay in state, so a copy is recognised however late it comes.
    With ``disorder``, an interval such as ``"10 minutes"``, an identity is forgotten once
    the stream's record time ``ts`` has moved on by that much, and state stays as small as
    the traffic of the interval. A retry repeats the time of its first copy. It is
    therefore either still recognised or too old to be accepted, and never counts twice.
    The price: a send whose *first* copy comes later than the interval is dropped too.
    """
    identity = ["producer_id", "producer_seq"]
    if disorder is None:
        return txns.dropDuplicates(identity)
    return txns.withWatermark("ts", disorder).dropDuplicatesWithinWatermark(identity)


def balance_changes(txns: DataFrame, disorder: str | None = None) -> DataFrame:
    """Balances over a stream of transactions. Every copy of a send carries the same key
    and value, so which copy the de-duplication keeps does not change a balance.
    Decoding after its shuffle runs in parallel, once per send."""
    return decode(one_copy_per_send(txns, disorder)).where(F.col("reason").isNull()).groupBy("account").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("amount").cast("long").alias("balance"),
        floor_at_epoch(F.max("txn_time")).alias("last_time"),
    )


def account_balances(
    txns: DataFrame, checkpoint: str, output: str, disorder: str | None = None, **trigger
) -> StreamingQuery:
    """Keep a changelog of every account's count, balance and latest time. ``disorder``
    bounds the state of sent identities, see :func:`one_copy_per_send`."""
    return start(balance_changes(txns, disorder), checkpoint, to_changelog(output), **trigger)


def account_balances_table(spark: SparkSession, output: str) -> DataFrame:
    return latest_rows(spark, output, "account").select("account", "txn_count", "balance", "last_time")


# --- enrichment -------------------------------------------------------------------------


def both_sides(purchases: DataFrame, profiles: DataFrame) -> DataFrame:
    """Purchases and profile changes as one input, told apart by ``side``."""
    return purchases.withColumn("side", F.lit(1)).unionByName(profiles.withColumn("side", F.lit(0)))


def purchase_enrichment(records: DataFrame, checkpoint: str, output: str, **trigger) -> StreamingQuery:
    """Enrich purchases from a profile table that changes meanwhile. ``records`` is a
    stream of :func:`both_sides`. All purchases go to ``output/left``, those with a
    profile also to ``output/inner``."""
    ship_package_by_value()
    kept = (F.col("side") == 0) | (F.col("key").isNotNull() & F.col("value").isNotNull())
    once = records.where(kept).dropDuplicates(["seq", "side"]).select("seq", F.col("key").alias("user"), "side", "value")
    enriched = st.apply_to_buckets(once, "user", st.enrich_with_profile, st.ENRICHED_SCHEMA, st.PROFILE_STATE).select(
        "seq", "user", "purchase", "profile", format_enriched(F.col("purchase"), F.col("profile")).alias("enriched")
    )

    def write_both(batch: DataFrame, batch_id: int) -> None:
        # One computation feeds both outputs; each overwrites its own batch.
        batch.persist()
        try:
            write_batch(batch, f"{output}/left", batch_id)
            write_batch(batch.where(F.col("profile").isNotNull()), f"{output}/inner", batch_id)
        finally:
            batch.unpersist()

    return start(enriched, checkpoint, write_both, "append", **trigger)


def purchase_enrichment_table(spark: SparkSession, output: str) -> DataFrame:
    return read_changelog(spark, f"{output}/left").select(
        "seq", "user", "purchase", "profile", "enriched", F.col("profile").isNotNull().alias("in_inner")
    )


# --- one update per record ------------------------------------------------------------


def running_updates(
    records: DataFrame, keys: Sequence[str], order: Sequence[str], aggs: Sequence[Agg], checkpoint: str, output: str, **trigger
) -> StreamingQuery:
    """Emit each key's running aggregates after every record of a stream.

    A micro-batch is an ordinary table: its running aggregates are computed as in batch
    jobs, so a key that fills a large part of it is spread over many tasks, and each
    key's totals from before are added. The totals lie beside the checkpoint that they
    belong to. A batch reads and rewrites only the buckets of its own keys.
    """
    names = [a.name for a in aggs]
    totals = BucketedTotals(records.sparkSession, f"{checkpoint}/totals", keys)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = save_table(batch, f"{output}/records/batch_id={batch_id}", mode="overwrite")
        ran = running(rows, keys, order, aggs, width=bucket_width(rows, order[0]), position=order[0])
        before = totals.read(batch_id, [r[0] for r in rows.select(totals.bucket()).distinct().collect()])
        if before is not None:
            carried = before.select(*keys, *[F.col(n).alias(f"__before_{n}") for n in names])
            ran = ran.join(carried, list(keys), "left").select(
                *rows.columns, *[combine(a.kind, F.col(f"__before_{a.name}"), F.col(a.name)).alias(a.name) for a in aggs]
            )
        write_batch(ran, f"{output}/updates", batch_id)
        done = spark.read.parquet(f"{output}/updates/batch_id={batch_id}")
        after = latest_per_key(done.select(*keys, *order, *names), keys, order).select(*keys, *names)
        if before is not None:
            after = after.unionByName(before.join(after.select(*keys), list(keys), "left_anti"))
        totals.write(batch_id, after)

    return start(records, checkpoint, write, "append", **trigger)


def running_updates_table(spark: SparkSession, output: str) -> DataFrame:
    return read_changelog(spark, f"{output}/updates")
