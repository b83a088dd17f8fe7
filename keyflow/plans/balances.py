"""Per-account balances from a log of JSON transactions, each counted exactly once.

A transaction record is keyed by account and carries ``{"name", "amount", "time"}``.
Producers retry sends: a retry repeats the record under a new ``seq`` with the same
``(producer_id, producer_seq)`` identity, so the jobs keep, per identity, the row with
the smallest ``seq``. Invalid records are set aside with a reason and add nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.functions.generate import random_int, stamp_time
from keyflow.functions.wire import (
    floor_at_epoch,
    format_instant,
    json_as_long,
    json_object_alone,
    json_text,
    millis,
    parse_instant,
    with_parsed_json,
)
from keyflow.operators.ordered import DEFAULT_ROWS_PER_BUCKET, Agg, bucket_width, running
from keyflow.plans.strict import check
from keyflow.session import apply_job_settings, run_folder, shared_root
from keyflow.sources.file_log import (
    completed_batches,
    latest_per_key,
    read_changelog,
    save_table,
    write_batch,
    write_keyed_log,
)
from keyflow.sources.logs import read_log, records
from keyflow.sources.versioned import VersionedTable

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1

DECODED_COLUMNS = ["seq", "account", "amount", "txn_time", "producer_id", "producer_seq"]
BALANCE_COLUMNS = ["account", "txn_count", "balance", "last_time"]


# --- decoding ---------------------------------------------------------------------

def decode(txns: DataFrame) -> DataFrame:
    """Decode transaction records.

    Adds ``account`` (the key as sent), ``amount`` (64-bit, leniently read),
    ``txn_time`` (cut to milliseconds), ``name`` (JSON text or null) and ``reason``:
    null for a valid record, else the first that applies of null_key, null_value,
    not_json_object, missing_amount, missing_time, bad_time.

    A text is parsed once per row, and so is its time: both come out of generators, which
    the optimizer does not repeat. Types of JSON values are looked at in bad records only.
    """
    v = F.col("__json")
    # What is not text never has the form of an instant.
    read = F.struct(
        json_object_alone(F.col("value"), v).alias("object"),
        F.try_variant_get(v, "$[0].amount", "variant").alias("amount"),
        parse_instant(F.try_variant_get(v, "$[0].time", "string")).alias("time"),
    )
    fields = with_parsed_json(txns, "value", "__json").select("*", F.explode(F.array(read)).alias("__read"))
    amount, txn_time = F.col("__read.amount"), F.col("__read.time")
    reason = (
        F.when(F.col("key").isNull(), "null_key")
        .when(F.col("value").isNull(), "null_value")
        .when(~F.col("__read.object"), "not_json_object")
        .when(amount.isNull(), "missing_amount")
        .when(txn_time.isNull(), F.when(json_text(F.try_variant_get(v, "$[0].time", "variant")).isNull(), "missing_time").otherwise("bad_time"))
    )
    is_object = F.col("__read.object")
    return fields.select(
        *txns.columns,
        F.col("key").alias("account"),
        json_as_long(F.when(is_object, amount)).alias("amount"),
        F.when(is_object, txn_time).alias("txn_time"),
        F.when(is_object, json_text(F.try_variant_get(v, "$[0].name", "variant"))).alias("name"),
        reason.alias("reason"),
    )


def first_send(txns: DataFrame) -> DataFrame:
    """One row per sent transaction (producer_id, producer_seq): the row with the
    smallest seq. Drops retries and repeated deliveries. The shuffle is on the
    identity, which spreads evenly whatever the accounts look like."""
    w = Window.partitionBy("producer_id", "producer_seq").orderBy("seq")
    return txns.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def sends(txn_log: DataFrame) -> DataFrame:
    """Every sent transaction once, decoded, with its ``reason`` (null when valid) and,
    if invalid, the raw ``value``, so that it can be inspected and replayed.

    The identity shuffle comes first: decoding then runs in parallel after it, once
    per transaction rather than once per copy."""
    raw = F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")
    return decode(first_send(txn_log)).select(*DECODED_COLUMNS, "name", "reason", raw)


def transactions(txn_log: DataFrame) -> DataFrame:
    """Valid, decoded, de-duplicated transactions: the input of every balance."""
    return sends(txn_log).where(F.col("reason").isNull()).drop("reason", "value")


def stored_transactions(txn_log: DataFrame, job: str) -> DataFrame:
    """:func:`transactions`, written to the job's folder. For jobs that read them more than
    once, as every running aggregate does: decoding costs more than storing."""
    return save_table(transactions(txn_log), f"{run_folder(txn_log.sparkSession, job)}/transactions")


def balances_of(txns: DataFrame) -> DataFrame:
    """Count, 64-bit balance and latest time per account, floored at the epoch.
    Partial aggregation runs before the shuffle, so a hot account costs little."""
    return txns.groupBy("account").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("amount").cast("long").alias("balance"),
        floor_at_epoch(F.max("txn_time")).alias("last_time"),
    )


def balance_json(count: Column, balance: Column, time: Column) -> Column:
    """``{"count":C,"balance":B,"time":"T"}`` with no white space."""
    return F.to_json(
        F.struct(count.alias("count"), balance.alias("balance"), format_instant(time).alias("time"))
    )


def encode(balances: DataFrame) -> DataFrame:
    return balances.select(
        "account", balance_json(F.col("txn_count"), F.col("balance"), F.col("last_time")).alias("value")
    )


def decode_balance_value(value: Column) -> list[Column]:
    """Columns txn_count, balance, last_time of an encoded balance."""
    v = F.try_parse_json(value)
    return [
        F.try_variant_get(v, "$.count", "bigint").alias("txn_count"),
        F.try_variant_get(v, "$.balance", "bigint").alias("balance"),
        parse_instant(F.try_variant_get(v, "$.time", "string")).alias("last_time"),
    ]


def running_of(txns: DataFrame, width: int) -> DataFrame:
    """Each account's state after every transaction, in seq order."""
    ran = running(
        txns,
        ["account"],
        ["seq"],
        [
            Agg("txn_count", "count", F.lit(1)),
            Agg("balance", "sum", F.col("amount")),
            Agg("__max_time", "max", F.col("txn_time")),
        ],
        width=width,
    )
    return ran.select(
        "seq", "account", "amount", "txn_time", "txn_count",
        F.col("balance").cast("long").alias("balance"),
        floor_at_epoch(F.col("__max_time")).alias("last_time"),
    )


def late_of(txns: DataFrame, width: int) -> DataFrame:
    """Transactions dated before the latest earlier-arrived one of their account."""
    ran = running(
        txns, ["account"], ["seq"], [Agg("prior_time", "max", F.col("txn_time"))],
        width=width, include_current=False,
    )
    late = ran.where(F.col("txn_time") < F.col("prior_time"))
    return late.select(
        "seq", "account", "txn_time", "prior_time",
        (millis(F.col("prior_time")) - millis(F.col("txn_time"))).alias("lateness_ms"),
    )


def merge_balances(base: DataFrame, batch: DataFrame) -> DataFrame:
    """Add a batch's balances into a stored balance table."""
    b, c = base.alias("b"), batch.alias("c")
    return b.join(c, "account", "full").select(
        "account",
        (F.coalesce("b.txn_count", F.lit(0)) + F.coalesce("c.txn_count", F.lit(0))).alias("txn_count"),
        (F.coalesce("b.balance", F.lit(0)) + F.coalesce("c.balance", F.lit(0))).alias("balance"),
        F.greatest("b.last_time", "c.last_time").alias("last_time"),
    )


def merge_transactions(spark: SparkSession, folder: str, batch_id: int, batch: DataFrame) -> None:
    """Merge a numbered batch of raw transactions into the balance table in ``folder``.

    A retry may fall in a later batch than its first copy, so the identities counted are
    kept as well: one folder per batch, written before the balances. A batch looks up
    the folders below its own number only. After a crash between the two writes the
    batch is thus merged again as if for the first time; once its balances are stored,
    merging it again changes nothing.
    """
    balances = VersionedTable(spark, f"{folder}/balances")
    current = balances.current_version()
    if current is not None and batch_id <= current:
        return
    sent = sends(batch)
    identities = f"{folder}/sends"
    if completed_batches(spark, identities):
        known = read_changelog(spark, identities).where(F.col("batch_id") < batch_id)
        sent = sent.join(known, ["producer_id", "producer_seq"], "left_anti")
    write_batch(sent.select("producer_id", "producer_seq"), identities, batch_id)
    added = balances_of(sent.where(F.col("reason").isNull()))
    balances.merge(batch_id, lambda base: added if base is None else merge_balances(base, added))


# --- jobs ----------------------------------------------------------------------------

def _txn_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_log(spark, tables_dir, "txn_log")


def decode_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed transactions, one per distinct seq; invalid records go to quarantine."""
    apply_job_settings(spark)
    folder = run_folder(spark, "decode_transactions")
    decoded = decode(records(_txn_log(spark, tables_dir))).select(*DECODED_COLUMNS, "key", "value", "reason")
    stored = save_table(decoded, f"{folder}/decoded")
    save_table(
        stored.where(F.col("reason").isNotNull()).select("seq", "key", "value", "reason"),
        f"{folder}/quarantine",
    )
    return save_table(stored.where(F.col("reason").isNull()).select(*DECODED_COLUMNS), f"{folder}/transactions")


def bad_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that cannot be decoded, each with the first reason that applies."""
    apply_job_settings(spark)
    bad = decode(records(_txn_log(spark, tables_dir))).where(F.col("reason").isNotNull())
    return save_table(
        bad.select("seq", "key", "value", "reason"),
        f"{run_folder(spark, 'bad_transactions')}/quarantine",
    )


def dedupe_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log without retried sends and repeated deliveries."""
    apply_job_settings(spark)
    deduped = first_send(_txn_log(spark, tables_dir))
    return write_keyed_log(deduped, f"{run_folder(spark, 'dedupe_transactions')}/log")


def undecodable(txn_log: DataFrame) -> DataFrame:
    """Records that end a strict run: bad ones that have a key and a value."""
    bad = decode(records(txn_log, "key", "value")).where(F.col("reason").isNotNull())
    return bad.where(~F.col("reason").isin("null_key", "null_value")).select("seq", "value", "reason")


def account_balances(spark: SparkSession, tables_dir: str, on_error: str = "skip") -> DataFrame:
    """Count, balance and latest time per account over the whole log."""
    apply_job_settings(spark)
    log = _txn_log(spark, tables_dir)
    check("account_balances", undecodable(log), on_error)
    folder = run_folder(spark, "account_balances")
    decoded = save_table(sends(log), f"{folder}/sends")
    save_table(
        decoded.where(F.col("reason").isNotNull()).select("seq", F.col("account").alias("key"), "value", "reason"),
        f"{folder}/quarantine",
    )
    valid = decoded.where(F.col("reason").isNull())
    return save_table(balances_of(valid), f"{folder}/balances")


REPAIRABLE = ("missing_time", "bad_time")


def store_balances_and_quarantine(txn_log: DataFrame, folder: str) -> None:
    """Store the balances of all valid transactions, and the others with their reason."""
    spark = txn_log.sparkSession
    decoded = save_table(decode(first_send(txn_log)), f"{folder}/decoded")
    balances = balances_of(decoded.where(F.col("reason").isNull())).withColumn("n_repaired", F.lit(0).cast("long"))
    VersionedTable(spark, f"{folder}/balances").create(balances, 0)
    bad = decoded.where(F.col("reason").isNotNull()).select("seq", "account", "ts", "value", "amount", "reason")
    VersionedTable(spark, f"{folder}/quarantine").create(bad, 0)


def replay_quarantine(spark: SparkSession, folder: str, replay_no: int) -> None:
    """Give quarantined transactions without a readable time that of their record, add them
    to the stored balances and take them out of the quarantine.

    The balances change first. If the replay fails in between, running it again under its
    number adds nothing twice.
    """
    balances, quarantine = (VersionedTable(spark, f"{folder}/{name}") for name in ("balances", "quarantine"))
    repairable = F.col("reason").isin(*REPAIRABLE)
    repaired = quarantine.read().where(repairable).withColumn("txn_time", F.date_trunc("millisecond", "ts"))
    added = balances_of(repaired)

    def merge(before: DataFrame) -> DataFrame:
        counts = before.select("account", "n_repaired").join(
            added.select("account", F.col("txn_count").alias("__more")), "account", "full"
        )
        n_repaired = F.coalesce("n_repaired", F.lit(0)) + F.coalesce("__more", F.lit(0))
        merged = merge_balances(before.drop("n_repaired"), added)
        return merged.join(counts.select("account", n_repaired.alias("n_repaired")), "account")

    balances.merge(replay_no, merge)
    quarantine.merge(replay_no, lambda before: before.where(~repairable))


def replay_quarantined_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balances to which the transactions with a missing or unreadable time were added
    after all. The replay is repeated, which changes nothing."""
    apply_job_settings(spark)
    folder = run_folder(spark, "replay_quarantined_transactions")
    store_balances_and_quarantine(_txn_log(spark, tables_dir), folder)
    for replay_no in (1, 1, 2):  # the same replay again, then a later one that finds nothing
        replay_quarantine(spark, folder, replay_no)
    return VersionedTable(spark, f"{folder}/balances").read()


def account_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account and UTC day: opening balance, transactions, money in and out, closing
    balance. Days are summed before the running balance, so a hot account costs one row
    per day."""
    apply_job_settings(spark)
    amount = F.col("amount")
    days = transactions(_txn_log(spark, tables_dir)).groupBy("account", F.to_date("txn_time").alias("day")).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum(F.greatest(amount, F.lit(0))).cast("long").alias("money_in"),
        F.sum(F.least(amount, F.lit(0))).cast("long").alias("money_out"),
    )
    earlier = Window.partitionBy("account").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = F.coalesce(F.sum(F.col("money_in") + F.col("money_out")).over(earlier), F.lit(0))
    statements = days.withColumn("opening_balance", opening).select(
        "account", "day", "opening_balance", "txn_count", "money_in", "money_out",
        (F.col("opening_balance") + F.col("money_in") + F.col("money_out")).alias("closing_balance"),
    )
    return save_table(statements, f"{run_folder(spark, 'account_statements')}/statements")


def encode_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balances in the output wire format, written as a log keyed by account."""
    apply_job_settings(spark)
    encoded = encode(balances_of(transactions(_txn_log(spark, tables_dir))))
    return write_keyed_log(
        encoded, f"{run_folder(spark, 'encode_balances')}/log", key="account", order_by=()
    )


def running_balances(
    spark: SparkSession, tables_dir: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """Each account's count, balance and latest time after every transaction."""
    apply_job_settings(spark)
    txns = stored_transactions(_txn_log(spark, tables_dir), "running_balances")
    return running_of(txns, bucket_width(txns, rows_per_bucket=rows_per_bucket))


def balance_update_log(
    spark: SparkSession, tables_dir: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """The balance job's output log: the new balance after every transaction."""
    apply_job_settings(spark)
    txns = stored_transactions(_txn_log(spark, tables_dir), "balance_update_log")
    ran = running_of(txns, bucket_width(txns, rows_per_bucket=rows_per_bucket))
    updates = ran.select(
        "seq", F.col("account").alias("key"),
        balance_json(F.col("txn_count"), F.col("balance"), F.col("last_time")).alias("value"),
    )
    return write_keyed_log(updates, f"{run_folder(spark, 'balance_update_log')}/log")


def late_transactions(
    spark: SparkSession, tables_dir: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """Transactions that arrive after a later-dated one of the same account."""
    apply_job_settings(spark)
    txns = stored_transactions(_txn_log(spark, tables_dir), "late_transactions")
    return late_of(txns, bucket_width(txns, rows_per_bucket=rows_per_bucket))


def balance_overflow_accounts(
    spark: SparkSession, tables_dir: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """Accounts whose running balance leaves the 32-bit range at some point."""
    apply_job_settings(spark)
    txns = stored_transactions(_txn_log(spark, tables_dir), "balance_overflow_accounts")
    ran = running_of(txns, bucket_width(txns, rows_per_bucket=rows_per_bucket))
    outside = (F.col("balance") < INT32_MIN) | (F.col("balance") > INT32_MAX)
    per_account = ran.groupBy("account").agg(
        F.min(F.when(outside, F.col("seq"))).alias("first_seq"),
        F.min("balance").alias("min_balance"),
        F.max("balance").alias("max_balance"),
    )
    return per_account.where(F.col("first_seq").isNotNull())


def name_key_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid transactions whose JSON name differs from the key they are grouped by."""
    apply_job_settings(spark)
    txns = transactions(_txn_log(spark, tables_dir))
    mismatch = F.col("name").isNull() | (F.col("name") != F.col("account"))
    return txns.where(mismatch).select("seq", "account", "name")


def balances_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep a stored balance table current by merging each new batch into it.

    The log is cut at its median seq into batches 1 and 2; merging batch 2 again is a
    no-op.
    """
    apply_job_settings(spark)
    folder = run_folder(spark, "balances_upsert")
    log = _txn_log(spark, tables_dir)
    cut = log.agg(F.percentile_approx("seq", 0.5, 10000)).first()[0]
    for batch_id, batch in ((1, log.where(F.col("seq") <= cut)), (2, log.where(F.col("seq") > cut))):
        merge_transactions(spark, folder, batch_id, batch)
    merge_transactions(spark, folder, 2, log.where(F.col("seq") > cut))
    return VersionedTable(spark, f"{folder}/balances").read()


def balances_from_changelog(spark: SparkSession, tables_dir: str, batches: int = 4) -> DataFrame:
    """Write the balance update log as a changelog in numbered batches cut at seq
    boundaries, then read it back as the current balance table, taking only the
    batches whose write completed."""
    apply_job_settings(spark)
    folder = run_folder(spark, "balances_from_changelog")
    txns = stored_transactions(_txn_log(spark, tables_dir), "balances_from_changelog")
    ran = running_of(txns, bucket_width(txns))
    updates = save_table(
        ran.select(
            "seq", F.col("account").alias("key"),
            balance_json(F.col("txn_count"), F.col("balance"), F.col("last_time")).alias("value"),
        ),
        f"{folder}/updates",
    )
    cuts = _txn_log(spark, tables_dir).approxQuantile("seq", [i / batches for i in range(1, batches)], 0.0001)
    bounds = [None, *cuts, None]
    changelog = f"{folder}/changelog"
    for batch_id in range(batches):
        lo, hi = bounds[batch_id], bounds[batch_id + 1]
        part = updates
        if lo is not None:
            part = part.where(F.col("seq") > F.lit(lo))
        if hi is not None:
            part = part.where(F.col("seq") <= F.lit(hi))
        write_batch(part, changelog, batch_id)
    return changelog_balances(read_changelog(spark, changelog))


def changelog_balances(changes: DataFrame) -> DataFrame:
    """Current balances from a changelog: per key the row of the latest batch and
    within it the greatest seq, its JSON value decoded."""
    last = latest_per_key(changes.select("batch_id", "seq", "key", "value"), ["key"], ["batch_id", "seq"])
    return last.select(F.col("key").alias("account"), *decode_balance_value(F.col("value")))


def balances_as_of(spark: SparkSession, tables_dir: str, as_of: int | None = None) -> DataFrame:
    """Each account's count, balance and latest time as they stood just after log
    position ``as_of`` (default: the median seq).

    The cut is a filter on the raw log, so it reaches the Parquet scan. A retry
    never comes before its first copy, so cutting before the de-duplication counts
    each send from its first arrival, as the whole-log balances do.
    """
    apply_job_settings(spark)
    log = _txn_log(spark, tables_dir)
    if as_of is None:
        as_of = log.agg(F.percentile_approx("seq", 0.5, 10000)).first()[0]
    cut = log.where(F.col("seq") <= F.lit(as_of))
    return balances_of(transactions(cut)).withColumn("as_of_seq", F.lit(as_of).cast("long"))


def producer_retry_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each producer retried its sends, and how far apart the copies came.

    One row per producer: sends (distinct producer_seq), records (distinct seq, so a
    repeated delivery counts once), retried_sends (sends delivered under more than one
    seq) and max_retry_gap (the largest seq distance between the first and last copy
    of one send, 0 when nothing was retried). Two partial aggregations; no key has to
    fit in one task.
    """
    apply_job_settings(spark)
    copies = _txn_log(spark, tables_dir).select("producer_id", "producer_seq", "seq").distinct()
    per_send = copies.groupBy("producer_id", "producer_seq").agg(
        F.count(F.lit(1)).alias("copies"), (F.max("seq") - F.min("seq")).alias("gap")
    )
    return per_send.groupBy("producer_id").agg(
        F.count(F.lit(1)).alias("sends"),
        F.sum("copies").cast("long").alias("records"),
        F.sum((F.col("copies") > 1).cast("long")).alias("retried_sends"),
        F.max("gap").alias("max_retry_gap"),
    )


def generated_value(i: Column, account: Column, seed: int, start: str, step_ms: int) -> Column:
    """The JSON text of generated transaction number ``i``: it depends on the seed, the
    number and the account only."""
    return F.to_json(
        F.struct(
            account.alias("name"),
            random_int(i, 0, 100, seed).alias("amount"),
            format_instant(stamp_time(i, start, step_ms)).alias("time"),
        )
    )


def generate_transactions(
    spark: SparkSession,
    tables_dir: str,
    rounds: int = 10,
    seed: int = 42,
    start: str = "2026-03-02 00:00:00",
    step_ms: int = 100,
) -> DataFrame:
    """Repeatable test transactions for the accounts of the log.

    Names are the distinct non-null keys in code-point order; record i goes to name
    i mod k, with an amount in [0, 100) drawn from (seed, i) and the time start + i
    steps. The names get dense indexes without a single-task sort: the sorted keys
    are range-partitioned, each partition's offset is the count of the partitions
    before it.
    """
    apply_job_settings(spark)
    shared_root(spark)
    names = (
        _txn_log(spark, tables_dir).where(F.col("key").isNotNull()).select("key").distinct().orderBy("key")
    )
    tagged = names.select(
        "key", F.spark_partition_id().alias("__pid"), F.monotonically_increasing_id().alias("__mid")
    ).checkpoint()
    sizes = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        "__pid",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__offset"),
    )
    # One row per non-empty partition of the sort: a size bounded by the partition count.
    indexed = tagged.join(F.broadcast(offsets), "__pid").select(
        "key", (F.col("__offset") + F.col("__mid") - F.shiftleft(F.col("__pid").cast("long"), 33)).alias("idx")
    )
    k = sizes.agg(F.sum("__n")).first()[0] or 0
    i = F.col("round") * F.lit(k) + F.col("idx")
    rows = indexed.select("key", "idx", F.explode(F.sequence(F.lit(0), F.lit(rounds - 1))).alias("round"))
    generated = rows.select(i.alias("seq"), "key", generated_value(i, F.col("key"), seed, start, step_ms).alias("value"))
    return write_keyed_log(generated, f"{run_folder(spark, 'generate_transactions')}/log")


# --- SQL stating the result (DuckDB over the raw logs, registered as views) ----------------------

# Decoding of a transaction record, shared by the SQL below.
_DECODED_SQL = r"""
decoded AS (
  SELECT seq, key, value, producer_id, producer_seq,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS obj
  FROM (SELECT DISTINCT * FROM txn_log)),
fields AS (
  SELECT *, json_extract(obj, '$.amount') AS amount_json,
         CASE WHEN json_type(obj, '$.time') = 'VARCHAR' THEN json_extract_string(obj, '$.time') END AS time_text
  FROM decoded),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(time_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z')
         THEN TRY_CAST(regexp_replace(time_text, '(\.\d{3})\d+Z$', '\1Z') AS TIMESTAMPTZ) END AS txn_time,
    CASE json_type(amount_json)
      WHEN 'BIGINT' THEN CAST(json_extract_string(amount_json, '$') AS BIGINT)
      WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(amount_json, '$') AS BIGINT)
      WHEN 'DOUBLE' THEN TRY_CAST(trunc(CAST(json_extract_string(amount_json, '$') AS DOUBLE)) AS BIGINT)
      WHEN 'BOOLEAN' THEN CASE WHEN json_extract_string(amount_json, '$') = 'true' THEN 1 ELSE 0 END
      WHEN 'VARCHAR' THEN TRY_CAST(trunc(TRY_CAST(json_extract_string(amount_json, '$') AS DOUBLE)) AS BIGINT)
    END AS amount_raw
  FROM fields),
checked AS (
  SELECT seq, key, value, producer_id, producer_seq, txn_time, COALESCE(amount_raw, 0) AS amount,
    CASE WHEN key IS NULL THEN 'null_key'
         WHEN value IS NULL THEN 'null_value'
         WHEN obj IS NULL THEN 'not_json_object'
         WHEN amount_json IS NULL THEN 'missing_amount'
         WHEN time_text IS NULL THEN 'missing_time'
         WHEN txn_time IS NULL THEN 'bad_time' END AS reason
  FROM typed)"""

BAD_TRANSACTIONS_SQL = (
    "WITH " + _DECODED_SQL + "\nSELECT seq, key, value, reason FROM checked WHERE reason IS NOT NULL"
)

ACCOUNT_BALANCES_SQL = (
    "WITH " + _DECODED_SQL + r""",
sends AS (
  SELECT * FROM checked
  QUALIFY row_number() OVER (PARTITION BY producer_id, producer_seq ORDER BY seq) = 1)
SELECT key AS account, count(*) AS txn_count, CAST(sum(amount) AS BIGINT) AS balance,
       greatest(max(txn_time), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS last_time
FROM sends WHERE reason IS NULL GROUP BY key"""
)

ACCOUNT_STATEMENTS_SQL = (
    "WITH " + _DECODED_SQL + r""",
sends AS (
  SELECT * FROM checked
  QUALIFY row_number() OVER (PARTITION BY producer_id, producer_seq ORDER BY seq) = 1),
days AS (
  SELECT key AS account, CAST(txn_time AS DATE) AS day, count(*) AS txn_count,
         CAST(sum(greatest(amount, 0)) AS BIGINT) AS money_in, CAST(sum(least(amount, 0)) AS BIGINT) AS money_out
  FROM sends WHERE reason IS NULL GROUP BY ALL)
SELECT account, day, closing_balance - money_in - money_out AS opening_balance, txn_count, money_in, money_out, closing_balance
FROM (SELECT *, CAST(sum(money_in + money_out) OVER (PARTITION BY account ORDER BY day) AS BIGINT) AS closing_balance FROM days)"""
)

PRODUCER_RETRY_REPORT_SQL = r"""
SELECT producer_id, count(*) AS sends, CAST(sum(copies) AS BIGINT) AS records,
       CAST(sum(CASE WHEN copies > 1 THEN 1 ELSE 0 END) AS BIGINT) AS retried_sends,
       max(gap) AS max_retry_gap
FROM (SELECT producer_id, producer_seq, count(*) AS copies, max(seq) - min(seq) AS gap
      FROM (SELECT DISTINCT producer_id, producer_seq, seq FROM txn_log)
      GROUP BY producer_id, producer_seq)
GROUP BY producer_id"""
