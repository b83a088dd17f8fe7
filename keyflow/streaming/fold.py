"""Keeping a value of the user's own making per key on a live stream."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from keyflow.functions.wire import floor_at_epoch
from keyflow.plans.balances import decode
from keyflow.plans.custom import in_frames
from keyflow.sources.logs import SCHEMAS
from keyflow.streaming import apps
from keyflow.streaming import state as st
from keyflow.streaming.feed import HALVES, read_stream, run_segments, ship_package_by_value
from keyflow.streaming.jobs import Run, append_rows, first_sends, make_dirs

Value = dict[str, Any]


def fold_by_key(
    records: DataFrame,
    key: str,
    order: str,
    initial: Callable[[], Value],
    step: Callable[[Value, Value], Value],
    value_type: T.StructType,
) -> DataFrame:
    """Apply ``step`` to each key's value and its next record, starting from ``initial()``.

    A value is a dictionary with the fields of ``value_type``; it is kept in checkpointed
    state between micro-batches, so stops and batch boundaries do not show. Within a
    micro-batch a key's records are taken in ``order``; the stream must bring earlier
    records in earlier batches. Each batch yields the new values of its keys.

    Each step needs the value before it, so one task folds all of a key's records of a
    micro-batch. The size of micro-batches therefore bounds its work.
    """
    ship_package_by_value()
    fields = value_type.fieldNames()

    def advance(group: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(frames), ignore_index=True).sort_values(order, kind="stable").drop(columns="__bucket")
        keys, *columns = state.get if state.exists else [[] for _ in range(len(fields) + 1)]
        values = {k: dict(zip(fields, value)) for k, *value in zip(keys, *columns)}
        changed = {}
        for row in rows.to_dict("records"):
            k = row[key]
            changed[k] = values[k] = step(values[k] if k in values else initial(), row)
        state.update((list(values), *[[value[f] for value in values.values()] for f in fields]))
        yield from in_frames(({key: k} | {f: value[f] for f in fields} for k, value in changed.items()), [key, *fields])

    output = T.StructType([records.schema[key], *value_type.fields])
    return st.by_bucket(records, key).applyInPandasWithState(
        advance, output, st.state_per_key(*output.fields), "append", GroupStateTimeout.NoTimeout
    )


def fold(
    records: DataFrame, key: str, order: str, initial, step, value_type: T.StructType, checkpoint: str, output: str, **trigger
) -> StreamingQuery:
    """Keep a changelog of the values of :func:`fold_by_key`."""
    values = fold_by_key(records, key, order, initial, step, value_type)
    return apps.start(values, checkpoint, apps.to_changelog(output), "append", **trigger)


# --- balances with their lowest point ------------------------------------------------

LOWEST_BALANCE = T.StructType(
    [T.StructField(name, T.LongType()) for name in ("txn_count", "balance", "last_ms", "lowest_balance")]
)


def no_transactions() -> Value:
    return {"txn_count": 0, "balance": 0, "last_ms": 0, "lowest_balance": 0}


def add_transaction(value: Value, txn: Value) -> Value:
    balance = value["balance"] + int(txn["amount"])
    return {
        "txn_count": value["txn_count"] + 1,
        "balance": balance,
        "last_ms": max(value["last_ms"], int(txn["txn_ms"])),
        "lowest_balance": min(value["lowest_balance"], balance),
    }


def streaming_custom_fold(
    spark: SparkSession, tables_dir: str, initial=no_transactions, step=add_transaction, value_type: T.StructType = LOWEST_BALANCE
) -> DataFrame:
    """Fold each account's transactions with the caller's functions while the log streams
    in, stopping at its middle and continuing from the checkpoint.

    The first stage passes on the first copy of every send, the second one folds. By
    default the value is the account's count, balance, latest time and lowest balance.
    """
    run = Run(spark, tables_dir, "streaming_custom_fold")
    feed, schema = run.feed("txn_log", HALVES), SCHEMAS["txn_log"]
    passed = run.starter(append_rows, first_sends(feed.stream(spark), schema.fieldNames(), schema), "sends")
    make_dirs(spark, run.path("sends"))
    txns = decode(read_stream(spark, run.path("sends"), schema)).where(F.col("reason").isNull()).select(
        "account", "seq", "amount", F.unix_millis("txn_time").alias("txn_ms")
    )

    def folded(records: DataFrame, checkpoint: str, output: str) -> StreamingQuery:
        return fold(records, "account", "seq", initial, step, value_type, checkpoint, output)

    run_segments([feed], [passed, run.starter(folded, txns, "values")])
    values = apps.latest_rows(spark, run.path("values"), "account")
    if value_type is not LOWEST_BALANCE:
        return values
    last_time = floor_at_epoch(F.timestamp_millis("last_ms")).alias("last_time")
    return values.select("account", "txn_count", "balance", last_time, "lowest_balance")
