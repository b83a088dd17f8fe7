"""Tables read from changelogs, and counts that retract when a row changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.operators.ordered import previous_in_key
from keyflow.sources.file_log import latest_per_key


def last_records(log: DataFrame, key: str = "key", order: str = "seq") -> DataFrame:
    """The last record of each key, deletes (null values) included."""
    return latest_per_key(log, [key], [order])


def table_from_log(log: DataFrame, key: str = "key", order: str = "seq", value: str = "value") -> DataFrame:
    """Read a changelog as a table: the last value per key wins and a null value
    deletes the key. The latest record is picked first and only then are deletes
    dropped, so an older value never comes back."""
    return last_records(log, key, order).where(F.col(value).isNotNull())


def deleted_keys(log: DataFrame, key: str = "key", order: str = "seq", value: str = "value") -> DataFrame:
    """Keys whose last record is a delete."""
    return last_records(log, key, order).where(F.col(value).isNull())


def regroup_deltas(
    choices: DataFrame, key: str, group: str, *, width: int, order: str = "seq"
) -> DataFrame:
    """Turn updates of a table into count changes of its groups.

    Every row of ``choices`` (key, group, order) is an update of the key's row. Its
    first update emits (group, +1); each later one emits (previous group, -1) and
    then (group, +1), even when the group did not change. Output columns: ``order``,
    ``delta`` (int), ``key``, ``group``.
    """
    with_prev = previous_in_key(choices, [key], [order], [group], width=width, name="__prev")
    changes = F.array(
        F.struct(F.lit(-1).alias("delta"), F.col(f"__prev.{group}").alias("g")),
        F.struct(F.lit(1).alias("delta"), F.col(group).alias("g")),
    )
    kept = F.filter(changes, lambda c: c["g"].isNotNull())
    return with_prev.select(order, key, F.inline(kept)).select(
        order, "delta", key, F.col("g").alias(group)
    )

