"""Enriching a stream of records from a lookup table kept as a changelog.

Two readings of the same join:

* **snapshot** — every record sees the table as it stands at the end of the log
  (a replay that loads the table before reading records);
* **as of** — every record sees the table as it stood when the record arrived
  (live processing).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.operators.ordered import Agg, running


def snapshot_lookup(
    records: DataFrame,
    table: DataFrame,
    lookup_key: Column,
    *,
    table_key: str = "key",
    table_value: str = "value",
    how: str = "left",
    out: str = "looked_up",
) -> DataFrame:
    """Join each record to the table row whose key equals ``lookup_key``.

    ``table`` has one row per key. No broadcast is forced: adaptive execution
    switches to a broadcast join only when the table's measured size is under its
    threshold, and splits skewed partitions otherwise.
    """
    right = table.select(F.col(table_key).alias("__tk"), F.col(table_value).alias(out))
    left = records.withColumn("__lk", lookup_key)
    return left.join(right, left["__lk"] == right["__tk"], how).drop("__lk", "__tk")


def asof_lookup(
    records: DataFrame,
    changes: DataFrame,
    *,
    width: int,
    key: str = "key",
    order: str = "seq",
    value: str = "value",
    out: str = "asof",
) -> DataFrame:
    """Add ``out``: struct(seq, value) of the table record with the same key and the
    greatest ``order`` below the record's, or null when there is none.

    A delete shows as a struct whose value is null, so "deleted" and "never seen"
    stay apart. At equal positions the record comes before the table's. Both logs are unioned and one running ``max(struct(seq, value))``
    over table rows gives the answer: one shuffle, no range join, and hot keys are
    split by :func:`keyflow.operators.ordered.running`.
    """
    rec_type = f"struct<{order}:bigint,{value}:string>"
    table_rows = changes.select(
        F.col(order),
        F.col(key),
        F.struct(F.col(order).alias(order), F.col(value).alias(value)).alias("__rec"),
        F.lit(1).alias("__side"),
    )
    record_rows = records.withColumn("__rec", F.lit(None).cast(rec_type)).withColumn("__side", F.lit(0))
    union = record_rows.unionByName(table_rows, allowMissingColumns=True)
    ran = running(
        union, [key], [order, "__side"], [Agg(out, "max", F.col("__rec"))], width=width, position=order
    )
    return ran.where(F.col("__side") == 0).drop("__rec", "__side")

