"""Per-key aggregates in log order that stay balanced when one key is hot.

A running aggregate ("the account's balance after every transaction", "the
previous choice of this user") is naturally a window ``partitionBy(key)
.orderBy(seq)``. That window sends every row of a key to one task, so a key that
holds a third of the log would hold a third of the job.

:func:`running` instead cuts the log into buckets of consecutive positions
(``floor(seq / width)``) and computes, in parallel:

1. the window aggregate inside each (key, bucket) — a bounded partition;
2. one total per (key, bucket), with partial aggregation before the shuffle;
3. the carry of each (key, bucket): the combined totals of the key's earlier
   buckets, a window over the small totals table (one row per bucket per key);

and joins 1 with 3 on (key, bucket). The aggregates must be associative
(``sum``, ``count``, ``max``, ``min``); ``max`` over ``struct(seq, value)`` gives
"the latest value so far", which expresses lag, lead and as-of lookups.

Keys must not be null.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_BUCKET = 1_000_000

_BUCKET = "__bucket"


@dataclass(frozen=True)
class Agg:
    """One running aggregate: output column ``name`` = ``kind`` of ``column``.

    ``kind`` is one of ``sum``, ``count``, ``max``, ``min``.
    """

    name: str
    kind: str
    column: Column


def bucket_width(
    log: DataFrame,
    position: str = "seq",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    rows: Column | None = None,
) -> int:
    """Width in ``position`` units of buckets holding about ``rows_per_bucket`` rows.

    Reads only the ``position`` column of ``log``; pass the raw log, not a derived
    plan, so that the scan is cheap. ``rows`` says how many rows a record becomes
    before the running aggregate (default: one).
    """
    size = F.count(F.lit(1)) if rows is None else F.sum(rows)
    lo, hi, n = log.agg(F.min(position), F.max(position), size).first()
    if not n:
        return 1
    return max(1, math.ceil((hi - lo + 1) / math.ceil(n / rows_per_bucket)))


def _aggregate(kind: str, col: Column) -> Column:
    if kind == "sum":
        return F.sum(col)
    if kind == "count":
        return F.count(col)
    if kind == "max":
        return F.max(col)
    if kind == "min":
        return F.min(col)
    raise ValueError(f"unsupported running aggregate {kind!r}")


def _merge_totals(kind: str, col: Column) -> Column:
    # Totals of several buckets combine by sum for sums and counts.
    return F.sum(col) if kind in ("sum", "count") else _aggregate(kind, col)


def combine(kind: str, carry: Column, local: Column) -> Column:
    if kind in ("sum", "count"):
        return F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))
    if kind == "max":
        return F.greatest(carry, local)
    return F.least(carry, local)


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggs: Sequence[Agg],
    *,
    width: int,
    position: str = "seq",
    include_current: bool = True,
    descending: bool = False,
) -> DataFrame:
    """Add, to every row, each aggregate over the rows of its key up to it.

    ``order`` sorts rows within a key and must start with ``position`` (the numeric
    column that buckets are cut from). With ``include_current=False`` the row itself
    is left out (the aggregate of the rows before it). With ``descending=True`` the
    aggregate runs from the end of the log (the rows after it).
    """
    keys, order = list(keys), list(order)
    if order[0] != position:
        raise ValueError("order must start with the bucketing position")
    sort = [F.col(c).desc() if descending else F.col(c).asc() for c in order]
    end = Window.currentRow if include_current else -1

    bucketed = df.withColumn(_BUCKET, F.floor(F.col(position) / F.lit(width)))
    w_local = (
        Window.partitionBy(*keys, _BUCKET).orderBy(*sort).rowsBetween(Window.unboundedPreceding, end)
    )
    local = bucketed.select(
        "*", *[_aggregate(a.kind, a.column).over(w_local).alias(f"__l_{a.name}") for a in aggs]
    )
    totals = bucketed.groupBy(*keys, _BUCKET).agg(
        *[_aggregate(a.kind, a.column).alias(f"__t_{a.name}") for a in aggs]
    )
    bucket_order = F.col(_BUCKET).desc() if descending else F.col(_BUCKET).asc()
    w_carry = Window.partitionBy(*keys).orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        *keys,
        _BUCKET,
        *[_merge_totals(a.kind, F.col(f"__t_{a.name}")).over(w_carry).alias(f"__c_{a.name}") for a in aggs],
    )
    joined = local.join(carry, on=[*keys, _BUCKET], how="left")
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[combine(a.kind, F.col(f"__c_{a.name}"), F.col(f"__l_{a.name}")).alias(a.name) for a in aggs],
    )
    return out


def number_in_order(df: DataFrame, order: Sequence[str], path: str, name: str = "seq") -> DataFrame:
    """Add ``name``: each row's place, from 0 and without gaps, when all rows are sorted by
    ``order``. The result is stored at ``path`` and read back from there.

    Rows are range-partitioned and sorted by many tasks. A row's place is its place in
    its partition plus the sizes of the partitions before, so only one row per partition
    is ever brought together. The numbered partitions are stored first: another run of
    the sort could cut them elsewhere.
    """
    sorted_rows = df.repartitionByRange(*order).sortWithinPartitions(*order)
    sorted_rows.withColumn("__at", F.monotonically_increasing_id()).write.parquet(path)
    rows = df.sparkSession.read.parquet(path).withColumn("__part", F.shiftright("__at", 33))
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("__part").agg(F.count(F.lit(1)).alias("__n")).select(
        "__part", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before")
    )
    place = F.col("__before") + F.col("__at") - F.shiftleft("__part", 33)
    return rows.join(F.broadcast(before), "__part").select(*df.columns, place.alias(name))


def previous_in_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    *,
    width: int,
    name: str = "previous",
) -> DataFrame:
    """Add ``name``: struct(order..., values...) of the row just before, in the
    same key, or null for the key's first row (a lag that survives hot keys)."""
    packed = F.struct(*[F.col(c) for c in order], *[F.col(v) for v in values])
    return running(
        df, keys, order, [Agg(name, "max", packed)], width=width, position=order[0],
        include_current=False,
    )


def next_in_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    *,
    width: int,
    name: str = "next",
) -> DataFrame:
    """Add ``name``: struct(order..., values...) of the row just after, in the same
    key, or null for the key's last row (a lead that survives hot keys)."""
    packed = F.struct(*[F.col(c) for c in order], *[F.col(v) for v in values])
    return running(
        df, keys, order, [Agg(name, "min", packed)], width=width, position=order[0],
        include_current=False, descending=True,
    )
