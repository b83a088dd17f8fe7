"""Repeatable random values for generated records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def random_int(index: Column, lo: int, hi: int, seed: int) -> Column:
    """An integer in [lo, hi) that depends only on ``seed`` and ``index``.

    Unlike ``rand(seed)``, the value does not depend on how rows are partitioned.
    """
    return F.lit(lo) + F.pmod(F.xxhash64(F.lit(seed), index), F.lit(hi - lo))


def stamp_time(index: Column, start: str, step_ms: int) -> Column:
    """``start`` plus ``index`` steps of ``step_ms`` milliseconds, as a timestamp."""
    start_ms = F.unix_millis(F.lit(start).cast("timestamp"))
    return F.timestamp_millis(start_ms + index * F.lit(step_ms))
