"""The raw keyed logs: declared schemas and readers.

Every log row carries ``seq``, its arrival position. A record delivered twice repeats
its whole row, ``seq`` included, so rows equal in ``seq`` are copies of one record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_BASE = [
    T.StructField("seq", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("ts", T.TimestampType()),
]

LINE_LOG = T.StructType(_BASE)
CHOICE_LOG = T.StructType(_BASE)
PROFILE_LOG = T.StructType(_BASE)
PURCHASE_LOG = T.StructType(_BASE)
TXN_LOG = T.StructType(
    _BASE
    + [
        T.StructField("producer_id", T.LongType()),
        T.StructField("producer_seq", T.LongType()),
    ]
)

SCHEMAS = {
    "line_log": LINE_LOG,
    "choice_log": CHOICE_LOG,
    "txn_log": TXN_LOG,
    "profile_log": PROFILE_LOG,
    "purchase_log": PURCHASE_LOG,
}


def log_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_log(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one log with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(log_path(tables_dir, name))


def records(log: DataFrame, *columns: str) -> DataFrame:
    """One row per record: drops repeated deliveries.

    Copies of a record are equal in every column, so a ``distinct`` over the
    columns the job needs is exact, and it prunes the other columns before the
    shuffle. ``seq`` is always kept.
    """
    cols = ["seq"] + [c for c in columns if c != "seq"] if columns else log.columns
    return log.select(*cols).distinct()
