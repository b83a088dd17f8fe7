"""Publishing the raw logs as topics, in the record form that brokers exchange."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.wire import from_utf8, to_utf8
from keyflow.operators.ordered import Agg, bucket_width, number_in_order, running
from keyflow.plans.balances import first_send
from keyflow.session import apply_job_settings, run_folder
from keyflow.sources.logs import read_log, records

TOPICS = {
    "line_log": "word-count-input",
    "choice_log": "favourite-colour-input",
    "txn_log": "bank-transactions",
    "profile_log": "user-table",
    "purchase_log": "user-purchases",
}
DEFAULT_PARTITIONS = 8


def topic_records(log: DataFrame, topic: str, partitions: int = DEFAULT_PARTITIONS) -> DataFrame:
    """Records of one topic. Equal keys share a partition; records without a key are
    spread by position. Offsets count a partition's records in seq order; the count is
    cut into seq buckets, so a partition is numbered by many tasks."""
    spread = F.when(F.col("key").isNull(), F.xxhash64("seq")).otherwise(F.xxhash64("key"))
    placed = log.select(
        F.lit(topic).alias("topic"), "seq", F.pmod(spread, F.lit(partitions)).cast("int").alias("partition"),
        F.col("ts").alias("timestamp"), to_utf8(F.col("key")).alias("key"), to_utf8(F.col("value")).alias("value"),
    )
    numbered = running(
        placed, ["partition"], ["seq"], [Agg("offset", "count", F.lit(1))], width=bucket_width(log), include_current=False
    )
    return numbered.select("topic", "seq", "partition", "offset", "timestamp", "key", "value")


def publish_topic(log: DataFrame, name: str, folder: str, data_format: str, options: Mapping[str, str]) -> DataFrame:
    """Write ``log``, the one called ``name``, as its topic and read the topic back from its
    first record."""
    rows = topic_records(first_send(log) if name == "txn_log" else records(log), TOPICS[name])
    path = f"{folder}/{TOPICS[name]}"
    rows.write.format(data_format).options(**options).save(path)
    return log.sparkSession.read.format(data_format).options(**options).schema(rows.schema).load(path)


def log_of_topics(topics: Sequence[DataFrame], path: str) -> DataFrame:
    """One log out of topic records, which carry ``partition``, ``offset`` and ``timestamp``
    but no common position.

    Records are put in order of time. At equal times those of an earlier topic in the list
    come first, then those of lower partition and offset. ``seq`` is a record's place in
    that order and ``side`` the number of its topic. A record's identity is its topic,
    partition and offset, given as ``producer_id`` and ``producer_seq``.
    """
    together = reduce(
        DataFrame.unionByName,
        [
            topic.select("timestamp", F.lit(side).alias("side"), "partition", "offset", "key", "value")
            for side, topic in enumerate(topics)
        ],
    )
    numbered = number_in_order(together, ["timestamp", "side", "partition", "offset"], path)
    return numbered.select(
        "seq", from_utf8(F.col("key")).alias("key"), from_utf8(F.col("value")).alias("value"),
        F.col("timestamp").alias("ts"), "side", F.col("partition").cast("long").alias("producer_id"),
        F.col("offset").cast("long").alias("producer_seq"),
    )


def publish_topics(
    spark: SparkSession, tables_dir: str, data_format: str = "parquet", options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write every log as a topic and read the topics back.

    ``data_format`` and ``options`` go to Spark's writer and reader unchanged. File formats
    get one folder per topic.
    """
    apply_job_settings(spark)
    folder = run_folder(spark, "publish_topics")
    published = [
        publish_topic(read_log(spark, tables_dir, name), name, folder, data_format, options or {}) for name in TOPICS
    ]
    return reduce(DataFrame.unionByName, published)
