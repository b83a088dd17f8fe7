"""The applications read from topics, restarted from snapshots, compacted and inspected:
each time their records equal those of the batch jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from keyflow.operators.ordered import number_in_order
from keyflow.plans import  words
from keyflow.sources.logs import read_log, records
from keyflow.streaming import feed
from keyflow.streaming.feed import seq_at_rank, seqs_at_ranks


def in_time_order(spark, tables, tmp_path):
    """The logs with timestamps that rise with seq."""
    for name in ("line_log", "choice_log", "txn_log", "profile_log", "purchase_log"):
        log = read_log(spark, tables, name)
        log.withColumn("ts", F.timestamp_seconds("seq")).select(*log.columns).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_places_have_no_gaps(spark, tmp_path):
    rows = spark.range(1000).select((F.col("id") * 37 % 1000).alias("a"), F.lit("x").alias("b")).repartition(7)
    got = number_in_order(rows, ["a"], str(tmp_path / "rows"), "place")
    assert got.where("a <> place").count() == 0 and got.count() == 1000
    assert number_in_order(rows.where("a < 0"), ["a"], str(tmp_path / "none")).count() == 0


def test_all_ranks_are_found_together(spark, monkeypatch):
    monkeypatch.setattr(feed, "RANK_BUCKETS", 7)
    values = sorted({i * i % 10_007 for i in range(300)})
    seqs = spark.createDataFrame([(v,) for v in values], "seq long")
    ranks = [1, 2, 50, 51, 200, len(values)]
    assert seqs_at_ranks(seqs, ranks) == [values[r - 1] for r in ranks]
    assert seqs_at_ranks(seqs, []) == []
