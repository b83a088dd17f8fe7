"""The bucketed running aggregates against a plain per-key window, and the file
log, changelog and versioned-table building blocks."""

from __future__ import annotations

import random
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F
from hypothesis import given, settings
from hypothesis import strategies as st

from conftest import assert_same_rows
from keyflow.operators.joins import asof_lookup
from keyflow.operators.ordered import Agg, bucket_width, next_in_key, previous_in_key, running
from keyflow.sources.file_log import completed_batches, read_changelog, write_batch


def _rows(n, keys, seed):
    rng = random.Random(seed)
    # One key takes about a third of the rows, as a hot key would.
    return [(i * 3, "hot" if rng.random() < 0.34 else f"k{rng.randrange(keys)}", rng.randrange(-50, 100))
            for i in range(n)]


def _brute(df, include_current):
    end = Window.currentRow if include_current else -1
    w = Window.partitionBy("key").orderBy("seq").rowsBetween(Window.unboundedPreceding, end)
    return df.select(
        "seq", "key", "v",
        F.coalesce(F.sum("v").over(w), F.lit(0)).alias("s"),
        F.count(F.lit(1)).over(w).alias("c"),
        F.max("v").over(w).alias("m"),
    )


@settings(max_examples=6, deadline=None)
@given(n=st.integers(1, 120), keys=st.integers(1, 5), width=st.integers(1, 40), seed=st.integers(0, 99),
       include=st.booleans())
def test_running_matches_plain_window(spark, n, keys, width, seed, include):
    df = spark.createDataFrame(_rows(n, keys, seed), "seq long, key string, v long")
    aggs = [Agg("s", "sum", F.col("v")), Agg("c", "count", F.lit(1)), Agg("m", "max", F.col("v"))]
    got = running(df, ["key"], ["seq"], aggs, width=width, include_current=include)
    assert_same_rows(got.select("seq", "key", "v", "s", "c", "m").collect(), _brute(df, include).collect())


def test_previous_and_next(spark):
    df = spark.createDataFrame(_rows(60, 3, 1), "seq long, key string, v long")
    w = Window.partitionBy("key").orderBy("seq")
    expected = df.select("seq", F.lag("v").over(w).alias("p"), F.lead("seq").over(w).alias("n"))
    prev = previous_in_key(df, ["key"], ["seq"], ["v"], width=7).select("seq", F.col("previous.v").alias("p"))
    nxt = next_in_key(df, ["key"], ["seq"], [], width=7).select("seq", F.col("next.seq").alias("n"))
    assert_same_rows(prev.join(nxt, "seq").collect(), expected.collect())


def test_asof_lookup_tells_deleted_from_unseen(spark):
    changes = spark.createDataFrame([(1, "a", "v1"), (4, "a", None), (6, "a", "v2")], "seq long, key string, value string")
    records = spark.createDataFrame([(0, "a"), (2, "a"), (5, "a"), (7, "a"), (8, "b")], "seq long, key string")
    got = {r["seq"]: r["asof"] for r in asof_lookup(records, changes, width=2).collect()}
    assert got[0] is None and got[8] is None
    assert got[2]["value"] == "v1" and got[5]["seq"] == 4 and got[5]["value"] is None
    assert got[7]["value"] == "v2"


def test_bucket_width(spark):
    log = spark.range(0, 1000).select((F.col("id") * 10).alias("seq"))
    assert bucket_width(log, rows_per_bucket=5000) == 9991
    assert bucket_width(log, rows_per_bucket=100) == 1000
    assert bucket_width(log, rows_per_bucket=100, rows=F.lit(10)) == 100
    assert bucket_width(log.limit(0)) == 1


def test_changelog_reads_only_completed_batches(spark):
    folder = tempfile.mkdtemp(prefix="keyflow-changelog-")
    df = spark.createDataFrame([(1, "a")], "seq long, key string")
    write_batch(df, folder, 0)
    write_batch(df, folder, 1)
    write_batch(df, folder, 1)  # a replayed batch replaces itself
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        # A write that never marks completion stands for a batch that did not finish.
        spark.createDataFrame([(2, "b")], "seq long, key string").write.parquet(f"{folder}/batch_id=2")
    finally:
        spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert [b for b, _ in completed_batches(spark, folder)] == [0, 1]
    rows = read_changelog(spark, folder).collect()
    assert sorted((r["batch_id"], r["seq"]) for r in rows) == [(0, 1), (1, 1)]
