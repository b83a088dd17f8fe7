"""Every streaming job equals its batch job on the odd fixture logs, however the
log is cut into micro-batches, including across a stop and restart."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import assert_same_rows
from keyflow.plans import balances, words
from keyflow.sources.logs import read_log
from keyflow.streaming import apps, jobs
from keyflow.streaming import feed as feed_module
from keyflow.streaming.feed import run_segments


def test_stream_copy_is_the_same_multiset(spark, fx):
    copied = jobs.stream_copy(spark, fx)
    assert_same_rows(copied.collect(), read_log(spark, fx, "line_log").collect())


def test_word_count_update_log_never_decreases(spark, fx):
    log = jobs.word_count_update_log(spark, fx).collect()
    by_word = {}
    for row in sorted(log, key=lambda r: r["batch_id"]):
        assert row["n"] >= by_word.get(row["word"], 0)
        assert len(row["value"]) == 8
        by_word[row["word"]] = row["n"]
    final = {r["word"]: r["n"] for r in words.word_count(spark, fx).collect()}
    assert by_word == final


def test_exactly_once_replays_into_the_same_batch(spark, tables):
    """The planned stop happens after a batch is written; its replay replaces the folder,
    so no account is in it twice."""
    run = jobs.Run(spark, tables, "exactly_once_test")
    got, stopped = jobs._exactly_once(run, fail_after_batch=0)
    assert stopped == [0]
    replayed = spark.read.parquet(f"{run.path('balances')}/batch_id=0")
    assert 0 < replayed.count() == replayed.select("account").distinct().count()
    assert_same_rows(got.collect(), balances.account_balances(spark, tables).collect())


def test_small_segments_cut_at_the_median(spark, fx, monkeypatch):
    """However many segments the cap makes, one of them ends at the median seq."""
    monkeypatch.setattr(feed_module, "ROWS_PER_SEGMENT", 2)
    log = read_log(spark, fx, "line_log")
    seqs = sorted({r["seq"] for r in log.select("seq").collect()})
    cuts = feed_module.seq_cuts([log], 2)
    assert len(cuts) > 1 and seqs[(len(seqs) + 1) // 2 - 1] in cuts
    run = jobs.Run(spark, fx, "segments_test")
    feed = run.feed("line_log", 2)
    sizes = []

    def count(batch, batch_id):
        sizes.append(batch.select("seq").distinct().count())

    def start():
        return apps.start(feed.stream(spark), run.path("checkpoint"), count, "append")

    run_segments([feed], [start])
    assert sum(sizes) == len(seqs) and max(sizes) <= 2


def test_seq_at_rank(spark, monkeypatch):
    monkeypatch.setattr(feed_module, "RANK_BUCKETS", 3)
    seqs = [5, 6, 7, 1000, 1001, 50_000]
    table = spark.createDataFrame([(s,) for s in seqs], "seq long")
    assert [feed_module.seq_at_rank(table, r + 1) for r in range(len(seqs))] == seqs


def test_late_purchase_is_enriched_once(spark, tmp_path):
    """A purchase that arrives after newer records of its user gets the profile current
    on arrival; its repeated delivery adds nothing. A late profile change is superseded."""
    schema = "seq long, key string, value string, side int"
    batches = [[(10, "ann", "old", 0), (20, "ann", "new", 0)], [(5, "ann", "tea", 1), (15, "ann", "late", 0)], [(5, "ann", "tea", 1), (30, "ann", "jam", 1)]]
    for rows in batches:
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{tmp_path}/log")
        stream = feed_module.read_stream(spark, f"{tmp_path}/log", schema)
        apps.purchase_enrichment(stream, f"{tmp_path}/checkpoint", f"{tmp_path}/out").awaitTermination()
    got = apps.purchase_enrichment_table(spark, f"{tmp_path}/out").collect()
    assert sorted((r["seq"], r["profile"]) for r in got) == [(5, "new"), (30, "new")]


def test_live_balances(spark, fx):
    before = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    got = jobs.live_balances(spark, fx, rounds=3).collect()
    accounts = {r["key"] for r in read_log(spark, fx, "txn_log").collect()} - {None}
    by_account = {a: sorted((r for r in got if r["account"] == a), key=lambda r: r["txn_count"]) for a in accounts}
    assert len(got) == 3 * len(accounts)
    for rows in by_account.values():
        assert [r["txn_count"] for r in rows] == [1, 2, 3]
        assert [r["balance"] for r in rows] == [sum(x["amount"] for x in rows[: i + 1]) for i in range(3)]
        times = [r["txn_time"] for r in rows]
        assert times == sorted(set(times)) == [r["last_time"] for r in rows]
        assert times[0] >= before - dt.timedelta(milliseconds=1)
