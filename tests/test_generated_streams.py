"""Streams that make their own records, de-duplication with bounded state, and users' own
table functions and joiners."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import assert_same_rows
from keyflow.plans import balances, custom, words
from keyflow.streaming import apps, generated
from keyflow.streaming.feed import read_stream, state_partitions, use_streaming_settings

TXN = "seq long, key string, value string, ts timestamp, producer_id long, producer_seq long"


def test_generated_stream_equals_generated_log(spark, fx):
    got = generated.generated_balances_streaming(spark, fx, rounds=3)
    log = balances.generate_transactions(spark, fx, rounds=3)
    assert_same_rows(got.collect(), balances.balances_of(balances.decode(log)).collect())


def test_bounded_state_gives_the_same_balances(spark, tables):
    got = generated.account_balances_bounded_state(spark, tables)
    assert_same_rows(got.collect(), balances.account_balances(spark, tables).collect())


def test_identities_are_forgotten_and_old_copies_refused(spark, tmp_path):
    """A batch per hour with a retry of the hour before, which is too old, and one of its
    own hour, which is recognised. State does not grow."""
    use_streaming_settings(spark)
    source, states = f"{tmp_path}/source", []
    start = dt.datetime(2026, 3, 2)

    def record(seq, send):
        return seq, "a", '{"name":"a","amount":1,"time":"2026-03-02T00:00:00Z"}', start + dt.timedelta(minutes=send), 1, send

    for hour in range(5):
        sends = [hour * 60 + m for m in range(20)]
        copies = [sends[0]] + ([sends[0] - 60] if hour else [])
        rows = [record(1000 * hour + i, send) for i, send in enumerate(sends + copies)]
        spark.createDataFrame(rows, TXN).coalesce(1).write.mode("append").parquet(source)
        with state_partitions(spark, 2):
            query = apps.account_balances(read_stream(spark, source, TXN), f"{tmp_path}/checkpoint", f"{tmp_path}/out", "10 minutes")
            query.awaitTermination()
        dedupe = [op for op in query.lastProgress["stateOperators"] if op["operatorName"] == "dedupeWithinWatermark"]
        states.append(dedupe[0]["numRowsTotal"])
    assert apps.account_balances_table(spark, f"{tmp_path}/out").first()["txn_count"] == 5 * 20
    assert max(states) <= 20


def test_table_function_yields_the_tokens(spark, fx):
    got = custom.custom_table_function(spark, fx)
    assert [f.dataType.simpleString() for f in got.schema] == ["bigint", "int", "string", "boolean", "int", "bigint"]
    tokens = words.line_tokens(spark, fx)
    assert_same_rows(got.select(*tokens.columns).collect(), tokens.collect())
    assert got.where((F.col("n_chars") != F.length("word")) | (F.col("opens_line") != (F.col("pos") == 0))).count() == 0


def test_table_function_of_the_callers_own(spark, fx):
    class Halves:
        def eval(self, line):
            if line:
                yield line[: len(line) // 2], line[len(line) // 2 :]

    got = custom.custom_table_function(spark, fx, Halves, "first string, second string")
    lines = words._lines(spark, fx).where("value <> ''")
    assert_same_rows(got.select("seq", F.concat("first", "second")).collect(), lines.select("seq", "value").collect())


def test_joiner_of_the_callers_own_type(spark, fx):
    has_profile = lambda purchases, profiles: profiles.notna()
    got = custom.custom_joiner(spark, fx, has_profile, "boolean")
    assert got.count() > 0 and got.where(F.col("enriched") != F.col("profile").isNotNull()).count() == 0
