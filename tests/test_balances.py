"""Transactions: lenient decoding, quarantine reasons, retries, balances and their
running, late and overflow views."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from conftest import as_dicts, assert_same_rows
from keyflow.functions.wire import INSTANT_TEXT, format_instant, json_as_long, parse_instant, parse_json_object
from keyflow.plans import balances, custom

T = dt.datetime


def _final(rows):
    return {r["account"]: (r["txn_count"], r["balance"], r["last_time"]) for r in rows}


EXPECTED = {
    "ann": (3, 114, T(2024, 1, 1, 0, 0, 1, 500000)),
    "ben": (2, -7, T(2024, 1, 1, 0, 0, 3, 123000)),
    "cy": (1, 1, T(1970, 1, 1)),
    "eve": (3, 8, T(2024, 1, 1, 0, 0, 0, 100000)),
    "fay": (2, 2147483648, T(2024, 1, 1, 0, 0, 1)),
}


def test_amount_coercion(spark):
    values = ['{"a":46}', '{"a":"12"}', '{"a":7.9}', '{"a":"7.9"}', '{"a":true}', '{"a":false}',
              '{"a":null}', '{"a":"x"}', '{"a":-7.9}', '{"a":1999999999}', '{"a":"5d"}', '{"a":"0x1p3"}',
              '{"a":"9007199254740993.9"}', '{"a":9007199254740993.9}', '{"a":9223372036854775808}', '{"a":"true"}',
              '{"a":"1.5e3"}', '{"a":" 12 "}', '{"a":".5"}', '{"a":{"b":1}}', '{"a":-9223372036854775808}']
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(json_as_long(F.try_variant_get(F.try_parse_json("v"), "$.a", "variant"))).collect()]
    assert got == [46, 12, 7, 7, 1, 0, 0, 0, -7, 1999999999, 0, 0, 9007199254740993, 9007199254740993, 0, 0, 1500, 12, 0, 0, -(2**63)]


def test_instant_text(spark):
    texts = ["2024-01-01T00:00Z", "2024-01-01T00:00:01.123999999Z", "1970-01-01T00:00:01.5Z", "2024-01-02",
             "2024-02-30T00:00:00Z", "2024-01-01 00:00:00Z", "2024-01-01T00:00:00.1234567890Z", None,
             "2024-01-01T00:00:00Z\n", "2024-01-01T00:00.5Z"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_instant(F.col("t"))).collect()]
    assert got == [None, T(2024, 1, 1, 0, 0, 1, 123000), T(1970, 1, 1, 0, 0, 1, 500000), *[None] * 7]
    ms = spark.createDataFrame([(0,), (1500,), (86400001,)], "ms long")
    text = [r[0] for r in ms.select(format_instant(F.timestamp_millis("ms"))).collect()]
    assert text == ["1970-01-01T00:00:00Z", "1970-01-01T00:00:01.500Z", "1970-01-02T00:00:00.001Z"]


def test_only_one_whole_object_is_accepted(spark):
    good = ['{}', ' {"a": [1, {"b": "]"}]}\n', '{"a":"},{"}']
    bad = ['{"a":3} x', '{"a":3}{"a":4}', '{"a":3},{"a":4}', '{"a":3},0] x', '{"a":3}]', '[{}]', '7', '', '{"a":3', '{"a":1,"a":2}', None]
    df = spark.createDataFrame([(v,) for v in good + bad], "v string")
    got = [r[0] for r in df.select(parse_json_object(F.col("v")).isNotNull()).collect()]
    assert got == [True] * len(good) + [False] * len(bad)


def test_time_is_read_once_per_transaction(spark):
    txns = spark.createDataFrame([("a", '{"amount":5,"time":"2024-01-01T00:00:00Z"}')], "key string, value string")
    valid = balances.balances_of(balances.decode(txns).where(F.col("reason").isNull()))
    assert [tuple(r) for r in valid.collect()] == [("a", 1, 5, T(2024, 1, 1))]
    plan = valid._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(INSTANT_TEXT) == 1


def test_crash_between_identities_and_balances(spark, tmp_path, monkeypatch):
    """A retry in a third batch is recognised although the second batch crashed once."""
    value = '{"name":"a","amount":5,"time":"2024-01-01T00:00:00Z"}'
    columns = "seq long, key string, value string, ts timestamp, producer_id long, producer_seq long"
    batch = lambda *ids: spark.createDataFrame([(i, "a", value, None, 1, p) for i, p in ids], columns)
    balances.merge_transactions(spark, str(tmp_path), 1, batch((1, 1)))

    def crash(*_):
        raise OSError("made up for the test")

    with monkeypatch.context() as patched:
        patched.setattr(balances.VersionedTable, "merge", crash)
        with pytest.raises(OSError):
            balances.merge_transactions(spark, str(tmp_path), 2, batch((2, 2), (3, 1)))
    balances.merge_transactions(spark, str(tmp_path), 2, batch((2, 2), (3, 1)))
    balances.merge_transactions(spark, str(tmp_path), 3, batch((4, 2), (5, 3)))
    row = balances.VersionedTable(spark, f"{tmp_path}/balances").read().first()
    assert (row["txn_count"], row["balance"]) == (3, 15)


def test_quarantine_keeps_the_raw_record(spark, fx, monkeypatch, tmp_path):
    monkeypatch.setattr(balances, "run_folder", lambda spark, job: f"{tmp_path}/{job}")
    balances.account_balances(spark, fx)
    rows = as_dicts(spark.read.parquet(f"{tmp_path}/account_balances/quarantine"))
    assert {tuple(r) for r in rows} == {("seq", "key", "value", "reason")}
    assert {(r["seq"], r["key"], r["value"], r["reason"]) for r in rows} == {
        tuple(r) for r in balances.bad_transactions(spark, fx).select("seq", "key", "value", "reason").collect()
    }


def test_bad_transactions_have_first_reason(spark, fx):
    got = {r["seq"]: r["reason"] for r in as_dicts(balances.bad_transactions(spark, fx))}
    assert got == {8: "missing_amount", 9: "not_json_object", 10: "null_key", 11: "null_value",
                   12: "bad_time", 16: "missing_time", 17: "bad_time", 20: "not_json_object"}


def test_decoded_and_bad_cover_every_seq_once(spark, fx):
    good = [r["seq"] for r in balances.decode_transactions(spark, fx).collect()]
    bad = [r["seq"] for r in balances.bad_transactions(spark, fx).collect()]
    assert sorted(good + bad) == sorted({0, 1, 2, 3, 4, 5, 6, 8, 9, 10, 11, 12, 13, 14, 15, 16, 17, 18, 19, 20})
    decoded = {r["seq"]: r for r in as_dicts(balances.decode_transactions(spark, fx))}
    assert decoded[13]["amount"] == 7 and decoded[13]["txn_time"] == T(2024, 1, 1)
    assert decoded[4]["txn_time"] == T(2024, 1, 1, 0, 0, 3, 123000)


def test_dedupe_keeps_smallest_seq_per_identity(spark, fx):
    rows = as_dicts(balances.dedupe_transactions(spark, fx))
    ids = [(r["producer_id"], r["producer_seq"]) for r in rows]
    assert len(ids) == len(set(ids)) == 19
    assert 6 not in {r["seq"] for r in rows} and 2 in {r["seq"] for r in rows}


def test_account_balances(spark, fx):
    assert _final(balances.account_balances(spark, fx).collect()) == EXPECTED


def test_encoded_balances(spark, fx):
    got = {r["account"]: r["value"] for r in as_dicts(balances.encode_balances(spark, fx))}
    assert got["ann"] == '{"count":3,"balance":114,"time":"2024-01-01T00:00:01.500Z"}'
    assert got["cy"] == '{"count":1,"balance":1,"time":"1970-01-01T00:00:00Z"}'
    for value in got.values():
        assert list(json.loads(value)) == ["count", "balance", "time"]


def test_running_balances_end_in_final_balances(spark, fx):
    plain = balances.running_balances(spark, fx)
    assert_same_rows(plain.collect(), balances.running_balances(spark, fx, rows_per_bucket=2).collect())
    ann = [(r["seq"], r["txn_count"], r["balance"], r["last_time"])
           for r in plain.where("account = 'ann'").orderBy("seq").collect()]
    assert ann == [(0, 1, 10, T(2024, 1, 1, 0, 0, 1)), (2, 2, 109, T(2024, 1, 1, 0, 0, 1, 500000)),
                   (3, 3, 114, T(2024, 1, 1, 0, 0, 1, 500000))]
    last = plain.groupBy("account").agg(F.max_by(F.struct("txn_count", "balance", "last_time"), "seq").alias("s"))
    assert _final(last.select("account", "s.*").collect()) == EXPECTED


def test_update_log_values(spark, fx):
    log = {r["seq"]: (r["key"], r["value"]) for r in as_dicts(balances.balance_update_log(spark, fx))}
    assert log[3] == ("ann", '{"count":3,"balance":114,"time":"2024-01-01T00:00:01.500Z"}')
    assert log[5] == ("cy", '{"count":1,"balance":1,"time":"1970-01-01T00:00:00Z"}')


def test_late_transactions(spark, fx):
    rows = as_dicts(balances.late_transactions(spark, fx, rows_per_bucket=2))
    assert [(r["seq"], r["account"], r["lateness_ms"]) for r in rows] == [(3, "ann", 1500)]


def test_overflow_accounts(spark, fx):
    rows = as_dicts(balances.balance_overflow_accounts(spark, fx))
    assert rows == [{"account": "fay", "first_seq": 19, "min_balance": 2147483647, "max_balance": 2147483648}]


def test_name_key_mismatches(spark, fx):
    rows = {r["seq"]: r["name"] for r in as_dicts(balances.name_key_mismatches(spark, fx))}
    assert rows == {13: None, 14: "EVE", 15: None, 18: None, 19: None}


def test_upsert_and_changelog_equal_whole_balances(spark, fx):
    assert _final(balances.balances_upsert(spark, fx).collect()) == EXPECTED
    assert _final(balances.balances_from_changelog(spark, fx).collect()) == EXPECTED


def test_custom_fold_equals_balances(spark, fx):
    assert _final(custom.balance_custom_fold(spark, fx).collect()) == EXPECTED
    assert _final(custom.balance_custom_fold(spark, fx, rows_per_piece=2).collect()) == EXPECTED


def test_merged_fold_keeps_the_order_of_rows(spark):
    rows = spark.createDataFrame([(i, "hot" if i % 3 else "cold") for i in range(60)], "seq long, k string")
    schema = "k string, n string"
    from pyspark.sql.types import _parse_datatype_string

    def run(**options):
        folded = custom.fold_by_key(
            rows, "k", "seq", lambda: "", lambda acc, row: f"{acc}{row['seq']},", lambda acc: {"n": acc},
            _parse_datatype_string(schema), **options,
        )
        return sorted(map(tuple, folded.collect()))

    assert run() == run(merge=lambda a, b: a + b, rows_per_piece=7)


def test_fold_of_many_small_keys_stays_spread(spark):
    rows = spark.range(4000).selectExpr("id AS seq", "id % 2000 AS k")
    schema = StructType.fromDDL("k long, last long")
    # Every second key has no result, the others one that a float could not hold.
    finish = lambda seq: {"last": 2**60 + seq if seq % 2 else None}
    for options in ({}, {"merge": lambda a, b: b, "rows_per_piece": 500}):
        folded = custom.fold_by_key(rows, "k", "seq", lambda: None, lambda acc, row: row["seq"], finish, schema, **options)
        found = folded.withColumn("task", F.spark_partition_id()).collect()
        assert {r["k"]: r["last"] for r in found} == {k: 2**60 + k + 2000 if k % 2 else None for k in range(2000)}
        assert len({r["task"] for r in found}) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_generated_transactions(spark, fx):
    rows = as_dicts(balances.generate_transactions(spark, fx, rounds=4, seed=7))
    names = sorted({"ann", "ben", "cy", "dee", "eve", "fay", "gus"})
    assert sorted(r["seq"] for r in rows) == list(range(4 * len(names)))
    for r in rows:
        body = json.loads(r["value"])
        assert list(body) == ["name", "amount", "time"]
        assert r["key"] == body["name"] == names[r["seq"] % len(names)]
        assert 0 <= body["amount"] < 100
    again = as_dicts(balances.generate_transactions(spark, fx, rounds=4, seed=7))
    assert sorted(map(str, rows)) == sorted(map(str, again))
    zero = next(r for r in rows if r["seq"] == 0)
    assert json.loads(zero["value"])["time"] == "2026-03-02T00:00:00Z"


def test_producer_retry_report(spark, fx):
    rows = {r["producer_id"]: (r["sends"], r["records"], r["retried_sends"], r["max_retry_gap"])
            for r in as_dicts(balances.producer_retry_report(spark, fx))}
    assert rows == {1: (6, 7, 1, 4), 2: (10, 10, 0, 0), 3: (3, 3, 0, 0)}


def test_balances_as_of(spark, fx):
    at_three = _final(balances.balances_as_of(spark, fx, as_of=3).collect())
    assert at_three == {"ann": (3, 114, T(2024, 1, 1, 0, 0, 1, 500000)), "ben": (1, 0, T(2024, 1, 1, 0, 0, 2))}
    assert _final(balances.balances_as_of(spark, fx, as_of=2).collect())["ann"] == (
        2, 109, T(2024, 1, 1, 0, 0, 1, 500000))
    assert _final(balances.balances_as_of(spark, fx, as_of=10**9).collect()) == EXPECTED
