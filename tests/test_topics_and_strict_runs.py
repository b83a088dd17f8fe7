"""Topics keep every record in order, and strict runs name the record that stops them."""

from __future__ import annotations

from collections import defaultdict

import pytest

from keyflow.plans import quality, topics, words
from keyflow.plans.balances import dedupe_transactions
from keyflow.plans.strict import BadRecord
from keyflow.sources.logs import read_log


@pytest.mark.parametrize("data_format", ["parquet", "orc"])
def test_topics(spark, fx, data_format):
    rows = topics.publish_topics(spark, fx, data_format).collect()
    placed, by_key, by_partition = defaultdict(dict), defaultdict(set), defaultdict(list)
    text = lambda data: None if data is None else bytes(data).decode()
    for r in rows:
        placed[r["topic"]][r["seq"]] = (text(r["key"]), text(r["value"]), r["timestamp"])
        if r["key"] is not None:
            by_key[r["topic"], bytes(r["key"])].add(r["partition"])
        by_partition[r["topic"], r["partition"]].append((r["seq"], r["offset"]))
    for name, topic in topics.TOPICS.items():
        log = dedupe_transactions(spark, fx) if name == "txn_log" else read_log(spark, fx, name)
        assert placed[topic] == {r["seq"]: (r["key"], r["value"], r["ts"]) for r in log.collect()}
    assert all(len(p) == 1 for p in by_key.values())
    assert all([o for _, o in sorted(p)] == list(range(len(p))) for p in by_partition.values())


def test_strict_runs_stop_at_the_first_bad_record(spark, fx):
    stops = {r["job"]: r for r in quality.strict_run_stops(spark, fx).collect()}
    lines = read_log(spark, fx, "line_log")
    null_lines = [r["seq"] for r in lines.where("value is null").collect()]
    assert stops["word_count"]["seq"] == min(null_lines) and stops["word_count"]["reason"] == "null_value"
    assert (stops["account_balances"]["seq"], stops["account_balances"]["reason"]) == (8, "missing_amount")
    assert stops["account_balances"]["n_before"] == len({r["seq"] for r in read_log(spark, fx, "txn_log").collect() if r["seq"] < 8})
    with pytest.raises(BadRecord, match=f"seq {min(null_lines)}"):
        words.word_count(spark, fx, on_error="fail")
    with pytest.raises(ValueError):
        words.word_count(spark, fx, on_error="ignore")
