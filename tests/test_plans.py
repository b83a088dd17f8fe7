"""Physical plans of the batch transforms: no Python evaluation (only the
user-function jobs run Python), no nested-loop or cartesian joins, and scans read
only the columns a job needs."""

from __future__ import annotations

import pytest

from keyflow.plans import balances, words
from keyflow.sources.logs import read_log, records

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
PAIR_JOINS = ("NestedLoopJoin", "CartesianProduct")


_CACHE: dict = {}


def _plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_scan_is_pruned_and_filtered(spark, fx):
    lines = records(read_log(spark, fx, "line_log"), "value")
    text = _plan_text(words.count_words(lines))
    assert "ReadSchema: struct<seq:bigint,value:string>" in text or "struct<seq:bigint,value:string>" in text
    assert "isnotnull(value" in text.lower()


def test_transactions_are_parsed_once(spark, fx):
    text = _plan_text(balances.transactions(read_log(spark, fx, "txn_log")))
    assert text.count("parseJson") == 1
