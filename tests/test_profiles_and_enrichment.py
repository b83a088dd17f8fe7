"""Profile changelog as a table, its history and merges; snapshot and as-of
enrichment of purchases."""

from __future__ import annotations

from conftest import as_dicts
from keyflow.plans import  quality

ANNIE = "First=Annie"


def _by_seq(df, *cols):
    return {r["seq"]: tuple(r[c] for c in cols) for r in as_dicts(df)}


def test_quality_report(spark, fx):
    report = {r["log_name"]: r for r in as_dicts(quality.log_quality_report(spark, fx))}
    line = report["line_log"]
    assert (line["n_rows"], line["n_records"], line["repeated"], line["null_keys"], line["null_values"]) == (
        11, 10, 1, 9, 1)
    txn = report["txn_log"]
    assert (txn["n_rows"], txn["n_records"], txn["repeated"], txn["null_keys"], txn["null_values"]) == (
        21, 20, 1, 1, 1)
