"""Command line: run one job over a folder of logs.

    python -m keyflow --list
    python -m keyflow account_balances /data/logs --show 20
    python -m keyflow running_balances /data/logs --output /data/out/running_balances

``spark-submit --py-files keyflow.zip -m keyflow ...`` works the same way on a cluster.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from keyflow.plans import balances, custom, enrichment, preferences, profiles, quality, topics, words
from keyflow.streaming import fold, generated, lookup, operations
from keyflow.streaming import jobs as streaming

_MODULES = (
    words, balances, preferences, profiles, enrichment, quality, topics, custom, streaming, fold, generated, lookup,
    operations,
)


def jobs() -> dict[str, Callable]:
    """Every public function of the job modules that takes (spark, tables_dir)."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="keyflow", description="Run a keyflow job over a folder of logs.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding line_log, txn_log, ... as Parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--output", help="write the result as Parquet to this folder")
    args = parser.parse_args(argv)

    available = jobs()
    if args.list or not args.job:
        for name, fn in available.items():
            summary = (inspect.getdoc(fn) or "").splitlines()[0] if fn.__doc__ else ""
            print(f"{name:38s} {summary}")
        return
    if args.job not in available or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; see --list")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"keyflow-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        print(f"{args.job}: {result.count()} rows")
