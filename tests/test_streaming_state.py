"""User folds, refreshed lookup tables and totals that change in place."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from conftest import assert_same_rows
from keyflow.plans import balances
from keyflow.streaming import feed as feed_module
from keyflow.streaming import apps, fold
from keyflow.streaming import state as st
from keyflow.streaming.feed import seq_at_rank
from keyflow.streaming.totals import BucketedTotals


def test_fold_equals_balances_and_their_lowest_point(spark, fx):
    got = fold.streaming_custom_fold(spark, fx)
    expected = balances.account_balances(spark, fx)
    assert_same_rows(got.drop("lowest_balance").collect(), expected.collect())
    lowest = balances.running_balances(spark, fx).groupBy("account").agg(F.least(F.min("balance"), F.lit(0)).alias("lowest_balance"))
    assert_same_rows(got.select("account", "lowest_balance").collect(), lowest.collect())


def test_a_batch_rewrites_only_its_buckets(spark, tmp_path):
    rows = lambda *pairs: spark.createDataFrame(pairs, "key string, n long")
    totals = BucketedTotals(spark, str(tmp_path), ["key"], buckets=8)
    assert totals.read(0) is None
    totals.write(0, rows(*[(f"k{i}", i) for i in range(40)]))
    bucket = rows(("k7", 0)).select(totals.bucket()).first()[0]
    before = totals.read(1, [bucket])
    changed = before.withColumn("n", F.col("n") + F.when(F.col("key") == "k7", 100).otherwise(0))
    for _ in range(2):  # a replay finds the same totals and writes the same rows
        totals.write(1, changed)
    assert {r["key"]: r["n"] for r in totals.read(2).collect()} == {f"k{i}": i + 100 * (i == 7) for i in range(40)}
    assert {b for b, owner in totals.owners(2).items() if owner == 1} == {bucket}
    assert {r["key"]: r["n"] for r in totals.read(1).collect()} == {f"k{i}": i for i in range(40)}
    with pytest.raises(RuntimeError, match="lacks the totals"):
        BucketedTotals(spark, str(tmp_path / "new"), ["key"]).read(3)


def test_a_restart_reads_stored_state_instead_of_replaying_its_changes(spark, tmp_path):
    source, checkpoint, output = (str(tmp_path / n) for n in ("source", "checkpoint", "output"))
    for start in (0, 40):
        spark.range(start, start + 40).selectExpr("id AS seq", "'a b' AS value").write.mode("append").parquet(source)
        lines = feed_module.read_stream(spark, source, "seq long, value string")
        apps.word_count(lines, checkpoint, output).awaitTermination()
    assert {tuple(r) for r in apps.word_count_table(spark, output).collect()} == {("a", 80), ("b", 80)}
    stored = [path.suffix for path in (tmp_path / "checkpoint" / "state").rglob("2*")]
    assert ".zip" in stored and ".changelog" not in stored


def test_state_functions_hand_rows_back_in_lists(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(st, "KEY_BUCKETS", 1)
    monkeypatch.setattr(st, "ROWS_PER_LIST", 4)
    source, output = str(tmp_path / "source"), str(tmp_path / "output")
    record = ["id AS seq", "'u' AS key", "IF(id = 4, NULL, CAST(id AS string)) AS value", "IF(id IN (2, 4), 0, 1) AS side"]
    spark.range(10).selectExpr(*record).write.parquet(source)
    both = feed_module.read_stream(spark, source, "seq long, key string, value string, side int")
    plan = st.apply_to_buckets(both.withColumnRenamed("key", "user"), "user", st.enrich_with_profile, st.ENRICHED_SCHEMA, st.PROFILE_STATE)
    assert plan.schema.fieldNames() == st.ENRICHED_SCHEMA.fieldNames()
    apps.purchase_enrichment(both, str(tmp_path / "checkpoint"), output).awaitTermination()
    got = {(r["seq"], r["purchase"], r["profile"]) for r in apps.purchase_enrichment_table(spark, output).collect()}
    assert got == {(i, str(i), "2" if i == 3 else None) for i in range(10) if i not in (2, 4)}


class Stored:
    """State of one group, as Spark hands it to a state function."""

    exists, get = False, None

    def update(self, value):
        self.exists, self.get = True, value


def test_one_call_follows_the_colours_of_many_users():
    state = Stored()

    def run(*rows):
        frames = iter([pd.DataFrame(rows, columns=["seq", "user", "colour"])])
        return sorted(tuple(r) for f in st.colour_changes((0,), frames, state) for r in f[["seq", "delta", "user", "colour"]].to_numpy())

    assert run((3, "a", "red"), (1, "a", "blue"), (2, "b", "red"), (2, "b", "red")) == [
        (1, 1, "a", "blue"), (2, 1, "b", "red"), (3, -1, "a", "blue"), (3, 1, "a", "red")]
    assert run((3, "a", "red"), (1, "b", "green")) == []
    assert run((5, "b", "blue"), (4, "c", "red")) == [(4, 1, "c", "red"), (5, -1, "b", "red"), (5, 1, "b", "blue")]
    assert sorted(zip(*state.get)) == [("a", 3, "red"), ("b", 5, "blue"), ("c", 4, "red")]


def test_one_call_enriches_the_purchases_of_many_users():
    state = Stored()

    def run(*rows):
        frames = iter([pd.DataFrame(rows, columns=["seq", "user", "side", "value"])])
        found = [r for f in st.enrich_with_profile((0,), frames, state) for r in f[["seq", "user", "purchase", "profile", "seen"]].to_numpy()]
        return sorted(map(tuple, found))

    assert run((1, "a", 1, "p1"), (2, "a", 0, "A"), (3, "a", 1, "p3"), (3, "b", 1, "q3"), (4, "c", 0, "C")) == [
        (1, "a", "p1", None, False), (3, "a", "p3", "A", True), (3, "b", "q3", None, False)]
    assert run((6, "c", 0, None), (5, "c", 1, "r5"), (7, "c", 1, "r7"), (1, "a", 0, "old"), (5, "a", 1, "p5")) == [
        (5, "a", "p5", "A", True), (5, "c", "r5", "C", True), (7, "c", "r7", None, True)]
    assert run((8, "c", 1, "r8"), (8, "d", 1, "s8")) == [(8, "c", "r8", None, True), (8, "d", "s8", None, False)]
