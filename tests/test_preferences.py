"""Colour preferences: cleaning, retraction, zero counts and running counts."""

from __future__ import annotations

from conftest import as_dicts, assert_same_rows
from keyflow.plans import custom, preferences


def test_choice_log_and_quarantine(spark, fx):
    choices = {r["seq"]: (r["user"], r["colour"]) for r in as_dicts(preferences.colour_choice_log(spark, fx))}
    assert choices == {0: ("ann", "blue"), 1: ("ben", "green"), 2: ("ann", "red"), 3: ("cy", "red"),
                       6: ("cy", "red"), 10: ("", "green")}
    bad = {r["seq"]: r["reason"] for r in as_dicts(preferences.bad_choice_lines(spark, fx))}
    assert bad == {4: "no_comma", 5: "colour_not_allowed", 7: "colour_not_allowed", 8: "colour_not_allowed",
                   9: "null_value", 11: "colour_not_allowed"}


def test_counts_keep_emptied_colours(spark, fx):
    counts = {r["colour"]: r["n"] for r in as_dicts(preferences.preference_counts(spark, fx))}
    assert counts == {"blue": 0, "green": 2, "red": 2}
    current = {r["colour"]: r["n"] for r in as_dicts(preferences.current_colour_counts(spark, fx))}
    assert current == {"green": 2, "red": 2}
    users = {r["user"]: (r["colour"], r["seq"]) for r in as_dicts(preferences.current_choices(spark, fx))}
    assert users == {"ann": ("red", 2), "ben": ("green", 1), "cy": ("red", 6), "": ("green", 10)}


def test_deltas_retract_and_repeat(spark, fx):
    deltas = sorted((r["seq"], r["delta"], r["user"], r["colour"]) for r in as_dicts(
        preferences.colour_deltas(spark, fx, rows_per_bucket=2)))
    assert deltas == [(0, 1, "ann", "blue"), (1, 1, "ben", "green"), (2, -1, "ann", "blue"),
                      (2, 1, "ann", "red"), (3, 1, "cy", "red"), (6, -1, "cy", "red"), (6, 1, "cy", "red"),
                      (10, 1, "", "green")]


def test_running_counts(spark, fx):
    plain = preferences.running_colour_counts(spark, fx)
    assert_same_rows(plain.collect(), preferences.running_colour_counts(spark, fx, rows_per_bucket=2).collect())
    got = sorted((r["seq"], r["delta"], r["colour"], r["n"]) for r in as_dicts(plain))
    assert got == [(0, 1, "blue", 1), (1, 1, "green", 1), (2, -1, "blue", 0), (2, 1, "red", 1),
                   (3, 1, "red", 2), (6, -1, "red", 1), (6, 1, "red", 2), (10, 1, "green", 2)]


def test_update_log_bytes(spark, fx):
    rows = sorted(as_dicts(preferences.preference_count_update_log(spark, fx)), key=lambda r: (r["seq"], r["delta"]))
    last = {}
    for r in rows:
        assert len(r["value"]) == 8
        last[r["key"].decode("utf-8")] = int.from_bytes(r["value"], "big", signed=True)
    assert last == {"blue": 0, "green": 2, "red": 2}


def test_custom_scalar_equals_choice_log(spark, fx):
    assert_same_rows(custom.custom_scalar(spark, fx).collect(), preferences.colour_choice_log(spark, fx).collect())
