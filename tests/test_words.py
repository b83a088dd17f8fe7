"""Word counts: tokenizer rules, positions, running counts, encodings, merges."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import as_dicts, assert_same_rows
from keyflow.functions.text import tokenize, tokenize_unicode
from keyflow.functions.wire import bytes_to_long, long_to_bytes
from keyflow.plans import custom, words

EXPECTED_COUNTS = {
    "red": 1, "fish": 4, "blue": 1, "one": 1, "two": 1, "": 2, "leading": 1,
    "don": 1, "t": 1, "snake_case": 1, "42": 1, "caf": 1, "ber": 1, "tab": 1, "sep": 1,
}


def test_tokenize_keeps_java_split_rules(spark):
    cases = [
        ("Red fish blue FISH", ["red", "fish", "blue", "fish"]),
        (" leading", ["", "leading"]),
        ("", [""]),
        ("!!!", []),
        ("   ", []),
        ("don't snake_case 42", ["don", "t", "snake_case", "42"]),
        ("Café über", ["caf", "ber"]),
        ("trailing!!", ["trailing"]),
        ("a\t\tb", ["a", "b"]),
        (None, None),
    ]
    df = spark.createDataFrame(cases, "text string, expected array<string>")
    got = df.select(tokenize(F.col("text")).alias("t"), "expected").collect()
    for row in got:
        assert row["t"] == row["expected"]


def test_unicode_tokenizer_keeps_every_script_whole(spark):
    df = spark.createDataFrame([("Café ΑΒΓ 日本語 don't x_1 😀ok",)], "text string")
    assert df.select(tokenize_unicode(F.col("text"))).first()[0] == ["café", "αβγ", "日本語", "don", "t", "x_1", "ok"]


def test_word_count(spark, fx):
    got = {r["word"]: r["n"] for r in as_dicts(words.word_count(spark, fx))}
    assert got == EXPECTED_COUNTS


def test_line_tokens_positions(spark, fx):
    rows = {(r["seq"], r["pos"]): r["word"] for r in as_dicts(words.line_tokens(spark, fx))}
    assert rows[(2, 0)] == "" and rows[(2, 1)] == "leading"
    assert rows[(3, 0)] == ""
    assert not any(seq in (4, 7, 8) for seq, _ in rows)
    assert sum(1 for k in rows if k[0] == 1) == 4  # the copy of line 1 counts once


def test_running_word_counts_plain_and_bucketed(spark, fx):
    plain = words.running_word_counts(spark, fx)
    bucketed = words.running_word_counts(spark, fx, rows_per_bucket=2)
    assert_same_rows(plain.collect(), bucketed.collect())
    fish = [r["n"] for r in plain.where("word = 'fish'").orderBy("seq", "pos").collect()]
    assert fish == [1, 2, 3, 4]


def test_unicode_count(spark, fx):
    got = {r["word"]: r["n"] for r in as_dicts(words.word_count_unicode(spark, fx))}
    assert got["café"] == 1 and got["über"] == 1 and got["fish"] == 4
    assert "" not in got and "caf" not in got


def test_top_words_ranks_ties_by_word(spark, fx):
    top = words.top_words(spark, fx, k=3).orderBy("rank").collect()
    assert [(r["rank"], r["word"], r["n"]) for r in top] == [(1, "fish", 4), (2, "", 2), (3, "42", 1)]


def test_encoded_counts_round_trip(spark, fx):
    rows = as_dicts(words.word_counts_encoded(spark, fx))
    assert {r["word"]: r["n"] for r in rows} == EXPECTED_COUNTS
    for r in rows:
        assert len(r["n_bytes"]) == 8 and r["word_bytes"].decode("utf-8") == r["word"]
    fish = next(r for r in rows if r["word"] == "fish")
    assert fish["n_bytes"].hex() == "0000000000000004"


def test_long_bytes(spark):
    df = spark.createDataFrame([(3,), (-1,), (0,), (2**63 - 1,)], "n long")
    got = df.select(long_to_bytes(F.col("n")).alias("b")).select("b", bytes_to_long(F.col("b")).alias("n")).collect()
    assert [r["b"].hex().upper() for r in got] == [
        "0000000000000003", "FFFFFFFFFFFFFFFF", "0000000000000000", "7FFFFFFFFFFFFFFF"]
    assert [r["n"] for r in got] == [3, -1, 0, 2**63 - 1]


def test_upsert_equals_whole_count(spark, fx):
    got = {r["word"]: r["n"] for r in as_dicts(words.word_count_upsert(spark, fx))}
    assert got == EXPECTED_COUNTS


def test_line_bytes_keep_every_row(spark, fx):
    rows = as_dicts(words.line_log_bytes(spark, fx))
    assert len(rows) == 11
    for r in rows:
        if r["value_bytes"] is not None:
            assert r["value_text"] == r["value_bytes"].decode("utf-8")
    assert any(r["value_bytes"] == b"" for r in rows)


def test_custom_flat_map_equals_tokenizer(spark, fx):
    assert_same_rows(custom.custom_flat_map(spark, fx).collect(), words.line_tokens(spark, fx).collect())


def test_approximate_words(spark, tables):
    exact = words.word_count(spark, tables)
    n_distinct = exact.count()
    estimate = words.approx_distinct_words(spark, tables).first()[0]
    assert abs(estimate - n_distinct) <= 0.03 * n_distinct
    total = exact.agg(F.sum("n")).first()[0]
    counts = {r["word"]: r["n"] for r in exact.collect()}
    reported = {r["word"]: r["n_est"] for r in words.approx_word_counts(spark, tables).collect()}
    for word, n in counts.items():
        if n >= 0.001 * total:
            assert word in reported
    for word, n_est in reported.items():
        assert counts[word] >= 0.0005 * total
        assert abs(n_est - counts[word]) <= 0.0001 * total
