"""Held-out accuracy on made-up texts, and site evidence against a plain computation."""

import random

import pytest

from keyflow.llm import quality as Q


def texts(rng, good):
    words = "river stone music garden paper window".split() + (["helpful"] if good else ["spam", "click"])
    return " ".join(rng.choices(words, k=60))


def test_held_out_documents(spark, documents):
    rng = random.Random(2)
    rows = [(i, texts(rng, i % 2), "en", f"s{i % 3}") for i in range(400)]
    odd = [(1000, None), (1001, ""), (1002, "x" * 30_000, None, "s1"), (1000, None)]
    labels = [(i, i % 2) for i in range(300)] + [(5000, 1), (301, None), (None, 1)]
    got = Q.classify(documents(rows + odd), spark.createDataFrame(labels, "doc_id long, good int"), "source", "lang").collect()
    assert len(got) == len(rows) + len(odd)
    held_out = [r for r in got if 300 <= r["doc_id"] < 400]
    assert sum((r["quality"] >= 0.5) == bool(r["doc_id"] % 2) for r in held_out) >= 97
    assert all(0 <= r["quality"] <= 1 for r in got)


def test_sparse_sites_stay_near_their_parents(spark):
    rows = [(i, "good", "a", 0.95) for i in range(200)] + [(1000 + i, "bad", "a", 0.05) for i in range(200)]
    rows += [(2000, "new", "a", 0.5), (3000, "good", "z", 0.5), (4000, "bad", "z", 0.5), (5000, None, None, 0.5)]
    got = {r["doc_id"]: r for r in Q.add_site_evidence(spark.createDataFrame(rows, "doc_id long, host string, section string, own double")).collect()}
    assert got[3000]["quality"] > 0.7 > got[2000]["quality"] > 0.3 > got[4000]["quality"]
    # A host's only document says nothing about the host, so the global mean remains.
    assert got[5000]["host_posterior"] == pytest.approx(sum(r[3] for r in rows) / len(rows))
    assert got[5000]["quality"] == pytest.approx(0.5)


def test_nothing_to_learn_from(spark, documents):
    labels = spark.createDataFrame([(1, 1)], "doc_id long, good int")
    got = Q.classify(documents([(1, "a"), (2, "b")]), labels, "source", "lang").collect()
    assert [r["own"] for r in got] == [0.5, 0.5]
    assert Q.classify(documents([]), labels, "source", "lang").count() == 0
