"""Recall and distances against comparing all vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyflow.llm import nearest_vectors as nv

SCHEMA = "vec_id long, embedding array<double>, score string, ids string"


def brute_force(vectors, query_id, k):
    query = vectors[query_id]
    found = [(math.dist(query, v), i) for i, v in vectors.items() if i != query_id]
    return sorted(found)[:k]


def test_recall_and_distances(spark, monkeypatch):
    monkeypatch.setattr(nv, "SEGMENT_NUMBERS", 24 * 700)
    monkeypatch.setattr(nv, "COMPARED_AT_LEAST", 10)
    monkeypatch.setattr(nv, "BLOCK_NUMBERS", 24 * 10)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 24))
    vectors = {i: (centres[i % 12] + rng.normal(size=24)).tolist() for i in range(3000)}
    rows = spark.createDataFrame([(i, v, None, None) for i, v in vectors.items()], SCHEMA)
    got = nv.nearest_vectors(rows).collect()
    assert sorted({r["query_id"] for r in got}) == list(range(0, 3000, 100))
    caught = 0
    for query_id in range(0, 3000, 100):
        own = sorted((r for r in got if r["query_id"] == query_id), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert [(r["score"], r["vec_id"]) for r in own] == sorted((r["score"], r["vec_id"]) for r in own)
        for r in own:
            assert r["score"] == pytest.approx(math.dist(vectors[query_id], vectors[r["vec_id"]]), rel=1e-12)
        caught += len({i for _, i in brute_force(vectors, query_id, 10)} & {r["vec_id"] for r in own})
    assert caught >= 0.9 * 10 * 30


def test_odd_rows(spark):
    good = {0: [1.0, 0.0], 3: [1.0, 0.0], 2: [1.0, 0.0], 7: [0.0, 2.0], 9: [-1e200, 1e200]}
    odd = [(1, None), (4, [0.0, 0.0]), (5, [None, 1.0]), (6, [float("nan"), 1.0]), (8, [float("inf"), 1.0]), (10, [1.0]), (11, []), (None, [1.0, 0.0]), (100, None), (0, [1.0, 0.0])]
    rows = spark.createDataFrame([(i, v, "x", "y") for i, v in [*good.items(), *odd]], SCHEMA)
    got = [tuple(r)[1:] for r in nv.nearest_vectors(rows).orderBy("rank").collect()]
    assert [r[:2] for r in got] == [(1, 2), (2, 3), (3, 7), (4, 9)]
    assert got[2][2] == math.dist([1, 0], [0, 2])
    assert nv.nearest_vectors(rows.where("false")).count() == 0
    assert nv.nearest_vectors(rows.where("vec_id in (4, 5)")).count() == 0


def test_ranking_is_the_footrule_distance():
    rng = np.random.default_rng(2)
    a, b = rng.permutation(20)[:6], rng.permutation(20)[:6]
    place = lambda order, p: list(order).index(p) if p in order else 6
    footrule = sum(abs(place(a, p) - place(b, p)) for p in {*a, *b})
    gains = nv.footrule_gains(6)
    shared = sum(gains[i, list(b).index(p)] for i, p in enumerate(a) if p in b)
    assert footrule == 2 * sum(range(1, 7)) - shared
