"""Fingerprints against a plain computation, and groups against all pairs."""

import random

import pytest
import xxhash
from pyspark.sql import types as T

from keyflow.llm import simhash
from keyflow.llm.components import connected_components


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def groups_of(nodes, edges):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("text", [None, "", "  \n", "one", "One two", "Ärger im Büro and MORE words " * 5, "a b c d\x0be"])
def test_fingerprint(text):
    assert simhash.fingerprint(text) == plain_fingerprint(text)


@pytest.mark.parametrize("max_bits", [1, 2])
@pytest.mark.parametrize("pairwise_members", [1, 64])
def test_links_keep_the_groups_of_all_pairs(spark, monkeypatch, max_bits, pairwise_members):
    monkeypatch.setattr(simhash, "PAIRWISE_MEMBERS", pairwise_members)
    rng = random.Random(3)
    prints = {0, -1}
    for _ in range(12):
        x = rng.getrandbits(64)
        for _ in range(12):  # a walk that drifts away from its start
            for _ in range(rng.randint(1, 3)):
                x ^= 1 << rng.randrange(64)
            prints.add(x - (1 << 64) if x >> 63 else x)
    prints = sorted(prints)
    close = [(a, b) for a in prints for b in prints if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits]
    table = spark.createDataFrame([(p,) for p in prints], "fp long")
    linked = [tuple(r) for r in simhash.links(table, max_bits).collect()]
    assert all(((a ^ b) & (2**64 - 1)).bit_count() <= max_bits for a, b in linked)
    assert groups_of(prints, linked) == groups_of(prints, close)


def test_connected_components(spark):
    rng = random.Random(5)
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, n) for n in range(200, 260)] + [(3, 3), (5, 4), (5, 4)]
    edges += [(rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(60)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    nodes = {n for a, b in edges if a != b for n in (a, b)}
    assert got == groups_of(nodes, [e for e in edges if e[0] != e[1]])


def test_odd_documents(documents):
    rows = [(9, "The same TEXT here"), (4, "the same text  here"), (7, None), (2, ""), (5, "all other words now"), (5, "all other words now")]
    docs = documents(rows)
    got = sorted((r["doc_id"], r["component_id"]) for r in simhash.near_duplicate_groups(docs).collect())
    assert got == [(2, 2), (4, 4), (5, 5), (5, 5), (7, 2), (9, 4)]
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 4, 5]
    assert simhash.near_duplicate_groups(documents([])).count() == 0


def test_clashing_column_names(spark):
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ("text", "fp", "root", "component_id")])
    docs = spark.createDataFrame([("a b c", "x", "y", "z")] * 2, schema).selectExpr("cast(1 as long) doc_id", "*")
    assert simhash.drop_near_duplicates(docs).columns == docs.columns
    assert simhash.near_duplicate_groups(docs).count() == 2
