"""Rankings against a plain computation over all documents."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from keyflow.llm import lexical_search as ls

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain_ranking(docs, items, k):
    bags = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n_docs, n_terms = len(bags), sum(sum(b.values()) for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    out = []
    for item in {i for i, _ in items}:
        query, scored = {t for i, text in items if i == item for t in terms(text)}, []
        for doc_id, bag in bags:
            m = 50 + 50 * sum(bag.values()) * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 20 * m))
                for t in query & set(bag)
            )
            if score > 0:
                scored.append((-score, -math.inf if doc_id is None else doc_id, doc_id))
        out += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scored)[:k], 1)]
    return out


def corpus(rng, n):
    words = [f"w{i}" for i in range(60)] + ["École", "日本", "X9", "the"]
    docs = [(i, " ".join(words[int(len(words) * rng.random() ** 3)] for _ in range(rng.randrange(1, 60)))) for i in range(n)]
    docs += [(n + i, "the w1 w1 copied text, w2!") for i in range(40)] + [(3, "ÉCOLE école w3"), (3, "w3"), (None, "w3 w5")]
    return docs + [(900, None), (901, ""), (902, " -- \n"), (903, "w4 and W4 w7 " * 20_000)]


@pytest.mark.parametrize("limits", [{}, {"SEGMENT_DOCUMENTS": 17, "INTERVALS": 4, "BLOCK_TERMS": 10, "PLACE_TABLE": 40}])
def test_ranking_equals_scoring_all(spark, documents, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(ls, name, value)
    rng = random.Random(2)
    docs = corpus(rng, 300)
    items = [(i, " ".join(f"W{rng.randrange(60)}" for _ in range(rng.randrange(1, 25)))) for i in range(12)]
    items += [(50, "copied THE"), (51, None), (52, "unknown"), (53, "école"), (53, "w9"), (None, "w3 日本"), (54, "w1 w1 w1")]
    got = ls.search(ls.build_index(documents(docs)), spark.createDataFrame(items, "item_id long, text string"), 20)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(plain_ranking(docs, items, 20), key=str)


def test_segment_search_with_ties():
    places = np.array([0, 1, 2, 3, 4, 5, 1, 3])
    segment = ls.Segment(np.array([9, 8, 7, 6, 5, 4]), np.array([0, 6]), np.array([6, 8]), places, np.full(8, 5))
    found, scores = segment.search(np.array([0, 1]), 3)
    assert [(int(segment.ids[f]), int(s)) for f, s in zip(found, scores)] == [(6, 10), (8, 10), (4, 5)]


def test_empty_tables_and_clashing_columns(spark, documents):
    items = spark.createDataFrame([("a", "w1", 1, 2)], "item_id string, text string, score int, rank int")
    assert ls.search(ls.build_index(documents([])), items).count() == 0
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ("text", "terms", "segment", "doc_ids")])
    index = ls.build_index(spark.createDataFrame([("w1 w2", "x", "y", "z")], schema).selectExpr("1 doc_id", "*"))
    assert [r["item_id"] for r in ls.search(index, items).collect()] == ["a"]
    assert ls.search(index, items.where("false")).count() == 0


def test_segments_are_not_read_all_at_once(spark, documents, monkeypatch, tmp_path):
    monkeypatch.setattr(ls, "SEGMENT_DOCUMENTS", 5)
    monkeypatch.setitem(ls.SMALL_ROW_GROUPS, "parquet.block.size", 2000)
    ls.build_index(documents(corpus(random.Random(3), 200)).coalesce(1), str(tmp_path / "index"))
    (file,) = (tmp_path / "index").glob("*.parquet")
    metadata = pq.read_metadata(file)
    assert metadata.num_rows > 40 and metadata.num_row_groups > metadata.num_rows / 10
