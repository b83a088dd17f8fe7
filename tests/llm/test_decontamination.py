"""Index matches against a plain search through every text."""

import random

import pytest

from keyflow.llm import decontamination as D


def plain_words(text):
    return ["".join(run) for run in _runs(text or "")]


def _runs(text):
    run = []
    for c in text + " ":
        c = c.lower() if c.isascii() else c
        if c.isdigit() and c.isascii() or "a" <= c <= "z" or ord(c) >= 128:
            run.append(c)
        elif run:
            yield run
            run = []


def plain_hits(text, items, window, slop=0):
    """Words covered and items found, trying every place of every window."""
    words, hit, found = plain_words(text), set(), set()
    for item_id, item in items:
        terms = plain_words(item)
        for at in range(max(1, len(terms) - window + 1) if terms else 0):
            part = terms[at : at + window]
            for start in range(len(words) - len(part) + 1):
                if words[start : start + len(part)] == part:
                    hit |= set(range(start, start + len(part)))
                    found.add(str(item_id))
    return len(words), len(hit), sorted(found)


def texts(seed, n, vocabulary="a b c d É 7".split()):
    rng = random.Random(seed)
    return [" ".join(rng.choices(vocabulary, k=rng.choice([0, 1, 3, 9, 40, 300]))) for _ in range(n)]


@pytest.mark.parametrize("limits", [{}, {"SEGMENT_BYTES": 200, "BLOCK_WORDS": 3, "CANDIDATES": 50}])
def test_same_as_searching_every_text(spark, documents, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(D, name, value)
    docs = list(enumerate(texts(1, 60))) + [(100, None), (101, ""), (102, "A, b!\nC--d"), (102, "A, b!\nC--d")]
    items = [(i, t) for i, t in enumerate(texts(2, 12))] + [(3, "c d c d"), (50, None), (51, "?!"), (52, "zebra")]
    got = D.contamination(D.build_index(documents(docs)), spark.createDataFrame(items, "item_id long, text string"), window=4)
    rows = sorted((r["doc_id"], r["n_words"], r["n_hit"], r["item_ids"]) for r in got.collect())
    assert rows == sorted((i, *plain_hits(t, items, 4)) for i, t in docs)


def test_near_matches(spark, documents):
    docs = documents([(1, "x one two extra three four y"), (2, "one two three four"), (3, "four three x x x x two one")])
    items = spark.createDataFrame([("q", "one two three four")], "item_id string, text string")
    index = D.build_index(docs)
    near = D.find_items(index, items, slop=1).select("ordinal", "first", "last", "segment").collect()
    ids = {r["segment"]: r["doc_ids"] for r in index.collect()}
    assert sorted((ids[r["segment"]][r["ordinal"]], r["first"], r["last"]) for r in near) == [(1, 1, 5), (2, 0, 3)]
    exact = D.find_items(index, items).collect()
    assert len(exact) == 1


def test_documents_without_matches_stay(spark, documents):
    docs = documents([(1, "nothing to see"), (2, None), (3, "a b c d e f")])
    items = spark.createDataFrame([(1, "b c d")], "item_id long, text string")
    assert sorted(r["doc_id"] for r in D.drop_contaminated(docs, items).collect()) == [1, 2]
    assert D.drop_contaminated(docs, items.limit(0)).count() == 3
    assert D.contamination(D.build_index(docs.limit(0)), items).count() == 0
