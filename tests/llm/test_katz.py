"""The bucketed model against a plain one over dictionaries."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyflow.llm import katz as K


def tokens_of(text):
    return [*(w.decode() for w in (text or "").encode().lower().split()), ""]


def plain_discounts(counts):
    n = Counter(counts)
    return K.Discount.fit([n[r] for r in range(1, K.DISCOUNTED + 2)]).factors


class PlainModel:
    def __init__(self, texts):
        self.words = Counter(t for text in texts for t in tokens_of(text))
        self.pairs = defaultdict(Counter)
        for text in texts:
            tokens = tokens_of(text)
            for a, b in zip([None, *tokens], tokens):
                self.pairs[a][b] += 1
        self.d1 = plain_discounts(self.words.values())
        self.d2 = plain_discounts([n for c in self.pairs.values() for n in c.values()])
        self.total = sum(self.words.values()) + K.RESERVE

    def own(self, word):
        keep = {w: n * self.d1[min(n, 6)] for w, n in self.words.items()}
        return keep[word] / self.total if word in keep else 1 - sum(keep.values()) / self.total

    def pair(self, context, word):
        followers = self.pairs.get(context)
        if not followers:
            return self.own(word)
        size = sum(followers.values()) + K.RESERVE
        keep = {w: n * self.d2[min(n, 6)] / size for w, n in followers.items()}
        if word in keep:
            return keep[word]
        return (1 - sum(keep.values())) / (1 - sum(map(self.own, followers))) * self.own(word)


@pytest.mark.parametrize("limits", [{}, {"CHUNK_TOKENS": 70, "BUCKET_TOKENS": 100},
                                    {"CHUNK_TOKENS": 70, "BUCKET_TOKENS": 100, "CHUNKS_PER_PART": 2}])
def test_same_as_plain_model(documents, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(K, name, value)
    rng = random.Random(9)
    vocabulary = [f"w{i}" for i in range(40)] + ["É", "Big", "BIG"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    texts = [" ".join(rng.choices(vocabulary, weights, k=rng.randint(0, 25))) for _ in range(60)]
    texts += [None, "", "never seen before", "w0 w1 " * 200, "w0 w1 " * 200]
    held = lambda i: i % 5 == 1 or i == 62
    rows = list(enumerate(texts)) + [(2, texts[2])]
    model = PlainModel([t for i, t in rows if not held(i)])
    got = K.score_documents(documents(rows), (F.col("doc_id") % 5 == 1) | (F.col("doc_id") == 62)).collect()
    assert len(got) == len(rows)
    for r in got:
        tokens = tokens_of(texts[r["doc_id"]])
        known = [model.words[t] for t in tokens]
        size = sum(model.words.values())
        assert (r["held_out"], r["n_tokens"], r["train_tokens"]) == (held(r["doc_id"]), len(tokens), size)
        assert r["n_known"] == sum(n > 0 for n in known)
        base = sum(math.log10((n + 0.5) / (size + 0.5 * (len(model.words) + 1))) for n in known)
        assert r["base_score"] == pytest.approx(base)
        assert r["score"] == pytest.approx(sum(math.log10(model.pair(a, b)) for a, b in zip([None, *tokens], tokens)))
    for context in [None, "w0", "w7", "unknown"]:  # probabilities sum to one
        assert sum(model.pair(context, w) for w in [*model.words, "unknown"]) == pytest.approx(1)


def test_packing():
    for values in ([], [5], [0, 3, 2**40, -7]):
        assert K.unpack(K.pack(np.array(values, np.int64))).tolist() == values
        assert K.unpack_sorted(K.pack_sorted(np.array(values, np.int64))).tolist() == values


def test_nothing_to_train_on(documents):
    got = K.score_documents(documents([(1, "a b"), (2, None)]), F.lit(True)).collect()
    assert [(r["n_known"], r["train_tokens"], r["score"]) for r in got] == [(0, 0, 0.0)] * 2
    assert K.score_documents(documents([]), F.lit(False)).count() == 0


def test_no_group_grows_with_the_number_of_chunks(documents, monkeypatch, tmp_path):
    """A word of every chunk reaches its bucket once per part, and each part holds few chunks."""
    monkeypatch.setattr(K, "CHUNK_TOKENS", 3)
    encoded = K.encode(documents([(i, "the same") for i in range(64)]).withColumn("held_out", F.lit(False)), str(tmp_path))
    chunks = [r["chunk"] for r in encoded.select("chunk").collect()]
    parts = -(-len(chunks) // 8)
    sizes = np.bincount([K.part_of(c, parts) for c in chunks], minlength=parts)
    assert len(chunks) == 64 and sizes.max() <= 2 * 8
    table, answers = K.count_words(encoded, 1, parts, str(tmp_path))
    assert [(r["tokens"], r["distinct"]) for r in table.collect()] == [(3 * 64, 3)]
    assert sorted(r["chunk"] for r in answers.collect()) == sorted(chunks)
    assert all(K.unpack(r["totals"]).tolist() == [64] * 3 for r in answers.collect())
