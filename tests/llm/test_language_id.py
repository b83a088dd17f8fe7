"""Segmentation sums against an enumeration, and accuracy on held-out texts."""

import math
import random

import numpy as np
import pytest

from keyflow.llm import language_id as L

PIECES = ["a", "b", "ab", "ba", "aba", "▁a", "▁ab", "▁ba", "c", "é"]


def segmentations(text, chance):
    """Sum and expected piece counts over every way to cut ``text``, by recursion."""
    if not text:
        return [(1.0, [])]
    ways = []
    for n in range(1, len(text) + 1):
        p = chance.get(text[:n], 0)
        for q, rest in segmentations(text[n:], chance):
            if p:
                ways.append((p * q, [text[:n], *rest]))
            if n == 1:
                ways.append((L.UNKNOWN * q, ["?", *rest]))
    return ways


def test_forward_and_expected_counts():
    table = L.Pieces(PIECES)
    rng = np.random.default_rng(2)
    chances = rng.random((len(PIECES) + 1, 2))
    chances[-1] = L.UNKNOWN
    words = ["a", "ab", "abab", "bca", "éz", "aabbaab"]
    got = L.word_log_probabilities(table, chances, words)
    used = L.expected_counts(table, chances[:, 1], [L.WORD_START + w for w in words], np.arange(1.0, len(words) + 1))
    expected = dict.fromkeys([*table.names, "?"], 0.0)
    for i, word in enumerate(words):
        for lang in (0, 1):
            chance = dict(zip(table.names, chances[:, lang]))
            ways = segmentations(L.WORD_START + word, chance)
            total = sum(p for p, _ in ways)
            assert math.isclose(got[i, lang], math.log(total), rel_tol=1e-9)
        for p, parts in ways:
            for part in parts:
                expected[part] += (i + 1) * p / total
    assert np.allclose(used, list(expected.values()))


def test_long_runs_are_not_cut(monkeypatch):
    """A run of letters is summed as a whole, also where its chance is below any double."""
    table, rng = L.Pieces(PIECES), random.Random(3)
    chances = np.random.default_rng(4).random((len(PIECES) + 1, 2)) / 1000
    chances[-1] = L.UNKNOWN
    words = ["".join(rng.choices("abcz", k=k)) for k in (1, 7, 8, 9, 40, 700, 3000)] + ["z" * 500]

    def log_chance(word, chance):
        """The same sum with logarithms, position by position."""
        text = L.WORD_START + word
        logs = [0.0]
        for end in range(1, len(text) + 1):
            ways = [logs[end - 1] + math.log(L.UNKNOWN)]
            ways += [logs[end - n] + math.log(chance[text[end - n : end]]) for n in range(1, min(end, 4) + 1) if text[end - n : end] in chance]
            top = max(ways)
            logs.append(top + math.log(sum(math.exp(w - top) for w in ways)))
        return logs[-1]

    for letters in (L.PART_LETTERS, 50):
        monkeypatch.setattr(L, "PART_LETTERS", letters)
        got = L.word_log_probabilities(table, chances, words)
        for i, word in enumerate(words):
            for lang in (0, 1):
                assert math.isclose(got[i, lang], log_chance(word, dict(zip(table.names, chances[:, lang]))), rel_tol=1e-9)


def test_training_parts():
    assert L.training_parts("Ab c-D " + "x" * 40) == ["▁ab", "▁c", "▁d", "▁" + "x" * 31, "x" * 9]


@pytest.fixture(scope="module")
def model(documents):
    rng = random.Random(1)
    roots = {"en": ["the", "ing", "tion", "wh", "and"], "de": ["der", "ung", "sch", "ein", "keit"]}
    rows = []
    for i in range(120):
        lang = ["en", "de"][i % 2]
        rows.append((i, " ".join("".join(rng.choices(roots[lang], k=2)) for _ in range(30)), lang))
    rows += [(900, None, "en"), (901, "text without a label", None)]
    return L.train(documents(rows), L.load_pieces(), rounds=2)


def test_held_out_texts_and_odd_rows(model, documents):
    texts = ["Theing andtion whing", "DERUNG einkeit schung", None, "", "123 !? ½", "ꦲꦏ", "theing " * 40_000, "x" * 5000]
    docs = documents([(i, t) for i, t in enumerate(texts)] + [(0, texts[0])])
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in L.identify(docs, model).collect()}
    assert [got[i][0] for i in (0, 1, 6)] == ["en", "de", "en"]
    assert all(got[i] == ("und", 0.0) for i in (2, 3, 4))
    assert got[5][1] == pytest.approx(0.5)
    assert all(0 <= score <= 1 for _, score in got.values())
    kept = L.drop_undetermined(docs, model)
    assert kept.columns == docs.columns
    assert {0, 1, 6} <= {r["doc_id"] for r in kept.collect()} <= {0, 1, 5, 6, 7}
    assert L.identify(docs.limit(0), model).count() == 0


def test_nothing_labelled(documents):
    docs = documents([(1, "some text")])
    assert L.identify(docs, L.train(docs, PIECES)).collect()[0]["lang_pred"] == "und"
