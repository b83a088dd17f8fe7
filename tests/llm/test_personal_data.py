"""Patterns against plain expressions, messages against an enumeration, and repeated
numbers in texts. All personal data here is made up for the test."""

import itertools
import random
import re

import numpy as np
import pytest

from keyflow.llm import personal_data as P

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    found = []
    for kind, (name, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            total = sum(int(d) if i % 2 == 0 else int(d) * 2 - 9 * (d > "4") for i, d in enumerate(digits[::-1]))
            if (
                name == "email"
                or name == "ip" and all(int(x) <= 255 for x in m[0].split("."))
                or name == "card" and 16 <= len(digits) <= 19 and total % 10 == 0
                or name == "phone" and 8 <= len(digits) <= 15
            ):
                found.append((kind, *m.span()))
    return found


def test_patterns():
    rng = random.Random(6)
    parts = ["a", "b.c", "@", "@d.e", "@x", ".", "1", "25", "300", "-", " ", "+", "(", ")", "4111111111111111", "é", "_", "\n", "1.2.3.4"]
    for _ in range(6000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        assert P.pattern_spans(text) == plain_spans(text), text


@pytest.mark.parametrize("text", ["1" * 300_000, "a@b" * 100_000, "@b.c " * 60_000, "+1" + " " * 200_000, "x" * 400_000 + "@", "x" * 400_000 + " 1"])
def test_long_runs_take_linear_time(text):
    P.candidate_tokens(text, P.pattern_spans(text))


def test_messages_are_exact_on_trees():
    rng = np.random.default_rng(0)
    own, ties = rng.normal(size=(5, 3)), np.array([(0, 1), (1, 2), (1, 3), (3, 4)])
    potentials = rng.normal(size=(4, 3, 3))
    expected = np.zeros((5, 3))
    for labels in itertools.product(range(3), repeat=5):
        weight = sum(own[i, x] for i, x in enumerate(labels))
        weight += sum(potentials[t, labels[a], labels[b]] for t, (a, b) in enumerate(ties))
        expected[range(5), labels] += np.exp(weight)
    assert np.allclose(P.marginals(own, ties, potentials), expected / expected.sum(axis=1, keepdims=True))


def test_repeated_numbers_become_spans(documents):
    rng = random.Random(8)
    rows = []
    for i in range(300):
        phone = f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
        rows.append((i, f"please call {phone} before {rng.randint(1990, 2030)} or chapter {rng.randint(1, 99)}"))
    again = "call +1 (309) 555-7741 today. In 2024 the desk said 309-555-7741, not 12 or 1999."
    odd = [(900, again), (901, None), (902, ""), (903, "Version 2.0 of 2024, 309-555-7741"), (900, again)]
    docs = documents(rows + odd)
    field = P.learn(docs)
    got = {r["doc_id"]: r for r in P.find_personal_data(docs, field).collect()}
    start = again.index("309-555")
    assert got[900]["spans"] == f"phone:5:22,phone:{start}:{start + 12}"
    assert got[900]["pattern_spans"] == "phone:5:22" and got[900]["n_phone"] == 1
    assert all(got[i]["spans"] == "" for i in (901, 902, 903))
    assert all(got[i]["spans"] == got[i]["pattern_spans"] for i in range(300))
    alone = "please call (309) 555-7741 before 1999"  # a number that no pattern takes
    [row] = P.find_personal_data(documents([(904, alone)]), field).collect()
    assert (row["pattern_spans"], row["spans"]) == ("", "phone:12:26")
    assert P.learn(documents([(1, "no data, only 12")])) is None
    assert P.find_personal_data(documents([]), None).count() == 0


def test_precision_and_recall_of_repeated_numbers(documents):
    """Numbers return without their country code, among years, prices and versions."""
    rng = random.Random(11)
    forms = ["({0}) {1}-{2}", "{0}-{1}-{2}", "{0} {1}-{2}", "{0}.{1}.{2}"]
    rows, planted = [], {}
    for i in range(400):
        parts = rng.randint(200, 999), 555, rng.randint(1000, 9999)
        again = forms[i % 4].format(*parts)
        start = f"please call +1 ({parts[0]}) {parts[1]}-{parts[2]} before {rng.randint(1990, 2030)} or for {rng.randint(1, 99)} euros "
        rows.append((i, f"{start}write to {again} today, chapter {rng.randint(1, 30)} of version {rng.randint(1, 9)}.{rng.randint(0, 9)}"))
        at = rows[-1][1].index(again, len(start))
        planted[i] = f"phone:{at}:{at + len(again)}"
    docs = documents(rows)
    found = {}
    for r in P.find_personal_data(docs, P.learn(docs)).collect():
        found[r["doc_id"]] = set(r["spans"].split(",")) - set(r["pattern_spans"].split(","))
    right = sum(planted[i] in found[i] for i in planted)
    assert right >= 0.9 * len(planted)
    assert right >= 0.9 * sum(map(len, found.values()))


@pytest.mark.parametrize("repeats", [1, 4, 20, 2000])
@pytest.mark.parametrize("match_first", [True, False])
def test_every_repeat_is_found(repeats, match_first):
    """However often a number returns, and although each mention looks a little like none."""
    same = P.AGREEMENT * (2 * np.eye(P.OTHER + 1) - 1)
    weights = np.zeros((P.FEATURES, P.OTHER + 1))
    weights[:, P.OTHER] = 1 / P.FEATURES_PER_TOKEN
    field = P.Field(weights, np.zeros_like(same), same)
    parts = ["call +1-309-555-7741 today"] + ["or 309-555-7741 then"] * repeats
    text = " ".join(parts if match_first else parts[::-1])
    found = P.added_spans(text, P.pattern_spans(text), field)
    assert [text[start:end] for kind, start, end in found if kind == 3] == ["309-555-7741"] * repeats


def test_messages_cross_long_chains():
    n = 300
    own = np.zeros((n, 2))
    own[0, 0] = 50.0
    ties = np.array([(i, i + 1) for i in range(n - 1)])
    chance = P.marginals(own, ties, np.tile(3.0 * np.eye(2), (n - 1, 1, 1)))
    assert np.allclose(chance[:, 0] - chance[:, 1], np.tanh(1.5) ** np.arange(n), atol=1e-4)
