"""Rule measures against a plain computation, and host verdicts on made-up hosts."""

import random
import re
from collections import Counter

import pytest

from keyflow.llm import host_rules as H

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    text = text or ""
    words, seen, duplicates = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            duplicates += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if counts[w] > 1 for j in range(8)}
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), duplicates, len(covered), failed


def test_measures(documents):
    rng = random.Random(4)
    texts = [None, "", " \n\t\n", "a\nb\na\n \n ", "x " * 8, "x " * 9, "Ünï 𝄞 " * 30, "a#b **\x0b$ | <>\xa0&"]
    texts += [rng.choice(["\n", "  "]).join(rng.choices("a b c d".split(), k=rng.randint(1, 90))) for _ in range(60)]
    texts.append(" ".join(str(i % 7000) for i in range(15000)))
    got = H.measure(documents(list(enumerate(texts))), "source").collect()
    for r in got:
        measures = tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"))
        assert measures == plain_measures(texts[r["doc_id"]]), texts[r["doc_id"]]
    assert len(got) == len(texts)


def good(i):
    return " ".join(f"w{i}x{j}" for j in range(30))


def test_hosts_are_judged_by_shrunken_rates(documents):
    rows = [(i, good(i), "en", "fine") for i in range(200)]
    rows += [(1000 + i, good(i) if i % 10 == 0 else "short", "en", "spam") for i in range(100)]
    rows += [(2000, "short", "en", "tiny"), (2001, good(1), "en", "tiny"), (2002, good(2), "en", None), (2002, good(2), "en", None)]
    got = {r["doc_id"]: r for r in H.judge(documents(rows)).collect()}
    assert all(got[i]["kept"] for i in range(200))
    assert not any(got[1000 + i]["kept"] for i in range(100))
    # One failure of two documents does not condemn a host.
    assert got[2001]["kept"] and not got[2000]["kept"] and got[2002]["kept"]
    assert got[0]["host_rate"] < got[2001]["host_rate"] < got[1000]["host_rate"]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, good(1)), (2, good(2))]])
def test_few_documents(documents, rows):
    got = H.judge(documents(rows)).collect()
    assert sorted((r["doc_id"], r["kept"]) for r in got) == [(i, t is not None) for i, t in rows]
