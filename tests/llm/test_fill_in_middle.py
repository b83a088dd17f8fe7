"""Cuts against a plain computation with regular expressions, and exact round trips."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.llm import fill_in_middle as fim

UNITS = {
    "lines": r"[^\n]*\n|[^\n]+",
    "words": r"[^ \t-\r]*[ \t-\r]|[^ \t-\r]+",
    "characters": r"(?s:.)",
}


def plain_cut(doc_id, text, unit, percent=100, suffix_first=50):
    text = text or ""
    units = re.findall(UNITS[unit], text)
    digest = hashlib.sha256(f"7:{'null' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    n = len(units)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return n, "plain", None, None, text
    if h[3] % 100 < suffix_first:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def odd_texts():
    rng = random.Random(4)
    texts = [None, "", "\n", "\n\n\n", "one line", "ends\n", "a\r\nb\r\n", "has <S> inside\nand more", "<P", "M>\n<", "é\n日本\n\U0001f600 x\n y", "\x00\n\x0b"]
    texts += ["".join(rng.choice("ab é日\U0001f600<>PSM\n \t") for _ in range(rng.randrange(60))) for _ in range(150)]
    return texts + ["word 日本 \n" * 100_000]


@pytest.mark.parametrize("unit", UNITS)
def test_cuts_and_round_trip(documents, monkeypatch, unit):
    monkeypatch.setattr(fim, "BLOCK_BYTES", 200)
    texts = odd_texts()
    rows = [(i, t) for i, t in enumerate(texts)] + [(5, "one line"), (5, "other\nlines\n"), (None, "no\nid\nhere")]
    got = fim.fill_in_middle(documents(rows), unit, percent=90, suffix_first_percent=30)
    got = got.withColumn("restored", fim.original_text(F.col("output"), F.col("form"))).collect()
    by_text = lambda r: (-1 if r[0] is None else r[0], str(r[-1]))
    expected = [(i, *plain_cut(i, t, unit, 90, 30), t or "") for i, t in rows]
    assert sorted(map(tuple, got), key=by_text) == sorted(expected, key=by_text)


def test_ranks():
    values = np.random.default_rng(1).integers(0, 4, 1000).astype(np.uint8)
    matrix, places = fim.WaveletMatrix(values, 2), np.arange(1001)
    for v in range(4):
        assert matrix.rank(v, places).tolist() == [0, *np.cumsum(values == v).tolist()]
    assert fim.WaveletMatrix(values[:0], 2).rank(3, np.zeros(2, np.int64)).tolist() == [0, 0]


def test_clashing_columns_and_empty_tables(spark, documents):
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ("text", "output", "form", "n")])
    docs = spark.createDataFrame([("a\nb\n", "x", "y", "z")], schema).selectExpr("1 doc_id", "*")
    assert fim.fill_in_middle(docs).count() == 1
    assert fim.fill_in_middle(documents([])).count() == 0
    with pytest.raises(ValueError, match="unit must be"):
        fim.fill_in_middle(docs, "pages")
