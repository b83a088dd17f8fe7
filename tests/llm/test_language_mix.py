"""Shares per source, on labels that are partly wrong."""

import random

from keyflow.llm import language_mix


def test_mix_of_wrongly_labelled_sources(spark):
    rng = random.Random(6)
    roots = {"en": ["the", "ing", "tion", "wh", "and"], "de": ["der", "ung", "sch", "ein", "keit"]}
    rows, truth = [], {}
    for i in range(400):
        lang, source = ["en", "de"][i % 2], [None, "a", "b", "c"][i % 4]
        label = None if i % 10 == 0 else "en" if source == "c" else lang  # site c labels all alike
        rows.append((i, source, label, " ".join("".join(rng.choices(roots[lang], k=2)) for _ in range(20))))
        truth[i] = (source, lang, label)
    odd = [(900, "a", "en", None), (901, "a", "en", ""), (902, None, None, "12 -- 3"), (903, "b", None, rows[0][3])]
    truth[903] = ("b", "en", None)
    texts = spark.createDataFrame(rows + odd, "text_id long, source string, lang string, text string")
    predicted = language_mix.predicted_languages(texts)
    assert {r["text_id"]: (r["source"], r["language"], r["lang"]) for r in predicted.collect()} == truth
    got = {(r["source"], r["language"]): r for r in language_mix.mix_by_source(predicted).collect()}
    for (source, lang), r in got.items():
        mine = [t for t in truth.values() if t[0] == source]
        assert r["n_docs"] == sum(t[1] == lang for t in mine) and r["share"] == r["n_docs"] / len(mine)
        assert r["n_disagree"] == sum(t[1] == lang and t[2] not in (None, lang) for t in mine)
    assert got["c", "de"]["n_disagree"] > 0
