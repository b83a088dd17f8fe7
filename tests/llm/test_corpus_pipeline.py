"""The whole pipeline on a small made-up corpus, stage by stage."""

import random
from collections import Counter

import corpus_pipeline


def test_each_stage_takes_effect(spark, documents, tables_with):
    rng = random.Random(1)
    words = ["".join(rng.choices(["the", "ing", "tion", "wh", "and"], k=3)) for _ in range(400)]
    rows = [(i, " ".join(rng.choices(words, k=60)), "en", f"s{i % 3}") for i in range(90)]
    rows += [(100 + i, rows[i][1].upper(), "en", "s1") for i in range(10)]  # copies
    rows += [(200, None, "en", "s0"), (201, "1 2 3", None, None)]
    item = " ".join(rng.choices(words, k=15))
    rows += [(300 + i, f"{' '.join(rng.choices(words, k=50))} {item}", "en", "s2") for i in range(4)]
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    folder = tables_with(documents=documents(rows), benchmark=items)

    docs, ids = documents(rows), []
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        assert docs.columns == documents([]).columns
        ids.append({r["doc_id"] for r in docs.select("doc_id").collect()})
    every = {r[0] for r in rows}
    assert ids[0] == every - {200, 201}
    assert ids[1] == ids[0] - set(range(100, 110))
    assert ids[2] == ids[1] - set(range(300, 304)) == set(range(90))

    result = corpus_pipeline.run(spark, folder).collect()
    copies = Counter(r["doc_id"] for r in result)
    assert set(copies) <= set(range(90)) and max(copies.values()) == 2
    assert all(r["text"] == rows[r["doc_id"]][1] for r in result)
    assert len({(r["shard"], r["slot"]) for r in result}) == len(result)
    assert {r["shard"] for r in result} == set(range(24))


def test_rows_without_or_with_equal_ids(spark, documents, tables_with):
    """Stages judge each row by its own text, not by its id."""
    rng = random.Random(2)
    words = ["".join(rng.choices(["the", "ing", "tion", "wh", "and"], k=3)) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(12)]
    item = " ".join(rng.choices(words, k=15))
    rows = [(None if i % 2 else i, t, "en", "s") for i, t in enumerate(texts)]
    rows += [(0, texts[0], "en", "s"), (None, texts[1].upper(), "en", "s"), (None, texts[2], "en", "s")]  # copies
    rows += [(None, "1 2 3", None, "s"), (4, "4 5 6", None, "s")]
    rows += [(None, f"{' '.join(rng.choices(words, k=50))} {item}", "en", "s")]
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    folder = tables_with(documents=documents(rows).repartition(3), benchmark=items)
    docs, sizes = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        sizes.append(docs.count())
    assert sizes == [16, 13, 12]
    assert sorted(r["text"].lower() for r in docs.collect()) == sorted(texts)


def test_empty_tables(spark, documents, tables_with):
    items = spark.createDataFrame([], "item_id long, text string")
    assert corpus_pipeline.run(spark, tables_with(documents=documents([]), benchmark=items)).count() == 0
