"""Mix targets and shard balance on small corpora."""

import math
import random
from collections import Counter, defaultdict

from keyflow.llm import mixing, sharding


def plain_targets(sizes, weights=(5, 2, 1), share=1.5, cap=2.0):
    """Share out by weight again and again until no source is above its cap."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, left = {}, share * sum(sizes.values())
    while True:
        rest = {s: w for s, w in weight.items() if s not in full}
        target = {s: left * w / sum(rest.values()) for s, w in rest.items()}
        above = [s for s in rest if target[s] > cap * sizes[s] + 1e-9]
        if not above:
            return full | target
        for s in above:
            full[s] = cap * sizes[s]
            left -= full[s]


def test_targets_and_copies(spark, documents, tables_with):
    rows = [(i, "w " * (i % 17), None, f"s{i % 7}" if i % 3 else "s0") for i in range(3000)]
    rows += [(9000 + i, "x y z", None, None) for i in range(40)] + [(9100, None, None, "Z"), (9101, "", None, "Z")]
    got = mixing.mixture_by_document(spark, tables_with(documents=documents(rows))).collect()
    sizes = Counter()
    for i, text, _, source in rows:
        sizes[source] += len((text or "").split())
    targets = plain_targets(sizes)
    taken = Counter()
    for r in got:
        assert math.isclose(r["target"], targets[r["source"]], rel_tol=1e-9) and r["source_size"] == sizes[r["source"]]
        assert r["taken"] == r["size"] * r["copies"] <= 2 * r["size"]
        taken[r["source"]] += r["taken"]
    assert len(got) == len(rows)
    assert all(abs(taken[s] - targets[s]) <= 0.12 * targets[s] for s in sizes)

    mixed = mixing.mix(documents(rows))
    assert mixed.columns == documents([]).columns
    copies = {r["doc_id"]: r["copies"] for r in got}
    assert Counter(r["doc_id"] for r in mixed.collect()) == +Counter(copies)
    assert mixing.mix(documents([])).count() == 0


def test_shards_have_equal_bytes_and_keep_copies_together(documents):
    rows = [(i, f"text {i} " * (i % 23 + 1), "en" if i % 4 else "de", f"s{i % 5}" if i % 3 else None) for i in range(4000)]
    rows += [(10000 + i, "copied passage " * 3, "en", f"s{i % 5}") for i in range(8)]
    rows += [(20000 + i, "copied by a third " * 4, "en", "s1") for i in range(1500)] + [(1, None), (1, "")]
    got = sharding.shard_documents(documents(rows), ["source", "lang", "n_chars"], shards=7).collect()
    assert len(got) == len(rows)
    size, slots, group = Counter(), defaultdict(list), set()
    for r in got:
        size[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        if 10000 <= r["doc_id"] < 20000:
            group.add(r["shard"])
    mean = sum(size.values()) / 7
    assert sorted(size) == list(range(7)) and max(size.values()) < 1.05 * mean and min(size.values()) > 0.95 * mean
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(group) == 1


def test_copies_stay_together_unless_they_exceed_a_shard(documents):
    texts = {100: "half a shard " * 150, 200: "a fifth of a shard " * 40, 300: "more"}
    rows = [(i, f"text {i} " * 10, "en", f"s{i % 7}") for i in range(300)]
    rows += [(10_000 * k + i, texts[100 * k], "en", f"s{i}") for k, n in ((1, 2), (2, 2), (3, 900)) for i in range(1000, 1000 + n)]
    got = sharding.shard_documents(documents(rows), ["source", "n_chars"], shards=6).collect()
    where, size, by_id = defaultdict(set), Counter(), {r[0]: r[1] for r in rows}
    for r in got:
        where[by_id[r["doc_id"]]].add(r["shard"])
        size[r["shard"]] += r["size"]
    shard = sum(size.values()) / 6
    for text, shards in where.items():
        weight = sum(len(t) + 8 for t in by_id.values() if t == text)
        assert len(shards) == 1 or weight > shard
    assert max(size.values()) - min(size.values()) < 0.1 * shard


def plain_tree(points, room, width):
    """Split points (id, size, hash, coordinates) as described, one node after the other."""
    if len(room) == 1 or not points:
        return {0: points}
    spread = [(max(p[3][d] for p in points) - min(p[3][d] for p in points)) / width[d] for d in range(len(width))]
    d = spread.index(max(spread))
    low, span = min(p[3][d] for p in points), (max(p[3][d] for p in points) - min(p[3][d] for p in points)) or 1.0
    place = lambda p: (math.floor((p[3][d] - low) / span * 4095), (p[2] % 2**64) >> 28)
    left_room, right_room = room[: len(room) // 2], room[len(room) // 2 :]
    wanted = sum(p[1] for p in points) * sum(left_room) / sum(room)
    below, weights = 0, Counter()
    for p in points:
        weights[place(p)] += p[1]
    for cut in sorted(weights):
        if below + weights[cut] >= wanted:
            break
        below += weights[cut]
    inclusive = wanted - below > weights[cut] / 2
    left = [p for p in points if place(p) < cut or (inclusive and place(p) == cut)]
    right = [p for p in points if p not in left]
    shards = plain_tree(left, left_room, width)
    return shards | {len(left_room) + k: v for k, v in plain_tree(right, right_room, width).items()}


def test_tree_equals_a_plain_one(spark, monkeypatch):
    monkeypatch.setattr(sharding, "TOLERANCE", 0)
    monkeypatch.setattr(sharding, "MAX_SUMS", 64)
    rng = random.Random(8)
    points = [(i, rng.randrange(1, 50), rng.getrandbits(64) - 2**63, (float(rng.randrange(4)), rng.random() * 100)) for i in range(300)]
    table = spark.createDataFrame([(i, s, h, *c) for i, s, h, c in points], "__id long, __size long, __hash long, __d0 double, __d1 double")
    room, width = [5.0, 10.0, 10.0, 2.0, 10.0], [max(p[3][d] for p in points) - min(p[3][d] for p in points) for d in range(2)]
    got = {r["__id"]: r["shard"] for r in sharding.grow_tree(table, 2, room).collect()}
    assert got == {p[0]: shard for shard, inside in plain_tree(points, room, width).items() for p in inside}


def test_few_documents(documents):
    assert sharding.shard_documents(documents([]), ["source"]).count() == 0
    rows = [(1, None), (2, "abc", "en", "s")]
    got = sharding.shard_documents(documents(rows), ["source", "lang"], target_bytes=10).collect()
    assert sorted((r["doc_id"], r["size"], r["slot"]) for r in got) == [(1, 8, 0), (2, 11, 0)]
