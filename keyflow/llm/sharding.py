"""Cutting a corpus into shards of equal bytes with a k-d tree over its metadata.

The tree starts with all documents and splits a node at a weighted median along the
metadata dimension in which the node is widest, until every leaf holds the bytes of one
shard. Medians come from distributed histograms: each pass sums bytes per node and
bucket, finds the bucket that holds the median and refines only that one. The driver
sees at most ``MAX_SUMS`` sums at a time, whatever the size of the corpus.

Documents with equal texts stay in one shard. Most groups are small and move as one
point of the tree. A group of over ``HEAVY_SHARE`` of a shard would make cuts uneven, so
such groups are placed first, the largest into the emptiest shard, and the tree fills up
what they leave. There are at most 1 / ``HEAVY_SHARE`` of them per shard. Only a group
larger than a whole shard is cut, into pieces that are placed likewise.

Defined results for odd rows: a null text has size 8, as an empty one, and both form one
group; null metadata counts as the value 0; repeated ids each keep their own row and
slot; an empty table gives no rows; with fewer documents than shards some shards are
empty.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.tables import read_table, store

DEFAULT_SHARDS = 24
ROW_OVERHEAD = 8  # bytes that a record takes beside its text

# A point's place along a dimension is a number of 48 bits: 12 for the value within the
# node's range and 36 for a hash of the text, which orders points of equal value and keeps
# equal texts together. Each histogram pass settles 12 bits, or fewer if there are many nodes.
BITS, VALUE_BITS = 48, 12
PASS_BITS = (12, 8, 6, 4, 3, 2, 1)
MAX_SUMS = 1 << 20
TOLERANCE = 0.001  # of a shard; a median is settled once its bucket weighs less
HEAVY_SHARE = 0.02  # of a shard; larger groups of equal texts are placed before the others
ROWS_PER_BLOCK = 50_000  # rows numbered by one window


@dataclass
class Node:
    """A part of the corpus that becomes the shards from ``first`` on."""

    first: int
    room: list[float]  # bytes that each of its shards has left
    low: list[float] = field(default_factory=list)
    high: list[float] = field(default_factory=list)
    weight: int = 0

    @property
    def is_leaf(self) -> bool:
        return len(self.room) == 1 or not self.weight

    def halves(self) -> tuple[list[float], list[float]]:
        middle = len(self.room) // 2
        return self.room[:middle], self.room[middle:]

    def left_weight(self) -> float:
        """The bytes that its left half should hold."""
        left, right = map(sum, self.halves())
        return self.weight * (left / (left + right) if left + right > 0 else len(self.halves()[0]) / len(self.room))


def document_size(text: Column) -> Column:
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_OVERHEAD).cast("long")


def _number(c: Column, kind: str) -> Column:
    """A metadata column as a number; text becomes its CRC, which keeps equal values equal."""
    numeric = kind in ("tinyint", "smallint", "int", "bigint", "float", "double")
    value = c.cast("double") if numeric else F.crc32(c.cast("string").cast("binary")).cast("double")
    return F.coalesce(F.nanvl(value, F.lit(0.0)), F.lit(0.0))


def narrow_rows(docs: DataFrame, dimensions: list[str], id_column: str) -> DataFrame:
    """One row per document: size, hashes of its text and a number per dimension."""
    kinds = dict(docs.dtypes)
    text = F.coalesce(F.col("text"), F.lit(""))
    return store(
        docs.select(
            F.col(id_column).alias("__id"),
            document_size(F.col("text")).alias("__size"),
            F.crc32(text.cast("binary")).alias("__crc"),
            F.xxhash64(text).alias("__hash"),
            *[_number(F.col(c), kinds[c]).alias(f"__d{i}") for i, c in enumerate(dimensions)],
        ),
        "sharding",
    )


def place_heavy(groups: list[tuple[int, int, int]], shard_bytes: float, shards: int) -> tuple[list[tuple], list[float]]:
    """Place heavy groups, given as (hash, crc, bytes), the largest first and each where most
    room is left. Returns the groups with the shards of their pieces, and the room left."""
    pieces = []
    for i, (_, _, size) in enumerate(groups):
        n = 1 if size <= shard_bytes else math.ceil(size / (HEAVY_SHARE * shard_bytes))
        pieces += [(size / n, i)] * n
    room, placed = [(-shard_bytes, shard) for shard in range(shards)], [[] for _ in groups]
    for size, i in sorted(pieces, reverse=True):
        left, shard = room[0]
        heapq.heapreplace(room, (left + size, shard))
        placed[i].append(shard)
    left = [max(0.0, -used) for used, _ in sorted(room, key=lambda r: r[1])]
    return [(*group[:2], where) for group, where in zip(groups, placed)], left


def split_heavy(rows: DataFrame, dimensions: int, shards: int) -> tuple[DataFrame, DataFrame, list[float]]:
    """Rows of heavy groups with their ``shard``; the points of all others; and the bytes
    that each shard has left for those. Copies of a text share their smallest coordinates."""
    shard_bytes = (rows.agg(F.sum("__size")).first()[0] or 0) / shards
    dims = [f"__d{i}" for i in range(dimensions)]
    groups = store(
        rows.groupBy("__hash", "__crc").agg(
            F.count(F.lit(1)).alias("__n"), F.sum("__size").alias("__bytes"), *[F.min(d).alias(f"{d}g") for d in dims]
        ).where((F.col("__n") > 1) | (F.col("__bytes") > HEAVY_SHARE * shard_bytes)),
        "sharding",
    )
    heavy = F.col("__bytes") > HEAVY_SHARE * shard_bytes
    placed, room = place_heavy(
        [tuple(r) for r in groups.where(heavy).select("__hash", "__crc", "__bytes").collect()], shard_bytes, shards
    )
    # At most 1 / HEAVY_SHARE groups or pieces per shard.
    where = rows.sparkSession.createDataFrame(placed, "__hash long, __crc long, __shards array<int>")
    marked = rows.join(F.broadcast(where), ["__hash", "__crc"], "left")
    piece = F.pmod(F.xxhash64("__id"), F.size("__shards")) + 1
    fixed = marked.where(F.col("__shards").isNotNull()).select(
        "__id", "__size", "__crc", F.element_at("__shards", piece.cast("int")).alias("shard")
    )
    light = marked.where(F.col("__shards").isNull()).join(groups.where(~heavy), ["__hash", "__crc"], "left").select(
        "__id", "__size", "__crc", "__hash", *[F.coalesce(f"{d}g", d).alias(d) for d in dims]
    )
    return fixed, store(light, "sharding"), room


def _by_node(values: list, kind: str) -> Column:
    """The value that belongs to a point's node."""
    return F.element_at(F.lit(values).cast(f"array<{kind}>"), F.col("__node") + 1)


def _measure(table: DataFrame, nodes: list[Node], n_dimensions: int) -> None:
    """Weigh the nodes and find their range in every dimension."""
    ranges = [f(f"__d{i}") for f in (F.min, F.max) for i in range(n_dimensions)]
    for node, weight, *bounds in table.groupBy("__node").agg(F.sum("__size"), *ranges).collect():
        nodes[node].weight = weight
        nodes[node].low, nodes[node].high = bounds[:n_dimensions], bounds[n_dimensions:]


def _with_place(table: DataFrame, nodes: list[Node], width: list[float]) -> DataFrame:
    """Add each point's ``__place`` along the dimension in which its node is widest."""
    spread = [[(h - low) / w for low, h, w in zip(n.low, n.high, width)] for n in nodes]
    widest = [x.index(max(x)) if x else 0 for x in spread]
    low = [n.low[d] if n.low else 0.0 for n, d in zip(nodes, widest)]
    span = [(n.high[d] - n.low[d]) or 1.0 if n.low else 1.0 for n, d in zip(nodes, widest)]
    coordinate = F.element_at(F.array(*[f"__d{i}" for i in range(len(width))]), _by_node(widest, "int") + 1)
    value = F.floor((coordinate - _by_node(low, "double")) / _by_node(span, "double") * ((1 << VALUE_BITS) - 1))
    text = F.shiftrightunsigned("__hash", 64 - BITS + VALUE_BITS)
    return table.withColumn("__place", F.shiftleft(value.cast("long"), BITS - VALUE_BITS) + text)


def _medians(table: DataFrame, nodes: list[Node], tolerance: float) -> list[int]:
    """For every node the place below which its left part of the bytes lies."""
    wanted = [n.left_weight() for n in nodes]
    start, below = [0] * len(nodes), [0] * len(nodes)
    open_nodes = {i for i, n in enumerate(nodes) if not n.is_leaf}
    bits = next((b for b in PASS_BITS if len(open_nodes) << b <= MAX_SUMS), 1)
    for shift in range(BITS - bits, -1, -bits):
        if not open_nodes:
            break
        prefix = [start[i] >> (shift + bits) if i in open_nodes else -1 for i in range(len(nodes))]
        sums = (
            table.where(F.shiftright("__place", shift + bits) == _by_node(prefix, "bigint"))
            .groupBy("__node", F.shiftright("__place", shift).alias("bucket"))
            .agg(F.sum("__size"))
            .collect()
        )
        by_node: dict[int, list[tuple[int, int]]] = {}
        for node, bucket, weight in sums:
            by_node.setdefault(node, []).append((bucket, weight))
        for i in list(open_nodes):
            for bucket, weight in sorted(by_node[i]):
                if below[i] + weight >= wanted[i]:
                    break
                below[i] += weight
            start[i] = bucket << shift
            if weight <= tolerance or shift == 0:
                if wanted[i] - below[i] > weight / 2:  # the nearer edge of the bucket
                    start[i] = (bucket + 1) << shift
                open_nodes.discard(i)
    return start


def grow_tree(table: DataFrame, n_dimensions: int, room: list[float]) -> DataFrame:
    """Split level by level and return the points with their ``shard``; each shard gets its
    share of ``room``. Each level's points are stored, and the driver holds one node per
    shard at most."""
    table, nodes = table.withColumn("__node", F.lit(0)), [Node(0, room)]
    _measure(table, nodes, n_dimensions)
    tolerance = TOLERANCE * nodes[0].weight / len(room)
    width = [(h - low) or 1.0 for low, h in zip(nodes[0].low, nodes[0].high)]
    while not all(n.is_leaf for n in nodes):
        placed = _with_place(table, nodes, width)
        cuts = _medians(placed, nodes, tolerance)
        grown, left_child = [], []
        for node in nodes:
            left_child.append(len(grown))
            left, right = node.halves()
            grown += (
                [Node(node.first, node.room)]
                if node.is_leaf
                else [Node(node.first, left), Node(node.first + len(left), right)]
            )
        right = ~_by_node([n.is_leaf for n in nodes], "boolean") & (F.col("__place") >= _by_node(cuts, "bigint"))
        table = store(
            placed.withColumn("__node", _by_node(left_child, "int") + right.cast("int")).drop("__place"),
            "sharding",
        )
        nodes = grown
        _measure(table, nodes, n_dimensions)
    return table.withColumn("shard", _by_node([n.first for n in nodes], "int"))


def number_rows(table: DataFrame, group: str, order: str, rows: int, groups: int) -> DataFrame:
    """Add ``slot``: 0, 1, 2 ... within each ``group``. Rows are numbered in blocks of
    their id's hash, so a large group is spread over many tasks."""
    blocks = max(1, math.ceil(rows / groups / ROWS_PER_BLOCK))
    blocked = table.withColumn("__block", F.pmod(F.xxhash64(order), F.lit(blocks)))
    earlier = Window.partitionBy(group).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        blocked.groupBy(group, "__block").agg(F.count(F.lit(1)).alias("__n"))
        .select(group, "__block", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    )
    inside = F.row_number().over(Window.partitionBy(group, "__block").orderBy(order)) - 1
    return (
        blocked.withColumn("__inside", inside)
        .join(offsets, [group, "__block"])
        .withColumn("slot", (F.col("__inside") + F.col("__before")).cast("long"))
        .drop("__inside", "__before", "__block")
    )


def shard_documents(
    docs: DataFrame,
    dimensions: list[str],
    shards: int = DEFAULT_SHARDS,
    target_bytes: int | None = None,
    id_column: str = "doc_id",
) -> DataFrame:
    """Shard and slot of every document: ``doc_id, size, text_crc32, shard, slot``.

    With ``target_bytes`` the number of shards follows from the corpus size.
    """
    if target_bytes:
        total = docs.agg(F.sum(document_size(F.col("text")))).first()[0] or 0
        shards = max(1, math.ceil(total / target_bytes))
    rows = narrow_rows(docs, dimensions, id_column)
    fixed, points, room = split_heavy(rows, len(dimensions), shards)
    placed = grow_tree(points, len(dimensions), room).select("__id", "__size", "__crc", "shard").unionByName(fixed)
    return number_rows(placed, "shard", "__id", rows.count(), shards).select(
        F.col("__id").alias("doc_id"), F.col("__size").alias("size"),
        F.col("__crc").alias("text_crc32"), "shard", "slot",
    )


def into_shards(docs: DataFrame, dimensions: list[str], **options) -> DataFrame:
    """The rows of ``docs`` with their ``shard`` and ``slot``. Rows are told apart by a
    stored number, so repeated documents each get a slot of their own."""
    rows = store(docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("__row"), F.monotonically_increasing_id().alias("__key")), "sharding")
    flat = rows.select("__key", "__row.text", *[F.col(f"__row.{c}").alias(c) for c in dimensions])
    placed = shard_documents(flat, dimensions, id_column="__key", **options).select(F.col("doc_id").alias("__key"), "shard", "slot")
    kept = [F.col(f"__row.{c}").alias(c) for c in docs.columns if c not in ("shard", "slot")]
    return rows.join(placed, "__key").select(*kept, "shard", "slot")


def shards_by_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes, clustered by source, language
    and length."""
    docs = read_table(spark, tables_dir, "documents")
    return shard_documents(docs, ["source", "lang", "n_chars"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
