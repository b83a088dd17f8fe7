"""Approximate nearest neighbours with a permutation index.

Pivots are drawn from the vectors. Every vector is represented by its ``NEAREST_PIVOTS``
nearest pivots in order of distance, and posted under each of them with its place in that
order. Vectors that lie close together see the pivots in a similar order, so a query reads
the lists of its own nearest pivots and ranks vectors by the footrule distance of the two
orders: the sum of the differences in place, a missing pivot counting as the place after
the last. The first vectors of that ranking are then compared by their real distance.

The index holds a row per segment of about ``SEGMENT_NUMBERS`` vector components, with
the segment's inverted files. Segments are searched independently, and no pivot's list
gathers in one place. From each segment a fixed share of the vectors is compared, so the
recall does not fall as a corpus grows. Large query sets are searched in blocks.

The pivots are a sample of at most ``PIVOTS`` vectors; all vectors are indexed.

Defined results for odd rows: vectors that are null, zero or hold null, NaN or infinite
components take no part; nor do those whose length differs from the pivots', which have
the most common length (the larger if two are equally common); equal vectors are
neighbours at distance 0, and ties go to the smaller id; rows that share an id are not
each other's neighbours, and of a query's rows that share an id only one is asked; rows
without an id take no part; other columns are ignored; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.blocks import best_answers, query_blocks
from keyflow.llm.tables import SMALL_ROW_GROUPS, read_table, store, temporary_folder
from keyflow.session import run_folder

DEFAULT_NEIGHBOURS = 10
QUERY_STEP = 100  # every row whose id this divides is a query
PIVOTS = 256
NEAREST_PIVOTS = 64
COMPARED_SHARE = 0.2  # of a segment's vectors
COMPARED_AT_LEAST = 1000  # vectors of a segment
SEGMENT_NUMBERS = 1 << 20
BLOCK_NUMBERS = 1 << 20

INDEX_SCHEMA = "ids array<long>, vectors array<double>, ends array<int>, members array<int>, places array<int>"


def usable_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id, embedding`` (doubles) of all vectors that can be compared."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("embedding")).where(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    )


def choose_pivots(vectors: DataFrame, pivots: int = PIVOTS) -> np.ndarray:
    """At most ``pivots`` vectors of the most common length, drawn by a hash of the id."""
    length = F.size("embedding")
    common = vectors.groupBy(length.alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if common is None:
        return np.zeros((0, 0))
    drawn = vectors.where(length == common["length"]).orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots)
    return np.array([r["embedding"] for r in drawn.select("embedding").collect()])


def pivot_order(vectors: np.ndarray, pivots: np.ndarray, nearest: int = NEAREST_PIVOTS) -> np.ndarray:
    """The numbers of each vector's nearest pivots, nearest first. Vectors are brought to
    a common scale first, so that very large components do not overflow."""
    scale = max(np.abs(vectors).max(initial=0), np.abs(pivots).max(initial=0)) or 1.0
    vectors, pivots = vectors / scale, pivots / scale
    squares = (pivots**2).sum(axis=1) - 2 * vectors @ pivots.T
    return np.argsort(squares, axis=1, kind="stable")[:, :nearest]


def _segment_row(ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray) -> dict:
    by_id = np.argsort(ids, kind="stable")
    ids, vectors = ids[by_id], vectors[by_id]
    order = pivot_order(vectors, pivots)
    by_pivot = np.argsort(order, axis=None, kind="stable")
    return {
        "ids": ids,
        "vectors": vectors.ravel(),
        "ends": np.cumsum(np.bincount(order.ravel(), minlength=len(pivots))).astype(np.int32),
        "members": (by_pivot // order.shape[1]).astype(np.int32),
        "places": (by_pivot % order.shape[1]).astype(np.int32),
    }


def build_index(vectors: DataFrame, pivots: np.ndarray, path: str | None = None) -> DataFrame:
    """Write the inverted files of all ``vectors`` (``vec_id``, ``embedding``) to ``path``, by
    default a new folder on shared storage."""
    schema = pa.schema(
        [("ids", pa.list_(pa.int64())), ("vectors", pa.list_(pa.float64())), ("ends", pa.list_(pa.int32())),
         ("members", pa.list_(pa.int32())), ("places", pa.list_(pa.int32()))]
    )
    size = pivots.shape[1]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, parts, rows = [], [], max(1, SEGMENT_NUMBERS // max(1, size))

        def segment() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([_segment_row(np.array(ids), np.concatenate(parts), pivots)], schema)

        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                ids += part.column(0).to_pylist()
                parts.append(part.column(1).flatten().to_numpy().reshape(-1, size))
                if len(ids) >= rows:
                    yield segment()
                    ids, parts = [], []
        if ids:
            yield segment()

    path = path or run_folder(vectors.sparkSession, "nearest_vectors")
    same_length = vectors.where(F.size("embedding") == size)
    same_length.mapInArrow(scan, INDEX_SCHEMA).write.options(**SMALL_ROW_GROUPS).parquet(path)
    return vectors.sparkSession.read.schema(INDEX_SCHEMA).parquet(path)


def footrule_gains(nearest: int) -> np.ndarray:
    """By how much a pivot shared at places i and j lowers the footrule distance, against
    one that both vectors miss in each other's order."""
    place = np.arange(nearest)
    return ((nearest - place)[:, None] + (nearest - place) - np.abs(place[:, None] - place)).astype(np.int32)


def search_segments(index: DataFrame, ids: np.ndarray, queries: np.ndarray, pivots: np.ndarray, k: int) -> DataFrame:
    """The ``k`` nearest vectors found in every segment, as ``query_id, vec_id, score``."""
    orders = pivot_order(queries, pivots)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = footrule_gains(orders.shape[1])
        for batch in batches:
            for row in range(batch.num_rows):
                own, vectors, ends, members, places = (c[row].values.to_numpy() for c in batch.columns)
                vectors = vectors.reshape(len(own), -1)
                compared = max(COMPARED_AT_LEAST, int(COMPARED_SHARE * len(own)))
                starts = np.append(0, ends)
                answers = []
                for query_id, query, order in zip(ids, queries, orders):
                    near = np.zeros(len(own), np.int32)
                    for gain, pivot in zip(gains, order):
                        posted = slice(starts[pivot], ends[pivot])
                        near[members[posted]] += gain[places[posted]]
                    others = np.flatnonzero(own != query_id)
                    # Of equally near vectors, such as copies, those of smaller id come first.
                    far = others - near[others].astype(np.int64) * len(own)
                    chosen = others[np.argpartition(far, compared)[:compared]] if len(others) > compared else others
                    distance = np.sqrt(((vectors[chosen] - query) ** 2).sum(axis=1))
                    best = np.lexsort((own[chosen], distance))[:k]
                    answers.append((np.full(len(best), query_id), own[chosen[best]], distance[best]))
                columns = [pa.array(np.concatenate(c)) for c in zip(*answers)]
                yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

    return index.mapInArrow(scan, "query_id long, vec_id long, score double")


def search(index: DataFrame, queries: DataFrame, pivots: np.ndarray, k: int = DEFAULT_NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest vectors found for every query (``vec_id``, ``embedding``), as rows
    ``query_id, rank, vec_id, score``; the score is the Euclidean distance."""
    spark, schema = index.sparkSession, "query_id long, vec_id long, score double"
    answers = f"{run_folder(spark, 'nearest_vectors')}/answers"
    spark.createDataFrame([], schema).write.parquet(answers)
    asked = queries.where(F.size("embedding") == pivots.shape[1]).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    sized = asked.withColumn("n", F.size("embedding"))
    for block in query_blocks(sized, "vec_id", "n", BLOCK_NUMBERS, "nearest_vectors"):
        ids, vectors = np.array([r["vec_id"] for r in block]), np.array([r["embedding"] for r in block])
        search_segments(index, ids, vectors, pivots, k).write.mode("append").parquet(answers)
    best = best_answers(spark.read.schema(schema).parquet(answers), "query_id", [F.col("score"), F.col("vec_id")], k)
    return best.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def nearest_vectors(rows: DataFrame, step: int = QUERY_STEP, k: int = DEFAULT_NEIGHBOURS) -> DataFrame:
    """The nearest vectors of every row whose id is divisible by ``step``."""
    spark = rows.sparkSession
    with temporary_folder(spark, "nearest_vectors") as folder:
        vectors = usable_vectors(rows)
        pivots = choose_pivots(vectors)
        index = build_index(vectors, pivots, f"{folder}/index")
        return store(search(index, vectors.where(F.col("vec_id") % step == 0), pivots, k), "nearest_vectors")


def neighbours_by_pivots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_vectors(read_table(spark, tables_dir, "embeddings"))
