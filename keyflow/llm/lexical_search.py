"""Ranked full-text search with range-maximum tables over posting lists.

The index holds a row per segment of the corpus (``SEGMENT_DOCUMENTS`` documents or
``SEGMENT_TERMS`` terms, and never less than a document): for every term the documents
that hold it and how often. Segments are made and searched independently, so no term,
however common, gathers in one place.

A document's score is the sum of its terms' impacts, which grow with a term's rarity and
its number in the document, and shrink with the document's length. A search of a segment
starts with all its documents as one interval. Each posting list has a sparse table that
gives the largest impact within any interval; summed over the query's terms these
maxima bound the score of every document inside. The intervals of highest bound are
taken first and split at the document with the largest single impact, which is scored.
The search ends when no interval can hold a document among the best any more, so the
result is exact.

Terms are runs of ASCII letters (case is ignored), digits and all non-ASCII characters.
Large query sets are searched in blocks of ``BLOCK_TERMS`` terms.

Defined results for odd rows: a null text has no terms, and a document without terms is
never found nor counted; items with the same id count as one item with all their terms,
those without an id likewise; repeated documents each get a place of their own; equal
scores are ordered by id, null first; other columns are ignored; an empty table, or a
query without terms, gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.blocks import best_answers, query_blocks
from keyflow.llm.tables import SMALL_ROW_GROUPS, read_table, store, temporary_folder
from keyflow.session import run_folder

DEFAULT_RESULTS = 50
SEGMENT_DOCUMENTS = 4096
SEGMENT_TERMS = 1 << 21
BLOCK_TERMS = 200_000
INTERVALS = 256  # looked at together
PLACE_TABLE = 1 << 24  # entries of a query's table from document to place in its lists

# Bytes of a term, lower-cased; all others become spaces.
TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)

INDEX_SCHEMA = (
    "segment long, doc_ids array<long>, doc_terms array<int>, "
    "terms array<long>, ends array<int>, places array<int>, counts array<int>"
)


def terms_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(TERM_BYTES).split()


def term_number(term: bytes) -> int:
    """The 64-bit hash that stands for a term in the index."""
    n = xxhash.xxh3_64_intdigest(term)
    return n - (1 << 64) if n >> 63 else n


# --- index --------------------------------------------------------------------------


def _segment_row(segment: int, ids: list, texts: list[list[bytes]]) -> dict:
    lengths = np.array([len(t) for t in texts], np.int64)
    encoded = pa.array([w for t in texts for w in t], pa.binary()).dictionary_encode()
    numbers = np.fromiter(map(term_number, encoded.dictionary.to_pylist()), np.int64, len(encoded.dictionary))
    order = np.argsort(numbers)
    rank = np.empty(len(numbers), np.int64)
    rank[order] = np.arange(len(numbers))
    documents = np.repeat(np.arange(len(ids)), lengths)
    postings, counts = np.unique(rank[encoded.indices.to_numpy()] * len(ids) + documents, return_counts=True)
    return {
        "segment": segment,
        "doc_ids": ids,
        "doc_terms": lengths.astype(np.int32),
        "terms": numbers[order],
        "ends": np.searchsorted(postings, np.arange(1, len(numbers) + 1) * len(ids)).astype(np.int32),
        "places": (postings % len(ids)).astype(np.int32),
        "counts": counts.astype(np.int32),
    }


def build_index(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write the posting lists of ``docs`` (``doc_id``, ``text``) to ``path``, by default a
    new folder on shared storage."""
    schema = pa.schema(
        [("segment", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("doc_terms", pa.list_(pa.int32())),
         ("terms", pa.list_(pa.int64())), ("ends", pa.list_(pa.int32())), ("places", pa.list_(pa.int32())),
         ("counts", pa.list_(pa.int32()))]
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << 32
        ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = terms_of(text.as_py())
                if not found:
                    continue
                ids.append(doc_id)
                texts.append(found)
                size += len(found)
                if size >= SEGMENT_TERMS or len(ids) >= SEGMENT_DOCUMENTS:
                    yield pa.RecordBatch.from_pylist([_segment_row(segment, ids, texts)], schema)
                    segment, ids, texts, size = segment + 1, [], [], 0
        if ids:
            yield pa.RecordBatch.from_pylist([_segment_row(segment, ids, texts)], schema)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary"))
    path = path or run_folder(docs.sparkSession, "lexical_search")
    rows.mapInArrow(scan, INDEX_SCHEMA).write.options(**SMALL_ROW_GROUPS).parquet(path)
    return docs.sparkSession.read.schema(INDEX_SCHEMA).parquet(path)


def _values(column: pa.Array, row: int) -> np.ndarray:
    return column[row].values.to_numpy()


def document_frequencies(index: DataFrame, terms: np.ndarray) -> DataFrame:
    """``term, df`` of those of the sorted ``terms`` that occur. Every segment counts its own."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                known, ends = _values(batch.column(0), row), _values(batch.column(1), row)
                found = np.isin(known, terms, assume_unique=True)
                sizes = np.diff(ends, prepend=0)[found].astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(known[found]), pa.array(sizes)], ["term", "n"])

    counts = index.select("terms", "ends").mapInArrow(scan, "term long, n long")
    return counts.groupBy("term").agg(F.sum("n").alias("df"))


# --- search ---------------------------------------------------------------------------


class Segment:
    """The posting lists of some terms over one segment, ready for searches."""

    def __init__(self, ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, places: np.ndarray, impacts: np.ndarray):
        """List i holds the documents ``places[starts[i]:ends[i]]``, in order, with their
        ``impacts``. ``ids`` orders documents of equal score."""
        self.ids, self.starts, self.ends = ids, starts, ends
        self.places, self.impacts = np.append(places, 0), np.append(impacts, 0)
        # best[j][i] is the place of the largest impact among the 2**j ones from i on.
        best = [np.arange(len(self.impacts), dtype=np.int32)]
        for j in range(int((ends - starts).max(initial=1)).bit_length() - 1):
            left, right = best[-1], best[-1][1 << j :]
            level = left.copy()
            level[: len(right)] = np.where(self.impacts[left[: len(right)]] >= self.impacts[right], left[: len(right)], right)
            best.append(level)
        self.best = np.stack(best)
        self.log = np.frexp(np.arange(len(ids) + 1))[1] - 1
        self.log[0] = 0

    def _place_in_lists(self, lists: np.ndarray):
        """A function that gives, per list and document, the place of the list's first
        posting that is not before the document."""
        n = len(self.ids)
        if len(lists) * (n + 1) > PLACE_TABLE:
            # Very long queries: look the places up instead of holding them all.
            kept = np.concatenate([np.arange(self.starts[i], self.ends[i]) for i in lists])
            sizes = self.ends[lists] - self.starts[lists]
            keys = np.repeat(np.arange(len(lists)), sizes) * (n + 1) + self.places[kept]
            shift = self.starts[lists] - (np.cumsum(sizes) - sizes)
            row = np.arange(len(lists))[:, None] * (n + 1)
            return lambda documents: np.searchsorted(keys, row + documents) + shift[:, None]
        table = np.zeros((len(lists), n + 1), np.int32)
        for row, i in zip(table, lists):
            row[self.places[self.starts[i] : self.ends[i]] + 1] = 1
        table[:, 0] = self.starts[lists]
        np.cumsum(table, axis=1, out=table)
        return lambda documents: table[:, documents]

    def search(self, lists: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` documents of highest summed impact over the lists, and their scores."""
        place = self._place_in_lists(lists)

        def bound(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """An upper bound of the scores in each interval, and where to split it."""
            first, end = place(low), place(high)
            level = self.log[end - first]
            left, right = self.best[level, first], self.best[level, end - (1 << level)]
            top = np.where(self.impacts[left] >= self.impacts[right], left, right)
            largest = np.where(end > first, self.impacts[top], -1)
            lead = largest.argmax(axis=0)
            split = self.places[top[lead, np.arange(len(low))]]
            return np.maximum(largest, 0).sum(axis=0), split

        def score(documents: np.ndarray) -> np.ndarray:
            first = place(documents)
            return np.where(place(documents + 1) > first, self.impacts[first], 0).sum(axis=0)

        low, high = np.zeros(1, np.int64), np.full(1, len(self.ids))
        limit, split = bound(low, high)
        found, scores, needed = np.zeros(0, np.int64), np.zeros(0, np.int64), 1
        while len(low):
            taken = np.zeros(len(low), bool)
            taken[np.argpartition(-limit, INTERVALS)[:INTERVALS] if len(low) > INTERVALS else slice(None)] = True
            at = split[taken].astype(np.int64)
            found, scores = np.append(found, at), np.append(scores, score(at))
            first = np.lexsort((self.ids[found], -scores))[:k]
            found, scores = found[first], scores[first]
            if len(found) == k:
                needed = max(1, int(scores[-1]))
            parts_low, parts_high = np.append(low[taken], at + 1), np.append(at, high[taken])
            real = parts_low < parts_high
            parts_low, parts_high = parts_low[real], parts_high[real]
            parts_limit, parts_split = bound(parts_low, parts_high)
            limit, split = np.append(limit[~taken], parts_limit), np.append(split[~taken], parts_split)
            low, high = np.append(low[~taken], parts_low), np.append(high[~taken], parts_high)
            # An equal bound may still hide an equal score of smaller id.
            alive = limit >= needed
            low, high, limit, split = low[alive], high[alive], limit[alive], split[alive]
        return found[scores > 0], scores[scores > 0]


@dataclass
class Weights:
    """What a block of queries needs to know about the whole index."""

    terms: np.ndarray  # sorted
    weights: np.ndarray  # of the terms
    documents: int
    occurrences: int


def segment_lists(batch: pa.RecordBatch, row: int, known: Weights) -> Segment:
    """An index row as posting lists, list i being that of ``known.terms[i]``."""
    ids = pc.fill_null(batch.column("doc_ids")[row].values, np.iinfo(np.int64).min).to_numpy()
    sizes, terms, ends, places, counts = (
        _values(batch.column(c), row).astype(np.int64) for c in ("doc_terms", "terms", "ends", "places", "counts")
    )
    held, lengths = np.isin(terms, known.terms, assume_unique=True), np.diff(ends, prepend=0)
    kept = np.repeat(held, lengths)
    number, lengths, places, counts = np.searchsorted(known.terms, terms[held]), lengths[held], places[kept], counts[kept]
    norm = 50 + 50 * sizes * known.documents // known.occurrences
    impacts = np.repeat(known.weights[number], lengths) * (1_000_000_000 * counts // (1000 * counts + 20 * norm[places]))
    starts, stops = np.zeros(len(known.terms), np.int64), np.zeros(len(known.terms), np.int64)
    stops[number] = np.cumsum(lengths)
    starts[number] = stops[number] - lengths
    return Segment(ids, starts, stops, places, impacts)


def search_segments(index: DataFrame, queries: list[np.ndarray], known: Weights, k: int) -> DataFrame:
    """The best documents of every segment for every query, as ``query, doc_id, score``. A
    query is an array of places in ``known.terms``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                segment, doc_ids = segment_lists(batch, row, known), batch.column("doc_ids")[row].values
                for i, query in enumerate(queries):
                    lists = query[segment.ends[query] > segment.starts[query]]
                    if len(lists):
                        found, scores = segment.search(lists, k)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(found), i)), doc_ids.take(pa.array(found)), pa.array(scores)],
                            ["query", "doc_id", "score"],
                        )

    return index.mapInArrow(scan, "query long, doc_id long, score long")


def item_terms(items: DataFrame) -> DataFrame:
    """The distinct terms of every item, as ``item_id, terms``."""
    kind = items.schema["item_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [sorted({term_number(t) for t in terms_of(text.as_py())}) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(terms, pa.list_(pa.int64()))], ["item_id", "terms"])

    rows = items.select("item_id", F.col("text").cast("string").cast("binary"))
    each = rows.mapInArrow(scan, f"item_id {kind}, terms array<long>").select("item_id", F.explode("terms").alias("term"))
    return each.groupBy("item_id").agg(F.collect_set("term").alias("terms"))


def search(index: DataFrame, items: DataFrame, k: int = DEFAULT_RESULTS) -> DataFrame:
    """The ``k`` best documents of the index for every item (``item_id``, ``text``), as
    rows ``item_id, rank, doc_id, score``."""
    spark = index.sparkSession
    in_segment = F.aggregate("doc_terms", F.lit(0).cast("long"), lambda total, n: total + n)
    documents, occurrences = index.agg(F.sum(F.size("doc_ids")), F.sum(in_segment)).first()
    answers = f"{run_folder(spark, 'lexical_search')}/answers"
    schema = f"item_id {items.schema['item_id'].dataType.simpleString()}, doc_id long, score long"
    spark.createDataFrame([], schema).write.parquet(answers)
    queries = item_terms(items).withColumn("n", F.size("terms"))
    weight = F.floor(1000 * F.log(F.lit(2 * (documents or 0) + 2) / (2 * F.col("df") + 1)))
    for block in query_blocks(queries, "item_id", "n", BLOCK_TERMS, "lexical_search"):
        wanted = np.unique(np.concatenate([np.array(item["terms"], np.int64) for item in block]))
        rows = document_frequencies(index, wanted).select("term", weight).collect()
        terms, weights = np.array(sorted(map(tuple, rows)), np.int64).reshape(-1, 2).T.copy()
        places = [np.searchsorted(terms, np.intersect1d(item["terms"], terms)) for item in block]
        found = search_segments(index, places, Weights(terms, weights, documents, occurrences), k)
        names = spark.createDataFrame(
            [(i, item["item_id"]) for i, item in enumerate(block)], f"query long, {schema.split(',')[0]}"
        )
        found.join(F.broadcast(names), "query").select("item_id", "doc_id", "score").write.mode("append").parquet(answers)
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_first()]
    best = best_answers(spark.read.schema(schema).parquet(answers), "item_id", order, k)
    return best.select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")


def documents_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    with temporary_folder(spark, "lexical_search") as folder:
        index = build_index(read_table(spark, tables_dir, "documents"), f"{folder}/index")
        return store(search(index, read_table(spark, tables_dir, "benchmark")), "lexical_search")
