"""Finding benchmark passages in a corpus with a positional inverted index.

The index holds a row per segment of the corpus (about ``SEGMENT_BYTES`` of text, and
never less than a document): for every term of the segment the list of its positions.
Segments are made and searched independently, so no term, however common, gathers in
one place.

A phrase is found by intersecting the position lists of its terms, each shifted back by
the term's place in the phrase, from the rarest term to the most common. With a ``slop``
a term may lie up to that many words from its place, which finds near matches. Phrases
are windows of ``window`` words of the items; a shorter item is one phrase. Large item
sets are searched in blocks of ``BLOCK_WORDS`` words, so what tasks hold is bounded.

Words are runs of digits, ASCII letters (case is ignored) and all non-ASCII characters.

Defined results for odd rows: a null text or item has no words and never matches; items
with the same id count as one; an item with a null id marks words as hit but is not
listed; repeated documents each get their own result; an empty table gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.tables import SMALL_ROW_GROUPS, read_table, temporary_folder, with_row_keys, without
from keyflow.session import run_folder

DEFAULT_WINDOW = 10
SEGMENT_BYTES = 1 << 20
BLOCK_WORDS = 1_000_000
DOCUMENT_GAP = 64  # unused positions between documents, so that no match spans two
MAX_SLOP = 31
CANDIDATES = 1 << 22  # places examined at a time

# Bytes of a word, lower-cased; all others become spaces.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)

INDEX_SCHEMA = (
    "segment long, doc_ids array<long>, doc_words array<int>, "
    "terms array<long>, ends array<int>, positions array<int>"
)
MATCH_SCHEMA = "segment long, ordinal int, item int, first int, last int"


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


def _term(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word)


def _invert(segment: int, ids: list, texts: list[list[bytes]]) -> dict:
    """One index row: terms in order, with their positions in order."""
    lengths = np.array([len(t) for t in texts], np.int64)
    starts = np.cumsum(lengths + DOCUMENT_GAP) - lengths - DOCUMENT_GAP
    encoded = pa.array([w for t in texts for w in t], pa.binary()).dictionary_encode()
    hashes = np.fromiter(map(_term, encoded.dictionary.to_pylist()), np.uint64, len(encoded.dictionary)).view(np.int64)
    by_hash = np.argsort(hashes)
    rank = np.empty(len(hashes), np.int32)
    rank[by_hash] = np.arange(len(hashes))
    codes = rank[encoded.indices.to_numpy()]
    at = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(len(codes))
    return {
        "segment": segment,
        "doc_ids": ids,
        "doc_words": lengths.astype(np.int32),
        "terms": hashes[by_hash],
        "ends": np.cumsum(np.bincount(codes, minlength=len(hashes))).astype(np.int32),
        "positions": at[np.argsort(codes, kind="stable")].astype(np.int32),
    }


def build_index(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write the positional index of ``docs`` (``doc_id``, ``text``) to ``path``, by default
    a new folder on shared storage. Small row groups bound what a reader holds at once."""
    schema = pa.schema(
        [("segment", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("doc_words", pa.list_(pa.int32())),
         ("terms", pa.list_(pa.int64())), ("ends", pa.list_(pa.int32())), ("positions", pa.list_(pa.int32()))]
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << 32
        ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = words(text.as_py())
                ids.append(doc_id)
                texts.append(found)
                size += sum(map(len, found)) + len(found) + DOCUMENT_GAP
                if size >= SEGMENT_BYTES:
                    yield pa.RecordBatch.from_pylist([_invert(segment, ids, texts)], schema)
                    segment, ids, texts, size = segment + 1, [], [], 0
        if ids:
            yield pa.RecordBatch.from_pylist([_invert(segment, ids, texts)], schema)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    path = path or run_folder(docs.sparkSession, "decontamination")
    rows.mapInArrow(scan, INDEX_SCHEMA).write.options(**SMALL_ROW_GROUPS).parquet(f"{path}/index")
    return docs.sparkSession.read.parquet(f"{path}/index")


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Index rows as numpy arrays."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield {
                name: column[i].as_py() if name == "segment" else column[i].values.to_numpy(zero_copy_only=False)
                for name, column in zip(batch.schema.names, batch.columns)
            }


def term_counts(index: DataFrame, terms: np.ndarray) -> dict[int, int]:
    """How often each of the given terms occurs in the whole corpus."""
    wanted = index.sparkSession.sparkContext.broadcast(np.unique(terms))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted.value), np.int64)
        for s in _segments(batches):
            counts = np.diff(s["ends"], prepend=0)
            _, here, there = np.intersect1d(s["terms"], wanted.value, assume_unique=True, return_indices=True)
            total[there] += counts[here]
        seen = total.nonzero()[0]
        yield pa.RecordBatch.from_arrays([pa.array(wanted.value[seen]), pa.array(total[seen])], ["term", "n"])

    counts = index.select("terms", "ends").mapInArrow(scan, "term long, n long").groupBy("term").agg(F.sum("n"))
    return dict(map(tuple, counts.collect()))


class Phrases:
    """Windows of item words as arrays: row i has ``length[i]`` terms with their places
    in the window, ordered from the rarest, and belongs to item number ``item[i]``."""

    def __init__(self, items: list[list[bytes]], first_item: int, window: int):
        self.length, self.item, rows = [], [], []
        for number, item_words in enumerate(items, first_item):
            terms = [_term(w) for w in item_words]
            for at in range(max(1, len(terms) - window + 1) if terms else 0):
                part = terms[at : at + window]
                rows.append(part + [0] * (window - len(part)))
                self.length.append(len(part))
                self.item.append(number)
        self.length, self.item = np.array(self.length, np.int32), np.array(self.item, np.int32)
        self.terms = np.array(rows, np.uint64).reshape(-1, window).view(np.int64)
        self.places = np.tile(np.arange(window), (len(rows), 1))

    def order_by_rarity(self, counts: dict[int, int]) -> None:
        """Sort each row's terms from rare to common; drop windows with an absent term."""
        unique, where = np.unique(self.terms, return_inverse=True)
        count = np.array([counts.get(t, 0) for t in unique.tolist()], np.int64)[where].reshape(self.terms.shape)
        count[self.places >= self.length[:, None]] = np.iinfo(np.int64).max  # padding comes last
        present = (count > 0).all(axis=1)
        order = np.argsort(count, axis=1, kind="stable")
        self.terms = np.take_along_axis(self.terms, order, axis=1)[present]
        self.places = np.take_along_axis(self.places, order, axis=1)[present]
        self.length, self.item = self.length[present], self.item[present]


def _intersect(s: dict, phrases: Phrases, slop: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Matches in one segment: (phrase, first position, last position)."""
    terms, ends, positions = s["terms"], s["ends"].astype(np.int64), s["positions"].astype(np.int64)
    if not len(terms) or not len(phrases.length):
        return
    used = np.arange(phrases.terms.shape[1]) < phrases.length[:, None]
    lists = np.minimum(np.searchsorted(terms, phrases.terms), len(terms) - 1)
    alive = ((terms[lists] == phrases.terms) | ~used).all(axis=1).nonzero()[0]
    begins = np.concatenate([[0], ends[:-1]])
    # Positions of all lists in one sorted array: list number, then position.
    span = int(positions.max()) + 2 * DOCUMENT_GAP + phrases.terms.shape[1]
    keys = np.repeat(np.arange(len(terms)), ends - begins) * span + positions
    sizes = (ends - begins)[lists[alive, 0]]
    groups = np.split(alive, np.searchsorted(np.cumsum(sizes), np.arange(CANDIDATES, sizes.sum(), CANDIDATES)))
    for group in groups:
        size = (ends - begins)[lists[group, 0]]
        phrase = np.repeat(group, size)
        offset = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        anchor = positions[np.repeat(begins[lists[group, 0]], size) + offset]
        start = anchor - phrases.places[phrase, 0]
        low, high = anchor, anchor
        for j in range(1, phrases.terms.shape[1]):
            needed = phrases.length[phrase] > j
            expected = start + phrases.places[phrase, j]
            base = lists[phrase, j].astype(np.int64) * span
            at = np.searchsorted(keys, base + np.maximum(expected - slop, 0))
            found = keys[np.minimum(at, len(keys) - 1)] - base
            fits = (at < len(keys)) & (found >= 0) & (found <= expected + slop) & (found >= expected - slop)
            low = np.where(needed, np.minimum(low, found), low)
            high = np.where(needed, np.maximum(high, found), high)
            keep = fits | ~needed
            phrase, start, low, high = phrase[keep], start[keep], low[keep], high[keep]
        yield phrase, low, high


def _runs(item: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or touching matches of the same item."""
    order = np.lexsort((last, first, item))
    item, first, last = item[order], first[order], last[order]
    new = np.ones(len(item), bool)
    # The furthest end so far, restarting with every item.
    reach = np.maximum.accumulate(last + item.astype(np.int64) * (1 << 32)) - item.astype(np.int64) * (1 << 32)
    new[1:] = (item[1:] != item[:-1]) | (first[1:] > reach[:-1] + 1)
    heads = new.nonzero()[0]
    return item[heads], first[heads], np.maximum.reduceat(last, heads) if len(heads) else last


def find_phrases(index: DataFrame, phrases: Phrases, slop: int = 0) -> DataFrame:
    """Passages of the corpus that windows of an item cover: ``segment, ordinal`` (of the
    document in it), ``item`` number, ``first`` and ``last`` word in the document."""
    if not 0 <= slop <= MAX_SLOP:
        raise ValueError(f"slop must lie between 0 and {MAX_SLOP}")
    phrases.order_by_rarity(term_counts(index, phrases.terms))
    shared = index.sparkSession.sparkContext.broadcast(phrases)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for s in _segments(batches):
            found = list(_intersect(s, shared.value, slop))
            if not found:
                continue
            phrase, first, last = map(np.concatenate, zip(*found))
            item, first, last = _runs(shared.value.item[phrase], first, last)
            lengths = s["doc_words"].astype(np.int64)
            starts = np.cumsum(lengths + DOCUMENT_GAP) - lengths - DOCUMENT_GAP
            ordinal = np.searchsorted(starts, first, side="right") - 1
            segment = np.full(len(item), s["segment"], np.int64)
            columns = [segment, ordinal.astype(np.int32), item.astype(np.int32),
                       (first - starts[ordinal]).astype(np.int32), (last - starts[ordinal]).astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["segment", "ordinal", "item", "first", "last"])

    return index.mapInArrow(scan, MATCH_SCHEMA)


def find_items(
    index: DataFrame, items: DataFrame, window: int = DEFAULT_WINDOW, slop: int = 0
) -> DataFrame:
    """Passages that windows of the items (``item_id``, ``text``) cover, for all items:
    ``segment, ordinal, item_id, first, last``."""
    spark = index.sparkSession
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / 4 / BLOCK_WORDS))
    matches = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text").collect()
        names = spark.createDataFrame(
            [(i, None if r[0] is None else str(r[0])) for i, r in enumerate(rows)], "item int, item_id string"
        )
        found = find_phrases(index, Phrases([words(r[1]) for r in rows], 0, window), slop)
        named = found.join(F.broadcast(names), "item").select("segment", "ordinal", "item_id", "first", "last")
        matches = named if matches is None else matches.union(named)
    return matches


def contamination(index: DataFrame, items: DataFrame, window: int = DEFAULT_WINDOW, slop: int = 0) -> DataFrame:
    """Per indexed document its words, the words that item windows cover, and the items
    found: ``doc_id, n_words, n_hit, item_ids``."""
    documents = index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "doc_words")).alias("ordinal", "doc"))
    found = (
        find_items(index, items, window, slop)
        .groupBy("segment", "ordinal")
        .agg(
            F.array_sort(F.collect_set("item_id")).alias("item_ids"),
            F.array_sort(F.collect_set(F.struct("first", "last"))).alias("runs"),
        )
    )
    start = F.struct(F.lit(0).alias("hit"), F.lit(-1).alias("reach"))
    hit = F.aggregate(
        "runs",
        start,
        lambda seen, run: F.struct(
            (seen["hit"] + F.greatest(run["last"] - F.greatest(run["first"] - 1, seen["reach"]), F.lit(0))).alias("hit"),
            F.greatest(run["last"], seen["reach"]).alias("reach"),
        ),
        lambda seen: seen["hit"],
    )
    return documents.join(found, ["segment", "ordinal"], "left").select(
        F.col("doc.doc_ids").alias("doc_id"),
        F.col("doc.doc_words").cast("long").alias("n_words"),
        F.coalesce(hit, F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` in which no window of an item occurs. The index goes once the
    keys of the others are stored."""
    rows = with_row_keys(docs, "decontamination")
    with temporary_folder(docs.sparkSession, "decontamination") as path:
        index = build_index(rows.select(F.col("__key").alias("doc_id"), "text"), path)
        rejected = contamination(index, items, **options).where("n_hit > 0")
        return without(rows, rejected.withColumnRenamed("doc_id", "__key"), "decontamination")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in every document."""
    found = contamination(build_index(read_table(spark, tables_dir, "documents")), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
