"""Near-duplicate documents by SimHash fingerprints and an index of their bytes.

A fingerprint has 64 bits; a bit is set if more than half of the text's word shingles
have it set in their XXH64 hash. Two fingerprints link if they differ in at most
``max_bits`` bits, so they share at least 8 - max_bits of their 8 positional bytes.

The index posts every distinct fingerprint under combinations of positional bytes: the
8 positions form ``max_bits + 2`` groups, and one list stands for two whole groups. A
linked pair leaves at least two groups untouched, so it meets in at least one list. For
each pair that meets, the shared positional bytes are counted, pairs below the
guaranteed minimum go, and the rest are verified bit by bit.

A list of many fingerprints (thousands of edited copies) would give a square number of
pairs. Such a list is linked through hubs instead: every member is filed under itself
and under each value that one flipped bit makes of it. Two members at most two bits
apart share a hub, and all members of a hub are at most two bits apart, so linking each
to the hub's smallest member keeps exactly the same groups.

Defined results for odd rows: null, empty and blank texts have fingerprint 0 and link
like any other; fewer words than a shingle form one shingle; repeated ids get the same
group; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyflow.llm.components import connected_components
from keyflow.llm.tables import read_table, store, with_row_keys, without

DEFAULT_SHINGLE_WORDS = 3
DEFAULT_MAX_BITS = 2
HASH_SEED = 42
# Above this many members a list makes more pairs than hub entries.
PAIRWISE_MEMBERS = 64
CHUNK = 1 << 15  # shingles counted at a time, bounding memory for very long texts


def fingerprint(text: str | None, shingle_words: int = DEFAULT_SHINGLE_WORDS) -> int:
    """The SimHash of one text as a signed 64-bit number."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(lengths)
    starts = ends - lengths
    width = min(shingle_words, len(words))
    first, last = starts[: len(words) - width + 1].tolist(), (ends[width - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(first), CHUNK):
        spans = zip(first[at : at + CHUNK], last[at : at + CHUNK])
        hashes = np.array([digest(line[a:b], HASH_SEED) for a, b in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(set_bits * 2 > len(first), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = DEFAULT_SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fp`` for every row. The id is a number, or a struct that orders the rows."""
    kind = docs.schema["doc_id"].dataType
    kind = kind.simpleString() if isinstance(kind, StructType) else "long"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast(kind), F.col("text").cast("string")).mapInArrow(
        scan, f"doc_id {kind}, fp long"
    )


def _byte_groups(max_bits: int) -> list[int]:
    """Masks that split the 8 positional bytes into max_bits + 2 groups."""
    n = max_bits + 2
    return [sum(255 << (8 * p) for p in range(8) if p * n // 8 == g) for g in range(n)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def postings(prints: DataFrame, max_bits: int) -> DataFrame:
    """The index: ``list, key, fp``, a row per distinct fingerprint and byte combination."""
    masks = [_signed(a | b) for a, b in combinations(_byte_groups(max_bits), 2)]
    lists = F.array(*[
        F.struct(F.lit(i).alias("list"), F.col("fp").bitwiseAND(F.lit(m)).alias("key"))
        for i, m in enumerate(masks)
    ])
    return prints.select("fp", F.inline(lists))


def shared_bytes(difference: Column) -> Column:
    """How many of 8 positional bytes are equal, from the exclusive or of two prints."""
    equal = [(F.shiftright(difference, 8 * p).bitwiseAND(F.lit(255)) == 0).cast("int") for p in range(8)]
    return sum(equal[1:], equal[0])


def _hubs(max_bits: int) -> Column:
    """The hubs ``bit, hub`` of ``fp``: prints meet in one if they are at most
    ``max_bits`` apart, and all that meet in one are."""
    if max_bits == 2:  # itself and every print one bit away
        hubs = [(0, F.col("fp"))] + [(0, F.col("fp").bitwiseXOR(F.lit(_signed(1 << b)))) for b in range(64)]
    else:  # itself with one bit cleared, kept apart by bit
        hubs = [(b, F.col("fp").bitwiseAND(F.lit(~_signed(1 << b)))) for b in range(64)]
    return F.array(*[F.struct(F.lit(b).alias("bit"), hub.alias("hub")) for b, hub in hubs])


def links(prints: DataFrame, max_bits: int = DEFAULT_MAX_BITS) -> DataFrame:
    """Edges ``a, b`` between distinct fingerprints that connect exactly those groups
    that all pairs at most ``max_bits`` bits apart connect. ``prints``: distinct ``fp``."""
    if max_bits not in (1, 2):
        raise ValueError("prints link at one or two differing bits")
    index = postings(prints, max_bits)
    sizes = index.groupBy("list", "key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    met = store(index.join(sizes, ["list", "key"]), "simhash")

    short = met.where(F.col("members") <= PAIRWISE_MEMBERS)
    pairs = short.select("list", "key", F.col("fp").alias("a")).join(
        short.select("list", "key", F.col("fp").alias("b")), ["list", "key"]
    ).where("a < b")
    difference = F.col("a").bitwiseXOR(F.col("b"))
    pairs = pairs.where(shared_bytes(difference) >= 8 - max_bits)

    long_lists = met.where(F.col("members") > PAIRWISE_MEMBERS)
    filed = long_lists.select("fp").distinct().select("fp", F.inline(_hubs(max_bits)))
    smallest = filed.groupBy("bit", "hub").agg(F.min("fp").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    through_hubs = filed.join(smallest, ["bit", "hub"]).select(F.col("fp").alias("a"), "b")

    return (
        pairs.select("a", "b").union(through_hubs)
        .where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
        .distinct()
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = DEFAULT_SHINGLE_WORDS, max_bits: int = DEFAULT_MAX_BITS
) -> DataFrame:
    """``doc_id, fp, component_id`` for every row; the component is named by the smallest
    id that links reach. Copies share one fingerprint and enter the index once."""
    marked = store(fingerprints(docs, shingle_words), "simhash")
    prints = store(
        marked.groupBy("fp").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies")), "simhash"
    )
    roots = connected_components(links(prints.select("fp"), max_bits))
    linked = prints.join(roots, prints["fp"] == roots["node"], "left").select(
        "fp", "first_id", "copies", F.coalesce("root", "fp").alias("root"), F.col("root").isNotNull().alias("linked")
    )
    groups = linked.where("linked").groupBy("root").agg(F.min("first_id").alias("group_id"))
    named = linked.where("linked or copies > 1").join(groups, "root", "left").select(
        "fp", F.coalesce("group_id", "first_id").alias("component_id")
    )
    return marked.join(named, "fp", "left").select(
        "doc_id", "fp", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """One row of every group of near copies: that of smallest id. Null ids come last, and
    of rows that share the id the first one stays."""
    rows = with_row_keys(docs, "simhash")
    order = F.struct(
        F.col("doc_id").isNull().alias("missing"), F.col("doc_id").cast("long").alias("id"), F.col("__key").alias("key")
    )
    groups = near_duplicate_groups(rows.select(order.alias("doc_id"), "text"), **options)
    rejected = groups.where("component_id <> doc_id").select(F.col("doc_id.key").alias("__key"))
    return without(rows, rejected, "simhash")


def near_duplicates_by_simhash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
