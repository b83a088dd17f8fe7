"""A Katz backoff language model over word pairs, trained and applied at corpus scale.

A pair seen in training has the probability d(r) * r / C: its count r, discounted by
Good-Turing for small r, over the count of its first word. The discounted rest of a
context goes to unseen followers in proportion to their own (unigram) probability, with
a backoff weight that makes the context's probabilities sum to one. Unigrams are
discounted alike; their rest is the probability of an unknown word.

Rows per token would be many times the text, so tokens travel as arrays:

1. Documents are encoded in chunks: a list of distinct words and a code per token.
2. Word counts. Each chunk sends its words to buckets, by hash; a bucket adds them up and
   answers every chunk with the words' numbers and total counts. Frequent words and pairs
   occur in every chunk, so buckets add up a part of the chunks at a time, then the parts.
3. Pair counts. Each chunk sends its distinct pairs to buckets, by context. The sums are
   the model table, one row per bucket. A context too frequent for one bucket is split by
   follower, and the parts of its backoff weight are added up afterwards.
4. Scores. Each chunk sends its distinct pairs; the bucket answers with their counts and
   the contexts' backoff weights, and the chunk sums up its documents. Buckets
   with very frequent pairs are served by several copies of their model row.

Tokens are words (runs without ASCII white space, A-Z lower-cased) and one end per text.

Defined results for odd rows: a null, empty or blank text is its end alone; repeated rows
are scored and counted as often as they occur; with nothing to train on every token is
unknown with probability one; an empty table gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.tables import read_table, store, temporary_folder
from keyflow.sources.file_log import save_table

CHUNK_TOKENS = 1_000_000
BUCKET_TOKENS = 3_000_000
CHUNKS_PER_PART = 1024  # chunks whose counts of one bucket are added up at a time
MAX_SPLIT_CONTEXTS = 1_000_000  # bounds the table of split contexts that tasks share
DISCOUNTED = 5  # counts up to this are discounted
RESERVE = 0.5  # added to every context's count for followers never seen
UNKNOWN, START = -1, -2  # numbers of unknown words and of the context of first words
PAIR_SHIFT = 40  # bits of a word's number within a bucket's pair keys
_MIX = np.uint64(0x9E3779B97F4A7C15)


def pack(values: np.ndarray) -> bytes:
    """Compress numbers with their bytes grouped by place, as high bytes are mostly equal."""
    values = np.ascontiguousarray(values)
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.ZstdCompressor(level=3).compress(planes.tobytes())


def unpack(data: bytes, kind=np.int64) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    size = np.dtype(kind).itemsize
    return np.array(planes.reshape(size, len(planes) // size).T, order="C").view(kind).ravel()


def pack_sorted(values: np.ndarray) -> bytes:
    return pack(np.diff(values, prepend=0))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data))


@dataclass(frozen=True)
class Discount:
    """Good-Turing discounts; ``factors[r]`` for a count of r, 1 above ``DISCOUNTED``."""

    factors: np.ndarray

    @classmethod
    def fit(cls, counts_of_counts: list[int]) -> Discount:
        """From how many items occur 1, 2, ... DISCOUNTED + 1 times. Where these do not
        fall as the estimate presumes, half a count is taken off."""
        n = [0, *counts_of_counts]
        factors = np.ones(DISCOUNTED + 2)
        cut = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1] if n[1] else 1.0
        for r in range(1, DISCOUNTED + 1):
            d = ((r + 1) * n[r + 1] / (r * n[r]) - cut) / (1 - cut) if n[r] and cut != 1 else 0.0
            factors[r] = d if 0 < d < 1 else (r - 0.5) / r
        return cls(factors)

    def of(self, counts: np.ndarray) -> np.ndarray:
        return counts * self.factors[np.minimum(counts, DISCOUNTED + 1).astype(np.int64)]


def low_counts(counts: np.ndarray, length: int = DISCOUNTED + 1) -> list[int]:
    """How many of the counts are 1, 2, ... ``length``."""
    return np.bincount(np.minimum(counts, length + 1).astype(np.int64), minlength=length + 2)[1 : length + 1].tolist()


@dataclass(frozen=True)
class Unigrams:
    """What a token's own probability follows from."""

    tokens: int
    rest: float
    discount: Discount

    def probability(self, counts: np.ndarray) -> np.ndarray:
        known = self.discount.of(counts)
        return np.where(counts > 0, known, self.rest) / (self.tokens + RESERVE)


ENCODED = "chunk long, doc_ids array<long>, held_out array<boolean>, n_tokens array<int>, codes binary, words binary"


def encode(docs: DataFrame, path: str) -> DataFrame:
    """Write the chunks of ``docs`` (``doc_id, text, held_out``) to ``path``. Codes number a
    chunk's distinct words from the most frequent."""
    names = [part.split()[0] for part in ENCODED.split(", ")]

    def chunk_row(number: int, ids: list, held: list, texts: list[list[bytes]]) -> pa.RecordBatch:
        lengths = [len(t) for t in texts]
        tokens = pa.array([w for t in texts for w in t], pa.binary()).dictionary_encode()
        codes = tokens.indices.to_numpy()
        order = np.argsort(-np.bincount(codes, minlength=len(tokens.dictionary)), kind="stable")
        rank = np.empty(len(order), np.int32)
        rank[order] = np.arange(len(order))
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens.dictionary.to_pylist()), np.uint64, len(order))
        values = [number, ids, held, lengths, pack(rank[codes]), pack(hashes[order])]
        kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int32()), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        ids, held, texts, size = [], [], [], 0
        for batch in batches:
            for doc_id, text, out in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                words = (text.as_py() or "").encode("utf-8", "surrogatepass").lower().split()
                words.append(b"")  # the end
                ids.append(doc_id)
                held.append(out)
                texts.append(words)
                size += len(words)
                if size >= CHUNK_TOKENS:
                    yield chunk_row(number, ids, held, texts)
                    number, ids, held, texts, size = number + 1, [], [], [], 0
        if ids:
            yield chunk_row(number, ids, held, texts)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce("held_out", F.lit(False)))
    return save_table(rows.mapInArrow(scan, ENCODED), f"{path}/encoded")


class Chunk:
    """One encoded row, with a document and a context per token."""

    def __init__(self, row: dict):
        self.number, self.doc_ids = row["chunk"], row["doc_ids"]
        self.lengths = np.array(row["n_tokens"])
        self.held_out = np.array(row["held_out"], bool)
        self.codes = unpack(row["codes"], np.int32).astype(np.int64)
        self.document = np.repeat(np.arange(len(self.lengths)), self.lengths)
        self.training = ~self.held_out[self.document]
        self.context = np.concatenate([[-1], self.codes[:-1]])  # -1: the start
        self.context[np.cumsum(self.lengths) - self.lengths] = -1

    def after_known(self, totals: np.ndarray) -> np.ndarray:
        """Tokens whose context occurs in training, or that begin a text."""
        return (self.context < 0) | (totals[self.context] > 0)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _schema(numbers: str, packed: str) -> pa.Schema:
    """Columns of numbers, then columns of packed arrays."""
    return pa.schema([*((c, pa.int64()) for c in numbers.split()), *((c, pa.binary()) for c in packed.split())])


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {'long' if f.type == pa.int64() else 'binary'}" for f in schema)


def _batch(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema)


def part_of(chunk: int, parts: int) -> int:
    """The part of the corpus that a chunk is counted with."""
    return sum(divmod(chunk, 1 << 32)) % parts


def count_words(encoded: DataFrame, buckets: int, parts: int, path: str) -> tuple[DataFrame, DataFrame]:
    """Word totals over the training documents: the unigram table, and answers to every
    chunk with its words' numbers and totals, in the order of its words.

    The most frequent words occur in every chunk. A bucket's words are therefore added up
    part by part, then over the parts, and each part's chunks are answered by themselves.
    """
    sent = _schema("bucket part chunk", "words n")
    counted = _schema("bucket part", "words totals")
    numbered = pa.schema([*_schema("bucket part", "words numbers totals"), ("low", pa.list_(pa.int64())),
                          ("tokens", pa.int64()), ("distinct", pa.int64())])
    answered = _schema("chunk bucket", "numbers totals")

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            chunk, words = Chunk(row), unpack(row["words"], np.uint64)
            n = np.bincount(chunk.codes[chunk.training], minlength=len(words))
            bucket = (words % np.uint64(buckets)).astype(np.int64)
            for b in np.unique(bucket):
                here = bucket == b
                yield _batch([{"bucket": int(b), "part": part_of(chunk.number, parts), "chunk": chunk.number,
                               "words": pack(words[here]), "n": pack(n[here])}], sent)

    def add_up(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        distinct, where = np.unique(np.concatenate([unpack(r["words"]) for r in rows]), return_inverse=True)
        totals = np.bincount(where, np.concatenate([unpack(r["n"]) for r in rows])).astype(np.int64)
        return pa.Table.from_pylist([rows[0] | {"words": pack_sorted(distinct), "totals": pack(totals)}], counted)

    def number(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        words = [unpack_sorted(r["words"]) for r in rows]
        distinct, where = np.unique(np.concatenate(words), return_inverse=True)
        totals = np.bincount(where, np.concatenate([unpack(r["totals"]) for r in rows])).astype(np.int64)
        numbers = np.empty(len(distinct), np.int64)  # frequent words get small numbers
        numbers[np.argsort(-totals, kind="stable")] = np.arange(len(distinct))
        known = totals > 0
        numbers = np.where(known, numbers * buckets + rows[0]["bucket"], UNKNOWN)
        out = [{"bucket": rows[0]["bucket"], "words": pack_sorted(distinct[known]), "numbers": pack(numbers[known]),
                "totals": pack(totals[known]), "low": low_counts(totals), "tokens": int(totals.sum()), "distinct": int(known.sum())}]
        for row, at in zip(rows, np.split(where, np.cumsum([len(w) for w in words])[:-1])):
            out.append(row | {"numbers": pack(numbers[at]), "totals": pack(totals[at])})
        return pa.Table.from_pylist(out, numbered)

    def answer(requests: pa.Table, table: pa.Table) -> pa.Table:
        found = table.to_pylist()[0]
        words, numbers, totals = unpack_sorted(found["words"]), unpack(found["numbers"]), unpack(found["totals"])
        out = []
        for row in requests.to_pylist():
            at = np.searchsorted(words, unpack(row["words"]))
            out.append({"chunk": row["chunk"], "bucket": row["bucket"], "numbers": pack(numbers[at]), "totals": pack(totals[at])})
        return pa.Table.from_pylist(out, answered)

    requests = save_table(encoded.mapInArrow(send, _ddl(sent)), f"{path}/words")
    per_part = requests.groupBy("bucket", "part").applyInArrow(add_up, _ddl(counted))
    extra = "low array<long>, tokens long, distinct long"
    words = store(per_part.groupBy("bucket").applyInArrow(number, f"{_ddl(_schema('bucket part', 'words numbers totals'))}, {extra}"), "katz")
    answers = requests.groupBy("bucket", "part").cogroup(
        words.where("part is not null").select("bucket", "part", "words", "numbers", "totals").groupBy("bucket", "part")
    ).applyInArrow(answer, _ddl(answered))
    return words.where("part is null"), answers


NUMBERED = "chunk long, doc_ids array<long>, held_out array<boolean>, n_tokens array<int>, codes binary, numbers binary, totals binary"


def number_words(encoded: DataFrame, answers: DataFrame, buckets: int) -> DataFrame:
    """The chunks with their words' numbers and totals in place of the hashes."""
    kinds = pa.schema(
        [("chunk", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())),
         ("n_tokens", pa.list_(pa.int32())), ("codes", pa.binary()), ("numbers", pa.binary()), ("totals", pa.binary())]
    )

    def merge(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        row = chunk.to_pylist()[0]
        bucket = (unpack(row.pop("words"), np.uint64) % np.uint64(buckets)).astype(np.int64)
        numbers, totals = np.empty(len(bucket), np.int64), np.empty(len(bucket), np.int64)
        for answer in answers.to_pylist():
            here = bucket == answer["bucket"]
            numbers[here], totals[here] = unpack(answer["numbers"]), unpack(answer["totals"])
        return pa.Table.from_pylist([row | {"numbers": pack(numbers), "totals": pack(totals)}], kinds)

    return store(encoded.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(merge, NUMBERED), "katz")


@dataclass(frozen=True)
class Router:
    """Sends pairs to buckets by context; contexts above ``limit`` are split by follower."""

    buckets: int
    limit: int
    documents: int  # training texts: the count of the start

    def split(self, context_total: np.ndarray) -> np.ndarray:
        return np.maximum(-(-context_total // self.limit), 1)

    def bucket(self, context: np.ndarray, follower: np.ndarray, context_total: np.ndarray) -> np.ndarray:
        part = (follower % self.split(context_total)).astype(np.uint64)
        mixed = (context.astype(np.uint64) * _MIX + part + np.uint64(1)) * _MIX
        return ((mixed >> np.uint64(20)) % np.uint64(self.buckets)).astype(np.int64)


def _pairs(chunk: Chunk, row: dict, router: Router, tokens: np.ndarray) -> Iterator[dict]:
    """The distinct pairs of the chosen tokens, a group per bucket: contexts and followers
    in order, totals of both, how often each occurs and the documents of all occurrences."""
    numbers, totals = unpack(row["numbers"]), unpack(row["totals"])
    size = len(numbers) + 1
    same = np.where(numbers < 0, np.argmin(numbers), np.arange(len(numbers)))  # all unknown words are one
    key = (chunk.context[tokens] + 1) * size + same[chunk.codes[tokens]]
    by_key = np.argsort(key, kind="stable")
    distinct, first, times = np.unique(key[by_key], return_index=True, return_counts=True)
    code, follower_code = distinct // size - 1, distinct % size
    context = np.where(code < 0, START, numbers[code])
    context_total = np.where(code < 0, router.documents, totals[code])
    follower, own_total = numbers[follower_code], totals[follower_code]
    bucket = router.bucket(context, follower, context_total)
    order = np.lexsort((follower, context, bucket))
    documents = chunk.document[tokens][by_key]
    for part in np.split(order, np.diff(bucket[order]).nonzero()[0] + 1) if len(order) else ():
        n = times[part]
        at = np.repeat(first[part] - np.cumsum(n) + n, n) + np.arange(n.sum())
        yield {"bucket": int(bucket[part[0]]), "context": context[part], "follower": follower[part],
               "context_total": context_total[part], "total": own_total[part], "times": n, "documents": documents[at]}


MODEL = (
    "bucket long, contexts binary, ends binary, followers binary, counts binary, seen binary, tokens long, "
    "low array<long>, split array<struct<context:long,seen:double,count:long,low:array<long>>>"
)


def summed_pairs(table: pa.Table) -> tuple[np.ndarray, ...]:
    """Distinct pairs in order, from several lists of them: contexts, followers, how often
    each occurs, the followers' totals and whether the context is split."""
    rows = table.to_pylist()
    context = np.concatenate([unpack_sorted(r["context"]) for r in rows])
    follower, n, total = (np.concatenate([unpack(r[c]) for r in rows]) for c in ("follower", "n", "total"))
    is_split = np.concatenate([unpack(r["is_split"], bool) for r in rows])
    order = np.lexsort((follower, context))
    context, follower = context[order], follower[order]
    heads = ((np.diff(context, prepend=context[0] - 1) != 0) | (np.diff(follower, prepend=follower[0] - 1) != 0)).nonzero()[0]
    return context[heads], follower[heads], np.add.reduceat(n[order], heads), total[order][heads], is_split[order][heads]


def count_pairs(numbered: DataFrame, unigrams: Unigrams, router: Router, parts: int) -> DataFrame:
    """The model table: per bucket its contexts with their followers' counts, and ``seen``,
    the unigram probability of all followers of a context together. Where the corpus has
    several parts, pairs are added up within each first, as frequent ones are in every chunk."""
    sent = _schema("bucket part", "context follower n total is_split")
    split_kind = pa.struct([("context", pa.int64()), ("seen", pa.float64()), ("count", pa.int64()), ("low", pa.list_(pa.int64()))])
    kinds = pa.schema(
        [("bucket", pa.int64()), *((c, pa.binary()) for c in ("contexts", "ends", "followers", "counts", "seen")),
         ("tokens", pa.int64()), ("low", pa.list_(pa.int64())), ("split", pa.list_(split_kind))]
    )

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            chunk = Chunk(row)
            for p in _pairs(chunk, row, router, chunk.training.nonzero()[0]):
                yield _batch([{"bucket": p["bucket"], "part": part_of(chunk.number, parts), "context": pack_sorted(p["context"]),
                               "follower": pack(p["follower"]), "n": pack(p["times"]), "total": pack(p["total"]), "is_split": pack(router.split(p["context_total"]) > 1)}], sent)

    def add_up_part(table: pa.Table) -> pa.Table:
        context, *others = summed_pairs(table)
        packed = [pack_sorted(context), *map(pack, others)]
        return pa.Table.from_pylist([dict(zip(sent.names, [table["bucket"][0].as_py(), table["part"][0].as_py(), *packed]))], sent)

    def add_up(table: pa.Table) -> pa.Table:
        bucket = table["bucket"][0].as_py()
        context, follower, counts, total, is_split = summed_pairs(table)
        begins = (np.diff(context, prepend=context[0] - 1) != 0).nonzero()[0]
        seen, ends = np.add.reduceat(unigrams.probability(total), begins), np.append(begins[1:], len(context))
        contexts = context[begins]
        split = [
            {"context": int(contexts[i]), "seen": float(seen[i]), "count": int(counts[begins[i] : ends[i]].sum()),
             "low": low_counts(counts[begins[i] : ends[i]], DISCOUNTED)}
            for i in is_split[begins].nonzero()[0]
        ]
        return pa.Table.from_pylist(
            [{"bucket": bucket, "contexts": pack_sorted(contexts), "ends": pack_sorted(ends), "followers": pack(follower),
              "counts": pack(counts), "seen": pack(seen), "tokens": int(counts.sum()), "low": low_counts(counts), "split": split}], kinds
        )

    requests = numbered.mapInArrow(send, _ddl(sent))
    if parts > 1:
        requests = requests.groupBy("bucket", "part").applyInArrow(add_up_part, _ddl(sent))
    return store(requests.groupBy("bucket").applyInArrow(add_up, MODEL), "katz")


class ModelPart:
    """One bucket of the model, ready for look-ups."""

    def __init__(self, row: dict, discount: Discount, split: dict[int, tuple[float, int, float]]):
        self.contexts, ends = unpack_sorted(row["contexts"]), unpack_sorted(row["ends"])
        self.counts, seen = unpack(row["counts"]), unpack(row["seen"], np.float64)
        begins = np.concatenate([[0], ends[:-1]])
        self.keys = (np.repeat(np.arange(len(ends)), ends - begins) << PAIR_SHIFT) + unpack(row["followers"])
        size = np.add.reduceat(self.counts, begins)
        rest = np.add.reduceat(self.counts - discount.of(self.counts), begins)
        for i in np.isin(self.contexts, list(split)).nonzero()[0]:
            seen[i], size[i], rest[i] = split[int(self.contexts[i])]
        self.backoff = (rest + RESERVE) / (size + RESERVE) / (1 - seen)

    def answer(self, context: np.ndarray, follower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The training count of every pair, and the backoff weight of every distinct
        context. ``context`` is sorted."""
        distinct, which = np.unique(context, return_inverse=True)
        at = np.minimum(np.searchsorted(self.contexts, distinct), len(self.contexts) - 1)
        has_context = self.contexts[at] == distinct
        key = (at[which] << PAIR_SHIFT) + follower
        pair = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        is_seen = has_context[which] & (follower >= 0) & (self.keys[pair] == key)
        return np.where(is_seen, self.counts[pair], 0), np.where(has_context, self.backoff[at], 1.0)


def score(numbered: DataFrame, model: DataFrame, unigrams: Unigrams, distinct: int, router: Router) -> DataFrame:
    """Per document its tokens, the known ones, the score of an additively smoothed unigram
    model (``base_score``) and the model's own ``score``, both as log10 probabilities."""
    discount = Discount.fit(_sum_low(model))
    parts = model.select(F.inline("split")).groupBy("context").agg(
        F.sum("seen").alias("seen"), F.sum("count").alias("size"), *[F.sum(F.col("low")[r]).alias(f"n{r + 1}") for r in range(DISCOUNTED)]
    )
    kept_back = [r * (1 - discount.factors[r]) for r in range(1, DISCOUNTED + 1)]
    split = {r["context"]: (r["seen"], r["size"], sum(r[f"n{i}"] * k for i, k in enumerate(kept_back, 1))) for r in parts.collect()}
    copies = {r["bucket"]: math.ceil(r["tokens"] / (4 * BUCKET_TOKENS)) for r in model.select("bucket", "tokens").where(F.col("tokens") > 4 * BUCKET_TOKENS).collect()}
    shared = numbered.sparkSession.sparkContext.broadcast((split, copies))
    sent = pa.schema(
        [("bucket", pa.int64()), ("copy", pa.int64()), ("chunk", pa.int64()), ("context", pa.binary()), ("follower", pa.binary())]
    )
    answer = pa.schema([("chunk", pa.int64()), ("bucket", pa.int64()), ("counts", pa.binary()), ("backoff", pa.binary())])
    kinds = pa.schema(
        [("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
         ("base_score", pa.float64()), ("score", pa.float64())]
    )

    def pairs(chunk: Chunk, row: dict) -> Iterator[dict]:
        return _pairs(chunk, row, router, chunk.after_known(unpack(row["totals"])).nonzero()[0])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            chunk = Chunk(row)
            for p in pairs(chunk, row):
                copy = hash(chunk.number) % shared.value[1].get(p["bucket"], 1)
                yield _batch([{"bucket": p["bucket"], "copy": copy, "chunk": chunk.number,
                               "context": pack_sorted(p["context"]), "follower": pack(p["follower"])}], sent)

    def look_up(requests: pa.Table, model_rows: pa.Table) -> pa.Table:
        part = ModelPart(model_rows.to_pylist()[0], discount, shared.value[0]) if model_rows.num_rows else None
        out = []
        for i in range(requests.num_rows):
            r = requests.slice(i, 1).to_pylist()[0]
            context, follower = unpack_sorted(r["context"]), unpack(r["follower"])
            none = np.zeros(len(context), np.int64), np.ones(len(np.unique(context)))
            counts, backoff = part.answer(context, follower) if part else none
            out.append({"chunk": r["chunk"], "bucket": r["bucket"], "counts": pack(counts), "backoff": pack(backoff)})
        return pa.Table.from_pylist(out, answer)

    def add_up(chunk_rows: pa.Table, answers: pa.Table) -> pa.Table:
        row = chunk_rows.to_pylist()[0]
        chunk, totals = Chunk(row), unpack(row["totals"])
        found = {r["bucket"]: (unpack(r["counts"]), unpack(r["backoff"], np.float64)) for r in answers.to_pylist()}

        def per_document(values: np.ndarray) -> np.ndarray:
            return np.bincount(chunk.document, values, len(chunk.lengths))

        own = np.log10(unigrams.probability(totals))[chunk.codes]
        score = per_document(np.where(chunk.after_known(totals), 0.0, own))  # after unknown words
        for p in pairs(chunk, row):
            counts, backoff = found[p["bucket"]]
            which = np.unique(p["context"], return_inverse=True)[1]
            seen = discount.of(counts) / (p["context_total"] + RESERVE)
            chance = np.where(counts > 0, seen, backoff[which] * unigrams.probability(p["total"]))
            score += np.bincount(p["documents"], np.repeat(np.log10(chance), p["times"]), len(score))
        base = np.log10((totals + 0.5) / (unigrams.tokens + 0.5 * (distinct + 1)))
        known = per_document(totals[chunk.codes] > 0).astype(np.int64)
        columns = [chunk.doc_ids, chunk.held_out, chunk.lengths.astype(np.int64), known, per_document(base[chunk.codes]), score]
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds.types)], schema=kinds)

    requests = numbered.mapInArrow(send, "bucket long, copy long, chunk long, context binary, follower binary")
    served = model.select(
        "*", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(F.col("tokens") / (4 * BUCKET_TOKENS)), F.lit(1)) - 1)).alias("copy")
    ).drop("low", "split")
    answers = requests.groupBy("bucket", "copy").cogroup(served.groupBy("bucket", "copy")).applyInArrow(
        look_up, "chunk long, bucket long, counts binary, backoff binary"
    )
    return numbered.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        add_up, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    )


def _sum_low(table: DataFrame) -> list[int]:
    """Counts of counts, added up over buckets."""
    sums = table.agg(*[F.sum(F.col("low")[r]) for r in range(DISCOUNTED + 1)]).first()
    return [n or 0 for n in sums]


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Train on the documents that are not ``held_out`` and score all: ``doc_id, held_out,
    n_tokens, n_known, train_tokens, base_score, score``."""
    with temporary_folder(docs.sparkSession, "katz") as path:
        encoded = encode(docs.select("doc_id", "text", held_out.alias("held_out")), path)
        size = encoded.select(F.inline(F.arrays_zip("n_tokens", "held_out"))).agg(
            F.sum("n_tokens").alias("tokens"), F.count_if(~F.col("held_out")).alias("training")
        ).first()
        tokens = size["tokens"] or 0
        buckets = max(1, math.ceil(tokens / BUCKET_TOKENS))
        parts = max(1, math.ceil(encoded.count() / CHUNKS_PER_PART))
        # With more parts fewer buckets will do for words, and a chunk's words stay packed.
        word_buckets = math.ceil(buckets / math.sqrt(parts))
        table, answers = count_words(encoded, word_buckets, parts, path)
        numbered = number_words(encoded, answers, word_buckets)

    total = table.agg(F.sum("tokens").alias("tokens"), F.sum("distinct").alias("distinct")).first()
    low = _sum_low(table)
    discount = Discount.fit(low)
    rest = RESERVE + sum(r * n * (1 - discount.factors[r]) for r, n in enumerate(low[:DISCOUNTED], 1))
    unigrams = Unigrams(total["tokens"] or 0, rest, discount)

    router = Router(buckets, max(BUCKET_TOKENS // 4, tokens // MAX_SPLIT_CONTEXTS), size["training"])
    model = count_pairs(numbered, unigrams, router, parts)
    scores = score(numbered, model, unigrams, total["distinct"] or 0, router)
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(unigrams.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model's score of every document; a fifth of them is held out of training."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    return score_documents(read_table(spark, tables_dir, "documents"), fold == 1)
