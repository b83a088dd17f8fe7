"""Language identification with unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. A word can
be cut into pieces in many ways; its probability in a language is the sum over all of
them, found by a forward pass over the word's positions. Words are independent, so a
text's score is the sum of its words' logarithms, and each distinct word of a batch is
computed once.

The piece probabilities are learned by expectation maximisation: each round is a Spark
job that shares every word's count out over its segmentations and sums the shares per
language and piece. Training reads up to ``documents_per_language`` labelled documents of
each language, picked by a hash of their ids.

A word is a run of letters of any length, lower-cased. Only training reads a run of over
``TRAINING_LETTERS`` letters in parts, of which just the first begins a word. Defined results for odd rows: a null text, or one without letters, is ``und``
with score 0; so is every text if nothing is labelled; a text whose letters the
vocabulary lacks gets equal chances for all languages; ties go to the first language in
alphabetical order; repeated rows get equal results; an empty table gives no rows.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.tables import read_table, store, with_row_keys, without

UNDETERMINED = "und"
TRAINING_LETTERS = 32
PART_LETTERS = 1 << 20  # letters, with padding, whose segmentations are summed together
CHUNK_WORDS = 500_000
DEFAULT_DOCUMENTS_PER_LANGUAGE = 5_000
DEFAULT_ROUNDS = 4
VOCABULARY_FILE = "piece_bpe_32k.model"
WORD_START = "▁"  # marks pieces that begin a word
UNKNOWN = 1e-8  # probability of a single letter that no piece covers

WORD = regex.compile(r"\p{L}+")
# Chances below the first number are multiplied by its inverse, so that long runs of
# letters do not underflow; this is looked at every few positions.
TINY, TINY_STEPS = 1e-150, 8

_BASE = np.uint64(0x9E3779B97F4A7C15)  # of the rolling hash, modulo 2**64


def load_pieces(folder: str | None = None) -> list[str]:
    """The letters-only pieces of the public vocabulary, from ``folder`` or TOKENIZER_DIR."""
    import sentencepiece

    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    return sorted({p for p in pieces if p == p.lower() and p.removeprefix(WORD_START).isalpha()})


def _code_points(words: list[str]) -> np.ndarray:
    """A matrix of code points, one word per row, filled up with zeros."""
    table = np.array(words, dtype=str)
    return table.view(np.uint32).reshape(len(words), -1).astype(np.uint64)


class Pieces:
    """The vocabulary as sorted hashes, so that whole columns of substrings are looked up
    at once."""

    def __init__(self, pieces: list[str]):
        codes = _code_points(pieces)
        lengths = np.array([len(p) for p in pieces])
        hashes = np.zeros(len(pieces), np.uint64)
        for i in range(codes.shape[1]):
            hashes = np.where(i < lengths, hashes * _BASE + codes[:, i], hashes)
        order = np.argsort(hashes)
        self.hashes, self.names = hashes[order], [pieces[i] for i in order]
        self.lengths = sorted(set(lengths.tolist()))

    def lattice(self, words: list[str]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Every piece that fits in the words, by position: (begin, end, rows, piece). Words
        begin with the mark of their start. The number after the last piece stands for an
        unknown letter."""
        codes = _code_points(words)
        lengths = (codes > 0).sum(axis=1)
        prefix = np.zeros((codes.shape[1] + 1, len(words)), np.uint64)
        for i in range(codes.shape[1]):
            prefix[i + 1] = prefix[i] * _BASE + codes[:, i]
        powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(codes.shape[1], _BASE)]), dtype=np.uint64)
        for end in range(1, codes.shape[1] + 1):
            rows = (lengths >= end).nonzero()[0]
            yield end - 1, end, rows, np.full(len(rows), len(self.hashes))
            for length in self.lengths:
                if length > end:
                    break
                wanted = prefix[end, rows] - prefix[end - length, rows] * powers[length]
                at = np.minimum(np.searchsorted(self.hashes, wanted), len(self.hashes) - 1)
                fits = self.hashes[at] == wanted
                if fits.any():
                    yield end - length, end, rows[fits], at[fits]


def _parts_of_similar_length(words: list[str]) -> Iterator[np.ndarray]:
    """The places of the words, the shortest first, in parts of bounded size."""
    lengths = np.array([len(w) for w in words])
    order, begin = np.argsort(lengths, kind="stable"), 0
    while begin < len(order):
        padded = lengths[order[begin:]] * np.arange(1, len(order) - begin + 1)
        end = begin + max(1, int(np.searchsorted(padded, PART_LETTERS)))
        yield order[begin:end]
        begin = end


def word_log_probabilities(pieces: Pieces, chances: np.ndarray, words: list[str]) -> np.ndarray:
    """Logarithm of each word's probability in each language (a column of ``chances``)."""
    result, reach = np.empty((len(words), chances.shape[1])), pieces.lengths[-1]
    for part in _parts_of_similar_length(words):
        some = [WORD_START + words[i] for i in part]
        ends = np.array([len(w) for w in some])
        forward = np.zeros((ends.max() + 1, len(some), chances.shape[1]))
        forward[0], logs, done = 1, np.zeros(forward.shape[1:]), 0
        for begin, end, rows, piece in pieces.lattice(some):
            if end > done + TINY_STEPS:  # position end - 1 is complete
                done = end - 1
                grow = np.where((forward[done] < TINY) & (ends >= done)[:, None], 1 / TINY, 1.0)
                forward[max(0, done - reach) : end] *= grow
                logs -= np.log(grow)
            forward[end, rows] += forward[begin, rows] * chances[piece]
        result[part] = np.log(forward[ends, np.arange(len(some))]) + logs
    return result


def expected_counts(pieces: Pieces, chance: np.ndarray, words: list[str], counts: np.ndarray) -> np.ndarray:
    """How often each piece is used in one language's words, over all segmentations. Words
    that start one begin with the mark for it."""
    steps = list(pieces.lattice(words))
    size = max(map(len, words)) + 1
    forward, backward = np.zeros((size, len(words))), np.zeros((size, len(words)))
    forward[0] = 1
    for begin, end, rows, piece in steps:
        forward[end, rows] += forward[begin, rows] * chance[piece]
    ends, every = np.array([len(w) for w in words]), np.arange(len(words))
    backward[ends, every] = counts / forward[ends, every]
    used = np.zeros(len(chance))
    for begin, end, rows, piece in reversed(steps):
        through = chance[piece] * backward[end, rows]
        backward[begin, rows] += through
        used += np.bincount(piece, forward[begin, rows] * through, len(chance))
    return used


def training_parts(text: str) -> list[str]:
    """The words of a text with the mark of their start, long ones in parts."""
    marked = (WORD_START + w for w in WORD.findall(text.lower()))
    return [w[i : i + TRAINING_LETTERS] for w in marked for i in range(0, len(w), TRAINING_LETTERS)]


def _training_words(labelled: DataFrame, documents_per_language: int) -> DataFrame:
    """Word counts ``lang, word, n`` of the picked documents."""
    sizes = labelled.groupBy("lang").count().select("lang", (F.lit(documents_per_language) / F.col("count")).alias("part"))
    picked = labelled.join(F.broadcast(sizes), "lang").where(
        F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.col("part") * (1 << 20)
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(lang, w) for lang, text in zip(*map(pa.Array.to_pylist, batch.columns)) for w in training_parts(text)]
            table = pa.table({"lang": pa.array([f[0] for f in found], pa.string()), "word": pa.array([f[1] for f in found], pa.string())})
            yield from table.group_by(["lang", "word"]).aggregate([([], "count_all")]).rename_columns(["lang", "word", "n"]).to_batches()

    counts = picked.select("lang", "text").mapInArrow(scan, "lang string, word string, n long")
    return store(counts.groupBy("lang", "word").agg(F.sum("n").alias("n")), "language_id")


class Model:
    """Learned languages and their piece probabilities, a column per language."""

    def __init__(self, languages: list[str], pieces: Pieces, chances: np.ndarray):
        self.languages, self.pieces, self.chances = languages, pieces, chances

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        words = [WORD.findall(t.lower()) if t else [] for t in texts]
        lengths = np.array([len(w) for w in words])
        if not self.languages or not lengths.sum():
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        encoded = pa.array([w for found in words for w in found]).dictionary_encode()
        scores = word_log_probabilities(self.pieces, self.chances, encoded.dictionary.to_pylist())
        codes, has_words = encoded.indices.to_numpy(), lengths > 0
        total = np.zeros((len(texts), len(self.languages)))
        total[has_words] = np.add.reduceat(scores[codes], (np.cumsum(lengths) - lengths)[has_words])
        share = np.exp(total - total.max(axis=1, keepdims=True))
        share /= share.sum(axis=1, keepdims=True)
        best = share.argmax(axis=1)
        names = [self.languages[b] if has else UNDETERMINED for b, has in zip(best, has_words)]
        return names, np.where(has_words, share.max(axis=1), 0.0)


def train(
    labelled: DataFrame,
    pieces: list[str],
    documents_per_language: int = DEFAULT_DOCUMENTS_PER_LANGUAGE,
    rounds: int = DEFAULT_ROUNDS,
) -> Model:
    """Learn from rows with ``doc_id``, ``text`` and ``lang``; null texts and labels are skipped."""
    known = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    words = _training_words(known, documents_per_language)
    languages = sorted(r["lang"] for r in words.select("lang").distinct().collect())
    table, number = Pieces(pieces), {name: i for i, name in enumerate(languages)}
    chances = np.full((len(pieces) + 1, len(languages)), 1 / len(pieces))
    for _ in range(rounds if languages else 0):
        chances[-1] = UNKNOWN
        shared = labelled.sparkSession.sparkContext.broadcast((table, chances))

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            table, chances = shared.value
            for batch in batches:
                langs, found, counts = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
                for lang in set(langs):
                    mine = langs == lang
                    used = expected_counts(table, chances[:, number[lang]], found[mine].tolist(), counts[mine])
                    seen = used[:-1].nonzero()[0]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(seen), number[lang])), pa.array(seen), pa.array(used[seen])], ["lang", "piece", "used"]
                    )

        shares = words.mapInArrow(scan, "lang long, piece long, used double").groupBy("lang", "piece").agg(F.sum("used"))
        used = np.full((len(pieces), len(languages)), 0.1)  # a little for pieces not seen
        for lang, piece, n in shares.collect():  # at most one row per language and piece
            used[piece, lang] += n
        chances[:-1] = used / used.sum(axis=0)
    return Model(languages, table, chances)


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, lang_pred, score`` of every row, from its text alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begin, size = 0, 0
            lengths = [len(t) if t else 0 for t in batch.column(1).to_pylist()]
            for i, length in enumerate(lengths, 1):
                size += length
                if size >= 6 * CHUNK_WORDS or i == len(lengths):
                    part = batch.slice(begin, i - begin)
                    names, scores = shared.value.predict(part.column(1).to_pylist())
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"]
                    )
                    begin, size = i, 0

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(scan, "doc_id long, lang_pred string, score double")


def drop_undetermined(docs: DataFrame, model: Model, min_score: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose language is found with at least ``min_score``."""
    rows = with_row_keys(docs, "language_id")
    found = identify(rows.select(F.col("__key").alias("doc_id"), "text"), model)
    rejected = found.where((F.col("lang_pred") == UNDETERMINED) | (F.col("score") < min_score))
    return without(rows, rejected.withColumnRenamed("doc_id", "__key"), "language_id")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a fifth of the documents is held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    model = train(docs.where(fold != 0), load_pieces())
    found = identify(docs, model)
    return found.select("doc_id", (fold == 0).alias("held_out"), "lang_pred", "score")
