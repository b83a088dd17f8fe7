"""Fill-in-the-middle training texts: a text is cut in three and its parts are reordered.

A text consists of units: lines, words or characters. A unit ends with one of the unit's
end characters; what follows the last of them is a unit too. Both cuts fall between
units. The parts are then written as prefix, suffix, middle or as suffix, prefix, middle,
with a marker before each, so that a model learns to write the middle last.

Where units end is looked up in a wavelet matrix over the character classes of many
texts at once. It ranks classes: how many characters of a class lie before a place. The
ranks of a unit's end classes add up to its boundaries, bisection on that sum finds the
boundary with a given number, and the same ranks tell how many characters a part has.
Texts stay UTF-8 bytes; a byte whose character goes on has a class of its own.

A document is cut by a hash of its id, so every run gives the same result.

Defined results for odd rows: a null text counts as empty; empty texts, and texts that
hold a marker, stay as they are, with null lengths; a null id is hashed as "null"; equal
ids with different texts are each cut by the same hash; columns other than the id and
the text are ignored; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
DEFAULT_SEED = 7
BLOCK_BYTES = 1 << 22  # text held in one wavelet matrix, unless a single text is longer

# Classes of bytes. The first is given to every byte but the last of a character.
UNFINISHED, LETTER, SPACE, NEWLINE = range(4)
CLASS_BITS = 2
CLASS_OF_BYTE = np.array(
    [NEWLINE if b == 10 else SPACE if b == 32 or 9 <= b <= 13 else LETTER for b in range(256)], np.uint8
)
END_CLASSES = {"lines": (NEWLINE,), "words": (SPACE, NEWLINE), "characters": (LETTER, SPACE, NEWLINE)}

CUT_SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary"


class _Bits:
    """A bit sequence that counts the set bits before any place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.words.view(np.uint8)[: len(packed)] = packed
        counts = np.bitwise_count(self.words)
        self.before = np.cumsum(counts, dtype=np.int64) - counts

    def rank(self, places: np.ndarray) -> np.ndarray:
        word = places >> 6
        low = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & low)


class WaveletMatrix:
    """Ranks of the values of a sequence of small numbers."""

    def __init__(self, values: np.ndarray, bits: int):
        self.levels = []
        for shift in range(bits - 1, -1, -1):
            ones = (values >> shift & 1).astype(bool)
            self.levels.append((_Bits(ones), int(len(ones) - np.count_nonzero(ones))))
            values = np.concatenate([values[~ones], values[ones]])

    def rank(self, value: int, places: np.ndarray) -> np.ndarray:
        """How often ``value`` occurs before each of the places."""
        first = np.zeros(1, np.int64)
        for i, (bits, zeros) in enumerate(self.levels):
            if value >> (len(self.levels) - 1 - i) & 1:
                first, places = zeros + bits.rank(first), zeros + bits.rank(places)
            else:
                first, places = first - bits.rank(first), places - bits.rank(places)
        return places - first


def classes_of(data: np.ndarray) -> np.ndarray:
    """The class of every byte of UTF-8 text."""
    classes = CLASS_OF_BYTE[data]
    classes[:-1][(data[1:] & 0xC0) == 0x80] = UNFINISHED
    return classes


def cut_places(
    matrix: WaveletMatrix, starts: np.ndarray, ends: np.ndarray, wanted: np.ndarray, unit: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of units of each text, and where its two cuts fall.

    ``wanted`` has two columns of random numbers; taken modulo the number of units plus
    one they say after how many units to cut.
    """

    def boundaries(places: np.ndarray) -> np.ndarray:
        return sum(matrix.rank(c, places) for c in END_CLASSES[unit])

    before = boundaries(starts)
    full = boundaries(ends) - before
    open_end = (ends > starts) & (boundaries(np.maximum(ends - 1, starts)) - before == full)
    n = full + open_end
    units = np.sort(wanted % (n + 1)[:, None], axis=1)
    cuts = []
    for k in units.T:
        low, high = starts.copy(), ends.copy()  # the first place with k boundaries before it
        while (low < high).any():
            middle = (low + high) >> 1
            reached = boundaries(middle) - before >= k
            low, high = np.where(reached, low, np.minimum(middle + 1, high)), np.where(reached, middle, high)
        cuts.append(np.where(k > full, ends, low))
    return n, cuts[0], cuts[1]


def _hashes(doc_id: int | None, seed: int) -> list[int]:
    name = "null" if doc_id is None else str(doc_id)
    digest = hashlib.sha256(f"{seed}:{name}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in (0, 4, 8, 12)]


def _cut(ids: list, texts: list[bytes], unit: str, seed: int, share: int, suffix_first: int) -> pa.RecordBatch:
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    matrix = WaveletMatrix(classes_of(np.frombuffer(b"".join(texts), np.uint8)), CLASS_BITS)
    hashes = np.array([_hashes(i, seed) for i in ids], np.int64)
    n, first, second = cut_places(matrix, starts, ends, hashes[:, :2], unit)
    unfinished = [matrix.rank(UNFINISHED, places) for places in (starts, first, second)]
    prefix_chars = first - starts - (unfinished[1] - unfinished[0])
    middle_chars = second - first - (unfinished[2] - unfinished[1])

    forms, outputs = [], []
    p, s, m = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()
    for text, a, b, (_, _, h3, h4) in zip(texts, first - starts, second - starts, hashes):
        if not text or p in text or s in text or m in text or h3 % 100 >= share:
            forms.append("plain")
            outputs.append(text)
        elif h4 % 100 < suffix_first:
            forms.append("spm")
            outputs.append(b"".join((s, text[b:], p, text[:a], m, text[a:b])))
        else:
            forms.append("psm")
            outputs.append(b"".join((p, text[:a], s, text[b:], m, text[a:b])))
    plain = np.array([f == "plain" for f in forms], bool)
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array(n), pa.array(forms, pa.string()), pa.array(prefix_chars, mask=plain),
         pa.array(middle_chars, mask=plain), pa.array(outputs, pa.binary())],
        ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
    )


def fill_in_middle(
    docs: DataFrame, unit: str = "lines", seed: int = DEFAULT_SEED, percent: int = 100, suffix_first_percent: int = 50
) -> DataFrame:
    """Reorder the texts of ``docs`` (``doc_id``, ``text``) for fill-in-the-middle training.

    One row per document: ``doc_id``, ``n`` (units of the text), ``form`` (plain, psm or
    spm), ``prefix_chars`` and ``middle_chars`` (null if plain) and ``output``, the text to
    train on. ``percent`` of the documents are reordered, ``suffix_first_percent`` of
    those with the suffix first.
    """
    if unit not in END_CLASSES:
        raise ValueError(f"unit must be one of {', '.join(END_CLASSES)}")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, size = [], [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc_id)
                texts.append(text.as_py() or b"")
                size += len(texts[-1])
                if size >= BLOCK_BYTES:
                    yield _cut(ids, texts, unit, seed, percent, suffix_first_percent)
                    ids, texts, size = [], [], 0
            if ids:
                yield _cut(ids, texts, unit, seed, percent, suffix_first_percent)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary"))
    return rows.mapInArrow(scan, CUT_SCHEMA).withColumn("output", F.col("output").cast("string"))


def original_text(output: Column, form: Column) -> Column:
    """The text that was reordered, from what :func:`fill_in_middle` made of it."""

    def after(text: Column, marker: str) -> Column:
        return F.substring(text, F.locate(marker, text) + F.lit(len(marker)), F.length(text))

    def up_to(text: Column, marker: str) -> Column:
        return F.substring_index(text, marker, 1)

    middle = after(output, MIDDLE)
    prefix_first = F.concat(up_to(after(output, PREFIX), SUFFIX), middle, up_to(after(output, SUFFIX), MIDDLE))
    suffix_first = F.concat(up_to(after(output, PREFIX), MIDDLE), middle, up_to(after(output, SUFFIX), PREFIX))
    return F.when(form == "psm", prefix_first).when(form == "spm", suffix_first).otherwise(output)


def documents_cut_by_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document reordered at line ends, with digests of the result and of the text
    rebuilt from it."""
    cut = fill_in_middle(read_table(spark, tables_dir, "documents"))
    digest = [
        F.sha2(text.cast("binary"), 256).alias(name)
        for text, name in ((F.col("output"), "output_sha256"), (original_text(F.col("output"), F.col("form")), "restored_sha256"))
    ]
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digest)
