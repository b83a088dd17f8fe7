"""Personal data in texts: fixed patterns, extended by a skip-chain random field.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers. A person's
number often returns further on in another form that no pattern takes, such as a phone
number without its country code. The random field labels every token that could hold
personal data (it has a digit or an @ sign). Its potentials are

- a token's shape and neighbouring words, weighted by softmax regression;
- the labels of adjacent tokens;
- the labels of distant tokens that repeat each other, or end in the same digits.

The first two are learned; the last is the fixed ``AGREEMENT``. Pattern matches are fixed
evidence. Loopy message passing spreads it over the document, and a token whose best label
reaches ``MIN_MARGINAL`` becomes a further span, also in texts without any match. The
parts of a number that spaces or brackets separate become one span. Weights are learned
from the pattern matches in about ``training_documents`` documents, picked by a hash of
their ids, and from at most about ``TRAINING_ROWS`` different tokens in them.

Each occurrence of a repeated token is tied to the next one and to one that a pattern
matched, so evidence does not fade with the number of repeats, and the ties grow with the
text's length. A number that returns in parts is found by a part of ``TAIL_DIGITS`` digits;
one written in shorter parts only is not. Offsets count code points, ends are exclusive.

Defined results for odd rows: null and empty texts hold nothing; repeated rows get equal
results; with nothing to learn from, only patterns count; an empty table gives no rows.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.tables import read_table, store

KINDS = ("email", "ip", "card", "phone")
OTHER = len(KINDS)  # label of tokens without personal data

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does, so long runs are read once.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGITS = re.compile(r"[^0-9]+")
CANDIDATE = re.compile(r"[0-9@]")
# Begins only where a word does, so long words without a digit are read once.
TOKEN = re.compile(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+")
EDGES = ".,;:!?()[]{}<>\"'|*#$%&"

FEATURES = 1 << 12
FEATURES_PER_TOKEN = 7
TAIL_DIGITS = 7  # numbers that end in as many equal digits are similar
SETTLED = 1e-6  # messages that change less are not sent on
CALM_ROUNDS = 100  # after as many, messages move half way, which stops loops that swing
MAX_ROUNDS = 10_000  # for loops that swing on; over as many ties any evidence has faded
MIN_MARGINAL = 0.9
AGREEMENT = 3.0  # log weight for similar tokens with equal labels, and against others
DEFAULT_TRAINING_DOCUMENTS = 20_000
TRAINING_ROWS = 200_000
MOST_DIGITS = {2: 19, 3: 15}  # of a card and of a phone number

Span = tuple[int, int, int]  # kind, start, end


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """All pattern matches, by kind and then by start."""
    found: list[Span] = []
    floor = 0  # an address cannot reach back over the last one or over an @ sign
    for m in DOMAIN.finditer(text) if "@" in text else ():
        at = text.rfind("@", floor, m.start()) + 1
        before = text[max(at, floor) : m.start()]
        local = len(before) - len(before.rstrip(LOCAL_PART))
        if local:
            found.append((0, m.start() - local, m.end()))
        floor = m.end() if local else m.start() + 1
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            found.append((1, *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = NOT_DIGITS.sub("", m[0])
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((2, *m.span()))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 8 <= len(NOT_DIGITS.sub("", m[0])) <= 15:
            found.append((3, *m.span()))
    return found


@dataclass
class Tokens:
    """The candidate tokens of a text: spans without outer punctuation, features, labels
    of the patterns (-1: none), and ties between adjacent and between similar tokens."""

    spans: list[tuple[int, int]]
    features: np.ndarray
    labels: np.ndarray
    adjacent: np.ndarray
    similar: np.ndarray


def _features(text: str, start: int, end: int) -> list[int]:
    token = text[start:end]
    digits = len(NOT_DIGITS.sub("", token))
    before = text[max(0, start - 40) : start].split()[-1:] or [""]
    after = text[end : end + 40].split()[:1] or [""]
    marks = "".join(sorted({c for c in token if not c.isalnum()}))
    named = (
        "bias", f"digits {min(digits, 20)}", f"marks {marks[:6]}", f"letters {digits < len(token.strip('+'))}",
        f"before {before[0].lower()}", f"after {after[0].lower()}", f"dots {min(token.count('.'), 4)}",
    )
    return [zlib.crc32(name.encode("utf-8", "surrogatepass")) % FEATURES for name in named]


def similar_tokens(keys: list[str], labels: np.ndarray) -> list[tuple[int, int]]:
    """Ties between tokens of equal key: each to the one before, and each without a label
    to the last labelled one before it or, if there is none, to the first after it."""
    first, last, before, ties = {}, {}, {}, set()
    labelled = (labels >= 0).tolist()
    for i, key in enumerate(keys):
        if labelled[i]:
            first.setdefault(key, i)
    for i, key in enumerate(keys):
        if key in before:
            ties.add((before[key], i))
        before[key] = i
        if labelled[i]:
            last[key] = i
        elif key in first:
            match = last.get(key, first[key])
            ties.add((min(i, match), max(i, match)))
    return sorted(ties)


def candidate_tokens(text: str, spans: list[Span]) -> Tokens:
    found, rows, keys, adjacent = [], [], [], []
    for m in TOKEN.finditer(text):
        start = m.end() - len(m[0].lstrip(EDGES))
        end = start + len(m[0].strip(EDGES))
        if end <= start:
            continue
        i = len(found)
        if found and not text[found[-1][1] : start].strip(EDGES + " \t\n\r\x0b\x0c"):
            adjacent.append((i - 1, i))
        token = text[start:end]
        digits = NOT_DIGITS.sub("", token)
        keys.append(token.lower() if "@" in token or len(digits) < TAIL_DIGITS else digits[-TAIL_DIGITS:])
        found.append((start, end))
        rows.append(_features(text, start, end))
    labels = np.full(len(found), -1)
    starts = np.array([s for s, _ in found], int)
    ends = np.array([e for _, e in found], int)
    for kind, start, end in spans:
        labels[np.searchsorted(ends, start, "right") : np.searchsorted(starts, end)] = kind
    adjacent, similar = (np.array(ties, int).reshape(-1, 2) for ties in (adjacent, similar_tokens(keys, labels)))
    return Tokens(found, np.array(rows, int).reshape(-1, FEATURES_PER_TOKEN), labels, adjacent, similar)


@dataclass
class Field:
    """Learned potentials, as logarithms."""

    weights: np.ndarray  # feature, label
    adjacent: np.ndarray  # label, label
    similar: np.ndarray  # label, label


def marginals(own: np.ndarray, ties: np.ndarray, potentials: np.ndarray) -> np.ndarray:
    """Label probabilities by loopy message passing. ``own``: token, label; ``ties``:
    pairs of tokens, with a label by label potential each. Messages are sent until they
    settle, which is exact if no ties form a loop."""
    sender = np.concatenate([ties[:, 0], ties[:, 1]])
    receiver = np.concatenate([ties[:, 1], ties[:, 0]])
    potentials = np.concatenate([potentials, potentials.transpose(0, 2, 1)])
    back = np.roll(np.arange(len(sender)), len(ties))  # the message the other way
    messages = np.zeros((len(sender), own.shape[1]))
    belief, active = own.copy(), np.arange(len(sender))
    for i in range(MAX_ROUNDS):
        if not len(active):
            break
        outgoing = belief[sender[active]] - messages[back[active]]
        new = np.logaddexp.reduce(outgoing[:, :, None] + potentials[active], axis=1)
        change = new - np.logaddexp.reduce(new, axis=1, keepdims=True) - messages[active]
        moved = np.abs(change).max(axis=1) > SETTLED
        active, change = active[moved], change[moved] * (1.0 if i < CALM_ROUNDS else 0.5)
        messages[active] += change
        np.add.at(belief, receiver[active], change)
        due = np.zeros(len(own), bool)
        due[receiver[active]] = True
        again = due[sender]
        again[active] = True
        active = again.nonzero()[0]
    return np.exp(belief - np.logaddexp.reduce(belief, axis=1, keepdims=True))


def joined_spans(text: str, tokens: Tokens, kinds: dict[int, int]) -> list[Span]:
    """The spans of the tokens in ``kinds``, which has their labels.

    Neighbours of one kind are parts of one number if one of them is too short to be a
    number itself and both together are not too long. A bracket that closes inside a
    number belongs to it.
    """
    digits = lambda start, end: len(NOT_DIGITS.sub("", text[start:end]))
    after, spans, last = {a for a, _ in tokens.adjacent.tolist()}, [], None
    for i, kind in sorted(kinds.items()):
        start, end = tokens.spans[i]
        if last == i - 1 and last in after and spans[-1][0] == kind and kind in MOST_DIGITS:
            before = digits(*spans[-1][1:])
            if min(before, digits(start, end)) < TAIL_DIGITS and before + digits(start, end) <= MOST_DIGITS[kind]:
                start = spans.pop()[1]
        spans.append((kind, start, end))
        last = i
    opened = lambda start, end: text[start - 1 : start] == "(" and ")" in text[start:end].partition("(")[0]
    return [(kind, start - opened(start, end), end) for kind, start, end in spans]


def added_spans(text: str, spans: list[Span], field: Field) -> list[Span]:
    """Spans that the random field finds beside the patterns'."""
    if not CANDIDATE.search(text):
        return []
    tokens = candidate_tokens(text, spans)
    free = tokens.labels < 0
    if not free.any():
        return []  # nothing left to label
    own = field.weights[tokens.features].sum(axis=1)
    ties = np.concatenate([tokens.adjacent, tokens.similar])
    potentials = np.concatenate([
        np.broadcast_to(field.adjacent, (len(tokens.adjacent), *field.adjacent.shape)),
        np.broadcast_to(field.similar, (len(tokens.similar), *field.similar.shape)),
    ])
    # A known label adds a fixed term to its neighbours, so no number of them can outvote it.
    a, b = ties.T
    for known, other, table in ((a, b, potentials), (b, a, potentials.transpose(0, 2, 1))):
        told = (~free[known] & free[other]).nonzero()[0]
        np.add.at(own, other[told], table[told, tokens.labels[known[told]]])
    open_ties = free[a] & free[b]
    chance = marginals(own, ties[open_ties], potentials[open_ties])
    best = chance.argmax(axis=1)
    new = free & (best != OTHER) & (chance.max(axis=1) >= MIN_MARGINAL)
    return joined_spans(text, tokens, {int(i): int(best[i]) for i in new.nonzero()[0]})


def fit(features: np.ndarray, labels: np.ndarray, counts: np.ndarray, steps: int = 200, rate: float = 0.5) -> np.ndarray:
    """Softmax regression on sparse binary features, with weight decay."""
    weights, square = np.zeros((FEATURES, OTHER + 1)), np.full((FEATURES, OTHER + 1), 1e-6)
    target = np.eye(OTHER + 1)[labels]
    share = (counts / counts.sum())[:, None]
    for _ in range(steps):
        score = weights[features].sum(axis=1)
        error = share * (np.exp(score - np.logaddexp.reduce(score, axis=1, keepdims=True)) - target)
        gradient = 1e-4 * weights
        for column in features.T:
            np.add.at(gradient, column, error)
        square += gradient**2
        weights -= rate * gradient / np.sqrt(square)
    return weights


def learn(docs: DataFrame, training_documents: int = DEFAULT_TRAINING_DOCUMENTS) -> Field | None:
    """Learn the potentials from pattern matches; None if there are none."""
    size = docs.count()
    picked = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < (1 << 20) * min(1.0, training_documents / max(size, 1)))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(0):
                text = value.as_py()
                tokens = candidate_tokens(text, pattern_spans(text))
                labels = np.where(tokens.labels < 0, OTHER, tokens.labels)
                # An unmatched repetition of personal data teaches nothing: its label is
                # what the field is there to find.
                doubtful = np.zeros(len(labels), bool)
                for a, b in tokens.similar:
                    doubtful[[a, b]] |= (labels[[a, b]] == OTHER) & (labels[a] != labels[b])
                labels = labels.tolist()
                rows += [("token", f, label, 0) for f, label, d in zip(tokens.features.tolist(), labels, doubtful) if not d]
                rows += [("adjacent", [], labels[a], labels[b]) for a, b in tokens.adjacent if not doubtful[[a, b]].any()]
            columns = list(zip(*rows)) or [[]] * 4
            kinds = [pa.string(), pa.list_(pa.int32()), pa.int32(), pa.int32()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["what", "features", "a", "b"])

    seen = picked.where(F.col("text").rlike("[0-9@]")).select("text").mapInArrow(scan, "what string, features array<int>, a int, b int")
    different = store(seen.groupBy("what", "features", "a", "b").count(), "personal_data")
    share = min(1.0, TRAINING_ROWS / max(1, different.count()))
    drawn = F.pmod(F.xxhash64("features", "a", "b"), F.lit(1 << 20)) < share * (1 << 20)
    rows = different.where((F.col("what") == "adjacent") | drawn).collect()
    tokens = [r for r in rows if r["what"] == "token"]
    if all(r["a"] == OTHER for r in tokens):
        return None
    weights = fit(np.array([r["features"] for r in tokens]), np.array([r["a"] for r in tokens]), np.array([r["count"] for r in tokens]))
    together = np.full((OTHER + 1, OTHER + 1), 0.1)
    for r in rows:
        if r["what"] == "adjacent":
            together[r["a"], r["b"]] += r["count"]
    alone = np.outer(together.sum(axis=1), together.sum(axis=0)) / together.sum()
    return Field(weights, np.log(together / alone), AGREEMENT * (2 * np.eye(OTHER + 1) - 1))


def as_text(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in sorted(spans))


def find_personal_data(docs: DataFrame, field: Field | None) -> DataFrame:
    """``doc_id``, the pattern matches per kind, and both lists of spans as text."""
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, base, every = np.zeros((len(KINDS), batch.num_rows), np.int64), [], []
            for i, value in enumerate(batch.column(1)):
                text = value.as_py() or ""
                spans = pattern_spans(text)
                more = added_spans(text, spans, shared.value) if shared.value else []
                for kind, _, _ in spans:
                    counts[kind, i] += 1
                base.append(as_text(spans))
                every.append(as_text(spans + more))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, counts), pa.array(base, pa.string()), pa.array(every, pa.string())],
                ["doc_id", *(f"n_{k}" for k in KINDS), "pattern_spans", "spans"],
            )

    schema = "doc_id long, " + ", ".join(f"n_{k} long" for k in KINDS) + ", pattern_spans string, spans string"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, schema)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    docs = read_table(spark, tables_dir, "documents")
    found = find_personal_data(docs, learn(docs))
    return found.select(
        "doc_id", *(f"n_{k}" for k in KINDS), F.sha2(F.col("pattern_spans").cast("binary"), 256).alias("base_sha256"), "spans"
    )
