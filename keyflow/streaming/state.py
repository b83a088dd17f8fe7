"""Keyed state functions for ``applyInPandasWithState``.

Each function receives one group's rows of the current micro-batch (in chunks, in no
particular order) and the group's state, and returns the rows to emit. Rows are
concatenated and sorted by ``seq`` first.

A call costs about a millisecond whatever it does, so a group holds many keys: state is
kept per bucket of keys, as arrays with one place per key. Handing a row back costs more than
making it, so results return as lists of rows, see :func:`apply_to_buckets`.

Per micro-batch a key's rows are bounded by the trigger size, so a hot key costs one
task a bounded amount of work per batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

# Groups that the keys of a stream are dealt to. A checkpoint is bound to their number.
KEY_BUCKETS = 1024


def by_bucket(records: DataFrame, key: str) -> GroupedData:
    """Group a stream by buckets of ``key``; equal keys share a bucket."""
    return records.withColumn("__bucket", F.pmod(F.xxhash64(key), F.lit(KEY_BUCKETS))).groupBy("__bucket")


def state_per_key(*fields: T.StructField) -> T.StructType:
    """The state of a bucket: an array for each field, with a place for every key."""
    return T.StructType([T.StructField(f.name, T.ArrayType(f.dataType)) for f in fields])


# Most rows handed back together.
ROWS_PER_LIST = 10_000


def apply_to_buckets(records: DataFrame, key: str, function: Callable, schema: T.StructType, state: T.StructType) -> DataFrame:
    """The rows of ``schema`` that a state function yields for each bucket of ``key``."""

    def in_lists(group: tuple, frames: Iterator[pd.DataFrame], known) -> Iterator[pd.DataFrame]:
        for rows in function(group, frames, known):
            for i in range(0, len(rows), ROWS_PER_LIST):
                part = rows.iloc[i : i + ROWS_PER_LIST]
                yield pd.DataFrame({name: [part[name].to_numpy()] for name in part})

    lists = by_bucket(records, key).applyInPandasWithState(
        in_lists, state_per_key(*schema.fields), state, "append", GroupStateTimeout.NoTimeout
    )
    return lists.select(F.inline(F.arrays_zip(*schema.fieldNames())))


def _rows(frames: Iterator[pd.DataFrame]) -> pd.DataFrame:
    frames = list(frames)
    return frames[0] if len(frames) == 1 else pd.concat(frames, ignore_index=True)


# --- de-duplication of sent records by identity -----------------------------------

# Identities are (producer_id, producer_seq), producer_seq being each producer's send
# counter. State is kept per block of BLOCK consecutive counters: a bitset of the
# counters already passed on. Blocks bound both the state and the rows of one group,
# and make far fewer groups than single identities.
BLOCK = 1024
SEND_STATE = T.StructType([T.StructField("seen", T.BinaryType())])


def first_sends_of_block(key, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Pass on, for every identity of the block not seen before, its row with the
    smallest seq; drop every later copy or retry, in this batch or any later one."""
    rows = _rows(frames)
    if rows.empty:
        return
    if len(rows) > 1:
        rows = rows.sort_values("seq", kind="stable").drop_duplicates("producer_seq", keep="first")
    seen = (
        np.unpackbits(np.frombuffer(state.get[0], dtype=np.uint8))[:BLOCK].astype(bool)
        if state.exists
        else np.zeros(BLOCK, dtype=bool)
    )
    offsets = rows["producer_seq"].to_numpy(dtype="int64") - key[1] * BLOCK
    fresh = ~seen[offsets]
    seen[offsets] = True
    state.update((np.packbits(seen).tobytes(),))
    if fresh.any():
        yield rows[fresh].drop(columns=["__block"])


# --- current colour per user, emitting count changes ------------------------------

CHOICE_STATE = state_per_key(
    T.StructField("user", T.StringType()), T.StructField("seq", T.LongType()), T.StructField("colour", T.StringType())
)
DELTA_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("delta", T.IntegerType()),
        T.StructField("user", T.StringType()),
        T.StructField("colour", T.StringType()),
    ]
)


def _after_known(state, rows: pd.DataFrame, value: str, unknown: int) -> tuple[np.ndarray, ...]:
    """The users' known rows, put before the new ``rows``: for each row its user, the user's
    number, ``seq``, value, and whether it is new; then every user's known seq, or ``unknown``."""
    users, seqs, values = state.get if state.exists else ([], [], [])
    names = np.concatenate([np.array(users, object), rows["user"].to_numpy(dtype=object)])
    numbers, distinct = pd.factorize(names, use_na_sentinel=False)
    last = np.full(len(distinct), unknown, "int64")
    last[numbers[: len(users)]] = seqs
    return (
        names, numbers, np.concatenate([np.array(seqs, "int64"), rows["seq"].to_numpy(dtype="int64")]),
        np.concatenate([np.array(values, object), rows[value].to_numpy(dtype=object)]), np.arange(len(names)) >= len(users), last,
    )


def colour_changes(key, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Each user's choices in seq order become (previous colour, -1), (colour, +1).

    The choice of greatest seq is the current one. A repeated delivery, or a choice that
    arrives after a later one of the same user, therefore changes nothing.
    """
    names, users, seqs, colours, new, last = _after_known(state, _rows(frames), "colour", np.iinfo("int64").min)
    kept = np.flatnonzero(~new | (seqs > last[users]))
    order = kept[np.lexsort((seqs[kept], users[kept]))]
    same_user = np.diff(users[order], prepend=-1) == 0
    order = order[~(same_user & (np.diff(seqs[order], prepend=-1) == 0))]
    same_user = np.diff(users[order], prepend=-1) == 0
    fresh = new[order]
    if not fresh.any():
        return
    current = order[np.append(~same_user[1:], True)]  # the last row of every user
    state.update((names[current].tolist(), seqs[current].tolist(), colours[current].tolist()))
    before = np.where(same_user, np.roll(colours[order], 1), None)
    changes = np.column_stack([before, colours[order]])[fresh].ravel()
    real = np.array([c is not None for c in changes])
    chosen = order[fresh]
    yield pd.DataFrame(
        {"seq": np.repeat(seqs[chosen], 2)[real], "delta": np.tile(np.array([-1, 1], "int32"), len(chosen))[real],
         "user": np.repeat(names[chosen], 2)[real], "colour": changes[real]}
    )


# --- current profile per user, enriching purchases ----------------------------------

# Users without any profile record have no place; deleted ones have a null profile.
PROFILE_STATE = state_per_key(
    T.StructField("user", T.StringType()), T.StructField("seq", T.LongType()), T.StructField("profile", T.StringType())
)
ENRICHED_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("user", T.StringType()),
        T.StructField("purchase", T.StringType()),
        T.StructField("profile", T.StringType()),
        T.StructField("seen", T.BooleanType()),
    ]
)


def enrich_with_profile(key, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Apply each user's profile changes and purchases in seq order; every purchase is
    emitted with the profile current at that point (null when none or deleted) and
    ``seen``, whether any profile record came before it.

    A purchase that arrives in a later batch than newer records gets the profile current
    on its arrival. A profile change that arrives after a newer one is superseded.
    Repeated deliveries must be dropped before.
    """
    rows = _rows(frames)
    names, users, seqs, values, new, last = _after_known(state, rows, "value", -1)
    sides = np.concatenate([np.zeros(len(names) - len(rows), "int64"), rows["side"].to_numpy(dtype="int64")])
    # A user's known profile comes first; at equal seq the purchase comes first.
    order = np.lexsort((-sides, seqs, new, users))
    names, users, seqs, values, new, sides = (a[order] for a in (names, users, seqs, values, new, sides))
    change = new & (sides == 0) & (seqs > last[users])
    place = np.arange(len(users))
    first = np.diff(users, prepend=-1) != 0
    # The row that holds the current profile; one before the user's first row means none.
    current = np.maximum.accumulate(np.where(change | ~new, place, -1))
    seen = current >= np.maximum.accumulate(np.where(first, place, 0))
    if change.any():
        kept = current[np.append(first[1:], True) & seen]
        profiles = [None if pd.isna(v) else v for v in values[kept]]
        state.update((names[kept].tolist(), seqs[kept].tolist(), profiles))
    bought = sides == 1
    if bought.any():
        yield pd.DataFrame(
            {"seq": seqs[bought], "user": names[bought], "purchase": values[bought],
             "profile": np.where(seen, values[current], None)[bought], "seen": seen[bought]}
        )
