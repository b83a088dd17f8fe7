"""Small hand-built logs with odd rows, written as a tables folder.

Every user, account, line and profile below is made up for the tests. The rows
cover the classic demo cases (word splitting, colour retraction, late and negative
transactions, profile updates and deletes) plus repeated deliveries, retried sends,
null keys and values, malformed JSON and keys that differ only in case or spacing.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import SparkSession

from keyflow.sources.logs import SCHEMAS

BASE = dt.datetime(2026, 3, 2, 0, 0, 0)


def _ts(seq: int) -> dt.datetime:
    return BASE + dt.timedelta(seconds=seq)


LINES = [
    (0, None, "Red fish blue FISH"),
    (1, "src-a", "one fish, two fish!"),
    (1, "src-a", "one fish, two fish!"),  # delivered twice
    (2, None, " leading"),
    (3, None, ""),
    (4, None, "!!!"),
    (5, None, "don't snake_case 42"),
    (6, None, "Café über"),
    (7, None, None),
    (8, None, "　"),
    (9, None, "tab\tsep"),
]

CHOICES = [
    (0, None, "ann,blue"),
    (1, None, "ben,green"),
    (2, "tag", "Ann,RED"),
    (2, "tag", "Ann,RED"),  # delivered twice
    (3, None, "cy,red"),
    (4, None, "nocomma"),
    (5, None, "ben,yellow"),
    (6, None, "cy,red,extra"),
    (7, None, "dee, red"),
    (8, None, "eve,"),
    (9, None, None),
    (10, None, ",Green"),
    (11, None, "eve,,red"),
]


def _txn(name, amount, time, **extra):
    body = {}
    if name is not ...:
        body["name"] = name
    if amount is not ...:
        body["amount"] = amount
    if time is not ...:
        body["time"] = time
    body.update(extra)
    return json.dumps(body, separators=(",", ":"))


# (seq, key, value, producer_id, producer_seq)
TXNS = [
    (0, "ann", _txn("ann", 10, "2024-01-01T00:00:01Z"), 1, 0),
    (1, "ben", _txn("ben", 0, "2024-01-01T00:00:02Z"), 1, 1),
    (2, "ann", _txn("ann", 99, "2024-01-01T00:00:01.500Z"), 1, 2),
    (3, "ann", _txn("ann", 5, "2024-01-01T00:00:00Z"), 1, 3),
    (3, "ann", _txn("ann", 5, "2024-01-01T00:00:00Z"), 1, 3),  # delivered twice
    (4, "ben", _txn("ben", -7, "2024-01-01T00:00:03.123999Z"), 1, 4),
    (5, "cy", _txn("cy", 1, "1969-12-31T23:59:59Z"), 1, 5),
    (6, "ann", _txn("ann", 99, "2024-01-01T00:00:01.500Z"), 1, 2),  # retry of seq 2
    (8, "dee", "{}", 2, 0),
    (9, "dee", "bad", 2, 1),
    (10, None, _txn("x", 3, "2024-01-01T00:00:00Z"), 2, 2),
    (11, "dee", None, 2, 3),
    (12, "dee", _txn(..., "12", "2024-01-02"), 2, 4),
    (13, "eve", _txn(..., "7.9", "2024-01-01T00:00:00Z"), 2, 5),
    (14, "eve", '{"time": "2024-01-01T00:00:00Z", "amount": true, "name": "EVE"}', 2, 6),
    (15, "eve", _txn(..., None, "2024-01-01T00:00:00.1Z"), 2, 7),
    (16, "eve", _txn(..., 5, 12), 2, 8),
    (17, "eve", _txn(..., "x", "2024-02-30T00:00:00Z"), 2, 9),
    (18, "fay", _txn(..., 2147483647, "2024-01-01T00:00:00Z"), 3, 0),
    (19, "fay", _txn(..., 1, "2024-01-01T00:00:01Z"), 3, 1),
    (20, "gus", '{"name":"gus","amount":4,"time":"2024-01-01T00:00:0', 3, 2),  # cut off
]

PROFILES = [
    (0, "ann", "First=Ann"),
    (3, "ann", "First=Annie"),
    (6, "cy", "First=Cy"),
    (8, "cy", None),
    (9, "dee", "First=Dee"),
    (10, "dee", None),
    (10, "dee", None),  # delivered twice
    (15, "eve", ""),
    (17, "ANN", "First=Upper"),
    (18, " ann", "First=Spaced"),
]

PURCHASES = [
    (1, "ann", "tea"),
    (2, "ben", "pen"),
    (4, "ann", "jam"),
    (4, "ann", "jam"),  # delivered twice
    (5, "cy", "map"),
    (7, "cy", "ink"),
    (11, "dee", "hat"),
    (12, None, "lost"),
    (13, "ann", None),
    (14, "Ann ", "cup"),
    (16, "eve", "pin"),
]


def write_fixture_tables(spark: SparkSession, folder: str) -> str:
    def plain(rows):
        return [(seq, key, value, _ts(seq)) for seq, key, value in rows]

    logs = {
        "line_log": plain(LINES),
        "choice_log": plain(CHOICES),
        "profile_log": plain(PROFILES),
        "purchase_log": plain(PURCHASES),
        "txn_log": [(seq, key, value, _ts(seq), pid, pseq) for seq, key, value, pid, pseq in TXNS],
    }
    for name, rows in logs.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
