"""Revisits against a plain search, on made-up captures."""

import datetime as dt
import random

import pytest

from keyflow.llm import revisits as R

SCHEMA = "record_id long, url string, captured_at timestamp, is_revisit boolean, status int, headers map<string,string>, body string"


def at(minute):
    return None if minute is None else dt.datetime(2026, 1, 1) + dt.timedelta(minutes=minute)


@pytest.mark.parametrize(
    "url, same",
    [
        ("https://www.Example.com:443/a/?b=2&a=1&utm_source=x#top", "http://example.com/a?a=1&b=2"),
        ("//user@example.com", "HTTP://example.com/"),
        ("http://e.com/A", "http://e.com/A/?ref=1"),
    ],
)
def test_canonical_url(spark, url, same):
    row = spark.createDataFrame([(url, same)], "a string, b string").select(R.canonical_url("a"), R.canonical_url("b")).first()
    assert row[0] == row[1]


def test_latest_earlier_response(spark):
    rng = random.Random(3)
    rows = []
    for i in range(400):
        revisit = rng.random() < 0.5
        rows.append((i, f"http://h{rng.choice([0, 0, 0, 1, 2])}.org/", at(rng.randrange(150)), revisit, 304 if revisit else rng.choice([200, 200, 404]), {"ETag": rng.choice("ab")}, None))
    rows += [(900, None, at(1), True, 304, None, None), (901, "http://h1.org", None, True, 304, None, None), (902, "not a url", at(5), True, 304, None, None)]
    rows.append(rows[-1])
    got = R.resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()
    result = {r["record_id"]: (r["outcome"], r["response_id"]) for r in got}
    assert len(got) == sum(r[3] for r in rows)
    for i, url, when, revisit, _, headers, _ in rows:
        if not revisit:
            continue
        earlier = [(r[2], r[0], r[5]) for r in rows if url and when and r[2] and not r[3] and r[4] == 200 and r[1] == url and r[2] < when]
        if not earlier:
            assert result[i] == (R.NO_RESPONSE, None)
        else:
            _, response, old = max(earlier, key=lambda x: x[:2])
            assert result[i] == ((R.RESOLVED, response) if old == headers else (R.CHANGED, None))


def test_headers_and_bodies(spark):
    stored = {"ETag": '"x"', "Content-Type": "text/html", "Cache-Control": "no-store", "Server": "s"}
    answer = {"etag": 'W/"x"', "content-type": "text/plain", "CACHE-CONTROL": "max-age=5", "Connection": "close", "Age": "1"}
    rows = [
        (1, "http://e.com/", at(0), False, 200, stored, "the page"),
        (2, "http://e.com/", at(1), True, 304, answer, None),
        (3, "http://e.com/", at(2), True, 304, None, None),
        (4, "http://e.com/", at(2), True, 304, {"Last-Modified": "now", "ETag": ""}, None),
    ]
    captures = spark.createDataFrame(rows, SCHEMA)
    got = {r["record_id"]: r for r in R.with_bodies(R.resolve_revisits(captures), captures).collect()}
    assert got[2]["headers"] == {"etag": 'W/"x"', "content-type": "text/html", "cache-control": "max-age=5", "server": "s", "age": "1"}
    assert all(got[i]["body"] == "the page" and got[i]["response_at"] == at(0) for i in (2, 3, 4))
    assert R.resolve_revisits(captures.limit(0)).count() == 0
