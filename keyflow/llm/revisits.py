"""Filling in web captures that say only "not modified since".

A crawler that asks whether a page has changed may get a short answer without a body,
archived as a revisit record. Its content is that of the latest earlier full response
for the same canonical URL. The answer's validators must agree with that response: the
entity tags if both have one (weak tags compare as strong ones), else the modification
times. A revisit without validators is taken on trust.

The resolved record has the earlier response's headers, updated by those of the answer,
except headers that describe the body or the connection.

The as-of join is a running maximum per URL that is cut into buckets of time, so a URL
with very many captures is spread over many tasks. Bodies are joined afterwards, by
record id.

Defined results for odd rows: a null or unparsable URL matches only the very same text,
and null matches nothing; rows without a time resolve nothing and are not resolved;
captures of the same instant are not earlier; of several earlier responses of one
instant the one of largest id is taken; repeated revisit rows each get a result; null
headers count as none, and of repeated headers the last counts; an empty table gives no
rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.tables import store
from keyflow.operators.ordered import Agg, bucket_width, running

RESOLVED, CHANGED, NO_RESPONSE = "resolved", "validators_differ", "no_earlier_response"

# Headers of an answer that must not replace the stored response's.
KEPT_HEADERS = (
    "connection", "content-encoding", "content-length", "content-md5", "content-range", "content-type",
    "keep-alive", "proxy-authenticate", "proxy-authorization", "te", "trailer", "transfer-encoding", "upgrade",
)
# Query parameters that do not change what a page shows.
TRACKING_PARAMETER = r"^(utm_[^=]*|ref|gclid|fbclid|sessionid|jsessionid|phpsessid)(=|$)"
URL = r"(?i)^\s*(?:https?:)?//(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#:]+)(?::\d+)?([^?#]*)(?:\?([^#]*))?"


def canonical_url(url: Column) -> Column:
    """Host, path and sorted query: without scheme, port, www, fragment and tracking."""
    host = F.lower(F.regexp_extract(url, URL, 1))
    path = F.regexp_replace(F.regexp_extract(url, URL, 2), "/+$", "")
    parameters = F.filter(
        F.split(F.regexp_extract(url, URL, 3), "&"), lambda p: (p != "") & ~F.lower(p).rlike(TRACKING_PARAMETER)
    )
    query = F.when(F.size(parameters) > 0, F.concat(F.lit("?"), F.array_join(F.array_sort(parameters), "&")))
    return F.when(host == "", url).otherwise(F.concat(host, path, F.lit("/"), F.coalesce(query, F.lit(""))))


def _entries(headers: Column) -> Column:
    """Headers as an array of lower-cased names and values."""
    rows = F.transform(
        F.map_entries(headers), lambda e: F.struct(F.lower(F.trim(e["key"])).alias("name"), F.trim(e["value"]).alias("value"))
    )
    return F.coalesce(rows, F.array().cast("array<struct<name:string,value:string>>"))


def _header(entries: Column, name: str) -> Column:
    found = F.filter(entries, lambda e: (e["name"] == name) & (F.coalesce(e["value"], F.lit("")) != ""))
    return F.try_element_at(found, F.lit(-1))["value"]


def _validators_agree(new: Column, old: Column) -> Column:
    def tag(entries: Column) -> Column:
        return F.regexp_replace(_header(entries, "etag"), "^W/", "")

    def time(entries: Column) -> Column:
        return _header(entries, "last-modified")

    return F.coalesce(tag(new) == tag(old), time(new) == time(old), F.lit(True))


def merge_headers(old: Column, new: Column) -> Column:
    """The stored headers, updated by the permitted ones of the answer, as a map."""
    permitted = F.filter(new, lambda e: ~e["name"].isin(*KEPT_HEADERS))
    names = F.transform(permitted, lambda e: e["name"])
    both = F.concat(F.filter(old, lambda e: ~F.array_contains(names, e["name"])), permitted)
    # Of a header that is repeated within one record the last value counts.
    last = F.filter(both, lambda e, i: ~F.exists(F.slice(both, i + 2, F.size(both)), lambda later: later["name"] == e["name"]))
    return F.map_from_entries(F.array_sort(last))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Find each revisit's full response.

    ``captures``: ``record_id long, url, captured_at timestamp, is_revisit boolean,
    status int, headers map<string,string>``. Returns, for every revisit, ``record_id,
    url, captured_at, outcome, response_id, response_at, headers``; the last three are
    null unless the outcome is ``resolved``.
    """
    full = ~F.col("is_revisit") & (F.col("status") == 200)
    log = store(
        captures.where("captured_at is not null and url is not null").where(full | F.col("is_revisit")).select(
            "record_id", "url", "captured_at", "is_revisit",
            canonical_url(F.col("url")).alias("page"),
            F.unix_micros("captured_at").alias("at"),
            # At one instant revisits come first, so that no response of it is earlier.
            F.when(F.col("is_revisit"), F.lit(None)).otherwise(F.col("record_id")).alias("response"),
            _entries(F.col("headers")).alias("entries"),
        ),
        "revisits",
    )
    latest = Agg("found", "max", F.when(~F.col("is_revisit"), F.struct("at", "response", "entries")))
    dated = running(
        log, ["page"], ["at", "response"], [latest], width=bucket_width(log, "at"), position="at", include_current=False
    ).where("is_revisit")
    outcome = (
        F.when(F.col("found").isNull(), NO_RESPONSE)
        .when(_validators_agree(F.col("entries"), F.col("found.entries")), RESOLVED)
        .otherwise(CHANGED)
    )
    matched = dated.select("record_id", "url", "captured_at", "entries", "found", outcome.alias("outcome"))
    unplaced = captures.where("is_revisit and (captured_at is null or url is null)").select(
        "record_id", "url", "captured_at", F.lit(NO_RESPONSE).alias("outcome"),
        F.lit(None).cast("long").alias("response_id"), F.lit(None).cast("timestamp").alias("response_at"),
        F.lit(None).cast("map<string,string>").alias("headers"),
    )
    good = F.col("outcome") == RESOLVED
    return matched.select(
        "record_id", "url", "captured_at", "outcome",
        F.when(good, F.col("found.response")).alias("response_id"),
        F.when(good, F.timestamp_micros("found.at")).alias("response_at"),
        F.when(good, merge_headers(F.col("found.entries"), F.col("entries"))).alias("headers"),
    ).union(unplaced)


def with_bodies(resolved: DataFrame, captures: DataFrame, body: str = "body") -> DataFrame:
    """Add the body of each revisit's full response."""
    bodies = captures.where(~F.col("is_revisit")).select(F.col("record_id").alias("response_id"), body)
    return resolved.join(bodies, "response_id", "left").select(*resolved.columns, body)
