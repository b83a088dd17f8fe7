"""Wire formats of the logs: UTF-8 text, 8-byte longs, JSON values, ISO-8601 time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accepted transaction time text: YYYY-MM-DDThh:mm:ss, an optional fraction of 1 to 9
# digits, then Z and nothing more.
INSTANT_TEXT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z\z"
# Text that holds a number: whole with optional decimals, or any form with an exponent.
WHOLE_NUMBER = r"^([+-]?\d+)(\.\d*)?\z"
ANY_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
EPOCH = "1970-01-01 00:00:00"


# --- UTF-8 ----------------------------------------------------------------------

def to_utf8(text: Column) -> Column:
    """Text to UTF-8 bytes; null stays null, '' gives zero bytes."""
    return F.encode(text, "UTF-8")


def from_utf8(data: Column) -> Column:
    return F.decode(data, "UTF-8")


# --- 64-bit integers ---------------------------------------------------------------

def long_to_bytes(n: Column) -> Column:
    """8-byte big-endian two's complement (3 -> 0000000000000003, -1 -> FF..FF)."""
    return F.unhex(F.lpad(F.hex(n.cast("long")), 16, "0"))


def bytes_to_long(data: Column) -> Column:
    """Inverse of :func:`long_to_bytes`."""
    return F.conv(F.hex(data), 16, -10).cast("long")


# --- JSON ----------------------------------------------------------------------------

def with_parsed_json(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add the variant ``name``: an array that begins with the JSON value of ``text``. See
    :func:`json_object_alone`.

    Every text is parsed once: the array comes out of a generator, and the optimizer neither
    repeats a generator's input nor moves filters below it.
    """
    return rows.select("*", F.explode(F.array(F.try_parse_json(_marked(F.col(text))))).alias(name))


def _marked(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]"))


def json_object_alone(text: Column, parsed: Column) -> Column:
    """Whether the text is one JSON object and nothing else; never null.

    Spark's parser ignores what follows the first value. The text is therefore parsed
    as the first of two elements, the second being the text's hash: anything behind the
    object shifts or hides it. An object that repeats a field is not accepted, as
    readers disagree on which of its values counts.
    """
    alone = (F.try_variant_get(parsed, "$[1]", "bigint") == F.xxhash64(text)) & F.try_variant_get(parsed, "$[2]", "variant").isNull()
    return F.coalesce(text.rlike(r"^[ \t\n\r]*\{") & alone, F.lit(False))


def parse_json_object(text: Column) -> Column:
    """Variant of a text that is one JSON object and nothing else, or null."""
    # The lambda's argument is computed once, however often it is used.
    parsed = F.array(F.try_parse_json(_marked(text)))
    return F.get(F.transform(parsed, lambda p: F.when(json_object_alone(text, p), F.try_variant_get(p, "$[0]", "variant"))), F.lit(0))


def json_type(v: Column) -> Column:
    """Type name of a variant value: STRING, BIGINT, DECIMAL(p,s), BOOLEAN, VOID ..."""
    return F.schema_of_variant(v)


def json_text(v: Column) -> Column:
    """The value when it is JSON text, else null (numbers are not coerced)."""
    return F.when(json_type(v) == F.lit("STRING"), F.try_variant_get(v, "$", "string"))


def json_as_long(v: Column) -> Column:
    """Lenient integer reading of a JSON value.

    An integer stays as is; a decimal, or a string holding a number, is truncated
    toward zero ('12' -> 12, 7.9 and '7.9' -> 7); true -> 1, false -> 0; null,
    other text and values out of the 64-bit range -> 0. The digits before the point are
    read as text, so long decimals lose nothing.
    """
    text = F.trim(F.try_variant_get(v, "$", "string"))
    number = (
        F.when(text.rlike(WHOLE_NUMBER), F.regexp_extract(text, WHOLE_NUMBER, 1).try_cast("long"))
        .when(text.rlike(ANY_NUMBER), text.try_cast("decimal(38,18)").try_cast("long"))
        .when(json_type(v) == "BOOLEAN", F.try_variant_get(v, "$", "boolean").cast("long"))
    )
    return F.coalesce(number, F.lit(0).cast("long"))


# --- Instants ----------------------------------------------------------------------

def parse_instant(text: Column) -> Column:
    """ISO-8601 UTC text to a timestamp cut to whole milliseconds.

    Null when the text does not have the accepted shape or names no real calendar
    instant (such as February 30th).
    """
    ok_shape = text.rlike(INSTANT_TEXT)
    # Texts with up to three digits of a second's fraction have nothing to cut.
    cut = F.when(F.length(text) > len("2000-01-01T00:00:00.000Z"), F.regexp_replace(text, r"(\.\d{3})\d+Z$", "$1Z")).otherwise(text)
    return F.when(ok_shape, cut.try_cast("timestamp"))


def millis(ts: Column) -> Column:
    return F.unix_millis(ts)


def floor_at_epoch(ts: Column) -> Column:
    """The instant, but never before 1970-01-01T00:00:00Z."""
    return F.greatest(ts, F.lit(EPOCH).cast("timestamp"))


def format_instant(ts: Column) -> Column:
    """UTC text with millisecond precision, omitting a zero fraction:
    1970-01-01T00:00:01.500Z, 1970-01-01T00:00:00Z. Needs the session zone UTC."""
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    ms = F.pmod(F.unix_millis(ts), F.lit(1000))
    return F.when(
        ms == 0, F.concat(whole, F.lit("Z"))
    ).otherwise(F.concat(whole, F.lit("."), F.lpad(ms.cast("string"), 3, "0"), F.lit("Z")))
