"""Text column expressions: case folding, tokenizing and delimited fields.

All are native Spark expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator of the classic word count: a maximal run of characters other than
# ASCII letters, digits and underscore (Java's "\W+" without Unicode classes).
ASCII_SEPARATOR = r"\W+"
ASCII_WORD_CHAR = r"\w"
# A word of any script: letters, combining marks, decimal digits, underscore.
UNICODE_WORD = r"[\p{L}\p{M}\p{Nd}_]+"


def lowercase(text: Column) -> Column:
    """Unicode default lower-casing, independent of any locale."""
    return F.lower(text)


def tokenize(text: Column) -> Column:
    """Split lower-cased text into words the way a Java ``split("\\W+")`` does.

    Empty pieces at the end are dropped. The empty first piece that a leading
    separator or an empty line produces is kept only when the line is empty or
    holds at least one word character, so ``""`` gives ``[""]``, ``" a"`` gives
    ``["", "a"]`` and ``"!!!"`` gives ``[]``. A null line gives null.
    """
    lowered = F.lower(text)
    keeps_empty_head = (lowered == F.lit("")) | lowered.rlike(ASCII_WORD_CHAR)
    return F.filter(
        F.split(lowered, ASCII_SEPARATOR),
        lambda piece, i: (piece != F.lit("")) | ((i == F.lit(0)) & keeps_empty_head),
    )


def tokenize_unicode(text: Column) -> Column:
    """Words of every script: maximal runs of Unicode letters, marks, decimal
    digits and underscore in the lower-cased text. Never yields an empty word."""
    return F.regexp_extract_all(F.lower(text), F.lit(UNICODE_WORD), 0)


def delimited_field(text: Column, n: int, sep: str = ",") -> Column:
    """The n-th (0-based) ``sep``-separated field, untrimmed; '' past the end."""
    return F.split_part(text, F.lit(sep), F.lit(n + 1))


def contains_text(text: Column, needle: str) -> Column:
    return text.contains(needle)


def in_allow_list(value: Column, allowed: Iterable[str]) -> Column:
    return value.isin(list(allowed))
