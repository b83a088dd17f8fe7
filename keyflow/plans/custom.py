"""User-supplied Python logic: predicates, mappers, joiners, flat maps and folds.

Where a built-in expression cannot say what a user means, the user passes a Python
function over pandas Series. It runs as an Arrow-batched ``pandas_udf`` wherever a
column is accepted, so Spark still partitions and shuffles the work. A fold, which
is order-sensitive and may not be associative, runs per key in seq order through
``mapInPandas`` over key-partitioned, sorted data, carrying the accumulator across
Arrow batches so no key has to fit in memory.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from itertools import islice
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.operators.joins import snapshot_lookup
from keyflow.operators.ordered import bucket_width
from keyflow.operators.tables import table_from_log
from keyflow.plans.balances import stored_transactions
from keyflow.plans.enrichment import purchases_of
from keyflow.plans.preferences import ALLOWED_COLOURS
from keyflow.session import apply_job_settings
from keyflow.sources.logs import read_log, records
from keyflow.streaming.feed import ship_package_by_value

SeriesFn = Callable[..., pd.Series]


def user_column(fn: SeriesFn, return_type: str, *cols: Column) -> Column:
    """A user's function of pandas Series as a column (vectorized, Arrow-batched)."""
    return F.pandas_udf(fn, return_type)(*cols)


def apply_record_functions(
    log: DataFrame,
    predicate: SeriesFn | None = None,
    key_mapper: SeriesFn | None = None,
    value_mapper: SeriesFn | None = None,
    post_predicate: SeriesFn | None = None,
) -> DataFrame:
    """Run user functions over each record of a log, in the order a stream job
    applies them: a predicate on (key, value), a key mapper and a value mapper on
    (key, value), then a predicate on the mapped (key, value)."""
    ship_package_by_value()
    out = log
    if predicate is not None:
        out = out.where(user_column(predicate, "boolean", F.col("key"), F.col("value")))
    new_key = F.col("key") if key_mapper is None else user_column(key_mapper, "string", F.col("key"), F.col("value"))
    new_value = (
        F.col("value") if value_mapper is None else user_column(value_mapper, "string", F.col("key"), F.col("value"))
    )
    out = out.select(*[c for c in out.columns if c not in ("key", "value")], new_key.alias("key"), new_value.alias("value"))
    if post_predicate is not None:
        out = out.where(user_column(post_predicate, "boolean", F.col("key"), F.col("value")))
    return out


def flat_map_values(log: DataFrame, fn: SeriesFn) -> DataFrame:
    """Turn each record's value into zero or more values with the same key; ``fn``
    maps a Series of values to a Series of lists. Output adds ``pos``."""
    ship_package_by_value()
    produced = user_column(fn, "array<string>", F.col("value"))
    return log.select(
        *[c for c in log.columns if c != "value"], F.posexplode(produced).alias("pos", "value")
    )


def apply_table_function(log: DataFrame, function: type, columns: str, *arguments: str) -> DataFrame:
    """Add to every row the rows that a user's table function yields for it.

    ``function`` is a class whose ``eval`` takes the values of the ``arguments`` columns and
    yields tuples of the typed ``columns`` (such as ``"pos int, word string"``). A row for
    which it yields nothing is left out. Unlike a flat map, one call gives several columns.
    """
    ship_package_by_value()
    produce = F.udtf(function, returnType=columns)
    return log.lateralJoin(produce(*[F.col(a).outer() for a in arguments]))


def join_values(joined: DataFrame, joiner: SeriesFn, return_type: str, left: str, right: str, name: str) -> DataFrame:
    """Add ``name``: what a user's joiner makes of the two values that a lookup brought
    together. After a left lookup the ``right`` value is null where the table had none."""
    ship_package_by_value()
    return joined.withColumn(name, user_column(joiner, return_type, F.col(left), F.col(right)))


# Rows of one key that a mergeable fold handles in one piece.
ROWS_PER_PIECE = 1_000_000

# Results that a fold hands on together: a frame costs far more than a row.
RESULTS_PER_FRAME = 1_000


def in_frames(rows: Iterator[dict], columns: list[str]) -> Iterator[pd.DataFrame]:
    """Rows as data frames of bounded size. Whole numbers stay whole beside nulls."""
    while some := list(islice(rows, RESULTS_PER_FRAME)):
        given = pd.DataFrame(some, columns=columns, dtype=object)
        typed = given.infer_objects()
        # Beside nulls, whole numbers would become floats.
        yield typed.assign(**{c: given[c] for c in columns if typed[c].dtype == float and typed[c].hasnans})


def fold_by_key(
    df: DataFrame,
    key: str,
    order: str,
    init: Callable[[], Any],
    step: Callable[[Any, dict], Any],
    finish: Callable[[Any], dict],
    schema: T.StructType,
    merge: Callable[[Any, Any], Any] | None = None,
    rows_per_piece: int = ROWS_PER_PIECE,
) -> DataFrame:
    """Fold each key's rows in ``order`` with a user initializer and step function.

    Rows are hash-partitioned by key and sorted within partitions, then folded in a
    single pass per partition: the accumulator of the current key is carried across
    Arrow batches and emitted (through ``finish``) when the key changes. Memory stays
    at one batch, one accumulator and some results, however large a key is.

    Without ``merge`` a key is folded by one task. With it, ``merge(earlier, later)``
    combines the accumulators of two stretches of a key; rows are then folded in pieces
    of consecutive order, so a hot key is spread over many tasks, and the pieces'
    accumulators are merged in order.
    """
    ship_package_by_value()
    key_field = schema[key].name

    def fold(batches: Iterator[pd.DataFrame], parts: list[str], start, advance) -> Iterator[tuple[tuple, Any]]:
        current, acc = None, None
        for batch in batches:
            for row in batch.to_dict("records"):
                group = tuple(row[p] for p in parts)
                if group != current:
                    if current is not None:
                        yield current, acc
                    current, acc = group, start()
                acc = advance(acc, row)
        if current is not None:
            yield current, acc

    def finished(batches: Iterator[pd.DataFrame], start, advance) -> Iterator[pd.DataFrame]:
        results = ({key_field: k, **finish(acc)} for (k,), acc in fold(batches, [key], start, advance))
        return in_frames(results, schema.fieldNames())

    # With their number given, partitions are not merged for being small: a fold's time goes
    # with its rows and keys, however few bytes they have.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if merge is None:
        arranged = df.repartition(tasks, key).sortWithinPartitions(key, order)
        return arranged.mapInPandas(lambda batches: finished(batches, init, step), schema)

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        folded = fold(batches, [key, "__piece"], init, step)
        results = ({key: k, "__piece": piece, "__acc": pickle.dumps(acc)} for (k, piece), acc in folded)
        return in_frames(results, [key, "__piece", "__acc"])

    def join(acc: Any, row: dict) -> Any:
        later = pickle.loads(row["__acc"])
        return later if acc is None else merge(acc, later)

    width = bucket_width(df, order, rows_per_piece)
    cut = df.withColumn("__piece", F.floor(F.col(order) / width)).repartition(tasks, key, "__piece")
    partial = cut.sortWithinPartitions(key, "__piece", order).mapInPandas(
        pieces, f"`{key}` {df.schema[key].dataType.simpleString()}, __piece long, __acc binary"
    )
    arranged = partial.repartition(tasks, key).sortWithinPartitions(key, "__piece")
    return arranged.mapInPandas(lambda batches: finished(batches, lambda: None, join), schema)


# --- examples of user functions, used by the jobs below ---------------------------------

def has_comma(keys: pd.Series, values: pd.Series) -> pd.Series:
    return values.str.contains(",", regex=False).fillna(False).astype(bool)


def user_of_line(keys: pd.Series, values: pd.Series) -> pd.Series:
    return values.str.split(",", n=1).str[0].str.lower()


def colour_of_line(keys: pd.Series, values: pd.Series) -> pd.Series:
    return values.str.split(",").str[1].str.lower()


def is_allowed_colour(keys: pd.Series, values: pd.Series) -> pd.Series:
    return values.isin(ALLOWED_COLOURS)


def split_words(values: pd.Series) -> pd.Series:
    """Lower-case and split at runs of characters other than ASCII letters, digits
    and underscore, dropping empty pieces at the end; the empty first piece stays
    only for an empty line or one holding a word character."""
    import re

    separator = re.compile(r"[^A-Za-z0-9_]+")
    word_char = re.compile(r"[A-Za-z0-9_]")

    def split(text):
        if text is None:
            return None
        lowered = text.lower()
        pieces = separator.split(lowered)
        while pieces and pieces[-1] == "":
            pieces.pop()
        if lowered == "":
            return [""]
        if pieces and pieces[0] == "" and not word_char.search(lowered):
            return []
        return pieces

    return values.map(split)


class DescribeWords:
    """The words of a line, with what a lexicon keeps about each: whether the line begins
    with it, its length, and its value if it is a whole number of up to 18 digits."""

    def eval(self, line: str):
        for pos, word in enumerate(split_words(pd.Series([line]))[0] or []):
            number = int(word) if word.isascii() and word.isdigit() and len(word) <= 18 else None
            yield pos, word, pos == 0, len(word), number


WORD_COLUMNS = "pos int, word string, opens_line boolean, n_chars int, number bigint"

def purchase_with_profile(purchases: pd.Series, profiles: pd.Series) -> pd.Series:
    """The text of an enriched purchase; one without a profile says so."""
    known = "[" + profiles + "]"
    return "Purchase=" + purchases + ",UserInfo=" + known.where(profiles.notna(), "null")


BALANCE_FOLD_SCHEMA = T.StructType(
    [
        T.StructField("account", T.StringType()),
        T.StructField("txn_count", T.LongType()),
        T.StructField("balance", T.LongType()),
        T.StructField("last_ms", T.LongType()),
    ]
)


def balance_init() -> dict:
    return {"count": 0, "balance": 0, "time": 0}


def balance_step(acc: dict, row: dict) -> dict:
    return {
        "count": acc["count"] + 1,
        "balance": acc["balance"] + int(row["amount"]),
        "time": max(acc["time"], int(row["txn_ms"])),
    }


def balance_merge(earlier: dict, later: dict) -> dict:
    return {
        "count": earlier["count"] + later["count"],
        "balance": earlier["balance"] + later["balance"],
        "time": max(earlier["time"], later["time"]),
    }


def balance_finish(acc: dict) -> dict:
    return {"txn_count": acc["count"], "balance": acc["balance"], "last_ms": acc["time"]}


# --- jobs -------------------------------------------------------------------------------

def custom_scalar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The colour-choice cleaning done with user functions: keep lines with a comma,
    key each by its lower-cased user, map its value to the lower-cased colour, keep
    allowed colours. Gives the rows of the built-in choice log."""
    apply_job_settings(spark)
    lines = records(read_log(spark, tables_dir, "choice_log"), "key", "value").where(F.col("value").isNotNull())
    cleaned = apply_record_functions(
        lines, predicate=has_comma, key_mapper=user_of_line, value_mapper=colour_of_line,
        post_predicate=is_allowed_colour,
    )
    return cleaned.select("seq", F.col("key").alias("user"), F.col("value").alias("colour"))


def custom_flat_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines split into words by a user function; gives the rows of the built-in
    tokenizer (seq, pos, word)."""
    apply_job_settings(spark)
    lines = records(read_log(spark, tables_dir, "line_log"), "key", "value").where(F.col("value").isNotNull())
    return flat_map_values(lines, split_words).select("seq", "pos", F.col("value").alias("word"))


def custom_table_function(
    spark: SparkSession, tables_dir: str, function: type = DescribeWords, columns: str = WORD_COLUMNS
) -> DataFrame:
    """Lines turned into rows of several typed columns by a user's table function. By
    default the built-in tokenizer's words, each with its length and numeric value."""
    apply_job_settings(spark)
    lines = records(read_log(spark, tables_dir, "line_log"), "value").where(F.col("value").isNotNull())
    return apply_table_function(lines, function, columns, "value").drop("value")


def custom_joiner(
    spark: SparkSession, tables_dir: str, joiner: SeriesFn = purchase_with_profile, return_type: str = "string"
) -> DataFrame:
    """Every purchase looked up in the final profile table and combined with the profile
    by a user's joiner. By default it gives the text of the built-in enrichment."""
    apply_job_settings(spark)
    purchases = purchases_of(records(read_log(spark, tables_dir, "purchase_log"), "key", "value"))
    table = table_from_log(records(read_log(spark, tables_dir, "profile_log"), "key", "value"))
    joined = snapshot_lookup(purchases, table, F.col("user"), how="left", out="profile")
    return join_values(joined, joiner, return_type, "purchase", "profile", "enriched").select(
        "seq", "user", "purchase", "profile", "enriched"
    )


def balance_custom_fold(
    spark: SparkSession, tables_dir: str, rows_per_piece: int = ROWS_PER_PIECE
) -> DataFrame:
    """Each account's transactions folded in seq order by user Python functions
    (count, sum, latest time); gives the rows of the built-in balances."""
    apply_job_settings(spark)
    txns = stored_transactions(read_log(spark, tables_dir, "txn_log"), "balance_custom_fold").select(
        "account", "seq", "amount", F.unix_millis("txn_time").alias("txn_ms")
    )
    folded = fold_by_key(
        txns, "account", "seq", balance_init, balance_step, balance_finish, BALANCE_FOLD_SCHEMA,
        merge=balance_merge, rows_per_piece=rows_per_piece,
    )
    return folded.select(
        "account", "txn_count", "balance",
        F.greatest(F.timestamp_millis("last_ms"), F.lit("1970-01-01 00:00:00").cast("timestamp")).alias("last_time"),
    )
