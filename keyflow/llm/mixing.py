"""Mixing corpus sources to target weights by repeating or thinning documents.

Every source gets a share of the words that the mix should hold, in proportion to its
weight, but never more than ``max_repeats`` times what it has; the excess goes to the
other sources by weight. A source's repetition rate is its target over its size. Each
document is taken floor(rate) times, plus once more with a probability equal to the
rest of the rate, decided by a hash of its id, so reruns agree.

Defined results for odd rows: a null or blank text has size 0 (it is copied like any
other document of its source); null is a source of its own, last in order; a source
without words has target 0 and its documents are not taken; repeated ids share one
decision; an empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.tables import read_table, store, unit_hash, word_array

# Weights given to the sources in code point order, repeating.
DEFAULT_WEIGHTS = (5.0, 2.0, 1.0)
DEFAULT_MIX_SHARE = 1.5
DEFAULT_MAX_REPEATS = 2.0
DEFAULT_SEED = 17


def n_words(text: Column) -> Column:
    return F.size(word_array(text)).cast("long")


def source_targets(
    sources: DataFrame,
    weights: Sequence[float] = DEFAULT_WEIGHTS,
    mix_share: float = DEFAULT_MIX_SHARE,
    max_repeats: float = DEFAULT_MAX_REPEATS,
) -> DataFrame:
    """Add ``target`` and ``rate`` to a table of one row per ``source`` with its
    ``source_size``.

    The targets are min(cap, level * weight) for one common level. In order of
    cap / weight, a source is full if the level that would hold with all earlier
    sources full reaches its own cap; the first source that is not full fixes the level.
    The two global windows run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]),
        (F.row_number().over(by_name) - 1) % len(weights) + 1,
    )
    by_fill = Window.orderBy("__fill", F.col("source").asc_nulls_last())
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    after = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything) * mix_share
    level = (total - F.coalesce(F.sum("__cap").over(before), F.lit(0.0))) / F.sum("__weight").over(after)
    open_level = F.min(F.when(F.col("__level") < F.col("__fill"), F.struct("__fill", "__level")))
    target = F.least(
        F.col("__cap"),
        F.coalesce(open_level.over(everything)["__level"] * F.col("__weight"), F.col("__cap")),
    )
    return (
        sources.withColumn("__weight", weight)
        .withColumn("__cap", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("__fill", F.col("__cap") / F.col("__weight"))
        .withColumn("__level", level)
        .withColumn("target", target)
        .withColumn(
            "rate",
            F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0),
        )
        .select("source", "source_size", "target", "rate")
    )


def copies_taken(rate: Column, doc_id: Column, seed: int = DEFAULT_SEED) -> Column:
    """How many times a document is taken: floor(rate) plus one Bernoulli copy."""
    extra = unit_hash(seed, doc_id) < rate - F.floor(rate)
    return (F.floor(rate) + extra.cast("int")).cast("int")


def with_rates(docs: DataFrame, sizes: DataFrame, **options) -> DataFrame:
    """Add ``source_size``, ``target`` and ``rate`` of its source to every row of
    ``docs``. ``sizes`` holds ``source`` and ``size`` of all documents."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = store(source_targets(sources, **options), "mixing").select(
        F.col("source").alias("__source"), "source_size", "target", "rate"
    )
    return docs.join(targets, docs["source"].eqNullSafe(targets["__source"])).drop("__source")


def mix(docs: DataFrame, seed: int = DEFAULT_SEED, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken."""
    sizes = docs.select("source", n_words(F.col("text")).alias("size"))
    renamed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("__row"), "source", "doc_id")
    rated = with_rates(renamed, sizes, **options)
    copies = copies_taken(F.col("rate"), F.col("doc_id"), seed)
    return rated.select("__row", F.explode(F.array_repeat(F.lit(0), copies))).select("__row.*")


def mixture_by_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the mix takes of every document, with its source's size and target."""
    docs = read_table(spark, tables_dir, "documents")
    sizes = store(docs.select("doc_id", "source", n_words(F.col("text")).alias("size")), "mixing")
    copies = copies_taken(F.col("rate"), F.col("doc_id"))
    return with_rates(sizes, sizes).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies).alias("taken"), "source",
        "rate", copies.alias("copies"),
    )
