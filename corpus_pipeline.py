"""From raw documents to training shards: language, near copies, benchmarks, mix, shards.

Each stage takes what the one before it kept, and its result is stored as Parquet before
the next begins, so a lost executor or a failed stage costs one stage at most. All stages
but the last return the columns of ``documents``; the last adds ``shard`` and ``slot``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyflow.llm import decontamination, language_id, mixing, sharding, simhash
from keyflow.llm.tables import read_table, store


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in which no language can be told."""
    return language_id.drop_undetermined(docs, language_id.train(docs, language_id.load_pieces()))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document of smallest id of every group of near copies."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or thin each source's documents to its target weight."""
    return mixing.mix(docs)


def cut_into_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every document, copies included, in one of 24 shards of near equal bytes."""
    return sharding.into_shards(docs, ["source", "lang", "n_chars"])


STAGES = [
    ("language ID", keep_known_languages),
    ("near-duplicates", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix_sources),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over the ``documents`` of ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, tables_dir), "corpus_pipeline")
    return docs
