"""Asking a large table many questions: queries in bounded blocks, and the best answers of each."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from keyflow.llm.tables import store

# Answers to one query are first ranked within this many parts.
PARTS = 64


def query_blocks(queries: DataFrame, key: str, size: str, limit: int, job: str) -> Iterator[list[Row]]:
    """Hand out ``queries`` in blocks whose ``size`` column adds up to about ``limit``.

    The driver holds one block at a time, so what a search sends to its tasks is bounded,
    however many queries there are.
    """
    queries = store(queries, job)
    total = queries.agg(F.sum(size)).first()[0] or 0
    blocks = max(1, math.ceil(total / limit))
    dealt = F.pmod(F.xxhash64(key), F.lit(blocks))
    for i in range(blocks):
        block = queries.where(dealt == i).collect()
        if block:
            yield block


def best_answers(answers: DataFrame, query: str, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of every query, with their ``rank`` from 1.

    Every part of the table keeps its own first ``k`` before they are compared, so a query
    with answers from very many tasks does not gather in one.
    """
    part = Window.partitionBy(query, "__part").orderBy(*order)
    whole = Window.partitionBy(query).orderBy(*order)
    return (
        answers.withColumn("__part", F.pmod(F.xxhash64(*answers.columns), F.lit(PARTS)))
        .withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= k)
        .withColumn("rank", F.row_number().over(whole)).where(F.col("rank") <= k)
        .drop("__part")
    )
