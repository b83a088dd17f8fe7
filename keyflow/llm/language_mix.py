"""Which languages each source really delivers, whatever its labels say.

Texts come as ``text_id, source, lang, text``; ``lang`` is what the source claims. The
languages are learned from texts and labels together, so a model must not trust single
labels: most are right, and wrong ones are outvoted.

Defined results for odd rows: a text without a letter has no language and is left out; a
null source is a source of its own; without any label nothing can be predicted and the
result is empty; repeated rows each count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm import language_id
from keyflow.llm.tables import read_table, store


def predicted_languages(texts: DataFrame) -> DataFrame:
    """``text_id, source, lang, language`` of every text with a letter."""
    docs = texts.select(F.col("text_id").alias("doc_id"), "text", "lang")
    found = language_id.identify(docs, language_id.train(docs, language_id.load_pieces()))
    known = found.where(F.col("lang_pred") != language_id.UNDETERMINED).distinct()
    labels = texts.select("text_id", "source", "lang")
    return store(
        labels.join(known, labels["text_id"] == known["doc_id"]).select("text_id", "source", "lang", F.col("lang_pred").alias("language")),
        "language_mix",
    )


def mix_by_source(predicted: DataFrame) -> DataFrame:
    """One row per source and language: its texts, their share, and how many are labelled
    otherwise."""
    counts = predicted.groupBy("source", "language").agg(
        F.count(F.lit(1)).alias("n_docs"), F.count_if(F.col("lang") != F.col("language")).alias("n_disagree")
    )
    of_source = F.sum("n_docs").over(Window.partitionBy("source"))
    return counts.select("source", "language", "n_docs", (F.col("n_docs") / of_source).alias("share"), "n_disagree")


def language_mix_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The languages of every site's texts. Texts whose label disagrees are stored as a table."""
    predicted = predicted_languages(read_table(spark, tables_dir, "site_texts"))
    store(predicted.where(F.col("lang") != F.col("language")), "language_mix")
    return mix_by_source(predicted)
