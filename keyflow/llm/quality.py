"""Document quality from a classifier and from where the document was found.

A logistic classifier over hashed words and layout measures gives each document a
probability of being good. Sites then add what their other documents say: the mean
probability of a host is shrunk towards the global mean, that of a section (a path below
the host) towards its host. Both priors are fitted to the data, so a sparse site stays
near its parent. The site's odds, relative to the global ones, multiply the document's
own odds; a document never counts as evidence for itself.

Training reads up to ``training_documents`` labelled documents, picked by a hash of their
ids. Everything else covers all documents.

Defined results for odd rows: null and empty texts are judged by their layout measures
and site; null hosts and sections are groups of their own; labels without a document are
ignored, null labels too; without two classes of labels every document's own probability
is 0.5; repeated rows count as often as they occur; an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.shrinkage import beta_prior
from keyflow.llm.tables import read_table, store

WORD_FEATURES = 1 << 16
DEFAULT_TRAINING_DOCUMENTS = 20_000
PENALTY = 0.0007  # on absolute weights: leaves the few telling words, not the many chance ones
MIN_QUALITY = 0.5
CLIP = 1e-6  # keeps odds finite


def features(text: Column) -> Column:
    """Distinct words of a text, and its layout measures as words of their own."""
    text = F.coalesce(text, F.lit(""))
    size = F.length(text) + 1

    def share(name: str, pattern: str) -> Column:
        level = F.floor(F.log2(1 + 200 * F.length(F.regexp_replace(text, pattern, "")) / size))
        return F.concat(F.lit(f"<{name} "), level.cast("string"), F.lit(">"))

    layout = F.array(
        F.concat(F.lit("<length "), F.floor(F.log2(size)).cast("string"), F.lit(">")),
        share("symbols", r"[\p{L}\p{N}\s.,;:'\"!?()-]"),
        share("capitals", r"[^\p{Lu}]"),
        share("breaks", r"[^\n|]"),
        share("shouts", r"[^!?]"),
    )
    return F.concat(layout, F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{N}]+")))


def document_probabilities(
    docs: DataFrame, labels: DataFrame, training_documents: int = DEFAULT_TRAINING_DOCUMENTS
) -> DataFrame:
    """Add ``own``, the classifier's probability that a document is good. ``labels`` has
    ``doc_id`` and ``good`` (0 or 1)."""
    known = labels.where("good is not null and doc_id is not null")
    part = min(1.0, training_documents / max(known.count(), 1))
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < part * (1 << 20)).select(
        F.col("doc_id").alias("__id"), F.col("good").cast("double").alias("__good")
    )
    hashing = HashingTF(numFeatures=WORD_FEATURES, binary=True, inputCol="__words", outputCol="__features")
    # The picked labels are few by their parameter, so they go to where the texts are.
    training = store(
        docs.select("doc_id", features(F.col("text")).alias("__words"))
        .join(F.broadcast(picked), F.col("doc_id") == F.col("__id"))
        .select("__words", "__good"),
        "quality",
    )
    if training.select("__good").distinct().count() < 2:
        return docs.withColumn("own", F.lit(0.5))
    model = LogisticRegression(
        featuresCol="__features", labelCol="__good", probabilityCol="__p", rawPredictionCol="__raw",
        predictionCol="__class", maxIter=60, standardization=False,
        elasticNetParam=1.0, regParam=PENALTY,
    ).fit(hashing.transform(training))
    scored = model.transform(hashing.transform(docs.withColumn("__words", features(F.col("text")))))
    return scored.select(*docs.columns, vector_to_array("__p")[1].alias("own"))


def _odds(p: Column) -> Column:
    p = F.greatest(F.least(p, F.lit(1 - CLIP)), F.lit(CLIP))
    return p / (1 - p)


def add_site_evidence(scored: DataFrame) -> DataFrame:
    """Combine ``own`` with the posteriors of ``host`` and ``section``."""
    sections = store(
        scored.groupBy("host", "section").agg(F.count(F.lit(1)).alias("section_rows"), F.sum("own").alias("section_sum")),
        "quality",
    )
    hosts = store(
        sections.groupBy("host").agg(F.sum("section_rows").alias("host_rows"), F.sum("section_sum").alias("host_sum")),
        "quality",
    )
    mean, host_weight = beta_prior(hosts, "host_rows", "host_sum")
    _, section_weight = beta_prior(sections, "section_rows", "section_sum")
    sites = store(
        sections.join(hosts.withColumnRenamed("host", "__h"), F.col("host").eqNullSafe(F.col("__h")))
        .select(F.col("host").alias("__host"), F.col("section").alias("__section"), "section_rows", "section_sum", "host_rows", "host_sum"),
        "quality",
    )
    joined = scored.join(
        sites, scored["host"].eqNullSafe(sites["__host"]) & scored["section"].eqNullSafe(sites["__section"])
    )
    host = (F.col("host_sum") - F.col("own") + host_weight * mean) / (F.col("host_rows") - 1 + host_weight)
    section = (F.col("section_sum") - F.col("own") + section_weight * F.col("host_posterior")) / (
        F.col("section_rows") - 1 + section_weight
    )
    odds = _odds(F.col("own")) * _odds(F.col("section_posterior")) / _odds(F.lit(mean))
    return (
        joined.withColumn("host_posterior", host)
        .withColumn("section_posterior", section)
        .withColumn("quality", odds / (1 + odds))
        .select(*scored.columns, "host_posterior", "section_posterior", "quality")
    )


def classify(docs: DataFrame, labels: DataFrame, host: str, section: str, **options) -> DataFrame:
    """``doc_id, host, section, own, host_posterior, section_posterior, quality`` of every
    document."""
    placed = docs.select("doc_id", "text", F.col(host).alias("host"), F.col(section).alias("section"))
    return add_site_evidence(store(document_probabilities(placed, labels, **options).drop("text"), "quality"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document. Good ones are labelled of high quality and not toxic; a
    fifth of the documents is held out of training. The source is the host, and its
    languages are its sections."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    good = labels.where(fold != 0).select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("int").alias("good"))
    return classify(docs, good, "source", "lang").select(
        "*", (fold == 0).alias("held_out"), (F.col("quality") >= MIN_QUALITY).alias("kept")
    )
