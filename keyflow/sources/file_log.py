"""File logs and tables on shared storage.

A *file log* is a folder of Parquet files with log columns (``seq``, ``key``,
``value`` ...): the stand-in for a topic when no broker is at hand. A *changelog*
is a file log written in numbered batches, ``batch_id=N``, each folder holding
Spark's ``_SUCCESS`` marker once its write committed. Readers take only marked
batches, and a replayed batch overwrites its own folder, so a batch is visible
once or not at all.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def save_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write a keyed table and return it read back from storage.

    Reading back cuts the lineage: later steps start from the stored files rather
    than recomputing the plan that made them.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def append_log(df: DataFrame, path: str, order_by: Sequence[str] = ("seq",)) -> None:
    """Append records to a file log, each file sorted by arrival position."""
    df.sortWithinPartitions(*order_by).write.mode("append").parquet(path)


def write_keyed_log(
    df: DataFrame, path: str, key: str = "key", order_by: Sequence[str] = ("seq",)
) -> DataFrame:
    """Write a log clustered by key, like a topic: each key's records are
    contiguous and in ``order_by`` order. Partitions are cut by range on
    (key, order), so a key holding a large share of the log is split over several
    files instead of loading one task. Returns the log read back."""
    (
        df.repartitionByRange(key, *order_by)
        .sortWithinPartitions(key, *order_by)
        .write.mode("errorifexists")
        .parquet(path)
    )
    return df.sparkSession.read.parquet(path)


def batch_path(log_path: str, batch_id: int) -> str:
    return f"{log_path.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, log_path: str, batch_id: int) -> None:
    """Write one numbered batch of a changelog. Writing the same batch again
    replaces it, so a retried or replayed batch never duplicates rows."""
    df.write.mode("overwrite").parquet(batch_path(log_path, batch_id))


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def completed_batches(spark: SparkSession, log_path: str) -> list[tuple[int, str]]:
    """The batches of a changelog whose write committed, as (batch_id, path)."""
    fs, root = hadoop_fs(spark, log_path)
    if not fs.exists(root):
        return []
    done = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith("batch_id=")):
            continue
        marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        if fs.exists(marker):
            done.append((int(name.split("=", 1)[1]), status.getPath().toString()))
    return sorted(done)


def read_changelog(spark: SparkSession, log_path: str, schema=None) -> DataFrame:
    """All rows of the completed batches, with their ``batch_id``. Of a compacted changelog:
    the rows kept by the last compaction, and the batches after it."""
    compactions = completed_batches(spark, f"{log_path}/compactions")
    through, kept = (-1, None) if not compactions else (compactions[-1][0], f"{log_path}/compacted/through={compactions[-1][0]}")
    paths = [p for batch_id, p in completed_batches(spark, log_path) if batch_id > through]
    reader = spark.read.option("basePath", log_path)
    if schema is not None:
        reader = reader.schema(schema)
    if kept is None and not paths:
        if schema is None:
            raise ValueError(f"no completed batch in {log_path} and no schema given")
        return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(0))
    if kept is None:
        return reader.parquet(*paths)
    compacted = spark.read.parquet(kept)
    return compacted.unionByName(reader.parquet(*paths)) if paths else compacted


def compact_changelog(
    spark: SparkSession, log_path: str, keys: Sequence[str], before_switch: Callable[[], None] | None = None
) -> list[str]:
    """Reduce the completed batches of a changelog to each key's latest record.

    The kept records are written beside the batches and count once a marker for them is
    complete, so readers see the old rows or the new ones, never a part. A compaction that
    failed can be repeated, and batches may be added meanwhile. Returns the folders that
    are no longer needed; delete them when no reader that began earlier is left.
    ``before_switch`` is called between writing the records and the marker.
    """
    batches = completed_batches(spark, log_path)
    earlier = completed_batches(spark, f"{log_path}/compactions")
    if not batches or (earlier and earlier[-1][0] >= batches[-1][0]):
        return []
    through = batches[-1][0]
    latest = latest_per_key(read_changelog(spark, log_path).where(F.col("batch_id") <= through), keys, ["batch_id"])
    latest.write.mode("overwrite").parquet(f"{log_path}/compacted/through={through}")
    if before_switch is not None:
        before_switch()
    write_batch(spark.createDataFrame([(through,)], "through long").coalesce(1), f"{log_path}/compactions", through)
    return [path for _, path in batches] + [f"{log_path}/compacted/through={n}" for n, _ in earlier]


def drop_folders(spark: SparkSession, folders: Sequence[str]) -> None:
    """Delete folders that the calling job wrote itself."""
    for folder in folders:
        fs, path = hadoop_fs(spark, folder)
        fs.delete(path, True)


def latest_per_key(
    changes: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Reduce a changelog to its last row per key, ordered by ``order_by``.

    Uses one aggregate of ``max(struct(order..., row...))``: partial aggregation runs
    before the shuffle, so a key with many changes does not load one task.
    """
    others = [c for c in changes.columns if c not in keys]
    packed = F.max(F.struct(*[F.col(c).alias(f"__o{i}") for i, c in enumerate(order_by)],
                            *[F.col(c) for c in others])).alias("__last")
    return changes.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"__last.{c}").alias(c) for c in others])
