"""Publishing logs segment by segment, and running streaming queries over them.

A streaming job reads a *file log*: a folder that producers append Parquet files to.
:class:`LogFeed` plays the producers for a stored log: it cuts the log at ``seq``
quantiles and appends one segment at a time, so the streaming query sees the log
arrive in order, in several micro-batches. With a Kafka source the feed is not
needed: the query reads the topic from its earliest offset.
"""

from __future__ import annotations

import math
import sys
from collections import defaultdict
from contextlib import contextmanager
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.session import run_folder
from keyflow.sources.file_log import hadoop_fs, save_table

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_streaming_settings(spark: SparkSession) -> None:
    """Keyed state lives in RocksDB, which spills to disk instead of holding every
    key on the JVM heap. Taken into a query's checkpoint when it first starts."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    # A batch stores the files that it added. With a changelog instead, every restart would
    # put each record since the first one into the store again.
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "false")
    # Counting the rows of a store, for metrics only, costs another look-up at every write.
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")


@contextmanager
def state_partitions(spark: SparkSession, n: int | None = None):
    """Start streaming queries with ``n`` state partitions (default: the cluster's
    parallelism). A query keeps the number it first started with in its checkpoint,
    so the session's own shuffle setting is restored afterwards."""
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n or spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def ship_package_by_value() -> None:
    """Let Python workers run this package's state functions without having the
    package installed: functions of ``keyflow`` are pickled by value."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["keyflow"])


# Largest number of records a published segment (and so a micro-batch) holds.
ROWS_PER_SEGMENT = 20_000_000

# Parts of a log for jobs that are stopped and resumed at its median seq.
HALVES = 2

# Buckets counted at a time when looking for the record at a given rank.
RANK_BUCKETS = 4096


def seqs_at_ranks(seqs: DataFrame, ranks: Sequence[int]) -> list[int]:
    """The distinct ``seq`` values at the given ranks, 1 being the smallest. Counts the values
    in equal ranges and refines those that hold a rank, all of them in the same pass, so the
    driver sees few rows."""
    low, high = seqs.agg(F.min("seq"), F.max("seq")).first() if ranks else (0, 0)
    found = [(low, high, rank) for rank in ranks]
    while ranges := sorted({(low, high) for low, high, _ in found if low < high}):
        width = {(low, high): math.ceil((high - low + 1) / RANK_BUCKETS) for low, high in ranges}
        start = F.lit(None).cast("struct<low:long,bucket:long>")
        for low, high in ranges:
            inside = F.struct(F.lit(low).cast("long").alias("low"), F.floor((F.col("seq") - low) / width[low, high]).alias("bucket"))
            start = F.when(F.col("seq").between(low, high), inside).otherwise(start)
        counts = seqs.select(start.alias("at")).where(F.col("at").isNotNull()).groupBy("at.low", "at.bucket").count().collect()
        sizes = defaultdict(list)
        for at, bucket, n in sorted(map(tuple, counts)):
            sizes[at].append((bucket, n))
        for i, (low, high, rank) in enumerate(found):
            if low < high:
                for bucket, n in sizes[low]:
                    if rank <= n:
                        break
                    rank -= n
                step = width[low, high]
                found[i] = low + bucket * step, min(high, low + (bucket + 1) * step - 1), rank
    return [low for low, _, _ in found]


def seq_at_rank(seqs: DataFrame, rank: int) -> int:
    """The ``rank``-th smallest distinct ``seq`` (from 1)."""
    return seqs_at_ranks(seqs, [rank])[0]


def distinct_seqs(logs: Sequence[DataFrame]) -> DataFrame:
    """The logs' distinct ``seq`` values, stored, as finding ranks reads them several times."""
    seqs = reduce(DataFrame.unionByName, [log.select("seq") for log in logs]).distinct()
    return save_table(seqs, f"{run_folder(seqs.sparkSession, 'distinct_seqs')}/seqs")


def cut_ranks(size: int, parts: int, rows_per_segment: int | None = None) -> list[int]:
    """The rank of the last of ``size`` values in every part but the last, see :func:`seq_cuts`."""
    parts *= max(1, math.ceil(size / parts / (rows_per_segment or ROWS_PER_SEGMENT)))
    return sorted({math.ceil(i * size / parts) for i in range(1, parts)} - {0, size})


def seq_cuts(logs: Sequence[DataFrame], parts: int, rows_per_segment: int | None = None) -> list[int]:
    """The last ``seq`` of every part but the last when the logs' distinct seq values are
    cut into ``parts`` equal parts. Parts of more than ``rows_per_segment`` values are cut
    further, so the same cuts stay, however large the log is."""
    seqs = distinct_seqs(logs)
    return seqs_at_ranks(seqs, cut_ranks(seqs.count(), parts, rows_per_segment))


class LogFeed:
    """Appends a stored log to a file log in seq-ordered segments.

    The log is cut into its segments in one pass; publishing a segment only moves its
    files to where the stream looks for them.
    """

    def __init__(self, log: DataFrame, path: str, cuts: Sequence[int]):
        self.log, self.path, self.segments = log, path, len(cuts) + 1
        self.staging = f"{path}-segments"
        self.fs, folder = hadoop_fs(log.sparkSession, path)
        self.fs.mkdirs(folder)
        segment = F.lit(0)
        for cut in cuts:
            segment = segment + (F.col("seq") > cut).cast("int")
        log.withColumn("__segment", segment).sortWithinPartitions("__segment", "seq").write.partitionBy("__segment").parquet(self.staging)

    def publish(self, i: int) -> None:
        _, source = hadoop_fs(self.log.sparkSession, f"{self.staging}/__segment={i}")
        if not self.fs.exists(source):
            return
        folder = self.log.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path
        for status in self.fs.listStatus(source):
            target = folder(f"{self.path}/{i:06d}-{status.getPath().getName()}")
            if not self.fs.rename(status.getPath(), target):
                raise OSError(f"could not publish {target}")

    def stream(self, spark: SparkSession) -> DataFrame:
        """The file log as a stream, from its first file."""
        return read_stream(spark, self.path, self.log.schema)


def read_stream(spark: SparkSession, path: str, schema, source: str = "parquet", **options: str) -> DataFrame:
    """A log as a stream from its earliest record. ``source`` and ``options`` are those of
    ``spark.readStream``, so any connector that yields these columns will do."""
    return spark.readStream.format(source).schema(schema).options(**options).load(path)


def run_segments(feeds: Iterable[LogFeed], starters: Sequence[Callable[[], StreamingQuery]]) -> None:
    """Publish the feeds segment by segment. After each, start every query in order (one
    that reads another's output runs after it), let it process what is available and
    stop: every segment is a restart from the checkpoint, and none exceeds the cap."""
    feeds = list(feeds)
    with state_partitions(feeds[0].log.sparkSession):
        for i in range(feeds[0].segments):
            for feed in feeds:
                feed.publish(i)
            for start in starters:
                start().awaitTermination()
