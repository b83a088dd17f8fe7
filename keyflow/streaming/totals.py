"""Totals per key that change in place while a stream runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.sources.file_log import completed_batches, hadoop_fs, write_batch

DEFAULT_BUCKETS = 64


class BucketedTotals:
    """A table of one row per key, cut into hash buckets.

    A batch rewrites only the buckets that hold its keys. After its buckets it stores a
    list that names, for every bucket, the batch that wrote it last. The list makes the
    batch count: a batch that is replayed reads the list of the one before it, so it finds
    the totals as they were and writes the same rows again.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], buckets: int = DEFAULT_BUCKETS):
        self.spark, self.path, self.keys, self.buckets = spark, path, list(keys), buckets
        self.written: dict[tuple[int, int], str] = {}  # by bucket and batch, in this run

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def owners(self, batch_id: int) -> dict[int, int]:
        """For every bucket the batch that wrote it last, just before ``batch_id``."""
        if batch_id == 0:
            return {}
        lists = dict(completed_batches(self.spark, f"{self.path}/lists"))
        if batch_id - 1 not in lists:
            raise RuntimeError(f"{self.path} lacks the totals of batch {batch_id - 1}, which came before {batch_id}")
        rows = self.spark.read.schema("bucket int, owner long, buckets int").parquet(lists[batch_id - 1]).collect()
        if any(r["buckets"] != self.buckets for r in rows):
            raise ValueError(f"{self.path} was made with another number of buckets")
        return {r["bucket"]: r["owner"] for r in rows}

    def read(self, batch_id: int, buckets: Sequence[int] | None = None) -> DataFrame | None:
        """The totals just before ``batch_id``, of the given buckets or of all."""
        owners = self.owners(batch_id)
        wanted = owners if buckets is None else [b for b in buckets if b in owners]
        paths = [f"{self.path}/batch={owners[b]}/bucket={b}" for b in wanted]
        return self.spark.read.parquet(*paths) if paths else None

    def write(self, batch_id: int, totals: DataFrame) -> None:
        """Replace the buckets that ``totals`` has rows of."""
        owners = self.owners(batch_id)
        folder = f"{self.path}/batch={batch_id}"
        totals.withColumn("bucket", self.bucket()).repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(folder)
        fs, root = hadoop_fs(self.spark, folder)
        names = [status.getPath().getName() for status in fs.listStatus(root)]
        changed = [int(n.removeprefix("bucket=")) for n in names if n.startswith("bucket=")]
        rows = [(b, batch, self.buckets) for b, batch in (owners | dict.fromkeys(changed, batch_id)).items()]
        write_batch(self.spark.createDataFrame(rows, "bucket int, owner long, buckets int").coalesce(1), f"{self.path}/lists", batch_id)
        self._drop_replaced(batch_id, changed)

    def _drop_replaced(self, batch_id: int, changed: Sequence[int]) -> None:
        """Delete what this run wrote and no batch can ask for any more: a replay needs the
        totals before the current batch, but nothing older."""
        for bucket in changed:
            older = sorted(batch for b, batch in self.written if b == bucket and batch < batch_id)
            for batch in older[:-1]:
                fs, folder = hadoop_fs(self.spark, self.written.pop((bucket, batch)))
                fs.delete(folder, True)
            self.written[bucket, batch_id] = f"{self.path}/batch={batch_id}/bucket={bucket}"
