"""Reading the corpus tables and storing intermediate tables on shared storage."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.session import apply_job_settings, run_folder
from keyflow.sources.file_log import hadoop_fs, save_table

# ASCII white space: what separates words.
SPACE = r"[\x20\x09-\x0D]+"

# For tables whose rows are large, such as an index's segments. A row group is read into
# memory as a whole, and by default the writer gathers 100 rows before it looks at their size.
SMALL_ROW_GROUPS = {"parquet.block.size": 8 << 20, "parquet.page.size.row.check.min": 1}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    apply_job_settings(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


@contextmanager
def temporary_folder(spark: SparkSession, job: str) -> Iterator[str]:
    """A new folder on shared storage that is removed at the end of the block. For large
    tables that nothing reads any more once the block's results are stored."""
    path = run_folder(spark, job)
    try:
        yield path
    finally:
        fs, folder = hadoop_fs(spark, path)
        fs.delete(folder, True)


def store(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder on shared storage and read it back.

    Later steps then start from files that outlive a lost executor, and the planner
    knows the table's real size, so it broadcasts a side only below its threshold.
    """
    return save_table(df, f"{run_folder(df.sparkSession, job)}/table")


def with_row_keys(docs: DataFrame, job: str) -> DataFrame:
    """``docs`` with a number ``__key`` that tells its rows apart, whatever their ids.

    It is made of the number of the Parquet file and the row's place in it, so every read
    gives the same. Rows that do not come straight from Parquet files are stored first.
    """
    plan = docs._jdf.queryExecution().analyzed().toString().strip()
    if not (plan.startswith("Relation [") and plan.endswith("] parquet")):
        docs = store(docs, job)
    file, place = F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__place")
    files = sorted(r[0] for r in docs.select(file).distinct().collect())
    numbers = docs.sparkSession.createDataFrame(list(enumerate(files)), "__number long, __name string")
    return docs.select("*", file, place).join(F.broadcast(numbers), F.col("__file") == F.col("__name")).select(
        *[docs[c] for c in docs.columns], (F.shiftleft("__number", 40) + F.col("__place")).alias("__key")
    )


def without(rows: DataFrame, rejected: DataFrame, job: str) -> DataFrame:
    """The ``rows`` whose ``__key`` is not among the ``rejected`` ones, without that key.

    The keys are stored first: if they are few, the planner sends them to where the texts
    are, and no text is shuffled.
    """
    keys = store(rejected.select(F.col("__key").alias("__rejected")), job)
    return rows.join(keys, rows["__key"] == keys["__rejected"], "left_anti").drop("__key")


def word_array(text: Column) -> Column:
    """The words of a text (runs without ASCII white space); null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def unit_hash(seed: int, *columns: Column) -> Column:
    """A repeatable uniform number in [0, 1) for a row's columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) * F.lit(2.0**-53)
