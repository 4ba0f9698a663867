"""Keyed tables on plain Parquet, updated by rewriting only the partitions a batch touches.

A table is a Parquet folder partitioned by a ``bucket`` column (a hash of the
key) or by a date. An update reads the touched partitions, combines them with
the batch and writes the result beside the table, as a redo copy. From there just
those partitions are overwritten (dynamic partition overwrite). If the job stops
while it overwrites, :func:`recover` does so again from the copy. Replaying a batch
rewrites the same partitions with the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET = "bucket"


def bucket_of(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _names(spark: SparkSession, path: str) -> set[str]:
    """Names of what lies in a folder; none if there is no folder."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return {f.getPath().getName() for f in fs.listStatus(folder)} if fs.exists(folder) else set()


def _has_redo_copy(spark: SparkSession, path: str) -> bool:
    return "_SUCCESS" in _names(spark, _redo_copy(path))


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a table was written, at least as a complete redo copy. A first write that was cut off does not count."""
    names = _names(spark, path)
    return "_SUCCESS" in names or any(n[0] not in "_." for n in names) or _has_redo_copy(spark, path)


def read(spark: SparkSession, path: str, schema=None) -> DataFrame:
    r = spark.read
    if schema:
        r = r.schema(schema)
    return r.parquet(path)


def prepare(spark: SparkSession, path: str, partition_col: str, first: DataFrame) -> None:
    """Make a table of the rows ``first``, or finish the last overwrite of one that exists."""
    if exists(spark, path):
        recover(spark, path, partition_col)
    else:
        overwrite_partitions(first, path, partition_col)


def _redo_copy(path: str) -> str:
    return f"{path}/_redo"  # readers of the table skip names that start with an underscore


def overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Overwrite only the partitions present in ``df``, which may be computed from the table itself."""
    df.write.mode("overwrite").parquet(_redo_copy(path))
    _overwrite_from_copy(df.sparkSession, path, partition_col)


def _overwrite_from_copy(spark: SparkSession, path: str, partition_col: str) -> None:
    rows = spark.read.parquet(_redo_copy(path)).repartition(partition_col)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path)


def recover(spark: SparkSession, path: str, partition_col: str) -> None:
    """Finish the table's last overwrite, in case the job was stopped during it.

    The copy always holds the last overwrite, so doing it again changes nothing if
    it had finished. A copy that was not completed is ignored: then the table had
    not been touched.
    """
    if _has_redo_copy(spark, path):
        _overwrite_from_copy(spark, path, partition_col)


def append(df: DataFrame, path: str, partition_col: str, key: str) -> None:
    """Add rows; those of one partition are written by several tasks, dealt by ``key``."""
    df.repartition(partition_col, key).write.mode("append").partitionBy(partition_col).parquet(path)
