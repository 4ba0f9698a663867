"""Reading the landed tables of a catalog folder.

A catalog folder holds one Parquet dataset per table, named ``<table>.parquet``.
Readers select only the columns a job needs so that the scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

VEHICLE_MESSAGES = "vehicle_messages"
FEED_SNAPSHOTS = "feed_snapshots"
TIMETABLE_FILES = "timetable_files"
STORED_POSITIONS = "stored_positions"
CONSUMER_OFFSETS = "consumer_offsets"
PARTITIONED_MESSAGES = "partitioned_messages"
MIXED_SNAPSHOTS = "mixed_snapshots"
STOP_TIMES = "stop_times"

MESSAGE_SCHEMA = ("msg_offset BIGINT, topic STRING, kafka_partition INT, feed_id STRING, "
                  "received_at TIMESTAMP, payload STRING")
SNAPSHOT_SCHEMA = "snapshot_id BIGINT, feed_id STRING, fetched_at TIMESTAMP, status INT, body BINARY"
TIMETABLE_FILE_SCHEMA = "path STRING, modified_at TIMESTAMP, length BIGINT, content BINARY"
STORED_POSITION_SCHEMA = ("train_id STRING, latitude DOUBLE, longitude DOUBLE, bearing DOUBLE, "
                          "timestamp BIGINT, trip_id STRING, start_time STRING, processing_time TIMESTAMP")
CONSUMER_OFFSET_SCHEMA = ("topic STRING, kafka_partition INT, group_id STRING, committed_offset BIGINT, "
                          "committed_at TIMESTAMP")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, schema: str, files_per_batch: int) -> DataFrame:
    """A landed table as a stream of its files, oldest first.

    The stream source takes folders and patterns; the pattern below also finds a
    table that is one single file.
    """
    path = table_path(root, name)
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(f"{path[:-1]}[{path[-1]}]"))


def spread(df: DataFrame) -> DataFrame:
    """Give a CPU-heavy scan at least one partition per core.

    A large table already yields many file splits and is returned unchanged; a
    table stored as one small file would otherwise parse in a single task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def messages(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, VEHICLE_MESSAGES))


def snapshots(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, FEED_SNAPSHOTS))


def timetable_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TIMETABLE_FILES)


def stored_positions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, STORED_POSITIONS)


def consumer_offsets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CONSUMER_OFFSETS)
