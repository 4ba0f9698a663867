"""Queries over the landed vehicle-position topic.

Each function takes a session and the folder that holds the landed tables and
returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse import tables
from railpulse.operators import lateness, logs, stations, trips
from railpulse.operators import messages as msg
from railpulse.operators import positions as pos
from railpulse.session import checkpoint_root, prepare, work_dir


def _topic(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return tables.messages(spark, root)


def parsed_entities(spark: SparkSession, root: str, dedupe: bool = True) -> DataFrame:
    return msg.parse_vehicles(_topic(spark, root), dedupe=dedupe)


def clean_reports(spark: SparkSession, root: str, dedupe: bool = True) -> DataFrame:
    return pos.clean_positions(parsed_entities(spark, root, dedupe=dedupe))


def history_reports(spark: SparkSession, root: str) -> DataFrame:
    """First-arrived clean reports per (train, report time), every clean column kept."""
    return pos.history_reports(clean_reports(spark, root, dedupe=False))


def materialized_history(spark: SparkSession, root: str, cols: list[str]) -> DataFrame:
    """The history columns an ordered scan needs, written once to the checkpoint folder.

    Scans read their input in more than one branch; a reliable checkpoint makes
    the topic parse and the first-arrival aggregation run once and survives
    the loss of executors.
    """
    checkpoint_root(spark)
    return history_reports(spark, root).select(*cols).checkpoint(eager=True)


def classify_messages(spark: SparkSession, root: str) -> DataFrame:
    return msg.classify_messages(_topic(spark, root))


def parse_vehicles(spark: SparkSession, root: str) -> DataFrame:
    return parsed_entities(spark, root).select(*msg.PARSED_COLUMNS)


def clean_positions(spark: SparkSession, root: str) -> DataFrame:
    return clean_reports(spark, root).select(*pos.CLEAN_COLUMNS)


def malformed_messages(spark: SparkSession, root: str) -> DataFrame:
    """Writes the quarantine table under the checkpoint root and returns it as written."""
    dest = work_dir(spark, "quarantine")
    write_malformed_messages(spark, root, dest)
    return spark.read.parquet(dest)


def normalize_messages(spark: SparkSession, root: str) -> DataFrame:
    return msg.normalize_messages(_topic(spark, root))


def redelivered_messages(spark: SparkSession, root: str) -> DataFrame:
    return msg.redelivered_messages(_topic(spark, root))


def message_log_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Writes the compacted log under the checkpoint root and returns it as written."""
    dest = work_dir(spark, "compacted-log")
    write_message_log_compaction(spark, root, dest)
    return spark.read.parquet(dest)


def field_coverage(spark: SparkSession, root: str) -> DataFrame:
    return msg.field_coverage(parsed_entities(spark, root))


def feed_health_hourly(spark: SparkSession, root: str) -> DataFrame:
    return msg.feed_health_hourly(_topic(spark, root))


def latest_positions(spark: SparkSession, root: str) -> DataFrame:
    return pos.latest_positions(clean_reports(spark, root, dedupe=False), pos.ARRIVAL)


def latest_positions_event_time(spark: SparkSession, root: str) -> DataFrame:
    return pos.latest_positions(clean_reports(spark, root, dedupe=False), pos.EVENT_TIME)


def position_history(spark: SparkSession, root: str) -> DataFrame:
    return pos.position_history(clean_reports(spark, root, dedupe=False))


def duplicate_train_in_message(spark: SparkSession, root: str) -> DataFrame:
    return msg.duplicate_train_in_message(clean_reports(spark, root))


def feed_gaps(spark: SparkSession, root: str) -> DataFrame:
    return msg.feed_gaps(_topic(spark, root))


def quiet_periods(spark: SparkSession, root: str) -> DataFrame:
    return msg.quiet_periods(msg.classify_messages(_topic(spark, root)))


def late_reports(spark: SparkSession, root: str) -> DataFrame:
    return lateness.late_reports(clean_reports(spark, root))


def future_reports(spark: SparkSession, root: str) -> DataFrame:
    return lateness.future_reports(clean_reports(spark, root))


def report_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return lateness.report_lag_quantiles(clean_reports(spark, root))


def watermark_drop_rate(spark: SparkSession, root: str) -> DataFrame:
    return lateness.watermark_drop_rate(clean_reports(spark, root))


def out_of_order_reports(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_root(spark)
    clean = clean_reports(spark, root).select(
        "feed_id", "train_id", "msg_offset", "entity_idx", "timestamp").checkpoint(eager=True)
    arrival = pos.latest_reports(clean, pos.ARRIVAL, ["feed_id", "timestamp"])
    event = pos.latest_reports(clean, pos.EVENT_TIME, ["feed_id", "timestamp"])
    return lateness.out_of_order_reports(clean, arrival, event)


def train_sessions(spark: SparkSession, root: str) -> DataFrame:
    return trips.train_sessions(materialized_history(spark, root, ["train_id", "timestamp", "trip_id"]))


def train_trip_segments(spark: SparkSession, root: str) -> DataFrame:
    return trips.train_trip_segments(materialized_history(spark, root, ["train_id", "timestamp", "trip_id"]))


def trip_observed_spans(spark: SparkSession, root: str) -> DataFrame:
    return trips.trip_observed_spans(history_reports(spark, root))


def implied_speed_outliers(spark: SparkSession, root: str) -> DataFrame:
    return trips.implied_speed_outliers(
        materialized_history(spark, root, ["train_id", "timestamp", "latitude", "longitude"]))


def coupled_consists(spark: SparkSession, root: str) -> DataFrame:
    return trips.coupled_consists(
        materialized_history(spark, root, ["feed_id", "start_date", "trip_id", "train_id"]))


def position_grid_density(spark: SparkSession, root: str) -> DataFrame:
    return stations.position_grid_density(history_reports(spark, root))


def publish_messages(spark: SparkSession, root: str) -> DataFrame:
    """Publish normalized messages keyed by operator, in offset order per operator.

    The outbound topic is written under the checkpoint root; the returned rows
    are the records as a reader sees them.
    """
    from railpulse.streaming import sinks

    records = msg.normalize_messages(_topic(spark, root)).select(
        F.col("feed_id").alias("key"), F.col("payload").alias("value"), F.col("msg_offset").alias("source_offset"))
    dest = work_dir(spark, "outbound-topic")
    sinks.publish(records, dest)
    return sinks.read_published(spark, dest).select("key", "value", "source_offset")


def write_message_log_compaction(spark: SparkSession, root: str, dest: str) -> None:
    """Write the compacted log ordered by topic, partition and offset, ready for replay."""
    log = msg.message_log_compaction(_topic(spark, root))
    log.repartitionByRange("topic", "kafka_partition", "msg_offset") \
        .sortWithinPartitions("topic", "kafka_partition", "msg_offset").write.mode("overwrite").parquet(dest)


def write_malformed_messages(spark: SparkSession, root: str, dest: str) -> None:
    """Write the quarantine table of unreadable messages."""
    msg.malformed_messages(_topic(spark, root)).write.mode("overwrite").parquet(dest)


def consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return logs.consumer_lag(tables.read_table(spark, root, tables.VEHICLE_MESSAGES), tables.consumer_offsets(spark, root))


def lost_messages(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return logs.lost_messages(tables.read_table(spark, root, tables.PARTITIONED_MESSAGES))


def merge_partition_logs_job(spark: SparkSession, root: str) -> DataFrame:
    """Writes one replayable log per operator, in order, and returns it as written."""
    prepare(spark)
    log = logs.merged_log(tables.read_table(spark, root, tables.PARTITIONED_MESSAGES))
    dest = work_dir(spark, "merged-log")
    log.repartitionByRange("feed_id", "seq").sortWithinPartitions("feed_id", "seq").write.parquet(dest)
    return spark.read.parquet(dest)
