"""Queries that replay where trains were, and forecasts checked against what came."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse import tables
from railpulse.operators import forecasts, logs, replay
from railpulse.operators import messages as msg
from railpulse.operators import positions as pos
from railpulse.operators import routes as rt
from railpulse.operators import snapshots as snap
from railpulse.plans import timetable, topic
from railpulse.session import checkpoint_root, prepare, work_dir


def positions_by_minute(spark: SparkSession, root: str) -> DataFrame:
    """Where every train was at each full minute."""
    return replay.positions_by_minute(
        topic.materialized_history(spark, root, ["train_id", "timestamp", "latitude", "longitude", "trip_id"]))


def complete_history(spark: SparkSession, root: str) -> DataFrame:
    """One history from both topics and both archives; a report lost in one place is taken from the next."""
    prepare(spark)
    none, index = F.lit(None), F.col("entity_idx")
    landed = topic.clean_reports(spark, root, dedupe=False)
    unkeyed = tables.read_table(spark, root, tables.PARTITIONED_MESSAGES)
    place = ["topic", "kafka_partition", "msg_offset"]
    timed = unkeyed.join(logs.effective_times(unkeyed).select(*place, "effective_at"), place)
    # The parser carries a message's place along as its offset.
    timed = timed.withColumn("msg_offset", F.struct("effective_at", *place))
    spread = pos.clean_positions(msg.parse_vehicles(timed, dedupe=False))
    sources = [replay.source_reports(landed, "topic", [none, none, none, F.col("msg_offset"), index]),
               replay.source_reports(spread, "unkeyed_topic", [*[F.col(f"msg_offset.{c}") for c in ("effective_at", *place)], index])]
    for table, source in ((tables.FEED_SNAPSHOTS, "archive"), (tables.MIXED_SNAPSHOTS, "whole_feed_archive")):
        entities = snap.decode_snapshots(snap.decoded(tables.read_table(spark, root, table), with_json=False))
        sources.append(replay.source_reports(snap.clean_entities(entities, need_timestamp=True), source,
                                             [F.col("fetched_at"), none, none, F.col("snapshot_id"), index]))
    return replay.complete_history(sources)


def write_complete_history(spark: SparkSession, root: str, dest: str) -> None:
    """Write the complete history to the table ``dest``, by report date; only the dates in it are replaced."""
    complete_history(spark, root).repartition("report_date", "train_id").write.mode("overwrite").partitionBy("report_date").parquet(dest)


def complete_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Writes the complete history and returns it as written."""
    dest = work_dir(spark, "complete-history")
    write_complete_history(spark, root, dest)
    return spark.read.parquet(dest).select(*replay.COMPLETE_COLUMNS)


def prediction_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Error of predicted arrivals by how long before the arrival they were made."""
    prepare(spark)
    decoded = snap.decoded(tables.read_table(spark, root, tables.MIXED_SNAPSHOTS), with_json=False)
    return forecasts.prediction_accuracy(forecasts.arrival_predictions(decoded), timetable.stop_delays(spark, root))


def line_activity_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Trains per line and quarter hour of the last day, forecast from what was known before it, beside what came."""
    checkpoint_root(spark)
    landed = tables.read_table(spark, root, tables.VEHICLE_MESSAGES).agg(F.unix_seconds(F.max("received_at"))).first()[0] or 0
    start = landed // forecasts.WINDOW_S * forecasts.WINDOW_S - forecasts.DAY_S
    reports = timetable.enrich(spark, root, topic.clean_reports(spark, root, dedupe=False)).select(
        "train_id", "timestamp", "msg_offset", "entity_idx", "received_at", "feed_id", "line").checkpoint()

    def activity(rows: DataFrame) -> DataFrame:
        return rt.line_activity(rt.activity_rows(pos.history_reports(rows)))

    known = activity(reports.where(F.col("received_at") < F.timestamp_seconds(F.lit(start))))
    return forecasts.line_activity_forecast(timetable.line_catalog(spark, root), known, activity(reports), start)
