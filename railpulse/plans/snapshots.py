"""Queries and jobs over archived realtime-feed poll responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railpulse import tables
from railpulse.operators import snapshots as snap
from railpulse.session import prepare, work_dir
from railpulse.streaming import sinks


def _decoded(spark: SparkSession, root: str, with_json: bool = False) -> DataFrame:
    prepare(spark)
    return snap.decoded(tables.snapshots(spark, root), with_json)


def _decoded_mixed(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return snap.decoded(tables.read_table(spark, root, tables.MIXED_SNAPSHOTS), with_json=False)


def decode_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return snap.decode_snapshots(_decoded(spark, root)).select(*snap.DECODED_COLUMNS)


def snapshot_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Writes the rejects table under the checkpoint root and returns it as written."""
    rejects = snap.snapshot_rejects(_decoded(spark, root))
    dest = work_dir(spark, "snapshot-rejects")
    rejects.write.mode("overwrite").parquet(dest)
    return spark.read.parquet(dest)


def latest_from_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return snap.latest_from_snapshots(snap.decode_snapshots(_decoded(spark, root)))


def history_backfill_from_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Writes the backfilled history partitioned by report date and returns it as written."""
    hist = snap.history_from_snapshots(snap.decode_snapshots(_decoded(spark, root)))
    dest = work_dir(spark, "history-backfill")
    hist.repartition("report_date", "train_id").write.mode("overwrite").partitionBy("report_date").parquet(dest)
    return spark.read.parquet(dest).select("train_id", "timestamp", "latitude", "longitude", "bearing",
                                           "trip_id", "start_time", "report_date")


def snapshot_feed_lag(spark: SparkSession, root: str) -> DataFrame:
    return snap.snapshot_feed_lag(_decoded(spark, root))


def snapshot_producer_job(spark: SparkSession, root: str) -> DataFrame:
    """The producer: messages for usable snapshots to the topic, the rest to a rejects table.

    The decoded snapshots are checkpointed once so that both outputs read one
    decode. Returns the produced messages as published.
    """
    dec = _decoded(spark, root, with_json=True).checkpoint()
    out = work_dir(spark, "producer")
    snap.snapshot_rejects(dec).write.mode("overwrite").parquet(f"{out}/rejects")
    produced = snap.produced_messages(dec)
    sinks.publish(produced.selectExpr("feed_id AS key", "payload AS value", "snapshot_id AS source_offset",
                                      "snapshot_id", "feed_id", "fetched_at", "kind", "entities", "payload"),
                  f"{out}/topic")
    return spark.read.parquet(f"{out}/topic").select("snapshot_id", "feed_id", "fetched_at", "kind",
                                                     "entities", "payload")


def latest_stop_predictions(spark: SparkSession, root: str) -> DataFrame:
    return snap.latest_stop_predictions(_decoded_mixed(spark, root))


def service_alerts(spark: SparkSession, root: str) -> DataFrame:
    return snap.service_alerts(_decoded_mixed(spark, root))
