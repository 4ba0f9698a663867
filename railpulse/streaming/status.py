"""The status of every line, kept from two live streams: vehicle positions and feed responses.

Both streams are read by one query, so that one checkpoint holds the progress of
both and only one writer changes the tables. A batch adds what it brings to keyed
tables: each train's last report, each trip's last predictions, each alert's last
version, and how far either stream has come. From these the status table is
worked out again. All of them keep what came last, by the data's own order, so the
result does not depend on how the streams are cut into batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.operators import routes as rt
from railpulse.operators import snapshots as snap
from railpulse.streaming import jobs, keyed

BUCKETS = 16
STATUS_COLUMNS = ["feed_id", "line", "running", "silent", "expected_delay_s", "alerts"]
PREDICTION_KEY = [*snap.TRIP_DAY, "stop_id"]
STALE_AFTER_S = 300


def line_status(catalog: DataFrame, board: DataFrame, predictions: DataFrame, alerts: DataFrame,
                feed_times: DataFrame) -> DataFrame:
    """One row per line: trains running and silent, how late they are expected, and alerts in force.

    ``board`` has each train's last report with ``line`` and ``stale``. A running train
    is expected to end its trip as late as the last stop with a predicted delay says.
    An alert is in force if the operator's last usable response (``feed_times``) still
    shows it.
    """
    last_stop = predictions.where("arrival_delay_s is not null and stop_sequence is not null").groupBy(*snap.TRIP_DAY).agg(
        F.max_by("arrival_delay_s", F.struct("stop_sequence", "stop_id")).alias("delay_s"))
    running = ~F.col("stale")
    trains = (board.where("line is not null").join(last_stop, snap.TRIP_DAY, "left").groupBy("feed_id", "line").agg(
        F.count_if(running).alias("running"), F.count_if("stale").alias("silent"),
        F.avg(F.when(running, F.col("delay_s"))).alias("expected_delay_s")))
    shown = alerts.join(feed_times, "feed_id").where("last_seen_at = fetched_at")
    named = shown.select("feed_id", "alert_id", F.explode("route_ids").alias("route_id"))
    routes = catalog.select("feed_id", "line", F.explode("route_ids").alias("route_id"))
    concerned = routes.join(named, ["feed_id", "route_id"]).groupBy("feed_id", "line").agg(
        F.count_distinct("alert_id").alias("alerts"))
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return (catalog.select("feed_id", "line").join(trains, ["feed_id", "line"], "left")
            .join(concerned, ["feed_id", "line"], "left")
            .select("feed_id", "line", zero("running"), zero("silent"), "expected_delay_s", zero("alerts")))


def both_streams(topic: DataFrame, responses: DataFrame) -> DataFrame:
    """Messages and feed responses as one stream; each row fills the columns of its own kind."""
    return topic.select(F.struct("*").alias("message")).unionByName(
        responses.select(F.struct("*").alias("response")), allowMissingColumns=True)


def _merge(rows: DataFrame, table: str, keys: list[str], combine: Callable[[DataFrame], DataFrame]) -> None:
    """Combine a batch's rows with the stored ones of the same buckets; ``combine`` gives one row per key."""
    spark = rows.sparkSession
    bucket = keyed.bucket_of(F.struct(*keys), BUCKETS).alias(keyed.BUCKET)
    rows = rows.select("*", bucket).checkpoint()
    if not keyed.exists(spark, table):
        keyed.overwrite_partitions(rows, table, keyed.BUCKET)
        return
    touched = [r[0] for r in rows.select(keyed.BUCKET).distinct().collect()]
    if touched:
        stored = keyed.read(spark, table, rows.schema).where(F.col(keyed.BUCKET).isin(touched))
        merged = combine(stored.unionByName(rows).drop(keyed.BUCKET))
        keyed.overwrite_partitions(merged.select("*", bucket), table, keyed.BUCKET)


def _greatest(keys: list[str], order: Column) -> Callable[[DataFrame], DataFrame]:
    """Keep the row of each key that comes last in ``order``."""
    def combine(rows: DataFrame) -> DataFrame:
        rest = [c for c in rows.columns if c not in keys]
        return rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), order).alias("r")).select(*keys, "r.*")
    return combine


def _status_step(folder: str, routes: DataFrame, trips: DataFrame, agency: DataFrame, stale_after_s: int):
    board_step = jobs.live_board_step(f"{folder}/board", routes, trips, agency, extra=["start_date"])
    last_received = _greatest(["feed_id"], F.col("received_at"))
    last_fetched = _greatest(["feed_id"], F.col("fetched_at"))
    last_shown = _greatest(["feed_id", "alert_id"], F.struct("last_seen_at", "snapshot_id"))
    catalog = rt.line_catalog(routes).select("feed_id", "line", "route_ids").checkpoint()

    def step(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        messages = batch.where("message is not null").select("message.*")
        board_step(messages, number)
        _merge(messages.groupBy("feed_id").agg(F.max("received_at").alias("received_at")), f"{folder}/received", ["feed_id"], last_received)

        decoded = snap.decoded(batch.where("response is not null").select("response.*"), with_json=False).checkpoint()
        _merge(snap.stop_updates(decoded), f"{folder}/predictions", PREDICTION_KEY, snap.combine_stop_updates)
        _merge(snap.last_alerts(decoded), f"{folder}/alerts", ["feed_id", "alert_id"], last_shown)
        _merge(snap.usable(decoded).groupBy("feed_id").agg(F.max("fetched_at").alias("fetched_at")), f"{folder}/fetched", ["feed_id"], last_fetched)

        as_of = keyed.read(spark, f"{folder}/received", "feed_id string, received_at timestamp").agg(
            F.unix_seconds(F.max("received_at"))).first()[0]
        age = F.lit(as_of) - F.col("timestamp")
        board = keyed.read(spark, f"{folder}/board", jobs.live_table_ddl(jobs.BOARD_EXTRA | {"start_date": "string"})).select(
            *snap.TRIP_DAY, "line", F.coalesce(age > stale_after_s, F.lit(True)).alias("stale"))
        updates = keyed.read(spark, f"{folder}/predictions", snap.stop_updates(decoded).schema)
        status = line_status(catalog, board, snap.predictions(snap.with_cancellations(updates)),
                             keyed.read(spark, f"{folder}/alerts", snap.last_alerts(decoded).schema),
                             keyed.read(spark, f"{folder}/fetched", "feed_id string, fetched_at timestamp"))
        keyed.overwrite_partitions(status.select("*", keyed.bucket_of(F.struct("feed_id", "line"), BUCKETS).alias(keyed.BUCKET)),
                                   f"{folder}/status", keyed.BUCKET)
    return step


def start_line_status(topic: DataFrame, responses: DataFrame, folder: str, checkpoint: str, routes: DataFrame, trips: DataFrame,
                      agency: DataFrame, trigger: dict | None = None, stale_after_s: int = STALE_AFTER_S):
    """Keep the status of every line in ``folder``; a restart goes on where both streams stopped."""
    spark = topic.sparkSession
    routes, trips, agency = (t.checkpoint() for t in (routes, trips, agency))
    jobs.init_live_table(spark, f"{folder}/board", None, extra=jobs.BOARD_EXTRA | {"start_date": "string"})
    for table in ("received", "predictions", "alerts", "fetched"):
        keyed.recover(spark, f"{folder}/{table}", keyed.BUCKET)
    nothing = line_status(rt.line_catalog(routes), *(spark.createDataFrame([], ddl) for ddl in (
        "feed_id string, trip_id string, start_date string, line string, stale boolean",
        "feed_id string, trip_id string, start_date string, stop_id string, stop_sequence bigint, arrival_delay_s int",
        "feed_id string, alert_id string, last_seen_at timestamp, route_ids array<string>", "feed_id string, fetched_at timestamp")))
    keyed.prepare(spark, f"{folder}/status", keyed.BUCKET,
                  nothing.select("*", keyed.bucket_of(F.struct("feed_id", "line"), BUCKETS).alias(keyed.BUCKET)))
    return jobs.run(both_streams(topic, responses), _status_step(folder, routes, trips, agency, stale_after_s), checkpoint, trigger, "line_status")


def read_line_status(spark: SparkSession, folder: str) -> DataFrame:
    ddl = "feed_id string, line string, running bigint, silent bigint, expected_delay_s double, alerts bigint, bucket int"
    return keyed.read(spark, f"{folder}/status", ddl).select(*STATUS_COLUMNS)
