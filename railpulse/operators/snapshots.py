"""Archived poll responses: decode, reject, backfill and produce topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import LongType, StructField, StructType

from railpulse.functions.time import utc_date
from railpulse.sources import gtfs_realtime as rt

DECODED_COLUMNS = ["snapshot_id", "entity_idx", "feed_id", "fetched_at", "record_id", "train_id", "trip_id",
                   "route_id", "start_time", "start_date", "latitude", "longitude", "bearing", "timestamp",
                   "header_timestamp"]
WHOLE_FEED_COLUMNS = ["snapshot_id", "feed_id", "fetched_at", "kind", "vehicles", "trip_updates", "alerts", "payload"]


def decoded(snapshots: DataFrame, with_json: bool = True) -> DataFrame:
    """Each snapshot with ``body_bytes`` and ``decoded`` (ok flag, header time, entities).

    Only the producer needs the entities' JSON text; others save the time to build it.
    """
    df = snapshots.select("snapshot_id", "feed_id", "fetched_at", "status", "body")
    schema = StructType([f for f in df.schema if f.name != "body"] + [
        StructField("body_bytes", LongType()), StructField("decoded", from_arrow_type(rt.DECODED_TYPE))])
    return df.mapInArrow(lambda batches: rt.decode_batches(batches, with_json), schema)


def usable(dec: DataFrame) -> DataFrame:
    """Snapshots that yield a message: status 200 and a body that decodes completely."""
    return dec.where((F.col("status") == 200) & F.col("decoded.ok").eqNullSafe(True))


def snapshot_rejects(dec: DataFrame) -> DataFrame:
    """Every response that yields no message, with the reason."""
    reason = (F.when(F.col("status") != 200, F.lit("http_status"))
              .when(F.col("body_bytes").isNull(), F.lit("no_body"))
              .when(~F.col("decoded.ok"), F.lit("decode_error")))
    df = dec.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return df.select("snapshot_id", "feed_id", "fetched_at", "status", "reason", "body_bytes")


def decode_snapshots(dec: DataFrame) -> DataFrame:
    """One row per vehicle-position entity of each usable snapshot, in feed order."""
    df = usable(dec).select("snapshot_id", "feed_id", "fetched_at",
                            F.col("decoded.header_timestamp").alias("header_timestamp"),
                            F.explode("decoded.entities").alias("e"))
    df = df.where(F.col("e.has_vehicle"))
    return df.select("snapshot_id", F.col("e.entity_idx").alias("entity_idx"), "feed_id", "fetched_at",
                     *[F.col(f"e.{c}").alias(c) for c in ["record_id", "train_id", "trip_id", "route_id",
                                                          "start_time", "start_date", "latitude", "longitude",
                                                          "bearing", "timestamp"]],
                     "header_timestamp")


def clean_entities(entities: DataFrame, need_timestamp: bool) -> DataFrame:
    ok = F.col("train_id").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    if need_timestamp:
        ok = ok & F.col("timestamp").isNotNull()
    return entities.where(ok).withColumn("latitude", F.round("latitude", 6)) \
        .withColumn("longitude", F.round("longitude", 6)).withColumn("bearing", F.round("bearing", 2))


def latest_from_snapshots(entities: DataFrame) -> DataFrame:
    """Each train's newest report by report time; ties to the latest fetch, snapshot, element."""
    df = clean_entities(entities, need_timestamp=False)
    key = F.struct(F.col("timestamp").isNotNull(), F.coalesce("timestamp", F.lit(0)), "fetched_at",
                   "snapshot_id", "entity_idx")
    cols = ["latitude", "longitude", "bearing", "timestamp", "trip_id", "start_time"]
    best = df.groupBy("train_id").agg(F.max_by(F.struct(*cols), key).alias("_r"))
    return best.select("train_id", *[F.col("_r")[c].alias(c) for c in cols])


def history_from_snapshots(entities: DataFrame) -> DataFrame:
    """One row per (train, report time): its first occurrence by fetch time, snapshot, element."""
    df = clean_entities(entities, need_timestamp=True)
    cols = ["latitude", "longitude", "bearing", "trip_id", "start_time"]
    first = df.groupBy("train_id", "timestamp").agg(
        F.min_by(F.struct(*cols), F.struct("fetched_at", "snapshot_id", "entity_idx")).alias("_r"))
    out = first.select("train_id", "timestamp", *[F.col("_r")[c].alias(c) for c in cols])
    return out.withColumn("report_date", utc_date(F.col("timestamp")))


def snapshot_feed_lag(dec: DataFrame) -> DataFrame:
    """Seconds between the feed header's time and the fetch, per operator."""
    df = usable(dec).where(F.col("decoded.header_timestamp").isNotNull())
    lag = F.unix_seconds("fetched_at") - F.col("decoded.header_timestamp")
    return df.groupBy("feed_id").agg(F.count(F.lit(1)).alias("snapshots"), F.min(lag).alias("min_lag_s"),
                                     F.max(lag).alias("max_lag_s"), F.avg(lag).alias("avg_lag_s"))


def produced_messages(dec: DataFrame, notice: str = rt.FEED_NOTICE) -> DataFrame:
    """One topic message per usable snapshot: the entity array as JSON, or a heartbeat.

    Entities keep the standard JSON mapping of the feed message; the header is
    dropped. A feed without entities gives ``{"Updates": notice, "Time": ...}``
    with the fetch time as UTC text.
    """
    df = usable(dec)
    n = F.col("decoded.entity_count")
    data = F.concat(F.lit("["), F.array_join(F.transform("decoded.entities", lambda e: e["json"]), ","), F.lit("]"))
    heartbeat = F.to_json(F.struct(F.lit(notice).alias("Updates"),
                                   F.date_format("fetched_at", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("Time")))
    carrying = {"vehicles": lambda e: e["has_vehicle"], "trip_updates": lambda e: e["trip_update"].isNotNull(),
                "alerts": lambda e: e["alert"].isNotNull()}
    return df.select("snapshot_id", "feed_id", "fetched_at",
                     *[F.size(F.filter("decoded.entities", has)).alias(kind) for kind, has in carrying.items()],
                     F.when(n > 0, F.lit("data")).otherwise(F.lit("heartbeat")).alias("kind"),
                     n.alias("entities"),
                     F.when(n > 0, data).otherwise(heartbeat).alias("payload"))


TRIP_DAY = ["feed_id", "trip_id", "start_date"]


def stop_updates(dec: DataFrame) -> DataFrame:
    """The last update of every trip at every stop, and the last update that named the trip there.

    ``arrived`` and ``seen`` tell when these came, so that results of several sets of
    snapshots can be combined by :func:`combine_stop_updates`. An update without stops
    has a row with a null ``stop_id``: it can still cancel its trip.
    """
    updates = usable(dec).select("feed_id", "fetched_at", "snapshot_id", F.explode("decoded.entities").alias("e")).select(
        "feed_id", "fetched_at", "snapshot_id", F.col("e.entity_idx").alias("entity_idx"), "e.trip_update.*")
    updates = updates.where(F.col("trip_id").isNotNull())
    stops = updates.select(*TRIP_DAY, "fetched_at", "snapshot_id", "entity_idx", "canceled",
                           F.posexplode_outer("stops").alias("position", "stop"))
    order = ["fetched_at", "snapshot_id", "entity_idx"]
    return combine_stop_updates(stops.select(
        *TRIP_DAY, F.col("stop.stop_id").alias("stop_id"), "stop", F.struct(*order, "position").alias("arrived"),
        F.struct(*order, "canceled").alias("seen")))


def combine_stop_updates(updates: DataFrame) -> DataFrame:
    """One row per trip and stop from several: what arrived last counts."""
    return updates.groupBy(*TRIP_DAY, "stop_id").agg(
        F.max_by("stop", "arrived").alias("stop"), F.max("arrived").alias("arrived"), F.max("seen").alias("seen"))


def with_cancellations(updates: DataFrame) -> DataFrame:
    """Adds ``canceled``: whether the trip's last update, at whatever stops, cancels it."""
    return updates.withColumn("canceled", F.max("seen").over(Window.partitionBy(*TRIP_DAY))["canceled"])


def predictions(updates: DataFrame) -> DataFrame:
    """The predictions that still hold, from :func:`stop_updates` with their cancellations."""
    return updates.where(F.col("stop_id").isNotNull() & ~F.col("canceled")).select(
        *TRIP_DAY, "stop_id", *[F.col(f"stop.{c}").alias(c) for c in (
            "stop_sequence", "arrival_time", "arrival_delay_s", "departure_time", "departure_delay_s", "status")])


def latest_stop_predictions(dec: DataFrame) -> DataFrame:
    """The last predicted arrival and departure of every trip at every stop.

    Stops that later updates leave out keep their last prediction. A trip that its
    last update cancels has no rows.
    """
    return predictions(with_cancellations(stop_updates(dec)))


def last_alerts(dec: DataFrame) -> DataFrame:
    """Each alert's last version: when it was shown and the routes it names."""
    shown = usable(dec).select("feed_id", "fetched_at", "snapshot_id", F.explode("decoded.entities").alias("e")).where("e.alert is not null")
    order = F.struct("fetched_at", "snapshot_id", "e.entity_idx")
    last = F.struct(F.col("fetched_at").alias("last_seen_at"), "snapshot_id", "e.alert.route_ids")
    return shown.groupBy("feed_id", F.col("e.record_id").alias("alert_id")).agg(F.max_by(last, order).alias("r")).select(
        "feed_id", "alert_id", "r.*")


def service_alerts(dec: DataFrame) -> DataFrame:
    """Every alert: when it was shown, and its latest text, routes and stops."""
    shown = usable(dec).select("feed_id", "fetched_at", "snapshot_id", F.explode("decoded.entities").alias("e"))
    shown = shown.where(F.col("e.alert").isNotNull()).select(
        "feed_id", F.col("e.record_id").alias("alert_id"), "fetched_at", "snapshot_id",
        F.col("e.entity_idx").alias("entity_idx"), F.col("e.alert").alias("alert"))
    # A snapshot may hold an alert twice but counts once.
    once = shown.groupBy("feed_id", "alert_id", "fetched_at", "snapshot_id").agg(F.max_by("alert", "entity_idx").alias("alert"))
    return once.groupBy("feed_id", "alert_id").agg(
        F.min("fetched_at").alias("first_seen_at"), F.max("fetched_at").alias("last_seen_at"),
        F.count(F.lit(1)).alias("snapshots"),
        F.max_by("alert", F.struct("fetched_at", "snapshot_id")).alias("alert")).select(
        "feed_id", "alert_id", "first_seen_at", "last_seen_at", "snapshots", "alert.*")
