"""Clean reports, the latest position per train and the position history.

The live table keeps, per train, the report that arrived last (last write
wins, as a keyed upsert does) or, with event-time order, the report with the
newest report time. The history keeps one row per train and report time, the
first arrival. All three are single aggregations with map-side partial
aggregation, so a train that reports very often costs one buffered row per
task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railpulse.functions.time import utc_date

ARRIVAL = "arrival"
EVENT_TIME = "event_time"

CLEAN_COLUMNS = ["msg_offset", "entity_idx", "feed_id", "received_at", "train_id", "latitude",
                 "longitude", "bearing", "timestamp", "trip_id", "start_time", "start_date",
                 "route_id", "processing_time"]
LIVE_COLUMNS = ["train_id", "latitude", "longitude", "bearing", "timestamp", "trip_id",
                "start_time", "processing_time"]
HISTORY_COLUMNS = ["train_id", "timestamp", "latitude", "longitude", "bearing", "trip_id",
                   "start_time", "processing_time", "report_date"]


def processing_clock() -> Column:
    """The wall clock at processing, cut to milliseconds."""
    return F.date_trunc("millisecond", F.current_timestamp())


def clean_positions(parsed: DataFrame, clock: Column | None = None) -> DataFrame:
    """Keep entities with a train, latitude and longitude; round coordinates to 6 places, bearing to 2.

    ``round`` rounds half away from zero on the shortest decimal form of the
    double, so 2.675 gives 2.68 and a bearing of 359.996 gives 360.0.
    """
    clock = clock if clock is not None else processing_clock()
    df = parsed.where(F.col("train_id").isNotNull() & F.col("latitude").isNotNull()
                      & F.col("longitude").isNotNull())
    return df.select(
        "msg_offset", "entity_idx", "feed_id", "received_at", "train_id",
        F.round("latitude", 6).alias("latitude"),
        F.round("longitude", 6).alias("longitude"),
        F.round("bearing", 2).alias("bearing"),
        "timestamp", "trip_id", "start_time", "start_date", "route_id",
        clock.alias("processing_time"))


def arrival_key() -> Column:
    return F.struct("msg_offset", "entity_idx")


def event_time_key() -> Column:
    """Newest report time first; a null report time ranks below every value."""
    return F.struct(F.col("timestamp").isNotNull().alias("_has_ts"),
                    F.coalesce("timestamp", F.lit(0)).alias("_ts"), "msg_offset", "entity_idx")


def latest_reports(clean: DataFrame, order: str = ARRIVAL, cols: list[str] | None = None) -> DataFrame:
    """The whole winning report row per train: greatest arrival or greatest report time."""
    cols = cols or [c for c in clean.columns if c != "train_id"]
    key = arrival_key() if order == ARRIVAL else event_time_key()
    row = F.struct(*[F.col(c) for c in cols])
    best = clean.groupBy("train_id").agg(F.max_by(row, key).alias("_r"))
    return best.select("train_id", *[F.col("_r")[c].alias(c) for c in cols])


def latest_positions(clean: DataFrame, order: str = ARRIVAL) -> DataFrame:
    """One row per train in the live table's columns."""
    return latest_reports(clean, order).select(*LIVE_COLUMNS)


def history_reports(clean: DataFrame) -> DataFrame:
    """The first-arrived clean report per (train_id, timestamp), all columns kept."""
    cols = [c for c in clean.columns if c not in ("train_id", "timestamp")]
    row = F.struct(*[F.col(c) for c in cols])
    df = clean.where(F.col("timestamp").isNotNull())
    first = df.groupBy("train_id", "timestamp").agg(F.min_by(row, arrival_key()).alias("_r"))
    out = first.select("train_id", "timestamp", *[F.col("_r")[c].alias(c) for c in cols])
    return out.withColumn("report_date", utc_date(F.col("timestamp")))


def position_history(clean: DataFrame) -> DataFrame:
    """The history table: one row per train and report time, first arrival, with its report date."""
    return history_reports(clean).select(*HISTORY_COLUMNS)
