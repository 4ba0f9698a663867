"""Forecasts: how well the feed predicts arrivals, and how busy each line will be."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.operators.snapshots import usable

DAY_S = 86_400
WINDOW_S = 900


def arrival_predictions(decoded: DataFrame) -> DataFrame:
    """Every predicted arrival in every trip update: trip, stop, predicted time and when it was fetched."""
    updates = usable(decoded).select("feed_id", "fetched_at", F.explode("decoded.entities").alias("e")).select(
        "feed_id", "fetched_at", "e.trip_update.*")
    stops = updates.where("trip_id is not null and start_date is not null").select(
        "feed_id", "trip_id", "start_date", "fetched_at", F.explode("stops").alias("stop"))
    return stops.select("feed_id", "trip_id", "start_date", "fetched_at", "stop.stop_id", "stop.stop_sequence",
                        "stop.arrival_time").where("stop_id is not null and arrival_time is not null")


def prediction_accuracy(predictions: DataFrame, arrivals: DataFrame, step_min: int = 5) -> DataFrame:
    """Error of predicted arrivals by how long before the arrival they were made, per operator.

    ``arrivals`` has ``arrived_ts`` for each trip and stop where a train was seen. A
    prediction for another call of the trip at that stop is left out. Errors are
    positive if the train came later than predicted.
    """
    key = ["feed_id", "trip_id", "start_date", "stop_id"]
    seen = arrivals.select(*key, "arrived_ts", F.col("stop_sequence").alias("seen_sequence"))
    found = predictions.join(seen, key).where(F.coalesce(F.col("stop_sequence") == F.col("seen_sequence"), F.lit(True)))
    lead = F.col("arrived_ts") - F.unix_seconds("fetched_at")
    error = F.col("arrived_ts") - F.col("arrival_time")
    return found.where(lead > 0).groupBy("feed_id", (F.floor(lead / (60 * step_min)) * step_min).cast("int").alias("lead_min")).agg(
        F.count(F.lit(1)).alias("predictions"), F.avg(error).alias("avg_error_s"), F.avg(F.abs(error)).alias("avg_abs_error_s"))


def line_activity_forecast(lines: DataFrame, known: DataFrame, actual: DataFrame, start_s: int, days: int = 6) -> DataFrame:
    """Trains that each line will run in every quarter hour of the day from ``start_s`` on.

    The forecast is the line's mean at the same time of day over the last ``days`` days
    of ``known``, the line activity known by then; a quarter hour without reports counts
    as none. ``actual`` is the activity as it turned out.
    """
    key = ["feed_id", "line", "window_start"]
    window = F.unix_seconds("window_start")
    ahead = F.explode(F.sequence(F.lit(start_s), F.lit(start_s + DAY_S - WINDOW_S), F.lit(WINDOW_S)))
    grid = lines.select("feed_id", "line", ahead.alias("s")).select("feed_id", "line", F.timestamp_seconds("s").alias("window_start"))
    past = known.where((window >= start_s - days * DAY_S) & (window < start_s))
    same_time = F.timestamp_seconds(F.lit(start_s) + F.pmod(window - start_s, F.lit(DAY_S))).alias("window_start")
    usual = past.groupBy("feed_id", "line", same_time).agg((F.sum("trains") / days).alias("trains_forecast"))
    came = actual.select(*key, F.col("trains").alias("trains_actual"))
    return grid.join(usual, key, "left").join(came, key, "left").select(
        *key, F.coalesce("trains_forecast", F.lit(0.0)).alias("trains_forecast"), F.coalesce("trains_actual", F.lit(0)).alias("trains_actual"))
