"""Planned service from the static timetables, and checks of the static files."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from railpulse.functions.joins import broadcast_if_small
from railpulse.operators.routes import first_per_key

WEEKDAYS = ["sunday", "monday", "tuesday", "wednesday", "thursday", "friday", "saturday"]


def service_dates(calendar: DataFrame, calendar_dates: DataFrame) -> DataFrame:
    """Each (feed, service, date) on which a service runs: weekly pattern plus exceptions."""
    cal = calendar.where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
                         & (F.col("start_date") <= F.col("end_date")))
    days = cal.select("feed_id", "service_id", *WEEKDAYS,
                      F.explode(F.sequence("start_date", "end_date")).alias("date"))
    flag = F.element_at(F.array(*[F.col(d) for d in WEEKDAYS]), F.dayofweek("date"))
    weekly = days.where(flag.eqNullSafe(True)).select("feed_id", "service_id", "date")
    removed = calendar_dates.where(F.col("exception_type") == 2).select("feed_id", "service_id", "date")
    added = calendar_dates.where((F.col("exception_type") == 1) & F.col("date").isNotNull()) \
        .select("feed_id", "service_id", "date")
    kept = weekly.join(removed, ["feed_id", "service_id", "date"], "left_anti")
    return kept.unionByName(added).distinct()


def scheduled_trips_per_line_day(trips: DataFrame, dates: DataFrame, routes: DataFrame) -> DataFrame:
    """Distinct timetabled trips per operator, line and service date."""
    r = broadcast_if_small(first_per_key(routes.where(F.col("route_id").isNotNull())
                                         .select("feed_id", "route_id", "line"), ["feed_id", "route_id"]))
    df = (trips.select("feed_id", "service_id", "trip_id", "route_id")
          .join(dates.withColumnRenamed("date", "service_date"), ["feed_id", "service_id"], "inner")
          .join(r, ["feed_id", "route_id"], "left"))
    return df.groupBy("feed_id", "line", "service_date").agg(
        F.count_distinct("trip_id").alias("scheduled_trips"))


def scheduled_trip_keys(trips: DataFrame, dates: DataFrame, routes: DataFrame) -> DataFrame:
    r = broadcast_if_small(first_per_key(routes.where(F.col("route_id").isNotNull())
                                         .select("feed_id", "route_id", "line"), ["feed_id", "route_id"]))
    return (trips.select("feed_id", "service_id", "trip_id", "route_id")
            .join(dates.withColumnRenamed("date", "service_date"), ["feed_id", "service_id"], "inner")
            .join(r, ["feed_id", "route_id"], "left")
            .select("feed_id", "line", "service_date", "trip_id").distinct())


def observed_vs_scheduled_trips(enriched: DataFrame, scheduled_keys: DataFrame,
                                scheduled_counts: DataFrame) -> DataFrame:
    """Trips seen running against trips timetabled, per operator, line and service date."""
    day = F.when(F.col("start_date").rlike(r"^[0-9]{8}$"),
                 F.to_date(F.try_to_timestamp(F.col("start_date"), F.lit("yyyyMMdd"))))
    obs = (enriched.where(F.col("line").isNotNull() & F.col("trip_id").isNotNull())
           .select("feed_id", "line", day.alias("service_date"), "trip_id")
           .where(F.col("service_date").isNotNull()).distinct())
    k = scheduled_keys.withColumn("_scheduled", F.lit(True))
    obs = obs.join(k, ["feed_id", "line", "service_date", "trip_id"], "left")
    g = obs.groupBy("feed_id", "line", "service_date").agg(
        F.count(F.when(F.col("_scheduled"), 1)).alias("observed_trips"),
        F.count(F.when(F.col("_scheduled").isNull(), 1)).alias("unscheduled_trips"))
    g = g.join(scheduled_counts, ["feed_id", "line", "service_date"], "left")
    return g.select("feed_id", "line", "service_date",
                    F.coalesce("scheduled_trips", F.lit(0)).alias("scheduled_trips"),
                    "observed_trips", "unscheduled_trips")


def _check(df: DataFrame, check: str, value: Column) -> DataFrame:
    return df.select("feed_id", F.lit(check).alias("check"), value.alias("value"))


def static_feed_validation(manifest: DataFrame, routes: DataFrame, stops: DataFrame,
                           calendar: DataFrame, calendar_dates: DataFrame, trips: DataFrame,
                           table_files: list[str]) -> DataFrame:
    """Broken references, repeated keys, missing files and impossible values, per operator."""
    feeds = manifest.where(F.col("feed_id").isNotNull()).select("feed_id").distinct()
    expected = feeds.select("feed_id", F.explode(F.array(*[F.lit(f) for f in table_files])).alias("file_name"))
    present = manifest.select("feed_id", "file_name").distinct()
    missing = expected.join(present, ["feed_id", "file_name"], "left_anti")
    missing = missing.select("feed_id", F.lit("missing_file").alias("check"), F.col("file_name").alias("value"),
                             F.lit(1).cast("bigint").alias("count"))

    def dupes(df: DataFrame, key: str) -> DataFrame:
        g = df.groupBy("feed_id", key).agg(F.count(F.lit(1)).alias("count")).where(F.col("count") > 1)
        return g.select("feed_id", F.lit("duplicate_key").alias("check"), F.col(key).alias("value"), "count")

    route_keys = routes.select("feed_id", "route_id").distinct().withColumn("_r", F.lit(True))
    service_keys = (calendar.select("feed_id", "service_id")
                    .unionByName(calendar_dates.select("feed_id", "service_id")).distinct()
                    .withColumn("_s", F.lit(True)))
    t = trips.join(route_keys, ["feed_id", "route_id"], "left").join(service_keys, ["feed_id", "service_id"], "left")
    rows = (_check(t.where(F.col("_r").isNull()), "trip_route_missing", F.col("route_id"))
            .unionByName(_check(t.where(F.col("_s").isNull()), "trip_service_missing", F.col("service_id")))
            .unionByName(_check(stops.where(F.col("stop_lat").isNull() | F.col("stop_lon").isNull()),
                                "stop_position_missing", F.col("stop_id")))
            .unionByName(_check(calendar.where(F.col("start_date").isNull() | F.col("end_date").isNull()
                                               | (F.col("start_date") > F.col("end_date"))),
                                "calendar_range", F.col("service_id"))))
    counted = rows.groupBy("feed_id", "check", "value").agg(F.count(F.lit(1)).alias("count"))
    return (missing.unionByName(dupes(routes, "route_id")).unionByName(dupes(stops, "stop_id"))
            .unionByName(dupes(calendar, "service_id")).unionByName(dupes(trips, "trip_id"))
            .unionByName(counted))


_SPACE_RUN = re.compile(r"\s+")
_TRAILING_PARENS = re.compile(r"\s*\([^()]*\)$")
_TRAILING_STATION = re.compile(r"(^|\s+)station$")


def station_name_key(name: str | None) -> str | None:
    """Normalized station name: NFC, trimmed, lower-cased, spaces collapsed, a final
    parenthesized part and a final word 'station' removed."""
    if name is None:
        return None
    s = unicodedata.normalize("NFC", name).strip().lower()
    s = _SPACE_RUN.sub(" ", s)
    s = _TRAILING_PARENS.sub("", s)
    s = _TRAILING_STATION.sub("", s)
    return s


@pandas_udf(StringType())
def _name_key_udf(names: pd.Series) -> pd.Series:
    return names.map(station_name_key)


def cross_feed_station_matches(stops: DataFrame) -> DataFrame:
    """Stations listed by several operators under different stop ids, by normalized name."""
    df = stops.where(F.col("stop_name").isNotNull()).select(
        "feed_id", "stop_id", _name_key_udf(F.col("stop_name")).alias("name_key"))
    g = df.groupBy("name_key").agg(
        F.count_distinct("feed_id").alias("feeds"),
        F.array_sort(F.collect_set(F.concat_ws(":", "feed_id", "stop_id"))).alias("stops"))
    return g.where(F.col("feeds") >= 2)
