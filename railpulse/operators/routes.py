"""Lines and operators for each report, and how busy each line is.

Static tables are small and grow with the number of operators; they are
broadcast after a row-count check and joined to reports without moving the
reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railpulse.functions.joins import broadcast_if_small
from railpulse.functions.time import utc_date

WITH_ROUTES_COLUMNS = ["msg_offset", "entity_idx", "feed_id", "train_id", "timestamp", "latitude",
                       "longitude", "trip_id", "route_id", "route_source", "line", "route_short_name",
                       "route_long_name", "agency_name"]
ACTIVITY_COLUMNS = ["feed_id", "line", "window_start", "window_end", "trains", "reports"]
BOARD_COLUMNS = ["train_id", "feed_id", "latitude", "longitude", "bearing", "timestamp", "trip_id",
                 "route_id", "line", "agency_name", "age_s", "stale"]


def first_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: where a key repeats, the row that sorts first by its other columns, in the table's order."""
    rest = [c for c in df.columns if c not in keys]
    best = df.groupBy(*keys).agg(F.min(F.struct(*rest)).alias("_r"))
    return best.select(*keys, *[F.col("_r")[c].alias(c) for c in rest])


def with_routes(reports: DataFrame, routes: DataFrame, trips: DataFrame | None,
                agency: DataFrame, static_small: bool | None = None) -> DataFrame:
    """Attach route, line and operator names to each report; unmatched reports keep nulls.

    The route comes from the report's own route id when the operator's routes
    know it, else from the timetable trip with the same id. Pass the static tables
    whole: where a key repeats, all columns decide which row counts.
    """
    r = first_per_key(routes.where(F.col("route_id").isNotNull()), ["feed_id", "route_id"]).select(
        "feed_id", "route_id", "line", "route_short_name", "route_long_name", "agency_id")
    r = broadcast_if_small(r, known_small=static_small)
    a = broadcast_if_small(first_per_key(agency.where(F.col("agency_id").isNotNull()), ["feed_id", "agency_id"])
                           .select("feed_id", "agency_id", "agency_name"), known_small=static_small)
    known = r.select("feed_id", F.col("route_id").alias("_msg_route"), F.lit(True).alias("_known"))
    df = reports.withColumnRenamed("route_id", "_msg_route").join(known, ["feed_id", "_msg_route"], "left")
    if trips is not None:
        t = broadcast_if_small(first_per_key(trips.where(F.col("trip_id").isNotNull()), ["feed_id", "trip_id"])
                               .select("feed_id", "trip_id", F.col("route_id").alias("_trip_route")), known_small=static_small)
        df = df.join(t, ["feed_id", "trip_id"], "left")
    else:
        df = df.withColumn("_trip_route", F.lit(None).cast("string"))
    df = df.withColumn("route_id", F.when(F.col("_known"), F.col("_msg_route"))
                       .otherwise(F.col("_trip_route")))
    df = df.withColumn("route_source", F.when(F.col("_known"), F.lit("message"))
                       .when(F.col("_trip_route").isNotNull(), F.lit("trips")))
    df = df.join(r, ["feed_id", "route_id"], "left").join(a, ["feed_id", "agency_id"], "left")
    return df.drop("_msg_route", "_known", "_trip_route", "agency_id")


def trip_lines(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """The line of every timetabled trip: ``feed_id, trip_id, line``."""
    routes = first_per_key(routes.where("route_id is not null"), ["feed_id", "route_id"]).select("feed_id", "route_id", "line")
    return (first_per_key(trips.where("trip_id is not null"), ["feed_id", "trip_id"])
            .join(routes, ["feed_id", "route_id"]).select("feed_id", "trip_id", "line"))


def activity_rows(enriched_history: DataFrame) -> DataFrame:
    return enriched_history.where(F.col("line").isNotNull() & F.col("timestamp").isNotNull())


def line_activity(rows: DataFrame, duration_s: int = 900, slide_s: int | None = None) -> DataFrame:
    """Distinct trains and reports per operator, line and event-time window.

    Windows are aligned to the UTC epoch. With ``slide_s`` windows overlap and
    each report falls in ``duration_s / slide_s`` of them.
    """
    ts = F.timestamp_seconds("timestamp")
    if slide_s:
        w = F.window(ts, f"{duration_s} seconds", f"{slide_s} seconds")
    else:
        w = F.window(ts, f"{duration_s} seconds")
    g = rows.groupBy("feed_id", "line", w.alias("w")).agg(
        F.count_distinct("train_id").alias("trains"), F.count(F.lit(1)).alias("reports"))
    return g.select("feed_id", "line", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "trains", "reports")


def busiest_lines(activity: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` lines per operator and window by trains, then reports, then line code."""
    w = Window.partitionBy("feed_id", "window_start").orderBy(
        F.col("trains").desc(), F.col("reports").desc(), F.col("line").asc())
    ranked = activity.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "feed_id", "window_start", "window_end", "line", "trains", "reports",
        F.col("rank").cast("int").alias("rank"))


def live_board(latest: DataFrame, enriched: DataFrame, as_of: Column, max_age_s: int = 300) -> DataFrame:
    """Each train's current position with its line, operator, report age and stale flag.

    ``latest`` carries ``msg_offset`` and ``entity_idx`` of the winning report;
    ``enriched`` is :func:`with_routes` over those reports.
    """
    df = latest.drop("route_id", "line", "agency_name").join(
        enriched.select("msg_offset", "entity_idx", "route_id", "line", "agency_name"),
                     ["msg_offset", "entity_idx"], "left")
    age = (as_of - F.col("timestamp")).cast("bigint")
    return df.select(
        "train_id", "feed_id", "latitude", "longitude", "bearing", "timestamp", "trip_id",
        "route_id", "line", "agency_name", age.alias("age_s"),
        (F.col("timestamp").isNull() | (age > max_age_s)).alias("stale"))


def line_catalog(routes: DataFrame) -> DataFrame:
    """Route variants grouped into lines per operator, with their names."""
    df = routes.where(F.col("line").isNotNull())
    def names(c: str) -> Column:
        return F.array_sort(F.collect_set(c))
    return df.groupBy("feed_id", "line").agg(
        F.count_distinct("route_id").alias("variants"),
        names("route_id").alias("route_ids"),
        names("route_short_name").alias("short_names"),
        names("route_long_name").alias("long_names"))


def train_sketches(rows: DataFrame, lg_k: int = 12) -> DataFrame:
    """A mergeable HyperLogLog sketch of distinct trains, and the exact report count,
    per operator, line and UTC day.

    Sketches of any set of days or lines merge with :func:`rollup_trains`
    without going back to the reports; small groups stay exact, since the
    sketch keeps individual hashes until it fills.
    """
    return rows.groupBy("feed_id", "line", utc_date(F.col("timestamp")).alias("day")).agg(
        F.hll_sketch_agg("train_id", lg_k).alias("trains_sketch"), F.count(F.lit(1)).alias("reports"))


def rollup_trains(sketches: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct-train estimates over any grouping of daily line sketches."""
    return sketches.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_union_agg("trains_sketch")).alias("trains_est"),
        F.sum("reports").alias("reports"))


def approx_distinct_trains_per_line(rows: DataFrame, lg_k: int = 12) -> DataFrame:
    """Estimated distinct trains per operator, line and UTC day, with the exact report count."""
    s = train_sketches(rows, lg_k)
    return s.select("feed_id", "line", "day", F.hll_sketch_estimate("trains_sketch").alias("trains_est"),
                    "reports")


def unmatched_references(clean: DataFrame, routes: DataFrame, trips: DataFrame) -> DataFrame:
    """Route ids, trip ids and operators that reports name but the timetable lacks."""
    r = broadcast_if_small(routes.select("feed_id", "route_id").where(F.col("route_id").isNotNull())
                           .distinct().withColumn("_r", F.lit(True)))
    t = broadcast_if_small(trips.select("feed_id", "trip_id").where(F.col("trip_id").isNotNull())
                           .distinct().withColumn("_t", F.lit(True)))
    feeds = broadcast_if_small(routes.select("feed_id").distinct().withColumn("_f", F.lit(True)))
    df = (clean.select("feed_id", "train_id", "route_id", "trip_id")
          .join(r, ["feed_id", "route_id"], "left").join(t, ["feed_id", "trip_id"], "left")
          .join(feeds, ["feed_id"], "left"))
    kinds = F.array(
        F.when(F.col("route_id").isNotNull() & F.col("_r").isNull(),
               F.struct(F.lit("route_id").alias("kind"), F.col("route_id").alias("value"))),
        F.when(F.col("trip_id").isNotNull() & F.col("_t").isNull(),
               F.struct(F.lit("trip_id").alias("kind"), F.col("trip_id").alias("value"))),
        F.when(F.col("_f").isNull(), F.struct(F.lit("feed").alias("kind"), F.col("feed_id").alias("value"))))
    df = df.select("feed_id", "train_id", F.explode(F.filter(kinds, lambda x: x.isNotNull())).alias("k"))
    return df.groupBy("feed_id", F.col("k.kind").alias("kind"), F.col("k.value").alias("value")).agg(
        F.count(F.lit(1)).alias("reports"), F.count_distinct("train_id").alias("trains"))


def epoch_now_of(messages: DataFrame) -> DataFrame:
    """One-row frame holding ``as_of_s``: the latest ``received_at``, truncated to seconds."""
    return messages.agg(F.unix_seconds(F.max("received_at")).alias("as_of_s"))
