"""Queries over the uploaded static timetables, alone or joined to the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse import tables
from railpulse.operators import positions as pos
from railpulse.operators import routes as rt
from railpulse.operators import punctuality, stations, timetable, trips
from railpulse.plans import topic
from railpulse.session import checkpoint_root, prepare, work_dir
from railpulse.sources import static_feed as sf


def _files(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return tables.timetable_files(spark, root)


def static_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    return sf.read_table(_files(spark, root), table)


def feed_manifest(spark: SparkSession, root: str) -> DataFrame:
    return sf.feed_manifest(_files(spark, root))


def static_agency(spark: SparkSession, root: str) -> DataFrame:
    return static_table(spark, root, "agency")


def static_routes(spark: SparkSession, root: str) -> DataFrame:
    return static_table(spark, root, "routes")


def static_stops(spark: SparkSession, root: str) -> DataFrame:
    return static_table(spark, root, "stops")


def static_calendar(spark: SparkSession, root: str) -> DataFrame:
    return static_table(spark, root, "calendar")


def static_calendar_dates(spark: SparkSession, root: str) -> DataFrame:
    return static_table(spark, root, "calendar_dates")


def static_trips(spark: SparkSession, root: str) -> DataFrame:
    return static_table(spark, root, "trips")


def line_catalog(spark: SparkSession, root: str) -> DataFrame:
    return rt.line_catalog(static_routes(spark, root))


def service_dates(spark: SparkSession, root: str) -> DataFrame:
    return timetable.service_dates(static_calendar(spark, root), static_calendar_dates(spark, root))


def scheduled_trips_per_line_day(spark: SparkSession, root: str) -> DataFrame:
    return timetable.scheduled_trips_per_line_day(static_trips(spark, root), service_dates(spark, root),
                                                  static_routes(spark, root))


def cross_feed_station_matches(spark: SparkSession, root: str) -> DataFrame:
    return timetable.cross_feed_station_matches(static_stops(spark, root))


def static_feed_validation(spark: SparkSession, root: str) -> DataFrame:
    f = _files(spark, root)
    return timetable.static_feed_validation(sf.feed_manifest(f), sf.routes(f), sf.stops(f), sf.calendar(f),
                                            sf.calendar_dates(f), sf.trips(f), sf.TABLE_FILES)


def enrich(spark: SparkSession, root: str, reports: DataFrame) -> DataFrame:
    f = _files(spark, root)
    return rt.with_routes(reports, sf.routes(f), sf.trips(f), sf.agency(f), static_small=sf.text_is_small(f))


def with_routes(spark: SparkSession, root: str) -> DataFrame:
    return enrich(spark, root, topic.clean_reports(spark, root)).select(*rt.WITH_ROUTES_COLUMNS)


def _activity_rows(spark: SparkSession, root: str) -> DataFrame:
    return rt.activity_rows(enrich(spark, root, topic.history_reports(spark, root)))


def line_activity(spark: SparkSession, root: str) -> DataFrame:
    return rt.line_activity(_activity_rows(spark, root)).select(*rt.ACTIVITY_COLUMNS)


def line_activity_sliding(spark: SparkSession, root: str) -> DataFrame:
    return rt.line_activity(_activity_rows(spark, root), 3600, 900).select(*rt.ACTIVITY_COLUMNS)


def busiest_lines(spark: SparkSession, root: str) -> DataFrame:
    return rt.busiest_lines(rt.line_activity(_activity_rows(spark, root)), 5)


def approx_distinct_trains_per_line(spark: SparkSession, root: str) -> DataFrame:
    return rt.approx_distinct_trains_per_line(_activity_rows(spark, root))


def live_board(spark: SparkSession, root: str, max_age_s: int = 300) -> DataFrame:
    checkpoint_root(spark)
    clean = topic.clean_reports(spark, root, dedupe=False)
    latest = pos.latest_reports(clean, pos.ARRIVAL).checkpoint(eager=True)
    enriched = enrich(spark, root, latest.select("msg_offset", "entity_idx", "feed_id", "route_id", "trip_id"))
    as_of = rt.epoch_now_of(tables.messages(spark, root))
    board = rt.live_board(latest.crossJoin(F.broadcast(as_of)), enriched, F.col("as_of_s"), max_age_s)
    return board.select(*rt.BOARD_COLUMNS)


def unmatched_references(spark: SparkSession, root: str) -> DataFrame:
    f = _files(spark, root)
    return rt.unmatched_references(topic.clean_reports(spark, root), sf.routes(f), sf.trips(f))


def _trip_counts(files: DataFrame, enriched: DataFrame) -> DataFrame:
    dates = timetable.service_dates(sf.calendar(files), sf.calendar_dates(files))
    keys = timetable.scheduled_trip_keys(sf.trips(files), dates, sf.routes(files))
    counts = timetable.scheduled_trips_per_line_day(sf.trips(files), dates, sf.routes(files))
    return timetable.observed_vs_scheduled_trips(enriched, keys, counts)


def observed_vs_scheduled_trips(spark: SparkSession, root: str) -> DataFrame:
    return _trip_counts(_files(spark, root), enrich(spark, root, topic.clean_reports(spark, root)))


def trip_start_delay(spark: SparkSession, root: str) -> DataFrame:
    return trips.trip_start_delay(topic.history_reports(spark, root), static_agency(spark, root))


def train_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    hist = topic.materialized_history(spark, root, ["feed_id", "train_id", "timestamp", "trip_id", "latitude",
                                                    "longitude"])
    return trips.train_daily_summary(hist, static_agency(spark, root))


def station_visits(spark: SparkSession, root: str) -> DataFrame:
    small = sf.text_is_small(_files(spark, root))
    return stations.station_visits(topic.history_reports(spark, root), static_stops(spark, root), stops_small=small)


def busiest_stations(spark: SparkSession, root: str) -> DataFrame:
    small = sf.text_is_small(_files(spark, root))
    return stations.busiest_stations(topic.history_reports(spark, root), static_stops(spark, root),
                                     stops_small=small)


def nearest_stop(spark: SparkSession, root: str) -> DataFrame:
    """Latest positions are checkpointed (one row per train) before the growing-grid search."""
    checkpoint_root(spark)
    latest = pos.latest_reports(topic.clean_reports(spark, root, dedupe=False), pos.ARRIVAL,
                                ["feed_id", "latitude", "longitude"]).checkpoint(eager=True)
    return stations.nearest_stop(latest, static_stops(spark, root), stops_small=sf.text_is_small(_files(spark, root)))


def land_static_tables(spark: SparkSession, files: DataFrame, dest: str) -> DataFrame:
    return sf.land_static_tables(files, dest)


def static_feed_landing_job(spark: SparkSession, root: str) -> DataFrame:
    """Land every operator's static tables and report the rows landed per operator and table."""
    dest = work_dir(spark, "static-landing")
    landed = sf.land_static_tables(_files(spark, root), dest).distinct()
    counts = None
    for table in sf.TABLE_READERS:
        c = sf.read_landed(spark, dest, table).groupBy("feed_id").agg(F.count(F.lit(1)).alias("rows")) \
            .withColumn("table_name", F.lit(table))
        counts = c if counts is None else counts.unionByName(c)
    out = landed.join(counts, ["feed_id", "table_name"], "left")
    return out.select("feed_id", "table_name", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def station_dwell_times(spark: SparkSession, root: str) -> DataFrame:
    """Visits of trains to stops with arrival, departure and dwell time."""
    hist = topic.materialized_history(spark, root, ["feed_id", "train_id", "timestamp", "latitude", "longitude"])
    small = sf.text_is_small(_files(spark, root))
    return stations.station_dwell_times(hist, static_stops(spark, root), stops_small=small)


def stop_delays(spark: SparkSession, root: str) -> DataFrame:
    """How late each trip arrived at and left every stop where it was seen."""
    f = _files(spark, root)
    return punctuality.stop_delays(topic.history_reports(spark, root), sf.stops(f), tables.read_table(spark, root, tables.STOP_TIMES),
                                   sf.agency(f), stops_small=sf.text_is_small(f))


def segment_running_times(spark: SparkSession, root: str) -> DataFrame:
    """Where the timetable is too tight: observed against timetabled time between stops, per line."""
    f = _files(spark, root)
    trips_once = rt.first_per_key(sf.trips(f).where("trip_id is not null"), ["feed_id", "trip_id"])
    lines = trips_once.join(sf.routes(f).select("feed_id", "route_id", "line").distinct(), ["feed_id", "route_id"], "left")
    return punctuality.segment_running_times(stop_delays(spark, root), lines)


def line_headways(spark: SparkSession, root: str) -> DataFrame:
    """Minutes between consecutive trains of a line at the same stop, per line and hour."""
    checkpoint_root(spark)
    f = _files(spark, root)
    reports = enrich(spark, root, topic.history_reports(spark, root))
    return punctuality.line_headways(reports, sf.stops(f), sf.trips(f), stops_small=sf.text_is_small(f))


def line_day_report(spark: SparkSession, root: str) -> DataFrame:
    """The daily report of every line. Reports with their lines are worked out once and read by each part of it."""
    checkpoint_root(spark)
    f = _files(spark, root)
    reports = enrich(spark, root, topic.clean_reports(spark, root, dedupe=False)).select(
        "msg_offset", "entity_idx", "feed_id", "line", "trip_id", "start_date", "start_time", "train_id", "timestamp").checkpoint()
    history = pos.history_reports(reports)
    return punctuality.line_day_report(_trip_counts(f, reports), reports, history, trips.trip_start_delay(history, sf.agency(f)))


def line_day_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Writes the daily report, one partition per service date, and returns it as written."""
    dest = work_dir(spark, "line-day-report")
    write_line_day_report(spark, root, dest)
    return spark.read.parquet(dest).select(*punctuality.REPORT_COLUMNS)


def write_line_day_report(spark: SparkSession, root: str, dest: str) -> None:
    """Write the report to the table ``dest``; only the service dates in it are replaced."""
    line_day_report(spark, root).repartition("service_date").write.mode("overwrite").partitionBy("service_date").parquet(dest)
