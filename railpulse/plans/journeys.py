"""Queries about changing trains, from the timetable at stops and the feed's predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railpulse import tables
from railpulse.operators import journeys, timetable
from railpulse.operators import routes as rt
from railpulse.operators import snapshots as snap
from railpulse.session import checkpoint_root, prepare
from railpulse.sources import static_feed as sf

SERVICE_DATE = "2025-03-05"
START_S = 8 * 3600


def missed_connections(spark: SparkSession, root: str) -> DataFrame:
    """Changes between lines that passengers will miss, by the last predictions."""
    prepare(spark)
    checkpoint_root(spark)
    files = tables.timetable_files(spark, root)
    decoded = snap.decoded(tables.read_table(spark, root, tables.MIXED_SNAPSHOTS), with_json=False)
    # Read three times: as arriving, departing and cancelled trips.
    updates = snap.with_cancellations(snap.stop_updates(decoded)).checkpoint()
    return journeys.missed_connections(updates, tables.read_table(spark, root, tables.STOP_TIMES),
                                       rt.trip_lines(sf.trips(files), sf.routes(files)))


def fastest_journeys(spark: SparkSession, root: str, date: str = SERVICE_DATE, start_s: int = START_S) -> DataFrame:
    """The fastest journey between any two stops of an operator on one day, changes included."""
    prepare(spark)
    files = tables.timetable_files(spark, root)
    services = timetable.service_dates(sf.calendar(files), sf.calendar_dates(files)).where(f"date = date'{date}'")
    running = sf.trips(files).join(services, ["feed_id", "service_id"], "left_semi").select("feed_id", "trip_id")
    calls = tables.read_table(spark, root, tables.STOP_TIMES).join(running, ["feed_id", "trip_id"], "left_semi")
    return journeys.fastest_journeys(calls, start_s)
