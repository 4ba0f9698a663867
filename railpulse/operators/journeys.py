"""Journeys with changes: connections that passengers will miss, and the fastest way between two stops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.operators.snapshots import TRIP_DAY, predictions
from railpulse.operators.trips import seconds_of_day
from railpulse.session import checkpoint_root

MOST_WAIT_S = 600
CONNECTION = ["feed_id", "start_date", "stop_id", "from_trip_id", "to_trip_id"]


def missed_connections(updates: DataFrame, calls: DataFrame, lines: DataFrame, most_wait_s: int = MOST_WAIT_S) -> DataFrame:
    """Timetabled changes between lines, and whether the next train will have left before the first arrives.

    ``updates`` are stop updates with their cancellations, ``calls`` the timetable at
    stops, ``lines`` the line of each trip. A change is planned where one trip leaves a
    stop at most ``most_wait_s`` after another arrives. It is also missed if the next
    train skips the stop or is cancelled. Trains of one line do not connect, nor do
    trips without a line, a start date or a readable timetabled time.
    """
    calls = calls.select("feed_id", "trip_id", "stop_id", "stop_sequence", seconds_of_day(F.col("arrival_time")).alias("planned_arrival"),
                         seconds_of_day(F.col("departure_time")).alias("planned_departure"))
    updates = updates.where("start_date is not null")
    lines = lines.where("line is not null")
    call = ["feed_id", "trip_id", "stop_id", "stop_sequence"]
    expected = predictions(updates).join(calls, call).join(lines, ["feed_id", "trip_id"])
    place = ["feed_id", "start_date", "stop_id"]
    slot = lambda time: F.floor(time / most_wait_s)

    # A departure within reach lies in the arrival's stretch of time or in the next one.
    arriving = expected.where("arrival_time is not null and planned_arrival is not null").select(
        *place, F.col("trip_id").alias("from_trip_id"), F.col("line").alias("from_line"), "planned_arrival", "arrival_time",
        F.explode(F.array(slot(F.col("planned_arrival")), slot(F.col("planned_arrival")) + 1)).alias("slot"))
    gone = (updates.where("canceled").select(*TRIP_DAY).distinct()
            .join(calls, ["feed_id", "trip_id"]).join(lines, ["feed_id", "trip_id"]))
    leaves = ["trip_id", "line", "stop_sequence", "planned_departure"]
    departing = (expected.where("status = 'SKIPPED' or departure_time is not null")
                 .select(*place, *leaves, F.when(F.col("status") != "SKIPPED", F.col("departure_time")).alias("departure_time"))
                 .union(gone.select(*place, *leaves, F.lit(None).cast("bigint")))
                 .withColumnsRenamed({"trip_id": "to_trip_id", "line": "to_line"}).withColumn("slot", slot(F.col("planned_departure"))))

    planned = F.col("planned_departure") - F.col("planned_arrival")
    wait = F.col("departure_time") - F.col("arrival_time")
    fitting = arriving.join(departing, [*place, "slot"]).where(
        planned.between(0, most_wait_s) & (F.col("from_line") != F.col("to_line")))
    # A cancelled trip that calls twice at the stop counts with its first call that fits.
    best = fitting.groupBy(*CONNECTION).agg(F.min(F.struct(
        "stop_sequence", "from_line", "to_line", planned.cast("bigint").alias("planned_wait_s"), wait.alias("expected_wait_s"))).alias("c"))
    return best.select(*CONNECTION, "c.from_line", "c.to_line", "c.planned_wait_s", "c.expected_wait_s",
                       F.coalesce(F.col("c.expected_wait_s") < 0, F.lit(True)).alias("missed"))


def _direct_rides(calls: DataFrame, start_s: int) -> DataFrame:
    """Per pair of stops that a trip links, its rides as departures and arrivals."""
    at = calls.select("feed_id", "trip_id", "stop_id", "stop_sequence", seconds_of_day(F.col("arrival_time")).alias("arrival"),
                      seconds_of_day(F.col("departure_time")).alias("departure"))
    board = at.where(F.col("departure") >= start_s).select(
        "feed_id", "trip_id", F.col("stop_id").alias("stop"), F.col("stop_sequence").alias("boarded"), "departure")
    leave = at.where("arrival is not null").select("feed_id", "trip_id", F.col("stop_id").alias("to_stop_id"), "stop_sequence", "arrival")
    rides = board.join(leave, ["feed_id", "trip_id"]).where("stop_sequence > boarded and arrival >= departure and stop != to_stop_id")
    return (rides.groupBy("feed_id", "stop", "to_stop_id", "departure").agg(F.min("arrival").alias("arrival"))
            .groupBy("feed_id", "stop", "to_stop_id").agg(F.collect_list(F.struct("departure", "arrival")).alias("rides")))


def fastest_journeys(calls: DataFrame, start_s: int) -> DataFrame:
    """The earliest arrival between any two stops of an operator from ``start_s`` on, with as few rides as it takes.

    ``calls`` are the timetabled calls of the trips that run that day. Changing takes no
    time. Each step adds one ride to the journeys that the step before made faster, and
    the search ends when none gets faster. Rides between two stops stay in one row, at
    most as many as trips run between them in a day, so that a step looks up one row per
    journey and next stop, and not every trip.
    """
    checkpoint_root(calls.sparkSession)
    rides = _direct_rides(calls, start_s).checkpoint()
    pair = ["feed_id", "from_stop_id", "to_stop_id"]
    best = rides.select("feed_id", F.col("stop").alias("from_stop_id"), "to_stop_id",
                        F.array_min("rides.arrival").cast("bigint").alias("arrival_s"), F.lit(1).alias("rides")).checkpoint()
    faster, count = best, 1
    while not faster.isEmpty():
        count += 1
        reached = faster.select("feed_id", "from_stop_id", F.col("to_stop_id").alias("stop"), "arrival_s")
        in_time = F.filter("rides", lambda ride: ride["departure"] >= F.col("arrival_s"))
        found = (reached.join(rides, ["feed_id", "stop"]).where("from_stop_id != to_stop_id")
                 .select(*pair, F.array_min(in_time["arrival"]).cast("bigint").alias("found"))
                 .groupBy(*pair).agg(F.min("found").alias("found")).where("found is not null"))
        sooner = F.col("found").isNotNull() & (F.col("arrival_s").isNull() | (F.col("found") < F.col("arrival_s")))
        best = best.join(found, pair, "full_outer").select(
            *pair, F.when(sooner, F.col("found")).otherwise(F.col("arrival_s")).alias("arrival_s"),
            F.when(sooner, F.lit(count)).otherwise(F.col("rides")).alias("rides")).checkpoint()
        faster = best.where(F.col("rides") == count)
    return best
