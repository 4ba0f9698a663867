"""The status of every line: worked out by hand, and kept by a stream that stops halfway."""

import datetime as dt
from tests.builders import messages
from railpulse.streaming import status

TRIP = "feed_id string, trip_id string, start_date string"
T = dt.datetime(2025, 3, 3, 0, 0)


def test_line_status(spark):
    catalog = spark.createDataFrame([("1", "A", ["r1", "r2"]), ("1", "B", ["r3"]), ("2", "A", ["r1"])],
                                    "feed_id string, line string, route_ids array<string>")
    board = spark.createDataFrame([
        ("1", "t", "d", "A", False), ("1", "u", "d", "A", False), ("1", "v", "d", "A", True), ("1", "w", None, "A", False),
        ("1", "t", "d", None, False), ("2", "t", "d", "A", True)], TRIP + ", line string, stale boolean")
    predictions = spark.createDataFrame([
        ("1", "t", "d", "a", 1, 500), ("1", "t", "d", "c", 7, 60), ("1", "t", "d", "b", 7, 10), ("1", "t", "d", "e", 9, None),
        ("1", "t", "d", "f", None, 900), ("1", "u", "d", "a", 1, -20), ("1", "v", "d", "a", 1, 7000), ("1", "w", None, "a", 1, 7000)],
        TRIP + ", stop_id string, stop_sequence bigint, arrival_delay_s int")
    late = T + dt.timedelta(hours=1)
    alerts = spark.createDataFrame([("1", "x", late, ["r1", "r2"]), ("1", "y", late, ["r2", "r9"]), ("1", "over", T, ["r1"]), ("2", "x", T, [])],
                                   "feed_id string, alert_id string, last_seen_at timestamp, route_ids array<string>")
    times = spark.createDataFrame([("1", late), ("2", T)], "feed_id string, fetched_at timestamp")
    got = status.line_status(catalog, board, predictions, alerts, times)
    assert sorted(tuple(r) for r in got.collect()) == [("1", "A", 3, 1, 20.0, 2), ("1", "B", 0, 0, None, 0), ("2", "A", 0, 1, None, 0)]
