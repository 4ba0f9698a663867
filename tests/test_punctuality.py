"""Delays, running times, headways and the daily report on made-up reports."""

import datetime as dt
import random

import pytest
from railpulse.plans import timetable
from railpulse.sources import static_feed

HISTORY = ("feed_id string, trip_id string, start_date string, start_time string, line string, train_id string, timestamp long, "
           "latitude double, longitude double, msg_offset long, entity_idx int")
STOPS = "feed_id string, stop_id string, stop_name string, stop_lat double, stop_lon double"
CALLS = "feed_id string, trip_id string, stop_sequence int, stop_id string, arrival_time string, departure_time string"
MIDNIGHT = 1741010400  # 2025-03-04 in Brisbane


def report(at, trip="t", day="20250304", where=1.0, line="A", train="x", feed="1"):
    return (feed, trip, day, "08:00:00", line, train, at, where, 0.0, at, 0)


@pytest.fixture(scope="module")
def stops(spark):
    # "b" and "b2" lie within 200 m of each other.
    return spark.createDataFrame([("1", "a", "A", 1.0, 0.0), ("1", "b", "B", 2.0, 0.0), ("1", "b2", "B", 2.001, 0.0),
                                  ("2", "a", "A", 1.0, 0.0), ("1", "none", "N", None, 0.0)], STOPS)


@pytest.fixture(scope="module")
def agency(spark):
    ddl = static_feed.TABLE_DDL["agency"]
    rows = [("1", "x", "X", "", "Australia/Brisbane"), ("1", None, "X", "", "UTC"), ("2", "y", "Y", "", "Mars/Base")]
    return spark.createDataFrame([(*r, None, None, None) for r in rows], ddl)


def test_report_can_be_written_again(spark, sf001, tmp_path):
    folder = sf001.replace("sf0.01", "sf0.001")
    written = []
    for _ in range(2):
        timetable.write_line_day_report(spark, folder, f"{tmp_path}/report")
        written.append(sorted(map(str, spark.read.parquet(f"{tmp_path}/report").collect())))
    assert written[0] == written[1] and written[0]
