"""Positions by minute, the complete history and forecasts on made-up reports."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from railpulse.operators import forecasts, replay

HISTORY = "train_id string, timestamp long, latitude double, longitude double, trip_id string"


def test_positions_by_minute_equal_brute_force(spark):
    choose = random.Random(3)
    reports = {}
    for _ in range(600):
        train, at = choose.choice(["", "a", "b"]), choose.choice([30, 60, 1]) * choose.randrange(1500)
        reports[train, at] = (train, at, choose.random(), choose.random(), choose.choice(["t", "u", None]))
    want = {}
    for train in ["", "a", "b"]:
        own = sorted(r for r in reports.values() if r[0] == train)
        for row in own:
            if row[1] % 60 == 0:
                want[train, row[1]] = (*row[2:], True)
        for a, b in zip(own, own[1:]):
            for minute in range(a[1] // 60 * 60 + 60, b[1], 60):
                if b[1] - a[1] <= 600:
                    part = (minute - a[1]) / (b[1] - a[1])
                    want[train, minute] = (a[2] + (b[2] - a[2]) * part, a[3] + (b[3] - a[3]) * part, a[4], False)
    rows = [*reports.values(), ("far", 2**62, 1.0, 1.0, "t")]
    got = {(r.train_id, int(r.minute_at.replace(tzinfo=dt.timezone.utc).timestamp())): tuple(r)[2:]
           for r in replay.positions_by_minute(spark.createDataFrame(rows, HISTORY)).collect()}
    assert set(got) == set(want)
    for key, (latitude, longitude, *rest) in want.items():
        assert got[key] == (pytest.approx(latitude), pytest.approx(longitude), *rest)


def test_complete_history_takes_the_first_arrival_of_the_first_source(spark):
    reports = lambda *rows: spark.createDataFrame(
        [(t, at, lat, 0.0, None, None, None, n) for t, at, lat, n in rows],
        "train_id string, timestamp long, latitude double, longitude double, bearing double, trip_id string, start_time string, n long")
    none = F.lit(None)
    order = [none, none, none, F.col("n"), F.lit(0)]
    topic = replay.source_reports(reports(("a", 1, 5.0, 9), ("a", 1, 4.0, 2), ("a", None, 1.0, 1)), "topic", order)
    archive = replay.source_reports(reports(("a", 1, 7.0, 0), ("b", 86_400, 8.0, 3), ("b", 86_400, 9.0, 4)), "archive", order)
    got = replay.complete_history([topic, archive]).orderBy("train_id").collect()
    assert [(r.train_id, r.latitude, r.report_date.day, r.source) for r in got] == [("a", 4.0, 1, "topic"), ("b", 8.0, 2, "archive")]


def test_prediction_accuracy(spark):
    at = lambda s: dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s)
    predictions = spark.createDataFrame(
        [("1", "t", "d", at(1000.9), "s", None, 1900), ("1", "t", "d", at(1300), "s", 2, 1800), ("1", "t", "d", at(1400), "s", 3, 1),
         ("1", "t", "d", at(1900), "s", 2, 1), ("1", "t", "e", at(1000), "s", 2, 1)],
        "feed_id string, trip_id string, start_date string, fetched_at timestamp, stop_id string, stop_sequence long, arrival_time long")
    arrivals = spark.createDataFrame([("1", "t", "d", "s", 2, 1900)], (
        "feed_id string, trip_id string, start_date string, stop_id string, stop_sequence int, arrived_ts long"))
    got = forecasts.prediction_accuracy(predictions, arrivals).orderBy("lead_min").collect()
    assert [tuple(r) for r in got] == [("1", 10, 1, 100.0, 100.0), ("1", 15, 1, 0.0, 0.0)]


def test_line_activity_forecast(spark):
    day, start = 86_400, 10 * 86_400 + 900
    activity = lambda *rows: spark.createDataFrame(
        [("1", line, dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s), n) for line, s, n in rows],
        "feed_id string, line string, window_start timestamp, trains long")
    known = activity(("A", start - day, 6), ("A", start - 6 * day, 3), ("A", start - 7 * day, 99), ("A", start - 900, 12), ("X", start - day, 5))
    lines = spark.createDataFrame([("1", "A"), ("1", "B")], "feed_id string, line string")
    got = forecasts.line_activity_forecast(lines, known, activity(("A", start + 900, 4)), start).collect()
    assert len(got) == 2 * 96
    busy = sorted((r.window_start, r.trains_forecast, r.trains_actual) for r in got if r.trains_forecast or r.trains_actual)
    first = dt.datetime(1970, 1, 11, 0, 15)
    assert busy == [(first, 1.5, 0), (first + dt.timedelta(minutes=15), 0.0, 4), (first + dt.timedelta(minutes=95 * 15), 2.0, 0)]
