"""Small inputs built by the tests. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from railpulse.tables import MESSAGE_SCHEMA

T0 = dt.datetime(2025, 3, 3, 0, 0, 0)


def entity(train, lat, lon, bearing=None, ts=None, trip=None, start_time=None, start_date=None,
           route=None, rid="e1", ts_as_number=False) -> dict:
    v: dict = {"vehicle": {"id": train} if train is not None else {}}
    pos = {}
    if lat is not None:
        pos["latitude"] = lat
    if lon is not None:
        pos["longitude"] = lon
    if bearing is not None:
        pos["bearing"] = bearing
    v["position"] = pos
    if ts is not None:
        v["timestamp"] = ts if ts_as_number else str(ts)
    trip_d = {}
    if trip is not None:
        trip_d["tripId"] = trip
    if start_time is not None:
        trip_d["startTime"] = start_time
    if start_date is not None:
        trip_d["startDate"] = start_date
    if route is not None:
        trip_d["routeId"] = route
    if trip_d:
        v["trip"] = trip_d
    return {"id": rid, "vehicle": v}


def messages(spark: SparkSession, payloads: list, feed: str = "1", start_offset: int = 1,
             seconds_apart: int = 60) -> DataFrame:
    rows = []
    for i, p in enumerate(payloads):
        text = p if (p is None or isinstance(p, str)) else json.dumps(p)
        rows.append((start_offset + i, "topic-a", 0, feed, T0 + dt.timedelta(seconds=i * seconds_apart), text))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)
