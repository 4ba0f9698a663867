"""Replaying where trains were: positions at every minute, and one history from all places that hold reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railpulse.functions import scan
from railpulse.functions.time import in_calendar, utc_date

COMPLETE_COLUMNS = ["train_id", "timestamp", "latitude", "longitude", "bearing", "trip_id", "start_time", "report_date", "source"]


def positions_by_minute(history: DataFrame, longest_gap_s: int = 600) -> DataFrame:
    """Where every train was at each full minute, on the straight line between the reports around it.

    A minute within a silence longer than ``longest_gap_s`` has no row. ``trip_id`` is that
    of the last report at or before the minute; ``reported`` tells whether the train
    reported at that very second. Report times outside the years 1 to 9999 are left out.
    """
    place = ["timestamp", "latitude", "longitude", "trip_id"]
    rows = history.where(in_calendar(F.col("timestamp")).isNotNull()).select("train_id", *place)
    rows = scan.previous_row(rows, ["train_id"], ["timestamp"], place, F.floor(F.col("timestamp") / 3600))
    now, before = F.col("timestamp"), F.col("prev_timestamp")
    last = F.floor(now / 60) * 60
    # Without a report shortly before, only the report's own minute is left.
    first = F.when(now - before <= longest_gap_s, F.floor(before / 60) * 60 + 60).otherwise(F.ceil(now / 60) * 60)
    rows = rows.withColumn("minute", F.explode(F.when(first <= last, F.sequence(first, last, F.lit(60).cast("long")))))
    reported = F.col("minute") == now
    passed = (F.col("minute") - before) / (now - before)

    def at_minute(name: str) -> Column:
        return F.when(reported, F.col(name)).otherwise(F.col(f"prev_{name}") + (F.col(name) - F.col(f"prev_{name}")) * passed)

    return rows.select("train_id", F.timestamp_seconds("minute").alias("minute_at"), at_minute("latitude").alias("latitude"),
                       at_minute("longitude").alias("longitude"),
                       F.when(reported, F.col("trip_id")).otherwise(F.col("prev_trip_id")).alias("trip_id"), reported.alias("reported"))


def source_reports(reports: DataFrame, source: str, order: list[Column]) -> DataFrame:
    """Clean reports of one source for :func:`complete_history`.

    ``order`` has five parts, which sort the source's reports by arrival: a time or
    null, a topic or null, a partition or null, a number, and the place in its message.
    """
    kinds = ["timestamp", "string", "int", "long", "int"]
    arrival = F.struct(*[o.cast(kind).alias(f"part{i}") for i, (o, kind) in enumerate(zip(order, kinds))])
    return reports.where("timestamp is not null").select(
        "train_id", "timestamp", arrival.alias("arrival"),
        F.struct("latitude", "longitude", "bearing", "trip_id", "start_time", F.lit(source).alias("source")).alias("report"))


def complete_history(sources: list[DataFrame]) -> DataFrame:
    """One row per train and report time found in any source, first arrival of the first source that has it.

    All sources are reduced in one aggregation, so that repeated reports are dropped
    before the shuffle.
    """
    ranked = [s.withColumn("arrival", F.struct(F.lit(rank).alias("rank"), "arrival")) for rank, s in enumerate(sources)]
    first = reduce(DataFrame.unionByName, ranked).groupBy("train_id", "timestamp").agg(F.min_by("report", "arrival").alias("report"))
    return first.select("train_id", "timestamp", "report.*", utc_date(F.col("timestamp")).alias("report_date")).select(*COMPLETE_COLUMNS)
