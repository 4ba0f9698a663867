"""railpulse: live train positions, feed health and line activity on Apache Spark.

The library turns a landed vehicle-position topic, archived realtime-feed
snapshots and uploaded static timetables into typed Spark DataFrames and
keyed tables. Every transformation is a ``DataFrame -> DataFrame`` function,
so batch backfills and Structured Streaming jobs share one implementation.
"""

__version__ = "0.1.0"
