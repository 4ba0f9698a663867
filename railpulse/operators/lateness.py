"""How late reports reach the topic, and what an event-time stream would drop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.functions import scan
from railpulse.functions.time import epoch_seconds


def _lag(clean: DataFrame) -> DataFrame:
    df = clean.where(F.col("timestamp").isNotNull())
    return df.withColumn("lag_s", epoch_seconds(F.col("received_at")) - F.col("timestamp"))


def late_reports(clean: DataFrame, threshold_s: int = 600) -> DataFrame:
    """Reports that reached the topic more than ``threshold_s`` after their report time."""
    df = _lag(clean).where(F.col("lag_s") > threshold_s)
    return df.select("msg_offset", "entity_idx", "feed_id", "train_id", "timestamp", "received_at", "lag_s")


def future_reports(clean: DataFrame, threshold_s: int = 60) -> DataFrame:
    """Reports dated more than ``threshold_s`` after their message arrived: clock skew."""
    df = _lag(clean).withColumn("ahead_s", -F.col("lag_s")).where(F.col("ahead_s") > threshold_s)
    return df.select("msg_offset", "entity_idx", "feed_id", "train_id", "timestamp", "received_at", "ahead_s")


def report_lag_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of report lag per operator.

    ``percentile_approx`` keeps a mergeable quantile summary per task, so a
    large operator is summarised without gathering its lags in one place; with
    the default accuracy the rank error is at most 1/10,000.
    """
    q = F.percentile_approx("lag_s", [0.5, 0.9, 0.99], accuracy)
    g = _lag(clean).groupBy("feed_id").agg(F.count(F.lit(1)).alias("reports"), q.alias("_q"))
    return g.select("feed_id", "reports", F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p90_s"),
                    F.col("_q")[2].alias("p99_s"))


def watermark_drop_rate(clean: DataFrame, delay_s: int = 600, bucket_s: int = 60) -> DataFrame:
    """Share of reports per operator that an event-time watermark of ``delay_s`` would discard.

    Reports are taken in arrival order across all operators; a report is
    dropped when its report time is below the greatest earlier report time
    minus ``delay_s``. The running maximum is computed per ``bucket_s`` of
    arrival time and carried across buckets, so no single task sees the topic.
    """
    df = clean.where(F.col("timestamp").isNotNull()).select(
        "feed_id", "received_at", "msg_offset", "entity_idx", "timestamp")
    df = df.withColumn("_all", F.lit(0))
    bucket = F.floor(F.unix_micros("received_at") / F.lit(bucket_s * 1_000_000))
    df = scan.running(df, ["_all"], ["received_at", "msg_offset", "entity_idx"], F.col("timestamp"),
                      "_max_before", bucket, how="max", include_current=False)
    dropped = F.col("_max_before").isNotNull() & (F.col("timestamp") < F.col("_max_before") - delay_s)
    g = df.groupBy("feed_id").agg(F.count(F.lit(1)).alias("reports"),
                                  F.count(F.when(dropped, 1)).alias("dropped"))
    return g.withColumn("drop_share", F.col("dropped") / F.col("reports"))


def out_of_order_reports(clean: DataFrame, latest_arrival: DataFrame, latest_event: DataFrame,
                         offsets_per_bucket: int = 4096) -> DataFrame:
    """Late overwrites per operator: reports arriving after a newer one of the same train.

    Arrival order is the message offset, so the scan buckets by offset range.
    ``changed_latest`` counts trains whose last-arrived row differs in report
    time from their newest row.
    """
    df = clean.select("feed_id", "train_id", "msg_offset", "entity_idx", "timestamp")
    bucket = F.floor(F.col("msg_offset") / F.lit(offsets_per_bucket))
    df = scan.running(df, ["train_id"], ["msg_offset", "entity_idx"], F.col("timestamp"),
                      "_max_before", bucket, how="max", include_current=False)
    df = df.where(F.col("timestamp").isNotNull())
    late = F.col("_max_before").isNotNull() & (F.col("_max_before") > F.col("timestamp"))
    per_feed = df.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count(F.when(late, 1)).alias("out_of_order"),
        F.count_distinct(F.when(late, F.col("train_id"))).alias("trains_affected"))
    a = latest_arrival.select("train_id", "feed_id", F.col("timestamp").alias("_ta"))
    e = latest_event.select("train_id", F.col("timestamp").alias("_te"))
    changed = (a.join(e, "train_id").where(~F.col("_ta").eqNullSafe(F.col("_te")))
               .groupBy("feed_id").agg(F.count(F.lit(1)).alias("changed_latest")))
    out = per_feed.join(changed, "feed_id", "left")
    return out.select("feed_id", "reports", "out_of_order", "trains_affected",
                      F.coalesce("changed_latest", F.lit(0)).alias("changed_latest"))
