"""Offsets of the landed topic: what consumers still have to read, what was lost, one log per operator."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.functions import scan
from railpulse.functions.joins import broadcast_if_small

PARTITION = ["topic", "kafka_partition"]
OFFSETS_PER_BUCKET = 65_536


def landed_offsets(messages: DataFrame) -> DataFrame:
    """One row per landed offset of each partition, with its time; rows landed twice count once."""
    return messages.groupBy(*PARTITION, "msg_offset").agg(F.min("received_at").alias("received_at"))


def consumer_lag(messages: DataFrame, committed: DataFrame) -> DataFrame:
    """Per consumer group and partition: where to resume and how many messages are pending.

    A group without a commit for a partition starts at the partition's least offset.
    """
    landed = landed_offsets(messages)
    ends = landed.groupBy(*PARTITION).agg(F.min("msg_offset").alias("least"), (F.max("msg_offset") + 1).alias("end_offset"))
    # One row per group and partition is the result itself, so every pair is wanted.
    pairs = ends.crossJoin(committed.select("group_id").distinct())
    starts = pairs.join(committed.select("group_id", *PARTITION, "committed_offset").distinct(),
                        ["group_id", *PARTITION], "left")
    starts = starts.withColumn("start_offset", F.coalesce("committed_offset", "least")).drop("least")
    waiting = F.col("msg_offset") >= F.col("start_offset")
    keys = ["group_id", *PARTITION, "committed_offset", "start_offset", "end_offset"]
    return landed.join(broadcast_if_small(starts), PARTITION).groupBy(*keys).agg(
        F.count(F.when(waiting, 1)).alias("pending"),
        F.min(F.when(waiting, F.col("received_at"))).alias("oldest_pending_at"))


def lost_messages(messages: DataFrame) -> DataFrame:
    """Holes in each partition's offsets, with the times of the messages around them."""
    bucket = F.floor(F.col("msg_offset") / F.lit(OFFSETS_PER_BUCKET))
    df = scan.previous_row(landed_offsets(messages), PARTITION, ["msg_offset"], ["msg_offset", "received_at"], bucket)
    missing = F.col("msg_offset") - F.col("prev_msg_offset") - 1
    return df.where(missing > 0).select(
        *PARTITION, (F.col("prev_msg_offset") + 1).alias("first_missing"), (F.col("msg_offset") - 1).alias("last_missing"),
        missing.alias("missing"), F.col("prev_received_at").alias("before_at"), F.col("received_at").alias("after_at"))


def effective_times(messages: DataFrame) -> DataFrame:
    """Each landed message's ``effective_at``: the greatest landing time up to it in its partition, which never steps back."""
    bucket = F.floor(F.col("msg_offset") / F.lit(OFFSETS_PER_BUCKET))
    narrow = messages.groupBy(*PARTITION, "msg_offset").agg(F.min("received_at").alias("received_at"), F.min("feed_id").alias("feed_id"))
    return scan.running(narrow, PARTITION, ["msg_offset"], F.col("received_at"), "effective_at", bucket, how="max")


def merged_log(messages: DataFrame) -> DataFrame:
    """Number each operator's messages over all partitions, keeping every partition's own order.

    Partitions are merged by :func:`effective_times`. Payloads join the numbered
    offsets at the end, so the ordering steps move only keys and times.
    """
    key = [*PARTITION, "msg_offset"]
    df = effective_times(messages)
    hour = F.floor(F.unix_micros("effective_at") / F.lit(3_600_000_000))
    df = scan.running(df, ["feed_id"], ["effective_at", *key], F.lit(1).cast("bigint"), "seq", hour)
    payloads = messages.select(*key, "payload").dropDuplicates(key)
    return df.join(payloads, key).select("feed_id", "seq", *key, "effective_at", "payload")
