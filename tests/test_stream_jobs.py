"""Stream jobs resume from their checkpoint; offsets and upserts go where a consumer expects them."""

import json

from pyspark.sql import functions as F

from railpulse import tables
from railpulse.operators import positions
from railpulse.streaming import jobs
from tests.builders import entity, messages


def reports(df):
    return sorted(map(str, df.drop("processing_time").collect()))


def test_live_table_after_a_restart_equals_the_batch_result(spark, sf001, tmp_path):
    messages = tables.messages(spark, sf001).where("feed_id in ('1', '3')")
    odd_offsets = F.col("msg_offset") % 2 == 1  # early and late messages in both parts
    upserted = []
    for part in (messages.where(odd_offsets), messages.where(~odd_offsets)):
        part.coalesce(1).write.mode("append").parquet(f"{tmp_path}/topic")
        topic = jobs.read_landed_topic(spark, f"{tmp_path}/topic")
        jobs.start_live_positions(topic, f"{tmp_path}/live", f"{tmp_path}/progress", buckets=4).awaitTermination()
        jobs.start_live_positions_sink(topic, lambda rows: upserted.append(reports(rows)),
                                       f"{tmp_path}/sink").awaitTermination()
        jobs.start_latest_positions(topic, f"{tmp_path}/changes", f"{tmp_path}/state", whole_every=2).awaitTermination()
    want = positions.latest_positions(jobs.batch_reports(messages), positions.ARRIVAL)
    assert reports(jobs.read_latest_positions(spark, f"{tmp_path}/changes")) == reports(want.select(*positions.LIVE_COLUMNS))
    changed = jobs.keyed.read(spark, f"{tmp_path}/changes").groupBy("whole", "batch").count().collect()
    assert sorted((r.whole, r.batch) for r in changed) == [(0, 0), (0, 1), (1, 1)]
    assert reports(jobs.read_live_table(spark, f"{tmp_path}/live").select(*want.columns)) == reports(want)
    parts = [positions.latest_positions(jobs.batch_reports(p), positions.ARRIVAL)
             for p in (messages.where(odd_offsets), messages.where(~odd_offsets))]
    assert upserted == [reports(p.select(*positions.LIVE_COLUMNS)) for p in parts]


def test_history_starts_empty_and_takes_each_report_once(spark, tmp_path):
    # Made-up reports; the time of the second one lies beyond the calendar.
    far = 10 ** 15
    for offset, times in ((0, [900, far]), (10, [900, far, 901])):
        sent = messages(spark, [[entity("x", float(offset), 1.0, ts=t)] for t in times], start_offset=offset)
        sent.coalesce(1).write.mode("append").parquet(f"{tmp_path}/topic")
        topic = jobs.read_landed_topic(spark, f"{tmp_path}/topic")
        jobs.start_position_history(topic, f"{tmp_path}/history", f"{tmp_path}/progress").awaitTermination()
    got = sorted((r.timestamp, r.latitude) for r in jobs.read_history(spark, f"{tmp_path}/history").collect())
    assert got == [(900, 0.0), (901, 10.0), (far, 0.0)]


def test_starting_offsets_name_exactly_the_subscribed_partitions(spark):
    committed = spark.createDataFrame(
        [("live", "a", 0, 7), ("live", "b", 0, 9), ("other", "a", 1, 5), ("live", "a", 5, 1)],
        "group_id string, topic string, kafka_partition int, committed_offset bigint")
    got = json.loads(jobs.kafka_starting_offsets(committed, "live", {"a": 2}))
    assert got == {"a": {"0": 7, "1": -2}}
