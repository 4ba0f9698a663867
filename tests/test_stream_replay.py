"""A micro-batch replayed after a failed write gives what the batch query gives."""

import datetime as dt
import json
import shutil

import pytest
from pyspark.sql import functions as F

from railpulse import tables
from railpulse.operators import routes
from railpulse.sources import static_feed
from railpulse.streaming import jobs, keyed
from tests.builders import  messages


def replay_after_failure(step, batches, monkeypatch):
    """Run each batch; the first try of the second one fails in its last write."""
    step(batches[0], 0)
    with monkeypatch.context() as patch:
        def fail(*_):
            raise OSError("disk gone")
        patch.setattr(keyed, "overwrite_partitions", fail)
        with pytest.raises(OSError):
            step(batches[1], 1)
    step(batches[1], 1)


def no_messages(spark, folder):
    spark.createDataFrame([], tables.MESSAGE_SCHEMA).write.parquet(f"{folder}/topic")
    return jobs.read_landed_topic(spark, f"{folder}/topic")


@pytest.fixture(scope="module")
def landed(spark, sf001):
    messages = tables.messages(spark, sf001).where("feed_id in ('1', '3')")
    later = F.pmod(F.xxhash64("msg_offset"), F.lit(3)) == 0  # early and late messages in both batches
    return messages, [messages.where(~later), messages.where(later)]


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def static(spark, sf001):
    files = tables.timetable_files(spark, sf001)
    return [static_feed.routes(files).cache(), static_feed.trips(files).cache(), static_feed.agency(files).cache()]


def test_a_stop_during_an_overwrite_loses_nothing(spark, tmp_path, monkeypatch):
    table = f"{tmp_path}/table"
    frame = lambda shift: spark.range(40).selectExpr(f"id + {shift} as id", "cast(id % 4 as int) as bucket")
    keyed.prepare(spark, table, "bucket", frame(0))

    def stop(*_):
        """What a stop can leave: one partition gone, the others not yet replaced."""
        shutil.rmtree(f"{table}/bucket=1")
        raise OSError("executor gone")

    with monkeypatch.context() as patch:
        patch.setattr(keyed, "_overwrite_from_copy", stop)
        with pytest.raises(OSError):
            keyed.overwrite_partitions(keyed.read(spark, table).where("bucket < 3").selectExpr("id + 100 as id", "bucket"), table, "bucket")
    assert keyed.read(spark, table).count() == 30
    for _ in range(2):
        keyed.prepare(spark, table, "bucket", frame(0))
        assert sorted(r.id for r in keyed.read(spark, table).collect()) == sorted(i + 100 * (i % 4 < 3) for i in range(40))


def test_sessions_without_messages(spark, tmp_path):
    jobs.start_train_sessions(no_messages(spark, tmp_path), f"{tmp_path}/h", f"{tmp_path}/s", f"{tmp_path}/progress").awaitTermination()
    assert jobs.read_sessions(spark, f"{tmp_path}/s").count() == 0
