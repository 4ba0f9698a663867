"""Structured Streaming jobs over the vehicle-position topic.

Every job reads the topic as a stream (Kafka in production, landed Parquet
files for replays), parses and cleans each micro-batch with the same
functions as the batch queries, and applies it to a table in
``foreachBatch``. Each table update is exact and idempotent:

* the live table keeps, per train, the report with the greatest
  ``(msg_offset, entity_idx)`` seen so far, so the result depends neither on
  how the topic is cut into batches nor on a batch being applied twice;
* the history appends a ``(train_id, timestamp)`` key only when it is absent
  from the table's partitions for that report date (partition-pruned
  anti-join), so late and repeated reports never add a second row;
* sessions rewrite only the partitions the batch touched;
  :mod:`railpulse.streaming.lines` keeps line activity and rankings.

Progress is kept in the checkpoint folder; a restarted query resumes after the
last committed batch, and a failed write fails the batch and the query.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railpulse.functions.joins import are_small
from railpulse.functions.time import utc_date
from railpulse.operators import messages as msg
from railpulse.operators import positions as pos
from railpulse.operators import routes as rt
from railpulse.operators import snapshots as snap
from railpulse.streaming import keyed, sinks

LIVE_BUCKETS = 64
SOURCE_KEY = ["src_offset", "src_idx"]
LIVE_DDL = ("train_id string, latitude double, longitude double, bearing double, timestamp bigint, "
            "trip_id string, start_time string, processing_time timestamp")
HISTORY_DDL = ("train_id string, timestamp bigint, latitude double, longitude double, bearing double, "
               "trip_id string, start_time string, processing_time timestamp, report_date date")


def live_table_ddl(extra: dict[str, str] | None = None) -> str:
    cols = [LIVE_DDL, "src_offset bigint", "src_idx int"]
    cols += [f"{n} {t}" for n, t in (extra or {}).items()]
    return ", ".join(cols + ["bucket int"])


# ---------------------------------------------------------------- sources

def read_kafka_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
                     starting_offsets: str = "latest", options: dict | None = None) -> DataFrame:
    """The topic as a stream in the landed-table shape; the message key is the operator."""
    r = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
         .option("subscribe", topic).option("startingOffsets", starting_offsets)
         .option("failOnDataLoss", "true"))
    for k, v in (options or {}).items():
        r = r.option(k, v)
    df = r.load()
    return df.select(F.col("offset").alias("msg_offset"), "topic", F.col("partition").alias("kafka_partition"),
                     F.col("key").cast("string").alias("feed_id"), F.col("timestamp").alias("received_at"),
                     F.col("value").cast("string").alias("payload"))


def read_landed_topic(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Landed topic files (Parquet, one folder) as a stream, oldest file first."""
    from railpulse.tables import MESSAGE_SCHEMA

    return (spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def kafka_starting_offsets(committed: DataFrame, group_id: str, partitions: dict[str, int]) -> str:
    """``startingOffsets`` for Kafka: where ``group_id`` goes on in each subscribed topic.

    ``partitions`` gives the subscribed topics and their partition counts. Kafka's
    source wants exactly these partitions: commits for others are left out, and a
    partition without a commit starts at its earliest message (-2).
    """
    rows = committed.where((F.col("group_id") == group_id) & F.col("topic").isin(*partitions)).select(
        "topic", "kafka_partition", "committed_offset").distinct().collect()
    known = {(r["topic"], r["kafka_partition"]): r["committed_offset"] for r in rows}
    return json.dumps({topic: {str(p): known.get((topic, p), -2) for p in range(count)}
                       for topic, count in partitions.items()})


def pending_messages(messages: DataFrame, committed: DataFrame, group_id: str) -> DataFrame:
    """Messages at or after the committed offset of their partition, or in an uncommitted partition."""
    c = committed.where(F.col("group_id") == group_id).select("topic", "kafka_partition", "committed_offset").distinct()
    j = messages.join(c, ["topic", "kafka_partition"], "left")
    return j.where(F.col("committed_offset").isNull() | (F.col("msg_offset") >= F.col("committed_offset"))) \
        .drop("committed_offset")


# ---------------------------------------------------------------- batch steps

def batch_reports(batch: DataFrame) -> DataFrame:
    """Clean reports of one micro-batch (copies of a message absorbed by later aggregations)."""
    return pos.clean_positions(msg.parse_vehicles(batch, dedupe=False))


def _with_source_key(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("msg_offset", "src_offset").withColumnRenamed("entity_idx", "src_idx")


def init_live_table(spark: SparkSession, table: str, stored: DataFrame | None,
                    buckets: int = LIVE_BUCKETS, extra: dict[str, str] | None = None) -> None:
    """Create the live table, seeded with stored rows that have no source position, or mend it after a stop."""
    cols = [F.col(c) for c in pos.LIVE_COLUMNS]
    if stored is None:
        stored = spark.createDataFrame([], LIVE_DDL)
    seed = stored.select(*cols, F.lit(None).cast("bigint").alias("src_offset"),
                         F.lit(None).cast("int").alias("src_idx"),
                         *[F.lit(None).cast(t).alias(n) for n, t in (extra or {}).items()],
                         keyed.bucket_of(F.col("train_id"), buckets).alias(keyed.BUCKET))
    keyed.prepare(spark, table, keyed.BUCKET, seed)


def merge_live_batch(latest: DataFrame, table: str, buckets: int = LIVE_BUCKETS) -> None:
    """Merge one row per train (with ``src_offset``/``src_idx``) into the live table.

    For a train in the batch, the row with the greatest source position wins
    among its stored rows and the new one; stored rows without a position (the
    seed) always lose. Other trains keep their rows unchanged, duplicates of
    the seed included.
    """
    spark = latest.sparkSession
    latest = latest.withColumn(keyed.BUCKET, keyed.bucket_of(F.col("train_id"), buckets))
    latest = latest.checkpoint(eager=True)
    touched = [r[0] for r in latest.select(keyed.BUCKET).distinct().collect()]
    if not touched:
        return
    cols = latest.columns
    existing = keyed.read(spark, table, latest.schema).where(F.col(keyed.BUCKET).isin(touched)).select(*cols)
    trains = latest.select("train_id")
    untouched = existing.join(trains, "train_id", "left_anti")
    candidates = existing.join(trains, "train_id", "left_semi").withColumn("_new", F.lit(False)) \
        .unionByName(latest.withColumn("_new", F.lit(True)))
    key = F.struct(F.col("src_offset").isNotNull(), F.coalesce("src_offset", F.lit(-1)),
                   F.coalesce("src_idx", F.lit(-1)), "_new")
    others = [c for c in cols if c != "train_id"]
    won = candidates.groupBy("train_id").agg(F.max_by(F.struct(*others), key).alias("_r"))
    won = won.select("train_id", *[F.col("_r")[c].alias(c) for c in others])
    keyed.overwrite_partitions(untouched.unionByName(won), table, keyed.BUCKET)


def live_batch_latest(reports: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The last-arrived report per train within one batch, with its source position."""
    cols = ["latitude", "longitude", "bearing", "timestamp", "trip_id", "start_time", "processing_time",
            "msg_offset", "entity_idx"] + (keep or [])
    best = reports.groupBy("train_id").agg(F.max_by(F.struct(*cols), pos.arrival_key()).alias("_r"))
    return _with_source_key(best.select("train_id", *[F.col("_r")[c].alias(c) for c in cols]))


def first_reports(batch: DataFrame) -> DataFrame:
    """First-arrived reports of one micro-batch, computed once."""
    return pos.history_reports(batch_reports(batch)).checkpoint(eager=True)


def new_history_rows(first: DataFrame, history: str) -> DataFrame:
    """Rows of :func:`first_reports` whose (train_id, timestamp) the history lacks.

    Only the history partitions of the batch's report dates are read.
    """
    spark = first.sparkSession
    if not keyed.exists(spark, history):
        return first
    dates = [r[0] for r in first.select("report_date").distinct().collect()]
    if not dates:
        return first
    # A table without a row yet has no files to take a schema from; times beyond the calendar have no date.
    have = keyed.read(spark, history, "train_id string, timestamp bigint, report_date date")
    have = have.where(F.col("report_date").isin(dates) | F.col("report_date").isNull()).select("train_id", "timestamp")
    return first.join(have, ["train_id", "timestamp"], "left_anti")


def append_history(rows: DataFrame, history: str, cols: list[str]) -> DataFrame:
    rows = rows.select(*cols).checkpoint(eager=True)
    keyed.append(rows, history, "report_date", "train_id")
    return rows


# ---------------------------------------------------------------- runners

def run(stream: DataFrame, step: Callable[[DataFrame, int], None], checkpoint: str,
        trigger: dict | None = None, name: str | None = None):
    """Start ``step`` over each micro-batch of ``stream``; returns the query handle."""
    w = stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    w = w.trigger(**(trigger or {"availableNow": True}))
    return w.start()


def live_positions_step(table: str, buckets: int = LIVE_BUCKETS,
                        on_commit: Callable[[DataFrame, int], None] | None = None):
    def step(batch: DataFrame, epoch_id: int) -> None:
        latest = live_batch_latest(batch_reports(batch))
        merge_live_batch(latest, table, buckets)
        if on_commit is not None:
            on_commit(batch, epoch_id)
    return step


def start_live_positions(stream: DataFrame, table: str, checkpoint: str, stored: DataFrame | None = None,
                         trigger: dict | None = None, buckets: int = LIVE_BUCKETS,
                         on_commit: Callable[[DataFrame, int], None] | None = None):
    """The live job: upsert each train's last-arrived clean report into the keyed live table."""
    init_live_table(stream.sparkSession, table, stored, buckets)
    return run(stream, live_positions_step(table, buckets, on_commit), checkpoint, trigger, "live_positions")


CHANGES_DDL = f"{LIVE_DDL}, src_offset bigint, src_idx int, whole int, batch bigint"
# Every so many batches all trains are written out, so that a reader needs no older changes.
WHOLE_EVERY = 200


def start_latest_positions(stream: DataFrame, changes: str, checkpoint: str, trigger: dict | None = None,
                           whole_every: int = WHOLE_EVERY):
    """Keep each train's last-arrived report in Spark's own state.

    A batch writes only the trains whose report changed, to a partition of its own
    that a replay overwrites; no stored row is read or rewritten for it.
    """
    spark = stream.sparkSession

    def step(changed: DataFrame, number: int) -> None:
        changed.write.mode("overwrite").parquet(f"{changes}/whole=0/batch={number}")
        if number % whole_every == whole_every - 1:
            _latest_changes(spark, changes).drop("whole", "batch").write.mode("overwrite").parquet(f"{changes}/whole=1/batch={number}")

    if not keyed.exists(spark, changes):
        spark.createDataFrame([], CHANGES_DDL).write.partitionBy("whole", "batch").parquet(changes)
    latest = live_batch_latest(batch_reports(stream))
    return (latest.writeStream.outputMode("update").foreachBatch(step).option("checkpointLocation", checkpoint)
            .queryName("latest_positions").trigger(**(trigger or {"availableNow": True})).start())


def _latest_changes(spark: SparkSession, changes: str) -> DataFrame:
    written = keyed.read(spark, changes, CHANGES_DDL)
    start = written.where("whole = 1").agg(F.max("batch")).first()[0] or 0
    rest = [c for c in written.columns if c != "train_id"]
    last = written.where(F.col("batch") >= start).groupBy("train_id").agg(
        F.max_by(F.struct(*rest), F.struct("src_offset", "src_idx")).alias("r"))
    return last.select("train_id", "r.*")


def read_latest_positions(spark: SparkSession, changes: str) -> DataFrame:
    return _latest_changes(spark, changes).select(*pos.LIVE_COLUMNS)


def start_live_positions_sink(stream: DataFrame, upsert: Callable[[DataFrame], None], checkpoint: str,
                              trigger: dict | None = None):
    """The live job with a table kept elsewhere, such as a database.

    ``upsert`` gets each batch's last-arrived report per train, in arrival order of
    the batches, and replaces the stored rows of these trains, for example with
    ``sinks.upsert_jdbc``. An error fails the batch, which is tried again on restart.
    """
    def step(batch: DataFrame, epoch_id: int) -> None:
        upsert(live_batch_latest(batch_reports(batch)).select(*pos.LIVE_COLUMNS))
    return run(stream, step, checkpoint, trigger, "live_positions_sink")


def read_live_table(spark: SparkSession, table: str) -> DataFrame:
    return keyed.read(spark, table, live_table_ddl()).select(*pos.LIVE_COLUMNS)


def offset_committer(offsets_table: str, group_id: str):
    """After a batch is written, record per partition the greatest processed offset plus one."""
    def commit(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        done = batch.groupBy("topic", "kafka_partition").agg((F.max("msg_offset") + 1).alias("next_offset"))
        done = done.withColumn("group_id", F.lit(group_id))
        if keyed.exists(spark, offsets_table):
            old = keyed.read(spark, offsets_table)
            merged = (old.join(done, ["topic", "kafka_partition", "group_id"], "full_outer")
                      .select("topic", "kafka_partition", "group_id",
                              F.greatest("committed_offset", "next_offset").alias("committed_offset"),
                              F.when(F.col("next_offset").isNotNull(), F.current_timestamp())
                              .otherwise(F.col("committed_at")).alias("committed_at")))
        else:
            merged = done.select("topic", "kafka_partition", "group_id",
                                 F.col("next_offset").alias("committed_offset"),
                                 F.current_timestamp().alias("committed_at"))
        merged = merged.withColumn("_g", F.lit(0)).checkpoint(eager=True)
        keyed.overwrite_partitions(merged, offsets_table, "_g")
    return commit


def history_step(history: str):
    def step(batch: DataFrame, epoch_id: int) -> None:
        append_history(new_history_rows(first_reports(batch), history), history, pos.HISTORY_COLUMNS)
    return step


def start_position_history(stream: DataFrame, history: str, checkpoint: str, trigger: dict | None = None):
    """The history sink: append each (train_id, timestamp) once, first arrival, by report date."""
    spark = stream.sparkSession
    keyed.prepare(spark, history, "report_date", spark.createDataFrame([], HISTORY_DDL))
    return run(stream, history_step(history), checkpoint, trigger, "position_history")


def read_history(spark: SparkSession, history: str) -> DataFrame:
    return keyed.read(spark, history, HISTORY_DDL).select(*pos.HISTORY_COLUMNS)


# ---------------------------------------------------------------- live board

BOARD_EXTRA = {"feed_id": "string", "route_id": "string", "line": "string", "agency_name": "string"}


def live_board_step(table: str, routes: DataFrame, trips: DataFrame, agency: DataFrame,
                    buckets: int = LIVE_BUCKETS, extra: list[str] | None = None):
    """Merge a batch into the board; ``extra`` names further columns of the reports to keep."""
    small = are_small(routes, trips, agency)

    def step(batch: DataFrame, epoch_id: int) -> None:
        latest = live_batch_latest(batch_reports(batch), ["feed_id", "route_id", *(extra or [])])
        enriched = rt.with_routes(
            latest.select("src_offset", "src_idx", "feed_id", "route_id", "trip_id")
            .withColumnRenamed("src_offset", "msg_offset").withColumnRenamed("src_idx", "entity_idx"),
            routes, trips, agency, small)
        latest = latest.drop("route_id").join(
            enriched.select(F.col("msg_offset").alias("src_offset"), F.col("entity_idx").alias("src_idx"),
                            "route_id", "line", "agency_name"), SOURCE_KEY, "left")
        merge_live_batch(latest, table, buckets)
    return step


def start_live_board(stream: DataFrame, table: str, checkpoint: str, routes: DataFrame, trips: DataFrame,
                     agency: DataFrame, trigger: dict | None = None, buckets: int = LIVE_BUCKETS):
    """The live map: each train's last-arrived report with its line and operator, keyed by train."""
    init_live_table(stream.sparkSession, table, None, buckets, BOARD_EXTRA)
    routes, trips, agency = (t.checkpoint() for t in (routes, trips, agency))
    return run(stream, live_board_step(table, routes, trips, agency, buckets), checkpoint, trigger, "live_board")


def read_live_board(spark: SparkSession, table: str, as_of: DataFrame, max_age_s: int = 300) -> DataFrame:
    """The board with report age and stale flag relative to ``as_of`` (one row, ``as_of_s``)."""
    t = keyed.read(spark, table, live_table_ddl(BOARD_EXTRA)).crossJoin(F.broadcast(as_of.select("as_of_s")))
    age = (F.col("as_of_s") - F.col("timestamp")).cast("bigint")
    return t.select("train_id", "feed_id", "latitude", "longitude", "bearing", "timestamp", "trip_id",
                    "route_id", "line", "agency_name", age.alias("age_s"),
                    (F.col("timestamp").isNull() | (age > max_age_s)).alias("stale"))


# ---------------------------------------------------------------- sessions

SESSION_BUCKETS = 64
SESSION_DDL = ("train_id string, session_start bigint, session_end bigint, reports bigint, "
               "trip_ids array<string>, bucket int")


def merge_sessions(old: DataFrame, points: DataFrame, gap_s: int) -> DataFrame:
    """Merge stored sessions with new report points of the same trains.

    Sessions and points are intervals; sorted by start, an interval opens a
    new session when it starts more than ``gap_s`` after the furthest end so
    far. Report counts add up and trip-id sets are united, so the result is
    the one a full recomputation gives.
    """
    iv = old.select("train_id", F.col("session_start").alias("s"), F.col("session_end").alias("e"),
                    "reports", "trip_ids").unionByName(
        points.select("train_id", F.col("timestamp").alias("s"), F.col("timestamp").alias("e"),
                      F.lit(1).cast("bigint").alias("reports"),
                      F.when(F.col("trip_id").isNotNull(), F.array("trip_id"))
                      .otherwise(F.array().cast("array<string>")).alias("trip_ids")))
    w = Window.partitionBy("train_id").orderBy("s", "e").rowsBetween(Window.unboundedPreceding, -1)
    iv = iv.withColumn("_reach", F.max("e").over(w))
    iv = iv.withColumn("_new", (F.col("_reach").isNull() | (F.col("s") - F.col("_reach") > gap_s)).cast("int"))
    iv = iv.withColumn("_sid", F.sum("_new").over(
        Window.partitionBy("train_id").orderBy("s", "e").rowsBetween(Window.unboundedPreceding, 0)))
    g = iv.groupBy("train_id", "_sid").agg(
        F.min("s").alias("session_start"), F.max("e").alias("session_end"), F.sum("reports").alias("reports"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("trip_ids")))).alias("trip_ids"))
    return g.drop("_sid")


def sessions_step(history: str, sessions: str, gap_s: int = 1800, buckets: int = SESSION_BUCKETS):
    """Rebuild, from the history, the sessions that a batch's reports belong to.

    A stored session is rebuilt when a report of the batch lies in it or within
    ``gap_s`` of it. Since nothing is added to stored counts, a batch replayed
    after a failed write gives the same sessions.
    """
    def step(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        first = first_reports(batch)
        append_history(new_history_rows(first, history), history, ["train_id", "timestamp", "trip_id", "report_date"])
        seen = first.select(F.col("train_id").alias("seen_train"), F.col("timestamp").alias("seen"), "report_date")
        touched = [r[0] for r in seen.select(keyed.bucket_of(F.col("seen_train"), buckets)).distinct().collect()]
        if not touched:
            return
        old = spark.createDataFrame([], SESSION_DDL)
        if keyed.exists(spark, sessions):
            old = keyed.read(spark, sessions, SESSION_DDL).where(F.col(keyed.BUCKET).isin(touched))
        close = ((F.col("train_id") == F.col("seen_train")) & (F.col("seen") >= F.col("session_start") - gap_s)
                 & (F.col("seen") <= F.col("session_end") + gap_s))
        reopened = old.join(seen, close, "left_semi").checkpoint(eager=True)
        spans = reopened.select(F.col("train_id").alias("of"), F.col("session_start").alias("low"),
                                F.col("session_end").alias("high"))
        spans = spans.union(seen.select("seen_train", "seen", "seen"))
        days = spans.select(F.explode(F.sequence(utc_date(F.col("low")), utc_date(F.col("high")))).alias("day"))
        days = [r[0] for r in days.distinct().collect()]
        points = keyed.read(spark, history).where(F.col("report_date").isin(days) | F.col("report_date").isNull()).join(
            spans, (F.col("train_id") == F.col("of")) & F.col("timestamp").between(F.col("low"), F.col("high")), "left_semi")
        rebuilt = merge_sessions(old.limit(0), points, gap_s)
        keep = old.join(reopened, ["train_id", "session_start"], "left_anti")
        keyed.overwrite_partitions(
            keep.unionByName(rebuilt.withColumn(keyed.BUCKET, keyed.bucket_of(F.col("train_id"), buckets))),
            sessions, keyed.BUCKET)
    return step


def start_train_sessions(stream: DataFrame, history: str, sessions: str, checkpoint: str,
                         trigger: dict | None = None, gap_s: int = 1800):
    """Sessions of activity per train from the stream; late reports extend or merge sessions exactly."""
    spark = stream.sparkSession
    keyed.prepare(spark, sessions, keyed.BUCKET, spark.createDataFrame([], SESSION_DDL))
    return run(stream, sessions_step(history, sessions, gap_s), checkpoint, trigger, "train_sessions")


def read_sessions(spark: SparkSession, sessions: str) -> DataFrame:
    t = keyed.read(spark, sessions, SESSION_DDL)
    return t.select("train_id", "session_start", "session_end", "reports",
                    F.size("trip_ids").cast("bigint").alias("trips"))


# ---------------------------------------------------------------- producer

def producer_step(topic: str, rejects: str, kafka: dict | None = None):
    """Publish each usable response of a batch as one message; write the others to ``rejects``.

    Each batch has its own folder, which a replay overwrites, so a restart neither
    loses nor repeats a message. With ``kafka`` options, ``topic`` names a Kafka topic.
    """
    def step(batch: DataFrame, epoch_id: int) -> None:
        dec = snap.decoded(batch).checkpoint(eager=True)
        snap.snapshot_rejects(dec).write.mode("overwrite").parquet(f"{rejects}/batch={epoch_id}")
        messages = snap.produced_messages(dec).select(
            F.col("feed_id").alias("key"), F.col("payload").alias("value"), F.col("snapshot_id").alias("source_offset"),
            *snap.WHOLE_FEED_COLUMNS)
        if kafka is not None:
            sinks.publish(messages, kafka=kafka, topic=topic)
        else:
            sinks.publish(messages, f"{topic}/batch={epoch_id}")
    return step


def start_producer(responses: DataFrame, topic: str, rejects: str, checkpoint: str, kafka: dict | None = None,
                   trigger: dict | None = None):
    """The producer as an endless job: archived responses in, topic messages with every entity out."""
    return run(responses, producer_step(topic, rejects, kafka), checkpoint, trigger, "producer")
