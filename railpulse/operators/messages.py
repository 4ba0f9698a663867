"""Reading vehicle-position messages off the landed topic.

A message payload is one of: a bare JSON array of entities (what the producer
sends), an envelope ``{"content": [...]}``, a heartbeat
``{"Updates": ..., "Time": ...}`` sent when the feed had no vehicles, or text
that cannot be read. The payload is parsed once with the entity schema inside
the JVM, so no row passes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railpulse.functions.time import epoch_seconds, utc_hour_start

DATA = "data"
HEARTBEAT = "heartbeat"
MALFORMED = "malformed"

TOPIC_COLUMNS = ["msg_offset", "topic", "kafka_partition", "feed_id", "received_at", "payload"]

# JSON white space: space, tab, line feed, carriage return.
_JSON_SPACE = " \\t\\n\\r"
_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_HEARTBEAT_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$"

# One entity as the topic carries it. Leaves are read as text and cast
# afterwards: 64-bit numbers arrive as JSON strings in one shape and as
# numbers in the other, and a typed leaf would silently null the strings.
ENTITY_SCHEMA = (
    "struct<id:string, vehicle:struct<"
    "trip:struct<tripId:string, startTime:string, startDate:string, routeId:string>, "
    "position:struct<latitude:string, longitude:string, bearing:string>, "
    "timestamp:string, vehicle:struct<id:string>>>")
ENTITY_ARRAY_SCHEMA = f"array<{ENTITY_SCHEMA}>"
ENVELOPE_SCHEMA = f"struct<content:{ENTITY_ARRAY_SCHEMA}>"

PARSED_COLUMNS = ["msg_offset", "entity_idx", "feed_id", "received_at", "record_id", "train_id",
                  "trip_id", "route_id", "latitude", "longitude", "bearing", "timestamp",
                  "start_time", "start_date"]


def distinct_offsets(messages: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per ``msg_offset``: rows that landing wrote twice are identical copies."""
    df = messages.select(*(cols or TOPIC_COLUMNS))
    return df.dropDuplicates(["msg_offset"])


def with_structure(messages: DataFrame) -> DataFrame:
    """Add the parsed structure of each payload.

    Added columns: ``kind``, ``shape``, ``reason`` (why a message is
    malformed), ``entities`` (object elements), ``heartbeat_time`` and
    ``_elements``, the typed entity array of data messages. Rows with a null
    payload keep null in all of them.

    Each payload is parsed once with the entity schema. Spark returns a null
    array when an element is not an object (or null), and null for text that
    is not JSON; the few rows that fail that way, and the small heartbeat
    objects, are looked at again to tell the cases apart.
    """
    df = messages.withColumn("_text", F.expr(f"btrim(payload, '{_JSON_SPACE}')"))
    first = F.substring("_text", 1, 1)
    df = df.withColumn("_first", first)
    df = df.withColumn("_arrays", F.when(F.col("_first") == "[", _values(ENTITY_ARRAY_SCHEMA)))
    df = df.withColumn("_envelopes", F.when(F.col("_first") == "{", _values(ENVELOPE_SCHEMA)))
    df = _parse_once(df, ["_arrays", "_envelopes"])
    # Text after the value gives a second one.
    df = df.withColumn("_arr", F.when(F.size("_arrays") == 1, F.col("_arrays")[0])
                       .when(F.size("_envelopes") == 1, F.col("_envelopes")[0]["content"]))
    keys = F.expr("json_object_keys(_text)")
    content_is_array = F.expr(
        "schema_of_variant(try_variant_get(try_parse_json(_text), '$.content', 'variant')) LIKE 'ARRAY%'")
    valid_json = F.expr("try_variant_get(try_parse_json(concat('[', _text, ']')), '$[1]', 'variant') IS NULL "
                        "AND try_parse_json(concat('[', _text, ']')) IS NOT NULL")
    form = (
        F.when(F.col("payload").isNull(), None)
        .when((F.col("_first") == "[") & F.col("_arr").isNotNull(), F.lit("array"))
        .when(F.col("_first") == "[",
              F.when(F.expr("json_array_length(_text)").isNull() | ~valid_json, F.lit("invalid_json"))
              .otherwise(F.lit("array_bad_element")))
        .when((F.col("_first") == "{") & F.col("_arr").isNotNull(), F.lit("envelope"))
        .when(F.col("_first") == "{",
              F.when(keys.isNull() | ~valid_json, F.lit("invalid_json"))
              .when(F.array_contains(keys, "content"),
                    F.when(content_is_array, F.lit("envelope_bad_element"))
                    .otherwise(F.lit("unknown_shape")))
              .when(F.array_contains(keys, "Updates") & F.array_contains(keys, "Time"), F.lit("heartbeat"))
              .otherwise(F.lit("unknown_shape")))
        .when(valid_json, F.lit("unknown_shape"))
        .otherwise(F.lit("invalid_json")))
    df = df.withColumn("_form", form)
    f = F.col("_form")
    df = df.withColumn(
        "reason",
        F.when(f.isin("invalid_json", "unknown_shape"), f)
        .when(f.endswith("bad_element"), F.lit("bad_element")))
    df = df.withColumn(
        "kind",
        F.when(f.isNull(), None)
        .when(F.col("reason").isNotNull(), F.lit(MALFORMED))
        .when(f == "heartbeat", F.lit(HEARTBEAT))
        .otherwise(F.lit(DATA)))
    df = df.withColumn("shape", F.when(F.col("kind") == MALFORMED, None).otherwise(f))
    df = df.withColumn("_elements", F.when(F.col("kind") == DATA, F.col("_arr")))
    df = df.withColumn(
        "entities",
        F.when(F.col("kind") == DATA, F.expr("size(filter(_elements, x -> x IS NOT NULL))"))
        .when(F.col("kind").isNotNull(), F.lit(0)).cast("int"))
    time_text = F.expr("get_json_object(_text, '$.Time')")
    df = df.withColumn(
        "heartbeat_time",
        F.when((F.col("kind") == HEARTBEAT) & time_text.rlike(_HEARTBEAT_TIME),
               F.expr("try_cast(get_json_object(_text, '$.Time') AS timestamp_ntz)")))
    return _parse_once(df.drop("_first", "_arrays", "_envelopes", "_arr", "_form"), STRUCTURE_COLUMNS)


def _values(schema: str) -> Column:
    """The JSON values that ``_text`` holds between an added pair of brackets; null if any of it is no JSON."""
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return F.from_json(F.concat(F.lit("["), "_text", F.lit("]")), f"array<{schema}>", strict)


STRUCTURE_COLUMNS = ["_text", "reason", "kind", "shape", "_elements", "entities", "heartbeat_time"]


def _parse_once(df: DataFrame, derived: list[str]) -> DataFrame:
    """Compute ``derived`` once per row behind a one-row generator.

    A filter on a projected column is pushed below the projection with the
    column's expression substituted, which would parse the payload again for
    every reference. Columns produced by a generator stay where they are, so
    filters on ``kind`` and the like run on the parsed values.
    """
    base = [c for c in df.columns if c not in derived]
    return df.select(*base, F.inline(F.array(F.struct(*[F.col(c) for c in derived]))))


def classify_messages(messages: DataFrame) -> DataFrame:
    """Label each distinct message as data, heartbeat or malformed, with its shape and entity count."""
    cols = ["msg_offset", "feed_id", "received_at", "payload"]
    df = with_structure(messages.select(*cols).where(F.col("payload").isNotNull()))
    out = df.select("msg_offset", "feed_id", "received_at", "kind", "shape", "entities", "heartbeat_time")
    return out.dropDuplicates(["msg_offset"])


def malformed_messages(messages: DataFrame) -> DataFrame:
    """Quarantine: each distinct unreadable message, its raw payload and the reason."""
    df = with_structure(messages.select(*TOPIC_COLUMNS).where(F.col("payload").isNotNull()))
    out = df.where(F.col("kind") == MALFORMED).select(
        "msg_offset", "topic", "kafka_partition", "feed_id", "received_at", "reason", "payload")
    return out.dropDuplicates(["msg_offset"])


def normalize_messages(messages: DataFrame) -> DataFrame:
    """Rewrite readable messages in the producer's shape: a bare array of object elements.

    Envelopes are unwrapped, null elements removed; heartbeats are kept as the
    same JSON object. Elements are carried as their JSON text.
    """
    df = with_structure(messages.select("msg_offset", "feed_id", "received_at", "payload")
                        .where(F.col("payload").isNotNull()))
    df = df.where(F.col("kind").isin(DATA, HEARTBEAT))
    raw = (F.when(F.col("shape") == "array", F.from_json("_text", "array<string>"))
           .otherwise(F.from_json("_text", "struct<content:array<string>>")["content"]))
    elements = F.filter(raw, lambda x: x.isNotNull())
    payload = (F.when(F.col("kind") == DATA, F.concat(F.lit("["), F.array_join(elements, ","), F.lit("]")))
               .otherwise(F.col("_text")))
    out = df.select("msg_offset", "feed_id", "received_at", "kind", payload.alias("payload"))
    return out.dropDuplicates(["msg_offset"])


def _finite_double(text: Column) -> Column:
    v = F.when(text.rlike(_NUMBER), text.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def _digits_bigint(text: Column) -> Column:
    """A bigint from an integer, also as text; anything else is null."""
    return F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast("bigint"))


def _entities(df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One typed row per object element of ``_elements``; ``extra`` columns are carried along."""
    extra = extra or []
    df = df.select("msg_offset", "feed_id", "received_at", *extra,
                   F.posexplode_outer("_elements").alias("entity_idx", "e"))
    df = df.where(F.col("e").isNotNull())
    v = F.col("e.vehicle")
    return df.select(
        "msg_offset",
        F.col("entity_idx").cast("int").alias("entity_idx"),
        "feed_id", "received_at",
        F.col("e.id").alias("record_id"),
        v["vehicle"]["id"].alias("train_id"),
        v["trip"]["tripId"].alias("trip_id"),
        v["trip"]["routeId"].alias("route_id"),
        _finite_double(v["position"]["latitude"]).alias("latitude"),
        _finite_double(v["position"]["longitude"]).alias("longitude"),
        _finite_double(v["position"]["bearing"]).alias("bearing"),
        _digits_bigint(v["timestamp"]).alias("timestamp"),
        v["trip"]["startTime"].alias("start_time"),
        v["trip"]["startDate"].alias("start_date"),
        *extra,
    )


def parse_vehicles(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """One typed row per object element of every data message, in either shape.

    ``entity_idx`` is the element's 0-based position, null elements counted.
    With ``dedupe`` rows that landing wrote twice give one row; callers whose
    next step is an aggregation that absorbs identical copies pass ``False``.
    """
    df = with_structure(messages.select("msg_offset", "feed_id", "received_at", "payload")
                        .where(F.col("payload").isNotNull()))
    out = _entities(df.where(F.col("kind") == DATA))
    if dedupe:
        out = out.dropDuplicates(["msg_offset", "entity_idx"])
    return out


def redelivered_messages(messages: DataFrame) -> DataFrame:
    """Data messages delivered more than once under different offsets.

    Copies are grouped by topic, feed and a SHA-256 digest of the payload, so
    the shuffle carries 32 bytes per message instead of the payload.
    """
    df = with_structure(messages.select("msg_offset", "topic", "feed_id", "received_at", "payload")
                        .where(F.col("payload").isNotNull()))
    df = df.where((F.col("kind") == DATA) & (F.col("entities") >= 1))
    df = df.select("msg_offset", "topic", "feed_id", "received_at",
                   F.sha2(F.col("payload"), 256).alias("_digest"),
                   F.length("payload").alias("_len"))
    g = df.groupBy("topic", "feed_id", "_digest", "_len").agg(
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.count_distinct("msg_offset").alias("copies"),
        (epoch_seconds(F.max("received_at")) - epoch_seconds(F.min("received_at"))).alias("spread_s"))
    return g.where(F.col("copies") >= 2).select(
        "topic", "feed_id", "first_offset", "last_offset", "copies", "spread_s")


def message_log_compaction(messages: DataFrame) -> DataFrame:
    """One row per message offset with all its columns; landing's double writes dropped."""
    return distinct_offsets(messages)


def field_coverage(parsed: DataFrame) -> DataFrame:
    """Per operator: how many parsed entities carry each optional field."""
    def n(c: Column) -> Column:
        return F.count(F.when(c, 1))
    return parsed.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("entities"),
        n(F.col("train_id").isNotNull()).alias("with_train"),
        n(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).alias("with_position"),
        n(F.col("bearing").isNotNull()).alias("with_bearing"),
        n(F.col("timestamp").isNotNull()).alias("with_timestamp"),
        n(F.col("trip_id").isNotNull()).alias("with_trip"),
        n(F.col("route_id").isNotNull()).alias("with_route"),
    )


def feed_health_hourly(messages: DataFrame) -> DataFrame:
    """Hourly health of each feed: messages by kind, entities parsed, clean reports and trains.

    The topic is parsed once and hash-partitioned by ``msg_offset``; the
    message-level and entity-level de-duplications then run inside those
    partitions, and only per-hour partial counts are shuffled.
    """
    from railpulse.operators.positions import clean_positions

    s = with_structure(messages.select("msg_offset", "feed_id", "received_at", "payload"))
    s = s.withColumn("hour_start", utc_hour_start(epoch_seconds(F.col("received_at"))))
    s = s.select("msg_offset", "feed_id", "received_at", "hour_start", "kind", "_elements").repartition("msg_offset")
    per_msg = s.dropDuplicates(["msg_offset"]).groupBy("feed_id", "hour_start").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("kind") == DATA, 1)).alias("data"),
        F.count(F.when(F.col("kind") == HEARTBEAT, 1)).alias("heartbeats"),
        F.count(F.when(F.col("kind") == MALFORMED, 1)).alias("malformed"),
        F.count(F.when(F.col("kind").isNull(), 1)).alias("null_payloads"))
    parsed = _entities(s.where(F.col("kind") == DATA), ["hour_start"]).dropDuplicates(["msg_offset", "entity_idx"])
    ents = parsed.groupBy("feed_id", "hour_start").agg(F.count(F.lit(1)).alias("entities"))
    hour = utc_hour_start(epoch_seconds(F.col("received_at"))).alias("hour_start")
    reps = clean_positions(parsed).groupBy("feed_id", hour).agg(
        F.count(F.lit(1)).alias("clean_reports"), F.count_distinct("train_id").alias("trains"))
    out = (per_msg.join(ents, ["feed_id", "hour_start"], "left")
           .join(reps, ["feed_id", "hour_start"], "left"))
    return out.select(
        "feed_id", "hour_start", "messages", "data", "heartbeats", "malformed", "null_payloads",
        F.coalesce("entities", F.lit(0)).alias("entities"),
        F.coalesce("clean_reports", F.lit(0)).alias("clean_reports"),
        F.coalesce("trains", F.lit(0)).alias("trains"))


def duplicate_train_in_message(clean: DataFrame) -> DataFrame:
    """Messages in which one train reports more than once, and the element that wins by arrival."""
    g = clean.groupBy("msg_offset", "train_id").agg(
        F.first("feed_id").alias("feed_id"), F.count(F.lit(1)).alias("reports"),
        F.max("entity_idx").alias("kept_entity_idx"),
        F.count_distinct("timestamp").alias("distinct_timestamps"))
    return g.where(F.col("reports") >= 2)


def feed_gaps(messages: DataFrame, min_gap_s: int = 600, bucket_s: int = 3600) -> DataFrame:
    """Stretches longer than ``min_gap_s`` with no message at all from an operator."""
    from railpulse.functions import scan

    df = distinct_offsets(messages, ["msg_offset", "feed_id", "received_at"])
    bucket = F.floor(F.unix_micros("received_at") / F.lit(bucket_s * 1_000_000))
    df = scan.previous_row(df, ["feed_id"], ["received_at", "msg_offset"], ["received_at", "msg_offset"], bucket)
    gap = epoch_seconds(F.col("received_at")) - epoch_seconds(F.col("prev_received_at"))
    df = df.where(F.col("prev_received_at").isNotNull()).withColumn("gap_s", gap)
    return df.where(F.col("gap_s") > min_gap_s).select(
        "feed_id", F.col("prev_received_at").alias("gap_start"), F.col("received_at").alias("gap_end"),
        "gap_s", F.col("prev_msg_offset").alias("before_offset"), F.col("msg_offset").alias("after_offset"))


def quiet_periods(classified: DataFrame, bucket_s: int = 3600) -> DataFrame:
    """Runs of consecutive heartbeats per operator; data ends a run, other messages are skipped."""
    from railpulse.functions import scan

    df = classified.where(F.col("kind").isin(DATA, HEARTBEAT)).select("feed_id", "msg_offset", "received_at", "kind")
    bucket = F.floor(F.unix_micros("received_at") / F.lit(bucket_s * 1_000_000))
    df = scan.running(df, ["feed_id"], ["received_at", "msg_offset"], (F.col("kind") == DATA).cast("int"),
                      "_run", bucket)
    hb = df.where(F.col("kind") == HEARTBEAT)
    g = hb.groupBy("feed_id", "_run").agg(
        F.min_by(F.struct("msg_offset", "received_at"), F.struct("received_at", "msg_offset")).alias("_a"),
        F.max_by(F.struct("msg_offset", "received_at"), F.struct("received_at", "msg_offset")).alias("_b"),
        F.count(F.lit(1)).alias("heartbeats"))
    return g.select("feed_id", F.col("_a.msg_offset").alias("first_offset"), F.col("_b.msg_offset").alias("last_offset"),
                    F.col("_a.received_at").alias("started_at"), F.col("_b.received_at").alias("ended_at"),
                    "heartbeats")
