"""Reference SQL, in DuckDB's dialect, for queries whose result SQL can state exactly.

Each constant is a complete statement over the landed tables registered as
views under their table names (``vehicle_messages``, ``stored_positions``...).
The statements share one definition of a parsed entity, written with DuckDB's
JSON functions so that it checks the Spark parser independently. Queries
carrying a wall-clock column, and queries over the static files (CSV inside a
binary column), have no entry.
"""

from __future__ import annotations

# Distinct messages with their trimmed text and entity list (JSON values).
_MESSAGES = r"""
msgs AS (
  SELECT DISTINCT msg_offset, topic, kafka_partition, feed_id, received_at, payload
  FROM vehicle_messages
),
shaped AS (
  SELECT *, trim(payload, E' \t\n\r') AS t FROM msgs WHERE payload IS NOT NULL
),
typed AS (
  SELECT *,
         CASE WHEN json_valid(t) THEN json_type(t) END AS top,
         CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN json_keys(t) END AS keys
  FROM shaped
),
elems AS (
  SELECT *,
         CASE WHEN top = 'ARRAY' THEN json_extract(t, '$[*]')
              WHEN top = 'OBJECT' AND list_contains(keys, 'content') AND json_type(t, '$.content') = 'ARRAY'
                THEN json_extract(t, '$.content[*]') END AS arr
  FROM typed
),
classified AS (
  SELECT *,
         CASE WHEN top IS NULL THEN 'malformed'
              WHEN arr IS NOT NULL AND len(list_filter(arr, lambda x: json_type(x) NOT IN ('OBJECT', 'NULL'))) > 0
                THEN 'malformed'
              WHEN arr IS NOT NULL THEN 'data'
              WHEN top = 'OBJECT' AND NOT list_contains(keys, 'content') AND list_contains(keys, 'Updates')
                   AND list_contains(keys, 'Time') THEN 'heartbeat'
              ELSE 'malformed' END AS kind,
         CASE WHEN top IS NULL THEN 'invalid_json'
              WHEN arr IS NOT NULL AND len(list_filter(arr, lambda x: json_type(x) NOT IN ('OBJECT', 'NULL'))) > 0
                THEN 'bad_element'
              WHEN arr IS NULL AND NOT (top = 'OBJECT' AND NOT list_contains(keys, 'content')
                   AND list_contains(keys, 'Updates') AND list_contains(keys, 'Time')) THEN 'unknown_shape'
         END AS reason
  FROM elems
)"""

# One row per object element of every data message.
_PARSED = _MESSAGES + r""",
exploded AS (
  SELECT msg_offset, feed_id, received_at, generate_subscripts(arr, 1) - 1 AS entity_idx,
         unnest(arr) AS e
  FROM classified WHERE kind = 'data'
),
parsed AS (
  SELECT msg_offset, CAST(entity_idx AS INTEGER) AS entity_idx, feed_id, received_at,
         json_extract_string(e, '$.id') AS record_id,
         json_extract_string(e, '$.vehicle.vehicle.id') AS train_id,
         json_extract_string(e, '$.vehicle.trip.tripId') AS trip_id,
         json_extract_string(e, '$.vehicle.trip.routeId') AS route_id,
         CASE WHEN isfinite(TRY_CAST(json_extract_string(e, '$.vehicle.position.latitude') AS DOUBLE))
              THEN TRY_CAST(json_extract_string(e, '$.vehicle.position.latitude') AS DOUBLE) END AS latitude,
         CASE WHEN isfinite(TRY_CAST(json_extract_string(e, '$.vehicle.position.longitude') AS DOUBLE))
              THEN TRY_CAST(json_extract_string(e, '$.vehicle.position.longitude') AS DOUBLE) END AS longitude,
         CASE WHEN isfinite(TRY_CAST(json_extract_string(e, '$.vehicle.position.bearing') AS DOUBLE))
              THEN TRY_CAST(json_extract_string(e, '$.vehicle.position.bearing') AS DOUBLE) END AS bearing,
         CASE WHEN regexp_full_match(json_extract_string(e, '$.vehicle.timestamp'), '[0-9]+')
              THEN TRY_CAST(json_extract_string(e, '$.vehicle.timestamp') AS BIGINT) END AS "timestamp",
         json_extract_string(e, '$.vehicle.trip.startTime') AS start_time,
         json_extract_string(e, '$.vehicle.trip.startDate') AS start_date
  FROM exploded WHERE json_type(e) = 'OBJECT'
)"""

# Clean reports; rounding on the decimal value, half away from zero.
_CLEAN = _PARSED + r""",
clean AS (
  SELECT msg_offset, entity_idx, feed_id, received_at, train_id,
         CAST(round(CAST(latitude AS DECIMAL(18, 8)), 6) AS DOUBLE) AS latitude,
         CAST(round(CAST(longitude AS DECIMAL(18, 8)), 6) AS DOUBLE) AS longitude,
         CAST(round(CAST(bearing AS DECIMAL(18, 8)), 2) AS DOUBLE) AS bearing,
         "timestamp", trip_id, start_time, start_date, route_id
  FROM parsed
  WHERE train_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
),
history AS (
  SELECT * FROM clean WHERE "timestamp" IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY train_id, "timestamp" ORDER BY msg_offset, entity_idx) = 1
)"""

PARSE_VEHICLES_SQL = "WITH " + _PARSED + r"""
SELECT msg_offset, entity_idx, feed_id, received_at, record_id, train_id, trip_id, route_id,
       latitude, longitude, bearing, "timestamp", start_time, start_date
FROM parsed"""

CLASSIFY_MESSAGES_SQL = "WITH " + _MESSAGES + r"""
SELECT msg_offset, feed_id, received_at, kind,
       CASE WHEN kind = 'malformed' THEN NULL WHEN kind = 'heartbeat' THEN 'heartbeat'
            WHEN top = 'ARRAY' THEN 'array' ELSE 'envelope' END AS shape,
       CAST(CASE WHEN kind = 'data' THEN len(list_filter(arr, lambda x: json_type(x) = 'OBJECT')) ELSE 0 END
            AS INTEGER) AS entities,
       CASE WHEN kind = 'heartbeat'
                 AND regexp_full_match(json_extract_string(t, '$.Time'),
                                       '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
            THEN TRY_CAST(json_extract_string(t, '$.Time') AS TIMESTAMP) END AS heartbeat_time
FROM classified"""

MALFORMED_MESSAGES_SQL = "WITH " + _MESSAGES + r"""
SELECT msg_offset, topic, kafka_partition, feed_id, received_at, reason, payload
FROM classified WHERE kind = 'malformed'"""

FIELD_COVERAGE_SQL = "WITH " + _PARSED + r"""
SELECT feed_id, count(*) AS entities,
       count(train_id) AS with_train,
       count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS with_position,
       count(bearing) AS with_bearing, count("timestamp") AS with_timestamp,
       count(trip_id) AS with_trip, count(route_id) AS with_route
FROM parsed GROUP BY feed_id"""

DUPLICATE_TRAIN_IN_MESSAGE_SQL = "WITH " + _CLEAN + r"""
SELECT msg_offset, train_id, any_value(feed_id) AS feed_id, count(*) AS reports,
       CAST(max(entity_idx) AS INTEGER) AS kept_entity_idx,
       count(DISTINCT "timestamp") AS distinct_timestamps
FROM clean GROUP BY msg_offset, train_id HAVING count(*) >= 2"""

LATE_REPORTS_SQL = "WITH " + _CLEAN + r"""
SELECT msg_offset, entity_idx, feed_id, train_id, "timestamp", received_at,
       epoch_us(received_at) / 1e6 - "timestamp" AS lag_s
FROM clean WHERE "timestamp" IS NOT NULL AND epoch_us(received_at) / 1e6 - "timestamp" > 600"""

FUTURE_REPORTS_SQL = "WITH " + _CLEAN + r"""
SELECT msg_offset, entity_idx, feed_id, train_id, "timestamp", received_at,
       "timestamp" - epoch_us(received_at) / 1e6 AS ahead_s
FROM clean WHERE "timestamp" IS NOT NULL AND "timestamp" - epoch_us(received_at) / 1e6 > 60"""

FEED_GAPS_SQL = r"""
WITH m AS (SELECT DISTINCT msg_offset, feed_id, received_at FROM vehicle_messages),
p AS (
  SELECT feed_id, msg_offset, received_at,
         lag(received_at) OVER (PARTITION BY feed_id ORDER BY received_at, msg_offset) AS prev_at,
         lag(msg_offset) OVER (PARTITION BY feed_id ORDER BY received_at, msg_offset) AS prev_offset
  FROM m)
SELECT feed_id, prev_at AS gap_start, received_at AS gap_end,
       (epoch_us(received_at) - epoch_us(prev_at)) / 1e6 AS gap_s,
       prev_offset AS before_offset, msg_offset AS after_offset
FROM p WHERE prev_at IS NOT NULL AND (epoch_us(received_at) - epoch_us(prev_at)) / 1e6 > 600"""

MESSAGE_LOG_COMPACTION_SQL = r"""
SELECT DISTINCT msg_offset, topic, kafka_partition, feed_id, received_at, payload FROM vehicle_messages"""

DEDUPE_STORED_POSITIONS_SQL = r"""
SELECT train_id, latitude, longitude, bearing, "timestamp", trip_id, start_time, processing_time
FROM stored_positions
QUALIFY row_number() OVER (
  PARTITION BY train_id
  ORDER BY processing_time DESC, "timestamp" DESC NULLS LAST, latitude ASC NULLS FIRST,
           longitude ASC NULLS FIRST, bearing ASC NULLS FIRST, trip_id ASC NULLS FIRST,
           start_time ASC NULLS FIRST) = 1"""

TRIP_OBSERVED_SPANS_SQL = "WITH " + _CLEAN + r"""
SELECT feed_id, trip_id, start_date, min("timestamp") AS first_ts, max("timestamp") AS last_ts,
       max("timestamp") - min("timestamp") AS duration_s, count(*) AS reports,
       count(DISTINCT train_id) AS trains
FROM history WHERE trip_id IS NOT NULL GROUP BY feed_id, trip_id, start_date"""

TRAIN_SESSIONS_SQL = "WITH " + _CLEAN + r""",
s AS (
  SELECT train_id, "timestamp", trip_id,
         CASE WHEN lag("timestamp") OVER w IS NULL OR "timestamp" - lag("timestamp") OVER w > 1800
              THEN 1 ELSE 0 END AS starts
  FROM history WINDOW w AS (PARTITION BY train_id ORDER BY "timestamp")),
n AS (SELECT *, sum(starts) OVER (PARTITION BY train_id ORDER BY "timestamp") AS sid FROM s)
SELECT train_id, min("timestamp") AS session_start, max("timestamp") AS session_end,
       count(*) AS reports, count(DISTINCT trip_id) AS trips
FROM n GROUP BY train_id, sid"""

POSITION_GRID_DENSITY_SQL = "WITH " + _CLEAN + r"""
SELECT CAST(floor(CAST(latitude AS DECIMAL(18, 8)) * 100) AS BIGINT) AS cell_row,
       CAST(floor(CAST(longitude AS DECIMAL(18, 8)) * 100) AS BIGINT) AS cell_col,
       to_timestamp(floor("timestamp" / 3600) * 3600) AS hour_start,
       count(*) AS reports, count(DISTINCT train_id) AS trains
FROM history GROUP BY ALL"""

STORE_RECONCILIATION_SQL = "WITH " + _CLEAN + r""",
stored AS (""" + DEDUPE_STORED_POSITIONS_SQL + r"""),
stream AS (
  SELECT * FROM clean
  QUALIFY row_number() OVER (PARTITION BY train_id
                             ORDER BY "timestamp" DESC NULLS LAST, msg_offset DESC, entity_idx DESC) = 1)
SELECT coalesce(a.train_id, b.train_id) AS train_id,
       CASE WHEN b.train_id IS NULL THEN 'only_stored'
            WHEN a.train_id IS NULL THEN 'only_stream'
            WHEN a."timestamp" IS NOT DISTINCT FROM b."timestamp"
                 AND a.latitude IS NOT DISTINCT FROM b.latitude
                 AND a.longitude IS NOT DISTINCT FROM b.longitude THEN 'same'
            WHEN b."timestamp" > a."timestamp" OR (a."timestamp" IS NULL AND b."timestamp" IS NOT NULL)
              THEN 'stream_newer'
            WHEN a."timestamp" > b."timestamp" OR (b."timestamp" IS NULL AND a."timestamp" IS NOT NULL)
              THEN 'stored_newer'
            ELSE 'differs' END AS status,
       a."timestamp" AS stored_timestamp, b."timestamp" AS stream_timestamp
FROM stored a FULL OUTER JOIN stream b ON a.train_id = b.train_id"""

FEED_HEALTH_HOURLY_SQL = "WITH " + _CLEAN + r""",
hours AS (
  SELECT m.feed_id, to_timestamp(floor(epoch_us(m.received_at) / 3600e6) * 3600) AS hour_start,
         c.kind
  FROM msgs m LEFT JOIN classified c USING (msg_offset)),
per_msg AS (
  SELECT feed_id, hour_start, count(*) AS messages,
         count(*) FILTER (WHERE kind = 'data') AS data,
         count(*) FILTER (WHERE kind = 'heartbeat') AS heartbeats,
         count(*) FILTER (WHERE kind = 'malformed') AS malformed,
         count(*) FILTER (WHERE kind IS NULL) AS null_payloads
  FROM hours GROUP BY ALL),
ents AS (
  SELECT feed_id, to_timestamp(floor(epoch_us(received_at) / 3600e6) * 3600) AS hour_start, count(*) AS entities
  FROM parsed GROUP BY ALL),
reps AS (
  SELECT feed_id, to_timestamp(floor(epoch_us(received_at) / 3600e6) * 3600) AS hour_start,
         count(*) AS clean_reports, count(DISTINCT train_id) AS trains
  FROM clean GROUP BY ALL)
SELECT p.feed_id, p.hour_start, messages, data, heartbeats, malformed, null_payloads,
       coalesce(entities, 0) AS entities, coalesce(clean_reports, 0) AS clean_reports, coalesce(trains, 0) AS trains
FROM per_msg p LEFT JOIN ents USING (feed_id, hour_start) LEFT JOIN reps USING (feed_id, hour_start)"""

WATERMARK_DROP_RATE_SQL = "WITH " + _CLEAN + r""",
o AS (
  SELECT feed_id, "timestamp",
         max("timestamp") OVER (ORDER BY received_at, msg_offset, entity_idx
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM clean WHERE "timestamp" IS NOT NULL)
SELECT feed_id, count(*) AS reports,
       count(*) FILTER (WHERE m IS NOT NULL AND "timestamp" < m - 600) AS dropped,
       (count(*) FILTER (WHERE m IS NOT NULL AND "timestamp" < m - 600)) / count(*) AS drop_share
FROM o GROUP BY feed_id"""

REDELIVERED_MESSAGES_SQL = "WITH " + _MESSAGES + r"""
SELECT topic, feed_id, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(DISTINCT msg_offset) AS copies,
       (epoch_us(max(received_at)) - epoch_us(min(received_at))) / 1e6 AS spread_s
FROM classified
WHERE kind = 'data' AND len(list_filter(arr, lambda x: json_type(x) = 'OBJECT')) >= 1
GROUP BY topic, feed_id, payload HAVING count(DISTINCT msg_offset) >= 2"""

QUIET_PERIODS_SQL = "WITH " + _MESSAGES + r""",
k AS (
  SELECT feed_id, msg_offset, received_at, kind,
         sum(CASE WHEN kind = 'data' THEN 1 ELSE 0 END)
           OVER (PARTITION BY feed_id ORDER BY received_at, msg_offset) AS run
  FROM classified WHERE kind IN ('data', 'heartbeat'))
SELECT feed_id, arg_min(msg_offset, (received_at, msg_offset)) AS first_offset,
       arg_max(msg_offset, (received_at, msg_offset)) AS last_offset,
       min(received_at) AS started_at, max(received_at) AS ended_at, count(*) AS heartbeats
FROM k WHERE kind = 'heartbeat' GROUP BY feed_id, run"""

TRAIN_TRIP_SEGMENTS_SQL = "WITH " + _CLEAN + r""",
s AS (
  SELECT train_id, "timestamp", trip_id,
         CASE WHEN lag(trip_id) OVER w IS NULL OR lag(trip_id) OVER w <> trip_id THEN 1 ELSE 0 END AS starts
  FROM history WHERE trip_id IS NOT NULL WINDOW w AS (PARTITION BY train_id ORDER BY "timestamp")),
n AS (SELECT *, sum(starts) OVER (PARTITION BY train_id ORDER BY "timestamp") AS seg FROM s)
SELECT train_id, min("timestamp") AS segment_start, max("timestamp") AS segment_end, any_value(trip_id) AS trip_id,
       count(*) AS reports
FROM n GROUP BY train_id, seg"""

_LATEST_BY_EVENT_TIME = r"""
  SELECT * FROM clean
  QUALIFY row_number() OVER (PARTITION BY train_id
                             ORDER BY "timestamp" DESC NULLS LAST, msg_offset DESC, entity_idx DESC) = 1"""

STALE_TRAINS_SQL = "WITH " + _CLEAN + r""",
stored AS (""" + DEDUPE_STORED_POSITIONS_SQL + r"""),
stream AS (""" + _LATEST_BY_EVENT_TIME + r"""),
known AS (
  SELECT coalesce(s.train_id, t.train_id) AS train_id,
         CASE WHEN s.train_id IS NOT NULL AND (t.train_id IS NULL OR t."timestamp" IS NULL
                   OR (s."timestamp" IS NOT NULL AND s."timestamp" >= t."timestamp"))
              THEN s."timestamp" ELSE t."timestamp" END AS "timestamp"
  FROM stored t FULL OUTER JOIN stream s ON t.train_id = s.train_id),
as_of AS (SELECT CAST(floor(epoch_us(max(received_at)) / 1e6) AS BIGINT) AS s FROM vehicle_messages)
SELECT train_id, "timestamp", to_timestamp("timestamp") AS last_report_at,
       as_of.s - "timestamp" AS silent_s
FROM known, as_of
WHERE "timestamp" IS NULL OR as_of.s - "timestamp" > 900"""

IMPLIED_SPEED_OUTLIERS_SQL = "WITH " + _CLEAN + r""",
p AS (
  SELECT train_id, "timestamp", latitude, longitude,
         lag("timestamp") OVER w AS prev_timestamp, lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon
  FROM history WINDOW w AS (PARTITION BY train_id ORDER BY "timestamp")),
d AS (
  SELECT *, 2 * 6371.0088 * asin(sqrt(least(1.0, greatest(0.0,
           pow(sin(radians(latitude - plat) / 2), 2)
           + cos(radians(plat)) * cos(radians(latitude)) * pow(sin(radians(longitude - plon) / 2), 2))))) AS distance_km
  FROM p WHERE prev_timestamp IS NOT NULL)
SELECT train_id, "timestamp", prev_timestamp, distance_km,
       distance_km / (("timestamp" - prev_timestamp) / 3600.0) AS speed_kmh
FROM d WHERE distance_km / (("timestamp" - prev_timestamp) / 3600.0) > 200"""

OUT_OF_ORDER_REPORTS_SQL = "WITH " + _CLEAN + r""",
o AS (
  SELECT feed_id, train_id, "timestamp",
         max("timestamp") OVER (PARTITION BY train_id ORDER BY msg_offset, entity_idx
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM clean),
per_feed AS (
  SELECT feed_id, count(*) AS reports, count(*) FILTER (WHERE m > "timestamp") AS out_of_order,
         count(DISTINCT train_id) FILTER (WHERE m > "timestamp") AS trains_affected
  FROM o WHERE "timestamp" IS NOT NULL GROUP BY feed_id),
arrival AS (
  SELECT * FROM clean
  QUALIFY row_number() OVER (PARTITION BY train_id ORDER BY msg_offset DESC, entity_idx DESC) = 1),
event AS (""" + _LATEST_BY_EVENT_TIME + r"""),
changed AS (
  SELECT a.feed_id, count(*) AS changed_latest
  FROM arrival a JOIN event e USING (train_id)
  WHERE a."timestamp" IS DISTINCT FROM e."timestamp" GROUP BY a.feed_id)
SELECT p.feed_id, reports, out_of_order, trains_affected, coalesce(changed_latest, 0) AS changed_latest
FROM per_feed p LEFT JOIN changed USING (feed_id)"""

CONSUMER_LAG_SQL = """
WITH landed AS (
  SELECT topic, kafka_partition, msg_offset, min(received_at) AS received_at
  FROM vehicle_messages GROUP BY ALL
),
starts AS (
  SELECT g.group_id, e.topic, e.kafka_partition, c.committed_offset,
         coalesce(c.committed_offset, e.least) AS start_offset, e.end_offset
  FROM (SELECT DISTINCT group_id FROM consumer_offsets) g
  CROSS JOIN (SELECT topic, kafka_partition, min(msg_offset) AS least, max(msg_offset) + 1 AS end_offset
              FROM landed GROUP BY ALL) e
  LEFT JOIN (SELECT DISTINCT group_id, topic, kafka_partition, committed_offset FROM consumer_offsets) c
    USING (group_id, topic, kafka_partition)
)
SELECT group_id, s.topic, s.kafka_partition, committed_offset, start_offset, end_offset,
       count(msg_offset) AS pending, min(received_at) AS oldest_pending_at
FROM starts s LEFT JOIN landed l
  ON l.topic = s.topic AND l.kafka_partition = s.kafka_partition AND l.msg_offset >= s.start_offset
GROUP BY ALL
"""

LOST_MESSAGES_SQL = """
WITH landed AS (
  SELECT topic, kafka_partition, msg_offset, min(received_at) AS received_at
  FROM partitioned_messages GROUP BY ALL
),
pairs AS (
  SELECT *, lag(msg_offset) OVER w AS before_offset, lag(received_at) OVER w AS before_at
  FROM landed WINDOW w AS (PARTITION BY topic, kafka_partition ORDER BY msg_offset)
)
SELECT topic, kafka_partition, before_offset + 1 AS first_missing, msg_offset - 1 AS last_missing,
       msg_offset - before_offset - 1 AS missing, before_at, received_at AS after_at
FROM pairs WHERE msg_offset > before_offset + 1
"""

MERGED_LOG_SQL = """
WITH landed AS (
  SELECT DISTINCT feed_id, topic, kafka_partition, msg_offset, received_at, payload FROM partitioned_messages
),
timed AS (
  SELECT *, max(received_at) OVER (PARTITION BY topic, kafka_partition ORDER BY msg_offset) AS effective_at
  FROM landed
)
SELECT feed_id, row_number() OVER (PARTITION BY feed_id ORDER BY effective_at, topic, kafka_partition, msg_offset) AS seq,
       topic, kafka_partition, msg_offset, effective_at, payload
FROM timed
"""

REFERENCE_SQL = {
    "consumer_lag": CONSUMER_LAG_SQL,
    "lost_messages": LOST_MESSAGES_SQL,
    "merge_partition_logs_job": MERGED_LOG_SQL,
    "implied_speed_outliers": IMPLIED_SPEED_OUTLIERS_SQL,
    "out_of_order_reports": OUT_OF_ORDER_REPORTS_SQL,
    "watermark_drop_rate": WATERMARK_DROP_RATE_SQL,
    "redelivered_messages": REDELIVERED_MESSAGES_SQL,
    "quiet_periods": QUIET_PERIODS_SQL,
    "train_trip_segments": TRAIN_TRIP_SEGMENTS_SQL,
    "feed_health_hourly": FEED_HEALTH_HOURLY_SQL,
    "parse_vehicles": PARSE_VEHICLES_SQL,
    "classify_messages": CLASSIFY_MESSAGES_SQL,
    "malformed_messages": MALFORMED_MESSAGES_SQL,
    "field_coverage": FIELD_COVERAGE_SQL,
    "duplicate_train_in_message": DUPLICATE_TRAIN_IN_MESSAGE_SQL,
    "late_reports": LATE_REPORTS_SQL,
    "future_reports": FUTURE_REPORTS_SQL,
    "feed_gaps": FEED_GAPS_SQL,
    "message_log_compaction": MESSAGE_LOG_COMPACTION_SQL,
    "trip_observed_spans": TRIP_OBSERVED_SPANS_SQL,
    "train_sessions": TRAIN_SESSIONS_SQL,
    "position_grid_density": POSITION_GRID_DENSITY_SQL,
}
