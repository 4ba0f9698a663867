"""Message shapes, parsing and cleaning on small made-up messages."""

import json

from pyspark.sql import functions as F

from railpulse.operators import messages as msg
from railpulse.operators import positions as pos
from tests.builders import entity, messages

# The example entity: a made-up train report.
E1 = entity("T1", -37.8123456, 144.9654321, 181.256, 1705263000, "TR7", "07:10:00", "20240115", "1-L3-x-0")


def clean_of(df):
    return pos.clean_positions(msg.parse_vehicles(df))


def test_example_entity_is_cleaned_and_rounded(spark):
    r = clean_of(messages(spark, [[E1]])).collect()
    assert len(r) == 1
    row = r[0]
    assert (row.train_id, row.latitude, row.longitude, row.bearing, row.timestamp, row.trip_id,
            row.start_time) == ("T1", -37.812346, 144.965432, 181.26, 1705263000, "TR7", "07:10:00")
    assert row.route_id == "1-L3-x-0" and row.start_date == "20240115"


def test_bare_array_and_envelope_give_the_same_rows(spark):
    e2 = entity("T2", -37.9, 145.0, ts=1705263060, rid="e2")
    bare = messages(spark, [[E1, e2]])
    env = messages(spark, [{"content": [E1, e2], "other": 1}])
    cols = ["entity_idx", "train_id", "latitude", "longitude", "bearing", "timestamp"]
    assert sorted(clean_of(bare).select(cols).collect()) == sorted(clean_of(env).select(cols).collect())


def test_classification_of_shapes(spark):
    payloads = [
        [E1],                                                        # data, array
        {"content": [E1]},                                           # data, envelope
        {"Updates": "No train services are live", "Time": "2024-01-15 02:00:00.123456"},
        None,                                                        # null payload: no row
        "[]",                                                        # data, no entities
        '[{"id": "1", "vehicle": {',                                 # truncated
        json.dumps([E1, 5]),                                         # bad element
        json.dumps([None, E1]),                                      # null element
        '"just text"',                                               # another shape
        '{"content": 3}',                                            # envelope without an array
        "  \n " + json.dumps([E1]) + "\n",                           # white space around
    ]
    got = {r.msg_offset: r for r in msg.classify_messages(messages(spark, payloads)).collect()}
    assert 4 not in got
    assert (got[1].kind, got[1].shape, got[1].entities) == ("data", "array", 1)
    assert (got[2].kind, got[2].shape, got[2].entities) == ("data", "envelope", 1)
    assert (got[3].kind, got[3].shape, got[3].entities) == ("heartbeat", "heartbeat", 0)
    assert str(got[3].heartbeat_time) == "2024-01-15 02:00:00.123456"
    assert (got[5].kind, got[5].entities) == ("data", 0)
    for k in (6, 7, 9, 10):
        assert got[k].kind == "malformed" and got[k].shape is None and got[k].entities == 0
    assert (got[8].kind, got[8].entities) == ("data", 1)
    assert (got[11].kind, got[11].shape) == ("data", "array")
    reasons = {r.msg_offset: r.reason for r in msg.malformed_messages(messages(spark, payloads)).collect()}
    assert reasons == {6: "invalid_json", 7: "bad_element", 9: "unknown_shape", 10: "unknown_shape"}


def test_null_element_counts_in_the_position(spark):
    r = msg.parse_vehicles(messages(spark, [[None, E1]])).collect()
    assert [x.entity_idx for x in r] == [1]


def test_bad_numbers_and_missing_fields(spark):
    payload = [
        entity("A", "abc", 145.0, ts=1, rid="a"),
        entity("B", "NaN", 145.0, ts=1, rid="b"),
        entity("C", 95, 145.0, bearing=359.996, ts=1, rid="c"),
        entity(None, -37.0, 145.0, rid="d"),
        entity("E", -37.0, None, rid="e"),
        entity("F", -37.0, 145.0, start_time="25:10:00", rid="f"),
        entity("", -37.0, 145.0, rid="g"),
        entity("H", "-37.5", "145.25", ts="12.5", rid="h"),
    ]
    parsed = {r.record_id: r for r in msg.parse_vehicles(messages(spark, [payload])).collect()}
    assert parsed["a"].latitude is None and parsed["b"].latitude is None
    assert parsed["h"].latitude == -37.5 and parsed["h"].timestamp is None
    clean = {r.record_id: r for r in clean_of(messages(spark, [payload]))
             .join(msg.parse_vehicles(messages(spark, [payload])).select("msg_offset", "entity_idx", "record_id"),
                   ["msg_offset", "entity_idx"]).collect()}
    assert set(clean) == {"c", "f", "g", "h"}
    assert clean["c"].latitude == 95.0 and clean["c"].bearing == 360.0
    assert clean["f"].start_time == "25:10:00" and clean["f"].timestamp is None
    assert clean["g"].train_id == ""


def test_timestamp_as_number_or_digits(spark):
    a = entity("A", -37.0, 145.0, ts=1741148280, ts_as_number=True, rid="a")
    b = entity("B", -37.0, 145.0, ts=1741148281, rid="b")
    got = {r.train_id: r.timestamp for r in msg.parse_vehicles(messages(spark, [{"content": [a]}, [b]])).collect()}
    assert got == {"A": 1741148280, "B": 1741148281}


def test_last_arrival_wins_and_event_time_keeps_the_newest(spark):
    newer = entity("T", -37.0, 145.0, 10.0, ts=2000, rid="n")
    older = entity("T", -37.5, 145.5, ts=1000, rid="o")
    df = messages(spark, [[newer], [older]])
    clean = clean_of(df)
    arrival = pos.latest_positions(clean, pos.ARRIVAL).collect()
    event = pos.latest_positions(clean, pos.EVENT_TIME).collect()
    assert len(arrival) == 1 and arrival[0].timestamp == 1000 and arrival[0].bearing is None
    assert len(event) == 1 and event[0].timestamp == 2000 and event[0].bearing == 10.0


def test_later_element_wins_within_a_message(spark):
    a = entity("T", -37.0, 145.0, ts=1000, rid="a")
    b = entity("T", -37.1, 145.1, ts=999, rid="b")
    r = pos.latest_positions(clean_of(messages(spark, [[a, b]]))).collect()
    assert r[0].latitude == -37.1


def test_repeated_report_gives_one_history_row_first_arrival(spark):
    a = entity("T", -37.0, 145.0, ts=1000, trip="X", rid="a")
    again = entity("T", -37.2, 145.2, ts=1000, trip="Y", rid="b")
    undated = entity("T", -37.3, 145.3, rid="c")
    df = messages(spark, [[a], [again], [undated]])
    hist = pos.position_history(pos.clean_positions(msg.parse_vehicles(df, dedupe=False))).collect()
    assert len(hist) == 1 and hist[0].trip_id == "X" and str(hist[0].report_date) == "1970-01-01"


def test_landed_copies_count_once(spark):
    df = messages(spark, [[E1]])
    df = df.unionByName(df)
    assert msg.classify_messages(df).count() == 1
    assert clean_of(df).count() == 1
    assert msg.message_log_compaction(df).count() == 1


def test_normalize_unwraps_envelopes_and_drops_null_elements(spark):
    df = messages(spark, [{"content": [None, E1], "x": 1}, [E1], {"Updates": "u", "Time": "t"}])
    got = {r.msg_offset: json.loads(r.payload) for r in msg.normalize_messages(df).collect()}
    assert got[1] == [E1] and got[2] == [E1] and got[3] == {"Updates": "u", "Time": "t"}


def test_redelivered_messages_group_identical_payloads(spark):
    df = messages(spark, [[E1], [E1], "[]", "[]"])
    r = msg.redelivered_messages(df).collect()
    assert len(r) == 1 and (r[0].first_offset, r[0].last_offset, r[0].copies, r[0].spread_s) == (1, 2, 2, 60.0)


def test_quiet_periods_skip_malformed_messages(spark):
    hb = {"Updates": "none", "Time": "2025-03-03 00:00:00"}
    df = messages(spark, [hb, hb, "[{", hb, [E1], hb])
    runs = sorted((r.first_offset, r.last_offset, r.heartbeats)
                  for r in msg.quiet_periods(msg.classify_messages(df)).collect())
    assert runs == [(1, 4, 3), (6, 6, 1)]


def test_feed_gaps(spark):
    df = messages(spark, ["[]", "[]", None, "[]"], seconds_apart=400)
    gaps = msg.feed_gaps(df.where(F.col("msg_offset") != 2)).collect()
    assert [(g.before_offset, g.after_offset, g.gap_s) for g in gaps] == [(1, 3, 800.0)]


def test_text_must_be_one_json_value_and_numbers_plain(spark):
    # Deliberately broken payloads, made up for the test.
    good = entity("T1", "1.5d", 2.5, ts=-5, ts_as_number=True)
    texts = ['[{"id": "a"}] xyz', "[{'id': 'a'}]", '{"content": "[x"}', '[{"id": "a"}] [1]', '{"content": []} x', [good]]
    df = messages(spark, texts)
    got = {r.msg_offset: r.reason for r in msg.malformed_messages(df).collect()}
    assert got == {1: "invalid_json", 2: "invalid_json", 3: "unknown_shape", 4: "invalid_json", 5: "invalid_json"}
    row = msg.parse_vehicles(df).first()
    assert (row.latitude, row.longitude, row.timestamp) == (None, 2.5, -5)
    unquoted = ['[{"id": NaN}]', '{"content": [{"vehicle": {"timestamp": -Infinity}}]}', "NaN"]
    assert {r.reason for r in msg.malformed_messages(messages(spark, unquoted)).collect()} == {"invalid_json"}
