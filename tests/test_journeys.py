"""Missed connections and fastest journeys on made-up timetables."""

import random

from railpulse.operators import journeys

CALLS = "feed_id string, trip_id string, stop_sequence int, stop_id string, arrival_time string, departure_time string"
UPDATES = ("feed_id string, trip_id string, start_date string, stop_id string, stop struct<stop_sequence: bigint, arrival_time: bigint, "
           "arrival_delay_s: int, departure_time: bigint, departure_delay_s: int, status: string>, canceled boolean")


def clock(seconds):
    return f"{seconds // 3600:02}:{seconds // 60 % 60:02}:{seconds % 60:02}"


def test_missed_connections(spark):
    def update(trip, sequence=1, arrives=None, leaves=None, status="SCHEDULED", canceled=False, day="d", stop="s"):
        return ("1", trip, day, stop, (sequence, arrives, None, leaves, None, status), canceled)

    updates = [update("a", arrives=1000, leaves=1000), update("late", arrives=1990, leaves=2000), update("gone before", leaves=999),
               update("same line", leaves=5000), update("too long", leaves=5000), update("no line", leaves=5000), update("skips", status="SKIPPED", leaves=1),
               update("no time", arrives=None), update("other day", leaves=5000, day="e"), update("no day", leaves=5000, day=None),
               update("unplanned", sequence=9, leaves=5000), update("off", canceled=True, stop=None, sequence=None)]
    calls = [("1", t, 1, "s", arrive, leave) for t, arrive, leave in [
        ("a", "23:55:00", "23:55:00"), ("late", "24:05:01", "24:05:00"), ("gone before", None, "23:55:00"), ("same line", None, "23:56:00"),
        ("too long", None, "24:05:01"), ("no line", None, "23:56:00"), ("skips", None, "23:57:00"), ("no time", None, "23:56:00"),
        ("other day", None, "23:56:00"), ("no day", None, "23:56:00"), ("unplanned", None, "23:56:00"), ("off", None, "23:54:59")]]
    calls += [("1", "off", 4, "s", None, "24:01:00"), ("1", "off", 3, "s", None, "24:02:00"), ("1", "off", 2, "elsewhere", None, "24:00:00")]
    lines = [("1", c[1], {"same line": "A", "a": "A", "no line": None}.get(c[1], "B")) for c in calls[:12]]
    got = journeys.missed_connections(spark.createDataFrame(updates, UPDATES), spark.createDataFrame(calls, CALLS),
                                      spark.createDataFrame(lines, "feed_id string, trip_id string, line string"))
    assert sorted(tuple(r)[3:] for r in got.collect()) == [
        ("a", "gone before", "A", "B", 0, -1, True), ("a", "late", "A", "B", 600, 1000, False),
        ("a", "off", "A", "B", 420, None, True), ("a", "skips", "A", "B", 120, None, True)]


def test_fastest_journeys_equal_brute_force(spark):
    choose = random.Random(5)
    trips = []
    for _ in range(60):
        at, calls = choose.randrange(0, 20_000, 60), []
        for stop in choose.choices("abcdefghijkl", k=choose.randint(1, 6)):
            at += choose.choice([0, 60, 300, 900, 900, -120])  # some timetables run backwards
            calls.append((stop, choose.choice([at] * 9 + [None]), choose.choice([at + 30] * 9 + [None])))
        trips.append(calls)
    start = 3000
    rides = [(a, leave, b, arrive) for calls in trips for i, (a, _, leave) in enumerate(calls)
             for b, arrive, _ in calls[i + 1:] if leave is not None and arrive is not None and arrive >= leave >= start]
    expected = {}
    for origin in "abcdefghijkl":
        at = {origin: start}
        for count in range(1, 20):
            before = dict(at)
            for a, leave, b, arrive in rides:
                if a in before and leave >= before[a] and arrive < at.get(b, 10**9) and b != origin:
                    at[b] = arrive
                    expected[origin, b] = (arrive, count)
    text = lambda t: None if t is None else clock(max(t, 0))
    rows = [("1", str(n), i + 1, stop, text(arrive), text(leave)) for n, calls in enumerate(trips)
            for i, (stop, arrive, leave) in enumerate(calls)]
    rows += [("2", "0", 1, "a", "01:00:00", "01:00:00"), ("2", "0", 2, "z", "01:10:00", "soon")]
    got = {tuple(r)[:3]: tuple(r)[3:] for r in journeys.fastest_journeys(spark.createDataFrame(rows, CALLS), start).collect()}
    assert got.pop(("2", "a", "z")) == (4200, 1)
    assert {k[1:]: v for k, v in got.items()} == expected
    assert max(count for _, count in expected.values()) > 2


def test_no_calls_give_no_journeys(spark):
    assert journeys.fastest_journeys(spark.createDataFrame([], CALLS), 0).isEmpty()
