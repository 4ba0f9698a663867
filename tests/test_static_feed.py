"""Static timetable files: manifest keys and typed tables from made-up files."""

import datetime as dt

from railpulse.operators import routes as rt
from railpulse.operators import timetable
from railpulse.sources import static_feed as sf

BOM = "﻿"
T = dt.datetime(2025, 2, 1)


def files(spark, entries):
    rows = [(p, T, len(c.encode()), c.encode()) for p, c in entries]
    return spark.createDataFrame(rows, "path string, modified_at timestamp, length bigint, content binary")


# Made-up operator files with the quirks real uploads have.
ROUTES_A = (BOM + 'route_id,agency_id,route_short_name,route_long_name,route_type,route_color,route_text_color\r\n'
            '"1-ABC-xyz-11","7","","Alpha, Beta","2","028430","FFFFFF"\r\n'
            '"1-ABC-xyz-12","7","Alp","The ""Express""","x","E219B6","000000"\r\n'
            '\r\n'
            '"bad","7","B","Bad id","2","000000","FFFFFF"\r\n')
ROUTES_B = ('route_long_name,route_id,route_url,agency_id,route_type\n'
            'Gamma Line,2-GAM-q-1,http://example.invalid,9,2\n')
STOPS_A = (BOM + 'stop_id,stop_name,stop_lat,stop_lon\r\n'
           '"10","  Hatpel Station (Hatpel)","-27.05","152.39"\r\n'
           '"11","Wolfen Station","","152.43"\r\n')
STOPS_B = 'stop_id,stop_name,stop_lat,stop_lon\n20,HATPEL STATION,-27.06,152.40\n21,Zed,abc,1\n'
CAL_A = (BOM + 'service_id,monday,tuesday,wednesday,thursday,friday,saturday,sunday,start_date,end_date\r\n'
         '"T0","1","1","1","1","1","0","0","20250303","20250309"\r\n'
         '"T3","0","0","0","0","0","0","1","20250303","20250309"\r\n')
DATES_A = BOM + 'service_id,date,exception_type\r\n"T0","20250307","2"\r\n"T3","20250307","1"\r\n"X","2025-03-07","1"\r\n'


def sample(spark):
    return files(spark, [
        ("static/1/google_transit/routes.txt", ROUTES_A),
        ("static/2/google_transit/routes.txt", ROUTES_B),
        ("static/1/google_transit/stops.txt", STOPS_A),
        ("static/2/google_transit/stops.txt", STOPS_B),
        ("static/1/google_transit/calendar.txt", CAL_A),
        ("static/1/google_transit/calendar_dates.txt", DATES_A),
        ("static/1/google_transit/shapes.txt", ""),
        ("static\\1\\google_transit\\upload.log", "uploaded 6 files\n"),
    ])


def test_manifest_keys(spark):
    m = {r.path: r for r in sf.feed_manifest(sample(spark)).collect()}
    log = m["static\\1\\google_transit\\upload.log"]
    assert (log.feed_id, log.rel_path, log.file_name, log.dest_key, log.kind) == \
        ("1", "upload.log", "upload.log", "static/1/upload.log", "other")
    assert m["static/1/google_transit/shapes.txt"].length == 0
    assert m["static/2/google_transit/routes.txt"].kind == "table"


def test_routes_bind_by_header_and_keep_text(spark):
    r = {x.route_id: x for x in sf.routes(sample(spark)).collect()}
    a = r["1-ABC-xyz-11"]
    assert (a.route_short_name, a.route_long_name, a.route_color, a.line, a.route_type) == \
        (None, "Alpha, Beta", "028430", "ABC", 2)
    b = r["1-ABC-xyz-12"]
    assert b.route_long_name == 'The "Express"' and b.route_type is None
    assert r["bad"].line is None
    g = r["2-GAM-q-1"]
    assert (g.feed_id, g.agency_id, g.route_long_name, g.route_color, g.line) == ("2", "9", "Gamma Line", None, "GAM")
    assert len(r) == 4


def test_stops_calendar_and_dates(spark):
    f = sample(spark)
    s = {(x.feed_id, x.stop_id): x for x in sf.stops(f).collect()}
    assert s[("1", "10")].stop_name == "  Hatpel Station (Hatpel)" and s[("1", "10")].stop_lat == -27.05
    assert s[("1", "11")].stop_lat is None and s[("2", "21")].stop_lat is None
    cal = {x.service_id: x for x in sf.calendar(f).collect()}
    assert cal["T0"].monday is True and cal["T0"].saturday is False and str(cal["T0"].start_date) == "2025-03-03"
    d = {x.service_id: x for x in sf.calendar_dates(f).collect()}
    assert d["X"].date is None and d["T3"].exception_type == 1


def test_service_dates_apply_exceptions(spark):
    f = sample(spark)
    got = {(r.service_id, str(r.date)) for r in timetable.service_dates(sf.calendar(f), sf.calendar_dates(f)).collect()}
    t0 = {d for s, d in got if s == "T0"}
    assert t0 == {"2025-03-03", "2025-03-04", "2025-03-05", "2025-03-06"}
    assert {d for s, d in got if s == "T3"} == {"2025-03-07", "2025-03-09"}


def test_station_names_match_across_operators(spark):
    m = timetable.cross_feed_station_matches(sf.stops(sample(spark))).collect()
    assert [(x.name_key, x.feeds, list(x.stops)) for x in m] == [("hatpel", 2, ["1:10", "2:20"])]


def test_line_catalog(spark):
    c = {(x.feed_id, x.line): x for x in rt.line_catalog(sf.routes(sample(spark))).collect()}
    abc = c[("1", "ABC")]
    assert abc.variants == 2 and list(abc.short_names) == ["Alp"] and list(abc.long_names) == [
        "Alpha, Beta", 'The "Express"']


def test_landing_replaces_only_landed_operators(spark, tmp_path):
    dest = str(tmp_path / "landed")
    sf.land_static_tables(sample(spark), dest)
    only_two = files(spark, [("static/2/google_transit/routes.txt",
                              "route_id,agency_id\n2-NEW-a-1,9\n")])
    sf.land_static_tables(only_two, dest)
    r = {(x.feed_id, x.route_id) for x in sf.read_landed(spark, dest, "routes").collect()}
    assert ("2", "2-NEW-a-1") in r and ("2", "2-GAM-q-1") not in r and ("1", "1-ABC-xyz-11") in r


def test_file_with_only_a_header_empties_its_operator(spark, tmp_path):
    dest = str(tmp_path / "landed")
    sf.land_static_tables(sample(spark), dest)
    for _ in range(2):
        sf.land_static_tables(files(spark, [("static/2/google_transit/routes.txt", "route_id,agency_id\n")]), dest)
        assert {x.feed_id for x in sf.read_landed(spark, dest, "routes").collect()} == {"1"}
