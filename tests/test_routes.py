"""Lines of reports where keys of the timetable repeat or lack."""

from railpulse.operators import routes
from railpulse.sources.static_feed import TABLE_DDL

REPORTS = "msg_offset long, entity_idx int, feed_id string, trip_id string, route_id string"


def test_the_row_that_sorts_first_counts_and_every_report_stays(spark):
    route = lambda rid, agency, name, line: ("1", rid, agency, name, "long " + name, 0, None, None, line)
    static = [
        spark.createDataFrame([route("r", "b", "a name", "A"), route("r", "a", "z name", "A"), route("s", None, "s", "S")], TABLE_DDL["routes"]),
        spark.createDataFrame([("1", "s", "2", "t", None, 0), ("1", "r", "9", "t", None, 0), ("1", None, "1", "u", None, 0)], TABLE_DDL["trips"]),
        spark.createDataFrame([("1", "a", n, None, None, None, None, None) for n in ("First", "Again")], TABLE_DDL["agency"])]
    reports = [(1, 0, "1", None, "r"), (2, 0, "1", "t", "unknown"), (3, 0, "1", "u", None), (4, 0, "2", "t", "r"), (5, 0, "1", "t", "s")]
    got = routes.with_routes(spark.createDataFrame(reports, REPORTS), *static).orderBy("msg_offset")
    assert [(r.route_id, r.route_source, r.line, r.route_short_name, r.agency_name) for r in got.collect()] == [
        ("r", "message", "A", "z name", "Again"), ("r", "trips", "A", "z name", "Again"), (None,) * 5, (None,) * 5,
        ("s", "message", "S", "s", None)]
