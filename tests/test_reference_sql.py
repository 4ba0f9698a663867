"""Each query with reference SQL returns the same rows as DuckDB over the same tables."""

import os

import pytest

from railpulse.plans import reference_sql, topic
from tests.compare import assert_same_rows, duckdb_result

QUERIES = {
    "consumer_lag": topic.consumer_lag,
    "lost_messages": topic.lost_messages,
    "merge_partition_logs_job": topic.merge_partition_logs_job,
    "implied_speed_outliers": topic.implied_speed_outliers,
    "out_of_order_reports": topic.out_of_order_reports,
    "watermark_drop_rate": topic.watermark_drop_rate,
    "redelivered_messages": topic.redelivered_messages,
    "quiet_periods": topic.quiet_periods,
    "train_trip_segments": topic.train_trip_segments,
    "feed_health_hourly": topic.feed_health_hourly,
    "parse_vehicles": topic.parse_vehicles,
    "classify_messages": topic.classify_messages,
    "malformed_messages": topic.malformed_messages,
    "field_coverage": topic.field_coverage,
    "duplicate_train_in_message": topic.duplicate_train_in_message,
    "late_reports": topic.late_reports,
    "future_reports": topic.future_reports,
    "feed_gaps": topic.feed_gaps,
    "message_log_compaction": topic.message_log_compaction,
    "trip_observed_spans": topic.trip_observed_spans,
    "train_sessions": topic.train_sessions,
    "position_grid_density": topic.position_grid_density,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, tables):
    root = os.environ["TEST_DATA_DIR"]
    folder = os.path.join(root, tables) if os.path.isdir(os.path.join(root, tables)) \
        else os.path.join(os.path.dirname(root.rstrip("/")), tables)
    expected = duckdb_result(folder, reference_sql.REFERENCE_SQL[name])
    assert_same_rows(QUERIES[name](spark, folder), expected)
