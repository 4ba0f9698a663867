"""Order-dependent and approximate queries against brute force over the sf0.01 tables."""

import numpy as np
import pandas as pd
import pytest

from railpulse.plans import timetable, topic


@pytest.fixture(scope="module")
def clean(spark, sf001):
    df = topic.clean_positions(spark, sf001).drop("processing_time").toPandas()
    df["recv_s"] = df["received_at"].astype("int64") / 1e9 if df["received_at"].dt.tz is None else \
        df["received_at"].dt.tz_convert(None).astype("int64") / 1e9
    return df


def test_watermark_drop_rate(spark, sf001, clean):
    d = clean[clean["timestamp"].notna()].sort_values(["received_at", "msg_offset", "entity_idx"])
    prev_max = d["timestamp"].cummax().shift(1)
    d = d.assign(dropped=prev_max.notna() & (d["timestamp"] < prev_max - 600))
    want = d.groupby("feed_id").agg(reports=("dropped", "size"), dropped=("dropped", "sum"))
    got = topic.watermark_drop_rate(spark, sf001).toPandas().set_index("feed_id")
    for f, row in want.iterrows():
        assert got.loc[f, "reports"] == row.reports and got.loc[f, "dropped"] == row.dropped
        assert abs(got.loc[f, "drop_share"] - row.dropped / row.reports) < 1e-12
    assert want["dropped"].sum() > 0


def test_out_of_order_reports(spark, sf001, clean):
    d = clean.sort_values(["msg_offset", "entity_idx"])
    d = d.assign(prev_max=d.groupby("train_id")["timestamp"].transform(lambda s: s.shift(1).expanding().max()))
    d = d[d["timestamp"].notna()]
    d = d.assign(late=d["prev_max"].notna() & (d["prev_max"] > d["timestamp"]))
    want = d.groupby("feed_id").agg(reports=("late", "size"), out_of_order=("late", "sum"))
    trains = d[d["late"]].groupby("feed_id")["train_id"].nunique()
    got = topic.out_of_order_reports(spark, sf001).toPandas().set_index("feed_id")
    for f, row in want.iterrows():
        assert (got.loc[f, "reports"], got.loc[f, "out_of_order"]) == (row.reports, row.out_of_order)
        assert got.loc[f, "trains_affected"] == trains.get(f, 0)
    assert got["changed_latest"].sum() > 0


def test_lag_quantiles_within_rank_bounds(spark, sf001, clean):
    d = clean[clean["timestamp"].notna()]
    got = topic.report_lag_quantiles(spark, sf001).toPandas().set_index("feed_id")
    for f, g in d.groupby("feed_id"):
        lags = np.sort(g["recv_s"].to_numpy() - g["timestamp"].to_numpy())
        n = len(lags)
        assert got.loc[f, "reports"] == n
        for q, col in [(0.5, "p50_s"), (0.9, "p90_s"), (0.99, "p99_s")]:
            lo = lags[max(0, int(np.floor((q - 0.01) * n)) - 1)]
            hi = lags[min(n - 1, int(np.ceil((q + 0.01) * n)))]
            assert lo - 1e-6 <= got.loc[f, col] <= hi + 1e-6, (f, q)


def test_approx_distinct_trains_within_ten_percent(spark, sf001):
    est = timetable.approx_distinct_trains_per_line(spark, sf001).toPandas()
    rows = timetable._activity_rows(spark, sf001).toPandas()
    rows["day"] = pd.to_datetime(rows["timestamp"], unit="s").dt.date
    exact = rows.groupby(["feed_id", "line", "day"]).agg(trains=("train_id", "nunique"), reports=("train_id", "size"))
    est = est.set_index(["feed_id", "line", "day"])
    assert len(est) == len(exact)
    for k, row in exact.iterrows():
        assert abs(est.loc[k, "trains_est"] - row.trains) <= 0.1 * row.trains
        assert est.loc[k, "reports"] == row.reports


def test_line_activity_windows(spark, sf001):
    rows = timetable._activity_rows(spark, sf001).toPandas()
    rows["w"] = (rows["timestamp"] // 900) * 900
    want = rows.groupby(["feed_id", "line", "w"]).agg(trains=("train_id", "nunique"), reports=("train_id", "size"))
    got = timetable.line_activity(spark, sf001).toPandas()
    got["w"] = got["window_start"].astype("int64") // 10**9 if got["window_start"].dt.tz is None else \
        got["window_start"].dt.tz_convert(None).astype("int64") // 10**9
    got = got.set_index(["feed_id", "line", "w"])
    assert len(got) == len(want)
    for k, row in want.iterrows():
        assert (got.loc[k, "trains"], got.loc[k, "reports"]) == (row.trains, row.reports)
