"""Bucketed scans, proximity joins and graph components against brute force on made-up rows."""

import math
import random

import pandas as pd
from pyspark.sql import functions as F

from railpulse.functions import scan


def rows_with_hot_key(n=400, seed=7):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.5 else f"k{rnd.randint(0, 5)}"
        out.append((key, rnd.randint(0, 20000), i, rnd.choice([None, 1, 2, 3, 4])))
    return out


def test_previous_row_and_running_match_pandas(spark):
    data = rows_with_hot_key()
    df = spark.createDataFrame(data, "k string, t bigint, i bigint, v int")
    bucket = F.floor(F.col("t") / 1000)
    got = scan.previous_row(df, ["k"], ["t", "i"], ["v", "t"], bucket)
    got = scan.running(got, ["k"], ["t", "i"], F.coalesce("v", F.lit(0)), "cum", bucket)
    got = scan.running(got, ["k"], ["t", "i"], F.col("v"), "mx", bucket, how="max", include_current=False)
    g = got.toPandas().set_index("i").sort_index()
    p = pd.DataFrame(data, columns=["k", "t", "i", "v"]).sort_values(["k", "t", "i"])
    p["prev_v"] = p.groupby("k")["v"].shift(1)
    p["prev_t"] = p.groupby("k")["t"].shift(1)
    p["cum"] = p.assign(z=p["v"].fillna(0)).groupby("k")["z"].cumsum()
    p["mx"] = p.groupby("k")["v"].transform(lambda s: s.shift(1).expanding().max())
    p = p.set_index("i").sort_index()
    for c in ["prev_v", "prev_t", "cum", "mx"]:
        a, b = g[c].astype("float"), p[c].astype("float")
        assert ((a == b) | (a.isna() & b.isna())).all(), c


def points_and_sites(seed=3):
    rnd = random.Random(seed)
    pts = [(i, "1" if i % 3 else "2", -27.5 + rnd.uniform(-0.05, 0.05), 153.0 + rnd.uniform(-0.05, 0.05))
           for i in range(300)]
    pts.append((999, "1", 60.0, 10.0))     # far from every site
    pts.append((998, "3", -27.5, 153.0))   # an operator without sites
    sites = [(f"s{j}", "1" if j % 2 else "2", -27.5 + rnd.uniform(-0.05, 0.05), 153.0 + rnd.uniform(-0.05, 0.05))
             for j in range(60)]
    sites.append(("s-none", "1", None, 153.0))
    return pts, sites
