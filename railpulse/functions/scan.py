"""Ordered scans per key that stay parallel when one key holds a large share of rows.

A plain ``Window.partitionBy(key)`` puts every row of a key in one task. These
helpers split each key's rows into ordered buckets (for example hours of the
ordering time), compute a small per-bucket summary, carry it across buckets
with a window over the summaries, and finish inside each (key, bucket) task.
The bucket expression must be non-decreasing in the ordering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "_scan_bucket"


def _with_bucket(df: DataFrame, bucket: Column, keys: list[str]) -> DataFrame:
    """Add the bucket and hash-partition by (keys, bucket).

    Both the per-bucket summary and the rows then start from this one
    exchange, which Spark reuses, so the input is computed once; the join
    and the window inside each bucket need no further shuffle of the rows.
    """
    return df.withColumn(_B, bucket).repartition(*keys, _B)


def previous_row(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str],
                 bucket: Column, prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for each of ``cols``: the value in the row before, per key, in ``order``."""
    keys, order, cols = list(keys), list(order), list(cols)
    d = _with_bucket(df, bucket, keys)
    carried = F.struct(*[F.col(c).alias(c) for c in cols])
    last = (d.groupBy(*keys, _B)
            .agg(F.max_by(carried, F.struct(*order)).alias("_last"))
            .withColumn("_carry", F.lag("_last").over(Window.partitionBy(*keys).orderBy(_B)))
            .drop("_last"))
    d = d.join(last, keys + [_B], "inner")
    w = Window.partitionBy(*keys, _B).orderBy(*order)
    prev = F.coalesce(F.lag(carried).over(w), F.col("_carry"))
    d = d.withColumn("_prev", prev)
    return d.select(*[c for c in d.columns if c not in ("_prev", "_carry", _B)],
                    *[F.col("_prev")[c].alias(prefix + c) for c in cols])


def running(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, out: str,
            bucket: Column, how: str = "sum", include_current: bool = True) -> DataFrame:
    """Add ``out``: the running sum or max of ``value`` per key in ``order``.

    With ``include_current=False`` only rows strictly before count; the first
    row then gets null.
    """
    keys, order = list(keys), list(order)
    agg = {"sum": F.sum, "max": F.max}[how]
    d = _with_bucket(df, bucket, keys).withColumn("_v", value)
    summary = (d.groupBy(*keys, _B).agg(agg("_v").alias("_bv"))
               .withColumn("_before", agg("_bv").over(
                   Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)))
               .drop("_bv"))
    d = d.join(summary, keys + [_B], "inner")
    end = 0 if include_current else -1
    w = Window.partitionBy(*keys, _B).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    inside = agg("_v").over(w)
    if how == "sum":
        total = F.coalesce(F.col("_before"), F.lit(0)) + F.coalesce(inside, F.lit(0))
        if not include_current:
            total = F.when(F.col("_before").isNull() & inside.isNull(), None).otherwise(total)
    else:
        total = F.greatest(F.col("_before"), inside)
    d = d.withColumn(out, total)
    return d.drop("_v", "_before", _B)
