"""Join helpers that broadcast only a side whose size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Static timetable tables grow with the number of operators, not with message volume.
# Up to this many rows a side is shipped to every executor; beyond it the join shuffles.
BROADCAST_MAX_ROWS = 2_000_000


# Static tables parsed from text files are broadcast when the files together are
# at most this many bytes: a parsed table is never much larger than its text.
BROADCAST_MAX_TEXT_BYTES = 256 * 1024 * 1024


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, known_small: bool | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows, else leave it to shuffle.

    A caller that has already bounded the size (``known_small``) skips the
    count; otherwise the frame is cached, so the count and the join read it once.
    """
    if known_small is not None:
        return F.broadcast(df) if known_small else df
    df = df.cache()
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def are_small(*frames: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether frames together have at most ``max_rows`` rows; for callers that join the same ones many times."""
    return sum(df.count() for df in frames) <= max_rows
