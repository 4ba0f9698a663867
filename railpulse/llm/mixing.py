"""Mix sources to target weights with nested hash thresholds.

Every document has a fixed position in the hash range. A source's budget is met
by taking all documents below a threshold, found from sums of words per hash
cell: the cell in which the budget runs out is divided again, the others are
settled. Nothing is sorted, and a larger budget always keeps what a smaller one
took.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.functions.joins import broadcast_if_small
from railpulse.llm.text import count_words, cut

CELL_BITS = 14
LEVELS = 3
# The table of thresholds is sent to all executors when it has at most this many sources.
BROADCAST_SOURCES = 100_000


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Target words per source from ``source`` and ``source_size``.

    Sources in code point order, null last, take the weights in turn and share
    ``share`` times all words. A target stops at ``most`` times the source's
    size; what is above goes to the other sources by weight. Solved at once:
    in order of size per weight, sources are full until the level that the rest
    would reach is below their limit.
    """
    everything = Window.partitionBy()
    turn = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    s = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                (turn % len(weights) + 1).cast("int")))
    s = s.withColumn("limit", F.col("source_size") * F.lit(float(most)))
    by_limit = everything.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    full_before = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    s = s.withColumn("level", (budget - full_before) / weight_left)
    open_level = F.min(F.when(F.col("limit") > F.col("level") * F.col("weight"), F.struct("limit_rank", "level")))
    s = s.withColumn("limit_rank", F.row_number().over(by_limit)).withColumn("open", open_level.over(everything))
    target = F.least(F.col("limit"), F.coalesce(F.col("open.level") * F.col("weight"), F.col("limit")))
    return s.select("source", "source_size", target.alias("target"))


def mix(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
        most: int = 2) -> DataFrame:
    """How often the mix takes each document.

    Needs ``doc_id``, ``source`` and ``text``. Returns one row per document:
    ``doc_id, size, source_size, target, copies, taken``, where size is in words
    and ``taken = copies * size``. ``copies`` is at most ``most``. Documents are
    taken whole, so a source misses its target by at most half a document.
    A null source is a source of its own. Null and empty texts have size 0 and
    take nothing. Equal rows share one hash and are taken or left together. The
    choice depends only on the rows, so reruns agree.
    """
    rows = cut(_placed(documents).select("doc_id", "source", "size", "position"))
    return (_chosen(rows, _thresholds(rows, weights, share, most))
            .select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")))


def apply_mix(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
              most: int = 2) -> DataFrame:
    """The mixed corpus: each document's row as often as ``mix`` takes it, columns unchanged."""
    packed = _placed(documents.select("doc_id", "source", "text",
                                      F.struct(*[documents[c] for c in documents.columns]).alias("whole")))
    thresholds = _thresholds(cut(packed.select("source", "size", "position")), weights, share, most)
    return (_chosen(packed, thresholds).where("copies > 0")
            .select("whole", F.explode(F.expr("sequence(1, int(copies))")).alias("copy")).select("whole.*"))


def _placed(documents: DataFrame) -> DataFrame:
    """Add each document's size in words and its position in the hash range."""
    position = F.shiftrightunsigned(F.xxhash64("doc_id", "source", "text"), 64 - CELL_BITS * LEVELS)
    return documents.withColumns({"size": count_words(F.col("text")), "position": position})


def _chosen(rows: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add how often each row is taken."""
    extra = F.when(F.col("position") < F.col("below"), 1).otherwise(0)
    copies = F.when(F.col("size") > 0, F.col("whole_copies") + extra).otherwise(0).cast("long")
    few = broadcast_if_small(thresholds, known_small=thresholds.count() <= BROADCAST_SOURCES)
    return rows.join(few, F.col("source").eqNullSafe(F.col("of"))).withColumn("copies", copies)


def _thresholds(rows: DataFrame, weights: Sequence[float], share: float, most: int) -> DataFrame:
    """Per source, how often all of it is taken, and below which position once more."""
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    bounds = cut(targets.withColumn("whole", whole.cast("long")).select(
        "*", (F.col("target") - F.col("whole") * F.col("source_size")).alias("left"),
        F.lit(0).cast("long").alias("cell"), F.lit(0).cast("long").alias("cell_size")))
    for level in range(1, LEVELS + 1):
        bounds = cut(_divide(rows, bounds, (LEVELS - level) * CELL_BITS))
    last = F.col("cell") + F.when(F.col("left") * 2 >= F.col("cell_size"), 1).otherwise(0)
    return bounds.select(F.col("source").alias("of"), "source_size", "target", F.col("whole").alias("whole_copies"),
                         last.alias("below"))


def _divide(rows: DataFrame, bounds: DataFrame, shift: int) -> DataFrame:
    """Divide each source's open cell and find the part in which its budget runs out."""
    open_cells = bounds.select(F.col("source").alias("of"), F.col("cell").alias("open"), "left")
    inside = rows.join(open_cells, F.col("source").eqNullSafe(F.col("of"))
                       & (F.shiftright("position", shift + CELL_BITS) == F.col("open")))
    sums = (inside.groupBy("of", "left", F.shiftright("position", shift).alias("part"))
            .agg(F.sum("size").alias("part_size")))
    upto = F.sum("part_size").over(Window.partitionBy("of").orderBy("part"))
    found = (sums.withColumn("upto", upto).where(F.col("upto") > F.col("left"))
             .groupBy("of").agg(F.min(F.struct("part", "part_size", "upto")).alias("hit")))
    before = F.coalesce(F.col("hit.upto") - F.col("hit.part_size"), F.lit(0))
    return bounds.join(found, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "source", "source_size", "target", "whole", (F.col("left") - before).alias("left"),
        F.coalesce("hit.part", F.shiftleft("cell", CELL_BITS)).alias("cell"),
        F.coalesce("hit.part_size", F.lit(0)).alias("cell_size"))

