"""Put documents into shards of nearly equal bytes by Karmarkar-Karp differencing.

Documents with equal texts are never separated. Groups of equal texts that are
large against a shard are placed one by one; all others are gathered by hash
into a fixed number of cells. So at most twice ``CELLS`` indivisible items are
differenced, whatever the size of the corpus.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.llm.text import cut

CELLS = 8192
ROWS_PER_UNIT = 20_000


def difference(sizes: Sequence[int], shards: int) -> list[int]:
    """Shard of each item, by repeatedly joining the two partial partitions of largest spread.

    A partial partition is ``shards`` sums with their members. Two are joined in
    opposite order, the largest sum with the smallest, and only differences
    from the least sum are kept, so that the joined partition has little spread.
    Members form a binary tree that is read off at the end. Ties go to the
    partition made first.
    """
    if not sizes:
        return []
    heap = []
    for item, size in enumerate(sizes):
        heap.append((-size, item, [size] + [0] * (shards - 1), [item] + [None] * (shards - 1)))
    heapq.heapify(heap)
    made = len(heap)
    while len(heap) > 1:
        _, _, sums, members = heapq.heappop(heap)
        _, _, other_sums, other_members = heapq.heappop(heap)
        joined = sorted(((a + b, i) for i, (a, b) in enumerate(zip(sums, reversed(other_sums)))), reverse=True)
        least = joined[-1][0]
        both = [(m, o) if m is not None and o is not None else m if o is None else o
                for m, o in zip(members, reversed(other_members))]
        heapq.heappush(heap, (least - joined[0][0], made, [s - least for s, _ in joined], [both[i] for _, i in joined]))
        made += 1
    out = [0] * len(sizes)
    for shard, tree in enumerate(heap[0][3]):
        stack = [tree]
        while stack:
            node = stack.pop()
            if isinstance(node, tuple):
                stack.extend(node)
            elif node is not None:
                out[node] = shard
    return out


def shard_documents(documents: DataFrame, shards: int = 16) -> DataFrame:
    """Shard and slot of every document, with shard sizes in bytes as equal as whole groups allow.

    Needs ``doc_id`` and ``text``. Returns ``doc_id, size, text_crc32, law,
    shard, slot, grown_shard``: size is the text's UTF-8 bytes plus 1, a null
    text counts as empty, slots count from 0 in each shard without gaps, and
    ``law`` says that sizes are balanced (so ``grown_shard`` is null: one more
    shard means a new assignment). An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    rows = cut(documents.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                                F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_key")))
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    # At most CELLS groups can be this large, so the table may be sent to all executors.
    large = (rows.groupBy("text_key").agg(F.sum("size").alias("bytes"))
             .where(F.col("bytes") * CELLS > total).select(F.col("text_key").alias("large_key")))
    rows = (rows.join(F.broadcast(large), F.col("text_key") == F.col("large_key"), "left")
            .withColumn("alone", F.col("large_key").isNotNull())
            .withColumn("cell", F.when(F.col("alone"), F.col("text_key"))
                        .otherwise(F.pmod("text_key", F.lit(CELLS)))).drop("large_key"))

    def place(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values(["alone", "cell"])  # reruns place items alike
        return cells[["alone", "cell"]].assign(shard=difference([int(x) for x in cells["bytes"]], shards))

    placed = (rows.groupBy("alone", "cell").agg(F.sum("size").alias("bytes"))
              .withColumn("corpus", F.lit(0)).groupBy("corpus")
              .applyInPandas(place, "alone BOOLEAN, cell BIGINT, shard INT"))
    units = count // ROWS_PER_UNIT + 1
    rows = cut(rows.join(F.broadcast(placed), ["alone", "cell"])
               .withColumn("unit", F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(units)))
               .select("doc_id", "size", "text_crc32", "shard", "unit"))
    # Slots: each unit of a shard numbers its rows, after the rows of the units before it.
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("unit")) - F.col("n")
    starts = (rows.groupBy("shard", "unit").agg(F.count(F.lit(1)).alias("n"))
              .select("shard", "unit", before.alias("start")))
    place_in_unit = F.row_number().over(Window.partitionBy("shard", "unit").orderBy("doc_id", "text_crc32")) - 1
    return (rows.withColumn("in_unit", place_in_unit).join(starts, ["shard", "unit"])
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    (F.col("start") + F.col("in_unit")).alias("slot"), F.lit(None).cast("int").alias("grown_shard")))
