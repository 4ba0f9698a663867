"""Exact deduplication with an index of live texts behind cuckoo filters.

Texts are known by the SHA-256 digest of their normalized form. Every part of the
index covers a range of digests. A cuckoo filter tells at once that a digest is
new; only a hit is compared with the full digests stored for its slot. A text
can be withdrawn again: its digest is deleted from filter and store. A filter that
overflows is built anew, twice as large, from the stored digests.
"""

from __future__ import annotations

import hashlib
import random
from array import array
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from railpulse.llm.text import cut

DIGESTS_PER_PART = 250_000
# A text with more than one in so many rows has its rows matched without a shuffle. At most so many texts can.
LARGE_SHARE = 1_000

_LIVE = "digest BINARY, known BOOLEAN, doc_id LONG, row LONG, copies LONG"


class CuckooFilter:
    """Set of hashed keys with 16 bits a key; may take a key for another, but never misses one."""

    SLOTS = 4
    MOVES = 500

    def __init__(self, capacity: int = 1024):
        self.buckets = 1 << max(1, (capacity // self.SLOTS).bit_length())
        self._marks = array("H", bytes(2 * self.SLOTS * self.buckets))
        self._random = random.Random(self.buckets)

    def _places(self, key: int) -> tuple[int, int, int]:
        mark = (key >> 48) or 1
        first = key & (self.buckets - 1)
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 & (self.buckets - 1))

    def _replace(self, bucket: int, old: int, new: int) -> bool:
        start = bucket * self.SLOTS
        for slot in range(start, start + self.SLOTS):
            if self._marks[slot] == old:
                self._marks[slot] = new
                return True
        return False

    def __contains__(self, key: int) -> bool:
        mark, first, second = self._places(key)
        size = self.SLOTS
        return (mark in self._marks[first * size:first * size + size]
                or mark in self._marks[second * size:second * size + size])

    def add(self, key: int) -> bool:
        """Add a key; False if the filter is full, which then has lost one of its keys."""
        mark, first, second = self._places(key)
        if self._replace(first, 0, mark) or self._replace(second, 0, mark):
            return True
        bucket = second
        for _ in range(self.MOVES):
            slot = bucket * self.SLOTS + self._random.randrange(self.SLOTS)
            mark, self._marks[slot] = self._marks[slot], mark
            bucket = self._other(bucket, mark)
            if self._replace(bucket, 0, mark):
                return True
        return False

    def remove(self, key: int) -> None:
        """Delete one occurrence of a key that was added."""
        mark, first, second = self._places(key)
        if not self._replace(first, mark, 0):
            self._replace(second, mark, 0)


class LiveTexts:
    """Live digests with the document that stands for each, found through a cuckoo filter."""

    def __init__(self, capacity: int = 1024):
        self.filter = CuckooFilter(capacity)
        self.stored: dict[int, list[list]] = {}

    def __iter__(self) -> Iterator[list]:
        return (entry for entries in self.stored.values() for entry in entries)

    @staticmethod
    def _key(digest: bytes) -> int:
        return int.from_bytes(digest[-8:], "big")

    def _find(self, key: int, digest: bytes) -> list | None:
        if key in self.filter:
            for entry in self.stored.get(key & 0xFFFFFF, ()):
                if entry[0] == digest:
                    return entry
        return None

    def add(self, digest: bytes, holder: tuple, copies: int) -> None:
        """Count copies of a text; the greatest ``holder`` stands for it."""
        key = self._key(digest)
        entry = self._find(key, digest)
        if entry is not None:
            entry[1] = max(entry[1], holder)
            entry[2] += copies
            return
        self.stored.setdefault(key & 0xFFFFFF, []).append([digest, holder, copies])
        if not self.filter.add(key):
            self._grow()

    def withdraw(self, digest: bytes) -> None:
        """Delete a text with all its copies, if it is live."""
        key = self._key(digest)
        entry = self._find(key, digest)
        if entry is not None:
            self.stored[key & 0xFFFFFF].remove(entry)
            self.filter.remove(key)

    def _grow(self) -> None:
        capacity = self.filter.buckets * self.filter.SLOTS
        full = True
        while full:
            capacity *= 2
            self.filter = CuckooFilter(capacity)
            full = not all(self.filter.add(self._key(entry[0])) for entry in self)


def _index_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Live texts of a partition's rows; rows without copies withdraw their text."""
    live = LiveTexts()
    columns = ["digest", "known", "doc_id", "row", "copies"]
    for batch in batches:
        for digest, *holder, copies in zip(*(batch[c] for c in columns)):
            if copies:
                live.add(digest, tuple(holder), copies)
            else:
                live.withdraw(digest)
    entries = [(digest, *holder, copies) for digest, holder, copies in live]
    for start in range(0, len(entries), 10_000):
        yield pd.DataFrame(entries[start:start + 10_000], columns=columns)


@F.pandas_udf(BinaryType())
def _digest(text: pd.Series) -> pd.Series:
    """Digest of a text's UTF-8 form with A to Z in lower case; a null text counts as empty."""
    return text.map(lambda t: hashlib.sha256((t or "").encode().lower()).digest())


def live_texts(rows: DataFrame, parts: int, withdrawn: DataFrame | None = None) -> DataFrame:
    """Index of the live texts of ``rows``, in ``parts`` parts: one row per digest.

    ``rows`` has ``digest, known, doc_id, row, copies``, one per document or from an
    earlier index; the greatest ``doc_id`` stands for a text, one that is not ``known``
    only if there is no other. Texts whose digest is in ``withdrawn`` are deleted
    after all insertions. Every task first indexes its own
    rows, so that a text with very many copies sends one row per task to its part.
    """
    found = rows.mapInPandas(_index_rows, _LIVE)
    if withdrawn is None:
        return found.repartition(parts, "digest").mapInPandas(_index_rows, _LIVE)
    none = F.lit(0).cast("long")
    found = found.union(withdrawn.select("digest", F.lit(False), none, none, none))
    last = found.repartition(parts, "digest").sortWithinPartitions(F.col("copies") == 0)
    return last.mapInPandas(_index_rows, _LIVE)


def find_copies(documents: DataFrame, withdrawn: DataFrame | None = None) -> DataFrame:
    """Which documents have equal texts, and which of them stays.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. Texts are
    equal if they differ at most in the case of A to Z; a null text equals an empty
    one. Returns one row per document: ``doc_id``, ``keep_id`` (the greatest
    ``doc_id`` of the group), ``group_size``, ``kept`` and ``digest``. A null id is less
    than all others. Of repeated rows with the same id, one is kept. No document
    with a text in ``withdrawn`` (a table with ``text``) is kept; its ``keep_id`` and
    ``group_size`` are null.
    """
    total = documents.count()
    parts = max(total // DIGESTS_PER_PART + 1, int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    rows = cut(documents.select(F.col("doc_id").cast("long"), _digest("text").alias("digest"),
                                F.monotonically_increasing_id().alias("row")))
    if withdrawn is not None:
        withdrawn = withdrawn.select(_digest("text").alias("digest"))
    live = cut(live_texts(rows.select("digest", F.col("doc_id").isNotNull().alias("known"), F.coalesce("doc_id", F.lit(0)).alias("doc_id"),
                                      "row", F.lit(1).cast("long").alias("copies")), parts, withdrawn))
    facts = live.select("digest", F.struct(F.when(F.col("known"), F.col("doc_id")).alias("keep_id"), "row", "copies").alias("live"))
    large = F.col("live.copies") * LARGE_SHARE > total
    rows = rows.join(F.broadcast(facts.where(large).withColumnRenamed("live", "found")), "digest", "left")
    rest = rows.where("found is null").drop("found").join(facts.where(~large).withColumnRenamed("live", "found"), "digest", "left")
    return rows.where("found is not null").unionByName(rest).select(
        "doc_id", F.col("found.keep_id").alias("keep_id"), F.col("found.copies").alias("group_size"),
        F.coalesce(F.col("row") == F.col("found.row"), F.lit(False)).alias("kept"), "digest")


def drop_copies(documents: DataFrame, withdrawn: DataFrame | None = None) -> DataFrame:
    """The documents that :func:`find_copies` keeps, with all their columns.

    Of repeated rows with the same id and text, one stays.
    """
    kept = find_copies(documents, withdrawn).where("kept").select(F.col("doc_id").alias("kept_id"), F.col("digest").alias("kept_digest"))
    whole = documents.select(F.struct(*[documents[c] for c in documents.columns]).alias("whole"))
    same = (F.col("whole.doc_id").eqNullSafe(F.col("kept_id"))) & (_digest("whole.text") == F.col("kept_digest"))
    return whole.join(kept, same).dropDuplicates(["kept_id", "kept_digest"]).select("whole.*")
