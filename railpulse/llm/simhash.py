"""Near-duplicate documents by SimHash fingerprints and a Gray-order index.

Fingerprints within a few bits of each other agree on some of their blocks. They
are dealt to tasks by the agreeing blocks, and each task sorts its fingerprints
in Gray order and builds a hierarchy over them: a node holds the bits on which
everything below it agrees, except those its parent already holds. A search adds
up differing bits on the way down and leaves a node, with all below it, as soon
as there are too many.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railpulse.functions.components import connected_components
from railpulse.llm.text import WORD, cut

SHINGLE_WORDS = 3
MOST_BITS = 3
FANOUT = 8
# Pairs of a fingerprint and a node that a search holds at once.
FRONTIER = 2_000_000
# Each of 4 blocks of 16 bits is divided again, when the other 48 bits are compared, into 4 of 12 bits.
BLOCKS = 4

_words = re.compile(WORD).findall
_lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles; 0 for a text without words.

    Only A to Z are lower-cased. A text with fewer words than a shingle is one shingle.
    """
    words = _words((text or "").translate(_lower) if text and not text.islower() else text or "")
    if not words:
        return 0
    spans = [words[i:] for i in range(min(shingle_words, len(words)))]
    hash_of = xxhash.xxh64_intdigest
    hashes = np.fromiter((hash_of(s, 42) for s in map(" ".join, zip(*spans))), dtype="<u8")
    bits = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 65536):
        part = hashes[start:start + 65536]
        bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(bits * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, key: Column | None = None) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed 64-bit number) of every document, and the number ``key`` if given."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], dtype=np.uint64)
            columns = {n: batch.column(n) for n in names} | {"fingerprint": pa.array(prints.view(np.int64))}
            yield pa.RecordBatch.from_pydict(columns)

    names = ["doc_id"] if key is None else ["doc_id", "key"]
    read = [F.col("doc_id").cast("long"), "text"] + ([] if key is None else [key.alias("key")])
    return documents.select(*read).mapInArrow(run, ", ".join(f"{n} BIGINT" for n in [*names, "fingerprint"]))


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """Position of each value in the binary reflected Gray code."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """A hierarchy of shared bits over fingerprints, one tree for each group.

    ``groups`` numbers the groups in ascending order; fingerprints of a group
    stand in Gray order. Level 0 holds the fingerprints, and each node above
    covers up to ``FANOUT`` nodes of one group.
    """

    def __init__(self, groups: np.ndarray, prints: np.ndarray):
        self.prints = prints
        _, self.root, self.sizes = np.unique(groups, return_inverse=True, return_counts=True)
        nodes, ones, zeros = groups, prints, ~prints  # bits set, and bits clear, in all below
        levels = []
        while True:
            change = np.flatnonzero(np.diff(nodes, prepend=nodes[:1] - 1)) if len(nodes) else np.array([], dtype=int)
            rank = np.arange(len(nodes)) - np.repeat(change, np.diff(np.append(change, len(nodes))))
            starts = np.flatnonzero(rank % FANOUT == 0)
            levels.append((ones, zeros, starts, np.diff(np.append(starts, len(nodes)))))
            if len(starts) == len(change):
                break
            nodes = nodes[starts]
            ones, zeros = np.bitwise_and.reduceat(ones, starts), np.bitwise_and.reduceat(zeros, starts)
        top_ones = np.bitwise_and.reduceat(ones, starts) if len(starts) else ones
        top_zeros = np.bitwise_and.reduceat(zeros, starts) if len(starts) else zeros
        self.top = top_ones, top_zeros
        # From the top down: each node keeps the agreed bits that its parent lacks.
        self.levels = []
        parent = top_ones | top_zeros
        for ones, zeros, starts, counts in reversed(levels):
            agreed = ones | zeros
            self.levels.append((ones, agreed & ~np.repeat(parent, counts), starts, counts))
            parent = agreed

    def pairs(self, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All pairs within a group that differ in at most ``most`` bits, some queries at a time."""
        reach, start = np.cumsum(self.sizes[self.root]), 0
        while start < len(self.prints):
            done = reach[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(reach, done + FRONTIER, side="right")))
            yield self.within(np.arange(start, stop), most)
            start = stop

    def within(self, which: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a fingerprint of ``which`` and a later one of its group at most ``most`` bits away."""
        value, root = self.prints[which], self.root[which]
        ones, zeros = self.top[0][root], self.top[1][root]
        far = np.bitwise_count((value ^ ones) & (ones | zeros))
        query, node = np.arange(len(which)), root
        for ones, own, starts, counts in self.levels:
            n = counts[node]
            below = np.repeat(starts[node] - np.cumsum(n) + n, n) + np.arange(n.sum())
            query, far = np.repeat(query, n), np.repeat(far, n)
            far = far + np.bitwise_count((value[query] ^ ones[below]) & own[below])
            near = far <= most
            query, node, far = query[near], below[near], far[near]
        later = node > which[query]
        return which[query[later]], node[later]


def _join(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of linked items in place; every item points to a lesser one or itself."""
    while True:
        while True:
            up = label[label]
            if np.array_equal(up, label):
                break
            label[:] = up
        x, y = label[a], label[b]
        open_links = x != y
        if not open_links.any():
            return
        a, b, x, y = a[open_links], b[open_links], x[open_links], y[open_links]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))


def index_groups(keys: np.ndarray, prints: np.ndarray) -> tuple[GrayIndex, np.ndarray]:
    """An index over all groups of two or more equal keys, and the place of each of its items in the input."""
    order = np.lexsort((gray_rank(prints), keys))
    _, groups, sizes = np.unique(keys[order], return_inverse=True, return_counts=True)
    several = sizes[groups] > 1
    order = order[several]
    return GrayIndex(groups[several], prints[order]), order


def link_groups(keys: np.ndarray, prints: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join, inside each key's group, all fingerprints connected at ``most`` bits.

    A connected set of n gives n - 1 links, however many pairs it holds.
    """
    index, order = index_groups(keys, prints)
    label = np.arange(len(order))
    for a, b in index.pairs(most):
        _join(label, a, b)
    moved = label != np.arange(len(label))
    return index.prints[label[moved]], index.prints[moved]


def _block_keys(prints: np.ndarray, most: int) -> Iterator[np.ndarray]:
    """Keys of which two fingerprints within ``most`` < BLOCKS bits share at least one.

    One of the four blocks agrees, and of the remaining bits, cut in four, again one part.
    """
    assert most < BLOCKS
    number = 0
    for outer in range(BLOCKS):
        shift = np.uint64(16 * outer)
        block = prints >> shift & np.uint64(0xFFFF)
        low = prints & ((np.uint64(1) << shift) - np.uint64(1))
        rest = (prints >> shift >> np.uint64(16) << shift) | low
        for inner in range(BLOCKS):
            part = rest >> np.uint64(12 * inner) & np.uint64(0xFFF)
            yield (np.uint64(number) << np.uint64(28) | block << np.uint64(12) | part).view(np.int64)
            number += 1


def similar_fingerprints(prints: DataFrame, most: int = MOST_BITS) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints within ``most`` bits, directly or through others."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for keys in _block_keys(values, most):
                yield pa.RecordBatch.from_arrays([pa.array(keys), batch.column(0)], names=["key", "fingerprint"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column(0).to_numpy(zero_copy_only=False), b.column(1).to_numpy(zero_copy_only=False)) for b in batches]
        if parts:
            keys, values = (np.concatenate(x) for x in zip(*parts))
            a, b = link_groups(keys, values.view(np.uint64), most)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    return (prints.select("fingerprint").distinct().mapInArrow(deal, "key BIGINT, fingerprint BIGINT")
            .repartition("key").mapInArrow(search, "a BIGINT, b BIGINT"))


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, most: int = MOST_BITS) -> DataFrame:
    """Fingerprint and near-duplicate class of every document.

    Needs ``doc_id`` and ``text``. Returns ``doc_id, fingerprint, component_id``:
    16 hex digits, and the smallest ``doc_id`` reachable over fingerprints that
    differ in at most ``most`` bits. Texts without words have fingerprint zero
    and are linked like any other. A null ``doc_id`` is never a class's name
    unless the class has no other.
    """
    prints = cut(fingerprints(documents, shingle_words))
    classes = connected_components(similar_fingerprints(prints, most))
    classes = classes.select(F.col("node").alias("fingerprint"), "component")
    known = (prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
             .join(classes, "fingerprint", "left")
             .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")))
    known = cut(known)
    least = known.groupBy("component").agg(F.min("first").alias("component_id"))
    names = known.join(least, "component").select("fingerprint", "component_id")
    return prints.join(names, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, most: int = MOST_BITS) -> DataFrame:
    """One document of each near-duplicate class, the one with the smallest ``doc_id``; columns unchanged.

    A document without an id stays only if its class has no other. Of rows with the
    same id in one class, one stays, also if they are equal.
    """
    text_key = lambda text: F.xxhash64(F.coalesce(text, F.lit("")))
    prints = cut(fingerprints(documents, shingle_words, text_key(F.col("text"))))
    row = F.struct(F.col("doc_id").isNull().alias("nameless"), F.coalesce("doc_id", F.lit(0)).alias("id"), "key")
    firsts = cut(prints.groupBy("fingerprint").agg(F.min(row).alias("first")))
    classes = connected_components(similar_fingerprints(firsts, most)).withColumnRenamed("node", "fingerprint")
    firsts = (firsts.join(classes, "fingerprint", "left").groupBy(F.coalesce("component", "fingerprint"))
              .agg(F.min("first").alias("first")).select("first.*"))
    whole = documents.select(F.struct(*[documents[c] for c in documents.columns]).alias("whole")).select(
        "whole", F.col("whole.doc_id").isNull().alias("nameless"),
        F.coalesce(F.col("whole.doc_id").cast("long"), F.lit(0)).alias("id"), text_key(F.col("whole.text")).alias("key"))
    names = ["nameless", "id", "key"]
    return whole.join(firsts, names).dropDuplicates(names).select("whole.*")
