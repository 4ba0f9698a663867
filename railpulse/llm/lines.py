"""Remove lines that repeat earlier lines exactly or within a few edits.

Two lines within ``edits`` edits share one of ``edits + 1`` segments into which
the shorter is cut, at nearly the same place. Every line's segments are indexed
by its length, every line looks up its own substrings for all lengths it could
match, and what meets is verified by edit distance. Short lines may differ in
fewer edits, the shortest in none. Lines travel as hashes; only those that meet
another are read again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.llm.simhash import MOST_BITS, fingerprints, index_groups
from railpulse.llm.text import cut, join_facts, parts_for

EDITS = 2
# A line may differ in one edit for each so many characters.
CHARS_PER_EDIT = 15
# Shorter lines are often common phrases. They are counted, but removed only from documents that
# are mostly repeated.
LEAST_CHARS = 30
# A document that would lose more than this share of its characters may be a copy as a whole. It
# is left complete if a stage that compares documents is sure to drop it.
MOST_REMOVED = 0.5
# Groups of text hashes by which texts are chosen before they are read; more texts than this only
# make the choice coarser.
HASH_GROUPS = 1 << 20
# Characters whose counts are taken at once; a longer line is counted by itself.
SKETCH_CHARS = 1 << 20

_ENTRY = np.dtype([("key", "<u4"), ("line", "<i8"), ("sketch", "<u8")])


def allowed_edits(length: int, edits: int) -> int:
    """How many edits two lines may differ in, of which the shorter has this length."""
    return min(edits, length // CHARS_PER_EDIT)


def segments(length: int, edits: int) -> list[tuple[int, int]]:
    """Start and size of the ``edits + 1`` nearly equal segments of a line."""
    size, longer = divmod(length, edits + 1)
    out, start = [], 0
    for i in range(edits + 1):
        n = size + (i >= edits + 1 - longer)
        out.append((start, n))
        start += n
    return out


@lru_cache(maxsize=4096)
def _index_places(length: int, edits: int) -> list[tuple[int, int, int]]:
    """Start, end and hash seed of the segments under which a line of this length is stored."""
    return [(p, p + n, length * (edits + 1) + i) for i, (p, n) in enumerate(segments(length, edits))]


@lru_cache(maxsize=4096)
def _probe_places(length: int, edits: int) -> list[tuple[int, int, int]]:
    """Start, end and hash seed of the substrings that a line of this length looks up.

    With i edits to the left of a segment it moves by at most i, and what is
    left over bounds how far it lies from the end; the first segment that
    agrees needs no more shifts than that.
    """
    out = []
    for shorter in range(edits + 1):
        other = length - shorter
        for i, (p, n) in enumerate(segments(other, edits)):
            low = max(0, p - i, p + shorter - (edits - i))
            high = min(length - n, p + i, p + shorter + (edits - i))
            out += [(s, s + n, other * (edits + 1) + i) for s in range(low, high + 1)]
    return out


def index_keys(line: str, edits: int) -> list[int]:
    """Hashes of a line's segments, each with the line's length and the segment's number."""
    hash_of = xxhash.xxh64_intdigest
    return [hash_of(line[start:end], seed) for start, end, seed in _index_places(len(line), edits)]


def probe_keys(line: str, edits: int) -> list[int]:
    """Hashes under which a line finds every line that is at most ``edits`` shorter and within ``edits``."""
    hash_of = xxhash.xxh64_intdigest
    return [hash_of(line[start:end], seed) for start, end, seed in _probe_places(len(line), edits)]


def line_keys(line: str, edits: int) -> tuple[list[int], list[int]]:
    """Hashes under which a line is stored, and the further ones that it looks up.

    Two lines within the edits allowed for the shorter share a hash that at least
    one of them is stored under.
    """
    own = allowed_edits(len(line), edits)
    stored = index_keys(line, own) if own else []
    asked = {key for e in {allowed_edits(len(line) - shorter, edits) for shorter in range(edits + 1)} if e > 0
             for key in probe_keys(line, e)}
    return stored, list(asked.difference(stored))


def sketches(lines: list[str]) -> np.ndarray:
    """For each line 64 parities of character counts; an edit changes at most two."""
    out, start = [np.empty(0, dtype=np.uint64)], 0
    ends = np.cumsum([len(line) for line in lines], dtype=np.int64)
    while start < len(lines):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + SKETCH_CHARS, side="right")))
        codes = np.frombuffer("".join(lines[start:stop]).encode("utf-32-le", "replace"), dtype="<u4")
        cell = np.repeat(np.arange(stop - start) * 64, np.diff(ends[start:stop], prepend=done))
        odd = np.bincount(cell + (codes * np.uint32(2654435761) >> np.uint32(26)), minlength=64 * (stop - start)) & 1
        out.append(np.packbits(odd.astype(np.uint8)).view("<u8"))
        start = stop
    return np.concatenate(out)


def within_edits(a: str, b: str, edits: int) -> bool:
    """Whether two lines are at most ``edits`` insertions, deletions and replacements apart.

    Equal ends are cut off. For the rest, bits hold the reachable cells of a band
    around the diagonal, one number for each count of edits.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    start, stop = 0, min(len(a), len(b))
    while start < stop:  # length of the common beginning, by halving
        middle = (start + stop + 1) // 2
        start, stop = (middle, stop) if a[start:middle] == b[start:middle] else (start, middle - 1)
    a, b = a[start:], b[start:]
    while a and b and a[-1] == b[-1]:
        a, b = a[:-1], b[:-1]
    band = (1 << (2 * edits + 1)) - 1
    reached = [((2 << d) - 1) << edits & band for d in range(edits + 1)]
    for column, char in enumerate(b):
        equal = sum(1 << i for i in range(2 * edits + 1)
                    if 0 <= column - edits + i < len(a) and a[column - edits + i] == char)
        before, reached[0] = reached[0], reached[0] & equal
        for d in range(1, edits + 1):
            now = (reached[d] & equal) | before | before >> 1 | reached[d - 1] << 1
            before, reached[d] = reached[d], now & band
        if not reached[-1]:
            return False
    return bool(reached[-1] >> (len(a) - len(b) + edits) & 1)


def _near_lines(documents: DataFrame, edits: int) -> DataFrame:
    """Pairs ``a, b`` of hashes of different lines that are within the edits allowed for the shorter."""
    buckets = parts_for(documents)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lines = list({line for text in batch["text"] if text for line in text.split("\n") if len(line) >= CHARS_PER_EDIT})
            if not lines:
                continue
            names = np.array([xxhash.xxh64_intdigest(line, 42) for line in lines], dtype=np.uint64).view(np.int64)
            marks = sketches(lines)
            for role, own in enumerate(zip(*[line_keys(line, edits) for line in lines])):
                counts = [len(k) for k in own]
                keys = np.fromiter(chain.from_iterable(own), dtype=np.uint64, count=sum(counts))
                entries = np.empty(len(keys), dtype=_ENTRY)
                entries["key"] = keys & np.uint64(0xFFFFFFFF)
                entries["line"] = np.repeat(names, counts)
                entries["sketch"] = np.repeat(marks, counts)
                bucket = (keys >> np.uint64(32)) % np.uint64(buckets)
                order = np.argsort(bucket, kind="stable")
                found, starts = np.unique(bucket[order], return_index=True)
                parts = np.split(entries[order], starts[1:])
                yield pd.DataFrame({"bucket": found.astype(np.int64), "role": role, "entries": [p.tobytes() for p in parts]})

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        roles = [np.full(len(e) // _ENTRY.itemsize, r, dtype=np.int8) for e, r in zip(rows["entries"], rows["role"])]
        entries, role = np.frombuffer(b"".join(rows["entries"]), dtype=_ENTRY), np.concatenate(roles)
        index, place = index_groups(entries["key"], entries["sketch"].copy())
        line, role, found = entries["line"][place], role[place], []
        for a, b in index.pairs(2 * edits):
            fits = (role[a] + role[b] < 2) & (line[a] != line[b])
            a, b = line[a[fits]], line[b[fits]]
            found.append(np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1), axis=0))
        pairs = np.concatenate(found) if found else np.empty((0, 2), dtype=np.int64)
        return pd.DataFrame(pairs, columns=["a", "b"])

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.loc[[within_edits(x, y, allowed_edits(min(len(x), len(y)), edits))
                             for x, y in zip(batch["line_a"], batch["line_b"])], ["a", "b"]]

    pairs = cut(documents.select("text").mapInPandas(deal, "bucket BIGINT, role INT, entries BINARY")
                .groupBy("bucket").applyInPandas(meet, "a BIGINT, b BIGINT").distinct())
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    lines = documents.select(F.explode(F.split("text", "\n")).alias("line")).select(F.xxhash64("line").alias("id"), "line")
    lines = cut(lines.join(wanted, "id", "left_semi").dropDuplicates(["id"]))
    return (pairs.join(lines.select(F.col("id").alias("a"), F.col("line").alias("line_a")), "a")
            .join(lines.select(F.col("id").alias("b"), F.col("line").alias("line_b")), "b")
            .mapInPandas(verify, "a BIGINT, b BIGINT"))


def _whole_copies(documents: DataFrame, judged: DataFrame) -> DataFrame:
    """Ids ``row`` of mostly repeated documents that are near duplicates of an earlier, unchanged one.

    Both keep their texts and so their fingerprints: whoever then keeps one
    document of each near-duplicate class drops the later one.
    """
    unchanged = (judged.where(~F.col("mostly") & (F.size("long") == 0))
                 .select(F.bitwise_not("row").alias("origin"), F.col("text_key").alias("origin_key")))
    pairs = cut(judged.where("mostly").select("row", "text_key", F.explode("origins").alias("origin"))
                .join(unchanged, "origin").select("row", "text_key", "origin_key").distinct())
    group = lambda key: F.pmod(key, F.lit(HASH_GROUPS))
    wanted = (pairs.where("text_key != origin_key").select(F.explode(F.array("text_key", "origin_key")).alias("key"))
              .select(group("key").alias("group")).distinct())
    key = F.xxhash64(F.coalesce("text", F.lit("")))
    texts = (documents.select(key.alias("doc_id"), "text", group(key).alias("group"))
             .join(F.broadcast(wanted), "group", "left_semi"))
    prints = cut(fingerprints(texts).distinct())
    near = (pairs.where("text_key != origin_key")
            .join(prints.toDF("text_key", "own"), "text_key").join(prints.toDF("origin_key", "other"), "origin_key")
            .where(F.bit_count(F.col("own").bitwiseXOR(F.col("other"))) <= MOST_BITS))
    return pairs.where("text_key = origin_key").select("row").union(near.select("row")).distinct()


def _judge(documents: DataFrame, edits: int, least_chars: int) -> DataFrame:
    """Each document's repeated lines, by id and text hash."""
    text = F.coalesce("text", F.lit(""))
    listed = cut(documents.select(
        "doc_id", F.xxhash64(text).alias("text_key"), F.monotonically_increasing_id().alias("row"),
        F.char_length(text).alias("chars"), F.split(text, "\n").alias("all"))
        .select("doc_id", "text_key", "row", "chars", F.size("all").cast("long").alias("n_lines"), F.filter(
            F.transform("all", lambda x, i: F.when(x != "", F.struct(
                i.alias("at"), F.xxhash64(x).alias("id"), F.char_length(x).alias("length")))),
            lambda x: x.isNotNull()).alias("lines")))
    doc = F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc")
    each = (listed.select(doc, "row", F.inline("lines"))
            .select("id", "length", F.struct("doc", "row", "at").alias("place")))
    first = each.groupBy("id").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    near = cut(_near_lines(documents, edits))
    near = near.union(near.select("b", "a"))
    earliest = (near.join(first.select(F.col("id").alias("b"), F.col("first").alias("other")), "b")
                .groupBy(F.col("a").alias("id")).agg(F.min("other").alias("other"), F.count(F.lit(1)).alias("links")))
    # Written first, and joined on the inverted id: rows dealt by ``id`` before would keep Spark from
    # dividing the rows of a line that very many documents hold.
    repeated = cut(first.join(earliest, "id", "left").where("n > 1 or links > 0")
                   .select(F.bitwise_not("id").alias("inverted"), F.least("first", "other").alias("first"),
                           F.coalesce("links", F.lit(0)).alias("links")))
    hits = each.join(repeated, F.bitwise_not("id") == F.col("inverted"))
    later = F.col("place") > F.col("first")
    per_row = hits.groupBy("place.row").agg(
        F.sum("links").alias("n_links"), F.min(F.when(later, F.col("first.doc"))).alias("first_doc"),
        F.collect_list(F.when(later, F.col("place.at"))).alias("repeats"),
        F.collect_list(F.when(later & (F.col("length") >= least_chars), F.col("place.at"))).alias("long"),
        F.sum(F.when(later, F.col("length"))).alias("lost"),
        # Inverted for the same reason as the id above.
        F.collect_set(F.when(later & (F.col("first.row") != F.col("place.row")), F.bitwise_not("first.row"))).alias("origins"))
    none = F.array().cast("array<int>")
    judged = cut(listed.drop("lines").join(per_row, "row", "left")
                 .withColumns({c: F.coalesce(c, none) for c in ("repeats", "long")})
                 .withColumn("mostly", F.coalesce(F.col("lost") > MOST_REMOVED * F.col("chars"), F.lit(False))))
    whole = _whole_copies(documents, judged).withColumn("whole", F.lit(True))
    return judged.join(whole, "row", "left").withColumn(
        "removed", F.when(F.col("whole"), none).when(F.col("mostly"), F.col("repeats")).otherwise(F.col("long")))


def repeated_lines(documents: DataFrame, edits: int = EDITS, least_chars: int = LEAST_CHARS) -> DataFrame:
    """Per document, how many of its lines repeat earlier ones, and how many are removed.

    Needs ``doc_id`` and ``text``. Documents come in order of ``doc_id`` (null
    last). A line repeats if an equal line, or one within the edits that
    ``allowed_edits`` gives for the shorter, stands before it anywhere in the
    corpus. Repeats under ``least_chars`` characters are removed only from
    documents that are mostly repeated.
    Returns ``doc_id, class_id, n_links, n_lines, n_repeats, n_removed``:
    ``class_id`` is the first document with a line that this one repeats (or its
    own id), ``n_links`` counts links from its lines to different line texts.
    Empty lines repeat nothing; null and empty texts have one.
    """
    df = _judge(documents, edits, least_chars)
    return df.select("doc_id", F.least("doc_id", "first_doc").alias("class_id"),
                     F.coalesce("n_links", F.lit(0)).alias("n_links"), "n_lines",
                     F.size("repeats").cast("long").alias("n_repeats"), F.size("removed").cast("long").alias("n_removed"))


def remove_repeated_lines(documents: DataFrame, edits: int = EDITS, least_chars: int = LEAST_CHARS) -> DataFrame:
    """The documents without repeated lines; columns unchanged, every document stays.

    Only near duplicates of an earlier document that itself stays unchanged keep
    their repeated lines; ``simhash.keep_first`` drops them as a whole.
    Rows that are equal in id and text are treated like the first of them.
    """
    facts = (_judge(documents, edits, least_chars).groupBy("doc_id", "text_key")
             .agg(F.min_by("removed", "row").alias("removed")).where(F.size("removed") > 0))
    df = join_facts(documents, facts, "left")
    kept = F.filter(F.split("whole.text", "\n"), lambda _, i: ~F.array_contains("removed", i))
    text = F.when(F.col("removed").isNotNull(), F.array_join(kept, "\n")).otherwise(F.col("whole.text"))
    return df.select(*[text.alias(c) if c == "text" else F.col("whole")[c].alias(c) for c in documents.columns])
