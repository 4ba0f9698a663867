"""Group spelling variants of a corpus's words.

Letters are mapped to a few symbols. Every word then asks for all one-edit
neighbours of its reduced form in the reduced vocabulary. Two words one edit apart
always meet that way, since an edit changes at most one symbol; what is found is
verified on the original words.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railpulse.llm.text import cut

# Letters of the Latin alphabet with those of the Latin-1 block, its two signs included.
LETTERS = r"[A-Za-zÀ-ÿ]"
SYMBOLS = 8
# A reduced form is first looked up in a map of this many bits, so that most neighbours that no word has stay unsent.
MAP_BITS = 1 << 27
_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so that powers can be divided by


def vocabulary(documents: DataFrame, least_length: int = 7, least_count: int = 2) -> DataFrame:
    """Words of all texts with their number of occurrences: ``word, n``.

    Words are runs of letters with A to Z in lower case. Those shorter than
    ``least_length`` or rarer than ``least_count`` are left out. Null texts have none.
    """
    runs = F.regexp_extract_all("text", F.lit(f"({LETTERS}{{{least_length},}})"), F.lit(1))
    words = documents.select(F.explode(runs).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    lower = F.translate("word", string.ascii_uppercase, string.ascii_lowercase).alias("word")
    return counts.groupBy(lower).agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _by_length(words: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of words of equal length, with their symbols as a matrix of at most a million letters."""
    lengths = words.str.len().to_numpy(dtype=np.int64)
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        step = max(1, 1_000_000 // max(1, int(length)))
        for start in range(0, len(places), step):
            some = places[start:start + step]
            letters = np.frombuffer("".join(words.iloc[some]).encode("utf-32-le"), dtype=np.uint32)
            yield some, (letters % SYMBOLS).astype(np.uint64).reshape(len(some), int(length)) + np.uint64(1)


def _powers(count: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.cumprod(np.full(count, _BASE))]).astype(np.uint64)


def reduced_keys(symbols: np.ndarray) -> np.ndarray:
    """One number for each reduced word: the sum of its symbols times powers of a base, modulo 2^64."""
    return (symbols * _powers(symbols.shape[1])[:-1]).sum(axis=1, dtype=np.uint64)


def neighbour_keys(symbols: np.ndarray) -> np.ndarray:
    """Keys of each reduced word and of every word that is one insertion, deletion or replacement away from it."""
    rows, length = symbols.shape
    powers = _powers(length + 1)
    terms = symbols * powers[:length]
    before = np.hstack([np.zeros((rows, 1), np.uint64), np.cumsum(terms, axis=1, dtype=np.uint64)])
    after = before[:, -1:] - before
    every = np.arange(1, SYMBOLS + 1, dtype=np.uint64)
    replaced = (before[:, -1:] - terms)[:, :, None] + powers[:length, None] * every
    inserted = (before + after * _BASE)[:, :, None] + powers[:length + 1, None] * every
    back = np.uint64(pow(int(_BASE), -1, 1 << 64))
    deleted = before[:, :-1] + after[:, 1:] * back
    return np.hstack([replaced.reshape(rows, -1), inserted.reshape(rows, -1), deleted])


def _with_keys(words: DataFrame) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = np.zeros(len(batch), np.uint64)
            for places, symbols in _by_length(batch["word"]):
                keys[places] = reduced_keys(symbols)
            yield batch.assign(key=keys.view(np.int64))

    return words.mapInPandas(run, "word STRING, n LONG, key LONG")


def _key_map(words: DataFrame) -> np.ndarray:
    """A map with a set bit for every key in ``words``; its size does not depend on their number."""
    placed = words.select((F.pmod("key", F.lit(MAP_BITS)) + 1).alias("place"))
    parts = placed.groupBy(F.expr("bitmap_bucket_number(place)").alias("part")).agg(
        F.expr("bitmap_construct_agg(bitmap_bit_position(place))").alias("bits"))
    out = np.zeros(MAP_BITS // 8, np.uint8)
    for part, bits in parts.collect():
        start = (part - 1) * len(bits)
        out[start:start + len(bits)] = np.frombuffer(bits, np.uint8)
    return out


def _asked_keys(words: DataFrame, shared) -> DataFrame:
    """For every word the neighbouring keys that some word may have."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = shared.value
        for batch in batches:
            for places, symbols in _by_length(batch["word"]):
                step = max(1, 4_000_000 // (2 * SYMBOLS * symbols.shape[1] + 2 * SYMBOLS))
                for start in range(0, len(places), step):
                    keys = neighbour_keys(symbols[start:start + step])
                    slot = keys & np.uint64(MAP_BITS - 1)
                    row, column = np.nonzero(bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1)
                    some = places[start:start + step][row]
                    yield pd.DataFrame({"word": batch["word"].to_numpy()[some], "n": batch["n"].to_numpy()[some],
                                        "key": keys[row, column].view(np.int64)}).drop_duplicates(["word", "key"])

    return words.select("word", "n").mapInPandas(run, "word STRING, n LONG, key LONG")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that differ by exactly one inserted, deleted or replaced letter, in both directions.

    ``words`` has distinct ``word`` and ``n``; returns ``word, n, near, near_n``.
    """
    stored = cut(_with_keys(words))
    shared = stored.sparkSession.sparkContext.broadcast(_key_map(stored))
    near = stored.select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    return (_asked_keys(stored, shared).join(near, "key")
            .where(F.levenshtein("word", "near", 1) == 1).drop("key"))


def group_variants(words: DataFrame, times: float = 10) -> DataFrame:
    """The usual spelling of every word.

    ``words`` has ``word`` and its count ``n``; repeated words are added up, null ones
    left out. A word's ``form`` is its most frequent near word (ties: the first in
    code-point order) if that is at least ``times`` as frequent, else null.
    ``root`` follows forms to the last; a word without a form is its own root. Returns
    ``word, form, root, n, n_near, form_n``, one row per word.
    """
    words = cut(words.where("word is not null").groupBy("word").agg(F.sum("n").alias("n")))
    best = F.min(F.struct(-F.col("near_n"), "near"))["near"]
    found = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.max("near_n").alias("form_n"), best.alias("form"), F.first("n").alias("n"))
    usual = F.col("form_n") >= times * F.col("n")
    found = cut(found.select("word", "n_near", F.when(usual, F.col("form")).alias("form"), F.when(usual, F.col("form_n")).alias("form_n")))
    return (words.join(found, "word", "left").join(_roots(found), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"))


def _roots(found: DataFrame) -> DataFrame:
    """Last form of every word that has one. Each turn doubles the steps; counts grow at each, so there is an end."""
    links = cut(found.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = cut(links.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        links = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return links
