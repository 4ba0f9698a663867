"""Byte-level BPE encoding by a dynamic program over byte prefixes.

For every prefix of a byte string exactly one token can end its encoding. A
``PrefixTable`` stores that last token per prefix. The encoding is read off by
walking back from the end, bytes can be appended without touching what is
stored, and after an edit only the prefixes near it are computed again.

A table is kept per match of the split pattern, since tokens never cross
matches. ``encode_documents`` runs on the executors, one Arrow batch at a time.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A single space between two visible characters always starts a new match of the
# split pattern, so a text can be cut there and its parts encoded on their own.
_WHITE = r"\t-\r \x85\xa0  -     　"
_SPACE_NEXT_TO_WHITE = re.compile(f"[{_WHITE}] | [{_WHITE}]|^ | $")
_SAFE_CUT = re.compile(f"(?<=[^{_WHITE}]) (?=[^{_WHITE}])")

# Encoded words kept per Python worker; the store is emptied when it is full.
WORD_CACHE = 600_000
PAIR_CACHE = 500_000
ROWS_AT_ONCE = 500

ENCODED = "doc_id BIGINT, ids ARRAY<INT>, decoded BINARY"


class Neighbours(dict):
    """Answers of ``Vocabulary.can_follow`` by pair of tokens, worked out when first asked for."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= PAIR_CACHE:
            self.clear()
        held = self[pair] = self.vocabulary.can_follow(*pair)
        return held


class Vocabulary:
    """Token bytes and ranks, and the rule for which tokens can be neighbours."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.longest = max(map(len, ranks), default=1)
        self._parts: dict[int, tuple[int, int] | None] = {}
        self.neighbours = Neighbours(self)
        # Tokens that merging builds; others are only emitted for a whole match.
        self.built = {t: i for t, i in ranks.items() if len(t) == 1 or self.parts(i) is not None}

    @classmethod
    def parse(cls, lines: bytes) -> Vocabulary:
        """Read a rank file: one base64 token and its rank per line."""
        pairs = (line.split() for line in lines.splitlines() if line.strip())
        return cls({base64.b64decode(token): int(rank) for token, rank in pairs})

    def parts(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge made ``token``; None for a single byte."""
        if token not in self._parts:
            piece = [bytes([b]) for b in self.tokens[token]]
            while len(piece) > 2:
                merges = [(self.ranks.get(a + b, token), i) for i, (a, b) in enumerate(zip(piece, piece[1:]))]
                rank, i = min(merges)
                if rank >= token:
                    break
                piece[i:i + 2] = [piece[i] + piece[i + 1]]
            self._parts[token] = (self.ranks[piece[0]], self.ranks[piece[1]]) if len(piece) == 2 else None
        return self._parts[token]

    def can_follow(self, left: int, right: int) -> bool:
        """Whether encoding the joined bytes of two tokens gives these two tokens again.

        The merges that built both tokens are undone from the last one. The
        border between them holds if, at every moment, merging across it would
        have had to wait for the next merge on either side.
        """
        ranks, tokens = self.ranks, self.tokens
        never = len(ranks) + 1
        left_next, right_next = never, never  # ranks of the merges that consume each side's edge
        while True:
            across = ranks.get(tokens[left] + tokens[right], never)
            # Of equal ranks the leftmost merges first, so a tie goes against the right side only.
            if across < left_next and across <= right_next and across != never:
                return False
            left_parts, right_parts = self.parts(left), self.parts(right)
            if left_parts is None and right_parts is None:
                return True
            if right_parts is None or (left_parts is not None and left > right):
                left_next, left = left, left_parts[1]
            else:
                right_next, right = right, right_parts[0]


class PrefixTable:
    """The last token of every prefix of a byte string, worked out when first needed.

    Reading the encoding needs only prefixes at which some candidate token begins.
    """

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary = vocabulary
        self.data = b""
        self.last: list[int | None] = []
        self.append(data)

    def append(self, data: bytes) -> None:
        """Add bytes at the end; what is stored for earlier prefixes stays right."""
        self.data += data
        self.last += [None] * len(data)

    def replace(self, start: int, stop: int, data: bytes) -> int:
        """Replace bytes ``start`` to ``stop``; returns how many prefixes were computed again.

        A prefix depends on those at most one token length before it. Once that
        many in a row come out as they were, all later ones hold too.
        """
        for end in range(1, len(self.data) + 1):
            self._last_token(end)
        kept = self.last[stop:]
        self.data = self.data[:start] + data + self.data[stop:]
        del self.last[start:]
        edited_to, same, longest = start + len(data), 0, self.vocabulary.longest
        for end in range(start + 1, len(self.data) + 1):
            self.last.append(None)
            token = self._last_token(end)
            same = same + 1 if end > edited_to and kept[end - edited_to - 1] == token else 0
            if same >= longest:
                self.last.extend(kept[end - edited_to:])
                return end - start
        return len(self.data) - start

    def _last_token(self, wanted: int) -> int:
        """Last token of the prefix of ``wanted`` bytes: the longest that may follow the prefix before it."""
        data, last, built = self.data, self.last, self.vocabulary.built
        holds, longest = self.vocabulary.neighbours, self.vocabulary.longest
        # Prefixes to work out, the shortest on top, each with the place where its search goes on.
        waiting = [(wanted, max(0, wanted - longest))] if last[wanted - 1] is None else []
        while waiting:
            end, begin = waiting.pop()
            while begin < end:
                piece = data[begin:end]
                if piece in built:
                    token = built[piece]
                    before = last[begin - 1] if begin else None
                    if begin and before is None:
                        waiting += [(end, begin), (begin, max(0, begin - longest))]
                        break
                    if begin == 0 or holds[before, token]:
                        last[end - 1] = token
                        break
                begin += 1
            else:
                raise ValueError(f"no token ends at byte {end}: the vocabulary lacks single bytes")
        return last[wanted - 1]

    def ids(self) -> list[int]:
        """The encoding of the whole string."""
        out, end = [], len(self.data)
        while end:
            out.append(self._last_token(end) if self.last[end - 1] is None else self.last[end - 1])
            end -= len(self.vocabulary.tokens[out[-1]])
        return out[::-1]


class Encoder:
    """Encode and decode texts, remembering the ids of words seen before."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.matches = regex.compile(SPLIT_PATTERN).findall
        self.words: dict[str, tuple[int, ...]] = {}
        self.pieces: dict[str, tuple[int, ...]] = {}

    def encode_match(self, match: str) -> tuple[int, ...]:
        """Ids of one match of the split pattern. A match that is a token stays whole."""
        data = match.encode("utf-8", "replace")
        whole = self.vocabulary.ranks.get(data)
        return (whole,) if whole is not None else tuple(PrefixTable(self.vocabulary, data).ids())

    def _encode_word(self, word: str) -> tuple[int, ...]:
        # A run of letters, with or without its space, is one match of the pattern.
        if word[1:].isalpha() and (word[0] == " " or word[0].isalpha()):
            return self.encode_match(word)
        ids: list[int] = []
        for match in self.matches(word):
            known = self.pieces.get(match)
            if known is None:
                known = self.encode_match(match)
                if len(match) <= 64:
                    self.pieces[match] = known
            ids.extend(known)
        return tuple(ids)

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text, special tokens not recognized."""
        if not text:
            return []
        cut = _SAFE_CUT.split(text) if _SPACE_NEXT_TO_WHITE.search(text) else text.split(" ")
        if len(self.words) > WORD_CACHE:
            self.words.clear()
        if len(self.pieces) > WORD_CACHE:
            self.pieces.clear()
        words, out = self.words, [self._encode_word(cut[0])]
        for word in cut[1:]:
            ids = words.get(word)
            if ids is None:
                ids = self._encode_word(" " + word)
                if len(word) <= 64:
                    words[word] = ids
            out.append(ids)
        return list(chain.from_iterable(out))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.vocabulary.tokens.__getitem__, ids))


_encoders: dict[str, Encoder] = {}


def _worker_encoder(rank_lines: bytes) -> Encoder:
    """One encoder per Python worker and vocabulary, so that later tasks find known words."""
    key = hashlib.sha256(rank_lines).hexdigest()
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(Vocabulary.parse(rank_lines))
    return _encoders[key]


def read_ranks(spark: SparkSession, path: str) -> bytes:
    """The bytes of a rank file, from a local path or any store that Spark reads."""
    if "://" not in path:
        with open(path, "rb") as f:
            return f.read()
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def encode_documents(documents: DataFrame, rank_file: str) -> DataFrame:
    """Encode each whole text and decode the ids again: ``doc_id, ids, decoded``.

    ``documents`` needs ``doc_id`` and ``text``; other columns are not read. A
    null text counts as empty: no ids and no bytes. Every row gives one row,
    repeated or null ids included. Special tokens are not recognized.
    """
    spark = documents.sparkSession
    ranks = spark.sparkContext.broadcast(read_ranks(spark, rank_file))  # about 1 MB, fixed by the vocabulary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _worker_encoder(ranks.value)
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                encoded = [np.array(encoder.encode(t.as_py() or ""), dtype=np.int32) for t in part.column("text")]
                ends = np.cumsum([0] + [len(ids) for ids in encoded], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(encoded))),
                     pa.array([encoder.decode(ids.tolist()) for ids in encoded], type=pa.binary())],
                    names=["doc_id", "ids", "decoded"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ENCODED)
