"""Byte-pair encoding against an independent encoder with the same ranks."""

import os
import random

import pytest
import tiktoken

from railpulse.llm.byte_pairs import SPLIT_PATTERN, Encoder, PrefixTable, Vocabulary, encode_documents
from railpulse.llm.queries import rank_file


@pytest.fixture(scope="module")
def vocabulary():
    with open(rank_file(), "rb") as f:
        return Vocabulary.parse(f.read())


def test_encodes_like_the_reference_library_and_decodes_back(vocabulary):
    other = tiktoken.Encoding("same", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    encoder, choose = Encoder(vocabulary), random.Random(1)
    parts = ["a", "the", " ", "  ", "\n", "\t", "é", "12", "'s", "--", " ", "\x1c", "ing", "😀", "中", "<|endoftext|>"]
    texts = ["".join(choose.choices(parts, k=choose.randint(0, 40))) for _ in range(3000)] + ["-" * 20_000, "ab" * 9_000]
    for text in texts:
        ids = encoder.encode(text)
        assert ids == other.encode_ordinary(text)
        assert encoder.decode(ids) == text.encode()


def test_append_and_edit_give_the_encoding_of_the_new_bytes(vocabulary):
    choose = random.Random(2)
    for _ in range(200):
        data = bytes(choose.choices(b"abcdething- ", k=choose.randint(1, 300)))
        table, start = PrefixTable(vocabulary, data[:40]), choose.randrange(len(data))
        table.append(data[40:])
        stop, new = min(len(data), start + choose.randint(0, 5)), bytes(choose.choices(b"xyzthe", k=choose.randint(0, 6)))
        again = table.replace(start, stop, new)
        edited = data[:start] + new + data[stop:]
        assert table.data == edited and table.ids() == PrefixTable(vocabulary, edited).ids()
        assert again <= len(edited) - start


def test_documents_with_nulls_repeats_and_other_columns(spark):
    rows = [(1, "Hello there", 5), (1, "Hello there", 5), (None, None, 5), (3, "", 5)]
    df = encode_documents(spark.createDataFrame(rows, "doc_id long, text string, ids int"), rank_file())
    out = sorted((r.doc_id or 0, len(r.ids), bytes(r.decoded)) for r in df.collect())
    assert [x[2] for x in out] == [b"", b"Hello there", b"Hello there", b""] and out[1][1] > 0 == out[0][1]
    assert encode_documents(spark.createDataFrame([], "doc_id long, text string"), rank_file()).count() == 0
