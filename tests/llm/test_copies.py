"""Exact deduplication against brute force, and the index with deletions."""

import random
from collections import defaultdict

from railpulse.llm import copies

SCHEMA = "doc_id long, text string, digest string, row int, kept int, part string"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x", 0, 0, None) for i, t in rows], SCHEMA)


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def test_groups_equal_brute_force(spark):
    choose = random.Random(2)
    rows = [(i, choose.choice(["A b", "a B", "É", "é", "", None, " a b", f"own {i}"])) for i in range(400)]
    rows += [(None, "a b"), (None, "only without id"), (2**60 + 1, "É"), (2**60, "É"), (7, rows[7][1]), (500, "long " * 100_000)]
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[lowered(text)].append(doc_id)
    want = []
    for ids in groups.values():
        best = max((i for i in ids if i is not None), default=None)
        want += [(i, best, len(ids)) for i in ids]
    got = copies.find_copies(frame(spark, rows)).collect()
    assert sorted(map(str, [(r.doc_id, r.keep_id, r.group_size) for r in got])) == sorted(map(str, want))
    kept = [r for r in got if r.kept]
    assert len(kept) == len(groups) and all(r.doc_id == r.keep_id for r in kept)
    left = copies.drop_copies(frame(spark, rows))
    assert left.columns == SCHEMA.replace(",", "").split()[::2]
    assert sorted(lowered(r.text) for r in left.collect()) == sorted(groups)


def test_withdrawn_texts_and_no_rows(spark):
    rows = [(1, "a"), (2, "A"), (3, "b"), (4, None)]
    withdrawn = spark.createDataFrame([("a",), ("a",), ("unknown",)], "text string")
    got = {r.doc_id: (r.keep_id, r.kept) for r in copies.find_copies(frame(spark, rows), withdrawn).collect()}
    assert got == {1: (None, False), 2: (None, False), 3: (3, True), 4: (4, True)}
    assert copies.drop_copies(frame(spark, rows), withdrawn).count() == 2
    assert copies.find_copies(frame(spark, [])).count() == 0


def test_filter_grows_and_forgets():
    choose = random.Random(5)
    texts = copies.LiveTexts(capacity=8)
    digests = [choose.randbytes(32) for _ in range(5000)]
    for number, digest in enumerate(digests * 2):
        texts.add(digest, (number,), 1)
    assert {d: (h, n) for d, h, n in texts} == {d: ((5000 + i,), 2) for i, d in enumerate(digests)}
    assert all(texts._key(d) in texts.filter for d in digests)
    for digest in digests[:4000]:
        texts.withdraw(digest)
    assert {d for d, _, _ in texts} == set(digests[4000:])
    assert all(texts._key(d) in texts.filter for d in digests[4000:])
    assert sum(texts._key(d) in texts.filter for d in digests[:4000]) < 20
