"""Spelling variants against brute force on made-up words."""

import random
from collections import Counter

import numpy as np

from railpulse.llm import spelling


def edits(word, letters):
    """All strings one edit from a word, itself left out."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    out = {a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters}
    return (out | {a + c + b for a, b in cuts for c in letters}) - {word}


def test_forms_and_roots_equal_brute_force(spark):
    choose = random.Random(6)
    letters = "abéq"
    counts = Counter()
    for _ in range(1500):
        counts["".join(choose.choices(letters, k=choose.randint(1, 7)))] += int(10 ** choose.uniform(0, 4))
    counts |= {"z" * 5000: 50, "z" * 4999: 3, "z" * 4998 + "y": 2}
    near = {w: [x for x in edits(w, letters + "yz") if x in counts] for w in counts}
    best = {w: min(near[w], key=lambda x: (-counts[x], x), default=None) for w in counts}
    form = {w: b if b is not None and counts[b] >= 10 * counts[w] else None for w, b in best.items()}

    def root(word):
        return word if form[word] is None else root(form[word])

    words = spark.createDataFrame([*counts.items(), (None, 5)], "word string, n long")
    got = {r.word: tuple(r)[1:] for r in spelling.group_variants(words).collect()}
    assert got == {w: (form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}
    assert sum(form[w] is not None and form[form[w]] is not None for w in counts) > 10  # chains of forms


def test_vocabulary(spark):
    rows = [(1, "Straßen straßen-STRASSEN, fünf"), (2, None), (3, ""), (4, "xstrassen strassen strasse" * 2), (4, "strassen")]
    got = spelling.vocabulary(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.word: r.n for r in got.collect()} == {"straßen": 2, "strassen": 4}
    assert spelling.group_variants(spelling.vocabulary(spark.createDataFrame([], "text string"))).count() == 0


def test_reduced_neighbours_are_complete():
    word = np.array([[3, 1, 1, 8]], np.uint64)
    found = set(spelling.neighbour_keys(word)[0])
    texts = {tuple(map(ord, e)) for e in edits("\x03\x01\x01\x08", "".join(map(chr, range(1, 9))))} | {(3, 1, 1, 8)}
    assert found == {spelling.reduced_keys(np.array([t], np.uint64))[0] for t in texts}
