"""Operators against plain versions of what they compute, and on empty tables."""

import random
import re

import pytest

from railpulse.llm import copies, lines, mixing, private_data, quality, repeats, shards, simhash

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def passes_luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in value.split(".")),
            "card": 14 <= len(digits) <= 19 and passes_luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]


def test_rules_equal_a_plain_search(spark):
    """Random strings of the characters that the patterns care about; none is anyone's data."""
    choose = random.Random(8)
    parts = ["@", ".", "-", " ", "+", "(", ")", "a", "é", "x.y@b.cd", "0", "7", "25", "256", "1.2.3.4", "4111 1111 1111 1111",
             "+49 30 1234567", "\n", "😀", "%"]
    texts = {i: "".join(choose.choices(parts, k=choose.randint(1, 40))) for i in range(1500)}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    seen = set()
    for row in private_data.find_private_data(df).select("doc_id", "ruled").collect():
        want = sorted((m.start(), n, k, m.end()) for n, (k, p) in enumerate(PATTERNS.items(), 1)
                      for m in re.finditer(p, texts[row.doc_id]) if valid(k, m.group()))
        assert [tuple(s) for s in row.ruled] == want, texts[row.doc_id]
        seen |= {s[2] for s in want}
    assert seen == set(PATTERNS)


def test_mix_equals_shares_worked_out_one_by_one(spark):
    """Targets are exact, and a source misses its own by half a document at most."""
    choose = random.Random(2)
    sources = ["A", "b", "é", "c", None]
    rows = [(i, choose.choices(sources, [1, 60, 5, 30, 8])[0], "w " * choose.randint(0, 40)) for i in range(2500)]
    size, taken, target = {s: 0 for s in sources}, {s: 0 for s in sources}, {}
    for _, source, text in rows:
        size[source] += len(text.split())
    weight = dict(zip(["A", "b", "c", "é", None], [5, 2, 1, 5, 2]))
    left, open_sources = 1.5 * sum(size.values()), set(sources)
    while open_sources:
        share = {s: left * weight[s] / sum(weight[o] for o in open_sources) for s in open_sources}
        full = {s for s in open_sources if share[s] > 2 * size[s]}
        target |= {s: 2 * size[s] for s in full} if full else share
        left -= sum(2 * size[s] for s in full)
        open_sources = open_sources - full if full else set()
    df = spark.createDataFrame(rows, "doc_id long, source string, text string")
    source_of = {i: s for i, s, _ in rows}
    for row in mixing.mix(df).collect():
        source = source_of[row.doc_id]
        assert row.source_size == size[source] and row.target == pytest.approx(target[source])
        taken[source] += row.taken
    assert all(abs(taken[s] - target[s]) <= 20.5 for s in sources)


@pytest.mark.parametrize("operator", [
    quality.assess, quality.clean, lines.repeated_lines, lines.remove_repeated_lines, simhash.near_duplicates,
    simhash.keep_first, repeats.remove_repeats, mixing.mix, mixing.apply_mix, shards.shard_documents,
    private_data.find_private_data, copies.find_copies, copies.drop_copies])
def test_empty_table(spark, operator):
    none = spark.createDataFrame([], "doc_id long, source string, text string, row int, n long")
    assert operator(none).count() == 0
