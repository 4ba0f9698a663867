"""Document operators against brute force, on rows that the tests make up."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from railpulse.llm import lines, mixing, private_data, quality, repeats, shards, simhash, toxicity

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, row int, size int"


def frame(spark, texts, sources=("a", "b", None)):
    """Documents with columns whose names clash with those the operators use."""
    return spark.createDataFrame([(i, t, sources[(i or 0) % len(sources)], 0, 0) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Odd texts: null, empty, copies, repeats, very long."""
    choose = random.Random(4)
    words = ["the", "of", "Train", "late", "x|y", "#", "ré", "\n", "\n", "stop."]
    out = [(i, " ".join(choose.choices(words, k=choose.randint(0, 90)))) for i in range(80)]
    return out + [(200, None), (201, ""), (202, out[3][1]), (None, out[3][1]), (203, "the " * 30_000), (204, " \n\t")]


def test_quality_figures(spark, texts):
    got = {r.doc_id: r for r in quality.assess(frame(spark, texts)).collect()}
    for doc_id, text in texts:
        words, r = WORDS.findall(text or ""), got[doc_id]
        kept = [x for x in (text or "").split("\n") if WORDS.search(x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(kept) - len(set(kept)), len(again))
        assert r.base_failed == (len(words) < 50 or 2 * len(again) > len(words))
        assert not (r.kept and r.base_failed)


def test_boilerplate_is_removed_and_depleted_documents_rejected(spark):
    own = lambda i, n: " ".join(f"w{i}x{k}" for k in range(n))
    bar = own("menu", 60)
    rows = [(i, f"{own(i, 80)}\n{bar}") for i in range(40)] + [(90, f"{bar}\n{own(90, 5)}")]
    rows += [(100 + i, own("copied", 70)) for i in range(60)]  # copies of one text are no boilerplate
    out = quality.clean(frame(spark, rows, ("a",)))
    kept = {r.doc_id: r.text for r in out.collect()}
    assert out.columns == ["doc_id", "text", "source", "row", "size"]
    assert set(kept) == set(range(40)) | set(range(100, 160))
    assert kept[0].endswith(bar) and kept[7] == own(7, 80)


def test_near_duplicates(spark, texts):
    def fingerprint(text):
        words = WORDS.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = Counter(xxhash.xxh64_intdigest(s, 42) for s in shingles)
        return sum(1 << b for b in range(64) if 2 * sum(n for h, n in hashes.items() if h >> b & 1) > len(shingles))

    rows = [r for r in texts if r[0] is not None]
    prints = {i: fingerprint(t) for i, t in rows}
    first = {i: i for i in prints}
    for _ in first:
        first = {i: min(first[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    got = simhash.near_duplicates(frame(spark, rows)).collect()
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in got} == {i: (prints[i], first[i]) for i in prints}
    kept = simhash.keep_first(frame(spark, rows))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(first.values()))


def test_one_row_of_each_near_duplicate_class_stays(spark):
    many = " ".join(f"w{i}" for i in range(200))
    rows = [(5, many), (5, many), (None, many), (9, many.replace(" ", "\n")), (None, "alone without id"), (None, "alone without id"),
            (7, None), (8, ""), (7, "another text " * 9), (7, "another text " * 9)]
    docs = spark.createDataFrame([(i, t, 0, 0, 0, "x") for i, t in rows],
                                 "doc_id long, text string, copy_id int, id int, key int, component string")
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns
    assert sorted(map(str, ((r.doc_id, r.text) for r in kept.collect()))) == sorted(map(str, [
        (5, many), (None, "alone without id"), (7, None), (7, "another text " * 9)]))
    assert simhash.keep_first(docs.limit(0)).count() == 0


def test_fingerprint_links_keep_components():
    random_bits = np.random.default_rng(3)
    centres = random_bits.integers(0, 1 << 63, 60, dtype=np.uint64)
    flips = np.uint64(1) << random_bits.integers(0, 64, (60, 12, 2), dtype=np.uint64)
    prints = np.unique(centres[:, None] ^ np.bitwise_or.reduce(flips, axis=2))
    a, b = np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 3)
    want, got = np.arange(len(prints)), np.arange(len(prints))
    simhash._join(want, a, b)
    x, y = simhash.link_groups(np.concatenate(list(simhash._block_keys(prints, 3))), np.tile(prints, 16), 3)
    simhash._join(got, np.searchsorted(prints, x), np.searchsorted(prints, y))
    assert np.array_equal(want, got)


@pytest.mark.parametrize("parts", [1, 5])
def test_repeated_passages(spark, monkeypatch, parts):
    choose = random.Random(6)
    passages = ["".join(choose.choices("abcdé \n", k=choose.randint(30, 160))) for _ in range(30)]
    rows = [(i, "".join(choose.choice(passages)[choose.choice([0, 0, 7]):choose.choice([49, 50, 90, 200])]
                        for _ in range(choose.randint(0, 5)))) for i in range(120)]
    rows += [(None, passages[0] * 2), (300, None), (301, "a" * 3000), (302, "b" + "a" * 2500), (303, "x" * 49),
             (304, "x" * 49), (305, rows[4][1]), (7, rows[7][1])]
    order = lambda i: 1 << 62 if i is None else i
    first: dict[bytes, int] = {}
    for i, text in rows:
        data = (text or "").encode()
        for s in range(len(data) - 49):
            first[data[s:s + 50]] = min(first.get(data[s:s + 50], 1 << 63), order(i))
    want = []
    for i, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for s in range(len(data) - 49):
            if first[data[s:s + 50]] < order(i):
                gone[s:s + 50] = b"\1" * 50
        want.append((order(i), sum(gone), len(re.findall(b"\1+", gone)), bytes(c for c, g in zip(data, gone) if not g)))
    monkeypatch.setattr(repeats, "parts_for", lambda *_: parts)
    got = repeats.remove_repeats(frame(spark, rows)).collect()
    assert sorted((order(r.doc_id), r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == sorted(want)


def test_suffixes_are_sorted_again_when_hashes_collide(monkeypatch):
    tried = []

    class Colliding(repeats.SuffixHashes):
        def __init__(self, data, length, seed=1):
            super().__init__(data, length, seed)
            tried.append(seed)
            if seed == 1:
                self.sums = np.zeros_like(self.sums)

    monkeypatch.setattr(repeats, "SuffixHashes", Colliding)
    gram = b"0123456789abcdef"
    pieces = [b"p" * 34 + gram, b"q" * 34 + gram]
    low = repeats.gram_hashes(np.frombuffer(pieces[0], dtype=np.uint8)).astype(np.uint32)[34]
    owners = repeats.earliest_owners(pieces, np.array([low, low]), np.array([5, 3]))
    assert [o.tolist() for o in owners] == [[5], [3]] and tried == [1, 2]


def test_only_passages_that_repeat_are_sorted(monkeypatch):
    """Many texts around one common gram must not all be compared with each other."""
    choose, gram, sizes, sort = random.Random(3), b"0123456789abcdef", [], repeats.sort_suffixes
    pieces = [bytes(choose.choices(range(97, 123), k=34)) + gram for _ in range(500)]
    pieces += [b"x" + pieces[7], b"y" + pieces[7]]
    low = repeats.gram_hashes(np.frombuffer(gram, dtype=np.uint8)).astype(np.uint32)[0]
    monkeypatch.setattr(repeats, "sort_suffixes", lambda *a: sizes.append(len(a[1])) or sort(*a))
    docs = np.arange(len(pieces))[::-1].copy()
    owners = repeats.earliest_owners(pieces, np.full(len(pieces), low), docs)
    want = [[d] for d in docs.tolist()]
    want[7], want[500], want[501] = [0], [1, 0], [0, 0]
    assert [o.tolist() for o in owners] == want and sizes == [3]


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_repeated_lines(spark):
    choose = random.Random(8)

    def edit(line):
        for _ in range(choose.choice([0, 0, 1, 2, 3, 5])):
            i = choose.randrange(len(line))
            line = line[:i] + choose.choice(["", "é", "ab"]) + line[i + choose.randint(0, 1):]
        return line

    base = ["".join(choose.choices("abcdefgh ", k=choose.randint(2, 60))) for _ in range(40)]
    rows = [(i, "\n".join(edit(choose.choice(base)) for _ in range(choose.randint(1, 4)))) for i in range(140)]
    rows += [(180, None), (181, ""), (None, base[0])]
    seen, want = [], {}
    for i, text in rows:
        want[i] = 0
        for line in (text or "").split("\n"):
            if line:
                want[i] += any(edit_distance(line, s) <= min(2, min(len(line), len(s)) // 15) for s in seen)
                seen.append(line)
    got = lines.repeated_lines(frame(spark, rows)).collect()
    assert {r.doc_id: r.n_repeats for r in got} == want
    kept = lines.remove_repeated_lines(frame(spark, rows))
    assert kept.count() == len(rows) and kept.columns == ["doc_id", "text", "source", "row", "size"]


def test_short_phrases_are_counted_and_stay_in_clean_documents(spark):
    choose = random.Random(11)
    line = lambda: "".join(choose.choices("abcdefghij ", k=70))
    phrase = "All rights reserved."
    rows = [(i, f"{line()}\n{phrase}\n\n{line()}") for i in range(3)] + [(3, f"{line()}\nAll rights reserved")]
    rows += [(4, f"{rows[0][1]}\n{rows[1][1]}\nnew")]
    counts = {r.doc_id: (r.n_repeats, r.n_links, r.n_removed) for r in lines.repeated_lines(frame(spark, rows)).collect()}
    assert counts == {0: (0, 1, 0), 1: (1, 1, 0), 2: (1, 1, 0), 3: (1, 1, 0), 4: (6, 2, 6)}
    kept = {r.doc_id: r.text for r in lines.remove_repeated_lines(frame(spark, rows)).collect()}
    assert kept == dict(rows) | {4: "\n\nnew"}


def test_only_copies_that_are_dropped_later_keep_repeated_lines(spark):
    choose = random.Random(10)
    line = lambda: " ".join("".join(choose.choices("abcdefghij", k=6)) for _ in range(8))
    first, second, own = ([line() for _ in range(n)] for n in (40, 40, 20))
    text = "\n".join
    rows = [(0, text(first)), (1, text(second)), (2, text(first)), (3, text([*first[:-1], first[-1] + "."])),
            (4, text(first[:20] + own + second[:20])), (None, text(second))]
    out = lines.remove_repeated_lines(frame(spark, rows))
    assert {r.doc_id: r.text for r in out.collect()} == dict(rows) | {4: text(own)}
    assert {r.doc_id: r.n_removed for r in lines.repeated_lines(frame(spark, rows)).collect()} == {
        0: 0, 1: 0, 2: 0, 3: 0, 4: 40, None: 0}
    kept = simhash.keep_first(out.where("doc_id is not null"))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 4]


def test_edit_distance_within_a_band():
    choose = random.Random(9)
    for _ in range(4000):
        a, b = ("".join(choose.choices("abé", k=choose.randint(0, 9))) for _ in range(2))
        for edits in (1, 2, 3):
            assert lines.within_edits(a, b, edits) == (edit_distance(a, b) <= edits)
            short, long = sorted((a, b), key=len)
            if edit_distance(a, b) <= edits < len(short):
                assert set(lines.index_keys(short, edits)) & set(lines.probe_keys(long, edits))


def test_mix_meets_targets(spark, texts):
    rows = texts + [(1000 + i, "word " * (i % 7 + 1)) for i in range(900)]
    got = mixing.mix(frame(spark, rows)).toPandas().merge(frame(spark, rows).select("doc_id", "source").toPandas())
    assert (got.taken <= 2 * got["size"]).all()
    sources = got.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "max"), taken=("taken", "sum"))
    assert abs(sources.target.sum() - 1.5 * sources["size"].sum()) < 1 and (sources.target <= 2 * sources["size"]).all()
    assert (abs(sources.taken - sources.target) <= 15_001).all()
    mixed = mixing.apply_mix(frame(spark, rows))
    assert mixed.columns == ["doc_id", "text", "source", "row", "size"] and mixed.count() > 900
    assert mixing.mix(frame(spark, [(1, None)])).first().taken == 0


def test_shards_are_even_and_keep_equal_texts_together(spark, texts):
    rows = texts + [(1000 + i, f"{i % 300} " * (i % 40)) for i in range(900)]
    rows = [(i, t) for i, t in rows if i != 203]
    got = shards.shard_documents(frame(spark, rows)).toPandas()
    assert len(got) == len(rows) and got.groupby(["size", "text_crc32"]).shard.nunique().max() == 1
    total = got.groupby("shard")["size"].sum()
    assert len(total) == 16 and total.max() - total.min() < 0.01 * total.mean()
    for _, shard in got.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    assert shards.shard_documents(frame(spark, [(1, "x")]).limit(0)).count() == 0


def test_personal_data(spark):
    # Invented identifiers, none of them real.
    rows = [(1, "mail a.b@c.example.org, call +1 (234) 555-0199; pay 4111 1111-1111 1111 from 10.0.0.255"),
            (2, "4111111111111112 300.1.1.1 +12 a@b 1.2.3.4.5.6.7.8"), (3, None), (4, "7" * 40_000 + "a@" * 9_000)]
    rows += [(10 + i, f"account holder u{i}@example.org") for i in range(4)] + [(20, "an account holder QX-993-1177 wrote")]
    got = {r.doc_id: r for r in private_data.find_private_data(frame(spark, rows)).collect()}
    found = lambda i, c: [(s.kind, s.start, s.end) for s in got[i][c]]
    assert found(1, "ruled") == [("email", 5, 22), ("phone", 29, 46), ("card", 52, 71), ("ip", 77, 87)]
    assert found(2, "ruled") == [("ip", 35, 42), ("ip", 43, 50)] and found(3, "spans") == found(4, "ruled") == []
    assert found(20, "ruled") == [] and found(20, "spans") == [("email", 18, 29)]


def _revealed(spark, rows):
    """The texts that are found by context, by document."""
    texts = dict(rows)
    return {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.spans if s not in r.ruled]
            for r in private_data.find_private_data(frame(spark, rows)).collect()}


def test_identifiers_in_lists_and_after_one_word(spark):
    # Invented identifiers, none of them real.
    many = [str(3456789 + 1111 * i) for i in range(30)]
    rows = [(i, f"our member no. u{i}@example.org") for i in range(4)] + [(10 + i, f"Holder v{i}@example.org") for i in range(4)]
    rows += [(20, "Member no. " + " ".join(many)), (21, "Holder 7654321 wrote"), (22, "the size 8765432 fits")]
    got = _revealed(spark, rows)
    assert got[20] == many and got[21] == ["7654321"] and got[22] == []


def test_identifiers_in_short_groups(spark):
    # Invented identifiers, none of them real.
    rows = [(i, f"the account holder u{i}@example.org") for i in range(6)]
    rows += [(20, "an account holder DE00 1234 5678 9012 3456 78, wrote"), (21, "an account holder QQ 12 34 56 C wrote"),
             (22, "an account holder K-417 wrote"), (23, "we saw K-417 in room 12 34")]
    got = _revealed(spark, rows)
    assert [got[i] for i in range(20, 24)] == [["DE00 1234 5678 9012 3456 78"], ["QQ 12 34 56 C"], ["K-417"], []]


def test_identifiers_at_the_end_of_a_long_chain(spark):
    # Invented identifiers, none of them real. Each context shares its identifiers with the next one only.
    rows = [(i, f"the step0 u{i}@example.org") for i in range(3)]
    for step in range(6):
        for i in range(3):
            rows += [(100 + 10 * step + i, f"the step{'abcdefg'[step]} 77{step}00{i}"),
                     (200 + 10 * step + i, f"the step{'abcdefg'[step + 1]} 77{step}00{i}")]
    rows += [(300 + i, f"the stepa v{i}@example.org") for i in range(3)]
    got = _revealed(spark, rows)
    assert all(got[i] for i, _ in rows if 100 <= i < 300)


def test_toxicity_learns_pairs(spark):
    """Neither word is toxic alone; together they are. Additive weights cannot tell."""
    choose = random.Random(12)
    rows = []
    for i in range(1600):
        chosen = [w for w in ("alphas", "bravos") if choose.random() < 0.5]
        rows.append((i, " ".join(choose.choices(["rain", "train", "delay"], k=6) + chosen), int(len(chosen) == 2)))
    documents = frame(spark, [(i, t) for i, t, _ in rows] + [(5000, None)])
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")
    model = toxicity.fit(documents, labels, labels.doc_id % 3 != 1)
    score = {r.doc_id: r.predicted for r in toxicity.score_documents(documents, model).collect()}
    held = [(score[i], y) for i, _, y in rows if i % 3 == 1]
    assert np.mean([a == b for a, b in held]) > 0.97 and score[5000] == 0
