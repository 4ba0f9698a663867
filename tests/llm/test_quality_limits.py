"""Which lines count as common on small and on large hosts."""

from railpulse.llm.quality import clean, common_lines


def test_limit_grows_more_slowly_than_the_host(spark):
    """Lines as (host, line, text, document): on each host one line is just common and one just not."""
    rows = []
    for host, texts, limit in (("small", 10, 6), ("large", 2500, 100), (None, 100, 20)):
        rows += [(host, 0, i, i) for i in range(texts)]  # a line of every text
        rows += [(host, 1, i, i) for i in range(limit + 1)]
        rows += [(host, 2, i, i) for i in range(limit)]
        rows += [(host, 2, 0, 10_000 + i) for i in range(50)]  # copies of one text count once
        rows += [(host, 10 + i, i, i) for i in range(texts)]
    df = spark.createDataFrame(rows, "host string, key long, text_key long, doc_id long")
    got = {(r.host, r.key, r.first_doc) for r in common_lines(df).collect()}
    assert got == {(host, key, 0) for host in ("small", "large", None) for key in (0, 1)}


def test_small_host_loses_its_footer(spark):
    """The first document keeps a common line, null and repeated rows do no harm, further columns stay."""
    body = lambda i: " ".join(f"w{i}x{j}" for j in range(60))
    rows = [(i, "tiny", f"{body(i)}\nAll rights reserved", i * 10) for i in range(8)]
    rows += [rows[3], (None, "tiny", body(99), 1), (50, "tiny", None, 2), (51, None, "", 3)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string, common long")
    got = clean(df)
    assert got.columns == df.columns
    kept = sorted(got.collect(), key=lambda r: (r.doc_id is None, r.doc_id))
    assert [r.doc_id for r in kept] == [0, 1, 2, 3, 3, 4, 5, 6, 7, None]
    assert [r.text.endswith("reserved") for r in kept] == [True] + [False] * 9
    assert kept[1].text == body(1) and kept[1].common == 10
    assert clean(df.limit(0)).count() == 0
