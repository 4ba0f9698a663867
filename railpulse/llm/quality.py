"""Quality rules for documents, in DataFrame functions only.

Each document is measured by itself (words, symbols, repeated lines, repeated
three-word windows). Then lines are compared across documents: a line found in
many different documents of one host is boilerplate and is removed, and a
document with too little left is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railpulse.llm.text import WORD, cut, join_facts

# A line is common when it is in more of its host's different texts than this times their
# square root: in 7 of 10, 21 of 100, 201 of 10,000, 2,001 of a million.
COMMON_ROOTS = 2
LEAST_WORDS = 50
# A document is depleted when boilerplate made up more than this share of it and too few words remain.
DEPLETED_SHARE = 0.5


def _line_key(line: Column) -> Column:
    """Hash of a line without its case and spacing."""
    return F.xxhash64(F.lower(F.array_join(F.regexp_extract_all(line, F.lit(WORD), F.lit(0)), " ")))


def measure(documents: DataFrame, *columns: str) -> DataFrame:
    """The given columns, with each text's own figures and the hashes of its lines.

    ``n_repeat_words`` counts the words covered by three-word windows that occur
    twice or more in the text. Windows are compared by 64-bit hash. Positions are
    sorted by hash, so the work stays in proportion to the text's length (times
    its logarithm) also where everything repeats.
    """
    text = F.coalesce("text", F.lit(""))
    df = documents.select(*columns, text.alias("t"), F.split(text, "\n").alias("all_lines"),
                          F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"))
    df = df.withColumn("lines", F.filter("all_lines", lambda x: x.rlike(WORD)))
    windows = F.expr("""transform(if(size(words) < 3, array(), sequence(0, size(words) - 3)),
                        i -> xxhash64(words[i], words[i + 1], words[i + 2]))""")
    df = df.select(
        *columns, F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("t", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("lines", lambda x: F.struct(_line_key(x).alias("key"), F.regexp_count(x, F.lit(WORD)).alias("words")))
        .alias("line_words"), F.xxhash64("t").alias("text_key"), windows.alias("windows"))
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    df = df.withColumn("placed", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed)).drop("windows")
    covered = F.expr("""size(array_distinct(flatten(transform(
        filter(placed, (x, k) -> x.h = get(placed, k - 1).h or x.h = get(placed, k + 1).h),
        x -> array(x.i, x.i + 1, x.i + 2)))))""")
    return (df.withColumn("n_repeat_words", F.when(F.col("placed").isNull(), 0).otherwise(covered).cast("long"))
            .drop("placed"))


def common_lines(lines: DataFrame) -> DataFrame:
    """Lines above the limits, from ``host, key, text_key, doc_id`` (one row per document and line).

    Copies of one text count once, so that a text copied often is not taken for
    boilerplate. Returns ``host, key, first_doc``: the first document that holds
    a common line keeps it, so no line is lost altogether.
    """
    texts = lines.groupBy("host", "key", "text_key").agg(F.min("doc_id").alias("first_doc"))
    found = (texts.groupBy("host", "key").agg(F.count(F.lit(1)).alias("n"), F.min("first_doc").alias("first_doc"))
             .where(F.col("n") > COMMON_ROOTS))  # the limit of the smallest host; fewer rows to join
    hosts = (lines.select("host", "text_key").distinct().groupBy(F.col("host").alias("of"))
             .agg(F.count(F.lit(1)).alias("host_texts")))
    return (found.join(hosts, F.col("host").eqNullSafe(F.col("of")))
            .where(F.col("n") > COMMON_ROOTS * F.sqrt("host_texts")).select("host", "key", "first_doc"))


def _judge(documents: DataFrame) -> DataFrame:
    """``measure`` with verdicts and the keys of the lines to remove, on rows that are written once."""
    measured = cut(measure(documents, "doc_id", "source").withColumn("row", F.monotonically_increasing_id()))
    lines = measured.select("row", F.col("source").alias("host"), "doc_id", "text_key",
                            F.explode(F.array_distinct("line_words")).alias("line"))
    lines = lines.select("row", "host", "doc_id", "text_key", "line.key", "line.words")
    common = common_lines(lines).select(F.col("host").alias("h"), F.col("key").alias("k"), "first_doc")
    hits = lines.join(common, (F.col("key") == F.col("k")) & F.col("host").eqNullSafe(F.col("h"))
                      & ~F.col("doc_id").eqNullSafe(F.col("first_doc")))
    removed = hits.groupBy("row").agg(F.collect_set("key").alias("common"))
    df = measured.join(removed, "row", "left")
    left = F.expr("""aggregate(line_words, 0L, (n, x) ->
        n + if(common is not null and array_contains(common, x.key), 0, x.words))""")
    df = df.withColumn("n_words_left", F.when(F.col("common").isNull(), F.col("n_words")).otherwise(left))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    depleted = ((F.col("n_words_left") < LEAST_WORDS)
                & (F.col("n_words_left") < (1 - DEPLETED_SHARE) * F.col("n_words")))
    return df.withColumn("base_failed", failed).withColumn("kept", ~failed & ~depleted)


def assess(documents: DataFrame) -> DataFrame:
    """One row per document with its figures and whether the rules keep it.

    Needs ``doc_id``, ``source`` (the host) and ``text``. A null text has no
    words and fails; null hosts form one host; repeated rows are judged alike.
    """
    return _judge(documents).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_words_left")


def clean(documents: DataFrame) -> DataFrame:
    """The documents that the rules keep, without their common lines; columns unchanged.

    Null and empty texts fail the rules and go. Repeated rows all stay or all go,
    and so do rows with equal texts but for the first, which keeps its common
    lines. Null ids and null hosts are values like any other.
    """
    facts = (_judge(documents).where("kept").groupBy("doc_id", "text_key", F.col("source").alias("host"))
             .agg(F.first("common").alias("common")))
    kept = join_facts(documents, facts).where(F.col("whole.source").eqNullSafe(F.col("host")))
    lines = F.filter(F.split("whole.text", "\n"), lambda x: ~F.array_contains("common", _line_key(x)))
    text = F.when(F.col("common").isNull(), F.col("whole.text")).otherwise(F.array_join(lines, "\n"))
    return kept.select(*[text.alias(c) if c == "text" else F.col("whole")[c].alias(c) for c in documents.columns])
