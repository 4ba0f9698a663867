"""Find personal data by rules and by the contexts in which it stands.

Rules find e-mail addresses, IP addresses, card and phone numbers. These seeds
tell which words stand before an identifier. Contexts and identifiers form a
graph that is scored in turns: a context is trusted by the share of known
identifiers after it, and what follows a trusted context becomes known. That
finds identifiers for which there is no rule. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railpulse.llm.text import cut

# The rules. Lookbehinds and possessive repeats keep the search linear on long runs of one
# kind of character; they do not change what matches. A card's chain of digits is matched
# whole or not at all.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
# What may be an identifier without a rule: short groups with digits, joined by single spaces, also
# pairs of digits between letters; or else any word with a digit.
_GROUP = "(?=[A-Za-z]{0,3}[0-9])[A-Za-z0-9]{1,4}+"
CANDIDATE = (rf"(?<![^\x20\x09-\x0D])(?:(?:[A-Z]{{2}}(?: [0-9]{{2}}){{3}} [A-Z]|{_GROUP}(?: {_GROUP}){{1,15}}+)"
             r"(?=[.,;:!?)]{0,3}(?:[\x20\x09-\x0D]|$))|[^\x20\x09-\x0D0-9]*+[0-9][^\x20\x09-\x0D]*+)")
# A candidate with fewer digits says little by itself: it is known only in the context where it was found.
TELLING_DIGITS = 5

KINDS = ("email", "ip", "card", "phone")
_BYTE = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

SPANS = "array<struct<start:bigint,rank:bigint,kind:string,end:bigint>>"

LEAST_KNOWN = 3
TRUSTED = 0.5
CONTEXT = r"([^\x20\x09-\x0D]+[\x20\x09-\x0D]+[^\x20\x09-\x0D]+)[\x20\x09-\x0D]*$"
CONTEXT_REACH = 80
# So many matches fill the reach, as each has a character at least and another before it.
REACH_MATCHES = CONTEXT_REACH // 2
# What stands between the items of a list.
LIST_GAP = r"^[\x20\x09-\x0D,;/|&]*$"


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def value(c: Column, i: Column) -> Column:
        doubled = c.cast("int") * (1 + i % 2)
        return doubled - F.when(doubled > 9, 9).otherwise(0)

    values = F.transform(F.split(F.reverse(digits), ""), value)
    return F.aggregate(values, F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (F.when(kind == "ip", value.rlike(rf"^{_BYTE}\.{_BYTE}\.{_BYTE}\.{_BYTE}$"))
            .when(kind == "card", _luhn(digits))
            .when(kind == "phone", F.length(digits).between(10, 15)).otherwise(True))


def find_matches(documents: DataFrame) -> DataFrame:
    """``row, doc_id, found``: each text's matches with the length and the end of the text before them.

    Splitting a text at a pattern gives the gaps between its matches, from which
    positions follow.
    """
    hints = {"email": F.col("t").contains("@"), "ip": F.col("t").rlike("[0-9]"), "card": F.col("t").rlike("[0-9]{2}|[0-9][ -][0-9]"),
             "phone": F.col("t").contains("+"), "other": F.col("t").rlike("[0-9]")}
    patterns = dict(zip((*KINDS, "other"), (EMAIL, IP, CARD, PHONE, CANDIDATE)))
    df = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("t"))
    df = df.select("doc_id", "t", *[F.when(hints[k], F.regexp_extract_all("t", F.lit(p), F.lit(0))).alias(k)
                                    for k, p in patterns.items()])
    df = df.select("doc_id", *patterns, *[F.when(F.size(k) > 0, F.split("t", p, -1)).alias(f"{k}_gaps")
                                          for k, p in patterns.items()])
    found = [F.expr(f"""coalesce(transform({k}, (m, i) -> struct('{k}' as kind, i as i, m as value,
                 char_length({k}_gaps[i]) as gap, right({k}_gaps[i], {CONTEXT_REACH}) as before)), array())""")
             for k in patterns]
    return df.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.concat(*found).alias("found"))


def place_matches(matches: DataFrame) -> DataFrame:
    """One row per valid match with its position; candidates that touch a rule's match are left out.

    ``context`` holds the two words before a match. A match before it counts as
    the word ``#`` and the start of the text as ``^``. Items of a list share the
    context of the first, for which alone ``leads`` holds.
    """
    each = matches.select("row", F.inline("found"))
    upto = Window.partitionBy("row", "kind").orderBy("i")
    end = F.sum(F.col("gap") + F.char_length("value")).over(upto)
    earlier = F.collect_list(F.concat("before", "value")).over(upto.rowsBetween(-REACH_MATCHES, -1))
    before = F.right(F.concat(F.array_join(earlier, ""), "before"), F.lit(CONTEXT_REACH))
    each = (each.withColumn("end", end).withColumn("before", before).withColumn("start", F.col("end") - F.char_length("value"))
            .where(_valid(F.col("kind"), F.col("value"))))
    ruled = F.col("kind") != "other"
    ordered = Window.partitionBy("row").orderBy("start")
    before = F.max(F.when(ruled, F.col("end"))).over(ordered.rangeBetween(Window.unboundedPreceding, 0))
    after = F.min(F.when(ruled, F.col("start"))).over(ordered.rangeBetween(0, Window.unboundedFollowing))
    free = (F.coalesce("last_end", F.lit(0)) <= F.col("start")) & (F.coalesce("next_start", F.col("end")) >= F.col("end"))
    each = each.withColumn("last_end", before).withColumn("next_start", after).where(ruled | free)
    sooner = ordered.rangeBetween(Window.unboundedPreceding, -1)
    gap = F.col("start") - F.col("previous")
    between = F.when(gap > 0, F.right("before", gap.cast("int"))).otherwise("")
    lead = (F.when(F.col("previous").isNull() & (F.col("start") <= CONTEXT_REACH), F.concat(F.lit("^ "), "before"))
            .when(gap <= CONTEXT_REACH, F.concat(F.lit("#"), between)).otherwise(F.col("before")))
    listed = F.coalesce((gap <= CONTEXT_REACH) & between.rlike(LIST_GAP), F.lit(False))
    telling = ruled | (F.regexp_count("value", F.lit("[0-9]")) >= TELLING_DIGITS)
    own = F.when(~listed, F.lower(F.regexp_extract(lead, CONTEXT, 1)))
    return (each.withColumn("previous", F.max("end").over(sooner)).withColumn("own", own)
            .withColumn("context", F.coalesce("own", F.last("own", ignorenulls=True).over(sooner), F.lit("")))
            .select("row", "kind", "start", "end", F.when(telling, F.lower("value")).otherwise(
                        F.concat_ws("\n", F.lower("value"), "context")).alias("value"), "context",
                    F.col("own").isNotNull().alias("leads")))


def discover(spans: DataFrame) -> DataFrame:
    """Known identifiers and those that stand in trusted contexts, as ``value, kind``.

    A context counts when at least ``LEAST_KNOWN`` different known identifiers
    follow it and they are at least ``TRUSTED`` of all that follow. What it
    brings is of the kind that follows it most. Further items of a list are
    found with the first, but do not count, so that a long list decides nothing.
    """
    edges = cut(spans.where("context != ''").groupBy("context", "value").agg(
        F.min(F.when(F.col("kind") != "other", F.col("kind"))).alias("seed"), F.max("leads").alias("leads")))
    known = edges.where("seed is not null").groupBy("value").agg(F.min("seed").alias("kind"))
    while True:  # ends, as every turn but the last adds values to the known ones
        kinds = edges.where("leads").join(known, "value", "left").groupBy("context", "kind").agg(F.count(F.lit(1)).alias("n"))
        known_n = F.sum(F.when(F.col("kind").isNotNull(), F.col("n")))
        trusted = (kinds.groupBy("context")
                   .agg(known_n.alias("known_n"), F.sum("n").alias("n"),
                        F.max(F.when(F.col("kind").isNotNull(), F.struct("n", "kind")))["kind"].alias("kind"))
                   .where((F.col("known_n") >= LEAST_KNOWN) & (F.col("known_n") >= TRUSTED * F.col("n"))))
        new = cut(edges.where("seed is null").join(trusted.select("context", "kind"), "context")
                  .groupBy("value").agg(F.min("kind").alias("kind")).join(known, "value", "left_anti"))
        if new.isEmpty():
            return known
        known = cut(known.unionByName(new))


def find_private_data(documents: DataFrame) -> DataFrame:
    """Personal data of every document: ``doc_id, ruled, spans``.

    Needs ``doc_id`` and ``text``. ``ruled`` holds what the rules find, ``spans``
    also what contexts reveal. Both are arrays of ``start, rank, kind, end`` in
    code points, end exclusive, by start and then kind (``rank`` is its place in
    ``KINDS``). A null or empty text has none. Every row gives one row.
    """
    matches = cut(find_matches(documents))
    spans = cut(place_matches(matches))
    found = discover(spans).select("value", F.col("kind").alias("found_kind"))
    named = spans.where("kind != 'other'").select("row", "kind", "start", "end", F.lit(True).alias("by_rule")).unionByName(
        spans.where("kind = 'other'").join(found, "value")
        .select("row", F.col("found_kind").alias("kind"), "start", "end", F.lit(False).alias("by_rule")))
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.struct("start", rank.alias("rank"), "kind", "end")
    per_row = named.groupBy("row").agg(F.sort_array(F.collect_list(F.when(F.col("by_rule"), span))).alias("ruled"),
                                       F.sort_array(F.collect_list(span)).alias("spans"))
    some = lambda c: F.coalesce(F.col(c).cast(SPANS), F.array().cast(SPANS))
    return matches.select("row", "doc_id").join(per_row, "row", "left").select(
        "doc_id", some("ruled").alias("ruled"), some("spans").alias("spans"))
