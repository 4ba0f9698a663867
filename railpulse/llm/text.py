"""Shared text expressions of the document operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railpulse.session import checkpoint_root

# Words are runs of characters other than the space and the control characters tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    """Number of words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from there.

    Later steps then read it instead of computing it again, also after an
    executor is lost.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def parts_for(documents: DataFrame, text_bytes: int = 16 << 20) -> int:
    """Number of parts that give each task about ``text_bytes`` of text, however large the corpus."""
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return total // text_bytes + 1


def join_facts(documents: DataFrame, facts: DataFrame, how: str = "inner") -> DataFrame:
    """Join facts on ``doc_id`` and ``text_key`` (the text's hash) to whole rows, kept in the column ``whole``.

    Packing the row keeps its columns apart from those of ``facts``. Null ids match.
    """
    rows = documents.select(F.struct(*[documents[c] for c in documents.columns]).alias("whole"))
    facts = facts.withColumnsRenamed({"doc_id": "fact_id", "text_key": "fact_key"})
    same = (F.col("whole.doc_id").eqNullSafe(F.col("fact_id"))
            & (F.xxhash64(F.coalesce("whole.text", F.lit(""))) == F.col("fact_key")))
    return rows.join(facts, same, how)
