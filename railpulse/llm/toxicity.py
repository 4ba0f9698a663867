"""Toxicity scores from a factorization machine over hashed terms.

Terms are a text's words and their beginnings, so that inflected forms share
what is learned. Besides a weight per term the model learns a short vector per
term; the product of two vectors is the weight of the pair. A pair can so be
toxic although neither of its terms is, which additive weights cannot express.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# At most about this many labelled documents are used to fit the model.
SAMPLE_ROWS = 20_000
MOST_TERMS = 2048
BEGINNINGS = (4, 5, 6)
FACTORS = 8
WORD_CACHE = 500_000
PREDICT_FROM = 0.7

_words = re.compile(r"[^\W\d_]+").findall


def word_terms(word: str) -> list[int]:
    """32-bit hashes of a word and of its first letters."""
    hash_of = xxhash.xxh32_intdigest
    return [hash_of(word)] + [hash_of(word[:n] + "*") for n in BEGINNINGS if len(word) >= n]


def _text_terms(text: str | None) -> set[int]:
    return {t for w in set(_words((text or "").lower())) for t in word_terms(w)}


class FactorizationMachine:
    """Logistic regression on terms and on pairs of terms, for texts as sets of terms."""

    def __init__(self, terms: list[int], bias: float):
        self.terms = {t: i for i, t in enumerate(terms)}
        rng = np.random.default_rng(7)
        self.bias = np.array([bias])
        self.weight = np.zeros(len(terms))
        self.factor = rng.normal(0, 0.1, (len(terms), FACTORS))

    def fit(self, rows: list[list[int]], labels: np.ndarray, passes: int = 30, batch: int = 256,
            rate: float = 0.03, decay: float = 1e-4) -> None:
        """Fit on rows of term positions by mini-batches with Adam."""
        rng = np.random.default_rng(11)
        parameters = [self.bias, self.weight, self.factor]
        means, squares = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
        step = 0
        for _ in range(passes if len(self.terms) else 0):
            order = rng.permutation(len(rows))
            for start in range(0, len(rows), batch):
                chosen = order[start:start + batch]
                x = np.zeros((len(chosen), len(self.terms)))
                for i, row in enumerate(chosen):
                    x[i, rows[row]] = 1.0
                total = x @ self.factor
                raw = self.bias + x @ self.weight + 0.5 * (total**2 - x @ self.factor**2).sum(axis=1)
                error = (_logistic(raw) - labels[chosen]) / len(chosen)
                slopes = [error.sum(keepdims=True), x.T @ error + decay * self.weight,
                          x.T @ (error[:, None] * total) - self.factor * (x.T @ error)[:, None] + decay * self.factor]
                step += 1
                for p, g, m, s in zip(parameters, slopes, means, squares):
                    m += 0.1 * (g - m)
                    s += 0.01 * (g * g - s)
                    p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)

    def score(self, positions: list[int]) -> float:
        """Probability that a text with these terms is toxic."""
        vectors = self.factor[positions]
        total = vectors.sum(axis=0)
        raw = self.bias[0] + self.weight[positions].sum() + 0.5 * float((total**2 - (vectors**2).sum(axis=0)).sum())
        return float(_logistic(np.array(raw)))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _telling_terms(sample: DataFrame, count: int, toxic: int) -> list[int]:
    """Terms whose share of toxic texts differs from the sample's by more than chance over all terms explains."""

    def count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.fromiter(_text_terms(t), dtype=np.int64) for t in batch["text"]]
            terms = np.concatenate(found) if found else np.array([], dtype=np.int64)
            labels = np.repeat(batch["toxic"].to_numpy(), [len(f) for f in found])
            kinds, place = np.unique(terms, return_inverse=True)
            yield pd.DataFrame({"term": kinds, "n": np.bincount(place, minlength=len(kinds)),
                                "t": np.bincount(place, weights=labels, minlength=len(kinds)).astype(int)})

    terms = (sample.mapInPandas(count_terms, "term BIGINT, n BIGINT, t BIGINT")
             .groupBy("term").agg(F.sum("n").alias("n"), F.sum("t").alias("t")).where("n >= 3"))
    share = toxic / count
    part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    gain = 2 * (part(F.col("t"), F.col("n") * share) + part(F.col("n") - F.col("t"), F.col("n") * (1 - share)))
    best = terms.withColumn("gain", gain).where("gain > 20").orderBy(F.desc("gain"), "term").limit(MOST_TERMS)
    return [r["term"] for r in best.select("term").collect()]


def fit(documents: DataFrame, labels: DataFrame, usable: Column) -> FactorizationMachine:
    """Fit a model to labelled documents on which ``usable`` (a condition on ``doc_id``) holds.

    If there are more than ``SAMPLE_ROWS`` labels, a hash of ``doc_id`` chooses
    about that many. With labels of one kind only, or none, every text gets the
    same score.
    """
    known = labels.where(usable & F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    share = min(1.0, SAMPLE_ROWS / max(1, known.count()))
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    sample = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "toxic")
    count, toxic = sample.agg(F.count("toxic"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    bias = float(np.log((toxic + 0.5) / (count - toxic + 0.5)))
    terms = _telling_terms(sample, count, toxic) if 0 < toxic < count else []
    model = FactorizationMachine(terms, bias)
    if terms:
        places = model.terms

        def keep_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = [sorted(places[t] for t in _text_terms(text) if t in places) for text in batch["text"]]
                yield pd.DataFrame({"terms": rows, "toxic": batch["toxic"]})

        rows = sample.mapInPandas(keep_terms, "terms ARRAY<INT>, toxic INT").collect()
        rows.sort(key=lambda r: (r["toxic"], r["terms"]))  # reruns fit alike
        model.fit([r["terms"] for r in rows], np.array([r["toxic"] for r in rows], dtype=float))
    return model


def score_documents(documents: DataFrame, model: FactorizationMachine, predict_from: float = PREDICT_FROM) -> DataFrame:
    """``doc_id, score, predicted`` for every document; only the text is scored.

    A null or empty text has no terms and gets the model's base rate.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)  # at most MOST_TERMS terms

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        machine = shared.value
        places, known = machine.terms, {}
        for batch in batches:
            scores = []
            for text in batch["text"]:
                found: set[int] = set()
                for word in set(_words((text or "").lower())):
                    own = known.get(word)
                    if own is None:
                        own = tuple(places[t] for t in word_terms(word) if t in places)
                        if len(known) >= WORD_CACHE:
                            known.clear()
                        known[word] = own
                    if own:
                        found.update(own)
                scores.append(machine.score(sorted(found)))
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "score": scores,
                                "predicted": [int(s >= predict_from) for s in scores]})

    return documents.select("doc_id", "text").mapInPandas(run, "doc_id BIGINT, score DOUBLE, predicted INT")
