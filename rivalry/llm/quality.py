"""Quality scores from a factorisation machine over words, structure and metadata of a text.

A text becomes a sparse vector: hashed words, bucketed statistics of its form
(length, letter case, symbols, repetition, ...) and its declared length.  The
machine adds a weight per feature and a low-rank weight per pair of features.
All pairs together cost linear time, because
``sum_{i<j} <v_i, v_j> x_i x_j = (|sum_i v_i x_i|^2 - sum_i |v_i|^2 x_i^2) / 2``.

Defined cases: null counts as empty, and an empty text gets a score like any
other; a missing declared length is taken from the text; labels for unknown ids
and null labels are ignored; of repeated labels of one id the larger counts; with
no labels at all every text scores 0.5; other columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivalry.llm.common import lookup_side, read_table, saved
from rivalry.llm.words import word_hashes

WORD_BITS = 14
RANK = 8
MAX_TRAINING_ROWS = 12_000
KEEP_SCORE = 0.3
_STATISTICS = ("chars", "declared", "words", "mean_word", "upper", "digit", "symbol", "blank", "lines", "distinct", "top_word", "final_mark")
_LEVELS = 16
_OFFSET = 1 << WORD_BITS
FEATURES = _OFFSET + len(_STATISTICS) * _LEVELS

_ASCII = np.arange(256)
_UPPER = (_ASCII >= 65) & (_ASCII <= 90)
_DIGIT = (_ASCII >= 48) & (_ASCII <= 57)
_BLANK = (_ASCII == 32) | ((_ASCII >= 9) & (_ASCII <= 13))
_LETTER = _UPPER | ((_ASCII >= 97) & (_ASCII <= 122)) | (_ASCII >= 128)
_SYMBOL = ~(_DIGIT | _BLANK | _LETTER)


def features(text: str | None, declared_chars: float | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of one text."""
    text = text or ""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    words = word_hashes(text)
    hashed, counts = np.unique(words >> np.uint64(64 - WORD_BITS), return_counts=True)
    values = 1.0 + np.log(counts) if len(counts) else np.empty(0)
    values = values / max(1e-9, float(np.sqrt((values**2).sum())))

    seen = np.bincount(data, minlength=256)
    n, n_words = max(1, len(data)), max(1, len(words))
    share = lambda kind: float(seen[kind].sum()) / n
    declared = len(text) if declared_chars is None or declared_chars != declared_chars else max(0.0, declared_chars)
    sizes = [np.log2(1 + len(text)), np.log2(1 + declared), np.log2(1 + len(words)), len(data) / n_words / 2,
             share(_UPPER) * 15, share(_DIGIT) * 30, share(_SYMBOL) * 40, share(_BLANK) * 30, np.log2(1 + seen[10]) * 2,
             len(np.unique(words)) / n_words * 15, (counts.max() if len(counts) else 0) / n_words * 30,
             float(seen[[33, 46, 63]].sum()) / n_words * 30]
    levels = np.clip(np.array(sizes), 0, _LEVELS - 1).astype(np.int64)
    numbers = np.r_[hashed.astype(np.int64), _OFFSET + np.arange(len(sizes)) * _LEVELS + levels]
    return numbers, np.r_[values, np.full(len(sizes), 0.5)]


@dataclass
class FactorisationMachine:
    bias: float
    linear: np.ndarray  # a weight per feature
    factors: np.ndarray  # RANK numbers per feature

    def score(self, numbers: np.ndarray, values: np.ndarray) -> float:
        parts = self.factors[numbers] * values[:, None]
        pairs = 0.5 * float((parts.sum(axis=0) ** 2 - (parts**2).sum(axis=0)).sum())
        return float(1 / (1 + np.exp(-np.clip(self.bias + float(self.linear[numbers] @ values) + pairs, -30, 30))))


def train(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, rounds: int = 12, batch: int = 64,
          step: float = 0.05, decay: float = 1e-4, seed: int = 7) -> FactorisationMachine:
    """Fit by mini-batch AdaGrad on the log loss, both classes weighted alike up to a factor of three."""
    rng = np.random.default_rng(seed)
    model = FactorisationMachine(0.0, np.zeros(FEATURES), rng.normal(0, 0.02, (FEATURES, RANK)))
    if not len(rows):
        return FactorisationMachine(0.0, model.linear, np.zeros_like(model.factors))
    share = labels.mean()
    weight = np.where(labels > 0, 1.0, np.clip(share / max(1e-9, 1 - share), 1 / 3, 3.0))
    squares_linear, squares_factors, squares_bias = np.full(FEATURES, 1e-8), np.full((FEATURES, RANK), 1e-8), 1e-8
    for _ in range(rounds):
        order = rng.permutation(len(rows))
        for first in range(0, len(order), batch):
            chosen = order[first:first + batch]
            numbers = np.concatenate([rows[i][0] for i in chosen])
            values = np.concatenate([rows[i][1] for i in chosen])
            starts = np.r_[0, np.cumsum([len(rows[i][0]) for i in chosen])[:-1]]
            of = np.repeat(np.arange(len(chosen)), np.diff(np.r_[starts, len(numbers)]))
            parts = model.factors[numbers] * values[:, None]
            sums = np.add.reduceat(parts, starts)
            pairs = 0.5 * (sums**2 - np.add.reduceat(parts**2, starts)).sum(axis=1)
            raw = model.bias + np.add.reduceat(model.linear[numbers] * values, starts) + pairs
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[chosen]) * weight[chosen] / len(chosen)
            used, place = np.unique(numbers, return_inverse=True)
            pull = error[of] * values
            for_linear = np.bincount(place, pull, len(used)) + decay * model.linear[used]
            slopes = pull[:, None] * (sums[of] - parts)
            for_factors = np.stack([np.bincount(place, s, len(used)) for s in slopes.T], axis=1) + decay * model.factors[used]
            squares_linear[used] += for_linear**2
            squares_factors[used] += for_factors**2
            squares_bias += error.sum() ** 2
            model.linear[used] -= step * for_linear / np.sqrt(squares_linear[used])
            model.factors[used] -= step * for_factors / np.sqrt(squares_factors[used])
            model.bias -= step * error.sum() / np.sqrt(squares_bias)
    return model


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by the CRC-32 of the id as text; their labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> FactorisationMachine:
    """Learn ``labels.quality`` from at most ``max_rows`` labelled documents, chosen by a hash of their id."""
    known = (labels.filter(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max("quality").alias("quality"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    chosen = saved(known, "training-labels")

    @F.pandas_udf("numbers binary, amounts binary")
    def vectors(text: pd.Series, declared: pd.Series) -> pd.DataFrame:
        found = [features(t, d) for t, d in zip(text, declared)]
        return pd.DataFrame({"numbers": [n.astype(np.int32).tobytes() for n, _ in found],
                             "amounts": [v.astype(np.float32).tobytes() for _, v in found]})

    rows = (docs.select("doc_id", "text", _declared(docs)).join(lookup_side(chosen, max_rows), "doc_id")
            .select("doc_id", "quality", vectors("text", "declared").alias("x")).collect())  # at most max_rows documents
    rows.sort(key=lambda r: (r["doc_id"], r["x"]["numbers"]))
    return train([(np.frombuffer(r["x"]["numbers"], np.int32), np.frombuffer(r["x"]["amounts"], np.float32).astype(float)) for r in rows],
                 np.array([float(r["quality"]) for r in rows]))


def _declared(docs: DataFrame) -> Column:
    return (F.col("n_chars").cast("double") if "n_chars" in docs.columns else F.lit(None).cast("double")).alias("declared")


def quality_score(model: FactorisationMachine, text: Column, declared: Column) -> Column:
    """The probability, 0 to 1, that a text is good."""
    small = FactorisationMachine(model.bias, model.linear.astype(np.float32), model.factors.astype(np.float32))

    @F.pandas_udf("double")
    def score(texts: pd.Series, lengths: pd.Series) -> pd.Series:
        return pd.Series([small.score(*features(t, d)) for t, d in zip(texts, lengths)], dtype="float64")

    return score(text, declared)


def keep_good(docs: DataFrame, labels: DataFrame, least: float = KEEP_SCORE) -> DataFrame:
    """The documents that score at least ``least``, with all their columns."""
    model = fit_quality(docs, labels)
    row = docs.select(F.struct("*").alias("row"), F.col("text").alias("body"), _declared(docs))
    return row.filter(quality_score(model, F.col("body"), F.col("declared")) >= least).select("row.*")


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Score the whole documents table: doc_id, held_out, score, predicted."""
    docs = read_table(spark, root, "documents")
    model = fit_quality(docs, read_table(spark, root, "labels"))
    return (docs.select("doc_id", "text", _declared(docs))
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                    quality_score(model, F.col("text"), F.col("declared")).alias("score"))
            .withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int")))
