"""A quality classifier learned from preferences between pairs of documents.

In a Bradley-Terry model each document has a score, and the chance that one
is preferred over another is the logistic function of their scores'
difference. The score is a weighted sum of the text's features, so the
weights come from logistic regression on the feature differences of all pairs
of a good and a bad labelled document. Pairs are never listed: each step sums
the documents by label and narrow bins of their score, and compares bins.
Documents scoring above the quantile that matches the share of good labels
are predicted good.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.text_profile import COUNTS, N_COMMON, Profiler, lists, matrix
from starmart.plans.workspace import stage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A score from here on predicts label 1.
THRESHOLD = 0.7
PENALTY = 1e-3
# Bins of the score, from -4 to 4 standard deviations; the outer ones take what lies beyond.
BINS = 128
MAX_STEPS = 25
# Steps end when no weight changes by more.
SETTLED = 1e-4


def features(counts: np.ndarray, classes: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Shares and sizes that describe a profiled text, whatever its language."""
    n = dict(zip(COUNTS, counts.T.astype(np.float64)))
    words, chars = np.maximum(n["n_words"], 1), np.maximum(classes.sum(axis=1), 1)
    shares = [
        n["n_repeat_words"] / words, n["n_dup_lines"] / words, n["n_most_common"] / words, n["n_distinct"] / words,
        1 - common[:, N_COMMON] / words, *(classes / chars[:, None]).T,
    ]
    return np.stack([np.log1p(n["n_words"]), n["word_chars"] / words, *shares, *np.sqrt(shares[:5])], axis=1)


@dataclass
class Model:
    """``weights`` of standardised features and the raw score at which documents count as good."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; ``THRESHOLD`` at the cut."""
        raw = (x - self.mean) / self.scale @ self.weights - self.cut + np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(raw, -500, 500)))


def described(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, x): the ``features`` of every row's whole text; a null text is an empty one."""
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = source.select("id", F.lit(None).cast("array<double>").alias("x")).schema

    def describe(batches):
        import pyarrow as pa

        profiler = Profiler()
        for batch in batches:
            x = features(*profiler.profile_all(batch.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), lists(x)], schema.names)

    return source.mapInArrow(describe, schema)


def summed(examples: DataFrame, mean: np.ndarray, scale: np.ndarray, weights: np.ndarray, spread: float) -> np.ndarray:
    """Sums over ``examples`` (x, good) by label, bad first, and bin of the score.

    Each is the sum of a document's standardised features, after a leading 1,
    times themselves: a matrix that holds the count, the sums and the sums of
    products. Every task hands on one such set, whatever it has read.
    """
    shape = 2, BINS, len(weights) + 1, len(weights) + 1

    def add(batches):
        import pyarrow as pa

        total = np.zeros((shape[0] * BINS, *shape[2:]))
        for batch in batches:
            if batch.num_rows:
                z = (matrix(batch.column("x")) - mean) / scale
                place = np.clip((z @ weights / spread + 4) * BINS / 8, 0, BINS - 1).astype(np.int64)
                place += BINS * batch.column("good").to_numpy(zero_copy_only=False)
                z = np.insert(z, 0, 1, axis=1)
                for at in np.unique(place):
                    rows = z[place == at]
                    total[at] += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])

    total = np.zeros(shape)
    for part in examples.mapInArrow(add, "total binary").collect():
        total += np.frombuffer(part.total).reshape(shape)
    return total


def newton_step(bad: np.ndarray, good: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Change of ``weights`` that lowers the logistic loss over all (good, bad) pairs, from the sums of both labels."""
    (n_bad, bad_sums), (n_good, good_sums) = ((label[:, 0, 0], label[:, 0, 1:]) for label in (bad, good))
    bad_score, good_score = (sums @ weights / np.maximum(n, 1) for n, sums in ((n_bad, bad_sums), (n_good, good_sums)))
    preferred = 1 / (1 + np.exp(-np.clip(good_score[:, None] - bad_score, -500, 500)))
    missed, doubt, pairs = 1 - preferred, preferred * (1 - preferred), n_good.sum() * n_bad.sum()
    slope = (missed @ n_bad @ good_sums - n_good @ missed @ bad_sums) / pairs - PENALTY * weights
    mixed = good_sums.T @ doubt @ bad_sums
    own = np.tensordot(doubt @ n_bad, good[:, 1:, 1:], 1) + np.tensordot(n_good @ doubt, bad[:, 1:, 1:], 1)
    return np.linalg.solve((own - mixed - mixed.T) / pairs + PENALTY * np.eye(len(weights)), slope)


def learn(examples: DataFrame) -> Model:
    """Fit weights to all ``examples`` (x, good), a stored table that is read once a step.

    Without both labels there is no pair: every text then scores above the
    threshold if all labels are good, else (also without labels) below it.
    """
    width = features(*Profiler().profile_all([""])).shape[1]
    weights, ones = np.zeros(width), np.ones(width)
    labels = summed(examples, weights, ones, weights, 1.0).sum(axis=1)
    n_bad, n_good = labels[:, 0, 0]
    if not n_bad or not n_good:
        return Model(weights, ones, weights, -1.0 if n_good else 1.0)
    n, both = n_bad + n_good, labels.sum(axis=0)
    mean = both[0, 1:] / n
    variance = np.diag(both)[1:] / n - mean ** 2
    scale = np.sqrt(np.where(variance > 1e-12, variance, 1))
    spread = 1.0
    for _ in range(MAX_STEPS):
        bad, good = summed(examples, mean, scale, weights, spread)
        step = newton_step(bad, good, weights)
        weights = weights + step
        if np.abs(step).max() < SETTLED:
            break
        products = (bad + good).sum(axis=0)[1:, 1:] / n
        spread = max(float(np.sqrt(weights @ products @ weights)), 1e-9)
    # Sums depend on the order of rows in their last digits, the model should not.
    weights = np.round(weights, 6)
    return Model(mean, scale, weights, cut_between(examples, mean, scale, weights, int(n_bad), int(n)))


def cut_between(examples: DataFrame, mean: np.ndarray, scale: np.ndarray, weights: np.ndarray, below: int, n: int) -> float:
    """The raw score that ``below`` of the ``n`` examples lie under, halfway to the next."""

    def score(batches):
        import pyarrow as pa

        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array((matrix(batch.column("x")) - mean) / scale @ weights)], ["score"])

    places = F.array(*[F.lit((below + half) / n) for half in (-0.5, 0.5)])
    return float(np.mean(examples.mapInArrow(score, "score double").agg(F.percentile_approx("score", places, 100_000)).first()[0]))


def fit(
    docs: DataFrame, labels: DataFrame, label_column: str = "quality", id_column: str = "doc_id", text_column: str = "text",
) -> Model:
    """Learn from all labelled documents. Ids with contradicting or null labels are left out."""
    agreed = (
        labels.groupBy(F.col(id_column).alias("id")).agg(F.min(label_column).alias("low"), F.max(label_column).alias("high"))
        .where("low = high").select("id", (F.col("low") == 1).alias("good"))
    )
    return learn(stage(described(docs, id_column, text_column).join(agreed, "id").select("x", "good"), "labelled-features"))


def scored(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(``id_column``, score, predicted) of every row's whole text; a null text is an empty one."""
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = source.select("id").withColumns({"score": F.lit(0.0), "predicted": F.lit(0)}).schema

    def score(batches):
        import pyarrow as pa

        profiler = Profiler()
        for batch in batches:
            found = model.score(features(*profiler.profile_all(batch.column("text").to_pylist())))
            predicted = (found >= THRESHOLD).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found), pa.array(predicted)], schema.names)

    return source.mapInArrow(score, schema).withColumnRenamed("id", id_column)


def good_documents(docs: DataFrame, model: Model, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` predicted good, with all their columns."""

    def keep(batches):
        import pyarrow as pa

        profiler = Profiler()
        for batch in batches:
            found = model.score(features(*profiler.profile_all(batch.column(text_column).to_pylist())))
            yield batch.filter(pa.array(found >= THRESHOLD))

    return docs.mapInArrow(keep, docs.schema)
