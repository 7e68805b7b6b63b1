"""Rank documents by quality with a Bradley-Terry model and filter them at a quantile threshold.

A document's strength is linear in its features, and the probability that one document is preferred to another is the
logistic function of the difference between their strengths.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.rows import column, pack_rows, text_or_empty, unpack_rows
from marketlens.llm.text_features import text_features
from marketlens.llm.workers import prepare_workers
from marketlens.operators.frames import aggregate_by
from marketlens.operators.ranking import RangePartitionedRows
from marketlens.operators.sampling import sample_rows
from marketlens.sources.scratch import materialize

MAX_PAIRS = 20_000

# Strengths are log-odds, quantized to integer steps and clamped to a range beyond which probabilities saturate in
# double precision. This bounds the number of rows in the strength histogram, which gives exact quantiles.
_STEPS_PER_UNIT = 256
_STRENGTH_RANGE = 128 * _STEPS_PER_UNIT

_MAX_NEWTON_ITERATIONS = 100


def preferences_from_labels(
    labels: DataFrame, num_negatives: int = 8, seed: int = 0
) -> DataFrame:
    """Pair each ``id`` with ``label`` 1 (``winner``) with ``num_negatives`` random ids labelled 0 (``loser``)."""
    losers = RangePartitionedRows(
        labels.filter("label = 0").selectExpr("id AS loser"), ["loser"]
    )
    num_losers = max(losers.rows.count(), 1)
    loser_indices = F.array(
        *(
            F.pmod(F.xxhash64(F.lit(seed), F.lit(i), "id"), num_losers) + 1
            for i in range(num_negatives)
        )
    )
    winners = labels.filter("label = 1").select(
        F.col("id").alias("winner"), F.explode(loser_indices).alias("place")
    )
    return winners.join(losers.numbered(), "place").select("winner", "loser")


def fit_bradley_terry(differences: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Fit weights by Newton's method, minimizing mean logistic loss on feature differences (winner - loser).

    Differences are scaled to unit RMS per feature, and a ridge penalty prevents divergence on separable data.
    """
    scale = np.sqrt(np.mean(differences**2, axis=0))
    scale[scale == 0] = 1
    scaled = differences / scale

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -scaled @ weights).mean() + penalty / 2 * weights @ weights
        )

    weights = np.zeros(scaled.shape[1])
    for _ in range(_MAX_NEWTON_ITERATIONS):
        error_probs = np.exp(-np.logaddexp(0, scaled @ weights))
        gradient = penalty * weights - error_probs @ scaled / len(scaled)
        hessian = penalty * np.eye(len(weights)) + scaled.T * (
            error_probs * (1 - error_probs)
        ) @ scaled / len(scaled)
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-12:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights / scale


def _fit(features: DataFrame, pairs: DataFrame) -> Callable[[Column], Column]:
    """Fit a strength function on a bounded table of pairs, with 0 midway between the mean winner and mean loser."""
    for side in ("winner", "loser"):
        matched = features.join(
            F.broadcast(pairs.selectExpr(f"{side} AS id")), "id", "left_semi"
        )
        deduplicated = aggregate_by(
            matched, [F.col("id").alias(side)], **{f"{side}_features": "min(features)"}
        )
        pairs = pairs.join(deduplicated, side)
    sample = pairs.toArrow().sort_by([("winner", "ascending"), ("loser", "ascending")])
    if not len(sample):
        return lambda _: F.lit(0)
    winners, losers = (
        np.stack(sample[f"{side}_features"].to_numpy()).astype(float)
        for side in ("winner", "loser")
    )
    weights = fit_bradley_terry(winners - losers) * _STEPS_PER_UNIT
    midpoint = float(np.mean((winners + losers) @ weights) / 2)

    def compute_strength(vector: Column) -> Column:
        terms = F.zip_with(
            vector, F.lit(weights.tolist()), lambda value, weight: value * weight
        )
        quantized = F.round(
            F.aggregate(terms, F.lit(-midpoint), lambda total, term: total + term)
        )
        return F.greatest(
            F.lit(-_STRENGTH_RANGE), F.least(F.lit(_STRENGTH_RANGE), quantized)
        ).cast("int")

    return compute_strength


def find_best_cutoff(strengths: np.ndarray, good: np.ndarray, bad: np.ndarray) -> int:
    """Return how many of the ascending strengths to reject to minimize misclassified labelled rows.

    Ties go to the cutoff with the widest gap between adjacent strengths. The highest strength is never rejected.
    """
    if not good.any() or not bad.any():
        return 0
    error_deltas = np.cumsum(good - bad) - (good - bad)
    gaps = np.diff(strengths, prepend=strengths[0])
    candidates = np.flatnonzero(error_deltas == error_deltas.min())
    max_gap_candidates = candidates[gaps[candidates] == gaps[candidates].max()]
    return int(max_gap_candidates[len(max_gap_candidates) // 2])


class QualityRanking:
    """Rank documents using only their text and filter them at a quantile of their strengths.

    The model is trained on ``preferences`` (``winner`` and ``loser`` ids) if given, otherwise on pairs sampled from
    ``labels`` (the id column, and ``label_column`` with 1 for good and 0 for bad). A random sample of at most
    ``max_pairs`` pairs is collected to the driver for fitting. ``reject_share`` is the quantile below which documents
    are rejected, and defaults to the one that best matches all the labels. ``features`` maps text to a numeric array.

    Null and empty texts are scored normally, with all-zero features. Documents with equal strengths, including
    duplicate rows, are kept or rejected together, and ties at the quantile are kept. Rows with a null id are scored
    but not used for training. Null labels, labels other than 0 or 1, and labels for unknown documents are ignored. If
    an id has several labels, the lowest is used. Without training pairs, nothing is rejected. Empty input produces
    empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        *,
        labels: DataFrame | None = None,
        preferences: DataFrame | None = None,
        reject_share: float | None = None,
        max_pairs: int = MAX_PAIRS,
        features: Callable[[Column], Column] = text_features,
        seed: int = 0,
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "quality",
    ):
        if labels is None and (preferences is None or reject_share is None):
            raise ValueError("give labels, or else preferences and a share to reject")
        if reject_share is not None and not 0 <= reject_share < 1:
            raise ValueError("the share to reject must be at least 0 and below 1")
        prepare_workers(docs.sparkSession)
        self._id_column = id_column
        self._docs = pack_rows(
            docs, id=column(id_column), features=features(text_or_empty(text_column))
        )
        doc_features = materialize(self._docs.select("id", "features"))
        if labels is not None:
            raw_labels = labels.select(
                column(id_column).alias("id"),
                column(label_column).cast("int").alias("label"),
            )
            labels = aggregate_by(
                raw_labels.filter("label IN (0, 1)"), ["id"], label="min(label)"
            )
            labels = materialize(
                labels.join(doc_features.select("id").distinct(), "id")
            )
        if preferences is None:
            preferences = preferences_from_labels(labels, seed=seed)
        pairs = sample_rows(
            preferences.select("winner", "loser"), ["winner", "loser"], max_pairs, seed
        )
        self._strength = _fit(doc_features, materialize(pairs))
        self._ranked = doc_features.select(
            "id", self._strength(F.col("features")).alias("strength")
        )
        self._threshold, self.rejected_share = self._cut(labels, reject_share)

    def _cut(
        self, labels: DataFrame | None, reject_share: float | None
    ) -> tuple[float, float]:
        """Return the midpoint of the highest rejected and lowest kept strengths, and the fraction of rows rejected."""
        use_labels = reject_share is None
        labelled = (
            self._ranked.join(labels, "id", "left")
            if use_labels
            else self._ranked.withColumn("label", F.lit(None))
        )
        histogram = aggregate_by(
            labelled,
            ["strength"],
            docs="count(*)",
            good="count_if(label = 1)",
            bad="count_if(label = 0)",
        )
        strengths, doc_counts, good, bad = (
            values.to_numpy()
            for values in histogram.toArrow().sort_by("strength").columns
        )
        if not len(strengths):
            return 0.0, 0.0
        if use_labels:
            cutoff = find_best_cutoff(strengths, good, bad)
        else:
            cutoff = np.searchsorted(
                np.cumsum(doc_counts),
                math.floor(reject_share * doc_counts.sum()),
                side="right",
            )
        lower_bound = strengths[cutoff - 1] if cutoff else strengths[0] - 1
        return float(lower_bound + strengths[cutoff]) / 2, float(
            doc_counts[:cutoff].sum() / doc_counts.sum()
        )

    def scores(self) -> DataFrame:
        """Return each row's id, ``score`` (win probability against a document at the threshold) and ``kept`` flag."""
        margin = (F.col("strength") - self._threshold) / _STEPS_PER_UNIT
        score = 1 / (1 + F.exp(-margin))
        return self._ranked.select(
            F.col("id").alias(self._id_column),
            score.alias("score"),
            (margin > 0).alias("kept"),
        )

    def survivors(self) -> DataFrame:
        """Return rows above the threshold with all their columns. Scores are recomputed to avoid shuffling the text."""
        return unpack_rows(
            self._docs.filter(self._strength(F.col("features")) > self._threshold)
        )
