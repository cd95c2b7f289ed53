"""Document quality scoring with a Bradley-Terry model.

A document's strength is a weighted sum of its features. The probability of preferring one document
to another is the sigmoid of their strength difference. Weights are learned from preference pairs.
Strengths only define a ranking, so the acceptance threshold is set at a quantile of the strengths
of all documents.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    xxhash64,
    zip_with,
)

from reeltally.llm.documents import document_key, exclude_documents
from reeltally.llm.quality_features import FEATURES, extract_text_features
from reeltally.llm.text_arrays import make_text_udf
from reeltally.operators.skew import skew_join
from reeltally.sources.scratch import materialize, materialize_result

PASS_SCORE = 0.3
MAX_PAIRS = 100_000

_PAIRS_PER_DOCUMENT = 4
_L2_PENALTY = 1e-4
_NEWTON_STEPS = 50
_BINS_PER_SCORE_UNIT = 256


def remove_low_quality(
    docs: DataFrame, labels: DataFrame, **options: float
) -> DataFrame:
    """Return the original rows of the documents that ``score_quality`` accepts."""
    return exclude_documents(
        docs, score_quality(docs, labels, **options).filter(~col("accepted"))
    )


@materialize_result
def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_pairs: int = MAX_PAIRS,
) -> DataFrame:
    """Train on ``labels`` (``doc_id`` and a ``quality`` of 1 or 0) and score every document.

    Training uses at most ``max_pairs`` pairs of positive and negative examples. ``reject_share`` is
    the fraction of documents to reject, lowest scores first, and defaults to the fraction that
    misclassifies the fewest labels. Identical texts always get the same result.

    Returns one row per input row, with only these columns: ``document``, ``doc_id``, ``score``
    (between 0 and 1) and ``accepted`` (true for a score of at least ``PASS_SCORE``). Null text is
    treated as empty. Null, conflicting and unmatched labels are ignored. Training requires both
    classes; if either is missing, all documents get the same score.
    """
    if reject_share is not None and not 0 <= reject_share <= 1:
        raise ValueError(
            f"The share to reject must be between 0 and 1, not {reject_share}"
        )
    features = extract_document_features(docs)
    valid_labels = materialize(
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .filter(col("quality").isin(0, 1))
        .join(features, "doc_id", "left_semi")
    )
    weights = fit_weights(
        features, sample_preference_pairs(valid_labels, max_pairs), max_pairs
    )
    strengths = features.select(
        "document", "doc_id", strength(weights).alias("strength")
    )
    threshold = _compute_quantile_threshold(
        skew_join(strengths, valid_labels, "doc_id", "left"), reject_share
    )
    odds_against = (1 - PASS_SCORE) / PASS_SCORE * exp(threshold - col("strength"))
    scored = strengths.select(
        "document", "doc_id", (1 / (1 + odds_against)).alias("score")
    )
    return scored.withColumn("accepted", col("score") >= PASS_SCORE)


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Return ``document``, ``doc_id`` and ``features`` for each row in one pass over the texts."""
    feature_udf = make_text_udf(extract_text_features, "array<float>")
    return materialize(
        docs.select(document_key(), "doc_id", feature_udf("text").alias("features"))
    )


def sample_preference_pairs(labels: DataFrame, max_pairs: int = MAX_PAIRS) -> DataFrame:
    """Sample up to ``max_pairs`` pairs of a positive ``winner`` and a negative ``loser`` by hash.

    Each majority-class document appears in a fixed number of pairs, so the pair count grows
    linearly with the number of labels.
    """

    def sample_ids(quality: int) -> pa.ChunkedArray:
        ids = labels.filter(col("quality") == quality).select("doc_id")
        return (
            ids.orderBy(xxhash64("doc_id"))
            .limit(max_pairs // _PAIRS_PER_DOCUMENT)
            .toArrow()["doc_id"]
        )

    pos_ids, neg_ids = sample_ids(1), sample_ids(0)
    indices = np.arange(
        max(len(pos_ids), len(neg_ids)) if len(pos_ids) and len(neg_ids) else 0
    )
    neg_indices = (indices[:, None] + np.arange(_PAIRS_PER_DOCUMENT)).ravel()
    pairs = [
        pos_ids.take(indices.repeat(_PAIRS_PER_DOCUMENT) % len(pos_ids)),
        neg_ids.take(neg_indices % len(neg_ids)),
    ]
    return labels.sparkSession.createDataFrame(pa.table(pairs, ["winner", "loser"]))


def fit_weights(
    features: DataFrame, preferences: DataFrame, max_pairs: int = MAX_PAIRS
) -> np.ndarray:
    """Fit weights by minimizing the logistic loss over (``winner``, ``loser``) id pairs.

    At most ``max_pairs`` pairs, sampled by hash, are collected to the driver for Newton's method.
    """
    sort_keys = [xxhash64("winner", "loser"), "winner", "loser"]
    pairs = materialize(
        preferences.select("winner", "loser").orderBy(*sort_keys).limit(max_pairs)
    )
    doc_ids = pairs.select(explode(array("winner", "loser")).alias("doc_id")).distinct()
    vectors = (
        features.join(broadcast(doc_ids), "doc_id")
        .groupBy("doc_id")
        .agg(F.min("features"))
    )
    with_winner = pairs.join(vectors.toDF("winner", "won"), "winner")
    with_both = with_winner.join(vectors.toDF("loser", "lost"), "loser")
    feature_diff = zip_with("won", "lost", lambda x, y: x - y)
    diff_table = with_both.select(
        "winner", "loser", feature_diff.alias("gap")
    ).toArrow()
    diff_table = diff_table.sort_by([("winner", "ascending"), ("loser", "ascending")])
    diffs = diff_table["gap"].combine_chunks().flatten().to_numpy()
    return _minimize_loss(diffs.reshape(-1, len(FEATURES)).astype(float))


def strength(weights: np.ndarray) -> Column:
    """Return the dot product of the ``features`` column and ``weights``."""
    return sum(col("features")[i] * weight for i, weight in enumerate(weights.tolist()))


def _minimize_loss(diffs: np.ndarray) -> np.ndarray:
    weights = np.zeros(diffs.shape[1])
    ridge = _L2_PENALTY * max(len(diffs), 1)

    def compute_loss(coefs: np.ndarray) -> float:
        return np.logaddexp(0, -diffs @ coefs).sum() + ridge / 2 * coefs @ coefs

    for _ in range(_NEWTON_STEPS):
        error_prob = np.exp(-np.logaddexp(0, diffs @ weights))
        hessian = (diffs.T * (error_prob * (1 - error_prob))) @ diffs + ridge * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, diffs.T @ error_prob - ridge * weights)
        if np.abs(step).max() < 1e-6:
            break
        while compute_loss(weights + step) > compute_loss(weights):
            step /= 2
        weights += step
    return weights


def _compute_quantile_threshold(
    strengths: DataFrame, reject_share: float | None
) -> float:
    """Return the strength threshold at the chosen quantile of all documents.

    Features and weights are bounded, so the collected histogram has a bounded number of bins.
    """
    quality = col("quality")
    histogram = (
        strengths.groupBy(floor(col("strength") * _BINS_PER_SCORE_UNIT).alias("bin"))
        .agg(count("*"), count_if(quality == 1), count_if(quality == 0))
        .collect()
    )
    if not histogram:
        return 0.0
    bins, doc_counts, pos_counts, neg_counts = np.array(sorted(histogram)).T
    # Threshold i rejects the first i bins and lies midway between them and the remaining bins.
    thresholds = np.concatenate(
        [[bins[0] - 1], (bins[:-1] + 1 + bins[1:]) / 2, [bins[-1] + 2]]
    )
    cdf = np.append(0, np.cumsum(doc_counts)) / doc_counts.sum()
    if reject_share is None:
        errors = np.append(0, np.cumsum(pos_counts - neg_counts))
        best_indices = np.flatnonzero(errors == errors.min())
        margins = np.diff(bins, prepend=bins[0], append=bins[-1])
        reject_share = cdf[best_indices[margins[best_indices].argmax()]]
    return float(
        thresholds[np.searchsorted(cdf, reject_share, "right") - 1]
        / _BINS_PER_SCORE_UNIT
    )
