"""Tests for the Bradley-Terry quality model. Low-quality samples are deliberately corrupted prose."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from reeltally.llm import quality
from reeltally.llm.quality_features import FEATURES, extract_text_features
from tests.llm.texts import make_edge_case_docs, generate_text, words
from tests.support import count_row_occurrences, rows, values

LABELS_SCHEMA = "doc_id long, quality int"


def make_low_quality_text(seed: int) -> str:
    tokens = words(40 + seed % 50, seed)
    variants = [
        "!! ".join(tokens).upper(),
        "### ".join(tokens),
        " | ".join(tokens),
        f"{tokens[0]} " * 60,
    ]
    return variants[seed // 5 % len(variants)]


DOCS = [
    (n, generate_text(30 + n % 200, n) if n % 5 else make_low_quality_text(n))
    for n in range(400)
]
TRAINING_LABELS = [(n, int(n % 5 > 0)) for n in range(150)]


def test_removes_unlabeled_low_quality_docs_and_keeps_prose(
    corpus, frame, no_broadcasts
):
    cleaned = quality.remove_low_quality(
        corpus(DOCS), frame(TRAINING_LABELS, LABELS_SCHEMA)
    )
    assert count_row_occurrences(cleaned) == count_row_occurrences(
        corpus([doc for doc in DOCS if doc[0] % 5])
    )


def test_rejects_requested_fraction_of_documents(corpus, frame):
    scores = quality.score_quality(
        corpus(DOCS), frame(TRAINING_LABELS, LABELS_SCHEMA), reject_share=0.5
    )
    assert 190 <= scores.filter(~col("accepted")).count() <= 200


def test_scores_are_independent_of_partitioning(corpus, frame):
    labels = frame(TRAINING_LABELS, LABELS_SCHEMA)
    single_partition, multi_partition = (
        quality.score_quality(
            corpus(DOCS).repartition(num_partitions), labels, max_pairs=80
        )
        for num_partitions in (1, 7)
    )
    assert rows(single_partition, "doc_id", "score") == rows(
        multi_partition, "doc_id", "score"
    )


def test_learns_custom_pairwise_preferences(corpus, frame):
    features = quality.extract_document_features(
        corpus([(n, generate_text(10 * 2**n, n)) for n in range(8)])
    )
    prefer_shorter = frame([(n, n + 1) for n in range(7)], "winner long, loser long")
    strength = quality.strength(quality.fit_weights(features, prefer_shorter))
    assert [row.doc_id for row in features.orderBy(strength.desc()).collect()] == list(
        range(8)
    )


def test_sampled_pair_count_is_bounded(frame):
    labels = frame(TRAINING_LABELS, LABELS_SCHEMA)
    assert quality.sample_preference_pairs(labels).count() == 4 * 120
    assert quality.sample_preference_pairs(labels, max_pairs=40).count() == 40


def test_scores_all_edge_case_rows(corpus, frame):
    labels = [
        *TRAINING_LABELS,
        (None, 1),
        (901, None),
        (904, 0),
        (904, 1),
        (908, 1),
        (908, 1),
        (9999, 0),
    ]
    scores = quality.score_quality(
        corpus(DOCS + make_edge_case_docs()), frame(labels, LABELS_SCHEMA)
    )
    assert len(values(scores, "score")) == len(DOCS) + len(make_edge_case_docs())
    assert all(0 <= score <= 1 for score in values(scores, "score"))
    score_by_id = dict(scores.select("doc_id", "score").collect())
    assert score_by_id[901] == score_by_id[902] and score_by_id[908] == score_by_id[909]


@pytest.mark.parametrize("labels", [[], [(1, 1)]])
def test_keeps_all_documents_without_negative_labels(corpus, frame, labels):
    assert (
        quality.remove_low_quality(
            corpus(DOCS[:9]), frame(labels, LABELS_SCHEMA)
        ).count()
        == 9
    )


def test_empty_corpus_returns_no_rows(corpus, frame):
    assert quality.score_quality(
        corpus([]), frame(TRAINING_LABELS, LABELS_SCHEMA)
    ).isEmpty()


def test_features_are_bounded():
    for _, text in make_edge_case_docs():
        features = extract_text_features((text or "").encode())
        assert len(features) == len(FEATURES) and np.all(
            (features >= 0) & (features <= 1)
        )
