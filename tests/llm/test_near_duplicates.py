"""Tests for MinHash near-duplicate detection against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from reeltally.llm import prefix_filter
from reeltally.llm.components import connected_components
from reeltally.llm.minhash import LshBanding, compute_shingle_hashes
from reeltally.llm.near_duplicates import find_near_duplicates, remove_near_duplicates
from tests.event_log import record_execution
from tests.llm.texts import make_edge_case_docs, words
from tests.support import count_row_occurrences, rows


def brute_force(docs: list[tuple[int, str]], percent: int = 75) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in docs:
        tokens = text.encode().lower().split()
        shingle_sets[doc_id] = {
            tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
        } - {()}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (a, set_a), (b, set_b) in combinations(shingle_sets.items(), 2):
        if (
            b not in groups[a]
            and set_a
            and 100 * len(set_a & set_b) >= percent * len(set_a | set_b)
        ):
            groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    return sorted(
        (n, len(shingle_sets[n]), min(group), n == min(group))
        for n, group in groups.items()
    )


def apply_random_edits(original: list[str], num_edits: int, seed: int) -> str:
    rng, edited = random.Random(seed), list(original)
    for index in rng.sample(range(len(edited)), num_edits):
        edited[index] = f"edit{seed}"
    return " ".join(edited)


def assert_matches_brute_force(corpus, texts: list[str], percent: int = 75):
    ids = random.Random(0).sample(range(10 * len(texts)), len(texts))
    docs = list(zip(ids, texts, strict=True))
    actual = find_near_duplicates(corpus(docs), min_percent=percent)
    assert rows(actual.drop("document")) == brute_force(docs, percent)


@pytest.mark.parametrize("percent", [75, 50])
def test_edited_copies_transitive_matches_and_shared_passages(
    corpus, percent, no_broadcasts
):
    source_words = words(900, 1)
    passage = words(70, 2)
    texts = [
        apply_random_edits(words(150, seed % 3), seed % 8, seed) for seed in range(150)
    ]
    texts += [
        " ".join(source_words[start : start + 100]) for start in range(0, 800, 12)
    ]
    texts += [" ".join(passage + words(seed % 45, seed)) for seed in range(150)]
    assert_matches_brute_force(corpus, texts, percent)


def test_short_texts_at_similarity_threshold(corpus):
    texts = [
        " ".join(words(12, seed)[:size])
        for seed in range(150)
        for size in (2, 4, 7, 8, 12)
    ]
    assert_matches_brute_force(corpus, [*texts, "A\tb", "a  B", "É", "é", "", " "])


def make_borderline_shingles(count: int) -> list[set[int]]:
    """Return shingle sets for edited copies where only a few pairs meet the similarity threshold."""
    texts = (
        apply_random_edits(words(300, 0), 7, seed).encode() for seed in range(count)
    )
    return [
        set(compute_shingle_hashes(text, 5).view(np.int64).tolist()) for text in texts
    ]


def links_and_candidates(
    frame, sets: list[set[int]], roots: list[int]
) -> tuple[set, set]:
    edges = {
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if roots[a] != roots[b]
        and 7 * len(sets[a] & sets[b]) >= 3 * (len(sets[a]) + len(sets[b]))
    }
    node_rows = [
        (node, roots[node], list(shingles)) for node, shingles in enumerate(sets)
    ]
    nodes = frame(node_rows, "node long, root long, shingles array<long>")
    return edges, {
        tuple(sorted(pair))
        for pair in prefix_filter.find_cross_component_candidates(nodes, 75).collect()
    }


def test_borderline_duplicates_avoid_all_pairs_comparison(spark, frame, no_broadcasts):
    shingle_sets = make_borderline_shingles(600)
    with record_execution(spark) as execution:
        edges, candidates = links_and_candidates(
            frame, shingle_sets, list(range(len(shingle_sets)))
        )
    assert edges and edges <= candidates
    assert len(candidates) < len(shingle_sets)
    assert execution.rows_shuffled < 3 * sum(map(len, shingle_sets))


def test_tiling_and_component_bounds_preserve_all_edges(frame, monkeypatch):
    monkeypatch.setattr(prefix_filter, "_TILE_SIDE", 50)
    shingle_sets = make_borderline_shingles(600)
    edges, candidates = links_and_candidates(
        frame, shingle_sets, [node // 3 for node in range(len(shingle_sets))]
    )
    assert edges and edges <= candidates


def test_edge_case_rows(corpus):
    docs = [*make_edge_case_docs(), (None, "one")]
    expected = [doc for doc in docs if doc[0] not in (904, 909)]
    assert count_row_occurrences(
        remove_near_duplicates(corpus(docs))
    ) == count_row_occurrences(corpus(expected))


def test_empty_corpus_returns_no_rows(corpus):
    assert find_near_duplicates(corpus([])).isEmpty()


@pytest.mark.parametrize("size", [20, 2000])
def test_signature_agreement_estimates_jaccard_similarity(size):
    banding = LshBanding(0.75, 4, 1e-6)
    rng = np.random.default_rng(0)
    agreement = []
    for _ in range(200):
        union = rng.integers(0, 2**64, size, np.uint64)
        left = np.sort(union[size // 5 :])
        right = np.sort(union[: -size // 5])
        agreement.append(np.mean(banding.signature(left) == banding.signature(right)))
    assert np.mean(agreement) == pytest.approx(0.6, abs=0.02)


def test_long_shuffled_chain_forms_one_component(frame):
    chain = random.Random(0).sample(range(200), 200)
    edges = frame(
        [*zip(chain, chain[1:]), (300, 301), (301, 300), (400, 400)], "a long, b long"
    )
    assert rows(connected_components(edges)) == [
        *((n, 0) for n in range(1, 200)),
        (301, 300),
    ]
