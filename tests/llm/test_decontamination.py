"""Tests for winnowing-based decontamination against a brute-force sliding window search."""

import random
import re
from collections import Counter

import pytest

from reeltally.llm import decontamination
from reeltally.llm.decontamination import find_leaks, remove_contaminated
from tests.llm.texts import make_edge_case_docs, generate_text, words
from tests.support import count_row_occurrences

ITEMS_SCHEMA = "item_id long, text string"


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force(text: str | None, items: list[tuple], window: int) -> tuple:
    doc_tokens = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_tokens = tokenize(item_text)
        size = min(window, len(item_tokens))
        ngrams = {
            tuple(item_tokens[start : start + size])
            for start in range(len(item_tokens) - size + 1)
        }
        for start in range(len(doc_tokens) - size + 1 if size else 0):
            if tuple(doc_tokens[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                item_ids.add(item_id)
    return (
        len(doc_tokens),
        len(hit_positions),
        frozenset(hit_positions),
        tuple(sorted(item_ids - {None})),
    )


def assert_matches_brute_force(corpus, frame, docs, items, window=10):
    def normalize_row(row) -> tuple:
        hit_positions = frozenset(pos for span in row.spans for pos in range(*span))
        return row.doc_id, row.n_words, row.n_hit, hit_positions, tuple(row.item_ids)

    actual = find_leaks(corpus(docs), frame(items, ITEMS_SCHEMA), window).collect()
    assert Counter(map(normalize_row, actual)) == Counter(
        (doc_id, *brute_force(text, items, window)) for doc_id, text in docs
    )


@pytest.mark.parametrize("window", [4, 10])
def test_repetitive_texts_with_tied_hashes(corpus, frame, window, no_broadcasts):
    rng = random.Random(window)
    docs = [(n, " ".join(rng.choices("ab", k=n))) for n in range(60)]
    items = [(n, ", ".join(rng.choices("AB", k=n))) for n in range(6, 18)]
    assert_matches_brute_force(corpus, frame, docs, items, window)


def test_detects_ten_word_overlap_at_any_offset_but_not_nine(corpus, frame):
    item_words = words(30, 0)
    docs = [
        (
            100 * size + start,
            " ".join(["x"] * (start % 3) + item_words[start : start + size]),
        )
        for size in (9, 10)
        for start in range(21)
    ]
    cleaned = remove_contaminated(
        corpus(docs), frame([(1, " ".join(item_words))], ITEMS_SCHEMA)
    )
    assert count_row_occurrences(cleaned) == count_row_occurrences(corpus(docs[:21]))


def test_edge_case_rows_with_saturated_filter(corpus, frame, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_FILTER_WORDS", 1)
    duplicate = (4, generate_text(80, 900))
    items = [
        (1, None),
        (2, "?!"),
        (3, "One"),
        duplicate,
        duplicate,
        (5, "émoji"),
        (None, "漢字かな"),
    ]
    assert_matches_brute_force(corpus, frame, make_edge_case_docs(), items)


def test_empty_tables(corpus, frame):
    assert_matches_brute_force(corpus, frame, [(1, "some words")], [])
    assert_matches_brute_force(corpus, frame, [], [(1, "some words")])
