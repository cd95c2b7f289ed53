"""Tests for paragraph, line and passage deduplication."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from reeltally.llm.repeats import remove_duplicate_passages
from tests.llm.texts import make_edge_case_docs, generate_text, words
from tests.support import count_row_occurrences, rows


def test_keeps_only_first_occurrence_of_each_line(corpus, no_broadcasts):
    lines = [generate_text(10, seed) for seed in range(12)]
    docs = [
        (n, "".join(f"{lines[n * i % 12]}\n" for i in range(1, 6))) for n in range(20)
    ]
    seen, expected = set(), []
    for doc_id, text in docs:
        new_lines = [
            line for line in dict.fromkeys(text.splitlines(True)) if line not in seen
        ]
        seen.update(new_lines)
        expected.append((doc_id, "".join(new_lines)))
    assert (
        rows(remove_duplicate_passages(corpus(docs), "line", 1), "doc_id", "text")
        == expected
    )


def test_paragraph_matching_ignores_case_and_whitespace(corpus):
    docs = [
        (1, "Große Straße\nam See\n\nfirst"),
        (2, "🙂 second\n\nGROSSE  strasse am\nsee\n\nend"),
    ]
    first, second = (
        remove_duplicate_passages(corpus(docs), "paragraph", 1)
        .orderBy("doc_id")
        .collect()
    )
    assert (first.text, first.removed) == (docs[0][1], [])
    assert second.text == "🙂 second\n\nend"
    assert [tuple(span) for span in second.removed] == [
        (10, docs[1][1].index("end"), 1, 0)
    ]


def test_removes_inline_passage_but_keeps_short_phrase(corpus):
    passage = generate_text(60, 0)
    phrase = generate_text(30, 1)
    docs = [
        (
            n,
            f"{generate_text(70, 2 + n)} {phrase} {generate_text(20, 5 + n)} {passage} {n}",
        )
        for n in range(3)
    ]
    deduped_df = remove_duplicate_passages(corpus(docs), rank=-col("doc_id"))
    assert rows(deduped_df, "doc_id", "text") == [
        (doc_id, text if doc_id == 2 else text.replace(f"{passage} ", ""))
        for doc_id, text in docs
    ]


@pytest.mark.parametrize(("length", "found"), [(49, False), (74, True)])
def test_detects_long_passage_without_punctuation(corpus, length, found):
    passages = [words(length, seed) for seed in range(100)]
    passages += [
        [f"echo{n}.{i % (1 + n % 4)}" for i in range(length)] for n in range(100)
    ]
    docs = [
        (
            n,
            " ".join(
                [*words(n % 61, 1000 + n), f"<{n}", *passages[n // 2], f"{n}>", "end"]
            ),
        )
        for n in range(2 * len(passages))
    ]
    result = remove_duplicate_passages(corpus(docs)).orderBy("doc_id").collect()
    assert [bool(row.removed) for row in result[1::2]] == [found] * len(passages)
    # Only the self-repeating "echo" passages may lose text in their first occurrence.
    assert not any(row.removed for row in result[:200:2])
    for (n, text), row in zip(docs, result, strict=True):
        assert row.text.startswith(text[: text.index("<")]) and row.text.endswith(
            f"{n}> end"
        )


def test_detects_passage_near_minimum_length(corpus):
    passages = [
        words(length, 100 * seed + length)
        for length in range(50, 74)
        for seed in range(4)
    ]
    docs = [
        (
            n,
            " ".join(
                [*words(n % 61, 1000 + n), f"<{n}", *passages[n // 2], f"{n}>", "end"]
            ),
        )
        for n in range(2 * len(passages))
    ]
    result = remove_duplicate_passages(corpus(docs)).orderBy("doc_id").collect()
    source_doc_ids = [[span.first_doc_id for span in row.removed] for row in result]
    assert source_doc_ids == [[n - 1] if n % 2 else [] for n, _ in docs]


def test_removes_entire_duplicate_line(corpus):
    lines = [" ".join(words(81 + seed, seed)) for seed in range(20)]
    docs = [(n, f"<{n}\n{lines[n // 2]}\n{n}>") for n in range(2 * len(lines))]
    expected = [(n, f"<{n}\n{n}>" if n % 2 else text) for n, text in docs]
    assert rows(remove_duplicate_passages(corpus(docs)), "doc_id", "text") == expected


@pytest.mark.parametrize("min_words", [9, 12])
def test_removed_spans_and_sources_match_brute_force(corpus, no_broadcasts, min_words):
    # A two-word vocabulary produces all kinds of overlaps, self-repeats and ties.
    docs = [
        (n, "".join(random.Random(n % 25).choices(["a ", "b "], k=30 + n)))
        for n in range(40)
    ]
    first_occurrences = {}
    expected = {n: [] for n, _ in docs}
    for n, text in docs:
        for end in range(2 * min_words, len(text) + 1, 2):
            start, spans = end - 2 * min_words, expected[n]
            first = first_occurrences.setdefault(text[start:end], (n, start))
            if first == (n, start):
                continue
            if spans and start <= spans[-1][1]:
                spans[-1][1] = end
            else:
                spans.append([start, end, *first])
    result = remove_duplicate_passages(
        corpus(docs + docs[:5]), min_words=min_words
    ).collect()
    assert {
        row.doc_id: [list(span) for span in row.removed] for row in result
    } == expected


def test_truncates_self_repeating_text(corpus):
    (row,) = remove_duplicate_passages(corpus([(1, "Buy " + "now " * 5000)])).collect()
    assert len(row.removed) == 1 and len(row.text.split()) <= 50


def test_preserves_edge_case_rows_and_extra_columns(corpus):
    docs_df = corpus(make_edge_case_docs())
    deduped_df = remove_duplicate_passages(docs_df)
    assert deduped_df.columns == [*docs_df.columns, "removed"]
    expected = [
        (doc_id, "" if doc_id == 909 else text)
        for doc_id, text in make_edge_case_docs()
    ]
    assert count_row_occurrences(deduped_df.drop("removed")) == count_row_occurrences(
        corpus(expected)
    )


def test_empty_corpus_returns_no_rows(corpus):
    assert count_row_occurrences(remove_duplicate_passages(corpus([]))) == Counter()


def test_rejects_unknown_unit(corpus):
    with pytest.raises(ValueError, match="unit"):
        remove_duplicate_passages(corpus([]), "chapter")
