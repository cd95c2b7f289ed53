"""Tests that chunked token counts match the counts from encoding each full text."""

import random
from collections import Counter
from functools import partial

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reeltally.llm.corpus import (
    BYTE_PAIR_FILE,
    SENTENCEPIECE_FILE,
    resolve_tokenizer_path,
)
from reeltally.llm.token_counts import count_tokens
from tests.llm.small_model import write_unigram_model
from tests.llm.texts import make_edge_case_docs, generate_text
from tests.support import count_row_occurrences

EDGE_CASE_FRAGMENTS = (
    "'ll",
    "'s",
    " ",
    "   ",
    "\n\n",
    "<|endoftext|>",
    "<|",
    "é",
    "é",
    "🙂",
    "42",
    "it",
    "?!",
)


def assert_counts_like_the_library(
    corpus, docs, tokenizer_file=BYTE_PAIR_FILE, **chunk_options
):
    path = resolve_tokenizer_path(tokenizer_file)
    if path.endswith(".model"):
        encode = SentencePieceProcessor(model_file=path).encode
    else:
        encode = partial(Tokenizer.from_file(path).encode, add_special_tokens=False)
    texts = [(doc_id, text or "") for doc_id, text in docs]
    expected = Counter(
        (doc_id, len(text.encode()), len(encode(text))) for doc_id, text in texts
    )
    assert (
        count_row_occurrences(count_tokens(corpus(docs), path, **chunk_options))
        == expected
    )


@pytest.mark.parametrize(
    "name", [BYTE_PAIR_FILE, "word_bpe_49k.json", SENTENCEPIECE_FILE]
)
def test_handles_chunk_boundaries_in_special_tokens_contractions_and_whitespace(
    corpus, name
):
    rng = random.Random(0)
    docs = [(n, "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=n))) for n in range(400)]
    assert_counts_like_the_library(
        corpus, docs, name, chunk_chars=100, overlap_chars=45
    )


@pytest.mark.parametrize("name", [BYTE_PAIR_FILE, SENTENCEPIECE_FILE])
def test_overlap_expands_for_words_longer_than_overlap(corpus, name):
    docs = [
        (size, f"{generate_text(900, size)} {filler * size} {generate_text(900, 0)}")
        for size in (70, 600, 9000)
        for filler in ("ab", " ", "7")
    ]
    assert_counts_like_the_library(
        corpus, docs, name, chunk_chars=200, overlap_chars=40
    )


def test_overlap_expands_to_full_text_for_unigram_model(corpus, tmp_path):
    rng = random.Random(0)
    model_path = write_unigram_model(tmp_path, user_defined=["abca"])
    docs = [(n, "".join(rng.choices("aabbcc ?", k=10 * n))) for n in range(60)]
    assert_counts_like_the_library(
        corpus, docs, model_path, chunk_chars=100, overlap_chars=45
    )


def test_rejects_unknown_tokenizer_file_extension(corpus):
    with pytest.raises(ValueError, match="must end in"):
        count_tokens(corpus([]), "ranks.txt")


def test_handles_edge_case_rows(corpus, no_broadcasts):
    duplicates = [(None, generate_text(9000, 1))] * 2
    assert_counts_like_the_library(corpus, [*make_edge_case_docs(), *duplicates])


def test_empty_corpus_returns_no_rows(corpus):
    assert_counts_like_the_library(corpus, [])


def test_rejects_overlap_too_large_for_chunk(corpus):
    with pytest.raises(ValueError, match="overlap"):
        count_tokens(
            corpus([]),
            resolve_tokenizer_path(BYTE_PAIR_FILE),
            chunk_chars=10,
            overlap_chars=6,
        )
