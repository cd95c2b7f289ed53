"""Tests for the DataFrame-based lattice tokenizer against the sentencepiece library."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from reeltally.llm import pieces
from reeltally.llm.piece_lattice import segment_words
from reeltally.llm.piece_model import SentencePieceModel
from tests.llm.small_model import write_unigram_model
from tests.llm.texts import DOCS_SCHEMA, make_edge_case_docs, generate_text


def assert_encodes_like_the_library(docs, model):
    processor = SentencePieceProcessor(model_proto=model.serialized)
    encoded = pieces.encode(docs, model)
    assert encoded.columns == [*docs.columns, "ids"]
    actual = encoded.select("text", "ids", pieces.decode(col("ids"), model)).collect()
    assert Counter(row.text for row in actual) == Counter(
        row.text for row in docs.collect()
    )
    for text, ids, decoded in actual:
        assert ids == (None if text is None else processor.encode(text))
        assert decoded == (
            None if text is None else processor.decode(ids) if ids else ""
        )


def test_lattice_segmentation_reproduces_bpe_merges(frame, piece_model):
    rng = random.Random(0)
    inner_pieces = [piece for piece in piece_model.ids if " " not in piece]
    texts = {"".join(rng.choices(inner_pieces[:3000], k=4)) for _ in range(4000)}
    texts |= {
        "".join(rng.choices(" a-=\n🦩", k=rng.randint(1, 40))) for _ in range(1000)
    }
    texts |= {char * count for char in " a-=." for count in range(1, 50)}
    processor = SentencePieceProcessor(model_proto=piece_model.serialized)
    actual = segment_words(
        frame([(f" {text}",) for text in texts], "word string"), piece_model
    )
    assert dict(actual.collect()) == {
        f" {text}": processor.encode(text) for text in texts
    }


def test_edge_case_rows(corpus, piece_model):
    docs = [
        *make_edge_case_docs(),
        (1, "  two  spaces\n\tand ▁ a mark "),
        (2, "𝔘 \U0010ffff 12345"),
    ]
    assert_encodes_like_the_library(corpus(docs).repartition(70), piece_model)


def test_stored_corpus_is_encoded_without_library_fallback(
    spark, frame, piece_model, tmp_path, monkeypatch
):
    # Expose any fallback: with this patch, the library prepends a space to every word it encodes.
    monkeypatch.setattr(pieces, "_NO_NORMALIZATION", b"")
    docs = frame(
        [(n, f"{generate_text(50, n)}\n🦩 {n}") for n in range(60)], DOCS_SCHEMA
    )
    docs.repartition(5).write.parquet(f"{tmp_path}/docs")
    assert_encodes_like_the_library(spark.read.parquet(f"{tmp_path}/docs"), piece_model)


def test_empty_corpus_returns_no_rows(corpus, piece_model):
    assert pieces.encode_and_verify(corpus([]), piece_model).isEmpty()


def test_decodes_special_and_invalid_ids(frame, piece_model):
    word_id = piece_model.ids[" the"]
    invalid_byte_id = piece_model.byte_ids[0xFF]
    ids = frame(
        [([1, word_id, 2],), ([word_id, None, -1, 10**6],), ([invalid_byte_id],)],
        "ids array<int>",
    )
    decoded = [
        text for (text,) in ids.select(pieces.decode(col("ids"), piece_model)).collect()
    ]
    assert decoded == ["the", "the" + " ⁇ " * 3, "�"]


@pytest.fixture
def unigram_model(tmp_path) -> SentencePieceModel:
    return SentencePieceModel(write_unigram_model(tmp_path))


def test_rejects_model_with_user_defined_symbols(tmp_path):
    with pytest.raises(ValueError, match="user-defined"):
        SentencePieceModel(write_unigram_model(tmp_path, user_defined=["abca"]))


def test_unigram_model_selects_highest_scoring_path(corpus, unigram_model):
    rng = random.Random(2)
    docs = [(n, "".join(rng.choices("aabbcc ?", k=n % 30))) for n in range(300)]
    processor = SentencePieceProcessor(model_proto=unigram_model.serialized)
    assert unigram_model.is_unigram
    for text, ids in (
        pieces.encode(corpus(docs), unigram_model).select("text", "ids").collect()
    ):
        # Permutations of the same pieces have equal scores, so floating-point rounding breaks ties.
        assert sorted(ids) == sorted(processor.encode(text))
        assert processor.decode(ids) == processor.decode(processor.encode(text))
