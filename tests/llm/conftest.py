"""Shared fixtures for the corpus tests."""

from collections.abc import Callable, Iterable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from reeltally.llm.corpus import SENTENCEPIECE_FILE, resolve_tokenizer_path
from reeltally.llm.piece_model import SentencePieceModel
from tests.llm.texts import CONFLICTING_COLUMN_NAMES, DOCS_SCHEMA


@pytest.fixture(scope="session")
def corpus(frame: Callable[..., DataFrame]) -> Callable[[Iterable[tuple]], DataFrame]:
    """Return a corpus factory for (doc_id, text) tuples that adds columns to expose name collisions."""

    def build_corpus(rows: Iterable[tuple]) -> DataFrame:
        return frame(rows, DOCS_SCHEMA).select(
            "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
        )

    return build_corpus


@pytest.fixture
def no_broadcasts(configure, monkeypatch: pytest.MonkeyPatch) -> None:
    """Disable size-based broadcast joins to exercise the large-table code paths."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("reeltally.operators.skew.MAX_BROADCAST_BYTES", -1)


@pytest.fixture(scope="session")
def piece_model() -> SentencePieceModel:
    return SentencePieceModel(resolve_tokenizer_path(SENTENCEPIECE_FILE))
