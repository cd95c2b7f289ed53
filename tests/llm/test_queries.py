"""Tests for the built-in corpus queries against reference SQL, libraries and held-out labels."""

import zlib
from collections import defaultdict
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reeltally.llm import queries, queries_sql
from reeltally.llm.__main__ import main
from reeltally.llm.corpus import (
    BYTE_PAIR_FILE,
    SENTENCEPIECE_FILE,
    resolve_tokenizer_path,
)
from tests.llm.texts import make_edge_case_docs
from tests.support import assert_same_table, run_sql, get_sample_data_path

NAN = float("nan")
EDGE_CASE_ROWS = {
    "documents": [
        {"doc_id": 5000 + i, "text": text}
        for i, (_, text) in enumerate(make_edge_case_docs())
    ],
    "pages": [
        {"page_id": 5000 + i, "html": html}
        for i, html in enumerate([None, "", "é", "é"])
    ],
    "embeddings": [
        {"vec_id": 5000 + 20 * i, "embedding": vector}
        for i, vector in enumerate(
            [None, [NAN] * 64, [None] * 64, [0.0] * 64, [0.5] * 3]
        )
    ],
    "benchmark": [
        {"item_id": 100 + i, "text": text} for i, text in enumerate([None, "ONE!"])
    ],
    "labels": [{"doc_id": 5000}],
}


@pytest.fixture(scope="module")
def data(tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Write the sample corpus with edge-case rows appended and return its directory."""
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, extra_rows in EDGE_CASE_ROWS.items():
        sample = pq.read_table(get_sample_data_path("sf0.01") / f"{name}.parquet")
        combined = pa.concat_tables(
            [sample, pa.Table.from_pylist(extra_rows, sample.schema)]
        )
        pq.write_table(combined, data_dir / f"{name}.parquet")
    return data_dir


@pytest.fixture(scope="module")
def texts(data: Path) -> dict[int, str]:
    documents = pq.read_table(data / "documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in documents}


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            queries.archived_pages, queries_sql.ARCHIVED_PAGES_SQL, id="pages"
        ),
        pytest.param(
            queries.benchmark_leaks, queries_sql.BENCHMARK_LEAKS_SQL, id="leaks"
        ),
        pytest.param(queries.shared_lines, queries_sql.SHARED_LINES_SQL, id="lines"),
        pytest.param(
            queries.nearest_vectors, queries_sql.NEAREST_VECTORS_SQL, id="vectors"
        ),
        pytest.param(
            queries.near_duplicate_groups,
            queries_sql.NEAR_DUPLICATE_GROUPS_SQL,
            id="groups",
        ),
    ],
)
def test_query_matches_reference_sql(spark, data, query, sql):
    assert_same_table(
        query(spark, str(data)).toArrow(), run_sql(sql, data).to_arrow_table()
    )


def test_token_counts_match_reference_tokenizer(spark, data, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_PAIR_FILE))
    counts = {doc_id: len(tokenizer.encode(text)) for doc_id, text in texts.items()}
    assert {
        row[0]: row[1:] for row in queries.token_counts(spark, str(data)).collect()
    } == {
        doc_id: (len(texts[doc_id].encode()), count, count > 1024)
        for doc_id, count in counts.items()
    }


def test_sentencepiece_ids_match_reference_tokenizer(spark, data, texts):
    tokenizer = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCEPIECE_FILE)
    )
    result = queries.sentencepiece_ids(spark, str(data)).collect()
    assert {row.doc_id: row.ids for row in result} == {
        doc_id: tokenizer.encode(text) for doc_id, text in texts.items()
    }
    assert all(row.round_trip and row.n_pieces == len(row.ids) for row in result)


def test_predicts_quality_of_held_out_documents(spark, data, texts):
    labels = dict(run_sql("SELECT doc_id, quality FROM labels", data).fetchall())
    result = queries.quality_scores(spark, str(data)).collect()
    assert sorted(row.doc_id for row in result) == sorted(texts)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in result
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in result
    )
    for quality in (0, 1):
        held_out = [
            row for row in result if row.held_out and labels.get(row.doc_id) == quality
        ]
        assert (
            sum(row.predicted == quality for row in held_out) >= 0.9 * len(held_out) > 0
        )


def test_removed_spans_account_for_deleted_text(spark, data, texts):
    result = queries.repeated_passages(spark, str(data)).collect()
    assert sorted(row.doc_id for row in result) == sorted(texts)
    assert all(
        len(row.text or "") + row.n_removed_chars == len(texts[row.doc_id])
        for row in result
    )
    spans = [(row.doc_id, span) for row in result for span in row.removed]
    assert spans
    for doc_id, span in spans:
        prefix = texts[doc_id][span.start : span.end].casefold().split()[:50]
        assert (
            prefix
            == texts[span.first_doc_id][span.first_start :].casefold().split()[:50]
        )
        assert len(prefix) == 50 and (span.first_doc_id, span.first_start) < (
            doc_id,
            span.start,
        )


def test_shards_cover_all_documents_with_contiguous_slots(spark, data, texts):
    result = queries.document_shards(spark, str(data)).collect()
    assert {row.doc_id: (row.size, row.text_crc32) for row in result} == {
        doc_id: (len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    slots_by_shard = defaultdict(list)
    for row in result:
        slots_by_shard[row.shard].append(row.slot)
    assert sorted(slots_by_shard) == list(range(8))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert {row.grown_shard for row in result if row.grown_shard != row.shard} == {8}


def test_query_runs_from_cli(spark, data, texts, tmp_path):
    main(["shared_lines", str(data), "--output", f"{tmp_path}/out"])
    assert spark.read.parquet(f"{tmp_path}/out").count() == len(texts)
