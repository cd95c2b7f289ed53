"""End-to-end pipeline tests on the sample corpus with synthetic documents added."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.texts import DOCS_SCHEMA, make_edge_case_docs
from tests.support import get_sample_data_path

STAGES = [pytest.param(stage, id=name) for name, stage in corpus_pipeline.STAGES]


def test_pipeline_applies_every_stage(spark, tmp_path, piece_model):
    tables = {
        name: pq.read_table(get_sample_data_path("sf0.01") / f"{name}.parquet")
        for name in ("documents", "labels", "benchmark")
    }
    high_quality_ids = {
        row["doc_id"] for row in tables["labels"].to_pylist() if row["quality"]
    }
    originals = {
        row["text"]
        for row in tables["documents"].to_pylist()
        if row["doc_id"] in high_quality_ids
    }
    # Reverse the word order of high-quality documents to get text that does not overlap the corpus.
    new_texts = [
        " ".join(text.split()[::-1]) for text in sorted(originals) if len(text) > 1500
    ][::12]
    banner = " ".join(new_texts[9].split()[:8])
    synthetic_docs = {
        2001: new_texts[0],
        2002: "### ".join(new_texts[1].split()),
        2003: new_texts[2],
        2004: f"{new_texts[2]} The end.",
        2005: f"{new_texts[3]} {tables['benchmark']['text'][0]}",
        **{2006 + i: f"{banner}\n{new_texts[4 + i]}" for i in range(3)},
    }
    new_rows = [
        {"doc_id": doc_id, "text": text} for doc_id, text in synthetic_docs.items()
    ]
    sample = tables["documents"]
    tables["documents"] = pa.concat_tables(
        [sample, pa.Table.from_pylist(new_rows, sample.schema)]
    )
    for name, table in tables.items():
        pq.write_table(table, tmp_path / f"{name}.parquet")

    encoded = corpus_pipeline.run(spark, str(tmp_path)).collect()
    processor = SentencePieceProcessor(model_proto=piece_model.serialized)
    assert all(row.round_trip for row in encoded) and len(encoded) > 700
    assert {
        row.doc_id: processor.decode(row.ids) for row in encoded if row.doc_id > 2000
    } == {
        2001: new_texts[0],
        2003: new_texts[2],
        2006: new_texts[4],
        2007: new_texts[5],
        2008: synthetic_docs[2008],
    }


@pytest.mark.parametrize("stage", STAGES)
def test_stage_handles_edge_case_rows_and_empty_tables(spark, corpus, stage):
    folder = str(get_sample_data_path("sf0.001"))
    docs = corpus(make_edge_case_docs())
    result = stage(spark, docs, folder)
    assert stage is corpus_pipeline.tokenize or result.dtypes == docs.dtypes
    assert len(result.collect()) >= len(make_edge_case_docs()) - 1
    assert stage(spark, corpus([]), folder).isEmpty()


def test_line_dedup_updates_length_column(spark, frame):
    line = "a line that three documents share"
    docs = frame(
        [(n, f"{line}\né", 35) for n in range(3)], f"{DOCS_SCHEMA}, n_chars long"
    )
    cleaned = corpus_pipeline.dedup_lines(spark, docs, "")
    assert sorted(row.n_chars for row in cleaned.collect()) == [1, 1, 35]
