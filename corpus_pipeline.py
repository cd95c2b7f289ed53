"""From raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve the input columns. See each stage's operator for how it handles null, empty
and duplicate rows. An empty input produces an empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from reeltally.llm import corpus, pieces
from reeltally.llm.decontamination import remove_contaminated
from reeltally.llm.line_dedup import drop_duplicate_lines
from reeltally.llm.near_duplicates import remove_near_duplicates
from reeltally.llm.piece_model import SentencePieceModel
from reeltally.llm.quality import remove_low_quality
from reeltally.session import get_session
from reeltally.sources.scratch import materialize_result


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels in ``sf_dir``."""
    return remove_low_quality(docs, corpus.read_training_labels(spark, sf_dir))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines duplicated across many documents and recompute ``n_chars`` if present."""
    deduped = drop_duplicate_lines(docs, with_counts=False)
    if "n_chars" not in docs.columns:
        return deduped
    return deduped.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id from each cluster of near-duplicates."""
    return remove_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``."""
    return remove_contaminated(
        docs, corpus.read_corpus_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document with SentencePiece and decode it as a round-trip check."""
    model = SentencePieceModel(corpus.resolve_tokenizer_path(corpus.SENTENCEPIECE_FILE))
    return pieces.encode_and_verify(docs, model)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("minhash_near_dedup", dedup_documents),
    ("benchmark_decontamination", decontaminate),
    ("sentencepiece", tokenize),
]


@materialize_result
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = corpus.read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = materialize_result(stage)(spark, docs, sf_dir)
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the token ids, as Parquet")
    args = parser.parse_args()
    run(get_session(), args.data).write.parquet(args.output)
