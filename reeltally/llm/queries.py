"""Predefined queries that apply each corpus operator to a full table in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
)

from reeltally.llm import corpus, pieces, sharding, warc
from reeltally.llm.corpus import read_corpus_table
from reeltally.llm.decontamination import find_leaks
from reeltally.llm.line_dedup import drop_duplicate_lines
from reeltally.llm.near_duplicates import find_near_duplicates
from reeltally.llm.piece_model import SentencePieceModel
from reeltally.llm.quality import score_quality
from reeltally.llm.repeats import remove_duplicate_passages
from reeltally.llm.token_counts import count_tokens
from reeltally.llm.top_k import quantize, top_k
from reeltally.sources.scratch import create_scratch_folder

CONTEXT_TOKENS = 1024
SHARDS = 8
QUANTIZATION_SCALE = 64
QUERY_STRIDE = 20
NEIGHBOURS = 20


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 or more words that already occur earlier in the corpus."""
    cleaned = remove_duplicate_passages(
        read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    )
    removed_chars = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return cleaned.select(
        "doc_id", removed_chars.alias("n_removed_chars"), "removed", "text"
    )


def archived_pages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write pages to WARC archives with payload deduplication, then read and index the records."""
    output = output or f"{create_scratch_folder(spark, 'archives')}/pages"
    warc.write_archives(read_corpus_table(spark, folder, "pages"), output)
    return warc.index_records(warc.read_archives(spark, output)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's benchmark contamination: words and items matched by word 10-grams."""
    docs, items = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_leaks(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def sentencepiece_ids(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode each document to SentencePiece ids and check that they decode to the original text."""
    model = SentencePieceModel(
        corpus.resolve_tokenizer_path(corpus.SENTENCEPIECE_FILE, tokenizers)
    )
    return pieces.encode_and_verify(
        read_corpus_table(spark, folder, "documents"), model
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context length."""
    counts = count_tokens(
        read_corpus_table(spark, folder, "documents"),
        corpus.resolve_tokenizer_path(corpus.BYTE_PAIR_FILE, tokenizers),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Count the boilerplate lines dropped from each document and hash the remaining text."""
    docs = read_corpus_table(spark, folder, "documents")
    cleaned = drop_duplicate_lines(docs.select("doc_id", "text"))
    digest = sha2(coalesce("text", lit("")), 256)
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the 20% holdout."""
    docs = read_corpus_table(spark, folder, "documents")
    return score_quality(docs, corpus.read_training_labels(spark, folder)).select(
        "doc_id",
        corpus.is_held_out().alias("held_out"),
        "score",
        col("accepted").cast("int").alias("predicted"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th embedding by quantized inner product."""
    vectors = read_corpus_table(spark, folder, "embeddings").select(
        "vec_id", quantize(col("embedding"), QUANTIZATION_SCALE).alias("vector")
    )
    return top_k(vectors.filter(col("vec_id") % QUERY_STRIDE == 0), vectors, NEIGHBOURS)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one retained per group."""
    return find_near_duplicates(read_corpus_table(spark, folder, "documents")).drop(
        "document"
    )


def document_shards(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write 8 shards and return each document's shard, slot and shard after resharding to 9."""
    output = output or f"{create_scratch_folder(spark, 'shards')}/documents"
    docs = read_corpus_table(spark, folder, "documents")
    utf8 = coalesce("text", lit("")).cast("binary")
    return sharding.write_shards(
        docs, output, sharding.uniform_shard_weights(SHARDS)
    ).select(
        "doc_id",
        (octet_length(utf8).cast("long") + 1).alias("size"),
        crc32(utf8).alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        "slot",
        sharding.shard_for_key(
            col("doc_id"), sharding.uniform_shard_weights(SHARDS + 1)
        ).alias("grown_shard"),
    )
