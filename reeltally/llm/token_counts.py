"""Exact token counts, including for documents too long to encode in a single call.

Long texts are split into overlapping chunks, which separate tasks encode with offsets. A tokenizer
splits its input into words from left to right and then encodes each word independently. Once two
adjacent chunks agree on a word boundary far enough from their ends to be unaffected by chunking,
the right chunk therefore tokenizes exactly as the full text would, and the counts are merged at
that boundary. If any adjacent chunks have no such boundary, the text is retried with larger
overlaps, in the worst case as a single chunk.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    arrow_udf,
    coalesce,
    col,
    every,
    inline,
    isnotnull,
    isnull,
    lead,
    length,
    lit,
    map_keys,
    octet_length,
    try_element_at,
    when,
)

from reeltally.llm.documents import select_keyed_texts
from reeltally.llm.text_arrays import iter_text_slices, make_text_udf, iter_utf8_texts
from reeltally.llm.token_counters import TokenCounter, make_counter_factory
from reeltally.operators.skew import repartition_for_parallelism
from reeltally.sources.scratch import materialize, materialize_result

_CHUNK_GROWTH_FACTOR = 8


@materialize_result
def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    chunk_chars: int = 32_768,
    overlap_chars: int = 128,
) -> DataFrame:
    """Count tokens per document, matching the tokenizer library's result for the full text.

    Uses ``tokenizers`` for a ``.json`` file and ``sentencepiece`` for a ``.model`` file, without
    padding, truncation or adding special tokens. Texts longer than ``chunk_chars`` code points are
    split into chunks that extend ``overlap_chars`` past each split point.

    Returns only ``doc_id``, ``n_bytes`` and ``n_tokens`` for every input row, including duplicates.
    A null text is treated as empty and has no tokens.
    """
    if not 0 < 2 * overlap_chars <= chunk_chars:
        raise ValueError("The overlap must be positive and at most half of a chunk")
    counter_factory = make_counter_factory(tokenizer_file)

    def count_unchunked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = counter_factory()
        for texts in batches:
            counts = map(counter.count, iter_text_slices(iter_utf8_texts(texts)))
            yield pa.chunked_array(counts, pa.int64()).combine_chunks()

    is_long = length("text") > chunk_chars
    rows = materialize(
        select_keyed_texts(docs).select(
            "document",
            coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
            arrow_udf(count_unchunked, "long")(when(~is_long, col("text"))).alias(
                "whole"
            ),
            when(is_long, col("text")).alias("text"),
        )
    )
    pending = rows.filter(isnotnull("text")).select("document", "text")
    attempts = []
    while True:
        attempt = materialize(
            _merge_chunk_counts(
                _tokenize_chunks(pending, counter_factory, chunk_chars, overlap_chars)
            )
        )
        attempts.append(attempt.filter("aligned"))
        failed = attempt.filter(~col("aligned"))
        if failed.isEmpty():
            break
        pending = rows.select("document", "text").join(failed, "document", "left_semi")
        overlap_chars *= _CHUNK_GROWTH_FACTOR
        chunk_chars = max(chunk_chars, 2 * overlap_chars)
    return rows.join(reduce(DataFrame.union, attempts), "document", "left").select(
        "document.doc_id", "n_bytes", coalesce("spliced", "whole").alias("n_tokens")
    )


def _tokenize_chunks(
    texts: DataFrame,
    counter_factory: Callable[[], TokenCounter],
    chunk_chars: int,
    overlap_chars: int,
) -> DataFrame:
    """Return each chunk's token count and the word boundaries in its head and tail overlaps."""
    split_udf = make_text_udf(
        partial(_split_into_chunks, size=chunk_chars, overlap=overlap_chars),
        "array<struct<origin long, chunk string>>",
    )

    def encode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        boundary_map_type = pa.map_(pa.int64(), pa.int64())
        result_type = pa.struct(
            {"tokens": pa.int64(), "head": boundary_map_type, "tail": boundary_map_type}
        )
        summarize = partial(_summarize_chunk, counter_factory(), 2 * overlap_chars)
        for origins, chunks in batches:
            yield pa.array(
                map(summarize, origins.to_pylist(), chunks.to_pylist()), result_type
            )

    encode_udf = arrow_udf(
        encode, "tokens long, head map<long, long>, tail map<long, long>"
    )
    return (
        repartition_for_parallelism(
            texts.select("document", inline(split_udf("text"))), "document", "origin"
        )
        .dropDuplicates(["document", "origin"])
        .select("document", "origin", encode_udf("origin", "chunk").alias("encoded"))
        .select("document", "origin", "encoded.*")
    )


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Compute each document's ``spliced`` token count, valid only if its chunks are ``aligned``."""
    next_head = lead("head").over(Window.partitionBy("document").orderBy("origin"))
    shared_boundary = array_min(
        array_intersect(map_keys("tail"), map_keys("next_head"))
    )

    def count_tokens_before_boundary(map_col: str) -> Column:
        return try_element_at(map_col, shared_boundary)

    net_tokens = when(isnull("next_head"), col("tokens")).otherwise(
        count_tokens_before_boundary("tail") - count_tokens_before_boundary("next_head")
    )
    return (
        chunks.withColumn("next_head", next_head)
        .select("document", net_tokens.alias("share"))
        .groupBy("document")
        .agg(
            F.sum("share").alias("spliced"), every(isnotnull("share")).alias("aligned")
        )
    )


def _split_into_chunks(utf8: bytes, size: int, overlap: int) -> list[tuple[int, str]]:
    text = utf8.decode(errors="replace")
    bounds = (
        (max(start - overlap, 0), start + size + overlap)
        for start in range(0, len(text), size)
    )
    return [(origin, text[origin:end]) for origin, end in bounds]


def _summarize_chunk(
    counter: TokenCounter, shared_chars: int, origin: int, chunk: str
) -> tuple:
    """Return the token count, plus head and tail maps of safe word boundary to prior token count.

    Each boundary key packs the word's offset in the full text with the id of its first token.
    """
    ids, first_token_indices, starts = (
        np.array(values, np.int64) for values in counter.split(chunk)
    )
    boundary_keys = (origin + starts) << 32 | ids[first_token_indices]
    is_safe = (starts >= counter.margin) & (starts <= len(chunk) - counter.margin)

    def build_boundary_map(mask: np.ndarray) -> dict[int, int]:
        return dict(
            zip(
                boundary_keys[mask].tolist(),
                first_token_indices[mask].tolist(),
                strict=True,
            )
        )

    in_head = starts < shared_chars
    in_tail = starts >= len(chunk) - shared_chars
    return (
        len(ids),
        build_boundary_map(is_safe & in_head),
        build_boundary_map(is_safe & in_tail),
    )
