"""Detect benchmark contamination in training documents using winnowing.

Documents and benchmark items are fingerprinted with the minimum k-gram hash of each window of words
(Schleimer, Wilkerson and Aiken, 2003). Identical windows select the same k-gram, so every shared
window has a shared fingerprint. After a join on fingerprint, each hit is expanded to the candidate
windows that could have selected it, and those are compared word for word. Hashes only generate
candidates, so collisions cannot cause false matches.
"""

import string
from collections.abc import Sequence
from functools import partial

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    inline,
    lit,
    pmod,
    sort_array,
    split,
    struct,
    when,
)

from reeltally.llm.documents import document_key, exclude_documents
from reeltally.llm.spans import merge_spans
from reeltally.llm.text_arrays import hash_ngrams, hash_words, mix64, make_text_udf
from reeltally.operators.skew import skew_join
from reeltally.sources.scratch import materialize, materialize_result

# Caps the Bloom filter at 32 MB. A larger benchmark sends more false positives to the join, but
# never causes false negatives.
MAX_FILTER_WORDS = 2**22

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


def remove_contaminated(
    docs: DataFrame, items: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the documents in which ``find_leaks`` finds a match, leaving other rows unchanged."""
    return exclude_documents(
        docs, find_leaks(docs, items, window).filter(col("n_hit") > 0)
    )


@materialize_result
def find_leaks(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Find the spans where a document shares ``window`` consecutive words with a benchmark item.

    ``items`` has the columns ``item_id`` and ``text``. Words are runs of digits, letters and
    non-ASCII characters, with A-Z lowercased. An item shorter than the window must match in full.
    Null or empty text has no words in either input. An item with a null id still matches but is
    omitted from ``item_ids``.

    Returns one row per row of ``docs``, including duplicates, with only these columns:
    ``document``, ``doc_id``, ``n_words``, ``n_hit`` (number of words in a matching window),
    ``spans`` (matches as zero-based, end-exclusive word offsets) and the sorted ``item_ids``.
    """
    if window < 1:
        raise ValueError(f"A window needs at least one word, not {window}")
    windows_udf = make_text_udf(
        partial(_build_benchmark_windows, window=window),
        "array<struct<fingerprint long, bits long, lead int, length int, words string>>",
    )
    windows = materialize(items.select("item_id", inline(windows_udf("text"))))
    count, lengths = windows.agg(F.count("*"), collect_set("length")).first()
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(windows, count)
    )
    scan_udf = make_text_udf(
        partial(_scan, lengths=lengths, known=bloom_filter),
        "n_words long, hits array<struct<fingerprint long, at int, origin int, context string>>",
    )
    scanned = materialize(docs.select(document_key(), scan_udf("text").alias("scan")))
    bloom_filter.unpersist()

    hits = scanned.select("document", inline("scan.hits"))
    return scanned.join(
        _summarize_leaks(_match_benchmark_windows(hits, windows)), "document", "left"
    ).select(
        "document",
        "document.doc_id",
        "scan.n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("spans", array()).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def _match_benchmark_windows(hits: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the exact matches of benchmark windows around each fingerprint hit.

    Each hit joins only to the few distinct alignments of its fingerprint, which bounds the fan-out
    regardless of how many items share that fingerprint.
    """
    alignments = windows.select("fingerprint", "lead", "length").distinct()
    start = col("at") - col("lead")
    words = F.slice(split("context", " "), start - col("origin") + 1, "length")
    candidates = skew_join(hits, alignments, "fingerprint").select(
        "document",
        start.alias("start"),
        (start + col("length")).alias("end"),
        when(start >= col("origin"), array_join(words, " ")).alias("words"),
    )
    return skew_join(candidates, windows.select("words", "item_id").distinct(), "words")


def _summarize_leaks(matches: DataFrame) -> DataFrame:
    spans = merge_spans(matches, collect_set("item_id").alias("item_ids"))
    return spans.groupBy("document").agg(
        F.sum(col("end") - col("start")).alias("n_hit"),
        sort_array(collect_list(struct("start", "end"))).alias("spans"),
        sort_array(array_distinct(flatten(collect_list("item_ids")))).alias("item_ids"),
    )


def _build_bloom_filter(windows: DataFrame, count: int) -> np.ndarray:
    """Build a size-capped Bloom filter of benchmark fingerprints to avoid shuffling non-matches."""
    bloom_filter = np.zeros(min(4 * count + 1, MAX_FILTER_WORDS), np.int64)
    slot = pmod("fingerprint", lit(len(bloom_filter))).alias("slot")
    slot_masks = windows.groupBy(slot).agg(bit_or("bits").alias("bits")).toArrow()
    bloom_filter[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
    return bloom_filter


def _compute_bloom_masks(fingerprints: np.ndarray) -> np.ndarray:
    """Return the mask of up to four bits that each fingerprint sets in its Bloom filter word."""
    return np.bitwise_or.reduce(
        [1 << (fingerprints >> shift & 63) for shift in (40, 46, 52, 58)]
    )


def _get_kgram_size(length: int) -> int:
    return length // 2 + 1


def _winnow(hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and fingerprint of the minimum k-gram in each window of ``length`` words."""
    kgram_hashes = hash_ngrams(hashes, _get_kgram_size(length))
    offsets = sliding_window_view(
        kgram_hashes, length - _get_kgram_size(length) + 1
    ).argmin(axis=1)
    positions = np.arange(len(offsets)) + offsets
    return positions, mix64(kgram_hashes[positions] + np.uint64(length)).view(np.int64)


def _build_benchmark_windows(text: bytes, window: int) -> list[tuple]:
    words = text.translate(_NORMALIZE).split()
    if not words:
        return []
    length = min(window, len(words))
    positions, fingerprints = _winnow(hash_words(words), length)
    selected_kgrams = zip(
        positions, fingerprints, _compute_bloom_masks(fingerprints), strict=True
    )
    return [
        (
            fingerprint,
            mask,
            position - start,
            length,
            b" ".join(words[start : start + length]),
        )
        for start, (position, fingerprint, mask) in enumerate(selected_kgrams)
    ]


def _scan(
    text: bytes, lengths: Sequence[int], known: Broadcast
) -> tuple[int, list[tuple]]:
    """Return the word count and each fingerprint that passes the Bloom filter, with its context."""
    words = text.translate(_NORMALIZE).split()
    hashes, hits = hash_words(words), []
    for length in (length for length in lengths if length <= len(words)):
        positions, fingerprints = _winnow(hashes, length)
        is_new = np.append(True, positions[1:] != positions[:-1])
        positions = positions[is_new]
        fingerprints = fingerprints[is_new]
        masks = _compute_bloom_masks(fingerprints)
        is_candidate = known.value[fingerprints % len(known.value)] & masks == masks
        for position, fingerprint in zip(
            positions[is_candidate], fingerprints[is_candidate], strict=True
        ):
            context_start = max(position + _get_kgram_size(length) - length, 0)
            context = b" ".join(words[context_start : position + length]).decode(
                errors="replace"
            )
            hits.append((fingerprint, position, context_start, context))
    return len(words), hits
