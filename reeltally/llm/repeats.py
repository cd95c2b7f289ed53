"""Passage deduplication by hashing paragraphs, lines, sentences or fragments.

Passages are compared by digest only. The first occurrence of each digest is found with partial
aggregation, so even a passage present in a third of the corpus shuffles only one row per task.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    min_by,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from reeltally.llm.documents import (
    document_key,
    select_keyed_texts,
    unpack_rows,
    join_document_results,
)
from reeltally.llm.lookups import prepare_lookup_table
from reeltally.llm.spans import merge_spans
from reeltally.llm.text_arrays import (
    hash_ngrams,
    hash_words,
    make_text_udf,
    iter_utf8_texts,
)
from reeltally.operators.skew import skew_join
from reeltally.sources.scratch import materialize, materialize_result

UNITS = ("paragraph", "line", "sentence", "fragment")

_DIGESTS_SCHEMA = "high array<long>, low array<long>, start array<int>, end array<int>"

# The ideographic space is the highest whitespace code point.
_IS_SPACE = np.array([chr(code).isspace() for code in range(ord("　") + 2)])
_SENTENCE_TERMINATORS = np.array([ord(char) for char in ".!?。！？"], np.uint32)


def remove_duplicate_passages(
    docs: DataFrame,
    unit: str = "fragment",
    min_words: int = 50,
    rank: Column | None = None,
) -> DataFrame:
    """Remove the passages found by ``find_duplicate_passages`` from ``text``, keeping all rows.

    ``removed`` lists the removed spans with their offsets in the original text, replacing any
    existing column of that name. Other columns pass through. Null and empty texts are unchanged.
    """
    span = struct("start", "end", "first_doc_id", "first_start")
    spans_by_doc = find_duplicate_passages(docs, unit, min_words, rank).groupBy(
        "document"
    )
    joined = join_document_results(
        docs, spans_by_doc.agg(sort_array(collect_list(span)).alias("removed"))
    )
    text = arrow_udf(_remove_spans, "string")(
        "row.text", "removed.start", "removed.end"
    )
    return unpack_rows(joined, text=text, removed=coalesce("removed", array()))


@materialize_result
def find_duplicate_passages(
    docs: DataFrame,
    unit: str = "fragment",
    min_words: int = 50,
    rank: Column | None = None,
) -> DataFrame:
    """Find passages that already occur earlier in the corpus, including in the same document.

    Paragraphs end at an empty line, lines at a line feed, and sentences at a line feed or a word
    ending in ``.``, ``!`` or ``?``. In fragment mode, every sliding window of ``min_words`` words
    is a unit, so any duplicate of at least that length is matched in full, regardless of sentence
    boundaries or line wrapping.

    Units are compared after normalizing case and whitespace. A unit shorter than ``min_words`` is
    extended backwards to that length, so a common phrase only matches as part of a longer duplicate
    passage. The retained occurrence is the first by ``rank`` (nulls first), then document, then
    offset. Duplicate rows count as one document and are not matched against each other.

    Returns one row per passage: ``document``, ``start`` and ``end`` as zero-based code point
    offsets, and the ``first_doc_id`` and ``first_start`` of the earliest occurrence of its first
    unit. Passages include trailing whitespace.
    """
    if unit not in UNITS or min_words < 1:
        raise ValueError(f"The unit must be one of {UNITS} and min_words at least 1")
    rank = lit(0) if rank is None else rank
    if unit == "fragment":
        passages = _find_duplicate_window_passages(docs, min_words, rank)
    else:
        hash_udf = make_text_udf(
            partial(_hash_units, unit=unit, min_words=min_words), _DIGESTS_SCHEMA
        )
        units = _materialize_units(docs, document_key(), rank, hash_udf("text"))
        passages = _merge_into_passages(
            _find_later_occurrences(units, _find_first_occurrences(units))
        )
    return passages.select(
        "document",
        "start",
        "end",
        col("first.document.doc_id").alias("first_doc_id"),
        col("first.start").alias("first_start"),
    )


def _find_duplicate_window_passages(
    docs: DataFrame, min_words: int, rank: Column
) -> DataFrame:
    """Find passages of duplicate ``min_words``-word windows without generating a row per window.

    Each window belongs to one fragment, and identical windows belong to fragments with the same
    anchor. A fragment with an earlier copy is a duplicate in full. Any other fragment can only
    share a window with a different fragment that has the same anchor, so only those are compared
    window by window.
    """
    fragments = _find_candidate_fragments(docs, min_words, rank)
    extra_aggs = F.min("anchor").alias("anchor"), min_by("end", _position_key()).alias(
        "first_end"
    )
    originals = materialize(_find_first_occurrences(fragments, *extra_aggs))
    windows = _extract_fragment_windows(
        _filter_shared_anchors(originals), docs, min_words
    )
    duplicate_windows = materialize(
        _find_later_occurrences(windows, _find_first_occurrences(windows))
    )
    passages = _merge_into_passages(
        _find_later_occurrences(fragments, originals).unionByName(duplicate_windows)
    )

    # A fragment's first window may occur earlier than the first occurrence of the whole fragment.
    earlier_positions = duplicate_windows.select(
        _position_key().alias("first"), col("first").alias("older")
    )
    joined = skew_join(passages, earlier_positions.distinct(), "first", "left")
    return joined.withColumn("first", coalesce("older", "first"))


@materialize_result
def _find_candidate_fragments(
    docs: DataFrame, min_words: int, rank: Column
) -> DataFrame:
    """Return fragments with a non-unique anchor, as only these can contain duplicate windows."""
    hash_udf = make_text_udf(
        partial(_hash_fragments, min_words=min_words),
        f"anchor array<long>, {_DIGESTS_SCHEMA}",
    )
    return _filter_shared_anchors(
        _materialize_units(docs, document_key(), rank, hash_udf("text"))
    )


def _filter_shared_anchors(fragments: DataFrame) -> DataFrame:
    shared_anchors = fragments.groupBy("anchor").count().where(col("count") > 1)
    return skew_join(fragments, shared_anchors.select("anchor"), "anchor")


def _extract_fragment_windows(
    originals: DataFrame, docs: DataFrame, min_words: int
) -> DataFrame:
    """Expand the given first occurrences of fragments into one unit row per window."""
    span = struct("first.start", col("first_end").alias("end"))
    spans_by_doc = originals.groupBy("first.document", "first.rank").agg(
        collect_list(span).alias("at")
    )
    span_lookup = prepare_lookup_table(
        spans_by_doc.select("document", "rank", "at.start", "at.end")
    )
    result_type = DataType.fromDDL(_DIGESTS_SCHEMA)
    arrow_type = to_arrow_type(result_type)

    def hash_batch_windows(
        texts: pa.Array, starts: pa.Array, ends: pa.Array
    ) -> pa.Array:
        rows = zip(
            iter_utf8_texts(texts), starts.to_pylist(), ends.to_pylist(), strict=True
        )
        return pa.array([_hash_windows(*row, min_words) for row in rows], arrow_type)

    digests = arrow_udf(hash_batch_windows, result_type).asNondeterministic()(
        "text", "start", "end"
    )
    texts = select_keyed_texts(docs).join(span_lookup, "document")
    return _materialize_units(texts, col("document"), col("rank"), digests)


def _materialize_units(
    texts: DataFrame, document: Column, rank: Column, digests: Column
) -> DataFrame:
    """Explode the parallel arrays in ``digests`` to one row per unit and materialize the result."""
    arrays = texts.select(document, rank.alias("rank"), digests.alias("units"))
    arrays = arrays.select("document", "rank", "units.*")
    units = inline(arrays_zip(*arrays.drop("document", "rank").columns))
    return materialize(arrays.select("document", "rank", units))


def _position_key() -> Column:
    return struct("rank", "document", "start")


def _find_first_occurrences(units: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the ``first`` position and number of ``occurrences`` of each digest."""
    return units.groupBy("high", "low").agg(
        F.min(_position_key()).alias("first"),
        count("*").alias("occurrences"),
        *extra_aggs,
    )


def _find_later_occurrences(
    units: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    """Return the units that occur after the ``first`` position of their digest."""
    duplicate_digests = first_occurrences.where(col("occurrences") > 1).select(
        "high", "low", "first"
    )
    duplicates = skew_join(units, duplicate_digests, ["high", "low"]).where(
        _position_key() != col("first")
    )
    return duplicates.select("document", "rank", "start", "end", "first")


def _merge_into_passages(duplicates: DataFrame) -> DataFrame:
    first_occurrence = min_by("first", struct("start", "end")).alias("first")
    return merge_spans(duplicates.drop("rank"), first_occurrence)


class _WordIndex:
    """Word offsets in a text. Unlike ``ends``, ``starts`` has a final sentinel: the text length."""

    def __init__(self, utf8: bytes):
        text = utf8.decode(errors="replace")
        self.codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        is_space = _IS_SPACE.take(self.codes, mode="clip")
        boundaries = np.flatnonzero(np.diff(is_space, prepend=True, append=True))
        self.starts = np.append(boundaries[::2], len(self.codes))
        self.ends = boundaries[1::2]
        self.plain = f" {' '.join(text.casefold().split())} ".encode()

    def digests(self, begin: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each word range's 128-bit digest, as high and low halves, and its offsets."""
        normalized, starts = self.plain, self.starts
        space_offsets = np.flatnonzero(np.frombuffer(normalized, np.uint8) == ord(" "))
        bounds = zip(
            space_offsets[begin].tolist(), space_offsets[stop].tolist(), strict=True
        )
        digests = b"".join(
            [xxhash.xxh3_128_digest(normalized[left:right]) for left, right in bounds]
        )
        high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
        return high, low, starts[begin].astype(np.int32), starts[stop].astype(np.int32)


def _hash_units(
    utf8: bytes, unit: str, min_words: int
) -> tuple[np.ndarray, ...] | None:
    """Return the digest and offsets of each paragraph, line or sentence."""
    words = _WordIndex(utf8)
    if len(words.ends) < min_words:
        return None

    line_feeds = np.flatnonzero(words.codes == ord("\n"))
    is_unit_end = np.diff(np.searchsorted(line_feeds, words.starts)) >= (
        2 if unit == "paragraph" else 1
    )
    if unit == "sentence":
        is_unit_end |= (
            words.codes[words.ends - 1] == _SENTENCE_TERMINATORS[:, None]
        ).any(axis=0)
    is_unit_end[-1] = True
    stop = np.flatnonzero(is_unit_end) + 1
    begin = np.minimum(np.append(0, stop[:-1]), stop - min_words)
    return words.digests(begin[begin >= 0], stop[begin >= 0])


def _hash_fragments(utf8: bytes, min_words: int) -> tuple[np.ndarray, ...] | None:
    """Return the anchor, digest and offsets of each fragment.

    A window's anchor is its minimizer: the lowest hash of its n-grams, with n just over half of
    ``min_words``. It therefore depends only on the window's own words. A fragment consists of the
    windows whose anchor is at the same text position, taking the leftmost on ties. The anchor has
    a different offset within each of those windows, so no two of them are identical.
    """
    words = _WordIndex(utf8)
    if len(words.ends) < min_words:
        return None

    ngrams_per_window = (min_words + 1) // 2
    ngram_hashes = hash_ngrams(
        hash_words(words.plain.split()), min_words - ngrams_per_window + 1
    )
    anchors = sliding_window_view(ngram_hashes, ngrams_per_window).min(axis=1)
    is_fragment_end = np.append(anchors[1:] != anchors[:-1], True) | (
        anchors == ngram_hashes[: len(anchors)]
    )
    last_windows = np.flatnonzero(is_fragment_end)
    begin = np.append(0, last_windows[:-1] + 1)
    return anchors[last_windows].view(np.int64), *words.digests(
        begin, last_windows + min_words
    )


def _hash_windows(
    utf8: bytes, starts: list[int], ends: list[int], min_words: int
) -> tuple[np.ndarray, ...]:
    """Return the digest and offsets of each window contained in one of the given spans."""
    words = _WordIndex(utf8)
    first, stop = np.searchsorted(words.starts, [starts, ends])
    begin = np.concatenate(list(map(np.arange, first, stop - min_words + 1)))
    return words.digests(begin, begin + min_words)


def _remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    def remove_from_text(
        text: pa.Scalar, span_starts: list[int] | None, span_ends: list[int]
    ) -> bytes | None:
        if not span_starts:
            return text.as_py()
        decoded = text.as_py().decode(errors="replace")
        retained_ranges = zip(
            [0, *span_ends], [*span_starts, len(decoded)], strict=True
        )
        return "".join(decoded[left:right] for left, right in retained_ranges).encode()

    cleaned = map(
        remove_from_text,
        texts.cast(pa.large_binary()),
        starts.to_pylist(),
        ends.to_pylist(),
    )
    return pa.array(cleaned, pa.binary(), size=len(texts)).view(pa.string())
