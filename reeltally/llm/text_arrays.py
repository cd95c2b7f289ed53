"""Helpers for tasks that process Arrow batches of text."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_SLICE_BYTES = 2 * 2**20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes unless the session already sets a limit.

    Several copies of each batch exist across the JVM and Python, all of them off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(2 * _SLICE_BYTES))


def iter_utf8_texts(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text as UTF-8 bytes, treating null as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def make_text_udf(
    func: Callable[[bytes], object], result_ddl: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to the UTF-8 bytes of each text.

    The UDF is marked nondeterministic only to stop the optimizer from copying it into a filter and
    evaluating it twice.
    """
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        results = (
            pa.array([func(text) for text in text_slice], arrow_type)
            for text_slice in iter_text_slices(iter_utf8_texts(texts))
        )
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return arrow_udf(process_batch, result_type).asNondeterministic()


def iter_text_slices(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    """Yield texts in lists of about two megabytes to keep intermediate arrays small."""
    text_slice, size = [], 0
    for text in texts:
        text_slice.append(text)
        size += len(text)
        if size >= _SLICE_BYTES:
            yield text_slice
            text_slice, size = [], 0
    if text_slice:
        yield text_slice


def split_texts(
    texts: Sequence[bytes], find_boundaries: Callable[[bytes], np.ndarray]
) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly into words without allocating a Python object per word.

    ``find_boundaries`` takes the concatenated texts and returns the byte offsets where words start.
    The words of text ``i`` are ``words[bounds[i]:bounds[i + 1]]``.
    """
    joined = b"".join(texts)
    text_offsets = np.cumsum([0, *map(len, texts)])
    is_boundary = np.zeros(len(joined) + 1, bool)
    is_boundary[text_offsets] = is_boundary[find_boundaries(joined)] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(joined)]
    words = pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)
    return words, np.searchsorted(offsets, text_offsets)


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram of ``hashes`` along the first axis, in order."""
    count = max(len(hashes) - ngram_size + 1, 0)
    ngram_hashes = hashes[:count]
    for offset in range(1, ngram_size):
        ngram_hashes = ngram_hashes * _GOLDEN_RATIO_64 + hashes[offset : offset + count]
    return mix64(ngram_hashes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * _SPLITMIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _SPLITMIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))
