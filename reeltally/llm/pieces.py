"""Distributed SentencePiece encoding and decoding.

Texts are pre-tokenized into words at boundaries that no piece can span. The distinct words are
segmented with the DataFrame-based lattice and written to shared storage as one small lookup table
per input partition. A second pass encodes the texts using those tables. Neither the texts nor
individual word occurrences are shuffled.
"""

import json
from base64 import b64encode
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    bit_get,
    bit_or,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    get,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_replace,
    sequence,
    size,
    spark_partition_id,
    transform,
)
from sentencepiece import SentencePieceProcessor

from reeltally.llm.piece_lattice import segment_words
from reeltally.llm.piece_model import SPACE_MARK, SentencePieceModel
from reeltally.llm.task_files import resolve_filesystem
from reeltally.llm.text_arrays import (
    split_texts,
    iter_text_slices,
    configure_arrow_batch_size,
    iter_utf8_texts,
)
from reeltally.operators.skew import get_parallelism
from reeltally.sources import filesystem
from reeltally.sources.scratch import create_scratch_folder

# Number of input partitions that share a word's segmentation. Bounds the row count per hot key.
_PARTS_PER_GROUP = 64
# Each word expands to about 30 edges, so the lattice needs more tasks than its input size suggests.
_LATTICE_SPREAD = 4
_PAIR_SLOTS = 2**22
_CHARS_PER_STEP = 2**16
_MAX_HELD_WORDS = 1_000_000
_GLOSSARY = pa.schema({"word": pa.string(), "ids": pa.list_(pa.int32())})
# Append to a serialized model to disable its character map, dummy prefix and whitespace trimming.
_NO_NORMALIZATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


def encode(
    docs: DataFrame, model: SentencePieceModel, max_word_bytes: int = 512
) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column matching the ``sentencepiece`` library's output.

    No BOS or EOS token is added. Empty text produces an empty array and null text produces null.
    All rows and columns are preserved, except that an existing ``ids`` column is replaced.

    A word's lattice occupies a single row, so words longer than ``max_word_bytes`` fall back to the
    library. So do words missing from a task's lookup table, which keeps the result correct even if
    ``docs`` is partitioned differently on the second pass.
    """
    spark = docs.sparkSession
    configure_arrow_batch_size(spark)
    make_pretokenizer = partial(
        _PreTokenizer, model.serialized, _build_char_pair_filter(model)
    )
    folder = filesystem.qualify_path(
        spark, f"{create_scratch_folder(spark, 'glossaries')}/words"
    )
    words = docs.select(spark_partition_id().alias("part"), "text").mapInArrow(
        lambda batches: _extract_distinct_words(batches, make_pretokenizer()),
        "part int, word string",
    )
    _write_word_lookups(
        words.filter(octet_length("word") <= max_word_bytes), model, folder
    )
    make_encoder = partial(_PartitionEncoder, model.serialized, folder)

    def encode_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        encoder = make_encoder(make_pretokenizer())
        return (
            encoder.encode(partition_ids[0].as_py(), texts)
            for partition_ids, texts in batches
        )

    ids = arrow_udf(encode_batches, "array<int>")(spark_partition_id(), "text")
    return docs.withColumn("ids", ids)


def decode(ids: Column, model: SentencePieceModel) -> Column:
    """Decode an array of token ids to text, returning null for null input.

    Control tokens are dropped. Null and out-of-range ids decode as the unknown piece, and invalid
    UTF-8 bytes as the replacement character.
    """
    piece_bytes = model.spellings()
    vocab_json = json.dumps([b64encode(piece).decode() for piece in piece_bytes])
    vocab = from_json(lit(vocab_json), "array<binary>")
    unknown = lit(piece_bytes[model.unknown_id])
    pieces = transform(
        ids, lambda id_: coalesce(get(vocab, id_), unknown).cast("string")
    )
    text = make_valid_utf8(array_join(pieces, ""))
    return regexp_replace(text, r"\A ", "") if model.marks_start else text


def encode_and_verify(docs: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Encode each document and check that its ids decode to the original text.

    Returns ``doc_id``, ``n_pieces``, ``ids`` and ``round_trip``. The round trip fails when the
    model's normalization changes the text. Null text is treated as empty.
    """
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    return encode(texts, model).select(
        "doc_id",
        size("ids").cast("long").alias("n_pieces"),
        "ids",
        (decode(col("ids"), model) == col("text")).alias("round_trip"),
    )


def _write_word_lookups(
    words: DataFrame, model: SentencePieceModel, folder: str
) -> None:
    """Segment each word once per partition group and write a lookup table per input partition."""
    parallelism = get_parallelism(words.sparkSession)
    offset = col("part") % _PARTS_PER_GROUP
    grouped_words = (
        words.select(
            "word", (col("part") - offset).alias("group"), offset.alias("seat")
        )
        .repartition(_LATTICE_SPREAD * parallelism, "word", "group")
        .groupBy("word", "group")
        .agg(bit_or(expr("shiftleft(1L, seat)")).alias("seats"))
    )
    (
        segment_words(grouped_words, model)
        .withColumn("seat", explode(sequence(lit(0), lit(_PARTS_PER_GROUP - 1))))
        .filter(bit_get("seats", "seat") == 1)
        .select((col("group") + col("seat")).alias("part"), "word", "ids")
        .repartitionById(parallelism, "part")
        .write.partitionBy("part")
        .parquet(folder, compression="zstd")
    )


def _hash_char_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first * np.uint32(65_599) + second) & np.uint32(_PAIR_SLOTS - 1)


def _build_char_pair_filter(model: SentencePieceModel) -> np.ndarray:
    """Hash the adjacent character pairs in all pieces. A collision only skips a possible split."""
    pairs = {pair for piece in model.ids for pair in pairwise(map(ord, piece))}
    return _hash_char_pairs(*np.array(list(pairs), np.uint32).reshape(-1, 2).T)


class _PreTokenizer:
    """Normalizes texts and splits them between characters that are never adjacent in a piece."""

    def __init__(self, model_proto: bytes, pair_hashes: np.ndarray) -> None:
        self._library = SentencePieceProcessor(model_proto=model_proto)
        self._apart = np.ones(_PAIR_SLOTS, bool)
        self._apart[pair_hashes] = False

    def cut(self, texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Normalize the texts and yield the result of ``split_texts`` for each slice."""
        space_mark = SPACE_MARK.encode()
        normalized = (
            self._library.normalize(text).replace(space_mark, b" ") if text else text
            for text in iter_utf8_texts(texts)
        )
        return (
            split_texts(chunk, self._find_cuts)
            for chunk in iter_text_slices(normalized)
        )

    def _find_cuts(self, utf8: bytes) -> np.ndarray:
        code_points = np.frombuffer(utf8.decode().encode("utf-32-le"), np.uint32)
        is_word_start = np.zeros(len(code_points), bool)
        for i in range(0, len(code_points), _CHARS_PER_STEP):
            chunk = code_points[i : i + _CHARS_PER_STEP + 1]
            is_word_start[i + 1 : i + len(chunk)] = self._apart.take(
                _hash_char_pairs(chunk[:-1], chunk[1:])
            )
        is_boundary = np.zeros(len(utf8), bool)
        np.place(
            is_boundary, np.frombuffer(utf8, np.uint8) & 0xC0 != 0x80, is_word_start
        )
        return np.flatnonzero(is_boundary)


def _extract_distinct_words(
    batches: Iterator[pa.RecordBatch], pretokenizer: _PreTokenizer
) -> Iterator[pa.RecordBatch]:
    """Yield each partition's distinct words. Words may repeat after a full buffer is flushed."""
    empty = pa.array([], pa.string())

    def to_record_batch(part: pa.Scalar, words: pa.Array) -> pa.RecordBatch:
        return pa.record_batch({"part": pa.repeat(part, len(words)), "word": words})

    for part, partition_batches in groupby(batches, lambda batch: batch["part"][0]):
        buffer = empty
        for batch in partition_batches:
            slice_words = (
                pc.unique(words) for words, _ in pretokenizer.cut(batch["text"])
            )
            buffer = pc.unique(pa.chunked_array([buffer, *slice_words]))
            if len(buffer) >= _MAX_HELD_WORDS:
                yield to_record_batch(part, buffer)
                buffer = empty
        yield to_record_batch(part, buffer)


class _PartitionEncoder:
    """Encodes texts using their partition's word lookup table."""

    def __init__(
        self, model_proto: bytes, folder: str, pretokenizer: _PreTokenizer
    ) -> None:
        self._library = SentencePieceProcessor(
            model_proto=model_proto + _NO_NORMALIZATION
        )
        self._folder, self._cutter = folder, pretokenizer
        self._part = None
        self._glossary = _GLOSSARY.empty_table()

    def encode(self, part: int, texts: pa.Array) -> pa.Array:
        """Return the token ids for each text."""
        if part != self._part:
            self._part, self._glossary = part, self._read_glossary(part)
        ids = pa.concat_arrays(
            [self._join_words(*chunk) for chunk in self._cutter.cut(texts)]
        )
        return pa.ListArray.from_arrays(ids.offsets, ids.values, mask=texts.is_null())

    def _read_glossary(self, part: int) -> pa.Table:
        fs, path = resolve_filesystem(f"{self._folder}/part={part}")
        files = fs.get_file_info(FileSelector(path, allow_not_found=True))
        tables = [
            pq.ParquetFile(file.path, filesystem=fs)
            .read(use_threads=False)
            .cast(_GLOSSARY)
            for file in files
            if file.extension == "parquet"
        ]
        return pa.concat_tables([_GLOSSARY.empty_table(), *tables]).combine_chunks()

    def _join_words(self, words: pa.Array, text_offsets: np.ndarray) -> pa.Array:
        lookup = self._glossary
        indices = pc.index_in(words, lookup["word"])
        if indices.null_count:
            missing_words = pc.unique(words.filter(indices.is_null()))
            ids = self._library.encode(missing_words.to_pylist(), num_threads=1)
            lookup = pa.concat_tables(
                [lookup, pa.table([missing_words, ids], _GLOSSARY)]
            )
            indices = pc.index_in(words, lookup["word"])
        ids_per_word = lookup["ids"].take(indices).combine_chunks()
        ids = ids_per_word.values.to_numpy()
        offsets = ids_per_word.offsets.to_numpy()[text_offsets]
        # Collapse consecutive unknown tokens within a text into one.
        is_unknown = ids == self._library.unk_id()
        drop_indices = np.setdiff1d(
            np.flatnonzero(is_unknown[:-1] & is_unknown[1:]) + 1, offsets
        )
        offsets = (offsets - np.searchsorted(drop_indices, offsets)).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.delete(ids, drop_indices))
