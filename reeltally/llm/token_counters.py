"""A common token counting interface for Hugging Face and SentencePiece tokenizers.

``count`` counts the tokens of full texts, and ``split`` splits a chunk into independently encoded
words. Within ``margin`` code points of either end of a chunk, word boundaries may differ from those
in the full text.
"""

import json
from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reeltally.llm.piece_model import is_unigram, get_normal_pieces
from reeltally.llm.text_arrays import split_texts

# How far beyond the longest special token a chunk boundary can affect word boundaries.
_LOOKAHEAD_CHARS = 8
_MAX_CACHED_WORDS = 1_000_000
_WORDS_PER_CALL = 10_000


class TokenizedChunk(NamedTuple):
    """A chunk's token ``ids``, plus the first token index and offset of each word but the first."""

    ids: Sequence[int]
    firsts: Sequence[int]
    starts: Sequence[int]


class HuggingFaceTokenCounter:
    """Token counter for a ``tokenizers`` file, whose pre-tokenizer defines the word boundaries.

    A plain byte-level tokenizer always starts a word at a space that follows a visible character.
    For such tokenizers, each task caches the token counts of the segments between those boundaries
    to avoid encoding them again.
    """

    def __init__(self, tokenizer_json: bytes) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_buffer(tokenizer_json)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self.margin = _LOOKAHEAD_CHARS + max(
            (len(token.content) for token in added_tokens), default=0
        )
        self._by_word = _splits_at_spaces(tokenizer)
        self._words = pa.array([], pa.string())
        self._counts = np.empty(0, np.int64)

    def count(self, texts: list[bytes]) -> Sequence[int]:
        """Return the token count of each text."""
        return (
            self._count_by_word(texts) if self._by_word else self._count_by_text(texts)
        )

    def split(self, chunk: str) -> TokenizedChunk:
        """Encode a chunk and return its token ids and word boundaries."""
        encoding = self._tokenizer.encode(chunk, add_special_tokens=False)
        first_token_indices = (np.flatnonzero(np.diff(encoding.word_ids)) + 1).tolist()
        return TokenizedChunk(
            encoding.ids,
            first_token_indices,
            [encoding.token_to_chars(i)[0] for i in first_token_indices],
        )

    def _count_by_text(self, texts: list[bytes]) -> list[int]:
        encode = partial(self._tokenizer.encode, add_special_tokens=False)
        return [len(encode(text.decode(errors="replace"))) for text in texts]

    def _count_by_word(self, texts: list[bytes]) -> np.ndarray:
        words, bounds = split_texts(texts, _find_space_boundaries)
        # Frequent words tend to appear first, so keep the oldest cache entries.
        cached_words = self._words[:_MAX_CACHED_WORDS]
        dict_encoded = pc.dictionary_encode(pa.concat_arrays([cached_words, words]))
        self._words = dict_encoded.dictionary
        batch_starts = range(len(cached_words), len(self._words), _WORDS_PER_CALL)
        new_counts = [
            self._count_words(self._words[i : i + _WORDS_PER_CALL])
            for i in batch_starts
        ]
        self._counts = np.concatenate([self._counts[: len(cached_words)], *new_counts])
        tokens_per_word = self._counts[
            dict_encoded.indices[len(cached_words) :].to_numpy()
        ]
        return np.diff(np.append(0, np.cumsum(tokens_per_word))[bounds])

    def _count_words(self, words: pa.Array) -> np.ndarray:
        decoded = [
            word.decode(errors="replace")
            for word in words.view(pa.binary()).to_pylist()
        ]
        encoding = self._tokenizer.encode(
            decoded, is_pretokenized=True, add_special_tokens=False
        )
        return np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(words))


class SentencePieceTokenCounter:
    """SentencePiece token counter. Words split between characters never adjacent in any piece.

    A unigram model accumulates scores over the full text, so rounding can affect any later
    segmentation choice. No boundary is safe in that case, and each chunk is treated as one word.
    """

    margin = _LOOKAHEAD_CHARS

    def __init__(self, model_proto: bytes) -> None:
        self._library = SentencePieceProcessor(model_proto=model_proto)
        self._pieces = (
            {} if is_unigram(self._library) else get_normal_pieces(self._library)
        )
        self._joined = {
            pair for piece in self._pieces.values() for pair in pairwise(piece)
        }

    def count(self, texts: list[bytes]) -> Sequence[int]:
        """Return the token count of each text."""
        return [
            len(self._library.encode(text.decode(errors="replace"))) for text in texts
        ]

    def split(self, chunk: str) -> TokenizedChunk:
        """Encode a chunk and return its token ids and word boundaries."""
        encoding = self._library.encode(chunk, return_type="offset_mapping")
        piece_pairs = enumerate(
            pairwise(map(self._pieces.get, encoding["ids"])), start=1
        )
        first_token_indices = [
            i
            for i, (prev_piece, piece) in piece_pairs
            if prev_piece and piece and (prev_piece[-1], piece[0]) not in self._joined
        ]
        return TokenizedChunk(
            encoding["ids"],
            first_token_indices,
            [encoding["offsets"][i][0] for i in first_token_indices],
        )


TokenCounter = HuggingFaceTokenCounter | SentencePieceTokenCounter


def make_counter_factory(tokenizer_file: str) -> Callable[[], TokenCounter]:
    """Return a counter factory that embeds the file contents, so executors need no file access."""
    path = Path(tokenizer_file)
    counter_cls = {
        ".json": HuggingFaceTokenCounter,
        ".model": SentencePieceTokenCounter,
    }.get(path.suffix)
    if counter_cls is None:
        raise ValueError(
            f"A tokenizer file must end in .json or .model, unlike {path.name}"
        )
    return partial(counter_cls, path.read_bytes())


def _splits_at_spaces(tokenizer: Tokenizer) -> bool:
    config = (
        json.loads(tokenizer.pre_tokenizer.__getstate__())
        if tokenizer.pre_tokenizer
        else {}
    )
    expected_config = {
        "type": "ByteLevel",
        "use_regex": True,
        "add_prefix_space": False,
    }
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and all(config.get(name) == value for name, value in expected_config.items())
        and not any(token.rstrip or " " in token.content for token in added_tokens)
    )


def _find_space_boundaries(utf8: bytes) -> np.ndarray:
    codes = np.frombuffer(utf8, np.uint8)
    is_visible = (codes >= ord("!")) & (codes <= ord("~"))
    return np.flatnonzero(is_visible[:-1] & (codes[1:] == ord(" "))) + 1
