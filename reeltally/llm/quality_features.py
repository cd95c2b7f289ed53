"""Language-agnostic text quality features, each in the range 0 to 1."""

import math
import string

import numpy as np

from reeltally.llm.text_arrays import hash_ngrams, hash_words

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_ends": b"\n",
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "quotes_and_dashes": b"\"'()-",
    "symbols": b"#$%&*+=@^_`~",
    "markup": b"/<>[\\]{|}",
    "beyond_ascii": bytes(range(128, 256)),
}
_BYTE_CLASS_MASKS = np.array(
    [[code in codes for code in range(256)] for codes in _BYTE_CLASSES.values()]
)

FEATURES = (
    *_BYTE_CLASSES,
    "length",
    "brevity",
    "word_length",
    "short_words",
    "long_words",
    "repeated_words",
    "stuttered_words",
    "repeated_trigrams",
    "repeated_lines",
)


def extract_text_features(text: bytes) -> np.ndarray:
    """Compute the feature vector for the full text, in ``FEATURES`` order."""
    words = text.lower().split()
    lines = [line for line in text.splitlines() if line.strip()]
    hashes = hash_words(words)
    word_count = max(len(words), 1)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    # Most byte classes have low frequencies, so take the square root to spread out the values.
    byte_features = np.sqrt(_BYTE_CLASS_MASKS @ byte_counts / max(len(text), 1))
    repeated_line_bytes = sum(map(len, lines)) - sum(map(len, set(lines)))
    statistics = [
        min(math.log(word_count) / 10, 1),
        1 / math.sqrt(word_count),
        min(word_lengths.sum() / word_count / 20, 1),
        np.count_nonzero(word_lengths <= 3) / word_count,
        np.count_nonzero(word_lengths > 20) / word_count,
        _count_consecutive_repeats(np.sort(hashes)) / word_count,
        _count_consecutive_repeats(hashes) / word_count,
        _count_consecutive_repeats(np.sort(hash_ngrams(hashes, 3))) / word_count,
        repeated_line_bytes / max(len(text), 1),
    ]
    return np.concatenate([byte_features, statistics]).astype(np.float32)


def _count_consecutive_repeats(values: np.ndarray) -> int:
    """Count the elements that equal the preceding element."""
    return np.count_nonzero(values[1:] == values[:-1])
