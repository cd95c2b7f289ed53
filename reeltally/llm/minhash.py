"""Compute shingle sets and their LSH band keys using one-permutation hashing.

The range of a single hash function is split into bins, and each bin keeps its minimum value (Li,
Owen and Zhang, 2012). An empty bin copies the value of the first non-empty bin in its own random
probe order, following the optimal densification of Shrivastava (2017).
"""

import math

import numpy as np

from reeltally.llm.text_arrays import hash_ngrams, hash_words, mix64


def compute_shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit shingle hashes. Text shorter than a shingle counts as one."""
    hashes = hash_words(text.lower().split())
    if not len(hashes):
        return hashes
    shingles = np.sort(hash_ngrams(hashes, min(shingle_words, len(hashes))))
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


class LshBanding:
    """LSH banding sized for a false negative rate of at most ``miss_rate`` at the given similarity."""

    def __init__(self, similarity: float, bins_per_band: int, miss_rate: float) -> None:
        band_miss_rate = max(1 - similarity**bins_per_band, miss_rate)
        self.bands = math.ceil(math.log(miss_rate) / math.log(band_miss_rate))
        n_bins = self.bands * bins_per_band
        self._bin_starts = np.arange(n_bins, dtype=np.uint64) * np.uint64(
            (2**64 - 1) // n_bins
        )
        random_keys = mix64(np.arange(1, n_bins * n_bins + 1, dtype=np.uint64)).reshape(
            n_bins, n_bins
        )
        self._lenders = random_keys.argsort(axis=1)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature, one value per bin. ``shingles`` must be sorted and non-empty."""
        min_idx = np.searchsorted(shingles, self._bin_starts)
        filled = min_idx < np.append(min_idx[1:], len(shingles))
        probes = self._lenders[~filled]
        min_idx[~filled] = min_idx[
            probes[np.arange(len(probes)), filled[probes].argmax(axis=1)]
        ]
        return shingles[min_idx]

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return one bucket key per band, or an empty array if there are no shingles."""
        if not len(shingles):
            return np.empty(0, np.int64)
        by_band = self.signature(shingles).reshape(-1, self.bands)
        keys = hash_ngrams(by_band, len(by_band))[0] + np.arange(
            self.bands, dtype=np.uint64
        )
        return keys.view(np.int64)
