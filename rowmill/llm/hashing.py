"""Word tokenisation and vectorised 64-bit hashing of integers, words and word n-grams."""

from collections.abc import Sequence

import numpy as np
import xxhash

# SplitMix64 constants: the finaliser's multipliers and the increment (the odd integer nearest 2^64 / golden ratio).
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

# Lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
_NORMALIZATION_TABLE = bytes(
    code if code > 0x7F or chr(code).isalnum() else 0x20 for code in range(256)
).lower()


def normalized_words(text: bytes) -> list[bytes]:
    """Lowercase A-Z and split on non-alphanumeric ASCII characters. Non-ASCII characters are preserved."""
    return text.translate(_NORMALIZATION_TABLE).split()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply SplitMix64, a bijection on 64-bit integers in which each output bit depends on every input bit."""
    mixed = values.view(np.uint64) + _GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a hash for each sliding window of ``window_size`` word hashes."""
    n_windows = max(0, len(hashes) - window_size + 1)
    windows = np.full(n_windows, window_size, np.uint64)
    for offset in range(window_size):
        windows *= _GOLDEN_GAMMA
        windows += hashes[offset : offset + n_windows]
    return windows
