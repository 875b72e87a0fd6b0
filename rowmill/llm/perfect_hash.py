"""Minimal perfect hashing with cascading bit arrays (BBHash; Limasset, Rizk, Chikhi and Peterlongo, 2017).

Each level hashes the remaining keys into an array of two bits per key. Collision-free keys set their bit, and colliding
keys move to the next level. A key's slot is its rank, the number of set bits before its own. A lookup visits 1.6 levels
on average regardless of the number of keys, and the structure uses about 7 bits per key.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from rowmill.llm.hashing import mix64

_BITS_PER_KEY = 2
_MAX_LEVELS = 64

# A 64-bit word and its rank, the number of set bits in all preceding words.
_WORD_DTYPE = np.dtype([("bits", "<u8"), ("rank", "<u8")])


def hash_keys(keys: np.ndarray, seed: int) -> np.ndarray:
    """Return a 64-bit hash for each row of a matrix of 64-bit integers."""
    hashes = mix64(np.full(len(keys), seed, np.int64))
    for column in keys.T:
        hashes = mix64(hashes ^ column.view(np.uint64))
    return hashes


@dataclass(frozen=True)
class PerfectHash:
    """Maps a fixed set of n keys to slots 0 to n - 1 without collisions. Keys are rows of 64-bit integers."""

    level_words: np.ndarray
    words: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> Self:
        """Build a perfect hash function for ``keys``, which must be distinct."""
        levels = []
        while len(keys):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("the keys of a perfect hash must be distinct")
            n_bits = 64 * (len(keys) * _BITS_PER_KEY // 64 + 1)
            positions = (hash_keys(keys, len(levels)) % n_bits).astype(np.int64)
            is_unique = np.bincount(positions, minlength=n_bits) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            keys = keys[~is_unique[positions]]
        words = np.zeros(sum(map(len, levels)), _WORD_DTYPE)
        words["bits"] = np.concatenate([np.empty(0, "<u8"), *levels])
        words["rank"][1:] = np.cumsum(np.bitwise_count(words["bits"][:-1]))
        return cls(np.array(list(map(len, levels)), "<i8"), words)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up the slot of each key. An unknown key maps to either another key's slot or -1."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, n_words in enumerate(self.level_words.tolist()):
            if not len(pending):
                break
            word_index, bit_index = np.divmod(
                hash_keys(keys[pending], level) % (64 * n_words), 64
            )
            words = self.words[level_offset + word_index]
            mask = np.uint64(1) << bit_index
            found = words["bits"] & mask != 0
            slots[pending[found]] = (
                words["rank"] + np.bitwise_count(words["bits"] & mask - 1)
            )[found]
            pending = pending[~found]
            level_offset = level_offset + n_words
        return slots

    def to_bytes(self) -> bytes:
        """Serialise the level count, the word count per level and the words, all little-endian."""
        return (
            len(self.level_words).to_bytes(8, "little")
            + self.level_words.tobytes()
            + self.words.tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        """Deserialise the output of :meth:`to_bytes`."""
        n_levels = int.from_bytes(data[:8], "little")
        return cls(
            np.frombuffer(data, "<i8", n_levels, 8),
            np.frombuffer(data, _WORD_DTYPE, offset=8 + 8 * n_levels),
        )
