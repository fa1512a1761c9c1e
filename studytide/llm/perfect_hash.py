"""A minimal perfect hash of 64-bit keys, based on Limasset et al. (2017).

Keys are hashed into a bit array. Keys without a collision set their bit, and colliding keys are rehashed into
the next, smaller level. A key's slot is the number of set bits before its own. A lookup probes 1.6 levels on average.
"""

from typing import NamedTuple

import numpy as np

from studytide.llm.arrays import prefix_sums, mix64

_BITS_PER_KEY = 2


def _bit_positions(keys: np.ndarray, level: int, word_count: int) -> np.ndarray:
    return (mix64(mix64(keys) + level) % (64 * word_count)).astype(np.int64)


class PerfectHash(NamedTuple):
    """Level offsets (``levels``), concatenated bit arrays (``words``) and set bits before each word (``ranks``)."""

    levels: np.ndarray
    words: np.ndarray
    ranks: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        if len(np.unique(keys)) < len(keys):
            raise ValueError("the keys of a perfect hash must differ")
        bit_arrays = []
        while len(keys):
            words = len(keys) * _BITS_PER_KEY // 64 + 1
            positions = _bit_positions(keys, len(bit_arrays), words)
            is_singleton = np.bincount(positions, minlength=64 * words) == 1
            bit_arrays.append(np.packbits(is_singleton, bitorder="little").view("<u8"))
            keys = keys[~is_singleton[positions]]
        words = np.concatenate([np.empty(0, np.uint64), *bit_arrays])
        return cls(
            prefix_sums([len(array) for array in bit_arrays]),
            words,
            prefix_sums(np.bitwise_count(words))[:-1],
        )

    @classmethod
    def from_buffer(cls, buffer) -> "PerfectHash":
        """Deserialise the output of ``to_bytes`` without copying."""
        level_count, word_count = np.frombuffer(buffer, "<i8", 2).tolist()
        values = np.frombuffer(buffer, "<i8", level_count + 2 * word_count, 16)
        levels, words, ranks = np.split(values, [level_count, level_count + word_count])
        return cls(levels, words.view("<u8"), ranks)

    def to_bytes(self) -> bytes:
        header = np.array([len(self.levels), len(self.words)])
        return b"".join(part.astype("<i8").tobytes() for part in (header, *self))

    def byte_size(self) -> int:
        return 16 + sum(part.nbytes for part in self)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each known key's unique slot, contiguous from 0. Unknown keys get -1 or a known key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, word_count in enumerate(np.diff(self.levels).tolist()):
            word_index, bit_index = np.divmod(
                _bit_positions(keys[pending], level, word_count), 64
            )
            word_index += self.levels[level]
            prefix_bits = self.words[word_index] << (63 - bit_index).astype(np.uint64)
            is_set = prefix_bits >> 63 == 1
            slots[pending[is_set]] = (
                self.ranks[word_index] + np.bitwise_count(prefix_bits) - 1
            )[is_set]
            pending = pending[~is_set]
            if not len(pending):
                break
        return slots
