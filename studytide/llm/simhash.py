"""SimHash fingerprints of word windows, and an index for Hamming radius search."""

from itertools import combinations, pairwise

import numpy as np

from studytide.llm.arrays import iter_slices_by_size, expand_spans

BITS = 64
_CANDIDATES_PER_BATCH = 2**20


def bit_prefix_sums(word_hashes: np.ndarray) -> np.ndarray:
    """Return, for each position and bit, the number of preceding word hashes with that bit set."""
    bit_counts = np.zeros((len(word_hashes) + 1, BITS), np.int32)
    np.cumsum(
        np.unpackbits(word_hashes.view(np.uint8)).reshape(-1, BITS),
        axis=0,
        out=bit_counts[1:],
    )
    return bit_counts


def compute_fingerprints(
    bit_counts: np.ndarray, starts: np.ndarray, window_size: int
) -> np.ndarray:
    """Compute the SimHash of the ``window_size`` words at each start, by bitwise majority vote over their hashes."""
    return np.packbits(
        bit_counts[starts + window_size] - bit_counts[starts] > window_size // 2
    ).view(np.uint64)


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012).

    Fingerprints are split into blocks. Two fingerprints that differ in at most ``radius`` bits differ in at most
    ``radius // blocks`` bits of some block, so each block is indexed under every value within that distance.
    """

    def __init__(self, stored: np.ndarray, radius: int, blocks: int):
        if not 2 <= blocks <= BITS:
            raise ValueError(f"a fingerprint is cut into 2 to {BITS} blocks")
        self._stored, self._radius = stored, radius
        boundaries = [BITS * block // blocks for block in range(blocks + 1)]
        self._shifts = np.array(boundaries[:-1], np.uint64)
        self._masks = np.array(
            [2 ** (end - start) - 1 for start, end in pairwise(boundaries)], np.uint64
        )
        bit_flips = [
            (block, sum(1 << bit for bit in bits))
            for block, (start, end) in enumerate(pairwise(boundaries))
            for n_flips in range(radius // blocks + 1)
            for bits in combinations(range(end - start), n_flips)
        ]
        block, flip_masks = np.array(bit_flips).T
        keys = (self._block_keys(stored)[:, block] ^ flip_masks).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._entries = (order // len(bit_flips)).astype(np.int32)

    def within_radius(
        self, queries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query indices, stored fingerprint indices and Hamming distances of all pairs within the radius."""
        keys = self._block_keys(queries).ravel()
        match_starts = np.searchsorted(self._keys, keys)
        match_counts = np.searchsorted(self._keys, keys, "right") - match_starts
        pairs = [np.empty(0, np.int64)]
        for chunk in iter_slices_by_size(match_counts, _CANDIDATES_PER_BATCH):
            query_idx = np.repeat(
                np.arange(chunk.start, chunk.stop) // len(self._shifts),
                match_counts[chunk],
            )
            stored_idx = self._entries[
                expand_spans(match_starts[chunk], match_counts[chunk])
            ]
            in_radius = (
                np.bitwise_count(queries[query_idx] ^ self._stored[stored_idx])
                <= self._radius
            )
            pairs.append(
                query_idx[in_radius] * len(self._stored) + stored_idx[in_radius]
            )
        query_idx, stored_idx = np.divmod(
            np.unique(np.concatenate(pairs)), len(self._stored)
        )
        return (
            query_idx,
            stored_idx,
            np.bitwise_count(queries[query_idx] ^ self._stored[stored_idx]),
        )

    def _block_keys(self, fingerprints: np.ndarray) -> np.ndarray:
        blocks = (fingerprints[:, None] >> self._shifts & self._masks).astype(np.int64)
        return blocks + (np.arange(len(self._shifts)) << 32)
