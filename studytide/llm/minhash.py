"""Min-max hashing (Ji et al., 2013) of word shingles, with exact verification of candidate pairs."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from studytide.llm.arrays import Lists, matrix_to_arrow, mix64, to_struct_array
from studytide.llm.text import Texts, shingles

SKETCH_SCHEMA = "struct<n_shingles: long, content: struct<low: long, high: long>, buckets: array<long>>"


class _ShingleSets:
    """Dictionary-encoded sets for fast one-to-many intersection counts."""

    def __init__(self, sets: Lists):
        elements, codes = np.unique(sets.values, return_inverse=True)
        self.codes = Lists(codes, sets.bounds)
        self._marks = np.zeros(len(elements), np.int32)

    def overlaps(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        other_sets = self.codes.take(other_rows)
        self._marks[self.codes.row(row)] = 1
        intersection_sizes = other_sets.fold(self._marks[other_sets.values])
        self._marks[self.codes.row(row)] = 0
        return intersection_sizes


@dataclass(frozen=True)
class MinMaxHash:
    """LSH for texts whose ``width``-word shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Words are split on ASCII whitespace, with A-Z lowercased. Each permutation yields two signature values, its
    minimum and maximum, each with a collision probability equal to the similarity. The band length is the
    largest for which a pair exactly at the threshold shares no band with probability at most ``miss_rate``.
    """

    width: int = 5
    percent: int = 80
    permutations: int = 144
    miss_rate: float = 1e-6
    seed: int = 0

    def band_length(self) -> int:
        for length in range(self.permutations, 0, -1):
            if (1 - (self.percent / 100) ** length) ** (
                2 * (self.permutations // length)
            ) <= self.miss_rate:
                return length
        raise ValueError(
            f"{self.permutations} permutations cannot reach a miss rate of {self.miss_rate}"
        )

    def shingle_sets(self, texts: pa.Array) -> Lists:
        return shingles(Texts(pc.ascii_lower(texts)).words(), self.width).distinct()

    def signatures(self, sets: Lists) -> np.ndarray:
        """Return each set's minimum and maximum hash under every permutation, or zeros for an empty set."""
        # Multiplying by an odd number permutes the odd 32-bit numbers.
        odd_hashes = (sets.values >> 32).astype(np.uint32) | 1
        factors = (
            mix64(np.arange(self.permutations) + (self.seed << 32)).astype(np.uint32)
            | 1
        )
        starts = sets.bounds[:-1][sets.sizes > 0]
        permuted = np.empty_like(odd_hashes)
        extrema = np.empty((self.permutations, 2, len(starts)), np.uint32)
        for factor, (min_hashes, max_hashes) in zip(factors, extrema):
            np.multiply(odd_hashes, factor, out=permuted)
            np.minimum.reduceat(permuted, starts, out=min_hashes)
            np.maximum.reduceat(permuted, starts, out=max_hashes)
        signatures = np.zeros((len(sets), 2, self.permutations), np.uint32)
        signatures[sets.sizes > 0] = extrema.T
        return signatures

    def buckets(self, sets: Lists) -> np.ndarray:
        """Return one LSH bucket per set and band. A band is all minima or all maxima, so its values are independent."""
        length = self.band_length()
        num_bands = self.permutations // length
        values = self.signatures(sets)[:, :, : num_bands * length].reshape(
            len(sets), 2 * num_bands, length
        )
        position_salts = (
            np.arange(2 * num_bands * length).reshape(2 * num_bands, length) << 32
        )
        return mix64(values + position_salts).sum(axis=2).view(np.int64)

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return a ``SKETCH_SCHEMA`` struct per text: its shingle set's size, 128-bit digest and LSH buckets."""
        sets = self.shingle_sets(texts)
        low, high = (
            sets.fold(values).view(np.int64)
            for values in (sets.values, mix64(sets.values))
        )
        return to_struct_array(
            n_shingles=sets.sizes,
            content=to_struct_array(low=low, high=high),
            buckets=matrix_to_arrow(self.buckets(sets)),
        )

    def confirmed_links(self, docs: pa.Table) -> pa.Table:
        """Return edges between the ``component`` ids of documents that share a bucket and meet the threshold.

        Documents that are already connected are not compared, so there are fewer edges than documents.
        """
        sets = self.shingle_sets(docs["text"].combine_chunks())
        shingle_index = _ShingleSets(sets)
        bucket_index = _ShingleSets(Lists.from_arrow(docs["buckets"]))
        components, labels = np.unique(
            docs["component"].to_numpy(), return_inverse=True
        )
        root = np.arange(len(components))
        for row in range(1, len(labels)):
            current_root = root[labels[row]]
            candidates = np.flatnonzero(root[labels[:row]] != current_root)
            if len(candidates):
                candidates = candidates[bucket_index.overlaps(row, candidates) > 0]
                overlap = shingle_index.overlaps(row, candidates)
                matches = candidates[
                    100 * overlap
                    >= self.percent
                    * (sets.sizes[row] + sets.sizes[candidates] - overlap)
                ]
                merge_mask = np.zeros(len(root), bool)
                merge_mask[root[labels[matches]]] = merge_mask[current_root] = True
                root[merge_mask[root]] = merge_mask.argmax()
        is_child = components != components[root]
        return pa.table(
            {"child": components[is_child], "parent": components[root[is_child]]}
        )
