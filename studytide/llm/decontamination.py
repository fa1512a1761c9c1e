"""Detect benchmark contamination in documents.

A window of an item's length slides over each text. Its SimHash is looked up in a Hamming index of the items
of that length, and each candidate is verified by the exact weighted Jaccard similarity of its shingles.
The corpus is only scanned, never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytide.llm.arrays import (
    Lists,
    Vocabulary,
    iter_slices_by_size,
    prefix_sums,
    expand_spans,
    to_struct_array,
)
from studytide.llm.simhash import HammingIndex, bit_prefix_sums, compute_fingerprints
from studytide.llm.text import Texts, shingles, make_text_udf, window_hashes
from studytide.sources.files import materialize

_MATCHES_SCHEMA = "array<struct<item_id: long, similarity: double, hamming_distance: long, first_word: long>>"

INDEX_BYTES = 2**23
_MIN_ITEM_BYTES = (
    2**10
)  # minimum size counted per item, which caps the number of items per index
_WORDS_PER_BATCH = 2**16
_WEIGHT_STEPS = 16  # weights are quantized to integers so that their sums are exact


@dataclass(frozen=True)
class Matching:
    """Thresholds for matching a window to a benchmark item. Words are lowercased runs of letters and digits.

    The fingerprints must differ in at most ``radius`` of 64 bits, and the weighted Jaccard similarity of the
    ``width``-word shingles must be at least ``similarity``. Shingles are IDF-weighted over the benchmark items.
    Items with fewer than ``min_words`` words are skipped because they would match by chance.
    """

    radius: int = 17
    blocks: int = 6
    width: int = 2
    similarity: float = 0.5
    min_words: int = 5


def _extract_terms(texts: pa.Array) -> Lists:
    return Texts(pc.utf8_lower(texts)).terms()


class _LengthBucket(NamedTuple):
    length: int
    items: np.ndarray
    lightest: int
    index: HammingIndex


class _ItemIndex:
    """Index over one size-bounded shard of the benchmark, sent to each task."""

    def __init__(
        self, items: pa.Table, weights: pa.Table, oov_weight: int, matching: Matching
    ):
        self._matching = matching
        self._item_ids = items["item_id"].combine_chunks()
        hashes = weights["shingle"].to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        self._vocabulary = Vocabulary(hashes[order])
        self._weights = np.append(
            weights["weight"].to_numpy()[order], oov_weight
        )  # index -1 is out-of-vocabulary

        words = _extract_terms(items["text"].combine_chunks())
        item_shingles = shingles(words, matching.width)
        codes, counts = Lists(
            self._vocabulary.find(item_shingles.values), item_shingles.bounds
        ).tally()
        self._held = Vocabulary(codes.owners() * len(self._weights) + codes.values)
        self._uses = np.append(counts, 0)
        self._item_weights = codes.fold(counts * self._weights[codes.values])

        buckets = []
        for length in np.unique(
            words.sizes[words.sizes >= max(matching.min_words, matching.width)]
        ).tolist():
            item_indices = np.flatnonzero(words.sizes == length)
            fingerprints = np.concatenate(
                [
                    compute_fingerprints(bit_prefix_sums(words.row(i)), 0, length)
                    for i in item_indices
                ]
            )
            index = HammingIndex(fingerprints, matching.radius, matching.blocks)
            buckets.append(
                _LengthBucket(
                    length, item_indices, self._item_weights[item_indices].min(), index
                )
            )
        self._octaves = [
            list(group)
            for _, group in groupby(buckets, lambda bucket: bucket.length.bit_length())
        ]

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return the most similar window for each item found in each text, breaking ties by earliest position."""
        words = _extract_terms(texts)
        results = [np.empty(0, np.int64)] * 3 + [np.empty(0)]
        for batch in self._verified_windows(words):
            start, item_idx, _, similarity = results = [
                np.concatenate(pair) for pair in zip(results, batch)
            ]
            order = np.lexsort((start, -similarity))
            pair = (
                np.searchsorted(words.bounds, start[order], "right")
                * len(self._item_ids)
                + item_idx[order]
            )
            best_idx = order[np.unique(pair, return_index=True)[1]]
            results = [column[best_idx] for column in results]
        start, item_idx, distance, similarity = results
        text_idx = np.searchsorted(words.bounds, start, "right") - 1
        matches = to_struct_array(
            item_id=self._item_ids.take(item_idx),
            similarity=similarity,
            hamming_distance=distance,
            first_word=start - words.bounds[text_idx],
        )
        return Lists(
            matches, np.searchsorted(text_idx, np.arange(len(words) + 1))
        ).to_arrow()

    def _verified_windows(self, words: Lists) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (start, item index, Hamming distance, similarity) for the matching windows.

        Assuming that all of a window's in-vocabulary shingles belong to the item gives an upper bound on similarity.
        Windows whose bound is below the threshold are pruned before fingerprinting, without losing any matches.
        """
        width = self._matching.width
        threshold = self._matching.similarity
        codes = self._vocabulary.find(window_hashes(words.values, width))
        weights = self._weights[codes]
        total_sums = prefix_sums(weights)
        vocab_sums = prefix_sums(weights * (codes >= 0))
        for buckets in self._octaves:
            max_length = buckets[-1].length
            min_weight = min(bucket.lightest for bucket in buckets)
            max_shingles = max_length - width + 1
            max_overlap = (
                np.pad(vocab_sums, (0, max_shingles), "edge")[max_shingles:]
                - vocab_sums
            )
            for starts, offsets, bit_sums in _iter_window_batches(
                words.values,
                np.flatnonzero(max_overlap / min_weight >= threshold),
                max_length,
            ):
                remaining_words = (
                    words.bounds[np.searchsorted(words.bounds, starts, "right")]
                    - starts
                )
                for bucket in buckets:
                    num_shingles = bucket.length - width + 1
                    ends = np.minimum(starts + num_shingles, len(codes))
                    window_weight = total_sums[ends] - total_sums[starts]
                    vocab_weight = vocab_sums[ends] - vocab_sums[starts]
                    upper_bound = vocab_weight / (
                        bucket.lightest + window_weight - vocab_weight
                    )
                    candidates = np.flatnonzero(
                        (remaining_words >= bucket.length) & (upper_bound >= threshold)
                    )
                    if not len(candidates):
                        continue
                    query_idx, entry_idx, distance = bucket.index.within_radius(
                        compute_fingerprints(
                            bit_sums, offsets[candidates], bucket.length
                        )
                    )
                    for batch in iter_slices_by_size(
                        np.full(len(query_idx), num_shingles), _WORDS_PER_BATCH
                    ):
                        window_idx = candidates[query_idx[batch]]
                        item_idx = bucket.items[entry_idx[batch]]
                        overlap = self._shared_weight(
                            codes[starts[window_idx, None] + np.arange(num_shingles)],
                            item_idx,
                        )
                        similarity = overlap / (
                            self._item_weights[item_idx]
                            + window_weight[window_idx]
                            - overlap
                        )
                        is_match = similarity >= threshold
                        yield starts[window_idx][is_match], item_idx[
                            is_match
                        ], distance[batch][is_match], similarity[is_match]

    def _shared_weight(
        self, windows: np.ndarray, item_indices: np.ndarray
    ) -> np.ndarray:
        """Return the weight of the multiset intersection of shingles for each (window, item) pair."""
        codes, window_counts = Lists(
            windows.ravel(), np.arange(len(windows) + 1) * windows.shape[1]
        ).tally()
        item_counts = self._uses[
            self._held.find(
                item_indices[codes.owners()] * len(self._weights) + codes.values
            )
        ]
        return codes.fold(
            np.minimum(window_counts, item_counts) * self._weights[codes.values]
        )


def _iter_window_batches(
    words: np.ndarray, starts: np.ndarray, max_length: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of (window starts, offsets into the covered words, bit prefix sums of the covered words)."""
    steps = np.minimum(np.diff(starts, append=len(words)), max_length)
    for batch in iter_slices_by_size(steps, _WORDS_PER_BATCH):
        sizes = np.minimum(np.diff(starts[batch], append=len(words)), max_length)
        yield starts[batch], prefix_sums(sizes)[:-1], bit_prefix_sums(
            words[expand_spans(starts[batch], sizes)]
        )


def _build_item_indexes(
    benchmark: DataFrame, matching: Matching, index_bytes: int
) -> Iterator[_ItemIndex]:
    """Yield one index per shard of about ``index_bytes``, with shingle weights computed over the full benchmark."""

    def compute_shingle_sets(texts: pa.Array) -> pa.Array:
        sets = shingles(_extract_terms(texts), matching.width).distinct()
        return Lists(sets.values.view(np.int64), sets.bounds).to_arrow()

    items = benchmark.select("item_id", "text").filter("text is not null").distinct()
    items = materialize(
        items.withColumn(
            "shingles", make_text_udf(compute_shingle_sets, "array<long>")("text")
        ),
        "items",
    )
    num_items, total_bytes = items.selectExpr(
        "count(*)", f"sum(greatest(octet_length(text), {_MIN_ITEM_BYTES}))"
    ).first()
    num_shards = max(math.ceil((total_bytes or 0) / index_bytes), 1)
    items = items.withColumn(
        "share", F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards))
    )
    idf_weight = F.ceil(_WEIGHT_STEPS * F.log1p(num_items / F.count("*"))).alias(
        "weight"
    )
    weights = items.select("share", F.explode("shingles").alias("shingle")).groupBy(
        "shingle"
    )
    weights = weights.agg(idf_weight, F.collect_set("share").alias("shares"))
    for shard in range(num_shards):
        yield _ItemIndex(
            items.filter(F.col("share") == shard).select("item_id", "text").toArrow(),
            weights.filter(F.array_contains("shares", shard))
            .select("shingle", "weight")
            .toArrow(),
            math.ceil(_WEIGHT_STEPS * math.log1p(num_items)),
            matching,
        )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: Matching = Matching(),
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return one row per match between a row of ``docs`` (doc_id, text) and a benchmark item (item_id, text).

    Each row has the best window's ``similarity``, ``hamming_distance`` and ``first_word``, plus a ``text_hash``
    to distinguish documents with duplicate or null ids. Texts that are null, empty or shorter than the item never
    match; long texts are not truncated. Benchmark items are deduplicated. Other columns are ignored.
    Tasks receive ``index_bytes`` of the benchmark at a time, so a larger benchmark needs more scans, not more memory.
    """
    scans = (
        docs.select(
            "doc_id",
            "text",
            make_text_udf(index.matches, _MATCHES_SCHEMA)("text").alias("matches"),
        )
        # A plain explode would make Spark evaluate the UDF twice, once for the filter and once for the projection.
        .selectExpr("doc_id", "xxhash64(text) as text_hash", "inline_outer(matches)")
        for index in _build_item_indexes(benchmark, matching, index_bytes)
    )
    return materialize(
        reduce(DataFrame.union, scans).filter("similarity is not null"), "leaks"
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, matching: Matching = Matching()
) -> DataFrame:
    """Return a contamination flag and the best ``find_leaks`` match for each row of ``docs``, joined on its id."""
    best_match = F.max(F.struct("similarity", "item_id", "hamming_distance")).alias(
        "best"
    )
    leaks = (
        find_leaks(docs, benchmark, matching)
        .groupBy(F.col("doc_id").alias("leaking"))
        .agg(best_match)
    )
    return (
        docs.select("doc_id")
        .join(leaks, F.expr("doc_id <=> leaking"), "left")
        .selectExpr("doc_id", "best is not null as contaminated", "best.*")
        .fillna(0.0, ["similarity"])
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, matching: Matching = Matching()
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``find_leaks``, preserving all columns."""
    leaks = find_leaks(docs, benchmark, matching)
    join_condition = docs["doc_id"].eqNullSafe(leaks["doc_id"]) & (
        F.xxhash64(docs["text"]) == leaks["text_hash"]
    )
    return docs.join(leaks, join_condition, "left_anti")
