"""Vectorized extraction of words, lines and shingles from batches of texts, as 64-bit hashes."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from studytide.llm.arrays import (
    GOLDEN,
    Lists,
    iter_slices_by_size,
    prefix_sums,
    mix64,
    expand_spans,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_CHUNK_BYTES = (
    2**19
)  # Small enough for a chunk's working arrays to fit in the CPU cache
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield chunks of about ``chunk_bytes`` bytes without splitting any text. Nulls become empty strings."""
    texts = texts.fill_null("")
    return (
        texts[chunk]
        for chunk in iter_slices_by_size(
            pc.binary_length(texts).to_numpy() + 1, chunk_bytes
        )
    )


def make_text_udf(
    kernel: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that applies ``kernel`` to each chunk of a text column (see ``iter_text_chunks``)."""

    @F.arrow_udf(return_type)
    def apply_kernel(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([kernel(chunk) for chunk in iter_text_chunks(texts)])

    return apply_kernel


def utf8_bytes(texts: pa.Array) -> Lists:
    """Return a zero-copy view of each text's UTF-8 bytes. ``texts`` must not contain nulls."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return Lists(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def between(data: np.ndarray, lower: str, upper: str) -> np.ndarray:
    """Return a mask of the bytes in an inclusive range. Unsigned wraparound excludes bytes below ``lower``."""
    return data - np.uint8(ord(lower)) <= ord(upper) - ord(lower)


def is_any_of(data: np.ndarray, characters: str) -> np.ndarray:
    return np.logical_or.reduce([data == code for code in characters.encode()])


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | between(data, "\t", "\r")


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a byte mask of ASCII letters and all non-ASCII characters except Latin-1, general and CJK punctuation."""
    letter_mask = between(data | 0x20, "a", "z") | (data >= 0x80)
    two_byte_punct = np.flatnonzero(data == 0xC2)
    three_byte_punct = np.flatnonzero(
        between(data[:-1], "\xe2", "\xe3") & (data[1:] == 0x80)
    )
    letter_mask[two_byte_punct[:, None] + np.arange(2)] = False
    letter_mask[three_byte_punct[:, None] + np.arange(3)] = False
    return letter_mask


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each span in 8-byte blocks, and return the hashes and each span's 8-byte prefix as an integer."""
    uint64_view = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    prefixes = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(prefixes + lengths.view(np.uint64) * GOLDEN)
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, n_tail_blocks)
    offsets = 8 * expand_spans(np.ones_like(n_tail_blocks), n_tail_blocks)
    tail_blocks = (
        uint64_view[starts[span_idx] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - offsets, 8)]
    )
    np.add.at(hashes, span_idx, mix64(tail_blocks - offsets.view(np.uint64) * GOLDEN))
    return hashes, prefixes


class Texts:
    """A batch of texts in one contiguous byte buffer, each terminated by a line feed."""

    def __init__(self, texts: pa.Array):
        self.bytes = utf8_bytes(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        )
        self.data = self.bytes.values

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.add.reduceat(
            mask.view(np.uint8), self.bytes.bounds[:-1], dtype=np.uint32
        ).astype(np.int64)

    def words(self) -> Lists:
        """Return the hashes of each text's words, split on ASCII whitespace."""
        return self.hashed(*self.runs(~is_space(self.data)))

    def terms(self) -> Lists:
        """Return the hashes of each text's alphanumeric runs, ignoring punctuation."""
        return self.hashed(*self.term_runs())

    def term_runs(self) -> tuple[np.ndarray, np.ndarray]:
        return self.runs(is_letter(self.data) | between(self.data, "0", "9"))

    def lines(self) -> Lists:
        """Return the hashes of each text's non-blank lines."""
        starts, ends = self.runs(self.data != ord("\n"))
        has_words = (
            np.maximum.reduceat((~is_space(self.data)).view(np.uint8), starts) > 0
        )
        return self.hashed(starts[has_words], ends[has_words])

    @staticmethod
    def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each run of True values. The last value of ``mask`` must be False."""
        boundaries = np.flatnonzero(np.diff(mask, prepend=False))
        return boundaries[::2].copy(), boundaries[1::2].copy()

    def hashed(self, starts: np.ndarray, ends: np.ndarray) -> Lists:
        """Hash the spans and group the hashes by text. Spans must be in ascending order."""
        return Lists(
            span_hashes(self.data, starts, ends - starts)[0],
            np.searchsorted(starts, self.bytes.bounds),
        )


def window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` words, indexed by the position of its first word."""
    n_windows = max(len(word_hashes) - width + 1, 0)
    hashes = word_hashes[:n_windows].copy()
    for offset in range(1, width):
        hashes *= GOLDEN
        hashes += word_hashes[offset : offset + n_windows]
    return mix64(hashes)


def shingles(words: Lists, width: int) -> Lists:
    """Hash each text's ``width``-word shingles in order. A shorter text with at least one word yields one shingle."""
    pad_offsets = np.arange(len(words)) * (width - 1)
    padded = np.zeros(len(words.values) + len(words) * (width - 1), np.uint64)
    padded[expand_spans(words.bounds[:-1] + pad_offsets, words.sizes)] = words.values
    counts = np.maximum(words.sizes - width + 1, np.minimum(words.sizes, 1))
    return Lists(
        window_hashes(padded, width)[
            expand_spans(words.bounds[:-1] + pad_offsets, counts)
        ],
        prefix_sums(counts),
    )
