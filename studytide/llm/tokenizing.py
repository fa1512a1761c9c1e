"""Text encoding with the tokenizers library, using a cache to avoid re-encoding repeated words."""

import json
import os
import re

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from studytide.llm.arrays import Lists, prefix_sums, expand_spans
from studytide.llm.text import (
    is_any_of,
    between,
    iter_text_chunks,
    is_space,
    span_hashes,
    utf8_bytes,
)

_MARKS = ".,!?;:#$%&*"
_PIECES_AT_ONCE, _BYTES_PER_CALL = 2**17, 2**13
_MEMO_WORDS, _MEMO_IDS = (
    2**21,
    2**23,
)  # The cache is reset when either limit is exceeded


def _splits_at_words(tokenizer: Tokenizer) -> bool:
    """Check for a plain byte-level BPE tokenizer, which splits at every offset from ``_find_pretoken_boundaries``."""
    config = (
        json.loads(tokenizer.pre_tokenizer.__getstate__())
        if tokenizer.pre_tokenizer
        else {}
    )
    is_plain_byte_level = (
        config.get("type") == "ByteLevel"
        and config["use_regex"]
        and not config["add_prefix_space"]
    )
    has_boundary_sensitive_tokens = any(
        token.lstrip
        or token.rstrip
        or token.single_word
        or re.search(rf"[\s{_MARKS}]", token.content)
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    return (
        is_plain_byte_level
        and tokenizer.normalizer is None
        and not has_boundary_sensitive_tokens
        and not getattr(tokenizer.model, "dropout", None)
    )


def _find_pretoken_boundaries(text_bytes: Lists) -> np.ndarray:
    """Return the byte offsets where whitespace or punctuation follows a word, along with the text boundaries."""
    data = text_bytes.values
    # Bytes that end a character known not to be whitespace. All non-ASCII whitespace starts with C2 or E1 to E3.
    ends_non_space = data > ord(" ")
    ends_non_space[1:] &= data[:-1] != 0xC2
    ends_non_space[2:] &= ~between(data[:-2], "\xe1", "\xe3")
    # Bytes known to end a letter: ASCII letters, and U+00C0 to U+00FF except the multiplication and division signs.
    is_ascii_letter = between(data | 0x20, "a", "z")
    ends_letter = is_ascii_letter.copy()
    ends_letter[1:] |= (data[:-1] == 0xC3) & (data[1:] | 0x20 != 0xB7)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (ends_non_space[:-1] & is_space(data[1:])) | (
        ends_letter[:-1] & is_any_of(data[1:], _MARKS)
    )
    is_boundary[2:-1] |= (
        ends_non_space[:-2] & (data[1:-1] == ord("\n")) & is_ascii_letter[2:]
    )
    is_boundary[text_bytes.bounds] = True
    return np.flatnonzero(is_boundary)


class _TokenCache:
    """A linear-probing hash table of each word's token ids, keyed by the word's hash and 8-byte prefix."""

    def __init__(self):
        self.count = 1  # Entry 0 is the sentinel for a cache miss
        self._entries = np.zeros(2 * _MEMO_WORDS, np.int32)
        self._hashes, self._heads = np.zeros(
            (2, _MEMO_WORDS + _PIECES_AT_ONCE), np.uint64
        )
        self.bounds = np.zeros(len(self._hashes) + 1, np.int64)
        self.ids = np.zeros(_MEMO_IDS, np.uint32)

    def is_full(self) -> bool:
        return self.count > _MEMO_WORDS or self.bounds[self.count] > _MEMO_IDS

    def find(self, hashes: np.ndarray, prefixes: np.ndarray) -> np.ndarray:
        """Return each word's entry index, or 0 on a cache miss."""
        slots = self._first_slots(hashes)
        entries = self._entries[slots].astype(np.intp)
        pending = np.flatnonzero(
            (entries > 0)
            & ((self._hashes[entries] != hashes) | (self._heads[entries] != prefixes))
        )
        while len(pending):
            slots[pending] = (slots[pending] + 1) % len(self._entries)
            entries[pending] = probed = self._entries[slots[pending]]
            is_mismatch = (self._hashes[probed] != hashes[pending]) | (
                self._heads[probed] != prefixes[pending]
            )
            pending = pending[(probed > 0) & is_mismatch]
        return entries

    def add(self, hashes: np.ndarray, prefixes: np.ndarray, ids: Lists) -> None:
        entries = self.count + np.arange(len(ids))
        offset = self.bounds[self.count]
        self._hashes[entries], self._heads[entries], self.bounds[entries + 1] = (
            hashes,
            prefixes,
            offset + ids.bounds[1:],
        )
        self.count += len(ids)
        if offset + len(ids.values) > len(self.ids):
            self.ids = np.resize(self.ids, offset + len(ids.values))
        self.ids[offset : offset + len(ids.values)] = ids.values
        slots = self._first_slots(hashes)
        while len(entries):
            is_free = self._entries[slots] == 0
            self._entries[slots[is_free]] = entries[is_free]
            has_collision = self._entries[slots] != entries
            entries = entries[has_collision]
            slots = (slots[has_collision] + 1) % len(self._entries)

    def _first_slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes & (len(self._entries) - 1)).view(np.int64)


class Encoder:
    """Batch equivalent of ``Tokenizer.encode(text, add_special_tokens=False).ids``, without truncation or padding."""

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault(
            "TOKENIZERS_PARALLELISM", "false"
        )  # Spark tasks already use every core
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = _TokenCache() if _splits_at_words(self._tokenizer) else None

    def encode(self, texts: pa.Array) -> Lists:
        """Return the token ids of each text. ``texts`` must not contain nulls."""
        if self._memo is None:
            return self._encode_each(texts)
        text_bytes = utf8_bytes(texts)
        boundaries = _find_pretoken_boundaries(text_bytes)
        chunks = (
            boundaries[start : start + _PIECES_AT_ONCE + 1]
            for start in range(0, len(boundaries), _PIECES_AT_ONCE)
        )
        ids, token_counts = zip(
            *(
                self._encode_words(
                    text_bytes.values[chunk[0] : chunk[-1]], chunk - chunk[0]
                )
                for chunk in chunks
            )
        )
        return Lists(
            np.concatenate(ids),
            prefix_sums(np.concatenate(token_counts))[
                np.searchsorted(boundaries, text_bytes.bounds)
            ],
        )

    def _encode_words(
        self, data: np.ndarray, boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the words delimited by ``boundaries``, and each word's token count."""
        if self._memo.is_full():
            self._memo = _TokenCache()
        cache, (hashes, prefixes) = self._memo, span_hashes(
            data, boundaries[:-1], np.diff(boundaries)
        )
        words = pa.LargeStringArray.from_buffers(
            len(hashes), pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        entries = cache.find(hashes, prefixes)
        while len(misses := np.flatnonzero(entries == 0)):
            unique_misses = misses[np.unique(hashes[misses], return_index=True)[1]]
            cache.add(
                hashes[unique_misses],
                prefixes[unique_misses],
                self._encode_each(words.take(unique_misses)),
            )
            entries[misses] = cache.find(hashes[misses], prefixes[misses])
        starts = cache.bounds[entries]
        token_counts = cache.bounds[entries + 1] - starts
        return cache.ids[expand_spans(starts, token_counts)], token_counts

    def _encode_each(self, texts: pa.Array) -> Lists:
        list_type = pa.list_(pa.uint32())
        encoded_chunks = []
        for chunk in iter_text_chunks(texts, _BYTES_PER_CALL):
            strings = chunk.to_numpy(zero_copy_only=False).tolist()
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            encoded_chunks.append(
                pa.array([encoding.ids for encoding in encodings], list_type)
            )
        return Lists.from_arrow(pa.chunked_array(encoded_chunks, list_type))
