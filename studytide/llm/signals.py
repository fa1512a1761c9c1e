"""Document-level text statistics used as features by the quality rules and models."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from studytide.llm.arrays import Lists, mix64, to_struct_array
from studytide.llm.text import (
    Texts,
    is_any_of,
    between,
    is_letter,
    is_space,
    make_text_udf,
    window_hashes,
)

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3
_SHORT_TERM_BYTES = 3

COUNTS = {
    "n_words": "runs between ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a window of REPEAT_WINDOW words that the text holds twice or more",
    "n_lines": "lines with a word",
    "n_distinct_words": "different words",
    "n_top_word": "uses of the most frequent word",
    "n_terms": "runs of letters and digits",
    "n_short_terms": "terms of up to three bytes, which stand in for the function words of any language",
    "n_letters": "letters",
    "n_capitals": "ASCII capital letters",
    "n_digits": "ASCII digits",
    "n_stops": "full stops and question marks",
    "n_exclamations": "exclamation marks",
}


def _count_repeated_words(words: Lists) -> np.ndarray:
    doc_indices = words.owners()
    starts = np.flatnonzero(
        doc_indices[REPEAT_WINDOW - 1 :] == doc_indices[: 1 - REPEAT_WINDOW]
    )
    ngram_hashes = (
        window_hashes(words.values, REPEAT_WINDOW)[starts]
        + mix64(np.arange(len(words)))[doc_indices[starts]]
    )
    order = np.argsort(ngram_hashes)
    duplicate_indices = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    repeat_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    repeat_mask = np.zeros(len(doc_indices), np.int64)
    repeat_mask[repeat_starts[:, None] + np.arange(REPEAT_WINDOW)] = 1
    return words.fold(repeat_mask)


def _compute_chunk_counts(chunk: pa.Array) -> pa.Array:
    texts = Texts(chunk)
    data = texts.data
    words = texts.words()
    lines = texts.lines()
    vocabulary, frequencies = words.tally()
    starts, ends = texts.term_runs()
    term_sizes = Lists(ends - starts, np.searchsorted(starts, texts.bytes.bounds))
    return to_struct_array(
        n_words=words.sizes,
        word_chars=pc.utf8_length(chunk).to_numpy() + 1 - texts.count(is_space(data)),
        n_symbols=texts.count(is_any_of(data, SYMBOLS)),
        n_dup_lines=lines.sizes - lines.distinct().sizes,
        n_repeat_words=_count_repeated_words(words),
        n_lines=lines.sizes,
        n_distinct_words=vocabulary.sizes,
        n_top_word=vocabulary.fold(frequencies, np.maximum),
        n_terms=term_sizes.sizes,
        n_short_terms=term_sizes.keep(term_sizes.values <= _SHORT_TERM_BYTES).sizes,
        n_letters=texts.count(is_letter(data) & ~between(data, "\x80", "\xbf")),
        n_capitals=texts.count(between(data, "A", "Z")),
        n_digits=texts.count(between(data, "0", "9")),
        n_stops=texts.count(is_any_of(data, ".?")),
        n_exclamations=texts.count(data == ord("!")),
    )


def text_counts(text: Column | str) -> Column:
    """Return a struct of the ``COUNTS`` fields; all are 0 for a null or empty text."""
    return make_text_udf(
        _compute_chunk_counts,
        f"struct<{', '.join(f'{name}: long' for name in COUNTS)}>",
    )(text)


def text_measures(counts: Column) -> dict[str, Column]:
    """Return ratio and length features by name; each is finite for any ``text_counts`` value."""

    def safe_ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / F.greatest(counts[denominator], F.lit(1))

    return {
        "log_words": F.log1p(counts["n_words"]),
        "word_length": safe_ratio("word_chars", "n_words"),
        "symbols": safe_ratio("n_symbols", "n_words"),
        "duplicate_lines": safe_ratio("n_dup_lines", "n_lines"),
        "repetition": safe_ratio("n_repeat_words", "n_words"),
        # Vocabulary growth exponent (Heaps' law), which is nearly independent of text length.
        "variety": F.log1p(counts["n_distinct_words"])
        / F.log1p(F.greatest(counts["n_words"], F.lit(1))),
        "top_word": (counts["n_top_word"] - 1)
        / F.greatest(counts["n_words"], F.lit(1)),
        "terms": safe_ratio("n_terms", "n_words"),
        "function_words": safe_ratio("n_short_terms", "n_terms"),
        "letters": safe_ratio("n_letters", "word_chars"),
        "capitals": safe_ratio("n_capitals", "n_letters"),
        "digits": safe_ratio("n_digits", "word_chars"),
        "stops": safe_ratio("n_stops", "n_words"),
        "exclamations": safe_ratio("n_exclamations", "n_words"),
    }
