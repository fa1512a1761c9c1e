"""Synthetic corpora and pure-Python reference implementations of the operators."""

import random
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studytide.llm.text import WORD_PATTERN
from studytide.sources.frames import create_local_df

# Synthetic edge cases: null, empty, blank and very short texts, unusual whitespace and non-ASCII characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "a\x00b \x00 c\u00a0d e\u2003f",
    "É é 😀 漢字 ß\n\n\nß",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    size shard slot copies lot key row range score counts kept count place matches text_hash sketch point serial votes
""".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic sentences in which about a third of the words are stop words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.33:
            return rng.choice(
                [
                    "the",
                    "of",
                    "and",
                    "to",
                    "in",
                    "a",
                    "is",
                    "it",
                    "on",
                    "as",
                    "by",
                    "at",
                ]
            )
        return "".join(
            rng.choice("bcdfghklmnprstvw") + rng.choice("aeiou")
            for _ in range(rng.randint(2, 4))
        )

    return "".join(
        generate_word() + rng.choices([" ", ", ", ". ", ".\n"], [40, 2, 3, 1])[0]
        for _ in range(num_words)
    ).strip()


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words with unique placeholders."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    column_names = [column.split()[0] for column in schema.split(",")]
    return create_local_df(
        spark, (dict(zip(column_names, row)) for row in rows), schema
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(name).alias(name) for name in [*CONFLICTING_COLUMNS, "with.dot"])
    )


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in arrow_table)))


def extract_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def build_shingle_set(text: str | None, width: int) -> set[tuple]:
    words = extract_words((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def find_connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    components: dict[int, set[int]] = {}
    for src, dst in edges:
        if dst not in components.get(src, ()):
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def near_duplicates(docs: list[tuple], width: int, percent: int) -> list[tuple]:
    """Return (doc_id, shingle count, component, kept), using exact Jaccard on all pairs that share a shingle."""
    shingle_sets = [build_shingle_set(text, width) for _, text in docs]
    inverted_index = defaultdict(list)
    for row_index, shingles in enumerate(shingle_sets):
        for shingle in shingles if docs[row_index][0] is not None else ():
            inverted_index[shingle].append(row_index)
    candidates = {
        pair
        for postings in set(map(tuple, inverted_index.values()))
        for pair in combinations(postings, 2)
    }
    similar_pairs = (
        (a, b)
        for a, b in candidates
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= percent * len(shingle_sets[a] | shingle_sets[b])
    )
    roots = find_connected_components(
        (docs[a][0], docs[b][0]) for a, b in similar_pairs
    )
    return [
        (id_, len(shingles), roots.get(id_, id_), roots.get(id_, id_) == id_)
        for (id_, _), shingles in zip(docs, shingle_sets)
    ]


def compute_text_stats(text: str | None) -> tuple[int, ...]:
    words = extract_words(text)
    lines = [line for line in (text or "").split("\n") if extract_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
