import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from studytide.llm import queries, tokenizing
from studytide.llm.perfect_hash import PerfectHash
from studytide.llm.token_store import TokenStore, read_tokens, write_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    create_df,
    generate_text,
    read_table_rows,
    add_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *"ab.,!' \n\t\r1é\u00a0\u0085\u2003\u3000\u1680\x1c\x00😀",
    "'s",
    "'ll",
    "the",
    "  ",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_NAME)


def compute_expected_token_ids(
    tokenizer_file: str, texts: list[str | None], end_id: int
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name, monkeypatch):
    for limit, value in {
        "_MEMO_WORDS": 128,
        "_MEMO_IDS": 600,
        "_PIECES_AT_ONCE": 16,
    }.items():
        monkeypatch.setattr(tokenizing, limit, value)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text()
    encoder = tokenizing.Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=400, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
            min_size=1,
            max_size=8,
        )
    )
    def assert_encodings_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts)).to_arrow().to_pylist() == expected

    assert_encodings_match()


@pytest.mark.parametrize("count", [0, 1, 2, 100_000])
def test_hash_is_minimal_and_perfect(count):
    keys = np.arange(count) * 2**40 - 5
    perfect_hash = PerfectHash.from_buffer(PerfectHash.build(keys).to_bytes())
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert perfect_hash.byte_size() <= 100 + count


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="differ"):
        PerfectHash.build(np.array([1, 2, 1]))


def test_token_digests_on_sample_corpus(spark, sample_dir, tokenizer_file):
    doc_ids, texts = zip(
        *sorted(read_table_rows(sample_dir, "documents", "doc_id", "text"))
    )
    token_ids = compute_expected_token_ids(tokenizer_file, texts, 2)
    checksums = (
        zlib.crc32(np.array(doc_tokens, "<u4").tobytes()) for doc_tokens in token_ids
    )
    expected = zip(
        doc_ids,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        checksums,
    )
    assert to_multiset(queries.token_digests(spark, sample_dir)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_rows_round_trip_across_shards_and_index_files(
    spark, tmp_path, tokenizer_file, end_id
):
    ordered_rows = [
        (None, 0, "no id"),
        (-7, 0, None),
        (-7, 1, "a"),
        (-7, 2, "a"),
        (-1, 0, generate_text(1, 40_000)),
    ]
    ordered_rows += [
        (doc_id, 0, text)
        for doc_id, text in enumerate(
            [*EDGE_CASE_TEXTS, *(generate_text(seed, 30) for seed in range(8))]
        )
    ]
    docs = add_conflicting_columns(
        create_df(spark, [(doc_id, text) for doc_id, _, text in reversed(ordered_rows)])
    )
    write_tokens(
        docs, str(tmp_path), tokenizer_file, end_id, shard_bytes=60_000, index_keys=1
    )

    store = TokenStore.open(str(tmp_path))
    token_ids = compute_expected_token_ids(
        tokenizer_file, [text for *_, text in ordered_rows], end_id
    )
    shards = [
        np.fromfile(shard, store.id_type)
        for shard in sorted(tmp_path.glob("tokens/*.bin"))
    ]
    assert len(shards) > 2 and np.concatenate(shards).tolist() == sum(token_ids, [])
    assert [
        store.get(doc_id, copy).tolist() for doc_id, copy, _ in ordered_rows
    ] == token_ids
    assert (
        all(store.get(doc_id) is None for doc_id in range(100, 400))
        and store.get(0, 1) is None
    )
    stored = read_tokens(spark, store).orderBy("start").collect()
    assert [(row.doc_id, row.copy, row.ids) for row in stored] == [
        (*row[:2], doc_tokens) for row, doc_tokens in zip(ordered_rows, token_ids)
    ]
    lookup_keys = create_df(
        spark, [(3, 0), (3, 0), (999, 0), (3, None)], "doc_id long, copy int"
    )
    assert [row.ids for row in read_tokens(spark, store, lookup_keys).collect()] == [
        token_ids[8]
    ] * 2


@pytest.mark.parametrize("same_text", [False, True])
def test_skewed_doc_id_is_split_across_shards(
    spark, tmp_path, tokenizer_file, same_text
):
    rows = [
        ((None, 7, 100 + seed)[seed % 3], generate_text(seed, 30))
        for seed in range(300)
    ]
    if same_text:
        rows[1::3] = [rows[1]] * 100
    store = write_tokens(
        create_df(spark, rows), str(tmp_path), tokenizer_file, 2, shard_bytes=4000
    )
    sizes = [shard.stat().st_size for shard in tmp_path.glob("tokens/*.bin")]
    assert max(sizes) < sum(sizes) / 8

    stored = read_tokens(spark, store).orderBy("start").collect()
    assert [row.doc_id for row in stored] == [None] * 100 + [7] * 100 + list(
        range(102, 400, 3)
    )
    assert [row.copy for row in stored] == [*range(100), *range(100)] + [0] * 100
    doc_ids, texts = zip(*rows)
    expected = zip(
        doc_ids, map(tuple, compute_expected_token_ids(tokenizer_file, texts, 2))
    )
    assert to_multiset((row.doc_id, tuple(row.ids)) for row in stored) == to_multiset(
        expected
    )
    assert all(store.get(row.doc_id, row.copy).tolist() == row.ids for row in stored)


def test_empty_store_is_readable_and_cannot_be_overwritten(
    spark, tmp_path, tokenizer_file
):
    store = write_tokens(create_df(spark, []), str(tmp_path), tokenizer_file, 2)
    assert read_tokens(spark, store).count() == 0 and store.get(1) is None
    with pytest.raises(FileExistsError):
        write_tokens(create_df(spark, [(1, "text")]), str(tmp_path), tokenizer_file, 2)
