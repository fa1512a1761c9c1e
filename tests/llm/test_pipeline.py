import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from studytide.llm.corpus import SCHEMAS, read_table
from studytide.sources.files import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    replace_random_words,
    create_df,
    near_duplicates,
    read_table_rows,
    add_conflicting_columns,
)


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    high_quality_ids = {
        doc_id
        for doc_id, label in read_table_rows(sample_dir, "labels", "doc_id", "quality")
        if label
    }
    texts = read_table_rows(sample_dir, "documents", "doc_id", "text")
    base_text = max(
        (text for doc_id, text in texts if doc_id in high_quality_ids), key=len
    )
    benchmark_text = read_table_rows(sample_dir, "benchmark", "text")[2][0]
    # Synthetic documents: low-quality text, a near-duplicate, benchmark contamination, and edge cases.
    injected = {
        1000: "$$$ ".join(base_text.split()),
        1001: replace_random_words(base_text, 1, 3),
        1002: f"{base_text[:1500]} {benchmark_text}",
    }
    extra_rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*injected.items(), *enumerate(EDGE_CASE_TEXTS, 2000)]
    ]
    docs = add_conflicting_columns(
        read_table(spark, sample_dir, "documents").union(
            create_df(spark, extra_rows * 2, SCHEMAS["documents"])
        )
    )

    stage_dfs = [docs]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sample_dir), name))
    assert all(df.columns == docs.columns for df in stage_dfs[:-1])
    filtered_ids, deduped_ids, decontaminated_ids, mixed_ids, tokenized_ids = (
        [row.doc_id for row in df.collect()] for df in stage_dfs[1:]
    )
    assert [
        sorted(injected.keys() & set(ids))
        for ids in (filtered_ids, deduped_ids, decontaminated_ids)
    ] == [[1001, 1002], [1002], []]
    assert len(high_quality_ids - set(filtered_ids)) <= 1
    groups = near_duplicates(stage_dfs[1].select("doc_id", "text").collect(), 5, 80)
    assert sorted(deduped_ids) == sorted(
        {doc_id for doc_id, _, _, is_kept in groups if is_kept}
    )
    assert set(mixed_ids) <= set(decontaminated_ids) and len(mixed_ids) > len(
        decontaminated_ids
    )
    assert sorted(tokenized_ids) == sorted(mixed_ids)


@pytest.mark.parametrize("rows", [0, 40])
def test_end_to_end_run_produces_contiguous_token_offsets(
    spark, sample_dir, tmp_path, rows
):
    for table in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{sample_dir}/{table}.parquet")[:rows],
            tmp_path / f"{table}.parquet",
        )
    spans = sorted(
        to_multiset(
            corpus_pipeline.run(spark, str(tmp_path)).select("start", "n_tokens")
        )
    )
    assert bool(spans) == bool(rows)
    assert [start for start, _ in spans] == [
        0,
        *(start + size for start, size in spans),
    ][:-1]
