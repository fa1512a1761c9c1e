import os
import shutil
from collections import Counter
from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import AnalysisException

from studytide.llm.cli import main
from studytide.llm.queries import TOKENIZER_NAME
from studytide.llm.token_store import TokenStore
from tests.llm.support import near_duplicates, read_table_rows, extract_words


@pytest.fixture
def run(spark, sample_dir, tmp_path, monkeypatch):
    """Return a CLI runner that works in an empty temp directory and reads the sample documents by default."""
    monkeypatch.chdir(tmp_path)

    def run_command(
        name: str,
        *args: str,
        source: str = f"{sample_dir}/documents.parquet",
        output: str = "out",
    ) -> Path:
        main([name, "--input", source, "--output", output, *args])
        return tmp_path / output

    return run_command


@pytest.mark.parametrize(
    "arguments, dropped_if",
    [
        ("quality --labels {}/labels.parquet", "predicted == 0"),
        ("rules", "not kept"),
        ("toxicity --labels {}/labels.parquet --categories toxic", "flagged"),
        ("leaks --benchmark {}/benchmark.parquet", "similarity > 0"),
    ],
)
def test_filter_drops_exactly_the_documents_flagged_in_report(
    run, sample_dir, arguments, dropped_if
):
    arguments = [argument.format(sample_dir) for argument in arguments.split()]
    dropped_ids = (
        pd.read_parquet(run(*arguments, "--report", output="report"))
        .query(dropped_if)
        .doc_id
    )
    docs_pdf = pd.read_parquet(f"{sample_dir}/documents.parquet")
    filtered_pdf = pd.read_parquet(run(*arguments))
    assert 0 < len(filtered_pdf) < len(docs_pdf)
    expected_pdf = docs_pdf[~docs_pdf.doc_id.isin(dropped_ids)]
    pd.testing.assert_frame_equal(
        *(
            pdf.sort_values("doc_id", ignore_index=True)
            for pdf in (filtered_pdf, expected_pdf)
        )
    )


def test_deduplication_respects_width_and_percent_options(run, sample_dir):
    deduplicated_pdf = pd.read_parquet(
        run("duplicates", "--width", "2", "--percent", "95")
    )
    reference_rows = near_duplicates(
        read_table_rows(sample_dir, "documents", "doc_id", "text"), 2, 95
    )
    assert sorted(deduplicated_pdf.doc_id) == sorted(
        doc_id for doc_id, _, _, is_kept in reference_rows if is_kept
    )


def test_mix_shard_and_tokenize_end_to_end(run, sample_dir):
    docs = read_table_rows(sample_dir, "documents", "doc_id", "source", "text")
    selected_source = docs[0][1]
    expected_counts = {
        doc_id: 2
        for doc_id, source, text in docs
        if source == selected_source and extract_words(text)
    }
    run(
        "mix",
        "--weights",
        f"{selected_source}=1",
        "--budget",
        "2",
        "--max-epochs",
        "2",
        output="mixed",
    )
    shards_pdf = pd.read_parquet(
        run("shard", "--shards", "2", source="mixed", output="shards")
    )
    assert (
        Counter(shards_pdf.doc_id) == expected_counts
        and shards_pdf.shard.nunique() == 2
    )

    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
    store = TokenStore.open(
        str(
            run(
                "tokenize",
                "--tokenizer",
                tokenizer_path,
                "--end-id",
                "50256",
                source="shards",
            )
        )
    )
    assert all(store.get(doc_id, copy=1)[-1] == 50256 for doc_id in expected_counts)


def test_existing_output_is_not_overwritten(run, sample_dir):
    input_path = f"{sample_dir}/conversations.parquet"
    output_path = run("chat", source=input_path)
    with pytest.raises(AnalysisException, match="already exists"):
        run("chat", source=input_path)
    assert sorted(pd.read_parquet(output_path).conv_id) == sorted(
        pd.read_parquet(input_path).conv_id.unique()
    )


def test_audit_detects_corrupted_record(run, sample_dir):
    archive_dir = run(
        "archive",
        "--captured",
        "2024-01-01T03:00+03:00",
        source=f"{sample_dir}/pages.parquet",
    )
    record = pd.read_parquet(archive_dir / "_catalog").iloc[3]
    # Simulate corruption by inverting one byte of the record in a replica.
    corrupted_path = Path(shutil.copytree(archive_dir, "replica"), record.file)
    content = bytearray(corrupted_path.read_bytes())
    content[record.offset + record.length // 2] ^= 0xFF
    corrupted_path.write_bytes(content)

    for directory in ("out", "replica"):
        run("seal", source=directory, output=f"{directory}_tree")
    findings_pdf = pd.read_parquet(
        run("audit", "--replica", "replica_tree", source="out_tree", output="findings")
    )
    assert findings_pdf[["file", "offset", "finding"]].values.tolist() == [
        [record.file, record.offset, "altered"]
    ]
