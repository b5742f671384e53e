"""Tests that export commands write readable output and never overwrite existing data."""

import base64
import os

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from quotemill.llm.__main__ import main
from quotemill.llm.token_shards import read_sequences
from quotemill.llm.warc_reader import read_archives
from tests.llm.corpus import to_row_multiset, documents, generate_text

ROWS = [(1, generate_text(1)), (2, generate_text(2, 10)), (3, None)]


@pytest.fixture
def export(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("quotemill.llm.__main__.build_session", lambda: spark)
    docs_df = documents(spark, ROWS).coalesce(1)
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    pages_df = docs_df.selectExpr(
        "doc_id AS page_id", "string(null) AS url", "text AS html"
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")

    def run_export(command, *options):
        output_dir = tmp_path / "première sortie"
        main([command, str(tmp_path), os.path.relpath(output_dir), *options])
        return str(output_dir)

    return run_export


def test_export_ledger_writes_metrics_and_rule_ablations(spark, export):
    output_dir = export("export_ledger")
    assert to_row_multiset(spark.read.parquet(f"{output_dir}/ledger"), "n_words") == {
        (80,): 1,
        (10,): 1,
        (0,): 1,
    }
    ablations_df = spark.read.parquet(f"{output_dir}/ablations").filter(
        "version = '2' AND n_regained > 0"
    )
    assert to_row_multiset(ablations_df, "rule", "n_kept", "n_regained") == {
        ("few_words", 1, 2): 1
    }


def test_export_archives_round_trips_and_does_not_overwrite(spark, export):
    payloads = to_row_multiset(
        read_archives(spark, export("export_archives")), "payload"
    )
    assert payloads == {((text or "").encode(),): 1 for _, text in ROWS}
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        export("export_archives")


def test_export_shards_writes_each_document_once(spark, export):
    shards_df = spark.read.parquet(export("export_shards", "--n-shards", "2"))
    assert to_row_multiset(
        shards_df.filter("shard < 2"), "doc_id", "text"
    ) == dict.fromkeys(ROWS, 1)


def test_export_tokens_packs_all_tokens_into_fixed_length_sequences(tmp_path, export):
    # Synthetic vocabulary with one token per byte.
    vocab_path = tmp_path / "bytes.tiktoken"
    lines = (
        b"%s %d\n" % (base64.b64encode(bytes([byte])), byte) for byte in range(256)
    )
    vocab_path.write_bytes(b"".join(lines))
    output_dir = export(
        "export_tokens", "--vocabulary", str(vocab_path), "--sequence-length", "64"
    )
    token_ids = np.stack(list(read_sequences(output_dir)))
    assert token_ids.shape[1] == 64 and (token_ids == 256).sum() == len(ROWS)
    assert sorted(token_ids[token_ids < 256]) == sorted(
        "".join(text or "" for _, text in ROWS).encode()
    )
