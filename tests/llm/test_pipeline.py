"""End-to-end tests for the corpus pipeline stages, using injected bad records and edge cases."""

import re
from pathlib import Path

import pyarrow as pa
import pytest

import corpus_pipeline
from quotemill.llm import frames, queries
from quotemill.llm.__main__ import main
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_row_multiset,
    generate_text,
    table,
    add_conflicting_columns,
)

LANGUAGES = ["en"] * 7 + ["de", "fr", "es"]
COLUMNS = {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}


def write_tables(spark, data_dir, docs_df, labelled=range(0, 400, 3)):
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = table(
        spark, [(1, generate_text(-1, 30))], item_id=pa.int64(), text=pa.string()
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    labels_df = table(
        spark, [(n, 1) for n in labelled], doc_id=pa.int64(), quality=pa.int32()
    )
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rows = [
        (n, generate_text(n, lang=LANGUAGES[n % 10]), LANGUAGES[n % 10])
        for n in range(400)
    ]
    # Synthetic spam, an exact duplicate, a near duplicate and a leaked benchmark item.
    injected_texts = [
        "buy now " * 50,
        generate_text(0),
        generate_text(1).title(),
        f"{generate_text(900)} {generate_text(-1, 30)}",
    ]
    rows += [(400 + n, text, "en") for n, text in enumerate(injected_texts)]
    docs_df = table(spark, rows, **COLUMNS)
    data_dir = write_tables(spark, tmp_path, docs_df)
    removed_ids = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == list(COLUMNS)
        before, docs_df = to_row_multiset(docs_df), frames.stored(
            stage(spark, docs_df, data_dir)
        )
        after = to_row_multiset(docs_df, *COLUMNS)
        assert after <= before
        removed_ids.append({doc_id for doc_id, _, _ in before - after})
    assert removed_ids[:3] == [{400}, {401, 402}, {403}] and removed_ids[4] == set()
    lang_counts = to_row_multiset(docs_df, "lang")
    assert lang_counts["en",] / lang_counts.total() == pytest.approx(0.5, abs=0.06)
    assert to_row_multiset(corpus_pipeline.run(spark, data_dir)) == to_row_multiset(
        docs_df
    )


def test_handles_edge_case_rows(spark, tmp_path):
    docs_df = add_conflicting_columns(
        table(spark, [(*row, None) for row in EDGE_CASE_ROWS], **COLUMNS)
    )
    result_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, docs_df, [None, 5, 5])
    )
    assert result_df.columns == [*docs_df.columns, "region", "rack", "shard", "slot"]
    expected = {
        row: 1 for row in EDGE_CASE_ROWS if (row[1] or "").strip() and row[0] != 1
    }
    assert to_row_multiset(result_df, "doc_id", "text") == expected


def test_handles_empty_input(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, table(spark, [], **COLUMNS), labelled=[])
    assert corpus_pipeline.run(spark, data_dir).isEmpty()


@pytest.mark.parametrize(
    "query",
    ["mixture_rates", "boilerplate_lines", "shard_assignments", "benchmark_leaks"],
)
def test_native_query_plans_have_no_python_udfs_or_cross_joins(
    spark, tmp_path, monkeypatch, query
):
    rows = [(n, generate_text(n, lang=lang), lang) for n, lang in enumerate(LANGUAGES)]
    docs_df = table(spark, rows, **COLUMNS)
    data_dir = write_tables(spark, tmp_path, docs_df, range(10))
    plans = []
    original_write = type(docs_df).write

    def capture_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write.fget(df)

    monkeypatch.setattr(type(docs_df), "write", property(capture_plan))
    frames.stored(getattr(queries, query)(spark, data_dir))
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(plans))


def test_help_and_readme_list_all_queries_and_cli_writes_output(
    spark, tmp_path, monkeypatch, capsys
):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    texts = (
        capsys.readouterr().out,
        Path(queries.__file__).with_name("README.md").read_text(),
    )
    assert all(query.__name__ in text for query in queries.QUERIES for text in texts)

    monkeypatch.setattr("quotemill.llm.__main__.build_session", lambda: spark)
    data_dir = write_tables(
        spark, tmp_path, table(spark, [(7, generate_text(7), "en")], **COLUMNS)
    )
    main(["quality_verdicts", data_dir, f"{tmp_path}/verdicts"])
    assert to_row_multiset(
        spark.read.parquet(f"{tmp_path}/verdicts"), "doc_id", "kept"
    ) == {(7, True): 1}
