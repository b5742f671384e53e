"""Test that table writes are atomic, rewrite only affected partitions, and never lose files."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quotemill import Warehouse
from quotemill.session import get_checkpoint_dir
from quotemill.storage.partitioning import by_date
from quotemill.storage.spec import TableSpec
from tests.support.build import days, make_df, write
from tests.support.compare import sorted_rows

FIELDS = {"day": "date", "name": "string", "value": "int"}
NOTES = TableSpec("notes", FIELDS, key=("day", "name"), partitioning=by_date("day"))
LOG = TableSpec("log", FIELDS)
SURROGATE_KEY_TABLE = TableSpec(
    "numbered", {"id": "bigint", **FIELDS}, NOTES.key, "id", partitioning=by_date("day")
)
MON, TUE, WED = days(3, date(2024, 1, 1))


def records(*rows):
    return [dict(zip(FIELDS, row, strict=True)) for row in rows]


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, LOG, records(*values))


def test_unwritten_tables_are_empty_with_declared_schema(warehouse):
    for spec in (NOTES, LOG):
        assert not warehouse.has(spec)
        assert warehouse.read(spec).dtypes == list(FIELDS.items())
        assert warehouse.read(spec).isEmpty()


def test_upsert_rewrites_only_affected_partitions(warehouse, rows):
    table = warehouse.table(NOTES)
    table.replace(rows((MON, "a", 1), (TUE, "a", 2), (TUE, "b", 3)))
    monday_files = table.read([str(MON)]).inputFiles()

    assert table.upsert(rows((TUE, "a", None), (WED, "a", 4))) == [str(TUE), str(WED)]

    reopened = warehouse.table(NOTES)
    expected = [(MON, "a", 1), (TUE, "a", None), (TUE, "b", 3), (WED, "a", 4)]
    assert sorted_rows(reopened.read()) == expected
    assert sorted_rows(reopened.read_since(TUE)) == expected[1:]
    assert reopened.read([str(MON)]).inputFiles() == monday_files
    assert sorted(reopened.changed_since(1)) == [str(TUE), str(WED)]
    assert reopened.changed_since(2) == []
    assert reopened.changed_since(0) is None


def test_initial_rows_are_visible_until_partition_is_overwritten(warehouse, rows):
    write(warehouse, NOTES, records((MON, "a", 1), (TUE, "a", 2), (WED, "a", 3)))
    warehouse.table(NOTES).replace(rows((TUE, "b", 5)), [str(TUE), str(WED)])
    warehouse.table(NOTES).append(rows((MON, "c", 6)))
    assert sorted_rows(warehouse.read(NOTES)) == [
        (MON, "a", 1),
        (MON, "c", 6),
        (TUE, "b", 5),
    ]

    warehouse.table(NOTES).replace(rows())
    assert warehouse.read(NOTES).isEmpty()


@pytest.mark.parametrize("spec", [NOTES, replace(NOTES, partitioning=None)])
def test_repeated_appends_trigger_compaction(warehouse, rows, monkeypatch, spec):
    monkeypatch.setattr("quotemill.storage.table.MAX_APPENDS", 3)
    expected = [(MON, "", 0), (TUE, "", 0)]
    write(warehouse, spec, records(*expected))
    for i in range(8):
        expected.append((MON, str(i), i))
        warehouse.table(spec).append(rows(expected[-1]))

    table = warehouse.table(spec)
    assert sorted_rows(table.read()) == sorted(expected)
    assert all(len(folders) <= 3 for folders in table.version.folders.values())
    assert table.changed_since(0) is not None


def test_missing_warehouse_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, str(tmp_path / "mistyped"))


def test_reads_have_snapshot_isolation(warehouse, rows):
    warehouse.table(NOTES).replace(rows((MON, "a", 1)))
    snapshot_df = warehouse.read(NOTES)
    warehouse.table(NOTES).replace(rows((MON, "a", 2)))
    assert sorted_rows(snapshot_df) == [(MON, "a", 1)]


def test_failed_or_rejected_write_leaves_table_unchanged(warehouse, rows):
    def reject(written_df):
        raise ValueError(f"{written_df.count()} rows rejected")

    warehouse.table(NOTES).replace(rows((MON, "a", 1)))
    with pytest.raises(PySparkException):
        failing_col = F.raise_error(F.col("name")).cast("int")
        warehouse.table(NOTES).replace(
            rows((MON, "a", 2)).withColumn("value", failing_col)
        )
    with pytest.raises(ValueError, match="1 rows rejected"):
        warehouse.table(NOTES).replace(rows((MON, "a", 3)), check=reject)
    assert sorted_rows(warehouse.read(NOTES)) == [(MON, "a", 1)]


def test_second_concurrent_writer_fails_to_commit(warehouse, rows):
    first_writer = warehouse.table(NOTES)
    second_writer = warehouse.table(NOTES)
    first_writer.replace(rows((MON, "a", 1)))
    with pytest.raises(FileExistsError):
        second_writer.replace(rows((MON, "a", 2)))
    assert sorted_rows(warehouse.read(NOTES)) == [(MON, "a", 1)]


def test_surrogate_ids_are_stable_and_new_ids_exceed_existing_ones(warehouse, rows):
    write(warehouse, SURROGATE_KEY_TABLE, [{"id": 10**9, "day": MON, "name": "a"}])
    for name in "ab":
        warehouse.table(SURROGATE_KEY_TABLE).upsert(rows((TUE, name, 1)))
    ids_before = {
        (row.day, row.name): row.id
        for row in warehouse.read(SURROGATE_KEY_TABLE).collect()
    }
    warehouse.table(SURROGATE_KEY_TABLE).upsert(
        rows((MON, "a", 2), (TUE, "b", 2), (WED, "a", 2))
    )
    ids_after = {
        (row.day, row.name): row.id
        for row in warehouse.read(SURROGATE_KEY_TABLE).collect()
    }

    assert min(ids_before.values()) == 10**9 and len(set(ids_before.values())) == 3
    assert ids_after.pop((WED, "a")) > max(ids_before.values())
    assert ids_after == ids_before


def test_journal_deduplicates_named_deliveries_and_skips_empty_ones(
    warehouse, rows, tmp_path
):
    journal = warehouse.journal(LOG)
    assert journal.append(rows()).dtypes == list(FIELDS.items())
    assert not list(tmp_path.iterdir())

    journal.append(rows((MON, "a", 1)), "first")
    assert sorted_rows(journal.append(rows((MON, "a", 2)), "first")) == [(MON, "a", 1)]
    assert journal.read().count() == 1


def test_rows_appended_during_load_remain_pending(warehouse, rows):
    write(warehouse, LOG, records((MON, "a", 1)))
    journal = warehouse.journal(LOG)
    with pytest.raises(InterruptedError), journal.consuming():
        raise InterruptedError
    with journal.consuming() as batch:
        journal.append(rows((TUE, "a", 2)))
        assert sorted_rows(batch.rows) == [(MON, "a", 1)]
    assert sorted_rows(warehouse.read(LOG)) == [(TUE, "a", 2)]
    assert journal.history().count() == 2


def test_fork_uses_checkpoint_dir_and_leaves_source_unchanged(spark, warehouse, rows):
    warehouse.table(NOTES).replace(rows((MON, "a", 1), (TUE, "a", 1)))
    warehouse.journal(LOG).append(rows((TUE, "a", 2)))
    fork = warehouse.fork(NOTES, LOG)
    with fork.journal(LOG).consuming() as batch:
        fork.table(NOTES).upsert(batch.rows)

    assert fork.root.path.startswith(get_checkpoint_dir(spark))
    assert sorted_rows(fork.read(NOTES)) == [(MON, "a", 1), (TUE, "a", 2)]
    assert sorted_rows(warehouse.read(NOTES)) == [(MON, "a", 1), (TUE, "a", 1)]
    assert warehouse.read(LOG).count() == 1


def test_expendable_paths_contain_exactly_the_unreferenced_files(
    warehouse, rows, tmp_path
):
    warehouse.table(NOTES).replace(rows((MON, "a", 0)))
    warehouse.table(NOTES).replace(rows((MON, "a", 1), (TUE, "a", 1)))
    warehouse.journal(LOG).append(rows((TUE, "a", 2)))
    with warehouse.journal(LOG).consuming() as batch:
        warehouse.table(NOTES).upsert(batch.rows)
    warehouse.journal(LOG).append(rows((WED, "a", 3)))

    referenced_files = {
        file for spec in (NOTES, LOG) for file in warehouse.read(spec).inputFiles()
    }
    expendable_paths = warehouse.expendable_paths()
    for file in tmp_path.rglob("*.parquet"):
        is_referenced = any(uri.endswith(str(file)) for uri in referenced_files)
        assert (
            any(file.is_relative_to(Path(path)) for path in expendable_paths)
            != is_referenced
        )
