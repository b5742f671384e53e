"""Tests that batch jobs produce the same warehouse state across failures and restarts."""

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from quotemill import Warehouse, defaults, schemas
from quotemill.marts import catalog
from quotemill.marts.candles import compute_candles
from quotemill.marts.returns import compute_returns
from quotemill.plans import catch_up, corrections, end_of_day, intraday, setup
from quotemill.plans.timetable import INTRADAY, NIGHTLY
from quotemill.quality.rules import IntegrityError
from quotemill.schemas import (
    CANDLES_MART,
    DIMENSIONS,
    FACTS,
    RETURNS_MART,
    STG_INTRADAY,
)
from tests.support.build import (
    DAY,
    at,
    days,
    append_delivery,
    make_df,
    make_staged_bar,
    make_staged_price,
    write,
    write_dimensions,
)
from tests.support.compare import (
    assert_tables_equal,
    collect_rows,
    sorted_rows,
    run_reference_sql,
)
from tests.support.faults import run_with_injected_failures
from tests.support.plans import executed_plans


@pytest.fixture
def source(spark, awkward_dir):
    return Warehouse(spark, awkward_dir)


def test_setup_creates_all_objects_in_empty_warehouse(spark, tmp_path):
    warehouse = setup.set_up_warehouse(spark, str(tmp_path))
    assert [row[2] for row in collect_rows(setup.build_inventory(warehouse))] == [
        0
    ] * 13
    assert all(spark.table(name).isEmpty() for name in catalog.MARTS)


def test_setup_is_idempotent(spark, tmp_path, source, awkward_dir):
    def run_setup():
        return setup.set_up_warehouse(spark, str(tmp_path), defaults.LIVE_CLOCK, source)

    run_with_injected_failures(run_setup)
    warehouse = Warehouse(spark, str(tmp_path))
    inventory_df = setup.build_inventory(warehouse, defaults.LIVE_CLOCK)
    assert_tables_equal(inventory_df, run_reference_sql("warehouse_setup", awkward_dir))

    intraday.run_intraday(warehouse)
    run_setup()
    assert_tables_equal(
        spark.table(CANDLES_MART.name), run_reference_sql("intraday_job", awkward_dir)
    )
    assert warehouse.read(STG_INTRADAY).isEmpty()


def test_setup_writes_nothing_on_integrity_violation(spark, warehouse, tmp_path):
    write(
        warehouse,
        schemas.DIM_SYMBOL,
        [{"symbol_id": 1, "symbol": name} for name in "AB"],
    )
    write(warehouse, schemas.STG_PRICE, [make_staged_price(None, DAY, 1)])
    error_pattern = r"dim_symbol repeats \(symbol_id\); stg_price has a null"
    with pytest.raises(IntegrityError, match=error_pattern):
        setup.set_up_warehouse(spark, str(tmp_path / "new"), source=warehouse)
    assert not (tmp_path / "new").exists()


def test_nightly_job_recovers_from_failure_at_any_step(source):
    def run_nightly_job(warehouse):
        feeds = source.read(schemas.VENDOR_DAILY), source.read(schemas.VENDOR_DIVIDENDS)
        end_of_day.run_end_of_day(
            warehouse, *feeds, defaults.NIGHTLY_REQUEST, defaults.LOAD_CLOCK
        )

    baseline = source.fork(*DIMENSIONS, *FACTS)
    interrupted = source.fork(*DIMENSIONS, *FACTS)
    run_nightly_job(baseline)
    failure_points = run_with_injected_failures(lambda: run_nightly_job(interrupted))

    daily_facts = schemas.FACT_PRICE, schemas.FACT_DIVIDEND
    for spec in (*DIMENSIONS, *daily_facts, RETURNS_MART, CANDLES_MART):
        assert f"{spec.name}/versions" in failure_points
        assert_tables_equal(interrupted.read(spec), baseline.read(spec))


def test_intraday_job_does_not_double_count_volume_on_retry(source, awkward_dir):
    warehouse = source.fork(STG_INTRADAY, *DIMENSIONS, *FACTS)
    failure_points = run_with_injected_failures(
        lambda: intraday.run_intraday(warehouse)
    )
    assert "stg_price_intraday/consumed" in failure_points
    assert_tables_equal(
        warehouse.read(CANDLES_MART), run_reference_sql("intraday_job", awkward_dir)
    )


def test_restated_returns_match_full_rebuild(source):
    warehouse = source.fork(schemas.STG_PRICE, *DIMENSIONS, *FACTS)
    run_with_injected_failures(lambda: corrections.apply_corrections(warehouse))
    assert_tables_equal(warehouse.read(RETURNS_MART), compute_returns(warehouse))


def test_nightly_job_builds_candles_for_new_date(spark, warehouse):
    write_dimensions(warehouse, ["AAA"], [])
    write(warehouse, STG_INTRADAY, [make_staged_bar(1, "14:30", (1, 1, 1, 1, 1))])
    intraday.run_intraday(warehouse)
    assert warehouse.read(CANDLES_MART).isEmpty()

    staged_df = make_df(spark, schemas.STG_PRICE, [make_staged_price("BBB", DAY, 1)])
    warehouse.journal(schemas.STG_PRICE).append(staged_df)
    end_of_day.finish_end_of_day(warehouse)
    assert warehouse.read(CANDLES_MART).count() == 1
    assert_tables_equal(warehouse.read(CANDLES_MART), compute_candles(warehouse))


def test_nightly_job_does_not_rewrite_candles_for_unchanged_dates(spark, warehouse):
    today, tomorrow = days(2)
    write_dimensions(warehouse, ["AAA"], [today])
    bar = make_staged_bar(1, "14:30", (1, 1, 1, 1, 1))
    write(
        warehouse,
        STG_INTRADAY,
        [bar, bar | {"seq": 2, "ts_utc": at("14:30", tomorrow)}],
    )
    intraday.run_intraday(warehouse)
    files_before = warehouse.read(CANDLES_MART).inputFiles()

    staged_df = make_df(
        spark, schemas.STG_PRICE, [make_staged_price("BBB", tomorrow, 1)]
    )
    warehouse.journal(schemas.STG_PRICE).append(staged_df)
    end_of_day.finish_end_of_day(warehouse)
    assert set(files_before) < set(warehouse.read(CANDLES_MART).inputFiles())
    assert_tables_equal(warehouse.read(CANDLES_MART), compute_candles(warehouse))


@pytest.mark.parametrize(
    ("timetable", "instant", "run"),
    [
        (INTRADAY, "2024-01-02T03:00", "2024-01-02T14:00"),
        (INTRADAY, "2024-01-02T14:04:59.999999", "2024-01-02T14:05"),
        (INTRADAY, "2024-01-02T14:05", "2024-01-02T14:10"),
        (INTRADAY, "2024-03-29T21:55", "2024-04-01T13:00"),
        (NIGHTLY, "2024-07-02T21:29", "2024-07-02T21:30"),
        (NIGHTLY, "2024-07-04T21:30", "2024-07-05T21:30"),
        (NIGHTLY, "2024-10-27T12:00", "2024-10-28T22:30"),
    ],
)
def test_next_run_is_strictly_later_on_a_weekday_in_local_time(
    spark, timetable, instant, run
):
    instant, run = (
        datetime.fromisoformat(text).replace(tzinfo=UTC) for text in (instant, run)
    )
    assert collect_rows(spark.range(1).select(timetable.next_run(F.lit(instant)))) == [
        (run,)
    ]


def test_catch_up_matches_sequential_runs(spark, warehouse):
    write_dimensions(warehouse, ["AAA"], [])
    baseline = warehouse.fork(*DIMENSIONS)
    tomorrow = at("14:31", days(2)[1])
    bars = [
        make_staged_bar(n, "14:30", (n,) * 5, name)
        for n, name in enumerate(["NEW", "AAA", "AAA"])
    ]
    runs = [
        (STG_INTRADAY, bars),
        (
            schemas.STG_PRICE,
            [make_staged_price("NEW", DAY, 1) | {"load_ts": at("20:00")}],
        ),
        (STG_INTRADAY, [make_staged_bar(3, "14:40", (5,) * 5, "NEW", tomorrow)]),
    ]
    for spec, rows in runs:
        append_delivery(warehouse, spec, *rows)
        append_delivery(baseline, spec, *rows)
        (
            intraday.run_intraday
            if spec is STG_INTRADAY
            else end_of_day.finish_end_of_day
        )(baseline)

    catch_up.catch_up(warehouse)

    for spec in (*DIMENSIONS, RETURNS_MART, CANDLES_MART):
        assert_tables_equal(warehouse.read(spec), baseline.read(spec))
    assert sorted_rows(warehouse.read(catch_up.RUN_LOG)) == [
        ("intraday", at("14:35"), 3, 1, 0, 0, 1, 0),
        ("intraday", at("14:35", tomorrow.date()), 1, 0, 1, 0, 2, 2),
        ("nightly", at("22:30"), 1, 0, 1, 0, 1, 1),
    ]


def test_catch_up_uses_one_shuffle_per_fact_and_log_write(spark, warehouse):
    # Synthetic case: real staging data has no null symbols or duplicate `seq` values.
    bar = make_staged_bar(1, "14:30", (1,) * 5)
    write_dimensions(warehouse, ["AAA"], [DAY])
    write(warehouse, schemas.FACT_INTRADAY, [{"symbol_id": 1, "ts_utc": at("14:31")}])
    write(warehouse, STG_INTRADAY, [bar, bar, bar | {"symbol": None}])
    catch_up._plan_runs(warehouse)

    with executed_plans(spark) as plans:
        catch_up._execute_plan(warehouse, at("23:00"))

    assert [plan.count("Exchange") for plan in plans if "WriteFiles" in plan] == [1, 1]
    log_df = warehouse.read(catch_up.RUN_LOG)
    assert sorted_rows(log_df) == [("intraday", at("14:35"), 3, 1, 0, 0, 2, 1)]


def test_catch_up_recovers_from_failure_at_any_step(source, awkward_dir):
    warehouse = source.fork(*schemas.STAGING, *DIMENSIONS, *FACTS)
    run_with_injected_failures(lambda: catch_up.catch_up(warehouse))

    log_df = warehouse.read(catch_up.RUN_LOG)
    assert_tables_equal(log_df, run_reference_sql("schedule_catch_up", awkward_dir))
    totals = log_df.orderBy(F.desc("run_at")).select(*catch_up.TOTAL_COLUMNS).first()
    assert list(totals) == [
        warehouse.read(spec).count() for spec in (*FACTS, CANDLES_MART)
    ]
    assert all(warehouse.read(spec).isEmpty() for spec in schemas.STAGING)
    assert_tables_equal(warehouse.read(RETURNS_MART), compute_returns(warehouse))
