"""Check physical plans for scalability: join strategies, shuffles, pushdown and pruning."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from quotemill import Warehouse, defaults, schemas
from quotemill.dashboard import slices
from quotemill.dashboard.selection import Selection
from quotemill.marts.candles import refresh_candles
from quotemill.operators.skew import skew_semi_join
from quotemill.plans import catch_up
from quotemill.queries import QUERIES
from tests.support.sessions import CLUSTER_LIKE_CONF, create_isolated_session

pytestmark = pytest.mark.usefixtures("like_a_cluster")

READ_ONLY_PACKAGES = ("quotemill.dashboard", "quotemill.analytics", "quotemill.quality")
SLOW_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.fixture
def explain(capsys):
    def get_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in QUERIES
        if QUERIES[name].__module__.startswith(READ_ONLY_PACKAGES)
    ],
)
def test_no_slow_nodes_and_only_calendars_are_broadcast(
    spark, awkward_dir, explain, name
):
    plan = explain(QUERIES[name](spark, awkward_dir))
    assert not any(node in plan for node in SLOW_NODES)
    for join_keys in re.findall(r"BroadcastHashJoin \[.*?\], \[(.*?)\]", plan):
        assert re.fullmatch(r"\w*(date|month)\w*#\w+", join_keys)


@pytest.mark.parametrize(
    "name",
    [
        "returns_slice",
        "sma_crossovers",
        "sma_rule_performance",
        "max_drawdown",
        "range_52_weeks",
        "stale_price_runs",
        "ema_macd",
        "relative_strength_index",
        "latest_metrics",
    ],
)
def test_prices_and_symbols_are_each_shuffled_once(spark, awkward_dir, explain, name):
    assert count_shuffles(explain(QUERIES[name](spark, awkward_dir))) == 2


def test_split_adjustment_sorts_prices_by_date_once(spark, awkward_dir, explain):
    plan = explain(QUERIES["split_adjusted_prices"](spark, awkward_dir))
    assert len(re.findall(r"\bSort \[.*trade_date", plan)) == 1


def test_split_reconciliation_scans_and_sorts_prices_once(spark, awkward_dir, explain):
    plan = explain(QUERIES["split_reconciliation"](spark, awkward_dir))
    assert len(re.findall(r"\bSort \[.*trade_date", plan)) == 1
    assert len(re.findall(r"FileScan parquet \[[^]]*close#", plan)) == 1


@pytest.mark.parametrize("name", ["latest_ticks", "top_movers"])
def test_top_n_limit_is_applied_before_shuffle(spark, awkward_dir, explain, name):
    assert re.search(
        r"WindowGroupLimit .* Partial", explain(QUERIES[name](spark, awkward_dir))
    )


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("price_history", "date_sk"),
        ("intraday_last_30m_view", "ts_utc"),
        ("session_candles", "ts_utc"),
        ("candle_restatement", "ts_utc"),
    ],
)
def test_time_filters_are_pushed_down_to_fact_scan(
    spark, awkward_dir, explain, name, column
):
    plan = explain(QUERIES[name](spark, awkward_dir), "formatted")
    assert re.search(
        rf"fact_price.*\nPushedFilters: .*GreaterThanOrEqual\({column}", plan
    )


def test_candle_page_reads_one_day_and_one_symbol(spark, awkward_dir, explain):
    warehouse = Warehouse(spark, awkward_dir).fork(
        schemas.FACT_INTRADAY, *schemas.DIMENSIONS
    )
    refresh_candles(warehouse)
    page_df = slices.get_candle_page(warehouse, defaults.SESSION_DATE, "AAA")
    hours = re.findall(r"hour_no=(\d+)", " ".join(page_df.inputFiles()))
    assert {date(1970, 1, 1) + timedelta(hours=int(n)) for n in hours} == {
        defaults.SESSION_DATE
    }
    assert "EqualTo(symbol,AAA)" in explain(page_df, "formatted")


def test_price_history_prunes_month_partitions_of_rewritten_fact(
    spark, awkward_dir, explain
):
    warehouse = Warehouse(spark, awkward_dir).fork(
        schemas.FACT_PRICE, *schemas.DIMENSIONS
    )
    warehouse.table(schemas.FACT_PRICE).replace(warehouse.read(schemas.FACT_PRICE))
    prices_df = Selection(None, date(2025, 3, 5), date(2025, 4, 20)).prices(warehouse)
    assert set(re.findall(r"month_sk=(\d+)", " ".join(prices_df.inputFiles()))) == {
        "202503",
        "202504",
    }
    assert re.search(
        r"PartitionFilters: .*month_sk#\d+ >= 202503", explain(prices_df, "formatted")
    )


def test_catch_up_planning_shuffles_bars_once(spark, awkward_dir, explain):
    tables = *schemas.STAGING, *schemas.DIMENSIONS, *schemas.FACTS
    warehouse = Warehouse(spark, awkward_dir).fork(*tables)
    catch_up._plan_dimension_members(
        warehouse, catch_up._assign_nightly_runs(warehouse.read(schemas.STG_PRICE))
    )
    changes = catch_up._count_intraday_changes(
        warehouse, warehouse.read(schemas.STG_INTRADAY)
    )
    plans = "".join(map(explain, changes))
    assert (
        len(re.findall(r"Exchange .*ts_utc", plans)) == 1 and "ExistingRDD" not in plans
    )


def test_skew_semi_join_splits_hot_key(spark):
    skew_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    session = create_isolated_session(spark, CLUSTER_LIKE_CONF | skew_conf)
    df = session.range(0, 300_000, 1, 16).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "id"
    )

    joined_df = skew_semi_join(df, df, ["key"]).withColumn(
        "task", F.spark_partition_id()
    )

    partition_sizes = joined_df.toArrow().to_pandas().groupby("task").size()
    assert partition_sizes.sum() == 300_000 and partition_sizes.max() < 300_000 / 8
