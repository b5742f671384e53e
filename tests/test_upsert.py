"""Upserts shuffle existing rows once and follow join semantics for null and duplicate keys."""

import pytest
from pyspark.sql import functions as F

from quotemill.operators.upsert import stored, upsert
from quotemill.schemas import FACT_PRICE
from tests.support.build import days, make_df, make_fact_price, write
from tests.support.compare import sorted_rows
from tests.support.plans import executed_plans


def test_merge_and_write_share_one_shuffle_and_one_sort(
    spark, warehouse, like_a_cluster
):
    write(
        warehouse,
        FACT_PRICE,
        [make_fact_price(n, day, 1) for n in range(40) for day in days(80)],
    )
    updates_df = make_df(
        spark, FACT_PRICE, [make_fact_price(n, d, 2) for n in (0, 40) for d in days(80)]
    )

    with executed_plans(spark) as plans:
        affected_months = warehouse.table(FACT_PRICE).upsert(updates_df)

    nodes = sum(plans, [])
    assert (nodes.count("Exchange"), nodes.count("Sort")) == (1, 1)
    prices_df = warehouse.read(FACT_PRICE)
    assert sorted_rows(prices_df.groupBy("close").count()) == [
        (1, 39 * 80),
        (2, 2 * 80),
    ]
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert len(prices_df.inputFiles()) < shuffle_partitions + len(affected_months)


def test_skewed_date_is_merged_across_multiple_tasks(spark, warehouse, like_a_cluster):
    skewed_date, *other_dates = days(80)
    other_rows = [make_fact_price(0, day, 1) for day in other_dates]
    write(
        warehouse,
        FACT_PRICE,
        other_rows + [make_fact_price(n, skewed_date, 1) for n in range(4000)],
    )

    warehouse.table(FACT_PRICE).upsert(make_df(spark, FACT_PRICE, other_rows))

    by_file = (
        warehouse.read(FACT_PRICE)
        .select(F.input_file_name().alias("file"))
        .groupBy("file")
    )
    assert max(row["count"] for row in by_file.count().collect()) < 4000 / 5


@pytest.mark.parametrize(
    ("target", "changes", "expected"),
    [
        ([], [], []),
        ([("a", 1)], [], [("a", 1)]),
        ([], [("a", 10)], [("a", 10)]),
        ([("", 1), ("a", 2)], [("", 10), ("a", None)], [("", 11), ("a", None)]),
        ([(None, 1), (None, 2)], [(None, 10)], [(None, 1), (None, 2), (None, 10)]),
        (
            [("a", 1), ("a", 2)],
            [("b", 10), ("b", 20)],
            [("a", 1), ("a", 2), ("b", 10), ("b", 20)],
        ),
        ([("a", 1), ("a", 2)], [("a", 10)], [("a", 11), ("a", 12)]),
        ([("a", 1)], [("a", 10), ("a", 20)], [("a", 11), ("a", 21)]),
    ],
)
def test_null_and_duplicate_keys_follow_join_semantics(
    spark, target, changes, expected
):
    input_dfs = [
        spark.createDataFrame(rows, "key string, value int")
        for rows in (target, changes)
    ]
    merged_df = upsert(*input_dfs, ["key"], {"value": F.col("value") + stored("value")})
    assert sorted(map(tuple, merged_df.collect()), key=str) == sorted(expected, key=str)
