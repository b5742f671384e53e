"""Compare the generic operators with plain Python on generated input with a hot key."""

import math
from datetime import timedelta
from itertools import accumulate
from statistics import median_low

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotemill.operators import scan
from quotemill.operators.asof import count_events_in_window
from quotemill.operators.components import find_connected_components
from quotemill.operators.ranking import approx_median
from quotemill.operators.smoothing import Average, with_exponential_averages
from quotemill.operators.upsert import Surrogate, upsert, assign_surrogate_ids
from quotemill.storage.spec import TableSpec
from tests.support.build import at, days, make_df
from tests.support.compare import collect_rows, sorted_rows
from tests.support.sessions import create_isolated_session

pytestmark = pytest.mark.usefixtures("like_a_cluster")

few_examples = settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
keys = st.sampled_from(["hot", "hot", "hot", "a", "b"])
values = st.none() | st.integers(-9, 9)


def table(spark, rows, **fields):
    return make_df(
        spark, TableSpec("", fields), [dict(zip(fields, r, strict=True)) for r in rows]
    )


@few_examples
@given(st.lists(st.tuples(keys, values), max_size=80))
@pytest.mark.parametrize("evenly", [True, False])
def test_prefix_scan_matches_unchunked_window(spark, evenly, items):
    rows = [(key, position, value) for position, (key, value) in enumerate(items * 4)]
    unsorted_df = table(spark, rows[::-1], key="string", position="int", value="bigint")
    chunks = (
        scan.chunk_evenly(unsorted_df, "key", "position")
        if evenly
        else scan.chunk_by(unsorted_df, F.expr("position div 3"))
    )
    agg_funcs = (scan.sum_before, scan.max_before, scan.sum_after, scan.min_after)
    aggs = {func.__name__: func(F.col("value")) for func in agg_funcs}
    result_df = scan.prefix_scan(chunks, ["key"], ["position"], **aggs).select(
        "position", *aggs
    )

    expected = []
    for key, position, _ in rows:
        preceding = [
            v for k, p, v in rows if k == key and p < position and v is not None
        ]
        following = [
            v for k, p, v in rows if k == key and p > position and v is not None
        ]
        extremes = max(preceding, default=None), min(following, default=None)
        expected.append(
            (position, sum(preceding), extremes[0], sum(following), extremes[1])
        )
    assert sorted_rows(result_df) == expected


def test_chunk_evenly_splits_hot_key(spark):
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "id * id AS position"
    )
    chunk_sizes_df = (
        scan.chunk_evenly(df, "key", "position").groupBy(scan.CHUNK_COLUMN).count()
    )
    assert max(row["count"] for row in chunk_sizes_df.collect()) < 30_000 / 5


@few_examples
@given(*[st.dictionaries(st.integers(0, 12), values)] * 2)
def test_upsert_is_idempotent(spark, existing, updates):
    rows = [(100 + key, key, value) for key, value in existing.items()]
    target_df = table(spark, rows, id="bigint", key="int", value="int")
    updates_df = table(spark, updates.items(), key="int", value="int")
    once_df = upsert(target_df, updates_df, ["key"], surrogate=Surrogate("id", 200))
    twice_df = upsert(once_df, updates_df, ["key"], surrogate=Surrogate("id", 10**9))

    result = sorted_rows(once_df)
    assert {key: value for _, key, value in result} == existing | updates
    assert all(
        id_ == 100 + key if key in existing else id_ > 200 for id_, key, _ in result
    )
    assert sorted_rows(twice_df) == result


def test_surrogate_ids_are_unique_and_independent_of_partitioning(spark):
    df = spark.range(50_000).toDF("key")
    results = [
        assign_surrogate_ids(df.repartition(n), ["key"], Surrogate("id", 7))
        for n in (2, 5)
    ]
    ids = dict(collect_rows(results[0]))
    assert len(set(ids.values())) == 50_000 and min(ids.values()) > 7
    assert dict(collect_rows(results[1])) == ids


@few_examples
@given(*[st.lists(st.tuples(keys, st.integers(0, 9)), min_size=5, max_size=40)] * 2)
def test_count_events_in_window_matches_brute_force(spark, probes, events):
    def to_timestamp(step):
        return at("23:40") + timedelta(minutes=5 * step)

    probes_df = table(
        spark,
        [(key, to_timestamp(step)) for key, step in probes],
        key="string",
        at="timestamp",
    )
    weighted_events = [(key, to_timestamp(step), 2) for key, step in events]
    events_df = table(
        spark, weighted_events, key="string", at="timestamp", weight="bigint"
    )

    expected = []
    for key, step in sorted(probes):
        matches = [
            to_timestamp(s) for k, s in events if k == key and abs(s - step) <= 2
        ]
        expected.append(
            (key, to_timestamp(step), 2 * len(matches), min(matches, default=None))
        )
    assert (
        sorted_rows(count_events_in_window(probes_df, events_df, ["key"], "at", 10))
        == expected
    )


@few_examples
@given(st.lists(st.tuples(keys, st.none() | st.floats(-1, 3)), min_size=5, max_size=80))
def test_approx_median_is_within_tolerance_of_exact_median(spark, items):
    df = table(spark, items, key="string", value="double")
    medians = collect_rows(approx_median(df, ["key"], "value", 0.1))
    actual = {key: value for key, value, _ in medians}

    positive_items = [(key, value) for key, value in items if value and value > 0]
    assert actual.keys() == dict(positive_items).keys() and actual.items() <= set(
        positive_items
    )
    for key, value, count in medians:
        group = [v for k, v in positive_items if k == key]
        assert abs(
            math.log(value) - math.log(median_low(group))
        ) <= 0.1 and count == len(group)


@pytest.mark.parametrize("batch_rows", [1, 7, 10_000])
def test_ema_state_carries_across_batches_and_resets_per_symbol(spark, batch_rows):
    def compute_ema(numbers, alpha):
        return list(accumulate(numbers, lambda ema, x: ema + alpha * (x - ema)))

    series = {
        -3: [1e6, 2e6] * 10,
        0: [0.001],
        2: [5.0] * 9,
        2**40: [n / 7 for n in range(30)],
    }
    rows = [
        (key, *row)
        for key in series
        for row in zip(days(30), series[key], strict=False)
    ]
    conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows),
        "spark.sql.shuffle.partitions": "1",
    }
    fields = {"symbol_id": "bigint", "trade_date": "date", "value": "double"}
    unsorted_df = table(create_isolated_session(spark, conf), rows[::-1], **fields)

    result_df = with_exponential_averages(
        unsorted_df, once=Average("value", 0.25), twice=Average("once", 0.1)
    )

    *_, once, twice = map(list, zip(*sorted_rows(result_df), strict=True))
    expected = [compute_ema(numbers, 0.25) for numbers in series.values()]
    assert once == pytest.approx(sum(expected, []), rel=1e-12)
    assert twice == pytest.approx(
        sum((compute_ema(emas, 0.1) for emas in expected), []), rel=1e-12
    )


def test_connected_components_handle_long_paths_and_star_graphs(spark):
    path = [(17 * step) % 41 for step in range(41)]
    star = [(199, leaf) for leaf in range(100, 130)]
    edges = [
        *zip(path, path[1:], strict=False),
        *star,
        (300, 300),
        (401, 400),
        (400, 401),
    ]
    roots = dict(
        collect_rows(find_connected_components(table(spark, edges, a="int", b="int")))
    )
    expected = dict.fromkeys(range(1, 41), 0) | dict.fromkeys(
        [*range(101, 130), 199], 100
    )
    assert roots == expected | {401: 400}
