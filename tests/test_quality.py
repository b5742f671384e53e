"""Example-based tests for data quality verdicts, revision histories and reports."""

from datetime import timedelta

from quotemill import schemas
from quotemill.loads import daily
from quotemill.quality import coverage, feed, queries, revisions
from tests.support.build import (
    DAY,
    at,
    append_delivery,
    make_df,
    make_poll,
    make_staged_bar,
    make_staged_price,
    write_closes,
)
from tests.support.compare import collect_rows, sorted_rows, run_reference_sql


def test_table_fails_only_on_load_blocking_rules(spark, awkward_dir, sample_dir):
    for data_dir in (awkward_dir, sample_dir):
        failed_rules = {}
        for table, rule, _, violations in sorted_rows(
            run_reference_sql("integrity_checks", data_dir)
        ):
            allows_duplicates = (table, rule) == ("stg_price_intraday", "unique")
            is_warning = (
                allows_duplicates
                or table.startswith("stg_")
                and rule.endswith("_known")
            )
            failed_rules.setdefault(table, ([], []))[is_warning].extend(
                [rule] if violations else []
            )
        expected = [
            (table, not rules[0], *rules) for table, rules in failed_rules.items()
        ]
        assert sorted_rows(queries.integrity_verdicts(spark, data_dir)) == expected


def test_next_day_batch_and_revised_bar_pass_integrity_checks(spark, warehouse):
    write_closes(warehouse, {"AAA": [100]})
    append_delivery(
        warehouse,
        schemas.STG_PRICE,
        make_staged_price("NEW", DAY + timedelta(days=1), 101),
    )
    append_delivery(
        warehouse,
        schemas.STG_INTRADAY,
        *[make_staged_bar(n, "14:30", (n,) * 5) for n in (1, 2)]
    )
    assert (
        queries.integrity_verdicts(spark, warehouse.root.path)
        .filter("NOT passed")
        .isEmpty()
    )


def test_close_history_retains_overwritten_versions(spark, warehouse):
    write_closes(warehouse, {"AAA": [100]})
    staged = [
        make_staged_price("AAA", DAY, *row)
        for row in [(101, "a", "10:00"), (100, "b", "11:00")]
    ]
    for row in staged:
        warehouse.journal(schemas.STG_PRICE).append(
            make_df(spark, schemas.STG_PRICE, [row])
        )
        for _ in range(2):
            revisions.record_close_versions(warehouse)
        daily.load_pending_batches(
            warehouse, daily.PRICE_LOAD, row["load_ts"].replace(minute=30)
        )

    history_df = warehouse.read(revisions.CLOSE_HISTORY)
    assert sorted_rows(
        history_df.select("version", "close", "valid_from", "valid_to")
    ) == [
        (1, 100, at("22:30"), staged[0]["load_ts"]),
        (2, 101, staged[0]["load_ts"], staged[1]["load_ts"]),
        (3, 100, staged[1]["load_ts"], None),
    ]


def test_batches_with_duplicate_keys_match_nightly_run_rejections(spark, awkward_dir):
    rejected_df = (
        queries.refused_batch_keys(spark, awkward_dir)
        .select("target", "batch_id")
        .distinct()
    )
    load_report = sorted_rows(run_reference_sql("end_of_day_resume", awkward_dir))
    assert (
        sorted_rows(rejected_df)
        == [row[:2] for row in load_report if row[2] == "refused"]
        != []
    )


def test_missing_dividend_is_detected_despite_special_dividend(spark):
    offsets = {1: [0, 91, 182, 200, 273, 546, 637], 2: [0, 30, 400]}
    rows = [
        {"symbol_id": symbol_id, "ex_date": DAY + timedelta(days=offset), "dividend": 1}
        for symbol_id in offsets
        for offset in offsets[symbol_id]
    ]
    dividends_df = make_df(spark, schemas.FACT_DIVIDEND, rows).selectExpr(
        "*", "symbol_id AS symbol"
    )
    gaps_df = coverage.missing_payments(dividends_df).drop(
        "prev_ex_date", "next_ex_date"
    )
    assert collect_rows(gaps_df) == [(1, 91, 2, DAY + timedelta(days=364))]


def test_bar_is_missed_only_if_never_latest_in_a_poll(spark):
    bar_times = [("14:30", "14:31"), ("14:31", "14:32", "14:33"), ("14:32", "14:33")]
    polls = [
        make_poll(n, *[(time, 1.0) for time in times])
        for n, times in enumerate(bar_times)
    ]
    missed_df = feed.missed_bars(make_df(spark, schemas.VENDOR_INTRADAY, polls))
    assert collect_rows(missed_df) == [("AAA", DAY, 4, 2, at("14:30"), at("14:32"))]


def test_topic_health_counts_each_message_once(spark):
    # These messages are synthetic, and two are intentionally malformed.
    valid = b'{"symbol":"AAA","ts_utc":"2024-01-02T14:30:00Z"}'
    records = [
        (1, valid),
        (1, valid),
        (1, valid),
        (2, valid),
        (3, valid[:9]),
        (4, None),
        (4, None),
    ]
    messages = [
        {
            "msg_partition": 0,
            "msg_offset": offset,
            "sent_at": at("14:31"),
            "msg_value": value,
        }
        for offset, value in records
    ]
    assert sorted_rows(
        feed.summarize_topic_health(make_df(spark, schemas.TICK_MESSAGES, messages))
    ) == [
        (0, at("14:00"), "empty", 1, 1),
        (0, at("14:00"), "not_json_object", 1, 0),
        (0, at("14:00"), "valid", 2, 2),
    ]


def test_topic_health_valid_count_matches_consumer_output(spark, awkward_dir):
    valid_df = queries.topic_health(spark, awkward_dir).filter("outcome = 'valid'")
    ingested_count = run_reference_sql("intraday_consumer_stream", awkward_dir).num_rows
    assert collect_rows(valid_df.groupBy().sum("message_count")) == [(ingested_count,)]
