"""End-to-end tests for the command-line interface."""

from pathlib import Path

import pytest

from quotemill import cli, schemas
from quotemill.models import garch, store
from quotemill.queries import QUERIES
from quotemill.streaming import boards, monitors
from tests.support.build import (
    DAY,
    days,
    make_poll,
    make_staged_bar,
    write,
    write_closes,
)
from tests.support.compare import collect_rows


def test_builds_candles_from_empty_warehouse(
    spark, warehouse, tmp_path_factory, capsys
):
    def run_cli(command, *arguments):
        exit_code = cli.main(
            [command, warehouse.root.path, *map(str, arguments)], spark
        )
        return exit_code, capsys.readouterr().out

    input_dir = tmp_path_factory.mktemp("inbox")
    price_row = {
        "date_value": DAY,
        "ticker": "AAA",
        "cells": [{"field": "Close", "value": 5.0}],
    }
    write(
        input_dir,
        schemas.VENDOR_DAILY,
        [price_row | {"download_id": n} for n in (1, 4242, 4242)],
    )
    payments = [{"ex_time": f"{DAY} 00:00:00-05:00", "amount": 0.24}]
    dividend_row = {"download_id": 1, "symbol": "AAA", "payments": payments}
    write(input_dir, schemas.VENDOR_DIVIDENDS, [dividend_row])
    write(
        input_dir,
        schemas.VENDOR_INTRADAY,
        [make_poll(1, ("14:30", 5.0)), make_poll(2, ("14:31", 6.5))],
    )
    prices, dividends, polls = sorted(input_dir.iterdir())

    assert "mv_returns_daily" in run_cli("setup")[1]
    assert (
        "4242" in run_cli("end-of-day", "--prices", prices, "--dividends", dividends)[1]
    )
    run_cli("feed", "--polls", polls, "--once")
    run_cli("watch", "quote-board", "--once")
    run_cli("audit", "--polls", polls, "--once")

    candles_sql = "SELECT close_5m FROM mv_intraday_ohlcv_5m WHERE symbol = :s AND trade_date = :d"
    assert "6.500000" in run_cli("sql", candles_sql, "--bind", "s=AAA", f"d={DAY}")[1]
    assert "0.24" in run_cli("sql", "SELECT dividend FROM vw_dividend_daily")[1]
    assert collect_rows(warehouse.read(boards.QUOTE_BOARD).select("close")) == [(6.5,)]
    assert collect_rows(
        warehouse.read(monitors.DELIVERY_AUDIT).select("match_count")
    ) == [(1,), (1,)]
    assert run_cli("check")[0] == 0
    assert "stg_price/deliveries" in run_cli("expendable")[1]


def test_staged_price_file_corrects_returns(spark, warehouse, tmp_path_factory):
    write_closes(warehouse, {"AAA": [100, 110]})
    csv_path = tmp_path_factory.mktemp("inbox") / "prices.csv"
    csv_path.write_text(f"Date,Close\n{DAY},55\n")

    cli.main(
        ["stage-files", warehouse.root.path, str(csv_path), "csv", "--tickers", "AAA"],
        spark,
    )
    cli.main(["correct", warehouse.root.path], spark)

    returns_df = warehouse.read(schemas.RETURNS_MART).select("close", "daily_return")
    assert sorted(collect_rows(returns_df)) == [(55, None), (110, 1)]


def test_rejected_strict_load_reports_conflicts(spark, warehouse, capsys):
    write_closes(warehouse, {"TWICE": [1]})
    bars = [make_staged_bar(seq, "14:30", (1, 1, 1, 1, 1), "TWICE") for seq in range(2)]
    write(warehouse, schemas.STG_INTRADAY, bars)
    assert cli.main(["intraday", warehouse.root.path, "--strict"], spark) == 1
    assert "TWICE" in capsys.readouterr().out


def test_persists_models_and_writes_query_results(
    spark, warehouse, tmp_path_factory, capsys
):
    write_closes(warehouse, {"AAA": [10, 11, 9] * 90})
    output_path = str(tmp_path_factory.mktemp("reports") / "drawdowns")

    cli.main(["train", warehouse.root.path, "2024-06-30"], spark)
    cli.main(
        ["query", warehouse.root.path, "max_drawdown", "--output", output_path], spark
    )

    assert store.load(warehouse, "return_direction_report")["area_under_roc"] == 1
    assert warehouse.read(garch.GARCH_FITS).count() == 1
    assert spark.read.parquet(output_path).first().max_drawdown == pytest.approx(
        9 / 11 - 1
    )

    forecast_path = str(tmp_path_factory.mktemp("reports") / "outlook")
    cli.main(
        [
            "forecast",
            warehouse.root.path,
            "return_direction",
            "--output",
            forecast_path,
        ],
        spark,
    )
    [(symbol, as_of, p_up)] = collect_rows(spark.read.parquet(forecast_path))
    assert (symbol, as_of) == ("AAA", days(270)[-1]) and p_up > 0.5

    write(
        warehouse, schemas.STG_INTRADAY, [make_staged_bar(1, "14:30", (9, 90, 9, 9, 1))]
    )
    cli.main(["flag-ticks", warehouse.root.path], spark)
    assert "price_spike" in capsys.readouterr().out


def test_query_accepts_only_declared_parameters(spark, warehouse, tmp_path_factory):
    write_closes(warehouse, {"AAA": [1, 2, 3], "B=X": [4, 5, 6], "CCC": [7, 8, 9]})
    output_path = str(tmp_path_factory.mktemp("reports") / "history")
    command = [
        "query",
        warehouse.root.path,
        "price_history",
        "--output",
        output_path,
        "--set",
    ]

    cli.main([*command, "symbols=AAA,B=X", f"date_from={days(2)[-1]}"], spark)

    assert sorted(row.close for row in spark.read.parquet(output_path).collect()) == [
        2,
        3,
        5,
        6,
    ]
    with pytest.raises(ValueError, match="no parameter clock"):
        cli.main([*command, "clock=2024-01-02T14:30"], spark)


def test_list_option_describes_every_query(capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main(["query", "--list"])
    listing = capsys.readouterr().out
    assert "price_history(symbols, date_from, date_to)" in listing
    assert all(query.__doc__.splitlines()[0] in listing for query in QUERIES.values())


def test_readme_mentions_every_query_and_command():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name for name in [*QUERIES, *cli.COMMANDS] if f"`{name}`" not in readme
    ] == []


def test_backfill_stages_all_bars_for_active_symbols(
    spark, warehouse, tmp_path, capsys
):
    write_closes(warehouse, {"AAA": [1]})
    bars = ("14:30", 1.0), ("14:31", 2.0)
    polls = [make_poll(1, *bars), make_poll(2, *bars)]
    write(
        warehouse, schemas.VENDOR_INTRADAY, [*polls, make_poll(3, *bars, symbol="ZZZ")]
    )
    for command, expected_output in [
        ("backfill", "1 candles restated"),
        ("stage-bars", "2 rows staged"),
    ]:
        cli.main(
            [command, str(tmp_path), str(tmp_path / "vendor_intraday.parquet")], spark
        )
        assert expected_output in capsys.readouterr().out
    cli.main(["catch-up", str(tmp_path)], spark)
    assert collect_rows(warehouse.read(schemas.CANDLES_MART).select("volume_5m")) == [
        (20,)
    ]


def test_check_fails_on_integrity_violations(spark, awkward_dir, capsys):
    assert cli.main(["check", awkward_dir], spark) == 1
    assert "fact_price failed date_known symbol_known" in capsys.readouterr().out


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert "warehouse" in capsys.readouterr().out
