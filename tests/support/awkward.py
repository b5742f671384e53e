"""Generators for a small test warehouse covering edge cases and data quality problems.

All symbols, prices and corrupted messages are synthetic.
"""

import json
import math
from datetime import date, timedelta
from pathlib import Path
from random import Random

from quotemill import schemas
from tests.support.build import (
    at,
    make_bar_values,
    calendar_day,
    days,
    to_date_key,
    make_fact_price,
    write,
)

KNOWN_SYMBOLS = [
    "AAA",
    "aaa",
    " AAA",
    "BRK.B",
    "^IDX",
    'Q"T,=',
    "Żuk",
    "Ａ",
    "\U0001d400",
    "",
    "A\nB",
]
UNKNOWN_SYMBOLS = ["Aaa ", "brk.b", "żuk", "NEW", "null"]
SYMBOL_IDS = {symbol: 7 * index - 3 for index, symbol in enumerate(KNOWN_SYMBOLS)}
ORPHAN_ID = max(SYMBOL_IDS.values()) + 1

WEEKDAYS = [day for day in days(730, date(2024, 1, 1)) if day.weekday() < 5]
UNLISTED_DATES = {date(2025, 3, 3), date(2025, 12, 25), date(2025, 12, 30)}
EDGE_DATES = [
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2025, 12, 31),
    date(2026, 1, 1),
]
LOADED_DATES = [
    *EDGE_DATES,
    *sorted(UNLISTED_DATES),
    *WEEKDAYS[100:104],
    *WEEKDAYS[-8:-4],
]

PRICES = [None, 0, -1.005, 0.005, 9.7, 10, 10, 10.3, 10.299999, 11, 999999999999.99]
VOLUMES = [None, 0, -1200, 7, 1234567, 2**40]
DOUBLES = [
    None,
    math.nan,
    math.inf,
    1e12,
    2.0**63,
    -1.9,
    5e-7,
    -28.5300005,
    0.0,
    0.24,
    10.5,
    11.5,
]
SESSIONS = [
    at("23:50", date(2025, 12, 22)),
    at("23:50", date(2025, 12, 24)),
    at("18:25", date(2025, 12, 26)),
    at("15:25", date(2025, 12, 30)),
]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    """Generate all twelve tables and write each one with its rows shuffled."""
    rng = Random(seed)
    names = [None, "Shared Name", " padded "]
    symbol_rows = [
        {"symbol_id": symbol_id, "symbol": symbol, "name": rng.choice(names)}
        for symbol, symbol_id in SYMBOL_IDS.items()
    ]
    tables = [
        (schemas.DIM_SYMBOL, symbol_rows),
        (
            schemas.DIM_DATE,
            [calendar_day(day) for day in WEEKDAYS if day not in UNLISTED_DATES],
        ),
        (schemas.FACT_PRICE, _generate_fact_prices(rng)),
        (schemas.FACT_DIVIDEND, _generate_fact_dividends(rng)),
        (schemas.FACT_INTRADAY, _generate_fact_bars(rng)),
        (schemas.STG_PRICE, _generate_staged_batches(rng)),
        (schemas.STG_DIVIDEND, _generate_staged_batches(rng)),
        (schemas.STG_INTRADAY, _generate_staged_bars(rng)),
        (schemas.VENDOR_DAILY, _generate_vendor_frames(rng)),
        (schemas.VENDOR_DIVIDENDS, _generate_dividend_histories(rng)),
        (schemas.VENDOR_INTRADAY, _generate_polls(rng)),
        (schemas.TICK_MESSAGES, _generate_messages(rng)),
    ]
    for spec, rows in tables:
        rows = list(rows)
        write(output_dir, spec, rng.sample(rows, len(rows)))


def _generate_fact_prices(rng: Random):
    market_returns = [rng.gauss(0, 0.02) for _ in WEEKDAYS]

    def generate_correlated_prices(noise_stddev: float) -> list[float]:
        prices = [10.0]
        for market_return in market_returns[1:]:
            prices.append(
                prices[-1] * math.exp(market_return + rng.gauss(0, noise_stddev))
            )
        return [round(price, 2) for price in prices]

    histories = [
        [rng.choice(PRICES[:-1]) for _ in WEEKDAYS],
        generate_correlated_prices(0.005),
        generate_correlated_prices(0.01),
        generate_correlated_prices(0.05),
        [10] * len(WEEKDAYS),
        [rng.choice([0.3, 0.33, 0.27]) for _ in WEEKDAYS],
        [rng.choice([10, 11, 9]) for _ in WEEKDAYS],
        [None, 0, None],
        [10],
        [],
        [10, 11],
        [10, 11, 12],
    ]
    for symbol_id, closes in zip(
        [*SYMBOL_IDS.values(), ORPHAN_ID], histories, strict=True
    ):
        for day, close in zip(WEEKDAYS[::-1], closes, strict=False):
            if len(closes) < 5 or rng.random() > 0.03:
                values = _random_bar_values(rng) | {
                    "adj_close": rng.choice([close] * 9 + [5, None])
                }
                price_date = day if len(closes) > 5 else day - timedelta(weeks=10)
                yield values | make_fact_price(symbol_id, price_date, close)


def _generate_fact_dividends(rng: Random):
    ids = iter(range(5, 10_000, 3))
    for symbol_id in [*SYMBOL_IDS.values(), ORPHAN_ID]:
        for day in sorted(
            {*rng.sample(WEEKDAYS, 12), *WEEKDAYS[100:102], date(2025, 3, 3)}
        ):
            yield {
                "dividend_id": next(ids),
                "symbol_id": symbol_id,
                "date_sk": to_date_key(day),
                "ex_date": day,
                "dividend": rng.choice([0, -0.1, 0.24, 10, "0.123456789012345678"]),
                "load_ts": at("22:30", day),
            }


def _generate_fact_bars(rng: Random):
    keys = {
        (SYMBOL_IDS.get(_random_symbol(rng), ORPHAN_ID), _random_bar_time(rng))
        for _ in range(900)
    }
    for index, (symbol_id, time) in enumerate(sorted(keys)):
        yield {
            "intraday_id": 2 * index,
            "symbol_id": symbol_id,
            "ts_utc": time,
        } | _random_bar_values(rng)


def _generate_staged_batches(rng: Random):
    keys = [
        (symbol, day)
        for symbol in KNOWN_SYMBOLS + UNKNOWN_SYMBOLS
        for day in LOADED_DATES
    ]
    duplicate_keys = {"b": [("AAA", WEEKDAYS[100])], "d": [("NEW", WEEKDAYS[100])]}
    for batch in "abcdef":
        load_times = ["22:30", "23:00"] if batch > "c" else ["22:45"]
        for symbol, day in rng.sample(keys, 90) + 2 * duplicate_keys.get(batch, []):
            yield _random_bar_values(rng) | {
                "symbol": symbol,
                "date_value": day,
                "ex_date": day + timedelta(days=day.day % 2 * 1000),
                "adj_close": rng.choice(PRICES),
                "dividend": rng.choice([0, 0.24, 1.5]),
                "batch_id": batch,
                "source": "test",
                "load_ts": at(rng.choice(load_times), WEEKDAYS[-5]),
            }


def _generate_staged_bars(rng: Random):
    for index in range(1200):
        time = _random_bar_time(rng)
        row = {"symbol": _random_symbol(rng), "ts_utc": time} | _random_bar_values(rng)
        if rng.random() < 0.4:
            row |= dict.fromkeys(schemas.OHLC, 10)
        for copy_index in range(rng.choice([1, 1, 2])):
            delay = timedelta(seconds=rng.choice([-60, 0, 60, 70.5, 600, 900, 86_400]))
            yield row | {
                "seq": 3 * index + 2000 * copy_index,
                "staged_at": time + delay,
            }


def _generate_vendor_frames(rng: Random):
    fields = ["Open", "HIGH", "low", "Close", "Volume", "Dividends", None]
    for download_id in range(-2, 14):
        ticker = rng.choice([None, None, "AAA", "NEW"])
        symbols = (
            [None]
            if ticker
            else [None, *rng.sample(KNOWN_SYMBOLS + UNKNOWN_SYMBOLS, 6)]
        )
        dates = rng.sample(LOADED_DATES, 7)
        for day in dates + dates[:3] * (download_id % 5 == 0):
            cells = [
                {"field": field, "symbol": symbol, "value": rng.choice(values)}
                for symbol in symbols
                for values in [rng.choice([DOUBLES, DOUBLES, DOUBLES[:3]])]
                for field in fields + rng.choice([[], ["Adj Close"]])
            ]
            yield {
                "download_id": download_id,
                "fetched_at": at("22:00"),
                "ticker": ticker,
                "date_value": day,
                "cells": rng.sample([*cells, None], rng.choice([0] + 9 * [len(cells)])),
            }


def _generate_dividend_histories(rng: Random):
    times = [
        f"{day} 00:00:00{offset}"
        for day in LOADED_DATES
        for offset in ("+11:00", "-05:00")
    ]
    times += [None, "soon", "2025-02-30 00:00:00+00:00", "2025-1-2 00:00:00+00:00"]
    for download_id in range(30):
        for symbol in rng.sample(KNOWN_SYMBOLS + UNKNOWN_SYMBOLS, 4):
            payments = [
                {
                    "ex_time": time,
                    "amount": rng.choice([*DOUBLES, 2.82879384806159e17, 1e20]),
                }
                for time in rng.sample(times, 6)
            ]
            payload = rng.choice([None, [], payments, payments, [None, *payments]])
            keys = {
                "download_id": download_id,
                "fetched_at": at("22:00"),
                "symbol": symbol,
            }
            yield keys | {"payments": payload}


def _generate_polls(rng: Random):
    for index in range(600):
        time = SESSIONS[index // 150] + timedelta(minutes=rng.choice([8, 9, 9, 10, 11]))
        bars = [
            {"ts_utc": rng.choice([time] * 6 + [None, _random_bar_time(rng)])}
            | {name: rng.choice(values) for name in schemas.OHLCV}
            for values in rng.choices([DOUBLES, DOUBLES, DOUBLES[:2]], k=3)
        ]
        yield {
            "poll_id": 5 * index,
            "polled_at": time + timedelta(minutes=rng.choice([1, 5, 11, 25])),
            "symbol": _random_symbol(rng),
            "bars": rng.choice([None, [], [*bars, None], [None, *bars], *[bars] * 8]),
        }


def _generate_messages(rng: Random):
    times = ["2025-12-29T14:31:00Z", "2025-12-29T09:31:00.000001-05:00"] * 8
    times += [
        None,
        5,
        "2025-02-30T14:31:00Z",
        "2025-12-29T14:31:00",
        "2025-12-29 14:31:00Z",
    ]
    ohlcv_values = [None, 10, 10.1234565, -5e-7] * 8 + [1e30, "10", True, [], 2**63]
    for offset in range(500):
        bar = {
            "symbol": rng.choice([*KNOWN_SYMBOLS, None, 5]),
            "ts_utc": rng.choice(times),
        }
        bar |= {name: rng.choice(ohlcv_values) for name in rng.sample(schemas.OHLCV, 4)}
        payload = json.dumps(
            bar | {"note": {"close": "x"}}, ensure_ascii=False
        ).encode()
        corrupted = [
            None,
            b"",
            payload[:-1],
            payload + b"}",
            b"[" + payload + b"]",
            payload + b"," + payload,
        ]
        corrupted += [
            payload.replace(b'"x"', b'"\xff"'),
            payload.replace(b'"', b"'"),
            b"null",
        ]
        message = {
            "msg_offset": offset // 2,
            "msg_partition": offset % 2,
            "sent_at": _random_bar_time(rng),
            "msg_key": rng.choice([None, b"AAA"]),
            "msg_value": rng.choice(corrupted + [payload, b" " + payload + b"\n"] * 15),
        }
        yield from [message] * rng.choice([1, 1, 3])


def _random_symbol(rng: Random) -> str:
    return (
        "AAA" if rng.random() < 1 / 3 else rng.choice(KNOWN_SYMBOLS + UNKNOWN_SYMBOLS)
    )


def _random_bar_time(rng: Random):
    seconds = 60 * rng.randrange(21) + rng.choice([0, 0, 0, 0, 30, 59.999999])
    return rng.choice(SESSIONS) + timedelta(seconds=seconds)


def _random_bar_values(rng: Random) -> dict:
    return make_bar_values(
        *[rng.choice(PRICES) for _ in schemas.OHLC], rng.choice(VOLUMES)
    )
