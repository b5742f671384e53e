"""Tests for reading vendor frames, price files and tick messages."""

import pyarrow as pa
import pytest

from quotemill import schemas
from quotemill.loads.staging import stage_price_files
from quotemill.sources import messages
from tests.support.build import days, make_df
from tests.support.compare import collect_rows

TUE, WED, THU = days(3)


def line(day, *cells, ticker=None):
    cell_structs = [
        dict(zip(("field", "symbol", "value"), cell, strict=True)) for cell in cells
    ]
    return {
        "download_id": 1,
        "ticker": ticker,
        "date_value": day,
        "cells": cell_structs,
    }


def test_decode_messages_classifies_invalid_payloads(spark):
    # These messages are synthetic, and most are intentionally malformed.
    prefix = b'{"symbol":"AAA","ts_utc":"2025-12-29T14:31:00Z"'
    expected = {
        prefix + b"}": None,
        prefix + b',"note":1,"note":[2],"close":1.5e2,"volume":null}': None,
        None: "empty",
        prefix + b',"note":"\xff"}': "not_utf8",
        prefix: "not_json_object",
        prefix + b"} x": "not_json_object",
        prefix + b'},{"seal":1}]': "not_json_object",
        prefix + b',"close":NaN}': "not_json_object",
        b"5," + prefix + b"}": "not_json_object",
        b"[" + prefix + b"}]": "not_json_object",
        prefix.replace(b'"AAA"', b"7") + b"}": "bad_symbol",
        prefix.replace(b"T14", b"T24") + b"}": "bad_time",
        prefix.replace(b"00Z", b"00.1234567Z") + b"}": "bad_time",
        prefix.replace(b"Z", b"Z\\n") + b"}": "bad_time",
        prefix + b',"low":"1.5"}': "bad_price",
        prefix + b',"low":999999999999.9999995}': "bad_price",
        prefix + b',"volume":1.5}': "bad_volume",
        prefix + b',"volume":9223372036854775808}': "bad_volume",
    }
    raw_df = make_df(
        spark, schemas.TICK_MESSAGES, [{"msg_value": value} for value in expected]
    )
    assert (
        dict(
            collect_rows(messages.decode_messages(raw_df).select("msg_value", "fault"))
        )
        == expected
    )
