"""Edge-case tests for column expressions."""

import math
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quotemill.functions import clock, labels, numbers
from tests.support.build import at
from tests.support.compare import collect_rows

LAST_DAY_OF_1969 = date(1969, 12, 31)


@pytest.mark.parametrize(
    ("function", "value", "expected"),
    [
        (numbers.to_price, 28.5300005, Decimal("28.530001")),
        (numbers.to_price, -5e-7, Decimal("-0.000001")),
        (numbers.to_price, 1e12, None),
        (numbers.to_price, math.nan, None),
        (numbers.to_volume, -1.9, -1),
        (numbers.to_volume, 0.9999999, 0),
        (numbers.to_volume, 2.0**62, 2**62),
        (numbers.to_volume, 2.0**63, None),
        (numbers.to_volume, Decimal(2**63 - 1), 2**63 - 1),
        (numbers.to_volume, -math.inf, None),
        (numbers.to_cash, 0.24, Decimal("0.24")),
        (numbers.to_cash, 2.82879384806159e17, Decimal("282879384806159000")),
        (numbers.to_cash, 1e20, None),
        (numbers.to_cash, math.nan, None),
        (labels.price_label, Decimal("1234.505"), "1234.51"),
        (labels.price_label, Decimal("-0.004"), "0.00"),
        (labels.change_label, Decimal("1.25"), "+1.25"),
        (labels.percent_label, -0.4, "-0.40%"),
        (labels.percent_label, None, "–"),
        (labels.volume_label, -(2**63), "-9 223 372 036 854 775 808"),
        (labels.dividend_label, Decimal("10.000"), "Dividend: 10"),
        (clock.date_of, at("23:59:59.999999", LAST_DAY_OF_1969), LAST_DAY_OF_1969),
        (clock.date_key, date(2024, 2, 29), 20240229),
    ],
)
def test_conversion(spark, function, value, expected):
    assert collect_rows(spark.range(1).select(function(F.lit(value)))) == [(expected,)]


def test_floor_time_uses_half_open_intervals(spark):
    starts = [
        clock.floor_time(F.lit(at(time)), 5) for time in ("14:34:59.999999", "14:35")
    ]
    assert collect_rows(spark.range(1).select(*starts)) == [(at("14:30"), at("14:35"))]


def test_naive_datetime_is_treated_as_utc():
    assert clock.in_utc(at("14:30").replace(tzinfo=None)) == at("14:30")
