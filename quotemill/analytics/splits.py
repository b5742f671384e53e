"""Stock split detection from the vendor's adjustment factor and exchange notices.

A split is a jump in the factor, net of dividends, by a ratio of small integers. A bad close causes
a jump that immediately reverts, so the days adjacent to a split must have no jump. At either end of
a symbol's history one adjacent day is missing; there, a jump by a power of ten, or to or from a
close outside its daily range, is treated as a bad close. A notice with a matching ratio overrides
these checks.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotemill.analytics.dividends import (
    ADJUSTMENT_TOLERANCE,
    with_cumulative_dividends,
)
from quotemill.functions.numbers import price_ratio
from quotemill.operators.series import by_symbol


def adjust_for_splits(
    prices: DataFrame, dividends: DataFrame, notices: DataFrame
) -> DataFrame:
    """Back-adjust positive closes and their volumes so that splits do not distort returns."""
    later_splits = F.filter(
        "splits", lambda split: split["trade_date"] > F.col("trade_date")
    )
    cumulative_ratio = F.aggregate(
        later_splits["split_ratio"], F.lit(1.0), lambda acc, ratio: acc * ratio
    )
    split_factor = F.coalesce(cumulative_ratio, F.lit(1.0))
    return with_splits(prices, dividends, notices).select(
        "symbol",
        "trade_date",
        "close",
        "split_ratio",
        (F.col("close") / split_factor).alias("split_adjusted_close"),
        (F.col("volume") * split_factor).alias("split_adjusted_volume"),
    )


def reconcile_splits(
    prices: DataFrame, dividends: DataFrame, notices: DataFrame
) -> DataFrame:
    """Compare the detected and announced ratios of each split within a symbol's price history.

    `status` is one of 'confirmed', 'other_ratio', 'not_noticed' or 'not_in_prices'.
    """
    detected = F.nullif("split_ratio", F.lit(1.0))
    announced = F.nullif("noticed", F.lit(1.0))
    status = (
        F.when(detected.isNull(), "not_in_prices")
        .when(announced.isNull(), "not_noticed")
        .when(_is_within_tolerance(detected, announced), "confirmed")
        .otherwise("other_ratio")
    )
    splits = find_split_days(prices, dividends, notices).filter(
        F.coalesce(detected, announced).isNotNull()
    )
    ratio_cols = detected.alias("shown_ratio"), announced.alias("noticed_ratio")
    return splits.select("symbol", "trade_date", *ratio_cols, status.alias("status"))


def with_splits(
    prices: DataFrame, dividends: DataFrame, notices: DataFrame
) -> DataFrame:
    """Filter to positive closes and add `split_ratio` and any announced ratio (`noticed`).

    `splits` holds the symbol's rows from `find_split_days`, newest first, or null if it has none.
    """
    split_list = F.collect_list(F.struct("trade_date", "split_ratio", "noticed"))
    splits = find_split_days(prices, dividends, notices).groupBy("symbol_id")
    splits = splits.agg(F.sort_array(split_list, asc=False).alias("splits"))
    current_split = F.get(
        F.filter("splits", lambda split: split["trade_date"] == F.col("trade_date")), 0
    )
    ratio_cols = {
        "split_ratio": F.coalesce(current_split["split_ratio"], F.lit(1.0)),
        "noticed": current_split["noticed"],
    }
    return (
        prices.filter("close > 0")
        .join(splits, "symbol_id", "left")
        .withColumns(ratio_cols)
    )


def find_split_days(
    prices: DataFrame, dividends: DataFrame, notices: DataFrame
) -> DataFrame:
    """Find each symbol's dates with a `split_ratio` other than 1 or an announced ratio (`noticed`).

    A jump spans two consecutive adjusted closes. If dates with no adjusted close fall in between,
    the split is assigned to the date whose price change best matches it, or the earliest on a tie.
    """
    jump_window = Window.partitionBy("symbol_id", "jump_no")
    implied_ratio = F.col("implied")
    nearest_ratio = _nearest_split_ratio(implied_ratio)
    detected_ratio = F.when(
        _is_within_tolerance(implied_ratio, F.col("noticed")), F.col("noticed")
    ).when(
        _is_within_tolerance(implied_ratio, nearest_ratio) & _is_isolated_jump(),
        nearest_ratio,
    )
    log_error = F.abs(F.ln(F.col("move") * F.coalesce("found", "noticed")))
    sort_key = F.when(log_error.isNotNull(), F.struct(log_error, "trade_date"))
    is_split_day = F.min_by("trade_date", sort_key).over(jump_window) == F.col(
        "trade_date"
    )
    return (
        _find_split_candidates(prices, dividends, notices)
        .withColumn("noticed", F.product("noticed").over(jump_window))
        .filter("close IS NOT NULL")
        .withColumn("found", F.max(detected_ratio).over(jump_window))
        .withColumns(
            {"is_day": is_split_day, "split_ratio": F.coalesce("found", F.lit(1.0))}
        )
        .filter("is_day AND (split_ratio != 1 OR noticed IS NOT NULL)")
        .select("symbol_id", "symbol", "trade_date", "split_ratio", "noticed")
    )


def _find_split_candidates(
    prices: DataFrame, dividends: DataFrame, notices: DataFrame
) -> DataFrame:
    """Filter `_with_adjustment_jumps` to split candidates, adding the `before` and `after` ratios.

    All windows up to this point share one sort. Non-candidates, which are nearly all rows, are
    dropped before any further sort.
    """
    implied_ratio, in_range, n_notices = map(
        F.col, ("implied", "in_range", "n_notices")
    )
    context_cols = {
        "before": _previous_valid_value(implied_ratio),
        "after": F.expr("lead(implied) IGNORE NULLS").over(by_symbol()),
        "both_in_range": in_range & _previous_valid_value(in_range),
        "has_notice": n_notices > _previous_valid_value(n_notices),
    }
    is_candidate = F.expr("factor IS NULL OR has_notice") | ~_is_within_tolerance(
        implied_ratio, 1
    )
    jumps = _with_adjustment_jumps(prices, dividends, notices).withColumns(context_cols)
    return jumps.filter(is_candidate).filter("jump_no > 0")


def _with_adjustment_jumps(
    prices: DataFrame, dividends: DataFrame, notices: DataFrame
) -> DataFrame:
    """Add the adjustment `factor`, close-to-close `move`, `jump_no` and its `implied` split ratio.

    Notices are unioned with prices, so a notice on a date with no price applies to the next price.
    """
    latest_ratio = F.max_by("split_ratio", "action_id").cast("double").alias("noticed")
    latest_notices = notices.groupBy(
        "symbol_id", F.col("ex_date").alias("trade_date")
    ).agg(latest_ratio)
    close = F.col("close")
    adj_factor = F.col("factor")
    valid_prices = prices.filter("close > 0").withColumns(
        {
            "factor": price_ratio(F.expr("if(adj_close > 0, adj_close, NULL)"), close),
            "in_range": F.expr("(close BETWEEN 0.9 * low AND 1.1 * high) IS NOT FALSE"),
        }
    )
    timeline = valid_prices.unionByName(
        latest_notices.filter("noticed > 0"), allowMissingColumns=True
    )
    period_dividends = (
        F.col("total_paid") - _previous_valid_value(F.col("total_paid"))
    ).cast("double")
    same_day_window = by_symbol().rangeBetween(Window.currentRow, Window.currentRow)
    return with_cumulative_dividends(timeline, dividends).withColumns(
        {
            "implied": adj_factor
            / _previous_valid_value(adj_factor)
            * (1 - period_dividends / _previous_valid_value(close)),
            "move": price_ratio(
                close, F.last(close, ignorenulls=True).over(_preceding_rows_window())
            ),
            "jump_no": F.count(adj_factor).over(by_symbol())
            - F.count(adj_factor).over(same_day_window),
            "n_notices": F.count("noticed").over(by_symbol()),
        }
    )


def _is_isolated_jump() -> Column:
    implied_ratio = F.col("implied")
    is_power_of_ten = _is_within_tolerance(
        implied_ratio, F.pow(F.lit(10), F.round(F.log10(implied_ratio)))
    )
    is_plausible = ~is_power_of_ten & F.col("both_in_range")
    stable_before, stable_after = (
        _is_within_tolerance(F.col(name), 1) for name in ("before", "after")
    )
    return F.coalesce(stable_before, is_plausible) & F.coalesce(
        stable_after, is_plausible
    )


def _nearest_split_ratio(value: Column) -> Column:
    """Round to the nearest standard forward or reverse split ratio (5:4, 4:3, 3:2 and so on)."""
    magnitude = F.greatest(value, F.try_divide(F.lit(1), value))
    candidates = [
        F.when((magnitude < 2) | F.lit(n == 2), F.round(n * magnitude) / n)
        for n in (2, 3, 4)
    ]
    distances = [
        F.when(c.isNotNull(), F.struct(F.abs(c - magnitude), c.alias("ratio")))
        for c in candidates
    ]
    ratio = F.least(*distances)["ratio"]
    return F.when(value >= 1, ratio).when(value > 0, 1 / ratio)


def _is_within_tolerance(value: Column, target: Column | int) -> Column:
    return F.abs(F.try_divide(value, F.lit(target)) - 1) <= ADJUSTMENT_TOLERANCE


def _previous_valid_value(value: Column) -> Column:
    """Return `value` from the latest preceding row with a non-null adjustment factor."""
    return F.last(F.when(F.isnotnull("factor"), value), ignorenulls=True).over(
        _preceding_rows_window()
    )


def _preceding_rows_window() -> WindowSpec:
    return by_symbol().rowsBetween(Window.unboundedPreceding, -1)
