"""The tick topic's message format: one bar as a UTF-8 JSON object, keyed by its symbol."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.numbers import to_price
from quotemill.schemas import OHLC, OHLCV

BAR_FIELDS = ("symbol", "ts_utc", *OHLCV)
TOPIC_PARTITIONS = 12

WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
ISO_INSTANT = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)\z"


def encode_bars(
    polled_bars: DataFrame, num_partitions: int = TOPIC_PARTITIONS
) -> DataFrame:
    """Serialize each bar as a message, using the poll's id and time as offset and timestamp."""
    return polled_bars.select(
        F.col("poll_id").alias("msg_offset"),
        F.pmod(F.hash("symbol"), F.lit(num_partitions)).alias("msg_partition"),
        F.col("polled_at").alias("sent_at"),
        F.col("symbol").cast("binary").alias("msg_key"),
        F.to_json(F.struct(*BAR_FIELDS), WRITE_OPTIONS)
        .cast("binary")
        .alias("msg_value"),
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add the deserialized bar columns and a `fault` column that is null only for valid messages."""
    payload = F.col("msg_value").cast("string")
    raw_fields = {name: F.col("_document")[name] for name in BAR_FIELDS}
    ts_string = raw_fields["ts_utc"].cast("string")
    # to_json keeps the quotes around strings, so the string "12" is rejected as a price.
    bar_columns = {
        "symbol": _null_unless_type(raw_fields["symbol"], "STRING").cast("string"),
        "ts_utc": F.when(ts_string.rlike(ISO_INSTANT), ts_string.try_cast("timestamp")),
        **{name: to_price(F.to_json(raw_fields[name])) for name in OHLC},
        "volume": F.to_json(_null_unless_type(raw_fields["volume"], "BIGINT")).try_cast(
            "bigint"
        ),
    }

    def is_malformed(name: str) -> Column:
        return (
            F.isnull(name)
            & raw_fields[name].isNotNull()
            & ~F.is_variant_null(raw_fields[name])
        )

    fault = (
        F.when(F.zeroifnull(F.length("msg_value")) == 0, "empty")
        .when(~F.is_valid_utf8(payload), "not_utf8")
        .when(F.isnull("_document"), "not_json_object")
        .when(F.isnull("symbol"), "bad_symbol")
        .when(F.isnull("ts_utc"), "bad_time")
        .when(reduce(operator.or_, map(is_malformed, OHLC)), "bad_price")
        .when(is_malformed("volume"), "bad_volume")
    )
    decoded = _parse_json_payload(messages, payload).withColumns(bar_columns)
    return decoded.withColumn("fault", fault).drop("_document")


def _parse_json_payload(messages: DataFrame, payload: Column) -> DataFrame:
    """Add `_document`, a struct of variants that is null unless the payload is one JSON object.

    Spark's parser ignores trailing content after a complete value. To detect it, the payload is
    parsed as the first element of an array whose second element must be a sentinel. The sentinel
    holds the payload's own hash, so the payload cannot forge it.
    """
    fields_ddl = ", ".join(f"{name}: variant" for name in BAR_FIELDS)
    sentinel = F.xxhash64(payload)
    wrapped = F.concat(
        F.lit("["), payload, F.lit(',{"_seal":'), sentinel.cast("string"), F.lit("}]")
    )
    elements = F.from_json(
        wrapped, f"array<struct<{fields_ddl}, _seal: string>>", STRICT_JSON
    )
    sentinel_matches = F.get("_document", 1)["_seal"] == sentinel.cast("string")
    parsed = messages.withColumn("_document", elements)
    return parsed.withColumn(
        "_document", F.when(sentinel_matches, F.get("_document", 0))
    )


def _null_unless_type(value: Column, json_type: str) -> Column:
    return F.when(F.schema_of_variant(value) == json_type, value)
