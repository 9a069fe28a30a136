"""Serialization and parsing of the platform's three message types: exchange frames, trades and window metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    col,
    expr,
    get_json_object,
    isnotnull,
    isnull,
    json_object_keys,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    TimestampType,
)

from tickloom import schemas
from tickloom.functions.clock import (
    format_arrival_time,
    as_timestamp,
    format_message_time,
    parse_message_time,
)
from tickloom.functions.strict_json import json_string_or_null, with_parsed_json

# The exchange's keys for symbol, price, quantity, trade time, event time and "the buyer is the
# market maker". Amounts are read as strings because they arrive as both JSON strings and numbers.
_FRAME_DATA_SCHEMA = schemas.columns(
    s=StringType(),
    p=StringType(),
    q=StringType(),
    T=LongType(),
    E=LongType(),
    m=BooleanType(),
)
_DECIMAL_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
_VALUE_TEXT = "try_validate_utf8(string(record_value))"


def normalize_frames(frames: DataFrame) -> DataFrame:
    """Flatten exchange frames into trades and add their ingestion timestamp.

    No rows are dropped. Adds the seven trade columns and ``reason``, which is null for a valid
    trade and otherwise names the first validation failure.
    """
    payload = col("payload")
    # A null can mean a missing key, which always rejects the frame, or a null or mistyped value, which may be allowed.
    has_null = expr(
        " or ".join(f"message.data.{key} is null" for key in _FRAME_DATA_SCHEMA.names)
    )
    missing_keys = array_except(
        lit(_FRAME_DATA_SCHEMA.names),
        json_object_keys(get_json_object(payload, "$.data")),
    )
    schema_error = (
        when(isnull("message"), "unreadable")
        .when(isnull("message.data"), "no_data")
        .when(has_null & (array_size(missing_keys) > 0), "missing_key")
    )
    columns = {
        "symbol": json_string_or_null(col("message.data.s"), payload, "data.s"),
        "price": _parse_finite_number("message.data.p"),
        "quantity": _parse_finite_number("message.data.q"),
        "trade_time": col("message.data.T"),
        "event_time": col("message.data.E"),
        "is_buyer_market_maker": col("message.data.m"),
        "ingested_at": format_arrival_time("received_at"),
        "reason": schema_error,
    }
    reason_sql = """case when reason is not null then reason
                     when symbol is null then 'bad_symbol'
                     when price is null then 'bad_price'
                     when quantity is null then 'bad_quantity' end"""
    flattened = with_parsed_json(
        frames, payload, schemas.columns(data=_FRAME_DATA_SCHEMA), columns
    )
    return flattened.withColumn("reason", expr(reason_sql))


def encode_trade() -> dict[str, Column]:
    """Return expressions for a trade's ``record_key`` (symbol) and ``record_value`` (all seven fields as JSON)."""
    value = to_json(struct(*schemas.TRADE.names), {"ignoreNullFields": "false"})
    return {"record_key": col("symbol"), "record_value": value}


def parse_trades(records: DataFrame, *fields: str) -> DataFrame:
    """Parse trade topic records, adding the requested ``fields`` (default: all seven) and a ``readable`` flag.

    Parsing ``event_time`` also adds ``event_ts``. No rows are dropped: missing fields and mistyped numbers or
    booleans become null, as do all fields of an unparseable record. String fields accept any value as text.
    """
    fields = fields or schemas.TRADE.names
    trades = _with_parsed_fields(records, [schemas.TRADE[name] for name in fields])
    return (
        trades.withColumn("event_ts", as_timestamp("event_time"))
        if "event_time" in fields
        else trades
    )


def validate_trades(records: DataFrame) -> DataFrame:
    """Apply ``parse_trades`` and add ``reason``: the first failed validation rule, or null for a valid trade."""
    reason_sql = """case when not readable then 'unreadable'
                     when coalesce(symbol, '') = '' then 'no_symbol'
                     when coalesce(price, 0) <= 0 then 'bad_price'
                     when coalesce(quantity, 0) <= 0 then 'bad_quantity'
                     when trade_time is null or event_time is null then 'no_time'
                     when record_key is distinct from binary(symbol) then 'key_mismatch' end"""
    return _with_validated_symbol(parse_trades(records)).withColumn(
        "reason", expr(reason_sql)
    )


def encode_metric() -> dict[str, Column]:
    """Return expressions for a window's ``record_key`` (symbol) and ``record_value`` (non-null columns as JSON)."""
    fields = (
        (
            format_message_time(field.name).alias(field.name)
            if _is_timestamp(field)
            else field.name
        )
        for field in schemas.METRIC
    )
    value = to_json(struct(*fields), {"ignoreNullFields": "true"})
    return {"record_key": col("symbol"), "record_value": value}


def parse_metrics(records: DataFrame, *fields: str) -> DataFrame:
    """Parse metric topic records, adding ``symbol`` and the requested ``fields`` (default: all).

    Missing and mistyped fields are null.
    """
    selected_fields = [
        field
        for field in schemas.METRIC
        if not fields or field.name in ("symbol", *fields)
    ]
    return _with_validated_symbol(_with_parsed_fields(records, selected_fields))


def _with_parsed_fields(records: DataFrame, fields: Sequence[StructField]) -> DataFrame:
    def parse_field(field: StructField) -> Column:
        field_path = f"message.{field.name}"
        return (
            parse_message_time(field_path) if _is_timestamp(field) else col(field_path)
        )

    json_schema = schemas.columns(
        **{
            field.name: StringType() if _is_timestamp(field) else field.dataType
            for field in fields
        }
    )
    columns = {
        "readable": isnotnull("message"),
        **{field.name: parse_field(field) for field in fields},
    }
    return with_parsed_json(records, expr(_VALUE_TEXT), json_schema, columns)


def _with_validated_symbol(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn(
        "symbol", json_string_or_null(col("symbol"), expr(_VALUE_TEXT), "symbol")
    )


def _is_timestamp(field: StructField) -> bool:
    return field.dataType == TimestampType()


def _parse_finite_number(column: str) -> Column:
    number = expr(f"try_cast({column} as double)")
    return when(
        col(column).rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number
    )
