"""Explicit schemas for the messages and tables that the library reads. Schema inference is not used."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def columns(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, dtype) for name, dtype in column_types.items()]
    )


def extend_schema(schema: StructType, **column_types: DataType) -> StructType:
    """Return a copy of ``schema`` with the given columns appended."""
    return StructType([*schema, *columns(**column_types)])


# A raw message received from the exchange's socket.
FRAME = columns(frame_id=LongType(), received_at=TimestampType(), payload=StringType())

# A topic record. Offsets are unique within a partition.
RECORD = columns(
    record_offset=LongType(),
    partition_id=LongType(),
    topic=StringType(),
    record_ts=TimestampType(),
    record_key=BinaryType(),
    record_value=BinaryType(),
)

# The JSON value of a record on the trade topic. trade_time and event_time are epoch milliseconds.
TRADE = columns(
    symbol=StringType(),
    price=DoubleType(),
    quantity=DoubleType(),
    trade_time=LongType(),
    event_time=LongType(),
    is_buyer_market_maker=BooleanType(),
    ingested_at=StringType(),
)

# A row of the trades table.
STORED_TRADE = extend_schema(TRADE, event_ts=TimestampType())

# Aggregates for one symbol and window, used for both metrics table rows and metric topic values.
METRIC = columns(
    symbol=StringType(),
    vwap=DoubleType(),
    volume=DoubleType(),
    trade_count=LongType(),
    price_min=DoubleType(),
    price_max=DoubleType(),
    price_open=DoubleType(),
    price_close=DoubleType(),
    price_change_pct=DoubleType(),
    window_start=TimestampType(),
    window_end=TimestampType(),
)

# A subscription: the pair's lowercase symbol and its stream name.
TRACKED_PAIR = columns(pair=StringType(), stream_name=StringType())
