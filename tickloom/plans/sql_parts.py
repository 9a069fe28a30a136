"""DuckDB SQL fragments shared by the plans' reference queries. Written for readability rather than performance."""


def rounded(value: str, decimals: int) -> str:
    """Return SQL that rounds a double half away from zero, based on its decimal string representation."""
    return f"round(({value})::varchar::decimal(38, 20), {decimals})::varchar::double"


def pct_change(start: str, end: str) -> str:
    """Return SQL for the rounded percent change between two prices."""
    return rounded(f"({end} - {start}) / nullif({start}, 0) * 100", 4)


def direction(start: str, end: str) -> str:
    """Return SQL that classifies a price change as UP, DOWN or FLAT."""
    return f"case when {end} > {start} then 'UP' when {end} < {start} then 'DOWN' else 'FLAT' end"


def millis_to_timestamp(millis: str) -> str:
    """Return SQL that converts epoch milliseconds to a timestamp."""
    return f"timezone('UTC', epoch_ms(({millis})::bigint))"


def format_timestamp(timestamp: str) -> str:
    """Return SQL that formats a timestamp as a UTC string for dashboards."""
    return f"strftime(timezone('UTC', {timestamp}), '%Y-%m-%d %H:%M:%S+00:00')"


def json_field(path: str, sql_type: str) -> str:
    """Return SQL that extracts ``path`` from the JSON column ``doc`` as ``sql_type``, or null on a type mismatch."""
    json_types = {
        "varchar": "'VARCHAR'",
        "boolean": "'BOOLEAN'",
        "bigint": "'BIGINT', 'UBIGINT'",
        "double": "'DOUBLE', 'BIGINT', 'UBIGINT'",
    }
    type_matches = f"json_type(doc, '$.{path}') in ({json_types[sql_type]})"
    return (
        f"case when {type_matches} then try_cast(doc ->> '$.{path}' as {sql_type}) end"
    )


def json_records(table: str) -> str:
    """Return a subquery that parses each topic record's value into ``doc``, which is null for invalid JSON."""
    return f"""(select *, case when json_valid(text) then text::json end as doc
                from (select *, try(decode(record_value)) as text from {table}))"""


def candles(interval_ms: int) -> str:
    """Return a subquery that aggregates valid trades into OHLCV candles, keyed by symbol and ``start_ms``."""
    prices = "list(price order by trade_time, ingested_at nulls first, price)"
    return f"""(
        select symbol, trade_time - trade_time % {interval_ms} as start_ms,
               {prices}[1] as open, max(price) as high, min(price) as low, {prices}[-1] as close,
               sum(quantity) as volume, sum(price * quantity) as turnover, count(*) as trade_count
        from {VALID_TRADES} group by all)"""


def sliding_metrics(trades: str, order_by: str, counts: str = "true") -> str:
    """Return a subquery that computes metrics over one-minute windows sliding by 30 seconds.

    ``order_by`` determines the open and close prices. ``counts`` is the predicate a trade must satisfy to be included
    in the window starting at ``start_ms``.
    """
    return f"""(
        select symbol, vwap, volume, trade_count, price_min, price_max,
               prices[1] as price_open, prices[-1] as price_close,
               {pct_change("prices[1]", "prices[-1]")} as price_change_pct,
               {millis_to_timestamp("start_ms")} as window_start, {millis_to_timestamp("start_ms + 60000")} as window_end
        from (select symbol, event_time - event_time % 30000 - earlier as start_ms,
                     sum(price * quantity) / nullif(sum(quantity), 0) as vwap, sum(quantity) as volume,
                     count(*) as trade_count, min(price) as price_min, max(price) as price_max,
                     list(price order by {order_by}) as prices
              from {trades}, (values (0), (30000)) shifts(earlier)
              where event_time is not null and ({counts}) group by all))"""


def closed_windows(trades: str, order_by: str, counts: str = "true") -> str:
    """Return a subquery for the ``sliding_metrics`` windows that end at or before the final watermark."""
    return f"""(select * from {sliding_metrics(trades, order_by, counts)}
                where epoch_ms(window_end) <= (select max(event_time) - 30000 from {trades}))"""


def movers(metrics: str) -> str:
    """Return a subquery that builds the top movers mart from a relation with the metrics table's schema."""
    return f"""(
        with ranked as (
            select symbol, trade_count, window_start, window_end, {ROUNDED_METRICS},
                   row_number() over (partition by symbol order by window_end desc, {COMPLETENESS_ORDER}) as place
            from {metrics} stored where symbol is not null and stored.vwap > 0)
        select symbol, latest.vwap, latest.volume, latest.trade_count, latest.price_min, latest.price_max,
               latest.price_range, latest.window_start, latest.window_end,
               {pct_change("fifth.price_open", "latest.price_close")} as price_change_pct,
               abs({pct_change("fifth.price_open", "latest.price_close")}) as abs_change_pct,
               {direction("fifth.price_open", "latest.price_close")} as direction
        from ranked latest join ranked fifth using (symbol) where latest.place = 1 and fifth.place = 5)"""


METRIC_COLUMNS = (
    "vwap",
    "volume",
    "price_min",
    "price_max",
    "price_open",
    "price_close",
)

# Both fragments expect the metrics table to be aliased as "stored".
ROUNDED_METRICS = ", ".join(
    [
        *(f"{rounded(f'stored.{name}', 6)} as {name}" for name in METRIC_COLUMNS),
        f"{rounded('stored.price_change_pct', 4)} as price_change_pct",
        f"{rounded('stored.price_max - stored.price_min', 6)} as price_range",
    ]
)
COMPLETENESS_ORDER = ", ".join(
    f"stored.{name} desc nulls last"
    for name in ("trade_count", *METRIC_COLUMNS, "price_change_pct", "window_start")
)

VALID_TRADES = """(select * from raw_trades
                   where symbol is not null and trade_time is not null and price > 0 and quantity > 0)"""

DISTINCT_WINDOWS = f"""(
    select * from raw_metrics stored where symbol is not null and vwap > 0
    qualify row_number() over (partition by symbol, window_end order by {COMPLETENESS_ORDER}) = 1)"""

ROUNDED_WINDOWS = f"(select symbol, window_end, trade_count, {ROUNDED_METRICS} from {DISTINCT_WINDOWS} stored)"

MOVERS = movers("raw_metrics")

TOPIC_TRADES = f"""(
    select partition_id, record_offset, record_ts, record_key,
           coalesce(json_type(doc) = 'OBJECT', false) as readable,
           doc ->> '$.symbol' as symbol, json_type(doc, '$.symbol') as symbol_type,
           {json_field("price", "double")} as price,
           {json_field("quantity", "double")} as quantity,
           {json_field("trade_time", "bigint")} as trade_time,
           {json_field("event_time", "bigint")} as event_time,
           {json_field("is_buyer_market_maker", "boolean")} as is_buyer_market_maker,
           doc ->> '$.ingested_at' as ingested_at
    from {json_records("trade_records")})"""

RECORD_ORDER = "event_time, partition_id, record_offset"
TRADE_FIELDS = "symbol, price, quantity, trade_time, event_time, is_buyer_market_maker, ingested_at"
