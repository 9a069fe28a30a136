"""Rounding and price-change expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Decimal places for stored prices and amounts, percentages, and dashboard values.
PRICE_DECIMALS = 6
PERCENT_DECIMALS = 4
DISPLAY_DECIMALS = 4


def round_half_up(value: str, decimals: int) -> Column:
    """Round a double to ``decimals`` places, with ties rounded away from zero."""
    return expr(round_half_up_sql(value, decimals))


def round_half_up_sql(value: str, decimals: int) -> str:
    """Return the SQL expression for ``round_half_up``.

    The result always matches Spark's ``round``, which converts via a decimal string and is several
    times slower than arithmetic. ``round`` is therefore only used as a fallback for values near a tie.
    """
    scaled = f"(({value}) * 1e{decimals}D)"
    can_use_fast_path = (
        f"abs({scaled} - rint({scaled})) + abs({scaled}) * 1e-15D < 0.5D"
    )
    # Adding zero normalizes -0.0 to 0.0.
    return f"if({can_use_fast_path}, rint({scaled}) / 1e{decimals}D + 0D, round({value}, {decimals}))"


def round_columns(decimals: int, *column_names: str) -> dict[str, Column]:
    """Map each column name to its rounded expression, for use with ``withColumns``."""
    return {name: round_half_up(name, decimals) for name in column_names}


def return_pct(start: str, end: str) -> Column:
    """Return the percentage change from ``start`` to ``end``; null if either is null or ``start`` is zero."""
    return expr(_return_pct_sql(start, end))


def change_pct(start: str, end: str) -> Column:
    """Return ``return_pct`` rounded to the four decimal places used by marts and alerts."""
    return round_half_up(_return_pct_sql(start, end), PERCENT_DECIMALS)


def direction(start: str, end: str) -> Column:
    """Return UP if ``end`` is above ``start``, DOWN if below, and FLAT if they are equal or either is null."""
    return expr(
        f"case when {end} > {start} then 'UP' when {end} < {start} then 'DOWN' else 'FLAT' end"
    )


def sentiment(price: str, vwap: str, tolerance: float = 0.0) -> Column:
    """Classify ``price`` as bullish (above VWAP), bearish (below) or neutral (within ``tolerance * vwap``).

    Return null if either input is null.
    """
    return expr(
        f"case when abs({price} - {vwap}) <= {float(tolerance)}D * {vwap} then 'neutral' "
        f"when {price} > {vwap} then 'bullish' when {price} < {vwap} then 'bearish' end"
    )


def _return_pct_sql(start: str, end: str) -> str:
    return f"try_divide(({end}) - ({start}), {start}) * 100"
