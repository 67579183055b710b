"""Price metrics over the standard quote and execution columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def mid() -> Column:
    """Return the bid-ask midpoint as a double, the type the rules use to compare prices."""
    return (F.col("bid_price").cast("double") + F.col("ask_price").cast("double")) / 2


def exact_mid_price() -> Column:
    """Return the bid-ask midpoint as a decimal, preserving half-cent precision."""
    return ((F.col("bid_price") + F.col("ask_price")) * F.expr("0.5")).cast(
        "decimal(12,3)"
    )


def deviation(price: Column, mid_price: Column) -> Column:
    """Return the absolute deviation from the mid price, as a fraction of the mid price.

    If the mid price is zero, return infinity for a nonzero price and null for a zero price.
    """
    abs_diff = F.abs(price.cast("double") - mid_price)
    return F.when(mid_price != 0, abs_diff / mid_price).when(abs_diff > 0, float("inf"))


def is_usable_quote() -> Column:
    """Check that a quote has a security id, a timestamp and positive, uncrossed prices."""
    return (
        F.col("security_id").isNotNull()
        & F.col("quote_time").isNotNull()
        & (F.col("bid_price") > 0)
        & (F.col("bid_price") <= F.col("ask_price"))
    )
