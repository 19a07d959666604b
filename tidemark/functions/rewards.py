"""Reward key and points of a purchase."""

from pyspark.sql import Column, functions as F


def reward_key(last_name: Column | str = "lastName", first_name: Column | str = "firstName") -> Column:
    """``last,first``; a missing part is written as the text ``null``.

    Rewards are keyed by name, not by customer id, so namesakes share points.
    """
    last = F.col(last_name) if isinstance(last_name, str) else last_name
    first = F.col(first_name) if isinstance(first_name, str) else first_name
    return F.concat(F.coalesce(last, F.lit("null")), F.lit(","), F.coalesce(first, F.lit("null")))


def purchase_total(price: Column | str = "price", quantity: Column | str = "quantity") -> Column:
    """Unit price times quantity in double arithmetic."""
    price = F.col(price) if isinstance(price, str) else price
    quantity = F.col(quantity) if isinstance(quantity, str) else quantity
    return price * quantity.cast("double")


def reward_points(price: Column | str = "price", quantity: Column | str = "quantity") -> Column:
    """Points of one purchase: the double total truncated toward zero (0.29 x 100 gives 28)."""
    return purchase_total(price, quantity).cast("bigint")
