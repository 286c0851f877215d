"""Exact money arithmetic with decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(12,2)"
LINE_TOTAL_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(38,2)"

# A plain decimal amount of at most two places, with any zeros after them.
AMOUNT_PATTERN = r"^\s*[+-]?(\d+(\.\d{0,2}0*)?|\.\d{1,2}0*)\s*$"


def line_total(quantity: Column | str, price: Column | str) -> Column:
    """Quantity times unit price, exactly, with two decimal places."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    return (q.cast("decimal(5,0)") * p.cast(PRICE_TYPE)).cast(LINE_TOTAL_TYPE)


def money_total(amount: Column) -> Column:
    """A sum of amounts rounded half away from zero to two places."""
    return F.round(amount, 2).cast(TOTAL_TYPE)


def revenue(quantity: Column | str = "product_quantity",
            price: Column | str = "product_price") -> Column:
    """The exact, unrounded sum of quantity times price over a group."""
    return F.sum(line_total(quantity, price))
