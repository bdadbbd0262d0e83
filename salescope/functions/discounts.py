"""Discount amount and rate. Ledgers record discounts with either sign, so the sign is ignored."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from salescope.functions.columns import ColumnOrName, as_column


def abs_discount(discount: ColumnOrName = "discount") -> Column:
    """Return the absolute discount amount."""
    return F.abs(discount)


def discount_rate(
    discount: ColumnOrName = "discount", net_rev: ColumnOrName = "net_rev"
) -> Column:
    """Return the discount divided by the pre-discount price, or null if that price is 0 or null."""
    amount = abs_discount(discount)
    return F.try_divide(amount, amount + as_column(net_rev))


def zero_to_null(rate: ColumnOrName) -> Column:
    """Replace 0 with null so that rate statistics cover only discounted sales."""
    return F.nullifzero(rate)
