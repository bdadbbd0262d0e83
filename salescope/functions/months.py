"""Month helpers: yyyyMM integers for storage, first-of-month dates for math, text for display."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from salescope.functions.columns import ColumnOrName, as_column


def is_valid_month(ym: ColumnOrName = "ym") -> Column:
    """Check that ``ym`` has six digits and ends in 01 to 12. Nulls evaluate to false."""
    ym = as_column(ym)
    return ym.isNotNull() & ym.between(100_000, 999_999) & (ym % 100).between(1, 12)


def parse_month(ym: ColumnOrName = "ym", strict: bool = False) -> Column:
    """Parse ``ym`` as a first-of-month date. Invalid months return null, or raise if ``strict``."""
    ym = as_column(ym)
    month = F.when(
        is_valid_month(ym), F.make_date((ym / 100).cast("int"), ym % 100, F.lit(1))
    )
    if strict:
        message = F.concat(F.lit("not a yyyyMM month: "), ym.cast("string"))
        return month.when(ym.isNotNull(), F.raise_error(message))
    return month


def format_month(month: ColumnOrName = "month") -> Column:
    """Format a date as a ``yyyy-MM`` string."""
    return F.date_format(month, "yyyy-MM")
