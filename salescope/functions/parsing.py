"""Parse spreadsheet text into typed values. Values that cannot be parsed become null."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, FractionalType, IntegralType

from salescope.functions.columns import ColumnOrName, as_column

# Matches a decimal number with an optional exponent. Spark's cast would also accept "NaN" and "1d".
_NUMBER_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d{1,3})?\s*$"


def parse_number(text: ColumnOrName) -> Column:
    """Parse text as a finite double."""
    text = as_column(text)
    number = text.try_cast("double")
    return F.when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < math.inf), number)


def parse_integer(text: ColumnOrName, data_type: DataType | str = "bigint") -> Column:
    """Parse text as an integer without losing precision. Also accepts ``12.0`` or ``1.2E1``."""
    text = as_column(text)
    decimal = F.when(text.rlike(_NUMBER_PATTERN), text).try_cast("decimal(38,18)")
    rounded_to_zero = (decimal == 0) & text.rlike("^[^eE]*[1-9]")
    return F.when(
        (decimal == F.floor(decimal)) & ~rounded_to_zero, decimal.try_cast(data_type)
    )


def parse_date(text: ColumnOrName) -> Column:
    """Parse an ISO date string, ignoring any time component."""
    text = as_column(text)
    return F.when(text.rlike(r"^\s*\d{4}-\d{2}-\d{2}"), text.try_cast("date"))


def parse_as(text: ColumnOrName, data_type: DataType) -> Column:
    """Parse text as the given data type."""
    if isinstance(data_type, IntegralType):
        return parse_integer(text, data_type)
    if isinstance(data_type, FractionalType):
        return parse_number(text).try_cast(data_type)
    if isinstance(data_type, DateType):
        return parse_date(text)
    return as_column(text).try_cast(data_type)
