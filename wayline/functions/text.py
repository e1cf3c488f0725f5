"""Text parsing expressions: positional fields and strict number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional minus sign and digits.
INTEGER_TEXT = r"^-?[0-9]+\z"
# An integer with an optional decimal fraction.
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"


def split_fields(value: Column | str) -> Column:
    """Split a line at every comma; empty pieces stay, nothing is trimmed."""
    return F.split(F.col(value) if isinstance(value, str) else value, ",", -1)


def integer_or_null(text: Column, type_name: str = "int") -> Column:
    """``text`` as an integer when it is a minus sign and digits, else NULL."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(type_name))


def decimal_or_null(text: Column) -> Column:
    """``text`` as a double when it is an integer or a decimal, else NULL."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
