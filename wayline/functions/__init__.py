"""Column expressions shared by the jobs; all run inside the JVM."""

from wayline.functions.clock import (
    epoch_seconds,
    minute_of_day,
    precise_time,
    whole_second_time,
)
from wayline.functions.text import (
    DECIMAL_TEXT,
    INTEGER_TEXT,
    decimal_or_null,
    integer_or_null,
    split_fields,
)

__all__ = [
    "DECIMAL_TEXT",
    "INTEGER_TEXT",
    "decimal_or_null",
    "epoch_seconds",
    "integer_or_null",
    "minute_of_day",
    "precise_time",
    "split_fields",
    "whole_second_time",
]
