"""Column expressions for text that the operators share; all of them run in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white space that ends a word: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\f\r"
SPACE_PATTERN = "[ \\t-\\r]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column) -> Column:
    """The words of a text, in order; an empty list for null."""
    return F.coalesce(F.array_remove(F.split(text, SPACE_PATTERN), ""), F.array().cast("array<string>"))


def lines(text: Column) -> Column:
    """The text split at every line feed; null and the empty text have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and nothing else.

    Pure ASCII text takes the much faster built-in, which gives the same there.
    """
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, CAPITALS, CAPITALS.lower())
    )


def line_key(line: Column) -> Column:
    """What makes two lines the same: white space at both ends and the case of A to Z don't count."""
    return lower_ascii(F.btrim(line, F.lit(SPACES)))


def fingerprint(*parts: Column) -> Column:
    """128 bits of hash, so that even 10^13 different values hardly ever share one."""
    return F.struct(F.xxhash64(*parts).alias("a"), F.xxhash64(F.lit(1), *parts).alias("b"))
