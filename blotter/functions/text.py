"""Expressions for parsing booleans and numbers from raw strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.settings import UNKNOWN

ASCII_WHITESPACE = " \t\n\x0b\f\r"
DECIMAL_NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"


def trim_whitespace(text: Column) -> Column:
    return F.btrim(text, F.lit(ASCII_WHITESPACE))


def parse_boolean(column: str) -> Column:
    """Return true for `true` or `1`, ignoring case and surrounding whitespace; false otherwise, including null."""
    text = F.col(column).cast("string")
    # Short-circuit on the two common values before evaluating the regex.
    return (
        text.isNotNull()
        & (text != "false")
        & ((text == "true") | text.rlike(r"(?i)^\s*(true|1)\s*\z"))
    )


def is_valid_boolean(column: str) -> Column:
    """Check whether the value is a recognised boolean string."""
    text = F.col(column).cast("string")
    return text.isNotNull() & (
        text.isin("false", "true") | text.rlike(r"(?i)^\s*(true|false|1|0)\s*\z")
    )


def decimal_number(text: Column) -> Column:
    """Parse a double, or return null. Unlike a cast, this rejects `NaN`, `Infinity`, `1d` and hexadecimal."""
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))


def parse_count(text: Column) -> Column:
    """Parse a string of one to nine digits as an integer; return null otherwise."""
    return F.when(text.rlike(r"^\d{1,9}\z"), text.try_cast("int"))


def coalesce_unknown(column: str) -> Column:
    return F.coalesce(column, F.lit(UNKNOWN))


def column_name(heading: Column) -> Column:
    """Normalise a CSV header such as ` Case Number ` to the column name `case_number`."""
    return F.replace(F.lower(trim_whitespace(heading)), F.lit(" "), F.lit("_"))
