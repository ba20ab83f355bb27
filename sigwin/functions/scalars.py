"""Scalar column expressions. A *finite* number is one that is not null, NaN or infinite."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, isnotnull, regexp_extract, when

_DECIMAL_PATTERN = r"^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)\s*$"


def is_finite(value: Column | str) -> Column:
    """Return whether the value is finite. The result is never null."""
    return isnotnull(value) & (F.abs(value) < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Return the value if it is finite, otherwise null."""
    column = col(value) if isinstance(value, str) else value
    return when(F.abs(column) < math.inf, column)


def format_plain_number(column_name: str) -> Column:
    """Format a numeric column without scientific notation: whole numbers as integers, others in shortest decimal form."""
    value_sql = f"double(`{column_name}`)"
    return expr(f"""CASE
        WHEN abs({value_sql}) < pow(2, 63) AND {value_sql} = rint({value_sql}) THEN string(bigint({value_sql}))
        WHEN contains(string({value_sql}), 'E') THEN regexp_replace(format_string('%.340f', {value_sql}), '[.]?0*$', '')
        ELSE string({value_sql}) END""")


def parse_decimal(text: Column) -> Column:
    """Parse ``text`` as a decimal number, or return null. Unlike a cast, this rejects ``NaN``, ``1f`` and hex literals."""
    return regexp_extract(text, _DECIMAL_PATTERN, 1).try_cast("double")


def ceil_div(count: Column, divisor: Column | int) -> Column:
    """Divide a non-negative count by ``divisor``, rounding up to an integer."""
    return ceil(count / divisor).cast("int")
