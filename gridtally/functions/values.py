"""Predicates, aggregates and integer arithmetic with consistent null handling across jobs."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    equal_null,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def all_not_null(*columns: str) -> Column:
    """Return true where all of the columns are non-null."""
    return all_of(isnotnull(name) for name in columns)


def is_finite(value: ColumnOrName) -> Column:
    """Return false for +/-infinity and NaN (which Spark orders above infinity); null for null."""
    return F.abs(value) < float("inf")


def is_distinct_from(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Test for null-safe inequality, treating two nulls as equal."""
    return ~equal_null(left, right)


def latest_entry(value: ColumnOrName, order: ColumnOrName) -> Column:
    """Aggregate to `struct(as_of, value)` for the latest non-null value by `order`.

    Ties resolve to the largest value. As a plain `max`, it supports partial aggregation before the
    shuffle and is unaffected by row order, partitioning or duplicates.
    """
    value = as_column(value)
    entry = struct(as_column(order).alias("as_of"), value.alias("value"))
    return F.max(when(value.isNotNull(), entry))


def latest_value(value: ColumnOrName, order: ColumnOrName) -> Column:
    """Aggregate to the value of `latest_entry`, or null if there is none."""
    return latest_entry(value, order)["value"]


def floor_div(dividend: ColumnOrName, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity, without losing precision to doubles."""
    dividend = as_column(dividend)
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def bit_mask(position: ColumnOrName) -> Column:
    """Return a 64-bit mask with only the bit at `position` set."""
    return call_function(
        "shiftleft", lit(1).cast("long"), as_column(position).cast("int")
    )


def shift_right(value: ColumnOrName, num_bits: ColumnOrName) -> Column:
    """Apply `shiftright` with a per-row shift amount."""
    return call_function("shiftright", as_column(value), as_column(num_bits))
