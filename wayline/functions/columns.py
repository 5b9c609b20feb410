"""Helpers for building column expressions."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def all_not_null(*cols: ColumnOrName) -> Column:
    """Return true where none of `cols` is null."""
    return reduce(
        operator.and_, (as_column(col).isNotNull() for col in cols), F.lit(True)
    )


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact for any bigint."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def finite_or_null(col: ColumnOrName) -> Column:
    """Replace NaN and infinite values in `col` with null."""
    return F.when(F.abs(col) < float("inf"), as_column(col))


def evaluate_once(expr: Column) -> Column:
    """Prevent re-evaluation of an expensive expression, such as a parser, in `select` or `withColumn`.

    Predicate pushdown inlines a plain expression into every downstream filter that references it.
    The optimizer cannot inline generator output, so the value goes through a single-row `explode`.
    """
    return F.explode(F.array(expr))
