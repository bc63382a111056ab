"""Numeric expressions that return null for invalid input instead of raising or returning NaN."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

# Sales figures are summed as decimals, so totals, ties and rounding do not depend on row order.
SALES_DECIMAL_TYPE = "decimal(38,6)"


def to_sales_decimal(col_name: str) -> Column:
    """Cast a sales column to a decimal with scale 6; NaN and infinity become null."""
    return col(col_name).try_cast(SALES_DECIMAL_TYPE)


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(col_name) < float("inf"), col(col_name))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp `value` to the range [`low`, `high`], preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)
