"""Money arithmetic with explicit result types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from regulus.schemas import BALANCE, MONEY_SUM


def zero_if_null(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(0).cast("decimal(18,2)"))


def money_sum(col: Column) -> Column:
    """Sum of a money column: nulls skipped, null when every value is null."""
    return F.sum(col).cast(MONEY_SUM)


def money_total(col: Column) -> Column:
    """Sum of a money column with nulls counting as zero (0 for no rows)."""
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY_SUM)


def as_money_sum(col: Column) -> Column:
    return col.cast(MONEY_SUM)


def as_balance(col: Column) -> Column:
    return col.cast(BALANCE)
