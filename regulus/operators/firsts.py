"""First values per group that can be merged.

The state of a group is its earliest row so far: the order key and the value
that came with it. The smaller of two states is the state of both groups of rows
together, so batches can be taken in, in any order and more than once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_state(order: str, value: str) -> Column:
    """Aggregate: the earliest (order, value) of rows where neither is null. Ties go to the smallest value."""
    both = F.col(order).isNotNull() & F.col(value).isNotNull()
    return F.min(F.when(both, F.struct(F.col(order).alias("at"), F.col(value).alias("value"))))
