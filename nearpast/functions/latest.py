"""The `latest` aggregate."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import max_by, struct

from nearpast.functions.arrival import ARRIVAL, EVENT_TIME


def latest(value: Column | str, *order_by: Column | str) -> Column:
    """Return the value from the group's last row by `order_by`, which defaults to arrival order.

    Supports all data types and does not skip nulls. The explicit ordering makes the
    result independent of input partitioning and allows partial aggregation before
    the shuffle.
    """
    return max_by(value, struct(*(order_by or ARRIVAL)))


def newest(value: Column | str, time_col: str = EVENT_TIME) -> Column:
    """Return the group's value with the latest `time_col`, breaking ties by latest arrival."""
    return latest(value, time_col, *ARRIVAL)
