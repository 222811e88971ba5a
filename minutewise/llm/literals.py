"""Small lookup tables as constants of a query plan."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def long_array(values: list[int]) -> Column:
    """A constant array of 64-bit integers, which every row can index without a join.

    The optimizer turns the text into one array before the query runs.
    """
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")
