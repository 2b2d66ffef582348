"""Exact integer arithmetic on long columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(value: Column, divisor) -> Column:
    """``floor(value / divisor)`` as a long.

    A power-of-two divisor is an arithmetic shift, exact for every long (Ids, offsets).
    Other divisors go through a multiple of the divisor, exact below 2**53, which holds
    for positions and counts.
    """
    if not isinstance(divisor, Column):
        d = int(divisor)
        if d > 0 and d & (d - 1) == 0:
            return F.shiftright(value, d.bit_length() - 1).cast("long")
        divisor = F.lit(d)
    return ((value - F.pmod(value, divisor)) / divisor).cast("long")
