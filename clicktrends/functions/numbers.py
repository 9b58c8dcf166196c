"""Integer arithmetic used by the trend report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(value: Column | str, unit: int) -> Column:
    """Floor division by a positive unit, as a BIGINT (999 // 1000 = 0, -1 // 1000 = -1).

    Spark's ``div`` rounds toward zero, so the remainder is taken off first.
    """
    if unit <= 0:
        raise ValueError("unit must be positive")
    v = F.col(value) if isinstance(value, str) else value
    u = F.lit(unit).cast("bigint")
    return F.call_function("div", v - F.pmod(v, u), u) if unit != 1 else v.cast("bigint")
