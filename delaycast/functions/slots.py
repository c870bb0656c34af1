"""Time-of-day slots of the top-cause reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from delaycast.config import SLOTS


def slot_of_minute(minute: Column, slots=SLOTS) -> Column:
    """Slot label of a local minute of the day, or NULL outside every slot.

    Bounds are inclusive to the minute, so 19:00:59.999 is still in Slot B.
    """
    expr = F.lit(None).cast("string")
    for label, lo, hi in reversed(slots):
        expr = F.when(minute.between(lo, hi), F.lit(label)).otherwise(expr)
    return expr
