"""Many-to-one lookups onto large tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collospark import runtime


def lookup(big: DataFrame, small: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join ``small``, which has one row per key, onto every row of ``big``.

    ``small`` is saved and counted first.  It is broadcast only if it has at most ``collospark.broadcastRows``
    rows.  Otherwise both sides are shuffled, and because both are then plain scans, adaptive execution splits
    the partitions of hot keys.
    """
    saved, rows = runtime.save_counted(small)
    if rows <= runtime.broadcast_rows(big.sparkSession):
        saved = F.broadcast(saved)
    return big.join(saved, list(keys), "left")
