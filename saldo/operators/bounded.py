"""Broadcasting only what is proven small.

A broadcast side is copied to every executor, so its size must not grow with the data.
`broadcast_if_small` counts at most `max_rows + 1` rows (the scan stops early) and hints a
broadcast only when the side is within the bound; otherwise the join stays a shuffle join
and adaptive execution may still convert it at run time from measured sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a per-currency, per-day rate table: about 270 currencies over ten years.
RATE_TABLE_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = RATE_TABLE_ROWS) -> DataFrame:
    """Hint a broadcast when df has at most max_rows rows now; tables grow, so every plan
    checks afresh."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
