"""Broadcasting only what is provably small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bound under which a dimension or rule table is sent to every executor.
MAX_BROADCAST_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast when ``df`` has at most ``max_rows`` rows.

    The check takes at most ``max_rows + 1`` one-column rows with a collect
    limit, which scans partitions a few at a time and stops as soon as the
    bound is passed, so a table that turns out to be large costs little.
    Such a table is returned unhinted and joins by shuffle (adaptive
    execution may still broadcast it at run time).
    """
    taken = df.select(F.lit(1).alias("one")).limit(max_rows + 1).collect()
    return F.broadcast(df) if len(taken) <= max_rows else df
