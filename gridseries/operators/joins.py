"""Joins whose small side is measured before it is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a measured side may have to be broadcast.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(small: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``small`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged
    (a shuffle join).  The count is one cheap job over an already reduced table."""
    if small.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(small)
    return small


def broadcast_measured(small: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``small`` computed once into the session's checkpoint folder, then marked for
    broadcast when it has at most ``max_rows`` rows, else returned for a shuffle join.

    Unlike ``broadcast_if_small`` the measured table is not recomputed for the join,
    so an aggregate over a large table is paid for once.  The saved copy is in the
    shared folder, so a lost executor does not lose it.
    """
    from gridseries.session import checkpoint_root

    checkpoint_root(small.sparkSession)
    saved = small.checkpoint(eager=True)
    if saved.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(saved)
    return saved


def keep_matching(wide: DataFrame, keys: DataFrame, on: list[str],
                  max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Rows of ``wide`` whose ``on`` columns appear in ``keys``.

    Used to pick a few rows (newest response, current file) out of a table with
    wide columns such as response bodies or file texts; broadcasting the measured
    key table keeps those wide columns from being shuffled.
    """
    return wide.join(broadcast_if_small(keys.select(*on), max_rows), on, "left_semi")
