"""Zone and year of an archive file from its path."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# .../zone=<zone>/year=<year>/part-*.csv  (written by Spark's partitioned writer)
PARTITIONED_PATH = r"(?:^|/)zone=([^/]+)/year=(-?[0-9]+)/part-[^/]*\.csv$"
# .../<zone>/<year>.csv  (one file per unit, older exports)
LEGACY_PATH = r"(?:^|/)([^/]+)/(-?[0-9]+)\.csv$"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def archive_layout(path: Column | str) -> Column:
    """'partitioned', 'legacy' or 'unknown'."""
    p = _c(path)
    return (F.when(p.rlike(PARTITIONED_PATH), F.lit("partitioned"))
            .when(p.rlike(LEGACY_PATH), F.lit("legacy"))
            .otherwise(F.lit("unknown")))


def path_zone(path: Column | str) -> Column:
    """Zone text exactly as in the path; null for an unknown layout."""
    p = _c(path)
    return (F.when(p.rlike(PARTITIONED_PATH), F.regexp_extract(p, PARTITIONED_PATH, 1))
            .when(p.rlike(LEGACY_PATH), F.regexp_extract(p, LEGACY_PATH, 1)))


def path_year(path: Column | str) -> Column:
    """Year from the path as an integer; null for an unknown layout."""
    p = _c(path)
    text = (F.when(p.rlike(PARTITIONED_PATH), F.regexp_extract(p, PARTITIONED_PATH, 2))
            .when(p.rlike(LEGACY_PATH), F.regexp_extract(p, LEGACY_PATH, 2)))
    return text.try_cast("int")
