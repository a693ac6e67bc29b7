"""Point timestamps: period start + (position - 1) * resolution, always in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 resolutions the platform uses, as minutes per step.
RESOLUTION_MINUTES = {
    "PT15M": 15,
    "PT30M": 30,
    "PT60M": 60,
    "P1D": 1440,
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc(text: Column | str, pattern: str) -> Column:
    """Parse zone-less text as UTC whatever the session time zone is; null if unreadable."""
    return F.try_to_timestamp(F.concat(_col(text), F.lit("Z")), F.lit(pattern + "XXX"))


def parse_period_start(start: Column | str) -> Column:
    """Period start in any of its spellings: ``...T..:..Z``, ``...T..:..:..Z``,
    ``...T..:..+00:00`` or ``YYYY-MM-DD HH:MM`` (no zone, read as UTC)."""
    s = _col(start)
    # The spelling follows from the characters after the day and after the minutes, so each text is parsed once.
    has_seconds = F.substring(s, 17, 1) == F.lit(":")
    zoned = (F.when(has_seconds, F.try_to_timestamp(s, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")))
             .otherwise(F.try_to_timestamp(s, F.lit("yyyy-MM-dd'T'HH:mmXXX"))))
    plain = F.when(has_seconds, parse_utc(s, "yyyy-MM-dd HH:mm:ss")).otherwise(parse_utc(s, "yyyy-MM-dd HH:mm"))
    return F.when(F.substring(s, 11, 1) == F.lit("T"), zoned).otherwise(plain)


def resolution_minutes(resolution: Column | str) -> Column:
    """Minutes per step of a known resolution, null for any other text."""
    mapping = F.create_map(*[F.lit(p) for kv in RESOLUTION_MINUTES.items() for p in kv])
    r = _col(resolution)
    return F.when(r.isNotNull(), F.try_element_at(mapping, r))


def resolution_hours(resolution: Column | str) -> Column:
    """Hours per step of a known resolution (energy = quantity * hours)."""
    return resolution_minutes(resolution).cast("double") / F.lit(60.0)


def point_timestamp(start: Column | str, resolution: Column | str, position: Column | str) -> Column:
    """Timestamp of a point; null for an unknown resolution, unreadable start or null position."""
    minutes = resolution_minutes(resolution).cast("long") * (_col(position).cast("long") - F.lit(1))
    return F.timestamp_add("MINUTE", minutes, parse_period_start(start))


def utc_date(ts: Column | str) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def format_utc(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a timestamp in UTC, whatever the session time zone is."""
    t = _col(ts)
    day = utc_date(t)
    seconds = F.pmod(F.unix_seconds(t), F.lit(86400))
    return F.when(t.isNotNull(), F.concat(
        F.date_format(day, "yyyy-MM-dd"), F.lit(" "),
        F.lpad((seconds / 3600).cast("int").cast("string"), 2, "0"), F.lit(":"),
        F.lpad(((seconds % 3600) / 60).cast("int").cast("string"), 2, "0"), F.lit(":"),
        F.lpad((seconds % 60).cast("int").cast("string"), 2, "0")))
