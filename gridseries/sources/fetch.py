"""Fetching generation responses from the remote platform, one request per unit.

The caller supplies the transport: a picklable callable
``transport(zone, period_start, period_end) -> (fetch_state, body)`` that holds
its own credentials (they never appear in columns, options or logs).  Units are
spread over ``parallelism`` partitions and each task calls the transport for
its units in turn, so ``parallelism`` caps the number of concurrent requests.

A transport reports an outage of the platform by raising ``PlatformUnavailable``:
that unit and the rest of the task's units are recorded as ``UNAVAILABLE`` without
further requests, and the finished units are kept.  Any other exception concerns its
unit only, which is ``UNAVAILABLE`` and stays to be retried.  Fetching is a side effect, so the
result is written once (``store_responses``) and later steps read that copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FETCH_SCHEMA = ("zone string, year int, period_start bigint, period_end bigint, "
                "fetch_state string, body string, fetched_at timestamp")


# Answers are handed on as soon as they hold so many characters together.
FLUSH_CHARS = 8_000_000


class PlatformUnavailable(Exception):
    """The platform does not answer at all; further requests are pointless for now."""


def fetch_generation(units: DataFrame, transport, parallelism: int = 8) -> DataFrame:
    """One fetch result per (zone, year) of ``units``; lazily evaluated, so store it once."""
    y = F.col("year").cast("long")
    requests = (units.select("zone", "year").distinct()
                .select("zone", "year", (y * 100000000 + 1010000).alias("period_start"),
                        (y * 100000000 + 12312359).alias("period_end"))
                .repartition(parallelism, "zone", "year"))

    def fetch(batches):
        import datetime as dt

        import pandas as pd

        unavailable = False
        for pdf in batches:
            answers, waiting = [], 0
            for place, (zone, start, end) in enumerate(zip(pdf["zone"], pdf["period_start"], pdf["period_end"]), 1):
                state, body = "UNAVAILABLE", None
                if not unavailable:
                    try:
                        state, body = transport(zone, int(start), int(end))
                    except PlatformUnavailable:
                        unavailable = True
                    except Exception:
                        pass  # this unit alone is left to be retried
                answers.append((state, body, pd.Timestamp(dt.datetime.now(dt.timezone.utc))))
                waiting += len(body or "")
                if waiting >= FLUSH_CHARS or place == len(pdf):
                    states, bodies, times = zip(*answers)
                    yield pdf.iloc[place - len(answers):place].assign(
                        fetch_state=list(states), body=list(bodies), fetched_at=list(times))
                    answers, waiting = [], 0

    return requests.mapInPandas(fetch, FETCH_SCHEMA)


def store_responses(spark: SparkSession, fetched: DataFrame, path: str) -> DataFrame:
    """Write fetch results once and return the stored copy."""
    fetched.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
