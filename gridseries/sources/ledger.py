"""The append-only status ledger.

Every attempt on a unit appends one entry; the current status of a unit is
its entry with the highest ``entry_seq``.  Keying is by (zone, year) value, so
reordering or extending the requested years and zones never misreads status.

A ledger is a Parquet folder of batches, ``<path>/batch=<id>``, optionally on
top of earlier, read-only ledger tables (``seed_paths``).  A batch is written
with overwrite, so repeating the same batch after a crash replaces its entries
instead of duplicating them.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEDGER_SCHEMA = ("entry_seq bigint, run_id bigint, zone string, year int, outcome string, "
                 "status int, n_rows bigint, logged_at timestamp")
LEDGER_COLUMNS = [c.split()[0] for c in LEDGER_SCHEMA.split(", ")]


class LedgerStore:
    """Read and append status entries."""

    def __init__(self, spark: SparkSession, path: str, seed_paths: tuple[str, ...] = ()):
        self.spark = spark
        self.path = path.rstrip("/")
        self.seed_paths = tuple(seed_paths)

    def _read_batches(self) -> DataFrame | None:
        try:
            df = self.spark.read.schema(LEDGER_SCHEMA + ", batch string").parquet(self.path)
            return df.select(*LEDGER_COLUMNS)
        except AnalysisException:
            return None

    def read(self) -> DataFrame:
        """Every entry: the seed tables followed by the appended batches."""
        parts = [self.spark.read.parquet(p).select(*LEDGER_COLUMNS) for p in self.seed_paths]
        batches = self._read_batches()
        if batches is not None:
            parts.append(batches)
        if not parts:
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def max_seq(self) -> int:
        """Highest entry number so far (0 for an empty ledger); one small aggregate."""
        row = self.read().agg(F.max("entry_seq").alias("m")).first()
        return int(row["m"]) if row and row["m"] is not None else 0

    def batch_ids(self) -> list[str]:
        """Names of the batches appended so far (from the folder listing only)."""
        try:
            df = self.spark.read.schema(LEDGER_SCHEMA + ", batch string").parquet(self.path)
        except AnalysisException:
            return []
        return [r["batch"] for r in df.select("batch").distinct().collect()]

    def next_batch_id(self, prefix: str) -> str:
        """``<prefix>-<k>`` with k one more than the completed batches of that prefix.

        A job that crashed before its append gets the same id again, so the
        retried append replaces rather than duplicates.
        """
        taken = [b for b in self.batch_ids() if b.startswith(prefix + "-")]
        return f"{prefix}-{len(taken) + 1}"

    def append(self, entries: DataFrame, batch_id: str) -> None:
        """Write ``entries`` as batch ``batch_id``, replacing an earlier write of that batch."""
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", batch_id):
            raise ValueError(f"batch id must be a plain name: {batch_id!r}")
        (entries.select(*LEDGER_COLUMNS)
         .write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}"))
