"""Audits of the exported CSV archive.

The *current* file of a unit is its most recently modified one (ties: the
greatest path by code point); it is chosen with ``max_by`` in a hash
aggregate, so a unit exported many times is never sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridseries.functions.paths import archive_layout, path_year, path_zone
from gridseries.operators.joins import keep_matching
from gridseries.sources.archive import (ARCHIVE_FIELDS, csv_records, data_record_count,
                                        describe_files, parse_archive_files, typed_archive_row)

UNIT = ["zone", "year"]


def archive_layout_audit(files: DataFrame) -> DataFrame:
    """Per file: layout, zone and year from the path, data rows, header-only flag."""
    return describe_files(files).select("file_path", "layout", "zone", "year", "n_rows",
                                        "header_only")


def current_paths(files: DataFrame) -> DataFrame:
    """Per unit of a known layout: number of files and the current file's path.

    Reads only paths and modification times, so the file texts are not scanned.
    """
    described = files.select(
        "file_path", "modified_at", archive_layout("file_path").alias("layout"),
        path_zone("file_path").alias("zone"), path_year("file_path").alias("year"))
    return (described.where(F.col("layout") != F.lit("unknown"))
            .groupBy(*UNIT).agg(
                F.count(F.lit(1)).alias("n_files"),
                F.max_by("file_path", F.struct("modified_at", "file_path")).alias("current_path")))


def current_files(files: DataFrame) -> DataFrame:
    """Per unit of a known layout: number of files and the current one with its row count.

    Records are counted in the current files only: the choice is made on paths
    and times, and just the chosen texts are read and split.
    """
    picked = current_paths(files)
    texts = keep_matching(files.select("file_path", "csv_text"),
                          picked.select(F.col("current_path").alias("file_path")), ["file_path"])
    counts = texts.select(F.col("file_path").alias("current_path"),
                          data_record_count("csv_text").alias("file_rows"))
    return picked.join(counts, "current_path", "left").select(*UNIT, "n_files", "current_path",
                                                              "file_rows")


def archive_duplicate_units(files: DataFrame) -> DataFrame:
    """Units exported in more than one file, with the current file."""
    return (current_paths(files).where(F.col("n_files") >= 2)
            .select(*UNIT, "n_files", "current_path"))


def archive_index_gaps(files: DataFrame) -> DataFrame:
    """Gaps in each file's row numbers, computed inside the file's own row (no shuffle)."""
    recs = csv_records("csv_text")
    data = F.slice(recs, 2, F.greatest(F.size(recs) - 1, F.lit(0)))
    idx = F.transform(data, lambda r: F.from_csv(r, "i string", {"escape": '"'})["i"].try_cast("bigint"))
    ordered = F.array_sort(F.array_distinct(F.filter(idx, lambda x: x.isNotNull())))
    n = F.size(ordered)
    pairs = F.zip_with(F.slice(ordered, 1, F.greatest(n - 1, F.lit(0))),
                       F.slice(ordered, 2, F.greatest(n - 1, F.lit(0))),
                       lambda a, b: F.struct((a + 1).alias("gap_start"), (b - a - 1).alias("gap_len")))
    gaps = F.filter(F.when(n >= 2, pairs).otherwise(F.array()), lambda g: g["gap_len"] > 0)
    return (files.select("file_path", F.explode(gaps).alias("g"))
            .select("file_path", F.col("g.gap_start").cast("long").alias("gap_start"),
                    F.col("g.gap_len").cast("long").alias("gap_len")))


def current_rows(files: DataFrame) -> DataFrame:
    """Typed rows of each unit's current file."""
    cur = current_paths(files).select(F.col("current_path").alias("file_path"))
    return parse_archive_files(keep_matching(files, cur, ["file_path"]))


def ledger_archive_consistency(current_status: DataFrame, files: DataFrame) -> DataFrame:
    """Units written per the ledger whose current file is missing or has another row count."""
    written = current_status.where(F.col("outcome") == F.lit("WRITTEN")).select(*UNIT, "n_rows")
    cur = current_files(files).select(*UNIT, "file_rows")
    j = written.join(cur, UNIT, "left")
    problem = (F.when(F.col("file_rows").isNull(), F.lit("missing_file"))
               .when(~F.col("n_rows").eqNullSafe(F.col("file_rows")), F.lit("count_mismatch")))
    return (j.withColumn("problem", problem).where(F.col("problem").isNotNull())
            .select(*UNIT, "n_rows", "file_rows", "problem"))


def archive_reconcile(files: DataFrame, fresh_counts: DataFrame) -> DataFrame:
    """Units whose current file's row count differs from a fresh recomputation.

    ``fresh_counts`` has one row per unit with ``fresh_rows``; a side without the
    unit counts 0.
    """
    cur = current_files(files).select(*UNIT, "current_path", F.col("file_rows").alias("archive_rows"))
    j = cur.join(fresh_counts.select(*UNIT, "fresh_rows"), UNIT, "full_outer")
    out = j.select(*UNIT, "current_path",
                   F.coalesce(F.col("archive_rows"), F.lit(0)).cast("long").alias("archive_rows"),
                   F.coalesce(F.col("fresh_rows"), F.lit(0)).cast("long").alias("fresh_rows"))
    return out.where(F.col("archive_rows") != F.col("fresh_rows"))


__all__ = ["archive_layout_audit", "current_paths", "current_files", "archive_duplicate_units", "archive_index_gaps",
           "current_rows", "ledger_archive_consistency", "archive_reconcile", "typed_archive_row"]
