"""Jobs over the exported CSV archive (``archive_files``) and archive writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridseries.functions.paths import LEGACY_PATH, PARTITIONED_PATH
from gridseries.operators import archive as archive_ops
from gridseries.operators import ledger as status_ops
from gridseries.operators import normalize
from gridseries.operators.joins import broadcast_measured
from gridseries.plans.common import GENERATION_CTE_SQL
from gridseries.session import new_run_dir
from gridseries.sources import archive as store
from gridseries.sources.tables import read_table


def _files(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "archive_files")


def _unquote(field: str) -> str:
    return (f"CASE WHEN {field} IS NULL OR {field} = '' THEN NULL "
            f"WHEN starts_with({field}, '\"') THEN replace({field}[2:-2], '\"\"', '\"') "
            f"ELSE {field} END")


# Archive files parsed in SQL: layout, zone and year from the path, records cut
# at line breaks outside quotes, fields split at commas outside quotes.
ARCHIVE_ROWS_CTE_SQL = f"""
files AS (
  SELECT file_path, csv_text, modified_at,
         CASE WHEN regexp_matches(file_path, '{PARTITIONED_PATH}') THEN 'partitioned'
              WHEN regexp_matches(file_path, '{LEGACY_PATH}') THEN 'legacy' ELSE 'unknown' END AS layout,
         CASE WHEN regexp_matches(file_path, '{PARTITIONED_PATH}')
                THEN regexp_extract(file_path, '{PARTITIONED_PATH}', 1)
              WHEN regexp_matches(file_path, '{LEGACY_PATH}')
                THEN regexp_extract(file_path, '{LEGACY_PATH}', 1) END AS zone,
         TRY_CAST(CASE WHEN regexp_matches(file_path, '{PARTITIONED_PATH}')
                         THEN regexp_extract(file_path, '{PARTITIONED_PATH}', 2)
                       WHEN regexp_matches(file_path, '{LEGACY_PATH}')
                         THEN regexp_extract(file_path, '{LEGACY_PATH}', 2) END AS INTEGER) AS year,
         regexp_extract_all(csv_text, '(?:[^"\\r\\n]|"[^"]*")+', 0) AS recs
  FROM archive_files),
described AS (
  SELECT *, CAST(greatest(len(recs) - 1, 0) AS BIGINT) AS n_rows FROM files),
recs AS (
  SELECT file_path, zone, year, unnest(recs) AS rec, generate_subscripts(recs, 1) AS pos FROM files),
fields AS (
  SELECT file_path, zone, year, regexp_extract_all(rec, '(?:^|,)("(?:[^"]|"")*"|[^,"]*)', 1) AS f
  FROM recs WHERE pos > 1),
archive_rows AS (
  SELECT file_path, zone, year,
         TRY_CAST({_unquote('f[1]')} AS BIGINT) AS row_index,
         {_unquote('f[2]')} AS production_type,
         {_unquote('f[3]')} AS plant_name,
         TRY_CAST({_unquote('f[4]')} AS DOUBLE) AS quantity,
         {_unquote('f[5]')} AS unit,
         try_strptime({_unquote('f[6]')}, '%Y-%m-%d %H:%M:%S') AS timestamp
  FROM fields),
current_file AS (
  SELECT zone, year, n_files, file_path AS current_path, n_rows AS file_rows FROM (
    SELECT *, count(*) OVER (PARTITION BY zone, year) AS n_files,
           row_number() OVER (PARTITION BY zone, year ORDER BY modified_at DESC, file_path DESC) AS rk
    FROM described WHERE layout <> 'unknown') WHERE rk = 1)
"""


def reload_archive(spark: SparkSession, base: str) -> DataFrame:
    """Every exported file read back as typed generation rows, zone and year from the path."""
    return store.parse_archive_files(_files(spark, base))


RELOAD_ARCHIVE_SQL = f"""
WITH {ARCHIVE_ROWS_CTE_SQL}
SELECT file_path, zone, year, row_index, production_type, plant_name, quantity, unit, timestamp
FROM archive_rows
"""


def archive_layout_audit(spark: SparkSession, base: str) -> DataFrame:
    """Each exported file's layout, unit and data-row count."""
    return archive_ops.archive_layout_audit(_files(spark, base))


ARCHIVE_LAYOUT_AUDIT_SQL = f"""
WITH {ARCHIVE_ROWS_CTE_SQL}
SELECT file_path, layout, zone, year, n_rows, n_rows = 0 AS header_only FROM described
"""


def archive_duplicate_units(spark: SparkSession, base: str) -> DataFrame:
    """Units exported in several files and the current (latest) one."""
    return archive_ops.archive_duplicate_units(_files(spark, base))


ARCHIVE_DUPLICATE_UNITS_SQL = f"""
WITH {ARCHIVE_ROWS_CTE_SQL}
SELECT zone, year, n_files, current_path FROM current_file WHERE n_files >= 2
"""


def archive_index_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Gaps in exported row numbers: rows dropped before the file was written."""
    return archive_ops.archive_index_gaps(_files(spark, base))


ARCHIVE_INDEX_GAPS_SQL = f"""
WITH {ARCHIVE_ROWS_CTE_SQL},
d AS (SELECT DISTINCT file_path, row_index FROM archive_rows WHERE row_index IS NOT NULL),
n AS (SELECT *, lead(row_index) OVER (PARTITION BY file_path ORDER BY row_index) AS nxt FROM d)
SELECT file_path, row_index + 1 AS gap_start, nxt - row_index - 1 AS gap_len
FROM n WHERE nxt > row_index + 1
"""


def ledger_archive_consistency(spark: SparkSession, base: str) -> DataFrame:
    """Units written per the ledger whose current export is missing or has another row count."""
    current = status_ops.merge_status(read_table(spark, base, "status_ledger"))
    return archive_ops.ledger_archive_consistency(current, _files(spark, base))


LEDGER_ARCHIVE_CONSISTENCY_SQL = f"""
WITH {ARCHIVE_ROWS_CTE_SQL},
cur AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY zone, year ORDER BY entry_seq DESC) AS rk
  FROM status_ledger) WHERE rk = 1 AND outcome = 'WRITTEN')
SELECT c.zone, c.year, c.n_rows, f.file_rows,
       CASE WHEN f.file_rows IS NULL THEN 'missing_file' ELSE 'count_mismatch' END AS problem
FROM cur c LEFT JOIN current_file f ON f.zone = c.zone AND f.year = c.year
WHERE f.file_rows IS NULL OR c.n_rows IS DISTINCT FROM f.file_rows
"""


def archive_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Units whose current export differs in row count from a fresh cleaning of the records."""
    counts = normalize.unit_row_counts(read_table(spark, base, "gen_records"))
    fresh = counts.select("zone", "year", F.col("n_out").alias("fresh_rows"))
    return archive_ops.archive_reconcile(_files(spark, base), fresh)


ARCHIVE_RECONCILE_SQL = f"""
WITH {ARCHIVE_ROWS_CTE_SQL},
{GENERATION_CTE_SQL},
fresh AS (SELECT zone, year, count(*) AS fresh_rows FROM generation GROUP BY zone, year),
j AS (
  SELECT coalesce(c.zone, f.zone) AS zone, coalesce(c.year, f.year) AS year, c.current_path,
         coalesce(c.file_rows, 0) AS archive_rows, coalesce(f.fresh_rows, 0) AS fresh_rows
  FROM current_file c FULL OUTER JOIN fresh f ON f.zone = c.zone AND f.year = c.year)
SELECT * FROM j WHERE archive_rows <> fresh_rows
"""


def export_csv(spark: SparkSession, base: str) -> DataFrame:
    """Write the zone catalog as CSV into new nested folders and read it back."""
    zones = read_table(spark, base, "bidding_zones")
    target = new_run_dir(spark, "export") + "/nested/folders/bidding_zones"
    store.write_csv(zones, target)
    schema = ", ".join(f"{name} {dtype}" for name, dtype in zones.dtypes)
    return store.read_csv(spark, target, schema)


EXPORT_CSV_SQL = """
SELECT zone, country, area_name, tz_name, first_year, last_year FROM bidding_zones
"""


def _kept_empty_units(records: DataFrame) -> DataFrame:
    counts = normalize.unit_row_counts(records)
    return counts.where(~F.col("rejected") & (F.col("n_out") == 0)).select("zone", "year")


def rewrite_archive(spark: SparkSession, base: str) -> DataFrame:
    """Write the cleaned generation table as one folder per unit and read it back."""
    records = read_table(spark, base, "gen_records")
    rows = normalize.normalize_generation(records)
    path = new_run_dir(spark, "archive") + "/archive"
    empty = _kept_empty_units(records).checkpoint()
    store.write_units(rows, path, empty_units=None if empty.isEmpty() else empty)
    return store.read_units(spark, path)


REWRITE_ARCHIVE_SQL = f"""
WITH {GENERATION_CTE_SQL}
SELECT zone, year, row_index, production_type, plant_name, quantity, unit,
       date_trunc('second', timestamp) AS timestamp
FROM generation
"""


def upsert_archive(spark: SparkSession, base: str) -> DataFrame:
    """Merge fresh generation rows into the archive and read it back.

    The exported archive is restored to a folder first.  Writing the new rows there replaces
    the folders of their units and leaves all others as they are.
    """
    records = read_table(spark, base, "gen_records")
    path = new_run_dir(spark, "upsert") + "/archive"
    store.write_units(archive_ops.current_rows(_files(spark, base)), path)
    store.write_units(normalize.normalize_generation(records), path)
    replaced = (normalize.unit_row_counts(records).where(F.col("n_out") > 0)
                .select("zone", "year", F.lit("new").alias("source")))
    return (store.read_units(spark, path).join(broadcast_measured(replaced), ["zone", "year"], "left")
            .withColumn("source", F.coalesce("source", F.lit("archive"))))


UPSERT_ARCHIVE_SQL = f"""
WITH {ARCHIVE_ROWS_CTE_SQL},
{GENERATION_CTE_SQL},
base AS (SELECT r.* FROM archive_rows r JOIN current_file c ON c.current_path = r.file_path),
new_units AS (SELECT DISTINCT zone, year FROM generation)
SELECT zone, year, row_index, production_type, plant_name, quantity, unit,
       date_trunc('second', timestamp) AS timestamp, 'new' AS source
FROM generation
UNION ALL
SELECT b.zone, b.year, b.row_index, b.production_type, b.plant_name, b.quantity, b.unit,
       b.timestamp, 'archive'
FROM base b ANTI JOIN new_units n ON n.zone = b.zone AND n.year = b.year
"""


def unit_status_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Dashboard row per valid requested unit: current status and last outcome from the
    ledger, fetch attempts, and whether a current export exists with its row count."""
    from gridseries.operators.snapshot import unit_status_snapshot as snapshot

    return snapshot(read_table(spark, base, "unit_requests"), read_table(spark, base, "bidding_zones"),
                    read_table(spark, base, "status_ledger"), read_table(spark, base, "api_responses"),
                    _files(spark, base))


UNIT_STATUS_SNAPSHOT_SQL = f"""
WITH {ARCHIVE_ROWS_CTE_SQL},
cur AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY zone, year ORDER BY entry_seq DESC) AS rk
  FROM status_ledger) WHERE rk = 1),
units AS (
  SELECT zone, year, count(DISTINCT run_id) AS n_runs, min(requested_at) AS first_requested
  FROM unit_requests WHERE zone IN (SELECT zone FROM bidding_zones) GROUP BY zone, year),
fetches AS (
  SELECT zone, year, count(*) AS n_fetches, max(fetched_at) AS last_fetched_at
  FROM api_responses GROUP BY zone, year)
SELECT u.zone, u.year, u.n_runs, u.first_requested,
       CAST(coalesce(c.status, 0) AS INTEGER) AS status, c.outcome AS last_outcome,
       c.run_id AS last_run_id, c.n_rows, c.logged_at AS last_logged_at,
       coalesce(f.n_fetches, 0) AS n_fetches, f.last_fetched_at,
       a.current_path IS NOT NULL AS has_archive, a.file_rows AS archive_rows, a.current_path
FROM units u
LEFT JOIN cur c ON c.zone = u.zone AND c.year = u.year
LEFT JOIN fetches f ON f.zone = u.zone AND f.year = u.year
LEFT JOIN current_file a ON a.zone = u.zone AND a.year = u.year
"""
