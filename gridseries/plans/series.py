"""Jobs that turn cleaned readings into series and histories for analysts and forecasters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gridseries.operators import documents, forecasting, history, normalize
from gridseries.operators.archive import current_rows
from gridseries.plans.archive import ARCHIVE_ROWS_CTE_SQL
from gridseries.plans.common import CODES_SQL, GENERATION_CTE_SQL, STEPS_SQL
from gridseries.plans.responses import OUTCOMES_CTE_SQL, POINTS_CTE_SQL, RESPONSE_GENERATION_CTE_SQL
from gridseries.session import new_run_dir
from gridseries.sources.archive import parse_archive_files
from gridseries.sources.tables import read_table


def _saved(spark: SparkSession, table: DataFrame, name: str) -> DataFrame:
    path = f"{new_run_dir(spark, name)}/{name}"
    table.write.parquet(path)
    return spark.read.parquet(path)


def hourly_generation_panel(spark: SparkSession, base: str) -> DataFrame:
    """Mean output per plant and hour, written as a table for forecasting benchmarks."""
    points = normalize.kept_records(read_table(spark, base, "gen_records"),
                                    extra=("record_id", "resource_mrid", "period_resolution"))
    points = points.withColumnsRenamed({"resource_mrid": "mrid", "period_resolution": "resolution"})
    return _saved(spark, forecasting.hourly_panel(points), "hourly_panel")


PANEL_CTE_SQL = f"""
{GENERATION_CTE_SQL},
pts AS (
  SELECT g.zone, g.resource_mrid AS mrid, g.production_type, g.quantity,
         epoch_us(g.timestamp) AS a, epoch_us(g.timestamp) + CAST(s.minutes AS BIGINT) * 60000000 AS b
  FROM generation g JOIN (SELECT * FROM {STEPS_SQL}) s ON s.resolution = g.period_resolution
  WHERE g.timestamp IS NOT NULL AND g.quantity IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY g.zone, g.resource_mrid, g.timestamp, g.period_resolution
                             ORDER BY g.record_id DESC) = 1),
hrs AS (SELECT *, unnest(range(a // 3600000000, (b - 1) // 3600000000 + 1)) AS h FROM pts),
cov AS (SELECT *, (least(b, (h + 1) * 3600000000) - greatest(a, h * 3600000000)) / 6e7 AS m FROM hrs),
panel AS (
  SELECT zone, mrid, production_type, make_timestamp(h * 3600000000) AS hour,
         sum(quantity * m) / sum(m) AS mean_mw, sum(m) AS minutes
  FROM cov GROUP BY zone, mrid, production_type, h)
"""

HOURLY_GENERATION_PANEL_SQL = f"WITH {PANEL_CTE_SQL} SELECT * FROM panel"


def baseline_forecast_scores(spark: SparkSession, base: str) -> DataFrame:
    """Errors of repeating yesterday's or last week's hour: what a forecasting model must beat."""
    return forecasting.persistence_scores(hourly_generation_panel(spark, base))


BASELINE_FORECAST_SCORES_SQL = f"""
WITH {PANEL_CTE_SQL},
f AS (SELECT * FROM panel WHERE minutes >= 60),
j AS (
  SELECT n.zone, n.production_type, l.lag_hours, n.mean_mw, o.mean_mw - n.mean_mw AS err
  FROM f n CROSS JOIN (VALUES (24), (168)) l(lag_hours)
  JOIN f o ON o.zone = n.zone AND o.mrid = n.mrid AND o.production_type = n.production_type
          AND o.hour = n.hour - l.lag_hours * INTERVAL 1 HOUR)
SELECT zone, production_type, lag_hours, count(*) AS n_hours, avg(abs(err)) AS mae,
       sqrt(avg(err * err)) AS rmse, avg(mean_mw) AS mean_actual
FROM j GROUP BY zone, production_type, lag_hours
"""


def day_ahead_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Every plant's hourly output since 2024, forecast from what was known a day before."""
    since = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    return forecasting.day_ahead_forecast(hourly_generation_panel(spark, base), since)


def generation_history(spark: SparkSession, base: str) -> DataFrame:
    """All versions of each plant reading across fetches, written as a table."""
    return _saved(spark, history.reading_versions(read_table(spark, base, "api_responses")), "history")


GENERATION_HISTORY_SQL = f"""
WITH {OUTCOMES_CTE_SQL},
{RESPONSE_GENERATION_CTE_SQL},
snap AS (
  SELECT response_id, fetched_at, row_number() OVER w AS n, lead(fetched_at) OVER w AS next_at
  FROM outcomes WHERE outcome = 'WRITTEN'
  WINDOW w AS (PARTITION BY zone, year ORDER BY fetched_at, response_id)),
r AS (
  SELECT n.zone, n.year, n.mrid, n.timestamp, n.response_id, n.quantity, s.n, s.fetched_at, s.next_at
  FROM numbered n JOIN snap s USING (response_id) JOIN response_generation g
    ON g.response_id = n.response_id AND g.row_index = n.row_index
  WHERE n.mrid IS NOT NULL AND n.timestamp IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY n.response_id, n.mrid, n.timestamp ORDER BY n.row_index DESC) = 1),
k AS (
  SELECT *, row_number() OVER (PARTITION BY zone, year, mrid, timestamp, quantity ORDER BY n) - n AS run FROM r)
SELECT zone, year, mrid, timestamp, arg_min(response_id, n) AS response_id, quantity,
       min(fetched_at) AS valid_from, CASE WHEN bool_or(next_at IS NULL) THEN NULL ELSE max(next_at) END AS valid_to
FROM k GROUP BY zone, year, mrid, timestamp, quantity, run
"""


def link_archived_plants(spark: SparkSession, base: str) -> DataFrame:
    """Codes of the plants that old exports name only by text."""
    archived = parse_archive_files(read_table(spark, base, "archive_files"))
    return history.link_plant_names(archived, read_table(spark, base, "gen_records"))


LINK_ARCHIVED_PLANTS_SQL = rf"""
WITH {ARCHIVE_ROWS_CTE_SQL},
a AS (
  SELECT zone, plant_name, count(*) AS n_rows, lower(trim(regexp_replace(plant_name, '\s+', ' ', 'g'))) AS norm
  FROM archive_rows WHERE plant_name IS NOT NULL GROUP BY zone, plant_name),
k AS (
  SELECT zone, lower(trim(regexp_replace(resource_name, '\s+', ' ', 'g'))) AS norm,
         list_sort(list(DISTINCT resource_mrid)) AS mrids
  FROM gen_records WHERE resource_name IS NOT NULL GROUP BY 1, 2)
SELECT a.zone, a.plant_name, a.n_rows, coalesce(k.mrids, []) AS mrids,
       CASE coalesce(len(k.mrids), 0) WHEN 0 THEN 'none' WHEN 1 THEN 'one' ELSE 'several' END AS match
FROM a LEFT JOIN k ON k.zone = a.zone AND k.norm = a.norm
"""


def unified_plant_history(spark: SparkSession, base: str) -> DataFrame:
    """One value per plant and time from responses, parsed records and old exports, written as a table."""
    records = read_table(spark, base, "gen_records")
    sources = {
        "responses": documents.normalize_response_bodies(read_table(spark, base, "api_responses"), extra=("mrid",)),
        "records": normalize.normalize_generation(records, extra=("resource_mrid",))
        .withColumnRenamed("resource_mrid", "mrid"),
        "exports": history.name_archived_plants(current_rows(read_table(spark, base, "archive_files")), records)}
    return _saved(spark, history.merge_histories(sources), "plant_history")


UNIFIED_PLANT_HISTORY_SQL = rf"""
WITH {ARCHIVE_ROWS_CTE_SQL},
{POINTS_CTE_SQL},
{RESPONSE_GENERATION_CTE_SQL},
newest AS (
  SELECT response_id FROM api_responses WHERE fetch_state = 'OK'
  QUALIFY row_number() OVER (PARTITION BY zone, year ORDER BY fetched_at DESC, response_id DESC) = 1),
record_check AS (
  SELECT zone, year FROM gen_records GROUP BY zone, year
  HAVING count(psr_type) > 0 AND count(resource_name) > 0 AND count(point_quantity) > 0
     AND count(quantity_measure_unit_name) > 0 AND count(timestamp) > 0),
plants AS (
  SELECT zone, lower(trim(regexp_replace(resource_name, '\s+', ' ', 'g'))) AS norm, min(resource_mrid) AS mrid
  FROM gen_records WHERE resource_name IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT resource_mrid) = 1),
src AS (
  SELECT 1 AS rank, 'responses' AS source, g.zone, n.mrid, g.timestamp, g.year, g.row_index,
         g.production_type, g.quantity, g.unit
  FROM response_generation g JOIN newest USING (response_id)
  JOIN numbered n ON n.response_id = g.response_id AND n.row_index = g.row_index
  UNION ALL
  SELECT 2, 'records', r.zone, r.resource_mrid, r.timestamp::TIMESTAMP, r.year, r.record_id, c.label, r.point_quantity,
         r.quantity_measure_unit_name
  FROM gen_records r JOIN record_check USING (zone, year) JOIN (SELECT * FROM {CODES_SQL}) c ON c.code = r.psr_type
  UNION ALL
  SELECT 3, 'exports', a.zone, p.mrid, a.timestamp, a.year, a.row_index, a.production_type, a.quantity, a.unit
  FROM archive_rows a JOIN current_file f ON f.current_path = a.file_path
  JOIN plants p ON p.zone = a.zone AND p.norm = lower(trim(regexp_replace(a.plant_name, '\s+', ' ', 'g')))),
best AS (
  SELECT * FROM src WHERE mrid IS NOT NULL AND timestamp IS NOT NULL AND quantity IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY zone, mrid, timestamp, rank ORDER BY year DESC, row_index DESC) = 1)
SELECT zone, mrid, timestamp, arg_min(production_type, rank) AS production_type, arg_min(quantity, rank) AS quantity,
       arg_min(unit, rank) AS unit, arg_min(source, rank) AS source, list(source ORDER BY rank) AS sources,
       count(DISTINCT quantity) > 1 AS conflict
FROM best GROUP BY zone, mrid, timestamp
"""
