"""Shared pieces of the ready-made jobs."""

from __future__ import annotations

from gridseries.functions.codes import PRODUCTION_TYPES
from gridseries.functions.timestamps import RESOLUTION_MINUTES


def _sql_text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def values_sql(pairs: dict, names: tuple[str, str]) -> str:
    """A dictionary as an inline SQL table ``(VALUES ...) AS t(a, b)``."""
    rows = ", ".join(f"({_sql_text(k)}, {v if isinstance(v, (int, float)) else _sql_text(v)})"
                     for k, v in pairs.items())
    return f"(VALUES {rows}) AS t({names[0]}, {names[1]})"


# The production-type dictionary and the resolution steps as SQL tables, for
# the reference queries that state what a job returns.
CODES_SQL = values_sql(PRODUCTION_TYPES, ("code", "label"))
STEPS_SQL = values_sql(RESOLUTION_MINUTES, ("resolution", "minutes"))

# The generation table in SQL: units whose five fields each appear somewhere,
# records numbered per unit before unmapped codes are dropped.
GENERATION_CTE_SQL = f"""
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY zone, year ORDER BY record_id) - 1 AS row_index
  FROM gen_records),
passing AS (
  SELECT zone, year FROM gen_records GROUP BY zone, year
  HAVING count(psr_type) > 0 AND count(resource_name) > 0 AND count(point_quantity) > 0
     AND count(quantity_measure_unit_name) > 0 AND count(timestamp) > 0),
codes AS (SELECT * FROM {CODES_SQL}),
generation AS (
  SELECT n.record_id, n.zone, n.year, n.row_index, c.label AS production_type,
         n.resource_name AS plant_name, n.point_quantity AS quantity,
         n.quantity_measure_unit_name AS unit, n.timestamp,
         n.period_resolution, n.resource_mrid
  FROM numbered n
  JOIN passing p ON p.zone = n.zone AND p.year = n.year
  JOIN codes c ON c.code = n.psr_type)
"""
