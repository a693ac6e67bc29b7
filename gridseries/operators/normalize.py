"""Turning flat generation records into the typed, decoded generation table.

The cleaning follows one rule set for every unit at once:

1. keep five fields under short names (``project_records``);
2. reject a whole unit when one of them is null in all its records
   (``check_required_columns``);
3. number each unit's records from 0 in source order (``add_row_index``) --
   *before* anything is dropped, so dropped rows leave gaps;
4. decode the production-type code and drop rows whose code has no label
   (``decode_production_type``, ``drop_unmapped``).

Nothing else is filtered: null plants or quantities, negative or huge values,
repeated records and timestamps outside the requested year all stay, and the
year is always the requested one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridseries.functions.codes import decode_production_type as decode_expr
from gridseries.functions.codes import is_mapped_code
from gridseries.operators.joins import broadcast_if_small, broadcast_measured
from gridseries.operators.rowindex import id_block, number_within_units

UNIT = ["zone", "year"]

# Source column of a flat record -> short output name, in output order.
RECORD_COLUMNS = {
    "psr_type": "production_type",
    "resource_name": "plant_name",
    "point_quantity": "quantity",
    "quantity_measure_unit_name": "unit",
    "timestamp": "timestamp",
}

GENERATION_COLUMNS = ["zone", "year", "row_index", "production_type", "plant_name",
                      "quantity", "unit", "timestamp"]

GENERATION_SCHEMA = ("zone string, year int, row_index bigint, production_type string, "
                     "plant_name string, quantity double, unit string, timestamp timestamp")


def union_records(*frames: DataFrame) -> DataFrame:
    """One table from record sets with differing columns, matched by name; a column
    missing from a set is null in its rows.  Order and repeats are kept."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def project_records(records: DataFrame, columns: dict[str, str] | None = None,
                    carry: tuple[str, ...] = ("record_id", "zone", "year")) -> DataFrame:
    """Keep the five relevant fields under their short names, carrying unit and order."""
    columns = RECORD_COLUMNS if columns is None else columns
    return records.select(*[F.col(c) for c in carry],
                          *[F.col(f"`{src}`").alias(dst) for src, dst in columns.items()])


def required_flags(short_names: list[str] | None = None) -> dict[str, Column]:
    """Per-row flags 'field is present' for the required short-named fields."""
    names = list(RECORD_COLUMNS.values()) if short_names is None else short_names
    return {f"has_{n}": F.col(n).isNotNull() for n in names}


def check_required_columns(projected: DataFrame, unit: list[str] | None = None) -> DataFrame:
    """Per unit: record count, whether every required field is non-null somewhere,
    and the names of the fields that are null throughout (in field order)."""
    unit = UNIT if unit is None else unit
    names = list(RECORD_COLUMNS.values())
    agg = projected.groupBy(*unit).agg(
        F.count(F.lit(1)).alias("n_records"),
        *[F.bool_or(F.col(n).isNotNull()).alias(f"has_{n}") for n in names],
    )
    passes = reduce(lambda a, b: a & b, [F.col(f"has_{n}") for n in names])
    missing = F.array_compact(F.array(*[F.when(~F.col(f"has_{n}"), F.lit(n)) for n in names]))
    return agg.select(*unit, "n_records", passes.alias("passes"), missing.alias("missing"))


def add_row_index(records: DataFrame, unit: list[str] | None = None, order: str = "record_id",
                  bits: int = 16, unit_flags: dict[str, Column] | None = None) -> DataFrame:
    """Number each unit's records 0, 1, 2, ... by ``order`` (a unique long id).

    Skew-safe: a unit is numbered in blocks of ``2**bits`` consecutive ids.
    """
    unit = UNIT if unit is None else unit
    return number_within_units(records, unit, id_block(order, bits), [order],
                               unit_flags=unit_flags)


def decode_production_type(projected: DataFrame, column: str = "production_type",
                           codes: dict[str, str] | None = None) -> DataFrame:
    """Replace a production-type code by its label; unknown codes and null give null."""
    return projected.withColumn(column, decode_expr(column, codes))


def drop_unmapped(decoded: DataFrame, column: str = "production_type") -> DataFrame:
    """Drop rows whose decoded production type is null; all other nulls stay."""
    return decoded.where(F.col(column).isNotNull())


def normalize_generation(records: DataFrame, columns: dict[str, str] | None = None,
                         codes: dict[str, str] | None = None, order: str = "record_id",
                         keep_order_column: bool = False, extra: tuple[str, ...] = (),
                         unit: tuple[str, ...] = ("zone", "year")) -> DataFrame:
    """The generation table for every unit at once.

    ``records`` has the ``unit`` columns, a unique ``order`` id and the source
    fields named in ``columns``, whose codes ``codes`` decodes; another platform's feed
    needs only these arguments.  Output columns follow ``GENERATION_COLUMNS`` (with the given
    unit), followed by any ``extra`` source columns carried through unchanged (for
    example the resolution or plant code needed by energy figures).
    """
    columns = RECORD_COLUMNS if columns is None else columns
    projected = project_records(records, columns, carry=(order, *unit, *extra))
    flags = required_flags(list(columns.values()))
    numbered = add_row_index(projected, list(unit), order=order, unit_flags=flags)
    passes = reduce(lambda a, b: a & b, [F.col(f) for f in flags])
    kept = drop_unmapped(decode_production_type(numbered.where(passes), codes=codes))
    return kept.select(*([order] if keep_order_column else []), *unit, "row_index", *columns.values(), *extra)


def label_at(code_table: DataFrame) -> DataFrame:
    """The code table with one row per ``code``: its ``periods``, latest first."""
    period = F.struct("valid_from", "valid_to", "label")
    return code_table.where("code is not null and label is not null").groupBy("code").agg(
        F.sort_array(F.collect_set(period), asc=False).alias("periods"))


def normalize_with_dated_codes(records: DataFrame, code_table: DataFrame,
                               columns: dict[str, str] | None = None) -> DataFrame:
    """``normalize_generation`` with a table of codes whose meanings change over time.

    ``code_table`` has ``code``, ``label``, ``valid_from`` (included) and ``valid_to`` (not included); a null date
    is open.  A record gets the label valid at its timestamp or, without one, at the start of its
    year (UTC); where several are, the one valid since the latest date.  Without any it is dropped.
    """
    columns = RECORD_COLUMNS if columns is None else columns
    flags = required_flags(list(columns.values()))
    numbered = add_row_index(project_records(records, columns), unit_flags=flags)
    passing = numbered.where(reduce(lambda a, b: a & b, [F.col(f) for f in flags]))
    year_start = F.timestamp_seconds(F.unix_date(F.make_date("year", F.lit(1), F.lit(1))).cast("long") * 86400)
    at = F.coalesce("timestamp", year_start)
    valid = F.filter("periods", lambda p: F.coalesce(p["valid_from"] <= F.col("_at"), F.lit(True))
                     & F.coalesce(p["valid_to"] > F.col("_at"), F.lit(True)))
    known = broadcast_if_small(label_at(code_table).withColumnRenamed("code", "production_type"))
    decoded = passing.withColumn("_at", at).join(known, "production_type").withColumn("production_type", F.get(valid, F.lit(0))["label"])
    return drop_unmapped(decoded).select(*GENERATION_COLUMNS)


def passing_units(projected: DataFrame, unit: list[str] | None = None) -> DataFrame:
    """The units whose every required field is non-null in at least one record."""
    unit = UNIT if unit is None else unit
    return check_required_columns(projected, unit).where("passes").select(*unit)


def kept_records(records: DataFrame, columns: dict[str, str] | None = None,
                 codes: dict[str, str] | None = None,
                 extra: tuple[str, ...] = ()) -> DataFrame:
    """The rows ``normalize_generation`` keeps, without their row numbers.

    For figures that do not need ``row_index`` (energy, peaks): the unit check
    is one map-side aggregate to a table of one row per unit, which is saved and
    broadcast after measuring it, so the records are filtered where they are read
    and never shuffled or sorted for numbering.
    """
    projected = project_records(records, columns, carry=("zone", "year", *extra))
    units = broadcast_measured(passing_units(projected))
    kept = drop_unmapped(decode_production_type(projected, codes=codes))
    cols = [c for c in GENERATION_COLUMNS if c != "row_index"] + list(extra)
    return kept.join(units, UNIT, "left_semi").select(*cols)


def unit_row_counts(records: DataFrame, codes: dict[str, str] | None = None) -> DataFrame:
    """Per unit: records read, whether the unit was rejected, rows kept and dropped.

    One aggregation pass: a kept row is a record with a mapped code in a unit
    that passes the required-field check, so no numbering is needed.
    """
    projected = project_records(records)
    names = list(RECORD_COLUMNS.values())
    agg = projected.groupBy(*UNIT).agg(
        F.count(F.lit(1)).alias("n_in"),
        F.count_if(is_mapped_code("production_type", codes)).alias("n_mapped"),
        *[F.bool_or(F.col(n).isNotNull()).alias(f"has_{n}") for n in names],
    )
    passes = reduce(lambda a, b: a & b, [F.col(f"has_{n}") for n in names])
    n_out = F.when(passes, F.col("n_mapped")).otherwise(F.lit(0)).cast("long")
    return agg.select("zone", "year", "n_in", (~passes).alias("rejected"), n_out.alias("n_out"),
                      (F.col("n_in") - n_out).alias("n_dropped"))
