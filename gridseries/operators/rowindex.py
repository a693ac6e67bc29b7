"""Skew-safe numbering of rows within groups.

``row_number()`` over ``Window.partitionBy(unit)`` sorts a whole unit in one
task; a unit holding a third of all rows would then run on one core.  Instead
rows are numbered within (unit, block) groups, where ``block`` is a column that
is monotone in the sort order (for example ``record_id >> 16``), and each
block's offset is the count of rows in earlier blocks of the same unit.  Only
the small per-block count table is windowed per unit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_within_units(df: DataFrame, unit: Sequence[str], block: Column,
                        order: Sequence[str | Column], name: str = "row_index",
                        unit_flags: dict[str, Column] | None = None) -> DataFrame:
    """Add ``name`` = 0-based position of each row within its unit in ``order``.

    ``block`` must be non-decreasing in ``order`` inside a unit; ``order`` should
    be a total order (end it with a unique column) so that the numbering does
    not depend on how the input is split.

    ``unit_flags`` maps output names to boolean columns; each output column is
    true when the flag is true for at least one row of the unit.  They are
    computed on the same small per-block table, so no extra pass is needed.

    Rows and block offsets meet on one struct key (unit columns and block): a
    struct compares null fields as equal, and the rows are already hash
    partitioned on that key by the numbering window, so when the offsets are too
    large to broadcast only they are shuffled, never the rows a second time.
    The result stays partitioned by unit and block.
    """
    unit = list(unit)
    unit_flags = unit_flags or {}
    flagged = df.withColumn("_blk", block)
    for fname, fcol in unit_flags.items():
        flagged = flagged.withColumn(f"_f_{fname}", fcol)

    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.max(F.col(f"_f_{f}").cast("int")).alias(f"_f_{f}") for f in unit_flags]
    counts = flagged.groupBy(*unit, "_blk").agg(*aggs)

    before = (Window.partitionBy(*unit).orderBy("_blk")
              .rowsBetween(Window.unboundedPreceding, -1))
    whole = Window.partitionBy(*unit)
    offsets = counts.select(
        F.struct(*unit, "_blk").alias("_k"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        *[(F.max(f"_f_{f}").over(whole) == 1).alias(f) for f in unit_flags],
    )

    rest = [c for c in df.columns if c not in unit]
    order = [F.col("_k")[o] if isinstance(o, str) and o in unit else o for o in order]
    local = F.row_number().over(Window.partitionBy("_k").orderBy(*order)) - 1
    rows = (flagged.select(F.struct(*unit, "_blk").alias("_k"), *[F.col(f"`{c}`") for c in rest])
            .withColumn("_local", local))
    joined = rows.alias("_r").join(offsets.alias("_o"), F.col("_r._k") == F.col("_o._k"), "inner")
    out_cols = [F.col("_r._k")[c].alias(c) if c in unit else F.col(f"_r.`{c}`") for c in df.columns]
    return joined.select(
        *out_cols,
        (F.col("_o._off") + F.col("_r._local")).cast("long").alias(name),
        *[F.col(f"_o.{f}") for f in unit_flags],
    )


def id_block(column: str, bits: int = 16) -> Column:
    """Block of a long id: consecutive ids share a block of ``2**bits`` values."""
    return F.shiftright(F.col(column), bits)


def number_by_global_order(df: DataFrame, order: Sequence[str], name: str,
                           start: int | Column = 1, bits: int = 16,
                           block_source: str | None = None) -> DataFrame:
    """Add a dense 1-based rank (plus ``start - 1``) of each row over the whole table.

    ``order`` must be a total order; the first column must be numeric or a
    timestamp so blocks can be cut from it.  Works like ``number_within_units``
    with a single unit, so no task ever sees the whole table.
    """
    source = block_source or order[0]
    src = F.col(source)
    if dict(df.dtypes)[source] in ("timestamp", "timestamp_ntz"):
        src = F.unix_micros(src)
    block = F.shiftright(src.cast("long"), bits)
    withunit = df.withColumn("_all", F.lit(0))
    numbered = number_within_units(withunit, ["_all"], block, order, name="_pos")
    start_col = start if isinstance(start, Column) else F.lit(start)
    return numbered.withColumn(name, (F.col("_pos") + start_col).cast("long")).drop("_pos", "_all")
