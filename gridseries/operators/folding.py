"""Folding ordered rows: a group's rows pass by one at a time, and only a small state is kept.

For rules where each row depends on what the rows before it led to, which window functions
cannot express.  A group is sorted by Spark, which spills, and is never held as a whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Results are handed on when they hold so many rows or characters.
FLUSH_ROWS, FLUSH_CHARS = 5_000, 4_000_000

Fold = Callable[[Iterator[tuple]], Iterable[tuple]]


def _batches(rows: Iterable[tuple], schema: T.StructType) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of limited size."""
    arrow, waiting, chars = to_arrow_schema(schema), [], 0
    for row in chain(rows, [None]):
        if row is not None:
            waiting.append(row)
            chars += sum(len(value) for value in row if isinstance(value, str))
        if waiting and (row is None or len(waiting) >= FLUSH_ROWS or chars >= FLUSH_CHARS):
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, field.type) for values, field in zip(zip(*waiting), arrow)], schema=arrow)
            waiting, chars = [], 0


def fold_ordered(rows: DataFrame, keys: list[str], fold: Fold, columns: str) -> DataFrame:
    """``keys`` and ``columns`` (a schema) of every row that ``fold`` makes of a group's rows.

    ``keys`` are the first columns of ``rows``, and a group's rows already lie together, in order, in one
    partition.  ``fold`` gets an iterator over the other columns and need not read all of it.
    """
    n = len(keys)
    schema = T.StructType([*rows.schema.fields[:n], *T.StructType.fromDDL(columns).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = chain.from_iterable(zip(*[c.to_pylist() for c in batch.columns]) for batch in batches)
        groups = groupby(values, key=lambda row: row[:n])
        return _batches((key + made for key, group in groups for made in fold(row[n:] for row in group)), schema)

    return rows.mapInArrow(run, schema)


def fold_groups(rows: DataFrame, keys: list[str], order: list[str], fold: Fold, columns: str) -> DataFrame:
    """``fold_ordered`` after bringing each group together and sorting it by ``order``; null keys are equal."""
    rest = [c for c in rows.columns if c not in keys]
    placed = rows.select(*keys, *rest).repartition(*keys).sortWithinPartitions(*keys, *order)
    return fold_ordered(placed, keys, fold, columns)
