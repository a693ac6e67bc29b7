"""Steps that several text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridseries.operators.joins import broadcast_if_small
from gridseries.session import checkpoint_root

# ASCII white space: what separates words everywhere in this subpackage.
BLANKS = r"[ \t-\r]"


# Texts that go to Python workers at a time; Spark's own limit of 10,000 takes ten times the memory.
TEXTS_PER_BATCH = 1_000


def small_batches(df: DataFrame) -> DataFrame:
    """``df``, after limiting how many rows its session hands to Python workers at a time."""
    conf, name = df.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(name)) <= TEXTS_PER_BATCH:
        conf.set(name, str(TEXTS_PER_BATCH))
    return df


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder.

    Besides sparing a second computation, a saved side lets adaptive execution split
    the skewed partitions of a later sort-merge join.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def text_or_empty(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def without(docs: DataFrame, dropped: DataFrame, id_col: str) -> DataFrame:
    """Rows of ``docs`` whose id is not in ``dropped``; rows with a null id stay.

    The ids are broadcast after counting them; beyond the limit both sides are shuffled.
    """
    return docs.join(broadcast_if_small(dropped.select(id_col)), id_col, "left_anti").select(docs.columns)
