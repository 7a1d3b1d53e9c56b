"""Rows that several exports hold in different versions: what an arrival changes, and what counts.

Nothing is updated in place.  Rows are only ever added, each with the time its export
arrived, and readers take the row of the last arrival for each key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ADDED, CHANGED, UNCHANGED = "added", "changed", "unchanged"


def newest_rows(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row that is last by ``order`` for each key; null keys are equal to each other.

    A plain aggregate: each task first reduces its own rows.
    """
    newest = F.max_by(F.struct(*rows.columns), F.struct(*order)).alias("newest")
    return rows.groupBy(*keys).agg(newest).select("newest.*")


def mark_changes(
    arriving: DataFrame, stored: DataFrame | None, keys: Sequence[str], values: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``change`` to arriving rows: added, changed or unchanged against the row before.

    The row before is that of the arrival before it with the same key or, for the first
    arrival, the row of ``stored``, which has at most one per key.  ``values`` are the
    columns compared; null equals null.  Repeated rows of an export come back once.  Only a
    key's own versions have to meet in a task.
    """
    rows = arriving.withColumn("_late", F.lit(1))
    if stored is not None:
        rows = rows.unionByName(stored.select(*arriving.columns).withColumn("_late", F.lit(0)))
    value, place = F.struct(*values), F.struct("_late", *order)
    versions = Window.partitionBy(*keys).orderBy("_late", *order, value)
    before: Column = F.lag(F.struct(value.alias("value"), place.alias("place"))).over(versions)
    marked = rows.withColumn("_before", before).where("_late = 1")
    same = F.col("_before.value").eqNullSafe(value)
    change = F.when(F.col("_before").isNull(), ADDED).when(same, UNCHANGED).otherwise(CHANGED)
    repeated = F.col("_before").isNotNull() & same & F.col("_before.place").eqNullSafe(place)
    return marked.where(~repeated).withColumn("change", change).drop("_before", "_late")
