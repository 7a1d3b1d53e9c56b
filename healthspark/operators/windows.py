"""Ordered "previous row" lookups that stay parallel inside one series.

A ``lag`` over ``Window.partitionBy(series)`` puts a whole series into one
task.  ``previous_values`` cuts each series into ordered chunks (for
example a month of hours, or a block of row ids), takes the lag inside each
chunk, and gives each chunk's first row the last row of the nearest
preceding non-empty chunk through a small per-chunk summary.  Task size is
then bounded by the chunk, not by the series, and the result equals a plain
lag over the whole series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_values(
    df: DataFrame,
    series: Sequence[str],
    order_columns: Sequence[str],
    chunk: Column,
    values: Sequence[str],
    prefix: str = "prev_",
    chunk_name: str = "__chunk",
    summary_source: DataFrame | None = None,
) -> DataFrame:
    """Add ``prefix + v``: the value of ``v`` on the previous row.

    Rows are ordered by ``order_columns`` ascending, nulls first, within
    each ``series``; the order must be total.  ``chunk`` must be non-null
    and non-decreasing in that order (a coarse prefix of it).  The first row
    of a series gets null.

    If ``df`` already has a ``chunk_name`` column and is partitioned by
    ``series`` and that column, the window runs without another shuffle.
    ``summary_source`` may give the same rows before de-duplication (copies
    do not change a chunk's last row); the chunk summary is then a map-side
    partial aggregate of those rows, so only the summary is shuffled.
    """
    series = list(series)
    ck = chunk_name
    order = [F.col(c).asc_nulls_first() for c in order_columns]
    d = df if ck in df.columns else df.withColumn(ck, chunk)
    w = Window.partitionBy(*series, ck).orderBy(*order)
    first = "__first_in_chunk"
    d = d.withColumn(first, F.lag(F.lit(1)).over(w).isNull())
    for v in values:
        d = d.withColumn(f"__in_{v}", F.lag(v).over(w))
    # Last row of each chunk.  Struct ordering puts nulls first, matching the
    # ascending, nulls-first order of the window.
    src = df if summary_source is None else summary_source
    src = src if ck in src.columns else src.withColumn(ck, chunk)
    order_key = F.struct(*[F.col(c) for c in order_columns])
    summary = src.groupBy(*series, ck).agg(
        *[F.max_by(v, order_key).alias(f"__last_{v}") for v in values]
    )
    chunk_order = Window.partitionBy(*series).orderBy(ck)
    summary = summary.select(
        *series,
        ck,
        *[F.lag(f"__last_{v}").over(chunk_order).alias(f"__carry_{v}") for v in values],
    )
    d = d.join(summary, [*series, ck], "left")
    for v in values:
        d = d.withColumn(
            prefix + v,
            F.when(F.col(first), F.col(f"__carry_{v}")).otherwise(F.col(f"__in_{v}")),
        )
    drop = [first, *[f"__in_{v}" for v in values], *[f"__carry_{v}" for v in values]]
    if ck not in df.columns:
        drop.append(ck)
    return d.drop(*drop)


def row_numbers(
    df: DataFrame,
    series: Sequence[str],
    order: Sequence[Column],
    chunk: Column,
    name: str,
) -> DataFrame:
    """Add ``name``: 1-based row number per ``series`` in ``order``.

    Two levels, so no series sits whole in one task: each chunk's offset is
    a running sum of the earlier chunks' row counts (a window over one
    summary row per chunk), and rows are numbered inside their chunk.
    ``chunk`` must be non-null and non-decreasing in ``order``.
    """
    series = list(series)
    ck = "__number_chunk"
    d = df.withColumn(ck, chunk)
    counts = d.groupBy(*series, ck).agg(F.count("*").alias("__n"))
    before = Window.partitionBy(*series).orderBy(ck).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *series, ck, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset")
    )
    inner = Window.partitionBy(*series, ck).orderBy(*order)
    return (
        d.join(offsets, [*series, ck])
        .withColumn(name, (F.col("__offset") + F.row_number().over(inner)).cast("bigint"))
        .drop(ck, "__offset")
    )
