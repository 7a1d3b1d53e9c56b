"""Cumulative step-counter cleaning for the pedometer.

The pedometer stores, per hour, the counter reading at the start and at the
end of the hour.  From staged counter rows these operators derive the steps
of each hour, the change of the start reading since the previous hour
(negative values are counter resets, "lost steps"), and the mismatch
between an hour's start and the previous row's end ("ghost steps").

All windows run per ``device_id`` through :func:`previous_values`, which
splits a device's rows into month chunks (date order) or id blocks (row-id
order), so no device's whole history has to sit in one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from healthspark.functions.expressions import epoch_seconds_wall_clock, hour_timestamp
from healthspark.operators.windows import previous_values

# Row ids per chunk for row-id ordered windows.
ID_BLOCK = 4096
# Chunk columns a staging step may already have clustered the rows by.
MONTH = "__month"
BLOCK = "__block"


def month_chunk() -> Column:
    """Chunk of the date-ordered window: the packed month, -1 for no date."""
    return F.coalesce(F.expr("date div 100"), F.lit(-1))


def id_block() -> Column:
    """Chunk of the row-id ordered window: a block of row ids."""
    return F.expr(f"_id div {ID_BLOCK}")


def date_clusters() -> dict[str, Column]:
    """Clustering that lets staging feed the date-ordered window directly."""
    return {"device_id": F.col("device_id"), MONTH: month_chunk()}


def id_clusters() -> dict[str, Column]:
    """Clustering that lets staging feed the row-id ordered window directly."""
    return {"device_id": F.col("device_id"), BLOCK: id_block()}


def _public(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("__")])


def hourly_steps(staged: DataFrame) -> DataFrame:
    """The hour each counter row covers and the steps counted in it.

    ``steps_in_hour = endSteps - startSteps``; zero and negative results
    stay, and a null reading gives null.
    """
    return staged.select(
        "subject_id",
        "device_id",
        F.col("_id").alias("source_id"),
        hour_timestamp("date", "hour").alias("start_hour"),
        (F.col("endSteps") - F.col("startSteps")).alias("steps_in_hour"),
    )


def with_start_deltas(
    staged: DataFrame,
    series: tuple[str, ...] = ("device_id",),
    raw: DataFrame | None = None,
) -> DataFrame:
    """Staged rows plus ``step_difference``: start reading minus the previous
    row's start reading, in date, hour, row-id order per series (a device,
    or one export when each export is cleaned on its own).

    ``raw`` may give the staged rows before de-duplication; it feeds the
    per-chunk summary so only partial aggregates are shuffled for it."""
    d = previous_values(
        staged, list(series), ["date", "hour", "_id"], month_chunk(), ["startSteps"],
        chunk_name=MONTH, summary_source=raw,
    )
    return d.withColumn(
        "step_difference", F.col("startSteps") - F.col("prev_startSteps")
    ).drop("prev_startSteps")


def counter_deltas(staged: DataFrame, raw: DataFrame | None = None) -> DataFrame:
    """Change of the start reading since the previous row, per device."""
    return with_start_deltas(staged, raw=raw).select(
        "subject_id", "device_id", "_id", "step_difference"
    )


def flagged_hours(
    staged: DataFrame, series: tuple[str, ...] = ("device_id",), raw: DataFrame | None = None
) -> DataFrame:
    """Raw counter rows whose start reading fell, with their difference."""
    return _public(
        with_start_deltas(staged, series, raw).filter(F.col("step_difference") < 0)
    )


def counter_resets(
    staged: DataFrame, series: tuple[str, ...] = ("device_id",), raw: DataFrame | None = None
) -> DataFrame:
    """Lost steps: hours whose start reading fell below the previous one."""
    return flagged_hours(staged, series, raw).select(
        "subject_id",
        "device_id",
        F.col("_id").alias("source_id"),
        hour_timestamp("date", "hour").alias("start_hour"),
        F.col("startSteps").alias("found_steps"),
        (F.col("endSteps") - F.col("startSteps")).alias("steps_in_hour"),
        "step_difference",
    )


def counter_gaps(staged: DataFrame, raw: DataFrame | None = None) -> DataFrame:
    """Ghost steps: rows whose start differs from the previous row's end.

    Rows are in row-id order per device; zero and null differences drop.
    """
    d = previous_values(
        staged, ["device_id"], ["_id"], id_block(), ["endSteps"],
        chunk_name=BLOCK, summary_source=raw,
    )
    return (
        d.withColumn("step_difference", F.col("startSteps") - F.col("prev_endSteps"))
        .filter(F.col("step_difference").isNotNull() & (F.col("step_difference") != 0))
        .select(
            "subject_id",
            "device_id",
            F.col("_id").alias("source_id"),
            hour_timestamp("date", "hour").alias("start_hour"),
            F.col("startSteps").alias("found_steps"),
            "step_difference",
        )
    )


def daily_counter_anomalies(
    staged: DataFrame, staged_by_id: DataFrame | None = None, raw: DataFrame | None = None
) -> DataFrame:
    """Per subject and day: resets, gaps and positive ghost steps.

    ``staged_by_id`` may give the same rows clustered for the row-id window
    and ``raw`` the rows before de-duplication (see ``with_start_deltas``).
    """
    resets = counter_resets(staged, raw=raw).select(
        "subject_id",
        F.to_date("start_hour").alias("day_date"),
        F.lit(1).alias("is_reset"),
        F.lit(None).cast("bigint").alias("gap_diff"),
    )
    gaps = counter_gaps(staged if staged_by_id is None else staged_by_id, raw).select(
        "subject_id",
        F.to_date("start_hour").alias("day_date"),
        F.lit(0).alias("is_reset"),
        F.col("step_difference").alias("gap_diff"),
    )
    return (
        resets.unionByName(gaps)
        .groupBy("subject_id", "day_date")
        .agg(
            F.sum("is_reset").cast("bigint").alias("resets"),
            F.count("gap_diff").alias("gaps"),
            F.coalesce(
                F.sum(F.when(F.col("gap_diff") > 0, F.col("gap_diff"))), F.lit(0)
            ).cast("bigint").alias("ghost_steps"),
        )
    )


def parse_day_range(from_day: str, to_day: str) -> tuple[_dt.date, _dt.date]:
    """Validate a half-open day range given as ``yyyy-MM-dd`` texts."""
    try:
        lo = _dt.date.fromisoformat(from_day)
        hi = _dt.date.fromisoformat(to_day)
    except (TypeError, ValueError) as exc:
        raise ValueError(f"unreadable day range {from_day!r}:{to_day!r}") from exc
    if not lo < hi:
        raise ValueError(f"day range {from_day}:{to_day} is empty")
    return lo, hi


def packed_day_filter(from_day: str, to_day: str, month_column: str | None = None) -> Column:
    """Filter on the stored packed ``date`` implied by a day range.

    Any row whose hour lies in the range has a packed date in
    ``[from, to)``, so this filter can be pushed into the Parquet scan
    before staging without changing the result.  When the table is
    partitioned by packed month, ``month_column`` adds the month range so
    whole partitions are pruned.
    """
    lo, hi = parse_day_range(from_day, to_day)
    lo_p = lo.year * 10000 + lo.month * 100 + lo.day
    hi_p = hi.year * 10000 + hi.month * 100 + hi.day
    cond = (F.col("date") >= lo_p) & (F.col("date") < hi_p)
    if month_column is not None:
        cond = cond & F.col(month_column).between(lo_p // 100, hi_p // 100)
    return cond


def steps_in_range(hourly: DataFrame, from_day: str, to_day: str) -> DataFrame:
    """Hourly steps with ``start_hour`` in ``[from_day, to_day)``.

    ``time`` is the wall clock read as UTC in epoch seconds; null steps are
    given as 0.
    """
    lo, hi = parse_day_range(from_day, to_day)
    lo_ts = F.lit(f"{lo.isoformat()} 00:00:00").cast("timestamp_ntz")
    hi_ts = F.lit(f"{hi.isoformat()} 00:00:00").cast("timestamp_ntz")
    return hourly.filter((F.col("start_hour") >= lo_ts) & (F.col("start_hour") < hi_ts)).select(
        "subject_id",
        "device_id",
        "source_id",
        epoch_seconds_wall_clock("start_hour").alias("time"),
        F.coalesce(F.col("steps_in_hour"), F.lit(0)).cast("bigint").alias("steps"),
    )
