"""Staging: pick each person's current export and pass its rows through.

Every export of a source repeats the history up to its own date, so the
staged models read only the latest export: per subject (per device for the
pedometer), the export with the latest ``exported_at``, ties to the larger
``export_id``.  Exports loaded twice repeat their rows, which count once.

The latest export is chosen with ``max_by`` over ``export_batches``: a plain
aggregate with map-side partial aggregation, so a subject with very many
exports never lands whole in one task.  The data rows are then semi-joined
to the chosen export ids; Spark broadcasts that side only when its measured
size is under the broadcast threshold and falls back to a shuffle join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PHONE_COLUMNS = (
    "export_id",
    "subject_id",
    "record_type",
    "sourceName",
    "unit",
    "creationDate",
    "startDate",
    "endDate",
    "value",
)
PEDOMETER_COLUMNS = (
    "export_id",
    "subject_id",
    "device_id",
    "_id",
    "date",
    "hour",
    "startSteps",
    "endSteps",
)
SCALE_COLUMNS = (
    "measurement_id",
    "export_id",
    "subject_id",
    "type",
    "datetime",
    "value",
    "comment",
)
CLOUD_SUMMARY_COLUMNS = (
    "subject_id",
    "day_date",
    "move_minutes",
    "distance_meter",
    "heart_point",
    "heart_minutes",
    "step_count",
)

# Phone record types staged by the extract models.
PHONE_RECORD_TYPES = (
    "BodyMass",
    "DistanceWalkingRunning",
    "FlightsClimbed",
    "Height",
    "SleepAnalysis",
    "StepCount",
)


def latest_exports(
    batches: DataFrame,
    source: str,
    per: Sequence[str] = ("subject_id",),
    order_by: str = "exported_at",
) -> DataFrame:
    """One ``export_id`` per group: the newest export of ``source``.

    ``order_by`` is ``exported_at`` for the staged models; arrival-ordered
    jobs pass ``received_at``.  Ties go to the larger ``export_id``.
    """
    return (
        batches.filter(F.col("source") == F.lit(source))
        .groupBy(*per)
        .agg(F.max_by("export_id", F.struct(order_by, "export_id")).alias("export_id"))
        .select("export_id")
    )


def rows_of_exports(rows: DataFrame, exports: DataFrame) -> DataFrame:
    """Rows whose ``export_id`` is in ``exports``."""
    return rows.join(exports, "export_id", "left_semi")


def stage_pedometer(
    hours: DataFrame,
    batches: DataFrame,
    row_filter: Column | None = None,
    order_by: str = "exported_at",
    cluster_by: dict[str, Column] | None = None,
) -> DataFrame:
    """Raw counter rows of each device's latest export, one row per ``_id``.

    ``row_filter`` is applied to the raw rows before de-duplication so a
    filter on stored columns (such as a date range) reaches the Parquet scan.

    ``cluster_by`` names columns (computed from the row) that the next stage
    partitions by, such as (device, month) for a chunked window or (subject,
    day) for daily sums.  Rows are then shuffled once, by those columns, and
    de-duplicated inside that partitioning: copies of a row agree on every
    column, so they meet in the same partition, and the next stage reuses
    the partitioning instead of shuffling again.
    """
    rows = latest_pedometer_rows(hours, batches, row_filter, order_by)
    if not cluster_by:
        return rows.dropDuplicates(["export_id", "_id"])
    rows = rows.withColumns(cluster_by).repartition(*[F.col(c) for c in cluster_by])
    return rows.dropDuplicates([*cluster_by, "export_id", "_id"])


def latest_pedometer_rows(
    hours: DataFrame,
    batches: DataFrame,
    row_filter: Column | None = None,
    order_by: str = "exported_at",
) -> DataFrame:
    """Counter rows of each device's latest export, copies not yet removed."""
    if row_filter is not None:
        hours = hours.filter(row_filter)
    chosen = latest_exports(batches, "paseo", ("device_id",), order_by)
    return rows_of_exports(hours.select(*PEDOMETER_COLUMNS), chosen)


def stage_phone(
    records: DataFrame,
    batches: DataFrame,
    record_type: str | None = None,
    order_by: str = "exported_at",
    cluster_by: dict[str, Column] | None = None,
) -> DataFrame:
    """Distinct phone records of each subject's latest phone export.

    ``cluster_by`` works as in :func:`stage_pedometer`: identical records
    meet in the partition the next stage needs and are removed there.
    """
    if record_type is not None:
        records = records.filter(F.col("record_type") == F.lit(record_type))
    chosen = latest_exports(batches, "healthkit", ("subject_id",), order_by)
    rows = rows_of_exports(records.select(*PHONE_COLUMNS), chosen)
    if not cluster_by:
        return rows.distinct()
    rows = rows.withColumns(cluster_by).repartition(*[F.col(c) for c in cluster_by])
    return rows.dropDuplicates([*cluster_by, *PHONE_COLUMNS])


def stage_scale(
    measurements: DataFrame, batches: DataFrame, order_by: str = "exported_at"
) -> DataFrame:
    """Every measurement type of each subject's latest scale export."""
    chosen = latest_exports(batches, "openscale", ("subject_id",), order_by)
    return (
        rows_of_exports(measurements.select(*SCALE_COLUMNS), chosen)
        .dropDuplicates(["export_id", "measurement_id"])
    )


def stage_cloud_days(
    summaries: DataFrame,
    batches: DataFrame,
    order_by: str = "exported_at",
    cluster_by: dict[str, Column] | None = None,
) -> DataFrame:
    """All columns of the days of each subject's latest cloud export.

    ``cluster_by`` works as in :func:`stage_pedometer`.
    """
    chosen = latest_exports(batches, "gfit", ("subject_id",), order_by)
    rows = rows_of_exports(summaries, chosen)
    if not cluster_by:
        return rows.dropDuplicates(["export_id", "day_date"])
    rows = rows.withColumns(cluster_by).repartition(*[F.col(c) for c in cluster_by])
    return rows.dropDuplicates([*cluster_by, "export_id", "day_date"])


def cloud_daily_summary(staged_days: DataFrame) -> DataFrame:
    """The day and the five activity measures, unchanged."""
    return staged_days.select(*CLOUD_SUMMARY_COLUMNS)
