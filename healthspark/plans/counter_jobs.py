"""Pedometer counter jobs: hourly steps, resets, gaps, ranges and TSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from healthspark.operators import counters
from healthspark.plans import models
from healthspark.plans.models import HOUR_TIMESTAMP_SQL, HOURLY_STEPS_SQL, STAGED_PEDOMETER_SQL
from healthspark.sources.outputs import output_folder
from healthspark.sources.tables import ExportTables
from healthspark.sources.tsv import write_subject_tsv

# Day range of the range queries: a half-open [from, to) pair of days.
RANGE_FROM_DAY = "2024-01-08"
RANGE_TO_DAY = "2024-01-15"


def _staged(spark: SparkSession, root: str, cluster_by=None) -> DataFrame:
    return models.extract_pedometer(ExportTables(spark, root), cluster_by=cluster_by)


def _raw(spark: SparkSession, root: str) -> DataFrame:
    t = ExportTables(spark, root)
    return models.staging.latest_pedometer_rows(t.pedometer_hours, t.export_batches)


def hourly_steps(spark: SparkSession, root: str) -> DataFrame:
    """The hour each staged counter row covers and its steps."""
    return counters.hourly_steps(_staged(spark, root))


def counter_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Start-reading change since the previous row in date and hour order."""
    return counters.counter_deltas(
        _staged(spark, root, counters.date_clusters()), _raw(spark, root)
    )


def counter_resets(spark: SparkSession, root: str) -> DataFrame:
    """Lost steps: hours whose start reading fell (counter resets)."""
    return counters.counter_resets(
        _staged(spark, root, counters.date_clusters()), raw=_raw(spark, root)
    )


def counter_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Ghost steps: start readings that differ from the previous end."""
    return counters.counter_gaps(_staged(spark, root, counters.id_clusters()), _raw(spark, root))


def flagged_hours(spark: SparkSession, root: str) -> DataFrame:
    """Raw counter rows of lost-step hours with their difference."""
    return counters.flagged_hours(
        _staged(spark, root, counters.date_clusters()), raw=_raw(spark, root)
    )


def daily_counter_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Resets, gaps and ghost steps per subject and day."""
    return counters.daily_counter_anomalies(
        _staged(spark, root, counters.date_clusters()),
        _staged(spark, root, counters.id_clusters()),
        _raw(spark, root),
    )


def range_hourly_steps(
    spark: SparkSession, root: str, from_day: str, to_day: str
) -> DataFrame:
    """Hourly steps of the staged rows, with the day range pushed to the scan."""
    t = ExportTables(spark, root)
    month = "month" if "month" in t.pedometer_hours.columns else None
    staged = models.staging.stage_pedometer(
        t.pedometer_hours, t.export_batches, counters.packed_day_filter(from_day, to_day, month)
    )
    return counters.hourly_steps(staged)


def steps_in_range(
    spark: SparkSession,
    root: str,
    from_day: str = RANGE_FROM_DAY,
    to_day: str = RANGE_TO_DAY,
) -> DataFrame:
    """Hourly steps of every subject in ``[from_day, to_day)`` as epoch seconds."""
    hourly = range_hourly_steps(spark, root, from_day, to_day)
    return counters.steps_in_range(hourly, from_day, to_day)


def tsv_lines(
    spark: SparkSession,
    root: str,
    from_day: str = RANGE_FROM_DAY,
    to_day: str = RANGE_TO_DAY,
) -> DataFrame:
    """The rows each subject's TSV file holds, with their 1-based line."""
    from healthspark.sources.tsv import number_tsv_lines

    return number_tsv_lines(steps_in_range(spark, root, from_day, to_day))


def export_tsv(
    spark: SparkSession,
    root: str,
    out_dir: str | None = None,
    from_day: str = RANGE_FROM_DAY,
    to_day: str = RANGE_TO_DAY,
) -> DataFrame:
    """Hourly steps in a day range, one TSV file per subject.

    Returns ``subject_id, line, time, steps`` and writes
    ``<out_dir>/subject_id=<n>/part-*.csv``, tab-separated with a ``time``,
    ``steps`` header; without ``out_dir`` that is a fresh folder.  A bad range raises before anything is written.
    """
    lines = tsv_lines(spark, root, from_day, to_day)
    write_subject_tsv(lines, output_folder(spark, "steps-tsv", out_dir))
    return lines



_W1 = f"""
SELECT *, startSteps - lag(startSteps) OVER (
  PARTITION BY device_id ORDER BY date NULLS FIRST, hour NULLS FIRST, _id) AS step_difference
FROM ({STAGED_PEDOMETER_SQL})
"""

COUNTER_DELTAS_SQL = f"SELECT subject_id, device_id, _id, step_difference FROM ({_W1})"

FLAGGED_HOURS_SQL = f"SELECT * FROM ({_W1}) WHERE step_difference < 0"

COUNTER_RESETS_SQL = f"""
SELECT subject_id, device_id, _id AS source_id, {HOUR_TIMESTAMP_SQL} AS start_hour,
       startSteps AS found_steps, endSteps - startSteps AS steps_in_hour, step_difference
FROM ({_W1}) WHERE step_difference < 0
"""

COUNTER_GAPS_SQL = f"""
SELECT subject_id, device_id, _id AS source_id, {HOUR_TIMESTAMP_SQL} AS start_hour,
       startSteps AS found_steps, step_difference
FROM (SELECT *, startSteps - lag(endSteps) OVER (PARTITION BY device_id ORDER BY _id)
        AS step_difference FROM ({STAGED_PEDOMETER_SQL}))
WHERE step_difference IS NOT NULL AND step_difference <> 0
"""

DAILY_COUNTER_ANOMALIES_SQL = f"""
SELECT subject_id, day_date, CAST(sum(is_reset) AS BIGINT) AS resets,
       CAST(count(gap_diff) AS BIGINT) AS gaps,
       CAST(coalesce(sum(CASE WHEN gap_diff > 0 THEN gap_diff END), 0) AS BIGINT) AS ghost_steps
FROM (
  SELECT subject_id, CAST(start_hour AS DATE) AS day_date, 1 AS is_reset,
         CAST(NULL AS BIGINT) AS gap_diff FROM ({COUNTER_RESETS_SQL})
  UNION ALL
  SELECT subject_id, CAST(start_hour AS DATE), 0, step_difference FROM ({COUNTER_GAPS_SQL}))
GROUP BY subject_id, day_date
"""

STEPS_IN_RANGE_SQL = f"""
SELECT subject_id, device_id, source_id, CAST(epoch(start_hour) AS BIGINT) AS time,
       CAST(coalesce(steps_in_hour, 0) AS BIGINT) AS steps
FROM ({HOURLY_STEPS_SQL})
WHERE start_hour >= TIMESTAMP '{RANGE_FROM_DAY} 00:00:00'
  AND start_hour < TIMESTAMP '{RANGE_TO_DAY} 00:00:00'
"""

EXPORT_TSV_SQL = f"""
SELECT subject_id, row_number() OVER (
         PARTITION BY subject_id ORDER BY time, device_id, source_id) AS line, time, steps
FROM ({STEPS_IN_RANGE_SQL})
"""
