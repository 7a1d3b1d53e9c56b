"""Data-quality jobs over the staged and clean models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthspark.functions.expressions import hour_timestamp
from healthspark.operators import counters, quality, staging
from healthspark.plans import models
from healthspark.plans.models import (
    HOURLY_STEPS_SQL,
    LENIENT_DOUBLE_SQL,
    STAGED_CLOUD_DAYS_SQL,
    STAGED_PEDOMETER_SQL,
    STAGED_PHONE_SQL,
    STAGED_SCALE_SQL,
)
from healthspark.sources.outputs import output_folder
from healthspark.sources.tables import ExportTables


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Missing counter readings and hours in the staged pedometer rows."""
    staged = models.extract_pedometer(ExportTables(spark, root))
    return quality.not_null_rows(
        staged, ["startSteps", "endSteps", "hour"], ["subject_id", "device_id", "_id"]
    )


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Scale times held by more than one row per subject."""
    return quality.unique_rows(models.extract_scale(ExportTables(spark, root)), "datetime")


def check_unique_key(spark: SparkSession, root: str) -> DataFrame:
    """Repeated (row id, date) within one export of the raw counter table."""
    hours = ExportTables(spark, root).pedometer_hours
    return (
        hours.groupBy("export_id", "_id", "date")
        .agg(F.count("*").alias("cnt"), F.max("subject_id").alias("subject_id"))
        .filter(F.col("cnt") > 1)
        .select("export_id", "subject_id", "_id", "date", "cnt")
    )


def check_positive(spark: SparkSession, root: str) -> DataFrame:
    """Phone step records whose value is not a positive number."""
    staged = models.extract_phone(ExportTables(spark, root), "StepCount")
    return quality.positive_rows(staged, "value", ["subject_id", "startDate", "endDate", "value"])


def check_non_negative(spark: SparkSession, root: str) -> DataFrame:
    """Hours whose step count is negative."""
    hourly = models.hourly_steps(ExportTables(spark, root))
    return quality.non_negative_rows(
        hourly, "steps_in_hour", ["subject_id", "device_id", "source_id"]
    )


def check_relationship(spark: SparkSession, root: str) -> DataFrame:
    """Cloud days whose weight id has no weight row in the same export."""
    t = ExportTables(spark, root)
    days = models.staged_cloud_days(t)
    weights = staging.rows_of_exports(
        t.cloud_weights, staging.latest_exports(t.export_batches, "gfit")
    ).select("export_id", "weight_id")
    return (
        days.filter(F.col("weight_id").isNotNull())
        .join(weights, ["export_id", "weight_id"], "left_anti")
        .select("subject_id", "day_date", "weight_id")
    )


PHONE_MODELS = {
    "extract_body_mass": "BodyMass",
    "extract_distance": "DistanceWalkingRunning",
    "extract_flights": "FlightsClimbed",
    "extract_step_count": "StepCount",
}


def model_frames(t) -> dict:
    """The staged and clean models the declared checks read.

    The four phone extracts are views of one staged phone frame and the
    hourly steps a view of the staged counter rows, so their row checks
    share one pass each.  Counter gaps come from the stored counter rows, so that
    the raw ones are read once.
    """
    phone = staging.stage_phone(
        t.phone_records.filter(F.col("record_type").isin(*PHONE_MODELS.values())),
        t.export_batches,
    )
    models_: dict = {
        "cloud_daily_summary": models.cloud_daily_summary(t),
        "cloud_weight_summary": models.cloud_weight_summary(t),
        "phone": phone,
        "extract_scale": models.extract_scale(t),
        "extract_pedometer": models.extract_pedometer(t),
        "hourly_steps": quality.View(
            "extract_pedometer",
            columns={
                "source_id": F.col("_id"),
                "start_hour": hour_timestamp("date", "hour"),
                "steps_in_hour": F.col("endSteps") - F.col("startSteps"),
            },
        ),
        "counter_gaps": lambda stored: counters.counter_gaps(stored["extract_pedometer"]),
    }
    for name, record_type in PHONE_MODELS.items():
        models_[name] = quality.View("phone", where=F.col("record_type") == F.lit(record_type))
    return models_


def quality_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Failure counts of all 51 declared checks; the checked models are written to ``out_dir``."""
    frames = model_frames(ExportTables(spark, root))
    return quality.quality_report(frames, quality.declared_checks(), output_folder(spark, "checked-models", out_dir))


CHECK_NOT_NULL_SQL = f"""
WITH s AS ({STAGED_PEDOMETER_SQL})
SELECT subject_id, device_id, _id, 'startSteps' AS column_name FROM s WHERE startSteps IS NULL
UNION ALL SELECT subject_id, device_id, _id, 'endSteps' FROM s WHERE endSteps IS NULL
UNION ALL SELECT subject_id, device_id, _id, 'hour' FROM s WHERE hour IS NULL
"""

CHECK_UNIQUE_SQL = f"""
SELECT subject_id, datetime AS value, CAST(count(*) AS BIGINT) AS n
FROM ({STAGED_SCALE_SQL}) WHERE datetime IS NOT NULL
GROUP BY subject_id, datetime HAVING count(*) > 1
"""

CHECK_UNIQUE_KEY_SQL = """
SELECT export_id, max(subject_id) AS subject_id, _id, date, CAST(count(*) AS BIGINT) AS cnt
FROM pedometer_hours GROUP BY export_id, _id, date HAVING count(*) > 1
"""

CHECK_POSITIVE_SQL = f"""
SELECT * FROM (
  SELECT subject_id, startDate, endDate, value, {LENIENT_DOUBLE_SQL.format(c='value')} AS pos_field
  FROM ({STAGED_PHONE_SQL}) WHERE record_type = 'StepCount') WHERE pos_field <= 0
"""

CHECK_NON_NEGATIVE_SQL = f"""
SELECT subject_id, device_id, source_id, steps_in_hour AS non_neg_field
FROM ({HOURLY_STEPS_SQL}) WHERE steps_in_hour < 0
"""

CHECK_RELATIONSHIP_SQL = f"""
SELECT d.subject_id, d.day_date, d.weight_id FROM ({STAGED_CLOUD_DAYS_SQL}) d
WHERE d.weight_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM cloud_weights w WHERE w.export_id = d.export_id AND w.weight_id = d.weight_id)
"""
