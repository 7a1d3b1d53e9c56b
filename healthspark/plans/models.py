"""The staged, clean and output models, composed from the raw tables.

Each function takes an :class:`~healthspark.sources.tables.ExportTables`
(or anything with the same table attributes) and returns a lazy DataFrame,
so a caller can chain, explain or write any model.  ``order_by`` switches
the staging from the newest export (``exported_at``) to the last-arrived
one (``received_at``), which the streaming jobs use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from healthspark.operators import counters, staging, steps, weight


def extract_pedometer(t, order_by: str = "exported_at", cluster_by=None) -> DataFrame:
    """Staged counter rows; ``cluster_by`` pre-partitions them for the next stage."""
    return staging.stage_pedometer(
        t.pedometer_hours, t.export_batches, order_by=order_by, cluster_by=cluster_by
    )


def extract_phone(t, record_type: str, order_by: str = "exported_at", cluster_by=None) -> DataFrame:
    """Distinct phone records of one type from each subject's latest phone export."""
    return staging.stage_phone(
        t.phone_records, t.export_batches, record_type, order_by, cluster_by
    )


def extract_scale(t, order_by: str = "exported_at") -> DataFrame:
    """Every measurement of each subject's latest scale export, one row per id."""
    return staging.stage_scale(t.scale_measurements, t.export_batches, order_by)


def staged_cloud_days(t, order_by: str = "exported_at") -> DataFrame:
    """All columns of the days of each subject's latest cloud export."""
    return staging.stage_cloud_days(t.cloud_daily_summaries, t.export_batches, order_by)


def cloud_daily_summary(t) -> DataFrame:
    """The day and five activity measures of the staged cloud days."""
    return staging.cloud_daily_summary(staged_cloud_days(t))


def cloud_weight_summary(t, order_by: str = "exported_at") -> DataFrame:
    """Cloud days joined to their weighing.

    Only days with a weight id can join, and copies of a day share it, so
    days are filtered and de-duplicated inside the (export, weight id)
    partitioning the join uses; the weights are de-duplicated on the same
    keys, and a sort-merge join needs no further exchange.
    """
    keys = {"export_id": F.col("export_id"), "weight_id": F.col("weight_id")}
    days = staging.stage_cloud_days(
        t.cloud_daily_summaries.filter(F.col("weight_id").isNotNull()),
        t.export_batches,
        order_by,
        cluster_by=keys,
    )
    return weight.cloud_weight_summary(days, t.cloud_weights, t.export_batches, order_by)


def hourly_steps(t) -> DataFrame:
    """The hour and steps of every staged counter row."""
    return counters.hourly_steps(extract_pedometer(t))


def pedometer_daily_steps(t) -> DataFrame:
    """Pedometer daily steps with one shuffle of the counter rows.

    Staging clusters rows by (subject, day) and de-duplicates inside that
    partitioning, so the daily sum needs no further exchange.
    """
    staged = extract_pedometer(t, cluster_by=steps.day_clusters())
    return steps.pedometer_daily_steps_clustered(staged)


def phone_daily_steps(t) -> DataFrame:
    """Phone daily steps; records are de-duplicated inside the (subject,
    day) partitioning the daily sum uses, so they are shuffled once."""
    return steps.phone_daily_steps(
        extract_phone(t, "StepCount", cluster_by=steps.phone_day_clusters())
    )


def cloud_daily_steps(t) -> DataFrame:
    """Cloud days with a positive step count, tagged 'gfit'."""
    return steps.cloud_daily_steps(cloud_daily_summary(t))


def daily_steps(t) -> DataFrame:
    """The output daily steps model: pedometer, phone and cloud branches."""
    return steps.daily_steps(pedometer_daily_steps(t), phone_daily_steps(t), cloud_daily_steps(t))


def phone_weight(t, order_by: str = "exported_at") -> DataFrame:
    """Phone body-mass records as weight rows."""
    return weight.phone_weight(extract_phone(t, "BodyMass", order_by))


def cloud_weight(t, order_by: str = "exported_at") -> DataFrame:
    """Cloud daily average weights at 10:00 UTC as weight rows."""
    return weight.cloud_weight(cloud_weight_summary(t, order_by))


def scale_weight(t, order_by: str = "exported_at") -> DataFrame:
    """Scale readings of type 'weight' as weight rows."""
    return weight.scale_weight(extract_scale(t, order_by))


def weight_history(t, order_by: str = "exported_at") -> DataFrame:
    """The output weight model: phone, cloud and scale branches."""
    return weight.weight_history(
        phone_weight(t, order_by), cloud_weight(t, order_by), scale_weight(t, order_by)
    )


def typed_weight(t) -> DataFrame:
    """The weight history with the UTC instant of each time text."""
    return weight.typed_weight(weight_history(t))


# Reference SQL (DuckDB dialect) for the staged models, over views named
# after the raw tables.  Query SQL elsewhere composes these fragments.
LATEST_EXPORTS_SQL = """
SELECT export_id FROM (
  SELECT export_id, row_number() OVER (
    PARTITION BY {per} ORDER BY exported_at DESC, export_id DESC) AS rn
  FROM export_batches WHERE source = '{source}') WHERE rn = 1
"""

STAGED_PEDOMETER_SQL = f"""
SELECT DISTINCT h.export_id, h.subject_id, h.device_id, h._id, h.date, h.hour,
       h.startSteps, h.endSteps
FROM pedometer_hours h
WHERE h.export_id IN ({LATEST_EXPORTS_SQL.format(per='device_id', source='paseo')})
"""

STAGED_PHONE_SQL = f"""
SELECT DISTINCT export_id, subject_id, record_type, sourceName, unit, creationDate,
       startDate, endDate, value
FROM phone_records
WHERE export_id IN ({LATEST_EXPORTS_SQL.format(per='subject_id', source='healthkit')})
"""

STAGED_SCALE_SQL = f"""
SELECT DISTINCT measurement_id, export_id, subject_id, type, datetime, value, comment
FROM scale_measurements
WHERE export_id IN ({LATEST_EXPORTS_SQL.format(per='subject_id', source='openscale')})
"""

STAGED_CLOUD_DAYS_SQL = f"""
SELECT DISTINCT * FROM cloud_daily_summaries
WHERE export_id IN ({LATEST_EXPORTS_SQL.format(per='subject_id', source='gfit')})
"""

HOUR_TIMESTAMP_SQL = """CASE WHEN coalesce(hour, 0) BETWEEN 0 AND 23 THEN
  try_strptime(printf('%08d', date) || printf('%02d', coalesce(hour, 0)), '%Y%m%d%H') END"""

HOURLY_STEPS_SQL = f"""
SELECT subject_id, device_id, _id AS source_id, {HOUR_TIMESTAMP_SQL} AS start_hour,
       endSteps - startSteps AS steps_in_hour
FROM ({STAGED_PEDOMETER_SQL})
"""

CLOUD_DAILY_SUMMARY_SQL = f"""
SELECT subject_id, day_date, move_minutes, distance_meter, heart_point, heart_minutes,
       step_count FROM ({STAGED_CLOUD_DAYS_SQL})
"""

LENIENT_LONG_SQL = """CASE WHEN {c} IS NULL THEN NULL
  WHEN regexp_extract({c}, '^\\s*([+-]?[0-9]+)', 1) = '' THEN 0
  ELSE TRY_CAST(regexp_extract({c}, '^\\s*([+-]?[0-9]+)', 1) AS BIGINT) END"""

LENIENT_DOUBLE_SQL = """CASE WHEN {c} IS NULL THEN NULL
  WHEN regexp_extract({c}, '^\\s*([+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?)', 1) = ''
  THEN 0.0
  ELSE TRY_CAST(regexp_extract({c},
    '^\\s*([+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?)', 1) AS DOUBLE) END"""

PEDOMETER_DAILY_STEPS_SQL = f"""
SELECT subject_id, CAST(start_hour AS DATE) AS day_date,
       CAST(sum(steps_in_hour) AS BIGINT) AS step_count, 'paseo' AS src
FROM ({HOURLY_STEPS_SQL}) WHERE steps_in_hour > 0
GROUP BY subject_id, CAST(start_hour AS DATE)
"""

PHONE_DAILY_STEPS_SQL = f"""
SELECT subject_id, day_date, CAST(sum(steps) AS BIGINT) AS step_count, 'healthkit' AS src
FROM (SELECT subject_id, TRY_CAST(try_strptime(substr(startDate, 1, 10), '%Y-%m-%d') AS DATE)
             AS day_date, {LENIENT_LONG_SQL.format(c='value')} AS steps
      FROM ({STAGED_PHONE_SQL}) WHERE record_type = 'StepCount')
WHERE steps > 0 GROUP BY subject_id, day_date
"""

CLOUD_DAILY_STEPS_SQL = f"""
SELECT subject_id, TRY_CAST(try_strptime(day_date, '%Y-%m-%d') AS DATE) AS day_date,
       CAST(step_count AS BIGINT) AS step_count, 'gfit' AS src
FROM ({CLOUD_DAILY_SUMMARY_SQL}) WHERE step_count > 0
"""

DAILY_STEPS_SQL = f"""
SELECT * FROM ({PEDOMETER_DAILY_STEPS_SQL})
UNION ALL SELECT * FROM ({PHONE_DAILY_STEPS_SQL})
UNION ALL SELECT * FROM ({CLOUD_DAILY_STEPS_SQL})
"""

CLOUD_WEIGHT_SUMMARY_SQL = f"""
SELECT d.subject_id, d.day_date, d.heart_point, w.average_kilo
FROM ({STAGED_CLOUD_DAYS_SQL}) d
JOIN (SELECT DISTINCT export_id, weight_id, average_kilo FROM cloud_weights) w
  ON d.export_id = w.export_id AND d.weight_id = w.weight_id
"""

PHONE_WEIGHT_SQL = f"""
SELECT subject_id,
       substr(startDate, 1, 19) || substr(startDate, 21, 3) || ':' || substr(startDate, 24, 2)
         AS dt,
       {LENIENT_DOUBLE_SQL.format(c='value')} AS weight_kg, 'healthkit' AS src
FROM ({STAGED_PHONE_SQL}) WHERE record_type = 'BodyMass'
"""

CLOUD_WEIGHT_SQL = f"""
SELECT subject_id, day_date || ' 10:00:00Z' AS dt, average_kilo AS weight_kg, 'gfit' AS src
FROM ({CLOUD_WEIGHT_SUMMARY_SQL})
"""

SCALE_WEIGHT_SQL = f"""
SELECT subject_id, datetime AS dt, value AS weight_kg, 'openscale' AS src
FROM ({STAGED_SCALE_SQL}) WHERE type = 'weight'
"""

WEIGHT_HISTORY_SQL = f"""
SELECT * FROM ({PHONE_WEIGHT_SQL})
UNION ALL SELECT * FROM ({CLOUD_WEIGHT_SQL})
UNION ALL SELECT * FROM ({SCALE_WEIGHT_SQL})
"""
