"""Output models (daily steps, weight history) and the views built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthspark.operators import history, profile, steps, weight
from healthspark.operators.windows import row_numbers
from healthspark.plans import models
from healthspark.plans.models import DAILY_STEPS_SQL, WEIGHT_HISTORY_SQL
from healthspark.sources.outputs import output_folder, publish
from healthspark.sources.tables import ExportTables

# Source selected by the single-source daily series view.
DEFAULT_STEPS_SOURCE = "healthkit"


def daily_steps_build(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Daily steps per subject, day and source from pedometer, phone and cloud.

    The model is published as the newest build at ``out_path`` (by default a fresh
    folder) and read back from there.
    """
    df = models.daily_steps(ExportTables(spark, root))
    return spark.read.parquet(publish(df, output_folder(spark, "daily-steps", out_path)))


def weight_history_build(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Weight history per subject from phone, cloud and scale exports, published likewise."""
    df = models.weight_history(ExportTables(spark, root))
    return spark.read.parquet(publish(df, output_folder(spark, "weight-history", out_path)))


def pedometer_daily_steps(spark: SparkSession, root: str) -> DataFrame:
    """Positive hourly pedometer steps per subject and local day."""
    return models.pedometer_daily_steps(ExportTables(spark, root))


def phone_daily_steps(spark: SparkSession, root: str) -> DataFrame:
    """Phone step records truncated and summed per local start day."""
    return models.phone_daily_steps(ExportTables(spark, root))


def cloud_daily_steps(spark: SparkSession, root: str) -> DataFrame:
    """Cloud days with steps, tagged with their source."""
    return models.cloud_daily_steps(ExportTables(spark, root))


def steps_for_source(spark: SparkSession, root: str, src: str = DEFAULT_STEPS_SOURCE) -> DataFrame:
    """One source's daily step series."""
    return steps.steps_for_source(models.daily_steps(ExportTables(spark, root)), src)


def series_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Date-ordered daily series per subject and source."""
    return steps.series_by_source(models.daily_steps(ExportTables(spark, root)))


def source_agreement_daily(spark: SparkSession, root: str) -> DataFrame:
    """Days covered by two or more sources, counts side by side."""
    return steps.source_agreement_daily(models.daily_steps(ExportTables(spark, root)))


def subject_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Span of days with steps and the days missing inside it."""
    return steps.subject_coverage(models.daily_steps(ExportTables(spark, root)))


def step_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate population quantiles of daily steps per source."""
    return steps.step_quantiles_approx(models.daily_steps(ExportTables(spark, root)))


def active_subjects_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct subjects with steps per day and source."""
    return steps.active_subjects_approx(models.daily_steps(ExportTables(spark, root)))


def ordered_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Daily steps in presentation order with each row's position per subject."""
    return steps.ordered_daily_steps(models.daily_steps(ExportTables(spark, root)))


def preview(spark: SparkSession, root: str) -> DataFrame:
    """First five rows of each subject's ordered daily steps."""
    return steps.preview(ordered_outputs(spark, root), 5)


def output_row_ids(spark: SparkSession, root: str) -> DataFrame:
    """Weight history rows numbered per subject in stored order.

    Order: ``dt`` as text, then source, then weight, nulls first; numbered
    in two levels by the day prefix of ``dt``, which preserves text order.
    """
    order = [
        F.col("dt").asc_nulls_first(),
        F.col("src").asc_nulls_first(),
        F.col("weight_kg").asc_nulls_first(),
    ]
    day_prefix = F.coalesce(F.substring("dt", 1, 10), F.lit(""))
    return row_numbers(models.weight_history(ExportTables(spark, root)), ["subject_id"], order, day_prefix, "rowid").select(
        "subject_id", "rowid", "dt", "weight_kg", "src"
    )


def phone_weight(spark: SparkSession, root: str) -> DataFrame:
    """Phone body-mass records as weight rows."""
    return models.phone_weight(ExportTables(spark, root))


def cloud_weight(spark: SparkSession, root: str) -> DataFrame:
    """Cloud daily averages at 10:00 UTC as weight rows."""
    return models.cloud_weight(ExportTables(spark, root))


def scale_weight(spark: SparkSession, root: str) -> DataFrame:
    """Scale weight readings as weight rows."""
    return models.scale_weight(ExportTables(spark, root))


def typed_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Weight history with the UTC instant of its time text."""
    return weight.typed_weight(models.weight_history(ExportTables(spark, root)))


def daily_steps_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every value that a day's steps have had as exports arrived, and when it held."""
    return history.daily_steps_versions(ExportTables(spark, root))


def weight_daily_latest(spark: SparkSession, root: str) -> DataFrame:
    """The last weight reading of each subject, local day and source.

    The day is the first ten characters of the time text (the reading's own
    local day, as for steps); the last reading is the one with the latest
    UTC instant (ties: larger weight, then larger text).  ``readings``
    counts the day's rows.  One keyed aggregate with partial aggregation.
    """
    typed = typed_outputs(spark, root)
    last = F.struct("dt", "weight_kg")
    order = F.struct("instant", "weight_kg", "dt")
    return (
        typed.groupBy(
            "subject_id",
            F.try_to_date(F.substring("dt", 1, 10), "yyyy-MM-dd").alias("day_date"),
            "src",
        )
        .agg(F.max_by(last, order).alias("last"), F.count("*").alias("readings"))
        .select("subject_id", "day_date", "src", "last.dt", "last.weight_kg", "readings")
    )


def profile_counts(spark: SparkSession, root: str) -> DataFrame:
    """Non-null counts and type names of both outputs' columns per subject."""
    return profile.profile_counts(
        {"daily_steps": models.daily_steps(ExportTables(spark, root)), "weight": typed_outputs(spark, root)},
        {"daily_steps": ["day_date", "step_count", "src"], "weight": ["dt", "instant", "weight_kg", "src"]},
    )


def profile_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Numeric description of daily steps and weights per subject."""
    return profile.profile_numeric(
        {
            "step_count": (models.daily_steps(ExportTables(spark, root)), "step_count"),
            "weight_kg": (models.weight_history(ExportTables(spark, root)), "weight_kg"),
        }
    )


def profile_temporal(spark: SparkSession, root: str) -> DataFrame:
    """Description of the time columns per subject, as instants."""
    return profile.profile_temporal(
        {
            "day_date": (models.daily_steps(ExportTables(spark, root)), "day_date", "date"),
            "instant": (typed_outputs(spark, root), "instant", "timestamp"),
        }
    )


def profile_categorical(spark: SparkSession, root: str) -> DataFrame:
    """Source column description of both outputs per subject."""
    return profile.profile_categorical(
        {"daily_steps": models.daily_steps(ExportTables(spark, root)), "weight": models.weight_history(ExportTables(spark, root))}
    )


# Reference SQL of the jobs above that are plain models.
PEDOMETER_DAILY_STEPS_SQL = models.PEDOMETER_DAILY_STEPS_SQL
PHONE_DAILY_STEPS_SQL = models.PHONE_DAILY_STEPS_SQL
CLOUD_DAILY_STEPS_SQL = models.CLOUD_DAILY_STEPS_SQL
PHONE_WEIGHT_SQL = models.PHONE_WEIGHT_SQL
CLOUD_WEIGHT_SQL = models.CLOUD_WEIGHT_SQL
SCALE_WEIGHT_SQL = models.SCALE_WEIGHT_SQL
DAILY_STEPS_BUILD_SQL = DAILY_STEPS_SQL
WEIGHT_HISTORY_BUILD_SQL = WEIGHT_HISTORY_SQL

STEPS_FOR_SOURCE_SQL = (
    f"SELECT * FROM ({DAILY_STEPS_SQL}) WHERE src = '{DEFAULT_STEPS_SOURCE}'"
)

SOURCE_AGREEMENT_DAILY_SQL = f"""
SELECT subject_id, day_date,
  max(CASE WHEN src = 'paseo' THEN step_count END) AS paseo_steps,
  max(CASE WHEN src = 'healthkit' THEN step_count END) AS healthkit_steps,
  max(CASE WHEN src = 'gfit' THEN step_count END) AS gfit_steps,
  CAST(count(DISTINCT src) AS BIGINT) AS sources,
  max(step_count) - min(step_count) AS spread
FROM ({DAILY_STEPS_SQL}) WHERE day_date IS NOT NULL
GROUP BY subject_id, day_date HAVING count(DISTINCT src) >= 2
"""

SUBJECT_COVERAGE_SQL = f"""
SELECT subject_id, src, min(day_date) AS first_day, max(day_date) AS last_day,
  CAST(count(DISTINCT day_date) AS BIGINT) AS days,
  CAST(date_diff('day', min(day_date), max(day_date)) + 1 - count(DISTINCT day_date) AS BIGINT)
    AS missing_days
FROM ({DAILY_STEPS_SQL}) WHERE day_date IS NOT NULL GROUP BY subject_id, src
"""

ORDERED_OUTPUTS_SQL = f"""
SELECT subject_id, row_number() OVER (
    PARTITION BY subject_id ORDER BY day_date NULLS FIRST, src) AS pos,
  day_date, step_count, src
FROM ({DAILY_STEPS_SQL})
"""

PREVIEW_SQL = f"SELECT * FROM ({ORDERED_OUTPUTS_SQL}) WHERE pos <= 5"

PROFILE_CATEGORICAL_SQL = f"""
WITH outs AS (
  SELECT 'daily_steps' AS output, subject_id, src FROM ({DAILY_STEPS_SQL})
  UNION ALL SELECT 'weight', subject_id, src FROM ({WEIGHT_HISTORY_SQL})),
per AS (SELECT output, subject_id, src, count(*) AS n FROM outs
        WHERE src IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (
  PARTITION BY output, subject_id ORDER BY n DESC, src) AS r FROM per)
SELECT output, subject_id, CAST(sum(n) AS BIGINT) AS count, CAST(count(*) AS BIGINT) AS unique,
  max(CASE WHEN r = 1 THEN src END) AS top, CAST(max(n) AS BIGINT) AS freq
FROM ranked GROUP BY output, subject_id
"""

PROFILE_NUMERIC_SQL = f"""
WITH vals AS (
  SELECT 'step_count' AS measure, subject_id, CAST(step_count AS DOUBLE) AS v
  FROM ({DAILY_STEPS_SQL})
  UNION ALL SELECT 'weight_kg', subject_id, weight_kg FROM ({WEIGHT_HISTORY_SQL}))
SELECT measure, subject_id, CAST(count(v) AS BIGINT) AS count, avg(v) AS mean,
  CASE WHEN count(v) > 1 THEN stddev_samp(v) END AS std, min(v) AS min,
  quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
  quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM vals WHERE v IS NOT NULL GROUP BY measure, subject_id
"""

TYPED_OUTPUTS_SQL = rf"""
SELECT subject_id, dt,
  CASE WHEN regexp_matches(dt,
      '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]+)?(Z|[+-][0-9]{{2}}:[0-9]{{2}})?$')
    THEN TRY_CAST(CASE WHEN regexp_matches(dt, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') THEN dt ELSE dt || 'Z' END
                  AS TIMESTAMPTZ) END AS instant,
  weight_kg, src
FROM ({WEIGHT_HISTORY_SQL})
"""

SERIES_BY_SOURCE_SQL = f"""
SELECT subject_id, src,
  list({{'day_date': day_date, 'step_count': step_count}} ORDER BY day_date NULLS FIRST, step_count)
    AS points
FROM ({DAILY_STEPS_SQL}) GROUP BY subject_id, src
"""

OUTPUT_ROW_IDS_SQL = f"""
SELECT subject_id, row_number() OVER (
    PARTITION BY subject_id ORDER BY dt NULLS FIRST, src NULLS FIRST, weight_kg NULLS FIRST) AS rowid,
  dt, weight_kg, src
FROM ({WEIGHT_HISTORY_SQL})
"""

PROFILE_COUNTS_SQL = f"""
WITH d AS ({DAILY_STEPS_SQL}), w AS ({TYPED_OUTPUTS_SQL})
SELECT 'daily_steps' AS output, subject_id, 'day_date' AS column_name,
  CAST(count(day_date) AS BIGINT) AS non_null, 'date' AS data_type FROM d GROUP BY subject_id
UNION ALL SELECT 'daily_steps', subject_id, 'step_count', count(step_count), 'bigint' FROM d
  GROUP BY subject_id
UNION ALL SELECT 'daily_steps', subject_id, 'src', count(src), 'string' FROM d GROUP BY subject_id
UNION ALL SELECT 'weight', subject_id, 'dt', count(dt), 'string' FROM w GROUP BY subject_id
UNION ALL SELECT 'weight', subject_id, 'instant', count(instant), 'timestamp' FROM w
  GROUP BY subject_id
UNION ALL SELECT 'weight', subject_id, 'weight_kg', count(weight_kg), 'double' FROM w
  GROUP BY subject_id
UNION ALL SELECT 'weight', subject_id, 'src', count(src), 'string' FROM w GROUP BY subject_id
"""

WEIGHT_DAILY_LATEST_SQL = f"""
SELECT subject_id, day_date, src, dt, weight_kg, readings FROM (
  SELECT subject_id, TRY_CAST(try_strptime(substr(dt, 1, 10), '%Y-%m-%d') AS DATE) AS day_date,
    src, dt, weight_kg,
    count(*) OVER w0 AS readings,
    row_number() OVER (w0 ORDER BY instant DESC NULLS LAST, weight_kg DESC NULLS LAST,
                       dt DESC NULLS LAST) AS rn
  FROM ({TYPED_OUTPUTS_SQL})
  WINDOW w0 AS (PARTITION BY subject_id,
                TRY_CAST(try_strptime(substr(dt, 1, 10), '%Y-%m-%d') AS DATE), src))
WHERE rn = 1
"""

# The table is worked out anew for every moment at which an export arrived.
DAILY_STEPS_VERSIONS_SQL = f"""
WITH x AS (
  SELECT export_id, subject_id, CAST(CASE WHEN coalesce(hour, 0) BETWEEN 0 AND 23 THEN try_strptime(
      printf('%08d', date) || printf('%02d', coalesce(hour, 0)), '%Y%m%d%H') END AS DATE) AS day_date, endSteps - startSteps AS n
  FROM (SELECT DISTINCT * FROM pedometer_hours)
  UNION ALL SELECT export_id, subject_id, CAST(try_strptime(substr(startDate, 1, 10), '%Y-%m-%d') AS DATE),
    {models.LENIENT_LONG_SQL.format(c='value')} FROM (SELECT DISTINCT * FROM phone_records) WHERE record_type = 'StepCount'
  UNION ALL SELECT export_id, subject_id, TRY_CAST(try_strptime(day_date, '%Y-%m-%d') AS DATE), step_count
  FROM (SELECT DISTINCT * FROM cloud_daily_summaries)),
d AS (SELECT export_id, subject_id, day_date, sum(n) AS n FROM x WHERE n > 0 AND day_date IS NOT NULL GROUP BY ALL),
m AS (SELECT DISTINCT received_at AS at_time FROM export_batches),
s AS (SELECT at_time, source, export_id FROM m JOIN export_batches ON received_at <= at_time
      WHERE source IN ('paseo', 'healthkit', 'gfit')
      QUALIFY row_number() OVER (PARTITION BY at_time, source, CASE source WHEN 'paseo' THEN device_id ELSE subject_id END
                                 ORDER BY exported_at DESC, export_id DESC) = 1),
v AS (SELECT at_time, subject_id, day_date, source AS src, CAST(sum(n) AS BIGINT) AS step_count FROM s JOIN d USING (export_id) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (ORDER BY at_time) AS i FROM m),
w AS (SELECT v.*, i, i - row_number() OVER (PARTITION BY subject_id, day_date, src, step_count ORDER BY i) AS span FROM v JOIN r USING (at_time)),
g AS (SELECT subject_id, day_date, src, step_count, min(at_time) AS valid_from, max(i) AS last FROM w GROUP BY subject_id, day_date, src, step_count, span)
SELECT subject_id, day_date, src, step_count, valid_from, r.at_time AS valid_to FROM g LEFT JOIN r ON r.i = g.last + 1
"""
