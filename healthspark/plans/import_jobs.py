"""Import jobs: pedometer transform and merge, phone post-import, layer build.

These compose the operators into the importers' whole workflows.  Each writes
the tables the workflow produces to its output folder, by default a fresh one,
and returns its main result.  Inputs are never modified.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthspark.functions.expressions import hour_timestamp
from healthspark.operators import counters, datasets, provenance, steps, weight
from healthspark.operators.staging import PEDOMETER_COLUMNS
from healthspark.plans import models
from healthspark.sources.outputs import output_folder, publish, read_current_or_none
from healthspark.sources.tables import ExportTables

TRACKED_COLUMNS = ("export_id", "subject_id", "device_id", "source_id", "start_hour", "steps_in_hour")


def export_states(t) -> DataFrame:
    """State of every pedometer export that declares user tables."""
    user = t.export_schemas.filter(~datasets.is_system_table("table_name"))
    return datasets.import_state(user, t.export_batches)


def _tracked(rows: DataFrame) -> DataFrame:
    """Tracked hourly steps of counter rows, keeping their export."""
    return rows.select(
        "export_id",
        "subject_id",
        "device_id",
        F.col("_id").alias("source_id"),
        hour_timestamp("date", "hour").alias("start_hour"),
        (F.col("endSteps") - F.col("startSteps")).alias("steps_in_hour"),
    )


def _export_rows(t, exports: DataFrame) -> DataFrame:
    """Counter rows of the given exports, an export loaded twice once."""
    return (
        t.pedometer_hours.select(*PEDOMETER_COLUMNS)
        .join(exports.select("export_id"), "export_id", "left_semi")
        .dropDuplicates(["export_id", "_id"])
    )


def pedometer_transform_exports(
    spark: SparkSession, root: str, out_dir: str | None = None
) -> DataFrame:
    """Tracked hourly steps of every raw pedometer export.

    Transformed exports are skipped and error-state exports refused.  Written are
    the raw exports' ``paseo_hours``, their ``paseo_tracked_steps`` and
    ``paseo_lost_steps`` (resets of each export on its own), the ``stored_tables``
    names, an ``errors`` report and ``tool_info``.
    """
    t = ExportTables(spark, root)
    states = export_states(t)
    raw = states.filter(F.col("state") == "raw")
    out_dir = output_folder(spark, "pedometer-transform", out_dir)
    hours = _export_rows(t, raw).sortWithinPartitions("export_id", "_id")
    hours = spark.read.parquet(publish(hours, os.path.join(out_dir, "paseo_hours")))
    publish(_lost_per_export(hours), os.path.join(out_dir, "paseo_lost_steps"))
    names = datasets.namespace_tables(t.export_schemas).join(raw, "export_id", "left_semi")
    publish(names, os.path.join(out_dir, "stored_tables"))
    publish(states.filter(F.col("state") == "error"), os.path.join(out_dir, "errors"))
    done = states.filter(F.col("state") != "error").select("export_id")
    _write_provenance(spark, t.export_batches.join(done, "export_id", "left_semi"), out_dir)
    return spark.read.parquet(publish(_tracked(hours), os.path.join(out_dir, "paseo_tracked_steps")))


def _lost_per_export(rows: DataFrame) -> DataFrame:
    """Counter resets of each export taken on its own, export id kept."""
    flagged = counters.flagged_hours(rows, ("export_id",))
    return flagged.select(
        "export_id",
        "subject_id",
        "device_id",
        F.col("_id").alias("source_id"),
        hour_timestamp("date", "hour").alias("start_hour"),
        F.col("startSteps").alias("found_steps"),
        (F.col("endSteps") - F.col("startSteps")).alias("steps_in_hour"),
        "step_difference",
    )


def _write_provenance(spark: SparkSession, imports: DataFrame, out_dir: str) -> None:
    """Upsert provenance rows into ``out_dir/tool_info`` as a new build."""
    base = os.path.join(out_dir, "tool_info")
    stored = read_current_or_none(spark, base)
    publish(provenance.upsert_provenance(stored, imports), base)


def pedometer_merge_exports(
    spark: SparkSession, root: str, out_dir: str | None = None
) -> DataFrame:
    """Per device, fold every usable export's tracked hours with replace.

    A later export's row replaces the stored row with the same hour key
    ``(source_id, start_hour)``; rows whose hour is null never conflict and
    all stay.  Error-state exports are skipped.  The raw hours are merged the
    same way by ``_id`` into ``paseo_hours``; per-export lost steps and provenance
    are written beside them.
    """
    t = ExportTables(spark, root)
    states = export_states(t)
    usable = states.filter(F.col("state") != "error").select("export_id")
    order = t.export_batches.select("export_id", "exported_at")
    # Copies of a row are identical, so the keyed fold needs no separate
    # de-duplication: one aggregate (with map-side partial aggregation).
    raw = t.pedometer_hours.select(*PEDOMETER_COLUMNS).join(usable, "export_id", "left_semi")
    tracked = _tracked(raw).join(order, "export_id")
    keyed = tracked.filter(F.col("start_hour").isNotNull())
    winners = keyed.groupBy("device_id", "source_id", "start_hour").agg(
        F.max_by(F.struct(*TRACKED_COLUMNS), F.struct("exported_at", "export_id")).alias("w")
    ).select("w.*")
    unplaced = (
        tracked.filter(F.col("start_hour").isNull())
        .select(*TRACKED_COLUMNS)
        .dropDuplicates(["export_id", "source_id"])
    )
    merged = winners.unionByName(unplaced)
    hours = raw.join(order, "export_id").groupBy("device_id", "_id").agg(
        F.max_by(F.struct(*PEDOMETER_COLUMNS), F.struct("exported_at", "export_id")).alias("w")
    ).select("w.*")
    out_dir = output_folder(spark, "pedometer-merge", out_dir)
    publish(hours, os.path.join(out_dir, "paseo_hours"))
    publish(_lost_per_export(_export_rows(t, usable)), os.path.join(out_dir, "paseo_lost_steps"))
    _write_provenance(spark, t.export_batches.join(usable, "export_id", "left_semi"), out_dir)
    return spark.read.parquet(publish(merged, os.path.join(out_dir, "paseo_tracked_steps")))


def phone_post_import(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Namespaced stored names of each phone export's tables; provenance.

    Only the six record tables are renamed; a table already stored under
    its new name keeps it, so a rerun changes nothing.
    """
    t = ExportTables(spark, root)
    phone = t.export_batches.filter(F.col("source") == "healthkit").select("export_id", "subject_id")
    mapping = {k: v for k, v in datasets.NAMESPACE_MAP.items() if k in datasets.PHONE_TABLES}
    out = (
        t.export_schemas.filter(~F.col("table_name").startswith("sqlite_"))
        .select("export_id", "table_name")
        .distinct()
        .join(phone, "export_id")
        .select("export_id", "subject_id", "table_name",
                datasets.stored_name("table_name", mapping).alias("stored_name"))
    )
    out_dir = output_folder(spark, "phone-import", out_dir)
    _write_provenance(
        spark, t.export_batches.join(phone.select("export_id"), "export_id", "left_semi"), out_dir
    )
    return spark.read.parquet(publish(out, os.path.join(out_dir, "stored_tables")))


def staged_models(t) -> dict[str, DataFrame]:
    """The staged models, each from the raw tables."""
    return {
        "extract_body_mass": models.extract_phone(t, "BodyMass"),
        "extract_distance": models.extract_phone(t, "DistanceWalkingRunning"),
        "extract_flights": models.extract_phone(t, "FlightsClimbed"),
        "extract_height": models.extract_phone(t, "Height"),
        "extract_sleep": models.extract_phone(t, "SleepAnalysis"),
        "extract_step_count": models.extract_phone(t, "StepCount"),
        "extract_scale": models.extract_scale(t),
        "extract_pedometer": models.extract_pedometer(t),
        "cloud_daily_summary": models.cloud_daily_summary(t),
        "cloud_weight_summary": models.cloud_weight_summary(t),
    }


def clean_models(staged: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The clean models, from the staged ones."""
    hours = staged["extract_pedometer"]
    return {"hourly_steps": counters.hourly_steps(hours), "counter_gaps": counters.counter_gaps(hours)}


def output_models(staged: dict[str, DataFrame], clean: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The output models, from the staged and clean ones."""
    return {
        "daily_steps_build": steps.daily_steps(
            steps.pedometer_daily_steps(clean["hourly_steps"]),
            steps.phone_daily_steps(staged["extract_step_count"]),
            steps.cloud_daily_steps(staged["cloud_daily_summary"]),
        ),
        "weight_history_build": weight.weight_history(
            weight.phone_weight(staged["extract_body_mass"]),
            weight.cloud_weight(staged["cloud_weight_summary"]),
            weight.scale_weight(staged["extract_scale"]),
        ),
    }


def layer_build(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Build the fourteen models layer by layer and return their row counts.

    Each model is published as the newest build of ``out_dir/<layer>/<model>``; later
    layers read the stored tables of earlier ones, so raw tables are read for the
    staged models only.
    """
    out_dir = output_folder(spark, "layers", out_dir)
    counts = []

    def store(layer: str, frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
        stored = {}
        for name, df in frames.items():
            stored[name] = spark.read.parquet(publish(df, os.path.join(out_dir, layer, name)))
            labels = F.lit(layer).alias("layer"), F.lit(name).alias("model")
            counts.append(stored[name].agg(F.count("*").alias("row_count")).select(*labels, "row_count"))
        return stored

    staged = store("ext", staged_models(ExportTables(spark, root)))
    clean = store("cln", clean_models(staged))
    store("out", output_models(staged, clean))
    return reduce(DataFrame.unionByName, counts)


PEDOMETER_TRANSFORM_EXPORTS_SQL = f"""
WITH st AS (
  SELECT s.export_id,
    count(DISTINCT s.table_name) FILTER (WHERE regexp_matches(s.table_name, '^paseo', 'i')) AS n
  FROM export_schemas s JOIN export_batches b ON s.export_id = b.export_id
  WHERE b.source = 'paseo' AND NOT regexp_matches(s.table_name, '^sqlite_', 'i')
  GROUP BY s.export_id),
r AS (SELECT DISTINCT h.* FROM pedometer_hours h JOIN st ON h.export_id = st.export_id
      WHERE st.n = 0)
SELECT export_id, subject_id, device_id, _id AS source_id,
  {models.HOUR_TIMESTAMP_SQL} AS start_hour, endSteps - startSteps AS steps_in_hour FROM r
"""

PEDOMETER_MERGE_EXPORTS_SQL = f"""
WITH st AS (
  SELECT s.export_id,
    count(DISTINCT s.table_name) FILTER (WHERE regexp_matches(s.table_name, '^paseo', 'i')) AS n
  FROM export_schemas s JOIN export_batches b ON s.export_id = b.export_id
  WHERE b.source = 'paseo' AND NOT regexp_matches(s.table_name, '^sqlite_', 'i')
  GROUP BY s.export_id),
r AS (SELECT DISTINCT h.* FROM pedometer_hours h JOIN st ON h.export_id = st.export_id
      WHERE st.n IN (0, 5)),
tr AS (SELECT r.export_id, r.subject_id, r.device_id, r._id AS source_id,
         {models.HOUR_TIMESTAMP_SQL} AS start_hour, endSteps - startSteps AS steps_in_hour,
         b.exported_at
       FROM r JOIN export_batches b ON r.export_id = b.export_id)
SELECT export_id, subject_id, device_id, source_id, start_hour, steps_in_hour FROM (
  SELECT *, row_number() OVER (PARTITION BY device_id, source_id, start_hour
                               ORDER BY exported_at DESC, export_id DESC) AS rn
  FROM tr WHERE start_hour IS NOT NULL) WHERE rn = 1
UNION ALL
SELECT export_id, subject_id, device_id, source_id, start_hour, steps_in_hour FROM tr
WHERE start_hour IS NULL
"""

PHONE_POST_IMPORT_SQL = """
SELECT DISTINCT s.export_id, b.subject_id, s.table_name,
  CASE s.table_name
    WHEN 'rStepCount' THEN 'healthkit_StepCount'
    WHEN 'rBodyMass' THEN 'healthkit_BodyMass'
    WHEN 'rDistanceWalkingRunning' THEN 'healthkit_DistanceWalkingRunning'
    WHEN 'rFlightsClimbed' THEN 'healthkit_FlightsClimbed'
    WHEN 'rHeight' THEN 'healthkit_Height'
    WHEN 'rSleepAnalysis' THEN 'healthkit_SleepAnalysis'
    ELSE s.table_name END AS stored_name
FROM export_schemas s JOIN export_batches b ON s.export_id = b.export_id
WHERE b.source = 'healthkit' AND NOT starts_with(s.table_name, 'sqlite_')
"""
