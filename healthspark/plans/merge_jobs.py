"""Merge jobs over the pedometer and phone exports of each subject."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthspark.operators import merge, provenance
from healthspark.operators.staging import PEDOMETER_COLUMNS, PHONE_COLUMNS
from healthspark.sources.outputs import output_folder, publish, read_current_or_none, write_target
from healthspark.sources.tables import ExportTables

PEDOMETER_KEY = ("subject_id", "device_id", "_id")


def _pedometer(t) -> tuple[DataFrame, DataFrame]:
    order = merge.export_order(t.export_batches, "paseo")
    rows = t.pedometer_hours.select(*PEDOMETER_COLUMNS).join(
        order.select("export_id"), "export_id", "left_semi"
    )
    return rows, order


def merge_replace(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Pedometer exports merged per subject: the last export's row wins."""
    rows, order = _pedometer(ExportTables(spark, root))
    out = merge.merge_by_order(rows, order, PEDOMETER_KEY, "replace")
    return write_target(out, output_folder(spark, "merge-replace", target))


def merge_ignore(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Pedometer exports merged per subject: the first export's row stays."""
    rows, order = _pedometer(ExportTables(spark, root))
    out = merge.merge_by_order(rows, order, PEDOMETER_KEY, "ignore")
    return write_target(out, output_folder(spark, "merge-ignore", target))


def merge_abort_with_report(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Abort policy: merged rows and one report row per rejected export."""
    rows, order = _pedometer(ExportTables(spark, root))
    return merge.merge_abort(rows, order, ("device_id", "_id"), ("subject_id",), "hours")


def merge_abort(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Pedometer exports merged per subject; a conflicting export is rejected.

    Writes the merged rows to ``hours`` and the rejected exports, with their number
    of conflicting keys, to ``rejected_exports`` under the target folder.
    """
    merged, report = merge_abort_with_report(spark, root)
    target = output_folder(spark, "merge-abort", target)
    write_target(report, os.path.join(target, "rejected_exports"))
    return write_target(merged, os.path.join(target, "hours"))


def merge_keyless(spark: SparkSession, root: str) -> DataFrame:
    """Phone record tables have no key: every row of every export is kept."""
    return merge.merge_keyless(ExportTables(spark, root).phone_records.select(*PHONE_COLUMNS))


def export_overlap_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Pedometer rows that overlapping exports of a device hold differently."""
    hours = ExportTables(spark, root).pedometer_hours
    return merge.overlap_conflicts(
        hours, ["device_id", "_id"], ["date", "hour", "startSteps", "endSteps"]
    ).select("subject_id", "device_id", "_id", "versions", "exports", "min_end", "max_end")


PHONE_RECORD_IDENTITY = (
    "subject_id",
    "record_type",
    "sourceName",
    "unit",
    "creationDate",
    "startDate",
    "endDate",
    "value",
)


def phone_records_dedup(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """One row per distinct phone record with its first export and copies."""
    t = ExportTables(spark, root)
    when = t.export_batches.select("export_id", "exported_at")
    out = (
        t.phone_records.join(when, "export_id", "left")
        .groupBy(*PHONE_RECORD_IDENTITY)
        .agg(
            F.min_by("export_id", F.struct("exported_at", "export_id")).alias("first_export_id"),
            F.count("*").alias("copies"),
        )
    )
    return spark.read.parquet(publish(out, output_folder(spark, "phone-records", out_path)))


def provenance_upsert(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Provenance per subject and import tool from every received export."""
    imports = ExportTables(spark, root).export_batches
    out_path = output_folder(spark, "provenance", out_path)
    stored = read_current_or_none(spark, out_path)
    return spark.read.parquet(publish(provenance.upsert_provenance(stored, imports), out_path))


def late_exports(spark: SparkSession, root: str) -> DataFrame:
    """Exports that arrived after a newer export of the same device."""
    return provenance.late_exports(ExportTables(spark, root).export_batches)


_PASEO_RANKED = """
SELECT DISTINCT h.export_id, h.subject_id, h.device_id, h._id, h.date, h.hour, h.startSteps,
       h.endSteps, b.exported_at
FROM pedometer_hours h JOIN export_batches b ON h.export_id = b.export_id
WHERE b.source = 'paseo'
"""

MERGE_REPLACE_SQL = f"""
SELECT export_id, subject_id, device_id, _id, date, hour, startSteps, endSteps FROM (
  SELECT *, row_number() OVER (PARTITION BY subject_id, device_id, _id
                               ORDER BY exported_at DESC, export_id DESC) AS rn
  FROM ({_PASEO_RANKED})) WHERE rn = 1
"""

MERGE_IGNORE_SQL = f"""
SELECT export_id, subject_id, device_id, _id, date, hour, startSteps, endSteps FROM (
  SELECT *, row_number() OVER (PARTITION BY subject_id, device_id, _id
                               ORDER BY exported_at, export_id) AS rn
  FROM ({_PASEO_RANKED})) WHERE rn = 1
"""

MERGE_KEYLESS_SQL = """
SELECT export_id, subject_id, record_type, sourceName, unit, creationDate, startDate, endDate,
       value FROM phone_records
"""

EXPORT_OVERLAP_CONFLICTS_SQL = """
SELECT max(subject_id) AS subject_id, device_id, _id,
  CAST(count(DISTINCT (date, hour, startSteps, endSteps)) AS BIGINT) AS versions,
  CAST(count(DISTINCT export_id) AS BIGINT) AS exports,
  min(endSteps) AS min_end, max(endSteps) AS max_end
FROM pedometer_hours GROUP BY device_id, _id
HAVING count(DISTINCT (date, hour, startSteps, endSteps)) > 1
"""

PHONE_RECORDS_DEDUP_SQL = """
SELECT r.subject_id, record_type, sourceName, unit, creationDate, startDate, endDate, value,
  arg_min(r.export_id, (b.exported_at, r.export_id)) AS first_export_id,
  CAST(count(*) AS BIGINT) AS copies
FROM phone_records r LEFT JOIN export_batches b ON r.export_id = b.export_id
GROUP BY r.subject_id, record_type, sourceName, unit, creationDate, startDate, endDate, value
"""

PROVENANCE_UPSERT_SQL = """
SELECT subject_id, tool_name,
  arg_max(tool_version, (received_at, export_id)) AS latest_version,
  min(received_at) AS creation_time, max(received_at) AS latest_import
FROM export_batches GROUP BY subject_id, tool_name
"""

LATE_EXPORTS_SQL = """
SELECT a.export_id, a.subject_id, a.source, a.exported_at, a.received_at,
  CAST(count(*) AS BIGINT) AS overtaken_by
FROM export_batches a JOIN export_batches b
  ON a.subject_id = b.subject_id AND a.source = b.source
 AND a.device_id IS NOT DISTINCT FROM b.device_id
 AND b.exported_at > a.exported_at AND b.received_at < a.received_at
GROUP BY a.export_id, a.subject_id, a.source, a.exported_at, a.received_at
"""
