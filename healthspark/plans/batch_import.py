"""Import exports in batches into one merged store, and say what each of them changed.

A batch reads only the exports that the store doesn't have yet.  Its rows are appended
to ``<store>/<table>.parquet`` and count from the moment when the batch is listed in
``<store>/imports.parquet``, which is written last.  A batch that stopped halfway is
therefore never seen, and its exports are simply waiting again.

Rows that change nothing leave only their ``export_id`` behind, so that the store grows
with news, not with the history that every export repeats.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthspark.operators.arrivals import ADDED, CHANGED, UNCHANGED, mark_changes, newest_rows
from healthspark.session import scratch_path
from healthspark.sources.tables import ExportTables, read_table, table_path

#: What tells the rows of a table apart within a subject; phone records have only their whole row.
KEYS = {
    "pedometer_hours": ("device_id", "_id"),
    "cloud_daily_summaries": ("day_date",),
    "cloud_weights": ("weight_id",),
    "scale_measurements": ("measurement_id",),
    "phone_records": None,
}
ORDER = ("batch", "received_at", "export_id")


def _columns(rows: DataFrame, name: str) -> tuple[list[str], list[str]]:
    """Key columns of a table, and all columns that make up a row's content."""
    values = [c for c in rows.columns if c not in ("export_id", "received_at", "batch", "change")]
    return ["subject_id", *KEYS[name]] if KEYS[name] else values, values


def finished(spark: SparkSession, store: str) -> DataFrame | None:
    """``export_id, batch`` of every imported export, or None before the first batch."""
    try:
        return read_table(spark, store, "imports")
    except AnalysisException:
        return None


def _stored(spark: SparkSession, store: str, name: str, imports: DataFrame) -> DataFrame:
    """All rows of finished batches, unchanged ones included."""
    return read_table(spark, store, name).join(imports.select("batch").distinct(), "batch", "left_semi")


def read_merged(spark: SparkSession, store: str, name: str) -> DataFrame:
    """A merged table as it stands: one row per key, from the export that last changed it."""
    rows = _stored(spark, store, name, finished(spark, store)).where(F.col("change") != UNCHANGED)
    return newest_rows(rows, _columns(rows, name)[0], ORDER).drop("batch", "received_at", "change")


def import_waiting(spark: SparkSession, root: str, store: str, until=None) -> int:
    """Import the exports under ``root`` that ``store`` lacks, as one batch; return their number.

    Exports apply in the order in which they were received.  With ``until``, later ones
    keep waiting.
    """
    tables, imports = ExportTables(spark, root), finished(spark, store)
    waiting = tables.export_batches.select("export_id", "received_at")
    if until is not None:
        waiting = waiting.where(F.col("received_at") <= F.lit(until))
    if imports is not None:
        waiting = waiting.join(imports, "export_id", "left_anti")
    batch = time.time_ns()
    listed = waiting.select("export_id", F.lit(batch).alias("batch"))
    count = listed.count()
    if count == 0:
        return 0
    for name in KEYS:
        arriving = tables.get(name).join(waiting, "export_id").withColumn("batch", F.lit(batch))
        keys, values = _columns(arriving, name)
        stored = None
        if imports is not None:
            changes = _stored(spark, store, name, imports).where(F.col("change") != UNCHANGED)
            met = F.struct(*keys)  # a struct is equal to another one where both have nulls
            wanted = arriving.select(met.alias("met")).distinct()
            stored = newest_rows(changes.withColumn("met", met).join(wanted, "met", "left_semi").drop("met"), keys, ORDER)
        marked = mark_changes(arriving, stored, keys, values, ("received_at", "export_id"))
        news = marked.withColumns({c: F.when(F.col("change") != UNCHANGED, F.col(c)) for c in [*values, "received_at"]})
        news.write.mode("append").parquet(table_path(store, name))
    listed.write.mode("append").parquet(table_path(store, "imports"))
    return count


def import_report(spark: SparkSession, store: str) -> DataFrame:
    """Rows that each imported export added, changed and left unchanged, per table."""
    report = None
    imports = finished(spark, store)
    for name in KEYS:
        counts = [
            F.count_if(F.col("change") == kind).cast("long").alias(kind) for kind in (ADDED, CHANGED, UNCHANGED)
        ]
        part = _stored(spark, store, name, imports).groupBy("export_id", F.lit(name).alias("table_name")).agg(*counts)
        report = part if report is None else report.unionByName(part)
    return report


def batched_import(spark: SparkSession, root: str, store: str | None = None, batches: int = 2) -> DataFrame:
    """Import every waiting export in about equal batches by time received; report what each changed."""
    store = store or scratch_path(spark, "merged-store")
    shares = [i / batches for i in range(1, batches)]
    received = F.percentile_approx("received_at", shares) if shares else F.array()
    for until in [*(ExportTables(spark, root).export_batches.agg(received).first()[0] or []), None]:
        import_waiting(spark, root, store, until)
    return import_report(spark, store)


BATCHED_IMPORT_SQL = "\nUNION ALL\n".join(
    f"""
SELECT export_id, '{name}' AS table_name, count(*) FILTER (before IS NULL) AS added,
  count(*) FILTER (before <> content) AS changed, count(*) FILTER (before = content) AS unchanged
FROM (
  SELECT export_id, content, lag(content) OVER (PARTITION BY {keys} ORDER BY received_at, export_id) AS before
  FROM (SELECT *, CAST(t AS VARCHAR) AS content FROM (SELECT DISTINCT * EXCLUDE (export_id), export_id AS e FROM {name}) u,
        LATERAL (SELECT struct_pack({fields}) AS t), (SELECT export_id, received_at FROM export_batches) b WHERE b.export_id = u.e))
GROUP BY export_id"""
    for name, keys, fields in (
        ("pedometer_hours", "subject_id, device_id, _id",
         "a := date, b := hour, c := startSteps, d := endSteps"),
        ("cloud_daily_summaries", "subject_id, day_date",
         "a := move_minutes, b := distance_meter, c := heart_point, d := heart_minutes, e := step_count, f := weight_id"),
        ("cloud_weights", "subject_id, weight_id", "a := average_kilo, b := max_kilo, c := min_kilo"),
        ("scale_measurements", "subject_id, measurement_id",
         "a := type, b := datetime, c := value, d := comment"),
        ("phone_records",
         "subject_id, record_type, sourceName, unit, creationDate, startDate, endDate, value", "a := value"),
    )
)
