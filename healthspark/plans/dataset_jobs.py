"""Dataset jobs: schema inventory, compatibility, merge planning, renames."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthspark.operators import dataset_merge, datasets, migration
from healthspark.session import cut_lineage
from healthspark.sources.datasets import write_tables
from healthspark.sources.declared import STORED_KEYS, table_names
from healthspark.sources.outputs import materialised, output_folder, write_target
from healthspark.sources.tables import ExportTables


def _inventory(t) -> DataFrame:
    return datasets.schema_inventory(t.export_schemas, t.export_batches)


def schema_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every export's user tables and column descriptors."""
    return _inventory(ExportTables(spark, root))


def schema_compatibility(spark: SparkSession, root: str) -> DataFrame:
    """Whether each later export can merge into its group's first export."""
    t = ExportTables(spark, root)
    return datasets.compatibility(_inventory(t), t.export_batches)


def table_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Each later export's tables, shared with the target or new."""
    t = ExportTables(spark, root)
    return datasets.table_overlap(_inventory(t), t.export_batches)


def clone_dataset(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Descriptors of the seeded merge target of each group.

    The clone is written to ``target``, by default a fresh folder: the descriptors,
    and each cloned table with its stored rows.
    """
    t = ExportTables(spark, root)
    out = datasets.clone_descriptors(_inventory(t), t.export_batches)
    target = output_folder(spark, "clone", target)
    write_tables(out.withColumn("export_id", F.col("target_export_id")), t, target)
    return out


def copy_new_tables(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Tables each mergeable later export adds to its target.

    Each copied table is written under ``target``, by default a fresh folder, with its
    descriptors (key and not-null flags kept) and its stored rows.
    """
    t = ExportTables(spark, root)
    inv = _inventory(t)
    out = datasets.copied_tables(inv, t.export_batches)
    desc = inv.join(out.select("export_id", "table_name", "target_export_id"), ["export_id", "table_name"])
    write_tables(desc, t, output_folder(spark, "copied-tables", target))
    return out


def merge_datasets(spark: SparkSession, root: str) -> DataFrame:
    """The N-way merge plan of every group: accepted or skipped, target size."""
    t = ExportTables(spark, root)
    return datasets.merge_plan(_inventory(t), t.export_batches)


def import_state(spark: SparkSession, root: str) -> DataFrame:
    """Raw, transformed or error state of each pedometer export."""
    t = ExportTables(spark, root)
    return datasets.import_state(t.export_schemas, t.export_batches)


def scan_declared_sources(spark: SparkSession, root: str) -> DataFrame:
    """Each export's declared tables, raw or renamed, bound to stored data."""
    from healthspark.sources.declared import declared_sources

    t = ExportTables(spark, root)
    return declared_sources(t.export_schemas, t.export_batches)


def dataset_merge_build(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge every table of each group's accepted exports under each conflict policy.

    Returns one row per stored key and policy with the export its row came from; rows
    of keyless tables all land and are counted per export.  Under ``target``, by default a
    fresh folder, are the merged tables as ``<policy>/<table>`` (``keyless/<table>``
    holds for every policy), their ``_descriptors``, the exports left out by the merge
    plan (``skipped_exports``) and the tables refused by abort (``rejected_tables``).
    """
    t = ExportTables(spark, root)
    target = output_folder(spark, "dataset-merge", target)
    inv = _inventory(t)
    plan = datasets.merge_plan(inv, t.export_batches)
    skipped = plan.where("not accepted").select("export_id", "failed_table")
    skipped = write_target(skipped, os.path.join(target, "skipped_exports"))
    groups = datasets.merge_groups(inv, t.export_batches)
    members = dataset_merge.table_members(inv, groups.join(skipped, "export_id", "left_anti"))
    members = materialised(members, "merge-members")
    write_target(dataset_merge.first_descriptors(inv, members), os.path.join(target, "_descriptors"))

    marked = {}
    for stored, key in STORED_KEYS.items():
        rows = dataset_merge.declared_rows(t.get(stored), table_names(stored), members)
        marked[stored] = materialised(dataset_merge.mark_rows(rows, key), f"marked-{stored}")
    rejected = dataset_merge.rejected_tables(marked, STORED_KEYS)
    rejected = write_target(rejected, os.path.join(target, "rejected_tables"))
    results = []
    for stored, key in STORED_KEYS.items():
        for policy in ("replace", "ignore", "abort"):
            rows = dataset_merge.merged_rows(marked[stored], policy, rejected)
            rows = write_target(rows, os.path.join(target, policy, stored))
            results.append(rows.select(
                F.lit(policy).alias("policy"), "target_export_id", "table_name",
                F.col(key).cast("string").alias("record_key"), "export_id", F.lit(1).cast("bigint").alias("row_count"),
            ))
    records = dataset_merge.declared_rows(t.phone_records, (), members).drop("merge_rank")
    records = write_target(records, os.path.join(target, "keyless", "phone_records"))
    counted = records.groupBy("target_export_id", "table_name", "export_id").agg(F.count("*").alias("row_count"))
    policies = F.explode(F.array(F.lit("replace"), F.lit("ignore"), F.lit("abort"))).alias("policy")
    results.append(counted.select(
        policies, "target_export_id", "table_name", F.lit(None).cast("string").alias("record_key"), "export_id", "row_count"
    ))
    return reduce(DataFrame.unionByName, results)


def migration_merge(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge exports whose tables gained columns, instead of rejecting them.

    One row per record of the merged tables: ``record`` lists name and value (as text) of
    every column of the merged table, null where the record's export lacks it.  The last
    export holding a key wins; records without a key all stay.  The merged tables'
    ``schema`` and ``rows`` are written to ``target``, by default a fresh folder.
    """
    t = ExportTables(spark, root)
    target = output_folder(spark, "migration", target)
    inv = _inventory(t)
    write_target(migration.migrated_schema(inv, t.export_batches), os.path.join(target, "schema"))
    members = dataset_merge.table_members(inv, datasets.merge_groups(inv, t.export_batches))
    # Few layouts serve all exports: a row carries the number of its own.
    layout = cut_lineage(migration.migrated_layout(inv, members))
    layouts = layout.select("columns", "declared").distinct().withColumn("layout", F.monotonically_increasing_id())
    layouts = materialised(layouts, "layouts")
    members = materialised(layout.join(layouts, ["columns", "declared"]).drop("columns", "declared"), "migration-members")
    width = layouts.agg(F.max(F.size("columns"))).first()[0] or 1
    merged = []
    for stored in ("pedometer_hours", "phone_records", "scale_measurements"):
        rows = dataset_merge.declared_rows(t.get(stored), table_names(stored), members)
        key = STORED_KEYS.get(stored)
        rows = dataset_merge.last_rows(rows, key) if key else rows
        columns = t.get(stored).columns
        merged.append(rows.join(migration.stored_places(layouts, columns), "layout").select(
            "subject_id", "target_export_id", "table_name",
            (F.col(key).cast("string") if key else F.lit(None).cast("string")).alias("record_key"),
            "export_id", migration.migrated_record(columns, width).alias("record"),
        ))
    return write_target(reduce(DataFrame.unionByName, merged), os.path.join(target, "rows"))


def namespace_tables(spark: SparkSession, root: str) -> DataFrame:
    """Source-prefixed stored names of every declared table."""
    return datasets.namespace_tables(ExportTables(spark, root).export_schemas)


_INVENTORY = """
SELECT s.export_id, b.subject_id, b.source, s.table_name, s.cid, s.name, s.type,
       s.notnull = 1 AS notnull, s.pk
FROM export_schemas s JOIN export_batches b ON s.export_id = b.export_id
WHERE NOT regexp_matches(s.table_name, '^sqlite_', 'i')
"""

SCHEMA_INVENTORY_SQL = _INVENTORY

MERGE_GROUPS_SQL = f"""
SELECT e.export_id, b.subject_id, b.source, b.device_id,
  row_number() OVER w AS merge_order, first(e.export_id) OVER w AS target_export_id
FROM (SELECT DISTINCT export_id FROM ({_INVENTORY})) e
JOIN export_batches b ON e.export_id = b.export_id
WINDOW w AS (PARTITION BY b.subject_id, b.source, b.device_id ORDER BY b.exported_at, b.export_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

_DESC = f"""
SELECT export_id, table_name,
  list_sort(list(DISTINCT {{'cid': cid, 'name': name, 'type': type, 'notnull': "notnull", 'pk': pk}}))
    AS columns
FROM ({_INVENTORY}) GROUP BY export_id, table_name
"""

SCHEMA_COMPATIBILITY_SQL = f"""
WITH g AS ({MERGE_GROUPS_SQL}), d AS ({_DESC}),
j AS (
  SELECT g.export_id, g.target_export_id, d.table_name, d.columns, t.columns AS target_columns
  FROM g JOIN d ON d.export_id = g.export_id
  LEFT JOIN d t ON t.export_id = g.target_export_id AND t.table_name = d.table_name
  WHERE g.merge_order > 1),
a AS (
  SELECT export_id, target_export_id,
    coalesce(list_sort(list(table_name) FILTER (WHERE target_columns IS NOT NULL)), []) AS ov,
    coalesce(list_sort(list(table_name) FILTER (WHERE target_columns IS NULL)), []) AS nov,
    min(table_name) FILTER (WHERE target_columns IS NOT NULL AND columns <> target_columns)
      AS failed_table
  FROM j GROUP BY export_id, target_export_id)
SELECT export_id, target_export_id, failed_table IS NULL AS mergeable,
  CASE WHEN failed_table IS NULL THEN ov ELSE [] END AS overlapping,
  CASE WHEN failed_table IS NULL THEN nov ELSE [] END AS non_overlapping, failed_table
FROM a
"""

TABLE_OVERLAP_SQL = f"""
WITH g AS ({MERGE_GROUPS_SQL}), t AS (SELECT DISTINCT export_id, table_name FROM ({_INVENTORY}))
SELECT g.export_id, g.target_export_id, t.table_name,
  EXISTS (SELECT 1 FROM t t2 WHERE t2.export_id = g.target_export_id
          AND t2.table_name = t.table_name) AS shared
FROM g JOIN t ON t.export_id = g.export_id WHERE g.merge_order > 1
"""

CLONE_DATASET_SQL = f"""
WITH g AS ({MERGE_GROUPS_SQL})
SELECT i.subject_id, i.source, g.device_id, i.export_id AS target_export_id, i.table_name,
  i.cid, i.name, i.type, i.notnull, i.pk
FROM ({_INVENTORY}) i JOIN g ON g.export_id = i.export_id WHERE g.merge_order = 1
"""

COPY_NEW_TABLES_SQL = f"""
WITH c AS ({SCHEMA_COMPATIBILITY_SQL}),
w AS (SELECT export_id, table_name, count(*) AS columns FROM ({_INVENTORY}) GROUP BY ALL)
SELECT c.export_id, c.target_export_id, w.table_name, CAST(w.columns AS BIGINT) AS columns
FROM c, unnest(c.non_overlapping) AS u(tn) JOIN w ON w.export_id = c.export_id
  AND w.table_name = u.tn
WHERE c.mergeable
"""

IMPORT_STATE_SQL = """
SELECT s.export_id,
  CAST(count(DISTINCT s.table_name) FILTER (WHERE regexp_matches(s.table_name, '^paseo', 'i'))
       AS BIGINT) AS paseo_tables,
  CASE count(DISTINCT s.table_name) FILTER (WHERE regexp_matches(s.table_name, '^paseo', 'i'))
    WHEN 0 THEN 'raw' WHEN 5 THEN 'transformed' ELSE 'error' END AS state
FROM export_schemas s JOIN export_batches b ON s.export_id = b.export_id
WHERE b.source = 'paseo' GROUP BY s.export_id
"""

NAMESPACE_TABLES_SQL = """
SELECT DISTINCT export_id, table_name,
  CASE table_name
    WHEN 'hours' THEN 'paseo_hours'
    WHEN 'android_metadata' THEN 'paseo_android_metadata'
    WHEN 'activityType' THEN 'paseo_activity_type'
    WHEN 'rStepCount' THEN 'healthkit_StepCount'
    WHEN 'rBodyMass' THEN 'healthkit_BodyMass'
    WHEN 'rDistanceWalkingRunning' THEN 'healthkit_DistanceWalkingRunning'
    WHEN 'rFlightsClimbed' THEN 'healthkit_FlightsClimbed'
    WHEN 'rHeight' THEN 'healthkit_Height'
    WHEN 'rSleepAnalysis' THEN 'healthkit_SleepAnalysis'
    ELSE table_name END AS stored_name
FROM export_schemas WHERE NOT starts_with(table_name, 'sqlite_')
"""
