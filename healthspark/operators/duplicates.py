"""Exports that were loaded more than once, found by order-free checksums.

Rows are compared by two independent 64-bit hashes.  An export's set of rows is known by
the bitwise sums of its rows' hashes, which don't depend on their order, so that
exports are compared with each other and not row by row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WATCH_FOLDER = r"/bangle_([0-9]+)/([^/]*)$"
DATA_TABLES = ("pedometer_hours", "phone_records", "cloud_daily_summaries", "cloud_weights", "scale_measurements")


def watch_export(path: str = "path") -> Column:
    """The export that a watch file was copied from."""
    return F.regexp_extract(path, WATCH_FOLDER, 1).try_cast("bigint")


def _row_hashes(rows: DataFrame, table: str) -> DataFrame:
    """``export_id`` and two hashes of each row's table and other columns."""
    columns = [c for c in rows.columns if c != "export_id"]
    # Hashing passes over nulls, so it is told where they are.
    content = [F.lit(table), *columns, *(F.col(c).isNull() for c in columns)]
    return rows.select("export_id", F.xxhash64(*content).alias("first"), F.xxhash64(F.lit(1), *content).alias("second"))


def export_rows(t) -> DataFrame:
    """Hashes of the rows of every export in all tables."""
    lines = t.watch_lines.select(
        watch_export().alias("export_id"), F.regexp_extract("path", WATCH_FOLDER, 2).alias("file"), "line_no", "line"
    )
    tables = [_row_hashes(t.get(name), name) for name in DATA_TABLES]
    return reduce(DataFrame.unionByName, [*tables, _row_hashes(lines.where("export_id is not null"), "watch_lines")])


def duplicate_loads(t) -> DataFrame:
    """Exports loaded several times, or again as a new export with the same rows.

    ``loads`` is how often the least repeated row of the export occurs.  ``same_as`` is
    the first received export of the same subject, source and device with the same set
    of rows, null for that export itself.
    """
    per_row = export_rows(t).groupBy("export_id", "first", "second").agg(F.count("*").alias("times"))
    per_export = per_row.groupBy("export_id").agg(
        F.min("times").alias("loads"),
        F.count("*").alias("distinct_rows"),
        F.bit_xor("first").alias("first"),
        F.bit_xor("second").alias("second"),
        F.bit_xor(F.xxhash64("first", "second")).alias("third"),
    )
    known = t.export_batches.select("export_id", "subject_id", "source", "device_id", "received_at").distinct()
    equal = Window.partitionBy("subject_id", "source", "device_id", "distinct_rows", "first", "second", "third")
    earliest = F.min(F.struct("received_at", "export_id")).over(equal)["export_id"]
    return (
        per_export.join(known, "export_id")
        .withColumn("same_as", earliest)
        .withColumn("same_as", F.when(F.col("same_as") != F.col("export_id"), F.col("same_as")))
        .where("loads > 1 or same_as is not null")
        .select("export_id", "loads", "same_as", "distinct_rows")
    )


def without_repeated_loads(rows: DataFrame, duplicates: DataFrame, export_id: Column | None = None) -> DataFrame:
    """A table whose repeated exports are gone and whose repeatedly loaded rows are there once.

    Rows of all other exports stay as they are, repeated ones too.
    """
    keyed = rows.withColumn("_export", F.col("export_id") if export_id is None else export_id)
    found = duplicates.select(F.col("export_id").alias("_export"), F.col("same_as").isNull().alias("kept"))
    single = keyed.join(found, "_export", "left_anti")
    several = keyed.join(found.where("kept"), "_export", "left_semi").distinct()
    return single.unionByName(several).drop("_export")
