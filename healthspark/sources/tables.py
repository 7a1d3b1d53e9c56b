"""Load the raw export tables that importers land as Parquet.

Each table is one Parquet dataset ``<root>/<name>.parquet``.  Readers stay
lazy so Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from healthspark.session import limit_task_sizes

RAW_TABLES = (
    "export_batches",
    "export_schemas",
    "pedometer_hours",
    "phone_records",
    "cloud_daily_summaries",
    "cloud_weights",
    "scale_measurements",
    "watch_lines",
)


def table_path(root: str, name: str) -> str:
    """Path of one raw table's Parquet dataset under a data-set folder."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table from a data-set folder."""
    return spark.read.parquet(table_path(root, name))


class ExportTables:
    """Lazy accessor for the raw tables of one data-set folder.

    ``tables.pedometer_hours`` reads ``<root>/pedometer_hours.parquet`` on
    first use and caches the DataFrame object (not its data).  Jobs on these
    tables take small pieces of each file and shuffle, so that large tables fit.
    """

    def __init__(self, spark: SparkSession, root: str):
        limit_task_sizes(spark)
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "root"):
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)


# Partition layout for landed tables: the column and how it is derived.
# Pedometer hours by packed month (day ranges prune months), phone records
# by record type (each staged model reads one type).
LAYOUT = {
    "pedometer_hours": ("month", "date div 100", ("device_id", "_id")),
    "phone_records": ("record_type", None, ("subject_id", "startDate")),
}


def land_partitioned(spark: SparkSession, src_root: str, dst_root: str) -> None:
    """Copy raw tables into ``dst_root`` in the partition layout.

    Rows are dealt out in ranges of partition value and lookup keys, so that a
    large partition is written by many tasks, and sorted inside each file, so Parquet min/max statistics prune row groups
    as well as partitions.  Tables without a layout are copied as they are.
    """
    from pyspark.sql import functions as F

    for name in RAW_TABLES:
        df = read_table(spark, src_root, name)
        target = table_path(dst_root, name)
        if name not in LAYOUT:
            df.write.mode("errorifexists").parquet(target)
            continue
        col, expr, sort_keys = LAYOUT[name]
        if expr is not None:
            df = df.withColumn(col, F.expr(expr))
        (
            df.repartitionByRange(col, *sort_keys)
            .sortWithinPartitions(col, *sort_keys)
            .write.mode("errorifexists")
            .partitionBy(col)
            .parquet(target)
        )
