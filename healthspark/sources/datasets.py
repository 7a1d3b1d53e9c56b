"""Writing merge targets: table descriptors and the data they describe.

A target folder holds ``_descriptors`` (one row per declared column, keyed
by target export) and one folder per table under its declared name, with the
target and source export as columns.  Field metadata carries each column's key position and
not-null flag, so a copy read back keeps its descriptors and a later merge
of the same table is not refused for lost keys.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from healthspark.sources.declared import BINDINGS, STORED_KEYS, bind, raw_name


def column_metadata(descriptors: DataFrame, source: str, table: str) -> dict[str, dict]:
    """Key position and not-null flag of each column of one table.

    Spark reduces the descriptors to one row per column name before they
    reach the driver, so this is bounded by the table's width.
    """
    rows = (
        descriptors.filter((F.col("source") == source) & (F.col("table_name") == table))
        .groupBy("name")
        .agg(F.max("pk").alias("pk"), F.max(F.col("notnull").cast("int")).alias("notnull"))
        .collect()
    )
    return {r["name"]: {"pk": int(r["pk"]), "notnull": bool(r["notnull"])} for r in rows}


def with_metadata(df: DataFrame, meta: dict[str, dict]) -> DataFrame:
    """Attach key and not-null descriptors to columns as field metadata."""
    return df.select(
        *[F.col(c).alias(c, metadata=meta[c]) if c in meta else F.col(c) for c in df.columns]
    )


def write_tables(descriptors: DataFrame, tables, target: str) -> None:
    """Write descriptors and the stored rows of every described table to a new target.

    ``descriptors`` has ``source, export_id, target_export_id, table_name``
    and the column descriptors; ``export_id`` names the export whose rows
    are copied.  A keyed table holds each key of an export once, also when the
    export was loaded twice.  Tables without stored rows get descriptors only.
    An existing target is refused.
    """
    path = os.path.join(target, "_descriptors")
    descriptors.write.mode("errorifexists").parquet(path)
    descriptors = descriptors.sparkSession.read.parquet(path)
    # Distinct (source, table) pairs: bounded by the declared catalogue.
    pairs = descriptors.select("source", "table_name").distinct().collect()
    for source, table in pairs:
        if (source, raw_name(table)) not in BINDINGS:
            continue
        owners = (
            descriptors.filter((F.col("source") == source) & (F.col("table_name") == table))
            .select("export_id", "target_export_id")
            .distinct()
        )
        data = bind(tables, source, table).join(owners, "export_id")
        key = STORED_KEYS.get(BINDINGS[source, raw_name(table)][0])
        if key:
            data = data.dropDuplicates(["target_export_id", "export_id", key])
        data = data.sortWithinPartitions("target_export_id", "export_id")
        with_metadata(data, column_metadata(descriptors, source, table)).write.mode(
            "errorifexists"
        ).parquet(os.path.join(target, table))


def read_metadata(df: DataFrame) -> dict[str, str]:
    """Field metadata of a DataFrame as JSON text per column."""
    return {f.name: json.dumps(f.metadata, sort_keys=True) for f in df.schema.fields}
