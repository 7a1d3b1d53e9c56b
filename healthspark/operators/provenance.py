"""Import provenance and arrival-order diagnostics over export metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROVENANCE_COLUMNS = ("subject_id", "tool_name", "latest_version", "creation_time", "latest_import")


def provenance_from_imports(imports: DataFrame) -> DataFrame:
    """One row per (subject, tool): last version, first and last import.

    Imports apply in ``received_at`` order, ties by the smaller export id;
    the closed form is a keyed aggregate with partial aggregation.
    """
    return imports.groupBy("subject_id", "tool_name").agg(
        F.max_by("tool_version", F.struct("received_at", "export_id")).alias("latest_version"),
        F.min("received_at").alias("creation_time"),
        F.max("received_at").alias("latest_import"),
    )


def upsert_provenance(stored: DataFrame | None, imports: DataFrame) -> DataFrame:
    """Merge new imports into a stored provenance table.

    A new (subject, tool) is inserted; an existing one takes the new
    version and last import time and keeps its ``creation_time``.
    """
    fresh = provenance_from_imports(imports)
    if stored is None:
        return fresh.select(*PROVENANCE_COLUMNS)
    s = stored.alias("s")
    n = fresh.alias("n")
    newer = F.col("n.latest_import") >= F.col("s.latest_import")
    return s.join(n, ["subject_id", "tool_name"], "full_outer").select(
        "subject_id",
        "tool_name",
        F.when(F.col("n.latest_version").isNull(), F.col("s.latest_version"))
        .when(F.col("s.latest_version").isNull() | newer, F.col("n.latest_version"))
        .otherwise(F.col("s.latest_version"))
        .alias("latest_version"),
        F.least("s.creation_time", "n.creation_time").alias("creation_time"),
        F.greatest("s.latest_import", "n.latest_import").alias("latest_import"),
    )


# Width of the time buckets that bound the late-export band join.
TRANSIT_BUCKET_SECONDS = 7 * 86400


def late_exports(batches: DataFrame) -> DataFrame:
    """Exports overtaken by a newer export of the same subject, source and
    device that arrived earlier.

    f overtakes e when ``exported_at(f) > exported_at(e)`` and
    ``received_at(f) < received_at(e)``.  A file is made before it lands,
    so such an f was made while e was in transit: the join matches e only
    with exports made in the weekly buckets spanning e's transit, never all
    pairs of a device.  The rare exports stamped as made after they landed
    are matched against their whole group instead, so the count stays exact.
    """
    group = ["subject_id", "source", "device_id"]
    cols = ["export_id", *group, "exported_at", "received_at"]
    b = batches.select(*cols)
    w = F.lit(TRANSIT_BUCKET_SECONDS)
    made = F.floor(F.unix_seconds("exported_at") / w)
    landed = F.floor(F.unix_seconds("received_at") / w)
    transit = b.withColumn(
        "bucket",
        F.explode(F.when(landed >= made, F.sequence(made, landed)).otherwise(F.array())),
    )
    consistent = b.filter(F.col("exported_at") <= F.col("received_at"))
    odd = b.filter(F.col("exported_at") > F.col("received_at"))

    def overtakes(e: DataFrame, f: DataFrame, on_bucket: bool) -> DataFrame:
        e, f = e.alias("e"), f.alias("f")
        cond = (
            (F.col("e.subject_id") == F.col("f.subject_id"))
            & (F.col("e.source") == F.col("f.source"))
            & F.col("e.device_id").eqNullSafe(F.col("f.device_id"))
            & (F.col("f.exported_at") > F.col("e.exported_at"))
            & (F.col("f.received_at") < F.col("e.received_at"))
        )
        if on_bucket:
            cond = cond & (F.col("e.bucket") == F.col("f.bucket"))
        return e.join(f, cond).select(F.col("e.export_id").alias("export_id"), F.col("f.export_id").alias("by"))

    pairs = overtakes(transit, consistent.withColumn("bucket", made), True).unionByName(
        overtakes(b, odd, False)
    )
    counts = pairs.groupBy("export_id").agg(F.count_distinct("by").alias("overtaken_by"))
    return b.join(counts, "export_id").select(
        "export_id", "subject_id", "source", "exported_at", "received_at",
        F.col("overtaken_by").cast("bigint"),
    )
