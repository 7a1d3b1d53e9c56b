"""Follow exports as their files land.

Each landing table is a stream of files.  Its rows are appended to the store as they are,
every file once, also across stops and restarts: Structured Streaming's file sink keeps
that record.  Nothing stored is read or rewritten when rows arrive.

What counts is decided on reading: of rows that several exports hold, the one of the
export received last.  It doesn't matter in which order the files of an export land, or whether its
``export_batches`` row lands before, between or after them.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from healthspark.operators import counters, steps
from healthspark.operators.arrivals import newest_rows
from healthspark.operators.staging import PEDOMETER_COLUMNS
from healthspark.plans import models
from healthspark.sources import watch
from healthspark.sources.outputs import write_target
from healthspark.sources.tables import ExportTables, table_path


def follow_exports(
    spark: SparkSession,
    landing: str,
    store: str,
    tables: Sequence[str],
    files_per_batch: int | None = None,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Append the rows of all new files under ``<landing>/<table>.parquet`` to the store.

    Without ``every``, take what has landed by now and return when it is stored; with
    ``every`` such as ``"5 minutes"``, keep running and return the queries.  Tables of
    which nothing has landed yet are passed over.  ``store`` is laid out like a folder
    of raw tables.
    """
    queries = []
    for name in tables:
        try:
            schema = spark.read.parquet(table_path(landing, name)).schema
        except AnalysisException:
            continue
        files = spark.readStream.schema(schema)
        if files_per_batch:
            files = files.option("maxFilesPerTrigger", files_per_batch)
        sink = files.parquet(table_path(landing, name)).writeStream.format("parquet").option(
            "checkpointLocation", os.path.join(store, "_progress", name)
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        queries.append(sink.trigger(**trigger).start(table_path(store, name)))
    if not every:
        for query in queries:
            query.awaitTermination()
    return queries


def merged_hours(t: ExportTables) -> DataFrame:
    """Pedometer hours of all exports, each from the export received last that has it."""
    received = t.export_batches.where("source = 'paseo'").select("export_id", "received_at").distinct()
    rows = t.pedometer_hours.select(*PEDOMETER_COLUMNS).join(received, "export_id")
    keys = ["subject_id", "device_id", "_id"]
    return newest_rows(rows, keys, ["received_at", "export_id"]).select(*PEDOMETER_COLUMNS)


def merged_daily_steps(t: ExportTables) -> DataFrame:
    """Pedometer steps per subject and day over the merged hours."""
    return steps.pedometer_daily_steps(counters.hourly_steps(merged_hours(t)))


def arrived_weight_history(t: ExportTables) -> DataFrame:
    """The weight history from each subject's last received export of every source."""
    return models.weight_history(t, order_by="received_at")


def heart_rows(t: ExportTables, rejects_path: str | None = None) -> DataFrame:
    """Valid heart-rate lines, each once, however often its file was delivered.

    With ``rejects_path``, the other lines of heart files are written there.
    """
    valid, rejects = watch.split_heart_lines(t.watch_lines.dropDuplicates(["path", "line_no"]))
    if rejects_path:
        write_target(rejects, rejects_path)
    return valid.withColumn("subject_id", F.col("subject_id").cast("long"))
