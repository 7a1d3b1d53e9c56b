"""Publishing output tables without deleting anything.

A table folder holds immutable builds ``build=<id>/`` and an append-only
log ``_builds`` naming them in order.  Publishing writes a new build and
then appends its log row, so readers switch to it atomically; an earlier
build is never overwritten or removed, and a failed write leaves the
previous build current.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthspark.session import scratch_path


def output_folder(spark: SparkSession, name: str, given: str | None = None) -> str:
    """``given``, or else a fresh folder for ``name`` under the shared checkpoint root."""
    return given or scratch_path(spark, name)


def write_target(df: DataFrame, path: str) -> DataFrame:
    """Write a merge result to a new target folder; inputs stay untouched."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def materialised(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh scratch folder and read back.

    A join then goes by its real size: a short list of exports is sent to the tasks that read
    a large table, where a mere estimate would have the whole table shuffled.
    """
    return write_target(df, scratch_path(df.sparkSession, name))


def publish(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new build of the table at ``path``; return its folder."""
    build = f"build={time.time_ns()}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(os.path.join(path, build))
    df.sparkSession.createDataFrame(
        [(time.time_ns(), build)], "published bigint, build string"
    ).write.mode("append").parquet(os.path.join(path, "_builds"))
    return os.path.join(path, build)


def current_build(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest published build, or None."""
    try:
        log = spark.read.parquet(os.path.join(path, "_builds"))
    except AnalysisException:
        return None
    row = log.agg(F.max_by("build", "published")).first()
    return os.path.join(path, row[0]) if row and row[0] else None


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The newest published build of the table at ``path``."""
    build = current_build(spark, path)
    if build is None:
        raise FileNotFoundError(f"nothing published at {path}")
    return spark.read.parquet(build)


def read_current_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest published build, or None when nothing is published yet."""
    build = current_build(spark, path)
    return None if build is None else spark.read.parquet(build)
