"""Session helpers shared by the jobs: the reliable checkpoint folder and the size of tasks."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


#: Compressed bytes that one task takes from a shuffle.  Sorted and grouped, export rows
#: need up to 70 times as much memory.
SHUFFLE_BYTES = 8 << 20
#: Pieces that a shuffle is cut into, before small ones are put together again: few pieces
#: can't be cut further, so that each would grow with the tables.
SHUFFLE_PIECES = 1000
#: Bytes of files that one task reads.  It holds what it sorts for that many pieces.
READ_BYTES = 16 << 20


def limit_task_sizes(spark: SparkSession) -> None:
    """Let the number of tasks grow with the tables, not the memory of each, for this session."""
    pieces = max(SHUFFLE_PIECES, int(spark.conf.get("spark.sql.shuffle.partitions")))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(SHUFFLE_BYTES))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(pieces))
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(READ_BYTES))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    The setting is read from the session.  Only a local-mode session (one
    machine, where a local folder is shared by every task) without the
    setting gets a fresh folder of its own; a cluster session without it is
    an error, because executors need a folder they all see.
    """
    sc = spark.sparkContext
    conf_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not conf_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        conf_dir = tempfile.mkdtemp(prefix="healthspark-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", conf_dir)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(conf_dir)
    return conf_dir


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job's tables."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the reliable checkpoint folder.

    Reliable checkpoints survive executor loss, unlike local checkpoints,
    and keep iterative jobs from growing an ever longer plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
