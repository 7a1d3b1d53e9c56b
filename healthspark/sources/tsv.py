"""Tab-separated export of hourly steps, one file per subject."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_tsv_lines(rows: DataFrame) -> DataFrame:
    """Give each subject's rows their 1-based line, ordered by time.

    Ties on ``time`` are broken by ``device_id`` then ``source_id``.  The
    window holds one subject's rows of the exported range only.
    """
    w = Window.partitionBy("subject_id").orderBy("time", "device_id", "source_id")
    return rows.select(
        "subject_id",
        F.row_number().over(w).cast("bigint").alias("line"),
        "time",
        "steps",
    )


def write_subject_tsv(lines: DataFrame, out_dir: str) -> None:
    """Write one TSV file per subject under ``out_dir/subject_id=<n>/``.

    Rows are clustered by subject and sorted by line inside each task, so
    every subject's file is written by one task in line order, with the
    ``time``/``steps`` header that the CSV writer emits per file.
    """
    (
        lines.repartition("subject_id")
        .sortWithinPartitions("subject_id", "line")
        .select("subject_id", "time", "steps")
        .write.mode("errorifexists")
        .partitionBy("subject_id")
        .option("sep", "\t")
        .option("header", True)
        .csv(out_dir)
    )
