"""Daily step series per subject, day and source, and views over them.

Three sources are summed to days separately and put side by side in one
bag union; they are never reconciled, so adding over ``src`` double-counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from healthspark.functions.expressions import day_from_local_text, hour_timestamp, lenient_long
from healthspark.operators.windows import row_numbers

DAILY_STEPS_COLUMNS = ("subject_id", "day_date", "step_count", "src")
SOURCES = ("paseo", "healthkit", "gfit")


def pedometer_daily_steps(hourly: DataFrame) -> DataFrame:
    """Positive hourly steps summed per subject and local day.

    Rows whose hour could not be placed sum into one null-day row.
    """
    return (
        hourly.filter(F.col("steps_in_hour") > 0)
        .groupBy("subject_id", F.to_date("start_hour").alias("day_date"))
        .agg(F.sum("steps_in_hour").cast("bigint").alias("step_count"))
        .withColumn("src", F.lit("paseo"))
    )


DAY = "__day"


def day_clusters() -> dict:
    """Clustering of counter rows by device and local day.

    An account may own very many devices, so its hours must not meet by subject.
    """
    return {"device_id": F.col("device_id"), DAY: F.to_date(hour_timestamp("date", "hour"))}


def pedometer_daily_steps_clustered(staged: DataFrame) -> DataFrame:
    """Daily sums of counter rows already clustered by ``day_clusters()``.

    Each device's day is summed inside that partitioning; only these few sums are
    shuffled to add up the devices of a subject.
    """
    steps_in_hour = F.col("endSteps") - F.col("startSteps")
    return (
        staged.filter(steps_in_hour > 0)
        .groupBy("device_id", DAY, "subject_id")
        .agg(F.sum(steps_in_hour).alias("steps"))
        .groupBy("subject_id", DAY)
        .agg(F.sum("steps").cast("bigint").alias("step_count"))
        .select("subject_id", F.col(DAY).alias("day_date"), "step_count", F.lit("paseo").alias("src"))
    )


def phone_day_clusters() -> dict:
    """Clustering of phone records by subject and local start day."""
    return {"subject_id": F.col("subject_id"), DAY: day_from_local_text("startDate")}


def phone_daily_steps(step_records: DataFrame) -> DataFrame:
    """Phone step records truncated to integers, positives summed per local
    start day (the offset is ignored, so no record moves to another day).

    Records already clustered by ``phone_day_clusters()`` are summed without
    another exchange.
    """
    day = F.col(DAY) if DAY in step_records.columns else day_from_local_text("startDate")
    return (
        step_records.select("subject_id", day.alias(DAY), lenient_long("value").alias("steps"))
        .filter(F.col("steps") > 0)
        .groupBy("subject_id", DAY)
        .agg(F.sum("steps").cast("bigint").alias("step_count"))
        .select("subject_id", F.col(DAY).alias("day_date"), "step_count", F.lit("healthkit").alias("src"))
    )


def cloud_daily_steps(summary: DataFrame) -> DataFrame:
    """Cloud days with a positive step count, as they are."""
    return summary.filter(F.col("step_count") > 0).select(
        "subject_id",
        F.try_to_date("day_date", "yyyy-MM-dd").alias("day_date"),
        F.col("step_count").cast("bigint").alias("step_count"),
        F.lit("gfit").alias("src"),
    )


def daily_steps(*branches: DataFrame) -> DataFrame:
    """Bag union of daily step branches, aligned by column name."""
    out = None
    for b in branches:
        b = b.select(*DAILY_STEPS_COLUMNS)
        out = b if out is None else out.unionByName(b)
    return out


def steps_for_source(daily: DataFrame, src: str) -> DataFrame:
    """One source's daily series; an unknown source gives no rows."""
    return daily.filter(F.col("src") == F.lit(src))


def series_by_source(daily: DataFrame) -> DataFrame:
    """One date-ordered array of (day_date, step_count) per subject and source.

    A series is bounded by the calendar (one entry per day), so collecting
    it per group is safe; the sort happens inside the array.
    """
    return daily.groupBy("subject_id", "src").agg(
        F.sort_array(F.collect_list(F.struct("day_date", "step_count"))).alias("points")
    )


def source_agreement_daily(daily: DataFrame) -> DataFrame:
    """Days covered by at least two sources, their counts side by side."""
    dated = daily.filter(F.col("day_date").isNotNull())
    return (
        dated.groupBy("subject_id", "day_date")
        .agg(
            *[
                F.max(F.when(F.col("src") == s, F.col("step_count"))).alias(f"{s}_steps")
                for s in SOURCES
            ],
            F.count_distinct("src").alias("sources"),
            (F.max("step_count") - F.min("step_count")).alias("spread"),
        )
        .filter(F.col("sources") >= 2)
    )


def subject_coverage(daily: DataFrame) -> DataFrame:
    """Span of days with steps per subject and source, and the holes in it."""
    dated = daily.filter(F.col("day_date").isNotNull())
    return (
        dated.groupBy("subject_id", "src")
        .agg(
            F.min("day_date").alias("first_day"),
            F.max("day_date").alias("last_day"),
            F.count_distinct("day_date").alias("days"),
        )
        .withColumn(
            "missing_days",
            (F.datediff("last_day", "first_day") + 1 - F.col("days")).cast("bigint"),
        )
    )


def step_quantiles_approx(daily: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 95th percentile of daily steps per source.

    ``percentile_approx`` keeps a bounded sketch per partition and merges
    them, so no group is sorted whole; its rank error is ``1/accuracy``.
    """
    return daily.groupBy("src").agg(
        F.count("*").alias("n"),
        *[
            F.percentile_approx("step_count", p, accuracy).cast("bigint").alias(name)
            for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.95, "q95"))
        ],
    )


def active_subjects_approx(daily: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct subjects per day and source (HyperLogLog++)."""
    return (
        daily.filter(F.col("day_date").isNotNull())
        .groupBy("day_date", "src")
        .agg(F.approx_count_distinct("subject_id", rsd).alias("subjects"))
    )


def ordered_daily_steps(daily: DataFrame) -> DataFrame:
    """Daily steps with each row's 1-based position per subject.

    Order: day (null first), then source.  Positions are numbered in two
    levels by month (see :func:`row_numbers`), so a subject's history is
    never numbered in one task.
    """
    month = F.coalesce(F.date_format("day_date", "yyyyMM").cast("int"), F.lit(-1))
    order = [F.col("day_date").asc_nulls_first(), F.col("src").asc_nulls_first()]
    return row_numbers(daily, ["subject_id"], order, month, "pos").select(
        "subject_id", "pos", "day_date", "step_count", "src"
    )


def preview(ordered: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows of each subject's ordered output."""
    return ordered.filter(F.col("pos") <= n)
