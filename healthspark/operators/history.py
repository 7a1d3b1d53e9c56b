"""How the daily steps table changed over time as exports arrived.

At any moment the table rests on one export per subject and source (per device for the
pedometer): the newest of those received by then.  An export therefore counts for one stretch of
time.  Its daily totals enter when the stretch begins and leave when it ends, and adding up
what enters and leaves gives every value that a day has had.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from healthspark.functions.expressions import day_from_local_text, hour_timestamp, lenient_long
from healthspark.operators.staging import PEDOMETER_COLUMNS, PHONE_COLUMNS


def staged_stretches(batches: DataFrame, source: str, per: str) -> DataFrame:
    """``export_id, since, until`` of every export that was the newest one for some time.

    Exports received at the same moment arrive together.  An export made before one that is
    already there never counts.  ``until`` is null for the one that counts now.
    """
    made = F.struct("exported_at", "export_id")
    arrived = Window.partitionBy(per).orderBy("received_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    newest = batches.where(F.col("source") == source).withColumn("newest", F.max(made).over(arrived)["export_id"])
    next_one = F.lead("received_at").over(Window.partitionBy(per).orderBy("received_at"))
    return newest.where("newest = export_id").select("export_id", F.col("received_at").alias("since"), next_one.alias("until"))


def export_day_totals(t) -> DataFrame:
    """Steps per source, export, subject and day, for all exports that ever counted.

    Rows are shuffled once, by export and day, and repeated ones are dropped there.
    """
    day = ["export_id", "day_date"]
    stretches = {
        source: staged_stretches(t.export_batches, source, per)
        for source, per in (("paseo", "device_id"), ("healthkit", "subject_id"), ("gfit", "subject_id"))
    }
    hours = (
        t.pedometer_hours.select(*PEDOMETER_COLUMNS, (F.col("endSteps") - F.col("startSteps")).alias("steps"))
        .withColumn("day_date", F.to_date(hour_timestamp("date", "hour")))
    )
    records = (
        t.phone_records.where("record_type = 'StepCount'")
        .select(*PHONE_COLUMNS, lenient_long("value").alias("steps"), day_from_local_text("startDate").alias("day_date"))
    )
    days = t.cloud_daily_summaries.select(
        "export_id", "subject_id", F.col("day_date").alias("day"), F.col("step_count").alias("steps"),
        F.try_to_date("day_date", "yyyy-MM-dd").alias("day_date"),
    )
    totals = []
    for source, rows, key in (("paseo", hours, ["_id"]), ("healthkit", records, PHONE_COLUMNS), ("gfit", days, ["day"])):
        wanted = rows.where("steps > 0 and day_date is not null").join(stretches[source].select("export_id"), "export_id", "left_semi")
        once = wanted.repartition(*day).dropDuplicates(list(dict.fromkeys([*day, *key])))
        summed = once.groupBy(*day, "subject_id").agg(F.sum("steps").cast("long").alias("steps"))
        totals.append(summed.join(stretches[source], "export_id").withColumn("src", F.lit(source)))
    return reduce(DataFrame.unionByName, totals)


def daily_steps_versions(t) -> DataFrame:
    """Every value of each subject's day and source, with the time for which it held.

    Returns ``subject_id, day_date, src, step_count, valid_from, valid_to``; ``valid_to`` is
    null while a value still holds.
    """
    change = lambda at, sign: F.struct(F.col(at).alias("at"), (sign * F.col("steps")).alias("steps"), F.lit(sign).alias("exports"))
    row = ["subject_id", "day_date", "src"]
    moments = (
        export_day_totals(t)
        .select(*row, F.explode(F.array(change("since", 1), change("until", -1))).alias("change"))
        .where("change.at is not null")
        .groupBy(*row, "change.at")
        .agg(F.sum("change.steps").alias("steps"), F.sum("change.exports").alias("exports"))
    )
    ordered = Window.partitionBy(*row).orderBy("at")
    # Null where no export gives the day any steps.
    value = F.when(F.sum("exports").over(ordered) > 0, F.sum("steps").over(ordered))
    values = moments.withColumn("step_count", value).withColumn("before", F.lag("step_count").over(ordered))
    altered = values.where(~F.col("step_count").eqNullSafe(F.col("before")))
    return (
        altered.withColumn("valid_to", F.lead("at").over(ordered))
        .where("step_count is not null")
        .select(*row, "step_count", F.col("at").alias("valid_from"), "valid_to")
    )
