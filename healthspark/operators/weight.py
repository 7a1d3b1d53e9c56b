"""Weight history: phone, cloud and scale weights as one bag of rows.

No unit conversion and no reconciliation: pounds stay pounds and each
source keeps its own rows.  ``dt`` stays text in the source's format; the
typed view adds the UTC instant it denotes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from healthspark.functions.expressions import (
    cloud_noon_text,
    lenient_double,
    offset_colon_text,
    parse_instant,
)
from healthspark.operators.staging import latest_exports, rows_of_exports

WEIGHT_COLUMNS = ("subject_id", "dt", "weight_kg", "src")


def phone_weight(body_mass: DataFrame) -> DataFrame:
    """Body-mass records with offset-normalised time text and lenient value."""
    return body_mass.select(
        "subject_id",
        offset_colon_text("startDate").alias("dt"),
        lenient_double("value").alias("weight_kg"),
        F.lit("healthkit").alias("src"),
    )


def cloud_weight_summary(
    staged_days: DataFrame, weights: DataFrame, batches: DataFrame | None = None,
    order_by: str = "exported_at",
) -> DataFrame:
    """Cloud days joined to their weighing in the same export.

    Days whose ``weight_id`` is null or finds no weight row drop out.  When
    ``batches`` is given the weight rows are first narrowed to the staged
    exports, so de-duplication shuffles only those.
    """
    if batches is not None:
        weights = rows_of_exports(weights, latest_exports(batches, "gfit", order_by=order_by))
    w = weights.select("export_id", "weight_id", "average_kilo").dropDuplicates(
        ["export_id", "weight_id"]
    )
    return staged_days.join(w, ["export_id", "weight_id"], "inner").select(
        "subject_id", "day_date", "heart_point", "average_kilo"
    )


def cloud_weight(summary: DataFrame) -> DataFrame:
    """Cloud daily averages placed at 10:00 UTC of their day."""
    return summary.select(
        "subject_id",
        cloud_noon_text("day_date").alias("dt"),
        F.col("average_kilo").alias("weight_kg"),
        F.lit("gfit").alias("src"),
    )


def scale_weight(staged_scale: DataFrame) -> DataFrame:
    """Scale rows of type exactly 'weight', time text passed through."""
    return staged_scale.filter(F.col("type") == F.lit("weight")).select(
        "subject_id",
        F.col("datetime").alias("dt"),
        F.col("value").alias("weight_kg"),
        F.lit("openscale").alias("src"),
    )


def weight_history(*branches: DataFrame) -> DataFrame:
    """Bag union of weight branches; repeated rows stay."""
    out = None
    for b in branches:
        b = b.select(*WEIGHT_COLUMNS)
        out = b if out is None else out.unionByName(b)
    return out


def typed_weight(history: DataFrame) -> DataFrame:
    """Weight history with the UTC ``instant`` its time text denotes."""
    return history.select(
        "subject_id", "dt", parse_instant("dt").alias("instant"), "weight_kg", "src"
    )
