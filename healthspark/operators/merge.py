"""Merging overlapping exports of one dataset under a conflict policy.

A subject's exports are applied in export order (``exported_at``, ties by
the smaller ``export_id``).  Rows are keyed; identical repeated rows of one
export count once.

* replace: each key ends with the row of the last export holding it;
* ignore: each key keeps the row of the first export holding it;
* abort: an export that would overwrite a stored key, or holds one key
  with two different rows, is rejected whole; later exports meet the
  unchanged target;
* keyless tables append every row under any policy.

Replace and ignore are order statistics per key (``max_by`` / ``min_by``),
one aggregate with map-side partial aggregation.  Abort is inherently
sequential; it decides the exports of all subjects in parallel rounds, working
on the sets of exports that share keys and cutting lineage with reliable checkpoints after
every round.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from healthspark.session import cut_lineage


def export_order(batches: DataFrame, source: str, per: Sequence[str] = ("subject_id",)) -> DataFrame:
    """Exports of ``source`` with their 1-based merge rank per group.

    Export metadata holds one row per export, so the per-group window is
    over exports, not data rows.
    """
    w = Window.partitionBy(*per).orderBy("exported_at", "export_id")
    return batches.filter(F.col("source") == F.lit(source)).select(
        "export_id", "exported_at", F.row_number().over(w).cast("bigint").alias("merge_rank")
    )


def merge_by_order(
    rows: DataFrame,
    order: DataFrame,
    key: Sequence[str],
    policy: str,
) -> DataFrame:
    """Replace (last wins) or ignore (first wins) in one keyed aggregate."""
    cols = rows.columns
    # Copies of a row are identical, so picking among them needs no distinct.
    d = rows.join(order.select("export_id", "merge_rank"), "export_id")
    pick = F.max_by if policy == "replace" else F.min_by
    if policy not in ("replace", "ignore"):
        raise ValueError(f"unknown policy {policy!r}")
    winner = pick(F.struct(*cols), F.struct("merge_rank", "export_id")).alias("w")
    return d.groupBy(*key).agg(winner).select("w.*")


def merge_keyless(rows: DataFrame) -> DataFrame:
    """Tables without a key: nothing conflicts, every row is appended."""
    return rows


def key_sets(keys: DataFrame) -> DataFrame:
    """Keys with the same ``holders`` (an array of ``merge_rank, export_id``) counted as one.

    Keys of a single export are left out: they never conflict.
    """
    return keys.where(F.size("holders") > 1).groupBy("holders").agg(F.count("*").alias("keys"))


def rejected_exports(sets: DataFrame, internal: DataFrame) -> DataFrame:
    """``export_id, conflicting_keys`` of the exports that the abort policy rejects.

    ``sets`` are the keys shared by exports (see :func:`key_sets`), ``internal`` the exports
    rejected already because they hold keys with different rows.

    The accepted exports are the first-in-order independent set of the "shares a
    key" relation, computed here in parallel rounds without listing export
    pairs: per set of keys, the earliest accepted holder and the earliest holder not
    yet rejected are two aggregates.  An undecided export is rejected once an
    earlier holder of one of its keys is accepted, and accepted once it is
    the earliest non-rejected holder of every key it holds.  Each round
    decides at least the earliest undecided export of every group, usually
    far more, so rounds are few.  Overlapping exports share long runs of keys, so
    there are far fewer sets than keys; state is checkpointed every round.
    """
    internal = cut_lineage(internal)
    numbered = sets.withColumn("key_set", F.monotonically_increasing_id())
    holders = cut_lineage(numbered.select("key_set", "keys", F.inline("holders")))
    status = internal.select("export_id", F.lit(False).alias("accepted"))
    already_landed = F.sum(F.when(F.col("first_accepted") < F.col("merge_rank"), F.col("keys")).otherwise(0))
    while True:
        h = holders.join(status, "export_id", "left")
        per_set = h.groupBy("key_set").agg(
            F.min(F.when(F.col("accepted"), F.col("merge_rank"))).alias("first_accepted"),
            F.min(F.when(F.coalesce(F.col("accepted"), F.lit(True)), F.col("merge_rank"))).alias(
                "first_live"
            ),
        )
        undecided = h.filter(F.col("accepted").isNull()).join(per_set, "key_set")
        verdict = undecided.groupBy("export_id").agg(
            already_landed.alias("landed"),
            F.bool_and(F.col("first_live") == F.col("merge_rank")).alias("earliest"),
        )
        decided = verdict.filter((F.col("landed") > 0) | F.col("earliest")).select(
            "export_id", (F.col("landed") == 0).alias("accepted")
        )
        decided = cut_lineage(decided)
        if decided.isEmpty():
            break
        status = cut_lineage(status.unionByName(decided))
    # Conflicting keys of exports rejected for landed keys, counted against
    # the final set of accepted exports (all earlier ones are decided).
    h = holders.join(status, "export_id", "left")
    first_accepted = h.groupBy("key_set").agg(
        F.min(F.when(F.col("accepted"), F.col("merge_rank"))).alias("first_accepted")
    )
    landed = (
        h.filter(~F.col("accepted"))
        .join(internal.select("export_id"), "export_id", "left_anti")
        .join(first_accepted, "key_set")
        .groupBy("export_id")
        .agg(already_landed.alias("conflicting_keys"))
    )
    return cut_lineage(internal.unionByName(landed))


def merge_abort(
    rows: DataFrame,
    order: DataFrame,
    key: Sequence[str],
    group: Sequence[str] = ("subject_id",),
    table: str = "hours",
) -> tuple[DataFrame, DataFrame]:
    """Abort policy: returns (merged rows, one report row per rejected export).

    Sequentially, an export is accepted when it holds no key twice with
    different rows and none of its keys was landed by an accepted earlier
    export (see :func:`rejected_exports`).

    The report has ``export_id, table, conflicting_keys``: keys repeated with
    different rows in the export, or already landed by an accepted export.
    """
    key = list(key)
    group = list(group)
    cols = rows.columns
    ranked = rows.join(order.select("export_id", "merge_rank"), "export_id")
    values = F.struct(*[c for c in cols if c not in ("export_id", *group, *key)])
    # One row per (export, key); versions differ when the export holds the
    # key with two different rows (copies compare equal).
    keyed = cut_lineage(
        ranked.groupBy("export_id", "merge_rank", *group, *key).agg(
            (F.min(values) != F.max(values)).alias("clash")
        )
    )
    internal = (
        keyed.filter("clash").groupBy("export_id").agg(F.count("*").alias("conflicting_keys"))
    )
    holders = F.sort_array(F.collect_list(F.struct("merge_rank", "export_id"))).alias("holders")
    shared = keyed.dropna(subset=[*group, *key]).groupBy(*group, *key).agg(holders)
    rejected = rejected_exports(key_sets(shared), internal)
    merged = (
        ranked.select(*cols)
        .join(rejected.select("export_id"), "export_id", "left_anti")
        .dropDuplicates(["export_id", *key])
    )
    report = rejected.select("export_id", F.lit(table).alias("table"), "conflicting_keys")
    return merged, report


def overlap_conflicts(rows: DataFrame, key: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """Keys that different exports hold with different values (nulls equal).

    Distinct counts are planned by Spark as a two-level aggregate, so a key
    repeated by many exports is combined map-side before the final count.
    """
    return (
        rows.groupBy(*key)
        .agg(
            F.max("subject_id").alias("subject_id"),
            F.count_distinct(F.struct(*value_cols)).alias("versions"),
            F.count_distinct("export_id").alias("exports"),
            F.min("endSteps").alias("min_end"),
            F.max("endSteps").alias("max_end"),
        )
        .filter(F.col("versions") > 1)
    )
