"""Repeated loads, overlapping records, changed schemas and past values, on small made-up exports."""

import datetime as dt
import os

from healthspark.operators import duplicates
from healthspark.plans import duplicate_jobs, output_jobs
from healthspark.sources.tables import ExportTables, table_path
from tests.helpers import data_root


def test_repeated_loads_leave_their_rows_once(spark, scratch_dir):
    day = dt.datetime(2024, 1, 1)
    weight = lambda e, i, kilo: (i, e, 7, kilo)
    rows = [
        weight(1, 1, 70.0), weight(1, 2, None),
        weight(2, 2, None), weight(2, 1, 70.0),  # as 1, in another order
        weight(3, 1, None), weight(3, 2, 70.0), weight(3, 1, None), weight(3, 2, 70.0),  # loaded twice, nulls elsewhere
        weight(4, 1, 71.0), weight(4, 2, 72.0), weight(4, 2, 72.0),  # one stray repeat
    ]
    tables = {
        "export_batches": (
            [(e, 7, "gfit", None, day + dt.timedelta(e)) for e in (1, 2, 3, 4)],
            "export_id bigint, subject_id bigint, source string, device_id bigint, received_at timestamp",
        ),
        "cloud_weights": (rows, "weight_id bigint, export_id bigint, subject_id bigint, average_kilo double"),
        "watch_lines": (
            [(f"exports/subject_id=5/bangle_{e}/a.csv", i, "x") for e in (8, 9) for i in (1, 2)], "path string, line_no bigint, line string",
        ),
        **{name: ([], "export_id bigint, subject_id bigint, v string") for name in ("pedometer_hours", "phone_records", "cloud_daily_summaries", "scale_measurements")},
    }
    watches = [(e, 5, "bangle", None, day + dt.timedelta(20 - e)) for e in (8, 9)]
    tables["export_batches"][0].extend(watches)
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(table_path(scratch_dir, name))
    out = os.path.join(scratch_dir, "single")
    result = duplicate_jobs.duplicate_loads(spark, scratch_dir, out)
    assert {tuple(r) for r in result.collect()} == {(2, 1, 1, 2), (3, 2, None, 2), (8, 1, 9, 2)}
    # Known to be small, so that no table is shuffled to be joined with it.
    assert result._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 5_000
    t = ExportTables(spark, out)
    left = {r.export_id: r["count"] for r in t.cloud_weights.groupBy("export_id").count().collect()}
    assert left == {1: 2, 3: 2, 4: 3}
    assert {r[0] for r in t.watch_lines.select(duplicates.watch_export()).collect()} == {9}


def _steps(source, begun, ended, value):
    return 1, source, f"2024-01-01 {begun} +0000", f"2024-01-01 {ended} +0000", value


def test_values_that_hold_now_are_the_daily_steps(spark):
    root = data_root("sf0.01")
    columns = ["subject_id", "day_date", "src", "step_count"]
    now = output_jobs.daily_steps_versions(spark, root).where("valid_to is null").select(columns)
    daily = output_jobs.daily_steps_build(spark, root).where("day_date is not null").select(columns)
    held = sorted(map(tuple, now.collect()))
    assert held and held == sorted(map(tuple, daily.collect()))
