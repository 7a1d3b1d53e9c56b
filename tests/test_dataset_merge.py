"""Whole-dataset merges on a few made-up exports, against rows worked out by hand."""

import datetime as dt
import os

import pytest
from healthspark.plans import dataset_jobs

HOURS = "_id bigint, export_id bigint, subject_id bigint, device_id bigint, date bigint, hour bigint, startSteps bigint, endSteps bigint"


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Exports 1 to 4 of one device: 2 overlaps 1, 3 has another schema, 4 is new; 2 was loaded twice."""
    folder = str(tmp_path_factory.mktemp("exports"))
    day = dt.datetime(2024, 1, 1)
    column = lambda e, cid, name, pk, table="hours", kind="INTEGER": (e, table, cid, name, kind, pk, pk)
    schemas = [column(e, 0, "_id", 1) for e in (1, 2, 4)] + [column(3, 0, "_id", 1, kind="TEXT")]
    schemas += [column(e, 1, "endSteps", 0) for e in (1, 2, 3, 4)]
    schemas += [column(5, 0, "value", 0, "rStepCount"), column(6, 0, "value", 0, "rStepCount"), column(6, 1, "unit", 0, "rStepCount")]
    hour = lambda e, i, end: (i, e, 7, 70, 20240101, i, 0, end)
    second = [hour(2, 2, 25), hour(2, 3, 30)]
    record = lambda e, value: (e, 8, "StepCount", "phone", "count", "", "", "", value)
    tables = {
        "export_batches": (
            [(e, 7, "paseo", 70, day + dt.timedelta(e)) for e in (1, 2, 3, 4)] + [(e, 8, "healthkit", None, day + dt.timedelta(e)) for e in (5, 6)],
            "export_id bigint, subject_id bigint, source string, device_id bigint, exported_at timestamp",
        ),
        "export_schemas": (schemas, "export_id bigint, table_name string, cid bigint, name string, type string, notnull bigint, pk bigint"),
        "pedometer_hours": ([hour(1, 1, 10), hour(1, 2, 20), *second, *second, hour(3, 9, 90), hour(4, 4, 40)], HOURS),
        "phone_records": (
            [record(5, "3"), record(5, "3"), record(6, "4")],
            "export_id bigint, subject_id bigint, record_type string, sourceName string, unit string, creationDate string, startDate string, endDate string, value string",
        ),
        "cloud_daily_summaries": ([], "export_id bigint, subject_id bigint, day_date string"),
        "cloud_weights": ([], "weight_id bigint, export_id bigint, subject_id bigint"),
        "scale_measurements": ([], "measurement_id bigint, export_id bigint, subject_id bigint"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_each_policy_merges_rows_of_accepted_exports(spark, root, scratch_dir):
    out = os.path.join(scratch_dir, "merged")
    rows = {(r.policy, r.table_name, r.record_key, r.export_id, r.row_count) for r in dataset_jobs.dataset_merge_build(spark, root, out).collect()}
    hours = {
        "replace": {("1", 1), ("2", 2), ("3", 2), ("4", 4)},
        "ignore": {("1", 1), ("2", 1), ("3", 2), ("4", 4)},
        "abort": {("1", 1), ("2", 1), ("4", 4)},
    }
    expected = {(p, "hours", k, e, 1) for p, kept in hours.items() for k, e in kept}
    # Phone export 6 declares one more column than 5, so the merge plan leaves it out.
    assert rows == expected | {(p, "rStepCount", None, 5, 2) for p in hours}
    read = lambda name: {tuple(r) for r in spark.read.parquet(os.path.join(out, name)).collect()}
    assert read("skipped_exports") == {(3, "hours"), (6, "rStepCount")}
    assert read("rejected_tables") == {(2, "hours", 1)}
    assert {r[-1] for r in spark.read.parquet(os.path.join(out, "replace/pedometer_hours")).select("endSteps").collect()} == {10, 25, 30, 40}


def test_clone_holds_each_key_once_and_refuses_a_second_run(spark, root, scratch_dir):
    out = os.path.join(scratch_dir, "clone")
    dataset_jobs.clone_dataset(spark, root, out)
    assert sorted(r._id for r in spark.read.parquet(os.path.join(out, "hours")).collect()) == [1, 2]
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        dataset_jobs.clone_dataset(spark, root, out)
    assert spark.read.parquet(os.path.join(out, "hours")).count() == 2


def test_added_columns_are_null_in_rows_of_older_exports(spark, root):
    rows = dataset_jobs.migration_merge(spark, root).where("table_name = 'rStepCount'").collect()
    got = sorted((r.export_id, tuple(map(tuple, r.record))) for r in rows)
    old = (5, (("value", "3"), ("unit", None)))
    assert got == [old, old, (6, (("value", "4"), ("unit", "count")))]
