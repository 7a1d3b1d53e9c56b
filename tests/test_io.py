import glob
import json
import os

import pytest

from healthspark.plans import counter_jobs, dataset_jobs, import_jobs, merge_jobs
from healthspark.sources.datasets import read_metadata
from healthspark.sources.outputs import read_current
from tests.helpers import data_root


def test_tsv_files_per_subject_with_header(spark, scratch_dir):
    root = data_root("sf0.001")
    out = os.path.join(scratch_dir, "tsv")
    lines = counter_jobs.export_tsv(spark, root, out, "2024-01-01", "2024-03-01")
    files = glob.glob(os.path.join(out, "subject_id=*", "*.csv"))
    subjects = {r["subject_id"] for r in lines.select("subject_id").distinct().collect()}
    assert len(files) == len(subjects) > 0
    total = 0
    for f in files:
        with open(f) as fh:
            text = fh.read().splitlines()
        assert text[0] == "time\tsteps"
        times = [int(x.split("\t")[0]) for x in text[1:]]
        assert times == sorted(times)
        total += len(text) - 1
    assert total == lines.count()


def test_bad_range_writes_nothing(spark, scratch_dir):
    out = os.path.join(scratch_dir, "tsv")
    with pytest.raises(ValueError):
        counter_jobs.export_tsv(spark, data_root("sf0.001"), out, "2024-02-01", "2024-01-01")
    assert not os.path.exists(out)


def test_layer_build_twice_gives_same_tables(spark, scratch_dir):
    root = data_root("sf0.001")
    out = os.path.join(scratch_dir, "layers")
    a = sorted(tuple(r) for r in import_jobs.layer_build(spark, root, out).collect())
    b = sorted(tuple(r) for r in import_jobs.layer_build(spark, root, out).collect())
    assert a == b and len(a) == 14
    assert sorted(os.listdir(out)) == ["cln", "ext", "out"]
    assert read_current(spark, os.path.join(out, "out", "daily_steps_build")).count() == dict(
        ((x[1], x[2]) for x in a)
    )["daily_steps_build"]


def test_clone_keeps_key_and_not_null_descriptors(spark, scratch_dir):
    root = data_root("sf0.001")
    target = os.path.join(scratch_dir, "clone")
    dataset_jobs.clone_dataset(spark, root, target)
    hours = spark.read.parquet(os.path.join(target, "hours"))
    meta = {k: json.loads(v) for k, v in read_metadata(hours).items()}
    assert meta["_id"] == {"notnull": True, "pk": 1}
    assert hours.count() > 0


def test_merge_writes_new_target_and_replays_unchanged(spark, scratch_dir):
    root = data_root("sf0.001")
    a = merge_jobs.merge_replace(spark, root, os.path.join(scratch_dir, "t1"))
    b = merge_jobs.merge_replace(spark, root, os.path.join(scratch_dir, "t2"))
    assert sorted(tuple(r) for r in a.collect()) == sorted(tuple(r) for r in b.collect())
    with pytest.raises(Exception):
        merge_jobs.merge_replace(spark, root, os.path.join(scratch_dir, "t1"))


def test_provenance_rerun_keeps_creation_time(spark, scratch_dir):
    root = data_root("sf0.001")
    out = os.path.join(scratch_dir, "post")
    import_jobs.phone_post_import(spark, root, out)
    first = {(r[0], r[1]): tuple(r) for r in read_current(spark, os.path.join(out, "tool_info")).collect()}
    import_jobs.phone_post_import(spark, root, out)
    second = {(r[0], r[1]): tuple(r) for r in read_current(spark, os.path.join(out, "tool_info")).collect()}
    assert first == second and len(first) > 0


def test_copied_tables_are_written_with_descriptors(spark, scratch_dir):
    root = data_root("sf0.01")
    target = os.path.join(scratch_dir, "copy")
    plan = dataset_jobs.copy_new_tables(spark, root, target)
    desc = spark.read.parquet(os.path.join(target, "_descriptors"))
    assert desc.select("export_id", "table_name").distinct().count() == plan.count()


def test_partitioned_layout_prunes_and_gives_same_results(spark, scratch_dir):
    from healthspark.sources.tables import land_partitioned

    root = data_root("sf0.01")
    landed = os.path.join(scratch_dir, "landed")
    land_partitioned(spark, root, landed)
    for job in (counter_jobs.steps_in_range, counter_jobs.counter_resets):
        a = sorted(tuple(r) for r in job(spark, root).collect())
        b = sorted(tuple(r) for r in job(spark, landed).collect())
        assert a == b
    plan = counter_jobs.steps_in_range(spark, landed)._jdf.queryExecution().executedPlan().toString()
    assert "month" in plan.split("PartitionFilters: [")[1].split("]")[0]
