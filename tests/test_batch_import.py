import datetime as dt

from pyspark.sql import functions as F

from healthspark.plans import batch_import
from healthspark.sources.tables import ExportTables, table_path
from tests.helpers import assert_matches_sql, data_root


def test_report_equals_sql_for_any_batches(spark):
    root = data_root("sf0.001")
    for batches in (1, 3):
        assert assert_matches_sql(
            batch_import.batched_import(spark, root, batches=batches), root, batch_import.BATCHED_IMPORT_SQL
        )


def test_added_rows_are_the_stored_rows(spark, scratch_dir):
    root = data_root("sf0.001")
    report = batch_import.batched_import(spark, root, scratch_dir)
    added = {r.table_name: r.n for r in report.groupBy("table_name").agg({"added": "sum"}).toDF("table_name", "n").collect()}
    for name, count in added.items():
        merged = batch_import.read_merged(spark, scratch_dir, name)
        assert merged.count() == count
        assert set(merged.columns) == set(ExportTables(spark, root).get(name).columns)
    assert batch_import.import_waiting(spark, root, scratch_dir) == 0


def test_older_exports_replace_and_stopped_batches_count_for_nothing(spark, scratch_dir):
    root, store = f"{scratch_dir}/raw", f"{scratch_dir}/store"
    day = lambda i: dt.datetime(2024, 3, i)
    batches = spark.createDataFrame([(1, day(1)), (2, day(2)), (3, day(3))], "export_id bigint, received_at timestamp")
    batches.write.parquet(table_path(root, "export_batches"))
    hours = [(1, 7, None, 1, 5), (1, 7, None, 2, None), (2, 7, None, 1, 6), (2, 7, None, 1, 6), (2, 7, None, 2, None), (3, 7, None, 1, 5)]
    schemas = {
        "pedometer_hours": "export_id bigint, subject_id bigint, device_id bigint, _id bigint, endSteps bigint",
        "cloud_daily_summaries": "export_id bigint, subject_id bigint, day_date string",
        "cloud_weights": "export_id bigint, subject_id bigint, weight_id bigint",
        "scale_measurements": "export_id bigint, subject_id bigint, measurement_id bigint",
        "phone_records": "export_id bigint, subject_id bigint, value string",
    }
    for name, schema in schemas.items():
        spark.createDataFrame(hours if name == "pedometer_hours" else [], schema).write.parquet(table_path(root, name))
    assert batch_import.import_waiting(spark, root, store, until=day(1)) == 1
    # A batch that stopped before it was listed leaves rows behind.
    left = spark.read.parquet(table_path(store, "pedometer_hours")).withColumns({"batch": F.lit(5).cast("long"), "endSteps": F.lit(99).cast("long")})
    left.write.mode("append").parquet(table_path(store, "pedometer_hours"))
    assert batch_import.import_waiting(spark, root, store) == 2
    report = {r.export_id: (r.added, r.changed, r.unchanged) for r in batch_import.import_report(spark, store).collect()}
    assert report == {1: (2, 0, 0), 2: (0, 1, 1), 3: (0, 1, 0)}
    merged = batch_import.read_merged(spark, store, "pedometer_hours").collect()
    assert sorted((r["_id"], r.export_id, r.endSteps) for r in merged) == [(1, 3, 5), (2, 1, None)]
