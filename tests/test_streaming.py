import datetime as dt
import os

from healthspark.plans import models
from healthspark.sources.tables import ExportTables, table_path
from healthspark.streaming import exports
from tests.helpers import data_root

BATCH = "export_id bigint, subject_id bigint, source string, device_id bigint, exported_at timestamp, received_at timestamp"
HOURS = (
    "export_id bigint, subject_id bigint, device_id bigint, _id bigint, date bigint, hour bigint, "
    "startSteps bigint, endSteps bigint"
)
TABLES = ["export_batches", "pedometer_hours"]


def _land(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(table_path(folder, name))


def _hours(export_id, *readings):
    return [(export_id, 7, 9, i, 20240300 + i, 8, 0, end) for i, end in readings]


def test_late_rows_and_late_exports_give_the_last_received_rows(spark, scratch_dir):
    landing, store = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "store")

    def merged():
        exports.follow_exports(spark, landing, store, TABLES, 1)
        t = ExportTables(spark, store)
        days = {r.day_date.day: r.step_count for r in exports.merged_daily_steps(t).collect()}
        return sorted((r["_id"], r.export_id, r.endSteps) for r in exports.merged_hours(t).collect()), days

    arrivals = [(e, 7, "paseo", 9, dt.datetime(2024, 3, 10 - e), dt.datetime(2024, 3, 10 + e)) for e in (1, 2, 3)]
    _land(spark, landing, "export_batches", arrivals[:1], BATCH)
    _land(spark, landing, "pedometer_hours", _hours(1, (1, 10), (2, 20)), HOURS)
    assert merged() == ([(1, 1, 10), (2, 1, 20)], {1: 10, 2: 20})
    # The second export lands in two parts, with a restart between them.
    _land(spark, landing, "export_batches", arrivals[1:2], BATCH)
    _land(spark, landing, "pedometer_hours", _hours(2, (2, 25)), HOURS)
    assert merged() == ([(1, 1, 10), (2, 2, 25)], {1: 10, 2: 25})
    _land(spark, landing, "pedometer_hours", _hours(2, (3, 30), (1, 5)), HOURS)
    assert merged() == ([(1, 2, 5), (2, 2, 25), (3, 2, 30)], {1: 5, 2: 25, 3: 30})
    # Rows of the third land before the export itself is known.
    _land(spark, landing, "pedometer_hours", _hours(3, (3, 0)), HOURS)
    assert merged()[1] == {1: 5, 2: 25, 3: 30}
    _land(spark, landing, "export_batches", arrivals[2:], BATCH)
    assert merged() == ([(1, 2, 5), (2, 2, 25), (3, 3, 0)], {1: 5, 2: 25})
    assert merged() == ([(1, 2, 5), (2, 2, 25), (3, 3, 0)], {1: 5, 2: 25})
    # Every landed row was stored once.
    assert ExportTables(spark, store).pedometer_hours.count() == 6


def test_heart_lines_loaded_once_across_redelivery(spark, scratch_dir):
    # Made-up heart file lines, one file delivered twice.
    path = "exports/subject_id=5/bangle_1/HeartRateRecord 1.csv"
    rows = [(path, 1, "10,60,1"), (path, 2, "x,y"), (path, 3, "11,61,2")]
    landing, store = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "store")
    for part in (rows[:2], rows, rows):
        _land(spark, landing, "watch_lines", part, "path string, line_no bigint, line string")
        exports.follow_exports(spark, landing, store, ["watch_lines"])
    rejects = os.path.join(scratch_dir, "rejects")
    got = exports.heart_rows(ExportTables(spark, store), rejects).collect()
    assert sorted((r.subject_id, r.line_no, r.time) for r in got) == [(5, 1, 10), (5, 3, 11)]
    assert [(r.line_no, r.line) for r in spark.read.parquet(rejects).collect()] == [(2, "x,y")]


def test_streamed_weight_equals_batch_by_arrival(spark, scratch_dir):
    t = ExportTables(spark, data_root("sf0.001"))
    landing, store = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "store")
    names = ["export_batches", "phone_records", "cloud_daily_summaries", "cloud_weights", "scale_measurements"]
    for name in names:
        t.get(name).repartition(3).write.parquet(table_path(landing, name))
    exports.follow_exports(spark, landing, store, [*names, "pedometer_hours"], 1)
    got = sorted(map(tuple, exports.arrived_weight_history(ExportTables(spark, store)).collect()), key=str)
    want = sorted(map(tuple, models.weight_history(t, order_by="received_at").collect()), key=str)
    assert got == want
