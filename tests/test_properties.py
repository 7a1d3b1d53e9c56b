"""Laws the jobs must keep whatever the data."""

from pyspark.sql import functions as F

from healthspark.operators import counters, merge
from healthspark.plans import merge_jobs, models
from healthspark.sources.tables import ExportTables
from tests.helpers import data_root


class _Only:
    """The raw tables of one data set restricted to some subjects."""

    def __init__(self, tables, subjects):
        self._t = tables
        self._s = subjects

    def get(self, name):
        df = self._t.get(name)
        return df.filter(F.col("subject_id").isin(self._s)) if "subject_id" in df.columns else df

    def __getattr__(self, name):
        if name.startswith("_"):
            raise AttributeError(name)
        return self.get(name)


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_daily_totals_equal_positive_hours(spark):
    t = ExportTables(spark, data_root("sf0.01"))
    daily = models.pedometer_daily_steps(t).groupBy("subject_id").agg(F.sum("step_count").alias("a"))
    hours = (
        counters.hourly_steps(models.extract_pedometer(t))
        .filter("steps_in_hour > 0")
        .groupBy("subject_id")
        .agg(F.sum("steps_in_hour").alias("b"))
    )
    assert _bag(daily) == _bag(hours.withColumnRenamed("b", "a"))


def test_results_do_not_depend_on_other_subjects(spark):
    t = ExportTables(spark, data_root("sf0.01"))
    subjects = [r[0] for r in t.export_batches.select("subject_id").distinct().orderBy("subject_id").limit(3).collect()]
    subjects.append(42424242)
    only = _Only(t, subjects)
    for build in (models.daily_steps, models.weight_history):
        whole = build(t).filter(F.col("subject_id").isin(subjects))
        assert _bag(build(only)) == _bag(whole)


def test_results_do_not_depend_on_partitioning(spark):
    t = ExportTables(spark, data_root("sf0.01"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = _bag(counters.counter_gaps(models.extract_pedometer(t, cluster_by=counters.id_clusters())))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = _bag(counters.counter_gaps(models.extract_pedometer(t, cluster_by=counters.id_clusters())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_abort_is_all_or_nothing_per_export(spark):
    root = data_root("sf0.01")
    merged, report = merge_jobs.merge_abort_with_report(spark, root)
    t = ExportTables(spark, root)
    rows = t.pedometer_hours.select("export_id", "_id").distinct()
    held = rows.groupBy("export_id").agg(F.count("*").alias("held"))
    landed = merged.groupBy("export_id").agg(F.count("*").alias("landed"))
    both = held.join(landed, "export_id", "left").fillna(0, ["landed"])
    rejected = {r[0] for r in report.select("export_id").collect()}
    paseo = {r[0] for r in t.export_batches.filter("source = 'paseo'").select("export_id").collect()}
    for r in both.collect():
        if r["export_id"] not in paseo:
            continue
        if r["export_id"] in rejected:
            assert r["landed"] == 0
        else:
            assert r["landed"] == r["held"]


def test_replace_and_ignore_reapplied_change_nothing(spark):
    t = ExportTables(spark, data_root("sf0.01"))
    order = merge.export_order(t.export_batches, "paseo")
    rows = t.pedometer_hours.join(order.select("export_id"), "export_id", "left_semi")
    key = ("subject_id", "device_id", "_id")
    for policy in ("replace", "ignore"):
        once = merge.merge_by_order(rows, order, key, policy)
        again = merge.merge_by_order(rows.unionByName(rows.filter("export_id % 2 = 0")), order, key, policy)
        assert _bag(once) == _bag(again)
