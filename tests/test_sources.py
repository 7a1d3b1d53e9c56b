import datetime as dt
from healthspark.sources.tables import ExportTables


def test_tasks_over_export_tables_take_small_pieces_of_a_shuffle(spark, tmp_path):
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.unset(key)
    ExportTables(spark, str(tmp_path))
    assert int(spark.conf.get(key).rstrip("b")) <= 8 << 20


def test_more_shuffled_rows_make_more_tasks_not_larger_ones(spark, tmp_path):
    """The session asks for 8 pieces of a shuffle, which must not be all that large tables get."""
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.initialPartitionNum")
    ExportTables(spark, str(tmp_path))
    key, least = "spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, "64k")
        spark.conf.set(least, "64k")
        rows = spark.range(500_000).selectExpr("id", "xxhash64(id) as value").repartition("id")
        tasks = rows.selectExpr("spark_partition_id() as task").distinct().count()
    finally:
        spark.conf.set(key, before)
        spark.conf.unset(least)
    assert tasks > 16
