import datetime as dt

from pyspark.sql import functions as F

from healthspark.functions.expressions import (
    hour_timestamp,
    lenient_double,
    lenient_long,
    natural_sort_key,
    offset_colon_text,
    parse_instant,
)


def test_lenient_long_takes_signed_digit_prefix(spark):
    values = ["12.7", "1.5e2", " 57", "abc", "", None, "-4", "+5", "0.9", "\t8x"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(lenient_long("v")).collect()]
    assert got == [12, 1, 57, 0, 0, None, -4, 5, 0, 8]


def test_lenient_double_takes_leading_real(spark):
    values = ["12.7", "1.5e2", " 57", "abc", "", None, "-4", ".5", "1e", "2.5E-1kg"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(lenient_double("v")).collect()]
    assert got == [12.7, 150.0, 57.0, 0.0, 0.0, None, -4.0, 0.5, 1.0, 0.25]


def test_hour_timestamp_rejects_impossible_times(spark):
    rows = [(20240301, 8), (20230231, 5), (20240301, 24), (20240301, None), (None, 3), (20240229, 23)]
    df = spark.createDataFrame(rows, "d bigint, h bigint")
    got = [r[0] for r in df.select(hour_timestamp("d", "h")).collect()]
    assert got == [
        dt.datetime(2024, 3, 1, 8),
        None,
        None,
        dt.datetime(2024, 3, 1, 0),
        None,
        dt.datetime(2024, 2, 29, 23),
    ]


def test_offset_text_and_instant(spark):
    df = spark.createDataFrame(
        [
            ("2024-03-01 00:30:00 +0200",),
        ],
        "s string",
    )
    text = df.select(offset_colon_text("s").alias("t")).first()["t"]
    assert text == "2024-03-01 00:30:00+02:00"
    texts = [
        text,
        "2024-03-01 10:00:00Z",
        "2024-03-01T07:15:00Z",
        "2024-03-01 07:15:00",
        "2024-03-01T08:15:00+01:00",
        "2024-03-01",
        "not a time",
    ]
    inst = spark.createDataFrame([(t,) for t in texts], "t string").select(
        F.unix_seconds(parse_instant("t")).alias("e")
    )
    got = [r["e"] for r in inst.collect()]
    base = int(dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc).timestamp())
    assert got == [base - 5400, base + 36000, base + 26100, base + 26100, base + 26100, None, None]


def test_natural_sort_key_orders_digit_runs_by_value(spark):
    names = ["HeartRateRecord 10.csv", "HeartRateRecord 2.csv", "HeartRateRecord 1.csv", "a9b", "a10a",
             "f02", "f2", "f1"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.orderBy(natural_sort_key("n")).collect()]
    assert got == [
        "HeartRateRecord 1.csv",
        "HeartRateRecord 2.csv",
        "HeartRateRecord 10.csv",
        "a9b",
        "a10a",
        "f1",
        "f2",
        "f02",
    ]


def test_natural_sort_key_compares_equal_values_before_later_pieces(spark):
    names = ["02a", "2b", "1" + "0" * 40, "9" * 40, "a10", "a9", "a"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.orderBy(natural_sort_key("n")).collect()]
    assert got == ["2b", "02a", "9" * 40, "1" + "0" * 40, "a", "a9", "a10"]
