import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from healthspark.operators import counters, steps
from healthspark.operators.windows import previous_values

# The counter worked example: a reset on 2 March and rows out of hour order.
COUNTER_ROWS = [
    (1, 20240301, 8, 1000, 1200),
    (2, 20240301, 9, 1200, 1500),
    (3, 20240301, 10, 1520, 1520),
    (4, 20240302, 7, 0, 40),
    (5, 20240302, 9, 40, 100),
    (6, 20240302, 8, 100, 130),
    (7, 20240303, 0, 130, 120),
]


@pytest.fixture()
def staged(spark):
    rows = [(1, 100, 10, *r) for r in COUNTER_ROWS]
    return spark.createDataFrame(
        rows,
        "export_id bigint, subject_id bigint, device_id bigint, _id bigint, date bigint, "
        "hour bigint, startSteps bigint, endSteps bigint",
    )


def test_hourly_steps(staged):
    got = {r["source_id"]: r["steps_in_hour"] for r in counters.hourly_steps(staged).collect()}
    assert got == {1: 200, 2: 300, 3: 0, 4: 40, 5: 60, 6: 30, 7: -10}


def test_counter_deltas_follow_date_and_hour_order(staged):
    got = {r["_id"]: r["step_difference"] for r in counters.counter_deltas(staged).collect()}
    assert got == {1: None, 2: 200, 3: 320, 4: -1520, 5: -60, 6: 100, 7: 90}


def test_resets_and_gaps(staged):
    resets = counters.counter_resets(staged).collect()
    assert sorted(r["source_id"] for r in resets) == [4, 5]
    r4 = [r for r in resets if r["source_id"] == 4][0]
    assert (r4["found_steps"], r4["steps_in_hour"], r4["step_difference"]) == (0, 40, -1520)
    assert r4["start_hour"] == dt.datetime(2024, 3, 2, 7)
    gaps = {r["source_id"]: r["step_difference"] for r in counters.counter_gaps(staged).collect()}
    assert gaps == {3: 20, 4: -1520}


def test_daily_totals_and_anomalies(staged):
    daily = steps.pedometer_daily_steps(counters.hourly_steps(staged))
    got = {r["day_date"]: r["step_count"] for r in daily.collect()}
    assert got == {dt.date(2024, 3, 1): 500, dt.date(2024, 3, 2): 130}
    anomalies = {
        r["day_date"]: (r["resets"], r["gaps"], r["ghost_steps"])
        for r in counters.daily_counter_anomalies(staged).collect()
    }
    assert anomalies == {dt.date(2024, 3, 1): (0, 1, 20), dt.date(2024, 3, 2): (2, 1, 0)}


def test_steps_in_range_half_open(staged):
    hourly = counters.hourly_steps(staged)
    got = sorted(
        (r["time"], r["steps"])
        for r in counters.steps_in_range(hourly, "2024-03-02", "2024-03-03").collect()
    )
    assert got == [(1709362800, 40), (1709366400, 30), (1709370000, 60)]


@pytest.mark.parametrize("bad", [("2024-03-03", "2024-03-02"), ("2024-03-02", "2024-03-02"), ("x", "2024-03-02")])
def test_bad_range_raises(staged, bad):
    with pytest.raises(ValueError):
        counters.steps_in_range(counters.hourly_steps(staged), *bad)


def test_chunked_previous_value_equals_plain_lag(spark):
    rng = random.Random(7)
    rows = []
    for dev in range(4):
        for i in range(300):
            date = rng.choice([None, 20240101 + rng.randrange(3) * 100 + rng.randrange(28)])
            hour = rng.choice([None, rng.randrange(24)])
            rows.append((dev, i, date, hour, rng.choice([None, rng.randrange(1000)])))
    df = spark.createDataFrame(rows, "dev bigint, id bigint, d bigint, h bigint, v bigint")
    chunk = F.coalesce(F.expr("d div 100"), F.lit(-1))
    got = previous_values(df, ["dev"], ["d", "h", "id"], chunk, ["v"])
    w = Window.partitionBy("dev").orderBy(
        F.col("d").asc_nulls_first(), F.col("h").asc_nulls_first(), "id"
    )
    want = df.withColumn("lag_v", F.lag("v").over(w))
    a = {(r["dev"], r["id"]): r["prev_v"] for r in got.collect()}
    b = {(r["dev"], r["id"]): r["lag_v"] for r in want.collect()}
    assert a == b


def test_two_level_row_numbers_equal_plain_row_number(spark):
    from healthspark.operators.windows import row_numbers

    rng = random.Random(11)
    rows = [(s, rng.choice([None, 20240100 + rng.randrange(90)]), rng.randrange(5)) for s in range(3) for _ in range(200)]
    df = spark.createDataFrame(rows, "s bigint, d bigint, v bigint")
    order = [F.col("d").asc_nulls_first(), F.col("v").asc_nulls_first()]
    got = row_numbers(df, ["s"], order, F.coalesce(F.expr("d div 10"), F.lit(-1)), "n")
    plain = df.withColumn("m", F.row_number().over(Window.partitionBy("s").orderBy(*order)))
    a = sorted((r["s"], r["n"], r["d"], r["v"]) for r in got.collect())
    b = sorted((r["s"], r["m"], r["d"], r["v"]) for r in plain.collect())
    assert a == b
