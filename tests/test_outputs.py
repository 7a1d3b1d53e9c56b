import datetime as dt

from healthspark.operators import steps, weight


PHONE = (
    "export_id bigint, subject_id bigint, record_type string, sourceName string, unit string, "
    "creationDate string, startDate string, endDate string, value string"
)


def test_phone_steps_count_toward_local_start_day(spark):
    rows = [
        ("2024-03-01 00:30:00 +0200", "12.7"),
        ("2024-03-01 23:55:00 -0500", "100"),
        ("2024-03-02 09:00:00 +0200", "0.9"),
        ("2024-03-02 09:00:00 +0200", "-4"),
        ("2024-03-02 09:00:00 +0200", "abc"),
        ("2024-03-02 09:00:00 +0200", None),
    ]
    df = spark.createDataFrame(
        [(1, 7, "StepCount", "Phone", "count", s, s, s, v) for s, v in rows], PHONE
    )
    got = {r["day_date"]: r["step_count"] for r in steps.phone_daily_steps(df).collect()}
    assert got == {dt.date(2024, 3, 1): 112}


def test_weight_branches_and_typed_instants(spark):
    phone = spark.createDataFrame(
        [(1, 7, "BodyMass", "Phone", "kg", "x", "2024-03-01 00:30:00 +0200", "x", "80.5")], PHONE
    )
    days = spark.createDataFrame(
        [(2, 7, "2024-03-01", 5.0, 11), (2, 7, "2024-03-02", 6.0, None)],
        "export_id bigint, subject_id bigint, day_date string, heart_point double, weight_id bigint",
    )
    weights = spark.createDataFrame(
        [(11, 2, 7, 79.0), (11, 2, 7, 79.0)],
        "weight_id bigint, export_id bigint, subject_id bigint, average_kilo double",
    )
    scale = spark.createDataFrame(
        [(7, "weight", "2024-03-01T07:15:00Z", 79.5), (7, "fat", "2024-03-01T07:15:00Z", 20.0),
         (7, "Weight", "2024-03-01T07:15:00Z", 1.0)],
        "subject_id bigint, type string, datetime string, value double",
    )
    hist = weight.weight_history(
        weight.phone_weight(phone),
        weight.cloud_weight(weight.cloud_weight_summary(days, weights)),
        weight.scale_weight(scale),
    )
    typed = weight.typed_weight(hist).orderBy("dt").collect()
    assert [(r["dt"], r["src"]) for r in typed] == [
        ("2024-03-01 00:30:00+02:00", "healthkit"),
        ("2024-03-01 10:00:00Z", "gfit"),
        ("2024-03-01T07:15:00Z", "openscale"),
    ]
    utc = [r["instant"].astimezone(dt.timezone.utc).replace(tzinfo=None) for r in typed]
    assert utc == [
        dt.datetime(2024, 2, 29, 22, 30),
        dt.datetime(2024, 3, 1, 10, 0),
        dt.datetime(2024, 3, 1, 7, 15),
    ]


def test_sources_are_never_reconciled(spark):
    daily = spark.createDataFrame(
        [(7, dt.date(2024, 3, 1), 100, "paseo"), (7, dt.date(2024, 3, 1), 130, "gfit"),
         (7, dt.date(2024, 3, 2), 50, "paseo"), (7, None, 9, "paseo")],
        "subject_id bigint, day_date date, step_count bigint, src string",
    )
    agree = steps.source_agreement_daily(daily).collect()
    assert [(r["paseo_steps"], r["gfit_steps"], r["sources"], r["spread"]) for r in agree] == [
        (100, 130, 2, 30)
    ]
    cov = {r["src"]: (r["days"], r["missing_days"]) for r in steps.subject_coverage(daily).collect()}
    assert cov == {"paseo": (2, 0), "gfit": (1, 0)}
    ordered = [r["src"] for r in steps.ordered_daily_steps(daily).orderBy("pos").collect()]
    assert ordered == ["paseo", "gfit", "paseo", "paseo"]
