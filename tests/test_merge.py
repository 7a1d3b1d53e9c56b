import datetime as dt

import pytest

from healthspark.operators import merge

ROWS = "export_id bigint, subject_id bigint, device_id bigint, _id bigint, v string"


@pytest.fixture()
def exports(spark):
    batches = spark.createDataFrame(
        [
            (1, 7, "paseo", dt.datetime(2024, 1, 1)),
            (2, 7, "paseo", dt.datetime(2024, 1, 2)),
            (3, 7, "paseo", dt.datetime(2024, 1, 3)),
        ],
        "export_id bigint, subject_id bigint, source string, exported_at timestamp",
    )
    # Target {1: a, 2: b}, then source {2: B, 3: C}, then a later {3: X}.
    rows = spark.createDataFrame(
        [(1, 7, 9, 1, "a"), (1, 7, 9, 2, "b"), (1, 7, 9, 2, "b"),
         (2, 7, 9, 2, "B"), (2, 7, 9, 3, "C"), (3, 7, 9, 3, "X")],
        ROWS,
    )
    return rows, merge.export_order(batches, "paseo")


def _values(df):
    return sorted((r["_id"], r["v"]) for r in df.collect())


def test_two_exports_under_each_policy(spark, exports):
    rows, order = exports
    two = rows.filter("export_id <= 2")
    key = ("subject_id", "device_id", "_id")
    assert _values(merge.merge_by_order(two, order, key, "replace")) == [(1, "a"), (2, "B"), (3, "C")]
    assert _values(merge.merge_by_order(two, order, key, "ignore")) == [(1, "a"), (2, "b"), (3, "C")]
    merged, report = merge.merge_abort(two, order, ("device_id", "_id"))
    assert _values(merged) == [(1, "a"), (2, "b")]
    assert [(r["export_id"], r["conflicting_keys"]) for r in report.collect()] == [(2, 1)]
    assert merge.merge_keyless(two).count() == 5


def test_abort_accepts_later_export_with_only_new_keys(spark, exports):
    rows, order = exports
    merged, report = merge.merge_abort(rows, order, ("device_id", "_id"))
    assert _values(merged) == [(1, "a"), (2, "b"), (3, "X")]
    assert sorted(r["export_id"] for r in report.collect()) == [2]


def test_replace_and_ignore_are_idempotent(spark, exports):
    rows, order = exports
    key = ("subject_id", "device_id", "_id")
    for policy in ("replace", "ignore"):
        once = _values(merge.merge_by_order(rows, order, key, policy))
        twice = _values(merge.merge_by_order(rows.unionByName(rows), order, key, policy))
        assert once == twice


SCHEMAS = "export_id bigint, table_name string, cid bigint, name string, type string, notnull bigint, pk bigint"
BATCHES = "export_id bigint, subject_id bigint, source string, device_id bigint, exported_at timestamp"


def test_late_exports_band_join_equals_pairwise_count(spark):
    from healthspark.operators.provenance import late_exports

    d = dt.datetime
    # Made-up export metadata: a device group, a group with no device, a
    # long transit and a row stamped as made after it landed.
    rows = [
        (1, 7, "paseo", 9, d(2024, 1, 1), d(2024, 3, 1)),
        (2, 7, "paseo", 9, d(2024, 1, 10), d(2024, 1, 11)),
        (3, 7, "paseo", 9, d(2024, 2, 20), d(2024, 2, 21)),
        (4, 7, "paseo", 9, d(2024, 3, 5), d(2024, 2, 25)),
        (5, 7, "gfit", None, d(2024, 1, 1), d(2024, 1, 20)),
        (6, 7, "gfit", None, d(2024, 1, 5), d(2024, 1, 6)),
        (7, 8, "gfit", None, d(2024, 1, 5), d(2024, 1, 6)),
    ]
    df = spark.createDataFrame(
        rows, "export_id bigint, subject_id bigint, source string, device_id bigint, "
        "exported_at timestamp, received_at timestamp",
    )
    want = {}
    for e in rows:
        n = sum(
            1 for f in rows
            if (f[1], f[2], f[3]) == (e[1], e[2], e[3]) and f[4] > e[4] and f[5] < e[5]
        )
        if n:
            want[e[0]] = n
    got = {r["export_id"]: r["overtaken_by"] for r in late_exports(df).collect()}
    assert got == want == {1: 3, 5: 1}
