"""Queries without reference SQL, checked against plain-Python versions."""

import datetime as dt
import re

import duckdb
import pandas as pd
import pytest

from healthspark.plans import dataset_jobs, merge_jobs, output_jobs
from tests.helpers import data_root

SF = "sf0.01"


def _duck(sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    return con.execute(sql).fetchdf()


def test_abort_merge_equals_sequential_fold(spark):
    root = data_root(SF)
    merged, report = merge_jobs.merge_abort_with_report(spark, root)
    got = sorted(map(tuple, merged.select("export_id", "device_id", "_id").toPandas().values.tolist()))
    rows = _duck(
        f"select distinct h.*, b.exported_at from '{root}/pedometer_hours.parquet' h "
        f"join '{root}/export_batches.parquet' b using (export_id) where b.source = 'paseo'"
    )
    batches = _duck(
        f"select export_id, subject_id from '{root}/export_batches.parquet' "
        "where source = 'paseo' order by subject_id, exported_at, export_id"
    )
    keys_of = {e: list(zip(g.device_id, g._id)) for e, g in rows.groupby("export_id")}
    accepted, rejected = [], {}
    for _, g in batches.groupby("subject_id"):
        landed = set()
        for e in g.export_id:
            keys = keys_of.get(e, [])
            clash = [k for k in set(keys) if k in landed]
            if len(set(keys)) != len(keys) or clash:
                rejected[e] = len(clash) if clash else len(keys) - len(set(keys))
                continue
            landed.update(keys)
            accepted.append(e)
    want = sorted(map(tuple, rows[rows.export_id.isin(accepted)][["export_id", "device_id", "_id"]].values.tolist()))
    assert got == want
    assert {r["export_id"]: r["conflicting_keys"] for r in report.collect()} == rejected


def test_merge_plan_equals_sequential_fold(spark):
    root = data_root(SF)
    got = dataset_jobs.merge_datasets(spark, root).toPandas()
    inv = _duck(
        f"select s.*, b.subject_id, b.source, b.device_id, b.exported_at "
        f"from '{root}/export_schemas.parquet' s join '{root}/export_batches.parquet' b using (export_id) "
        "where not regexp_matches(table_name, '^sqlite_', 'i')"
    )
    desc = {}
    for (e, t), g in inv.groupby(["export_id", "table_name"]):
        desc.setdefault(e, {})[t] = tuple(
            sorted(map(tuple, g[["cid", "name", "type", "notnull", "pk"]].astype(str).values.tolist()))
        )
    ex = inv[["export_id", "subject_id", "source", "device_id", "exported_at"]].drop_duplicates()
    ex["dev"] = ex.device_id.fillna(-1)
    want = {}
    for _, g in ex.sort_values(["exported_at", "export_id"]).groupby(["subject_id", "source", "dev"]):
        target = None
        for i, e in enumerate(g.export_id, 1):
            if target is None:
                target = dict(desc[e])
                want[e] = (i, True, None, len(target))
                continue
            bad = sorted(t for t, d in desc[e].items() if t in target and target[t] != d)
            if not bad:
                for t, d in desc[e].items():
                    target.setdefault(t, d)
            want[e] = (i, not bad, bad[0] if bad else None, len(target))
    gotd = {
        r.export_id: (r.merge_order, bool(r.accepted), r.failed_table if isinstance(r.failed_table, str) else None, r.target_tables)
        for r in got.itertuples()
    }
    assert gotd == want


def _natural(s):
    return [(0, int(x), len(x)) if x.isdigit() else (1, x) for x in re.findall(r"\d+|\D+", s)]


def test_temporal_profile_equals_pandas(spark):
    root = data_root("sf0.001")
    got = {(r.column_name, r.subject_id): r for r in output_jobs.profile_temporal(spark, root).collect()}
    daily = output_jobs.daily_steps_build(spark, root).toPandas()
    typed = output_jobs.typed_outputs(spark, root).toPandas()
    epoch = dt.datetime(1970, 1, 1)

    def micros(v):
        if isinstance(v, dt.datetime):
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
            return (v - epoch) // dt.timedelta(microseconds=1)
        return (dt.datetime(v.year, v.month, v.day) - epoch) // dt.timedelta(microseconds=1)

    def q(vals, p):
        pos = p * (len(vals) - 1)
        lo = int(pos)
        hi = min(lo + 1, len(vals) - 1)
        return int(vals[lo] + (vals[hi] - vals[lo]) * (pos - lo))

    n = 0
    for label, frame, col in (("day_date", daily, "day_date"), ("instant", typed, "instant")):
        for subject, g in frame.groupby("subject_id"):
            vals = sorted(micros(v.to_pydatetime() if hasattr(v, "to_pydatetime") else v) for v in g[col] if not pd.isna(v))
            if not vals:
                continue
            r = got[(label, subject)]
            assert r["count"] == len(vals)
            assert micros(r["min"]) == vals[0] and micros(r["max"]) == vals[-1]
            assert micros(r["mean"]) == int(sum(vals) / len(vals)) or abs(micros(r["mean"]) - sum(vals) // len(vals)) <= 1
            for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
                assert abs(micros(r[name]) - q(vals, p)) <= 1
            n += 1
    assert n == len(got)


@pytest.mark.parametrize("sf", ["sf0.001", SF])
def test_approximate_quantiles_and_distinct_counts_within_bounds(spark, sf):
    root = data_root(sf)
    daily = output_jobs.daily_steps_build(spark, root).toPandas()
    for r in output_jobs.step_quantiles_approx(spark, root).collect():
        vals = sorted(daily[daily.src == r["src"]].step_count)
        n = len(vals)
        assert r["n"] == n
        for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.95, "q95")):
            v = r[name]
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n, (name, v)
    exact = daily[daily.day_date.notna()].groupby(["day_date", "src"]).subject_id.nunique()
    got = {(r["day_date"], r["src"]): r["subjects"] for r in output_jobs.active_subjects_approx(spark, root).collect()}
    assert len(got) == len(exact)
    for (d, s), n in exact.items():
        assert abs(got[(d, s)] - n) <= 0.05 * n
