"""Recognise repeated loads of exports and write the tables without them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from healthspark.operators import duplicates
from healthspark.sources.outputs import materialised, output_folder, write_target
from healthspark.sources.tables import ExportTables, table_path


def duplicate_loads(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Exports loaded more than once; the tables are written to ``out_dir`` with their rows once."""
    t = ExportTables(spark, root)
    found = materialised(duplicates.duplicate_loads(t), "repeated-loads")
    out_dir = output_folder(spark, "single-loads", out_dir)
    for name in duplicates.DATA_TABLES:
        write_target(duplicates.without_repeated_loads(t.get(name), found), table_path(out_dir, name))
    lines = duplicates.without_repeated_loads(t.watch_lines, found, duplicates.watch_export())
    write_target(lines, table_path(out_dir, "watch_lines"))
    return found


_ROWS = "\nUNION ALL ".join(
    [f"SELECT export_id, '{name}' || CAST(r AS VARCHAR) AS r FROM (SELECT export_id, (SELECT struct_pack({fields})) AS r FROM {name})"
     for name, fields in (
         ("pedometer_hours", "a := subject_id, b := device_id, c := _id, d := date, e := hour, f := startSteps, g := endSteps"),
         ("phone_records", "a := subject_id, b := record_type, c := sourceName, d := unit, e := creationDate, f := startDate, g := endDate, h := value"),
         ("cloud_daily_summaries", "a := subject_id, b := day_date, c := move_minutes, d := distance_meter, e := heart_point, f := heart_minutes, g := step_count, h := weight_id"),
         ("cloud_weights", "a := subject_id, b := weight_id, c := average_kilo, d := max_kilo, e := min_kilo"),
         ("scale_measurements", "a := subject_id, b := measurement_id, c := type, d := datetime, e := value, f := comment"))]
    + ["""SELECT CAST(regexp_extract(path, '/bangle_([0-9]+)/([^/]*)$', 1) AS BIGINT),
  'watch' || struct_pack(a := regexp_extract(path, '/bangle_([0-9]+)/([^/]*)$', 2), b := line_no, c := line)::VARCHAR
FROM watch_lines WHERE regexp_matches(path, '/bangle_([0-9]+)/([^/]*)$')"""]
)

DUPLICATE_LOADS_SQL = f"""
WITH n AS (SELECT export_id, r, count(*) AS times FROM ({_ROWS}) GROUP BY export_id, r),
e AS (SELECT export_id, min(times) AS loads, count(*) AS distinct_rows, md5(string_agg(r, chr(10) ORDER BY r)) AS content
      FROM n GROUP BY export_id),
s AS (SELECT e.*, first_value(e.export_id) OVER (
        PARTITION BY subject_id, source, device_id, content ORDER BY received_at, e.export_id) AS earliest
      FROM e JOIN export_batches b ON b.export_id = e.export_id)
SELECT export_id, loads, CASE WHEN earliest <> export_id THEN earliest END AS same_as, distinct_rows
FROM s WHERE loads > 1 OR earliest <> export_id
"""
