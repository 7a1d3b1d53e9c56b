"""healthspark: population-scale health and activity analytics on Spark.

Raw exports from pedometers, phones, cloud takeouts, bathroom scales and
watches land as Parquet tables keyed by ``subject_id`` and ``export_id``.
The package stages them, cleans cumulative step counters, builds unified
daily-step and weight outputs, merges overlapping exports under explicit
conflict policies, checks data quality and profiles the results.  Every job
is a ``DataFrame -> DataFrame`` function so Catalyst plans it as a whole.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
