"""Column expressions used inside the jobs; all run JVM-side in codegen."""

from healthspark.functions.expressions import (
    cloud_noon_text,
    day_from_local_text,
    epoch_seconds_wall_clock,
    hour_timestamp,
    lenient_long,
    lenient_double,
    natural_sort_key,
    offset_colon_text,
    parse_instant,
)

__all__ = [
    "cloud_noon_text",
    "day_from_local_text",
    "epoch_seconds_wall_clock",
    "hour_timestamp",
    "lenient_double",
    "lenient_long",
    "natural_sort_key",
    "offset_colon_text",
    "parse_instant",
]
