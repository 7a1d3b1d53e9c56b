"""Scalar column expressions.

They reproduce the value rules of the health models (lenient casts, packed
dates, offset text) with built-in Spark functions, so every expression stays
inside whole-stage code generation and no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading white space, then an optional sign and a run of digits.
INTEGER_PREFIX = r"^\s*([+-]?[0-9]+)"
# Leading white space, then a real number: sign, digits, fraction, exponent.
REAL_PREFIX = r"^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)"
# A date and a time, 'T' or a space between, optional fraction and zone.
INSTANT_TEXT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?$"
)
ZONE_SUFFIX = r"(Z|[+-][0-9]{2}:[0-9]{2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_long(c: Column | str) -> Column:
    """Integer value of text the way a lenient numeric cast reads it.

    Leading white space is skipped and the longest signed digit prefix is
    taken, so ``'12.7'`` gives 12, ``'1.5e2'`` gives 1 and ``' 57'`` gives 57.
    Text without digits gives 0; null stays null.
    """
    c = _col(c)
    digits = F.regexp_extract(c, INTEGER_PREFIX, 1)
    return (
        F.when(c.isNull(), F.lit(None).cast("bigint"))
        .when(digits == "", F.lit(0).cast("bigint"))
        .otherwise(digits.try_cast("bigint"))
    )


def lenient_double(c: Column | str) -> Column:
    """Real value of text read as its longest leading number, else 0.0."""
    c = _col(c)
    number = F.regexp_extract(c, REAL_PREFIX, 1)
    return (
        F.when(c.isNull(), F.lit(None).cast("double"))
        .when(number == "", F.lit(0.0))
        .otherwise(number.try_cast("double"))
    )


def hour_timestamp(date: Column | str, hour: Column | str) -> Column:
    """Local wall-clock hour from a packed ``yyyyMMdd`` date and an hour.

    A null hour counts as 0.  A null or impossible date (30 February) or an
    hour outside 0-23 gives null instead of rolling over.
    """
    date, hour = _col(date), _col(hour)
    h = F.coalesce(hour, F.lit(0))
    ok = h.between(0, 23) & date.between(1_0101, 9999_1231)
    ts = F.try_make_timestamp_ntz(
        years=F.floor(date / 10000).cast("int"),
        months=(F.floor(date / 100) % 100).cast("int"),
        days=(date % 100).cast("int"),
        hours=h.cast("int"),
        mins=F.lit(0),
        secs=F.lit(0),
    )
    return F.when(ok, ts)


def day_from_local_text(c: Column | str) -> Column:
    """Calendar day from the first ten characters of a local time text."""
    return F.try_to_date(F.substring(_col(c), 1, 10), "yyyy-MM-dd")


def offset_colon_text(c: Column | str) -> Column:
    """Rewrite ``'yyyy-MM-dd HH:mm:ss +hhmm'`` as ``'yyyy-MM-dd HH:mm:ss+hh:mm'``.

    Positional, like the model it mirrors: characters 1-19, 21-23, a colon,
    then 24-25.
    """
    c = _col(c)
    return F.concat(
        F.substring(c, 1, 19), F.substring(c, 21, 3), F.lit(":"), F.substring(c, 24, 2)
    )


def cloud_noon_text(day: Column | str) -> Column:
    """Place a cloud daily value at 10:00 UTC of its day, as text."""
    return F.concat(_col(day), F.lit(" 10:00:00Z"))


def parse_instant(c: Column | str) -> Column:
    """UTC instant of a mixed-format time text.

    Accepts a date and a time separated by ``T`` or a space, with a trailing
    ``Z`` or ``+hh:mm`` offset, or none, which counts as UTC whatever the
    session time zone is.  Anything else gives null.
    """
    c = _col(c)
    zoned = F.when(c.rlike(ZONE_SUFFIX), c).otherwise(F.concat(c, F.lit("Z")))
    return F.when(c.rlike(INSTANT_TEXT), zoned.try_cast("timestamp"))


def epoch_seconds_wall_clock(ts_ntz: Column | str) -> Column:
    """Epoch seconds of a wall-clock timestamp read as UTC."""
    return F.unix_timestamp(_col(ts_ntz))


def natural_sort_key(c: Column | str) -> Column:
    """Sort key comparing a name piece by piece, digit runs by numeric value.

    The key is an array with an entry per run of digits or of other characters.
    Digits compare by value, whatever their number, and equal values by length
    (``file 2`` before ``file 02`` before ``file 10``); other runs compare in byte
    order.  A later piece counts only if all earlier ones are equal.
    """
    pieces = F.regexp_extract_all(_col(c), F.lit("([0-9]+|[^0-9]+)"), 1)

    def entry(piece: Column) -> Column:
        digits = piece.rlike("^[0-9]")
        value = F.when(digits, F.ltrim(piece, F.lit("0"))).otherwise(piece)
        return F.struct(
            F.when(digits, 1).when(piece < "0", 0).otherwise(2).alias("kind"),
            F.when(digits, F.length(value)).otherwise(0).alias("digits"),
            value.alias("value"),
            F.length(piece).alias("length"),
        )

    return F.transform(pieces, entry)
