"""Timestamp text in the archive's ISO-8601 form, and parsing it back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_MICROS = 86_400_000_000


def iso_timestamp(ts) -> Column:
    """ISO-8601 UTC text with six fraction digits, or none on a whole second.

    Built by arithmetic on epoch microseconds, so the session time zone plays
    no part and the text never carries a zone suffix.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(ts)
    days = F.floor(micros / F.lit(_DAY_MICROS))
    of_day = micros - days * F.lit(_DAY_MICROS)
    secs = F.floor(of_day / F.lit(1_000_000))
    frac = of_day - secs * F.lit(1_000_000)
    whole = F.format_string(
        "%sT%02d:%02d:%02d",
        F.date_from_unix_date(days.cast("int")).cast("string"),
        F.floor(secs / 3600), F.floor(secs / 60) % 60, secs % 60,
    )
    return F.when(frac == 0, whole).otherwise(F.format_string("%s.%06d", whole, frac))


def parse_utc(text) -> Column:
    """Parse ISO text without a zone as a UTC instant; NULL when it does not parse."""
    text = F.col(text) if isinstance(text, str) else text
    zoned = F.when(text.rlike("(Z|[+-][0-9]{2}:?[0-9]{2})$"), text).otherwise(F.concat(text, F.lit("Z")))
    return zoned.try_cast("timestamp")


def hour_start(ts) -> Column:
    """The UTC hour an instant falls in, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    hour_micros = 3_600_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(hour_micros)) * F.lit(hour_micros))
