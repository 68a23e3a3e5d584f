"""Model-stamp time formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STAMP_PATTERN = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_epoch_ms(ms) -> Column:
    """Epoch milliseconds (integer or fractional) as 'YYYY-MM-DD HH:MM:SS.ffffff' UTC.

    The value is turned into whole microseconds (half to even) and formatted
    as an instant, so no local zone or daylight-saving rule applies.  The
    session time zone must be UTC (see ``configure_session``).
    """
    micros = F.bround(_col(ms).cast("double") * F.lit(1000.0)).cast("long")
    return F.date_format(F.timestamp_micros(micros), STAMP_PATTERN)


def parse_stamp(stamp) -> Column:
    """A model stamp string back to a timestamp (UTC)."""
    return F.to_timestamp(_col(stamp), STAMP_PATTERN)


def stamp_millis(stamp) -> Column:
    """A model stamp string as epoch milliseconds (double, keeps microseconds)."""
    return F.unix_micros(parse_stamp(stamp)).cast("double") / F.lit(1000.0)
