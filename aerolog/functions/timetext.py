"""Reading event times and numbers from the text that messages and cells carry."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date and time with a 'T', optional fraction, optional zone designator.
# Group 1 is the wall clock without the zone.
ISO_WALL_CLOCK = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?)(Z|[+-]\d{2}:\d{2})?$"

# A decimal or exponent number with an optional sign.
DECIMAL_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def iso_wall_clock(text: Column) -> Column:
    """The text as a TIMESTAMP_NTZ wall clock, the zone designator ignored.

    Null when the text is null or not ISO-8601 date-time text, or names a
    date or time that does not exist.
    """
    clock = F.regexp_extract(text, ISO_WALL_CLOCK, 1)
    return F.when(clock != "", clock.try_cast("timestamp_ntz"))


def decimal_text_to_double(text: Column) -> Column:
    """The DOUBLE a cell's text denotes when it is a plain number, else null.

    ``None``, ``True``, ``nan``, ``high`` or ``[1, 2]`` give null.
    """
    return F.when(F.regexp_like(text, F.lit(DECIMAL_NUMBER)), text.try_cast("double"))


def utc_wall_clock(ts: Column) -> Column:
    """A TIMESTAMP instant as its UTC wall clock (TIMESTAMP_NTZ).

    Jobs run with the session time zone pinned to UTC (see ``aerolog.session``).
    """
    return ts.cast("timestamp_ntz")


def wall_clock_micros(ntz: Column) -> Column:
    """Microseconds since the epoch of a wall clock read as UTC."""
    return F.unix_micros(ntz.cast("timestamp"))
