"""Parsing of raw date text into UTC instants, and UTC calendar parts.

Accepted text, after surrounding white space is removed:

* ``YYYY-MM-DD``                      midnight UTC
* ``YYYY-MM-DD HH:MM:SS``             UTC
* ``YYYY-MM-DDTHH:MM:SS``             UTC
* either date-time form followed by a numeric offset ``+HH:MM`` / ``-HH:MM``,
  converted to UTC.

Anything else (month-first text, impossible calendar dates, ``n/a``, empty text,
NULL) gives NULL and never raises, whatever the ANSI setting. Naive text is
given an explicit ``+00:00`` offset before parsing, so the resulting instant
does not depend on the session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted shapes of a bar's date text (ISO date, optional time, optional offset).
ISO_BAR_TIME = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}([+-]\d{2}:\d{2})?)?$"


# White space removed around date text and tickers: space, tab, line feed,
# carriage return, form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def strip_text(c: Column) -> Column:
    """Remove surrounding white space of any kind (spaces, tabs, line breaks)."""
    return F.trim(c, F.lit(WHITE_SPACE))


def parse_bar_time(date_text: Column, formats: Sequence[str] = ()) -> Column:
    """UTC timestamp of a raw date text, NULL where it is not a valid ISO value.

    Text that is not is tried with ``formats``, further date patterns such as
    ``MM/dd/yyyy``, in their order, and taken as midnight UTC.
    """
    t = strip_text(date_text)
    clock = F.when(F.length(t) > 10, F.substring(t, 12, 8)).otherwise(F.lit("00:00:00"))
    offset = F.when(F.length(t) > 19, F.substring(t, 20, 6)).otherwise(F.lit("+00:00"))
    normal = F.concat(F.substring(t, 1, 10), F.lit("T"), clock, offset)
    # The text is already in the strict shape, so the plain cast (no pattern
    # formatter) is enough; it rejects impossible dates and times.
    iso = F.when(t.rlike(ISO_BAR_TIME), normal.try_cast("timestamp"))
    further = [F.try_to_timestamp(F.concat(t, F.lit(" +00:00")), F.lit(f"{f} xxx")) for f in formats]
    return F.coalesce(iso, *further) if further else iso


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock reading of an instant, independent of the session zone."""
    return F.to_utc_timestamp(ts, F.current_timezone())


def utc_year(ts: Column) -> Column:
    return F.year(utc_wall_clock(ts)).cast("int")


def utc_month(ts: Column) -> Column:
    return F.month(utc_wall_clock(ts)).cast("int")
