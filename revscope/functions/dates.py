"""Review-date parsing and weekly buckets.

Review dates arrive as text. A value parses when, after stripping white
space, it is ``yyyy-MM-dd`` optionally followed by one space or ``T`` and
``HH:mm:ss``, and names a real calendar day and time of day. Anything else
(``unknown``, ``12/31/2025``, ``2026-02-30``, ...) becomes null. The result is
a local date-time without time zone, so no session time zone can shift it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revscope.functions.text import strip_ws

ISO_DATE_TIME = r"^(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2}):(\d{2}))?$"


def parse_review_date(c: Column) -> Column:
    """Text to ``timestamp_ntz``; null when the text is not a valid ISO date-time.

    One anchored regular expression checks the layout; the fields are then
    read at fixed positions, which is far cheaper than a regex per field.
    Invalid days and times (2026-02-30, 24:00:00) fail in
    ``try_make_timestamp_ntz``; seconds of 60, which it would roll over, are
    rejected explicitly.
    """
    s = strip_ws(c)
    ok = s.rlike(ISO_DATE_TIME)
    has_time = F.length(s) == 19

    def field(start: int, length: int) -> Column:
        return F.substring(s, start, length).try_cast("int")

    def time_field(start: int) -> Column:
        return F.when(has_time, field(start, 2)).otherwise(F.lit(0))

    seconds = time_field(18)
    ts = F.try_make_timestamp_ntz(field(1, 4), field(6, 2), field(9, 2), time_field(12), time_field(15),
                                  seconds.cast("decimal(16,6)"))
    return F.when(ok & (seconds < 60), ts)


# How files write dates besides ISO, and the same date in ISO order.
WITH_SLASHES = r"^(\d{2})/(\d{2})/(\d{4})"
OTHER_FORMATS = {r"^(\d{4})/(\d{2})/(\d{2})": "$1-$2-$3", r"^(\d{2})\.(\d{2})\.(\d{4})": "$3-$2-$1"}


def parse_any_date(c: Column, day_first: Column) -> Column:
    """Text to ``timestamp_ntz`` from any of the formats that files use.

    Besides what ``parse_review_date`` accepts, the date may be written
    ``yyyy/MM/dd``, ``dd.MM.yyyy`` or, as ``day_first`` says, ``dd/MM/yyyy`` or ``MM/dd/yyyy``.
    """
    iso = strip_ws(c)
    for pattern, order in OTHER_FORMATS.items():
        iso = F.regexp_replace(iso, pattern, order)
    iso = F.when(day_first, F.regexp_replace(iso, WITH_SLASHES, "$3-$2-$1")).otherwise(F.regexp_replace(iso, WITH_SLASHES, "$3-$1-$2"))
    return parse_review_date(iso)


def week_start(ts: Column) -> Column:
    """The Monday on or before a date or date-time, as a date."""
    return F.trunc(F.to_date(ts), "week")
