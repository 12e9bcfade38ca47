"""Post time parsing and formatting.

Live posts carry ``2026-03-14 02:03:04``; archived tweets carry
``Sat Mar 14 02:03:04 +0000 2026``.  All results are UTC instants.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Message time format of the posts topic, to whole seconds.
LIVE_PATTERN = "yyyy-MM-dd HH:mm:ss"
# Archive creation time after its English weekday: month, day, time, UTC
# offset and year, as in 'Mar 14 02:03:04 +0000 2026'.
ARCHIVE_PATTERN = "MMM dd HH:mm:ss '+0000' yyyy"
# English weekday abbreviations that open an archive creation time.
_ARCHIVE_WEEKDAY = r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) "


def parse_live_time(col: Column) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' as UTC; NULL when it does not match.

    The length rules out signed years, which the pattern would accept.
    """
    return F.when(F.length(col) == 19, F.try_to_timestamp(col, F.lit(LIVE_PATTERN)))


def parse_archive_time(col: Column) -> Column:
    """Parse 'EEE MMM dd HH:mm:ss +0000 yyyy' as UTC.

    Spark cannot parse a day name, so the weekday is checked by pattern and cut
    off; it is not checked against the date.  The length rules out signed years.
    """
    return F.when((F.length(col) == 30) & col.rlike(_ARCHIVE_WEEKDAY),
                  F.try_to_timestamp(F.substring(col, 5, 1 << 20), F.lit(ARCHIVE_PATTERN)))


def parse_post_time(col: Column) -> Column:
    """Either form of post creation time; NULL when neither matches."""
    return F.coalesce(parse_live_time(col), parse_archive_time(col))


def format_time(col: Column) -> Column:
    """Format an instant as 'yyyy-MM-dd HH:mm:ss' in the session zone (UTC)."""
    return F.date_format(col, LIVE_PATTERN)


def shift_hours(col: Column, hours: int) -> Column:
    """Move an instant by a fixed number of hours, with no daylight saving."""
    return col + F.make_dt_interval(F.lit(0), F.lit(hours))


def stamp_processing_time(now: str | None = None) -> Column:
    """The batch's wall clock truncated to the second, or a given instant."""
    clock = F.current_timestamp() if now is None else F.to_timestamp(F.lit(now))
    return F.date_trunc("second", clock)


def bucket_start(col: Column, width: str) -> Column:
    """Start of the epoch-aligned tumbling bucket holding the instant.

    Built on ``window`` so that a streaming aggregation sees the event-time
    column it needs to expire state under a watermark.
    """
    return F.window(col, width).start
