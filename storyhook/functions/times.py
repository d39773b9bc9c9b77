"""Time parsing and span arithmetic.

All times in the feeds are UTC. Jobs run with ``spark.sql.session.timeZone``
set to UTC (see ``storyhook.session``), so timestamps print and convert to
dates in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of the 14-digit feed times, e.g. 20150812093000.
COMPACT_TIME = "yyyyMMddHHmmss"
# Layout of the time carried in topic records, e.g. "20150812 09:30:00".
TOPIC_TIME = "yyyyMMdd HH:mm:ss"
# Layout of a post's creation time once the weekday is removed, e.g.
# "Aug 12 09:05:00 +0000 2015". Only the literal +0000 offset is accepted.
POST_TIME = "MMM dd HH:mm:ss '+0000' yyyy"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_compact_time(c) -> Column:
    """A 14-digit ``yyyyMMddHHmmss`` text as a UTC timestamp; null unless it is
    exactly 14 digits forming a valid time."""
    c = _col(c)
    return F.when(c.rlike("^[0-9]{14}$"), F.try_to_timestamp(c, F.lit(COMPACT_TIME)))


def parse_digits_time(c) -> Column:
    """Alias of :func:`parse_compact_time` kept for readability at call sites
    that parse file-name prefixes."""
    return parse_compact_time(c)


def batch_time_of(file_name) -> Column:
    """The 15-minute batch a feed file belongs to: its 14 leading digits."""
    return parse_compact_time(F.substring(_col(file_name), 1, 14))


def span_minutes(start_ts, end_ts) -> Column:
    """Whole minutes from ``start_ts`` to ``end_ts``, truncated toward zero;
    negative when the end is earlier, null when either is null."""
    secs = F.unix_seconds(_col(end_ts)) - F.unix_seconds(_col(start_ts))
    return _div_toward_zero(secs, 60)


def _div_toward_zero(n: Column, d: int) -> Column:
    # Exact for every quotient that fits the result types used here: the
    # dividends stay below 2**53, where double division is exact enough for
    # floor to be right.
    return F.when(n >= 0, F.floor(n / d)).otherwise(-F.floor(-n / d)).cast("long")


def span_legacy(event_time, mention_time) -> Column:
    """The historical coverage formula: both 14-digit times read as plain
    integers, their difference divided by 86400 and truncated toward zero.

    It is not a number of days (one day apart gives 11, fifteen minutes across
    midnight give 8); it is kept because stored catalogs carry it.
    Null unless both are optionally signed runs of digits.
    """
    a = _signed_long(event_time)
    b = _signed_long(mention_time)
    return _div_toward_zero(F.try_subtract(b, a), 86400).try_cast("int")


def _signed_long(c) -> Column:
    c = _col(c)
    return F.when(c.rlike("^[+-]?[0-9]+$"), c.try_cast("long"))


def parse_post_created_at(created_at) -> Column:
    """A post's ``created_at`` such as ``Wed Aug 12 09:05:00 +0000 2015`` as a
    UTC timestamp. The leading weekday word is dropped before parsing; any
    offset other than the literal ``+0000``, another layout or null gives null."""
    c = _col(created_at)
    without_weekday = F.regexp_extract(c, r"^[^ ]* (.*)$", 1)
    return F.when(c.contains(" "), F.try_to_timestamp(without_weekday, F.lit(POST_TIME)))


def parse_topic_time(c) -> Column:
    """A topic record time ``yyyyMMdd HH:mm:ss`` as a UTC timestamp, or null."""
    return F.try_to_timestamp(_col(c), F.lit(TOPIC_TIME))


def to_topic_time(ts) -> Column:
    """A timestamp written as ``yyyyMMdd HH:mm:ss`` (24-hour, zero-padded)."""
    return F.date_format(_col(ts), TOPIC_TIME)


def day_of_month(d) -> Column:
    """Day of month (1-31) of a date, the range key of the serving table."""
    return F.dayofmonth(_col(d))


def lookback_day_range(d) -> tuple[Column, Column]:
    """The historical day-of-month lookback: from ``max(d - 7, 0)`` to ``d``,
    each as two digits with a leading zero."""
    dom = F.dayofmonth(_col(d))
    lo = F.greatest(dom - 7, F.lit(0))
    return F.lpad(lo.cast("string"), 2, "0"), F.lpad(dom.cast("string"), 2, "0")
