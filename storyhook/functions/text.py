"""String, list and label expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_empty(c) -> Column:
    """An empty field means a missing value, as in headerless feed exports."""
    return F.nullif(_col(c), F.lit(""))


def signed_long(c) -> Column:
    """Text as a 64-bit integer when it is an optionally signed run of digits
    that fits; otherwise null."""
    c = _col(c)
    return F.when(c.rlike("^[+-]?[0-9]+$"), c.try_cast("long"))


def signed_int(c) -> Column:
    """Text as a 32-bit integer when it is an optionally signed run of digits
    that fits; otherwise null."""
    c = _col(c)
    return F.when(c.rlike("^[+-]?[0-9]+$"), c.try_cast("int"))


def event_keywords(actor1, actor2) -> Column:
    """The keyword text of an event: its two actor names joined by a comma,
    skipping a missing one; the empty string when both are missing. Names are
    kept exactly and equal names are not merged."""
    return F.concat_ws(",", _col(actor1), _col(actor2))


def pack_list(c, sep: str = "\t") -> Column:
    """Flatten a list of texts into one ``sep``-joined text: null stays null,
    an empty list gives the empty string."""
    c = _col(c)
    return F.when(c.isNotNull(), F.array_join(c, sep))


def nonempty_parts(c, sep: str = "\t") -> Column:
    """Split a ``sep``-joined text back into its non-empty parts, in order;
    null stays null and the empty string gives an empty list."""
    c = _col(c)
    return F.when(c.isNotNull(), F.filter(F.split(c, sep, -1), lambda x: x != F.lit("")))


def first_item(c) -> Column:
    """First item of a list, null when the list is null or empty."""
    return F.get(_col(c), 0)


def link_host(url) -> Column:
    """Host of a link: the text after ``://`` up to the first ``/``, ``?``,
    ``#`` or ``:``, lower-cased; null for a null link or one without ``://``."""
    u = _col(url)
    return F.when(
        u.contains("://"),
        F.lower(F.regexp_extract(u, r"^.*?://([^/?#:]*)", 1)),
    )


def coverage_label(minutes) -> Column:
    """How the detail page words the coverage of an event.

    With ``x = minutes / 1440`` (null minutes count as 0): ``Covered for x days``
    when ``x >= 1``, ``x`` written as the shortest decimal that reads back as
    the same double; otherwise ``Covered for less than one day``.
    """
    days = F.coalesce(_col(minutes).cast("double"), F.lit(0.0)) / F.lit(1440.0)
    return F.when(
        days >= 1.0, F.concat(F.lit("Covered for "), days.cast("string"), F.lit(" days"))
    ).otherwise(F.lit("Covered for less than one day"))
