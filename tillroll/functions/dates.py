"""Date parsing and date-derived columns.

Raw exports write dates as month/day/year text. Parsing is strict: the whole
text must match the layout and name a real calendar date, otherwise the result
is NULL. Nothing is trimmed, so `` 1/2/2020 `` is not a date.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-text shapes of the accepted layouts: 1-2 digit month and day, 4-digit year.
MDY_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
ISO_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
YMD_SLASH_SHAPE = r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}\z"

# Layouts tried in order when a feed does not state its date format:
# (name, whole-text shape, Spark datetime pattern).
DATE_LAYOUTS = (
    ("iso", ISO_SHAPE, "yyyy-M-d"),
    ("mdy", MDY_SHAPE, "M/d/yyyy"),
    ("ymd_slash", YMD_SLASH_SHAPE, "yyyy/M/d"),
)

DEFAULT_AS_OF = _dt.date(2025, 1, 1)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_mdy(c) -> Column:
    """M/d/yyyy text to a date; NULL for anything else or an impossible date."""
    c = _col(c)
    return F.when(c.rlike(MDY_SHAPE), F.try_to_date(c, "M/d/yyyy"))


def _layout_dates(c: Column, layouts) -> list[Column]:
    return [F.when(c.rlike(shape), F.try_to_date(c, pattern)) for _, shape, pattern in layouts]


def parse_date_layouts(c, layouts=DATE_LAYOUTS) -> Column:
    """First layout (in order) that reads the whole text as a real date."""
    return F.coalesce(*_layout_dates(_col(c), layouts))


def date_layout_name(c, layouts=DATE_LAYOUTS) -> Column:
    """Name of the layout that :func:`parse_date_layouts` used, or NULL."""
    c = _col(c)
    expr = None
    for (name, _, _), parsed in reversed(list(zip(layouts, _layout_dates(c, layouts)))):
        expr = F.when(parsed.isNotNull(), F.lit(name)) if expr is None else \
            F.when(parsed.isNotNull(), F.lit(name)).otherwise(expr)
    return expr


def age_in_years(birthday, as_of=DEFAULT_AS_OF) -> Column:
    """Whole 365-day years from birthday to ``as_of`` (negative for future dates).

    This is deliberately not calendar age: retail reports count a year as
    365 days.
    """
    days = F.datediff(F.lit(as_of), _col(birthday))
    return F.floor(days / F.lit(365)).cast("int")


def month_label(d) -> Column:
    """``yyyy-MM`` text of a date."""
    return F.date_format(_col(d), "yyyy-MM")


def month_end(d) -> Column:
    """Last day of the date's month."""
    return F.last_day(_col(d))
