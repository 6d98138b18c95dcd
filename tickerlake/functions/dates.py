"""Parsing of request dates typed as yyyy-MM-dd text.

A date string is accepted only in its exact ASCII form. Days 29 to 31 past the
end of their month are clamped to the month's last day, the way a lenient
calendar resolver reads them; years 0000, months outside 01-12 and days
outside 01-31 are errors. Nothing here depends on session settings.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four ASCII digits, hyphen, two digits, hyphen, two digits, and nothing else.
# \A and \z anchor the whole string: `$` would also accept a trailing newline.
YMD_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_ymd_text(s: Column | str) -> Column:
    """True when the text is exactly yyyy-MM-dd in ASCII digits; NULL gives false."""
    return F.coalesce(_c(s).rlike(YMD_PATTERN), F.lit(False))


def ymd_fields_valid(s: Column | str) -> Column:
    """For yyyy-MM-dd text: year not 0000, month 01-12, day 01-31."""
    s = _c(s)
    y = F.substring(s, 1, 4).try_cast("int")
    m = F.substring(s, 6, 2).try_cast("int")
    d = F.substring(s, 9, 2).try_cast("int")
    return (y >= 1) & m.between(1, 12) & d.between(1, 31)


def parse_request_date(s: Column | str) -> Column:
    """Parse yyyy-MM-dd text to a date, clamping days past month end; else NULL."""
    s = _c(s)
    ok = is_ymd_text(s) & ymd_fields_valid(s)
    y = F.substring(s, 1, 4).try_cast("int")
    m = F.substring(s, 6, 2).try_cast("int")
    d = F.substring(s, 9, 2).try_cast("int")
    first = F.make_date(y, m, F.lit(1))
    clamped = F.least(F.date_add(first, d - 1), F.last_day(first))
    return F.when(ok, clamped)
