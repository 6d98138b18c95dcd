"""Time helpers that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MILLIS_PER_DAY = 86_400_000


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever spark.sql.session.timeZone says."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_date_from_epoch_millis(ms: Column | str) -> Column:
    """The UTC calendar date of an epoch-milliseconds value; NULL stays NULL."""
    c = F.col(ms) if isinstance(ms, str) else ms
    return F.date_from_unix_date(F.floor(c / F.lit(MILLIS_PER_DAY)).cast("int"))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """later - earlier in seconds, as a double with microsecond precision."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(a) - F.unix_micros(b)).cast("double") / F.lit(1_000_000.0)
