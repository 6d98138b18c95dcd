"""URL building."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_encode(s: Column | str) -> Column:
    """RFC 3986 percent-encoding of UTF-8 text.

    Letters, digits, hyphen, period, underscore and tilde stay; every other byte
    becomes %XX in upper case (a space is %20, a colon %3A). Built on Spark's
    form encoder, whose three differences are undone: it writes a space as `+`
    (a literal `+` is already %2B), keeps `*` and encodes `~`.
    """
    c = F.col(s) if isinstance(s, str) else s
    form = F.url_encode(c)
    return F.replace(
        F.replace(F.replace(form, F.lit("+"), F.lit("%20")), F.lit("*"), F.lit("%2A")),
        F.lit("%7E"),
        F.lit("~"),
    )
