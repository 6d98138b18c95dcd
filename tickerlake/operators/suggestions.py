"""Listed tickers that users most likely meant by names that aren't listed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.sources import payloads as P

#: The full-width forms of all visible ASCII characters, and a-z; then what they count as.
_FOLDED = "".join(map(chr, range(0xFF01, 0xFF5F))), "".join(map(chr, range(0x21, 0x7F)))
_SMALL, _LARGE = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def folded(name: Column) -> Column:
    """A name without full-width forms, white space at its ends and small letters a-z."""
    trimmed = F.regexp_replace(F.translate(name, *_FOLDED), r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", "")
    return F.translate(trimmed, _SMALL, _LARGE)


def shortened(text: Column, most: int) -> Column:
    """The text and all that is left of it when up to ``most`` of its characters are deleted."""
    without = lambda t: F.transform(F.sequence(F.lit(1), F.greatest(F.length(t), F.lit(1))),
                                    lambda k: F.concat(F.substring(t, F.lit(1), k - 1), F.substring(t, k + 1, F.length(t))))
    found = F.array(text)
    for _ in range(most):
        found = F.array_distinct(F.concat(found, F.flatten(F.transform(found, without))))
    return found


def suggest_tickers(requests: DataFrame, dimension: DataFrame, max_distance: int = 1) -> DataFrame:
    """For each requested name that isn't listed, the listed tickers nearest to it, with the number of its requests.

    Distance counts inserted, deleted and replaced characters between folded names. Ties all appear; names with
    nothing within ``max_distance`` give no row, nor do names and tickers that are empty once folded.

    Two names within that distance have a shortened form in common, so candidates meet in an equi-join
    instead of every name being compared with every ticker.
    """
    tickers = dimension.select("ticker").where(F.col("ticker").isNotNull()).distinct()
    listed = tickers.withColumn("listed", folded(F.col("ticker"))).where("listed != ''")
    longest = listed.agg(F.max(F.length("listed"))).first()[0] or 0
    names = (requests.where(F.col("tickerName").isNotNull()).groupBy("tickerName").agg(F.count(F.lit(1)).alias("requests"))
             .join(tickers, F.col("tickerName") == F.col("ticker"), "left_anti").withColumn("name", folded(F.col("tickerName")))
             .where((F.col("name") != "") & (F.length("name") <= longest + max_distance)))
    near = (names.withColumn("form", F.explode(shortened(F.col("name"), max_distance)))
            .join(listed.withColumn("form", F.explode(shortened(F.col("listed"), max_distance))), "form")
            .select("tickerName", "ticker", F.levenshtein("name", "listed").alias("distance"), "requests").distinct()
            .where(F.col("distance") <= max_distance))
    least = F.min("distance").over(Window.partitionBy("tickerName"))
    return near.withColumn("least", least).where(F.col("distance") == F.col("least")).drop("least")


# DuckDB statement of the same result over the raw tables, used as an independent check.

_SPACE = r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
_FOLD_SQL = (f"translate(regexp_replace(translate({{0}}, '{_FOLDED[0]}', '{_FOLDED[1].replace(chr(39), chr(39) * 2)}'), "
             f"'^{_SPACE}|{_SPACE}$', '', 'g'), '{_SMALL}', '{_LARGE}')")

SUGGEST_TICKERS_SQL = f"""
WITH listed AS (SELECT DISTINCT ticker, {_FOLD_SQL.replace('{0}', 'ticker')} AS listed FROM ({P.DIMENSION_SQL}) WHERE ticker IS NOT NULL),
names AS (
  SELECT tickerName, {_FOLD_SQL.replace('{0}', 'tickerName')} AS name, count(*) AS requests FROM ticker_requests
  WHERE tickerName IS NOT NULL AND tickerName NOT IN (SELECT ticker FROM listed) GROUP BY ALL),
pairs AS (
  SELECT tickerName, ticker, levenshtein(name, listed) AS distance, requests FROM names, listed WHERE name <> '' AND listed <> '')
SELECT * FROM pairs WHERE distance <= 1 QUALIFY distance = min(distance) OVER (PARTITION BY tickerName)
"""
