"""Trade prints: deduplication, daily bars and feed-quality reports.

Copies of a print share its trade_id and are identical, so deduplication is a
distinct over the needed columns: its shuffle hashes whole rows, which keeps
it balanced however skewed the tickers are.
Every later aggregation is algebraic (min, max, sum, count, min_by, max_by)
and runs partially on the map side before its shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake import schemas, settings
from tickerlake.functions.time import seconds_between, utc_date
from tickerlake.operators.joins import broadcast_if_small
from tickerlake.sources import payloads as P


def clean_trades(trades: DataFrame) -> DataFrame:
    """One row per distinct trade_id, all columns unchanged.

    Copies of a trade_id are identical rows, so a distinct over the selected
    columns keeps exactly one per trade_id. Distinct is a hash aggregation
    with no buffers (map-side combine, then a shuffle hashed on the whole row,
    where copies meet), unlike keeping the first of each column by trade_id,
    which needs a sort.
    """
    return trades.distinct()


def daily_bars(trades: DataFrame) -> DataFrame:
    """One bar per ticker and UTC day from the distinct prints.

    open is the price of the earliest print by (traded_at, seq, trade_id),
    close that of the latest by the same order; volume is the summed size as a
    double; vwap is sum(price * size) / sum(size).
    """
    prints = clean_trades(trades.select("trade_id", "ticker", "traded_at", "price", "size", "seq"))
    order = F.struct("traded_at", "seq", "trade_id")
    return (prints
            .groupBy("ticker", utc_date("traded_at").alias("trade_date"))
            .agg(F.min_by("price", order).alias("open"),
                 F.max("price").alias("high"),
                 F.min("price").alias("low"),
                 F.max_by("price", order).alias("close"),
                 F.sum("size").cast("double").alias("volume"),
                 (F.sum(F.col("price") * F.col("size")) / F.sum("size")).alias("vwap"),
                 F.count(F.lit(1)).alias("trade_count")))


def late_trade_report(trades: DataFrame, threshold_seconds: float = 3600) -> DataFrame:
    """Per UTC trade date: prints, prints later than the threshold, worst delay."""
    prints = clean_trades(trades.select("trade_id", "traded_at", "received_at"))
    delay = seconds_between("received_at", "traded_at")
    return (prints
            .groupBy(utc_date("traded_at").alias("trade_date"))
            .agg(F.count(F.lit(1)).alias("prints"),
                 F.count(F.when(delay > F.lit(float(threshold_seconds)), True)).alias("late_prints"),
                 F.max(delay).alias("max_delay_seconds")))


def approx_distinct_tickers_per_day(trades: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: HyperLogLog++ estimate of distinct tickers, exact prints."""
    prints = clean_trades(trades.select("trade_id", "ticker", "traded_at"))
    return (prints
            .groupBy(utc_date("traded_at").alias("trade_date"))
            .agg(F.approx_count_distinct("ticker", rsd).cast("double").alias("tickers"),
                 F.count(F.lit(1)).alias("prints")))


def approx_price_quantiles(trades: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Per ticker and UTC day: exact prints, approximate median and 95th-percentile price.

    percentile_approx keeps a mergeable quantile summary per group, so the
    aggregation is partial on the map side. Its rank error is at most
    1/accuracy of the group (0.1% by default, well inside a 1% allowance),
    and groups smaller than `accuracy` are answered exactly.
    """
    prints = clean_trades(trades.select("trade_id", "ticker", "traded_at", "price"))
    q = F.percentile_approx("price", [0.5, 0.95], accuracy)
    return (prints
            .groupBy("ticker", utc_date("traded_at").alias("trade_date"))
            .agg(F.count(F.lit(1)).alias("prints"), q.alias("q"))
            .select("ticker", "trade_date", "prints",
                    F.col("q")[0].alias("median_price"), F.col("q")[1].alias("p95_price")))


def reconcile_bars(provider: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Provider bars against bars rebuilt from prints, per ticker and date."""
    side = (provider.where(F.col("ticker").isNotNull() & F.col("trade_date").isNotNull())
            .groupBy("ticker", "trade_date")
            .agg(F.count(F.lit(1)).alias("provider_rows"),
                 F.max("close").alias("_close"), F.max("volume").alias("_volume")))
    side = side.select("ticker", "trade_date", "provider_rows",
                       F.when(F.col("provider_rows") == 1, F.col("_close")).alias("provider_close"),
                       F.when(F.col("provider_rows") == 1, F.col("_volume")).alias("provider_volume"))
    other = rebuilt.select("ticker", "trade_date",
                           F.col("close").alias("trades_close"),
                           F.col("volume").alias("trades_volume"),
                           F.col("trade_count").alias("trades_count"))
    return (side.join(other, ["ticker", "trade_date"], "full_outer")
            .select("ticker", "trade_date",
                    F.coalesce("provider_rows", F.lit(0)).alias("provider_rows"),
                    "provider_close", "provider_volume",
                    "trades_close", "trades_volume", "trades_count"))


def gold_bars_from_trades(dimension: DataFrame, bars: DataFrame,
                          max_broadcast_rows: int = settings.MAX_BROADCAST_ROWS) -> DataFrame:
    """Daily bars built from prints, enriched like gold bars."""
    dim = dimension.select(*schemas.GOLD_DIMENSION_COLUMNS)
    return (bars.join(broadcast_if_small(dim, max_broadcast_rows), "ticker", "inner")
            .select(*schemas.GOLD_COLUMNS))


def inactive_but_traded(trades: DataFrame, dimension: DataFrame) -> DataFrame:
    """Traded tickers the listing lacks or marks inactive, with their span."""
    traded = (trades.groupBy("ticker")
              .agg(F.count_distinct("trade_id").alias("prints"),
                   F.min("traded_at").alias("first_trade_at"),
                   F.max("traded_at").alias("last_trade_at")))
    listed = (dimension.where(F.col("ticker").isNotNull())
              .groupBy("ticker")
              .agg(F.max(F.coalesce(F.col("active"), F.lit(False))).alias("any_active")))
    return (traded.join(listed, "ticker", "left")
            .where(~F.coalesce(F.col("any_active"), F.lit(False)))
            .select("ticker",
                    F.when(F.col("any_active").isNull(), F.lit("missing"))
                    .otherwise(F.lit("inactive")).alias("status"),
                    "prints", "first_trade_at", "last_trade_at"))


# DuckDB statements of the same results over the raw `trades` table, used as
# independent checks of the operators above.

UTC_DATE_SQL = "CAST(timezone('UTC', {0}) AS DATE)"

DISTINCT_PRINTS_SQL = "SELECT DISTINCT ON (trade_id) * FROM trades"

CLEAN_TRADES_SQL = DISTINCT_PRINTS_SQL

DAILY_BARS_SQL = f"""
WITH p AS ({DISTINCT_PRINTS_SQL})
SELECT ticker, {UTC_DATE_SQL.format('traded_at')} AS trade_date,
       arg_min(price, (traded_at, seq, trade_id)) AS open,
       max(price) AS high, min(price) AS low,
       arg_max(price, (traded_at, seq, trade_id)) AS close,
       CAST(sum(size) AS DOUBLE) AS volume,
       sum(price * size) / CAST(sum(size) AS DOUBLE) AS vwap,
       count(*) AS trade_count
FROM p GROUP BY 1, 2
"""

LATE_TRADE_REPORT_SQL = f"""
WITH p AS ({DISTINCT_PRINTS_SQL})
SELECT {UTC_DATE_SQL.format('traded_at')} AS trade_date, count(*) AS prints,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(traded_at) > CAST(3600000000 AS BIGINT)) AS late_prints,
       max((epoch_us(received_at) - epoch_us(traded_at)) / 1e6) AS max_delay_seconds
FROM p GROUP BY 1
"""

INACTIVE_BUT_TRADED_SQL_TEMPLATE = """
WITH t AS (
  SELECT ticker, count(DISTINCT trade_id) AS prints, min(traded_at) AS first_trade_at,
         max(traded_at) AS last_trade_at
  FROM trades GROUP BY ticker),
d AS (SELECT ticker, bool_or(coalesce(active, false)) AS any_active
      FROM ({dimension}) WHERE ticker IS NOT NULL GROUP BY ticker)
SELECT t.ticker, CASE WHEN d.ticker IS NULL THEN 'missing' ELSE 'inactive' END AS status,
       prints, first_trade_at, last_trade_at
FROM t LEFT JOIN d ON t.ticker = d.ticker
WHERE NOT coalesce(d.any_active, false)
"""

RECONCILE_BARS_SQL_TEMPLATE = f"""
WITH p AS (SELECT ticker, trade_date, count(*) AS provider_rows,
                  CASE WHEN count(*) = 1 THEN max(close) END AS provider_close,
                  CASE WHEN count(*) = 1 THEN max(volume) END AS provider_volume
           FROM ({{silver}}) WHERE ticker IS NOT NULL AND trade_date IS NOT NULL GROUP BY 1, 2),
t AS ({DAILY_BARS_SQL})
SELECT coalesce(p.ticker, t.ticker) AS ticker, coalesce(p.trade_date, t.trade_date) AS trade_date,
       coalesce(p.provider_rows, 0) AS provider_rows, p.provider_close, p.provider_volume,
       t.close AS trades_close, t.volume AS trades_volume, t.trade_count AS trades_count
FROM p FULL OUTER JOIN t ON p.ticker = t.ticker AND p.trade_date = t.trade_date
"""

GOLD_BARS_FROM_TRADES_SQL_TEMPLATE = f"""
SELECT {', '.join('d.' + c for c in schemas.GOLD_DIMENSION_COLUMNS)}, b.trade_date,
       {', '.join('b.' + c for c in schemas.BAR_MEASURES)}
FROM ({DAILY_BARS_SQL}) b JOIN ({{dimension}}) d ON d.ticker = b.ticker
"""

RECONCILE_BARS_SQL = RECONCILE_BARS_SQL_TEMPLATE.replace("{silver}", P.SILVER_BARS_SQL)
GOLD_BARS_FROM_TRADES_SQL = GOLD_BARS_FROM_TRADES_SQL_TEMPLATE.replace("{dimension}", P.DIMENSION_SQL)
INACTIVE_BUT_TRADED_SQL = INACTIVE_BUT_TRADED_SQL_TEMPLATE.replace("{dimension}", P.DIMENSION_SQL)
