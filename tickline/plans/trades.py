"""Registered queries over the tick-trade tape (``equity_trades``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickline.operators import bars as B
from tickline.operators import trades as TR
from tickline.plans import params as P
from tickline.session import use_utc, workspace
from tickline.streaming import trades as STR
from tickline.sources.tables import trades


def _trades(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return trades(spark, data_dir)


def trade_bars_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-second OHLCV bars per symbol, the bars the live stock feed delivers."""
    return B.build_bars(_trades(spark, data_dir), B.SECOND_MS)


def trade_bars_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute OHLCV bars per symbol, the grain of the minute history."""
    return B.build_bars(_trades(spark, data_dir), B.MINUTE_MS)


def trade_bars_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily OHLCV bars per symbol and New York session date."""
    return B.build_bars(_trades(spark, data_dir), B.DAY)


def session_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-to-date volume, VWAP and opening price on each minute bar."""
    return B.session_totals(_trades(spark, data_dir))


def minute_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close-to-close log returns between consecutive minute bars within a session."""
    return B.minute_returns(_trades(spark, data_dir))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intraday realized volatility per symbol and session from minute log returns."""
    return B.realized_volatility(_trades(spark, data_dir))


def rolling_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 30-minute VWAP on every minute bar."""
    return B.rolling_vwap(_trades(spark, data_dir), 30)


def dedup_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tape with repeated deliveries removed, each trade once."""
    return TR.dedup_trades(_trades(spark, data_dir))


def late_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades that arrived over a minute late, per symbol and session date."""
    return TR.late_trades(_trades(spark, data_dir))


def exchange_volume_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's daily volume split by reporting exchange."""
    return TR.exchange_volume_share(_trades(spark, data_dir))


def trade_condition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades and volume per trade condition code, NULL for none."""
    return TR.trade_condition_counts(_trades(spark, data_dir))


def trade_size_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile trade size per symbol."""
    return TR.trade_size_quantiles(_trades(spark, data_dir))


def distinct_symbols_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct symbols traded per session date."""
    return TR.distinct_symbols_approx(_trades(spark, data_dir))


def volume_by_half_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume per symbol and half hour of the day with its share."""
    return TR.volume_by_half_hour(_trades(spark, data_dir))


def top_symbols_dollar_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top symbols by exact dollar volume per session date."""
    return TR.top_symbols_dollar_volume(_trades(spark, data_dir), P.TOP_SYMBOLS)



def stream_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute bars built continuously from the trade stream; the bars table once input is consumed."""
    use_utc(spark)
    out = workspace(spark, "stream-minute-bars")
    STR.start_minute_bars(spark, data_dir, out, P.MAX_DELAY).awaitTermination()
    return STR.read_minute_bars(spark, out)


def stream_dedup_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trade of the trade stream once, as the dedup stream appends them."""
    use_utc(spark)
    out = workspace(spark, "stream-dedup-trades")
    STR.start_dedup(spark, data_dir, out).awaitTermination()
    return STR.read_dedup(spark, out)

# Reference SQL (DuckDB) for the queries above, over the landed tables as views.
# A New York session date of an epoch-ms time t is
# CAST(timezone('America/New_York', timezone('UTC', epoch_ms(t))) AS DATE).

UNIQUE_TRADES_SQL = "SELECT DISTINCT ON (sequence) * FROM equity_trades"


def _bars_sql(width_ms: int) -> str:
    return f"""
WITH t AS ({UNIQUE_TRADES_SQL})
SELECT symbol,
       epoch_ms(trade_time - (trade_time % {width_ms})) AS window_start,
       arg_min(price, (trade_time, sequence)) AS open,
       max(price) AS high,
       min(price) AS low,
       arg_max(price, (trade_time, sequence)) AS close,
       sum(trade_size)::BIGINT AS volume,
       CASE WHEN sum(trade_size) <> 0 THEN sum(price * trade_size)::DOUBLE / sum(trade_size) END AS vwap,
       count(*) AS trades,
       sum(trade_size)::DOUBLE / count(*) AS avg_trade_size
FROM t GROUP BY 1, 2
"""


TRADE_BARS_SECOND_SQL = _bars_sql(1000)
TRADE_BARS_MINUTE_SQL = _bars_sql(60_000)

TRADE_BARS_DAY_SQL = f"""
WITH t AS ({UNIQUE_TRADES_SQL})
SELECT symbol,
       CAST(timezone('America/New_York', timezone('UTC', epoch_ms(trade_time))) AS DATE) AS session_date,
       arg_min(price, (trade_time, sequence)) AS open,
       max(price) AS high,
       min(price) AS low,
       arg_max(price, (trade_time, sequence)) AS close,
       sum(trade_size)::BIGINT AS volume,
       CASE WHEN sum(trade_size) <> 0 THEN sum(price * trade_size)::DOUBLE / sum(trade_size) END AS vwap,
       count(*) AS trades
FROM t GROUP BY 1, 2
"""

MINUTE_PV_SQL = f"""
WITH t AS ({UNIQUE_TRADES_SQL})
SELECT symbol, epoch_ms(trade_time - (trade_time % 60000)) AS window_start,
       arg_min(price, (trade_time, sequence)) AS open,
       arg_max(price, (trade_time, sequence)) AS close,
       sum(trade_size) AS volume, sum(price * trade_size) AS pv
FROM t GROUP BY 1, 2
"""

SESSION_TOTALS_SQL = f"""
WITH b AS ({MINUTE_PV_SQL}),
d AS (SELECT *, CAST(timezone('America/New_York', timezone('UTC', window_start)) AS DATE) AS session_date FROM b)
SELECT symbol, window_start, session_date,
       sum(volume) OVER w::BIGINT AS total_volume,
       CASE WHEN sum(volume) OVER w <> 0 THEN (sum(pv) OVER w)::DOUBLE / sum(volume) OVER w END AS session_vwap,
       first_value(open) OVER w AS opening_price
FROM d
WINDOW w AS (PARTITION BY symbol, session_date ORDER BY window_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

MINUTE_RETURNS_SQL = f"""
WITH b AS ({MINUTE_PV_SQL}),
d AS (SELECT symbol, window_start, close::DOUBLE AS close,
             CAST(timezone('America/New_York', timezone('UTC', window_start)) AS DATE) AS session_date FROM b),
l AS (SELECT *, lag(window_start) OVER w AS prev_window_start, lag(close) OVER w AS prev_close
      FROM d WINDOW w AS (PARTITION BY symbol, session_date ORDER BY window_start))
SELECT symbol, window_start, prev_window_start,
       CASE WHEN close > 0 AND prev_close > 0 THEN ln(close / prev_close) END AS log_return
FROM l WHERE prev_window_start IS NOT NULL
"""

REALIZED_VOLATILITY_SQL = f"""
WITH r AS ({MINUTE_RETURNS_SQL})
SELECT symbol, CAST(timezone('America/New_York', timezone('UTC', window_start)) AS DATE) AS session_date,
       count(*) AS returns, sqrt(sum(log_return * log_return)) AS realized_vol,
       max(abs(log_return)) AS max_abs_return
FROM r WHERE log_return IS NOT NULL GROUP BY 1, 2
"""

ROLLING_VWAP_SQL = f"""
WITH b AS ({MINUTE_PV_SQL}),
t AS ({UNIQUE_TRADES_SQL})
SELECT b.symbol, b.window_start,
       coalesce(sum(t.trade_size), 0)::BIGINT AS volume_30m,
       CASE WHEN sum(t.trade_size) <> 0 THEN sum(t.price * t.trade_size)::DOUBLE / sum(t.trade_size) END AS vwap_30m
FROM b JOIN t ON t.symbol = b.symbol
 AND t.trade_time >= epoch_ms(b.window_start) - 29 * 60000
 AND t.trade_time < epoch_ms(b.window_start) + 60000
GROUP BY 1, 2
"""

DEDUP_TRADES_SQL = UNIQUE_TRADES_SQL

LATE_TRADES_SQL = f"""
WITH t AS (SELECT *, (epoch_us(received_at) // 1000) - trade_time AS lag_ms FROM ({UNIQUE_TRADES_SQL}))
SELECT symbol, CAST(timezone('America/New_York', timezone('UTC', epoch_ms(trade_time))) AS DATE) AS session_date,
       count(*) AS trades, count(*) FILTER (WHERE lag_ms > 60000) AS late_trades, max(lag_ms) AS max_lag_ms
FROM t GROUP BY 1, 2 HAVING count(*) FILTER (WHERE lag_ms > 60000) > 0
"""

EXCHANGE_VOLUME_SHARE_SQL = f"""
WITH t AS ({UNIQUE_TRADES_SQL}),
a AS (SELECT symbol, CAST(timezone('America/New_York', timezone('UTC', epoch_ms(trade_time))) AS DATE) AS session_date,
             exch_id, count(*) AS trades, sum(trade_size)::BIGINT AS volume FROM t GROUP BY 1, 2, 3)
SELECT *, CASE WHEN sum(volume) OVER (PARTITION BY symbol, session_date) <> 0
               THEN volume / sum(volume) OVER (PARTITION BY symbol, session_date) END AS share
FROM a
"""

TRADE_CONDITION_COUNTS_SQL = f"""
WITH t AS ({UNIQUE_TRADES_SQL}),
c AS (SELECT sequence, trade_size, unnest(list_distinct(conditions)) AS condition FROM t
      WHERE len(conditions) > 0
      UNION ALL
      SELECT sequence, trade_size, NULL FROM t WHERE conditions IS NULL OR len(conditions) = 0)
SELECT condition, count(*) AS trades, sum(trade_size)::BIGINT AS volume FROM c GROUP BY 1
"""

VOLUME_BY_HALF_HOUR_SQL = f"""
WITH t AS ({UNIQUE_TRADES_SQL}),
a AS (SELECT symbol, strftime(epoch_ms(trade_time - trade_time % 1800000), '%H:%M') AS bucket,
             count(*) AS trades, sum(trade_size)::BIGINT AS volume FROM t GROUP BY 1, 2)
SELECT *, CASE WHEN sum(volume) OVER (PARTITION BY symbol) <> 0 THEN volume / sum(volume) OVER (PARTITION BY symbol) END AS share
FROM a
"""

TOP_SYMBOLS_DOLLAR_VOLUME_SQL = f"""
WITH t AS ({UNIQUE_TRADES_SQL}),
a AS (SELECT CAST(timezone('America/New_York', timezone('UTC', epoch_ms(trade_time))) AS DATE) AS session_date,
             symbol, sum(price * trade_size)::DECIMAL(38, 4) AS dollar_volume, count(*) AS trades FROM t GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY session_date ORDER BY dollar_volume DESC, symbol ASC) AS rank FROM a)
SELECT session_date, rank::INTEGER AS rank, symbol, dollar_volume, trades FROM r WHERE rank <= 10
"""

DISTINCT_SYMBOLS_EXACT_SQL = """
SELECT CAST(timezone('America/New_York', timezone('UTC', epoch_ms(trade_time))) AS DATE) AS session_date,
       count(DISTINCT symbol)::DOUBLE AS estimated_symbols
FROM equity_trades GROUP BY 1
"""

STREAM_DEDUP_TRADES_SQL = UNIQUE_TRADES_SQL

STREAM_MINUTE_BARS_SQL = TRADE_BARS_MINUTE_SQL.replace(
    "FROM t GROUP BY", "FROM t WHERE epoch_us(received_at) // 1000 - trade_time <= 14400000 GROUP BY"
)
