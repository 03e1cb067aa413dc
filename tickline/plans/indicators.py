"""Registered queries: daily chart indicators, implied volatilities and bad prints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickline.operators import indicators as IN
from tickline.plans.continuous import CONTINUOUS_MINUTE_BARS_SQL, continuous_minute_bars
from tickline.plans.options import option_underlying_asof
from tickline.plans.trades import UNIQUE_TRADES_SQL
from tickline.session import use_utc
from tickline.sources.tables import read_table


def daily_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moving averages, 52-week range and relative strength per symbol and session, over history and live sessions."""
    return IN.daily_indicators(continuous_minute_bars(spark, data_dir))


def implied_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """The volatility that each option trade's price implies, at a rate of zero."""
    return IN.implied_volatility(option_underlying_asof(spark, data_dir))


def outlier_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades priced more than 3 % away from the trades around them."""
    use_utc(spark)
    return IN.outlier_trades(read_table(spark, data_dir, "equity_trades"))


# Reference SQL (DuckDB) over the landed tables as views, for the default parameters.

DAILY_INDICATORS_SQL = f"""
WITH RECURSIVE d AS MATERIALIZED (
  SELECT symbol, session_date, arg_max(close, minute_start) AS close, max(high) AS high, min(low) AS low,
         row_number() OVER (PARTITION BY symbol ORDER BY session_date) AS n FROM ({CONTINUOUS_MINUTE_BARS_SQL}) GROUP BY 1, 2),
m AS MATERIALIZED (SELECT symbol, n, greatest(close - lag(close) OVER w, 0) AS gain, greatest(lag(close) OVER w - close, 0) AS loss FROM d WINDOW w AS (PARTITION BY symbol ORDER BY n)),
r AS (SELECT symbol, 15::BIGINT AS n, avg(gain) AS gain, avg(loss) AS loss FROM m WHERE n BETWEEN 2 AND 15 GROUP BY 1 HAVING count(*) = 14
      UNION ALL
      SELECT r.symbol, m.n, (13 * r.gain + m.gain) / 14, (13 * r.loss + m.loss) / 14 FROM r JOIN m ON m.symbol = r.symbol AND m.n = r.n + 1)
SELECT d.symbol, d.session_date, d.close,
       CASE WHEN d.n >= 20 THEN avg(d.close) OVER (w ROWS 19 PRECEDING) END AS sma_20, CASE WHEN d.n >= 50 THEN avg(d.close) OVER (w ROWS 49 PRECEDING) END AS sma_50,
       max(d.high) OVER (w RANGE BETWEEN INTERVAL 364 DAY PRECEDING AND CURRENT ROW) AS high_52w,
       min(d.low) OVER (w RANGE BETWEEN INTERVAL 364 DAY PRECEDING AND CURRENT ROW) AS low_52w,
       CASE WHEN r.gain + r.loss > 0 THEN 100 * r.gain / (r.gain + r.loss) END AS rsi_14
FROM d LEFT JOIN r ON r.symbol = d.symbol AND r.n = d.n WINDOW w AS (PARTITION BY d.symbol ORDER BY d.session_date)
"""

OUTLIER_TRADES_SQL = f"""
WITH t AS (SELECT *, CAST(timezone('America/New_York', timezone('UTC', epoch_ms(trade_time))) AS DATE) AS session_date FROM ({UNIQUE_TRADES_SQL})),
a AS (SELECT *, list_sort(list_concat(coalesce(list(price) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), []), coalesce(list(price) OVER (w ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING), []))) AS p
      FROM t WINDOW w AS (PARTITION BY symbol, session_date ORDER BY trade_time, sequence)),
m AS (SELECT *, p[(len(p) + 1) // 2] + p[len(p) // 2 + 1] AS twice FROM a WHERE len(p) >= 5)
SELECT sequence, symbol, session_date, trade_time, price, trade_size, twice::DOUBLE / 2 AS reference_price, CASE WHEN twice <> 0 THEN price::DOUBLE / (twice::DOUBLE / 2) - 1 END AS deviation
FROM m WHERE abs(2 * price - twice) > 0.03 * twice
"""
