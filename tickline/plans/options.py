"""Registered queries over the option trades the option feed stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickline.operators import feeds as FD
from tickline.operators import options as O
from tickline.plans import params as P
from tickline.plans.live import OPTION_ROWS_SQL as _ROWS
from tickline.session import use_utc
from tickline.sources.tables import frames, trades


def stored_option_rows(spark: SparkSession, data_dir: str, save_date=P.SAVE_DATE) -> DataFrame:
    """The rows the option feed stores for all landed option frames."""
    use_utc(spark)
    return FD.normalize_feed(frames(spark, data_dir, "options"), "options", save_date)


def option_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct option contracts with parsed attributes and trade totals."""
    return O.option_contracts(stored_option_rows(spark, data_dir))


def option_volume_by_underlying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Option trades, contracts, premium and series per underlying, day and C/P."""
    return O.volume_by_underlying(stored_option_rows(spark, data_dir))


def put_call_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily put/call contract-volume ratio per underlying."""
    return O.put_call_ratio(stored_option_rows(spark, data_dir))


def option_chain_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contract and day: volume, trades, price range and VWAP."""
    return O.chain_summary(stored_option_rows(spark, data_dir))


def option_expiry_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traded expirations per underlying with their activity."""
    return O.expiry_calendar(stored_option_rows(spark, data_dir))


def top_option_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most traded option contracts per session date."""
    return O.top_contracts(stored_option_rows(spark, data_dir), P.TOP_CONTRACTS)


def option_underlying_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each option trade with the last underlying stock trade at or before it."""
    return O.underlying_asof(stored_option_rows(spark, data_dir), trades(spark, data_dir))


def underlying_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock share volume next to option contract volume per symbol and day."""
    return O.underlying_activity(trades(spark, data_dir), stored_option_rows(spark, data_dir))


# Reference SQL (DuckDB): option rows as the option feed stores them, then the reports.


_NY = "CAST(timezone('America/New_York', timezone('UTC', epoch_ms(trade_time))) AS DATE)"
_DISTINCT_ROWS = f"SELECT DISTINCT * EXCLUDE (received_at) FROM ({_ROWS})"

OPTION_CONTRACTS_SQL = f"""
SELECT symbol, any_value(underlying_symbol) AS underlying_symbol, CAST(any_value(expiration) AS DATE) AS expiration_date,
       any_value(option_type) AS option_type, any_value(strike) AS strike, count(*) AS trades,
       sum(trade_size)::BIGINT AS contracts, min(trade_time) AS first_trade_time, max(trade_time) AS last_trade_time
FROM ({_ROWS}) GROUP BY 1
"""

OPTION_VOLUME_BY_UNDERLYING_SQL = f"""
SELECT underlying_symbol, {_NY} AS session_date, option_type, count(*) AS trades, sum(trade_size)::BIGINT AS contracts,
       sum(price * trade_size * 100)::DOUBLE AS premium, count(DISTINCT symbol) AS series
FROM ({_DISTINCT_ROWS}) GROUP BY 1, 2, 3
"""

PUT_CALL_RATIO_SQL = f"""
WITH a AS (SELECT underlying_symbol, {_NY} AS session_date,
                  coalesce(sum(trade_size) FILTER (WHERE option_type = 'C'), 0)::BIGINT AS call_contracts,
                  coalesce(sum(trade_size) FILTER (WHERE option_type = 'P'), 0)::BIGINT AS put_contracts
           FROM ({_DISTINCT_ROWS}) GROUP BY 1, 2)
SELECT *, CASE WHEN call_contracts <> 0 THEN put_contracts / call_contracts END AS put_call_ratio FROM a
"""

OPTION_CHAIN_SUMMARY_SQL = f"""
SELECT symbol, {_NY} AS session_date, any_value(underlying_symbol) AS underlying_symbol,
       any_value(expiration) AS expiration, any_value(option_type) AS option_type, any_value(strike) AS strike,
       count(*) AS trades, sum(trade_size)::BIGINT AS contracts, max(price) AS high, min(price) AS low,
       CASE WHEN sum(trade_size) <> 0 THEN sum(price * trade_size) / sum(trade_size) END AS vwap
FROM ({_DISTINCT_ROWS}) GROUP BY 1, 2
"""

OPTION_EXPIRY_CALENDAR_SQL = f"""
SELECT underlying_symbol, CAST(expiration AS DATE) AS expiration_date, count(DISTINCT symbol) AS series,
       count(*) AS trades, sum(trade_size)::BIGINT AS contracts, min({_NY}) AS first_trade_date,
       max({_NY}) AS last_trade_date
FROM ({_DISTINCT_ROWS}) GROUP BY 1, 2
"""

TOP_OPTION_CONTRACTS_SQL = f"""
WITH a AS (SELECT {_NY} AS session_date, symbol, any_value(underlying_symbol) AS underlying_symbol,
                  sum(trade_size)::BIGINT AS contracts, count(*) AS trades FROM ({_DISTINCT_ROWS}) GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY session_date ORDER BY contracts DESC NULLS LAST, symbol) AS rank FROM a)
SELECT session_date, rank::INTEGER AS rank, symbol, underlying_symbol, contracts, trades FROM r WHERE rank <= {P.TOP_CONTRACTS}
"""

OPTION_UNDERLYING_ASOF_SQL = f"""
WITH o AS ({_DISTINCT_ROWS}),
t AS (SELECT DISTINCT ON (sequence) symbol, trade_time, sequence, price FROM equity_trades),
m AS (SELECT o.symbol, o.trade_time, o.sequence, o.price, o.trade_size, o.underlying_symbol, o.strike,
             arg_max(t.price, (t.trade_time, t.sequence)) AS underlying_price,
             arg_max(t.trade_time, (t.trade_time, t.sequence)) AS underlying_trade_time,
             count(*) AS n
      FROM o LEFT JOIN t ON t.symbol = o.underlying_symbol AND t.trade_time <= o.trade_time
      GROUP BY ALL)
SELECT symbol, trade_time, sequence, price, trade_size, underlying_symbol, strike, underlying_price,
       underlying_trade_time,
       CASE WHEN underlying_price <> 0 THEN (strike / underlying_price)::DOUBLE END AS moneyness
FROM m
"""

UNDERLYING_ACTIVITY_SQL = f"""
WITH s AS (SELECT symbol, {_NY} AS session_date, sum(trade_size) AS stock_volume
           FROM (SELECT DISTINCT ON (sequence) * FROM equity_trades) GROUP BY 1, 2),
o AS (SELECT underlying_symbol AS symbol, {_NY} AS session_date, sum(trade_size) AS option_contracts
      FROM ({_DISTINCT_ROWS}) GROUP BY 1, 2),
j AS (SELECT coalesce(s.symbol, o.symbol) AS symbol, coalesce(s.session_date, o.session_date) AS session_date,
             coalesce(stock_volume, 0)::BIGINT AS stock_volume, coalesce(option_contracts, 0)::BIGINT AS option_contracts
      FROM s FULL OUTER JOIN o ON s.symbol = o.symbol AND s.session_date = o.session_date)
SELECT *, CASE WHEN stock_volume <> 0 THEN option_contracts * 100 / stock_volume END AS option_share_ratio FROM j
"""
