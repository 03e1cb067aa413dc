"""Registered queries that keep live data whole: current quotes, repaired outages and one continuous minute series."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.functions import schemas as S
from tickline.operators import continuous as CO
from tickline.operators import splits as SP
from tickline.plans import params as P
from tickline.plans.live import FEED_OUTAGES_SQL, STOCK_ROWS_SQL, STREAM_STOCK_BARS_SQL, feed_outages
from tickline.plans.splits import FACTOR_INTERVALS_SQL, SPLIT_ADJUSTED_HISTORY_VIEW_SQL, split_adjusted_history_view, split_events
from tickline.plans.trades import TRADE_BARS_MINUTE_SQL, TRADE_BARS_SECOND_SQL, UNIQUE_TRADES_SQL
from tickline.session import use_utc, workspace
from tickline.sinks.batch_once import write_batch_once
from tickline.sources.tables import read_table
from tickline.streaming import feeds as SF
from tickline.streaming import quotes as SQ


def continuous_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored history and live sessions as one split-adjusted minute series per symbol."""
    factors = SP.split_factors(split_events(spark, data_dir), P.AS_OF)
    return CO.continuous_bars(split_adjusted_history_view(spark, data_dir), read_table(spark, data_dir, "equity_trades"), factors)


def repair_stockdata(spark: SparkSession, data_dir: str, out_root: str, save_date=P.SAVE_DATE) -> DataFrame:
    """Appends the second bars that outages of the stock feed left out of the stockdata table in ``out_root``; returns them.

    Stored rows stay as they are, and a bar that is there is never added again.
    """
    outages = feed_outages(spark, data_dir).where("feed = 'stocks'")
    stored = SF.read_feed_table(spark, out_root, "stocks")
    missing = CO.missing_live_bars(stored, outages, read_table(spark, data_dir, "equity_trades"), F.lit(save_date))
    # Batches of the stream count up from 0; repairs have numbers below.
    table, batch = SF.feed_paths(out_root, "stocks")["table"], -time.time_ns()
    write_batch_once(missing, table, batch)
    return spark.read.schema(S.STOCK_SCHEMA).parquet(f"{table}/batch_id={batch}")


def repair_live_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second bars added to the stored stock feed for the times it received nothing."""
    use_utc(spark)
    out = workspace(spark, "repair-live-bars")
    SF.run_feeds(spark, data_dir, out, feeds=("stocks",), save_date=F.to_timestamp(F.lit(P.SAVE_DATE)))
    return repair_stockdata(spark, data_dir, out)


def live_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last price and the day's range and volume of every stock, after the stream has taken in all frames."""
    use_utc(spark)
    out = workspace(spark, "live-quotes")
    SQ.start_quotes(spark, data_dir, out).awaitTermination()
    return SQ.read_quotes(spark, out)


# Reference SQL (DuckDB) over the landed tables as views, for the default parameters.

_DAY = "CAST(timezone('America/New_York', timezone('UTC', {t})) AS DATE)"

CONTINUOUS_MINUTE_BARS_SQL = f"""
WITH h AS (SELECT *, epoch_ms(time_end - time_end % 60000) AS minute FROM ({SPLIT_ADJUSTED_HISTORY_VIEW_SQL})),
r AS (SELECT *, row_number() OVER (PARTITION BY symbol, minute ORDER BY save_date DESC NULLS LAST, tick_close DESC NULLS LAST, tick_open DESC NULLS LAST,
             tick_high DESC NULLS LAST, tick_low DESC NULLS LAST, tick_volume DESC NULLS LAST, tick_vwap DESC NULLS LAST) AS n FROM h),
b AS (SELECT *, {_DAY.format(t="window_start")} AS day FROM ({TRADE_BARS_MINUTE_SQL})),
l AS (SELECT b.*, coalesce(f.num, 1.0) AS num, coalesce(f.den, 1.0) AS den FROM b LEFT JOIN ({FACTOR_INTERVALS_SQL}) f
      ON f.ticker = b.symbol AND (f.valid_from IS NULL OR b.day >= f.valid_from) AND (f.valid_to IS NULL OR b.day < f.valid_to))
SELECT symbol, minute AS minute_start, {_DAY.format(t="minute")} AS session_date, tick_open AS open, tick_high AS high, tick_low AS low, tick_close AS close,
       tick_volume AS volume, tick_vwap AS vwap, 'history' AS source FROM r WHERE n = 1
UNION ALL
SELECT symbol, window_start, day, open::DOUBLE * (num / den), high::DOUBLE * (num / den), low::DOUBLE * (num / den), close::DOUBLE * (num / den),
       trunc(volume * den / num)::BIGINT, vwap * (num / den), 'live'
FROM l WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.symbol = l.symbol AND r.minute = l.window_start)
"""

REPAIR_LIVE_BARS_SQL = f"""
WITH o AS (SELECT * FROM ({FEED_OUTAGES_SQL}) WHERE feed = 'stocks'),
b AS (SELECT *, window_start + INTERVAL 1 SECOND AS until FROM ({TRADE_BARS_SECOND_SQL})),
m AS (SELECT * FROM b WHERE EXISTS (SELECT 1 FROM o WHERE b.until > o.silent_from AND b.until <= o.silent_until)
        AND NOT EXISTS (SELECT 1 FROM ({STREAM_STOCK_BARS_SQL}) s WHERE s.symbol = b.symbol AND s.time_end = epoch_ms(b.until))),
t AS (SELECT *, {_DAY.format(t="epoch_ms(trade_time)")} AS day FROM ({UNIQUE_TRADES_SQL})),
d AS (SELECT m.symbol, m.until, sum(t.trade_size)::BIGINT AS total_volume, sum(t.price * t.trade_size)::DOUBLE AS pv, arg_min(t.price, (t.trade_time, t.sequence)) AS first_price
      FROM m JOIN t ON t.symbol = m.symbol AND t.day = {_DAY.format(t="m.window_start")} AND t.trade_time < epoch_ms(m.until) GROUP BY 1, 2)
SELECT m.symbol, m.volume AS tick_volume, d.total_volume, d.first_price::DOUBLE AS opening_price, m.vwap AS tick_vwap, m.open::DOUBLE AS tick_open, m.close::DOUBLE AS tick_close,
       m.high::DOUBLE AS tick_high, m.low::DOUBLE AS tick_low, CASE WHEN d.total_volume <> 0 THEN d.pv / d.total_volume END AS vwap, trunc(m.avg_trade_size)::BIGINT AS avg_trade_size,
       epoch_ms(m.window_start) AS time_beg, epoch_ms(m.until) AS time_end, m.until AS tdate, TIMESTAMP '{P.SAVE_DATE}' AS save_date
FROM m JOIN d USING (symbol, until)
"""

LIVE_QUOTES_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM ({STOCK_ROWS_SQL.replace("AS received_at", "AS received_at, frame_id, pos")}) WHERE tick_close IS NOT NULL),
d AS (SELECT *, {_DAY.format(t="epoch_ms(time_end)")} AS day FROM r),
l AS (SELECT symbol, arg_max(tick_close, (time_end, received_at, frame_id, pos)) AS last_price, max(time_end) AS last_end, max(day) AS day FROM d GROUP BY 1)
SELECT symbol, any_value(last_price) AS last_price, epoch_ms(any_value(last_end)) AS last_time, day AS session_date, max(tick_high) AS day_high, min(tick_low) AS day_low,
       sum(tick_volume)::BIGINT AS day_volume, count(*) AS bars
FROM d JOIN l USING (symbol, day) GROUP BY symbol, day
"""
