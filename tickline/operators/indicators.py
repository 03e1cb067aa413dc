"""Chart indicators, implied volatility and bad prints."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickline.functions import columns as C
from tickline.operators.bars import unique_trades

# Sessions in the moving averages and in the relative strength index, and days in the yearly range.
SHORT, LONG, STRENGTH, YEAR_DAYS = 20, 50, 14, 364

DAILY = "symbol string, session_date date, close double, sma_20 double, sma_50 double, high_52w double, low_52w double, rsi_14 double"


def sessions(minutes: DataFrame) -> DataFrame:
    """One row per symbol and session date of minute bars: ``close``, ``high`` and ``low``."""
    return minutes.groupBy("symbol", "session_date").agg(F.max_by("close", "minute_start").alias("close"), F.max("high").alias("high"), F.min("low").alias("low"))


def smoothed(values: np.ndarray, periods: int) -> np.ndarray:
    """The mean of the first ``periods`` values, then each value counts one part in ``periods``; NaN before."""
    if len(values) < periods:
        return np.full(len(values), np.nan)
    seeded = np.append(values[:periods].mean(), values[periods:])
    return np.append(np.full(periods - 1, np.nan), pd.Series(seeded).ewm(alpha=1 / periods, adjust=False).mean())


def _strength(days: pd.DataFrame) -> pd.DataFrame:
    """Adds the relative strength index to one symbol's sessions."""
    days = days.sort_values("session_date")
    moves = np.diff(days["close"].to_numpy(float))
    gain, loss = (smoothed(np.maximum(m, 0), STRENGTH) for m in (moves, -moves))
    with np.errstate(invalid="ignore", divide="ignore"):
        days["rsi_14"] = np.append(np.nan, 100 * gain / (gain + loss))[: len(days)]
    return days.astype(object).where(days.notna(), None)


def daily_indicators(minutes: DataFrame) -> DataFrame:
    """Moving averages, 52-week range and relative strength per symbol and session, from minute bars.

    The minutes are reduced to sessions first, so a symbol's windows hold one
    row per session. The relative strength depends on its own last value, which
    no window function gives; each symbol's sessions go through pandas for it.
    """
    order = Window.partitionBy("symbol").orderBy("session_date")
    year = Window.partitionBy("symbol").orderBy(F.unix_date("session_date")).rangeBetween(-YEAR_DAYS, 0)

    def average(n: int) -> Column:
        last = order.rowsBetween(1 - n, 0)
        return F.when(F.count(F.lit(1)).over(last) == n, F.avg("close").over(last))

    days = sessions(minutes).select(
        "symbol", "session_date", "close", average(SHORT).alias("sma_20"), average(LONG).alias("sma_50"), F.max("high").over(year).alias("high_52w"), F.min("low").over(year).alias("low_52w")
    )
    return days.groupBy("symbol").applyInPandas(_strength, DAILY)


_erfc = np.frompyfunc(math.erfc, 1, 1)


def _normal(x: np.ndarray) -> np.ndarray:
    return _erfc(-x / math.sqrt(2)).astype(float) / 2


def total_volatility(low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
    """The deviation of the log price at expiry at which an option out of the money is worth ``value``.

    ``low`` and ``high`` are the smaller and larger of the underlying's price
    and the discounted strike. Halving the range of the deviation's logarithm
    finds it to double precision, however small or large it is.
    """
    apart, least, most = np.log(low / high), np.full(len(value), math.log(1e-16)), np.full(len(value), math.log(1e3))
    for _ in range(64):
        middle = (least + most) / 2
        deviation = np.exp(middle)
        d1 = apart / deviation + deviation / 2
        worth = low * _normal(d1) - high * _normal(d1 - deviation)
        least, most = np.where(worth < value, middle, least), np.where(worth < value, most, middle)
    return np.exp((least + most) / 2)


def _implied(spot: pd.Series, strike: pd.Series, price: pd.Series, years: pd.Series, call: pd.Series) -> pd.Series:
    """Volatilities for underlying prices, discounted strikes, option prices and years to expiry; NaN where no volatility gives the price."""
    s, d, p, t = (x.to_numpy(float) for x in (spot, strike, price, years))
    out, low = np.full(len(s), np.nan), np.fmin(s, d)
    # What the option is worth beyond exercising it now is the same for a call and a put.
    value = p - np.maximum(np.where(call.fillna(False).to_numpy(bool), s - d, d - s), 0)
    ok = (low > 0) & (t > 0) & (value > 1e-9) & (value < low - 1e-9)
    out[ok] = total_volatility(low[ok], np.maximum(s, d)[ok], value[ok]) / np.sqrt(t[ok])
    return pd.Series(out)


def implied_volatility(trades: DataFrame, rate: float = 0.0) -> DataFrame:
    """Option trades with their underlying's price, and the volatility at which the Black-Scholes value is the price paid.

    Solving takes dozens of steps a row, each with two normal distributions,
    which Spark's functions lack; batches of rows are solved at once in numpy.
    """
    parts = C.option_symbol_parts("symbol")
    years = (F.unix_millis(C.option_expiration(parts["expiration_date"])) - F.col("trade_time")) / F.lit(365.0 * 86_400_000)
    rows = trades.select("symbol", "trade_time", "sequence", "price", "trade_size", "underlying_price", years.alias("years"), "strike", (parts["option_type"] == "C").alias("call"))
    discounted = F.col("strike").cast("double") * F.exp(-F.lit(rate) * F.col("years"))
    solved = F.pandas_udf(_implied, "double")(F.col("underlying_price").cast("double"), discounted, "price", "years", "call")
    found = rows.withColumn("implied_vol", solved)
    return found.withColumn("implied_vol", F.when(~F.isnan("implied_vol"), F.col("implied_vol"))).drop("strike", "call")


def outlier_trades(trades: DataFrame, n: int = 5, limit: str = "0.03") -> DataFrame:
    """Trades whose price is more than ``limit`` away from the median of the ``n`` trades before and after them.

    Neighbours are of the same symbol and session date. Twice the median is a
    sum of two prices, so the comparison is exact in decimals.
    """
    t = unique_trades(trades, "symbol", "trade_time", "price", "trade_size").withColumn("session_date", C.session_date_ms("trade_time"))
    order = Window.partitionBy("symbol", "session_date").orderBy("trade_time", "sequence")
    around = F.array_sort(F.concat(F.collect_list("price").over(order.rowsBetween(-n, -1)), F.collect_list("price").over(order.rowsBetween(1, n))))
    t = t.withColumn("around", around).where(F.size("around") >= n)
    size = F.size("around")
    twice = F.get("around", F.floor((size - 1) / 2).cast("int")) + F.get("around", F.floor(size / 2).cast("int"))
    t = t.withColumn("twice", twice).where(F.abs(F.col("price") * 2 - F.col("twice")) > F.lit(limit).cast("decimal(9,6)") * F.col("twice"))
    reference = F.col("twice").cast("double") / 2
    return t.select(
        "sequence", "symbol", "session_date", "trade_time", "price", "trade_size", reference.alias("reference_price"),
        F.when(F.col("twice") != 0, F.col("price").cast("double") / reference - 1).alias("deviation"),
    )
