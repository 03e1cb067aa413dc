"""Trade bars and the analytics built on them.

Tick trades arrive with repeated deliveries (same ``sequence``, identical
rows). Every operator here removes them first with a distinct whose key
includes the unique ``sequence``, so that shuffle spreads evenly however hot
a symbol is; the bar aggregations that follow combine map-side, so a hot
symbol or day only adds partial aggregates to the second shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickline.functions import columns as C

SECOND_MS = 1000
MINUTE_MS = 60_000
DAY = "day"
# Trades that one task turns into intraday bars, on average.
TASK_TRADES = 500_000


def unique_trades(trades: DataFrame, *cols: str) -> DataFrame:
    """One row per trade (``sequence``), keeping only the named columns plus ``sequence``.

    Repeated deliveries are identical rows, so a distinct over the kept
    columns is one row per sequence; as a grouping on the columns themselves
    it runs as a hash aggregate with map-side combining, where keeping the
    other values of a ``sequence`` group would need a sort-based one.
    """
    keep = list(dict.fromkeys(["sequence", *cols])) if cols else trades.columns
    return trades.select(*keep).distinct()


def _bar_aggs() -> list:
    order = C.order_key("trade_time", "sequence")
    return [
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("trade_size").alias("volume"),
        F.sum(F.col("price") * F.col("trade_size")).alias("pv"),
        F.count(F.lit(1)).alias("trades"),
    ]


def _vwap(pv: str = "pv", volume: str = "volume"):
    return F.when(F.col(volume) != 0, F.col(pv).cast("double") / F.col(volume))


def _window_start(width: int):
    start = F.col("trade_time") - F.pmod(F.col("trade_time"), F.lit(width))
    return F.timestamp_millis(start).alias("window_start")


def bars_with_pv(trades: DataFrame, width: int | str) -> DataFrame:
    """Bars with the exact decimal sum of price times size kept as ``pv``.

    ``width`` is a bar width in milliseconds (intervals ``[start, start +
    width)`` on the epoch grid) or ``"day"`` for New York session dates.

    Intraday bars are nearly as many as trades, so combining them before a
    shuffle only fills memory. Their trades are dealt by bar instead, into as
    many tasks as their number asks for, and each task finishes its own bars.
    """
    cols = ["symbol", "trade_time", "price", "trade_size"]
    if width == DAY:
        t = unique_trades(trades, *cols)
        return t.groupBy("symbol", C.session_date_ms("trade_time").alias("session_date")).agg(*_bar_aggs())
    tasks = max(trades.sparkSession.sparkContext.defaultParallelism, -(-trades.count() // TASK_TRADES))
    dealt = trades.select("sequence", *cols, _window_start(int(width))).repartition(tasks, "symbol", "window_start")
    return unique_trades(dealt, *cols, "window_start").groupBy("symbol", "window_start").agg(*_bar_aggs())


def build_bars(trades: DataFrame, width: int | str) -> DataFrame:
    """OHLCV bars from tick trades; empty intervals give no row.

    Open and close are the prices of the first and last trade by
    ``(trade_time, sequence)``; VWAP divides the exact decimal dollar volume
    by the volume. Intraday widths also report the mean trade size.
    """
    return _reported(bars_with_pv(trades, width), width)


def _reported(b: DataFrame, width: int | str) -> DataFrame:
    key = "session_date" if width == DAY else "window_start"
    cols = ["symbol", key, "open", "high", "low", "close", "volume", _vwap().alias("vwap"), "trades"]
    if width != DAY:
        cols.append((F.col("volume") / F.col("trades")).alias("avg_trade_size"))
    return b.select(*cols)


def partial_bars(trades: DataFrame, width: int) -> DataFrame:
    """Bars of some of the trades, each trade given once, in a form that ``merge_bars`` can complete.

    ``first`` and ``last`` are the places of the opening and closing trade in the order of all trades.
    """
    order = C.order_key("trade_time", "sequence")
    return trades.groupBy("symbol", _window_start(width)).agg(*_bar_aggs(), F.min(order).alias("first"), F.max(order).alias("last"))


def merge_bars(partial: DataFrame, width: int) -> DataFrame:
    """The bars that ``build_bars`` gives for all trades behind the partial bars, in whatever order they were built."""
    merged = partial.groupBy("symbol", "window_start").agg(
        F.min_by("open", "first").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "last").alias("close"),
        *[F.sum(c).alias(c) for c in ("volume", "pv", "trades")],
    )
    return _reported(merged, width)


def session_totals(trades: DataFrame) -> DataFrame:
    """Day-to-date volume, VWAP and opening price on every minute bar.

    The window runs per symbol and New York session date, so one partition
    holds at most one day of minute bars of one symbol.
    """
    b = bars_with_pv(trades, MINUTE_MS).withColumn("session_date", C.session_date("window_start"))
    w = (
        Window.partitionBy("symbol", "session_date")
        .orderBy("window_start")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return b.select(
        "symbol",
        "window_start",
        "session_date",
        F.sum("volume").over(w).alias("total_volume"),
        F.sum("pv").over(w).alias("session_pv"),
        F.first("open").over(w).alias("opening_price"),
    ).select(
        "symbol",
        "window_start",
        "session_date",
        "total_volume",
        _vwap("session_pv", "total_volume").alias("session_vwap"),
        "opening_price",
    )


def minute_returns(trades: DataFrame) -> DataFrame:
    """Close-to-close log returns between consecutive minute bars of a session."""
    b = build_bars(trades, MINUTE_MS).withColumn("session_date", C.session_date("window_start"))
    w = Window.partitionBy("symbol", "session_date").orderBy("window_start")
    prev = b.select(
        "symbol",
        "window_start",
        F.lag("window_start").over(w).alias("prev_window_start"),
        F.col("close").cast("double").alias("close"),
        F.lag("close").over(w).cast("double").alias("prev_close"),
    )
    return prev.where(F.col("prev_window_start").isNotNull()).select(
        "symbol",
        "window_start",
        "prev_window_start",
        F.when(
            (F.col("close") > 0) & (F.col("prev_close") > 0), F.log(F.col("close") / F.col("prev_close"))
        ).alias("log_return"),
    )


def realized_volatility(trades: DataFrame) -> DataFrame:
    """Per symbol and session: number of returns, root sum of squares, largest move."""
    r = minute_returns(trades).where(F.col("log_return").isNotNull())
    return r.groupBy("symbol", C.session_date("window_start").alias("session_date")).agg(
        F.count(F.lit(1)).alias("returns"),
        F.sqrt(F.sum(F.col("log_return") * F.col("log_return"))).alias("realized_vol"),
        F.max(F.abs("log_return")).alias("max_abs_return"),
    )


def rolling_vwap(trades: DataFrame, minutes: int = 30) -> DataFrame:
    """Trailing VWAP over the trades of the last ``minutes`` minutes, on every minute bar.

    A window ``[w - (minutes-1) min, w + 1 min)`` of trades is exactly the
    union of the minute bars starting in ``[w - (minutes-1) min, w]``, so the
    sums come from minute bars with a range frame rather than from trades.
    """
    b = bars_with_pv(trades, MINUTE_MS).withColumn("_ms", F.unix_millis("window_start"))
    w = Window.partitionBy("symbol").orderBy("_ms").rangeBetween(-(minutes - 1) * MINUTE_MS, 0)
    return b.select(
        "symbol",
        "window_start",
        F.sum("volume").over(w).alias("volume_30m"),
        F.sum("pv").over(w).alias("_pv"),
    ).select("symbol", "window_start", "volume_30m", _vwap("_pv", "volume_30m").alias("vwap_30m"))


def live_minute_rollup(stock_rows: DataFrame) -> DataFrame:
    """Stored second bars rolled up to one-minute bars; identical rows count once.

    The first bar's open and the last bar's close count even if they are NULL.
    """
    r = stock_rows.distinct().where(F.col("time_beg").isNotNull())
    minute = F.timestamp_millis(F.col("time_beg") - F.pmod("time_beg", F.lit(MINUTE_MS)))
    return r.groupBy("symbol", minute.alias("minute_start")).agg(
        F.min_by("tick_open", F.struct("time_beg", F.isnull("tick_open"), "tick_open")).alias("tick_open"),
        F.max_by("tick_close", F.struct("time_end", "tick_close")).alias("tick_close"),
        F.max("tick_high").alias("tick_high"),
        F.min("tick_low").alias("tick_low"),
        F.sum("tick_volume").alias("tick_volume"),
        F.count(F.lit(1)).alias("seconds"),
    )
