"""Bars that join what is stored with what the trade tape gives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickline.functions import columns as C
from tickline.functions import schemas as S
from tickline.operators import bars as B
from tickline.operators.common import broadcast_if_small
from tickline.operators.splits import attach_factor

# What decides between rows of one minute, most important first; NULL is lowest.
PRECEDENCE = ("stored", "save_date", "close", "open", "high", "low", "volume", "vwap")


def _minute(ms: Column) -> Column:
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(B.MINUTE_MS)))


def continuous_bars(history: DataFrame, trades: DataFrame, factors: DataFrame) -> DataFrame:
    """One bar per symbol and minute from adjusted ``history`` and, where it has none, from ``trades``.

    Trade bars are restated by ``factors``. Of several stored rows in a minute
    the one saved last stands. Choosing it and preferring history to trades is
    one grouping, so all bars are shuffled once.
    """
    stored = history.select(
        "symbol", _minute(F.col("time_end")).alias("minute_start"), F.lit(True).alias("stored"), "save_date",
        *[F.col(f"tick_{c}").alias(c) for c in PRECEDENCE[2:]],
    )
    live = attach_factor(B.build_bars(trades, B.MINUTE_MS).withColumn("day", C.session_date("window_start")), factors, "day")
    price = lambda c: (F.col(c).cast("double") * F.col("factor")).alias(c)
    live = live.select(
        "symbol", F.col("window_start").alias("minute_start"), F.lit(False).alias("stored"), F.lit(None).cast("timestamp").alias("save_date"),
        price("close"), price("open"), price("high"), price("low"), C.truncate_to_long(F.col("volume") * F.col("den") / F.col("num")).alias("volume"), price("vwap"),
    )
    best = stored.unionByName(live).groupBy("symbol", "minute_start").agg(F.max(F.struct(*PRECEDENCE)).alias("bar"))
    source = F.when(F.col("bar.stored"), F.lit("history")).otherwise(F.lit("live"))
    return best.select(
        "symbol", "minute_start", C.session_date("minute_start").alias("session_date"), "bar.open", "bar.high", "bar.low", "bar.close", "bar.volume", "bar.vwap", source.alias("source")
    )


def missing_live_bars(stored: DataFrame, outages: DataFrame, trades: DataFrame, save_date: Column) -> DataFrame:
    """Stock second bars of the outages (``silent_from``, ``silent_until``) that ``stored`` lacks, built from ``trades``.

    Day-to-date volume, VWAP and opening price come from a running sum over
    the second bars of one symbol and session date. Outages lie within a UTC date, which makes
    the range condition a hash join.
    """
    bars = B.bars_with_pv(trades, B.SECOND_MS).withColumn("end", F.col("window_start") + F.expr("interval 1 second"))
    day = Window.partitionBy("symbol", C.session_date("window_start")).orderBy("window_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    so_far = {"total_volume": F.sum("volume").over(day), "total_pv": F.sum("pv").over(day), "first_price": F.first("open").over(day)}
    bars = bars.withColumns(so_far)
    spans = broadcast_if_small(outages.select(F.to_date("silent_until").alias("_date"), "silent_from", "silent_until"))
    within = (F.to_date("end") == F.col("_date")) & (F.col("end") > F.col("silent_from")) & (F.col("end") <= F.col("silent_until"))
    lost = bars.join(spans, within, "left_semi")
    number = lambda c, kind="double": F.col(c).cast(kind)
    rows = lost.select(
        "symbol",
        number("volume", "long").alias("tick_volume"),
        number("total_volume", "long").alias("total_volume"),
        number("first_price").alias("opening_price"),
        F.when(F.col("volume") != 0, number("pv") / F.col("volume")).alias("tick_vwap"),
        *[number(c).alias(f"tick_{c}") for c in ("open", "close", "high", "low")],
        F.when(F.col("total_volume") != 0, number("total_pv") / F.col("total_volume")).alias("vwap"),
        C.truncate_to_long(F.col("volume") / F.col("trades")).alias("avg_trade_size"),
        F.unix_millis("window_start").alias("time_beg"),
        F.unix_millis("end").alias("time_end"),
        F.col("end").alias("tdate"),
        save_date.cast("timestamp").alias("save_date"),
    )
    return rows.join(stored.select("symbol", "time_end"), ["symbol", "time_end"], "left_anti").select(*S.HISTORY_NAMES)
