"""Stock splits: validation, windows, cumulative factors and adjustment.

Split records are few (hundreds per universe of thousands of tickers), so the
factor table built from them is broadcast to the bars behind a row-count
check; the bars themselves are never shuffled to apply a factor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickline.functions import columns as C
from tickline.operators.common import broadcast_if_small

def _date_ok():
    return C.parse_split_date("execution_date").isNotNull()


def split_rejects(splits: DataFrame) -> DataFrame:
    """Records that cannot be used, with the first reason that applies."""
    ratio_ok = (F.col("split_from") > 0) & (F.col("split_to") > 0)
    reason = (
        F.when(F.col("ticker") == "", F.lit("empty_ticker"))
        .when(~F.coalesce(_date_ok(), F.lit(False)), F.lit("bad_date"))
        .when(~F.coalesce(ratio_ok, F.lit(False)), F.lit("bad_ratio"))
    )
    return splits.select(
        "ticker", "execution_date", "split_from", "split_to", "fetched_at", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def valid_splits(splits: DataFrame) -> DataFrame:
    """Distinct usable splits: (ticker, execution_date as a date, split_from, split_to)."""
    ok = (
        (F.col("ticker") != "")
        & F.coalesce(_date_ok(), F.lit(False))
        & (F.col("split_from") > 0)
        & (F.col("split_to") > 0)
    )
    return (
        splits.where(F.coalesce(ok, F.lit(False)))
        .select("ticker", C.parse_split_date("execution_date").alias("execution_date"), "split_from", "split_to")
        .distinct()
    )


def splits_in_window(splits: DataFrame, since, as_of) -> DataFrame:
    """Distinct valid splits with since <= execution_date <= as_of (both bounds included)."""
    return valid_splits(splits).where(F.col("execution_date").between(F.lit(since).cast("date"), F.lit(as_of).cast("date")))


def split_affected(splits: DataFrame, universe: DataFrame, since, as_of) -> DataFrame:
    """Active tickers with a split in the window, once each, with count and last date."""
    per_ticker = splits_in_window(splits, since, as_of).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("splits"), F.max("execution_date").alias("last_execution_date")
    )
    return per_ticker.join(universe.select("ticker").distinct(), "ticker", "inner")


def split_factors(splits: DataFrame, as_of, after=None) -> DataFrame:
    """Per ticker, date intervals with the cumulative price factor as of ``as_of``.

    For splits on dates E1 < ... < Ek the intervals are (NULL, E1), [E1, E2),
    ..., [Ek, NULL); a bar dated d gets the product of split_from / split_to
    over splits dated after d, so the last interval has factor 1. ``num`` and
    ``den`` hold the products of split_from and split_to, so a volume can be
    divided by the factor as an exact quotient. With ``after``, only splits
    executed after that date count.
    """
    counted = valid_splits(splits).where(F.col("execution_date") <= F.lit(as_of).cast("date"))
    if after is not None:
        counted = counted.where(F.col("execution_date") > F.lit(after).cast("date"))
    per_date = counted.groupBy("ticker", "execution_date").agg(
        F.product("split_from").alias("_from"), F.product("split_to").alias("_to")
    )
    suffix = Window.partitionBy("ticker").orderBy(F.desc("execution_date")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    order = Window.partitionBy("ticker").orderBy("execution_date")
    intervals = per_date.select(
        "ticker",
        F.row_number().over(order).cast("int").alias("interval_no"),
        F.lag("execution_date").over(order).alias("valid_from"),
        F.col("execution_date").alias("valid_to"),
        F.product("_from").over(suffix).alias("num"),
        F.product("_to").over(suffix).alias("den"),
    )
    last = per_date.groupBy("ticker").agg(
        (F.count(F.lit(1)) + 1).cast("int").alias("interval_no"),
        F.max("execution_date").alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
        F.lit(1.0).alias("num"),
        F.lit(1.0).alias("den"),
    )
    return intervals.unionByName(last).withColumn("factor", F.col("num") / F.col("den"))


def attach_factor(bars: DataFrame, factors: DataFrame, date_col: str, symbol_col: str = "symbol") -> DataFrame:
    """Adds ``factor``, ``num`` and ``den`` (1 when no counted split) to each bar.

    The interval table is broadcast when it is small, which it is for any
    real split history; the equality on the ticker plus the interval bounds
    makes it a hash join with a range condition.
    """
    f = broadcast_if_small(factors.select(
        F.col("ticker").alias("_ticker"), F.col("valid_from").alias("_vf"), F.col("valid_to").alias("_vt"),
        F.col("num").alias("_num"), F.col("den").alias("_den"),
    ))
    d = F.col(date_col)
    cond = (
        (F.col(symbol_col) == F.col("_ticker"))
        & (F.col("_vf").isNull() | (d >= F.col("_vf")))
        & (F.col("_vt").isNull() | (d < F.col("_vt")))
    )
    j = bars.join(f, cond, "left")
    num = F.coalesce("_num", F.lit(1.0))
    den = F.coalesce("_den", F.lit(1.0))
    return j.withColumn("num", num).withColumn("den", den).withColumn("factor", num / den).drop(
        "_ticker", "_vf", "_vt", "_num", "_den"
    )


def restate_history(history: DataFrame, factors: DataFrame, adjusted_on: Column | None = None, volume: Column | None = None) -> DataFrame:
    """History rows with prices times and volumes over their session date's factor; other columns as stored.

    Splits up to a row's ``adjusted_on`` are in its prices already and don't
    count again. ``volume`` is a row's volume as delivered; where it is known,
    ``tick_volume`` is taken from it, so fractions are cut off only once.
    """
    day = C.session_date_ms("time_end")
    j = attach_factor(history.withColumn("_d", day if adjusted_on is None else F.greatest(day, adjusted_on)), factors, "_d")
    split = F.col("num") != F.col("den")
    prices = {"opening_price", "tick_vwap", "tick_open", "tick_close", "tick_high", "tick_low", "vwap"}
    volumes = {"tick_volume", "total_volume", "avg_trade_size"}

    def restated(name: str):
        c = F.col(name)
        if name in prices:
            return (c * F.col("factor")).alias(name)
        if name == "tick_volume" and volume is not None:
            exact = C.truncate_to_long(F.coalesce(volume, c) * F.col("den") / F.col("num"))
            return F.when(split | volume.isNotNull(), exact).otherwise(c).alias(name)
        if name in volumes:
            return F.when(split, C.truncate_to_long(c * F.col("den") / F.col("num"))).otherwise(c).alias(name)
        return c

    return j.select(*[restated(name) for name in history.columns])


def adjust_daily_bars(day_bars: DataFrame, factors: DataFrame) -> DataFrame:
    """Daily trade bars restated for splits: prices times factor, volume over factor."""
    withf = attach_factor(day_bars, factors, "session_date")

    def price(c: str):
        return (F.col(c).cast("double") * F.col("factor")).alias(c)

    return withf.select(
        "symbol",
        "session_date",
        "factor",
        price("open"),
        price("high"),
        price("low"),
        price("close"),
        (F.col("vwap") * F.col("factor")).alias("vwap"),
        (F.col("volume").cast("double") * F.col("den") / F.col("num")).alias("volume"),
        "trades",
    )


def split_price_check(splits: DataFrame, bars: DataFrame) -> DataFrame:
    """Closes just before and just after each split against the split ratio.

    Bars are first reduced to one row per ticker and session date (its first
    and last close), so pairing with a ticker's few splits touches days, not
    minutes.
    """
    days = bars.groupBy("symbol", C.session_date_ms("time_end").alias("d")).agg(
        F.min_by("tick_close", F.struct("time_end", "tick_close")).alias("first_close"),
        F.min("time_end").alias("first_time"),
        F.max_by("tick_close", F.struct("time_end", "tick_close")).alias("last_close"),
        F.max("time_end").alias("last_time"),
    )
    s = broadcast_if_small(valid_splits(splits))
    j = days.join(s, days["symbol"] == s["ticker"], "inner")
    before = F.col("d") < F.col("execution_date")
    agg = j.groupBy("ticker", "execution_date", "split_from", "split_to").agg(
        F.max_by("last_close", F.when(before, F.struct("last_time", "last_close"))).alias("close_before"),
        F.min_by("first_close", F.when(~before, F.struct("first_time", "first_close"))).alias("close_after"),
        F.count_if(before).alias("_nb"),
        F.count_if(~before).alias("_na"),
    )
    return agg.where((F.col("_nb") > 0) & (F.col("_na") > 0)).select(
        "ticker",
        "execution_date",
        "split_from",
        "split_to",
        "close_before",
        "close_after",
        F.when(F.col("close_after") != 0, F.col("close_before") / F.col("close_after")).alias("observed_ratio"),
        (F.col("split_to") / F.col("split_from")).alias("expected_ratio"),
    )
