"""Crypto minute bars: hourly roll-ups and gaps in the minute series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.operators.common import first_by, last_by

HOUR_MS = 3_600_000
MINUTE_MS = 60_000


def _floor(col: str, width: int):
    return F.col(col) - F.pmod(F.col(col), F.lit(width))


def hourly_bars(crypto_rows: DataFrame) -> DataFrame:
    """Hourly OHLCV per pair from distinct stored minute bars with a start time."""
    r = crypto_rows.distinct().where(F.col("time_beg").isNotNull())
    both = F.col("tick_vwap").isNotNull() & F.col("tick_volume").isNotNull()
    agg = r.groupBy("pair", F.timestamp_millis(_floor("time_beg", HOUR_MS)).alias("hour_start")).agg(
        first_by("tick_open", "time_beg", "tick_open").alias("open"),
        last_by("tick_close", "time_beg", "tick_close").alias("close"),
        F.max("tick_high").alias("high"),
        F.min("tick_low").alias("low"),
        F.sum("tick_volume").alias("volume"),
        F.sum(F.when(both, F.col("tick_vwap") * F.col("tick_volume"))).alias("_pv"),
        F.sum(F.when(both, F.col("tick_volume"))).alias("_v"),
        F.count(F.lit(1)).alias("bars"),
    )
    return agg.withColumn("vwap", F.when(F.col("_v") != 0, F.col("_pv") / F.col("_v"))).select(
        "pair", "hour_start", "open", "close", "high", "low", "volume", "vwap", "bars"
    )


def minute_gaps(crypto_rows: DataFrame) -> DataFrame:
    """Per pair and UTC day: first and last minute, minutes present and missing between."""
    minutes = (
        crypto_rows.where(F.col("time_beg").isNotNull())
        .select("pair", _floor("time_beg", MINUTE_MS).alias("_m"))
        .distinct()
        .withColumn("day", F.to_date(F.timestamp_millis("_m")))
    )
    agg = minutes.groupBy("pair", "day").agg(
        F.min("_m").alias("_first"), F.max("_m").alias("_last"), F.count(F.lit(1)).alias("minutes_with_bars")
    )
    return agg.select(
        "pair",
        "day",
        F.timestamp_millis("_first").alias("first_minute"),
        F.timestamp_millis("_last").alias("last_minute"),
        "minutes_with_bars",
        ((F.col("_last") - F.col("_first")) / MINUTE_MS + 1 - F.col("minutes_with_bars")).cast("long").alias(
            "missing_minutes"
        ),
    )
