"""Tape analytics over tick trades.

All operators count a repeated delivery once (see ``bars.unique_trades``) and
aggregate with map-side combining, so a symbol holding a large share of the
tape costs partial aggregates, not one oversized task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickline.functions import columns as C
from tickline.operators.bars import unique_trades

LATE_MS = 60_000


def dedup_trades(trades: DataFrame) -> DataFrame:
    """One row per distinct ``sequence``, all columns unchanged."""
    return trades.dropDuplicates(["sequence"])


def lag_ms(received_at: str = "received_at", event_ms: str = "trade_time"):
    """Receipt time in epoch ms (truncated) minus the event time."""
    return F.unix_millis(F.col(received_at)) - F.col(event_ms)


def late_trades(trades: DataFrame, late_ms: int = LATE_MS) -> DataFrame:
    """Per symbol and session date with a late trade: trades, late trades, worst lag."""
    t = unique_trades(trades, "symbol", "trade_time", "received_at").withColumn("lag_ms", lag_ms())
    agg = t.groupBy("symbol", C.session_date_ms("trade_time").alias("session_date")).agg(
        F.count(F.lit(1)).alias("trades"),
        F.count_if(F.col("lag_ms") > late_ms).alias("late_trades"),
        F.max("lag_ms").alias("max_lag_ms"),
    )
    return agg.where(F.col("late_trades") > 0)


def exchange_volume_share(trades: DataFrame) -> DataFrame:
    """Daily volume per symbol and reporting exchange with each exchange's share."""
    t = unique_trades(trades, "symbol", "trade_time", "trade_size", "exch_id")
    agg = t.groupBy("symbol", C.session_date_ms("trade_time").alias("session_date"), "exch_id").agg(
        F.count(F.lit(1)).alias("trades"), F.sum("trade_size").alias("volume")
    )
    total = F.sum("volume").over(Window.partitionBy("symbol", "session_date"))
    return agg.withColumn("share", F.when(total != 0, F.col("volume") / total))


def trade_condition_counts(trades: DataFrame) -> DataFrame:
    """Trades and volume per condition code; NULL collects trades without conditions.

    A code repeated within one trade's list counts that trade once.
    """
    t = unique_trades(trades, "trade_size", "conditions")
    codes = t.select("trade_size", F.explode_outer(F.array_distinct("conditions")).alias("condition"))
    return codes.groupBy("condition").agg(F.count(F.lit(1)).alias("trades"), F.sum("trade_size").alias("volume"))


def trade_size_quantiles(trades: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile trade size per symbol.

    ``percentile_approx`` returns values taken from the data with a rank error
    of at most ``1/accuracy`` of the count, and merges partial sketches
    map-side, so a hot symbol is summarized in parallel.
    """
    t = unique_trades(trades, "symbol", "trade_size")
    q = F.percentile_approx("trade_size", [0.5, 0.9, 0.99], accuracy)
    return t.groupBy("symbol").agg(F.count(F.lit(1)).alias("trades"), q.alias("_q")).select(
        "symbol",
        "trades",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def distinct_symbols_approx(trades: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct symbols traded per session date."""
    return trades.groupBy(C.session_date_ms("trade_time").alias("session_date")).agg(
        F.approx_count_distinct("symbol", rsd).cast("double").alias("estimated_symbols")
    )


def volume_by_half_hour(trades: DataFrame) -> DataFrame:
    """Volume per symbol and UTC half hour of the day, with its share of the symbol's total."""
    t = unique_trades(trades, "symbol", "trade_time", "trade_size")
    start = F.timestamp_millis(F.col("trade_time") - F.pmod("trade_time", F.lit(1_800_000)))
    agg = t.groupBy("symbol", F.date_format(start, "HH:mm").alias("bucket")).agg(
        F.count(F.lit(1)).alias("trades"), F.sum("trade_size").alias("volume")
    )
    total = F.sum("volume").over(Window.partitionBy("symbol"))
    return agg.withColumn("share", F.when(total != 0, F.col("volume") / total))


def top_symbols_dollar_volume(trades: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` symbols with the largest exact dollar volume per session date."""
    t = unique_trades(trades, "symbol", "trade_time", "price", "trade_size")
    agg = t.groupBy(C.session_date_ms("trade_time").alias("session_date"), "symbol").agg(
        F.sum(F.col("price") * F.col("trade_size")).alias("dollar_volume"), F.count(F.lit(1)).alias("trades")
    )
    w = Window.partitionBy("session_date").orderBy(F.desc("dollar_volume"), F.asc("symbol"))
    ranked = agg.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        "session_date", F.col("rank").cast("int"), "symbol", F.col("dollar_volume").cast("decimal(38,4)"), "trades"
    )


def daily_symbol_volume(trades: DataFrame) -> DataFrame:
    t = unique_trades(trades, "symbol", "trade_time", "trade_size")
    return t.groupBy("symbol", C.session_date_ms("trade_time").alias("session_date")).agg(
        F.sum("trade_size").alias("stock_volume")
    )
