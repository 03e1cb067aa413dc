"""Streams over the trade tape: continuous minute bars and delivery dedup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.functions import schemas as S
from tickline.operators import bars as B
from tickline.sinks.batch_once import write_batch_once
from tickline.sources.tables import read_table_stream


def _interval_ms(text: str) -> int:
    number, unit = text.split()
    scale = {"second": 1000, "minute": 60_000, "hour": 3_600_000, "day": 86_400_000}
    return int(float(number) * scale[unit.rstrip("s")])


def kept_trades(trades: DataFrame, max_delay: str) -> DataFrame:
    """Trades whose lag (receipt in epoch ms minus trade_time) is within ``max_delay``."""
    lag = F.unix_millis("received_at") - F.col("trade_time")
    return trades.where(lag <= F.lit(_interval_ms(max_delay)))


def _store_new(batch: DataFrame, stored: str, batch_id: int) -> None:
    """Appends the batch's trades that no earlier batch has stored, each once.

    Copies of a trade are identical, receipt time included, so only stored rows
    of the batch's span of receipt times are read. A replayed batch is written once.
    """
    new = batch.dropDuplicates(["sequence"])
    if batch_id > 0:
        span = batch.agg(F.min("received_at").alias("first"), F.max("received_at").alias("last")).first()
        before = batch.sparkSession.read.schema(S.TRADE_SCHEMA).parquet(stored).where(F.col("batch_id") < batch_id)
        before = before.where(F.col("received_at").between(span["first"], span["last"]) | F.col("received_at").isNull())
        new = new.join(before.select("sequence"), "sequence", "left_anti").select(*batch.columns)
    write_batch_once(new, stored, batch_id)


def start_minute_bars(spark: SparkSession, data_dir: str, out_root: str, max_delay: str = "4 hours", available_now=True):
    """Minute bars from the trade stream, in whatever order its files land.

    Trades later than ``max_delay`` are left out by their own lag, so the
    result does not depend on batch timing. Every micro-batch stores its new
    trades and then the partial bars of just those; ``read_minute_bars``
    merges them. A file that lands late adds to the bars it belongs to, and a
    replayed batch is written once.
    """
    root = out_root.rstrip("/")
    stored = f"{root}/minute_trades"

    def write(batch: DataFrame, batch_id: int) -> None:
        _store_new(batch, stored, batch_id)
        new = batch.sparkSession.read.schema(S.TRADE_SCHEMA).parquet(f"{stored}/batch_id={batch_id}")
        write_batch_once(B.partial_bars(new, B.MINUTE_MS), f"{root}/minute_bars", batch_id)

    stream = kept_trades(read_table_stream(spark, data_dir, "equity_trades", S.TRADE_SCHEMA), max_delay)
    w = stream.writeStream.foreachBatch(write).option("checkpointLocation", f"{root}/_checkpoints/minute_bars")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def read_minute_bars(spark: SparkSession, out_root: str) -> DataFrame:
    """The bars of all trades that the stream has taken in so far."""
    return B.merge_bars(spark.read.parquet(f"{out_root.rstrip('/')}/minute_bars"), B.MINUTE_MS)


def start_dedup(spark: SparkSession, data_dir: str, out_root: str, available_now=True):
    """Each trade once, appended as it arrives, in whatever order the files land.

    No trade is too late to count, and none is written twice.
    """
    root = out_root.rstrip("/")
    stored = f"{root}/trades_dedup"
    stream = read_table_stream(spark, data_dir, "equity_trades", S.TRADE_SCHEMA)
    w = stream.writeStream.foreachBatch(lambda batch, batch_id: _store_new(batch, stored, batch_id))
    w = w.option("checkpointLocation", f"{root}/_checkpoints/trades_dedup")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def read_dedup(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.schema(S.TRADE_SCHEMA).parquet(f"{out_root.rstrip('/')}/trades_dedup").drop("batch_id")
