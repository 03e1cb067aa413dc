"""One current row per stock, kept by a stream over the stock frames.

A stock's row covers the latest session date it has a bar for. Bars of that
date add to it in whatever order they arrive; earlier dates can't change it any
more. Each micro-batch merges its bars into the rows the last one left, so
the state is one row per stock however long the stream runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.functions import columns as C
from tickline.operators import feeds as FD
from tickline.sinks.batch_once import write_batch_once
from tickline.sources.tables import frames_stream

# The order of bars: by their end, then as they were received.
PLACE = ("time_end", "received_at", "frame_id", "pos")
LAST = "struct<time_end:bigint,received_at:timestamp,frame_id:bigint,pos:int,price:double>"
STATE = f"symbol string, session_date date, last {LAST}, day_high double, day_low double, day_volume bigint, bars bigint"


def _merged(days: DataFrame) -> DataFrame:
    """The latest session date of each symbol, from partial rows per symbol and date."""
    totals = [F.max("day_high").alias("day_high"), F.min("day_low").alias("day_low"), F.sum("day_volume").alias("day_volume"), F.sum("bars").alias("bars")]
    merged = days.groupBy("symbol", "session_date").agg(F.max("last").alias("last"), *totals)
    names = merged.columns[1:]
    return merged.groupBy("symbol").agg(F.max_by(F.struct(*names), "session_date").alias("row")).select("symbol", "row.*")


def quotes_of(frames: DataFrame) -> DataFrame:
    """State rows of some frames, each frame given once; bars without a close are left out."""
    rows = FD.normalize_feed(frames, "stocks", F.current_timestamp(), keep=PLACE[1:]).where("tick_close is not null")
    last = F.struct(*PLACE, F.col("tick_close").alias("price")).alias("last")
    return _merged(rows.select(
        "symbol", C.session_date_ms("time_end").alias("session_date"), last, F.col("tick_high").alias("day_high"), F.col("tick_low").alias("day_low"),
        F.col("tick_volume").alias("day_volume"), F.lit(1).cast("long").alias("bars"),
    ))


def start_quotes(spark: SparkSession, data_dir: str, out_root: str, max_files: int | None = None, available_now: bool = True):
    """Starts the stream; ``read_quotes`` gives the current rows while it runs.

    Frames that land twice count once: copies have the same id and receipt
    time, so only the ids stored for the batch's span of receipt times are
    read. A replayed batch is written once.
    """
    root = out_root.rstrip("/")
    seen, state = f"{root}/quote_frames", f"{root}/quotes"

    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.dropDuplicates(["frame_id"])
        if batch_id > 0:
            span = batch.agg(F.min("received_at").alias("first"), F.max("received_at").alias("last")).first()
            before = batch.sparkSession.read.schema("frame_id bigint, received_at timestamp, batch_id bigint").parquet(seen)
            before = before.where((F.col("batch_id") < batch_id) & F.col("received_at").between(span["first"], span["last"]))
            new = new.join(before, "frame_id", "left_anti")
        new = new.persist()
        write_batch_once(new.select("frame_id", "received_at"), seen, batch_id)
        quotes = quotes_of(new)
        if batch_id > 0:
            quotes = _merged(quotes.unionByName(batch.sparkSession.read.schema(STATE).parquet(f"{state}/batch_id={batch_id - 1}")))
        write_batch_once(quotes, state, batch_id)
        new.unpersist()

    w = frames_stream(spark, data_dir, "stocks", max_files).writeStream.foreachBatch(write).option("checkpointLocation", f"{root}/_checkpoints/quotes")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def read_quotes(spark: SparkSession, out_root: str) -> DataFrame:
    """The current row of every stock, as the last finished batch left it."""
    state = spark.read.schema(f"{STATE}, batch_id bigint").parquet(f"{out_root.rstrip('/')}/quotes")
    last = state.agg(F.max("batch_id")).first()[0]
    # A batch without any stored bar leaves no rows only if there were none before it.
    current = state.where(F.col("batch_id") == F.lit(last))
    return current.select(
        "symbol", F.col("last.price").alias("last_price"), F.timestamp_millis("last.time_end").alias("last_time"), "session_date", "day_high", "day_low", "day_volume", "bars"
    )
