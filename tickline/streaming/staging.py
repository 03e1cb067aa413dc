"""Staged live records: the producer publishes JSON, the listener drains it.

The producer stream turns frames into normalized rows and publishes each row
as one JSON object holding every table column, nulls included. The listener
stream reads the staged objects with the table's fixed schema and appends
them. Both are checkpointed file streams, so the staging area plays the part
of a durable queue: a failed write is retried from the checkpoint and no
record is lost or stored twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.functions import schemas as S
from tickline.operators import feeds as FD
from tickline.sources.tables import frames_stream

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": TIMESTAMP_FORMAT}


def _paths(out_root: str, feed: str) -> dict[str, str]:
    root = out_root.rstrip("/")
    table = S.FEEDS[feed]["table"]
    return {
        "staged": f"{root}/staged/{feed}",
        "table": f"{root}/{table}",
        "producer_cp": f"{root}/_checkpoints/producer/{feed}",
        "listener_cp": f"{root}/_checkpoints/listener/{feed}",
    }


def staged_json(rows: DataFrame) -> DataFrame:
    """One JSON object per row, every column present, NULLs written as null."""
    return rows.select(F.to_json(F.struct(*[F.col(c) for c in rows.columns]), JSON_OPTIONS).alias("value"))


def publish(spark: SparkSession, data_dir: str, out_root: str, feed: str, save_date=None, available_now=True):
    """Producer: frames of one feed to staged JSON records."""
    p = _paths(out_root, feed)
    stamp = save_date if save_date is not None else F.date_trunc("second", F.current_timestamp())
    rows = FD.normalize_feed(frames_stream(spark, data_dir, feed), feed, stamp)
    w = staged_json(rows).writeStream.format("text").option("path", p["staged"]).option(
        "checkpointLocation", p["producer_cp"]
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="900 milliseconds")
    return w.start()


def drain(spark: SparkSession, out_root: str, feed: str, available_now=True):
    """Listener: staged records of one feed, read with the table schema, appended to the table."""
    p = _paths(out_root, feed)
    schema = S.TABLE_SCHEMAS[S.FEEDS[feed]["table"]]
    staged = spark.readStream.schema(schema).option("timestampFormat", TIMESTAMP_FORMAT).json(p["staged"])
    w = staged.writeStream.format("parquet").option("path", p["table"]).option("checkpointLocation", p["listener_cp"])
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="900 milliseconds")
    return w.start()


def stage_and_store(spark: SparkSession, data_dir: str, out_root: str, save_date=None, feeds=("stocks", "crypto", "options")) -> DataFrame:
    """Publishes and drains every feed to the end of input; reports staged and stored counts."""
    for q in [publish(spark, data_dir, out_root, f, save_date) for f in feeds]:
        q.awaitTermination()
    for q in [drain(spark, out_root, f) for f in feeds]:
        q.awaitTermination()
    parts = None
    for feed in feeds:
        p = _paths(out_root, feed)
        staged = spark.read.text(p["staged"]).select(F.lit(1).alias("st"), F.lit(0).alias("so"))
        schema = S.TABLE_SCHEMAS[S.FEEDS[feed]["table"]]
        stored = spark.read.schema(schema).parquet(p["table"]).select(F.lit(0).alias("st"), F.lit(1).alias("so"))
        none = spark.range(1).select(F.lit(0).alias("st"), F.lit(0).alias("so"))
        tagged = staged.unionByName(stored).unionByName(none).withColumn("feed", F.lit(feed))
        parts = tagged if parts is None else parts.unionByName(tagged)
    return parts.groupBy("feed").agg(
        F.sum("st").cast("long").alias("staged_records"), F.sum("so").cast("long").alias("stored_rows")
    )


def read_stored(spark: SparkSession, out_root: str, feed: str) -> DataFrame:
    schema = S.TABLE_SCHEMAS[S.FEEDS[feed]["table"]]
    return spark.read.schema(schema).parquet(_paths(out_root, feed)["table"])
