"""Readers for the landed tables.

Every reader takes the folder that holds the tables (``<dir>/<name>.parquet``)
and returns a lazy DataFrame, so column pruning and filters reach the Parquet
scan. Streaming readers watch the same layout: landing folders receive new
Parquet files and each run picks up what is new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickline.functions import schemas as S


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table as a batch DataFrame."""
    return spark.read.parquet(table_path(data_dir, name))


def read_table_stream(spark: SparkSession, data_dir: str, name: str, schema, max_files: int | None = None) -> DataFrame:
    """One landed table as a file stream.

    The table may be a single Parquet file or a folder of them; the stream
    tracks which files it has consumed in its checkpoint, so a restart reads
    only what is new. ``max_files`` caps the files per micro-batch.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        # A single file: watch its folder, restricted to this file's name.
        folder = path.rsplit("/", 1)[0]
        return reader.option("basePath", folder).parquet(path[:-1] + "[" + path[-1] + "]")
    return reader.parquet(path)


def trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "equity_trades")


def frames(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Landed websocket frames of one feed ('stocks', 'crypto' or 'options')."""
    return read_table(spark, data_dir, FRAME_TABLES[feed])


def frames_stream(spark: SparkSession, data_dir: str, feed: str, max_files: int | None = None) -> DataFrame:
    return read_table_stream(spark, data_dir, FRAME_TABLES[feed], S.FRAME_SCHEMA, max_files)


def read_frames_text(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Frames landed as text, one JSON array per line, as the socket delivers them.

    ``frame_id`` is the line's position within its file's split and
    ``received_at`` the file's modification time, the nearest receipt time a
    plain text landing offers. A text stream has no line position, so with
    ``stream=True`` ``frame_id`` is NULL; land frames as the Parquet frame
    table where ids are needed downstream.
    """
    from pyspark.sql import functions as F

    reader = spark.readStream if stream else spark.read
    df = reader.format("text").load(path)
    return df.select(
        F.monotonically_increasing_id().alias("frame_id") if not stream else F.lit(None).cast("long").alias("frame_id"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("payload"),
    )


FRAME_TABLES = {"stocks": "stock_frames", "crypto": "crypto_frames", "options": "option_frames"}
