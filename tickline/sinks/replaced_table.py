"""Tables that are replaced whole, rows and columns, by every run.

Each run writes its own folder and then adds one row that names it. Readers
take the last one named, so they see the table before or after a run and a
run that broke off leaves no trace. Earlier versions stay until the user removes them.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSIONS = "version long"


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Makes ``rows`` the table at ``path`` and returns it as written."""
    spark, version = rows.sparkSession, time.time_ns()
    rows.write.parquet(f"{path}/rows/{version}")
    spark.range(1).select(F.lit(version).alias("version")).write.mode("append").parquet(f"{path}/versions")
    return read_replaced(spark, path)


def read_replaced(spark: SparkSession, path: str) -> DataFrame:
    """The table at ``path`` as its last finished run left it."""
    last = spark.read.schema(VERSIONS).parquet(f"{path}/versions").agg(F.max("version")).first()[0]
    return spark.read.parquet(f"{path}/rows/{last}")
