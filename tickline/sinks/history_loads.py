"""The minute-history table: loads are only ever added, and reading leaves out what later loads replaced.

Four Parquet tables, all written by Spark and all partitioned by ``load``::

    bars      the rows a load brought, in the history layout
    replaced  per symbol, the session dates of which earlier loads no longer count
    factors   split factors by which readers restate prices and volumes
    commits   one row per finished load, written last

A load counts once its commit is there, so readers see the table before or
after it and a load that broke off can simply be run again. No file is changed
or removed. ``compact`` writes the current rows as one load that replaces all
earlier ones. Run one writer at a time: a load that finds another one
committed since it started fails instead of committing.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.functions import columns as C
from tickline.functions import schemas as S
from tickline.operators.common import broadcast_if_small
from tickline.operators.splits import restate_history
from tickline.session import path_exists

HISTORY = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in S.HISTORY_SCHEMA)
SCHEMAS = {
    # volume: as delivered, so that it is truncated only once. adjusted_on: the date whose splits the prices include.
    "bars": f"{HISTORY}, volume double, adjusted_on date, trade_month date, load long",
    "replaced": "symbol string, first date, last date, load long",
    "factors": "ticker string, valid_from date, valid_to date, num double, den double, load long",
    "commits": "whole boolean, restated boolean, night date, load long",
}
# Loads since the last whole one beyond which a job should compact.
MANY_LOADS = 32


class OtherWriterError(RuntimeError):
    """Another load was committed while this one ran; run it again."""


class HistoryLoads:
    def __init__(self, spark: SparkSession, home: str, base: DataFrame | None = None, adjusted_on: str | None = None):
        """The table in the folder ``home``. ``base`` holds rows from before the first load, adjusted on a date; they are read where they are."""
        self.spark, self.home = spark, home.rstrip("/")
        self.base, self.adjusted_on = base, adjusted_on

    def _table(self, name: str) -> DataFrame:
        path = f"{self.home}/{name}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], SCHEMAS[name])
        return self.spark.read.schema(SCHEMAS[name]).parquet(path)

    def _write(self, name: str, rows: DataFrame, load: int, *partitions: str) -> None:
        rows.withColumn("load", F.lit(load)).write.mode("append").partitionBy("load", *partitions).option("compression", "zstd").parquet(f"{self.home}/{name}")

    def state(self) -> dict:
        """The last load, the last that replaced everything, the last with factors, the last night taken, and the loads since the whole one."""
        commits = self._table("commits")
        found = commits.agg(
            F.max("load").alias("last"), F.max(F.when(F.col("whole"), F.col("load"))).alias("whole"), F.max(F.when(F.col("restated"), F.col("load"))).alias("restated"), F.max("night").alias("night")
        ).first()
        since = commits.where(F.col("load") >= (found["whole"] or 0)).count()
        return {**found.asDict(), "since_whole": since}

    def current(self) -> DataFrame:
        """Rows that count, as stored, with ``volume``, ``adjusted_on`` and ``load``."""
        state = self.state()
        start = state["whole"] or 0
        done = F.broadcast(self._table("commits").where(F.col("load") >= start).select("load"))
        rows = self._table("bars").where(F.col("load") >= start).join(done, "load", "left_semi").drop("trade_month")
        if self.base is not None and not state["whole"]:
            before = self.base.select(
                *S.HISTORY_NAMES, F.lit(None).cast("double").alias("volume"), F.lit(self.adjusted_on).cast("date").alias("adjusted_on"), F.lit(0).cast("long").alias("load")
            )
            rows = rows.select(*before.columns).unionByName(before)
        gone = self._table("replaced").where(F.col("load") > start).join(done, "load", "left_semi")
        gone = gone.select(F.col("symbol").alias("_symbol"), "first", "last", F.col("load").alias("_load"))
        day = C.session_date_ms("time_end")
        covered = (F.col("first").isNull() | (day >= F.col("first"))) & (F.col("last").isNull() | (day <= F.col("last")))
        return rows.join(broadcast_if_small(gone), (F.col("symbol") == F.col("_symbol")) & (F.col("load") < F.col("_load")) & covered, "left_anti")

    def read(self) -> DataFrame:
        """The table: its current rows in the history layout, restated by the factors of the last load that has some."""
        rows, restated = self.current(), self.state()["restated"]
        if restated:
            rows = restate_history(rows, self._table("factors").where(F.col("load") == restated), F.col("adjusted_on"), F.col("volume"))
        return rows.select(*S.HISTORY_NAMES)

    def rows_of(self, *loads: int) -> DataFrame:
        """The rows that these loads brought, as they were written."""
        return self._table("bars").where(F.col("load").isin(*loads)).select(*S.HISTORY_NAMES)

    def start(self) -> tuple[int, int]:
        """A new load's number, greater than all before, and the last committed one."""
        last = self.state()["last"] or 0
        return max(last + 1, time.time_ns() // 1000), last

    def add(
        self,
        rows: DataFrame,
        adjusted_on=None,
        replaces: DataFrame | None = None,
        whole: bool = False,
        factors: DataFrame | None = None,
        night=None,
    ) -> int:
        """Writes and commits one load; returns its number.

        ``rows`` may bring their own ``volume`` and ``adjusted_on``. ``replaces``
        names the ``symbol`` whose earlier rows no longer count, and may limit that to the session dates ``first`` to
        ``last``; ``whole`` replaces every earlier row.
        Rows are written once, sorted, with a hot month split over several files.
        """
        load, last = self.start()
        extra: dict[str, Column] = {"volume": F.lit(None).cast("double"), "adjusted_on": F.lit(adjusted_on).cast("date")}
        laid = rows.select(*S.HISTORY_NAMES, *[F.col(n) if n in rows.columns else c.alias(n) for n, c in extra.items()], C.month_start("tdate").alias("trade_month"))
        self._write("bars", laid.hint("rebalance", "trade_month").sortWithinPartitions("trade_month", "symbol", "time_end"), load, "trade_month")
        if replaces is not None:
            dates = [F.col(n) if n in replaces.columns else F.lit(None).cast("date").alias(n) for n in ("first", "last")]
            self._write("replaced", replaces.where("symbol is not null").select("symbol", *dates).distinct(), load)
        if factors is not None:
            self._write("factors", factors.select("ticker", "valid_from", "valid_to", "num", "den"), load)
        if (self.state()["last"] or 0) != last:
            raise OtherWriterError(f"a load was committed after {last}")
        done = self.spark.range(1).select(F.lit(whole).alias("whole"), F.lit(factors is not None).alias("restated"), F.lit(night).cast("date").alias("night"))
        self._write("commits", done, load)
        return load

    def compact(self) -> int:
        """Writes the current rows, as stored, as one load that replaces all earlier ones; the table's rows stay the same."""
        restated = self.state()["restated"]
        factors = self._table("factors").where(F.col("load") == restated) if restated else None
        return self.add(self.current().drop("load"), whole=True, factors=factors)
