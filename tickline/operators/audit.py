"""Backfill load log: one row per (ticker, slice) request a load attempted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.operators.common import running_sums


def load_audit(log: DataFrame) -> DataFrame:
    """Per run and target: requests, failures, tickers, progress and mean times."""
    failed = F.col("error").isNotNull()
    return log.groupBy("run", "target").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(failed).alias("failed"),
        F.count_if(~failed).alias("succeeded"),
        F.countDistinct("ticker").alias("tickers"),
        F.max("seq").alias("last_seq"),
        F.avg("fetch_s").alias("mean_fetch_s"),
        F.avg("write_s").alias("mean_write_s"),
        (F.sum("fetch_s") + F.coalesce(F.sum("write_s"), F.lit(0.0))).alias("total_s"),
    )


def running_load_time(log: DataFrame) -> DataFrame:
    """Running mean seconds per successful request within each run, in ``seq`` order.

    The mean covers the successful requests of the run with ``seq`` at most
    the row's own, so copies of a row share one mean. It is a blocked prefix
    sum, so one run's requests are never gathered into one task.
    """
    ok = log.where(F.col("error").isNull()).withColumn(
        "secs", F.col("fetch_s") + F.coalesce(F.col("write_s"), F.lit(0.0))
    )
    sums = running_sums(ok, "run", "seq", ["secs"])
    return ok.join(sums, ["run", "seq"], "left").select(
        "run", "seq", "ticker", "secs", (F.col("secs_sum") / F.col("secs_count")).alias("running_mean_s")
    )


def pending_requests(requests: DataFrame, log: DataFrame, target: str) -> DataFrame:
    """Requests (ticker, slice_from, slice_to) that no run has loaded without error.

    ``attempts`` counts the failed log rows of the request (0 if never tried).
    """
    per_request = (
        log.where(F.col("target") == target)
        .groupBy(
            "ticker",
            F.col("start_date").alias("slice_from"),
            F.col("end_date").alias("slice_to"),
        )
        .agg(
            F.count_if(F.col("error").isNull()).alias("_ok"),
            F.count(F.lit(1)).alias("_n"),
        )
    )
    j = requests.join(per_request, ["ticker", "slice_from", "slice_to"], "left")
    return j.where(F.coalesce("_ok", F.lit(0)) == 0).select(
        "ticker", "slice_from", "slice_to", F.coalesce("_n", F.lit(0)).alias("attempts")
    )
