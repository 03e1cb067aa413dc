"""Setting up the history in one run, from the exchange's listing file to loaded bars."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.operators import history as H
from tickline.operators import securities as SEC
from tickline.operators import splits as SP
from tickline.plans import params as P
from tickline.plans.history import attach_slices, stage_path, write_log
from tickline.plans.securities import replace_companies
from tickline.sinks.history_loads import HistoryLoads
from tickline.sources.fetch import Client, fetch_pages


def fetch_history(
    spark: SparkSession,
    listing_file: str,
    details: DataFrame,
    splits: DataFrame,
    slices: DataFrame,
    client: Client,
    home: str,
    attempts: int = 3,
    as_of=P.AS_OF,
    save_date=P.SAVE_DATE,
    tasks: int | None = None,
) -> tuple[HistoryLoads, int]:
    """Builds the companies table, asks ``client`` for every active ticker and slice, and appends the answers to the history table.

    ``slices`` holds the inclusive date ranges to ask for (``slice_from``,
    ``slice_to``). Answers are landed before they are loaded. A request that
    is never answered gives no rows and stops no other. ``fetch_log`` in
    ``home`` keeps each request's attempts, its last error, the seconds its own calls took and its
    share of the write by rows; ``load_log`` lets a later backfill take up the failed ones. Returns the table and the load's number.
    """
    companies = replace_companies(spark, listing_file, details, home)
    requests = attach_slices(SEC.active_universe(companies), slices)
    pages = fetch_pages(requests, client, stage_path(home, "pages"), tasks, attempts)
    rows = H.normalize_history(pages, save_date, factors=SP.split_factors(splits, as_of))
    started = time.monotonic()
    table = HistoryLoads(spark, f"{home}/stockdata_hist")
    load = table.add(rows, adjusted_on=as_of)
    write_s = time.monotonic() - started

    run, bars = f"fetch-{uuid.uuid4().hex[:8]}", F.coalesce(F.size("results"), F.lit(0))
    answers = pages.select("ticker", "slice_from", "slice_to", "status", "attempts", "last_error", "fetch_s", bars.alias("bars"))
    total = max(1, answers.agg(F.sum("bars")).first()[0] or 0)
    own_write = F.when(F.col("status") == "OK", F.lit(write_s) * F.col("bars") / F.lit(total))
    answers.select(F.lit(run).alias("run"), "ticker", "slice_from", "slice_to", "attempts", "last_error", "fetch_s", own_write.alias("write_s")).write.mode("append").parquet(f"{home}/fetch_log")
    outcomes = pages.select("ticker", F.col("slice_from").alias("start_date"), F.col("slice_to").alias("end_date"), "error")
    write_log(outcomes, f"{home}/load_log", run, P.HISTORY_TARGET, answers.agg(F.sum("fetch_s")).first()[0] or 0.0, write_s)
    return table, load
