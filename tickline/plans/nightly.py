"""The nightly run that keeps one history table current.

A night takes the pages that landed since the last one, lets each replace the
session dates it covers, and moves the table's split adjustment on to its date.
Prices aren't rewritten for a split: rows are stored as delivered and the
night's factors are applied when they are read.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.functions import columns as C
from tickline.operators import history as H
from tickline.operators import splits as SP
from tickline.operators.common import broadcast_if_small
from tickline.plans import params as P
from tickline.plans.history import HISTORY_COLUMNS_SQL, job_universe, open_table, pages_for, request_outcomes, write_log
from tickline.plans.splits import ACTIVE_UNIVERSE_SQL, VALID_SPLITS_SQL
from tickline.session import workspace
from tickline.sinks.history_loads import MANY_LOADS, HistoryLoads
from tickline.sources.tables import read_table


def landed_between(pages: DataFrame, after: dt.date | None, night: dt.date, first_night: dt.date) -> DataFrame:
    """Pages fetched on the UTC dates after the last night taken, up to ``night``."""
    day = F.to_date("fetched_at")
    return pages.where((day >= F.lit(first_night)) & (day <= F.lit(night)) & (day > F.lit(after or first_night - dt.timedelta(days=1))))


def with_bars(pages: DataFrame) -> DataFrame:
    """Pages that say something about their dates: OK, with a bar that has a volume and a time."""
    return pages.where((F.col("status") == "OK") & F.exists("results", lambda b: b["v"].isNotNull() & b["t"].isNotNull()))


def latest_per_date(pages: DataFrame, save_date) -> DataFrame:
    """History rows, unadjusted, of each ticker's latest page for every session date; pages may overlap in any way.

    A page's bars count on the dates of its slice that no later page covers.
    """
    turn = C.order_key(F.unix_micros("fetched_at"), "page_id")
    bars = pages.select("ticker", "slice_from", "slice_to", turn.alias("turn"), F.explode("results").alias("b")).where("b.v is not null and b.t is not null")
    bars = bars.withColumn("day", C.session_date_ms("b.t")).where("day between slice_from and slice_to")
    spans = pages.select(F.col("ticker").alias("_ticker"), F.col("slice_from").alias("_from"), F.col("slice_to").alias("_to"), turn.alias("_turn"))
    later = (F.col("ticker") == F.col("_ticker")) & (F.col("_turn") > F.col("turn")) & F.col("day").between(F.col("_from"), F.col("_to"))
    kept = bars.join(broadcast_if_small(spans), later, "left_anti")
    columns = H.history_columns(kept, C.epoch_ms_to_ts("b.t"), F.lit(save_date).cast("timestamp"))
    return kept.select(*columns, F.col("b.v").alias("volume"))


def run_night(spark: SparkSession, data_dir: str, home: str, night, first_night=P.FIRST_NIGHT, save_date=P.SAVE_DATE) -> HistoryLoads:
    """Brings the table in ``home`` up to ``night``, from the last night it has or from ``first_night``.

    Everything a night changes is committed as one load: readers see the table
    before or after it, and a night that broke off can be run again. A night
    the table already has changes nothing. Every request answered that night is logged, failed ones too.
    """
    night, first_night = H.as_date(night), H.as_date(first_night)
    table = open_table(spark, data_dir, home)
    last = table.state()["night"]
    if last is not None and last >= night:
        return table
    t0 = time.monotonic()
    active = job_universe(spark, data_dir, home)
    pages = landed_between(pages_for(spark, data_dir, active), last, night, first_night)
    counting = with_bars(pages)
    outcomes = request_outcomes(pages.select("ticker", "slice_from", "slice_to").distinct(), pages)
    factors = SP.split_factors(read_table(spark, data_dir, "split_events"), night).join(active, "ticker", "left_semi")
    replaced = counting.select(F.col("ticker").alias("symbol"), F.col("slice_from").alias("first"), F.col("slice_to").alias("last"))
    t1 = time.monotonic()
    table.add(latest_per_date(counting, save_date), replaces=replaced, factors=factors, night=night)
    write_log(outcomes, f"{home}/load_log", f"night-{night}-{uuid.uuid4().hex[:8]}", P.HISTORY_TARGET, t1 - t0, time.monotonic() - t1)
    if table.state()["since_whole"] > MANY_LOADS:
        table.compact()
    return table


def nightly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history table after the last night: a catch-up run over the first nights, then the last night on its own."""
    home = workspace(spark, "nightly-history")
    run_night(spark, data_dir, home, H.as_date(P.LAST_NIGHT) - dt.timedelta(days=1))
    return run_night(spark, data_dir, home, P.LAST_NIGHT).read()


# Reference SQL (DuckDB) over the landed tables as views, for the default parameters.

_DAY = "CAST(timezone('America/New_York', timezone('UTC', epoch_ms({t}))) AS DATE)"

NIGHTLY_HISTORY_SQL = f"""
WITH u AS ({ACTIVE_UNIVERSE_SQL}),
p AS (SELECT * FROM bar_pages WHERE ticker IN (SELECT ticker FROM u) AND status = 'OK'
        AND CAST(timezone('UTC', fetched_at) AS DATE) BETWEEN DATE '{P.FIRST_NIGHT}' AND DATE '{P.LAST_NIGHT}'
        AND len(list_filter(results, lambda b: b.v IS NOT NULL AND b.t IS NOT NULL)) > 0),
d AS (SELECT ticker, CAST(unnest(generate_series(slice_from, slice_to, INTERVAL 1 DAY)) AS DATE) AS day, fetched_at, page_id FROM p),
w AS (SELECT ticker, day, arg_max(page_id, (fetched_at, page_id)) AS page_id FROM d GROUP BY 1, 2),
b AS (SELECT ticker, page_id, unnest(results) AS b FROM p),
fresh AS (SELECT b.ticker AS symbol, b.b AS b, w.day FROM b JOIN w ON w.ticker = b.ticker AND w.page_id = b.page_id AND w.day = {_DAY.format(t="b.b.t")}
          WHERE b.b.v IS NOT NULL AND b.b.t IS NOT NULL),
stored AS (SELECT {HISTORY_COLUMNS_SQL}, {_DAY.format(t="time_end")} AS day FROM minute_history),
kept AS (SELECT s.* FROM stored s LEFT JOIN w ON w.ticker = s.symbol AND w.day = s.day WHERE w.ticker IS NULL),
v AS (SELECT * FROM ({VALID_SPLITS_SQL}) WHERE execution_date <= DATE '{P.LAST_NIGHT}' AND ticker IN (SELECT ticker FROM u)),
a AS (SELECT symbol, tick_volume::DOUBLE AS volume, total_volume, opening_price, tick_vwap, tick_open, tick_close, tick_high, tick_low, vwap, avg_trade_size,
             time_beg, time_end, tdate, save_date, greatest(day, DATE '{P.ADJUSTED_ON}') AS day FROM kept
      UNION ALL
      SELECT symbol, b.v, NULL, b.op, b.vw, b.o, b.c, b.h, b.l, NULL, NULL, NULL, b.t, date_trunc('second', epoch_ms(b.t)), TIMESTAMP '{P.SAVE_DATE}', day FROM fresh),
k AS (SELECT DISTINCT symbol, day FROM a),
f AS (SELECT k.symbol, k.day, product(v.split_from) AS num, product(v.split_to) AS den FROM k JOIN v ON v.ticker = k.symbol AND v.execution_date > k.day GROUP BY 1, 2)
SELECT symbol, trunc(volume * coalesce(den, 1) / coalesce(num, 1))::BIGINT AS tick_volume,
       trunc(total_volume * coalesce(den, 1) / coalesce(num, 1))::BIGINT AS total_volume,
       opening_price * coalesce(num / den, 1) AS opening_price, tick_vwap * coalesce(num / den, 1) AS tick_vwap,
       tick_open * coalesce(num / den, 1) AS tick_open, tick_close * coalesce(num / den, 1) AS tick_close,
       tick_high * coalesce(num / den, 1) AS tick_high, tick_low * coalesce(num / den, 1) AS tick_low, vwap * coalesce(num / den, 1) AS vwap,
       trunc(avg_trade_size * coalesce(den, 1) / coalesce(num, 1))::BIGINT AS avg_trade_size, time_beg, time_end, tdate, save_date
FROM a LEFT JOIN f USING (symbol, day)
"""
