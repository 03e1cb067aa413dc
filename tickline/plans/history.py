"""Registered queries and jobs over the minute history.

Jobs that change the history table take its home, a folder that lasts between
runs and holds the table, its load log and the lists that jobs stage. A new
table starts with the landed ``minute_history``, read where it is. The
functions of (spark, data_dir) run a job in a new home.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.functions import columns as C
from tickline.functions import schemas as S
from tickline.operators import audit as AU
from tickline.operators import exports as EX
from tickline.operators import history as H
from tickline.operators import splits as SP
from tickline.operators.common import keep_keys, sequence_numbers
from tickline.plans import params as P
from tickline.plans.securities import universe
from tickline.session import path_exists, use_utc, workspace
from tickline.sinks.history_loads import MANY_LOADS, HistoryLoads
from tickline.sources.tables import read_table

# Most distinct slices that are attached to every ticker as a literal list; more are joined.
LITERAL_SLICES = 1_000


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "minute_history").select(*S.HISTORY_NAMES)


def pages_for(spark: SparkSession, data_dir: str, tickers: DataFrame | None) -> DataFrame:
    """Landed bar pages, limited to ``tickers`` (an IN filter on the scan when short)."""
    pages = read_table(spark, data_dir, "bar_pages")
    return pages if tickers is None else keep_keys(pages, "ticker", tickers, "ticker")


def fresh_history(spark: SparkSession, data_dir: str, as_of, save_date, tickers: DataFrame | None = None) -> DataFrame:
    """Split-adjusted history rows from the landed pages of the active universe (or ``tickers``)."""
    use_utc(spark)
    wanted = universe(spark, data_dir) if tickers is None else tickers
    factors = SP.split_factors(read_table(spark, data_dir, "split_events"), as_of)
    return H.normalize_history(pages_for(spark, data_dir, wanted), save_date, factors=factors)


def open_table(spark: SparkSession, data_dir: str, home: str) -> HistoryLoads:
    """The history table in ``home``, on top of the landed minute history."""
    return HistoryLoads(spark, f"{home}/stockdata_hist", history(spark, data_dir), P.ADJUSTED_ON)


def stage_path(home: str, what: str) -> str:
    """A new folder for rows that one run of a job stages."""
    return f"{home}/_stage/{what}-{uuid.uuid4().hex}"


def job_universe(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """The active universe written once into the job's home and read back.

    A load uses the universe several times (pages to read, requests to log);
    reading the written tickers keeps the detail responses from being parsed
    again for each use.
    """
    path = stage_path(out, "universe")
    universe(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


def request_outcomes(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Load-log rows of (ticker, slice_from, slice_to) requests.

    The error is that of the request's latest page, NULL if the page is OK and
    'NO_PAGE' if none has landed, so that a resumed load asks for it again.
    """
    key = ["ticker", "slice_from", "slice_to"]
    latest = H.latest_pages(pages).select(
        *key, F.when(F.col("status") != "OK", F.coalesce("error", "status")).alias("error"), F.lit(True).alias("_landed")
    )
    return requests.select(*key).join(latest, key, "left").select(
        "ticker",
        F.col("slice_from").alias("start_date"),
        F.col("slice_to").alias("end_date"),
        F.when(F.col("_landed"), F.col("error")).otherwise(F.lit("NO_PAGE")).alias("error"),
    )


def write_log(
    requests: DataFrame, log_path: str, run: str, target: str, fetch_s: float, write_s: float, seq_start: int = 0
) -> int:
    """Appends one load-log row per request; the measured times are shared evenly among them.

    Requests are numbered from ``seq_start + 1``, so a run that logs in several
    steps keeps its numbers distinct. Returns the number of rows logged.
    """
    logged = requests.count()
    n = max(1, logged)
    ok = F.col("error").isNull()
    rows = sequence_numbers(requests, ["ticker", "start_date", "end_date"]).select(
        F.lit(run).alias("run"),
        F.lit(target).alias("target"),
        (F.col("seq") + F.lit(seq_start)).alias("seq"),
        "ticker",
        "start_date",
        "end_date",
        F.lit(fetch_s / n).alias("fetch_s"),
        F.when(ok, F.lit(write_s / n)).alias("write_s"),
        "error",
    )
    rows.write.mode("append").parquet(log_path)
    return logged


def load(
    table: HistoryLoads,
    fresh: DataFrame,
    requests: DataFrame,
    home: str,
    as_of,
    whole: bool = False,
    run: str | None = None,
    seq_start: int = 0,
) -> tuple[int, int]:
    """Writes fresh rows as one load of the table and logs the requests they answer.

    The requests' outcomes are read from the landed pages first, which is the
    fetch time of the log; writing the rows is its write time. A table of many
    loads is compacted. Returns the load's number and that of requests logged.
    """
    run = run or f"run-{uuid.uuid4().hex[:8]}"
    t0 = time.monotonic()
    outcomes = stage_path(home, "requests")
    requests.write.parquet(outcomes)
    t1 = time.monotonic()
    number = table.add(fresh, adjusted_on=as_of, whole=whole)
    if table.state()["since_whole"] > MANY_LOADS:
        table.compact()
    t2 = time.monotonic()
    logged = write_log(table.spark.read.parquet(outcomes), f"{home}/load_log", run, P.HISTORY_TARGET, t1 - t0, t2 - t1, seq_start)
    return number, logged


def normalize_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed minute-bar pages flattened to unadjusted history rows."""
    use_utc(spark)
    return H.normalize_history(read_table(spark, data_dir, "bar_pages"), P.SAVE_DATE)


def normalize_history_auto_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``normalize_history``, with bar times read as milliseconds or nanoseconds by digit count."""
    use_utc(spark)
    return H.normalize_history(read_table(spark, data_dir, "bar_pages"), P.SAVE_DATE, epoch="auto")


def load_universe(
    spark: SparkSession, data_dir: str, home: str, whole: bool = False, as_of=P.AS_OF, save_date=P.SAVE_DATE
) -> tuple[HistoryLoads, int]:
    """Loads the landed pages of every active ticker into the table in ``home``; ``whole`` empties it first.

    Logs every active ticker with every slice that pages have landed for.
    Returns the table and the load's number.
    """
    table = open_table(spark, data_dir, home)
    act = job_universe(spark, data_dir, home)
    pages = pages_for(spark, data_dir, act)
    requests = request_outcomes(attach_slices(act, read_table(spark, data_dir, "bar_pages")), pages)
    number, _ = load(table, fresh_history(spark, data_dir, as_of, save_date, act), requests, home, as_of, whole=whole)
    return table, number


def backfill_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appends split-adjusted history of the active universe; returns the appended rows."""
    table, number = load_universe(spark, data_dir, workspace(spark, "backfill-history"))
    return table.rows_of(number)


def reload_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empties the history table and reloads it whole; returns the table after the job."""
    table, _ = load_universe(spark, data_dir, workspace(spark, "reload-history"), whole=True)
    return table.read()


def backfill_range_job(
    spark: SparkSession, data_dir: str, home: str, start_date, end_date, n: int, as_of, save_date
) -> tuple[HistoryLoads, list[int]]:
    """Loads a date range slice by slice, one load and one log entry per ticker for each.

    A request fails when a latest page overlapping its slice failed, though its
    other bars still load, or when no page overlaps it ('NO_PAGE'). Only pages
    that overlap a slice are read for it. Returns the table and the loads' numbers.
    """
    table = open_table(spark, data_dir, home)
    act = job_universe(spark, data_dir, home)
    factors = SP.split_factors(read_table(spark, data_dir, "split_events"), as_of)
    pages = pages_for(spark, data_dir, act)
    run = f"range-{uuid.uuid4().hex[:8]}"
    numbers, logged = [], 0
    for _, lo, hi in H.plan_slices(start_date, end_date, n):
        # Bars can lie a day beside their page's slice, as slices are UTC dates.
        near = pages.where((F.col("slice_from") <= F.date_add(F.lit(hi), 1)) & (F.col("slice_to") >= F.date_sub(F.lit(lo), 1)))
        rows = H.normalize_history(near, save_date, factors=factors).where(C.session_date_ms("time_end").between(F.lit(lo), F.lit(hi)))
        latest = H.latest_pages(pages.where((F.col("slice_from") <= F.lit(hi)) & (F.col("slice_to") >= F.lit(lo))).drop("results"))
        outcome = latest.groupBy("ticker").agg(
            F.max(F.when(F.col("status") != "OK", F.coalesce("error", "status"))).alias("error"), F.lit(True).alias("_landed")
        )
        requests = act.join(outcome, "ticker", "left").select(
            "ticker",
            F.lit(lo).alias("start_date"),
            F.lit(hi).alias("end_date"),
            F.when(F.col("_landed"), F.col("error")).otherwise(F.lit("NO_PAGE")).alias("error"),
        )
        number, n_logged = load(table, rows, requests, home, as_of, run=run, seq_start=logged)
        numbers.append(number)
        logged += n_logged
    return table, numbers


def backfill_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfills the default range in slices; returns every appended row."""
    home = workspace(spark, "backfill-range")
    table, numbers = backfill_range_job(
        spark, data_dir, home, P.BACKFILL_START, P.BACKFILL_END, P.BACKFILL_SLICES, P.AS_OF, P.SAVE_DATE
    )
    return table.rows_of(*numbers)


def plan_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request table: every active ticker with each slice of the default range."""
    return H.plan_backfill(universe(spark, data_dir), P.BACKFILL_START, P.BACKFILL_END, P.BACKFILL_SLICES)


def attach_slices(tickers: DataFrame, slices: DataFrame, literal: int = LITERAL_SLICES) -> DataFrame:
    """Every ticker with every distinct (slice_from, slice_to) of ``slices``.

    The pairs themselves are the result: one request each. Up to ``literal``
    slices, as a backfill plan has, are attached to each ticker as a list,
    which keeps the plan a projection; more are joined.
    """
    distinct = slices.select("slice_from", "slice_to").distinct()
    rows = distinct.limit(literal + 1).collect()
    if not 0 < len(rows) <= literal:
        return tickers.select("ticker").crossJoin(distinct)
    listed = F.array(*[F.struct(F.lit(r[0]).alias("slice_from"), F.lit(r[1]).alias("slice_to")) for r in rows])
    return tickers.select("ticker", F.explode(listed).alias("s")).select("ticker", "s.slice_from", "s.slice_to")


def pending(
    spark: SparkSession, data_dir: str, home: str | None = None, target: str = P.HISTORY_TARGET, slices: list | None = None
) -> DataFrame:
    """Requests of active tickers that no run has loaded, by the landed load log and the one in ``home``."""
    use_utc(spark)
    log = read_table(spark, data_dir, "load_log").select("target", "ticker", "start_date", "end_date", "error")
    if home is not None and path_exists(spark, f"{home}/load_log"):
        log = log.unionByName(spark.read.parquet(f"{home}/load_log").select(*log.columns))
    if slices is None:
        slice_df = log.where(F.col("target") == target).select(
            F.col("start_date").alias("slice_from"), F.col("end_date").alias("slice_to")
        )
    else:
        slice_df = spark.createDataFrame(slices, "slice_from date, slice_to date")
    requests = attach_slices(universe(spark, data_dir), slice_df)
    return AU.pending_requests(requests, log, target)


def resume_backfill_job(spark: SparkSession, data_dir: str, home: str, as_of=P.AS_OF, save_date=P.SAVE_DATE) -> DataFrame:
    """Loads exactly the requests no run has loaded, under a new run id; returns them."""
    todo_path = stage_path(home, "pending")
    pending(spark, data_dir, home).write.parquet(todo_path)
    todo = spark.read.parquet(todo_path)
    table = open_table(spark, data_dir, home)
    pages = pages_for(spark, data_dir, todo.select("ticker"))
    pages = pages.join(todo.select("ticker", "slice_from", "slice_to"), ["ticker", "slice_from", "slice_to"], "left_semi")
    factors = SP.split_factors(read_table(spark, data_dir, "split_events"), as_of)
    rows = H.normalize_history(pages, save_date, factors=factors)
    load(table, rows, request_outcomes(todo, pages), home, as_of, run=f"resume-{uuid.uuid4().hex[:8]}")
    return todo


def resume_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests no run has loaded; loads exactly those under a new run id and returns the list."""
    return resume_backfill_job(spark, data_dir, workspace(spark, "resume-backfill"))


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Progress, failures and mean times per backfill run and target."""
    return AU.load_audit(read_table(spark, data_dir, "load_log"))


def running_load_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running mean seconds per successful request within each run."""
    return AU.running_load_time(read_table(spark, data_dir, "load_log"))


def _export(spark: SparkSession, data_dir: str, dialect: str) -> DataFrame:
    out = workspace(spark, f"export-{dialect}")
    lines = EX.export_lines(history(spark, data_dir), dialect)
    EX.write_lines(lines, f"{out}/lines")
    # Read back as text, a record with a line feed in it would be two.
    return lines


def export_history_pipe(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history table as pipe-delimited bulk-load text."""
    return _export(spark, data_dir, "pipe")


def export_history_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history table as headerless CSV."""
    return _export(spark, data_dir, "csv")


def dedupe_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replaces the history table with its distinct rows; returns the table after."""
    use_utc(spark)
    out = workspace(spark, "dedupe-history")
    table = open_table(spark, data_dir, out)
    table.add(H.dedupe(table.read()), adjusted_on=P.ADJUSTED_ON, whole=True)
    return table.read()


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrites the history table by month, sorted and compressed; returns the table."""
    use_utc(spark)
    out = workspace(spark, "compact-history")
    table = open_table(spark, data_dir, out)
    table.compact()
    return table.read()


def history_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated rows and conflicting minutes per symbol."""
    return H.duplicate_stats(history(spark, data_dir))


def history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last bar, bar and session counts, last load per symbol."""
    return H.coverage(history(spark, data_dir))


def history_bar_sanity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bars breaking a bar invariant, one row per rule broken."""
    return H.bar_sanity(history(spark, data_dir))


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular-session minutes without a stored bar, per symbol and session date."""
    return H.session_gaps(history(spark, data_dir))


def daily_bars_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily OHLCV bars rolled up from the stored minute history."""
    return H.daily_bars(history(spark, data_dir))


def reconcile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored history against a fresh split-adjusted load, per symbol."""
    return H.reconcile(history(spark, data_dir), fresh_history(spark, data_dir, P.AS_OF, P.SAVE_DATE))


def backfill_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """State of the landed pages for every active ticker and history slice."""
    use_utc(spark)
    pages = read_table(spark, data_dir, "bar_pages")
    requests = attach_slices(universe(spark, data_dir), pages)
    latest = H.latest_pages(pages).select(
        "ticker",
        "slice_from",
        "slice_to",
        "pages",
        F.when(F.col("status") == "ERROR", F.lit("ERROR"))
        .when(F.coalesce(F.size("results"), F.lit(0)) <= 0, F.lit("EMPTY"))
        .otherwise(F.lit("OK"))
        .alias("state"),
        F.when(F.col("status") == "OK", F.coalesce(F.size("results"), F.lit(0))).otherwise(F.lit(0)).alias("bars"),
    )
    j = requests.join(latest, ["ticker", "slice_from", "slice_to"], "left")
    return j.select(
        "ticker",
        "slice_from",
        "slice_to",
        F.coalesce("pages", F.lit(0)).cast("long").alias("pages"),
        F.coalesce("state", F.lit("MISSING")).alias("state"),
        F.greatest(F.coalesce("bars", F.lit(0)), F.lit(0)).cast("long").alias("bars"),
    )


# Reference SQL (DuckDB) over the landed tables as views.

HISTORY_COLUMNS_SQL = (
    "symbol, tick_volume, total_volume, opening_price, tick_vwap, tick_open, tick_close, tick_high, "
    "tick_low, vwap, avg_trade_size, time_beg, time_end, tdate, save_date"
)

LATEST_PAGES_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, slice_from, slice_to ORDER BY fetched_at DESC, page_id DESC) AS rn,
         count(*) OVER (PARTITION BY ticker, slice_from, slice_to) AS pages
  FROM bar_pages) WHERE rn = 1
"""


def normalize_history_sql(tdate: str = "date_trunc('second', epoch_ms(b.t))") -> str:
    return f"""
WITH p AS ({LATEST_PAGES_SQL}),
e AS (SELECT ticker, unnest(results) AS b FROM p WHERE status = 'OK')
SELECT ticker AS symbol, trunc(b.v)::BIGINT AS tick_volume, NULL::BIGINT AS total_volume,
       b.op AS opening_price, b.vw AS tick_vwap, b.o AS tick_open, b.c AS tick_close, b.h AS tick_high,
       b.l AS tick_low, NULL::DOUBLE AS vwap, NULL::BIGINT AS avg_trade_size, NULL::BIGINT AS time_beg,
       b.t AS time_end, {tdate} AS tdate, TIMESTAMP '2024-03-16 00:00:00' AS save_date
FROM e WHERE b.v IS NOT NULL AND b.t IS NOT NULL
"""


NORMALIZE_HISTORY_SQL = normalize_history_sql()
NORMALIZE_HISTORY_AUTO_EPOCH_SQL = normalize_history_sql(
    "timezone('UTC', CASE length(CAST(b.t AS VARCHAR)) WHEN 13 THEN to_timestamp(b.t // 1000) "
    "WHEN 19 THEN to_timestamp(b.t // 1000000000) END)"
)

DEDUPE_HISTORY_SQL = f"SELECT DISTINCT {HISTORY_COLUMNS_SQL} FROM minute_history"

COMPACT_HISTORY_SQL = f"SELECT {HISTORY_COLUMNS_SQL} FROM minute_history"

HISTORY_DUPLICATES_SQL = f"""
WITH c AS (SELECT {HISTORY_COLUMNS_SQL}, count(*) AS copies FROM minute_history GROUP BY ALL),
m AS (SELECT symbol, time_end, sum(copies) AS stored, count(*) AS distinct_rows FROM c GROUP BY 1, 2)
SELECT symbol, sum(stored)::BIGINT AS stored_rows, sum(distinct_rows)::BIGINT AS distinct_rows,
       (sum(stored) - sum(distinct_rows))::BIGINT AS repeated_rows,
       count(*) FILTER (WHERE distinct_rows >= 2) AS conflicting_bars
FROM m GROUP BY 1
"""

HISTORY_COVERAGE_SQL = """
SELECT symbol, timezone('UTC', min(tdate)) AS first_bar, timezone('UTC', max(tdate)) AS last_bar,
       count(DISTINCT time_end) AS bars,
       count(DISTINCT CAST(timezone('America/New_York', timezone('UTC', epoch_ms(time_end))) AS DATE)) AS session_days,
       timezone('UTC', max(save_date)) AS last_save
FROM minute_history GROUP BY 1
"""

HISTORY_BAR_SANITY_SQL = """
WITH r AS (
  SELECT symbol, time_end, save_date, 'high_below_body' AS rule FROM minute_history WHERE tick_high < greatest(tick_open, tick_close)
  UNION ALL SELECT symbol, time_end, save_date, 'low_above_body' FROM minute_history WHERE tick_low > least(tick_open, tick_close)
  UNION ALL SELECT symbol, time_end, save_date, 'non_positive_price' FROM minute_history
            WHERE tick_open <= 0 OR tick_close <= 0 OR tick_high <= 0 OR tick_low <= 0
  UNION ALL SELECT symbol, time_end, save_date, 'negative_volume' FROM minute_history WHERE tick_volume < 0
  UNION ALL SELECT symbol, time_end, save_date, 'vwap_outside_range' FROM minute_history
            WHERE tick_vwap < tick_low OR tick_vwap > tick_high
  UNION ALL SELECT symbol, time_end, save_date, 'tdate_mismatch' FROM minute_history
            WHERE timezone('UTC', tdate) <> date_trunc('second', epoch_ms(time_end)))
SELECT symbol, time_end, timezone('UTC', save_date) AS save_date, rule FROM r
"""

DAILY_BARS_FROM_HISTORY_SQL = f"""
WITH d AS (SELECT DISTINCT {HISTORY_COLUMNS_SQL} FROM minute_history)
SELECT symbol, CAST(timezone('America/New_York', timezone('UTC', epoch_ms(time_end))) AS DATE) AS session_date,
       arg_min(tick_open, (time_end, tick_open)) AS open, max(tick_high) AS high, min(tick_low) AS low,
       arg_max(tick_close, (time_end, tick_close)) AS close, sum(tick_volume)::BIGINT AS volume, count(*) AS bars
FROM d GROUP BY 1, 2
"""

HISTORY_GAPS_SQL = """
WITH m AS (
  SELECT symbol, time_end - time_end % 60000 AS ms,
         timezone('America/New_York', timezone('UTC', epoch_ms(time_end))) AS lt
  FROM minute_history WHERE time_end IS NOT NULL),
s AS (
  SELECT DISTINCT symbol, CAST(lt AS DATE) AS session_date, hour(lt) * 60 + minute(lt) - 570 AS i, ms
  FROM m WHERE hour(lt) * 60 + minute(lt) BETWEEN 570 AND 959),
g AS (
  SELECT *, i - coalesce(lag(i) OVER w, -1) - 1 AS before,
         CASE WHEN lead(i) OVER w IS NULL THEN 389 - i ELSE 0 END AS after
  FROM s WINDOW w AS (PARTITION BY symbol, session_date ORDER BY i))
SELECT symbol, session_date, epoch_ms(min(ms)) AS first_minute, epoch_ms(max(ms)) AS last_minute,
       count(*) AS minutes_with_bars, 390 - count(*) AS missing_minutes,
       greatest(max(before), max(after))::BIGINT AS longest_gap
FROM g GROUP BY 1, 2
"""

LOAD_AUDIT_SQL = """
SELECT run, target, count(*) AS requests, count(error) AS failed, count(*) - count(error) AS succeeded,
       count(DISTINCT ticker) AS tickers, max(seq) AS last_seq, avg(fetch_s) AS mean_fetch_s,
       avg(write_s) AS mean_write_s, sum(fetch_s) + coalesce(sum(write_s), 0) AS total_s
FROM load_log GROUP BY 1, 2
"""

RUNNING_LOAD_TIME_SQL = """
SELECT run, seq, ticker, fetch_s + coalesce(write_s, 0) AS secs,
       avg(fetch_s + coalesce(write_s, 0)) OVER (PARTITION BY run ORDER BY seq
           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_mean_s
FROM load_log WHERE error IS NULL
"""

ACTIVE_UNIVERSE_SQL = """
WITH l AS (SELECT DISTINCT replace(symbol, ' ', '.') AS ticker FROM symbol_master
           WHERE test_flag = 'N' AND listing_mkt IS DISTINCT FROM 'U' AND symbol IS NOT NULL),
r AS (SELECT json_extract(try_cast(body AS JSON), '$.results') AS res FROM detail_responses
      WHERE json_type(try_cast(body AS JSON)) = 'OBJECT'),
ok AS (SELECT res->>'ticker' AS ticker, res->'active' AS active FROM r
       WHERE json_type(res) = 'OBJECT' AND res->>'ticker' IS NOT NULL)
SELECT DISTINCT ok.ticker FROM ok JOIN l USING (ticker) WHERE try_cast(ok.active AS BOOLEAN)
"""

_SLICE_VALUES = ", ".join(
    f"({k}, DATE '{f}', DATE '{t}')" for k, f, t in H.plan_slices(P.BACKFILL_START, P.BACKFILL_END, P.BACKFILL_SLICES)
)
PLAN_BACKFILL_SQL = f"""
WITH u AS ({ACTIVE_UNIVERSE_SQL}),
s AS (SELECT * FROM (VALUES {_SLICE_VALUES}) v(slice_no, slice_from, slice_to))
SELECT u.ticker, s.slice_no::INTEGER AS slice_no, s.slice_from, s.slice_to FROM u, s
"""

BACKFILL_COVERAGE_SQL = f"""
WITH u AS ({ACTIVE_UNIVERSE_SQL}),
s AS (SELECT DISTINCT slice_from, slice_to FROM bar_pages),
p AS ({LATEST_PAGES_SQL})
SELECT u.ticker, s.slice_from, s.slice_to, coalesce(p.pages, 0)::BIGINT AS pages,
       CASE WHEN p.page_id IS NULL THEN 'MISSING' WHEN p.status = 'ERROR' THEN 'ERROR'
            WHEN p.results IS NULL OR len(p.results) = 0 THEN 'EMPTY' ELSE 'OK' END AS state,
       CASE WHEN p.status = 'OK' THEN coalesce(len(p.results), 0) ELSE 0 END::BIGINT AS bars
FROM u CROSS JOIN s LEFT JOIN p ON p.ticker = u.ticker AND p.slice_from = s.slice_from AND p.slice_to = s.slice_to
"""

RESUME_BACKFILL_SQL = f"""
WITH u AS ({ACTIVE_UNIVERSE_SQL}),
l AS (SELECT * FROM load_log WHERE target = '{P.HISTORY_TARGET}'),
s AS (SELECT DISTINCT start_date AS slice_from, end_date AS slice_to FROM l),
a AS (SELECT ticker, start_date, end_date, count(*) FILTER (WHERE error IS NULL) AS ok, count(*) AS n
      FROM l GROUP BY 1, 2, 3)
SELECT u.ticker, s.slice_from, s.slice_to, coalesce(a.n, 0)::BIGINT AS attempts
FROM u CROSS JOIN s LEFT JOIN a ON a.ticker = u.ticker AND a.start_date = s.slice_from AND a.end_date = s.slice_to
WHERE coalesce(a.ok, 0) = 0
"""
