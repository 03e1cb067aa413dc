"""Minute-bar history: flattening landed responses and checking the stored table.

Landed responses are pages of bars per (ticker, slice). A slice can be
fetched more than once; only its latest page counts. Choosing the latest page
reads just the small key columns, and the full pages are then kept with a
join on ``page_id`` that adaptive execution turns into a broadcast when the
key table is small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickline.functions import columns as C
from tickline.functions import schemas as S


def _ts(value) -> Column:
    if isinstance(value, Column):
        return value.cast("timestamp")
    if value is None:
        return F.current_timestamp()
    if isinstance(value, (dt.datetime, dt.date)):
        return F.lit(value).cast("timestamp")
    return F.to_timestamp(F.lit(str(value)))


def latest_pages(pages: DataFrame) -> DataFrame:
    """The latest page of every (ticker, slice_from, slice_to): greatest fetched_at, then page_id."""
    keys = pages.select("ticker", "slice_from", "slice_to", "fetched_at", "page_id")
    latest_ids = keys.groupBy("ticker", "slice_from", "slice_to").agg(
        F.max_by("page_id", C.order_key(F.unix_micros("fetched_at"), "page_id")).alias("page_id"),
        F.count(F.lit(1)).alias("pages"),
    )
    return pages.join(latest_ids.select("page_id", "pages"), "page_id", "inner")


def normalize_history(pages: DataFrame, save_date=None, epoch: str = "ms", factors: DataFrame | None = None) -> DataFrame:
    """One history row per bar of each slice's latest OK page.

    Bars without ``v`` or ``t`` are rejected. ``epoch='auto'`` reads ``t`` by
    its digit count (milliseconds or nanoseconds) for ``tdate``; ``time_end``
    keeps the raw value either way. With ``factors`` (see
    ``splits.split_factors``) the bars are split-adjusted by the New York
    session date of ``t``: prices times the factor, and the raw volume divided
    by it as an exact quotient before truncation.
    """
    ok = latest_pages(pages).where(F.col("status") == "OK")
    bars = ok.select(F.col("ticker"), F.explode("results").alias("b")).where(
        F.col("b.v").isNotNull() & F.col("b.t").isNotNull()
    )
    if factors is not None:
        from tickline.operators.splits import attach_factor

        bars = attach_factor(bars.withColumn("_d", C.session_date_ms("b.t")), factors, "_d", "ticker")
    tdate = C.epoch_auto_to_ts("b.t") if epoch == "auto" else C.epoch_ms_to_ts("b.t")
    return bars.select(*history_columns(bars, tdate, _ts(save_date), factors is not None))


def history_columns(bars: DataFrame, tdate: Column, save_date: Column, adjusted: bool = False) -> list[Column]:
    def b(key: str) -> Column:
        return F.col(f"b.{key}")

    def price(key: str) -> Column:
        return b(key) * F.col("factor") if adjusted else b(key)

    volume = b("v") * F.col("den") / F.col("num") if adjusted else b("v")
    none_long = F.lit(None).cast("long")
    return [
        F.col("ticker").alias("symbol"),
        C.truncate_to_long(volume).alias("tick_volume"),
        none_long.alias("total_volume"),
        price("op").alias("opening_price"),
        price("vw").alias("tick_vwap"),
        price("o").alias("tick_open"),
        price("c").alias("tick_close"),
        price("h").alias("tick_high"),
        price("l").alias("tick_low"),
        F.lit(None).cast("double").alias("vwap"),
        none_long.alias("avg_trade_size"),
        none_long.alias("time_beg"),
        b("t").alias("time_end"),
        tdate.alias("tdate"),
        save_date.alias("save_date"),
    ]


def dedupe(history: DataFrame) -> DataFrame:
    """One row per distinct row; NULLs compare equal, any differing column keeps both."""
    return history.select(*S.HISTORY_NAMES).distinct()


def duplicate_stats(history: DataFrame) -> DataFrame:
    """Per symbol: stored, distinct and repeated rows, and minutes held by conflicting rows."""
    copies = history.groupBy(*S.HISTORY_NAMES).agg(F.count(F.lit(1)).alias("_copies"))
    per_minute = copies.groupBy("symbol", "time_end").agg(
        F.sum("_copies").alias("_stored"), F.count(F.lit(1)).alias("_distinct")
    )
    return per_minute.groupBy("symbol").agg(
        F.sum("_stored").alias("stored_rows"),
        F.sum("_distinct").alias("distinct_rows"),
        (F.sum("_stored") - F.sum("_distinct")).alias("repeated_rows"),
        F.count_if(F.col("_distinct") >= 2).alias("conflicting_bars"),
    )


def coverage(history: DataFrame) -> DataFrame:
    """Per symbol: first and last bar, distinct bars and sessions, last load time."""
    per_bar = history.groupBy("symbol", "time_end").agg(
        F.min("tdate").alias("_first"), F.max("tdate").alias("_last"), F.max("save_date").alias("_save")
    )
    return per_bar.groupBy("symbol").agg(
        F.min("_first").alias("first_bar"),
        F.max("_last").alias("last_bar"),
        F.count(F.lit(1)).alias("bars"),
        F.countDistinct(C.session_date_ms("time_end")).alias("session_days"),
        F.max("_save").alias("last_save"),
    )


SANITY_RULES = [
    "high_below_body",
    "low_above_body",
    "non_positive_price",
    "negative_volume",
    "vwap_outside_range",
    "tdate_mismatch",
]


def bar_sanity(history: DataFrame) -> DataFrame:
    """One row per stored row and broken bar invariant; a NULL operand breaks nothing."""
    o, c, h, lo = F.col("tick_open"), F.col("tick_close"), F.col("tick_high"), F.col("tick_low")
    vw = F.col("tick_vwap")
    checks = {
        "high_below_body": h < F.greatest(o, c),
        "low_above_body": lo > F.least(o, c),
        "non_positive_price": (o <= 0) | (c <= 0) | (h <= 0) | (lo <= 0),
        "negative_volume": F.col("tick_volume") < 0,
        "vwap_outside_range": (vw < lo) | (vw > h),
        "tdate_mismatch": F.col("tdate") != C.epoch_ms_to_ts("time_end"),
    }
    broken = F.filter(
        F.array(*[F.when(checks[name], F.lit(name)) for name in SANITY_RULES]), lambda x: x.isNotNull()
    )
    return history.select("symbol", "time_end", "save_date", F.explode(broken).alias("rule"))


def daily_bars(history: DataFrame) -> DataFrame:
    """Daily OHLCV per symbol and New York session date from distinct minute rows."""
    r = dedupe(history)
    return r.groupBy("symbol", C.session_date_ms("time_end").alias("session_date")).agg(
        F.min_by("tick_open", F.struct("time_end", "tick_open")).alias("open"),
        F.max("tick_high").alias("high"),
        F.min("tick_low").alias("low"),
        F.max_by("tick_close", F.struct("time_end", "tick_close")).alias("close"),
        F.sum("tick_volume").alias("volume"),
        F.count(F.lit(1)).alias("bars"),
    )


# The regular New York session: bar starts from 09:30 through 15:59, 390 one-minute bars.
SESSION_OPEN_MINUTE = 9 * 60 + 30
SESSION_MINUTES = 390


def session_gaps(history: DataFrame) -> DataFrame:
    """Per symbol and New York session date, the regular-session minutes with and without a bar.

    A bar belongs to the minute its start (``time_end``) falls in; only the
    390 minutes from 09:30 to 16:00 New York time count, and days without a
    bar in them are not reported. ``longest_gap`` is the longest run of
    consecutive minutes without a bar, including the runs before the first and
    after the last bar. A day holds at most 390 minute numbers, so they are
    gathered per (symbol, day) as a small set and measured with array
    functions: one shuffle, with sets combined map-side. Early-close days count
    their closed minutes as missing, since no exchange calendar is read.
    """
    local = F.from_utc_timestamp(F.timestamp_millis("time_end"), C.NEW_YORK)
    minute = F.hour(local) * 60 + F.minute(local) - SESSION_OPEN_MINUTE
    rows = history.where(F.col("time_end").isNotNull()).select(
        "symbol",
        F.to_date(local).alias("session_date"),
        minute.alias("_i"),
        (F.col("time_end") - F.pmod("time_end", F.lit(60_000))).alias("_ms"),
    )
    per_day = (
        rows.where((F.col("_i") >= 0) & (F.col("_i") < SESSION_MINUTES))
        .groupBy("symbol", "session_date")
        .agg(F.array_sort(F.collect_set("_i")).alias("_m"), F.min("_ms").alias("_first"), F.max("_ms").alias("_last"))
    )
    edges = F.concat(F.array(F.lit(-1)), F.col("_m"), F.array(F.lit(SESSION_MINUTES)))
    n = F.size(edges) - 1
    runs = F.zip_with(F.slice(edges, F.lit(1), n), F.slice(edges, F.lit(2), n), lambda a, b: b - a - 1)
    present = F.size("_m").cast("long")
    return per_day.select(
        "symbol",
        "session_date",
        F.timestamp_millis("_first").alias("first_minute"),
        F.timestamp_millis("_last").alias("last_minute"),
        present.alias("minutes_with_bars"),
        (F.lit(SESSION_MINUTES) - present).alias("missing_minutes"),
        F.array_max(runs).cast("long").alias("longest_gap"),
    )


def reconcile(stored: DataFrame, fresh: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Per symbol: bars on each side, on both, on one only, and bars whose close disagrees.

    Both sides are first reduced to one row per (symbol, time_end) holding the
    extreme closes and a NULL flag, so the join is one-to-one per minute. Two
    sets of closes disagree when some pair differs by more than ``tolerance``
    of the larger magnitude, or exactly one close is NULL.
    """

    def per_minute(df: DataFrame, tag: str) -> DataFrame:
        return df.groupBy("symbol", "time_end").agg(
            F.min("tick_close").alias(f"{tag}_min"),
            F.max("tick_close").alias(f"{tag}_max"),
            F.count_if(F.col("tick_close").isNull()).alias(f"{tag}_nulls"),
            F.lit(True).alias(f"{tag}_on"),
        )

    j = per_minute(stored, "s").join(per_minute(fresh, "f"), ["symbol", "time_end"], "full_outer")
    both = F.coalesce("s_on", F.lit(False)) & F.coalesce("f_on", F.lit(False))

    def differs(a: Column, b: Column) -> Column:
        return F.abs(a - b) > F.lit(tolerance) * F.greatest(F.abs(a), F.abs(b))

    # The largest gap between any stored and any fresh close is between extremes.
    value_gap = differs(F.col("s_max"), F.col("f_min")) | differs(F.col("f_max"), F.col("s_min"))
    null_gap = ((F.col("s_nulls") > 0) & F.col("f_max").isNotNull()) | (
        (F.col("f_nulls") > 0) & F.col("s_max").isNotNull()
    )
    mismatch = both & (F.coalesce(value_gap, F.lit(False)) | null_gap)
    return j.groupBy("symbol").agg(
        F.count_if(F.col("s_on")).alias("stored_bars"),
        F.count_if(F.col("f_on")).alias("fresh_bars"),
        F.count_if(both).alias("both"),
        F.count_if(F.col("s_on") & F.col("f_on").isNull()).alias("only_stored"),
        F.count_if(F.col("f_on") & F.col("s_on").isNull()).alias("only_fresh"),
        F.count_if(mismatch).alias("close_mismatch"),
    )


def plan_slices(start_date, end_date, n: int) -> list[tuple[int, dt.date, dt.date]]:
    """Disjoint inclusive slices covering ``start_date..end_date`` exactly once.

    With D the days from start to end, boundaries are start + floor(k*D/n)
    for k = 1..n-1; slice k runs from the day after the previous boundary.
    """
    start, end = as_date(start_date), as_date(end_date)
    days = (end - start).days
    if n < 1 or days < 0 or (n > 1 and n > days):
        raise ValueError(f"need start <= end and 1 <= n <= {days}")
    bounds = [start + dt.timedelta(days=(k * days) // n) for k in range(1, n)]
    froms = [start] + [b + dt.timedelta(days=1) for b in bounds]
    tos = bounds + [end]
    return [(i + 1, f, t) for i, (f, t) in enumerate(zip(froms, tos))]


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def plan_backfill(universe: DataFrame, start_date, end_date, n: int) -> DataFrame:
    """Every ticker of the universe paired with every slice of the range.

    The slices are a parameter-sized literal attached to each ticker row, so
    the plan is a projection with no join.
    """
    slices = F.array(
        *[
            F.struct(F.lit(k).cast("int").alias("slice_no"), F.lit(f).alias("slice_from"), F.lit(t).alias("slice_to"))
            for k, f, t in plan_slices(start_date, end_date, n)
        ]
    )
    return universe.select("ticker", F.explode(slices).alias("s")).select(
        "ticker", "s.slice_no", "s.slice_from", "s.slice_to"
    )
