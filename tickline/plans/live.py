"""Registered queries over the live feeds (stock, crypto and option frames)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.functions import schemas as S
from tickline.operators import bars as B
from tickline.operators import crypto as CR
from tickline.operators import feeds as FD
from tickline.plans import params as P
from tickline.session import use_utc, workspace
from tickline.sources.tables import frames
from tickline.streaming import feeds as SF
from tickline.streaming import staging as ST

FEEDS = ("stocks", "crypto", "options")


def stored_rows(spark: SparkSession, data_dir: str, feed: str, keep=(), save_date=P.SAVE_DATE) -> DataFrame:
    """The rows a feed stores for all landed frames (batch replay of the stream)."""
    use_utc(spark)
    return FD.normalize_feed(frames(spark, data_dir, feed), feed, save_date, keep)


def _stream_table(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    use_utc(spark)
    out = workspace(spark, f"stream-{feed}")
    SF.run_feeds(spark, data_dir, out, feeds=(feed,), save_date=F.to_timestamp(F.lit(P.SAVE_DATE)))
    return SF.read_feed_table(spark, out, feed)


def stream_stock_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock frames streamed into typed second-bar rows of the stockdata table."""
    return _stream_table(spark, data_dir, "stocks")


def stream_crypto_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crypto frames streamed into typed minute-bar rows of the crypto_min table."""
    return _stream_table(spark, data_dir, "crypto")


def stream_option_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Option frames streamed into typed trade rows of the optionstrades table."""
    return _stream_table(spark, data_dir, "options")


def ingest_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three feeds streamed together; per feed rows stored, events rejected, bad frames."""
    use_utc(spark)
    out = workspace(spark, "ingest-live")
    SF.run_feeds(spark, data_dir, out, FEEDS, save_date=F.to_timestamp(F.lit(P.SAVE_DATE)))
    return SF.ingest_report(spark, out, FEEDS)


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """When a feed fell silent for over a minute, and how many of the others were silent too."""
    use_utc(spark)
    return FD.feed_outages({feed: frames(spark, data_dir, feed) for feed in FEEDS})


def store_staged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish normalized records as JSON, drain them into the tables; staged vs stored counts."""
    use_utc(spark)
    out = workspace(spark, "staged-records")
    return ST.stage_and_store(spark, data_dir, out, F.to_timestamp(F.lit(P.SAVE_DATE)), FEEDS)


def live_rows_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored live rows per feed and event minute, counted continuously."""
    use_utc(spark)
    out = workspace(spark, "live-rows-per-minute")
    SF.start_minute_counts(spark, data_dir, out, FEEDS)
    return SF.read_minute_counts(spark, out)


def _union(dfs: list[DataFrame]) -> DataFrame:
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def feed_events_raw_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every element of every valid frame as it was sent, character by character."""
    return _union([FD.raw_events(frames(spark, data_dir, f), f) for f in FEEDS])


def feed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event of every parseable frame, with position and raw text."""
    use_utc(spark)
    return _union([FD.feed_events(frames(spark, data_dir, f), f) for f in FEEDS])


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every refused frame and event with its reason."""
    use_utc(spark)
    return _union([FD.feed_rejects(frames(spark, data_dir, f), f) for f in FEEDS])


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undocumented keys per feed with event counts and first receipt."""
    use_utc(spark)
    return _union([FD.schema_drift(FD.decode_frames(frames(spark, data_dir, f), f), f) for f in FEEDS])


def feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-to-receipt lag of stored rows per feed and receipt date."""
    parts = []
    for feed in FEEDS:
        r = stored_rows(spark, data_dir, feed, keep=("received_at",))
        lag = F.unix_millis("received_at") - F.col(S.FEEDS[feed]["event_time"])
        parts.append(r.select(F.lit(feed).alias("feed"), F.to_date("received_at").alias("receive_date"), lag.alias("lag")))
    return _union(parts).groupBy("feed", "receive_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.avg("lag").alias("mean_lag_ms"),
        F.max("lag").alias("max_lag_ms"),
        F.count_if(F.col("lag") > 60_000).alias("late_events"),
    )


def live_minute_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored stock second bars rolled up to one-minute bars."""
    return B.live_minute_rollup(stored_rows(spark, data_dir, "stocks"))


def crypto_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored crypto minute bars rolled up to hourly bars per pair."""
    return CR.hourly_bars(stored_rows(spark, data_dir, "crypto"))


def crypto_minute_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes without a bar between a pair's first and last bar of each day."""
    return CR.minute_gaps(stored_rows(spark, data_dir, "crypto"))


# Reference SQL (DuckDB) over the landed frame tables as views.

OPTION_SYMBOL_SQL_PATTERN = "^(?:O:)?([A-Z][A-Z0-9.]*?)([0-9]{6})([CP])([0-9]{8})$"


def events_sql(table: str, feed: str) -> str:
    """Every element of every parseable frame with its position, as JSON."""
    return f"""
SELECT '{feed}' AS feed, frame_id, received_at, unnest(arr) AS el, unnest(range(len(arr))) AS pos
FROM (SELECT frame_id, received_at, from_json(try_cast(payload AS JSON), '["json"]') AS arr
      FROM {table} WHERE json_type(try_cast(payload AS JSON)) = 'ARRAY')
"""


def _keys_ok(keys: list[str]) -> str:
    return "list_has_all(json_keys(el), [" + ", ".join(f"'{k}'" for k in keys) + "])"


def _object(where: str = "") -> str:
    return f"json_type(el) = 'OBJECT' AND (el->>'ev') IS DISTINCT FROM 'status' {where}"


STOCK_ROWS_SQL = f"""
SELECT el->>'sym' AS symbol, trunc((el->>'v')::DOUBLE)::BIGINT AS tick_volume,
       trunc((el->>'av')::DOUBLE)::BIGINT AS total_volume, (el->>'op')::DOUBLE AS opening_price,
       (el->>'vw')::DOUBLE AS tick_vwap, (el->>'o')::DOUBLE AS tick_open, (el->>'c')::DOUBLE AS tick_close,
       (el->>'h')::DOUBLE AS tick_high, (el->>'l')::DOUBLE AS tick_low, (el->>'a')::DOUBLE AS vwap,
       trunc((el->>'z')::DOUBLE)::BIGINT AS avg_trade_size, (el->>'s')::BIGINT AS time_beg,
       (el->>'e')::BIGINT AS time_end, date_trunc('second', epoch_ms((el->>'e')::BIGINT)) AS tdate,
       TIMESTAMP '{P.SAVE_DATE}' AS save_date, timezone('UTC', received_at) AS received_at
FROM ({events_sql('stock_frames', 'stocks')})
WHERE {_object()} AND {_keys_ok(S.FEEDS['stocks']['required'])}
  AND (el->>'sym') IS NOT NULL AND (el->>'e') IS NOT NULL
"""

CRYPTO_ROWS_SQL = f"""
SELECT el->>'pair' AS pair, (el->>'v')::DOUBLE AS tick_volume, (el->>'vw')::DOUBLE AS tick_vwap,
       (el->>'z')::DOUBLE AS avg_trade_size, (el->>'o')::DOUBLE AS tick_open, (el->>'c')::DOUBLE AS tick_close,
       (el->>'h')::DOUBLE AS tick_high, (el->>'l')::DOUBLE AS tick_low, (el->>'s')::BIGINT AS time_beg,
       (el->>'e')::BIGINT AS time_end, date_trunc('second', epoch_ms((el->>'e')::BIGINT)) AS tdate,
       TIMESTAMP '{P.SAVE_DATE}' AS save_date, timezone('UTC', received_at) AS received_at
FROM ({events_sql('crypto_frames', 'crypto')})
WHERE {_object()} AND {_keys_ok(S.FEEDS['crypto']['required'])}
  AND (el->>'pair') IS NOT NULL AND (el->>'e') IS NOT NULL
"""

_OPT_PARTS = f"""
SELECT *, regexp_extract(el->>'sym', '{OPTION_SYMBOL_SQL_PATTERN}', 1) AS und,
       try_strptime('20' || regexp_extract(el->>'sym', '{OPTION_SYMBOL_SQL_PATTERN}', 2), '%Y%m%d')::DATE AS expiry,
       regexp_extract(el->>'sym', '{OPTION_SYMBOL_SQL_PATTERN}', 3) AS kind,
       regexp_extract(el->>'sym', '{OPTION_SYMBOL_SQL_PATTERN}', 4) AS digits,
       regexp_matches(el->>'sym', '{OPTION_SYMBOL_SQL_PATTERN}') AS shape_ok
FROM ({events_sql('option_frames', 'options')})
"""

OPTION_ROWS_SQL = f"""
WITH o AS ({_OPT_PARTS}),
k AS (SELECT *, from_json(el->'c', '["BIGINT"]') AS conds FROM o
      WHERE {_object()} AND {_keys_ok(S.FEEDS['options']['required'])}
        AND (el->>'sym') IS NOT NULL AND (el->>'t') IS NOT NULL AND shape_ok AND expiry IS NOT NULL)
SELECT und AS underlying_symbol, regexp_replace(el->>'sym', '^O:', '') AS symbol,
       (CAST(digits AS DECIMAL(11, 0)) / 1000)::DECIMAL(11, 3) AS strike, kind AS option_type,
       CAST(expiry AS TIMESTAMP) + INTERVAL 20 HOUR AS expiration,
       epoch_ms(CAST(expiry AS TIMESTAMP) + INTERVAL 20 HOUR) AS expiration_timestamp,
       (el->>'p')::DOUBLE AS price, (el->>'s')::BIGINT AS trade_size, (el->>'t')::BIGINT AS trade_time,
       (el->>'x')::INTEGER AS exch_id,
       CASE WHEN len(conds) > 0 THEN array_to_string(list_transform(conds, lambda x: CAST(x AS VARCHAR)), ', ') END
           AS trade_conditions,
       date_trunc('second', epoch_ms((el->>'t')::BIGINT)) AS tdate, TIMESTAMP '{P.SAVE_DATE}' AS save_date,
       (el->>'q')::BIGINT AS sequence, timezone('UTC', received_at) AS received_at
FROM k
"""


def _drop_received(sql: str) -> str:
    return f"SELECT * EXCLUDE (received_at) FROM ({sql})"


STREAM_STOCK_BARS_SQL = _drop_received(STOCK_ROWS_SQL)
STREAM_CRYPTO_BARS_SQL = _drop_received(CRYPTO_ROWS_SQL)
STREAM_OPTION_TRADES_SQL = _drop_received(OPTION_ROWS_SQL)


def _rejects_sql(table: str, feed: str) -> str:
    spec = S.FEEDS[feed]
    required = ", ".join(f"'{k}'" for k in spec["required"])
    null_checks = " ".join(f"WHEN (el->>'{k}') IS NULL THEN '{k}'" for k in spec["not_null"])
    symbol_check = ""
    if feed == "options":
        symbol_check = (
            f"WHEN NOT (regexp_matches(el->>'sym', '{OPTION_SYMBOL_SQL_PATTERN}') AND "
            f"try_strptime('20' || regexp_extract(el->>'sym', '{OPTION_SYMBOL_SQL_PATTERN}', 2), '%Y%m%d') IS NOT NULL) "
            "THEN 'bad_symbol'"
        )
        symbol_detail = (
            f"WHEN NOT (regexp_matches(el->>'sym', '{OPTION_SYMBOL_SQL_PATTERN}') AND "
            f"try_strptime('20' || regexp_extract(el->>'sym', '{OPTION_SYMBOL_SQL_PATTERN}', 2), '%Y%m%d') IS NOT NULL) "
            "THEN el->>'sym'"
        )
    else:
        symbol_detail = ""
    return f"""
SELECT '{feed}' AS feed, frame_id, NULL::INTEGER AS pos, 'bad_frame' AS reason, NULL::VARCHAR AS detail
FROM {table} WHERE json_type(try_cast(payload AS JSON)) IS DISTINCT FROM 'ARRAY'
UNION ALL
SELECT feed, frame_id, pos::INTEGER, reason, detail FROM (
  SELECT feed, frame_id, pos,
         CASE WHEN json_type(el) <> 'OBJECT' THEN 'bad_event'
              WHEN len(list_filter([{required}], lambda k: NOT list_contains(json_keys(el), k))) > 0 THEN 'missing_key'
              WHEN CASE {null_checks} END IS NOT NULL THEN 'null_key'
              {symbol_check}
         END AS reason,
         CASE WHEN json_type(el) <> 'OBJECT' THEN NULL
              WHEN len(list_filter([{required}], lambda k: NOT list_contains(json_keys(el), k))) > 0
                   THEN array_to_string(list_sort(list_filter([{required}], lambda k: NOT list_contains(json_keys(el), k))), ',')
              WHEN CASE {null_checks} END IS NOT NULL THEN CASE {null_checks} END
              {symbol_detail}
         END AS detail
  FROM ({events_sql(table, feed)})
  WHERE json_type(el) <> 'OBJECT' OR (el->>'ev') IS DISTINCT FROM 'status')
WHERE reason IS NOT NULL
"""


FEED_REJECTS_SQL = " UNION ALL ".join(
    f"({_rejects_sql(t, f)})" for t, f in [("stock_frames", "stocks"), ("crypto_frames", "crypto"), ("option_frames", "options")]
)


def _drift_sql(table: str, feed: str) -> str:
    known = ", ".join(f"'{k}'" for k in S.FEEDS[feed]["known"])
    return f"""
SELECT feed, k AS unknown_key, count(*) AS events, timezone('UTC', min(received_at)) AS first_seen FROM (
  SELECT feed, received_at, unnest(list_distinct(list_filter(json_keys(el), lambda x: NOT list_contains([{known}], x)))) AS k
  FROM ({events_sql(table, feed)}) WHERE {_object()})
GROUP BY 1, 2
"""


FEED_SCHEMA_DRIFT_SQL = " UNION ALL ".join(
    f"({_drift_sql(t, f)})" for t, f in [("stock_frames", "stocks"), ("crypto_frames", "crypto"), ("option_frames", "options")]
)

INGEST_LIVE_SQL = f"""
WITH r AS ({FEED_REJECTS_SQL}),
s AS (SELECT 'stocks' AS feed, 'stockdata' AS target_table, count(*) AS n FROM ({STOCK_ROWS_SQL})
      UNION ALL SELECT 'crypto', 'crypto_min', count(*) FROM ({CRYPTO_ROWS_SQL})
      UNION ALL SELECT 'options', 'optionstrades', count(*) FROM ({OPTION_ROWS_SQL}))
SELECT s.feed, s.target_table, s.n AS stored_rows,
       (SELECT count(*) FROM r WHERE r.feed = s.feed AND r.reason <> 'bad_frame') AS rejected_events,
       (SELECT count(*) FROM r WHERE r.feed = s.feed AND r.reason = 'bad_frame') AS bad_frames
FROM s
"""

STORE_STAGED_RECORDS_SQL = """
SELECT feed, stored_rows AS staged_records, stored_rows FROM ({ingest})
""".format(ingest=INGEST_LIVE_SQL)

FEED_LATENCY_SQL = f"""
WITH l AS (
  SELECT 'stocks' AS feed, received_at, time_end AS ev FROM ({STOCK_ROWS_SQL})
  UNION ALL SELECT 'crypto', received_at, time_end FROM ({CRYPTO_ROWS_SQL})
  UNION ALL SELECT 'options', received_at, trade_time FROM ({OPTION_ROWS_SQL}))
SELECT feed, CAST(received_at AS DATE) AS receive_date, count(*) AS events,
       avg(epoch_us(received_at) // 1000 - ev) AS mean_lag_ms, max(epoch_us(received_at) // 1000 - ev) AS max_lag_ms,
       count(*) FILTER (WHERE epoch_us(received_at) // 1000 - ev > 60000) AS late_events
FROM l GROUP BY 1, 2
"""

LIVE_ROWS_PER_MINUTE_SQL = f"""
WITH l AS (
  SELECT 'stocks' AS feed, time_end AS ev FROM ({STOCK_ROWS_SQL})
  UNION ALL SELECT 'crypto', time_end FROM ({CRYPTO_ROWS_SQL})
  UNION ALL SELECT 'options', trade_time FROM ({OPTION_ROWS_SQL}))
SELECT feed, epoch_ms(ev - ev % 60000) AS minute_start, count(*) AS stored_rows FROM l GROUP BY 1, 2
"""

LIVE_MINUTE_ROLLUP_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM ({STREAM_STOCK_BARS_SQL}) WHERE time_beg IS NOT NULL)
SELECT symbol, epoch_ms(time_beg - time_beg % 60000) AS minute_start,
       arg_min({{'o': tick_open}}, (time_beg, tick_open IS NULL, coalesce(tick_open, 0))).o AS tick_open,
       arg_max({{'c': tick_close}}, (time_end, tick_close IS NOT NULL, coalesce(tick_close, 0))).c AS tick_close,
       max(tick_high) AS tick_high, min(tick_low) AS tick_low, sum(tick_volume)::BIGINT AS tick_volume,
       count(*) AS seconds
FROM r GROUP BY 1, 2
"""

CRYPTO_HOURLY_BARS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM ({STREAM_CRYPTO_BARS_SQL}) WHERE time_beg IS NOT NULL)
SELECT pair, epoch_ms(time_beg - time_beg % 3600000) AS hour_start,
       arg_min(tick_open, (time_beg, tick_open)) FILTER (WHERE tick_open IS NOT NULL) AS open,
       arg_max(tick_close, (time_beg, tick_close)) FILTER (WHERE tick_close IS NOT NULL) AS close,
       max(tick_high) AS high, min(tick_low) AS low, sum(tick_volume) AS volume,
       CASE WHEN sum(tick_volume) FILTER (WHERE tick_vwap IS NOT NULL AND tick_volume IS NOT NULL) <> 0
            THEN sum(tick_vwap * tick_volume) FILTER (WHERE tick_vwap IS NOT NULL AND tick_volume IS NOT NULL)
                 / sum(tick_volume) FILTER (WHERE tick_vwap IS NOT NULL AND tick_volume IS NOT NULL) END AS vwap,
       count(*) AS bars
FROM r GROUP BY 1, 2
"""

CRYPTO_MINUTE_GAPS_SQL = f"""
WITH m AS (SELECT DISTINCT pair, time_beg - time_beg % 60000 AS mi FROM ({STREAM_CRYPTO_BARS_SQL})
           WHERE time_beg IS NOT NULL)
SELECT pair, CAST(epoch_ms(mi) AS DATE) AS day, epoch_ms(min(mi)) AS first_minute, epoch_ms(max(mi)) AS last_minute,
       count(*) AS minutes_with_bars, ((max(mi) - min(mi)) // 60000 + 1 - count(*))::BIGINT AS missing_minutes
FROM m GROUP BY 1, 2
"""

FEED_OUTAGES_SQL = """
WITH f AS (SELECT 'stocks' AS feed, received_at AS t FROM stock_frames
           UNION SELECT 'crypto', received_at FROM crypto_frames UNION SELECT 'options', received_at FROM option_frames),
g AS (SELECT feed, t AS a, lead(t) OVER (PARTITION BY feed, CAST(timezone('UTC', t) AS DATE) ORDER BY t) AS b FROM f),
o AS (SELECT * FROM g WHERE b - a > INTERVAL 60 SECOND),
n AS (SELECT o.feed, o.a, count(DISTINCT f.feed) AS active FROM o JOIN f ON f.feed <> o.feed AND f.t > o.a AND f.t < o.b GROUP BY 1, 2)
SELECT o.feed, timezone('UTC', o.a) AS silent_from, timezone('UTC', o.b) AS silent_until,
       (epoch_us(o.b) - epoch_us(o.a)) / 1e6 AS silent_s, (2 - coalesce(n.active, 0))::INTEGER AS other_feeds_silent
FROM o LEFT JOIN n ON n.feed = o.feed AND n.a = o.a
"""
