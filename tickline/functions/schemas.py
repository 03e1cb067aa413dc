"""Table layouts, wire schemas and the field maps between them.

Column names and order of the three live tables and the history table follow
the bulk-load layout the jobs have always written, so downstream readers can
bind by position as well as by name.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 15 columns shared by the live second-bar table (stockdata) and the
# minute history table (stockdata_hist), in table order.
HISTORY_COLUMNS = [
    ("symbol", T.StringType()),
    ("tick_volume", T.LongType()),
    ("total_volume", T.LongType()),
    ("opening_price", T.DoubleType()),
    ("tick_vwap", T.DoubleType()),
    ("tick_open", T.DoubleType()),
    ("tick_close", T.DoubleType()),
    ("tick_high", T.DoubleType()),
    ("tick_low", T.DoubleType()),
    ("vwap", T.DoubleType()),
    ("avg_trade_size", T.LongType()),
    ("time_beg", T.LongType()),
    ("time_end", T.LongType()),
    ("tdate", T.TimestampType()),
    ("save_date", T.TimestampType()),
]
HISTORY_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in HISTORY_COLUMNS])
HISTORY_NAMES = [n for n, _ in HISTORY_COLUMNS]
STOCK_SCHEMA = HISTORY_SCHEMA
STOCK_NAMES = HISTORY_NAMES

CRYPTO_COLUMNS = [
    ("pair", T.StringType()),
    ("tick_volume", T.DoubleType()),
    ("tick_vwap", T.DoubleType()),
    ("avg_trade_size", T.DoubleType()),
    ("tick_open", T.DoubleType()),
    ("tick_close", T.DoubleType()),
    ("tick_high", T.DoubleType()),
    ("tick_low", T.DoubleType()),
    ("time_beg", T.LongType()),
    ("time_end", T.LongType()),
    ("tdate", T.TimestampType()),
    ("save_date", T.TimestampType()),
]
CRYPTO_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in CRYPTO_COLUMNS])
CRYPTO_NAMES = [n for n, _ in CRYPTO_COLUMNS]

OPTION_COLUMNS = [
    ("underlying_symbol", T.StringType()),
    ("symbol", T.StringType()),
    ("strike", T.DecimalType(11, 3)),
    ("option_type", T.StringType()),
    ("expiration", T.TimestampType()),
    ("expiration_timestamp", T.LongType()),
    ("price", T.DoubleType()),
    ("trade_size", T.LongType()),
    ("trade_time", T.LongType()),
    ("exch_id", T.IntegerType()),
    ("trade_conditions", T.StringType()),
    ("tdate", T.TimestampType()),
    ("save_date", T.TimestampType()),
    ("sequence", T.LongType()),
]
OPTION_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in OPTION_COLUMNS])
OPTION_NAMES = [n for n, _ in OPTION_COLUMNS]

# Landed websocket frames: one JSON array of events per row.
FRAME_SCHEMA = T.StructType(
    [
        T.StructField("frame_id", T.LongType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("payload", T.StringType(), True),
    ]
)

# Wire schemas of one event per feed. Volumes are parsed as doubles because
# the stock feed sometimes sends fractional volumes; they are truncated later.
STOCK_WIRE = T.StructType(
    [
        T.StructField("sym", T.StringType()),
        T.StructField("v", T.DoubleType()),
        T.StructField("av", T.DoubleType()),
        T.StructField("op", T.DoubleType()),
        T.StructField("vw", T.DoubleType()),
        T.StructField("o", T.DoubleType()),
        T.StructField("c", T.DoubleType()),
        T.StructField("h", T.DoubleType()),
        T.StructField("l", T.DoubleType()),
        T.StructField("a", T.DoubleType()),
        T.StructField("z", T.DoubleType()),
        T.StructField("s", T.LongType()),
        T.StructField("e", T.LongType()),
    ]
)
CRYPTO_WIRE = T.StructType(
    [
        T.StructField("pair", T.StringType()),
        T.StructField("v", T.DoubleType()),
        T.StructField("vw", T.DoubleType()),
        T.StructField("z", T.DoubleType()),
        T.StructField("o", T.DoubleType()),
        T.StructField("c", T.DoubleType()),
        T.StructField("h", T.DoubleType()),
        T.StructField("l", T.DoubleType()),
        T.StructField("s", T.LongType()),
        T.StructField("e", T.LongType()),
    ]
)
OPTION_WIRE = T.StructType(
    [
        T.StructField("sym", T.StringType()),
        T.StructField("x", T.LongType()),
        T.StructField("p", T.DoubleType()),
        T.StructField("s", T.LongType()),
        T.StructField("c", T.ArrayType(T.LongType())),
        T.StructField("t", T.LongType()),
        T.StructField("q", T.LongType()),
    ]
)

# Per feed: table name, wire schema, required keys, keys whose null value
# rejects the event (in reporting order), and every documented key.
FEEDS = {
    "stocks": {
        "table": "stockdata",
        "wire": STOCK_WIRE,
        "required": ["sym", "v", "av", "vw", "o", "c", "h", "l", "a", "z", "s", "e"],
        "not_null": ["sym", "e"],
        "known": ["ev", "sym", "v", "av", "op", "vw", "o", "c", "h", "l", "a", "z", "s", "e"],
        "event_time": "time_end",
    },
    "crypto": {
        "table": "crypto_min",
        "wire": CRYPTO_WIRE,
        "required": ["pair", "v", "vw", "z", "o", "c", "h", "l", "s", "e"],
        "not_null": ["pair", "e"],
        "known": ["ev", "pair", "v", "vw", "z", "o", "c", "h", "l", "s", "e"],
        "event_time": "time_end",
    },
    "options": {
        "table": "optionstrades",
        "wire": OPTION_WIRE,
        "required": ["sym", "x", "p", "s", "c", "t"],
        "not_null": ["sym", "t"],
        "known": ["ev", "sym", "x", "p", "s", "c", "t", "q"],
        "event_time": "trade_time",
    },
}
FEED_TABLES = {feed: spec["table"] for feed, spec in FEEDS.items()}
TABLE_SCHEMAS = {"stockdata": STOCK_SCHEMA, "crypto_min": CRYPTO_SCHEMA, "optionstrades": OPTION_SCHEMA}

# Landed minute-bar responses, as the history backfill receives them.
BAR_STRUCT = T.StructType(
    [
        T.StructField("v", T.DoubleType()),
        T.StructField("vw", T.DoubleType()),
        T.StructField("o", T.DoubleType()),
        T.StructField("c", T.DoubleType()),
        T.StructField("h", T.DoubleType()),
        T.StructField("l", T.DoubleType()),
        T.StructField("t", T.LongType()),
        T.StructField("n", T.LongType()),
        T.StructField("a", T.DoubleType()),
        T.StructField("op", T.DoubleType()),
    ]
)
BAR_PAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("slice_from", T.DateType()),
        T.StructField("slice_to", T.DateType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("results", T.ArrayType(BAR_STRUCT)),
    ]
)

# Pipe-delimited listing file, four positional columns; the first line is a header.
SYMBOL_MASTER_CSV_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("issue_name", T.StringType()),
        T.StructField("listing_mkt", T.StringType()),
        T.StructField("test_flag", T.StringType()),
    ]
)

LOAD_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("fetch_s", T.DoubleType()),
        T.StructField("write_s", T.DoubleType()),
        T.StructField("error", T.StringType()),
    ]
)

TRADE_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("trade_time", T.LongType()),
        T.StructField("price", T.DecimalType(18, 4)),
        T.StructField("trade_size", T.LongType()),
        T.StructField("sequence", T.LongType()),
        T.StructField("exch_id", T.IntegerType()),
        T.StructField("conditions", T.ArrayType(T.IntegerType())),
        T.StructField("received_at", T.TimestampType()),
    ]
)
