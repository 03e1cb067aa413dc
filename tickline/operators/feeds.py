"""Live feed normalization: websocket frames to typed table rows.

A frame is one JSON array of events. Decoding keeps every element with its
position and raw text; normalizing maps the documented wire keys of one feed
onto its table columns. Everything here is a stateless projection, so the same
functions serve batch replays and streaming ingest, and the plan has no
shuffle.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickline.functions import columns as C
from tickline.functions import schemas as S


# Spark's reader takes single quotes and NaN for JSON unless told otherwise.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def frame_elements(frames: DataFrame, *keep: str) -> DataFrame:
    """``keep`` and ``elements``: the JSON text of each element if the whole payload is one valid array, else NULL.

    Spark's reader stops at the end of a value and gives text elements without
    their quotes. A payload is therefore parsed inside an array that ends in a
    marker: anything beside the value gives more elements or none. The text
    it gives for the value differs from the joined elements only if some are texts; these then
    get their quotes back, so that an object inside a text isn't taken for an event.
    """
    whole = F.from_json(F.concat(F.lit("["), "payload", F.lit(',"end"]')), "array<string>", STRICT_JSON)
    parsed = frames.select(*keep, whole.alias("_whole"), F.from_json("payload", "array<string>", STRICT_JSON).alias("_parts"), F.ltrim("payload", F.lit(" \t\r\n")).alias("_text"))
    text = F.col("_whole")[0]
    valid = (F.size("_whole") == 2) & F.startswith("_text", F.lit("[")) & F.col("_parts").isNotNull()
    parts = F.transform("_parts", lambda e: F.coalesce(e, F.lit("null")))
    quoted = F.expr("""
        aggregate(_parts, named_struct('left', substr(_whole[0], 2), 'done', cast(array() as array<string>)), (a, e) ->
            named_struct(
                'left', substr(a.left, 2 + length(if(startswith(a.left, '"'), substr(to_json(array(e)), 3), coalesce(e, 'null')))),
                'done', a.done || array(if(startswith(a.left, '"'), substr(to_json(array(e)), 2, length(to_json(array(e))) - 2), coalesce(e, 'null')))
            ), a -> a.done)
    """)
    plain = F.concat(F.lit("["), F.array_join(parts, ","), F.lit("]")) == text
    return parsed.select(*keep, F.when(F.coalesce(valid, F.lit(False)), F.when(plain, parts).otherwise(quoted)).alias("elements"))


_SPACE = re.compile(r"[ \t\n\r]*")


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


_JSON = json.JSONDecoder(parse_constant=_refuse, parse_int=str, parse_float=str)


def cut_array(text: str | None) -> list[str] | None:
    """The elements of a JSON array as they are written; None if the whole text isn't one valid array."""
    at = _SPACE.match(text or "").end()
    if text is None or text[at : at + 1] != "[":
        return None
    parts, at = [], _SPACE.match(text, at + 1).end()
    closed = text[at : at + 1] == "]"
    while not closed:
        try:
            _, end = _JSON.raw_decode(text, at)
        except (ValueError, RecursionError):
            return None
        parts.append(text[at:end])
        at = _SPACE.match(text, end).end()
        closed = text[at : at + 1] == "]"
        if not closed:
            if text[at : at + 1] != ",":
                return None
            at = _SPACE.match(text, at + 1).end()
    return parts if _SPACE.match(text, at + 1).end() == len(text) else None


def raw_events(frames: DataFrame, feed: str) -> DataFrame:
    """Every element of every valid frame exactly as it was sent: ``feed``, ``frame_id``, ``pos`` and ``raw_text``.

    Spark's own functions write JSON anew, so payloads are cut in Python, a batch at a time.
    """

    @F.pandas_udf("array<string>")
    def cut(payloads: pd.Series) -> pd.Series:
        return payloads.map(cut_array)

    return frames.select("frame_id", F.posexplode(cut("payload")).alias("pos", "raw_text")).select(F.lit(feed).alias("feed"), "frame_id", F.col("pos").cast("int").alias("pos"), "raw_text")


def decode_frames(frames: DataFrame, feed: str) -> DataFrame:
    """One row per element of each frame whose payload is a JSON array.

    Columns: feed, frame_id, received_at, pos (0-based), element (raw JSON
    text of the element), keys (its top-level keys, NULL when the element is
    not an object) and wire (the element parsed with the feed's wire schema,
    plus ``ev``). Frames that are not arrays give no rows; see ``bad_frames``.
    """
    wire = T.StructType([T.StructField("ev", T.StringType())] + list(S.FEEDS[feed]["wire"].fields))
    return (
        frame_elements(frames, "frame_id", "received_at")
        .select(F.lit(feed).alias("feed"), "frame_id", "received_at", F.posexplode("elements").alias("pos", "element"))
        .select(
            "feed",
            "frame_id",
            "received_at",
            F.col("pos").cast("int").alias("pos"),
            "element",
            F.json_object_keys("element").alias("keys"),
            F.from_json("element", wire).alias("wire"),
        )
    )


def bad_frames(frames: DataFrame, feed: str) -> DataFrame:
    """Frames whose payload is not one JSON array (truncated, followed by other text, a bare object, NULL)."""
    return frame_elements(frames, "frame_id", "received_at").where("elements is null").select(
        F.lit(feed).alias("feed"), "frame_id", "received_at"
    )


def feed_events(frames: DataFrame, feed: str) -> DataFrame:
    """Every element of every parseable frame, status events included."""
    ev = decode_frames(frames, feed)
    is_object = F.col("keys").isNotNull()
    return ev.select(
        "feed",
        "frame_id",
        "received_at",
        "pos",
        F.when(is_object, F.get_json_object("element", "$.ev")).alias("ev"),
        F.when(is_object, F.array_sort("keys")).alias("event_keys"),
        F.col("element").alias("event"),
    )


def _is_status(ev_col: Column) -> Column:
    return F.coalesce(ev_col == F.lit("status"), F.lit(False))


def classify(decoded: DataFrame, feed: str) -> DataFrame:
    """Adds ``status`` (a control event), ``reason`` and ``detail`` to decoded events.

    ``reason`` is NULL for an event that is stored. Otherwise it is the first
    that applies: 'bad_event' (not an object), 'missing_key' (detail: the
    missing required keys, sorted, comma-joined), 'null_key' (detail: the
    first of the identifying keys that is null) or, for options, 'bad_symbol'
    (detail: the symbol text).
    """
    spec = S.FEEDS[feed]
    required = F.array(*[F.lit(k) for k in spec["required"]])
    missing = F.array_sort(F.array_except(required, F.col("keys")))
    null_key = F.coalesce(
        *[F.when(F.col(f"wire.{k}").isNull(), F.lit(k)) for k in spec["not_null"]]
    )
    reason = (
        F.when(F.col("keys").isNull(), F.lit("bad_event"))
        .when(F.size(missing) > 0, F.lit("missing_key"))
        .when(null_key.isNotNull(), F.lit("null_key"))
    )
    detail = (
        F.when(F.col("keys").isNull(), F.lit(None).cast("string"))
        .when(F.size(missing) > 0, F.array_join(missing, ","))
        .when(null_key.isNotNull(), null_key)
    )
    if feed == "options":
        valid_symbol = C.option_symbol_parts("wire.sym")["valid"]
        reason = reason.when(~valid_symbol, F.lit("bad_symbol"))
        detail = detail.when(~valid_symbol, F.col("wire.sym"))
    return decoded.withColumn("status", _is_status(F.col("wire.ev"))).withColumn(
        "reason", F.when(~F.col("status"), reason)
    ).withColumn("detail", F.when(~F.col("status"), detail))


def _save_date(save_date) -> Column:
    if isinstance(save_date, Column):
        return save_date.cast("timestamp")
    if save_date is None:
        return F.date_trunc("second", F.current_timestamp())
    if isinstance(save_date, (dt.datetime, dt.date)):
        return F.lit(save_date).cast("timestamp")
    return F.to_timestamp(F.lit(str(save_date)))


def table_rows(classified: DataFrame, feed: str, save_date=None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Stored events of one feed in their table's columns and order.

    ``save_date`` is the ingest time stamped on every row of the batch; it
    defaults to the current time truncated to the second. ``keep`` carries
    extra decoded columns (such as ``received_at``) after the table columns.
    """
    def w(key: str) -> Column:
        return F.col(f"wire.{key}")

    saved = _save_date(save_date).alias("save_date")
    stored = classified.where(~F.col("status") & F.col("reason").isNull())
    if feed == "stocks":
        cols = [
            w("sym").alias("symbol"),
            C.truncate_to_long(w("v")).alias("tick_volume"),
            C.truncate_to_long(w("av")).alias("total_volume"),
            w("op").alias("opening_price"),
            w("vw").alias("tick_vwap"),
            w("o").alias("tick_open"),
            w("c").alias("tick_close"),
            w("h").alias("tick_high"),
            w("l").alias("tick_low"),
            w("a").alias("vwap"),
            C.truncate_to_long(w("z")).alias("avg_trade_size"),
            w("s").alias("time_beg"),
            w("e").alias("time_end"),
            C.epoch_ms_to_ts(w("e")).alias("tdate"),
            saved,
        ]
    elif feed == "crypto":
        cols = [
            w("pair").alias("pair"),
            w("v").alias("tick_volume"),
            w("vw").alias("tick_vwap"),
            w("z").alias("avg_trade_size"),
            w("o").alias("tick_open"),
            w("c").alias("tick_close"),
            w("h").alias("tick_high"),
            w("l").alias("tick_low"),
            w("s").alias("time_beg"),
            w("e").alias("time_end"),
            C.epoch_ms_to_ts(w("e")).alias("tdate"),
            saved,
        ]
    else:
        parts = C.option_symbol_parts(w("sym"))
        expiration = C.option_expiration(parts["expiration_date"])
        cols = [
            parts["underlying_symbol"].alias("underlying_symbol"),
            parts["symbol"].alias("symbol"),
            parts["strike"].alias("strike"),
            parts["option_type"].alias("option_type"),
            expiration.alias("expiration"),
            F.unix_millis(expiration).alias("expiration_timestamp"),
            w("p").alias("price"),
            w("s").alias("trade_size"),
            w("t").alias("trade_time"),
            w("x").cast("int").alias("exch_id"),
            C.flatten_conditions(w("c")).alias("trade_conditions"),
            C.epoch_ms_to_ts(w("t")).alias("tdate"),
            saved,
            w("q").alias("sequence"),
        ]
    return stored.select(*cols, *keep)


def rejects(classified: DataFrame) -> DataFrame:
    """Non-status events that are not stored, with the reason."""
    return classified.where(~F.col("status") & F.col("reason").isNotNull()).select(
        "feed", "frame_id", "pos", "reason", "detail"
    )


def frame_rejects(frames: DataFrame, feed: str) -> DataFrame:
    """Bad frames in the reject layout: reason 'bad_frame', pos and detail NULL."""
    return bad_frames(frames, feed).select(
        "feed",
        "frame_id",
        F.lit(None).cast("int").alias("pos"),
        F.lit("bad_frame").alias("reason"),
        F.lit(None).cast("string").alias("detail"),
    )


def normalize_feed(frames: DataFrame, feed: str, save_date=None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Frames of one feed to the rows its table stores."""
    return table_rows(classify(decode_frames(frames, feed), feed), feed, save_date, keep)


def feed_rejects(frames: DataFrame, feed: str) -> DataFrame:
    """Every bad frame and every refused event of one feed."""
    return frame_rejects(frames, feed).unionByName(rejects(classify(decode_frames(frames, feed), feed)))


def unknown_keys(decoded: DataFrame, feed: str) -> DataFrame:
    """One row per non-status object event and key beyond the documented ones."""
    known = F.array(*[F.lit(k) for k in S.FEEDS[feed]["known"]])
    return decoded.where(F.col("keys").isNotNull() & ~_is_status(F.col("wire.ev"))).select(
        "feed", "frame_id", "received_at", F.explode(F.array_except("keys", known)).alias("unknown_key")
    )


def schema_drift(decoded: DataFrame, feed: str) -> DataFrame:
    """Per feed and unknown key: events carrying it and the first receipt time."""
    return (
        unknown_keys(decoded, feed)
        .groupBy("feed", "unknown_key")
        .agg(F.count(F.lit(1)).alias("events"), F.min("received_at").alias("first_seen"))
    )


def feed_outages(frames: dict[str, DataFrame], max_gap: float = 60.0) -> DataFrame:
    """Stretches of more than ``max_gap`` seconds in which a feed received no frame, within a UTC date.

    ``frames`` maps each feed to its frames. No such stretch fits into a span of
    ``max_gap`` seconds, so the first and last receipt of each span are enough to find them
    all, and to tell whether another feed had a frame within one. A date's
    window therefore holds two times per span and feed, however many frames came.
    """
    span = F.lit(round(max_gap * 1_000_000))
    seen = None
    for feed, df in frames.items():
        t = df.where(F.col("received_at").isNotNull()).select(F.lit(feed).alias("feed"), F.unix_micros("received_at").alias("t"))
        seen = t if seen is None else seen.unionByName(t)
    day = F.floor(F.col("t") / F.lit(86_400_000_000)).alias("day")
    spans = seen.groupBy("feed", day, F.floor(F.col("t") / span).alias("span")).agg(F.min("t").alias("first"), F.max("t").alias("last"))
    edges = spans.select("feed", "day", F.explode(F.array_distinct(F.array("first", "last"))).alias("t"))
    later = Window.partitionBy("day").orderBy(-F.col("t")).rangeBetween(Window.unboundedPreceding, -1)
    following = edges.select("feed", "t", *[F.min(F.when(F.col("feed") == f, F.col("t"))).over(later).alias(f"next_{f}") for f in frames])
    until = F.coalesce(*[F.when(F.col("feed") == f, F.col(f"next_{f}")) for f in frames])
    silent = sum(
        (((F.col("feed") != f) & (F.col(f"next_{f}").isNull() | (F.col(f"next_{f}") >= F.col("until")))).cast("int") for f in frames),
        F.lit(0),
    )
    return following.withColumn("until", until).where(F.col("until") - F.col("t") > span).select(
        "feed",
        F.timestamp_micros("t").alias("silent_from"),
        F.timestamp_micros("until").alias("silent_until"),
        ((F.col("until") - F.col("t")) / F.lit(1_000_000)).alias("silent_s"),
        silent.alias("other_feeds_silent"),
    )
