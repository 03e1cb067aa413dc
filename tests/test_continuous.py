"""Current quotes, repaired outages and the continuous minute series on hand-written rows. All market data is made up."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tickline.functions import schemas as S
from tickline.operators import continuous as CO
from tickline.operators import splits as SP
from tickline.streaming import quotes as SQ


def ms(day, hour, minute=0, second=0):
    return int(dt.datetime(2024, 3, day, hour, minute, second, tzinfo=dt.timezone.utc).timestamp() * 1000)


def frame(frame_id, *events, received=None):
    received = received or dt.datetime(2024, 3, 5, 15, 0, frame_id)
    keys = {"ev": "A", "v": 10, "av": 1, "vw": 1, "o": 1, "a": 1, "z": 1, "s": 0}
    return (frame_id, received, json.dumps([{**keys, **e} for e in events]))


def bar(sym, end, close, high=None, low=None):
    return {"sym": sym, "e": end, "c": close, "h": high or close, "l": low or close}


FRAMES = [
    frame(1, bar("AA", ms(4, 20), 90, high=99)),
    frame(2, bar("AA", ms(5, 15), 10), bar("BB", ms(5, 15), 5)),
    frame(3, bar("AA", ms(5, 15, 1), 12), bar("AA", ms(5, 15, 1), 13), bar("BB", ms(5, 16), None, 7, 4)),
    frame(2, bar("AA", ms(5, 15), 10), bar("BB", ms(5, 15), 5)),
    frame(4, bar("AA", ms(5, 14), 11, high=20, low=3)),
]
QUOTES = {
    "AA": (13.0, dt.datetime(2024, 3, 5, 15, 1), dt.date(2024, 3, 5), 20.0, 3.0, 40, 4),
    "BB": (5.0, dt.datetime(2024, 3, 5, 15), dt.date(2024, 3, 5), 5.0, 5.0, 10, 1),
}


@pytest.mark.parametrize("order", [(0, 1, 2, 3, 4), (4, 2, 3, 0, 1)])
def test_quotes_dont_depend_on_the_order_or_on_restarts(spark, tmp_path, order):
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    for i in order:
        spark.createDataFrame([FRAMES[i]], S.FRAME_SCHEMA).write.mode("append").parquet(f"{data}/stock_frames.parquet")
        # A new run for every file, as after a restart.
        SQ.start_quotes(spark, data, out).awaitTermination()
    assert {r[0]: tuple(r[1:]) for r in SQ.read_quotes(spark, out).collect()} == QUOTES


def trade(sequence, symbol, at, price, size):
    return (symbol, at, Decimal(price), size, sequence, 1, [], dt.datetime(2024, 3, 5))


def test_history_goes_before_trades_and_splits_are_undone(spark):
    def stored(at, close, save_day, volume=5):
        return ("AA", volume, None, None, None, close, close, close, close, None, None, None, at, None, dt.datetime(2024, 3, save_day))

    history = spark.createDataFrame([stored(ms(5, 15), 8.0, 6), stored(ms(5, 15, 0, 30), 9.0, 7), stored(ms(1, 15), 7.0, 6)], S.HISTORY_SCHEMA)
    rows = [trade(1, "AA", ms(5, 15, 0, 5), "20", 3), trade(2, "AA", ms(5, 15, 1, 5), "20", 3), trade(2, "AA", ms(5, 15, 1, 5), "20", 3), trade(3, "AA", ms(6, 15), "10", 3)]
    trades = spark.createDataFrame(rows, S.TRADE_SCHEMA)
    splits = spark.createDataFrame([("AA", "2024-03-06", 1.0, 2.0)], "ticker string, execution_date string, split_from double, split_to double")
    got = CO.continuous_bars(history, trades, SP.split_factors(splits, "2024-03-15")).orderBy("minute_start").collect()
    assert [(r.minute_start.day, r.minute_start.minute, r.close, r.volume, r.source) for r in got] == [
        (1, 0, 7.0, 5, "history"), (5, 0, 9.0, 5, "history"), (5, 1, 10.0, 6, "live"), (6, 0, 10.0, 3, "live")
    ]


def test_only_missing_bars_of_an_outage_are_built(spark):
    rows = [trade(i, "AA", ms(5, 15, 0, i), str(10 + i), 2) for i in range(6)]
    stored = spark.createDataFrame([("AA", ms(5, 15, 0, 4))], "symbol string, time_end long")
    at = lambda second: dt.datetime(2024, 3, 5, 15, 0, second)
    outages = spark.createDataFrame([(at(2), at(5))], "silent_from timestamp, silent_until timestamp")
    got = CO.missing_live_bars(stored, outages, spark.createDataFrame(rows, S.TRADE_SCHEMA), F.lit("2024-03-16")).orderBy("time_end").collect()
    # Bars that end at seconds 3 and 5; the one that ends at 4 is stored.
    assert [(r.time_end, r.tick_close, r.total_volume, r.opening_price, r.vwap) for r in got] == [(ms(5, 15, 0, 3), 12.0, 6, 10.0, 11.0), (ms(5, 15, 0, 5), 14.0, 10, 10.0, 12.0)]
