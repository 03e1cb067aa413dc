"""Indicators on hand-written rows, and volatilities put back into the price formula. All market data is made up."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import numpy as np
import pytest

from tickline.functions import schemas as S
from tickline.operators import indicators as IN
from tickline.plans import indicators as IP


def worth(kind, spot, strike, vol, years):
    cdf = lambda x: math.erfc(-x / math.sqrt(2)) / 2
    d1 = math.log(spot / strike) / (vol * math.sqrt(years)) + vol * math.sqrt(years) / 2
    d2 = d1 - vol * math.sqrt(years)
    return spot * cdf(d1) - strike * cdf(d2) if kind == "C" else strike * cdf(-d2) - spot * cdf(-d1)


def test_volatilities_give_the_price_back(spark):
    at = int(dt.datetime(2024, 3, 5, 20, tzinfo=dt.timezone.utc).timestamp() * 1000)
    year = dt.datetime(2025, 3, 5)
    cases = [(k, spot, vol) for k in "CP" for spot in (60.0, 100.0, 170.0) for vol in (0.05, 0.4, 3.0, 9.0)]
    rows = []
    for i, (kind, spot, vol) in enumerate(cases):
        rows.append((f"AA{year:%y%m%d}{kind}00100000", at, i, worth(kind, spot, 100.0, vol, 1.0), 1, Decimal(spot), Decimal(100)))
    # No price, no underlying, a price below exercise and one above the bound.
    odd = [(None, 100), (5.0, None), (39.0, 140), (100.0, 100)]
    rows += [(f"AA{year:%y%m%d}C00100000", at, 100 + i, p, 1, None if s is None else Decimal(s), Decimal(100)) for i, (p, s) in enumerate(odd)]
    trades = spark.createDataFrame(rows, "symbol string, trade_time long, sequence long, price double, trade_size long, underlying_price decimal(18,4), strike decimal(11,3)")
    got = {r.sequence: r for r in IN.implied_volatility(trades).collect()}
    for i, (kind, spot, vol) in enumerate(cases):
        price = rows[i][3]
        value = price - max(0.0, spot - 100 if kind == "C" else 100 - spot)
        if 1e-9 < value < min(spot, 100) - 1e-9:
            assert worth(kind, spot, 100.0, got[i].implied_vol, 1.0) == pytest.approx(price, rel=1e-12)
            assert value < 1e-6 or got[i].implied_vol == pytest.approx(vol, rel=1e-6)
        else:
            assert got[i].implied_vol is None
    assert all(got[100 + i].implied_vol is None for i in range(4)) and got[0].years == 1.0


def test_query_volatilities_fit_the_landed_trades(spark, small_dir):
    rows = IP.implied_volatility(spark, small_dir).where("implied_vol is not null").limit(500).collect()
    assert rows
    for r in rows:
        kind, strike = r.symbol[-9], int(r.symbol[-8:]) / 1000
        assert worth(kind, float(r.underlying_price), strike, r.implied_vol, r.years) == pytest.approx(r.price, rel=1e-7, abs=1e-9)


def test_smoothing_starts_with_a_mean():
    values = np.array([1.0, 3.0, 5.0, 7.0])
    assert IN.smoothed(values, 2).tolist()[1:] == [2.0, 3.5, 5.25] and np.isnan(IN.smoothed(values, 5)).all()


def test_relative_strength_and_averages(spark):
    day = lambda i: dt.date(2023, 1, 1) + dt.timedelta(days=20 * i)
    rows = [("AA", dt.datetime.combine(day(i), dt.time(15)), day(i), 10.0 + i, 9.0 + i, 10.0 + (i if i < 20 else 0)) for i in range(21)]
    rows += [("BB", dt.datetime.combine(day(i), dt.time(15)), day(i), 1.0, 1.0, 1.0) for i in range(16)]
    minutes = spark.createDataFrame(rows, "symbol string, minute_start timestamp, session_date date, high double, low double, close double")
    got = {(r.symbol, r.session_date): r for r in IN.daily_indicators(minutes).collect()}
    a = [got["AA", day(i)] for i in range(21)]
    assert [r.rsi_14 for r in a[:14]] == [None] * 14 and a[14].rsi_14 == 100.0
    assert a[20].rsi_14 == pytest.approx(100 * (13 / 14) / (13 / 14 + 19 / 14))
    assert a[18].sma_20 is None and a[19].sma_20 == pytest.approx(19.5) and a[20].sma_50 is None
    assert (a[20].high_52w, a[20].low_52w, a[0].high_52w) == (30.0, 11.0, 10.0)
    assert got["BB", day(15)].rsi_14 is None


def test_a_bad_print_stands_out(spark):
    at = int(dt.datetime(2024, 3, 5, 15, tzinfo=dt.timezone.utc).timestamp() * 1000)
    prices = ["100"] * 5 + ["103", "103.01", "50"] + ["100"] * 5
    rows = [("AA", at + i, Decimal(p), 1, i, 1, [], dt.datetime(2024, 3, 5)) for i, p in enumerate(prices)] + [("BB", at, Decimal(1), 1, 99, 1, [], dt.datetime(2024, 3, 5))]
    got = IN.outlier_trades(spark.createDataFrame(rows + rows[:3], S.TRADE_SCHEMA)).collect()
    # Exactly 3 % away isn't too far.
    assert sorted((r.sequence, r.reference_price, round(r.deviation, 6)) for r in got) == [(6, 100.0, 0.0301), (7, 100.0, -0.5)]
