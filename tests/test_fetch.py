"""Distributed fetch through a client function: pages land in the bar-page layout."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tickline.operators import history as H
from tickline.plans.first_load import fetch_history
from tickline.plans.history import request_outcomes
from tickline.sources.fetch import fetch_pages

JAN2 = dt.date(2024, 1, 2)
T0 = 1704205800000  # 2024-01-02 14:30 UTC


def test_fetch_pages_lands_answers_and_failures(spark, tmp_path):
    # Defined here so that it is shipped to the Python workers by value.
    def made_up_client(ticker, slice_from, slice_to, attempt):
        """A stand-in vendor client for the test: fixed bars, an empty answer and a failure."""
        if ticker == "CC":
            raise ConnectionError("vendor unavailable")
        if ticker == "BB":
            return []
        return [
            {"v": 100.5, "vw": 10.1, "o": 10, "c": 10.2, "h": 10.3, "l": 9.9, "t": T0, "n": 7},
            {"v": 3, "o": 10.2, "c": 10.4, "h": 10.4, "l": 10.2, "t": T0 + 60_000, "extra": 1},
        ]

    requests = spark.createDataFrame(
        [(t, JAN2, JAN2) for t in ("AA", "BB", "CC", "DD")], "ticker string, slice_from date, slice_to date"
    )
    pages = fetch_pages(requests, made_up_client, str(tmp_path / "pages"), tasks=3)
    got = {r.ticker: r for r in pages.collect()}
    assert set(got) == {"AA", "BB", "CC", "DD"}
    assert len({r.page_id for r in got.values()}) == 4
    assert got["CC"].status == "ERROR" and "vendor unavailable" in got["CC"].error and got["CC"].results is None
    assert got["BB"].status == "OK" and got["BB"].results == []
    aa = got["AA"].results
    assert [b.t for b in aa] == [T0, T0 + 60_000] and aa[1].vw is None and aa[0].n == 7
    rows = H.normalize_history(pages, "2024-03-16 00:00:00")
    assert rows.where(F.col("symbol") == "AA").count() == 2 and rows.count() == 4
    errors = {r.ticker: r.error for r in request_outcomes(pages, pages).collect()}
    assert errors["CC"].startswith("ConnectionError") and errors["AA"] is None


def test_failed_requests_are_asked_again(spark, tmp_path):
    def made_up_client(ticker, slice_from, slice_to, attempt):
        """A stand-in vendor client for the test: each ticker is answered at the attempt it names."""
        if attempt < int(ticker):
            raise TimeoutError(f"attempt {attempt}")
        return [{"v": attempt, "t": T0}]

    requests = spark.createDataFrame([(t, JAN2, JAN2) for t in ("1", "3", "4")], "ticker string, slice_from date, slice_to date")
    first = fetch_pages(requests, made_up_client, str(tmp_path / "a"), tasks=2, attempts=3)
    got = {r.ticker: (r.status, r.attempts, r.error, r.last_error) for r in first.collect()}
    late = "TimeoutError: attempt "
    assert got == {"1": ("OK", 1, None, None), "3": ("OK", 3, None, late + "2"), "4": ("ERROR", 3, late + "3", late + "3")}
    second = fetch_pages(requests, made_up_client, str(tmp_path / "b"), tasks=2)
    assert first.unionByName(second).select("page_id").distinct().count() == 6


def test_history_is_set_up_from_listing_file_to_loaded_bars(spark, tmp_path):
    def made_up_client(ticker, slice_from, slice_to, attempt):
        """A stand-in vendor client for the test: AA fails once, BB always."""
        if ticker == "BB" or attempt == 1:
            raise TimeoutError("busy")
        return [{"v": 11.5, "o": 8, "c": 8, "h": 8, "l": 8, "t": T0}] * 2

    # A made-up listing and made-up details: one active, one failing, one inactive, one not listed.
    listing = tmp_path / "listing.txt"
    listing.write_text("symbol|name|market|test\nAA|A|N|N\nBB|B|N|N\nCC|C|N|N\n20240315|3\n")
    body = '{{"results":{{"ticker":"{}","active":{}}}}}'
    details = spark.createDataFrame([(body.format(t, a),) for t, a in (("AA", "true"), ("BB", "true"), ("CC", '"yes"'), ("DD", "true"))], "body string")
    splits = spark.createDataFrame([("AA", "2024-03-01", 1.0, 2.0)], "ticker string, execution_date string, split_from double, split_to double")
    slices = spark.createDataFrame([(JAN2, JAN2)], "slice_from date, slice_to date")
    home = str(tmp_path / "home")
    for run in (1, 2):
        table, load = fetch_history(spark, str(listing), details, splits, slices, made_up_client, home, attempts=3, as_of="2024-03-15")
        assert [(r.symbol, r.tick_volume, r.tick_close) for r in table.rows_of(load).collect()] == [("AA", 23, 4.0)] * 2
        assert table.read().count() == 2 * run
    log = spark.read.parquet(f"{home}/fetch_log")
    assert sorted((r.ticker, r.attempts, r.last_error) for r in log.collect()) == [("AA", 2, "TimeoutError: busy")] * 2 + [("BB", 3, "TimeoutError: busy")] * 2
    assert log.where("fetch_s is null or (write_s is null) <> (ticker = 'BB')").count() == 0
