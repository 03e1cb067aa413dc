"""The history table keeps what counts: appended, replaced and restated rows, broken-off loads and nightly runs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickline.functions import schemas as S
from tickline.operators import splits as SP
from tickline.plans import nightly
from tickline.sinks.history_loads import HistoryLoads, OtherWriterError


def row(symbol, day, close, volume=10, save=dt.datetime(2024, 3, 1)):
    """A made-up history row at 15:00 UTC, which is the same date in New York."""
    t = dt.datetime(*day, 15)
    ms = int(t.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    return (symbol, volume, None, None, None, close, close, close, close, None, None, None, ms, t, save)


JAN, FEB = (2024, 1, 2), (2024, 2, 2)


def make(spark, rows):
    return spark.createDataFrame(rows, S.HISTORY_SCHEMA)


def closes(df):
    return sorted((r.symbol, str(r.tdate.date()), r.tick_close, r.tick_volume) for r in df.collect())


def test_loads_are_appended_replaced_and_compacted(spark, tmp_path):
    base = make(spark, [row("AA", JAN, 1.0), row("AA", JAN, 1.0), row("BB", JAN, 2.0)])
    table = HistoryLoads(spark, str(tmp_path / "h"), base, "2024-03-01")
    assert len(closes(table.read())) == 3
    added = table.add(make(spark, [row("AA", FEB, 3.0), row("BB", FEB, 4.0)]))
    assert len(closes(table.read())) == 5 and len(closes(table.rows_of(added))) == 2
    # All of AA goes, earlier loads and the base included, and BB only on the dates named.
    gone = spark.createDataFrame([("AA", None, None), ("BB", dt.date(2024, 2, 1), dt.date(2024, 2, 3))], "symbol string, first date, last date")
    table.add(make(spark, [row("AA", FEB, 9.0)]), replaces=gone)
    want = [("AA", "2024-02-02", 9.0, 10), ("BB", "2024-01-02", 2.0, 10)]
    assert closes(table.read()) == want
    table.compact()
    assert closes(table.read()) == want and table.state()["since_whole"] == 1
    table.add(make(spark, [row("CC", JAN, 5.0)]), whole=True)
    assert closes(table.read()) == [("CC", "2024-01-02", 5.0, 10)]


def test_a_load_without_a_commit_does_not_count(spark, tmp_path, monkeypatch):
    table = HistoryLoads(spark, str(tmp_path / "h"))
    table.add(make(spark, [row("AA", JAN, 1.0)]))
    write = HistoryLoads._write

    def broken(self, name, *rest):
        if name == "commits":
            raise RuntimeError("lost the driver")
        write(self, name, *rest)

    monkeypatch.setattr(HistoryLoads, "_write", broken)
    with pytest.raises(RuntimeError, match="lost the driver"):
        table.add(make(spark, [row("AA", JAN, 2.0)]), replaces=spark.createDataFrame([("AA",)], "symbol string"))
    monkeypatch.undo()
    assert closes(table.read()) == [("AA", "2024-01-02", 1.0, 10)]

    def overtaken(self, name, *rest):
        write(self, name, *rest)
        if name == "bars":
            monkeypatch.undo()
            table.add(make(spark, [row("BB", JAN, 3.0)]))

    monkeypatch.setattr(HistoryLoads, "_write", overtaken)
    with pytest.raises(OtherWriterError):
        table.add(make(spark, [row("CC", JAN, 2.0)]))
    assert [r[0] for r in closes(table.read())] == ["AA", "BB"]


def test_reading_restates_for_splits_after_a_row_was_adjusted(spark, tmp_path):
    table = HistoryLoads(spark, str(tmp_path / "h"), make(spark, [row("AA", JAN, 100.0, 11)]), "2024-03-01")
    splits = [("AA", "2024-02-15", 1.0, 2.0), ("AA", "2024-03-10", 2.0, 3.0)]
    events = spark.createDataFrame(splits, "ticker string, execution_date string, split_from double, split_to double")
    fresh = make(spark, [row("AA", FEB, 100.0, 11)]).withColumn("volume", F.lit(11.5))
    table.add(fresh, factors=SP.split_factors(events, "2024-03-15"))
    stored, delivered = closes(table.read())
    # The base has the first split in its prices already; 11 * 3 / 2 and 11.5 * 2 * 3 / 2 are cut off once.
    assert stored[2:] == (pytest.approx(200 / 3), 16) and delivered[2:] == (pytest.approx(100 / 3), 34)
    table.compact()
    assert closes(table.read()) == [stored, delivered]


def test_one_catch_up_run_equals_nightly_runs(spark, small_dir, tmp_path):
    def rows(table):
        return sorted(map(str, table.read().collect()))

    nights = [dt.date(2024, 3, d) for d in (5, 9, 15)]
    for night in nights:
        table = nightly.run_night(spark, small_dir, str(tmp_path / "nightly"), night)
    after = rows(table)
    assert rows(nightly.run_night(spark, small_dir, str(tmp_path / "nightly"), nights[-1])) == after
    assert rows(nightly.run_night(spark, small_dir, str(tmp_path / "once"), nights[-1])) == after
    log = spark.read.parquet(str(tmp_path / "nightly/load_log"))
    assert log.select("run").distinct().count() == len(nights)


def test_the_latest_page_that_covers_a_date_gives_its_bars(spark):
    def bar(day, close):
        t = int(dt.datetime(2024, 1, day, 15, tzinfo=dt.timezone.utc).timestamp() * 1000)
        return (1.5, None, close, close, close, close, t, None, None, None)

    day = lambda d: dt.date(2024, 1, d)
    at = lambda h: dt.datetime(2024, 3, 5, h)
    rows = [
        (1, "AA", day(2), day(4), at(1), "OK", None, [bar(2, 1.0), bar(3, 1.0), bar(4, 1.0), bar(9, 1.0)]),
        (2, "AA", day(3), day(3), at(2), "OK", None, [bar(3, 2.0), bar(3, 2.0), bar(4, 2.0)]),
        (3, "AA", day(4), day(5), at(2), "OK", None, [bar(5, 3.0)]),
        (4, "AA", day(2), day(5), at(3), "OK", None, []),
        (5, "AA", day(2), day(5), at(4), "ERROR", "made up", None),
    ]
    pages = nightly.with_bars(spark.createDataFrame(rows, S.BAR_PAGE_SCHEMA))
    got = nightly.latest_per_date(pages, dt.datetime(2024, 3, 5)).collect()
    # The third page covers the 4th without a bar, so the first page's bar of that date goes too.
    assert sorted((r.tdate.day, r.tick_close, r.volume) for r in got) == [(2, 1.0, 1.5), (3, 2.0, 1.5), (3, 2.0, 1.5), (5, 3.0, 1.5)]
