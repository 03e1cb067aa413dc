"""The load log a range backfill writes: one row per ticker and slice, with measured times."""

from __future__ import annotations

from pyspark.sql import functions as F

from tickline.operators import history as H
from tickline.plans import history as HP
from tickline.plans import params as P
from tickline.plans.securities import universe


def test_range_backfill_logs_every_ticker_and_slice(spark, small_dir, tmp_path):
    out = str(tmp_path / "job")
    HP.backfill_range_job(spark, small_dir, out, P.BACKFILL_START, P.BACKFILL_END, 3, P.AS_OF, P.SAVE_DATE)
    log = spark.read.parquet(f"{out}/load_log")
    rows = log.collect()
    tickers = {r.ticker for r in universe(spark, small_dir).collect()}
    slices = {(lo, hi) for _, lo, hi in H.plan_slices(P.BACKFILL_START, P.BACKFILL_END, 3)}
    assert sorted((r.ticker, r.start_date, r.end_date) for r in rows) == sorted(
        (t, lo, hi) for t in tickers for lo, hi in slices
    )
    assert len({r.run for r in rows}) == 1 and {r.target for r in rows} == {P.HISTORY_TARGET}
    assert len({r.seq for r in rows}) == len(rows)
    assert all(r.fetch_s is not None and r.fetch_s >= 0 for r in rows)
    assert all((r.write_s is None) == (r.error is not None) for r in rows)
    assert log.where(F.col("error").isNotNull()).count() < len(rows)


def test_an_empty_slice_appends_nothing(spark, small_dir, tmp_path):
    table, numbers = HP.backfill_range_job(spark, small_dir, str(tmp_path / "job"), "1999-01-01", "1999-02-01", 1, P.AS_OF, P.SAVE_DATE)
    assert [table.rows_of(n).count() for n in numbers] == [0]
