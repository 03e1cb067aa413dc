"""Streams: output equals the batch result, and a restart neither loses nor repeats rows."""

from __future__ import annotations

import shutil

import pyarrow.parquet as pq
from tickline.operators import trades as TR
from tickline.streaming import trades as STR


def split_file(src, folder, parts):
    """Copies a landed table into ``folder`` as several files, returning their paths in order."""
    table = pq.read_table(src)
    n = table.num_rows
    paths = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        p = f"{folder}/part-{i}.parquet"
        pq.write_table(chunk, p)
        paths.append(p)
    return paths


def test_dedup_stream_restart(spark, small_dir, tmp_path):
    landing = tmp_path / "landing" / "equity_trades.parquet"
    landing.mkdir(parents=True)
    parts = split_file(f"{small_dir}/equity_trades.parquet", str(tmp_path), 3)
    out = str(tmp_path / "out")
    for p in parts:
        shutil.copy(p, landing / p.rsplit("/", 1)[1])
        STR.start_dedup(spark, str(tmp_path / "landing"), out).awaitTermination()
    got = sorted(tuple(r) for r in STR.read_dedup(spark, out).collect())
    want = sorted(tuple(r) for r in TR.dedup_trades(spark.read.parquet(f"{small_dir}/equity_trades.parquet")).collect())
    assert got == want


def test_minute_bar_stream_equals_batch_for_files_in_any_order(spark, small_dir, tmp_path):
    from tickline.operators import bars as B

    landing = tmp_path / "landing" / "equity_trades.parquet"
    landing.mkdir(parents=True)
    pq.write_table(pq.read_table(f"{small_dir}/equity_trades.parquet").sort_by("received_at"), tmp_path / "ordered.parquet")
    out = str(tmp_path / "out")
    for p in reversed(split_file(str(tmp_path / "ordered.parquet"), str(tmp_path), 3)):
        shutil.copy(p, landing / p.rsplit("/", 1)[1])
        STR.start_minute_bars(spark, str(tmp_path / "landing"), out).awaitTermination()
    got = STR.read_minute_bars(spark, out)
    trades = STR.kept_trades(spark.read.parquet(f"{small_dir}/equity_trades.parquet"), "4 hours")
    want = B.build_bars(trades, B.MINUTE_MS)
    assert got.dtypes == want.dtypes
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())
