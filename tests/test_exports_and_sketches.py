"""Export round trips, approximation bounds and plan shape."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tickline.functions import schemas as S
from tickline.operators import bars as B
from tickline.operators import exports as EX
from tickline.operators import feeds as FD
from tickline.operators import trades as TR
from tickline.plans import history as HP


def _hist_rows(spark):
    # Made-up rows with text that needs escaping and NULLs in every nullable column.
    rows = [
        ("A|B\\C\nD\r", 1, None, None, 1.5, 1e-7, 2.0, 3.0, 0.5, None, None, None, 1, dt.datetime(2024, 1, 1, 0, 0, 1), dt.datetime(2024, 3, 1, 2, 0, 48, 548188)),
        ('Q"uote,', None, 7, 1.25, None, 1.0, 1.0, 1.0, 1.0, 2.0, 3, 4, 5, dt.datetime(2024, 1, 1), dt.datetime(2024, 3, 1, 2, 0, 48, 500000)),
        ("", 0, None, None, None, 0.1, 0.2, 0.3, 0.1, None, None, None, 6, dt.datetime(2024, 1, 1), dt.datetime(2024, 3, 1)),
    ]
    return spark.createDataFrame(rows, S.HISTORY_SCHEMA)


def _parse(value, dtype):
    if value is None:
        return None
    if dtype == "string":
        return value
    if dtype == "bigint":
        return int(value)
    if dtype == "double":
        return float(value)
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in value else "%Y-%m-%d %H:%M:%S"
    return dt.datetime.strptime(value, fmt)


def _unescape_pipe(line):
    fields, cur, i = [], "", 0
    while i < len(line):
        ch = line[i]
        if ch == "\\":
            nxt = line[i + 1]
            cur += {"n": "\n", "r": "\r", "|": "|", "\\": "\\", "N": "\0NULL"}[nxt]
            i += 2
            continue
        if ch == "|":
            fields.append(cur)
            cur = ""
        else:
            cur += ch
        i += 1
    fields.append(cur)
    return [None if f == "\0NULL" else f for f in fields]


def test_pipe_export_round_trip(spark):
    df = _hist_rows(spark)
    types = [f.dataType.simpleString() for f in df.schema.fields]
    lines = [r.line for r in EX.export_lines(df, "pipe").collect()]
    back = sorted(tuple(_parse(v, t) for v, t in zip(_unescape_pipe(line), types)) for line in lines)
    assert back == sorted(tuple(r) for r in df.collect())


def _split_csv(line):
    """Fields of one record as (text, quoted) pairs."""
    out, i = [], 0
    while True:
        if i < len(line) and line[i] == '"':
            j, text = i + 1, ""
            while True:
                if line[j] == '"' and j + 1 < len(line) and line[j + 1] == '"':
                    text += '"'
                    j += 2
                elif line[j] == '"':
                    j += 1
                    break
                else:
                    text += line[j]
                    j += 1
            out.append((text, True))
            i = j
        else:
            j = line.find(",", i)
            j = len(line) if j < 0 else j
            out.append((line[i:j], False))
            i = j
        if i >= len(line):
            return out
        i += 1


def test_csv_export_round_trip(spark):
    df = _hist_rows(spark)
    types = [f.dataType.simpleString() for f in df.schema.fields]
    back = []
    for r in EX.export_lines(df, "csv").collect():
        fields = _split_csv(r.line)
        vals = [None if (text == "" and not quoted) else text for text, quoted in fields]
        back.append(tuple(_parse(v, t) for v, t in zip(vals, types)))
    assert sorted(back, key=str) == sorted((tuple(r) for r in df.collect()), key=str)


def test_distinct_symbols_within_five_percent(spark, mid_dir):
    trades = spark.read.parquet(f"{mid_dir}/equity_trades.parquet")
    est = {r.session_date: r.estimated_symbols for r in TR.distinct_symbols_approx(trades).collect()}
    from tickline.functions import columns as C

    exact = {
        r.d: r.n
        for r in trades.groupBy(C.session_date_ms("trade_time").alias("d")).agg(F.countDistinct("symbol").alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_quantiles_within_rank_error(spark, mid_dir):
    trades = spark.read.parquet(f"{mid_dir}/equity_trades.parquet")
    got = {r.symbol: r for r in TR.trade_size_quantiles(trades).collect()}
    sizes = {}
    for r in TR.dedup_trades(trades).select("symbol", "trade_size").collect():
        sizes.setdefault(r.symbol, []).append(r.trade_size)
    for sym, xs in sizes.items():
        n = len(xs)
        assert got[sym].trades == n
        for q, v in ((0.5, got[sym].p50), (0.9, got[sym].p90), (0.99, got[sym].p99)):
            assert v in xs
            assert sum(x < v for x in xs) <= (q + 0.01) * n
            assert sum(x <= v for x in xs) >= (q - 0.01) * n


def test_normalizers_have_no_python_udf(spark, small_dir):
    for feed, table in (("stocks", "stock_frames"), ("crypto", "crypto_frames"), ("options", "option_frames")):
        plan = FD.normalize_feed(spark.read.parquet(f"{small_dir}/{table}.parquet"), feed, "2024-03-16 00:00:00")
        text = plan._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_exported_records_stay_whole(spark, tmp_path):
    rows = _hist_rows(spark)
    rows.write.parquet(str(tmp_path / "minute_history.parquet"))
    lines = [r.line for r in HP.export_history_csv(spark, str(tmp_path)).collect()]
    assert len(lines) == rows.count() and any("\n" in line for line in lines)


def test_rollup_keeps_a_missing_first_open(spark):
    at = 1709650800000
    bar = lambda second, opened, closed: ("AA", 1, None, None, None, opened, closed, 5.0, 4.0, None, None, at + 1000 * second, at + 1000 * second + 1000, None, None)
    rows = spark.createDataFrame([bar(0, None, 1.0), bar(1, 2.0, 3.0), bar(1, 2.0, 3.0), bar(2, 4.0, None)], S.STOCK_SCHEMA)
    got = B.live_minute_rollup(rows).first()
    assert (got.tick_open, got.tick_close, got.tick_high, got.tick_volume, got.seconds) == (None, None, 5.0, 3, 3)
