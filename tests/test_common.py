"""Size-checked key filters, broadcast choice and distributed sequence numbers."""

from __future__ import annotations

import datetime as dt

from tickline.functions import schemas as S
from tickline.operators.common import (
    broadcast_if_small,
    drop_keys,
    keep_keys,
    row_width,
    running_sums,
    sequence_numbers,
)


def _frames(spark):
    rows = spark.createDataFrame([("AA", 1), ("BB", 2), ("CC", 3), (None, 4), ("AA", 5)], "sym string, v int")
    keys = spark.createDataFrame([("AA",), ("CC",), (None,), ("ZZ",)], "k string")
    return rows, keys


def test_keep_and_drop_keys_agree_on_both_paths(spark):
    rows, keys = _frames(spark)
    for limit in (10_000, 1):
        kept = sorted(r.v for r in keep_keys(rows, "sym", keys, "k", limit=limit).collect())
        dropped = sorted(r.v for r in drop_keys(rows, "sym", keys, "k", limit=limit).collect())
        assert kept == [1, 3, 5]
        assert dropped == [2, 4]


def test_drop_keys_with_no_keys_keeps_everything(spark):
    rows, keys = _frames(spark)
    assert drop_keys(rows, "sym", keys.where("k = 'none'"), "k").count() == 5


def test_broadcast_if_small_keeps_rows(spark):
    rows, _ = _frames(spark)
    assert broadcast_if_small(rows, max_bytes=40).count() == 5
    assert broadcast_if_small(rows).count() == 5


def test_sequence_numbers_are_consecutive(spark):
    df = spark.range(0, 1000).selectExpr("id", "(id * 7919) % 1000 as k")
    got = sequence_numbers(df, ["k"], partitions=4).orderBy("seq").collect()
    assert [r.seq for r in got] == list(range(1, 1001))
    assert [r.k for r in got] == list(range(1000))


def test_row_width_uses_default_sizes(spark):
    rows, _ = _frames(spark)
    assert row_width(rows.schema) == 24


def test_running_sums_match_brute_force(spark):
    import random

    rnd = random.Random(7)
    rows = []
    for g in ("a", "b", "c"):
        for o in rnd.sample(range(1, 60), 25):
            rows.append((g, o, None if rnd.random() < 0.2 else float(rnd.randint(0, 9))))
    rows += [rows[0], rows[5], ("d", 10**12, 1.5)]  # copies and a far order value
    df = spark.createDataFrame(rows, "g string, o long, v double")
    got = {(r.g, r.o): (r.v_sum, r.v_count) for r in running_sums(df, "g", "o", ["v"], block=7).collect()}
    want = {}
    for g, o, _ in rows:
        upto = [v for gg, oo, v in rows if gg == g and oo <= o and v is not None]
        want[(g, o)] = (sum(upto) if upto else None, len(upto))
    assert got == want


def test_tasks_of_intraday_bars_grow_with_the_trades(spark, monkeypatch):
    from tickline.operators import bars

    monkeypatch.setattr(bars, "TASK_TRADES", 10)
    trades = spark.range(1000).selectExpr("id as sequence", "'A' as symbol", "id * 500 as trade_time", "cast(1 as decimal(18,4)) as price", "id as trade_size")
    built = bars.build_bars(trades.unionAll(trades), bars.SECOND_MS)
    assert built.rdd.getNumPartitions() == 200
    assert built.where("trades = 2").count() == 500
