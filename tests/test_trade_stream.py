"""The deduplicated trade stream when files land out of order."""

from __future__ import annotations

import datetime as dt

from tickline.functions import schemas as S
from tickline.streaming import trades as STR


def test_late_files_lose_no_trade_and_add_no_copy(spark, tmp_path):
    day = dt.datetime(2024, 3, 5, 14)
    columns = ["symbol", "trade_time", "price", "trade_size", "sequence", "exch_id", "conditions", "received_at"]

    def land(sequences):
        rows = [{"symbol": "AB", "trade_time": 1, "trade_size": 5, "sequence": i, "received_at": day + dt.timedelta(hours=i)} for i in sequences]
        some = spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], S.TRADE_SCHEMA)
        some.coalesce(1).write.mode("append").parquet(f"{tmp_path}/in/equity_trades.parquet")

    for sequences in ([20, 21, 21], [1, 2, 20], [3, 1]):
        land(sequences)
        STR.start_dedup(spark, f"{tmp_path}/in", f"{tmp_path}/out").awaitTermination()
    got = STR.read_dedup(spark, f"{tmp_path}/out")
    assert sorted(r["sequence"] for r in got.collect()) == [1, 2, 3, 20, 21]
    assert got.columns == columns
