"""Golden rows: small made-up inputs with known results, odd rows included.

All frames, pages, listings and responses below are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tickline.functions import columns as C
from tickline.functions import schemas as S
from tickline.sinks.replaced_table import read_replaced, replace_table
from tickline.operators import feeds as FD
from tickline.operators import history as H
from tickline.operators import securities as SEC
from tickline.operators import splits as SP

SAVE = "2024-03-16 00:00:00"

STOCK_FRAMES = [
    '[{"ev":"status","message":"connected"}]',
    '[{"ev":"A","sym":"TA","v":200,"av":1200,"op":10.0,"vw":10.2,"o":10.1,"c":10.3,"h":10.4,"l":10.0,"a":10.1,"z":50,"s":1652448600000,"e":1652448601000}]',
    '[{"ev":"status"},{"ev":"A","sym":"TB","v":5.5,"av":5,"vw":2.0,"o":2.0,"c":2.0,"h":2.0,"l":2.0,"a":2.0,"z":5,"s":1652448600000,"e":1652448601000,"otc":true}]',
    '[{"ev":"A","sym":"TC","v":1,"e":1652448601000}]',
    "[]",
    '[{"ev":',
    '[{"ev":"A","sym":null,"v":1,"av":1,"vw":1,"o":1,"c":1,"h":1,"l":1,"a":1,"z":1,"s":1,"e":2}, 7]',
]

OPTION_FRAMES = [
    '[{"ev":"T","sym":"O:TA220617C00150000","x":65,"p":1.25,"s":3,"c":[209,227],"t":1652448600123,"q":1},'
    '{"ev":"T","sym":"O:TB1221216P00002500","x":66,"p":0.05,"s":1,"c":[],"t":1652448600999}]',
    '[{"ev":"T","sym":"O:TA221340C00150000","x":1,"p":1,"s":1,"c":[],"t":1},'
    '{"ev":"T","sym":"junk","x":1,"p":1,"s":1,"c":[],"t":1},'
    '{"ev":"T","sym":"ta220617C00150000","x":1,"p":1,"s":1,"c":[],"t":1},'
    '{"ev":"T","sym":"TA240231P00001000","x":1,"p":1,"s":1,"c":[],"t":1}]',
]


def frames_df(spark, payloads):
    rows = [(i, dt.datetime(2024, 3, 4, 14, 0, 0), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, S.FRAME_SCHEMA)


def test_stock_frames(spark):
    fr = frames_df(spark, STOCK_FRAMES)
    rows = {r.symbol: r for r in FD.normalize_feed(fr, "stocks", SAVE).collect()}
    assert set(rows) == {"TA", "TB"}
    assert rows["TA"].tdate == dt.datetime(2022, 5, 13, 13, 30, 1)
    assert rows["TB"].opening_price is None and rows["TB"].tick_volume == 5
    rejects = sorted((r.reason, r.detail) for r in FD.feed_rejects(fr, "stocks").collect())
    assert rejects == [
        ("bad_event", None),
        ("bad_frame", None),
        ("missing_key", "a,av,c,h,l,o,s,vw,z"),
        ("null_key", "sym"),
    ]
    drift = FD.schema_drift(FD.decode_frames(fr, "stocks"), "stocks").collect()
    assert [(r.unknown_key, r.events) for r in drift] == [("otc", 1)]


def test_stored_plus_rejected_is_all_events(spark):
    fr = frames_df(spark, STOCK_FRAMES)
    events = FD.feed_events(fr, "stocks")
    non_status = events.where(~F.coalesce(F.col("ev") == "status", F.lit(False))).count()
    stored = FD.normalize_feed(fr, "stocks", SAVE).count()
    rejected = FD.feed_rejects(fr, "stocks").where("reason <> 'bad_frame'").count()
    assert stored + rejected == non_status


def test_crypto_volume_kept_fractional(spark):
    fr = frames_df(spark, [
        '[{"ev":"XA","pair":"AAA-USD","v":0.75,"vw":30000.5,"z":0.25,"o":30000.0,"c":30001.0,"h":30002.0,'
        '"l":29999.0,"s":1652448600000,"e":1652448660000}]'
    ])
    (row,) = FD.normalize_feed(fr, "crypto", SAVE).collect()
    assert row.tick_volume == 0.75 and row.tdate == dt.datetime(2022, 5, 13, 13, 31, 0)


def test_option_frames(spark):
    fr = frames_df(spark, OPTION_FRAMES)
    rows = sorted(FD.normalize_feed(fr, "options", SAVE).collect(), key=lambda r: r.symbol)
    assert [(r.underlying_symbol, r.symbol, r.strike, r.option_type, r.expiration_timestamp, r.trade_conditions,
             r.sequence) for r in rows] == [
        ("TA", "TA220617C00150000", Decimal("150.000"), "C", 1655496000000, "209, 227", 1),
        ("TB1", "TB1221216P00002500", Decimal("2.500"), "P", 1671220800000, None, None),
    ]
    assert all(r.tdate == dt.datetime(2022, 5, 13, 13, 30, 0) for r in rows)
    bad = sorted(r.detail for r in FD.feed_rejects(fr, "options").collect())
    assert bad == ["O:TA221340C00150000", "TA240231P00001000", "junk", "ta220617C00150000"]


def test_option_symbol_round_trip(spark):
    fr = frames_df(spark, OPTION_FRAMES)
    rows = FD.normalize_feed(fr, "options", SAVE)
    rebuilt = rows.select(
        "symbol",
        C.option_symbol("underlying_symbol", F.to_date("expiration"), "option_type", "strike").alias("again"),
    ).collect()
    assert rebuilt and all(r.symbol == r.again for r in rebuilt)


PAGES = [
    (1, "TA", dt.date(2022, 1, 1), dt.date(2022, 12, 31), dt.datetime(2024, 3, 2), "OK", None,
     [(10.9, 5.1, 5.0, 5.2, 5.3, 4.9, 1652448600000, 4, None, None),
      (1e3, None, 1.0, 1.0, 1.0, 1.0, 978445800000, None, None, None),
      (None, 1.0, 1.0, 1.0, 1.0, 1.0, 978445900000, None, None, None)]),
    (2, "TB", dt.date(2022, 1, 1), dt.date(2022, 12, 31), dt.datetime(2024, 3, 2), "OK", None, []),
    (3, "TC", dt.date(2022, 1, 1), dt.date(2022, 12, 31), dt.datetime(2024, 3, 2), "OK", None,
     [(1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1652448600000, None, None, None)]),
    (4, "TC", dt.date(2022, 1, 1), dt.date(2022, 12, 31), dt.datetime(2024, 3, 3), "ERROR", "timeout", None),
]


def pages_df(spark):
    return spark.createDataFrame(PAGES, S.BAR_PAGE_SCHEMA)


def test_history_pages(spark):
    rows = H.normalize_history(pages_df(spark), SAVE).collect()
    assert sorted(r.tick_volume for r in rows) == [10, 1000]
    second = [r for r in rows if r.time_end == 978445800000][0]
    assert second.tick_vwap is None and second.tdate == dt.datetime(2001, 1, 2, 14, 30, 0)
    auto = H.normalize_history(pages_df(spark), SAVE, epoch="auto").where("time_end = 978445800000").collect()
    assert auto[0].tdate is None


def test_split_adjustment_example(spark):
    splits = spark.createDataFrame(
        [("TA", "2024-01-10", 1.0, 2.0, dt.datetime(2024, 1, 1)), ("TA", "2024-01-20", 5.0, 1.0, dt.datetime(2024, 1, 1)),
         ("TA", "2024-01-20", 5.0, 1.0, dt.datetime(2024, 1, 1))],
        "ticker string, execution_date string, split_from double, split_to double, fetched_at timestamp",
    )
    t0 = int(dt.datetime(2024, 1, 5, 15, tzinfo=dt.timezone.utc).timestamp() * 1000)
    on_exec = int(dt.datetime(2024, 1, 20, 15, tzinfo=dt.timezone.utc).timestamp() * 1000)
    pages = spark.createDataFrame(
        [(1, "TA", dt.date(2024, 1, 1), dt.date(2024, 1, 31), dt.datetime(2024, 2, 1), "OK", None,
          [(10.0, 100.0, 100.0, 100.0, 100.0, 100.0, t0, None, None, None),
           (10.0, 100.0, 100.0, 100.0, 100.0, 100.0, on_exec, None, None, None)])],
        S.BAR_PAGE_SCHEMA,
    )
    factors = SP.split_factors(splits, "2024-03-01")
    rows = {r.time_end: r for r in H.normalize_history(pages, SAVE, factors=factors).collect()}
    assert rows[t0].tick_close == 250.0 and rows[t0].tick_volume == 4
    assert rows[on_exec].tick_close == 100.0 and rows[on_exec].tick_volume == 10
    intervals = [(r.valid_from, r.valid_to, r.factor) for r in factors.orderBy("interval_no").collect()]
    assert intervals == [(None, dt.date(2024, 1, 10), 2.5), (dt.date(2024, 1, 10), dt.date(2024, 1, 20), 5.0),
                         (dt.date(2024, 1, 20), None, 1.0)]


def test_split_window_and_rejects(spark):
    raw = [("TA", "2024-01-09"), ("TA", "2024-01-10"), ("TB", "2024-01-30"), ("TC", "2024-01-31"),
           ("", "2024-01-15"), ("TD", "2024/01/15"), ("TD", " 2024-01-15"), ("TD", "2024-02-30"), ("TE", None)]
    splits = spark.createDataFrame(
        [(t, d, 1.0, 2.0, dt.datetime(2024, 1, 1)) for t, d in raw] + [("TF", "2024-01-15", 0.0, 2.0, dt.datetime(2024, 1, 1))],
        "ticker string, execution_date string, split_from double, split_to double, fetched_at timestamp",
    )
    window = sorted(r.ticker for r in SP.splits_in_window(splits, "2024-01-10", "2024-01-30").collect())
    assert window == ["TA", "TB"]
    reasons = sorted(r.reason for r in SP.split_rejects(splits).collect())
    assert reasons == ["bad_date"] * 4 + ["bad_ratio", "empty_ticker"]
    assert SP.valid_splits(splits).count() + len(reasons) == splits.count()


def test_slices_cover_range_once():
    slices = H.plan_slices("2003-01-01", "2022-06-16", 2)
    assert slices == [(1, dt.date(2003, 1, 1), dt.date(2012, 9, 23)), (2, dt.date(2012, 9, 24), dt.date(2022, 6, 16))]
    for n in (1, 3, 7, 30):
        s = H.plan_slices("2021-01-01", "2021-03-01", n)
        days = [f + dt.timedelta(days=i) for _, f, t in s for i in range((t - f).days + 1)]
        assert days == [dt.date(2021, 1, 1) + dt.timedelta(days=i) for i in range(60)]


def test_listing_file(spark, tmp_path):
    path = tmp_path / "listing.txt"
    # A made-up listing file: header, share class with a space, the symbol NA, pink sheet,
    # test issue, empty market, blank symbol and the trailer line.
    path.write_text(
        "symbol|issueName|listingExchange|testIssueFlag\nTA|Alpha|N|N\nTB A|Beta|Q|N\nNA|Nano|Q|N\n"
        "TC|Pink|U|N\nTD|Test|N|Y\nTE|NoMkt||N\n|Blank|N|N\n20220513|7\n"
    )
    master = SEC.read_symbol_master_file(spark, str(path))
    assert sorted((r.line_no, r.ticker) for r in SEC.filter_listings(master).collect()) == [(1, "TA"), (2, "TB.A"), (3, "NA"), (6, "TE")]


def test_company_master(spark):
    listings = spark.createDataFrame(
        [(1, "TA", "TA", "Alpha", "N"), (2, "TB A", "TB.A", "Beta", "Q"), (3, "TA", "TA", "Alpha", "N")],
        "line_no long, symbol string, ticker string, issue_name string, listing_mkt string",
    )
    # Made-up detail responses, including a NOT_FOUND body and a truncated one.
    bodies = [
        '{"results":{"ticker":"TA","active":true,"address":{"city":"X","zip":null},"branding":{"logo":"a.svg"}}}',
        '{"results":{"ticker":"TB.A","active":false,"market_cap":1.5e9}}',
        '{"status":"NOT_FOUND"}',
        '{"results":{"ticker":"TZ"',
    ]
    responses = spark.createDataFrame(
        [(i, "X", dt.datetime(2024, 3, 1), b) for i, b in enumerate(bodies)],
        "request_id long, symbol string, requested_at timestamp, body string",
    )
    comp = SEC.build_companies(listings, responses)
    rows = {r.ticker: r for r in comp.collect()}
    assert set(rows) == {"TA", "TB.A"}
    import json

    assert json.loads(rows["TA"].address) == {"city": "X", "zip": None}
    assert rows["TB.A"].address is None and rows["TB.A"].market_cap == 1.5e9
    assert [r.ticker for r in SEC.active_universe(comp).collect()] == ["TA"]


def test_details_keep_every_key_and_only_true_json_values(spark):
    # Made-up detail responses with odd keys and types.
    bodies = [
        '{"results":{"ticker":"TA","active":true,"a.b":1,"none":{},"mixed":1,"n":1,"é \'x\'":"q"}}',
        '{"results":{"ticker":"TB","active":"yes","a.b":2.5,"none":null,"mixed":"text","n":null}}',
        '{"results":{"ticker":123,"active":true}}',
        '{"results":{"ticker":"TC","active":true}} and more',
        '{"results":{"ticker":null}}',
        '[{"results":{"ticker":"TD"}}]',
    ]
    responses = spark.createDataFrame([(b,) for b in bodies], "body string")
    listings = spark.createDataFrame([(t,) for t in ("TA", "TB", "TC", "TD", "123")], "ticker string")
    comp = SEC.build_companies(listings, responses)
    types = {f.name: f.dataType.simpleString() for f in comp.schema}
    assert types == {"ticker": "string", "active": "boolean", "a.b": "double", "none": "string", "mixed": "string", "n": "bigint", "é 'x'": "string"}
    rows = {r["ticker"]: r.asDict() for r in comp.collect()}
    assert set(rows) == {"TA", "TB"} and rows["TA"]["none"] == "{}" and rows["TB"]["none"] is None
    assert (rows["TA"]["a.b"], rows["TA"]["mixed"], rows["TB"]["mixed"], rows["TB"]["active"]) == (1.0, "1", "text", None)
    assert [r.ticker for r in SEC.active_universe(comp).collect()] == ["TA"]
    profile = {r.key_path: (r.responses, r.non_null) for r in SEC.detail_key_profile(responses).collect()}
    assert profile["a.b"] == (2, 2) and profile["none"] == (2, 1) and profile["n"] == (2, 1)


def test_companies_are_replaced_rows_and_columns(spark, tmp_path):
    home = str(tmp_path / "companies")
    replace_table(spark.createDataFrame([("TA", 1)], "ticker string, old int"), home)
    replace_table(spark.createDataFrame([("TB", "x"), ("TC", "y")], "ticker string, new string"), home)
    table = read_replaced(spark, home)
    assert table.columns == ["ticker", "new"] and table.count() == 2
    # Keys that differ only by case are two columns; the session then tells names apart.
    both = SEC.typed_details(SEC.detail_flags(spark.createDataFrame([('{"results":{"ticker":"TA","active":true,"Active":1}}',)], "body string")))
    try:
        assert sorted(replace_table(both, home).columns) == ["Active", "active", "ticker"]
    finally:
        spark.conf.unset("spark.sql.caseSensitive")


def _ny_ms(y, mo, d, h, mi, sec=0):
    """Epoch ms of a New York wall-clock time."""
    import zoneinfo

    return int(dt.datetime(y, mo, d, h, mi, sec, tzinfo=zoneinfo.ZoneInfo("America/New_York")).timestamp() * 1000)


def test_session_gaps_counts_regular_minutes(spark):
    def bar(symbol, ms):
        return (symbol, 1, None, None, None, 1.0, 1.0, 1.0, 1.0, None, None, None, ms, None, None)

    rows = [
        bar("AA", _ny_ms(2024, 3, 8, 9, 29)),  # before the open: not counted
        bar("AA", _ny_ms(2024, 3, 8, 9, 30)),
        bar("AA", _ny_ms(2024, 3, 8, 9, 30, 30)),  # same minute again
        bar("AA", _ny_ms(2024, 3, 8, 9, 31)),
        bar("AA", _ny_ms(2024, 3, 8, 12, 0)),
        bar("AA", _ny_ms(2024, 3, 8, 12, 0)),  # repeated row
        bar("AA", _ny_ms(2024, 3, 8, 16, 0)),  # after the close: not counted
        bar("AA", _ny_ms(2024, 3, 11, 15, 59)),  # first session after the clocks move
        bar("BB", _ny_ms(2024, 3, 8, 17, 0)),  # only after-hours: no row
        bar(None, _ny_ms(2024, 3, 8, 10, 0)),
        bar("CC", None),
    ]
    got = {
        (r.symbol, r.session_date): r
        for r in H.session_gaps(spark.createDataFrame(rows, S.HISTORY_SCHEMA)).collect()
    }
    assert set(got) == {("AA", dt.date(2024, 3, 8)), ("AA", dt.date(2024, 3, 11)), (None, dt.date(2024, 3, 8))}
    a = got[("AA", dt.date(2024, 3, 8))]
    assert (a.minutes_with_bars, a.missing_minutes) == (3, 387)
    # 12:01 through 15:59 has no bar: 239 minutes; 09:32 through 11:59 is 148.
    assert a.longest_gap == 239
    assert a.first_minute == dt.datetime(2024, 3, 8, 14, 30) and a.last_minute == dt.datetime(2024, 3, 8, 17, 0)
    b = got[("AA", dt.date(2024, 3, 11))]
    assert (b.minutes_with_bars, b.missing_minutes, b.longest_gap) == (1, 389, 389)
    assert b.first_minute == dt.datetime(2024, 3, 11, 19, 59)


def test_running_load_time_counts_copies_once_per_seq(spark):
    from tickline.operators import audit as AU

    # Made-up load-log rows; run r1 has a copied row at seq 2.
    rows = [
        ("r1", "t", 1, "AA", 1.0, 1.0, None),
        ("r1", "t", 2, "BB", 2.0, None, None),
        ("r1", "t", 2, "BB", 2.0, None, None),
        ("r1", "t", 3, "CC", 9.0, 1.0, "HTTP 500"),
        ("r1", "t", 4, "DD", 3.0, 2.0, None),
        ("r2", "t", 1, "AA", 4.0, 0.0, None),
    ]
    log = spark.createDataFrame(
        rows, "run string, target string, seq long, ticker string, fetch_s double, write_s double, error string"
    )
    got = sorted((r.run, r.seq, r.secs, r.running_mean_s) for r in AU.running_load_time(log).collect())
    assert got == [
        ("r1", 1, 2.0, 2.0),
        ("r1", 2, 2.0, 2.0),
        ("r1", 2, 2.0, 2.0),
        ("r1", 4, 5.0, 11.0 / 4),
        ("r2", 1, 4.0, 4.0),
    ]


def test_frames_landed_as_text_decode_like_the_frame_table(spark, tmp_path):
    from tickline.sources.tables import read_frames_text

    landing = tmp_path / "frames"
    landing.mkdir()
    (landing / "part-0.txt").write_text("\n".join(STOCK_FRAMES[:4]) + "\n")
    (landing / "part-1.txt").write_text("\n".join(STOCK_FRAMES[4:]) + "\n")
    frames = read_frames_text(spark, str(landing))
    assert frames.count() == len(STOCK_FRAMES)
    assert frames.select("frame_id").distinct().count() == len(STOCK_FRAMES)
    assert frames.where("received_at IS NULL").count() == 0
    rows = {r.symbol for r in FD.normalize_feed(frames, "stocks", SAVE).collect()}
    assert rows == {"TA", "TB"}
