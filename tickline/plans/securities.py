"""Registered queries over the listing file and the ticker-detail responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.operators import feeds as FD
from tickline.operators import securities as SEC
from tickline.operators.bars import unique_trades
from tickline.operators.common import drop_keys
from tickline.plans import params as P
from tickline.session import use_utc
from tickline.sinks.replaced_table import replace_table
from tickline.sources.tables import frames, read_table, trades


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return SEC.filter_listings(read_table(spark, data_dir, "symbol_master"))


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "detail_responses")


def ok_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """``ticker`` and ``results`` of every response that gives the company master a row."""
    tickers = listings(spark, data_dir).select("ticker").distinct()
    flagged = SEC.detail_flags(responses(spark, data_dir)).where("ok")
    return flagged.select(F.col("result_ticker").alias("ticker"), "results").join(tickers, "ticker", "left_semi")


def universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active tickers of the company master, without building it: reads one flag of each response."""
    return ok_details(spark, data_dir).where(SEC.is_active()).select("ticker").distinct()


def filter_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing lines of real, tradable securities with their dotted tickers."""
    return listings(spark, data_dir)


def replace_companies(spark: SparkSession, listing_file: str, details: DataFrame, home: str) -> DataFrame:
    """Builds the company master from the exchange's listing file and the detail responses.

    It replaces the companies table in ``home``, rows and columns; returns the table.
    """
    use_utc(spark)
    listed = SEC.filter_listings(SEC.read_symbol_master_file(spark, listing_file))
    return replace_table(SEC.build_companies(listed, details), f"{home}/companies")


def active_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active tickers of the company master."""
    return universe(spark, data_dir)


def missing_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed tickers with no usable detail response, with their request outcomes."""
    return SEC.missing_details(listings(spark, data_dir), responses(spark, data_dir))


def detail_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which results keys the OK detail responses carry, and how often non-null."""
    return SEC.detail_key_profile(responses(spark, data_dir))


def duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers the listing file names on more than one kept line."""
    return SEC.duplicate_listings(listings(spark, data_dir))


def inactive_traded_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols on the tape outside the active universe, with their activity and listing status."""
    use_utc(spark)
    t = unique_trades(trades(spark, data_dir), "symbol", "trade_size")
    per_symbol = t.groupBy("symbol").agg(F.count(F.lit(1)).alias("trades"), F.sum("trade_size").alias("volume"))
    outside = drop_keys(per_symbol, "symbol", universe(spark, data_dir), "ticker")
    listed = listings(spark, data_dir).select(F.col("ticker").alias("symbol")).distinct().withColumn("listed", F.lit(True))
    comp = ok_details(spark, data_dir).groupBy(F.col("ticker").alias("symbol")).agg(
        F.count(F.lit(1)).alias("company_rows")
    )
    return (
        outside.join(listed, "symbol", "left")
        .join(comp, "symbol", "left")
        .select(
            "symbol",
            "trades",
            "volume",
            F.coalesce("listed", F.lit(False)).alias("listed"),
            F.coalesce("company_rows", F.lit(0)).cast("long").alias("company_rows"),
        )
    )


def stale_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active tickers with no trade and no stored second bar in the live span."""
    use_utc(spark)
    traded = trades(spark, data_dir).select("symbol")
    stocks = FD.normalize_feed(frames(spark, data_dir, "stocks"), "stocks", P.SAVE_DATE).select("symbol")
    active = universe(spark, data_dir)
    seen = traded.unionByName(stocks).distinct()
    return active.join(seen, active["ticker"] == seen["symbol"], "left_anti")


# Reference SQL (DuckDB) over the landed tables as views.

FILTER_LISTINGS_SQL = """
SELECT line_no, symbol, replace(symbol, ' ', '.') AS ticker, issue_name, listing_mkt FROM symbol_master
WHERE test_flag = 'N' AND listing_mkt IS DISTINCT FROM 'U' AND symbol IS NOT NULL
"""

DUPLICATE_LISTINGS_SQL = f"""
SELECT ticker, count(*) AS lines, min(line_no) AS first_line_no, count(DISTINCT issue_name) AS issue_names
FROM ({FILTER_LISTINGS_SQL}) GROUP BY 1 HAVING count(*) >= 2
"""

DETAIL_FLAGS_SQL = """
SELECT symbol, json_type(try_cast(body AS JSON)) = 'OBJECT' AS is_object,
       try_cast(body AS JSON)->>'status' AS status, try_cast(body AS JSON)->'results' AS res
FROM detail_responses
"""

OK_RESULTS_SQL = f"""
SELECT res FROM ({DETAIL_FLAGS_SQL})
WHERE is_object AND json_type(res) = 'OBJECT' AND (res->>'ticker') IS NOT NULL
"""

MISSING_DETAILS_SQL = f"""
WITH f AS ({DETAIL_FLAGS_SQL}),
l AS (SELECT DISTINCT ticker FROM ({FILTER_LISTINGS_SQL})),
ok AS (SELECT DISTINCT res->>'ticker' AS ticker FROM ({OK_RESULTS_SQL}))
SELECT l.ticker,
       (SELECT count(*) FROM f WHERE f.symbol = l.ticker) AS requests,
       (SELECT count(*) FROM f WHERE f.symbol = l.ticker AND coalesce(f.is_object, false) AND f.status = 'NOT_FOUND') AS not_found,
       (SELECT count(*) FROM f WHERE f.symbol = l.ticker AND NOT coalesce(f.is_object, false)) AS unreadable
FROM l WHERE l.ticker NOT IN (SELECT ticker FROM ok)
"""

DETAIL_KEY_PROFILE_SQL = f"""
WITH r AS ({OK_RESULTS_SQL}),
top AS (SELECT k AS key_path, res->k AS v FROM (SELECT res, unnest(json_keys(res)) AS k FROM r)),
child AS (SELECT key_path || '.' || c AS key_path, v->c AS v FROM (SELECT key_path, v, unnest(json_keys(v)) AS c
          FROM top WHERE json_type(v) = 'OBJECT'))
SELECT key_path, count(*) AS responses, count(*) FILTER (WHERE json_type(v) <> 'NULL') AS non_null
FROM (SELECT * FROM top UNION ALL SELECT * FROM child) GROUP BY 1
"""
