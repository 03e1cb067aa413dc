"""Option-trade analytics over the rows the option feed stores.

Most reports count rows identical in every column once, because a frame
stored twice repeats its trades. Contract attributes come from each trade's
own symbol (see ``functions.columns.option_symbol_parts``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickline.functions import columns as C
from tickline.operators.bars import unique_trades

HOUR_MS = 3_600_000


def _session(df: DataFrame) -> DataFrame:
    return df.withColumn("session_date", C.session_date_ms("trade_time"))


def option_contracts(option_rows: DataFrame) -> DataFrame:
    """Distinct contracts with their parsed attributes and trading totals.

    Every stored row counts, so a frame stored twice counts its trades twice.
    The attributes are parsed from the symbol, so grouping by them as well
    gives the same groups and keeps the aggregation a hash aggregate.
    """
    r = option_rows.withColumn("expiration_date", F.to_date("expiration"))
    return r.groupBy("symbol", "underlying_symbol", "expiration_date", "option_type", "strike").agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum("trade_size").alias("contracts"),
        F.min("trade_time").alias("first_trade_time"),
        F.max("trade_time").alias("last_trade_time"),
    )


def volume_by_underlying(option_rows: DataFrame) -> DataFrame:
    """Trades, contracts, premium and distinct series per underlying, day and C/P."""
    r = _session(option_rows.distinct())
    return r.groupBy("underlying_symbol", "session_date", "option_type").agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum("trade_size").alias("contracts"),
        F.sum(F.col("price") * F.col("trade_size") * 100).cast("double").alias("premium"),
        F.countDistinct("symbol").alias("series"),
    )


def put_call_ratio(option_rows: DataFrame) -> DataFrame:
    """Daily put and call contract volume per underlying and their ratio."""
    r = _session(option_rows.distinct())
    agg = r.groupBy("underlying_symbol", "session_date").agg(
        F.coalesce(F.sum(F.when(F.col("option_type") == "C", F.col("trade_size"))), F.lit(0)).alias("call_contracts"),
        F.coalesce(F.sum(F.when(F.col("option_type") == "P", F.col("trade_size"))), F.lit(0)).alias("put_contracts"),
    )
    return agg.withColumn(
        "put_call_ratio",
        F.when(F.col("call_contracts") != 0, F.col("put_contracts") / F.col("call_contracts")),
    )


def chain_summary(option_rows: DataFrame) -> DataFrame:
    """Per contract and day: volume, trades, price range and VWAP.

    The contract attributes are parsed from the symbol and grouped on with it.
    """
    r = _session(option_rows.distinct())
    agg = r.groupBy("symbol", "session_date", "underlying_symbol", "expiration", "option_type", "strike").agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum("trade_size").alias("contracts"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.sum(F.col("price") * F.col("trade_size")).alias("_pv"),
    )
    return agg.withColumn(
        "vwap", F.when(F.col("contracts") != 0, F.col("_pv") / F.col("contracts"))
    ).drop("_pv")


def expiry_calendar(option_rows: DataFrame) -> DataFrame:
    """Per underlying and expiration date: series, trades, contracts and trading span."""
    r = _session(option_rows.distinct())
    return r.groupBy("underlying_symbol", F.to_date("expiration").alias("expiration_date")).agg(
        F.countDistinct("symbol").alias("series"),
        F.count(F.lit(1)).alias("trades"),
        F.sum("trade_size").alias("contracts"),
        F.min("session_date").alias("first_trade_date"),
        F.max("session_date").alias("last_trade_date"),
    )


def top_contracts(option_rows: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most traded contracts by contract volume per session date."""
    r = _session(option_rows.distinct())
    agg = r.groupBy("session_date", "symbol", "underlying_symbol").agg(
        F.sum("trade_size").alias("contracts"),
        F.count(F.lit(1)).alias("trades"),
    )
    w = Window.partitionBy("session_date").orderBy(F.desc_nulls_last("contracts"), F.asc("symbol"))
    return (
        agg.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("session_date", "rank", "symbol", "underlying_symbol", "contracts", "trades")
    )


def underlying_asof(option_rows: DataFrame, trades: DataFrame, bucket_ms: int = HOUR_MS) -> DataFrame:
    """Each option trade with the last stock trade of its underlying at or before it.

    As-of join without a per-symbol sort of the whole tape: option and stock
    trades are unioned and ordered within (symbol, hour bucket), where a
    running ``last`` finds the match. Option trades with no stock trade
    earlier in their bucket take the last stock trade of the nearest earlier
    bucket, found on a per-(symbol, bucket) summary that is small by
    construction.
    """
    opts = option_rows.distinct().select(
        "symbol", "trade_time", "sequence", "price", "trade_size", "underlying_symbol", "strike"
    )
    stock = unique_trades(trades, "symbol", "trade_time", "price")
    hit = F.struct(F.col("trade_time").alias("t"), F.col("sequence").alias("q"), F.col("price").alias("p"))
    hit_type = stock.select(hit.alias("h")).schema["h"].dataType
    opt = F.struct(*[F.col(c) for c in opts.columns])
    opt_type = opts.select(opt.alias("o")).schema["o"].dataType
    bucket = F.floor(F.col("_t") / F.lit(bucket_ms)).cast("long")
    s_side = stock.select(
        F.col("symbol").alias("_key"),
        F.col("trade_time").alias("_t"),
        F.lit(0).alias("_kind"),
        F.col("sequence").alias("_seq"),
        hit.alias("_hit"),
        F.lit(None).cast(opt_type).alias("_opt"),
    )
    o_side = opts.select(
        F.col("underlying_symbol").alias("_key"),
        F.col("trade_time").alias("_t"),
        F.lit(1).alias("_kind"),
        F.col("sequence").alias("_seq"),
        F.lit(None).cast(hit_type).alias("_hit"),
        opt.alias("_opt"),
    )
    both = s_side.unionByName(o_side).withColumn("_b", bucket)
    w = (
        Window.partitionBy("_key", "_b")
        .orderBy("_t", "_kind", "_seq")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    in_bucket = (
        both.withColumn("_match", F.last("_hit", ignorenulls=True).over(w))
        .where(F.col("_kind") == 1)
        .select("_key", "_b", "_opt", "_match")
    )
    # Last stock trade of every (symbol, bucket), carried forward to later buckets.
    per_bucket = (
        stock.withColumn("_t", F.col("trade_time"))
        .groupBy(F.col("symbol").alias("_key"), bucket.alias("_b"))
        .agg(F.max_by(hit, F.struct("trade_time", "sequence")).alias("_hit"))
        .withColumn("_kind", F.lit(0))
    )
    wanted = (
        in_bucket.where(F.col("_match").isNull())
        .select("_key", "_b")
        .distinct()
        .select("_key", "_b", F.lit(None).cast(hit_type).alias("_hit"), F.lit(1).alias("_kind"))
    )
    wf = Window.partitionBy("_key").orderBy("_b", F.desc("_kind")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    carried = (
        per_bucket.unionByName(wanted)
        .withColumn("_prior", F.last("_hit", ignorenulls=True).over(wf))
        .where(F.col("_kind") == 1)
        .select("_key", "_b", "_prior")
    )
    out = in_bucket.join(carried, ["_key", "_b"], "left").select(
        "_opt.*", F.coalesce("_match", "_prior").alias("_m")
    )
    price = F.col("_m.p")
    return out.select(
        "symbol",
        "trade_time",
        "sequence",
        "price",
        "trade_size",
        "underlying_symbol",
        "strike",
        price.alias("underlying_price"),
        F.col("_m.t").alias("underlying_trade_time"),
        F.when(price != 0, (F.col("strike") / price).cast("double")).alias("moneyness"),
    )


def underlying_activity(trades: DataFrame, option_rows: DataFrame) -> DataFrame:
    """Stock share volume next to option contract volume per symbol and day."""
    from tickline.operators.trades import daily_symbol_volume

    stock = daily_symbol_volume(trades)
    opts = (
        _session(option_rows.distinct())
        .groupBy(F.col("underlying_symbol").alias("symbol"), "session_date")
        .agg(F.sum("trade_size").alias("option_contracts"))
    )
    j = stock.join(opts, ["symbol", "session_date"], "full_outer")
    sv = F.coalesce("stock_volume", F.lit(0))
    oc = F.coalesce("option_contracts", F.lit(0))
    return j.select(
        "symbol",
        "session_date",
        sv.alias("stock_volume"),
        oc.alias("option_contracts"),
        F.when(sv != 0, oc * 100 / sv).alias("option_share_ratio"),
    )
