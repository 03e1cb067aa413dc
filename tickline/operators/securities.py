"""Listings and ticker details: the company master and its active universe.

Detail responses are JSON documents whose ``results`` keys vary by security.
They are read as variants, so the company master gets a column for every key
that occurs; nested objects (address, branding) are kept as JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickline.functions import columns as C
from tickline.functions import schemas as S

# Types the company master gives some keys whatever the inference says.
DETAIL_TYPES = {
    "ticker": "string",
    "active": "boolean",
    "market_cap": "double",
    "total_employees": "bigint",
    "share_class_shares_outstanding": "bigint",
    "address": "string",
    "branding": "string",
}


def filter_listings(master: DataFrame) -> DataFrame:
    """Listing lines of real, tradable securities, with the dotted ticker.

    Keeps test flag exactly 'N', market other than 'U' (pink sheets; a NULL
    market passes) and a non-NULL symbol. The file's header and trailer lines
    fail the flag test. 'NA' is an ordinary symbol.
    """
    keep = (F.col("test_flag") == "N") & ~F.col("listing_mkt").eqNullSafe("U") & F.col("symbol").isNotNull()
    return master.where(F.coalesce(keep, F.lit(False))).select(
        "line_no", "symbol", C.normalize_share_class("symbol").alias("ticker"), "issue_name", "listing_mkt"
    )


def read_symbol_master_file(spark: SparkSession, path: str) -> DataFrame:
    """The pipe-delimited listing file: four positional columns, first line a header.

    Reading every field as text keeps the symbol 'NA' and empty markets as
    they are; ``line_no`` counts data lines from 1 in file order. The lines of
    each block of the file are counted, so blocks can be numbered apart.
    """
    df = spark.read.schema(S.SYMBOL_MASTER_CSV_SCHEMA).option("sep", "|").option("header", "true").option("nullValue", "").csv(path)
    block = ["_file", "_start"]
    df = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start"), F.monotonically_increasing_id().alias("_id"))
    sizes = df.groupBy(*block).agg(F.count(F.lit(1)).alias("_lines"))
    before = F.sum("_lines").over(Window.orderBy(*block).rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select(*block, F.coalesce(before, F.lit(0)).alias("_before"))
    own = F.row_number().over(Window.partitionBy(*block).orderBy("_id"))
    numbered = df.withColumn("_own", own).join(offsets, block)
    return numbered.select((F.col("_before") + F.col("_own")).alias("line_no"), "symbol", "issue_name", "listing_mkt", "test_flag")


def _kind(value: Column) -> Column:
    """What a variant holds: STRING, BIGINT, DOUBLE, BOOLEAN, VOID (a JSON null), or JSON for objects and arrays."""
    name = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    return F.when(name.isin("STRING", "BIGINT", "BOOLEAN", "VOID"), name).when(name.isin("DECIMAL", "DOUBLE", "FLOAT"), F.lit("DOUBLE")).when(name != "", F.lit("JSON"))


def detail_flags(responses: DataFrame) -> DataFrame:
    """Adds ``results`` (a variant), ``result_ticker`` and the flags ``ok``, ``not_found`` and ``unreadable``.

    A response is OK when its whole body is a JSON object whose ``results`` is
    an object with a text as ``ticker``; a number isn't a ticker. Of repeated keys the last counts.
    """
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Parsed inside an array that ends in a marker, as the parser overlooks text after a value.
    framed = responses.withColumn("_framed", F.try_parse_json(F.concat(F.lit("["), "body", F.lit(",0]"))))
    at = lambda path, kind="variant": F.try_variant_get("_framed", path, kind)
    whole = (at("$[1]", "int") == 0) & at("$[2]").isNull() & (_kind(at("$[0]")) == "JSON") & F.schema_of_variant(at("$[0]")).startswith("OBJECT")
    found = framed.select("*", F.coalesce(whole, F.lit(False)).alias("_whole"), at("$[0].results").alias("_results"), at("$[0].results.ticker").alias("_ticker"), at("$[0].status", "string").alias("_status"))
    ok = F.col("_whole") & F.schema_of_variant("_results").startswith("OBJECT") & (_kind(F.col("_ticker")) == "STRING")
    return found.select(
        *responses.columns,
        F.when(ok, F.col("_results")).alias("results"),
        F.when(ok, F.try_variant_get("_ticker", "$", "string")).alias("result_ticker"),
        F.coalesce(ok, F.lit(False)).alias("ok"),
        F.coalesce(F.col("_whole") & (F.col("_status") == "NOT_FOUND"), F.lit(False)).alias("not_found"),
        (~F.col("_whole")).alias("unreadable"),
    )


def is_active(results: str = "results") -> Column:
    """True only for a details object whose ``active`` is the JSON value true."""
    active = F.try_variant_get(results, "$.active", "variant")
    return F.coalesce((_kind(active) == "BOOLEAN") & F.try_variant_get(results, "$.active", "boolean"), F.lit(False))


def _keys(objects: DataFrame, column: str) -> DataFrame:
    """``objects`` with one row per top-level ``key`` and ``value`` of the variant ``column``."""
    entries = objects.sparkSession.tvf.variant_explode(F.col(column).outer())
    return objects.lateralJoin(entries).drop("pos")


def typed_details(details: DataFrame) -> DataFrame:
    """One column per key that any ``results`` object has, whatever its name.

    A key's type follows from its values: text, whole numbers, numbers or
    booleans; objects, arrays and mixtures are JSON text. Only the key names
    and their kinds reach the driver. If two names differ only by case, the session is
    set to tell them apart.
    """
    kinds = _keys(details.select("results"), "results").groupBy("key").agg(F.collect_set(_kind(F.col("value"))).alias("kinds")).collect()
    names = {r["key"]: set(r["kinds"]) - {"VOID"} for r in kinds}
    if len({n.lower() for n in names}) < len(names):
        details.sparkSession.conf.set("spark.sql.caseSensitive", "true")
    mapped = details.select(F.col("results").cast("map<string,variant>").alias("_fields"))
    usual = {"BIGINT": "bigint", "DOUBLE": "double", "BOOLEAN": "boolean"}
    columns = []
    for name in sorted(names, key=lambda n: (n != "ticker", n)):
        found = names[name]
        kind = DETAIL_TYPES.get(name) or ("double" if found == {"BIGINT", "DOUBLE"} else usual.get(next(iter(found)), "string") if len(found) == 1 else "string")
        value = F.col("_fields")[F.lit(name)]
        typed = F.try_variant_get(value, "$", kind)
        columns.append((F.when(_kind(value) == "BOOLEAN", typed) if kind == "boolean" else typed).alias(name))
    return mapped.select(*columns)


def build_companies(listings: DataFrame, responses: DataFrame) -> DataFrame:
    """Company master: one row per OK detail response whose ticker is listed.

    A symbol asked twice gives two rows; a ticker listed on two lines gives
    one (semi join). Only keys found in the kept responses become columns.
    """
    tickers = listings.select(F.col("ticker").alias("result_ticker")).distinct()
    return typed_details(detail_flags(responses).where("ok").join(tickers, "result_ticker", "left_semi"))


def active_universe(companies: DataFrame) -> DataFrame:
    """Distinct tickers with at least one row marked active = true."""
    if "active" not in companies.columns:
        return companies.sparkSession.createDataFrame([], "ticker string")
    return companies.where(F.col("active") == F.lit(True)).select("ticker").distinct()


def missing_details(listings: DataFrame, responses: DataFrame) -> DataFrame:
    """Listed tickers without an OK response, with counts of their requests by outcome."""
    flagged = detail_flags(responses)
    ok_tickers = flagged.where("ok").select(F.col("result_ticker").alias("ticker")).distinct()
    wanted = listings.select("ticker").distinct().join(ok_tickers, "ticker", "left_anti")
    per_symbol = flagged.groupBy(F.col("symbol").alias("ticker")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if("not_found").alias("not_found"),
        F.count_if("unreadable").alias("unreadable"),
    )
    return wanted.join(per_symbol, "ticker", "left").select(
        "ticker",
        F.coalesce("requests", F.lit(0)).alias("requests"),
        F.coalesce("not_found", F.lit(0)).alias("not_found"),
        F.coalesce("unreadable", F.lit(0)).alias("unreadable"),
    )


def detail_key_profile(responses: DataFrame) -> DataFrame:
    """How often each results key (and parent.child of object keys) occurs and is non-null."""
    top = _keys(detail_flags(responses).where("ok").select("results"), "results").select(F.col("key").alias("parent"), F.col("value").alias("held"))
    parents = top.where(F.schema_of_variant("held").startswith("OBJECT") & (F.schema_of_variant("held") != "OBJECT<>"))
    child = _keys(parents, "held").select(F.concat("parent", F.lit("."), "key").alias("key_path"), F.col("value").alias("held"))
    paths = top.select(F.col("parent").alias("key_path"), "held").unionAll(child)
    return paths.groupBy("key_path").agg(F.count(F.lit(1)).alias("responses"), F.count_if(_kind(F.col("held")) != "VOID").alias("non_null"))


def duplicate_listings(listings: DataFrame) -> DataFrame:
    """Tickers named on two or more kept listing lines."""
    return (
        listings.groupBy("ticker")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.min("line_no").alias("first_line_no"),
            F.countDistinct("issue_name").alias("issue_names"),
        )
        .where(F.col("lines") >= 2)
    )
