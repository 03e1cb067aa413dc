"""Column expressions used by every job.

All are native Spark expressions, so they stay inside whole-stage codegen and
need no Python worker. Timestamps are instants; functions that name a
calendar date take the zone explicitly and expect the session time zone to be
UTC (see ``tickline.session.use_utc``).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

NEW_YORK = "America/New_York"

# Option symbol layout: optional "O:", the underlying (a capital letter, then
# capitals, digits or dots), expiry as yyMMdd, C or P, strike in thousandths
# as 8 digits.
OPTION_SYMBOL_PATTERN = r"^(?:O:)?([A-Z][A-Z0-9.]*?)([0-9]{6})([CP])([0-9]{8})\z"

# Hour of the day (UTC) at which an option expires.
OPTION_EXPIRY_HOUR_UTC = 20


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_ms_to_ts(ms: Column | str) -> Column:
    """Epoch milliseconds to a UTC timestamp truncated to the whole second."""
    return F.date_trunc("second", F.timestamp_millis(_c(ms)))


def floor_div(value: Column | str, divisor: int) -> Column:
    """Exact integer floor division of a bigint, without a trip through double."""
    return F.floor(_c(value).cast("decimal(20,0)") / F.lit(divisor)).cast("long")


def epoch_auto_to_ts(t: Column | str) -> Column:
    """Reads an epoch time by its digit count.

    13 digits are milliseconds and 19 digits nanoseconds, each truncated to the
    whole second with integer division; any other length is NULL. A
    millisecond time before 2001-09-09 has 12 digits and is therefore NULL.
    """
    t = _c(t)
    digits = F.length(F.abs(t).cast("string"))
    return (
        F.when(digits == 13, F.timestamp_seconds(floor_div(t, 1000)))
        .when(digits == 19, F.timestamp_seconds(floor_div(t, 1_000_000_000)))
        .otherwise(F.lit(None).cast("timestamp"))
    )


def truncate_to_long(v: Column | str) -> Column:
    """A fractional number to bigint, toward zero; NULL when out of range."""
    return _c(v).try_cast("long")


def session_date(ts: Column | str, zone: str = NEW_YORK) -> Column:
    """Calendar date of an instant in the given zone (New York by default)."""
    return F.to_date(F.from_utc_timestamp(_c(ts), zone))


def session_date_ms(ms: Column | str, zone: str = NEW_YORK) -> Column:
    """Calendar date in the given zone of an epoch-milliseconds time."""
    return session_date(F.timestamp_millis(_c(ms)), zone)


def epoch_millis(ts: Column | str) -> Column:
    """A timestamp as epoch milliseconds, truncated."""
    return F.unix_millis(_c(ts))


def flatten_conditions(c: Column | str) -> Column:
    """[209, 227] becomes '209, 227'; an empty or NULL list becomes NULL."""
    c = _c(c)
    return F.when(F.size(c) > 0, F.array_join(c.cast("array<string>"), ", "))


def normalize_share_class(sym: Column | str) -> Column:
    """Every space in a listing symbol becomes a dot (``ABCD A`` -> ``ABCD.A``)."""
    return F.translate(_c(sym), " ", ".")


def parse_split_date(text: Column | str) -> Column:
    """Strict yyyy-MM-dd text to a date; anything else is NULL.

    The shape check rejects spaces, other separators and missing parts; the
    strict parser rejects dates that do not exist, such as 30 February.
    """
    text = _c(text)
    return F.when(
        text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd")
    )


def option_symbol_parts(sym: Column | str) -> dict[str, Column]:
    """Contract attributes parsed from each trade's own symbol.

    Returns columns for the symbol without the ``O:`` prefix, the underlying,
    the expiry date (NULL when the yyMMdd date does not exist), C or P, and the
    strike in currency units as decimal(11,3). ``valid`` is true only when the
    whole symbol matches the layout and the date exists.
    """
    sym = _c(sym)
    matches = sym.rlike(OPTION_SYMBOL_PATTERN)
    underlying = F.regexp_extract(sym, OPTION_SYMBOL_PATTERN, 1)
    yymmdd = F.regexp_extract(sym, OPTION_SYMBOL_PATTERN, 2)
    kind = F.regexp_extract(sym, OPTION_SYMBOL_PATTERN, 3)
    digits = F.regexp_extract(sym, OPTION_SYMBOL_PATTERN, 4)
    expiry = F.try_to_date(F.concat(F.lit("20"), yymmdd), "yyyyMMdd")
    strike = (digits.cast("decimal(11,0)") / F.lit(1000)).cast("decimal(11,3)")
    valid = F.coalesce(matches & expiry.isNotNull(), F.lit(False))
    return {
        "valid": valid,
        "symbol": F.when(valid, F.regexp_replace(sym, r"^O:", "")),
        "underlying_symbol": F.when(valid, underlying),
        "expiration_date": F.when(valid, expiry),
        "option_type": F.when(valid, kind),
        "strike": F.when(valid, strike),
    }


def option_expiration(expiry: Column | str) -> Column:
    """The expiry date at 20:00:00 UTC, as a timestamp."""
    seconds = F.unix_date(_c(expiry)).cast("long") * 86400 + OPTION_EXPIRY_HOUR_UTC * 3600
    return F.timestamp_seconds(seconds)


def option_symbol(underlying: Column | str, expiry: Column | str, kind: Column | str, strike: Column | str) -> Column:
    """Rebuilds a contract symbol (without ``O:``) from its parts."""
    thousandths = (_c(strike) * 1000).cast("long")
    return F.format_string(
        "%s%s%s%08d", _c(underlying), F.date_format(_c(expiry), "yyMMdd"), _c(kind), thousandths
    )


def month_start(ts: Column | str) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(F.to_date(_c(ts)), "month")


_SHIFT = Decimal(10**20)
_OFFSET = Decimal(2**63)


def order_key(major: Column | str, minor: Column | str) -> Column:
    """The pair (major, minor) of bigints as one decimal(38,0) with the same order.

    ``major * 10^20 + (minor + 2^63)``: the shifted minor part lies in
    [0, 10^20), so the order of keys is the lexicographic order of pairs.
    A decimal fits a fixed-width aggregation buffer, so ``min_by`` and
    ``max_by`` ordered by it run as hash aggregates, where a struct ordering
    forces a sort-based aggregate.
    """
    hi = _c(major).cast("decimal(20,0)") * F.lit(_SHIFT).cast("decimal(21,0)")
    lo = _c(minor).cast("decimal(20,0)") + F.lit(_OFFSET).cast("decimal(20,0)")
    return (hi + lo).cast("decimal(38,0)")
