"""Distributed fetch of minute-bar pages through a client function the user supplies.

The history jobs read landed vendor responses. Where the responses still have
to be fetched, ``fetch_pages`` calls the user's client for every request on the
executors and lands the answers in the same bar-page layout, so the same
normalization, split adjustment and loads apply to them unchanged.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickline.functions import schemas as S

# The keys of one minute bar in a vendor response, and their types.
BAR_KEYS = ["v", "vw", "o", "c", "h", "l", "t", "n", "a", "op"]
INTEGER_KEYS = {"t", "n"}
# Bars that a task collects before it hands their pages on; small answers then share the cost of a batch.
BARS_HELD = 5000

_BAR_ARROW = pa.struct([(k, pa.int64() if k in INTEGER_KEYS else pa.float64()) for k in BAR_KEYS])
_PAGE_ARROW = pa.schema(
    [
        ("ticker", pa.string()),
        ("slice_from", pa.date32()),
        ("slice_to", pa.date32()),
        ("fetched_at", pa.timestamp("us", tz="UTC")),
        ("status", pa.string()),
        ("error", pa.string()),
        ("results", pa.list_(_BAR_ARROW)),
        ("attempts", pa.int32()),
        ("last_error", pa.string()),
        ("fetch_s", pa.float64()),
    ]
)
# What a fetched page says beyond a landed one: how it was fetched.
FETCH_FIELDS = [T.StructField("attempts", T.IntegerType()), T.StructField("last_error", T.StringType()), T.StructField("fetch_s", T.DoubleType())]
_PAGE_FIELDS = [f for f in S.BAR_PAGE_SCHEMA.fields if f.name != "page_id"] + FETCH_FIELDS

# Answers one request (ticker, slice_from, slice_to, attempt number) with its bars, or raises.
Client = Callable[[str, dt.date, dt.date, int], Iterable[dict]]


def _bar(raw: dict) -> dict:
    out = {}
    for k in BAR_KEYS:
        v = raw.get(k)
        out[k] = None if v is None else (int(v) if k in INTEGER_KEYS else float(v))
    return out


def _answer(client: Client, request: dict, attempts: int) -> dict:
    """The page of one request, asked again after each failure until it is answered or out of attempts."""
    started, results, last_error = time.monotonic(), None, None
    for attempt in range(1, attempts + 1):
        try:
            results = [_bar(b) for b in client(request["ticker"], request["slice_from"], request["slice_to"], attempt)]
            break
        except Exception as exc:
            last_error = f"{type(exc).__name__}: {exc}"
    ok = results is not None
    return {
        **request,
        "fetched_at": dt.datetime.now(dt.timezone.utc),
        "status": "OK" if ok else "ERROR",
        "error": None if ok else last_error,
        "results": results,
        "attempts": attempt,
        "last_error": last_error,
        "fetch_s": time.monotonic() - started,
    }


def fetch_pages(requests: DataFrame, client: Client, landing_dir: str, tasks: int | None = None, attempts: int = 1) -> DataFrame:
    """Fetches every (ticker, slice_from, slice_to) request and lands one page per request.

    ``client(ticker, slice_from, slice_to, attempt)`` returns the bars as dicts
    with the keys of a minute bar (missing keys become NULL) or raises. A
    failed request is asked again, up to ``attempts`` times in all; the last
    failure gives an ``ERROR`` page holding its text and no bars, so one
    failing ticker never fails the job. Requests are spread round-robin over
    ``tasks`` tasks, which bounds the calls in flight at once, and a task hands
    its answers on as soon as they hold ``BARS_HELD`` bars. The pages are written to ``landing_dir`` (a new
    folder) and read back, so later steps, and reruns of lost tasks
    downstream, read the landed answers instead of calling the vendor again.
    Page ids are random, so pages of several fetches can be read together.
    """
    spark = requests.sparkSession
    n = tasks or spark.sparkContext.defaultParallelism

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, bars = [], 0
            for request in batch.to_pylist():
                held.append(_answer(client, request, attempts))
                bars += len(held[-1]["results"] or [])
                if bars >= BARS_HELD:
                    yield pa.RecordBatch.from_pylist(held, schema=_PAGE_ARROW)
                    held, bars = [], 0
            if held:
                yield pa.RecordBatch.from_pylist(held, schema=_PAGE_ARROW)

    spread = requests.select("ticker", "slice_from", "slice_to").repartition(n)
    pages = spread.mapInArrow(run, T.StructType(_PAGE_FIELDS))
    page_id = F.shiftrightunsigned(F.xxhash64(F.uuid()), 1)
    pages.select(page_id.alias("page_id"), "*").write.parquet(landing_dir)
    return spark.read.schema(T.StructType([*S.BAR_PAGE_SCHEMA.fields, *FETCH_FIELDS])).parquet(landing_dir)
