"""Blocks of vectors: rows packed into matrices, so that searches join few rows and multiply whole blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_SCHEMA = "key long, ids binary, matrix binary, width int"


def usable(vector: Column) -> Column:
    """True for a vector that isn't null and has only finite components."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(vector.isNotNull() & ~broken, F.lit(False))


def vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows that can take part: those with an id and a usable vector."""
    some = table.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{vector_col}`").cast("array<double>").alias("vector"))
    return some.where(F.col("id").isNotNull() & usable(F.col("vector")))


def matrix(rows: list[np.ndarray], width: int) -> np.ndarray:
    """Vectors as a matrix; shorter ones end in zeros."""
    out = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def in_blocks(rows: DataFrame, size: int) -> DataFrame:
    """Packs ``key``, ``id``, ``vector`` into blocks of up to ``size`` neighbouring rows with one key.

    Rows are taken as they lie in their partition, so sort them there first.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, ids, held = None, [], []

        def block() -> pd.DataFrame:
            width = max(map(len, held))
            return pd.DataFrame(
                {"key": [key], "ids": [np.array(ids, "<i8").tobytes()], "matrix": [matrix(held, width).astype("<f8").tobytes()], "width": [width]}
            )

        for frame in frames:
            for k, i, v in zip(frame["key"], frame["id"], frame["vector"], strict=True):
                if held and (k != key or len(held) == size):
                    yield block()
                    ids, held = [], []
                key = k
                ids.append(i)
                held.append(v)
        if held:
            yield block()

    return rows.select("key", "id", "vector").mapInPandas(run, BLOCK_SCHEMA)


def opened(ids: bytes, values: bytes, width: int, to: int) -> tuple[np.ndarray, np.ndarray]:
    """A block's ids and its matrix, widened with zeros to ``to`` columns."""
    found = np.frombuffer(ids, "<i8")
    rows = np.frombuffer(values, "<f8").reshape(len(found), width)
    return found, np.pad(rows, ((0, 0), (0, to - width))) if to > width else rows


def ranked(found: DataFrame, k: int, best: Column) -> DataFrame:
    """The first ``k`` rows of each ``query_id`` by ``best``, ties by the smaller ``vec_id``, with their ``rank`` from 1."""
    order = Window.partitionBy("query_id").orderBy(best, "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
