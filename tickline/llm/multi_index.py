"""Approximate nearest neighbours with an inverted multi-index.

Both halves of a vector are quantised separately, and a pair of centroids is a
cell. A query visits the cells in the order of their summed distance, taken from
a heap, until they hold a set share of all vectors; the vectors in them are
then ranked by their exact distance.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickline.llm.common import staged
from tickline.llm.vectors import in_blocks, matrix, opened, ranked, vectors

# Centroids of each half, rows that they are fitted on, and passes of the fit.
CENTROIDS, SAMPLED_ROWS, FIT_PASSES = 16, 16384, 12
BLOCK_ROWS = 1024


def _distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.maximum(0, np.square(rows).sum(1)[:, None] - 2 * rows @ centroids.T + np.square(centroids).sum(1))


def fit_half(rows: np.ndarray, seed: int = 0) -> np.ndarray:
    """Centroids of the rows by k-means; fewer where there are fewer different rows."""
    different = np.unique(rows, axis=0)
    centroids = different[np.random.default_rng(seed).permutation(len(different))[:CENTROIDS]]
    for _ in range(FIT_PASSES):
        near = _distances(rows, centroids).argmin(1)
        centroids = np.array([rows[near == i].mean(0) if (near == i).any() else c for i, c in enumerate(centroids)])
    return centroids


def nearest_cells(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: int) -> list[int]:
    """Cells by the sum of their two distances, until those visited hold ``wanted`` rows; empty cells are passed.

    A pair enters the heap once both its neighbours with a nearer centroid have left it.
    """
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, upto, cells, held = [(first[a[0]] + second[b[0]], 0, 0)], np.zeros(len(a) + 1, int), [], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        upto[i] = j + 1
        cell = int(a[i] * len(b) + b[j])
        if sizes[cell]:
            cells.append(cell)
            held += int(sizes[cell])
        if i + 1 < len(a) and upto[i + 1] == j:
            heapq.heappush(heap, (first[a[i + 1]] + second[b[j]], i + 1, j))
        if j + 1 < len(b) and (i == 0 or upto[i - 1] > j + 1):
            heapq.heappush(heap, (first[a[i]] + second[b[j + 1]], i, j + 1))
    return cells


def nearest_neighbours(
    table: DataFrame, is_query: Column, k: int = 10, share: float = 0.6, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """For every row that ``is_query``, the ``k`` nearest others found: ``query_id``, ``rank``, ``vec_id``, ``score`` (the Euclidean distance).

    All rows are indexed; the centroids are fitted on ``SAMPLED_ROWS`` of them. A
    query ranks the nearest cells that hold ``share`` of all rows, and never
    fewer than ``k`` others: the higher, the better the recall, and 1 is exact.
    Ties go to the smaller id. Rows without an id and vectors that are null, zero
    or hold a null or non-finite component take no part. A shorter vector
    counts as ending in zeros. Rows that share an id are never each other's
    result; a repeated candidate is found as often as it occurs, a repeated
    query is answered once. Without queries or candidates the result is empty.
    """
    chosen = table.where(is_query).select(F.col(f"`{id_col}`").cast("long").alias("chosen")).distinct()
    rows = staged(vectors(table, id_col, vector_col).where(F.exists("vector", lambda x: x != 0)), "multi-index")
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLED_ROWS)

    def fit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [v for frame in frames for v in frame["vector"]]
        if held:
            values = matrix(held, max(2, *map(len, held)))
            half = values.shape[1] // 2
            for part in (values[:, :half], values[:, half:]):
                centroids = fit_half(part)
                yield pd.DataFrame({"half": [half], "width": [part.shape[1]], "centroids": [centroids.astype("<f8").tobytes()]})

    books = sample.repartition(1).mapInPandas(fit, "half int, width int, centroids binary").collect()
    if not books:
        return rows.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), F.col("id").alias("vec_id"), F.lit(0.0).alias("score")).limit(0)
    first, second = (np.frombuffer(b["centroids"], "<f8").reshape(-1, b["width"]) for b in books)
    width = first.shape[1] + second.shape[1]

    def halves(held: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        values = matrix([v[:width] for v in held], width)
        return _distances(values[:, : first.shape[1]], first), _distances(values[:, first.shape[1] :], second)

    @F.pandas_udf("long")
    def cell(held: pd.Series) -> pd.Series:
        a, b = halves(held)
        return pd.Series(a.argmin(1) * len(second) + b.argmin(1))

    indexed = staged(rows.withColumn("key", cell("vector")), "multi-index")
    sizes = np.zeros(len(first) * len(second), np.int64)
    for row in indexed.groupBy("key").count().collect():
        sizes[row["key"]] = row["count"]
    wanted = max(int(np.ceil(share * sizes.sum())), k + 1)

    @F.pandas_udf("array<long>")
    def visited(held: pd.Series) -> pd.Series:
        return pd.Series([nearest_cells(a, b, sizes, wanted) for a, b in zip(*halves(held), strict=True)])

    asked = rows.join(chosen, F.col("id") == F.col("chosen"), "left_semi").dropDuplicates(["id"])
    asked = asked.select("id", "vector", F.explode(visited("vector")).alias("key"))

    def by_cell(some: DataFrame, prefix: str) -> DataFrame:
        ranged = some.repartitionByRange(F.col("key"), F.col("id")).sortWithinPartitions("key", "id")
        return staged(in_blocks(ranged, BLOCK_ROWS), "multi-index").select("key", *[F.col(c).alias(prefix + c) for c in ("ids", "matrix", "width")])

    def rank(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                wide = max(row.q_width, row.v_width)
                query_ids, queries = opened(row.q_ids, row.q_matrix, row.q_width, wide)
                ids, values = opened(row.v_ids, row.v_matrix, row.v_width, wide)
                for query, own in zip(query_ids, queries, strict=True):
                    distances = np.sqrt(np.square(values - own).sum(1))
                    others = np.flatnonzero(ids != query)
                    best = others[np.lexsort((ids[others], distances[others]))[:k]]
                    yield pd.DataFrame({"query_id": query, "vec_id": ids[best], "score": distances[best]})

    pairs = by_cell(asked, "q_").join(by_cell(indexed, "v_"), "key")
    found = pairs.mapInPandas(rank, "query_id long, vec_id long, score double")
    return ranked(found, k, F.asc("score")).select("query_id", "rank", "vec_id", "score")
