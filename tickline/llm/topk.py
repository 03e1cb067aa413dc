"""Exact search for the vectors with the largest inner products.

Vectors are grouped by length, longest first. What a query still has to reach
in a group gives the cosine that a vector there needs; from it the group is
left out, cut by length, or cut by one coordinate, whichever leaves fewest
vectors, and only their products are computed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickline.llm.common import staged
from tickline.llm.vectors import in_blocks, opened, ranked, vectors

# Vectors in a group of similar length, and queries that are multiplied together.
GROUP_ROWS, QUERY_ROWS = 16384, 1024
# Products that are held at a time.
PRODUCTS = 1 << 22
FOUND = "query_id long, vec_id long, score long, block long"


def _best(scores: np.ndarray, ids: np.ndarray, query: int, need: float, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best of the scores that reach ``need``, ties by the smaller id, without the query's own id."""
    some = np.flatnonzero((scores >= need) & (ids != query))
    if len(some) > k:
        least = np.partition(scores[some], len(some) - k)[len(some) - k]
        some = some[scores[some] >= least]
    some = some[np.lexsort((ids[some], -scores[some]))[:k]]
    return ids[some], scores[some]


def search_group(
    queries: np.ndarray, query_ids: np.ndarray, needs: np.ndarray, group: np.ndarray, ids: np.ndarray, k: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its up to ``k`` best vectors of the ``group`` (longest first) whose product is ``needs`` or more.

    ``needs`` may be minus infinity. Exact as long as products fit a double's 53 bits.
    """
    lengths, sizes = np.linalg.norm(group, axis=1), np.linalg.norm(queries, axis=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        # The least length, a little below the exact one for rounding. A zero query or a need of zero or less excludes none by length.
        shortest = np.where((needs > 0) & (sizes > 0), needs / sizes * (1 - 1e-9), 0.0)
        cosine = np.where(lengths[0] > 0, np.minimum(shortest / lengths[0], 1.0), 0.0)
    counts = np.searchsorted(-lengths, -shortest, side="right")
    counts[(needs > 0) & (sizes == 0)] = 0
    focus = np.abs(queries).argmax(axis=1) if queries.shape[1] else np.zeros(len(queries), int)
    by_length, sorted_by = [], {}
    unit = group / np.where(lengths > 0, lengths, 1.0)[:, None]
    for i in np.flatnonzero(counts):
        # A vector at least this close to the query has a coordinate within the two bounds.
        if cosine[i] > 0:
            f, own = focus[i], queries[i, focus[i]] / sizes[i]
            if f not in sorted_by:
                order = np.argsort(unit[:, f], kind="stable")
                sorted_by[f] = order, unit[order, f]
            order, values = sorted_by[f]
            slack = np.sqrt((1 - cosine[i] ** 2) * max(0.0, 1 - own**2)) + 1e-9
            low = -1.0 - 1e-9 if -own >= cosine[i] else own * cosine[i] - slack
            high = 1.0 + 1e-9 if own >= cosine[i] else own * cosine[i] + slack
            a, b = np.searchsorted(values, low), np.searchsorted(values, high, side="right")
            if b - a < counts[i] // 4:
                some = order[a:b]
                yield query_ids[i], *_best(group[some] @ queries[i], ids[some], query_ids[i], needs[i], k)
                continue
        by_length.append(i)
    by_length = np.array(sorted(by_length, key=lambda i: counts[i]), int)
    for start in range(0, len(by_length), step := max(1, PRODUCTS // len(group))):
        some = by_length[start : start + step]
        upto = counts[some[-1]]
        for i, scores in zip(some, queries[some] @ group[:upto].T, strict=True):
            yield query_ids[i], *_best(scores, ids[:upto], query_ids[i], needs[i], k)


def _search(pairs: DataFrame, k: int) -> DataFrame:
    """Searches each row's group ``g_*`` for its queries ``q_*``, which need the scores ``needs`` (null: any)."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                width = max(row.q_width, row.g_width)
                query_ids, queries = opened(row.q_ids, row.q_matrix, row.q_width, width)
                ids, group = opened(row.g_ids, row.g_matrix, row.g_width, width)
                needs = np.full(len(query_ids), -np.inf)
                if row.needs is not None:
                    known = {n["id"]: n["need"] for n in row.needs}
                    needs = np.array([known.get(i, -np.inf) for i in query_ids.tolist()], float)
                for query, found, scores in search_group(queries, query_ids, needs, group, ids, k):
                    yield pd.DataFrame({"query_id": query, "vec_id": found, "score": scores.astype("i8"), "block": row.block})

    return pairs.mapInPandas(run, FOUND)


def _met(groups: DataFrame, asked: DataFrame) -> DataFrame:
    """Every group beside every block of queries.

    Both are few large rows whose files are far smaller than the rows in
    memory. The hint has each task read its share of both, where their file
    size alone would have them collected and broadcast.
    """
    return groups.crossJoin(asked.hint("shuffle_replicate_nl"))


def top_products(table: DataFrame, is_query: Column, k: int = 20, scale: float = 64.0, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For every row that ``is_query``, the ``k`` others with the largest inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Components count as ``floor(scale * x)``, so scores are whole numbers;
    ties go to the smaller id. Rows without an id and vectors that are null or
    hold a null or non-finite component take no part. A shorter vector counts as
    ending in zeros. Rows that share an id are never each other's result;
    a repeated candidate is found as often as it occurs, a repeated query is
    answered once. Without queries or candidates the result is empty.

    The group of the longest vectors is searched first; each query's k-th
    score there is what it needs elsewhere. Query blocks meet every group, a
    few large rows each, and only scores that reach the need are ranked.
    """
    chosen = table.where(is_query).select(F.col(f"`{id_col}`").cast("long").alias("chosen")).distinct()
    whole = vectors(table, id_col, vector_col).withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    squares = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    whole = staged(whole.withColumn("squares", squares), "top-products")
    groups = max(1, -(-whole.count() // GROUP_ROWS))
    by_length = [F.desc("squares"), F.asc("id")]
    ranged = whole.repartitionByRange(groups, *by_length).sortWithinPartitions(*by_length)
    keyed = staged(in_blocks(ranged.withColumn("key", F.spark_partition_id().cast("long")), GROUP_ROWS), "top-products")
    keyed = keyed.select(F.col("key"), *[F.col(c).alias(f"g_{c}") for c in ("ids", "matrix", "width")])
    asked = whole.join(chosen, F.col("id") == F.col("chosen"), "left_semi").dropDuplicates(["id"]).withColumn("key", F.lit(0).cast("long"))
    asked = staged(in_blocks(asked, QUERY_ROWS).withColumn("block", F.xxhash64("ids")), "top-products")
    asked = asked.select("block", *[F.col(c).alias(f"q_{c}") for c in ("ids", "matrix", "width")])

    needs = F.lit(None).cast("array<struct<id:bigint,need:double>>")
    first = staged(_search(_met(keyed.where("key = 0"), asked.withColumn("needs", needs)), k), "top-products")
    if groups == 1:
        return ranked(first, k, F.desc("score")).select("query_id", "rank", "vec_id", "score")
    reached = ranked(first, k, F.desc("score")).where(F.col("rank") == k).select("query_id", "block", F.col("score").cast("double").alias("need"))
    needs = reached.groupBy("block").agg(F.collect_list(F.struct(F.col("query_id").alias("id"), "need")).alias("needs"))
    asked = staged(asked.join(needs.hint("merge"), "block", "left"), "top-products")
    rest = _met(keyed.where("key > 0"), asked)
    return ranked(first.unionAll(_search(rest, k)), k, F.desc("score")).select("query_id", "rank", "vec_id", "score")

