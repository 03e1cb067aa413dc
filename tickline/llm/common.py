"""Helpers shared by the corpus operators: staged tables, names that do not clash and connected components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickline.session import workspace


def staged(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    The lineage ends at the written files, so a lost executor costs a reread
    and not a recomputation. Both sides of a later join then get exchanges of
    their own, which adaptive execution can split where a key is hot.
    """
    path = f"{workspace(df.sparkSession, job)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def renamed(df: DataFrame, **extra: Column) -> DataFrame:
    """``df`` with its columns named ``in_0``, ``in_1`` and so on, beside the named expressions over the old names.

    Working columns can then have any other name without meeting one of the input's.
    """
    return df.select(*[F.col(f"`{c}`").alias(f"in_{i}") for i, c in enumerate(df.columns)], *[c.alias(n) for n, c in extra.items()])


def restored(df: DataFrame, names: list[str], **results: Column) -> DataFrame:
    """The renamed columns under their first ``names``, then ``results``.

    A result that has an input column's name takes that column's place.
    """
    given = {n.lower(): c for n, c in results.items()}
    kept = [given.pop(n.lower(), F.col(f"in_{i}")).alias(n) for i, n in enumerate(names)]
    return df.select(*kept, *[c.alias(n) for n, c in results.items() if n.lower() in given])


def hold(df: DataFrame, *keep: str, **cols: Column) -> DataFrame:
    """``df``'s columns ``keep`` and new columns that are computed once per row.

    A plain projection may be merged into the lambda that uses it and then
    runs for every array element; a one-row generator is never merged.
    """
    held = F.inline(F.array(F.struct(*[c.alias(n) for n, c in cols.items()])))
    return df.select(*keep, held)


def components(edges: DataFrame, job: str) -> DataFrame:
    """Connected components of the undirected ``edges`` (``a``, ``b`` bigint): one row ``node``, ``root`` per node.

    ``root`` is the smallest node that can be reached. Every pass hooks each
    node and its parent under the smallest grandparent among the neighbours
    and then halves the path to the root, so the passes grow with the
    logarithm of the longest chain. All joins are between staged tables and
    all minima are pre-aggregated, so a node with very many edges is split.
    """
    both = staged(
        edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a <> b").distinct(), job
    )
    state = staged(
        both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select("node", F.least("node", "low").alias("up"), F.least("node", "low").alias("top")),
        job,
    )
    while True:
        near = both.join(state.select(F.col("node").alias("b"), "top"), "b").groupBy(F.col("a").alias("node")).agg(F.min("top").alias("low"))
        now = staged(state.join(near, "node"), job)
        hooks = now.groupBy(F.col("up").alias("node")).agg(F.min("low").alias("hook"))
        up = staged(
            now.join(hooks, "node", "left").select("node", F.least("up", "top", "low", "hook").alias("up"), F.col("top").alias("was")), job
        )
        state = staged(
            up.join(up.select(F.col("node").alias("up"), F.col("up").alias("top")), "up").select("node", "up", "top", "was"), job
        )
        if not state.where("top <> was or up <> top").limit(1).count():
            return state.select("node", F.col("top").alias("root"))
        state = state.drop("was")
