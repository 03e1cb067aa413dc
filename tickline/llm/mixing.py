"""Mixing of document sources to target weights.

Sources get weights in proportion to their token shares raised to an exponent
between 0 (all alike) and 1 (as they are). The exponent is found by bisection
for a target entropy or for a limit on how often a source may be repeated.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickline.llm.common import renamed, restored, staged
from tickline.operators.common import broadcast_if_small

# Halvings whose midpoints one pass over the source totals evaluates, and the passes.
HALVINGS, PASSES = 5, 6
# Blocks into which a source's documents are dealt at random.
BLOCKS = 4096


def words(text: Column) -> Column:
    """Number of words of a text, the tokens that shares are measured in by default; zero for null."""
    return F.coalesce(F.size(F.filter(F.split(text, r"\s+"), lambda w: w != "")).cast("long"), F.lit(0).cast("long"))


def source_totals(docs: DataFrame, source: Column, tokens: Column) -> DataFrame:
    """Tokens and documents of every source (null is a source of its own)."""
    return docs.groupBy(source.alias("source")).agg(F.sum(tokens).alias("tokens"), F.count(F.lit(1)).alias("documents"))


def find_exponent(totals: DataFrame, entropy: float | None = None, max_repeats: float | None = None) -> float:
    """The exponent nearest to 1 whose weights reach ``entropy``, or the least that keeps to ``max_repeats``.

    ``entropy`` is a share (0 to 1) of the largest entropy that the sources
    allow. ``max_repeats`` bounds how often the most repeated source is read
    while the least repeated is read once. Both only grow towards exponent 0, so
    the interval is halved until it is about 1e-9 wide. Each pass over the
    totals evaluates the midpoints of several halvings at once and returns a
    single row, however many sources there are.
    """
    if (entropy is None) == (max_repeats is None):
        raise ValueError("give either entropy or max_repeats")
    used = totals.where("tokens > 0")
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        points = [low + (high - low) * i / (1 << HALVINGS) for i in range(1, 1 << HALVINGS)]
        size = F.log(F.col("tokens").cast("double"))
        sums = [F.sum(F.exp(size * a)).alias(f"z{i}") for i, a in enumerate(points)]
        sums += [F.sum(F.exp(size * a) * size * a).alias(f"s{i}") for i, a in enumerate(points)]
        got = used.agg(F.count(F.lit(1)).alias("n"), F.min(size).alias("least"), F.max(size).alias("most"), *sums).first()
        if got["n"] < 2:
            return 1.0
        spread, even = got["most"] - got["least"], log(got["n"])
        for i, a in enumerate(points):
            reached = (
                log(got[f"z{i}"]) - got[f"s{i}"] / got[f"z{i}"] >= entropy * even
                if entropy is not None
                else (1 - a) * spread > log(max_repeats)
            )
            if reached:
                low = a
            else:
                high = a
                break
    return low if entropy is not None else high


def mixing_plan(docs: DataFrame, source: Column, tokens: Column, entropy: float | None, max_repeats: float | None, budget: int | None) -> DataFrame:
    """One row per source: ``source``, ``tokens``, ``documents``, ``weight`` (they add up to 1) and ``target`` tokens.

    Without a ``budget`` the targets are the smallest that read every source
    once at least.
    """
    totals = staged(source_totals(docs, source, tokens), "mixing")
    exponent = find_exponent(totals, entropy, max_repeats)
    size = F.when(F.col("tokens") > 0, F.pow(F.col("tokens").cast("double"), F.lit(exponent))).otherwise(0.0)
    sized = totals.withColumn("size", size)
    whole = sized.agg(F.sum("size").alias("all"), F.max(F.when(F.col("size") > 0, F.col("tokens") / F.col("size"))).alias("scale")).first()
    total, scale = whole["all"] or 1.0, whole["scale"] or 0.0
    if budget is not None:
        scale = budget / total
    return sized.select("source", "tokens", "documents", (F.col("size") / total).alias("weight"), (F.col("size") * scale).alias("target"))


def mix_sources(
    docs: DataFrame,
    entropy: float | None = None,
    max_repeats: float | None = None,
    budget: int | None = None,
    seed: int = 0,
    source_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
    tokens: Column | None = None,
) -> DataFrame:
    """``docs`` with every document repeated as its source's target needs, and ``mix_pass``, ``mix_weight`` and ``mix_block``.

    A source's target is met by whole passes over its documents, then by one
    over part of them: a hash deals the documents into blocks, the blocks are
    taken in that random order while the budget lasts, and the last one is
    taken document by document. The tokens taken differ from the target by
    less than one document. ``mix_pass`` counts from 1; reading in the order of
    (``mix_pass``, ``mix_block``) interleaves the sources by their weights.
    Only sums for each source and block and the documents of one block a source
    are ordered, so a source of any size is split.

    Null sources form one source. Documents without words are in every whole pass.
    Equal rows are taken or left together. An empty table gives an empty
    result. Input columns with a result's name are replaced.
    """
    count = tokens if tokens is not None else words(F.col(f"`{text_col}`"))
    plan = mixing_plan(docs, F.col(f"`{source_col}`"), count, entropy, max_repeats, budget)
    share = F.when(F.col("tokens") > 0, F.col("target") / F.col("tokens")).otherwise(1.0)
    full = F.floor(share + 1e-9).cast("int")
    plan = staged(
        plan.select(F.col("source").alias("plan_source"), "weight", full.alias("passes"), F.greatest(F.lit(0.0), F.col("target") - full * F.col("tokens")).alias("rest")),
        "mixing",
    )
    place = F.xxhash64(F.lit(seed), F.col(f"`{id_col}`"), F.col(f"`{text_col}`"))
    block = F.shiftrightunsigned("place", 64 - (BLOCKS - 1).bit_length()).cast("int")
    of_plan = F.col("source").eqNullSafe(F.col("plan_source"))
    light = staged(docs.select(F.col(f"`{source_col}`").alias("source"), place.alias("place"), count.alias("tokens")).withColumn("block", block), "mixing")
    # In a block, places order as signed numbers: all of its places share their sign.
    before = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sums = light.groupBy("source", "block").agg(F.sum("tokens").alias("tokens"))
    sums = sums.withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    last = sums.join(broadcast_if_small(plan), of_plan).where("before <= rest and before + tokens > rest")
    last = staged(last.select(F.col("source").alias("last_source"), F.col("block").alias("last_block"), F.col("rest") - F.col("before")), "mixing").toDF("last_source", "last_block", "room")
    inside = light.join(broadcast_if_small(last), F.col("source").eqNullSafe(F.col("last_source")) & (F.col("block") == F.col("last_block")))
    upto = Window.partitionBy("source").orderBy("place")
    taken = inside.withColumn("sum", F.sum("tokens").over(upto)).where("sum <= room").groupBy("source").agg(F.max("place").alias("last_place"))
    cut = last.join(taken, F.col("source").eqNullSafe(F.col("last_source")), "left").select("last_source", "last_block", "last_place")
    plan = staged(plan.join(cut, F.col("plan_source").eqNullSafe(F.col("last_source")), "left").drop("last_source"), "mixing")

    rows = renamed(docs, source=F.col(f"`{source_col}`"), place=place).withColumn("block", block)
    rows = rows.join(broadcast_if_small(plan), of_plan)
    part = (F.col("block") < F.col("last_block")) | ((F.col("block") == F.col("last_block")) & (F.col("place") <= F.col("last_place")))
    times = F.col("passes") + F.coalesce(part, F.lit(False)).cast("int")
    rows = rows.withColumn("pass", F.explode(F.when(times > 0, F.sequence(F.lit(1), times))))
    return restored(rows, docs.columns, mix_pass=F.col("pass"), mix_weight=F.col("weight"), mix_block=F.col("block"))
