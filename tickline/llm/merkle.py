"""A Merkle tree over the rows of a table, kept as one proof per row.

Rows are leaves, ordered by id within their group. Of the nodes on a level every
``FANOUT`` neighbours become one parent. The groups' roots are the leaves of
a last tree. A row's proof lists its siblings on every level, so anyone who
has the row and its proof can recompute the root and see whether the row changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickline.llm.common import staged
from tickline.operators.common import broadcast_if_small

FANOUT = 8
# Levels that one shuffle serves: a window holds the leaves below one node of that height.
LEVELS = 3
BLOCK = FANOUT**LEVELS
STEPS = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the joined texts."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*fields: Column) -> Column:
    """Digest of a row: each field is ``-`` if null, else its length in UTF-8 bytes, a colon and its text."""
    text = [f.cast("string") for f in fields]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text])


def _numbered(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with ``place``, their number from 0 in ``order``, without a sort in one task.

    The sorted rows are written first, so their places hold if tasks run again.
    """
    local = F.monotonically_increasing_id()
    # Equal rows have no order of their own; their input position spreads them over the ranges.
    by = [*order, F.col("tie")]
    ranged = rows.withColumn("tie", local).repartitionByRange(*by).sortWithinPartitions(*by).drop("tie")
    ranged = staged(ranged.withColumn("part", F.shiftright(local, 33)).withColumn("row", local.bitwiseAND(F.lit((1 << 33) - 1))), "merkle")
    counts = ranged.groupBy("part").agg(F.count(F.lit(1)).alias("rows"))
    before = F.sum("rows").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("part", F.coalesce(before, F.lit(0)).alias("offset"))
    return ranged.join(F.broadcast(offsets), "part").withColumn("place", F.col("offset") + F.col("row")).drop("part", "row", "offset")


def _climbed(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``block``, the ``steps`` of their next levels, and ``top``: on the first row of a block, its digest.

    On each level a node is kept on the row of its first leaf, so its siblings
    lie a fixed number of rows before and after. A lag or lead counts only if
    the node's slot, and the length of its run, leave room for that sibling.
    """
    nodes = nodes.withColumn("block", F.expr(f"place div {BLOCK}"))
    ordered = "over (partition by tree, block order by place"
    found = nodes.withColumn("up_0", F.col("hash"))
    for level in range(LEVELS):
        own, stride = f"up_{level}", FANOUT**level
        slot = f"(place div {stride}) % {FANOUT}"
        run = f"least({FANOUT}, (size + {stride - 1}) div {stride} - place div {stride} + {slot})"
        before = [f"if({slot} >= {i}, lag({own}, {i * stride}) {ordered}), null)" for i in range(FANOUT - 1, 0, -1)]
        after = [f"if({slot} + {i} < {run}, lead({own}, {i * stride}) {ordered}), null)" for i in range(1, FANOUT)]
        step = f"named_struct('before', concat_ws('', {', '.join(before)}), 'after', concat_ws('', {', '.join(after)}))"
        found = found.withColumn(f"step_{level}", F.expr(f"if(place % {stride} = 0 and size > {stride}, {step}, null)"))
        parent = f"if(size > {stride}, sha2(concat({own}, step_{level}.after), 256), {own})"
        found = found.withColumn(f"up_{level + 1}", F.expr(f"if(place % {stride * FANOUT} = 0, {parent}, null)"))
    # The leaves below a node take over its step.
    steps = [f"last(step_{level}, true) {ordered} rows unbounded preceding)" for level in range(LEVELS)]
    found = found.select(*nodes.columns, F.expr(f"array({', '.join(steps)})").alias("all"), F.col(f"up_{LEVELS}").alias("top"))
    return found.select(*nodes.columns, F.expr("filter(all, s -> s is not null)").alias("steps"), "top")


def _proved(nodes: DataFrame) -> DataFrame:
    """Of every node in ``tree`` (``place`` from 0, ``size`` nodes, ``hash``) the ``steps`` up to the tree's ``top``; other columns stay."""
    if (nodes.agg(F.max("size")).first()[0] or 0) <= 1:
        return nodes.select("*", F.array().cast(STEPS).alias("steps"), F.col("hash").alias("top"))
    climbed = _climbed(nodes)
    heads = climbed.where(F.col("place") % BLOCK == 0).select(
        "tree", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col("top").alias("hash")
    )
    above = _proved(staged(heads, "merkle")).select("tree", F.col("place").alias("block"), F.col("steps").alias("more"), F.col("top").alias("peak"))
    joined = climbed.join(above, ["tree", "block"])
    return joined.select(*nodes.columns, F.concat("steps", "more").alias("steps"), F.col("peak").alias("top"))


def prove(leaves: DataFrame, id_col: str = "id", group_col: str = "group", leaf_col: str = "leaf") -> DataFrame:
    """``leaves`` with each row's ``subroot`` (its group's digest), ``root`` (the table's) and ``steps`` from leaf to root.

    A step holds the joined digests of the siblings ``before`` and ``after``.
    Within a group leaves are ordered by id (nulls first), rows with one id by
    their digest. Groups are ordered by their text's bytes, a null group first
    and apart from an empty one. A tree of one node is its own root. An empty
    table gives an empty result. Input columns that have the name of a result are replaced.
    """
    names = [c for c in leaves.columns if c.lower() not in ("subroot", "root", "steps")]
    kept = [F.col(f"`{c}`").alias(f"in_{i}") for i, c in enumerate(names)]
    rows = leaves.select(*kept, F.col(f"`{group_col}`").alias("group"), F.col(f"`{id_col}`").alias("id"), F.col(f"`{leaf_col}`").alias("hash"))
    rows = _numbered(rows, F.col("group"), F.col("id"), F.col("hash"))
    # A group is named by the place of its first leaf, which is also its order among the groups.
    groups = rows.groupBy(F.col("group").alias("name")).agg(F.min("place").alias("tree"), F.count(F.lit(1)).alias("size"))
    groups = staged(groups, "merkle")
    rows = rows.join(broadcast_if_small(groups), F.col("group").eqNullSafe(F.col("name"))).withColumn("place", F.col("place") - F.col("tree"))
    inputs = [f"in_{i}" for i in range(len(names))]
    proved = _proved(rows.select(*inputs, "tree", "place", "size", "hash"))

    tops = staged(proved.where("place = 0").select(F.col("tree").alias("member"), F.col("top").alias("hash")), "merkle")
    subroots = _numbered(tops, F.col("member")).select("member", F.lit(0).cast("long").alias("tree"), "place", F.lit(tops.count()).alias("size"), "hash")
    last = _proved(subroots).select("member", F.col("steps").alias("more"), F.col("top").alias("root"))
    done = proved.join(broadcast_if_small(staged(last, "merkle")), F.col("tree") == F.col("member"))
    back = [F.col(f"in_{i}").alias(c) for i, c in enumerate(names)]
    return done.select(*back, F.col("top").alias("subroot"), "root", F.concat("steps", "more").alias("steps"))


def folded(leaf: Column, steps: Column) -> Column:
    """The root that follows from a leaf and its proof; equal to the table's root only if the row is unchanged."""
    return F.aggregate(steps, leaf, lambda node, s: digest(s["before"], node, s["after"]))
