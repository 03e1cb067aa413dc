"""Exact self-join of documents by the Jaccard similarity of their word shingles.

Tokens are shingle hashes. A pair that is similar enough can differ in few
tokens, so it must agree on something within a short prefix of both, whatever
order all tokens are put in. Two orders are used:

- By hash, which needs no statistics. Documents that share too few tokens of
  this prefix with the rest of the table can't have a partner and are done.
- By frequency, for the others. Tokens that few texts have are indexed one
  by one. Frequent tokens are dealt into classes, and only two of one class
  together make a key; the prefix grows by what a class loses to its pairs.

Texts that share a key form families round the text with the fewest tokens of
its own. Families are compared in blocks, so no task holds a whole large one,
and blocks return the links that connect their texts, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.llm.common import components, restored, staged

SHINGLE, PERCENT = 5, 80
# The prefix by hash is longer by this share of a text's tokens, so many of them must be shared and not just one.
EXTENSION = 0.05
# Tokens that more texts than this have are frequent and only count in pairs.
RARE = 8
# A class of frequent tokens has about this many of a text's prefix.
CLASS_TOKENS = 8
# Tokens in one block of a family, on average.
BLOCK_TOKENS = 1 << 20


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """The different hashes of a text's shingles, ascending. Fewer words than ``width`` make one shingle, none make none."""
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.int64)
    joined, width = b" ".join(words), min(width, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - width + 1]
    spans = zip(starts.tolist(), ends[width - 1 :].tolist(), strict=True)
    return np.unique(np.fromiter((xxhash.xxh64_intdigest(joined[s:e]) for s, e in spans), np.uint64, len(starts)).view(np.int64))


def lists(arrays: list[np.ndarray]) -> pa.ListArray:
    """Integer arrays as an Arrow column of lists."""
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, arrays)]).astype(np.int32), np.concatenate([np.empty(0, np.int64), *arrays]))


def spare(size: int, percent: int) -> int:
    """How many of ``size`` tokens a text may have that a partner lacks."""
    return size - -(-size * percent // 100)


def _prints(rows: DataFrame, width: int, percent: int) -> DataFrame:
    """``size``, ``print`` (128 bits of the whole set) and ``prefix`` (the smallest hashes) beside the columns of ``rows``, whose last is the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, prefixes = [], [], []
            for text in batch.column(batch.num_columns - 1):
                tokens = shingle_set(text.as_py(), width)
                n = len(tokens)
                sizes.append(n)
                prints.append(xxhash.xxh3_128_digest(tokens.tobytes()))
                prefixes.append(tokens[: spare(n, percent) + needed(n)])
            made = [pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), lists(prefixes)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *made], [*batch.schema.names[:-1], "size", "print", "prefix"])

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema[:-1])
    return rows.mapInArrow(run, f"{kept}, size long, print binary, prefix array<long>")


def needed(size: int) -> int:
    """Tokens of the prefix by hash that a partner of this size or more shares."""
    return max(1, int(EXTENSION * size))


def _with_possible_partners(texts: DataFrame, percent: int) -> DataFrame:
    """The ``node`` of each text that shares enough of its prefix with different texts; none that has a partner is left out."""
    tokens = texts.select("node", F.explode("prefix").alias("token"))
    shared = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1").select("token")
    # The smallest partner's prefix may hold no more common tokens than this.
    smallest = F.ceil(F.col("size") * percent / 100)
    least = F.greatest(F.lit(1), F.floor(F.lit(EXTENSION) * smallest))
    counts = tokens.join(shared, "token").groupBy("node").agg(F.count(F.lit(1)).alias("shared"))
    return counts.join(texts.select("node", "size"), "node").where(F.col("shared") >= least).select("node")


def _sets(docs: DataFrame, width: int) -> DataFrame:
    """``node`` and ``tokens`` of the rows ``node``, ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = lists([shingle_set(text.as_py(), width) for text in batch.column(1)])
            yield pa.RecordBatch.from_arrays([batch.column(0), tokens], ["node", "tokens"])

    return docs.select("node", "text").mapInArrow(run, "node long, tokens array<long>")


def levels(size: int, percent: int) -> set[int]:
    """Into how many classes frequent tokens are dealt for texts of ``size`` tokens and for their larger partners."""
    classes = lambda n: 1 << max(0, (n // CLASS_TOKENS).bit_length() - 1)
    return {classes(size), classes(size * 100 // percent)}


def signatures(size: int, tokens: list[int], counts: list[int], percent: int = PERCENT, rare: int = RARE) -> list[int]:
    """Keys of a text of ``size`` different tokens, of which ``tokens`` also occur in others; ``counts`` says in how many texts.

    Two texts that are similar enough have a key in common. The prefix ends as
    soon as the tokens that may be missing can't break all its keys: a rare
    token is one key, a class loses one token before it has a pair.
    """
    order = sorted(zip(counts, tokens, strict=True))
    may_miss, own, keys = spare(size, percent), size - len(tokens), set()
    for classes in levels(size, percent):
        credit, dealt = own, {}
        for count, token in order:
            if credit > may_miss:
                break
            if count <= rare:
                keys.add(token)
                credit += 1
                continue
            others = dealt.setdefault(token % classes, [])
            credit += bool(others)
            keys.update(xxhash.xxh64_intdigest(b"%d %d %d" % (classes, *sorted((token, o)))) - (1 << 63) for o in others)
            others.append(token)
    return list(keys)


def _families(sets: DataFrame, percent: int) -> DataFrame:
    """``hub``, ``node`` pairs: any two texts that are similar enough have a hub in common."""
    tokens = sets.select("node", F.explode("tokens").alias("token"))
    counts = staged(tokens.groupBy("token").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1"), "jaccard-join")
    known = tokens.join(counts, "token").groupBy("node").agg(F.collect_list(F.struct("texts", "token")).alias("known"))
    known = known.join(sets.select("node", F.size("tokens").alias("size")), "node").select("node", "size", "known.texts", "known.token")

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            keys = [signatures(n, t.tolist(), c.tolist(), percent) for n, t, c in zip(frame["size"], frame["token"], frame["texts"], strict=True)]
            own = (frame["size"] - frame["token"].map(len)) / frame["size"]
            found = pd.DataFrame({"key": keys, "node": frame["node"], "own": own}).explode("key").dropna()
            yield found.astype({"key": "int64"})

    keys = staged(known.mapInPandas(run, "key long, node long, own double"), "jaccard-join")
    hubs = keys.groupBy("key").agg(F.min(F.struct("own", "node")).alias("hub"), F.count(F.lit(1)).alias("texts")).where("texts > 1")
    return keys.join(hubs.select("key", F.col("hub.node").alias("hub")), "key").select("hub", "node").distinct()


def connecting_links(nodes: np.ndarray, tokens: list[np.ndarray], left: np.ndarray, right: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between texts that connect all that are connected by similar pairs of one ``left`` and one ``right`` text."""
    flat = np.concatenate(tokens)
    order, sizes = np.argsort(flat, kind="stable"), np.array([len(t) for t in tokens])
    ranks = np.empty(len(flat), np.int64)
    ranks[order] = np.cumsum(np.append(0, np.diff(flat[order]) != 0))
    starts = np.cumsum(sizes) - sizes
    root, links, marked = np.arange(len(nodes)), [], np.zeros(ranks.max(initial=0) + 1, bool)
    to, to_flat = np.flatnonzero(right), ranks[np.repeat(right, sizes)]
    to_starts = np.cumsum(sizes[to]) - sizes[to]
    for i in np.flatnonzero(left):
        if (root[to] == root[i]).all():
            continue
        own = ranks[starts[i] : starts[i] + sizes[i]]
        marked[own] = True
        common = np.add.reduceat(marked[to_flat], to_starts, dtype=np.int64)
        marked[own] = False
        for j in to[100 * common >= percent * (sizes[i] + sizes[to] - common)]:
            if root[i] != root[j]:
                links.append((int(nodes[i]), int(nodes[j])))
                root[root == root[j]] = root[i]
    return links


def similar_links(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Links ``a``, ``b`` between texts (``node``, ``tokens``) that connect exactly those which similar pairs connect."""
    families = staged(_families(sets, percent), "jaccard-join")
    sized = families.join(sets.select("node", F.size("tokens").alias("size")), "node")
    blocks = sized.groupBy("hub").agg(F.ceil(F.sum("size") / BLOCK_TOKENS).alias("blocks"))
    dealt = families.join(blocks, "hub").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    # Each pair of blocks is one group, which both blocks' texts join.
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    met = dealt.select("hub", "node", "block", other).select("hub", "node", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    members = met.join(sets, "node").select("hub", "low", "high", "block", "node", "tokens")

    def run(group: pd.DataFrame) -> pd.DataFrame:
        left, right = (group["block"] == group["low"]).to_numpy(), (group["block"] == group["high"]).to_numpy()
        return pd.DataFrame(connecting_links(group["node"].to_numpy(), list(group["tokens"]), left, right, percent), columns=["a", "b"], dtype="int64")

    return members.groupBy("hub", "low", "high").applyInPandas(run, "a long, b long")


def similar_documents(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the text, with ``n_shingles`` and ``component_id`` (bigint).

    A document's set holds its different shingles of ``shingle`` words, A-Z
    lower-cased and split at ASCII white space. Two documents are linked if
    their sets' intersection is at least ``percent`` % of their union (50 or
    more). ``component_id`` is the smallest id that can be reached over links, the row's
    own included. Texts that are null, empty or blank have empty sets and
    no links. Rows without an id get a component but never name one; it is
    null if no row of it has an id. Rows that share an id are judged by their own texts. An empty
    table gives an empty result. Input columns that have the name of a result are replaced.
    """
    text = F.col(f"`{text_col}`").cast("string")
    names = [c for c in docs.columns if c != text_col]
    inputs = [F.col(f"`{c}`").alias(f"in_{i}") for i, c in enumerate(names)]
    # Texts are read as bytes, so one that isn't valid UTF-8 is judged like any other.
    wide = docs.select(*inputs, F.col(f"`{id_col}`").cast("long").alias("id"), F.xxhash64(text).alias("version"), text.cast("binary").alias("text"))
    prints = staged(_prints(wide, shingle, percent), "jaccard-join")

    # One text stands for all that have its set.
    alike = prints.where("size > 0").groupBy("print", "size").agg(
        F.min("id").alias("low"), F.min(F.struct("id", "version")).alias("copy"), F.first("prefix").alias("prefix")
    )
    texts = staged(alike.withColumn("node", F.monotonically_increasing_id()), "jaccard-join")
    open_nodes = staged(_with_possible_partners(texts, percent), "jaccard-join")
    wanted = texts.join(open_nodes, "node").select("node", F.col("copy.id").alias("of"), F.col("copy.version").alias("as"))
    same = F.col("id").eqNullSafe(F.col("of")) & (F.col("version") == F.col("as"))
    found = wide.select("id", "version", "text").join(wanted, same).select("node", "text")
    # Repeated rows bring a text more than once.
    sets = staged(_sets(found, shingle).dropDuplicates(["node"]), "jaccard-join")

    roots = components(similar_links(sets, percent), "jaccard-join")
    rooted = staged(texts.join(roots, "node", "left").select("print", "low", F.coalesce("root", "node").alias("root")), "jaccard-join")
    lowest = staged(rooted.groupBy("root").agg(F.min("low").alias("component")), "jaccard-join")
    classes = staged(rooted.join(lowest, "root").select("print", "component"), "jaccard-join")
    done = prints.drop("prefix").join(classes, "print", "left")
    component = F.when(F.col("size") > 0, F.col("component")).otherwise(F.col("id"))
    return restored(done, names, n_shingles=F.col("size"), component_id=component)
