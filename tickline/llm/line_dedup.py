"""Removal of passages of several lines that repeat across documents.

Every line is matched together with the next one, so a shared passage of two
lines or more is found wherever it stands and whatever surrounds it. Repeated
pairs that overlap join into one passage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickline.llm.common import hold, renamed, restored, staged

# A pair is kept as one bigint: its first line's index above these bits, its last line's in them.
END_BITS = 32


def _start(pair: Column) -> Column:
    return F.shiftright(pair, END_BITS).cast("int")


def _end(pair: Column) -> Column:
    return pair.bitwiseAND(F.lit((1 << END_BITS) - 1)).cast("int")


def _split(docs: DataFrame, text: Column, *keep: str) -> DataFrame:
    """``keep``, the text's ``lines``, and ``solid``: the indexes of those that aren't blank."""
    split = hold(docs, *keep, lines=F.split(text, "\n", -1))
    numbered = F.transform("lines", lambda x, i: F.when(x.rlike(r"\S"), i))
    return hold(split, *keep, "lines", solid=F.filter(numbered, lambda i: i.isNotNull()))


def line_pairs(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per line that isn't blank and the next such line: ``id``, ``version``, ``pair``, ``body``, ``hash``.

    ``version`` is the text's hash, which tells rows with one id and different
    texts apart. ``body`` is the text from the one line to the other, blank lines between them included.
    """
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), text.alias("text"), F.xxhash64(text).alias("version")).where(F.col("text").contains("\n"))
    split = _split(rows, F.col("text"), "id", "version").where(F.size("solid") > 1)
    body = lambda a, b: F.array_join(F.slice("lines", a + 1, b - a + 1), "\n")
    pair = lambda a, b: F.struct((F.shiftleft(a.cast("bigint"), END_BITS) + b).alias("pair"), body(a, b).alias("body"))
    pairs = F.zip_with(F.slice("solid", F.lit(1), F.size("solid") - 1), F.slice("solid", F.lit(2), F.size("solid") - 1), pair)
    return split.select("id", "version", F.inline(pairs)).withColumn("hash", F.xxhash64("body"))


def repeated_pairs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per pair of lines that occurs more than once: ``hash``, ``times`` and ``first`` (``id``, ``version``, ``pair``).

    Pairs are grouped by their hash and then their bytes, so only equal texts
    count together. Two different texts with one 64-bit hash are left out.
    """
    same = line_pairs(docs, id_col, text_col).groupBy("hash", "body").agg(
        F.count(F.lit(1)).alias("times"), F.min(F.struct("id", "version", "pair")).alias("first")
    )
    return (
        same.groupBy("hash")
        .agg(F.count(F.lit(1)).alias("texts"), F.sum("times").alias("times"), F.min("first").alias("first"))
        .where("texts = 1 and times > 1")
        .drop("texts")
    )


def drop_repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every repeated passage of two lines or more removed but for its first occurrence, and ``removed_lines`` (bigint).

    The first occurrence is that of the smallest id, and there of the first
    line; ids that are null come first. Equal rows count as one document: what
    the first keeps, its repetitions keep. Every pair of lines that repeats is
    still whole in its first place, also where another passage repeated there overlaps it.
    Blank lines are only removed within a passage or if nothing else is left. A null text stays null; a text that loses all its lines is
    empty. An empty table gives an empty result. An input column named
    ``removed_lines`` is replaced, all others stay as they are.
    """
    repeated = staged(repeated_pairs(docs, id_col, text_col), "line-dedup")
    again = line_pairs(docs, id_col, text_col).select("id", "version", "pair", "hash").join(repeated, "hash")
    # A pair that shares a line with its first occurrence, as in a run of equal lines, isn't a repetition of it.
    own = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("version") == F.col("first.version"))
    again = again.where(~(own & (_start(F.col("pair")) <= _end(F.col("first.pair")))))
    # The kept copy of one passage can overlap the repetition of another; its lines stay.
    firsts = repeated.select("first.id", "first.version", F.col("first.pair").alias("keep"))
    spans = again.select("id", "version", "pair", F.lit(None).cast("bigint").alias("keep")).unionByName(firsts.withColumn("pair", F.lit(None).cast("bigint")))
    cuts = spans.groupBy("id", "version").agg(F.collect_set("pair").alias("cuts"), F.collect_set("keep").alias("keeps")).where(F.size("cuts") > 0)
    cuts = staged(cuts.select(F.col("id").alias("cut_id"), F.col("version").alias("cut_version"), "cuts", "keeps"), "line-dedup")

    whole = F.col(f"`{text_col}`").cast("string")
    rows = renamed(docs, id=F.col(f"`{id_col}`"), whole=whole, version=F.xxhash64(F.coalesce(whole, F.lit(""))))
    inputs = [f"in_{i}" for i in range(len(docs.columns))]
    # Sorted and merged at every size: whether the cuts would fit a broadcast depends on how much repeats.
    found = rows.join(cuts.hint("merge"), F.col("id").eqNullSafe(F.col("cut_id")) & (F.col("version") == F.col("cut_version")), "left")
    untouched = found.where("cuts is null").select(*inputs, "whole", F.lit(0).cast("long").alias("removed"))
    cut = _split(found.where("cuts is not null"), F.col("whole"), *inputs, "cuts", "keeps")
    lines_of = lambda pairs: F.flatten(F.transform(pairs, lambda p: F.sequence(_start(p), _end(p))))
    gone = F.array_except(lines_of("cuts"), lines_of("keeps"))
    cut = hold(cut, *inputs, "lines", "solid", gone=gone)
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    some = F.size(F.array_except("solid", "gone")) > 0
    cut = hold(cut, *inputs, "lines", left=F.when(some, left).otherwise(F.array().cast("array<int>")))
    kept = F.array_join(F.transform("left", lambda i: F.get("lines", i)), "\n")
    removed = (F.size("lines") - F.size("left")).cast("long")
    done = untouched.unionAll(cut.select(*inputs, kept.alias("whole"), removed.alias("removed")))
    return restored(done, docs.columns, **{text_col: F.col("whole"), "removed_lines": F.col("removed")})
