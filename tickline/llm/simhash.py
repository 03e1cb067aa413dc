"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints that differ in at most ``distance`` bits have a bit pattern
halfway between them. Every fingerprint therefore emits all patterns within
half the distance, and a shuffle on the patterns brings each close pair
together. At most as many different fingerprints can share a pattern as there
are patterns around one, so no group is hot however many documents are alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickline.llm.common import components, staged

BITS = 64
HASH_SEED = 42
# Shingles whose bits are counted at a time, which bounds the memory a long text takes.
COUNTED_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text as a signed 64-bit integer; zero for a text without words.

    Words are split at ASCII white space after A-Z are lower-cased. A bit is
    set if more than half of the shingle hashes have it, repeats included.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined, width = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = len(words) - width + 1
    spans = zip(starts[:n].tolist(), ends[width - 1 :].tolist(), strict=True)
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[s:e], HASH_SEED) for s, e in spans), np.uint64, n)
    counts = np.zeros(BITS, np.int64)
    for i in range(0, n, COUNTED_AT_ONCE):
        some = hashes[i : i + COUNTED_AT_ONCE]
        counts += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row ``doc_id``, ``fp`` (bigint) for each row of ``docs``, from its whole text; null counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = [fingerprint(t.as_py(), shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps, pa.int64())], ["doc_id", "fp"])

    wanted = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return wanted.mapInArrow(run, "doc_id long, fp long")


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def ball(radius: int, bits: range | list[int] = range(BITS)) -> list[int]:
    """Every 64-bit pattern with at most ``radius`` of ``bits`` set; an XOR with them gives the ball round a fingerprint."""
    return [_signed(sum(1 << b for b in some)) for r in range(radius + 1) for some in combinations(bits, r)]


def _patterns(values: list[int]) -> Column:
    return F.expr(f"array({','.join(f'{v}L' if v != -(1 << 63) else 'cast(-9223372036854775808 as bigint)' for v in values)})")


def _maybe_close(fps: DataFrame, distance: int) -> DataFrame:
    """Fingerprints that may have another within ``distance``; none that has one is left out.

    Of three blocks of bits one holds at least a third of the differing ones.
    Without it at most ``distance - ceil(distance / 3)`` differ, so patterns
    within half of that, taken over the other two blocks, meet.
    """
    rest = distance - -(-distance // 3)
    keys = None
    for block in np.array_split(np.arange(BITS), 3):
        others = [b for b in range(BITS) if b not in set(block.tolist())]
        mask = _signed(sum(1 << b for b in others))
        some = fps.select("fp", F.explode(_patterns(ball(-(-rest // 2), others))).alias("flip")).select(
            "fp", F.col("fp").bitwiseAND(F.lit(mask)).bitwiseXOR(F.col("flip")).alias("key")
        )
        keys = some if keys is None else keys.unionAll(some)
    shared = F.count(F.lit(1)).over(Window.partitionBy("key"))
    return keys.withColumn("n", shared).where("n > 1").select("fp").distinct()


def close_links(fps: DataFrame, distance: int = 4) -> DataFrame:
    """Links ``a``, ``b`` that connect all different fingerprints ``fp`` which differ in at most ``distance`` bits.

    Each fingerprint emits its whole ball of half the distance; in the group
    of a pattern all members link to the smallest. For an even distance any two
    members are close by the triangle inequality; every link is verified all
    the same, and one that is too long (odd distances only) is replaced by the
    exact pairs of its group, which the ball's size bounds.
    """
    near = staged(_maybe_close(fps.select("fp").distinct(), distance), "simhash")
    emitted = near.select("fp", F.explode(_patterns(ball(-(-distance // 2)))).alias("flip")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("pattern")
    )
    if distance % 2 == 0:
        low = F.min("fp").over(Window.partitionBy("pattern"))
        pairs = emitted.select("fp", low.alias("low")).where("fp <> low").select(F.col("low").alias("a"), F.col("fp").alias("b"))
    else:
        groups = emitted.groupBy("pattern").agg(F.collect_set("fp").alias("some")).where(F.size("some") > 1)
        pairs = groups.select("some", F.explode("some").alias("a")).select("a", F.explode("some").alias("b")).where("a < b")
    return pairs.distinct().where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)


def near_duplicates(
    docs: DataFrame, shingle: int = 4, distance: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fp`` and ``component_id``.

    ``component_id`` is the smallest id that can be reached over fingerprints
    that differ in at most ``distance`` bits, the row's own included. Texts
    that are null, empty or only white space have fingerprint zero and are
    alike. Rows without an id get a component but never name one; it is null
    if no row of it has an id. An empty table gives an empty result. Other
    columns are not read.
    """
    prints = staged(fingerprints(docs, shingle, id_col, text_col), "simhash")
    lowest = prints.groupBy("fp").agg(F.min("doc_id").alias("low"))
    roots = components(close_links(prints, distance), "simhash")
    rooted = staged(lowest.join(roots, lowest["fp"] == roots["node"], "left").select("fp", "low", F.coalesce("root", "fp").alias("root")), "simhash")
    names = rooted.groupBy("root").agg(F.min("low").alias("component_id"))
    classes = staged(rooted.join(staged(names, "simhash"), "root").select("fp", "component_id"), "simhash")
    return prints.join(classes, "fp").select("doc_id", "fp", "component_id")


def one_of_each(docs: DataFrame, shingle: int = 4, distance: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document, that of the smallest id, from each group of near duplicates.

    Rows without an id can't be told apart from each other and all stay.
    Of rows that share an id one stays.
    """
    groups = near_duplicates(docs, shingle, distance, id_col, text_col)
    keep = staged(groups.where("doc_id = component_id").select(F.col("doc_id").alias("_kept_id")).distinct(), "simhash")
    kept = docs.join(keep, docs[id_col].cast("long") == keep["_kept_id"], "left_semi").dropDuplicates([id_col])
    return kept.unionByName(docs.where(F.col(id_col).isNull()))
