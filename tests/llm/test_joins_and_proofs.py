"""Similarity join, Merkle proofs and whitening against plain Python on small tables that hold odd rows."""

from __future__ import annotations

import hashlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickline.llm import jaccard_join, merkle, whitening


def words(seed: int, n: int) -> list[str]:
    rng = np.random.default_rng(seed)
    return ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(n)]


def edited(base: list[str], seed: int, edits: int) -> str:
    rng, out = np.random.default_rng(seed), list(base)
    for i in rng.choice(len(out), edits, replace=False):
        out[i] = f"new{seed}x{i}"
    return " ".join(out)


def by_brute_force(rows: list[tuple], width: int = 5) -> dict:
    """Component of each (id, text), every pair compared."""
    sets = {}
    for i, text in rows:
        some = (text or "").encode().lower().split()
        k = min(width, len(some))
        sets[i] = {b" ".join(some[a : a + k]) for a in range(len(some) - k + 1)} if some else set()
    root = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 80 * len(sets[a] | sets[b]):
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = {i: new if r == old else r for i, r in root.items()}
    return {i: (len(s), root[i]) for i, s in sets.items()}


def test_similar_documents_match_brute_force(spark, monkeypatch):
    # Small limits, so that tokens are frequent and families need several blocks.
    monkeypatch.setattr(jaccard_join, "RARE", 2)
    monkeypatch.setattr(jaccard_join, "BLOCK_TOKENS", 2000)
    texts = [edited(words(1, 120), i, i % 6) for i in range(60)]
    texts += [edited(words(2, 12 + i % 3), i, i % 2) for i in range(12)]
    texts += [" ".join(words(3, 50) + words(100 + i, 8)) for i in range(20)]
    texts += [" ".join(words(4, n)) for n in (5, 8, 9, 9, 10, 3, 4)]
    texts += [None, "", " \n\t ", "One", "one", "é ß 漢字 two  spaces \x1f x", " ".join(words(5, 30_000)), " ".join(words(5, 29_000))]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, print string, size int")
    got = jaccard_join.similar_documents(docs)
    assert got.columns == ["doc_id", "print", "size", "n_shingles", "component_id"]
    want = by_brute_force(rows)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got.collect()} == want
    assert len({c for _, c in want.values()}) < len(rows) - 40


def test_similar_documents_with_repeated_and_missing_ids(spark):
    a, b = " ".join(words(1, 40)), " ".join(words(2, 40))
    rows = [(1, a), (1, b), (1, b), (None, a), (None, "alone"), (7, b + " end")]
    got = jaccard_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in got) == [(0, 0), (0, 1), (1, 1), (1, 1), (1, 1), (7, 1)]
    assert jaccard_join.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_similar_documents_take_texts_of_any_bytes(spark):
    # Texts damaged on purpose for this test: FF and FE are never part of UTF-8.
    long = " ".join(words(6, 40)).encode()
    texts = [b"a \xff b", b"a \xfe b", b"A  \xff B", long + b" \xff", long, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, raw binary").selectExpr("doc_id", "cast(raw as string) as text")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.similar_documents(docs).collect()}
    assert got == {0: (1, 0), 1: (1, 1), 2: (1, 0), 3: (37, 3), 4: (36, 3), 5: (0, 5)}


def test_similar_texts_always_share_a_signature():
    """Whatever the tokens' frequencies are, a pair at the limit has a key in common."""
    rng = np.random.default_rng(0)
    for _ in range(300):
        n = int(rng.integers(4, 200))
        common = rng.choice(10_000, n, replace=False)
        spare = n // 4
        left = int(rng.integers(0, spare + 1))
        counts = dict(zip(range(20_000), rng.choice([2, 3, 50, 1000], 20_000).tolist(), strict=True))
        one, other = [*common.tolist(), *range(10_000, 10_000 + left)], [*common.tolist(), *range(11_000, 11_000 + spare - left)]
        keys = [set(jaccard_join.signatures(len(t), t, [counts[x] for x in t])) for t in (one, other)]
        assert keys[0] & keys[1]


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree_root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [sha(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0]


def test_proofs_lead_to_the_root_and_find_changes(spark):
    sizes = {None: 1, "": 2, "a": 8, "b": 9, "c": 700, "é": 65}
    rows = [(i, g, sha(f"{g} {i}"), "x", 5) for g, n in sizes.items() for i in range(n)]
    leaves = spark.createDataFrame(rows, "id long, group string, leaf string, hash string, place int").repartition(5)
    subroots = {g: tree_root([sha(f"{g} {i}") for i in range(n)]) for g, n in sizes.items()}
    root = tree_root(list(subroots.values()))
    proved = merkle.prove(leaves)
    assert proved.columns == [*leaves.columns, "subroot", "root", "steps"]
    checked = proved.withColumn("again", merkle.folded(F.col("leaf"), F.col("steps"))).withColumn("wrong", merkle.folded(F.lit("0" * 64), F.col("steps")))
    found = checked.collect()
    assert len(found) == len(rows) and {(r["id"], r["group"], r["leaf"], r["hash"], r["place"]) for r in found} == set(rows)
    for r in found:
        assert r["root"] == r["again"] == root != r["wrong"] and r["subroot"] == subroots[r["group"]]


def test_proofs_of_odd_tables(spark):
    schema = "id long, group string, leaf string"
    assert merkle.prove(spark.createDataFrame([], schema)).count() == 0
    one = merkle.prove(spark.createDataFrame([(1, "a", sha("x"))], schema)).first()
    assert one["root"] == one["subroot"] == one["leaf"] and one["steps"] == []
    # Missing and repeated ids are ordered by their digest, so the root doesn't depend on how rows arrive.
    rows = [(None, "a", sha("1")), (None, "a", sha("2")), (3, "a", sha("3")), (3, "a", sha("3"))]
    roots = {merkle.prove(spark.createDataFrame(r, schema)).first()["root"] for r in (rows, rows[::-1])}
    assert roots == {sha(*sorted([sha("1"), sha("2")]), sha("3"), sha("3"))}


def test_row_digest_tells_missing_from_empty(spark):
    row = spark.createDataFrame([(12, None, "", "é")], "a long, b string, c string, d string").select(merkle.row_digest(*map(F.col, "abcd"))).first()
    assert row[0] == sha("2:12", "-", "0:", "2:é")


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(3)
    vectors = np.float32(rng.normal(5, 1, (300, 6)) @ rng.normal(0, 2, (6, 6)))
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(None, vectors[0].tolist(), "x")]
    odd = [(900, None, "x"), (901, [None] * 6, "x"), (902, [float("nan")] * 6, "x"), (903, [float("inf")] * 6, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, codes string")
    got = whitening.whiten(table, wanted=4).toPandas()
    assert len(got) == len(rows) and set(got["codes"]) == {"x"} and got["vec_id"].isna().sum() == 1
    codes = np.floor(64 * np.array([r[1] for r in rows], float)).astype(int)
    n, moved = len(rows), codes - codes.mean(0)
    values, axes = np.linalg.eigh(moved.T @ moved / n)
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    got = got.fillna({"vec_id": 300}).sort_values("vec_id")
    white, want = np.stack(got["whitened"]), moved @ axes / np.sqrt(values)
    assert np.allclose(white * np.sign((white * want).sum(0)), want, atol=1e-9)
    assert got["deviation"].tolist() == np.square(n * codes - codes.sum(0)).sum(1).tolist()
    assert np.allclose(got["explained"].iloc[0], values / (moved**2).sum() * n) and got["identity_error"].iloc[0] < 1e-9


def test_whitening_leaves_out_what_does_not_vary(spark):
    schema = "vec_id long, embedding array<double>"
    flat = whitening.whiten(spark.createDataFrame([(i, [float(i), 2.0, 2.0 * i]) for i in range(9)], schema)).collect()
    assert len(flat) == 9 and {len(r["whitened"]) for r in flat} == {1}
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0])] * 3, schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0


@pytest.mark.parametrize(("width", "wanted"), [(5, 9), (40, 6), (120, 8)])
def test_largest_pairs_equal_a_dense_solver(width, wanted):
    rng = np.random.default_rng(width)
    axes, _ = np.linalg.qr(rng.normal(size=(width, width)))
    matrix = (axes * np.sort(rng.random(width))[::-1]) @ axes.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = whitening.largest_pairs(lambda v: matrix @ v, width, wanted)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:wanted], atol=1e-13)
    assert np.linalg.norm(matrix @ vectors - vectors * values, axis=0).max() < 1e-12
