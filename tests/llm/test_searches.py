"""Vector searches and URL verdicts against brute force on small tables that hold odd rows."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tickline.llm import multi_index, topk, url_filter

WORDS = ["".join(w) for w in np.random.default_rng(4).choice(list("abcdefghijklmnopqrstuvwxyz"), (10000, 7))]
SCHEMA = "vec_id long, embedding array<float>, key int"


def vectors(spark, n: int):
    rng = np.random.default_rng(2)
    lengths = rng.choice([0.5, 1.0, 3.0], n)
    rows = [(i, [float(x) for x in np.float32(rng.normal(0, 1, 8) * lengths[i])], 1) for i in range(n)]
    rows += [(n + i, rows[5][1], 1) for i in range(3)]
    odd = [(None, rows[0][1], 1), (1000, None, 1), (1020, [None] * 8, 1), (1040, [float("nan")] * 8, 1), (1060, [float("inf")] * 8, 1)]
    return rows, spark.createDataFrame(rows + odd, SCHEMA)


def test_top_products_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "GROUP_ROWS", 100)
    rows, table = vectors(spark, 400)
    codes = np.floor(64 * np.array([r[1] for r in rows], float))
    got = topk.top_products(table, F.col("vec_id") % 20 == 0, k=7).toPandas()
    for i in range(0, 401, 20):
        scores = codes @ codes[i]
        want = [j for j in np.lexsort((np.arange(len(rows)), -scores)) if j != i][:7]
        own = got[got.query_id == i].sort_values("rank")
        assert own.vec_id.tolist() == want and own.score.tolist() == scores[want].astype(int).tolist()
    assert set(got.query_id) == set(range(0, 401, 20))
    assert topk.top_products(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_top_products_broadcast_no_vectors(spark, monkeypatch):
    monkeypatch.setattr(topk, "GROUP_ROWS", 100)
    found = topk.top_products(vectors(spark, 400)[1], F.col("vec_id") % 20 == 0, k=7)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_neighbours_with_all_cells_are_exact(spark):
    rows, table = vectors(spark, 400)
    values = np.array([r[1] for r in rows], float)
    got = multi_index.nearest_neighbours(table, F.col("vec_id") % 100 == 0, k=5, share=1.0).toPandas()
    for i in range(0, 401, 100):
        distances = np.sqrt(np.square(values - values[i]).sum(1))
        want = [j for j in np.lexsort((np.arange(len(rows)), distances)) if j != i][:5]
        own = got[got.query_id == i].sort_values("rank")
        assert own.vec_id.tolist() == want and np.allclose(own.score, distances[want], rtol=1e-12)
    assert multi_index.nearest_neighbours(table.limit(0), F.col("vec_id") % 100 == 0).count() == 0


def test_cells_come_in_the_order_of_their_distance():
    rng = np.random.default_rng(4)
    a, b = rng.random(6), rng.random(5)
    cells = multi_index.nearest_cells(a, b, np.ones(30, int), 30)
    assert cells == np.argsort((a[:, None] + b).ravel(), kind="stable").tolist()


def test_rules_decide_before_the_model(spark):
    urls = ["http://A.example.com/en/1", "https://www.example.com/en/2?q", "http://x.net/fr/3#t", "http://net/es/", "http://other.org/a", "http://badnet/es/1", None, "nothing"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, text string")
    judged = url_filter.judge_urls(pages, ("com/", "www.example.com/en/"), ("example.com/en/", "net/es/", "net/fr/"))
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judged.collect()}
    assert got[0] == ("a.example.com", "/en/1", "example.com/en/", "block")
    assert got[1] == ("www.example.com", "/en/2", "www.example.com/en/", "allow")
    assert got[2][2:] == ("net/fr/", "block") and got[3][2:] == ("net/es/", "block")
    assert got[5][2] is None and got[6] == got[7] == ("", "", None, "allow")
    assert url_filter.judge_urls(pages.limit(0), ("com/",), ("net/es/",)).count() == 0


def test_model_tells_unruled_urls_apart(spark):
    urls = [f"http://{'cheap-pills' if i % 2 else 'library'}{i}.{'net' if i % 2 else 'com'}/page/{i}" for i in range(400)]
    urls += [f"http://{'cheap-pills' if i % 2 else 'library'}{i}.org/page/{i}" for i in range(100)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    judged = url_filter.judge_urls(pages, ("com/",), ("net/",)).where("rule is null").collect()
    assert np.mean([(r["verdict"] == "block") == (r["page_id"] % 2 == 1) for r in judged]) > 0.9


def url_of(rng, bad: bool, i: int) -> str:
    """A made-up URL. Nine in ten of its words come from those that its kind prefers; three in four URLs show their kind in the host."""
    word = lambda: WORDS[rng.integers(5000) + 5000 * (bad ^ (rng.random() < 0.1))]
    return f"http://{word()}.{('net' if bad else 'com') if i % 4 else 'org'}/{word()}/{word()}?q={word()}"


def plain_scores(urls: list[str], rejected: dict[str, bool]) -> dict[str, float]:
    """Scores from counts in dictionaries; ``rejected`` holds the URLs that are counted."""
    size, counts = url_filter.LONGEST, {False: Counter(), True: Counter()}
    pad = "\n" * (size - 1)
    for url, label in rejected.items():
        for end in range(size, len(url) + size):
            for n in range(size):
                gram = (pad + url)[end - n - 1 : end]
                counts[label][gram] += 1
                counts[label]["context", gram[:-1]] += 1

    def chance(label: bool, gram: str) -> float:
        shorter = chance(label, gram[1:]) if len(gram) > 1 else url_filter.UNIFORM
        return (counts[label][gram] + url_filter.BACKOFF * shorter) / (counts[label]["context", gram[:-1]] + url_filter.BACKOFF)

    grams = {u: [(pad + u)[i : i + size] for i in range(len(u))] for u in urls}
    return {u: sum(math.log(chance(True, g) / chance(False, g)) for g in gs) / len(gs) for u, gs in grams.items()}


def test_url_scores_match_plain_counts_with_common_and_rare_strings(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "COMMON", 0.005)
    rng = np.random.default_rng(5)
    urls = [url_of(rng, i % 2 == 0, i) for i in range(300)] + ["http://é漢😀.org/ü?ß", "x", "no scheme " * 3000]
    labels = {u: i % 2 == 0 for i, u in enumerate(urls[:200])}
    table = spark.createDataFrame([(i, u, labels.get(u)) for i, u in enumerate(urls)], "id long, text string, rejected boolean")
    got = {r["id"]: r["url_score"] for r in url_filter.score_urls(table).collect()}
    want = plain_scores(urls, labels)
    assert len(got) == len(urls)
    np.testing.assert_allclose([got[i] for i in range(len(urls))], [want[u] for u in urls], atol=1e-8)


def test_url_verdicts_stay_right_with_many_different_urls(spark):
    rng = np.random.default_rng(6)
    bad = [i % 8 < 4 for i in range(40000)]
    pages = spark.createDataFrame([(i, url_of(rng, b, i)) for i, b in enumerate(bad)], "page_id long, url string")
    judged = url_filter.judge_urls(pages, ("com/",), ("net/",)).where("rule is null").select("page_id", "verdict").collect()
    right = np.mean([(r["verdict"] == "block") == bad[r["page_id"]] for r in judged])
    assert len(judged) == 10000 and right > 0.85, right
