"""URL verdicts from rules, and from a language model where no rule fits.

Two character models are counted, one on the URLs that rules accept and one on
those that they reject. Contexts of every length up to a limit back each other up, so the
model looks back as far as it has seen. A URL is rejected if it is likelier under
the second model by more, per character, than a threshold calibrated on
labelled URLs that the models were not counted on.

The models are tables with a row for every different string of characters, so they grow
with the URLs and no two strings share a count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickline.llm.common import hold, renamed, restored, staged

# Characters in the longest string that is counted (the last one and its context), weight of the
# shorter context's estimate, and a character's chance without any context.
LONGEST, BACKOFF, UNIFORM = 6, 2.0, 1 / 256
# Labelled URLs are dealt into so many parts, one of which calibrates; scores are counted in bins of this width.
PARTS, BIN = 5, 0.01
# Weights are added as whole numbers of this unit, so that their order doesn't matter.
UNIT = 1e-9
# A string with at least this share of all places is common. There can be at most 10,000 of them, which every worker can hold.
COMMON = 1e-4


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host after the first ``://`` and the path after it; both are empty for null or without ``://``."""
    text = F.coalesce(url.cast("string"), F.lit(""))
    return lower_ascii(F.regexp_extract(text, r"(?s)^.*?://([^/?#]*)", 1)), F.regexp_extract(text, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of the rules (``host/path``) that fits: its host or a subdomain, and a path that starts with its own; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, start = rule.partition("/")
        fits = (F.concat(F.lit("."), host).endswith(f".{name}")) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _windows(urls: DataFrame, *keep: str) -> DataFrame:
    """One row per character of ``text``: ``keep`` and ``gram``, the character with those before it; line feeds stand before the first."""
    padded = hold(urls, *keep, chars=F.split(F.concat(F.lit("\n" * (LONGEST - 1)), "text"), ""))
    ends = F.sequence(F.lit(1), F.size("chars") - LONGEST + 1)
    return padded.select(*keep, F.explode(F.transform(ends, lambda i: F.array_join(F.slice("chars", i, LONGEST), ""))).alias("gram"))


def gram_weights(urls: DataFrame) -> DataFrame:
    """How much likelier each ``gram`` of the ``urls`` makes its last character under the model of rejected URLs.

    ``urls`` has ``text`` and ``rejected``, which is null for those that the
    models aren't counted on. ``weight`` is the difference of the logarithms in
    whole ``UNIT``, ``times`` counts the gram's places in all texts.

    A context has at most as many continuations as there are characters, so no key of these joins and windows is hot.
    """
    seen = lambda rejected: F.count_if(F.col("rejected") == F.lit(rejected))
    counted = _windows(urls, "rejected").groupBy("gram").agg(seen(False).alias("accepted"), seen(True).alias("refused"), F.count(F.lit(1)).alias("times"))
    endings = F.transform(F.sequence(F.lit(1), F.lit(LONGEST)), lambda n: F.struct(n.alias("size"), F.substring("gram", -n, n).alias("ending")))
    sums = [F.sum(c).alias(c) for c in ("accepted", "refused", "times")]
    levels = counted.select("accepted", "refused", "times", F.inline(endings)).groupBy("size", "ending").agg(*sums)
    context = Window.partitionBy("size", F.substring("ending", F.lit(1), F.col("size") - 1))
    levels = levels.select("*", *[F.sum(c).over(context).alias(f"{c}_context") for c in ("accepted", "refused")])
    levels = staged(levels, "url-filter")

    def chance(model: str, shorter: Column) -> Column:
        return (F.col(model) + BACKOFF * shorter) / (F.col(f"{model}_context") + BACKOFF)

    models = {"accepted": "p_accepted", "refused": "p_refused"}
    found = levels.where("size = 1").select("ending", "times", *[chance(m, F.lit(UNIFORM)).alias(p) for m, p in models.items()])
    for size in range(2, LONGEST + 1):
        shorter = found.select(F.col("ending").alias("shorter"), *[F.col(p).alias(f"{p}_shorter") for p in models.values()])
        longer = levels.where(F.col("size") == size).withColumn("shorter", F.substring("ending", 2, size - 1))
        found = longer.join(shorter, "shorter").select("ending", "times", *[chance(m, F.col(f"{p}_shorter")).alias(p) for m, p in models.items()])
    weight = F.round((F.log("p_refused") - F.log("p_accepted")) / UNIT).cast("long")
    return found.select(F.col("ending").alias("gram"), "times", weight.alias("weight"))


def score_urls(urls: DataFrame) -> DataFrame:
    """``id`` and ``url_score`` of every text in ``urls`` (``id``, ``text``, ``rejected``): its mean weight per character.

    Common grams are looked up where the text is, and their weights added up
    there. Only the rare ones are shuffled to the table of weights.
    """
    weights = staged(gram_weights(urls), "url-filter")
    places = weights.agg(F.sum("times")).first()[0] or 0
    common = F.broadcast(weights.where(F.col("times") >= COMMON * places).select("gram", "weight"))
    rare = weights.where(F.col("times") < COMMON * places).select("gram", "weight")
    grams = _windows(urls, "id")
    added = [F.sum("weight").alias("weight"), F.count(F.lit(1)).alias("n")]
    near = grams.join(common, "gram").groupBy("id").agg(*added)
    far = grams.join(common, "gram", "left_anti").join(rare, "gram").groupBy("id").agg(*added)
    return near.unionAll(far).groupBy("id").agg((F.sum("weight") * UNIT / F.sum("n")).alias("url_score"))


def _threshold(bins: list) -> float:
    """The score with the least sum of both labels' error shares, halfway to the next one seen; infinite without both labels."""
    totals = {label: sum(b["n"] for b in bins if b["rejected"] == label) for label in (True, False)}
    if not all(totals.values()):
        return float("inf")
    missed, wrong, best = 0.0, 1.0, (1.0, min(b["bin"] for b in bins) * BIN)
    seen = sorted({b["bin"] for b in bins})
    for at, following in zip(seen, [*seen[1:], seen[-1] + 1], strict=True):
        missed += sum(b["n"] for b in bins if b["bin"] == at and b["rejected"]) / totals[True]
        wrong -= sum(b["n"] for b in bins if b["bin"] == at and not b["rejected"]) / totals[False]
        best = min(best, (missed + wrong, (at + 1 + following) / 2 * BIN))
    return best[1]


def judge_urls(pages: DataFrame, allow: Sequence[str], block: Sequence[str], url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` (``allow`` or ``block``) and ``url_score``.

    The longest rule that fits decides. Elsewhere the URL is blocked if its
    ``url_score``, by how much likelier the model of rejected URLs makes each of
    its characters, is above the calibrated threshold. The models read the whole URL, its query
    string and fragment too, with A-Z in lower case. Every different URL with a rule
    takes part once: a fifth calibrates, the models are counted on the rest. A null or empty URL
    scores zero and is allowed unless a rule fits, and so is
    every URL if the models or the threshold lack accepted or rejected ones. An empty table gives an
    empty result. Input columns with a result's name are replaced.
    """
    url = F.col(f"`{url_col}`")
    host, path = host_and_path(url)
    rows = renamed(pages, host=host, path=path, text=lower_ascii(F.coalesce(url.cast("string"), F.lit(""))))
    rows = rows.withColumn("rule", longest_rule(F.col("host"), F.col("path"), [*allow, *block]))
    # URLs that differ in case only can have different rules; one that rejects any of them counts.
    texts = rows.where("text <> ''").groupBy("text").agg(F.max(F.col("rule").isin(*block)).alias("label"))
    texts = texts.withColumn("held", F.pmod(F.xxhash64("text"), F.lit(PARTS)) == 0)
    texts = staged(texts.withColumn("id", F.monotonically_increasing_id()), "url-filter")
    scores = score_urls(texts.select("id", "text", F.when(~F.col("held"), F.col("label")).alias("rejected")))
    texts = staged(texts.join(scores, "id"), "url-filter")

    labels = texts.where("label is not null").groupBy("held", F.col("label").alias("rejected"), F.floor(F.col("url_score") / BIN).alias("bin"))
    bins = labels.agg(F.count(F.lit(1)).alias("n")).collect()
    learned = len({b["rejected"] for b in bins if not b["held"]}) == 2
    limit = _threshold([b for b in bins if b["held"]])
    rows = rows.join(texts.select("text", F.col("url_score").alias("found")), "text", "left").withColumn("url_score", F.coalesce("found", F.lit(0.0)))
    guess = (F.col("url_score") > limit) & (F.col("text") != "") & F.lit(learned)
    verdict = F.when(F.when(F.col("rule").isNotNull(), F.col("rule").isin(*block)).otherwise(guess), "block").otherwise("allow")
    return restored(rows, pages.columns, **{c: F.col(c) for c in ("host", "path", "rule")}, verdict=verdict, url_score=F.col("url_score"))
