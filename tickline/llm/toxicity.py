"""Toxicity scores from subword embeddings.

Every character n-gram has an embedding. The embeddings in a passage are
averaged and go through a linear softmax, and a text's odds are the sum of
its passages' odds, so one toxic passage in a long text counts. Embeddings and
softmax are trained together. An unseen misspelling shares most n-grams, and so
most of its vector, with the word it stands for.

Many clean passages add up too. How much they do is measured on clean texts kept
out of the training, and a text's odds are taken relative to that, so a
long clean text isn't toxic for its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickline.llm.common import renamed, restored

SUBWORDS = (3, 4, 5)
BUCKET_BITS, DIMENSIONS = 18, 8
# Bytes from one passage's start to the next; a passage is two such steps, so words at a border are whole in one of them.
STEP = 128
EPOCHS, BATCHES = 12, 8
# Step sizes for the embeddings, the softmax and its bias, in units of their gradients' usual norm.
RATES = (60.0, 0.1, 0.1)
# Bounds of the training sample: rows per label and bytes of text.
SAMPLED_ROWS, SAMPLED_BYTES = 2500, 8_000_000
# One in so many clean texts of the sample tells what clean passages add up to, with so many standard deviations of room.
MEASURED, ROOM = 5, 4.0


def _buckets(text: str) -> np.ndarray:
    """Buckets of the n-grams that start in each step of the text, one row per step.

    A row holds every bucket once; repetitions and the last row's padding
    have the bucket after the last, whose embedding stays zero.
    """
    raw = np.frombuffer(b" " + text.encode("utf-8", "replace").lower() + b" " * max(SUBWORDS), np.uint8).astype(np.uint32)
    n = len(raw) - max(SUBWORDS)
    rows = np.full((len(SUBWORDS), -(-n // STEP) * STEP), 1 << BUCKET_BITS, np.uint32)
    rolling = np.zeros(n, np.uint32)
    for i in range(max(SUBWORDS)):
        rolling = rolling * np.uint32(0x01000193) + raw[i : i + n] + np.uint32(1)
        if i + 1 in SUBWORDS:
            rows[SUBWORDS.index(i + 1), :n] = (rolling ^ (rolling >> np.uint32(15))) * np.uint32(0x9E3779B1) >> np.uint32(32 - BUCKET_BITS)
    steps = np.sort(rows.reshape(len(SUBWORDS), -1, STEP).transpose(1, 0, 2).reshape(-1, len(SUBWORDS) * STEP), axis=1)
    steps[:, 1:][steps[:, 1:] == steps[:, :-1]] = 1 << BUCKET_BITS
    return steps


def _odds(steps: np.ndarray, weights: np.ndarray, bias: float) -> np.ndarray:
    """Log odds of each passage: its n-grams' mean weight and the bias. A shorter text is padded with zero vectors."""
    sums = weights[steps].sum(axis=1, dtype=np.float64)
    return (sums[:-1] + sums[1:] if len(sums) > 1 else sums) / (2 * steps.shape[1]) + bias


@dataclass(frozen=True)
class Model:
    """One weight per bucket (its embedding times the softmax's difference), the bias, and a clean passage's odds: mean and deviation."""

    weights: np.ndarray
    bias: float
    usual: float = 0.0
    spread: float = 0.0

    def score(self, text: str | None) -> float:
        """Probability that ``text`` is toxic: its passages' odds in all, over one and what as many clean ones may have."""
        odds = _odds(_buckets(text or ""), self.weights, self.bias)
        clean = len(odds) * self.usual + ROOM * self.spread * np.sqrt(len(odds))
        return float(1 / (1 + np.exp(-np.clip(np.logaddexp.reduce(odds) - np.log1p(clean), -50, 50))))


def fit_texts(texts: list[str], labels: list[int]) -> Model:
    """Trains on all texts but some clean ones, which then show what clean passages add up to."""
    clean = [i for i, label in enumerate(labels) if label == 0]
    kept = set(clean[::MEASURED]) if len(clean) > MEASURED else set()
    trained = [i for i in range(len(texts)) if i not in kept]
    weights, bias = train([texts[i] for i in trained], [labels[i] for i in trained])
    if not kept:
        return Model(weights, bias)
    odds = np.exp(np.clip(np.concatenate([_odds(_buckets(texts[i]), weights, bias) for i in sorted(kept)]), -50, 0))
    return Model(weights, bias, float(odds.mean()), float(odds.std()))


def train(texts: list[str], labels: list[int], seed: int = 0) -> tuple[np.ndarray, float]:
    """Fits embeddings and softmax with Adam; returns one weight per bucket and the bias.

    Both labels weigh alike in all, however often each occurs. Without both
    there is nothing to learn: all weights are zero and the bias says the label
    that there is, 0 if there is none.
    """
    rng, labels = np.random.default_rng(seed), np.asarray(labels, np.float64)
    if len(set(labels)) < 2:
        return np.zeros((1 << BUCKET_BITS) + 1, np.float32), 50.0 if labels.any() else -50.0
    # Zero, so that an n-gram that the sample lacks has no say.
    buckets = (1 << BUCKET_BITS) + 1
    embeddings = np.zeros((buckets, DIMENSIONS), np.float32)
    softmax = rng.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.array([0.0, -4.0], np.float32)
    weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    grams = [_buckets(t) for t in texts]
    params, step = [embeddings, softmax, bias], 0
    moments = [[np.zeros_like(p), 0.0] for p in params]
    for _ in range(EPOCHS):
        for some in np.array_split(rng.permutation(len(texts)), min(BATCHES, len(texts))):
            gram_scores = embeddings @ (softmax[:, 1] - softmax[:, 0])
            spreads, pull_bias = [], 0.0
            for i in some:
                odds = _odds(grams[i], gram_scores, bias[1] - bias[0])
                total = np.logaddexp.reduce(odds)
                error = weight[i] * (1 / (1 + np.exp(-total)) - labels[i]) / len(some)
                by_passage, each = error * np.exp(odds - total), np.zeros(len(grams[i]))
                each[: len(odds)] += by_passage
                if len(each) > 1:
                    each[1:] += by_passage
                spreads.append(np.repeat(each / (2 * grams[i].shape[1]), grams[i].shape[1]))
                pull_bias += error
            pull = np.bincount(np.concatenate([grams[i].ravel() for i in some]), np.concatenate(spreads), buckets)
            pull[-1] = 0
            pull = pull.astype(np.float32)
            towards = embeddings.T @ pull
            difference = softmax[:, 1] - softmax[:, 0]
            step += 1
            slopes = [np.outer(pull, difference), np.stack((-towards, towards), 1), np.array([-pull_bias, pull_bias], np.float32)]
            for k, (p, g) in enumerate(zip(params, slopes, strict=True)):
                m, v = moments[k]
                m += 0.1 * (g - m)
                moments[k][1] = v = v + 0.01 * (float(np.square(g).sum()) - v)
                p -= RATES[k] * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-12)
    return embeddings @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0])


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Model:
    """Trains on a bounded random sample of the labelled ``docs``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; other rows don't count, and
    a 1 wins where a document has both). The sample has up to ``SAMPLED_ROWS``
    rows of each label and ``SAMPLED_BYTES`` of text: a text that no longer
    fits is passed over. Only the fitted weights, 1 MB, reach the driver.
    """
    marks = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    marks = marks.select(F.col("doc_id").alias("_id"), "toxic", F.xxhash64("doc_id").alias("place"))
    some = [marks.where(f"toxic = {label}").orderBy("place", "_id").limit(SAMPLED_ROWS) for label in (0, 1)]
    texts = docs.select(F.col(f"`{id_col}`").alias("_id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    sample = texts.join(F.broadcast(some[0].unionAll(some[1])), "_id").select("place", "text", "toxic")

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chosen, marks, size = [], [], 0
        for frame in frames:
            for text, toxic in zip(frame["text"].fillna(""), frame["toxic"], strict=True):
                if size + len(text.encode("utf-8", "replace")) <= SAMPLED_BYTES:
                    chosen.append(text)
                    marks.append(toxic)
                    size += len(text.encode("utf-8", "replace"))
        model = fit_texts(chosen, marks)
        yield pd.DataFrame({"weights": [model.weights.astype("<f4").tobytes()], "bias": [model.bias], "usual": [model.usual], "spread": [model.spread]})

    ordered = sample.repartition(1).sortWithinPartitions("place", "text")
    fitted = ordered.mapInPandas(run, "weights binary, bias double, usual double, spread double").first()
    if fitted is None:
        return Model(*train([], []))
    return Model(np.frombuffer(fitted["weights"], "<f4"), fitted["bias"], fitted["usual"], fitted["spread"])


def toxicity_score(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Column:
    """A column expression for the probability (0 to 1) that a row's whole text is toxic, learned by ``fit``.

    Null and empty texts have the score of a text without n-grams of its own.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(docs, labels, id_col, text_col))

    @F.pandas_udf("double")
    def scores(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for some in texts:
            yield pd.Series([model.value.score(t) for t in some], dtype="float64")

    return scores(F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")))


def score_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``score`` and ``predicted`` (1 from a score of 0.5, else 0).

    Every row is scored by its text alone, rows with null ids and repeated
    rows too. An empty table gives an empty result. Input columns with a
    result's name are replaced.
    """
    scored = renamed(docs, score=toxicity_score(docs, labels, id_col, text_col))
    return restored(scored, docs.columns, score=F.col("score"), predicted=(F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those whose text scores 0.5 or more; columns stay as they are."""
    scored = renamed(docs, score=toxicity_score(docs, labels, id_col, text_col))
    return restored(scored.where("score < 0.5"), docs.columns)
