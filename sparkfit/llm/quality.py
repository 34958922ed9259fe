"""Document quality by pairwise ranking: scores learned from which of two documents is the better one."""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfit.llm.links import stored
from sparkfit.operators.running import rows_at

#: Documents of the commoner class are compared in blocks of about this many, each with at least about so many of the rarer class.
BLOCK, OPPONENTS = 200, 16
RIDGE, MAX_PASSES = 1e-4, 50
#: A document at the learned threshold gets this score.
THRESHOLD_SCORE = 0.3
_CLASSES = [string.ascii_lowercase, string.ascii_uppercase, string.digits, " ", "\n", *string.punctuation]
_CLASS_OF = np.full(256, len(_CLASSES))  # bytes of letters beyond ASCII share the last class
for _at, _characters in enumerate(_CLASSES):
    _CLASS_OF[list(_characters.encode())] = _at


class Ranking(NamedTuple):
    """Weights of the features, and the ranking value from which documents count as good."""
    weights: list[float]
    threshold: float


def features(text: str | None) -> np.ndarray:
    """How a text is written: its length, the shares of each kind of character, and how its words and lines repeat."""
    raw = (text or "").encode()
    size = max(1, len(raw))
    shares = np.bincount(_CLASS_OF, np.bincount(np.frombuffer(raw, np.uint8), minlength=256), len(_CLASSES) + 1) / size
    words, lines = (text or "").split(), (text or "").split("\n")
    wordy = [len(raw) / max(1, len(words)), len(set(words)) / math.sqrt(max(1, len(words))), len(set(lines)) / len(lines)]
    return np.concatenate([np.log1p(200 * shares), np.log1p([*wordy, len(raw)])])


def _pair_sums(blocks: Iterator[pd.DataFrame], weights: np.ndarray) -> Iterator[pd.DataFrame]:
    """Sums over all pairs of a good and a bad document in the same block: pairs, loss, slope, curvature."""
    width = len(weights)
    sums = np.zeros(2 + width + width * width)
    for batch in blocks:
        for good, bad in zip(batch["good"], batch["bad"]):
            good, bad = np.stack(good), np.stack(bad)
            lead = (good @ weights)[:, None] - bad @ weights
            wrong = 1 / (1 + np.exp(np.clip(lead, -500, 500)))
            curve = wrong * (1 - wrong)
            crossed = good.T @ curve @ bad
            slope = bad.T @ wrong.sum(axis=0) - good.T @ wrong.sum(axis=1)
            bend = (good.T * curve.sum(axis=1)) @ good + (bad.T * curve.sum(axis=0)) @ bad - crossed - crossed.T
            sums += np.concatenate([[lead.size, np.logaddexp(0, -lead).sum()], slope, bend.ravel()])
    yield pd.DataFrame({"at": np.arange(len(sums)), "value": sums})


def _preferences(blocks: DataFrame, width: int) -> np.ndarray:
    """Weights with the least mean logistic loss over all pairs of ``blocks(good, bad)``, by Newton steps."""
    best, weights, step, height = np.zeros(width), np.zeros(width), np.zeros(width), math.inf
    for _ in range(MAX_PASSES):
        parts = blocks.mapInPandas(lambda batches, w=weights: _pair_sums(batches, w), "at int, value double")
        sums = np.array([r[1] for r in sorted(parts.groupBy("at").agg(F.sum("value")).collect())])
        sums = sums[1:] / max(1.0, sums[0])
        now = sums[0] + RIDGE / 2 * weights @ weights
        if now <= height + 1e-12:
            best, height = weights, now
            step = -np.linalg.solve(sums[1 + width:].reshape(width, width) + RIDGE * np.eye(width), sums[1:1 + width] + RIDGE * best)
        else:
            step = step / 2
        weights = best + step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def learn_ranking(docs: DataFrame, labels: DataFrame | None = None) -> Ranking:
    """Learns a ranking from all rows of ``docs(doc_id, text, label)`` with label 1 for good documents, 0 for bad ones.

    The labels may come as a table of their own, ``labels(doc_id, label)``: then texts are described where they lie, and
    only the descriptions are moved. Good documents are preferred to bad ones (the Bradley-Terry model): hashes deal
    documents of both kinds into blocks, and logistic loss on the differences of their features, over all pairs within a
    block, gives the weights. The threshold lets as many documents fall below it as are bad. Without both kinds all
    documents rank alike, above the threshold if none is bad.
    """
    @F.pandas_udf("array<double>")
    def described(texts: pd.Series) -> pd.Series:
        return texts.map(features)

    known = docs.select("doc_id", *(["label"] if labels is None else []), described("text").alias("x"))
    known = stored(known if labels is None else known.join(labels, "doc_id"), "quality-features")
    counts = known.agg(F.count("*").alias("all"), F.coalesce(F.sum("label"), F.lit(0)).alias("good")).first()
    good, bad = counts["good"], counts["all"] - counts["good"]
    width = len(features(""))
    if not good or not bad:
        return Ranking([0.0] * width, 1.0 if bad else -1.0)

    # The rarer class is repeated if there are too few of it for all blocks.
    blocks = -(-max(good, bad) // BLOCK)
    copies = F.when(F.col("label") == int(good <= bad), -(-OPPONENTS * blocks // min(good, bad))).otherwise(1)
    dealt = known.select("label", "x", F.explode(F.sequence(F.lit(1), copies)).alias("copy"), "doc_id")
    one_kind = lambda label: F.collect_list(F.when(F.col("label") == label, F.col("x")))
    together = stored(dealt.groupBy(F.pmod(F.xxhash64("doc_id", "copy"), F.lit(blocks)).alias("block"))
                      .agg(one_kind(1).alias("good"), one_kind(0).alias("bad")).where("size(good) > 0 and size(bad) > 0"), "quality-blocks")
    weights = [float(w) for w in _preferences(together.select("good", "bad"), width)]
    value = F.aggregate(F.zip_with("x", F.array(*map(F.lit, weights)), lambda x, w: x * w), F.lit(0.0), lambda total, v: total + v)
    at = docs.sparkSession.createDataFrame([(bad,)], "position long")
    return Ranking(weights, rows_at(known.select(value.alias("value")), "value", at).first()["value"])


def quality(text: Column, ranking: Ranking) -> Column:
    """A text's quality from 0 to 1; ``THRESHOLD_SCORE`` and more is above the ranking's threshold. A null text counts as empty."""
    weights = np.array(ranking.weights)
    at_threshold = math.log(THRESHOLD_SCORE / (1 - THRESHOLD_SCORE))

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        values = np.array([features(text) @ weights for text in texts], dtype=float)
        return pd.Series(1 / (1 + np.exp(-np.clip(values - ranking.threshold + at_threshold, -50, 50))))

    return scored(text)
