"""Text quality by logistic regression over hashed words and word pairs.

Training follows the regularised leader (FTRL-proximal): every weight has its own
learning rate, and weights without enough evidence stay exactly zero. A score is
a sparse dot product over the whole text.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeolus.llm.frames import stored
from aeolus.llm.words import REPEAT, pair_hashes, slots, word_hashes

BITS = 18
# A text's features are shares of its words and pairs, scaled so that learning rates near 1 suit them.
SCALE = 20.0


def features(text: str | None) -> np.ndarray:
    """Table places of a text's words and pairs, repeats included.

    A word that follows itself also counts as a repeat, whichever word it is.
    """
    words = word_hashes(text)
    again = np.full(np.count_nonzero(words[1:] == words[:-1]), REPEAT, np.uint32)
    return slots(np.concatenate([words, pair_hashes(words), again]), BITS)


@dataclass
class QualityModel:
    """Weights of the hashed features, and the score of a text that has none."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        places = features(text)
        margin = self.bias + (SCALE * float(self.weights[places].mean()) if len(places) else 0.0)
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def train(rows: Iterable[tuple[str | None, int]], *, passes: int = 4, alpha: float = 1.0, beta: float = 1.0,
          l1: float = 0.02, l2: float = 0.01) -> QualityModel:
    """Fit labelled ``(text, 0 or 1)`` rows one at a time, in the order given, ``passes`` times.

    Without rows every text scores one half.
    """
    def shares(text: str | None) -> tuple[np.ndarray, np.ndarray]:
        places, counts = np.unique(features(text), return_counts=True)
        return np.append(places, 1 << BITS), np.append(SCALE * counts / max(1, counts.sum()), 1.0)  # the last is the bias

    examples = [(*shares(text), label) for text, label in rows]
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((beta + np.sqrt(n)) / alpha + l2)

    for _ in range(passes):
        for places, values, label in examples:
            w = weights(z[places], n[places])
            gradient = (1 / (1 + np.exp(-np.clip(w @ values, -30, 30))) - label) * values
            rate = (np.sqrt(n[places] + gradient ** 2) - np.sqrt(n[places])) / alpha
            z[places] += gradient - rate * w
            n[places] += gradient ** 2
    w = weights(z, n)
    return QualityModel(w[:-1].astype(np.float32), float(w[-1]))


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int, *columns: str,
                    max_bytes: int = 256_000_000) -> list:
    """At most ``max_rows`` rows of ``docs`` joined with ``labels`` on ``doc_id``, chosen and ordered by hash.

    Only ids are compared to choose them, so texts are read but never shuffled. Of
    the rows chosen, those come that together have no more than ``max_bytes`` of text.
    """
    chosen = (labels.join(docs.select("doc_id"), "doc_id").dropDuplicates(["doc_id"])
              .withColumn("place", F.xxhash64(F.lit(7), "doc_id")).orderBy("place", "doc_id").limit(max_rows))
    size = F.sum(F.coalesce(F.octet_length("text"), F.lit(0))).over(Window.orderBy("place", "doc_id"))
    rows = docs.join(F.broadcast(chosen), "doc_id").withColumn("so_far", size).where(F.col("so_far") <= max_bytes)
    rows = rows.select("place", *columns).collect()
    return [tuple(r)[1:] for r in sorted(rows, key=lambda r: (r[0], str(r)))]


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 6000) -> QualityModel:
    """Train on documents whose ``quality`` is labelled; more than ``max_rows`` are sampled."""
    known = labels.where("quality IN (0, 1)").select("doc_id", "quality")
    return train(labelled_sample(docs.select("doc_id", "text"), known, max_rows, "text", "quality"))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Chance that a whole text is of good quality; null and empty texts get the model's bias."""
    spark = SparkSession.getActiveSession()
    shared = spark.sparkContext.broadcast(model)  # 1 MB, whatever the data

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")
    return score(text)


def good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores ``least`` or more; all columns and repeated rows stay."""
    return docs.where(quality_score(F.col("text"), fit_quality(docs, labels)) >= least)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, by a model that never saw the held-out third."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs, labels = stored(spark, data_dir, "documents"), stored(spark, data_dir, "labels")
    model = fit_quality(docs, labels.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
