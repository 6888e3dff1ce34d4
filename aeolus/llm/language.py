"""Language of a text by a small convolutional network over its bytes.

Filters of several widths slide over a window of bytes, each filter's strongest
answer in the window is kept, and a softmax turns these into language chances. A
text's chances are the mean over all its windows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeolus.llm.frames import stored
from aeolus.llm.quality import labelled_sample

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
STEP = 32  # windows at once, so that the answers stay in a processor's cache
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}").search


def windows(text: str) -> np.ndarray:
    """All UTF-8 bytes of a lower-cased text in rows of ``WINDOW``; the last row is filled up with zeros."""
    data = np.frombuffer(text.lower().encode(), np.uint8)
    out = np.zeros((max(1, -(-len(data) // WINDOW)), WINDOW), np.uint8)
    out.reshape(-1)[:len(data)] = data
    return out


@dataclass
class LanguageModel:
    """One table per width: for each place in a filter and each byte, every filter's share of its answer."""

    languages: list[str]
    tables: list[np.ndarray]  # (width, 256, FILTERS)
    bias: np.ndarray          # (len(WIDTHS) * FILTERS,)
    dense: np.ndarray         # (len(WIDTHS) * FILTERS, languages)

    def answers(self, rows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Strongest answer of every filter in every window, and where it was."""
        best, places = [], []
        for table in self.tables:
            span = rows.shape[1] - len(table) + 1
            out = table[0].take(rows[:, :span], axis=0)
            for k in range(1, len(table)):
                out += table[k].take(rows[:, k:k + span], axis=0)
            best.append(out.max(axis=1))
            places.append(out)
        return np.maximum(np.concatenate(best, axis=1) + self.bias, 0), places

    def chances(self, rows: np.ndarray) -> np.ndarray:
        return softmax(self.answers(rows)[0] @ self.dense)

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Likeliest language and its chance; ``und`` and 0 for a null text or one without letters."""
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        held: dict[int, np.ndarray] = {}

        def settle() -> None:
            ends = np.cumsum([0, *map(len, held.values())])
            rows = np.concatenate([*held.values()])
            found = np.concatenate([self.chances(rows[i:i + STEP]) for i in range(0, len(rows), STEP)])
            for i, mean in zip(held, np.add.reduceat(found, ends[:-1], axis=0) / np.diff(ends)[:, None]):
                names[i], scores[i] = self.languages[int(mean.argmax())], min(1.0, float(mean.max()))
            held.clear()

        if self.languages:
            for i, text in enumerate(texts):
                if text is not None and LETTER(text):
                    held[i] = windows(text)
                    if len(held) == 256:
                        settle()
            if held:
                settle()
        return names, scores


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(rows: list[tuple[str, str]], *, passes: int = 1, batch: int = 64, rate: float = 0.01,
          seed: int = 42) -> LanguageModel:
    """Fit ``(text, language)`` rows with Adam, on all windows of each text.

    Texts without letters teach nothing. Without rows every text is ``und``.
    """
    rows = [(t, lang) for t, lang in rows if t and lang and LETTER(t)]
    languages = sorted({lang for _, lang in rows})
    rng = np.random.default_rng(seed)
    model = LanguageModel(languages,
                          [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
                          np.zeros(len(WIDTHS) * FILTERS, np.float32),
                          rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32))
    if not rows:
        return model
    data, labels = [], []
    for text, lang in rows:
        own = windows(text)
        data.append(own)
        labels += [languages.index(lang)] * len(own)
    data, labels = np.concatenate(data), np.array(labels)
    weights = [*model.tables, model.bias, model.dense]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(passes):
        order = rng.permutation(len(data))
        for at in range(0, len(order), batch):
            x, y = data[order[at:at + batch]], labels[order[at:at + batch]]
            hidden, places = model.answers(x)
            error = softmax(hidden @ model.dense)
            error[np.arange(len(y)), y] -= 1
            error /= len(y)
            back = (error @ model.dense.T) * (hidden > 0)
            gradients = []
            for i, (table, out) in enumerate(zip(model.tables, places)):
                own, at_best = back[:, i * FILTERS:(i + 1) * FILTERS], out.argmax(axis=1)
                gradient = np.zeros_like(table)
                for k in range(len(table)):
                    np.add.at(gradient[k], (np.take_along_axis(x, at_best + k, axis=1), np.arange(FILTERS)), own)
                gradients.append(gradient)
            gradients += [back.sum(axis=0), hidden.T @ error]
            step += 1
            for w, g, m, v in zip(weights, gradients, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return model


def known_rows(docs: DataFrame, max_rows: int = 3000) -> list[tuple[str, str]]:
    """``text`` and non-null ``lang`` of ``docs``; more than ``max_rows`` rows are sampled."""
    known = docs.where("lang IS NOT NULL").select("doc_id", "lang")
    return labelled_sample(docs.select("doc_id", "text"), known, max_rows, "text", "lang")


def fit_language(docs: DataFrame) -> LanguageModel:
    """Train on the rows of ``docs`` whose language is known."""
    return train(known_rows(docs))


def train_filter(rows: list[tuple[str, str]], seed: int = 42) -> tuple[LanguageModel, float]:
    """A model that also knows text without a language, and the chance of that which a clean text may have.

    Such text is learnt from the rows' own letters in random order. Every fourth
    row is held out: none of these would be rejected. The fewer they are, the
    nearer to certainty the model must be to reject a text.
    """
    rng = np.random.default_rng(seed)
    held_out, learnt = rows[::4], [row for i, row in enumerate(rows) if i % 4]
    noise = [("".join(rng.permutation([*text])), UNKNOWN) for text, _ in learnt[::2]]
    model = train(learnt + noise, seed=seed)
    found = zip(*model.predict([text for text, _ in held_out]))
    most = max([0.5, *(score for name, score in found if name == UNKNOWN)])
    return model, most + (1 - most) / len(held_out) ** 0.5


def language(text: Column, model: LanguageModel) -> Column:
    """``(lang_pred, score)`` of each whole text."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)  # 150 KB, whatever the data

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores = shared.value.predict([*texts])
        return pd.DataFrame({"lang_pred": names, "score": scores})
    return predict(text)


def with_known_language(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text has a language: those without any letter go, and those the model rejects.

    Where no row has a ``lang`` to learn from, every text with letters stays.
    """
    rows = [(text, lang) for text, lang in known_rows(docs) if text and LETTER(text) and lang not in ("", UNKNOWN)]
    if not rows:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    model, most = train_filter(rows)
    found = language(F.col("text"), model)
    return docs.where(F.when(found["lang_pred"] == UNKNOWN, found["score"].between(1e-9, most)).otherwise(True))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a model that never saw the held-out quarter."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = stored(spark, data_dir, "documents")
    model = fit_language(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))
