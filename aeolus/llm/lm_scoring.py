"""Score documents by cross-entropy difference between two language models.

One model is counted over a target corpus, one over a background corpus, both over
all words and word pairs that occur. A document's score is its loss per word under
the target model less that under the background model: the lower, the more it reads
like the target. A document's own counts are taken off both models before they score
it, so it meets the whole corpus but itself.

Documents are dealt into blocks. A block names each of its words and pairs once,
with its own counts, to the range of the count table they belong to; the range adds
up all blocks' counts and answers with the sums, in the order asked. So the table
grows with the corpus, no machine holds all of it, and a hot word costs one entry a
block. A block sends nothing to ranges of which it has no words, so there are never
more messages than words and pairs, however many blocks and ranges there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from aeolus.llm.frames import free_name, stored
from aeolus.llm.words import word_keys
from aeolus.session import materialise

# Bytes of text in a block, of which a worker needs some thirty times as much memory, and
# bytes of text for each range of the count table.
BLOCK_BYTES, RANGE_BYTES = 4_000_000, 16_000_000
# Weight of a word's own share against the share after the word before it.
PRIOR = 50.0
FIRST, SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def grams(text: str | None) -> np.ndarray:
    """Keys of a text's words (even), in order, and then of its pairs (odd)."""
    words = word_keys(text) & ~np.uint64(1)
    return np.concatenate([words, words[:-1] * FIRST + words[1:] * SECOND | np.uint64(1)])


def joined(parts: list[np.ndarray], kind: type = np.uint64) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *parts])


class Models:
    """Counts of some texts' words and pairs in the target and in all texts, by the place of their key."""

    def __init__(self, keys: np.ndarray, told: pa.Table, totals: dict[str, int]):
        self.is_word, self.totals = keys % np.uint64(2) == 0, totals
        self.target, self.background = (joined(unpacked(told[model], np.int64), np.int64) for model in ("target", "background"))

    def losses(self, places: np.ndarray, in_target: bool) -> list[float]:
        """A text's mean negative logarithm of its words' chances under both models, its own counts taken off."""
        n = (len(places) + 1) // 2
        if not n:
            return [0.0, 0.0]
        kinds, where, own = np.unique(places, return_inverse=True, return_counts=True)
        # Words that no other text has are not in the vocabulary that scores this one.
        vocabulary = self.totals["vocabulary"] - np.count_nonzero(self.is_word[kinds] & (self.background[kinds] == own))
        found = []
        for model, counted in (("target", in_target), ("background", True)):
            words, pairs = np.split((getattr(self, model)[kinds] - own * counted)[where], [n])
            chances = (words + 1.0) / (self.totals[f"{model}_words"] - n * counted + vocabulary + 1)
            chances[1:] = (pairs + PRIOR * chances[1:]) / (np.maximum(words[:-1], pairs) + PRIOR)
            found.append(float(-np.log(chances).mean()))
        return found


def packed(numbers: np.ndarray) -> bytes:
    """All first bytes, then all second ones and so on, which compresses well."""
    return numbers.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(kind).reshape(-1) for data in column.to_pylist()]


def among(ids: pa.ChunkedArray, chosen: pa.ChunkedArray) -> np.ndarray:
    return pc.is_in(ids, chosen, skip_nulls=True).to_numpy().astype(bool)


def count_block(number: int, texts: list[str | None], in_target: np.ndarray, ranges: int) -> pa.Table:
    """A block's keys with their counts in the target and in all texts, a row for every range that has any."""
    found = [grams(text) for text in texts]
    keys, everywhere = np.unique(joined(found), return_counts=True)
    chosen, counts = np.unique(joined([own for own, yes in zip(found, in_target) if yes]), return_counts=True)
    wanted = np.zeros(len(keys), np.int64)
    wanted[np.searchsorted(keys, chosen)] = counts
    ends = np.searchsorted(keys, np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64))
    used = np.flatnonzero(np.diff(ends, prepend=0, append=len(keys)))
    cut = lambda numbers: pa.array([packed(part) for part in np.split(numbers, ends) if len(part)], pa.binary())
    return pa.table({"block": pa.array([number] * len(used), pa.int32()), "range": pa.array(used, pa.int32()),
                     "keys": cut(keys), "target": cut(wanted), "background": cut(everywhere.astype(np.int64))})


def add_up(asked: pa.Table) -> pa.Table:
    """One range of the count table: every block is told the whole corpus's counts of its keys.

    The first row also has the range's share of the models' words and of the vocabulary.
    """
    parts = unpacked(asked["keys"], np.uint64)
    ends = np.cumsum([len(part) for part in parts])
    keys, places = np.unique(np.concatenate(parts), return_inverse=True)
    words = keys % np.uint64(2) == 0
    once = lambda number: pa.array([int(number)] + [0] * (len(parts) - 1), pa.int64())
    out = {"block": asked["block"], "range": asked["range"]}
    for model in ("target", "background"):
        sums = np.bincount(places, np.concatenate(unpacked(asked[model], np.int64)), len(keys)).astype(np.int64)
        out[model] = pa.array([packed(part) for part in np.split(sums[places], ends[:-1])], pa.binary())
        out[f"{model}_words"] = once(sums[words].sum())
    out["vocabulary"] = once(np.count_nonzero(words))
    return pa.table(out)


def score_documents(docs: DataFrame, target_ids: DataFrame, *, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: id, ``n_words``, ``target_loss``, ``background_loss`` (per word) and ``score``.

    ``target_ids`` names the documents that make up the target; all documents are
    the background. A text without words, null included, has losses and score 0.
    Repeated rows count and are scored each; other columns are left out; an empty
    table gives an empty one, and an empty target a target model without counts.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks, ranges = max(tasks, size // BLOCK_BYTES + 1), max(tasks, size // RANGE_BYTES + 1)
    block = free_name(docs, "block")
    number = F.pmod(F.xxhash64(F.lit(13), id_column), F.lit(blocks)).cast("int").alias(block)
    texts = docs.select(number, id_column, text).groupBy(block)
    known = (target_ids.select(F.col(id_column).try_cast(docs.schema[id_column].dataType).alias(id_column))
             .select(number.alias("block"), F.col(id_column).alias("target_id")))

    def count(key: tuple[pa.Scalar, ...], own: pa.Table, target: pa.Table) -> pa.Table:
        return count_block(key[0].as_py(), own[text].to_pylist(), among(own[id_column], target["target_id"]), ranges)

    def score(own: pa.Table, told: pa.Table) -> pa.Table:
        found, in_target = [grams(each) for each in own[text].to_pylist()], among(own[id_column], told["target_id"])
        sizes = np.array([len(each) for each in found], np.int64)
        found = joined(found)
        keys, places = np.unique(found, return_inverse=True)
        del found
        models = Models(keys, told.filter(pc.is_valid(told["range"])).sort_by("range"), totals)
        parts = np.split(places, np.cumsum(sizes)[:-1]) if len(sizes) else []
        target, background = np.array([models.losses(*each) for each in zip(parts, in_target)]).reshape(-1, 2).T
        return pa.table([own[id_column], (sizes + 1) // 2, target, background, target - background], names=result.names)

    result = StructType([docs.schema[id_column], StructField("n_words", LongType()),
                         *(StructField(name, DoubleType()) for name in ("target_loss", "background_loss", "score"))])
    asked = texts.cogroup(known.groupBy("block")).applyInArrow(
        count, "block int, range int, keys binary, target binary, background binary")
    told = materialise(docs.sparkSession, asked.groupBy("range").applyInArrow(
        add_up, "block int, range int, target binary, target_words long, background binary, background_words long, vocabulary long"))
    sums = ("target_words", "background_words", "vocabulary")
    totals = {name: n or 0 for name, n in told.agg(*(F.sum(name).alias(name) for name in sums)).first().asDict().items()}
    return texts.cogroup(told.drop(*sums).unionByName(known, allowMissingColumns=True).groupBy("block")).applyInArrow(score, result)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents scored by how much they read like those labelled as good."""
    good = stored(spark, data_dir, "labels").where("quality = 1")
    return score_documents(stored(spark, data_dir, "documents"), good)
