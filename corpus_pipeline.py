"""From raw documents to packed training sequences.

Every stage is a function of (spark, docs, data folder). Its result is written and
read again as the next stage's documents, so a stage costs no more than its own
work if a later one has to be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aeolus.llm.frames import stored
from aeolus.llm.language import with_known_language
from aeolus.llm.mixing import cyclic_weights, mixed_rows
from aeolus.llm.packing import pack
from aeolus.llm.quality import good_documents
from aeolus.llm.simhash import one_of_each
from aeolus.llm.tokens import tokenizer_file
from aeolus.session import materialise


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text the quality classifier accepts."""
    return good_documents(docs, stored(spark, data_dir, "labels"))


def keep_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text has a language."""
    return with_known_language(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: runs of 3 words, at most 3 differing bits."""
    return one_of_each(docs, shingle=3, max_bits=3)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, with source weights 5, 2 and 1 in turn."""
    return mixed_rows(docs, weigh=lambda s: cyclic_weights(s, (5.0, 2.0, 1.0)))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents with their token ids, packed into sequences of 2048 tokens."""
    return pack(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality", keep_good),
    ("language", keep_languages),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, one after the other, over the stored documents."""
    docs = stored(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(spark, stage(spark, docs, data_dir))
    return docs
