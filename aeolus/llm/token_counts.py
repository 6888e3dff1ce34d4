"""Count a text's tokens as the tokenizer of a vocabulary file gives them.

Where no token crosses from a word into the next, each word with the spaces before
it is encoded once and its count remembered.
"""

from __future__ import annotations

import functools
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from aeolus.llm.frames import stored
from aeolus.llm.tokens import REMEMBERED, tokenizer_file

SPACE = "▁"  # how a vocabulary writes a space
# A word with the spaces before it, or the spaces at a text's end.
WORDS = re.compile(r" *[^ ]+| +").findall


class TokenCounter(dict):
    """Token counts of texts, remembering those of the words it has met."""

    def __init__(self, path: str):
        super().__init__()
        self.model = SentencePieceProcessor(model_file=path)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        # Words can't be told apart beforehand if the tokenizer changes spaces or letters first.
        self.by_word = (self.model.normalize(" ﬁ  b ") == f"{SPACE * 2}ﬁ{SPACE * 2}b{SPACE}"
                        and not any(SPACE in piece.lstrip(SPACE) for piece in pieces))

    def __missing__(self, word: str) -> int:
        """The tokenizer puts a space before what it is given, so the word's first one is left out."""
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = count = len(self.model.encode(word[1:])) if word != " " else self.last_space
        return count

    @functools.cached_property
    def last_space(self) -> int:
        """Tokens of a single space at a text's end; alone, it would be an empty text."""
        return len(self.model.encode("a ")) - len(self.model.encode("a"))

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; none for null and empty texts."""
        if not text:
            return 0
        if not self.by_word:
            return len(self.model.encode(text))
        return sum(map(self.__getitem__, WORDS(f" {text.replace(SPACE, ' ')}")))


@functools.cache
def counter(path: str) -> TokenCounter:
    """One counter per worker process and file."""
    return TokenCounter(path)


def token_count(text: Column, vocabulary: str) -> Column:
    """Number of tokens of each text under the vocabulary file; 0 for null and empty texts."""
    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series([counter(vocabulary).count(t) for t in texts], dtype="int64")
    return count(text)


def document_tokens(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token count of every document."""
    path = vocabulary or tokenizer_file("piece_bpe_32k.model")
    return stored(spark, data_dir, "documents").select("doc_id", token_count(F.col("text"), path).alias("n_tokens"))
