"""Packing: every id once, full sequences, ids as the tokenizer gives them."""

from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from aeolus.llm.packing import deal, pack, piece_cost
from aeolus.llm.tokens import byte_bpe, tokenizer_file

ODD = ["", " ", "\n", "a\n\n\nb", "a  b", " a ", "x \ny\t z\n", "I'm   x", "\r\n b", "½²x  y", "  z", "<|endoftext|>", "a  <|endoftext|> b\n<|endoftext|>", "字€\U0001f600"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))


@settings(max_examples=60, deadline=None)
@given(st.text(st.sampled_from("ab 'sS\n\t .!12é字")))
def test_ids_equal_the_tokenizers(text):
    wanted = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(byte_bpe(tokenizer_file("byte_bpe_50k.tiktoken")).encode(text), "<u4").tolist() == wanted


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 300), max_size=60))
def test_dealing_fills_all_sequences_but_one(lengths):
    dealt = list(deal(lengths, 64))
    sequences, texts = defaultdict(list), defaultdict(list)
    for text, start, n, sequence, offset in dealt:
        sequences[sequence].append((offset, n))
        texts[text].append((start, n))
    for parts, ends in [(p, None) for p in sequences.values()] + [(p, lengths[t]) for t, p in texts.items()]:
        at = 0
        for start, n in sorted(parts):
            assert start == at and n > 0
            at += n
        assert at <= 64 if ends is None else at == ends
    assert len(texts) == len(lengths) and len(sequences) == -(-sum(lengths) // 64)


def test_costs_are_balanced():
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 1500, 5000).tolist()
    costs = defaultdict(float)
    for _, _, n, sequence, _ in deal(lengths, 2048):
        costs[sequence] += piece_cost(n)
    assert np.std([*costs.values()]) < 0.05 * np.mean([*costs.values()])


def test_documents_are_whole(spark, tokenizer):
    rows = [*enumerate([*ODD, "long words " * 20_000, None]), (3, "a\n\n\nb"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("doc_id", "text", "1 AS offset", "2 AS ids")
    pieces = pack(docs.coalesce(1), tokenizer_file("byte_bpe_50k.tiktoken"), block_tokens=5000).collect()
    own = defaultdict(list)
    for p in pieces:
        assert len(p["ids"]) == 4 * p["length"] and p["offset"] + p["length"] <= 2048
        own[p["doc_id"]].append(p)
    for key, text in rows:
        wanted = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        copies = 2 if key == 3 else 1
        assert {p["doc_tokens"] for p in own[key]} == {len(wanted)}
        if copies == 1:
            ids = b"".join(p["ids"] for p in sorted(own[key], key=lambda p: p["start"]))
            assert np.frombuffer(ids, "<u4").tolist() == wanted
        assert sum(p["length"] for p in own[key]) == copies * len(wanted)


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), tokenizer_file("byte_bpe_50k.tiktoken")).count() == 0
