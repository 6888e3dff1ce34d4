"""Token counts against the tokenizer's own encoding."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from aeolus.llm.frames import stored
from aeolus.llm.token_counts import counter, document_tokens
from aeolus.llm.tokens import tokenizer_file


@pytest.fixture(scope="module")
def tokenizer():
    return SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))


@settings(max_examples=1000, deadline=None)
@given(text=st.text(st.sampled_from("abthe  é字\n\t▁ﬁ\0\U0001f600")))
def test_odd_texts(tokenizer, text):
    own = counter(tokenizer_file("piece_bpe_32k.model"))
    assert own.by_word and own.count(text) == len(tokenizer.encode(text))


def test_stored_documents(spark, sf01, tokenizer):
    texts = {r["doc_id"]: r["text"] for r in stored(spark, sf01, "documents").collect()}
    found = {r["doc_id"]: r["n_tokens"] for r in document_tokens(spark, sf01).collect()}
    assert found == {i: len(tokenizer.encode(t or "")) for i, t in texts.items()}
    own = counter(tokenizer_file("piece_bpe_32k.model"))
    assert own.count(None) == 0 and own.count("The quick brown fox jumps over the lazy dog.") == 12
