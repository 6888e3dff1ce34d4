"""Benchmark passages against a plain search for every window of every item."""

import re
from string import ascii_lowercase, ascii_uppercase

import pytest
from pyspark.sql import functions as F

from aeolus.llm import contamination
from aeolus.llm.frames import stored

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORDS.findall((text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase)))


def plain(docs, items, window=10):
    """Words, hit words and items found of every text."""
    wanted = {}
    for item, text in items:
        own = words(text)
        for i in range(max(1, len(own) - window + 1)) if own else ():
            wanted.setdefault(tuple(own[i:i + window]), set()).add(item)
    out = []
    for key, text in docs:
        own, hit, found = words(text), set(), set()
        for n in {len(w) for w in wanted}:
            for i in range(len(own) - n + 1):
                if items_there := wanted.get(tuple(own[i:i + n])):
                    found |= items_there
                    hit |= {*range(i, i + n)}
        out.append((str(key), len(own), len(hit), sorted(str(i) for i in found - {None})))
    return sorted(out)


def rows(found):
    found = found.withColumn("hit", contamination.covered(F.col("spans")))
    return sorted((str(r["doc_id"]), r["n_words"], r["hit"], sorted(map(str, r["items"]))) for r in found.collect())


def test_stored_documents(spark, odd):
    docs, items = stored(spark, odd, "documents"), stored(spark, odd, "benchmark")
    wanted = plain(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect())
    assert rows(contamination.benchmark_passages(docs, items)) == wanted and any(hit for _, _, hit, _ in wanted)


@pytest.mark.parametrize("block", [32_000_000, 150])
def test_odd_rows(spark, monkeypatch, block):
    """Short items, repeated words and rows, nulls, and a benchmark that takes several blocks."""
    monkeypatch.setattr(contamination, "BLOCK_BYTES", block)
    docs = [(1, "A b, c"), (1, "x y b c"), (1, "x y b c"), (2, None), (None, "q"), (3, ""), (4, "b b b c c"), (5, "Ünder B\x00C"),
            (6, "z " * 60_000 + "one two three four five")]
    items = [("i", "b C!"), ("i", "x y"), ("j", "c"), ("k", None), (None, "q"), ("l", "..."), ("m", "b b"), ("n", "One two three four FIVE six"), ("o", "b c")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS window", "2 AS items", "3 AS words")
    bench = spark.createDataFrame(items, "item_id string, text string")
    assert rows(contamination.benchmark_passages(frame, bench, window=4)) == plain(docs, items, 4)
    if block > 150:
        assert {hit for _, _, hit, _ in rows(contamination.benchmark_passages(frame, bench.limit(0)))} == {0}
        assert rows(contamination.benchmark_passages(frame.limit(0), bench)) == []


def test_no_python_on_the_executors(spark, sf001):
    plan = contamination.contaminated_documents(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow", plan)
