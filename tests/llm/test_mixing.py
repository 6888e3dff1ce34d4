"""Mixing sources: targets by plain water-filling, words taken near them."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from aeolus.llm import mixing

COLUMNS = "doc_id long, text string, source string"


def rows(spark):
    made = [(i, "w " * (i % 97 + 1), "big" if i % 3 else f"s{i % 5}") for i in range(3000)]
    return [*made, (9001, None, None), (9002, "", None), (9003, "a b\tc", None), (9003, "a b\tc", None),
            (9004, "word " * 30_000, "s1"), (9005, None, "silent")]


def plain_targets(sizes):
    """Share by weight, close the sources above three times their size, and share again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    targets, left, free = {}, sum(sizes.values()), set(order)
    while free:
        unit = left / sum(weights[s] for s in free)
        over = {s for s in free if weights[s] * unit > 3 * sizes[s]}
        if not over:
            return targets | {s: weights[s] * unit for s in free}
        targets |= {s: 3.0 * sizes[s] for s in over}
        left, free = left - sum(3 * sizes[s] for s in over), free - over
    return targets


def test_mix_meets_its_targets(spark):
    data = rows(spark)
    mixed = mixing.mix_sources(spark.createDataFrame(data, COLUMNS), lambda s: mixing.cyclic_weights(s, (5.0, 2.0, 1.0)))
    found = mixed.collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for _, text, source in data:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    targets = plain_targets(sizes)
    assert len(found) == len(data)
    for r in found:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(targets[r["source"]])
        assert 0 <= r["copies"] <= 3
        taken[r["source"]] += r["copies"] * r["size"]
    for source, target in targets.items():
        longest = max(r["size"] for r in found if r["source"] == source)
        assert abs(taken[source] - target) <= 2 * longest + 1
    assert sorted(map(str, mixed.collect())) == sorted(map(str, found))


def test_rows_are_repeated_and_columns_kept(spark):
    docs = spark.createDataFrame(rows(spark), COLUMNS).withColumn("size", F.lit("own")).withColumn("mix_rank", F.lit(1))
    mixed = mixing.mixed_rows(docs.drop("size"))
    assert mixed.columns == ["doc_id", "text", "source", "mix_rank"]
    counts = {r["doc_id"]: r["copies"] for r in mixing.mix_sources(docs).groupBy("doc_id").agg(F.sum("copies").alias("copies")).collect()}
    again = {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert again == {k: v for k, v in counts.items() if v}


def test_empty_table(spark):
    assert mixing.mix_sources(spark.createDataFrame([], COLUMNS)).count() == 0
