"""Top-k search against scoring every pair."""

import math
import random

import pytest
from pyspark.sql import functions as F

from aeolus.llm import topk


@pytest.mark.parametrize("block, numbers", [(7, 60), (8192, 4_000_000)])
def test_equals_all_pairs(spark, monkeypatch, block, numbers):
    monkeypatch.setattr(topk, "CANDIDATES", block)
    monkeypatch.setattr(topk, "QUERY_NUMBERS", numbers)
    rng = random.Random(2)
    vectors = [(i, [round(rng.gauss(0, 0.1), 2) for _ in range(8)]) for i in range(150)]
    vectors += [(i + 200, v) for i, v in vectors[:40]]  # ties
    vectors += [(300, None), (301, [None] * 8), (302, [math.nan] * 8), (303, [math.inf] * 8), (304, [0.0] * 8),
                (350, [0.0] * 8), (400, [1.0, 2.0]), (401, [1.0, -2.0]), (450, [])]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>").withColumn("id", F.lit("x"))
    table = table.withColumn("rank", F.lit(0))
    whole = {r[0]: [math.floor(256 * x) for x in r[1]] for r in table.select("vec_id", "embedding").collect()
             if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])}
    wanted = []
    for q in (i for i in whole if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items()
                        if i != q and len(v) == len(whole[q]))
        wanted += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)]
    found = topk.top_k(table, F.col("vec_id") % 10 == 0)
    assert sorted(tuple(r) for r in found.collect()) == sorted(wanted)
    assert topk.top_k(table.limit(0), F.lit(True)).count() == 0


def test_rows_that_share_an_id_count_once(spark):
    vectors = [(0, [0.5, 0.5]), (0, [0.5, 0.5]), (1, [1.0, 0.0]), (1, [1.0, 0.0]), (1, [0.25, 0.0]), (2, [0.0, 0.5]), (3, [0.0, 0.25]), (None, [9.0, 9.0])]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    found = topk.top_k(table, F.col("vec_id") == 0, k=2).collect()
    assert sorted((r["rank"], r["vec_id"], r["score"]) for r in found) == [(1, 2, 128 * 128), (2, 1, 128 * 64)]
