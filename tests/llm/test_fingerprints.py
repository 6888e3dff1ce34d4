"""Weighted fingerprints: agreement against exact generalised Jaccard similarity."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from aeolus.llm.fingerprints import likeness, weighted_fingerprints


def test_agreement_equals_generalised_jaccard(spark):
    rng = random.Random(4)
    pairs = []
    for i in range(300):
        a = rng.choices([f"w{i}.{k}" for k in range(40)], k=rng.randint(5, 200))
        b = [w for w in a if rng.random() < i / 300] + rng.choices([f"v{i}.{k}" for k in range(30)], k=rng.randint(1, 60))
        pairs.append((i, " ".join(a), "\n".join(b)))
    sides = spark.createDataFrame([(i, 0, a) for i, a, _ in pairs] + [(i, 1, b) for i, _, b in pairs], "id long, side int, text string")
    prints = {(r["id"], r["side"]): r["fingerprint"] for r in weighted_fingerprints(sides, ["id", "side"]).collect()}
    rows = spark.createDataFrame([(i, prints[i, 0], prints[i, 1]) for i, _, _ in pairs], "id long, a string, b string")
    found = {r["id"]: r["s"] for r in rows.select("id", likeness(F.col("a"), F.col("b")).alias("s")).collect()}
    exact = {i: sum((Counter(a.split()) & Counter(b.split())).values()) / sum((Counter(a.split()) | Counter(b.split())).values())
             for i, a, b in pairs}
    errors = np.array([found[i] - exact[i] for i in exact])
    assert abs(errors.mean()) < 0.015 and errors.std() < 0.09


def test_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "a b a"), (5, " b  a\ta"), (6, "word " * 50_000), (7, "a b"), (None, "x")]
    texts = spark.createDataFrame(rows, "id long, text string").selectExpr("*", "1 AS fingerprint", "2 AS cws_word")
    found = {r["id"]: r["fingerprint"] for r in weighted_fingerprints(texts, ["id"]).collect()}
    assert found[1] == found[2] == found[3] == "0" * len(found[1]) and found[4] == found[5] != found[7] and len(found) == 8
    assert weighted_fingerprints(texts.limit(0), ["id"]).count() == 0
