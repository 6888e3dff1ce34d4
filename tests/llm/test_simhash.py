"""SimHash groups against comparing all pairs."""

import random
import re

import numpy as np
import pytest
import xxhash

from aeolus.llm import simhash
from aeolus.llm.components import components


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64(r.encode(), seed=42).intdigest() for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(items, near):
    """Smallest id reachable, by comparing all pairs again and again."""
    group = {i: i for i, _ in items}
    changed = True
    while changed:
        changed = False
        for i, a in items:
            for j, b in items:
                if near(a, b) and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    return group


def texts():
    rng = random.Random(3)
    words = [f"Wörd{i}" for i in range(300)]
    base = [" ".join(rng.choices(words, k=rng.randint(1, 400))) for _ in range(40)]
    near = []
    for text in base[:20]:
        for _ in range(6):
            parts = text.split()
            parts[rng.randrange(len(parts))] = "CHANGED"
            near.append(" ".join(parts))
    return [*base, *near, base[0], base[0].upper(), None, "", " \t\n", "one", "a b\x1fc d", "Z " * 50_000]


def test_groups_equal_all_pairs(spark):
    rows = [(i * 7 % 1009, t) for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS bits", "2 AS component_id")
    prints = [(i, plain_fingerprint(t)) for i, t in rows]
    wanted = plain_groups(prints, lambda a, b: (a ^ b).bit_count() <= 3)
    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    assert {i: r["bits"] % 2**64 for i, r in found.items()} == dict(prints)
    assert {i: r["component_id"] for i, r in found.items()} == wanted
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(wanted.values()))


@pytest.mark.parametrize("block", [5, 2000])
@pytest.mark.parametrize("max_bits", [1, 3])
def test_crowded_fingerprints(spark, monkeypatch, block, max_bits):
    """Many fingerprints around a few centres, in whole cells and in cells cut into blocks."""
    monkeypatch.setattr(simhash, "BLOCK", block)
    rng = np.random.default_rng(5)
    bits = {int(c) ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 6), replace=False))
            for c in rng.integers(0, 2**63, 5) for _ in range(60)}
    items = [(b - 2**64 if b >> 63 else b, b) for b in bits]
    links = simhash.near_links(spark.createDataFrame([(i,) for i, _ in items], "bits long"), max_bits)
    found = {r["node"]: r["component"] for r in components(links).collect()}
    wanted = plain_groups(items, lambda a, b: (a ^ b).bit_count() <= max_bits)
    assert {i: found.get(i, i) for i, _ in items} == wanted


def test_long_chain(spark):
    chain = [(i, i + 1) for i in range(200)] + [(500, 400), (400, 500), (7, 7)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(201)}, 400: 400, 500: 400}


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "same text here", "x"), (1, "same text here", "x"), (2, None, None)], "doc_id long, text string, kept_id string")
    assert simhash.near_duplicates(docs).count() == 3 and simhash.one_of_each(docs).count() == 2
    assert simhash.near_duplicates(docs.limit(0)).count() == 0 and simhash.one_of_each(docs.limit(0)).count() == 0
