"""The manifest against a plain tree, and proofs against tampered rows."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from aeolus.llm import merkle

H = lambda *parts: hashlib.sha256("".join(parts).encode()).hexdigest()
VALUE = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"


def levels(nodes, fanout):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([H(*out[-1][i:i + fanout]) for i in range(0, len(out[-1]), fanout)])
    return out


def siblings(tree, i, fanout):
    out = []
    for nodes in tree[:-1]:
        first = i // fanout * fanout
        out.append(("".join(nodes[first:i]), "".join(nodes[i + 1:first + fanout])))
        i //= fanout
    return out


def plain(rows, fanout):
    """Leaf, subroot, root and proof of every ``(id, group, text)``, in order."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append((row[0] is not None, row[0] or 0, H(*map(VALUE, row))))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [levels([leaf for *_, leaf in sorted(groups[g])], fanout) for g in names]
    last = levels([t[-1][0] for t in trees], fanout)
    return sorted((leaf, t[-1][0], last[-1][0], siblings(t, i, fanout) + siblings(last, j, fanout))
                  for j, t in enumerate(trees) for i, leaf in enumerate(t[0]))


@pytest.mark.parametrize("fanout, at_once", [(2, 10), (2, 2), (3, 2)])
def test_equals_a_plain_tree(spark, monkeypatch, fanout, at_once):
    monkeypatch.setattr(merkle, "LEVELS", at_once)
    rows = [(i, "abcß"[i % 7 % 4], "é" * (i % 5)) for i in range(83)] + [(5, "a", "other"), (5, "a", "other"), (None, "a", None), (1, None, ""), (2, None, "long " * 50_000)]
    docs = spark.createDataFrame(rows, "id long, lang string, text string").selectExpr("*", "1 AS tree", "2 AS place", "3 AS hash")
    found = merkle.manifest(docs.repartition(5), ["id", "lang", "text"], group="lang", order="id", fanout=fanout).collect()
    assert sorted((r["leaf"], r["subroot"], r["root"], [tuple(s) for s in r["proof"]]) for r in found) == plain(rows, fanout)


def test_a_changed_row_is_found_out(spark):
    docs = spark.createDataFrame([(i, "x", f"text {i}") for i in range(9)], "id long, lang string, text string")
    now = merkle.leaf_hash(F.col("id"), F.col("lang"), F.when(F.col("id") != 4, F.col("text")).otherwise("changed"))
    found = merkle.manifest(docs, docs.columns, group="lang", order="id", keep={"now": now})
    found = found.withColumn("ok", merkle.folded_root(F.col("now"), F.col("proof")) == F.col("root"))
    assert {r["id"] for r in found.collect() if not r["ok"]} == {4}


def test_single_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "x", "a"), (2, "y", "b")], "id long, lang string, text string")
    manifest = lambda rows: merkle.manifest(rows, ["id", "text"], group="lang", order="id").collect()
    one, = manifest(docs.limit(1))
    assert one["leaf"] == one["subroot"] == one["root"] == H("1:1", "1:a") and one["proof"] == []
    assert len({r["root"] for r in manifest(docs)}) == 1 and manifest(docs.limit(0)) == []
