"""Exact top-k search by inner product with the threshold algorithm.

Candidates stay where they are stored, and a task reads its own in blocks. In a
block every dimension has a list of the candidates sorted by value. A query reads all
lists from its better ends at once and scores whatever it meets; no candidate it
hasn't met can score more than the values read last would together. Once that bound
is below the k-th best score the search stops. A query takes the best it has found to
the task's next block, so later blocks are left sooner.

Queries visit the candidates in groups of bounded size, one group after the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeolus.llm.frames import stored
from aeolus.session import checkpoint_dir, materialise, new_version_path

# Vectors in a block, and numbers in all vectors of a group of queries, which every task holds (32 MB).
CANDIDATES, QUERY_NUMBERS = 8192, 4_000_000
Hits = tuple[np.ndarray, np.ndarray]  # ids and their scores, best first


def threshold_top(vectors: np.ndarray, ids: np.ndarray, order: np.ndarray, query: np.ndarray, own: int,
                  k: int, found: Hits) -> Hits:
    """The ``k`` best of ``found`` and ``vectors`` but the query's own, ties to smaller ids.

    ``order`` has, for each dimension, the rows in ascending order of value.
    """
    n, dims = vectors.shape[0], np.flatnonzero(query)
    weights, rising = query[dims], query[dims] < 0
    met = ids == own
    (best_ids, best), depth, step = found, 0, 16
    while depth < n:
        end = min(n, depth + step)
        read = np.where(rising[:, None], order[dims, depth:end], order[dims, n - end:n - depth][:, ::-1]) if len(dims) else \
            np.arange(depth, end)[None]
        new = np.zeros(n, bool)
        new[read] = True
        new = np.flatnonzero(new & ~met)
        met[new] = True
        scores = vectors[new] @ query
        if len(best) == k:
            new, scores = new[scores >= best[-1]], scores[scores >= best[-1]]
        best_ids, best = np.append(best_ids, ids[new]), np.append(best, scores)
        first = np.lexsort((best_ids, -best))[:k]
        best_ids, best = best_ids[first], best[first]
        if len(best) == k and len(dims) and vectors[read[:, -1], dims] @ weights < best[-1]:
            break
        depth, step = end, step * 2
    return best_ids, best


def blocks_of(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """The rows of ``batches`` in blocks of at least ``size`` rows, the last one of fewer."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= size:
            yield pd.concat(held, ignore_index=True)
            held = []
    if held:
        yield pd.concat(held, ignore_index=True)


def search(batches: Iterator[pd.DataFrame], asked: pd.DataFrame, k: int) -> Iterator[pd.DataFrame]:
    """The ``k`` best of all ``batches`` for each query in ``asked``, among vectors of its length."""
    best: dict[tuple[int, int], Hits] = {}
    queries = {dims: [*zip(own["id"], np.stack(own["v"].to_numpy()))] for dims, own in asked.groupby("dims")}
    for block in blocks_of(batches, CANDIDATES):
        for dims, rows in block.groupby("dims"):
            data, ids = np.stack(rows["v"].to_numpy()), rows["id"].to_numpy()
            order = np.argsort(data, axis=0, kind="stable").T
            for query, v in queries.get(dims, []):
                best[query, dims] = threshold_top(data, ids, order, v, query, k, best.get((query, dims), (ids[:0], v[:0])))
    found = [(query, int(i), int(score)) for (query, _), hits in best.items() for i, score in zip(*hits)]
    yield pd.DataFrame(found, columns=["query_id", "id", "score"], dtype="int64")


def whole_numbers(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, *, id_column: str = "vec_id", vector: str = "embedding",
          scale: int = 256) -> DataFrame:
    """``query_id, rank, id, score``: for each query row its ``k`` best other rows, or all if there are fewer.

    Components become ``floor(scale * x)``; scores are exact below 2**53. Null
    vectors and those with a null or non-finite component take no part, and only
    vectors of equal length are compared. A query is never matched with a row of
    its own id. Equal scores go to the smaller id. Rows that share an id count once,
    with the least of their vectors; rows without an id take no part. Other columns are
    left out; an empty table gives an empty one.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    # Written once, since every group of queries reads all of them.
    rows = materialise(vectors.sparkSession, vectors.where(F.col(id_column).isNotNull() & F.col(vector).isNotNull() & finite)
                       .select(F.col(id_column).alias("id"), whole_numbers(F.col(vector), scale).alias("v"), is_query.alias("asks"))
                       .groupBy("id", F.size("v").alias("dims")).agg(F.min("v").alias("v"), F.max("asks").alias("asks")))
    numbers = rows.where("asks").agg(F.sum(F.col("dims") + 1)).first()[0] or 0
    groups = numbers // QUERY_NUMBERS + 1
    group = F.pmod(F.xxhash64(F.lit(2), "id"), F.lit(groups))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    path = new_version_path(f"{checkpoint_dir(vectors.sparkSession)}/tables")
    for number in range(groups):
        asked = rows.where(F.col("asks") & (group == number)).select("id", "dims", "v").toPandas()
        found = rows.select("id", "dims", "v").mapInPandas(lambda batches, asked=asked: search(batches, asked, k),
                                                           "query_id long, id long, score long")
        (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
         .select("query_id", "rank", F.col("id").alias(id_column), "score").write.parquet(f"{path}/group={number}"))
    return vectors.sparkSession.read.parquet(path).drop("group")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest vectors of every fiftieth one."""
    return top_k(stored(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
