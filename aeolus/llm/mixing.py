"""Mix sources to target weights by systematic sampling.

Every source gets a target number of words. Within a source each document is
expected ``target / source size`` times; those expectations are summed along the
source, one random offset is added, and a document is emitted once for every
whole number its stretch crosses. A source's documents are walked from short to
long, so the words taken stay within about one document of the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeolus.llm.frames import free_name, stored, word_count

# A source's documents are ranked in cells of similar length, each cut into this
# many parts by hash, so that no task ever holds a whole source.
PARTS = 16


def source_key(source: Column) -> Column:
    """Text that sorts as the source does by code point, with null last."""
    return F.when(source.isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), source))


def target_words(sources: DataFrame, max_ratio: float) -> DataFrame:
    """Add ``target`` to one row per source with its ``size`` and ``weight``.

    The targets share the sum of all sizes by weight. A source stops at
    ``max_ratio`` times its own size, and what it can't take is shared again by
    weight among the others. The result is ``min(max_ratio * size, level * weight)``
    with one common level. Sharing anew raises the level for as long as a source
    overflows and never after, so the level is the largest of those found by
    closing the sources one by one, fullest first. ``sources`` is a mix's source
    list, not a table of documents.
    """
    cap, weight = F.lit(float(max_ratio)) * F.col("size"), F.col("weight").cast("double")
    order = Window.orderBy(cap / weight, "key")
    closed = F.coalesce(F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum(weight).over(order.rowsBetween(0, Window.unboundedFollowing))
    whole = Window.partitionBy()
    levels = sources.withColumn("level", (F.sum("size").over(whole) - closed) / open_weight)
    return (levels.withColumn("level", F.max("level").over(whole))
            .withColumn("target", F.least(cap, F.col("level") * weight)).drop("level"))


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give the sources, in key order, the weights in turn, over and over."""
    place = (F.row_number().over(Window.orderBy("key")) - 1) % len(weights)
    return sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), place))


def mix_sources(docs: DataFrame, weigh=lambda s: cyclic_weights(s, (1.0,)), *, id_column: str = "doc_id",
                text: str = "text", source: str = "source", max_ratio: float = 3.0,
                seed: int = 42) -> DataFrame:
    """How often the mix takes each document.

    ``weigh`` adds the column ``weight`` to a table of sources (``key`` as made by
    ``source_key``, and ``size``). The input's columns are kept, and ``size``,
    ``source_size``, ``target`` (both of its source) and ``copies`` follow; input
    columns of those names are replaced. A null text has no words, a null source
    is a source of its own, and repeated rows are documents like any others. A
    source without any words has target 0 and keeps each row once. An empty table
    gives an empty table.
    """
    made = ("size", "source_size", "target", "copies")
    key, band, part, size, rank = (free_name(docs, f"mix_{n}") for n in ("key", "band", "part", "size", "rank"))
    cell = [key, band, part]
    rows = (docs.withColumn(size, word_count(F.col(text)))
            .withColumn(key, source_key(F.col(source)))
            .withColumn(band, F.floor(F.log2(F.col(size) + 1) * 32))
            .withColumn(part, F.pmod(F.xxhash64(F.lit(seed), id_column), F.lit(PARTS))))

    cells = rows.groupBy(*cell).agg(F.count(F.lit(1)).alias("n"), F.sum(size).alias("words"))
    sources = target_words(weigh(cells.groupBy(F.col(key).alias("key")).agg(F.sum("words").alias("size"))), max_ratio)
    along = Window.partitionBy(key).orderBy(band, part).rowsBetween(Window.unboundedPreceding, -1)
    cells = (cells.withColumn("before", F.coalesce(F.sum("n").over(along), F.lit(0)))
             .join(sources.select(F.col("key").alias(key), F.col("size").alias("source_size"), "target"), key)
             .select(*cell, "before", "source_size", "target"))

    # The offset has ten binary places, so adding it to whole numbers is exact.
    offset = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1024)) / 1024
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    place = F.col("before") + F.col(rank)
    crossed = F.floor(expected * place + offset) - F.floor(expected * (place - 1) + offset)
    inside = Window.partitionBy(*cell).orderBy(size, F.xxhash64(F.lit(seed + 1), id_column), id_column)
    kept = [c for c in docs.columns if c.lower() not in made]
    return (rows.drop(*(c for c in docs.columns if c.lower() in made))
            .withColumn(rank, F.row_number().over(inside)).join(cells, cell)
            .select(*kept, F.col(size).alias("size"), "source_size", "target", crossed.cast("long").alias("copies")))


def mixed_rows(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as the mix takes it."""
    return (mix_sources(docs, **options).where("copies > 0")
            .withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(*docs.columns))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed with source weights 5, 2 and 1 in turn: words taken of each."""
    docs = stored(spark, data_dir, "documents").select("doc_id", "text", "source")
    mixed = mix_sources(docs, lambda s: cyclic_weights(s, (5.0, 2.0, 1.0)))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
