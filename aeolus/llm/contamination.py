"""Find benchmark passages in documents by a prefix-filtered set join.

Benchmark items are cut into windows of words, and a window into shingles. A
document can only hold a window if it holds all its shingles, so it is enough to
look for one: the rarest over all documents. Where that one is found, the window's
place follows; if the document has room for the window there, its words are
compared one by one.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeolus.llm.frames import stored
from aeolus.session import materialise

# Everything between words: ASCII but letters and digits. Letters are lower-case by then.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SHINGLE = 3
# Bytes of benchmark windows broadcast at once; a larger benchmark is joined in blocks.
BLOCK_BYTES = 32_000_000


def lower_words(text: Column) -> Column:
    """Words of a text, A-Z lower-cased; none for null."""
    lower = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lower, BETWEEN), "")


def shingle(words: Column, at: Column, size: int) -> Column:
    """Hash of ``size`` words from ``at`` on; null where the words end before, or ``at`` is negative."""
    return F.when((at >= 0) & (at + size <= F.size(words)), F.xxhash64(*(F.get(words, at + i) for i in range(size))))


def item_windows(items: DataFrame, item_id: str, text: str, window: int) -> DataFrame:
    """Distinct ``window`` word lists of all items, each with the ``items`` that have it.

    An item of fewer words than a window is one window; one without words has none.
    """
    words = items.select(F.col(item_id).alias("item"), lower_words(F.col(text)).alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return (words.select("item", "words", F.explode(starts).alias("start"))
            .groupBy(F.slice("words", F.col("start"), window).alias("window")).agg(F.collect_set("item").alias("items")))


def shingles(texts: DataFrame, words: str, sizes: list[int], first: int = 0) -> DataFrame:
    """A row of ``texts`` for every place ``at`` from ``first`` on, with the ``shingle`` of each size there."""
    at = texts.withColumn("at", F.explode(F.sequence(F.lit(first), F.size(words) - 1)))
    found = [shingle(F.col(words), F.col("at"), n) for n in sizes]
    return at.withColumn("shingle", found[0] if len(found) == 1 else F.explode(F.array(*found)))


def rarest_shingles(windows: DataFrame, texts: DataFrame, sizes: list[int]) -> DataFrame:
    """Add each window's rarest ``shingle`` and its ``place`` in the window.

    Shingles are counted over all documents. A window with one that none has is
    left out.
    """
    size = F.least(F.size("window"), F.lit(SHINGLE))
    own = (windows.withColumn("place", F.explode(F.sequence(F.lit(0), F.size("window") - size)))
           .withColumn("shingle", F.coalesce(*(F.when(size == n, shingle(F.col("window"), F.col("place"), n)) for n in sizes))))
    known = F.broadcast(own.select("shingle").distinct())
    counts = shingles(texts, "words", sizes).join(known, "shingle", "left_semi").groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    rarest = F.min(F.struct("n", "place", "shingle"))
    return (own.join(counts, "shingle").groupBy("window", "items").agg(rarest.alias("rarest"), F.count(F.lit(1)).alias("found"))
            .where(F.col("found") == F.size("window") - size + 1).select("window", "items", "rarest.shingle", "rarest.place"))


def benchmark_passages(docs: DataFrame, items: DataFrame, *, id_column: str = "doc_id", text: str = "text",
                       item_id: str = "item_id", item_text: str = "text", window: int = 10) -> DataFrame:
    """Per row of ``docs``: its id, ``n_words``, ``spans`` and ``items``.

    ``spans`` are all places ``(start, length)``, in words, that hold ``window``
    consecutive words of an item (or all of a shorter item), and ``items`` the ids
    of the items found. Null and empty texts have no words. Repeated rows and
    repeated items count each; an item without an id is found, but not named.
    Other columns are left out; an empty table gives an empty one.
    """
    windows = materialise(docs.sparkSession, item_windows(items, item_id, item_text, window))
    held = windows.agg(F.sum(F.octet_length(F.concat_ws(" ", "window")) + 8 * F.size("items") + 100).alias("bytes"),
                       F.collect_set(F.least(F.size("window"), F.lit(SHINGLE))).alias("sizes")).first()
    blocks, sizes = 1 + (held.bytes or 0) // BLOCK_BYTES, sorted(held.sizes) or [SHINGLE]
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.col(text).alias("text"))
    if blocks > 1:
        texts = materialise(docs.sparkSession, texts)  # rows keep their numbers from block to block
    texts = texts.select("row", "id", lower_words(F.col("text")).alias("words"))

    def hits(block: int) -> DataFrame:
        """Places of one block's windows; with the first, every document also has a row without one."""
        own = windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block)
        sought = F.broadcast(rarest_shingles(own, texts, sizes).withColumnRenamed("shingle", "sought"))
        start, length = F.col("at") - F.col("place"), F.size("window")
        fits = (start >= 0) & (start + length <= F.size("words"))
        there = F.when(fits, F.slice("words", start + 1, length) == F.col("window"))
        found = shingles(texts, "words", sizes, first=-1 if block == 0 else 0).join(
            sought, (F.col("shingle") == F.col("sought")) & there, "left")
        return found.where("window IS NOT NULL OR at < 0").select(
            "row", "id", F.size("words").cast("long").alias("n_words"),
            F.when(F.col("window").isNotNull(), F.struct(start.alias("start"), length.alias("length"))).alias("span"), "items")

    return (reduce(DataFrame.unionByName, map(hits, range(blocks))).groupBy("row", "id", "n_words")
            .agg(F.array_sort(F.collect_set("span")).alias("spans"),
                 F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
            .select(F.col("id").alias(id_column), "n_words", "spans", "items"))


def covered(spans: Column) -> Column:
    """Number of words that lie in any of the spans, which ascend by start."""
    end = lambda s: s["start"] + s["length"]
    return F.aggregate(spans, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), lambda a, s: F.struct(
        F.greatest(a["end"], end(s)).alias("end"),
        (a["n"] + F.greatest(end(s) - F.greatest(a["end"], s["start"]), F.lit(0))).alias("n")))["n"].cast("long")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    found = benchmark_passages(stored(spark, data_dir, "documents"), stored(spark, data_dir, "benchmark"))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return (found.withColumn("n_hit", covered(F.col("spans")))
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join(names, ",").cast("binary"), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated")))
