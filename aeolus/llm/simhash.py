"""Near-duplicate documents by SimHash.

A fingerprint's 64 bits are cut into 32 segments, whose bit counts place it in a
space where the Manhattan distance never exceeds the number of differing bits.
Near fingerprints are found there by a range join over grids, then compared bit
by bit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeolus.llm.components import components
from aeolus.llm.frames import free_name, stored
from aeolus.session import checkpoint_dir

SEGMENTS = 32
LOW_BITS = 0x5555555555555555
# Fingerprints of one grid cell compared in one step; a larger cell is cut into blocks.
BLOCK = 2000


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Majority bits of the hashes of all runs of ``shingle`` words, A-Z lower-cased.

    A shorter text is one run; a text without words has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(run, 42) for run in runs]), np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        ones += np.unpackbits(hashes[at:at + 65_536], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """The fingerprint of each text, as a signed long."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")
    return of(text)


def segment_counts(bits: Column) -> Column:
    """Bit counts (0 to 2) of the 32 two-bit segments, two bits each, in one long."""
    low, high = bits.bitwiseAND(F.lit(LOW_BITS)), F.shiftrightunsigned(bits, 1).bitwiseAND(F.lit(LOW_BITS))
    return F.shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low.bitwiseXOR(high))


def grid_masks(max_bits: int) -> list[int]:
    """Segments that make up each grid's cells.

    Of ``2 * max_bits`` groups of segments, fingerprints within the distance
    differ in at most half, so they share a cell in the grid of the others.
    """
    if not 0 < max_bits <= SEGMENTS // 2:
        raise ValueError(f"max_bits must lie between 1 and {SEGMENTS // 2}")
    groups = [sum(3 << (2 * int(s)) for s in part) for part in np.array_split(np.arange(SEGMENTS), 2 * max_bits)]
    masks = [sum(chosen) for chosen in combinations(groups, max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_in_cell(bits: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect whatever is near within one cell: fewer than it has members."""
    shifts = np.arange(0, 64, 2, dtype=np.uint64)
    counts = np.bitwise_count((bits[:, None] >> shifts) & np.uint64(3)).astype(np.int8)
    group = np.arange(len(bits))
    for i in range(len(bits) - 1):
        bound = np.abs(counts[i + 1:] - counts[i]).sum(axis=1)
        close = i + 1 + np.flatnonzero(bound <= max_bits)
        close = close[np.bitwise_count(bits[close] ^ bits[i]) <= max_bits]
        for j in close[group[close] != group[i]]:
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                yield i, j


def near_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints ``bits`` that connect all within the distance.

    Most cells hold one fingerprint and are dropped after counting. Cells beyond
    ``BLOCK`` are cut into blocks by hash and every two blocks compared, so a task
    holds two blocks at most however full a cell is.
    """
    counts = segment_counts(F.col("bits"))
    cells = F.array(*(F.struct(F.lit(i).alias("grid"), counts.bitwiseAND(F.lit(m)).alias("cell"))
                      for i, m in enumerate(grid_masks(max_bits))))
    placed = prints.select("bits", F.inline(cells))
    shared = (placed.groupBy("grid", "cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
              .select("grid", "cell", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("bits"), F.col("blocks")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                         lambda o: F.struct(F.least(o, block).alias("i"), F.greatest(o, block).alias("j")))
    task = ["grid", "cell", "i", "j"]
    dealt = (placed.join(shared, ["grid", "cell"]).select("grid", "cell", "bits", F.inline(others))
             .repartition(*task).sortWithinPartitions(*task))

    def link(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in chain(batches, [None]):
            rows = pd.concat([x for x in (held, batch) if x is not None])
            keys = rows[task].to_numpy()
            starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)]) if len(rows) else np.array([], int)
            ends = np.r_[starts[1:], len(rows)]
            if batch is not None and len(starts):
                held = rows.iloc[starts[-1]:]  # the next batch may go on with it
                starts, ends = starts[:-1], ends[:-1]
            bits = rows["bits"].to_numpy()
            found = [(bits[s + i], bits[s + j]) for s, e in zip(starts, ends)
                     for i, j in near_in_cell(bits[s:e].view(np.uint64), max_bits)]
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return dealt.mapInPandas(link, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, *, id_column: str = "doc_id", text: str = "text", shingle: int = 3,
                    max_bits: int = 3) -> DataFrame:
    """``(id, bits, component_id)`` per row of ``docs``: its fingerprint and group.

    Rows whose fingerprints differ in at most ``max_bits`` bits are linked, and a
    group is all that links reach, named by its smallest id. Equal fingerprints
    are compared once, however many rows have them. Null and empty texts share
    fingerprint zero. Repeated rows stay, in one group. Other columns are left
    out; an empty table gives an empty one.
    """
    checkpoint_dir(docs.sparkSession)
    prints = docs.select(F.col(id_column).alias("id"), fingerprints(F.col(text), shingle).alias("bits")).checkpoint()
    first = prints.groupBy("bits").agg(F.min("id").alias("first"))
    grouped = components(near_links(first.select("bits"), max_bits)).withColumnRenamed("node", "bits")
    named = first.join(grouped, "bits", "left").withColumn("component", F.coalesce("component", "bits")).checkpoint()
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return (prints.join(named.join(smallest, "component").select("bits", "component_id"), "bits")
            .select(F.col("id").alias(id_column), "bits", "component_id"))


def one_of_each(docs: DataFrame, *, id_column: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group the one with the smallest id.

    Of repeated rows with that id one stays.
    """
    name = free_name(docs, "kept_id")
    kept = near_duplicates(docs, id_column=id_column, **options).where(F.col(id_column).eqNullSafe(F.col("component_id")))
    kept = kept.select(F.col(id_column).alias(name)).distinct()
    return docs.join(kept, F.col(id_column).eqNullSafe(F.col(name)), "left_semi").dropDuplicates([id_column])


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(stored(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
