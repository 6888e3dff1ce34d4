"""Pack documents into training sequences of equal length and similar cost.

A piece of n tokens costs a linear part (projections) and a quadratic part
(attention). Pieces are dealt in descending order, each to the sequence that has
cost least so far and has room left. Each task packs the documents it reads, a
block at a time, so nothing is shuffled and no task holds more than a block.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeolus.llm.frames import stored
from aeolus.llm.tokens import byte_bpe, tokenizer_file

NONE = (float("inf"), -1, 0)
PIECE = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def piece_cost(tokens: int, model_width: int = 1024) -> float:
    """Cost of one piece, in tokens: attention equals the projections at 6 model widths."""
    return tokens + tokens * tokens / (6 * model_width)


class OpenSequences:
    """Sequences with room left, found by it: a tree over all sizes of room holds the cheapest of each range."""

    def __init__(self, room: int, numbers: Iterable[int]):
        self.size = 1 << room.bit_length()
        self.heaps = [[] for _ in range(room + 1)]
        self.best = [NONE] * (2 * self.size)
        self.heaps[room] = [(0.0, n) for n in numbers]
        self.renew(room)

    def renew(self, room: int) -> None:
        at, best = self.size + room, self.best
        best[at] = (*self.heaps[room][0], room) if self.heaps[room] else NONE
        while at > 1:
            at >>= 1
            best[at] = min(best[2 * at], best[2 * at + 1])

    def cheapest(self, least: int) -> tuple[float, int, int]:
        """Cost, number and room of the cheapest sequence with ``least`` tokens of room or more; ``NONE`` without one."""
        low, high, found = self.size + least, 2 * self.size, NONE
        while low < high:
            if low & 1:
                found = min(found, self.best[low])
                low += 1
            low, high = low >> 1, high >> 1
        return found

    def roomiest(self) -> tuple[float, int, int]:
        at = 1
        while at < self.size:
            at = 2 * at + (self.best[2 * at + 1] is not NONE)
        return self.best[at]

    def fill(self, sequence: tuple[float, int, int], tokens: int, cost: float) -> None:
        """Put ``tokens`` into a sequence that ``cheapest`` or ``roomiest`` returned."""
        spent, number, room = sequence
        heapq.heappop(self.heaps[room])
        self.renew(room)
        if room > tokens:
            heapq.heappush(self.heaps[room - tokens], (spent + cost, number))
            self.renew(room - tokens)


def deal(lengths: list[int], room: int, cost=piece_cost) -> Iterator[tuple[int, int, int, int, int]]:
    """Deal texts of these token counts to as few sequences of ``room`` tokens as hold them.

    Yields ``(text, start, length, sequence, offset)``. A text longer than a
    sequence fills whole ones first. The rest, from long to short, goes to the
    sequence that has cost least and can take it whole. Only where none can is it
    cut, beginning with the one that has most room, so all sequences of a block but
    the room of less than one are full.
    """
    sequence, rest = 0, []
    for text, n in enumerate(lengths):
        for start in range(0, n - n % room, room):
            yield text, start, room, sequence, 0
            sequence += 1
        if n % room:
            rest.append((n % room, text, n - n % room))
    total = sum(n for n, _, _ in rest)
    open_ones = OpenSequences(room, range(sequence, sequence + -(-total // room)))
    for n, text, start in sorted(rest, key=lambda r: (-r[0], r[1])):
        while n:
            into = open_ones.cheapest(n)
            if into is NONE:
                into = open_ones.roomiest()
            take = min(n, into[2])
            yield text, start, take, into[1], room - into[2]
            open_ones.fill(into, take, cost(take))
            start, n = start + take, n - take


def pack(docs: DataFrame, tokenizer: str, *, id_column: str = "doc_id", text: str = "text",
         max_tokens: int = 2048, end_id: int = 1, block_tokens: int = 4_000_000) -> DataFrame:
    """Pieces of all documents, packed into sequences of at most ``max_tokens``.

    A document is its token ids and then ``end_id``; a null text has only that one.
    One row per piece: the document's id, ``start`` (ids of the document before
    it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (in the sequence)
    and ``ids`` (little-endian unsigned 32-bit numbers). Repeated rows are packed
    each for itself; other input columns are left out; an empty table gives an
    empty one. A sequence's number holds the number of the task that made it.
    """
    end = end_id.to_bytes(4, "little")

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_bpe(tokenizer).encode_marked
        first = TaskContext.get().partitionId() << 33

        def rows(block: list[tuple[object, bytes]]) -> Iterator[pa.RecordBatch]:
            nonlocal first
            lengths = [len(ids) // 4 for _, ids in block]
            dealt = list(deal(lengths, max_tokens))
            for at in range(0, len(dealt), 10_000):
                some = dealt[at:at + 10_000]
                texts, starts, taken, into, offsets = map(np.array, zip(*some))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block[t][0] for t in texts], id_type), pa.array(starts, pa.int64()),
                     pa.array(taken, pa.int64()), pa.array([lengths[t] for t in texts], pa.int64()),
                     pa.array(first + into, pa.int64()), pa.array(offsets, pa.int64()),
                     pa.array([block[t][1][4 * s:4 * (s + n)] for t, s, n, _, _ in some], pa.binary())],
                    names=[id_column, "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
            first += max((d[3] for d in dealt), default=-1) + 1

        block, held = [], 0
        for batch in batches:
            id_type = batch.column(0).type
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                block.append((key, encode(value.as_py()) + end))
                held += len(block[-1][1]) // 4
                if held >= block_tokens:
                    yield from rows(block)
                    block, held = [], 0
        if block:
            yield from rows(block)

    kind = docs.select(id_column).schema[0].dataType.simpleString()
    return docs.select(id_column, text).mapInArrow(packed, f"`{id_column}` {kind}, {PIECE}")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of each piece's ids."""
    pieces = pack(stored(spark, data_dir, "documents"), tokenizer or tokenizer_file("byte_bpe_50k.tiktoken"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
