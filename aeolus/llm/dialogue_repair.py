"""Repair the structure of conversations with as few edits as possible.

A conversation should be an optional system turn and then pairs of a user and an
assistant turn. Turns can be kept (K), given another role (R) or deleted (D), and
empty ones inserted (I). The cheapest edits are found by iterative deepening: a
depth-first search tries the edits in alphabetical order within a cost bound, which
grows until a way to the end is found. States that failed are remembered with the
cost they are now known to need.

Long conversations are searched in stretches, from the last one back, so that the
time grows with their length and not with its square.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_type
from pyspark.sql.types import StructField, StructType

SPACE = r"\x20\x09-\x0D"
DELETE, INSERT, REROLE, UNFINISHED = 4, 3, 3, 3  # costs; keeping a turn is free
STRETCH = 32
ROLES = {"u": "user", "a": "assistant"}
# What may follow: at the start, after a system turn, after a whole pair, and after a user turn.
START, BEGUN, PAIRED, ASKED = range(4)
FOLLOWS = ({"s": BEGUN, "u": ASKED}, {"u": ASKED}, {"u": ASKED}, {"a": PAIRED})
# Cost of the turns that must be inserted after the last one.
AT_END = (0, 2 * INSERT, 0, INSERT)


@dataclass
class Search:
    """Edits for the turns from ``first`` to before ``end``, if ``rest`` is the cost of what follows in each state."""

    turns: list[tuple[str, bool, int]]  # initial of the role, whether it must go, cost of leaving it
    first: int
    end: int
    rest: tuple[int, ...]
    needs: dict[tuple[int, int], int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.forced = [min(self.rest)]  # whatever the roles, from each turn on
        for _, bad, cost in reversed(self.turns[self.first:self.end]):
            self.forced.append(self.forced[-1] + (DELETE if bad else min(cost, DELETE)))
        self.forced.reverse()

    def need(self, at: int, state: int) -> int:
        """The least that a state is known to cost from here on."""
        return self.rest[state] if at == self.end else self.needs.get((at, state), self.forced[at - self.first])

    def edits(self, at: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        """Possible edits in alphabetical order: name, next turn, next state and cost."""
        initial, bad, cost = self.turns[at]
        new = FOLLOWS[state].get("u", FOLLOWS[state].get("a"))  # only one of the two can follow
        yield "D", at + 1, state, DELETE
        yield "I", at, new, INSERT
        if not bad:
            if initial in FOLLOWS[state]:
                yield "K", at + 1, FOLLOWS[state][initial], cost
            yield "R", at + 1, new, REROLE + cost

    def walk(self, at: int, state: int, budget: int) -> list[tuple[str, int]] | None:
        """The first way to the end that the budget allows, as edits and the states they lead to."""
        if at == self.end:
            return [] if self.rest[state] <= budget else None
        least = []
        for edit, then, new, cost in self.edits(at, state):
            if cost + self.need(then, new) <= budget and (way := self.walk(then, new, budget - cost)) is not None:
                return [(edit, new), *way]
            least.append(cost + self.need(then, new))
        self.needs[at, state] = min(least)
        return None

    def cheapest(self, state: int) -> tuple[int, list[tuple[str, int]]]:
        """The least cost from ``state`` on, and the first way in alphabetical order that has it."""
        while (way := self.walk(self.first, state, bound := self.need(self.first, state))) is None:
            pass
        return bound, way


def cheapest_edits(turns: list[tuple[str, bool, int]]) -> tuple[int, list[tuple[str, int]]]:
    """Cost and edits, each with the state it leads to; equal costs go to the first edits in alphabetical order."""
    starts = range(0, len(turns), STRETCH)
    rests = [AT_END]
    for first in reversed(starts[1:]):
        search = Search(turns, first, min(first + STRETCH, len(turns)), rests[-1])
        rests.append(tuple(search.cheapest(state)[0] for state in range(4)))
    total, state, edits = 0, START, []
    for first, rest in zip(starts, reversed(rests)):
        cost, way = Search(turns, first, min(first + STRETCH, len(turns)), rest).cheapest(state)
        total, state = total or cost, way[-1][1]
        edits += way
    return total, edits + {BEGUN: [("I", ASKED), ("I", PAIRED)], ASKED: [("I", PAIRED)]}.get(state, [])


def by_conversation(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """Rows of each conversation in turn, of which no more than a batch is held."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    return groupby(rows, key=lambda row: row[0])


def in_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(dict(zip(schema.names, row)))
        if len(held) == 1000:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema)


def each_conversation(rows: DataFrame, order: str, summary: Callable[[Iterator[tuple]], tuple], **columns: pa.DataType) -> DataFrame:
    """One row per ``conv_id``: what ``summary`` makes of its rows, which it reads once and in order."""
    key = rows.schema["conv_id"]
    schema = pa.schema([("conv_id", to_arrow_type(key.dataType)), *columns.items()])
    out = StructType([StructField("conv_id", key.dataType), *(StructField(n, from_arrow_type(t)) for n, t in columns.items())])
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", order)
            .mapInArrow(lambda batches: in_batches(((conv, *summary(own)) for conv, own in by_conversation(batches)), schema), out))


def in_order(turns: DataFrame) -> DataFrame:
    """``turns`` with their ``place``, from 0: by turn, null first, and where that is equal by role and text."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return turns.select("conv_id", (F.row_number().over(order) - 1).alias("place"), "turn", "role", "text")


def examined(turns: Iterator[tuple]) -> tuple:
    """Gaps, faults and cheapest edits of one conversation."""
    numbers, seen, kinds, faults, illegal = [], set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}, 0
    for _, _, turn, initial, blank, finished, digest in turns:
        if turn is not None and turn not in numbers[-1:]:
            numbers.append(turn)
        fault = "blank" if blank else "duplicate" if digest in seen else None if finished else "truncated"
        seen.add(digest)
        if fault:
            faults[fault] += 1
        illegal += bool(kinds) and kinds[-1][0] + initial not in ("su", "ua", "au")
        kinds.append((initial, fault in ("blank", "duplicate"), UNFINISHED if fault == "truncated" else 0))
    cost, way = cheapest_edits(kinds)
    edits, place = [], 0
    for edit, state in way:
        role = None if edit in "DK" else ROLES["u" if state == ASKED else "a"]
        edits.append({"edit": edit, "place": None if edit == "I" else place, "role": role})
        place += edit != "I"
    gaps = numbers[-1] - numbers[0] + 1 - len(numbers) if numbers else 0
    return gaps, *faults.values(), illegal, cost, "".join(e["edit"] for e in edits), edits


def repairs(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation of ``turns(conv_id, turn, role, text)``, and its cheapest repair.

    ``gaps`` is how many turn numbers are missing. ``blank`` turns have no text,
    ``duplicate`` ones the role and text of an earlier one, and ``truncated`` ones
    no ``.``, ``!`` or ``?`` at the end; each turn counts for the first of these.
    ``illegal`` is how many neighbours don't follow each other. ``cost`` and
    ``audit``, a letter for each edit, describe the repair, and ``edits`` has for
    each the ``place`` of its turn and the new ``role``. Blank and duplicate turns
    are always deleted; a truncated one that stays costs as much as a new role.

    A role counts by its first letter; a null or empty one must be replaced. Null
    texts are blank, turns without a number come first, and repeated rows are
    duplicates. Rows without a ``conv_id`` are one conversation. Other columns are
    left out; an empty table gives an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat_ws(":", F.octet_length("role").cast("string"), "role", text).cast("binary"), 256)
    rows = in_order(turns).select(
        "conv_id", "place", F.col("turn").cast("long"), F.coalesce(F.substring("role", 1, 1), F.lit("")).alias("initial"),
        (~text.rlike(f"[^{SPACE}]")).alias("blank"), text.rlike(rf"[.!?][{SPACE}]*\z").alias("finished"), F.unhex(digest).alias("digest"))
    edit = pa.struct([("edit", pa.string()), ("place", pa.int32()), ("role", pa.string())])
    whole = dict.fromkeys(["gaps", "blank", "duplicate", "truncated", "illegal", "cost"], pa.int64())
    return each_conversation(rows, "place", examined, **whole, audit=pa.string(), edits=pa.list_(edit))


def repaired(turns: DataFrame, found: DataFrame) -> DataFrame:
    """The conversations after the repairs ``found``: ``conv_id``, ``place``, ``role`` and ``text``.

    Inserted turns have an empty text, as have null ones.
    """
    edits = found.select(F.col("conv_id").alias("conv"), F.posexplode("edits").alias("new_place", "e")).where("e.edit <> 'D'")
    same = F.col("conv").eqNullSafe(F.col("conv_id")) & (F.col("e.place") == F.col("place"))
    return edits.join(in_order(turns), same, "left").select(
        F.col("conv").alias("conv_id"), F.col("new_place").alias("place"), F.coalesce("e.role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))


def conversation_hashes(turns: DataFrame) -> DataFrame:
    """``conv_id`` and the SHA-256 of its ``role:text`` lines, for turns as ``repaired`` returns them."""
    def digest(own: Iterator[tuple]) -> tuple[str]:
        out, between = hashlib.sha256(), ""
        for _, _, role, text in own:
            out.update(f"{between}{role}:{text}".encode())
            between = "\n"
        return (out.hexdigest(),)

    return each_conversation(turns, "place", digest, sha256=pa.string())
