"""Cheapest repairs against a plain search over all edits, and odd conversations."""

import heapq
import random
import re

from aeolus.llm import dialogue_repair
from aeolus.llm.dialogue_repair import cheapest_edits, conversation_hashes, repaired, repairs

BEGINNING, WHOLE = re.compile(r"(s?(ua)*u?)\Z"), re.compile(r"(s?(ua)+)?\Z")


def plain(turns):
    """Least cost, and the first edits in alphabetical order that have it."""
    heap = [(0, "", 0, "")]
    while True:
        cost, edits, at, roles = heapq.heappop(heap)
        if at == len(turns) and WHOLE.match(roles):
            return cost, edits
        ways = [(3, "I", 0, "u"), (3, "I", 0, "a")]
        if at < len(turns):
            initial, bad, more = turns[at]
            ways += [(4, "D", 1, "")]
            ways += [] if bad else [(more, "K", 1, initial or "?"), (3 + more, "R", 1, "u"), (3 + more, "R", 1, "a")]
        for price, edit, step, role in ways:
            if BEGINNING.match(roles + role):
                heapq.heappush(heap, (cost + price, edits + edit, at + step, roles + role))


def test_cheapest_edits_equal_a_plain_search(monkeypatch):
    rng = random.Random(1)
    for stretch in (1, 2, 32):
        monkeypatch.setattr(dialogue_repair, "STRETCH", stretch)
        for _ in range(200):
            turns = [(rng.choice(["u", "a", "s", "x", ""]), rng.random() < 0.15, 3 * (rng.random() < 0.2)) for _ in range(rng.randint(0, 6))]
            cost, way = cheapest_edits(turns)
            assert (cost, "".join(edit for edit, _ in way)) == plain(turns)


def test_faults_and_repairs(spark):
    # Conversations made up for this test.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 4, "user", "Hello?"), (1, 4, "user", "Hello?"), (1, 5, "assistant", "So"),
             (2, None, None, None), (2, 3, "user", " \t"), (None, 1, "assistant", "Yes."), (3, 1, "user", "word " * 50_000 + "!"), (3, 2, "assistant", "Ok.\n")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS place", "2 AS edits", "3 AS blank")
    found = {r["conv_id"]: r for r in repairs(frame).collect()}
    pick = lambda c: tuple(found[c][n] for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"))
    assert pick(1) == (2, 0, 1, 1, 2, 10, "KKIKDK")
    assert pick(2) == (0, 2, 0, 0, 1, 8, "DD")
    assert pick(None) == (0, 0, 0, 0, 0, 3, "IK") and pick(3) == (0, 0, 0, 0, 0, 0, "KK")
    out = repaired(frame, repairs(frame))
    rows = sorted((r["place"], r["role"], r["text"]) for r in out.where("conv_id = 1").collect())
    assert [(role, text) for _, role, text in rows] == [("system", "Be kind."), ("user", "Hi?"), ("assistant", ""), ("user", "Hello?"), ("assistant", "So")]
    assert {r["conv_id"] for r in conversation_hashes(out).collect()} == {None, 1, 3}
    assert repairs(frame.limit(0)).count() == 0


def test_a_long_conversation(spark):
    turns = spark.range(200_000).selectExpr("7L AS conv_id", "id AS turn", "IF(id % 2 = 0 OR id % 1000 = 1, 'user', 'assistant') AS role",
                                            "concat('Turn ', id, '.') AS text")
    found, = repairs(turns).collect()
    assert found["cost"] == 200 * 3 and len(found["audit"]) == 200_000
