"""Conversation repair on made-up turns, against an exhaustive search over all edits."""

import heapq
import random
import re

import pytest

from rowsmith.llm.conversations import Auction, repair_conversations

FAULTS = [None, None, None, "blank", "duplicate", "truncated"]


def exhaustive(turns):
    """Cheapest edits, the first in alphabetical order, by trying all in order of cost."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, read, roles = heapq.heappop(heap)
        if read == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        if (read, roles) in seen or len(roles) > 2 * len(turns) + 4:
            continue
        seen.add((read, roles))
        for role in "ua":
            heapq.heappush(heap, (cost + 5, edits + "I", read, roles + role))
        if read < len(turns):
            initial, fault = turns[read]
            extra = 5 if fault == "truncated" else 0
            heapq.heappush(heap, (cost + 2, edits + "D", read + 1, roles))
            if fault not in ("blank", "duplicate"):
                heapq.heappush(heap, (cost + extra, edits + "K", read + 1, roles + (initial or "?")))
                for role in "ua":
                    heapq.heappush(heap, (cost + extra + 1, edits + "R", read + 1, roles + role))


def test_auction_equals_exhaustive_search():
    rng = random.Random(3)
    for _ in range(800):
        turns = tuple((rng.choice(["s", "u", "a", "u", "a", "x", ""]), rng.choice(FAULTS)) for _ in range(rng.randint(0, 5)))
        assert Auction(turns).cheapest() == exhaustive(turns)


def test_long_conversation_costs_what_a_table_of_distances_says():
    rng = random.Random(4)
    turns = tuple((rng.choice("suua"), rng.choice(FAULTS)) for _ in range(700))
    auction = Auction(turns)
    distance = {4 * len(turns): 0, 4 * len(turns) + 3: 0, 4 * len(turns) + 2: 5, 4 * len(turns) + 1: 10}
    for place in reversed(range(len(turns))):
        ends = {4 * place + q: float("inf") for q in range(4)}
        distance |= ends
        for _ in range(4):  # insertions lead to nodes of the same place
            for node in ends:
                distance[node] = min(cost + distance[end] for _, cost, end in auction.arcs(node))
    cost, edits = auction.cheapest()
    assert cost == distance[0]
    assert len(edits) - edits.count("I") == len(turns)


# Made-up chat turns.
TURNS = [
    (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!"), (1, 4, "user", "Bye."), (1, 5, "assistant", "See you"),
    (2, None, "assistant", "First?"), (2, 3, "user", "Yes."), (2, 3, "user", "Yes."), (2, 4, None, "No role."),
    (3, None, "user", None), (None, 0, "user", "No id."), (None, 1, "assistant", "None."),
]


def test_repaired_conversations(spark):
    turns = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id bigint, turn bigint, role string, text string, audit string")
    got = {r.conv_id: r for r in repair_conversations(turns.repartition(4)).collect()}
    assert set(got) == {1, 2, 3, None}
    assert tuple(got[1])[1:8] == (2, 0, 0, 1, 0, 4, "KKDD")
    assert got[1].repaired == "user:Hello.\nassistant:Hi!"
    assert tuple(got[2])[1:8] == (0, 0, 1, 0, 2, 5, "DKDR")
    assert got[2].repaired == "user:Yes.\nassistant:No role."
    assert tuple(got[3])[1:] == (0, 1, 0, 0, 0, 2, "D", "")
    assert got[None].audit == "KK"
    assert repair_conversations(turns.limit(0)).count() == 0


@pytest.mark.parametrize("turns", [1, 20_000])
def test_length_of_a_conversation_does_not_matter(spark, turns):
    rows = spark.range(turns).selectExpr(
        "7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('Number ', id, '.') text"
    )
    row = repair_conversations(rows).first()
    assert row.audit == ("D" if turns == 1 else "K" * turns)
