"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A training conversation is an optional system turn, then user and assistant turns in
alternation.  Each way to edit a damaged conversation into that form is a path through
a lattice: a node is how many turns have been read and which role came last, and an arc
keeps, re-labels or deletes the next turn, or inserts an empty one, at a whole-number
cost.  The cheapest path is found by auction.  Every node has a price, at first 0 and
never above its distance to the goal.  A path grows along the arc that a price says is
cheapest, and where no arc is as cheap as the node's own price, the price rises and the
path shrinks by that node.  Once prices have converged, the arcs of all cheapest paths
are tight, and the path with the least letters is traced along them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
SENTENCE_ENDS = ".!?"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5

# The role that came last: none, system, user or assistant; the role that must follow; and where it leads.
NEXT_ROLE = ("user", "user", "assistant", "user")
NEXT_STATE = (2, 2, 3, 2)
GOALS = (0, 3)  # a conversation may be empty, or end with an assistant
STRIDE = 16  # turns between the places whose prices are settled first, counted from the end

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
REPAIRS = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
    "audit string, repaired string"
)


class Auction:
    """Prices of one conversation's lattice; node ``4 * i + q`` has read ``i`` turns and role ``q`` came last.

    ``turns`` has a pair for each turn: its role's first letter, and its fault or None.
    """

    def __init__(self, turns: tuple[tuple[str, str | None], ...]) -> None:
        self.turns = turns
        self.prices = [0] * (4 * len(turns) + 4)
        self.exact = {4 * len(turns) + q for q in GOALS}  # nodes whose price is their distance to the goal

    def arcs(self, node: int) -> Iterator[tuple[str, int, int]]:
        """Edit, cost and end of each arc from a node, by the edits' letters."""
        place, state = divmod(node, 4)
        if place < len(self.turns):
            initial, fault = self.turns[place]
            yield DELETE, DELETE_COST, node + 4
        yield INSERT, INSERT_COST, 4 * place + NEXT_STATE[state]
        if place < len(self.turns) and fault not in (BLANK, DUPLICATE):
            extra = TRUNCATED_COST if fault else 0
            if initial == NEXT_ROLE[state][0]:
                yield KEEP, extra, 4 * place + 4 + NEXT_STATE[state]
            elif initial == "s" and state == 0:
                yield KEEP, extra, 4 * place + 5
            yield REROLE, REROLE_COST + extra, 4 * place + 4 + NEXT_STATE[state]

    def settle(self, origin: int) -> int:
        """Raise prices until ``origin``'s is exact, and return it."""
        path = [origin]
        while path[-1] not in self.exact:
            node = path[-1]
            least, end = min((cost + self.prices[end], end) for _, cost, end in self.arcs(node))
            if least == self.prices[node]:
                path.append(end)
            else:
                self.prices[node] = least
                if len(path) > 1:
                    path.pop()
        self.exact.update(path)
        return self.prices[origin]

    def cheapest(self) -> tuple[int, str]:
        """Least cost, and of the cheapest paths' edits the first in alphabetical order."""
        for place in range(len(self.turns), 0, -STRIDE):
            base = min(self.settle(4 * place + state) for state in range(4))
            earlier = slice(4 * max(place - STRIDE, 0), 4 * place)  # these can't reach the goal for less
            self.prices[earlier] = [base] * (earlier.stop - earlier.start)
        cost, node, edits = self.settle(0), 0, []
        while node // 4 < len(self.turns) or node % 4 not in GOALS:
            # an arc may look tight only because the price at its end is still too low, so that is settled first
            edit, node = next(
                (edit, end) for edit, cost, end in self.arcs(node)
                if cost + self.prices[end] == self.prices[node] and cost + self.settle(end) == self.prices[node]
            )
            edits.append(edit)
        return cost, "".join(edits)


@lru_cache(maxsize=20_000)
def cheapest_edits(turns: tuple[tuple[str, str | None], ...]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits; most conversations share one of few patterns of roles and faults."""
    return Auction(turns).cheapest()


def faults(turns: list[tuple[str, str]]) -> Iterator[str | None]:
    """The first fault of each turn, given as role and text, or None."""
    seen = set()
    for turn in turns:
        said = turn[1].rstrip(BLANKS)
        if not said:
            yield BLANK
        elif turn in seen:
            yield DUPLICATE
        else:
            yield None if said[-1] in SENTENCE_ENDS else TRUNCATED
        seen.add(turn)


def apply_edits(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The repaired turns."""
    out: list[tuple[str, str]] = []
    rest = iter(turns)
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(rest)
        if edit in (INSERT, REROLE):
            role = "assistant" if out and out[-1][0][0] == "u" else "user"
        if edit != DELETE:
            out.append((role, text))
    return out


def repair(numbers: list[int | None], turns: list[tuple[str, str]]) -> tuple:
    """All columns of ``REPAIRS`` but the first, for one conversation in order."""
    found = list(faults(turns))
    initials = [role[:1] for role, _ in turns]
    cost, edits = cheapest_edits(tuple(zip(initials, found, strict=True)))
    known = {n for n in numbers if n is not None}
    return (
        max(known) - min(known) + 1 - len(known) if known else 0,
        *(found.count(fault) for fault in (BLANK, DUPLICATE, TRUNCATED)),
        sum(a + b not in ("su", "ua", "au") for a, b in pairwise(initials)),
        cost,
        edits,
        "\n".join(f"{role}:{text}" for role, text in apply_edits(turns, edits)),
    )


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of a table of turns (``conv_id, turn, role, text``; other columns are ignored).

    Turns are read by number, nulls first; those with equal numbers by role and text.  A null role or text counts as
    one blank.  Turns with a null ``conv_id`` form one conversation; an empty table gives no rows.

    ``gaps`` counts turn numbers missing between the first and the last.  ``blank``, ``duplicate`` (role and text
    occurred before) and ``truncated`` (no full stop, exclamation or question mark at the end) count turns by their
    first fault, and ``illegal`` counts neighbours whose roles may not follow each other.  ``audit`` has a letter per
    edit: K(eep), R(erole), D(elete), I(nsert).  ``repaired`` is the result, one ``role:text`` after another.

    A conversation becomes one row, so its turns come together in one task and must fit in its memory.  Turns are
    shuffled once, and a task holds one conversation at a time.
    """
    rows = turns.selectExpr(
        "cast(conv_id as bigint) conv_id",
        "cast(turn as bigint) turn",
        "coalesce(role, ' ') role",
        "coalesce(text, ' ') text",
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        told = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        out, size = [], 0
        for conv_id, group in groupby(told, itemgetter(0)):
            _, numbers, roles, texts = zip(*group, strict=True)
            out.append((conv_id, *repair(numbers, list(zip(roles, texts, strict=True)))))
            size += len(out[-1][-1])
            if size > BATCH_CHARS:
                yield to_batch(out)
                out, size = [], 0
        if out:
            yield to_batch(out)

    spread = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    return spread.mapInArrow(run, REPAIRS)


BATCH_CHARS = 4_000_000
NAMES = [x.split()[0] for x in REPAIRS.split(", ")]


def to_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.string() if name in ("audit", "repaired") else pa.int64() for name in NAMES]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=NAMES
    )
