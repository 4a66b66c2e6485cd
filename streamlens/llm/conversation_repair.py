"""Cheapest repair of conversations whose turns are damaged or out of order.

A repaired conversation may open with a system turn and then alternates between
user and assistant, ending with the assistant.  Turns are kept, given another role,
deleted or inserted, each at a price.  What a repair depends on is one letter per
turn; only these letters reach the search, and texts stay in Spark's own columns.

The search runs over a lattice of (turns read, last role).  One front starts from
the empty conversation and one from the finished ones; once they have met, both go
on until no crossing of equal cost is left, and the audit that comes first in the
alphabet wins.
"""

from __future__ import annotations

from functools import lru_cache
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.llm.text import WHITE

INSERT, REROLE, DELETE, TRUNCATED = 3, 3, 4, 3
#: Which role may follow which; ``-`` is the state before the first turn.
AFTER = {"-": "su", "s": "u", "u": "a", "a": "u"}
BEFORE = {role: [s for s, after in AFTER.items() if role in after] for role in "sua"}
ROLES = {"u": "user", "a": "assistant"}
FINAL = "-a"
#: The letter of a turn that has to go.
LOST = "x"
Node = tuple[int, str]


def prices(turn: str, role: str) -> list[tuple[int, str]]:
    """Price and letter of each way to make a turn one of ``role``."""
    if turn == LOST:
        return []
    more = TRUNCATED if turn.isupper() else 0
    return [(more, "K")] * (turn.lower() == role) + [(REROLE + more, "R")] * (role in ROLES)


def steps_on(turns: str, node: Node) -> list[tuple[int, str, Node]]:
    """Price, letter and end of each step from a node."""
    i, state = node
    out = [(INSERT, "I", (i, role)) for role in AFTER[state] if role in ROLES]
    if i < len(turns):
        out.append((DELETE, "D", (i + 1, state)))
        out += [(price, letter, (i + 1, role)) for role in AFTER[state] for price, letter in prices(turns[i], role)]
    return out


def steps_back(turns: str, node: Node) -> list[tuple[int, str, Node]]:
    """Price, letter and start of each step to a node."""
    i, state = node
    before = BEFORE.get(state, [])
    out = [(INSERT, "I", (i, s)) for s in before if state in ROLES]
    if i:
        out.append((DELETE, "D", (i - 1, state)))
        out += [(price, letter, (i - 1, s)) for s in before for price, letter in prices(turns[i - 1], state)]
    return out


class Front:
    """Cheapest paths between one end of the lattice and the nodes reached so far.

    ``step`` holds the letter and the neighbour through which a node was reached.
    Free steps read a turn, so nodes of equal cost are settled in reading order.
    """

    def __init__(self, starts: list[Node], turns: str, back: bool):
        self.turns, self.back = turns, back
        self.cost: dict[Node, int] = dict.fromkeys(starts, 0)
        self.step: dict[Node, tuple[str, Node]] = {}
        self.heap = [(0, -i if back else i, state) for i, state in starts]
        self.settled: set[Node] = set()

    def least(self) -> float:
        """The cost of the next node; infinite when there is none."""
        while self.heap and (abs(self.heap[0][1]), self.heap[0][2]) in self.settled:
            heappop(self.heap)
        return self.heap[0][0] if self.heap else float("inf")

    def settle(self) -> list[Node]:
        """Go on from the cheapest node; returns it and its neighbours."""
        cost, i, state = heappop(self.heap)
        node = (abs(i), state)
        self.settled.add(node)
        touched = [node]
        for price, letter, other in (steps_back if self.back else steps_on)(self.turns, node):
            known = self.cost.get(other, float("inf"))
            touched.append(other)
            if cost + price < known:
                self.cost[other], self.step[other] = cost + price, (letter, node)
                heappush(self.heap, (cost + price, -other[0] if self.back else other[0], other[1]))
            elif cost + price == known and other in self.step and self.first(letter, node, *self.step[other]):
                self.step[other] = letter, node
        return touched

    def first(self, letter: str, node: Node, other_letter: str, other: Node) -> bool:
        """Whether the path by ``letter`` and ``node`` has the lesser audit of two to the same place."""
        if not self.back:  # the audits differ where the two paths part
            while node != other:
                if (node[0], self.cost[node]) >= (other[0], self.cost[other]):
                    letter, node = self.step[node]
                else:
                    other_letter, other = self.step[other]
        return letter < other_letter

    def audit(self, node: Node) -> str:
        letters = []
        while node in self.step:
            letter, node = self.step[node]
            letters.append(letter)
        return "".join(letters if self.back else reversed(letters))


@lru_cache(maxsize=1 << 14)
def cheapest_audit(turns: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits: Keep, Rerole, Delete, Insert.

    ``turns`` has the initial of each turn's role, as a capital if its text breaks
    off, or ``x`` for a turn that has to go.
    """
    ahead = Front([(0, "-")], turns, back=False)
    behind = Front([(len(turns), state) for state in FINAL], turns, back=True)
    best, meetings = float("inf"), set()
    while ahead.least() + behind.least() <= best:
        front = ahead if ahead.least() <= behind.least() else behind
        for n in front.settle():
            if n in ahead.cost and n in behind.cost:
                best = min(best, ahead.cost[n] + behind.cost[n])
                meetings.add(n)
    crossings = {n for n in meetings if ahead.cost[n] + behind.cost[n] == best}
    # Of crossings that lie on one path, the first will do.
    ends = [n for n in crossings if not (n in ahead.step and (p := ahead.step[n])[1] in crossings
                                         and behind.step.get(p[1]) == (p[0], n))]
    return int(best), min(ahead.audit(n) + behind.audit(n) for n in ends)


def edited(turns: str, audit: str) -> tuple[list[int | None], list[str | None]]:
    """For each turn of the repaired conversation, where it comes from and its role where that is new."""
    source, roles, i, state = [], [], 0, "-"
    for letter in audit:
        if letter != "D":
            state = turns[i].lower() if letter == "K" else "a" if state == "u" else "u"
            source.append(None if letter == "I" else i)
            roles.append(None if letter == "K" else ROLES[state])
        i += letter != "I"
    return source, roles


def cheapest_edits(turns: pd.Series) -> pd.DataFrame:
    """The cheapest audit of each conversation and what it makes of the turns."""
    rows = [(*cheapest_audit(t), *edited(t, cheapest_audit(t)[1])) for t in turns]
    return pd.DataFrame(rows, columns=["cost", "audit", "source", "roles"])


def fault(text: Column, again: Column) -> Column:
    """The first fault of a turn: ``blank``, ``duplicate`` (said before), ``truncated`` or an empty string."""
    text = F.rtrim(text, F.lit(WHITE))
    return F.when(text == "", "blank").when(again, "duplicate").when(~F.right(text, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise("")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Find faults in conversations (``conv_id``, ``turn``, ``role``, ``text``) and repair each at least cost.

    Turns are read by number, nulls first, then role and text.  A null role or text
    is empty.  Rows without a conversation form one of their own.  Returns per
    conversation: ``gaps`` (turn numbers missing between the first and the last),
    ``blank``, ``duplicate`` and ``truncated`` turns, ``illegal`` (neighbours whose
    roles may not follow each other), ``cost``, ``audit`` (the first letters of the
    edits) and ``repaired``, the turns (``role``, ``text``) afterwards.  A repaired
    conversation is one value, so its turns come together in one task.
    """
    said = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    rows = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    rows = rows.withColumn("fault", fault(F.col("text"), F.row_number().over(said) > 1))
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    letter = (F.when(F.col("fault").isin("blank", "duplicate"), LOST).when(F.col("fault") == "truncated", F.upper(known)).otherwise(known))
    # Copies of a turn differ in the letter alone: that of the first sorts before LOST.
    row = F.struct("turn", "role", "text", letter.alias("letter"), initial.alias("initial"))
    chats = rows.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(row)).alias("turns"), F.min("turn").alias("first"), F.max("turn").alias("last"),
        *(F.count_if(F.col("fault") == kind).alias(kind) for kind in ("blank", "duplicate", "truncated")))
    edits = F.pandas_udf(cheapest_edits, "cost long, audit string, source array<int>, roles array<string>")
    chats = chats.withColumn("edits", edits(F.array_join("turns.letter", "")))
    numbered = F.size(F.array_distinct(F.filter("turns.turn", lambda t: t.isNotNull())))
    neighbours = F.size("turns") - 1
    pairs = F.zip_with(F.slice("turns.initial", 1, neighbours), F.slice("turns.initial", 2, neighbours),
                       lambda a, b: F.concat(a, b))
    allowed = [a + b for a, after in AFTER.items() for b in after]
    repaired = F.zip_with("edits.source", "edits.roles", lambda i, role: F.struct(
        F.coalesce(role, F.get("turns.role", i)).alias("role"),
        F.coalesce(F.get("turns.text", i), F.lit("")).alias("text")))
    return chats.select(
        "conv_id", F.coalesce(F.col("last") - F.col("first") + 1 - numbered, F.lit(0)).cast("long").alias("gaps"),
        "blank", "duplicate", "truncated", F.size(F.filter(pairs, lambda p: ~p.isin(allowed))).cast("long").alias("illegal"),
        "edits.cost", "edits.audit", repaired.alias("repaired"))


def repair_digests(turns: DataFrame) -> DataFrame:
    """The repairs of all conversations with a digest in the place of the repaired turns."""
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return repair_conversations(turns).withColumn("repaired_sha256", F.sha2(F.array_join(lines, "\n"), 256)).drop("repaired")
