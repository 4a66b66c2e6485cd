"""Repairs against a plain search that tries every sequence of edits, cheapest first."""

import random
from functools import lru_cache

from streamlens.llm.conversation_repair import cheapest_audit, edited, repair_conversations, repair_digests

SCHEMA = "conv_id long, turn long, role string, text string, audit string, edits long"


def brute_force(turns: str) -> tuple[int, str]:
    """The least (cost, audit) by trying all edits of the first turn left, with at most one insertion more than turns."""
    @lru_cache(None)
    def best(i, last, inserted):
        found = [(0, "")] if i == len(turns) and last in ("", "a") else []
        if inserted < 2:
            role = "a" if last == "u" else "u"
            found.append(more(3, "I", best(i, role, inserted + 1)))
        if i < len(turns):
            found.append(more(4, "D", best(i + 1, last, 0)))
            if turns[i] != "x":
                extra = 3 if turns[i].isupper() else 0
                own = turns[i].lower()
                if last + own in ("s", "u", "su", "ua", "au"):
                    found.append(more(extra, "K", best(i + 1, own, 0)))
                found.append(more(extra + 3, "R", best(i + 1, "a" if last == "u" else "u", 0)))
        return min(found, default=(10**9, ""))

    def more(price, letter, rest):
        return rest[0] + price, letter + rest[1]

    return best(0, "", 0)


def test_search_equals_trying_everything():
    draw = random.Random(5)
    cases = {"", "x", "s", "a", "u", "S", "o", "O"} | {
        "".join(draw.choices("suaoxSUAO", [2, 8, 8, 1, 3, 1, 3, 3, 1], k=draw.randint(1, 14))) for _ in range(3000)}
    for turns in cases:
        assert cheapest_audit(turns) == brute_force(turns), turns


def test_very_long_conversation():
    cost, audit = cheapest_audit("s" + "uaUxau" * 3000)
    assert len(audit) >= 18_001 and cost == sum({"K": 0, "R": 3, "D": 4, "I": 3}[c] for c in audit) + 3 * sum(
        c in "KR" and t.isupper() for c, t in zip((c for c in audit if c != "I"), "s" + "uaUxau" * 3000))
    source, roles = edited("s" + "uaUxau" * 3000, audit)
    assert len(source) == len(roles) == sum(c != "D" for c in audit)


def test_faults_and_repairs(spark):
    # Made-up turns with one fault or odd value each.
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 3, "assistant", "Yes!"),
        (2, 0, "user", "One."), (2, 1, "user", "One."), (2, 2, "assistant", "cut off "), (2, 3, "user", " \t\n"),
        (3, 0, "assistant", "First."), (3, 1, "assistant", "Second."),
        (4, None, None, "Who?"), (4, None, "tool", None), (5, None, "user", "."), (5, 7, "assistant", "é! "),
        (None, 1, "user", "No id."), (None, 2, "assistant", "None."), (6, 1, "user", "Same."), (6, 1, "user", "Same."),
        (7, 0, "user", "long. " * 100_000), (7, 1, "assistant", "Done."),
    ]
    got = {r.conv_id: r for r in repair_conversations(
        spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA)).collect()}

    def faults(i):
        r = got[i]
        return r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit

    assert faults(1) == (1, 0, 0, 0, 0, 0, "KKK")
    assert faults(2) == (0, 1, 1, 1, 1, 11, "KDKD")
    assert [tuple(t) for t in got[2].repaired] == [("user", "One."), ("assistant", "cut off ")]
    assert faults(3) == (0, 0, 0, 0, 1, 3, "RK")
    assert [tuple(t) for t in got[3].repaired] == [("user", "First."), ("assistant", "Second.")]
    assert faults(4) == (0, 1, 0, 0, 1, 8, "DD") and got[4].repaired == []
    assert faults(5) == (0, 0, 0, 1, 0, 3, "KK")
    assert faults(None) == (0, 0, 0, 0, 0, 0, "KK")
    assert faults(6) == (0, 0, 1, 0, 1, 7, "KDI")
    assert [tuple(t) for t in got[6].repaired] == [("user", "Same."), ("assistant", "")]
    assert faults(7) == (0, 0, 0, 0, 0, 0, "KK") and got[7].repaired[0].text == "long. " * 100_000
    assert repair_digests(spark.createDataFrame([], SCHEMA)).count() == 0
