import random
from collections import Counter

import pytest

from rostersnap.llm import conversations
from rostersnap.llm.conversations import DELETE, GOALS, INSERT, KEEP, REROLE, STATES, cheapest_edits, joined_sections, next_role, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def tabulated(turns):
    """Cost and edits from tables over all turns, filled from the end."""
    none = (10**9, "")
    after = {s: (0, "") if s in GOALS else none for s in STATES}
    for i in range(len(turns), -1, -1):
        here = after if i == len(turns) else {}
        for state in STATES if i < len(turns) else ():
            (initial, fault), role = turns[i], next_role(state)
            cut = 3 * (fault == "truncated")
            options = [(after[state][0] + 4, DELETE + after[state][1])]
            if fault in ("", "truncated"):
                options.append((after[role][0] + 3 + cut, REROLE + after[role][1]))
                kept = role if initial == role else "s" if initial == "s" and not state else None
                options += [(after[kept][0] + cut, KEEP + after[kept][1])] if kept else []
            here[state] = min(options)
        for _ in STATES:
            here = {s: min(v, (here[next_role(s)][0] + 3, INSERT + here[next_role(s)][1])) for s, v in here.items()}
        after = here
    return after[""]


@pytest.mark.parametrize("seed", range(40))
def test_search_finds_the_least_of_the_cheapest_edits(seed):
    draw = random.Random(seed)
    turns = [(draw.choice("suaaux"), draw.choice(["", "", "", "truncated", "blank", "duplicate"])) for _ in range(draw.randrange(12))]
    assert cheapest_edits(turns)[:2] == tabulated(turns)


@pytest.mark.parametrize("size", [1, 3, 7])
def test_sections_add_up_to_the_whole_conversation(size):
    draw = random.Random(size)
    turns = [(i // 2, draw.choice(["user", "assistant", "system"]), str(i), draw.choice(["", "truncated", "blank"])) for i in range(20)]
    parts = [conversations._section(1, 0, i, turns[i : i + size], False) for i in range(0, len(turns), size)]
    draw.shuffle(parts)
    whole, joined = joined_sections([conversations._section(1, 0, 0, turns, True)]), joined_sections(parts)
    assert {k: v for k, v in whole.items() if k != "sections"} == {k: v for k, v in joined.items() if k != "sections"}


# Chat turns are made up for these tests.
CHATS = [
    (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"),
    (2, 5, "assistant", "Well."), (2, 7, "assistant", "Well."), (2, 7, "user", "no end"),
    (3, None, None, None),
    (4, None, "system", "Be kind."), (4, 1, "user", "x. \t"), (4, 1, "user", "x. \t"), (4, 2, "assistant", "y" * 100_000 + "."),
    (None, 1, "user", "Nobody."),
]


def test_repair_of_odd_conversations(spark):
    reports, repaired = repair_conversations(spark.createDataFrame([(*c, 1) for c in CHATS], f"{SCHEMA}, place int"))
    found = {r["conv_id"]: tuple(r)[1:] for r in reports.collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KK"),
        2: (1, 0, 1, 1, 1, 11, "IKDD"),
        3: (0, 1, 0, 0, 0, 4, "D"),
        4: (0, 0, 1, 0, 1, 4, "KKDK"),
    }
    texts = {(r["conv_id"], r["place"]): (r["role"], r["text"]) for r in repaired.collect()}
    assert texts[4, 0] == ("system", "Be kind.") and texts[4, 2] == ("assistant", "y" * 100_000 + ".") and texts[1, 1] == ("assistant", "Hello!")
    assert Counter(c for c, _ in texts)[4] == 3 and not any(c in (3, None) for c, _ in texts)


def test_long_conversation_is_searched_in_sections(spark):
    turns = [(1, i // 3, "user" if i % 2 else "assistant", f"{i % 700}.") for i in range(1500)]
    reports, repaired = repair_conversations(spark.createDataFrame(turns, SCHEMA))
    row = reports.first()
    ordered = sorted(turns, key=lambda t: t[1:])
    seen, marked = set(), []
    for _, _, role, text in ordered:
        marked.append((role[0], "duplicate" if (role, text) in seen else ""))
        seen.add((role, text))
    assert (row["cost"], row["audit"]) == tabulated(marked)
    kept = [r["role"] for r in repaired.orderBy("place").collect()]
    assert kept == ["user", "assistant"] * (len(kept) // 2) and len(kept) == len(row["audit"].replace("D", ""))


def test_no_conversations(spark):
    reports, repaired = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert reports.count() == repaired.count() == 0
