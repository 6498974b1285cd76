"""Repair the structure of chat transcripts by the cheapest edits.

A sound conversation has an optional system turn and then pairs of a user's and an
assistant's turn. Keeping a turn costs nothing; giving it the other role, deleting it
and inserting an empty one cost something, and so does leaving a text that breaks off.
The edits form a lattice: a node is a number of turns read and the role that came last.
Dijkstra's search runs from both of its ends. The two searches go on until every
crossing of equal cost is known, and the alphabetically least list of edits wins.

The search needs to know only a few bytes about each turn, so texts stay where they are.
Turns are sorted across the whole cluster and cut into sections. Each section is
searched by itself, once for each role it may start and end with, and the sections of a
conversation are then strung together. No conversation has to fit into one task.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rostersnap.sources.workspace import new_work_dir

SECTION_TURNS = 256
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
#: The role initial that came last; empty before the first turn.
STATES = ("", "s", "u", "a")
#: A conversation ends empty or with the assistant.
GOALS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
#: The states after which a user's or an assistant's turn may follow.
BEFORE = {"u": ("", "s", "a"), "a": ("u",)}
VISIBLE = r"[^\x20\x09-\x0D]"
_ORDER = ["conv_id", "turn_key", "role", "head", "text_key"]
_TURN = ["turn_key", "role", "text_key"]
_SECTION = (
    "conv_id long, part int, section int, turns array<struct<turn_key:long,role:string,text_key:string>>, faults array<long>,"
    " ends array<string>, numbers array<long>, routes array<struct<start:string,goal:string,cost:long,edits:string>>"
)
_EDITED = "conv_id long, place long, new_role string, turn_key long, role string, text_key string"
_REPORT = (
    "struct<gaps:long,blank:long,duplicate:long,truncated:long,illegal:long,cost:long,audit:string,"
    "sections:array<struct<part:int,section:int,start:string,edits:string,place:long>>>"
)
_NO_NUMBER = -(1 << 63)


def _arrow(columns: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(columns))


def next_role(state: str) -> str:
    """The initial of the role that a new or changed turn takes after ``state``."""
    return "a" if state == "u" else "u"


def cheapest_edits(turns: Sequence[tuple[str, str]], start: str = "", goals: Sequence[str] = GOALS) -> tuple[int, str, str] | None:
    """``(cost, edits, goal)`` from ``start`` over all ``turns``, each given as role initial and fault.

    Among equal costs the alphabetically least edits win. None if no goal can be reached.
    """
    end = len(turns)

    def edits_of(turn: tuple[str, str]) -> Iterator[tuple[int, str]]:
        """The edits that leave a user's or an assistant's turn, with their costs."""
        if turn[1] not in ("blank", "duplicate"):
            cut = TRUNCATED_COST if turn[1] == "truncated" else 0
            yield REROLE_COST + cut, REROLE
            yield cut, KEEP

    def onward(at: int, state: str) -> Iterator[tuple[int, str, int, str]]:
        role = next_role(state)
        yield INSERT_COST, INSERT, at, role
        if at < end:
            yield DELETE_COST, DELETE, at + 1, state
            initial = turns[at][0]
            for cost, edit in edits_of(turns[at]):
                if edit == REROLE or initial == role:
                    yield cost, edit, at + 1, role
                elif initial == "s" and not state:
                    yield cost, edit, at + 1, "s"

    def backward(at: int, state: str) -> Iterator[tuple[int, str, int, str]]:
        for earlier in BEFORE.get(state, ()):
            yield INSERT_COST, INSERT, at, earlier
        if at:
            yield DELETE_COST, DELETE, at - 1, state
            initial = turns[at - 1][0]
            for cost, edit in edits_of(turns[at - 1]):
                if edit == REROLE or initial == state != "s":
                    for earlier in BEFORE.get(state, ()):
                        yield cost, edit, at - 1, earlier
                elif initial == state == "s":
                    yield cost, edit, at - 1, ""

    # Entries are ordered by cost, then by turns passed, then by edits, so a node's least edits settle first.
    fore, back = [(0, 0, "", start)], [(0, 0, "", goal, goal) for goal in goals]
    heapq.heapify(back)
    ahead: dict[tuple[int, str], tuple[int, str]] = {}
    behind: dict[tuple[int, str], tuple[int, str, str]] = {}
    best = None if turns or start not in goals else (0, "", start)
    while fore and back and (best is None or fore[0][0] + back[0][0] <= best[0]):
        if fore[0][0] <= back[0][0]:
            cost, at, edits, state = heapq.heappop(fore)
            if (at, state) in ahead:
                continue
            ahead[at, state] = cost, edits
            for more, edit, to, after in onward(at, state):
                if met := behind.get((to, after)):
                    found = cost + more + met[0], edits + edit + met[1], met[2]
                    best = min(best or found, found)
                if (to, after) not in ahead:
                    heapq.heappush(fore, (cost + more, to, edits + edit, after))
        else:
            cost, passed, edits, state, goal = heapq.heappop(back)
            at = end - passed
            if (at, state) in behind:
                continue
            behind[at, state] = cost, edits, goal
            for more, edit, to, earlier in backward(at, state):
                if met := ahead.get((to, earlier)):
                    found = met[0] + more + cost, met[1] + edit + edits, goal
                    best = min(best or found, found)
                if (to, earlier) not in behind:
                    heapq.heappush(back, (cost + more, end - to, edit + edits, earlier, goal))
    return best


def _section(conv_id: int, part: int, section: int, turns: list[tuple], whole: bool) -> dict:
    """What stringing sections together needs to know of one; ``turns`` are ``(turn_key, role, text_key, fault)``."""
    marked = [(role[:1], fault) for _, role, _, fault in turns]
    initials = [initial for initial, _ in marked]
    numbers = sorted({turn[0] for turn in turns} - {_NO_NUMBER})
    asked = [("", GOALS)] if whole else [(start, (goal,)) for start in STATES for goal in STATES]
    found = [(start, cheapest_edits(marked, start, goals)) for start, goals in asked]
    faults = [sum(fault == kind for _, fault in marked) for kind in ("blank", "duplicate", "truncated")]
    return {
        "conv_id": conv_id,
        "part": part,
        "section": section,
        "turns": [dict(zip(_TURN, turn[:3], strict=True)) for turn in turns],
        "faults": [*faults, _illegal(initials)],
        "ends": [initials[0], initials[-1]],
        "numbers": [numbers[0], numbers[-1], len(numbers)] if numbers else [],
        "routes": [{"start": start, "goal": f[2], "cost": f[0], "edits": f[1]} for start, f in found if f],
    }


def _illegal(initials: Sequence[str]) -> int:
    return sum(a + b not in ("su", "ua", "au") for a, b in pairwise(initials))


def _sections(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Cut the sorted turns of a task into sections of one conversation each."""
    part = TaskContext.get().partitionId()
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    done, held, n = [], None, 0
    # The first and the last conversation of a task may go on in other tasks.
    for i, (conv_id, group) in enumerate(groupby(rows, key=itemgetter(0))):
        if held:
            done.append(_section(*held))
        turns, n = [], 0
        for _, turn_key, role, text_key, fault, copies in group:
            for copy in range(copies):
                if len(turns) == SECTION_TURNS:
                    done.append(_section(conv_id, part, n, turns, False))
                    turns, n = [], n + 1
                turns.append((turn_key, role, text_key, fault if not copy or fault == "blank" else "duplicate"))
            if len(done) >= SECTION_TURNS:
                yield pa.RecordBatch.from_pylist(done, schema)
                done = []
        held = conv_id, part, n, turns, bool(i) and not n
    if held:
        done.append(_section(*held[:4], False))
    yield pa.RecordBatch.from_pylist(done, schema)


def joined_sections(sections: Sequence[dict]) -> dict:
    """The report on a conversation, and the edits of each of its sections."""
    sections = sorted(sections, key=itemgetter("part", "section"))
    faults = [sum(s["faults"][i] for s in sections) for i in range(4)]
    faults[3] += sum(_illegal([a["ends"][1], b["ends"][0]]) for a, b in pairwise(sections))
    numbers = [s["numbers"] for s in sections if s["numbers"]]
    distinct = sum(n[2] for n in numbers) - sum(a[1] == b[0] for a, b in pairwise(numbers))
    # By state: cost, edits so far, and the routes taken, as a linked list.
    reached: dict[str, tuple] = {"": (0, "", None)}
    for section in sections:
        after: dict[str, tuple] = {}
        for route in section["routes"]:
            if before := reached.get(route["start"]):
                found = before[0] + route["cost"], before[1] + route["edits"], (before[2], route)
                if route["goal"] not in after or found[:2] < after[route["goal"]][:2]:
                    after[route["goal"]] = found
        reached = after
    cost, audit, taken = min((reached[g] for g in GOALS if g in reached), key=itemgetter(0, 1))
    routes = []
    while taken:
        taken, route = taken
        routes.append(route)
    chosen, place = [], 0
    for section, route in zip(sections, reversed(routes), strict=True):
        chosen.append({k: section[k] for k in ("part", "section")} | {k: route[k] for k in ("start", "edits")} | {"place": place})
        place += len(route["edits"]) - route["edits"].count(DELETE)
    names = ("blank", "duplicate", "truncated", "illegal")
    gaps = numbers[-1][1] - numbers[0][0] + 1 - distinct if numbers else 0
    return {"gaps": gaps, **dict(zip(names, faults, strict=True)), "cost": cost, "audit": audit, "sections": chosen}


def _edited(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The turns that each section's edits leave, with the new role and the key of the text."""
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            turns, state, place = iter(row["turns"]), row["start"], row["place"]
            for edit in row["edits"]:
                turn = next(turns) if edit != INSERT else dict.fromkeys(_TURN)
                if edit != DELETE:
                    state = turn["role"][:1] if edit == KEEP else next_role(state)
                    new = turn["role"] if edit == KEEP else ROLES[state]
                    rows.append({"conv_id": row["conv_id"], "place": place, "new_role": new, **turn})
                    place += 1
        yield pa.RecordBatch.from_pylist(rows, schema)


def _keyed(turns: DataFrame) -> DataFrame:
    """The turns with never-null columns to sort and join by."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.coalesce(F.col("turn").cast("long"), F.lit(_NO_NUMBER)).alias("turn_key"), role.alias("role"), text.alias("text"), F.md5(text).alias("text_key")
    )


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reports ``(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit)`` and the repaired ``(conv_id, place, role, text)``.

    ``turns`` are rows ``(conv_id, turn, role, text)``; other columns are ignored. They
    are read by ``turn``, nulls first, and by role and text within a turn (the first 32
    characters decide, then a hash). Null roles and texts count as empty. Rows without a
    ``conv_id`` belong to no conversation. A turn has one fault at most: it is blank, or
    repeats an earlier one, or ends without a full stop, an exclamation or a question mark.
    """
    spark = turns.sparkSession
    work = new_work_dir(spark, "conversations")
    keyed = _keyed(turns)
    blank, cut = ~F.col("text").rlike(VISIBLE), ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    marked = keyed.select(*_TURN, "conv_id", F.substring("text", 1, 32).alias("head"), blank.alias("blank"), cut.alias("cut"))
    marked.groupBy(*_ORDER, "blank", "cut").agg(F.count("*").alias("copies")).write.parquet(f"{work}/distinct")
    distinct = spark.read.parquet(f"{work}/distinct")
    same = ["conv_id", "role", "text_key"]
    first = distinct.groupBy(same).agg(F.min("turn_key").alias("first"))
    fault = F.when(F.col("blank"), "blank").when(F.col("turn_key") > F.col("first"), "duplicate").when(F.col("cut"), "truncated").otherwise("")
    distinct.join(first, same).select(*_ORDER, fault.alias("fault"), "copies").write.parquet(f"{work}/marked")
    ordered = spark.read.parquet(f"{work}/marked").repartitionByRange(*_ORDER).sortWithinPartitions(*_ORDER)
    ordered.select("conv_id", *_TURN, "fault", "copies").mapInArrow(partial(_sections, schema=_arrow(_SECTION)), _SECTION).write.parquet(f"{work}/sections")
    sections = spark.read.parquet(f"{work}/sections")

    kind = _arrow(f"report {_REPORT}").field(0).type

    @F.arrow_udf(_REPORT)
    def report(rows: pa.Array) -> pa.Array:
        return pa.array([joined_sections(row) for row in rows.to_pylist()], kind)

    parts = F.collect_list(F.struct("part", "section", "faults", "ends", "numbers", "routes"))
    sections.groupBy("conv_id").agg(parts.alias("parts")).select("conv_id", report("parts").alias("r")).select("conv_id", "r.*").write.parquet(f"{work}/reports")
    reports = spark.read.parquet(f"{work}/reports")
    chosen = reports.select("conv_id", F.inline("sections"))
    edited = sections.select("conv_id", "part", "section", "turns").join(chosen, ["conv_id", "part", "section"]).mapInArrow(partial(_edited, schema=_arrow(_EDITED)), _EDITED)
    texts = keyed.dropDuplicates(["conv_id", *_TURN])
    repaired = edited.join(texts, ["conv_id", *_TURN], "left")
    return reports.drop("sections"), repaired.select("conv_id", "place", F.col("new_role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
