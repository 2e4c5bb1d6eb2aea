"""Repair of conversations whose turns are out of order, doubled, empty or mislabelled.

A conversation is sound if it may start with a system turn and then alternates
between user and assistant, the assistant having the last word. The cheapest
edits that make it so are found by dynamic programming over its turns: after
each turn there is one best way to be in each state (nothing kept yet, or last
kept a system, user or assistant turn).

These ways form a tree, which shrinks as ways die out. As soon as all that
survive share their first edits, those are final, and the turns they concern are
passed on. So a task holds the unresolved end of one conversation, however long
the conversation is. Spark brings the turns of a conversation together and
orders them.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regulus.llm.tables import WORD
from regulus.session import ship_package

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: What a turn costs that breaks off and isn't deleted.
TRUNCATED_COST = 3

ROLES = {"u": "user", "a": "assistant"}
#: The initial of the role that has to follow each state: nothing kept yet, or the last kept role.
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
SOUND_ENDS = ("", "a")

# A way into a state is given up once another, with the edits that make up for
# the difference in state, costs less. These are the dearest such edits, by the
# other way's state and its own.
MAKE_UP = {
    "": {"s": 0, "u": 3, "a": 0},
    "s": {"": 6, "u": 3, "a": 6},
    "u": {"": 7, "s": 3, "a": 3},
    "a": {"": 4, "s": 0, "u": 3},
}


class Way:
    """The edits that one way makes at one turn, and what led there.

    users counts the ways that go on from here, and one more while it is itself
    the last step of a way that survives.
    """

    __slots__ = ("before", "edits", "users")

    def __init__(self, before: Way | None, edits: str):
        self.before, self.edits, self.users = before, edits, 1
        if before is not None:
            before.users += 1

    def release(self) -> None:
        """Give up one use, and with the last one what only led here."""
        way = self
        while way is not None:
            way.users -= 1
            if way.users:
                return
            way = way.before


def _choices(state: str, initial: str, fault: str | None) -> Iterator[tuple[str, int, str]]:
    """Edits at one turn that can be part of a cheapest way: their initials, their cost and the state they lead to.

    A missing turn is inserted right before a turn that stays, never before a
    deleted one: D sorts before I, so that order would lose the tie.
    """
    yield DELETE, COST[DELETE], state
    if fault in ("blank", "duplicate"):
        return
    extra = TRUNCATED_COST if fault == "truncated" else 0
    if initial == "s" and state == "":
        yield KEEP, extra, "s"
    first = NEXT[state]
    for inserted, role in (("", first), (INSERT, NEXT[first])):
        edit = KEEP if role == initial else REROLE
        yield inserted + edit, len(inserted) * COST[INSERT] + COST[edit] + extra, role


class Repair:
    """The cheapest edits of one conversation, found turn by turn.

    The surviving ways are kept in the order of their whole edit strings. No
    such string begins another (each has one letter K, R or D per turn and ends
    with it), so a tie goes to the earlier way, then to the smaller new edits.
    """

    def __init__(self):
        self.ways: list[tuple[int, str, Way | None]] = [(0, "", None)]
        self.unresolved: deque[tuple[dict, list[Way]]] = deque()
        self.last = ""

    def add(self, turn: dict) -> Iterator[dict]:
        """Take in the next turn and return the turns that are now final."""
        best = {}
        for place, (cost, state, way) in enumerate(self.ways):
            for edits, more, into in _choices(state, turn["role"][:1], turn["fault"]):
                found = (cost + more, place, edits)
                if into not in best or found < best[into]:
                    best[into] = found
        alive = [
            (place, edits, cost, state)
            for state, (cost, place, edits) in best.items()
            if all(other == state or best[other][0] + MAKE_UP[other][state] >= cost for other in best)
        ]
        before = self.ways
        self.ways = [(cost, state, Way(before[place][2], edits)) for place, edits, cost, state in sorted(alive)]
        for _, _, way in before:
            if way is not None:
                way.release()
        self.unresolved.append((turn, [way for _, _, way in self.ways]))
        return self._final()

    def _final(self) -> Iterator[dict]:
        while self.unresolved:
            turn, ways = self.unresolved[0]
            left = [way for way in ways if way.users]
            if len(left) > 1:
                return
            self.unresolved.popleft()
            left[0].before = None
            yield from self._edited(turn, left[0].edits)

    def _edited(self, turn: dict | None, edits: str) -> Iterator[dict]:
        for edit in edits:
            if edit == INSERT:
                self.last = NEXT[self.last]
                yield {"turn": None, "fault": None, "illegal": False, "edit": edit, "role": ROLES[self.last], "text": ""}
                continue
            role = turn["role"]
            if edit == REROLE:
                role = ROLES[NEXT[self.last]]
            if edit != DELETE:
                self.last = role[0]
            yield {**turn, "edit": edit, "role": role}

    def end(self) -> Iterator[dict]:
        """Close the conversation: the cheapest way wins, with the turns it still lacks."""
        lacking = {"": "", "a": "", "u": INSERT, "s": INSERT * 2}
        totals = [(cost + COST[INSERT] * len(lacking[state]), place) for place, (cost, state, _) in enumerate(self.ways)]
        winner = min(totals)[1]
        for place, (_, _, way) in enumerate(self.ways):
            if place != winner and way is not None:
                way.release()
        yield from self._final()
        yield from self._edited(None, lacking[self.ways[winner][1]])


def with_faults(turns: DataFrame) -> DataFrame:
    """Conversations together and in order, each turn with its first ``fault``: blank, duplicate, truncated or null."""
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    fault = (
        F.when(~F.col("text").rlike(WORD), "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    return (
        turns.select("conv_id", "turn", *[F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")])
        .repartition("conv_id")
        .withColumn("copy", F.row_number().over(same))
        .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "copy")
        .select("conv_id", "turn", "role", "text", fault.alias("fault"))
    )


def _by_conversation(batches: Iterator[pa.RecordBatch], start, step, end) -> Iterator[list[dict]]:
    """Run one object per conversation over its rows, in order, across batches; what it returns goes out batch by batch."""
    current, state = None, None
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if state is None or row["conv_id"] != current:
                if state is not None:
                    out += end(current, state)
                current, state = row["conv_id"], start()
            out += step(current, state, row)
        yield out
    if state is not None:
        yield end(current, state)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """Every turn with the ``edit`` (K, R, D or I) that the cheapest repair of its conversation makes, in order.

    ``turns`` has conv_id, turn, role and text; other columns are left out. role
    and text are those after the edit, and of deleted turns those before it.
    Inserted turns have no turn number and an empty text. ``fault`` is the
    turn's first fault, and ``illegal`` tells that its role can't follow the
    role before. Null texts and roles count as empty. Turns with the same number
    are ordered by role and text. The rows of a conversation stay together, in
    order, within a partition.
    """
    ship_package(turns.sparkSession)
    kind = {field.name: field.dataType.simpleString() for field in turns.schema}
    schema = f"conv_id {kind['conv_id']}, turn {kind['turn']}, fault string, illegal boolean, edit string, role string, text string"
    ordered = with_faults(turns)
    names = ["conv_id", "turn", "fault", "illegal", "edit", "role", "text"]

    def start():
        return {"repair": Repair(), "before": None}

    def step(conversation, state, row):
        initial, before = row["role"][:1], state["before"]
        state["before"] = initial
        illegal = before is not None and before + initial not in ("su", "ua", "au")
        turn = {"turn": row["turn"], "fault": row["fault"], "illegal": illegal, "role": row["role"], "text": row["text"]}
        return [{"conv_id": conversation, **edited} for edited in state["repair"].add(turn)]

    def end(conversation, state):
        return [{"conv_id": conversation, **edited} for edited in state["repair"].end()]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = None

        def noted():
            nonlocal types
            for batch in batches:
                types = types or [batch.schema.field("conv_id").type, batch.schema.field("turn").type, pa.string(), pa.bool_(), *[pa.string()] * 3]
                yield batch

        for rows in _by_conversation(noted(), start, step, end):
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array([row[n] for row in rows], t) for n, t in zip(names, types)], names=names)

    return ordered.mapInArrow(apply, schema)


class _Summary:
    def __init__(self):
        self.turns: list[int] = []  # first, last, and how many different ones
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
        self.audit: list[str] = []
        self.text, self.kept = hashlib.sha256(), False

    def add(self, row: dict) -> None:
        if row["turn"] is not None:
            first, last, different = self.turns or (row["turn"], None, 0)
            self.turns = [first, row["turn"], different + (row["turn"] != last)]
        if row["fault"]:
            self.counts[row["fault"]] += 1
        self.counts["illegal"] += row["illegal"]
        self.counts["cost"] += COST[row["edit"]]
        self.audit.append(row["edit"])
        if row["edit"] != DELETE:
            self.counts["cost"] += TRUNCATED_COST if row["fault"] == "truncated" else 0
            self.text.update(("\n" if self.kept else "").encode() + f"{row['role']}:{row['text']}".encode())
            self.kept = True

    def row(self, conversation) -> dict:
        first, last, different = self.turns or (1, 0, 0)
        found = {"conv_id": conversation, "gaps": last - first + 1 - different, **self.counts}
        return found | {"audit": "".join(self.audit), "repaired_sha256": self.text.hexdigest()}


def summaries(repaired: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation: its faults, what the repair costs, its edits in order and a digest of the repaired text.

    ``repaired`` is what repaired_turns returned, in the same order.
    ``conversations`` holds every conv_id to report; one without turns gets
    zeros and the digest of an empty text. ``gaps`` counts the turn numbers
    missing between the first and the last. The text is hashed as it passes, so
    long conversations take no more memory than short ones, apart from ``audit``.
    """
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    kind = repaired.schema["conv_id"].dataType.simpleString()

    def step(conversation, summary, row):
        summary.add(row)
        return []

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = None

        def noted():
            nonlocal types
            for batch in batches:
                types = types or [batch.schema.field("conv_id").type, *[pa.int64()] * len(numbers), pa.string(), pa.string()]
                yield batch

        for rows in _by_conversation(noted(), _Summary, step, lambda conversation, summary: [summary.row(conversation)]):
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array([row[n] for row in rows], t) for n, t in zip(rows[0], types)], names=list(rows[0]))

    found = repaired.mapInArrow(apply, f"conv_id {kind}, {', '.join(f'{name} long' for name in numbers)}, audit string, repaired_sha256 string")
    every = conversations.select(F.col("conv_id").alias("every")).distinct()
    return every.join(found, F.col("every").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("every").alias("conv_id"),
        *[F.coalesce(name, F.lit(0)).alias(name) for name in numbers],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
