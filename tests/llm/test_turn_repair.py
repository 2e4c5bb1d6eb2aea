"""Conversation repair against trying every edit, on short conversations that the test makes up."""

import hashlib
import random
import re
from itertools import product

import pytest

from regulus.llm import turn_repair

SCHEMA = "conv_id long, turn long, role string, text string, edit string"
SOUND = re.compile(r"(s?(ua)+)?")


def faults_of(rows):
    seen, found = set(), []
    for role, text in rows:
        letters = re.sub(r"[\x20\x09-\x0D]", "", text)
        blank, again = not letters, (role, text) in seen
        seen.add((role, text))
        found.append("blank" if blank else "duplicate" if again else None if letters[-1] in ".!?" else "truncated")
    return found


def cheapest(rows):
    """(cost, edits, repaired turns) by trying all edits, with up to two insertions at each place."""
    best = None
    extra = [((), ""), (("user",), "I"), (("assistant",), "I"), (("user", "assistant"), "II"), (("assistant", "user"), "II")]
    each = []
    for (role, text), fault in zip(rows, faults_of(rows)):
        options = [(4, "D", None)]
        if fault not in ("blank", "duplicate"):
            more = 3 if fault == "truncated" else 0
            options += [(more, "K", (role, text)), *[(3 + more, "R", (new, text)) for new in ("user", "assistant")]]
        each.append(options)
    for edits in product(*each):
        for inserted in product(extra, repeat=len(rows) + 1):
            cost = sum(e[0] for e in edits) + 3 * sum(len(i[1]) for i in inserted)
            if best and cost > best[0]:
                continue
            turns, audit = [], ""
            for (roles, letters), edit in zip(inserted, [*edits, None]):
                turns += [(role, "") for role in roles]
                audit += letters
                if edit:
                    audit += edit[1]
                    turns += [edit[2]] if edit[2] else []
            if SOUND.fullmatch("".join(role[:1] or "-" for role, _ in turns)) and (best is None or (cost, audit) < best[:2]):
                best = cost, audit, turns
    return best


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(11)
    roles = ["user"] * 4 + ["assistant"] * 3 + ["system", "tool", ""]
    texts = ["Yes.", "No!", "Why?\n", "Well", "", " \t", "So. It", "One.", "Two.", "Three."]
    return {i: [(rng.choice(roles), rng.choice(texts)) for _ in range(rng.choice([1, 2, 3, 3, 4]))] for i in range(120)}


def test_repairs_match_trying_everything(spark, conversations):
    rows = [(i, 2 * at, role, text, "x") for i, turns in conversations.items() for at, (role, text) in enumerate(turns)]
    random.Random(2).shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    ids = spark.createDataFrame([(i,) for i in [*conversations, 777]], "conv_id long")
    found = {row.conv_id: row for row in turn_repair.summaries(turn_repair.repaired_turns(turns), ids).collect()}
    assert set(found) == {*conversations, 777}
    for i, given in conversations.items():
        cost, audit, repaired = cheapest(given)
        text = "\n".join(f"{role}:{text}" for role, text in repaired)
        faults = faults_of(given)
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(given, given[1:])]
        row = found[i]
        assert (row.cost, row.audit, row.repaired_sha256) == (cost, audit, hashlib.sha256(text.encode()).hexdigest()), given
        assert (row.blank, row.duplicate, row.truncated) == tuple(faults.count(f) for f in ("blank", "duplicate", "truncated"))
        assert row.illegal == sum(pair not in ("su", "ua", "au") for pair in pairs)
        assert row.gaps == len(given) - 1
    assert found[777][1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


def test_nulls_and_repeated_numbers(spark):
    rows = [(1, None, None, None, None), (1, None, "user", "Hm.", None), (1, 5, "assistant", "A.", None), (1, 5, "assistant", "A.", None)]
    turns = spark.createDataFrame(rows, SCHEMA)
    found = turn_repair.repaired_turns(turns).collect()
    assert [(row.turn, row.fault, row.edit, row.role) for row in found] == [
        (None, "blank", "D", ""),
        (None, None, "K", "user"),
        (5, None, "K", "assistant"),
        (5, "duplicate", "D", "assistant"),
    ]
    summary = turn_repair.summaries(turn_repair.repaired_turns(turns), turns).collect()
    assert [(row.gaps, row.cost, row.audit) for row in summary] == [(0, 8, "DKKD")]
    assert turn_repair.summaries(turn_repair.repaired_turns(turns.limit(0)), turns.limit(0)).count() == 0


def test_only_the_unresolved_end_is_held():
    repair, longest = turn_repair.Repair(), 0
    rng = random.Random(4)
    for at in range(20_000):
        role = ("user", "assistant")[at % 2] if rng.random() < 0.8 else rng.choice(["user", "assistant", "system"])
        list(repair.add({"turn": at, "fault": None, "illegal": False, "role": role, "text": "Yes."}))
        longest = max(longest, len(repair.unresolved))
    assert longest < 200
