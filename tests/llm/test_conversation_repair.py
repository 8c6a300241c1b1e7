"""Conversation repair against all edits of short conversations. All chat turns are made up for the tests."""

import hashlib
import itertools
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tickgrid.llm import conversation_repair as R

SCHEMA = "conv_id long, turn long, role string, text string, place int, conv string"
ALL_EDITS = ["K", "Ru", "Ra", "D"]


def brute_force(initials, faults):
    """The least (cost, edits) over every way to edit each row and insert up to three rows."""
    best = None
    gaps = [i for n in range(4) for i in itertools.combinations_with_replacement(range(len(initials) + 1), n)]
    for inserted in gaps:
        for roles in itertools.product("ua", repeat=len(inserted)):
            for edits in itertools.product(ALL_EDITS, repeat=len(initials)):
                out = audit = ""
                cost = 5 * len(inserted)
                for i in range(len(initials) + 1):
                    for at, role in zip(inserted, roles):
                        if at == i:
                            out, audit = out + role, audit + "I"
                    if i < len(initials):
                        edit = edits[i]
                        audit += edit[0]
                        cost += {"K": 0, "R": 1, "D": 2}[edit[0]]
                        if edit != "D":
                            cost += {R.BLANK: 1000, R.DUPLICATE: 1000, R.TRUNCATED: 5}.get(faults[i], 0)
                            out += edit[1:] or initials[i]
                if re.fullmatch("(s?(ua)+)?", out) and (best is None or (cost, audit) < best):
                    best = cost, audit
    return best


def test_edits_are_the_cheapest_and_least_of_all():
    draw = random.Random(3)
    for _ in range(30):
        n = draw.randint(0, 4)
        initials, faults = draw.choices("suat ", k=n), draw.choices([0, 0, 0, 1, 2, 3], k=n)
        cost, audit = brute_force(initials, faults)
        assert R.cheapest_edits(initials, faults) == audit, (initials, faults, cost)


def test_strings_compare_by_their_first_difference():
    draw, trails, made = random.Random(4), R.Trails(), {"": 0}
    for _ in range(400):
        start = draw.choice(list(made))
        edit = draw.choice("DIKR")
        if start + edit not in made:
            made[start + edit] = trails.add(made[start], edit)
    assert all(trails.text(node) == text for text, node in made.items())
    for a, b in itertools.combinations(draw.sample(list(made), 60), 2):
        assert trails.less(made[a], made[b]) == (a < b)


def test_equal_hashes_of_different_edits_are_told_apart(monkeypatch):
    monkeypatch.setattr(R.Trails, "MODULUS", 1)
    test_strings_compare_by_their_first_difference()
    test_edits_are_the_cheapest_and_least_of_all()


def test_a_long_conversation_passes_in_batches_and_through_a_file(monkeypatch):
    monkeypatch.setattr(R, "HELD_BYTES", 2000)
    n = 3000
    rows = pa.RecordBatch.from_pylist([
        {"conv": 1, "turn": i, "role": "user", "text": f"Turn {i}.", "place": i + 1, "initial": "u", "fault": 0}
        for i in range(n)
    ] + [{"conv": 2, "turn": 0, "role": "tool", "text": "x", "place": 1, "initial": "t", "fault": 3}])
    whole = pa.Table.from_batches(R.repair_rows([rows])).to_pylist()
    cut = pa.Table.from_batches(R.repair_rows(rows.slice(a, 70) for a in range(0, n + 1, 70))).to_pylist()
    assert whole == cut
    kept = [r for r in whole if r["conv"] == 1 and r["edit"] != "D"]
    assert [r["role"] for r in kept] == ["user", "assistant"] * (n // 2)
    assert [r["text"] for r in kept] == [f"Turn {i}." for i in range(n)]


@pytest.fixture
def chats(spark):
    rows = [
        (1, 0, "system", "Be kind.", 1, "x"), (1, 1, "user", "Hello?", 1, "x"), (1, 1, "user", "Hello?", 1, "x"),
        (1, 2, "user", "Well met.", 1, "x"), (1, 5, "user", "And then", 1, "x"),
        (2, None, None, None, 1, "x"), (2, 3, "assistant", "Yes. \r\n", 1, "x"),
        (None, 1, "user", "Who?", 1, "x"), (None, 2, "assistant", "Me.", 1, "x"),
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_reports_of_small_conversations(chats):
    found = {r.conv: r for r in R.summarise_repairs(R.repair_conversations(chats)).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    one, two, none = found[1], found[2], found[None]
    assert one.audit == "KKDRD" and one.cost == 5
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (2, 0, 1, 1, 3)
    assert one.repaired_sha256 == digest("system:Be kind.\nuser:Hello?\nassistant:Well met.")
    assert two.audit == "DD" and (two.gaps, two.blank, two.illegal, two.cost) == (0, 1, 1, 4)
    assert two.repaired_sha256 == digest("")
    assert none.audit == "KK" and none.cost == 0


def test_an_empty_table_gives_an_empty_one(chats):
    empty = chats.where(F.lit(False))
    assert R.summarise_repairs(R.repair_conversations(empty)).count() == 0
