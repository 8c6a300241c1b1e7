"""Repair of conversations whose rows are missing, empty, repeated, cut off or wrongly attributed.

A sound conversation is an optional system row followed by pairs of a user and an
assistant row, or nothing. Each row gets the first fault that holds for it: blank
(white space only), duplicate (an earlier row has the same role and text) or
truncated (its last character that is not white space does not end a sentence).
The cheapest edits that give a sound conversation are then found:

    K  keep a row                        0    not for blank or duplicate rows
    R  make it a user or assistant row   1    not for blank or duplicate rows
    D  delete it                         2
    I  insert an empty user or assistant row   5

and 5 more for every truncated row that stays. Among equally cheap edits the
string of their letters that is least in ASCII wins.

The search goes through a conversation row by row and keeps, for each way in which
a sound conversation can stand, the best edits so far. These share their
beginnings as linked nodes (``Trails``), so a comparison of two costs a number of
steps in the logarithm of their length.

Rows stand in order of turn, nulls first, then of role and text. Null roles and
texts are one space. Rows with a null conversation id form one conversation. All
rows of a conversation meet in one task, as its edits depend on one another, but
they pass through it in batches: the search keeps some bytes a row, and texts
beyond ``HELD_BYTES`` wait in a temporary file. An empty table gives an empty one.
"""

from __future__ import annotations

import hashlib
import tempfile
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
TRUNCATED_COST = 5
#: Where a sound conversation can stand, and where each role's initial leads.
START, OPENED, ASKED, ANSWERED = range(4)
NEXT = ({"s": OPENED, "u": ASKED}, {"u": ASKED}, {"a": ANSWERED}, {"u": ASKED})
#: The role that an edit other than keeping gives a row, by where it leads.
ROLES = {ASKED: "user", ANSWERED: "assistant"}
REPAIRED = ["conv", "place", "edit", "turn", "role", "text", "was", "fault"]
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
#: Texts of one conversation held in memory, in bytes.
HELD_BYTES = 32 << 20


class Trails:
    """Strings of edits that share their beginnings: a node is an edit and the node before it.

    A node also has a hash of its whole string and a jump to an ancestor. Jumps of
    nodes at one depth are equally long and grow like powers of two, which gives
    binary lifting with one number a node.
    """

    FACTOR, MODULUS = 1_000_003, (1 << 61) - 1

    def __init__(self):
        self.edit, self.before, self.jump = array("b", [0]), array("q", [0]), array("q", [0])
        self.depth, self.hash = array("q", [0]), array("q", [0])

    def add(self, node: int, edit: str) -> int:
        far = self.jump[node]
        near = self.depth[node] - self.depth[far] == self.depth[far] - self.depth[self.jump[far]]
        self.jump.append(self.jump[far] if near and node else node)
        self.edit.append(ord(edit))
        self.before.append(node)
        self.depth.append(self.depth[node] + 1)
        self.hash.append((self.hash[node] * self.FACTOR + ord(edit)) % self.MODULUS)
        return len(self.edit) - 1

    def same(self, a: int, b: int) -> bool:
        """Whether two strings of one length are equal; equal hashes are checked edit by edit."""
        if self.hash[a] != self.hash[b]:
            return False
        while a != b and self.edit[a] == self.edit[b]:
            a, b = self.before[a], self.before[b]
        return a == b

    def at(self, node: int, depth: int) -> int:
        """The beginning of ``depth`` edits."""
        while self.depth[node] > depth:
            node = self.jump[node] if self.depth[self.jump[node]] >= depth else self.before[node]
        return node

    def less(self, a: int, b: int) -> bool:
        """Whether string ``a`` comes before string ``b``: the first edit after their common beginning decides."""
        shared = min(self.depth[a], self.depth[b])
        x, y = self.at(a, shared), self.at(b, shared)
        if self.same(x, y):
            return self.depth[a] < self.depth[b]
        while not self.same(self.before[x], self.before[y]):
            if self.same(self.jump[x], self.jump[y]):
                x, y = self.before[x], self.before[y]
            else:
                x, y = self.jump[x], self.jump[y]
        return self.edit[x] < self.edit[y]

    def text(self, node: int) -> str:
        out = bytearray()
        while node:
            out.append(self.edit[node])
            node = self.before[node]
        return out[::-1].decode()


def cheapest_edits(initials: Iterable[str], faults: Iterable[int]) -> str:
    """The edits that repair a conversation, given its rows' role initials and faults."""
    trails = Trails()

    def offer(found: dict, state: int, cost: int, node: int, edit: str) -> None:
        best = found.get(state)
        if best is None or cost < best[0]:
            found[state] = cost, trails.add(node, edit)
        elif cost == best[0] and trails.less(new := trails.add(node, edit), best[1]):
            found[state] = cost, new

    def settle(found: dict) -> dict:
        """Add what insertions reach, cheapest first, and leave out what can't win any more."""
        done: dict[int, tuple[int, int]] = {}
        while left := found.keys() - done.keys():
            state = min(left, key=lambda s: found[s][0])
            cost, node = done[state] = found[state]
            for role in "ua":
                reached = NEXT[state].get(role)
                if reached is not None and reached not in done:
                    offer(found, reached, cost + COSTS["I"], node, "I")
        # An answered conversation takes any rest that one without rows takes, but for a system row, which it deletes.
        answered = done[ANSWERED][0]
        spare = {START: answered + COSTS["D"], OPENED: answered}
        return {s: x for s, x in done.items() if x[0] <= spare.get(s, x[0])}

    states = settle({START: (0, 0)})
    for initial, fault in zip(initials, faults, strict=True):
        found: dict[int, tuple[int, int]] = {}
        more = TRUNCATED_COST if fault == TRUNCATED else 0
        for state, (cost, node) in states.items():
            offer(found, state, cost + COSTS["D"], node, "D")
            if fault not in (BLANK, DUPLICATE):
                for role, reached in NEXT[state].items():
                    if role == initial:
                        offer(found, reached, cost + COSTS["K"] + more, node, "K")
                    elif role != "s":
                        offer(found, reached, cost + COSTS["R"] + more, node, "R")
        states = settle(found)
    best: dict[int, tuple[int, int]] = {}
    for state in (START, ANSWERED):
        if state in states:
            cost, node = states[state]
            if not best or cost < best[0][0] or cost == best[0][0] and trails.less(node, best[0][1]):
                best[0] = cost, node
    return trails.text(best[0][1])


class Plan:
    """What to do with the rows of conversations: for each edit its letter, row, given role and place."""

    def __init__(self):
        self.edits, self.rows, self.roles, self.places = [], [], [], []

    def add(self, initials: list[str], faults: list[int], first: int = 0) -> None:
        """Plan the edits of one conversation, whose rows start at row ``first``."""
        edits, state, row = cheapest_edits(initials, faults), START, 0
        for place, edit in enumerate(edits, 1):
            if edit == "K":
                state = NEXT[state][initials[row]]
            elif edit != "D":
                state = next(s for role, s in NEXT[state].items() if role != "s")
            # An inserted row belongs to the next row's conversation, or to the last one's.
            self.rows.append(first + min(row, len(initials) - 1))
            self.roles.append(ROLES[state] if edit in "RI" else None)
            self.places.append(place)
            row += edit != "I"
        self.edits += edits

    def apply(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The edited rows of ``batches``, which hold all planned rows in order."""
        rows, edits, at, before = np.array(self.rows, np.int64), np.array(self.edits, "U1"), 0, 0
        roles, places = pa.array(self.roles, pa.string()), pa.array(self.places, pa.int64())
        for batch in batches:
            stop = int(np.searchsorted(rows, before + batch.num_rows))
            out, size = batch.take(pa.array(rows[at:stop] - before)), stop - at
            inserted, given = pa.array(edits[at:stop] == "I"), roles.slice(at, size)
            gone = lambda name: pc.if_else(inserted, pa.scalar(None, out.column(name).type), out.column(name))
            yield pa.RecordBatch.from_arrays(
                [
                    out.column("conv"), places.slice(at, size), pa.array(edits[at:stop], pa.string()), gone("turn"),
                    pc.coalesce(given, out.column("role")), pc.if_else(inserted, "", out.column("text")),
                    gone("role"), gone("fault"),
                ],
                REPAIRED,
            )
            at, before = stop, before + batch.num_rows


class Held:
    """Batches of one conversation, in a temporary file once they exceed ``HELD_BYTES``."""

    def __init__(self):
        self.batches: list[pa.RecordBatch] = []
        self.bytes, self.file, self.writer = 0, None, None
        self.initials: list[str] = []
        self.faults: list[int] = []

    def add(self, batch: pa.RecordBatch) -> None:
        self.initials += batch.column("initial").to_pylist()
        self.faults += batch.column("fault").to_pylist()
        self.batches.append(batch)
        self.bytes += batch.nbytes
        if self.bytes > HELD_BYTES:
            if not self.file:
                self.file = tempfile.TemporaryFile()
                self.writer = pa.ipc.new_stream(self.file, batch.schema)
            for held in self.batches:
                self.writer.write_batch(held)
            self.batches, self.bytes = [], 0

    def __iter__(self) -> Iterator[pa.RecordBatch]:
        if self.file:
            self.writer.close()
            self.file.seek(0)
            yield from pa.ipc.open_stream(self.file)
            self.file.close()
        yield from self.batches

    def repaired(self) -> Iterator[pa.RecordBatch]:
        if self.initials:
            plan = Plan()
            plan.add(self.initials, self.faults)
            yield from plan.apply(self)


def repair_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repair conversations that arrive row by row; ``place`` is 1 where one begins."""
    held = Held()
    for batch in batches:
        starts = np.flatnonzero(batch.column("place").to_numpy() == 1).tolist()
        if not starts:
            held.add(batch)
            continue
        if starts[0]:
            held.add(batch.slice(0, starts[0]))
        yield from held.repaired()
        # The conversations that begin and end in this batch are edited in one go.
        whole, plan = batch.slice(starts[0], starts[-1] - starts[0]), Plan()
        initials, faults = whole.column("initial").to_pylist(), whole.column("fault").to_pylist()
        for a, b in zip(starts, starts[1:], strict=False):
            a, b = a - starts[0], b - starts[0]
            plan.add(initials[a:b], faults[a:b], a)
        yield from plan.apply([whole])
        held = Held()
        held.add(batch.slice(starts[-1]))
    yield from held.repaired()


def repair_conversations(
    rows: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """Every row and inserted row of every conversation with its edit.

    Columns: ``conv``, ``place`` (from 1, in order), ``edit``, ``turn``, ``role`` and
    ``text`` after the repair, ``was`` (the role before) and ``fault`` (0 to 3). A
    repaired conversation is its rows whose edit is not D. The rows of a
    conversation leave a task together and in order.
    """
    space = F.lit(" ")
    given = rows.select(
        F.col(conv).alias("conv"), F.col(turn).cast("bigint").alias("turn"),
        F.coalesce(F.col(role), space).alias("role"), F.coalesce(F.col(text), space).alias("text"),
    ).repartition("conv")  # serves both windows
    equal = Window.partitionBy("conv", "role", "text").orderBy("turn")
    whole = Window.partitionBy("conv").orderBy("turn", "role", "text", "nth")
    filled = F.rtrim("text", F.lit(" \t\n\x0b\f\r"))
    fault = (
        F.when(filled == "", BLANK).when(F.col("nth") > 1, DUPLICATE)
        .when(~F.right(filled, F.lit(1)).isin(*".!?"), TRUNCATED).otherwise(0)
    )
    marked = given.withColumn("nth", F.row_number().over(equal)).withColumn("place", F.row_number().over(whole)).select(
        "conv", "turn", "role", "text", "place", F.substring("role", 1, 1).alias("initial"), fault.alias("fault")
    )
    kind = given.schema["conv"].dataType.simpleString()
    return marked.mapInArrow(
        repair_rows, f"conv {kind}, place long, edit string, turn long, role string, text string, was string, fault int"
    )


def summarise_repairs(repaired: DataFrame) -> DataFrame:
    """One row for each conversation that ``repair_conversations`` returned, read in its order.

    ``gaps`` counts the missing turns, ``blank``, ``duplicate`` and ``truncated`` the
    rows with each fault, ``illegal`` the neighbours whose roles can't follow one
    another, ``cost`` the edits' costs; ``audit`` holds their letters and
    ``repaired_sha256`` the digest of the repaired ``role:text`` lines.
    """

    def run(batches):
        now = form = None
        for batch in batches:
            form = pa.schema([
                ("conv", batch.schema.field("conv").type), *[(c, pa.int64()) for c in COUNTS],
                ("audit", pa.string()), ("repaired_sha256", pa.string()),
            ])
            done = []
            for conv, place, *row in zip(*[batch.column(c).to_pylist() for c in REPAIRED], strict=True):
                if place == 1:
                    if now:
                        done.append(now.row())
                    now = Summary(conv)
                now.add(*row)
            yield pa.RecordBatch.from_pylist(done, form)
        if now:
            yield pa.RecordBatch.from_pylist([now.row()], form)

    kind = repaired.schema["conv"].dataType.simpleString()
    return repaired.mapInArrow(
        run, f"conv {kind}, {', '.join(f'{c} long' for c in COUNTS)}, audit string, repaired_sha256 string"
    )


class Summary:
    """The summary of one conversation, row by row."""

    LEGAL = {("s", "u"), ("u", "a"), ("a", "u")}

    def __init__(self, conv):
        self.conv, self.audit, self.digest, self.lines = conv, [], hashlib.sha256(), 0
        self.faults, self.illegal, self.cost, self.last = [0] * 4, 0, 0, None
        self.first_turn = self.last_turn = None
        self.turns = 0

    def add(self, edit, turn, role, text, was, fault) -> None:
        self.audit.append(edit)
        self.cost += COSTS[edit]
        if edit != "I":
            self.faults[fault] += 1
            self.cost += TRUNCATED_COST * (fault == TRUNCATED and edit != "D")
            self.illegal += self.last is not None and (self.last, was[:1]) not in self.LEGAL
            self.last = was[:1]
            if turn is not None and turn != self.last_turn:
                self.first_turn = turn if self.first_turn is None else self.first_turn
                self.last_turn = turn
                self.turns += 1
        if edit != "D":
            self.digest.update(f"{chr(10) if self.lines else ''}{role}:{text}".encode())
            self.lines += 1

    def row(self) -> dict:
        span = self.last_turn - self.first_turn + 1 if self.turns else 0
        counts = [span - self.turns, *self.faults[1:], self.illegal, self.cost]
        return {
            "conv": self.conv, **dict(zip(COUNTS, counts, strict=True)),
            "audit": "".join(self.audit), "repaired_sha256": self.digest.hexdigest(),
        }
