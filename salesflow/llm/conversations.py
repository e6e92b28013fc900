"""Repairing the structure of conversations with the cheapest edits.

A repaired conversation has an optional system turn first and then user and
assistant turns by turns, or no turn at all.  Each turn is kept (K), given the
role that its place asks for (R) or deleted (D); empty turns may be inserted
(I).  Blank and repeated turns must go.  Of the cheapest repairs, that whose
letters come first in alphabetical order is taken.

Conversations are dealt out by id and sorted by turn, and each task reads its
turns as a stream.  What is carried from turn to turn is small: for each place
in the pattern that the output could have reached, the cost and the rank of
the best edits so far.  As only differences matter, few such states occur, and
the way into one is noted as its number, two bytes for a turn.  These notes and
the turns themselves wait in memory, or on disk in a giant conversation, until
its end decides which edits hold.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from array import array
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.llm.tables import with_fields

WHITE = " \t\n\v\f\r"

# What is wrong with a turn.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)

# Costs of the edits, and of leaving a truncated turn in.
RENAME, DELETE, INSERT, LEFT_TRUNCATED = 1, 2, 5, 5

# Places in the pattern: nothing yet, after the system, user and assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
# The turn that may follow each place: by its own initial, or made to fit.
FOLLOWS = [{"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER}]
FITTING = [USER, USER, ASSISTANT, USER]
ROLES = {USER: "user", ASSISTANT: "assistant"}
# From any place, any other can be made up for at this cost or less.
RECOVERY = 2 * INSERT + DELETE

# Turns and notes of one conversation held in memory, in characters and turns.
HELD_TEXT = 8 << 20
HELD_TURNS = 1 << 20

# For each place: cost above the cheapest and rank of the edits, or None.
Lead = tuple[tuple[int, int] | None, ...]


@dataclass
class Step:
    """How a turn changes the lead: per place, where its best edits came from and their last letters."""

    lead: Lead
    cost: int
    sources: tuple[tuple[int, str] | None, ...]


def _best(options: Iterable[tuple[int, int, str, int, int]]) -> Step:
    """The best way (cost, rank before, letters, source, place) into each place.

    Edits for different places differ in a letter already, so their order never
    changes again: rank and new letters decide between equal costs."""
    best: dict[int, tuple[int, int, str, int]] = {}
    for cost, rank, letters, source, place in options:
        if place not in best or (cost, rank, letters, source) < best[place]:
            best[place] = (cost, rank, letters, source)
    least = min(x[0] for x in best.values())
    best = {p: x for p, x in best.items() if x[0] <= least + RECOVERY}
    order = sorted(best, key=lambda p: best[p][1:3])
    lead = tuple((best[p][0] - least, order.index(p)) if p in best else None for p in range(4))
    return Step(lead, least, tuple((best[p][3], best[p][2]) if p in best else None for p in range(4)))


def take_turn(lead: Lead, initial: str, fault: int) -> Step:
    """The lead after a turn with this role initial and fault."""
    options = []
    for source, known in enumerate(lead):
        if known is None:
            continue
        cost, rank = known
        options.append((cost + DELETE, rank, "D", source, source))
        if fault in (BLANK, DUPLICATE):
            continue
        left_in = LEFT_TRUNCATED if fault == TRUNCATED else 0
        for inserted, place in ((0, source), (1, FITTING[source])):
            paid, letters = cost + left_in + INSERT * inserted, "I" * inserted
            if initial in FOLLOWS[place]:
                options.append((paid, rank, letters + "K", source, FOLLOWS[place][initial]))
            options.append((paid + RENAME, rank, letters + "R", source, FITTING[place]))
    return _best(options)


def finish(lead: Lead) -> tuple[int, int, str]:
    """Cost, place and last letters of the best edits that end in a whole conversation."""
    missing = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
    ends = [(x[0] + INSERT * len(missing[p]), x[1], missing[p], p) for p, x in enumerate(lead) if x is not None]
    cost, _, letters, place = min(ends)
    return cost, place, letters


class Machine:
    """All steps met so far by number; few exist, so turns mostly look theirs up."""

    def __init__(self) -> None:
        self.numbers: dict[tuple[Lead, str, int], int] = {}
        self.steps: list[Step] = []

    def number(self, lead: Lead, initial: str, fault: int) -> int:
        key = (lead, initial if initial in ("s", "u", "a") else "", fault)
        if key not in self.numbers:
            self.numbers[key] = len(self.steps)
            self.steps.append(take_turn(*key))
        return self.numbers[key]


class Spool:
    """Blocks of values in order of arrival, on disk once they outgrow memory."""

    def __init__(self) -> None:
        self.file = None
        self.marks: list[int] = []

    def put(self, block) -> None:
        if self.file is None:
            self.file = tempfile.TemporaryFile()
        self.marks.append(self.file.tell())
        pickle.dump(block, self.file, pickle.HIGHEST_PROTOCOL)

    def blocks(self, backwards: bool = False) -> Iterator:
        for mark in reversed(self.marks) if backwards else self.marks:
            self.file.seek(mark)
            yield pickle.load(self.file)


@dataclass
class Conversation:
    """The turns of one conversation read so far, and what the report counts."""

    conv_id: object
    lead: Lead = ((0, 0), None, None, None)
    cost: int = 0
    faults: list[int] = field(default_factory=lambda: [0, 0, 0, 0])
    illegal: int = 0
    initial: str | None = None
    first: int | None = None
    last: int | None = None
    numbered: int = 0
    turns: list[tuple[str, str]] = field(default_factory=list)
    text_size: int = 0
    notes: array = field(default_factory=lambda: array("H"))
    old_turns: Spool = field(default_factory=Spool)
    old_notes: Spool = field(default_factory=Spool)

    def add(self, machine: Machine, turn: int | None, role: str, text: str, fault: int) -> None:
        initial = role[:1]
        if self.initial is not None and self.initial + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.initial = initial
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.numbered += 1
        self.faults[fault] += 1
        number = machine.number(self.lead, initial, fault)
        step = machine.steps[number]
        self.lead = step.lead
        self.cost += step.cost
        self.notes.append(number)
        self.turns.append((role, text))
        self.text_size += len(text) + len(role)
        if self.text_size > HELD_TEXT:
            self.old_turns.put(self.turns)
            self.turns, self.text_size = [], 0
        if len(self.notes) >= HELD_TURNS:
            self.old_notes.put(self.notes)
            self.notes = array("H")

    def edits(self, machine: Machine) -> tuple[int, str]:
        """Cost and letters of the best repair, found from its end back to its start."""
        cost, place, letters = finish(self.lead)
        found = bytearray(letters[::-1], "ascii")
        for notes in (self.notes, *self.old_notes.blocks(backwards=True)):
            for number in reversed(notes):
                place, letters = machine.steps[number].sources[place]
                found += letters[::-1].encode("ascii")
        found.reverse()
        return self.cost + cost, found.decode("ascii")

    def repaired(self, edits: str) -> Iterator[tuple[str, str, str]]:
        """Edit, role and text of every turn, the deleted ones as they were."""
        place = START
        turns = (turn for block in (*self.old_turns.blocks(), self.turns) for turn in block)
        for edit in edits:
            role, text = ("", "") if edit == "I" else next(turns)
            if edit in "IR":
                place = FITTING[place]
                role = ROLES[place]
            elif edit == "K":
                place = FOLLOWS[place][role[:1]]
            yield edit, role, text


def faults(role: Column, text: Column, seen: Column) -> Column:
    """The first fault of a turn; ``seen`` tells that its role and text came before."""
    end = F.substring(F.rtrim(text, F.lit(WHITE)), -1, 1)
    return (
        F.when(end == "", BLANK).when(seen, DUPLICATE).when(end.isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)
    )


def _sorted_turns(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text and fault, each conversation in one partition and in order.

    One exchange serves both sorts: repeats are found within the partition."""
    rows = turns.select(
        "conv_id", F.col("turn").cast("long"), F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    ).repartition("conv_id")
    place = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first()))
    marked = rows.withColumn("copy", place).withColumn("fault", faults(F.col("role"), F.col("text"), F.col("copy") > 1))
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text", "copy"]
    return marked.sortWithinPartitions(*order).select("conv_id", "turn", "role", "text", "fault")


def _conversations(batches: Iterable[pd.DataFrame], machine: Machine) -> Iterator[Conversation]:
    """Whole conversations, one at a time, from sorted turns in batches of any size."""
    current: Conversation | None = None
    for batch in batches:
        turns = batch["turn"].astype(object).where(batch["turn"].notna(), None)
        for conv_id, turn, role, text, fault in zip(batch["conv_id"], turns, batch["role"], batch["text"], batch["fault"], strict=True):
            if current is None or current.conv_id != conv_id:
                if current is not None:
                    yield current
                current = Conversation(conv_id)
            current.add(machine, turn, role, text, fault)
    if current is not None:
        yield current


def _frames(rows: Iterator[tuple], columns: list[str], size: int = 1000) -> Iterator[pd.DataFrame]:
    """Rows as frames of a bounded number of rows."""
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pd.DataFrame(held, columns=columns)
            held = []
    if held:
        yield pd.DataFrame(held, columns=columns)


def _stream(turns: DataFrame, columns: dict[str, str], results: Callable[[Conversation, Machine], Iterator[tuple]]) -> DataFrame:
    """Run ``results`` on every conversation; columns names and types what it gives."""

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        machine = Machine()
        rows = (row for conversation in _conversations(batches, machine) for row in results(conversation, machine))
        yield from _frames(rows, ["conv_id", *columns])

    ordered = _sorted_turns(turns)
    return ordered.mapInPandas(run, with_fields(ordered.select("conv_id").schema, columns))


def repair(turns: DataFrame) -> DataFrame:
    """The edits of every conversation in order: conv_id, place (from 0), edit, role and text.

    Rows with edit D are the turns to leave out; the others, in order, are the
    repaired conversation.  turns needs conv_id (never null), turn, role and
    text; other columns are ignored.  Turns without a number come first, those
    with the same number in order of role and text.  A null role is an empty
    one, a null text is blank.  An empty table gives an empty result."""

    def results(conversation: Conversation, machine: Machine) -> Iterator[tuple]:
        _, edits = conversation.edits(machine)
        for place, row in enumerate(conversation.repaired(edits)):
            yield conversation.conv_id, place, *row

    return _stream(turns, {"place": "long", "edit": "string", "role": "string", "text": "string"}, results)


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost and letters of its repair, and a digest.

    gaps counts missing turn numbers; blank, duplicate and truncated count turns
    by their first fault; illegal counts neighbours whose roles may not follow
    each other.  repaired_sha256 is that of the repaired turns as
    ``role:text``, joined by newlines.  Input is handled as by ``repair``."""

    def results(conversation: Conversation, machine: Machine) -> Iterator[tuple]:
        cost, edits = conversation.edits(machine)
        digest = hashlib.sha256()
        mark = ""
        for edit, role, text in conversation.repaired(edits):
            if edit != "D":
                digest.update(f"{mark}{role}:{text}".encode())
                mark = "\n"
        c = conversation
        gaps = 0 if c.first is None else c.last - c.first + 1 - c.numbered
        yield c.conv_id, gaps, c.faults[BLANK], c.faults[DUPLICATE], c.faults[TRUNCATED], c.illegal, cost, edits, digest.hexdigest()

    counts = dict.fromkeys(["gaps", "blank", "duplicate", "truncated", "illegal", "cost"], "long")
    return _stream(turns, {**counts, "audit": "string", "repaired_sha256": "string"}, results)
