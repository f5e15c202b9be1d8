"""Repair of conversations whose turns are missing, doubled, cut off or mislabelled.

A sound conversation may open with a system turn and then alternates between user
and assistant, ending with the assistant.  The cheapest edits that lead there are
found by dynamic programming over each conversation in turn order.

No task holds a conversation, however long it is.  Rows are dealt to tasks by
conversation, once.  A first pass reads them from the last turn to the first; it
carries only what finishing costs from each of four states, and leaves in every row
the choices to make there, packed into 16 bits.  Spark sorts the rows the other way
round, spilling if it must, and a second pass follows the choices.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

# Where a repaired conversation may stand: at its start, after a system turn, after a
# user turn, after an assistant turn.  ``NEXT_ROLE[state]`` may be added there, which
# leads to ``NEXT_STATE[state]``; so many turns are missing if no more rows follow.
NEXT_ROLE = ("user", "user", "assistant", "user")
NEXT_STATE = (2, 2, 3, 2)
MISSING_AT_END = (0, 2, 1, 0)
COST_AT_END = tuple(INSERT * n for n in MISSING_AT_END)

# What can happen at a row: up to two turns are inserted before it, then it is
# deleted, kept or given another role.  Sorted, so that the first of equally cheap
# choices is the one whose letters come first.
CHOICES = ("D", "ID", "IID", "IIK", "IIR", "IK", "IR", "K", "R")

EDITS = (
    "conversation string, step long, edit string, role string, text string, "
    "fault string, illegal boolean, skipped long, cost long"
)
REPORTS = (
    "conversation string, gaps long, blank long, duplicate long, truncated long, "
    "illegal long, cost long, audit string, repaired_sha256 string"
)


def _outcome(choice: str, state: int, initial: str, fault: str | None) -> tuple[int, int] | None:
    """What ``choice`` costs at a row and the state after it; None if it isn't allowed."""
    cost = INSERT * choice.count("I")
    for _ in range(choice.count("I")):
        state = NEXT_STATE[state]
    if choice[-1] == "D":
        return cost + DELETE, state
    if fault in ("blank", "duplicate"):
        return None
    if fault == "truncated":
        cost += TRUNCATED
    if choice[-1] == "R":
        return cost + REROLE, NEXT_STATE[state]
    if initial == "s" and state == 0:
        return cost, 1
    return (cost, NEXT_STATE[state]) if initial == NEXT_ROLE[state][0] else None


@lru_cache(1 << 16)
def _step(initial: str, fault: str | None, ahead: tuple[int, ...]) -> tuple[int, tuple[int, ...]]:
    """The best choice at a row in each state, packed, and what finishing costs from
    before the row, given what it costs from after it (``ahead``).

    Costs are counted from the smallest of the four, so that few combinations occur.
    """
    packed, costs = 0, []
    for state in range(4):
        totals = []
        for number, choice in enumerate(CHOICES):
            outcome = _outcome(choice, state, initial, fault)
            if outcome:
                totals.append((outcome[0] + ahead[outcome[1]], number))
        cost, number = min(totals)
        costs.append(cost)
        packed |= number << 4 * state
    return packed, tuple(c - min(costs) for c in costs)


def _choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add the choices to rows that come by conversation, last turn first."""
    ahead = COST_AT_END
    for rows in batches:
        choices = []
        for last, role, fault in zip(rows["last"], rows["role"], rows["fault"], strict=True):
            packed, ahead = _step(role[:1], fault, COST_AT_END if last else ahead)
            choices.append(packed)
        yield rows.assign(choices=choices)


def _follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Turn rows that come by conversation, first turn first, into edits."""
    names = [field.split()[0] for field in EDITS.split(", ")]
    state = step = 0
    for rows in batches:
        edits: list[tuple] = []
        for row in rows.itertuples(index=False):
            if row.place == 1:
                state = step = 0
            choice = CHOICES[row.choices >> 4 * state & 15]
            cost, after = _outcome(choice, state, row.role[:1], row.fault)
            cost -= INSERT * choice.count("I")
            for number, edit in enumerate(choice + "I" * (MISSING_AT_END[after] if row.last else 0), 1):
                step += 1
                role = row.role if edit in "DK" else NEXT_ROLE[state]
                if number == len(choice):
                    about_row = (row.text, row.fault, row.illegal, row.skipped, cost)
                    state = after
                else:
                    about_row = ("", None, False, 0, INSERT)
                    state = NEXT_STATE[state]
                edits.append((row.conversation, step, edit, role, *about_row))
        yield pd.DataFrame(edits, columns=names)


def _report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sum up edits that come by conversation, in order."""
    names = [field.split()[0] for field in REPORTS.split(", ")]
    counts: dict[str, int] = {}
    conversation, audit, text = None, bytearray(), hashlib.sha256()
    turns = 0

    def finished() -> tuple:
        return (conversation, *[counts[c] for c in names[1:7]], audit.decode(), text.hexdigest())

    for edits in batches:
        reports = []
        for edit in edits.itertuples(index=False):
            if edit.step == 1:
                if audit:
                    reports.append(finished())
                counts = dict.fromkeys(names[1:7], 0)
                conversation, audit, text = edit.conversation, bytearray(), hashlib.sha256()
                turns = 0
            audit += edit.edit.encode()
            counts["gaps"] += edit.skipped
            counts["illegal"] += edit.illegal
            counts["cost"] += edit.cost
            if edit.fault:
                counts[edit.fault] += 1
            if edit.edit != "D":
                text.update(f"{chr(10) if turns else ''}{edit.role}:{edit.text}".encode("utf-8", "replace"))
                turns += 1
        yield pd.DataFrame(reports, columns=names)
    if audit:
        yield pd.DataFrame([finished()], columns=names)


def _checked_turns(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Turns dealt by conversation, numbered, with what is wrong with each."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    dealt = turns.select(
        F.col(id_col).cast("string").alias("conversation"),
        F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        text.alias("text"),
        F.right(F.rtrim(text, F.lit(SPACES)), F.lit(1)).alias("end"),
    ).repartition("conversation")
    ordered = Window.partitionBy("conversation").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    pair = F.concat(F.lag(F.left("role", F.lit(1))).over(ordered), F.left("role", F.lit(1)))
    numbered = dealt.select(
        "*",
        F.row_number().over(ordered).cast("long").alias("place"),
        F.lead(F.lit(True)).over(ordered).isNull().alias("last"),
        F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("illegal"),
        F.greatest(F.try_subtract("turn", F.lag("turn").over(ordered)) - 1, F.lit(0)).cast("long").alias("skipped"),
    )
    equal = Window.partitionBy("conversation", "role", "text").orderBy("place")
    return numbered.select(
        "conversation", "place", "last", "role", "text", "illegal", "skipped",
        F.when(F.col("end") == "", "blank")
        .when(F.row_number().over(equal) > 1, "duplicate")
        .when(~F.col("end").isin(".", "!", "?"), "truncated")
        .alias("fault"),
    )


def _edits(turns: DataFrame, *columns: str) -> DataFrame:
    """Edits of all conversations, each conversation in one piece and in order."""
    rows = _checked_turns(turns, *columns)
    passed = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    backwards = rows.sortWithinPartitions("conversation", F.desc("place"))
    chosen = backwards.mapInPandas(_choose, f"{passed}, choices int")
    return chosen.sortWithinPartitions("conversation", "place").mapInPandas(_follow, EDITS)


def repair_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """The cheapest edits that make every conversation sound, one row per edit.

    A row's ``edit`` is K (keep), R (give it the other role, cost 3), D (delete, cost
    4) or I (insert an empty turn, cost 3); keeping a text that is cut off costs 3
    more.  Blank turns, and those whose role and text came before, must go.  Of
    equally cheap repairs, the one whose letters come first in ASCII is taken.  The
    repaired conversation is its rows but for those deleted, by ``step``.

    Turns are ordered by ``turn_col``, NULL first, then by role and text.  NULL roles
    and texts count as empty.  Rows with a NULL id form one conversation.  Other
    columns are left out.
    """
    edits = _edits(turns, id_col, turn_col, role_col, text_col)
    return _with_id(edits, turns, id_col)


def conversation_reports(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per conversation: its faults, the edits of ``repair_conversations``
    as one string, what they cost, and the SHA-256 of the repaired ``role:text``
    lines.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours in an order that no
    sound conversation has.  Each turn counts for its first fault only.
    """
    edits = _edits(turns, id_col, turn_col, role_col, text_col)
    return _with_id(edits.mapInPandas(_report, REPORTS), turns, id_col)


def _with_id(df: DataFrame, turns: DataFrame, id_col: str) -> DataFrame:
    """Give ``conversation`` back the name and type it has in ``turns``."""
    found: Column = F.col("conversation").cast(turns.schema[id_col].dataType)
    return df.select(found.alias(id_col), *[c for c in df.columns if c != "conversation"])
