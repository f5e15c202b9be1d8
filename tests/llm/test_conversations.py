"""Repairs of small invented conversations, compared with a search over all edits."""

from __future__ import annotations

import hashlib
import random
from functools import cache

import pytest

from ledgerloom.llm.conversations import conversation_reports, repair_conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, conversation string"
SPACES = " \t\n\x0b\x0c\r"


def first_faults(rows):
    seen, out = set(), []
    for role, text in rows:
        if not text.strip(SPACES):
            out.append("blank")
        elif (role, text) in seen:
            out.append("duplicate")
        else:
            out.append("" if text.strip(SPACES)[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(rows):
    """(cost, letters, repaired rows) by trying every edit, one letter at a time."""
    faults = first_faults(rows)

    @cache
    def finish(i, before, inserted):
        """``before``: initials so far that matter: '', 's', 'u' or 'a'."""
        found = []
        role = "assistant" if before == "u" else "user"
        if i == len(rows) and before in ("", "a"):
            found.append((0, "", ()))
        if inserted < 4:
            found.append((3, "I", ((role, ""),), finish(i, role[0], inserted + 1)))
        if i < len(rows):
            found.append((4, "D", (), finish(i + 1, before, 0)))
            if faults[i] not in ("blank", "duplicate"):
                cut, (old, text) = 3 * (faults[i] == "truncated"), rows[i]
                found.append((3 + cut, "R", ((role, text),), finish(i + 1, role[0], 0)))
                if old[:1] == role[0] or (old[:1] == "s" and before == ""):
                    found.append((cut, "K", ((old, text),), finish(i + 1, old[0], 0)))
        joined = [f if len(f) == 3 else (f[0] + f[3][0], f[1] + f[3][1], f[2] + f[3][2]) for f in found if len(f) == 3 or f[3]]
        return min(joined, default=None)

    return finish(0, "", 0)


def invented(rng: random.Random):
    """Rows of (turn, role, text), in order; roles, texts and numbers made up."""
    rows = []
    for _ in range(rng.randint(1, 8)):
        role = rng.choice(["user", "assistant", "system", "user", "assistant", "tool", None])
        rows.append((rng.choice([None, *range(9)]), role, rng.choice(["Yes.", "No!", "so", "Why? ", " ", "", None, "ü…", "Ok."])))
    return rows


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(8)
    found = {i: invented(rng) for i in range(300)}
    found[None] = [(1, "user", "Hi."), (2, "assistant", "Hello.")]
    return found


@pytest.fixture(scope="module")
def turns(spark, conversations):
    rows = [(c, *row, "other") for c, turns in conversations.items() for row in turns]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(7)


def in_order(rows):
    clean = [(turn, role or "", text or "") for turn, role, text in rows]
    return sorted(clean, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2].encode()))


def test_reports_equal_an_exhaustive_search(turns, conversations):
    reports = {r["conv_id"]: r for r in conversation_reports(turns).collect()}
    assert reports.keys() == conversations.keys()
    for key, rows in conversations.items():
        rows = in_order(rows)
        cost, audit, repaired = cheapest([r[1:] for r in rows])
        faults = first_faults([r[1:] for r in rows])
        numbers = {r[0] for r in rows} - {None}
        initials = [r[1][:1] for r in rows]
        got = reports[key]
        assert (got["cost"], got["audit"]) == (cost, audit), rows
        text = "\n".join(f"{role}:{text}" for role, text in repaired)
        assert got["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert [got[f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert got["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert got["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_edits_hold_the_repaired_turns(turns, conversations):
    edits = repair_conversations(turns).collect()
    for key in (None, 3, 77):
        mine = sorted((e for e in edits if e["conv_id"] == key), key=lambda e: e["step"])
        _, audit, repaired = cheapest([r[1:] for r in in_order(conversations[key])])
        assert "".join(e["edit"] for e in mine) == audit
        assert tuple((e["role"], e["text"]) for e in mine if e["edit"] != "D") == repaired


def test_a_conversation_over_many_batches(spark):
    """One long conversation whose user and assistant turns are swapped halfway."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        half = "CASE WHEN (id % 2 = 0) = (id < 5000) THEN 'user' ELSE 'assistant' END"
        turns = spark.range(10_000).selectExpr("1 AS conv_id", "id AS turn", f"{half} AS role", "id || '.' AS text")
        report = conversation_reports(turns).first()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert (report["cost"], report["audit"]) == (6, "K" * 5000 + "I" + "K" * 5000 + "I")


def test_no_conversations(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert conversation_reports(nothing).collect() == [] == repair_conversations(nothing).collect()
