"""Repair of conversations, against a search through every way to edit a few turns."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from heapq import heappop, heappush

import pytest

from forecourt.llm.conversation_repair import BLOCK_BITS, cheapest, join, parse, repair, transcript_hashes

SCHEMA = "conv_id long, turn long, role string, text string"


def search(marks: str) -> tuple[int, str]:
    """The cheapest edits of turns given by role letters (capital: breaks off, -: must go), tried in order of cost."""
    heap = [(0, "", 0, "")]
    while heap:
        cost, audit, at, roles = heappop(heap)
        if at == len(marks) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        ways = [(3, "I", 0, role) for role in "ua"]
        if at < len(marks):
            late = 3 * marks[at].isupper()
            ways.append((4, "D", 1, ""))
            if marks[at] != "-":
                ways += [(late, "K", 1, marks[at].lower()), *((late + 3, "R", 1, role) for role in "ua")]
        for more, edit, step, role in ways:
            if re.fullmatch("(s?(ua)*u?)?", roles + role):
                heappush(heap, (cost + more, audit + edit, at + step, roles + role))
    raise AssertionError


def test_edits_are_the_cheapest_and_least():
    pick = random.Random(5)
    for marks in ["", "s", "u", "a", "o", "-", "ss", "uu", "aaaa"] + ["".join(pick.choices("suaUASo-", k=pick.randint(1, 6))) for _ in range(150)]:
        assert cheapest([parse(marks)]) == search(marks), marks


def test_blocks_join_to_the_same_edits():
    pick = random.Random(6)
    for _ in range(200):
        marks = "".join(pick.choices("suaUAo-", k=12))
        cut = sorted(pick.choices(range(13), k=3))
        parts = [parse(marks[a:b]) for a, b in zip([0, *cut], [*cut, 12], strict=True)]
        assert cheapest(parts) == cheapest([parse(marks)]) == cheapest([join(join(parts[0], parts[1]), join(parts[2], parts[3]))])


# Made-up chat turns.
CHATS = {
    1: [(0, "system", "Be brief."), (1, "user", "Hi."), (2, "assistant", "Hello!")],
    2: [(0, "user", "One."), (0, "user", "One."), (3, "assistant", "Two")],
    3: [(None, None, None), (4, "assistant", "\n"), (5, "user", "Why?")],
    4: [(0, "user", "A?"), (1 << BLOCK_BITS, "assistant", "B."), (3 << BLOCK_BITS, "user", "A?"), (3 << BLOCK_BITS, "tool", "C.")],
}


@pytest.fixture(scope="module")
def repaired(spark):
    rows = [(conv, *row) for conv, chat in CHATS.items() for row in chat]
    # Names that the operator uses inside must not clash with a table's own columns.
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS block", "'x' AS marks", "'y' AS at", "2 AS key")
    plans, blocks = repair(turns)
    texts: dict[int, list[str]] = {}
    for row in blocks.orderBy("conv_id", "block").collect():
        texts.setdefault(row.conv_id, []).extend(f"{x.role}:{x.text}" for x in row.turns)
    return {row.conv_id: row for row in plans.collect()}, texts, {row.conv_id: row["sha256"] for row in transcript_hashes(blocks).collect()}


def test_faults_and_edits(repaired):
    plans = {k: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for k, r in repaired[0].items()}
    assert plans[1] == (0, 0, 0, 0, 0, 0, "KKK")
    assert plans[2] == (2, 0, 1, 1, 1, 7, "KDK")
    assert plans[3] == (0, 2, 0, 0, 1, 11, "DDKI")
    assert plans[4] == ((3 << BLOCK_BITS) - 2, 0, 1, 0, 2, 8, "KKDD")


def test_texts_after_repair(repaired):
    _, texts, hashes = repaired
    assert texts[1] == ["system:Be brief.", "user:Hi.", "assistant:Hello!"]
    assert texts[2] == ["user:One.", "assistant:Two"]
    assert texts[3] == ["user:Why?", "assistant:"]
    assert texts[4] == ["user:A?", "assistant:B."]
    assert hashes == {k: sha256("\n".join(lines).encode()).hexdigest() for k, lines in texts.items()}


def test_no_turns(spark):
    plans, blocks = repair(spark.createDataFrame([], SCHEMA))
    assert plans.count() == blocks.count() == transcript_hashes(blocks).count() == 0
