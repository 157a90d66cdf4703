"""Repair of conversations whose turns are broken, by an error-correcting LR parse.

A sound conversation is empty, or has exchanges of a user's and an assistant's turn,
with at most one system turn before them.  Turns count by the first letter of their
role.  The cheapest edits lead there: keep a turn (K), give it the role that the grammar
asks for (R), delete it (D) or insert an empty one (I).  Turns without text and repeated
ones must go; a turn that stays although its text breaks off costs extra.

The parser follows all ways to edit at once on a graph-structured stack.  An exchange is
reduced as soon as its assistant's turn is shifted, so the symbol on top of a stack tells
all that may follow, and stacks with the same top merge: the one with the smallest
(cost, audit) stays, the audit being the letters of the edits in order.

Turns are read in the order of ``turn`` (nulls first, then by role and text) and cut into
blocks by turn number.  A block's turns are parsed once from every stack top, on any
executor; joining these tables in pairs gives the same edits as one parse, so a very long
conversation spreads over the cluster.  Only one letter a turn is gathered for each
conversation, never its texts.

A null role or text counts as one space.  Rows without ``conv_id`` form one conversation.
Rows that share a turn number lie in the same block.  Texts are compared by 96 bits of
their hash across turn numbers.  Further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from hashlib import sha256
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.storage import keep

RENAME, DELETE, INSERT, BROKEN_OFF = 3, 4, 3, 3  # costs; a kept turn costs nothing
# What is on top of the stack after a turn of some role: s, u: that turn, x: exchanges, '': nothing.
SHIFT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("x", "u"): "u", ("u", "a"): "x"}
ANSWER = {top: role for (top, role) in SHIFT if role != "s"}  # the role to give or to insert
SOUND_END = ("", "x")
SOUND_PAIRS = ("su", "ua", "au")
BLOCK_BITS = 12  # a block spans 4,096 turn numbers
ROLES = {"u": "user", "a": "assistant"}
BLANKS = " \t\n\x0b\f\r"

Heads = dict[str, tuple[int, str]]  # by stack top: cost and audit
Table = dict[str, Heads]  # by the stack top before a block


def offer(heads: Heads, top: str | None, cost: int, audit: str) -> bool:
    """Put a stack in, unless one with the same top is as cheap.  Audits decide between equal costs."""
    if top is None or (top in heads and heads[top] <= (cost, audit)):
        return False
    heads[top] = (cost, audit)
    return True


def with_inserts(heads: Heads) -> Heads:
    """The stacks, and those that inserted turns lead to."""
    heads, fresh = dict(heads), list(heads)
    while fresh:
        top = fresh.pop()
        cost, audit = heads[top]
        after = SHIFT[top, ANSWER[top]]
        if offer(heads, after, cost + INSERT, audit + "I"):
            fresh.append(after)
    return heads


def step(heads: Heads, turn: str) -> Heads:
    """All stacks after one more turn: its role's letter (a capital: breaks off), or ``-`` if it must go."""
    after: Heads = {}
    role, extra = turn.lower(), BROKEN_OFF * turn.isupper()
    for top, (cost, audit) in with_inserts(heads).items():
        offer(after, top, cost + DELETE, audit + "D")
        if turn != "-":
            offer(after, SHIFT.get((top, role)), cost + extra, audit + "K")
            offer(after, SHIFT[top, ANSWER[top]], cost + RENAME + extra, audit + "R")
    return after


@lru_cache(maxsize=50_000)
def parse(turns: str) -> Table:
    """The cheapest edits of a block of turns from each stack top to each other one.

    Inserted turns belong to the turn after them, so of two audits of one block none is
    the beginning of the other, and the smaller one stays smaller whatever follows.
    """
    return {top: reduce(step, turns, {top: (0, "")}) for top in ANSWER}


def join(first: Table, second: Table) -> Table:
    """The table of two blocks that lie one after the other."""
    out: Table = {}
    for start, heads in first.items():
        out[start] = {}
        for middle, (cost, audit) in heads.items():
            for end, (more, rest) in second[middle].items():
                offer(out[start], end, cost + more, audit + rest)
    return out


def cheapest(blocks: list[Table]) -> tuple[int, str]:
    """Cost and audit of a whole conversation."""
    while len(blocks) > 1:
        pairs = [join(a, b) for a, b in zip(blocks[::2], blocks[1::2], strict=False)]
        blocks = pairs + blocks[len(pairs) * 2 :]
    heads = with_inserts(blocks[0][""] if blocks else {"": (0, "")})
    return min(heads[top] for top in SOUND_END if top in heads)


def steps(audit: str, letters: str) -> Iterator[tuple[str, int, str | None]]:
    """For each edit its letter, the turn that it is about (an inserted one: that it precedes) and the role it gives."""
    top, turn = "", 0
    for edit in audit:
        role = None
        if edit != "D":
            letter = letters[turn] if edit == "K" else ANSWER[top]
            role = None if edit == "K" else ROLES[letter]
            top = SHIFT[top, letter]
        yield edit, turn, role
        turn += edit != "I"


def edits_by_block(sizes: list[int], audit: str, letters: str) -> list[list[dict]]:
    """The steps of an audit, dealt out to blocks of so many turns, where turns count from 0 anew."""
    out: list[list[dict]] = [[] for _ in sizes]
    first, k = list(accumulate(sizes, initial=0)), 0
    for edit, turn, role in steps(audit, letters):
        while k + 1 < len(sizes) and turn >= first[k + 1]:
            k += 1
        out[k].append({"edit": edit, "turn": None if edit == "I" else turn - first[k], "role": role})
    return out


def turn_blocks(turns: DataFrame) -> DataFrame:
    """Blocks of turns in order: ``conv_id``, ``block``, ``turns`` and their ``letters`` (roles) and ``marks`` (for the parser)."""
    at = F.coalesce("turn", F.lit(-(1 << 63)).cast("long"))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    rows = rows.withColumns({"at": at, "key": F.struct(F.xxhash64("role", "text"), F.hash("text", "role"))})
    repeated = rows.groupBy(F.col("conv_id").alias("same_conv"), F.col("key").alias("same_key")).agg(F.min("at").alias("first_at"), F.count(F.lit(1)).alias("times"))
    repeated = repeated.filter("times > 1").drop("times")
    rows = rows.join(repeated, F.col("conv_id").eqNullSafe(F.col("same_conv")) & (F.col("key") == F.col("same_key")), "left")
    letter = F.when(F.col("role").rlike("^[sua]"), F.substring("role", 1, 1)).otherwise("o")
    blank = ~F.col("text").rlike(f"[^{BLANKS}]")
    ends = F.col("text").rlike(f"[.!?][{BLANKS}]*\\z")
    mark = F.when(blank, "-").when(F.col("at") > F.col("first_at"), "=").when(ends, letter).otherwise(F.upper(letter))
    row = F.struct("at", "role", "text", "turn", letter.alias("letter"), mark.alias("mark"))
    blocks = rows.groupBy("conv_id", F.shiftright("at", BLOCK_BITS).alias("block")).agg(F.array_sort(F.collect_list(row)).alias("turns"))
    # Copies within one turn number lie side by side.
    before = lambda k: F.get("turns", k - 1)
    again = lambda x, k: (k > 0) & (before(k)["at"] == x["at"]) & (before(k)["role"] == x["role"]) & (before(k)["text"] == x["text"])
    marks = F.transform("turns", lambda x, k: F.when((x["mark"] != "-") & F.coalesce(again(x, k), F.lit(False)), "=").otherwise(x["mark"]))
    return blocks.select("conv_id", "block", "turns", F.array_join(F.transform("turns", lambda x: x["letter"]), "").alias("letters"), F.array_join(marks, "").alias("marks"))


def parse_blocks(blocks: DataFrame) -> DataFrame:
    """The blocks with the ``table`` of their cheapest edits: from each stack top to each other one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("start", "top", "cost", "audit")
        kind = pa.list_(pa.struct(list(zip(names, (pa.string(), pa.string(), pa.int64(), pa.string()), strict=True))))
        for batch in batches:
            tables = [parse(marks.replace("=", "-")) for marks in batch.column("marks").to_pylist()]
            cells = [[dict(zip(names, (start, top, *found), strict=True)) for start, heads in table.items() for top, found in heads.items()] for table in tables]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, kind)], [*batch.schema.names, "table"])

    columns = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in blocks.schema)
    return blocks.mapInArrow(run, f"{columns}, table array<struct<start:string, top:string, cost:long, audit:string>>")


def plan_repairs(blocks: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, the cheapest edits and their cost.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles may not follow
    one another.  A turn counts once, as ``blank``, else ``duplicate``, else ``truncated``.
    ``edits`` says for each block and edit which turn it is about and which role it gives.
    """
    numbers = F.array_distinct(F.transform("turns", lambda x: x["turn"]))
    known = F.size(F.filter(numbers, lambda x: x.isNotNull())).cast("long")
    cells = blocks.select("conv_id", "block", "letters", "marks", F.array_min(numbers).alias("least"), F.array_max(numbers).alias("most"), known.alias("known"))
    gaps = F.coalesce(F.max("most") - F.min("least") + 1 - F.sum("known"), F.lit(0)).alias("gaps")
    parts = F.array_sort(F.collect_list(F.struct("block", "letters", "marks", "table"))).alias("parts")
    rows = parse_blocks(cells).groupBy("conv_id").agg(gaps, parts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = ("blank", "duplicate", "truncated", "illegal", "cost")
        step = pa.struct([("edit", pa.string()), ("turn", pa.int32()), ("role", pa.string())])
        kind = pa.list_(pa.struct([("block", pa.int64()), ("steps", pa.list_(step))]))
        for batch in batches:
            out: dict[str, list] = {name: [] for name in (*counts, "audit", "edits")}
            for parts in batch.column("parts").to_pylist():
                letters, marks = ("".join(part[name] for part in parts) for name in ("letters", "marks"))
                cost, audit = cheapest([read_table(part["table"]) for part in parts])
                illegal = sum(a + b not in SOUND_PAIRS for a, b in pairwise(letters))
                edits = edits_by_block([len(part["marks"]) for part in parts], audit, letters)
                edits = [{"block": part["block"], "steps": x} for part, x in zip(parts, edits, strict=True)]
                found = (marks.count("-"), marks.count("="), sum(map(str.isupper, marks)), illegal, cost, audit, edits)
                for column, value in zip(out.values(), found, strict=True):
                    column.append(value)
            columns = [pa.array(out[name], pa.int64()) for name in counts] + [pa.array(out["audit"], pa.string()), pa.array(out["edits"], kind)]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("gaps"), *columns], ["conv_id", "gaps", *out])

    longs = ", ".join(f"{name} long" for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    edits = "edits array<struct<block:long, steps:array<struct<edit:string, turn:int, role:string>>>>"
    return rows.mapInArrow(run, f"conv_id {blocks.schema['conv_id'].dataType.simpleString()}, {longs}, audit string, {edits}")


def read_table(rows: list[dict]) -> Table:
    table: Table = {}
    for row in rows:
        table.setdefault(row["start"], {})[row["top"]] = (row["cost"], row["audit"])
    return table


def repaired_blocks(blocks: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id``, ``block`` and its ``turns`` after repair, each with ``edit``, ``turn``, ``role`` and ``text``.

    Deleted turns are left out.  Inserted ones have no turn number and an empty text.
    """
    edits = plans.select(F.col("conv_id").alias("same_conv"), F.explode("edits").alias("part"))
    both = blocks.join(edits, F.col("conv_id").eqNullSafe(F.col("same_conv")) & (F.col("block") == F.col("part.block")))
    kept = F.filter("part.steps", lambda x: x["edit"] != "D")

    def turn(x: Column) -> Column:
        old = F.get("turns", x["turn"])
        role, text = F.coalesce(x["role"], old["role"]), F.coalesce(old["text"], F.lit(""))
        return F.struct(x["edit"].alias("edit"), old["turn"].alias("turn"), role.alias("role"), text.alias("text"))

    return both.select("conv_id", "block", F.transform(kept, turn).alias("turns"))


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation and how it is mended (:func:`plan_repairs`), and
    the mended turns (:func:`repaired_blocks`)."""
    blocks = keep(turn_blocks(turns), "turn-blocks")
    plans = keep(plan_repairs(blocks), "repair-plans")
    return plans, repaired_blocks(blocks, plans)


def transcript_hashes(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and the ``sha256`` of its lines ``role:text``.

    The blocks of a conversation pass through the hash one after another, so its text is
    never held as a whole.
    """
    line = F.transform("turns", lambda x: F.concat(x["role"], F.lit(":"), x["text"]))
    rows = repaired.filter(F.size("turns") > 0).select("conv_id", "block", F.array_join(line, "\n").alias("lines"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        for batch in batches:
            done = []
            for conv_id, lines in zip(batch.column("conv_id").to_pylist(), batch.column("lines").to_pylist(), strict=True):
                if digest is not None and conv_id == now:
                    digest.update(b"\n")
                else:
                    done += [] if digest is None else [(now, digest.hexdigest())]
                    now, digest = conv_id, sha256()
                digest.update(lines.encode())
            yield pa.RecordBatch.from_pylist([{"conv_id": a, "sha256": b} for a, b in done], kinds(batch))
        if digest is not None:
            yield pa.RecordBatch.from_pylist([{"conv_id": now, "sha256": digest.hexdigest()}], kinds(batch))

    def kinds(batch: pa.RecordBatch) -> pa.Schema:
        return pa.schema([batch.schema.field("conv_id"), pa.field("sha256", pa.string())])

    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "block")
    return ordered.mapInArrow(run, f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, sha256 string")
