"""Repair the turn order of conversations at the least cost.

A sound conversation has the form ``(system)? (user assistant)+``. Turns may be kept, given another role,
deleted, or inserted. The cheapest repair is an edit distance between the turns and each feasible length of
the alternating target string. All targets end alike, so one table, filled from the end, holds the distances to every
length; cells that could only cost more than a plain repair already found are left out. Among repairs of equal
cost the one whose edits come first in ASCII order wins.

Long conversations are aligned in blocks of :data:`BLOCK` turns. A block's table is made for each role that may come next
where it starts and ends, so that the blocks' cheapest repairs join to the cheapest repair of the whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# ASCII white space.
SPACE = " \t\n\x0b\f\r"

DELETE, INSERT, REROLE, UNFINISHED = 2, 5, 1, 5
BLOCK = 512

# What a repair has written last, by the role that may follow: nothing yet, the system turn, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = "", "s", "u", "a"
ROLES = {"u": b"user", "a": b"assistant"}


def find_faults(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) with the first ``fault`` of each: blank, duplicate, truncated or none.

    Null roles and texts count as one space. A duplicate has the role and text of an earlier turn; a truncated text doesn't
    end in ``.``, ``!`` or ``?``. Null turns come first; turns of the same number follow each other by role, then text.
    """
    filled = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    # One shuffle by conversation serves the search for duplicates and the alignment.
    placed = filled.repartition("conv_id")
    nth = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first()))
    end = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    fault = F.when(end == "", "blank").when(F.col("_nth") > 1, "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    return placed.withColumn("_nth", nth).withColumn("fault", fault).drop("_nth")


def _code(role: bytes, fault: str | None) -> str:
    """A turn as one letter: the role's initial (``o``: another), in capitals if truncated; ``x`` if it must be deleted."""
    if fault in ("blank", "duplicate"):
        return "x"
    initial = chr(role[0]) if role[:1] in (b"s", b"u", b"a") else "o"
    return initial.upper() if fault else initial


def _plain_repair(codes: str, before: str, after: str) -> int:
    """Cost of giving every usable turn the role that is due, and of inserting turns up to the role ``after``."""
    cost, last = 0, before
    for code in codes:
        if code == "x":
            cost += DELETE
        elif code in "sS" and last == NOTHING:
            cost, last = cost + UNFINISHED * (code == "S"), SYSTEM
        else:
            last = ASSISTANT if last == USER else USER
            cost += (code.lower() != last) * REROLE + UNFINISHED * code.isupper()
    if last == after:
        return cost
    return cost + INSERT * (2 if after == ASSISTANT and last != USER else 1)


@lru_cache(maxsize=1 << 16)
def align(codes: str, before: str, after: str) -> tuple[float, str]:
    """Cost and edits of the cheapest repair of a block that leads from the role ``before`` to the role ``after``.

    The edits are K(eep), R(erole), D(elete) and I(nsert). An impossible repair costs infinity.
    """
    n = len(codes)
    infinite = float("inf")
    if after in (NOTHING, SYSTEM):
        # All turns go, but for the system turn that leads from the one to the other.
        if before == after:
            return DELETE * n, "D" * n
        kept = codes.rfind("s") if "s" in codes else codes.rfind("S")
        if before != NOTHING or kept < 0:
            return infinite, ""
        return DELETE * (n - 1) + UNFINISHED * (codes[kept] == "S"), "D" * kept + "K" + "D" * (n - kept - 1)
    # table[i][r]: cost of turning codes[i:] into the last r letters of the alternating string that ends in ``after``.
    # More than bound // INSERT letters beyond the turns left cost too much, as do more than bound // DELETE deletions.
    other = USER if after == ASSISTANT else ASSISTANT
    bound = _plain_repair(codes, before, after)
    more, fewer = int(bound // INSERT), int(bound // DELETE)
    width = n + more + 2
    table = [[infinite] * width for _ in range(n + 1)]
    table[n][: more + 1] = [INSERT * r for r in range(more + 1)]
    for i in range(n - 1, -1, -1):
        code, row, below = codes[i], table[i], table[i + 1]
        left = n - i
        kept = {role: infinite if code == "x" else (code.lower() != role) * REROLE + UNFINISHED * code.isupper() for role in (USER, ASSISTANT)}
        for r in range(max(0, left - fewer), min(width - 1, left + more) + 1):
            best = below[r] + DELETE
            if r:
                best = min(best, below[r - 1] + kept[after if r % 2 else other], row[r - 1] + INSERT)
            row[r] = best
    # The target's first letter must be due after ``before``.
    due = ASSISTANT if before == USER else USER
    starts = [r for r in range(width) if r == 0 and before == after or r and (after if r % 2 else other) == due]
    best = min((table[0][r] for r in starts), default=infinite)
    found = [_edits(codes, table, r, after, other) for r in starts if table[0][r] == best < infinite]
    if before == NOTHING:
        # Or the system turn comes first, after deletions only, and the target follows it.
        for i, code in enumerate(codes):
            if code in "sS":
                for r in (r for r in range(1, width) if (after if r % 2 else other) == USER):
                    cost = DELETE * i + UNFINISHED * (code == "S") + table[i + 1][r]
                    if cost < best:
                        best, found = cost, []
                    if cost == best < infinite:
                        found.append("D" * i + "K" + _edits(codes[i + 1 :], table[i + 1 :], r, after, other))
    return (best, min(found)) if found else (infinite, "")


def _edits(codes: str, table: list[list[float]], r: int, after: str, other: str) -> str:
    """The first edits in ASCII order among the cheapest ones from the table's first row and column ``r``."""
    edits, i = [], 0
    while i < len(codes) or r:
        cost = table[i][r]
        role = after if r % 2 else other
        if i < len(codes) and table[i + 1][r] + DELETE == cost:
            edits.append("D")
            i += 1
        elif r and table[i][r - 1] + INSERT == cost:
            edits.append("I")
            r -= 1
        else:
            edits.append("K" if codes[i].lower() == role else "R")
            i, r = i + 1, r - 1
    return "".join(edits)


def repair(rows: Iterator[tuple]) -> Iterator[tuple[bytes, bytes]]:
    """Yield the repaired turns (role, text) of one conversation, and return its counts, cost and edits.

    ``rows`` are the turns in order as (turn, role, text, fault). Memory holds the blocks whose repair is still open:
    a block is settled as soon as every repair that can still win agrees on it.
    """
    counts = {"gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
    last_turn = last_role = None
    open_repairs = {NOTHING: (0, "", [])}
    block = list(islice(rows, BLOCK))
    while block:
        following = list(islice(rows, BLOCK))
        for turn, role, _, fault in block:
            if turn is not None and turn != last_turn:
                counts["gaps"] += 0 if last_turn is None else turn - last_turn - 1
                last_turn = turn
            if fault:
                counts[fault] += 1
            initial = role.decode()[:1]
            counts["illegal"] += last_role is not None and last_role + initial not in ("su", "ua", "au")
            last_role = initial
        codes = "".join(_code(role, fault) for _, role, _, fault in block)
        found = {}
        for after in (NOTHING, SYSTEM, USER, ASSISTANT) if following else (NOTHING, ASSISTANT):
            ways = []
            for before, (cost, edits, _) in open_repairs.items():
                more, new = align(codes, before, after)
                if more < float("inf"):
                    ways.append((cost + more, edits + new, before, new))
            if ways:
                cost, edits, before, new = min(ways)
                found[after] = cost, edits, before, (block, new, before)
        if len({before for _, _, before, _ in found.values()}) == 1:
            settled = open_repairs[next(iter(found.values()))[2]][2]
            for part in settled:
                yield from _write(*part)
            open_repairs = {after: (cost, edits, [part]) for after, (cost, edits, _, part) in found.items()}
        else:
            open_repairs = {after: (cost, edits, [*open_repairs[before][2], part]) for after, (cost, edits, before, part) in found.items()}
        block = following
    cost, edits, parts = min((r for after, r in open_repairs.items() if after in (NOTHING, ASSISTANT)), key=lambda r: r[:2])
    for part in parts:
        yield from _write(*part)
    return *counts.values(), cost, edits


def _write(block: list[tuple], edits: str, last: str) -> Iterator[tuple[bytes, bytes]]:
    """The turns that ``edits`` leave of a block, after a turn of the role ``last``."""
    rows = iter(block)
    for edit in edits:
        _, role, text, _ = (None, b"", b"", None) if edit == "I" else next(rows)
        if edit == "D":
            continue
        if edit == "K" and last == NOTHING and role[:1] == b"s":
            last = SYSTEM
        else:
            last = ASSISTANT if last == USER else USER
        yield role if edit == "K" else ROLES[last], text


def _conversations(turns: DataFrame, run, schema: str) -> DataFrame:
    """``run`` over each conversation's id and ordered turns, streamed from sorted partitions."""
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text"]
    rows = find_faults(turns).sortWithinPartitions(*order)
    rows = rows.select("conv_id", "turn", F.col("role").cast("binary"), F.col("text").cast("binary"), "fault")
    names = [part.split()[0] for part in schema.split(", ")]

    def over(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        found = (result for conv_id, group in groupby(stream, lambda row: row[0]) for result in run(conv_id, (row[1:] for row in group)))
        while some := list(islice(found, 1000)):
            yield pa.RecordBatch.from_arrays([pa.array(values) for values in zip(*some)], names=names)

    return rows.mapInArrow(over, schema)


def repair_turns(turns: DataFrame) -> DataFrame:
    """The repaired turns of all conversations: conv_id, position (from 0), role, text."""

    def run(conv_id, rows):
        for position, (role, text) in enumerate(repair(rows)):
            yield conv_id, position, role.decode(), text.decode()

    return _conversations(turns, run, f"conv_id {_id_type(turns)}, position long, role string, text string")


def report_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair's cost and edits, and a digest of what it leaves.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and ``truncated`` the turns with that fault, ``illegal``
    the neighbours whose roles don't follow each other. ``audit`` spells the edits, ``repaired_sha256`` is the digest of
    the repaired ``role:text`` lines.
    """

    def run(conv_id, rows):
        digest, turns_left, separator = hashlib.sha256(), repair(rows), b""
        while True:
            try:
                role, text = next(turns_left)
            except StopIteration as end:
                yield conv_id, *end.value, digest.hexdigest()
                return
            digest.update(separator + role + b":" + text)
            separator = b"\n"

    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    return _conversations(turns, run, f"conv_id {_id_type(turns)}, {counts}")


def _id_type(turns: DataFrame) -> str:
    return turns.schema["conv_id"].dataType.simpleString()
