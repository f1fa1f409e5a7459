"""Repair of conversations whose turns are missing, empty, repeated, cut off or out of order.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn.  Faults of single turns are found with columns.
What to do with the turns is the cheapest sequence of edits, found by dynamic
programming over four places in that pattern.  Turns that allow the same edits
at the same costs are alike, and a run of alike turns is one step: its min-plus
transition is put together from cached powers of two, so the search costs the
number of runs.  Only then are the edits of single turns unrolled, by halves.

Python sees one letter per turn; texts stay in Spark.
"""

from __future__ import annotations

from functools import cache
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RENAME, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
_NEVER = 1 << 60

# Places in the pattern: at the start, after the system turn, after a user, after an assistant.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
#: The place after a turn of the wanted role, and that role.
_NEXT = {_START: (_USER, "user"), _SYSTEM: (_USER, "user"), _USER: (_ASSISTANT, "assistant"), _ASSISTANT: (_USER, "user")}
#: What it takes to end well from each place, by insertions alone.
_ENDING = (0, 2 * INSERT, INSERT, 0)


def _kept(place: int, role: str) -> int | None:
    """The place after a turn that keeps its role, given by its initial; None where the role does not fit."""
    if role == "s":
        return _SYSTEM if place == _START else None
    after, wanted = _NEXT[place]
    return after if wanted[0] == role else None


def _choices(symbol: str, place: int) -> list[tuple[str, int, int, bool]]:
    """Edits open at a turn in the order of their initials: initial, cost, next place, whether the turn is done.

    A symbol is a role's initial, in upper case if the turn is cut off, or ``-`` for a turn that has to go.
    """
    after = _NEXT[place][0]
    edits = [("D", DELETE, place, True), ("I", INSERT, after, False)]
    if symbol != "-":
        extra = CUT_OFF if symbol.isupper() else 0
        kept = _kept(place, symbol.lower())
        if kept is not None:
            edits.append(("K", extra, kept, True))
        edits.append(("R", RENAME + extra, after, True))
    return edits


@cache
def _power(symbol: str, k: int) -> tuple[tuple[int, ...], ...]:
    """Least cost from each place to each over ``2**k`` turns of one symbol."""
    if k:
        half = _power(symbol, k - 1)
        return tuple(tuple(min(half[a][m] + half[m][b] for m in range(4)) for b in range(4)) for a in range(4))
    rows = []
    for start in range(4):
        row, place, spent = [_NEVER] * 4, start, 0
        for _ in range(4):  # after three insertions every place was reached
            for edit, cost, after, done in _choices(symbol, place):
                if done:
                    row[after] = min(row[after], spent + cost)
            place, spent = _NEXT[place][0], spent + INSERT
        rows.append(tuple(row))
    return tuple(rows)


def _before(symbol: str, k: int, costs: tuple[int, ...]) -> tuple[int, ...]:
    """Cost to the end from each place before ``2**k`` turns, given that after them."""
    return tuple(min(a + b for a, b in zip(row, costs, strict=True)) for row in _power(symbol, k))


def _blocks(length: int) -> list[int]:
    return [k for k in range(length.bit_length()) if length >> k & 1]


def cheapest_edits(symbols: str) -> tuple[int, str, list[tuple[int, str | None]]]:
    """Least cost for a conversation's symbols, the edits' initials, and the turns that result.

    Of equally cheap edits, the sequence that comes first in ASCII order is taken.  A resulting turn is the number
    of its old one (-1 if inserted) and its new role (None if kept).
    """
    steps, costs = [], _ENDING
    end = len(symbols)
    for symbol, run in groupby(reversed(symbols)):
        for k in _blocks(len(list(run))):
            steps.append((symbol, k, end - (1 << k), costs))
            costs = _before(symbol, k, costs)
            end -= 1 << k
    total, place, audit, turns = costs[_START], _START, [], []
    while steps:
        symbol, k, first, after = steps.pop()
        if k:  # the second half is unrolled after the first, whose end it starts from
            steps.append((symbol, k - 1, first + (1 << k - 1), after))
            steps.append((symbol, k - 1, first, _before(symbol, k - 1, after)))
            continue
        done = False
        while not done:
            left = _before(symbol, 0, after)
            for edit, cost, to, done in _choices(symbol, place):
                if cost + (after if done else left)[to] == left[place]:
                    break
            audit.append(edit)
            if edit != "D":
                turns.append((-1 if edit == "I" else first, None if edit == "K" else _NEXT[place][1]))
            place = to
    while _ENDING[place]:
        audit.append("I")
        turns.append((-1, _NEXT[place][1]))
        place = _NEXT[place][0]
    return total, "".join(audit), turns


def _edits(symbols: pd.Series) -> pd.DataFrame:
    found = [cheapest_edits(s) for s in symbols]
    return pd.DataFrame({"cost": [f[0] for f in found], "audit": [f[1] for f in found],
                         "turns": [[{"row": row, "role": role} for row, role in f[2]] for f in found]})


def repair_conversations(rows: DataFrame) -> DataFrame:
    """One row per conversation of ``rows`` (``conv_id, turn, role, text``) with its faults and its repaired turns.

    Turns are taken by ``turn``, nulls first, ties by role and text.  A turn's first fault counts: ``blank`` (no
    character but ASCII white space), ``duplicate`` (role and text as in an earlier turn) or ``truncated`` (its last
    character is none of ``.!?``).  ``illegal`` counts neighbours that may not follow each other, and ``gaps`` the
    missing turn numbers.  Blank and duplicate turns go; others may be kept, renamed (3), deleted (4) or joined by
    an inserted turn without text (3), and a truncated turn that stays costs 3.

    Returns ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit`` (initials of the edits) and
    ``repaired``, an array of ``role, text``.  Null roles and texts count as empty; rows with a null id form one
    conversation.  Other columns of ``rows`` are left out.  An empty table gives an empty result.
    """
    turns = rows.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    # Copies are numbered where they meet by text, so a long conversation is spread for that.
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    last = F.substring(F.regexp_replace("text", r"[\x20\x09-\x0D]+\z", ""), -1, 1)
    copy = F.row_number().over(same) > 1
    fault = F.when(last == "", "blank").when(copy, "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    symbol = F.when(fault.isin("blank", "duplicate"), "-").when(fault == "truncated", F.upper(known)).otherwise(known)
    marked = turns.select("conv_id", F.struct(
        "turn", "role", "text", copy.alias("copy"), F.coalesce(fault, F.lit("")).alias("fault"), known.alias("initial"), symbol.alias("symbol")).alias("row"))
    # In a struct, nulls sort first; of equal rows, the first one does.
    whole = marked.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))

    def joined(field: str):
        return F.array_join(F.transform("rows", lambda row: row[field]), "")

    def count(name: str):
        return F.size(F.filter("rows", lambda row: row["fault"] == name)).cast("long").alias(name)

    numbers = F.filter(F.transform("rows", lambda row: row["turn"]), lambda turn: turn.isNotNull())
    span = F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers))
    initials = joined("initial")
    edits = F.pandas_udf(_edits, "struct<cost long, audit string, turns array<struct<row int, role string>>>")
    # Each legal neighbourhood is one place where the pattern matches without taking the second letter.
    legal = F.regexp_count(initials, F.lit("s(?=u)|u(?=a)|a(?=u)"))
    found = whole.select("conv_id", "rows", F.coalesce(span, F.lit(0)).cast("long").alias("gaps"), count("blank"), count("duplicate"),
                         count("truncated"), (F.size("rows") - 1 - legal).cast("long").alias("illegal"), edits(joined("symbol")).alias("edits"))
    repaired = F.transform("edits.turns", lambda t: F.when(t["row"] < 0, F.struct(t["role"].alias("role"), F.lit("").alias("text"))).otherwise(
        F.struct(F.coalesce(t["role"], F.get("rows", t["row"])["role"]).alias("role"), F.get("rows", t["row"])["text"].alias("text"))))
    return found.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "edits.cost", "edits.audit", repaired.alias("repaired"))


def digest(repaired: DataFrame) -> DataFrame:
    """``repaired`` with ``repaired_sha256``, the digest of its ``role:text`` lines, in place of the turns."""
    lines = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    return repaired.select(*[c for c in repaired.columns if c != "repaired"], F.sha2(lines, 256).alias("repaired_sha256"))
