"""Conversation repair against an exhaustive search, written-out cases and a plain account of the faults."""

import hashlib
import heapq
import random
import re

import pytest
from pyspark.sql import functions as F

from medledger.llm.repair import cheapest_edits, digest, repair_conversations

TURNS = "conv_id long, turn long, role string, text string, cost string"


def searched(symbols):
    """Cheapest edits by Dijkstra over (rows done, roles so far), with the audit as the second criterion."""
    queue, seen = [(0, "", 0, "")], set()
    while queue:
        cost, audit, at, roles = heapq.heappop(queue)
        if at == len(symbols) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        state = roles[-1:]
        if (at, state) in seen:
            continue
        seen.add((at, state))
        wanted = "a" if state == "u" else "u"
        heapq.heappush(queue, (cost + 3, audit + "I", at, roles + wanted))
        if at < len(symbols):
            symbol = symbols[at]
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, roles))
            if symbol != "-":
                extra = 3 * symbol.isupper()
                role = symbol.lower()
                if role == wanted or (role == "s" and not roles):
                    heapq.heappush(queue, (cost + extra, audit + "K", at + 1, roles + role))
                heapq.heappush(queue, (cost + 3 + extra, audit + "R", at + 1, roles + wanted))


def test_edits_match_an_exhaustive_search():
    rng = random.Random(1)
    for _ in range(3000):
        symbols = "".join(rng.choice("suaxSUAX-") * rng.choice([1, 1, 1, 2, 3, 7]) for _ in range(rng.randint(0, 5)))
        cost, audit, _ = cheapest_edits(symbols)
        assert (cost, audit) == searched(symbols), symbols


def test_a_run_of_a_hundred_thousand_turns():
    cost, audit, turns = cheapest_edits("u" * 100_001)
    assert cost == 3 * 50_001 and len(audit) in (100_001, 100_002) and len(turns) % 2 == 0


def plain(rows):
    """Faults and repaired turns of one conversation, told row by row."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    seen, symbols, counts = set(), "", {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        role, text = role or "", text or ""
        words = text.rstrip(" \t\n\x0b\x0c\r")
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        initial = role[:1] if role[:1] in ("s", "u", "a") else "x"
        symbols += "-" if fault in ("blank", "duplicate") else initial.upper() if fault else initial
    initials = [(r[1] or " ")[:1] for r in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    numbers = {r[0] for r in rows if r[0] is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    cost, audit = searched(symbols)
    out, at, last = [], 0, ""
    for edit in audit:
        wanted = "assistant" if last == "u" else "user"
        role, text = (rows[at][1] or "", rows[at][2] or "") if edit != "I" else (wanted, "")
        role = wanted if edit == "R" else role
        at += edit != "I"
        if edit != "D":
            out.append(f"{role}:{text}")
            last = role[0]
    return (gaps, *counts.values(), illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())


def test_conversations_with_all_faults(spark):
    rng = random.Random(2)
    # Invented turns, many of them faulty.
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \n", None, "Ends in a wide space.　", "Yes. \t"]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, "", "User"]
    talks = {k: [(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 12))] for k in range(200)}
    rows = [(k, *row, "x") for k, talk in talks.items() for row in talk]
    rng.shuffle(rows)
    got = {r[0]: tuple(r)[1:] for r in digest(repair_conversations(spark.createDataFrame(rows, TURNS))).collect()}
    assert got == {k: plain(talk) for k, talk in talks.items()}


def test_null_ids_and_an_empty_table(spark):
    # Invented turns.
    rows = spark.createDataFrame([(None, 0, "user", "Hello.", ""), (None, 2, "assistant", "Hi!", "")], TURNS)
    (row,) = repair_conversations(rows).collect()
    assert (row["conv_id"], row["gaps"], row["audit"]) == (None, 1, "KK")
    assert [tuple(t) for t in row["repaired"]] == [("user", "Hello."), ("assistant", "Hi!")]
    assert repair_conversations(rows.where(F.lit(False))).collect() == []


@pytest.mark.parametrize(("symbols", "audit"), [
    ("", ""), ("u", "KI"), ("a", "IK"), ("ua", "KK"), ("sua", "KKK"), ("-", "D"), ("uu", "KR"), ("ua-u", "KKDKI")])
def test_written_out_cases(symbols, audit):
    assert cheapest_edits(symbols)[1] == audit
