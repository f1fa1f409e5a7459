"""Order of documents in which every source keeps to its target weight all along.

As in proportionate-fair scheduling of periodic tasks, each document of a
source has a window: it is released when the source's share of the places so
far reaches the documents before it, and due when the share reaches it too.
Each place goes to the released document that is due first.  So at any point,
every source is less than one document away from its share.  When a source runs
out, the others go on in proportion to their weights.

Weights are whole numbers of documents per cycle, so all sources are even at the
end of each cycle, and cycles with the same sources look alike.  Only one of
each kind is planned; documents take their places in it by their number.
"""

from __future__ import annotations

import json
from fractions import Fraction
from heapq import heappop, heappush
from itertools import pairwise
from math import lcm

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medledger.operators.ids import assign_ids


def documents_per_cycle(weights: dict[str, float], cycle: int) -> dict[str, int]:
    """Whole numbers in proportion to ``weights``: exact if they can sum to ``cycle`` or less, else rounded, 1 at least."""
    total = sum(weights.values())
    shares = {s: Fraction(w / total).limit_denominator(cycle) for s, w in weights.items()}
    size = lcm(*[share.denominator for share in shares.values()])
    if size <= cycle and sum(shares.values()) == 1 and all(shares.values()):
        return {s: int(share * size) for s, share in shares.items()}
    return {s: max(1, round(w / total * cycle)) for s, w in weights.items()}


def plan_cycle(each: dict[str, int], left: dict[str, int]) -> dict[str, list[int]]:
    """Places of the next ``left`` documents of each source, at ``each`` documents per cycle, earliest deadline first."""
    ends = sorted(left, key=lambda s: Fraction(left[s], each[s]))
    windows = []
    for source, count in left.items():
        own, ended, running, over, moments = each[source], 0, sum(each[s] for s in left), 0, []
        for number in range(count + 1):
            # Places that all sources have had by their shares when this one has had ``number``, times ``own``.
            while over < len(ends) and left[ends[over]] * own <= each[ends[over]] * number:
                ended, running, over = ended + left[ends[over]], running - each[ends[over]], over + 1
            moments.append(ended * own + running * number)
        windows += [(start // own, -(-end // own), source, k) for k, (start, end) in enumerate(pairwise(moments))]
    windows.sort()
    places, waiting, released = {s: [0] * count for s, count in left.items()}, [], 0
    for place in range(len(windows)):
        while released < len(windows) and windows[released][0] <= place:
            heappush(waiting, windows[released][1:])
            released += 1
        _, source, number = heappop(waiting)
        places[source][number] = place
    return places


def plan_mix(sizes: dict[str, int], each: dict[str, int], start: int = 0) -> list[dict]:
    """Per source and kind of cycle: its cycles, where the first one starts, its length and the source's places in it."""
    plan = []
    changes = sorted({0, *[n // each[s] for s, n in sizes.items()], *[-(-n // each[s]) for s, n in sizes.items()]})
    for first, until in pairwise(changes):
        left = {s: min(each[s], n - each[s] * first) for s, n in sizes.items() if n > each[s] * first}
        length = sum(left.values())
        plan += [{"own": s, "each": each[s], "first": first, "until": until, "start": start, "length": length, "places": places}
                 for s, places in plan_cycle(each, left).items()]
        start += (until - first) * length
    return plan


def mix_sources(docs: DataFrame, source_column: str = "source", id_column: str = "doc_id",
                weights: dict[str | None, float] | None = None, smoothing: float = 0.5, cycle: int = 1000) -> DataFrame:
    """``docs`` with ``mix_position``, their places from 0 in an order that keeps sources at their target weights.

    ``weights`` maps a source to its weight (null under None); sources it does not name come last, by their size.
    Without it, a source weighs its number of documents to the power ``smoothing``, which lifts small sources.
    Weights that are no multiples of one part in ``cycle`` or fewer are rounded to such parts.
    Every row is kept once, repeated rows and null ids and sources too; within a source, the order is by hash of the
    id.  A column of ``docs`` named ``mix_position`` is replaced.  The plan has one row per source and kind of
    cycle; there are at most two kinds more for each source.
    """
    kept = [c for c in docs.columns if c != "mix_position"]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"))
    rows = rows.withColumn("own", F.coalesce(F.concat(F.lit("="), F.col(f"row.`{source_column}`").cast("string")), F.lit("")))
    rows = assign_ids(rows, [F.col("own"), F.xxhash64(f"row.`{id_column}`")], name="number")
    found = rows.groupBy("own").agg(F.count("*").alias("size"), F.min("number").alias("before")).collect()  # one row per source
    sizes, before = {r["own"]: r["size"] for r in found}, {r["own"]: r["before"] for r in found}

    given = {s: n**smoothing for s, n in sizes.items()}
    if weights is not None:
        named = {"" if s is None else f"={s}": w for s, w in weights.items()}
        given = {s: named[s] for s in sizes if named.get(s, 0) > 0}
    rest = {s: n for s, n in sizes.items() if s not in given}
    plan = []
    for group in (given, rest):
        if group:
            start = sum(sizes[s] for s in given) if group is rest else 0
            plan += plan_mix({s: sizes[s] for s in group}, documents_per_cycle(group, cycle), start)
    for row in plan:
        row["before"] = before[row["own"]]

    fields = "own string, each long, first long, until long, start long, length long, places array<int>, before long"
    plan = docs.sparkSession.range(1).select(F.inline(F.from_json(F.lit(json.dumps(plan)), f"array<struct<{fields}>>")))
    plan = plan.withColumnRenamed("own", "source")
    number = F.col("number") - F.col("before")
    turn = F.expr("(number - before) DIV each")
    placed = rows.join(F.broadcast(plan), (F.col("own") == F.col("source")) & (turn >= F.col("first")) & (turn < F.col("until")))
    place = F.get("places", (number % F.col("each")).cast("int"))
    return placed.select("row.*", (F.col("start") + (turn - F.col("first")) * F.col("length") + place).alias("mix_position"))
