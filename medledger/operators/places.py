"""Full ancestor chains of the place tree, at any depth, by pointer doubling.

Each unresolved node keeps a pointer to an ancestor and the names walked so
far.  Every round joins the nodes with the nodes their pointers name and
doubles the distance covered, so a chain of depth d resolves in about log2(d)
rounds.  Chains that reach a pid which is no area id, or that loop without
reaching a root, end with nulls.  Each round is checkpointed, which keeps the
plan short and lets a lost executor recompute only the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from medledger.session import shared_root

ANCESTOR_COLUMNS = ["id", "name", "depth", "root_id", "root_name", "path"]


def area_ancestors(area: DataFrame) -> DataFrame:
    shared_root(area.sparkSession)
    nodes = area.count()
    # state: id, name, ptr (ancestor id reached), seg (names below ptr down to id), steps,
    # done flag with root_id/root_name/path/depth once resolved, broken flag.
    state = area.select(
        "id", "name",
        F.when(F.col("pid") == 0, F.lit(None).cast("bigint")).otherwise(F.col("pid")).alias("ptr"),
        F.when(F.col("pid") == 0, F.array().cast("array<string>")).otherwise(F.array(F.col("name"))).alias("seg"),
        F.when(F.col("pid") == 0, F.lit(0)).otherwise(F.lit(1)).alias("steps"),
        (F.col("pid") == 0).alias("done"),
        F.when(F.col("pid") == 0, F.col("id")).alias("root_id"),
        F.when(F.col("pid") == 0, F.col("name")).alias("root_name"),
        F.when(F.col("pid") == 0, F.array(F.col("name"))).alias("path"),
        F.lit(False).alias("broken"),
    ).checkpoint(eager=True)
    while state.where(~F.col("done") & ~F.col("broken")).limit(1).count() > 0:
        other = state.select(
            F.col("id").alias("o_id"), F.col("ptr").alias("o_ptr"), F.col("seg").alias("o_seg"),
            F.col("steps").alias("o_steps"), F.col("done").alias("o_done"),
            F.col("root_id").alias("o_root_id"), F.col("root_name").alias("o_root_name"),
            F.col("path").alias("o_path"), F.col("broken").alias("o_broken"),
        )
        open_rows = ~F.col("done") & ~F.col("broken")
        j = state.join(other, state["ptr"] == other["o_id"], "left")
        missing = open_rows & F.col("o_id").isNull()
        hit_done = open_rows & F.col("o_done")
        hit_broken = open_rows & F.col("o_broken")
        steps = F.col("steps") + F.col("o_steps")
        looped = open_rows & ~F.col("o_done") & (steps > F.lit(nodes))
        broken = F.col("broken") | missing | hit_broken | looped
        state = j.select(
            "id", "name",
            F.when(open_rows & ~broken & ~hit_done, F.col("o_ptr")).otherwise(F.col("ptr")).alias("ptr"),
            F.when(open_rows & ~broken & ~hit_done, F.concat(F.col("o_seg"), F.col("seg"))).otherwise(F.col("seg")).alias("seg"),
            F.when(open_rows & ~broken, steps).otherwise(F.col("steps")).alias("steps"),
            (F.col("done") | (hit_done & ~broken)).alias("done"),
            F.when(hit_done & ~broken, F.col("o_root_id")).otherwise(F.col("root_id")).alias("root_id"),
            F.when(hit_done & ~broken, F.col("o_root_name")).otherwise(F.col("root_name")).alias("root_name"),
            F.when(hit_done & ~broken, F.concat(F.col("o_path"), F.col("seg"))).otherwise(F.col("path")).alias("path"),
            broken.alias("broken"),
        ).checkpoint(eager=True)
    ok = F.col("done") & ~F.col("broken")
    return state.select(
        "id", "name",
        F.when(ok, F.col("steps")).cast("int").alias("depth"),
        F.when(ok, F.col("root_id")).alias("root_id"),
        F.when(ok, F.col("root_name")).alias("root_name"),
        F.when(ok, F.col("path")).alias("path"),
    )
