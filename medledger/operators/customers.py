"""Customer intake: conform raw rows of seven source systems, keep the unlinked ones,
classify them, locate province and city in two passes, deduplicate and match the master.

Rule tables, the place tree and the city lookup are fixed-size master data;
they are flattened first (the place-tree climb is four self-joins of ``area``,
not four joins of customer rows) and then joined once to the customer rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medledger.functions import text
from medledger.functions.rules import OTHER_CLASS, class_rules_frame
from medledger.operators.ids import assign_ids
from medledger.session import shared_root

CUSTOMER_COLUMNS = ["id", "customname", "customtype", "address", "province", "city", "contactname", "phone"]

# Parent ids below this value are provinces: a climb stops at a province's child.
PROVINCE_ID_LIMIT = 35
CLIMB_STEPS = 4


def _area_names(area: DataFrame, prefix: str) -> DataFrame:
    return area.select(F.col("id").alias(f"{prefix}_id"), F.col("name").alias(f"{prefix}_name"))


def with_area_names(rows: DataFrame, area: DataFrame) -> DataFrame:
    """Add ``province_name``/``city_name`` for the area ids ``province_id``/``city_id``."""
    out = rows.join(_area_names(area, "_p"), rows["province_id"] == F.col("_p_id"), "left")
    out = out.join(_area_names(area, "_c"), out["city_id"] == F.col("_c_id"), "left")
    return out.withColumnRenamed("_p_name", "province_name").withColumnRenamed(
        "_c_name", "city_name"
    ).drop("_p_id", "_c_id")


def conform(source_customers: DataFrame, area: DataFrame, systems: tuple[str, ...] | None = None,
            keep_system: bool = False) -> DataFrame:
    """Map raw rows of ``systems`` (all by default, also ones not known here) to the eight shared text columns in one pass.

    id is the system code followed by the source id.  Province and city are
    area names for system 1000, the row's own columns for 3000 and '' for the
    others.  Only system n5000 falls back to the landline for a missing mobile.
    """
    sys_col = F.col("system")
    rows = source_customers.where(sys_col.isin(*systems)) if systems else source_customers
    if not systems or "1000" in systems:
        rows = with_area_names(rows, area)
    else:
        rows = rows.withColumn("province_name", F.lit(None).cast("string")).withColumn(
            "city_name", F.lit(None).cast("string")
        )

    def place(named: str, own: str) -> Column:
        return F.when(sys_col == "1000", F.col(named)).when(sys_col == "3000", F.col(own)).otherwise(F.lit(""))

    cols = [
        text.prefixed_id(sys_col, F.col("source_id")).alias("id"),
        F.col("name").alias("customname"),
        F.col("type_code").alias("customtype"),
        F.col("address"),
        place("province_name", "province").alias("province"),
        place("city_name", "city").alias("city"),
        F.col("contact").alias("contactname"),
        F.when(sys_col == "n5000", F.coalesce(F.col("mobile"), F.col("landline")))
        .otherwise(F.col("mobile")).alias("phone"),
    ]
    if keep_system:
        cols += [sys_col.alias("_system"), F.col("source_id").alias("_source_id")]
    return rows.select(*cols)


def union_sources(frames: list[DataFrame], distinct: bool = False) -> DataFrame:
    """Stack frames by column name; ``distinct`` removes repeated rows (nulls compare equal)."""
    out = reduce(lambda a, b: a.unionByName(b), frames)
    return out.distinct() if distinct else out


def new_rows(rows: DataFrame, links: DataFrame) -> DataFrame:
    """Rows whose id is not a linked customer id (``NOT EXISTS``): null ids are kept, null links match nothing."""
    known = links.select(F.col("customerid").alias("_known")).where(F.col("_known").isNotNull()).distinct()
    return rows.join(known, rows["id"] == F.col("_known"), "left_anti")


def new_rows_not_in(rows: DataFrame, links: DataFrame) -> DataFrame:
    """``NOT IN`` semantics: one null linked id empties the result; null ids are never kept."""
    any_null = links.select(F.max(F.col("customerid").isNull().cast("int"))).scalar()
    known = links.select(F.col("customerid").alias("_known")).where(F.col("_known").isNotNull()).distinct()
    kept = rows.where(F.col("id").isNotNull() & (F.coalesce(any_null, F.lit(0)) == 0))
    return kept.join(known, kept["id"] == F.col("_known"), "left_anti")


def with_class(rows: DataFrame, system_col: str, source_id_col: str, type_code_col: str, out: str = "class") -> DataFrame:
    """Add the shared customer class from the system's type-code rules.

    The code is trimmed of control characters and matched exactly; an unlisted
    code gives 其他, a null code or null source id gives ''.
    """
    rules = class_rules_frame(rows.sparkSession).select(
        F.col("system").alias("_rs"), F.col("code").alias("_rc"), F.col("class").alias("_rclass")
    )
    keyed = rows.withColumn("_code", text.control_trim(F.col(type_code_col)))
    joined = keyed.join(
        F.broadcast(rules), (F.col(system_col) == F.col("_rs")) & (F.col("_code") == F.col("_rc")), "left"
    )
    cls = (
        F.when(F.col(type_code_col).isNull() | F.col(source_id_col).isNull(), F.lit(""))
        .otherwise(F.coalesce(F.col("_rclass"), F.lit(OTHER_CLASS)))
    )
    return joined.withColumn(out, cls).drop("_rs", "_rc", "_rclass", "_code")


def blank_place_to_null(rows: DataFrame) -> DataFrame:
    return rows.withColumn("province", text.blank_to_null(F.col("province"))).withColumn(
        "city", text.blank_to_null(F.col("city"))
    )


def split_complete(rows: DataFrame) -> DataFrame:
    """Flag rows having both province and city, after '' became null."""
    r = blank_place_to_null(rows)
    return r.withColumn("complete", F.col("province").isNotNull() & F.col("city").isNotNull())


def province_from_city(rows: DataFrame, province_city: DataFrame) -> DataFrame:
    """Replace province by every province listed for the row's city (one row per match; null if none)."""
    pc = province_city.select(F.col("province").alias("_pc_province"), F.col("city").alias("_pc_city"))
    joined = rows.join(pc, rows["city"] == F.col("_pc_city"), "left")
    return joined.withColumn("province", F.col("_pc_province")).drop("_pc_province", "_pc_city")


def area_climb(area: DataFrame, steps: int = CLIMB_STEPS, limit: int = PROVINCE_ID_LIMIT) -> DataFrame:
    """For every area node, the name of the node reached after ``steps`` climbing steps.

    A step from node n goes to n itself when n's parent is a province
    (pid < ``limit``) and to the parent otherwise; a step from a missing node
    gives null.  Only the fixed-size place tree is joined here.
    """
    nxt = area.select(
        F.col("id").alias("_from"),
        F.when(F.col("pid") < limit, F.col("id")).otherwise(F.col("pid")).alias("_to"),
    )
    cur = area.select(F.col("id").alias("area_id"), F.col("name"), F.col("id").alias("_at"))
    for _ in range(steps):
        cur = cur.join(nxt, cur["_at"] == nxt["_from"], "left").select(
            "area_id", "name", F.col("_to").alias("_at")
        )
    names = area.select(F.col("id").alias("_nid"), F.col("name").alias("city"))
    return cur.join(names, cur["_at"] == F.col("_nid"), "left").select("area_id", "name", "city")


def climb_by_name(rows: DataFrame, place_col: str, area: DataFrame) -> DataFrame:
    """Pair each row with every area node named like ``place_col`` and add the climbed ``city``.

    Rows without a node keep one row with null ``area_id`` and ``city``.
    """
    climbed = area_climb(area).select(F.col("name").alias("_aname"), "area_id", F.col("city").alias("_climbed"))
    return rows.join(climbed, rows[place_col] == F.col("_aname"), "left").drop("_aname")


def locate(rows: DataFrame, province_city: DataFrame, area: DataFrame) -> DataFrame:
    """Fill province and city in two passes and flag resolved rows.

    Pass 1 keeps supplied province and city when both are present and
    otherwise takes the city from the address; after removing repeated rows,
    every row takes the provinces listed for its city.  Rows without a listed
    city take the address's locality, climb the place tree to a city-level
    node and look that city up.  Rows still without a province are unresolved.
    """
    r = blank_place_to_null(rows)
    both = F.col("province").isNotNull() & F.col("city").isNotNull()
    r = r.select(
        "id", "customname", "customtype", "address",
        F.when(both, F.col("province")).otherwise(F.lit("")).alias("province"),
        F.when(both, F.col("city")).otherwise(text.extract_city(F.col("address"))).alias("city"),
        "contactname", "phone",
    ).distinct()
    pc = province_city.select(F.col("province").alias("_pc_province"), F.col("city").alias("_pc_city"))
    first = r.join(pc, r["city"] == F.col("_pc_city"), "left")
    resolved1 = first.where(F.col("_pc_city").isNotNull()).select(
        "id", "customname", "customtype", "address",
        F.col("_pc_province").alias("province"), "city", "contactname", "phone",
        F.lit(True).alias("resolved"),
    )
    misses = first.where(F.col("_pc_city").isNull()).drop("_pc_province", "_pc_city").withColumn(
        "_locality", text.extract_locality(F.col("address"))
    )
    climbed = climb_by_name(misses, "_locality", area)
    second = climbed.join(pc, climbed["_climbed"] == F.col("_pc_city"), "left")
    resolved2 = second.select(
        "id", "customname", "customtype", "address",
        F.col("_pc_province").alias("province"),
        F.col("_climbed").alias("city"),
        "contactname", "phone",
        F.col("_pc_province").isNotNull().alias("resolved"),
    )
    return resolved1.unionByName(resolved2)


def locate_new_customers(new: DataFrame, province_city: DataFrame, area: DataFrame) -> DataFrame:
    """Classify conformed new rows (which carry ``_system``/``_source_id``) and locate them."""
    classed = with_class(new, "_system", "_source_id", "customtype", "_class")
    rows = classed.withColumn("customtype", F.col("_class")).select(*CUSTOMER_COLUMNS)
    return locate(rows, province_city, area)


def dedupe(rows: DataFrame) -> DataFrame:
    """Flag rows whose id is the smallest id (as text) of some name, province and city group."""
    mins = rows.groupBy("customname", "province", "city").agg(F.min("id").alias("_min")).select("_min").distinct()
    joined = rows.join(mins, rows["id"] == F.col("_min"), "left")
    return joined.withColumn("kept", F.col("_min").isNotNull()).drop("_min")


def match_master(rows: DataFrame, master: DataFrame) -> DataFrame:
    """Flag rows whose name, province and city (all non-null) exist in the master list."""
    keys = master.where(
        F.col("customname").isNotNull() & F.col("province").isNotNull() & F.col("city").isNotNull()
    ).select(
        F.col("customname").alias("_mn"), F.col("province").alias("_mp"), F.col("city").alias("_mc"),
        F.lit(True).alias("_hit"),
    ).distinct()
    cond = (rows["customname"] == F.col("_mn")) & (rows["province"] == F.col("_mp")) & (rows["city"] == F.col("_mc"))
    joined = rows.join(keys, cond, "left")
    return joined.withColumn("matched", F.coalesce(F.col("_hit"), F.lit(False))).drop("_mn", "_mp", "_mc", "_hit")


MERGE_COLUMNS = [
    "newid", "customname", "customtype", "address", "province", "city", "contactname", "phone",
    "customid", "isexcel", "outcome",
]


def merge(rows: DataFrame, master: DataFrame, start: int = 0) -> DataFrame:
    """Deduplicate, match the master and number the wholly new rows without gaps.

    Outcomes: duplicate (not kept by the dedupe), matched (kept and found in
    the master) and new; new rows are numbered from ``start`` in order of the
    source id and then the other columns.
    """
    flagged = match_master(dedupe(rows), master)
    outcome = (
        F.when(~F.col("kept"), F.lit("duplicate"))
        .when(F.col("matched"), F.lit("matched"))
        .otherwise(F.lit("new"))
    )
    # Both outcome groups come from these rows: materialize them once in the shared checkpoint folder.
    shared_root(rows.sparkSession)
    base = flagged.select(
        F.col("id").alias("customid"), "customname", "customtype", "address", "province", "city",
        "contactname", "phone", F.lit("0").alias("isexcel"), outcome.alias("outcome"),
    ).checkpoint(eager=True)
    order = [F.col(c).asc_nulls_first() for c in
             ["customid", "customname", "customtype", "address", "province", "city", "contactname", "phone"]]
    fresh = assign_ids(base.where(F.col("outcome") == "new"), order, start, "newid")
    rest = base.where(F.col("outcome") != "new").withColumn("newid", F.lit(None).cast("bigint"))
    return fresh.unionByName(rest).select(*MERGE_COLUMNS)


def split_by(rows: DataFrame, flag: str) -> tuple[DataFrame, DataFrame]:
    """Two tables from a flagged one: rows where ``flag`` is true, and the rest (flag dropped)."""
    return rows.where(F.col(flag)).drop(flag), rows.where(~F.col(flag)).drop(flag)
