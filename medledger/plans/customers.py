"""Customer jobs: intake of new customers from seven source systems, location,
deduplication, master matching and numbering, plus their single steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger import session
from medledger.functions import text
from medledger.operators import customers as cu
from medledger.operators import masters
from medledger.operators.ids import assign_ids as number_rows
from medledger.operators.places import area_ancestors as resolve_ancestors
from medledger.sources import files
from medledger.sources.tables import Tables

DEFAULT_SYSTEM = "1000"


def _conformed_new(t: Tables, systems: tuple[str, ...] | None = None) -> DataFrame:
    rows = cu.conform(t.source_customers, t.area, systems, keep_system=True)
    return cu.new_rows(rows, t.customer_links)


def conform_source(spark: SparkSession, data_dir: str, system: str = DEFAULT_SYSTEM) -> DataFrame:
    t = Tables(spark, data_dir)
    return cu.conform(t.source_customers, t.area, (system,))


def union_sources(spark: SparkSession, data_dir: str, distinct: bool = False) -> DataFrame:
    """The conformed rows of all seven systems stacked, optionally without repeated rows.

    All systems' rows sit in one input table here, so one pass conforms them
    together: the same rows as stacking each system's conform, for one scan
    instead of seven.  Separate per-system tables stack with ``cu.union_sources``.
    """
    t = Tables(spark, data_dir)
    return cu.union_sources([cu.conform(t.source_customers, t.area)], distinct)


def new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return cu.new_rows(cu.conform(t.source_customers, t.area), t.customer_links)


def new_customers_not_in(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return cu.new_rows_not_in(cu.conform(t.source_customers, t.area), t.customer_links)


def split_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return cu.split_complete(cu.conform(t.source_customers, t.area))


def lookup_names(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    rows = t.source_customers.where(F.col("system") == "1000")
    return cu.with_area_names(rows, t.area).select(
        "system", "source_id", "province_id", "city_id", "province_name", "city_name"
    )


def province_from_city(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return cu.province_from_city(cu.conform(t.source_customers, t.area), t.province_city).select(*cu.CUSTOMER_COLUMNS)


def classify_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    sc = Tables(spark, data_dir).source_customers
    rows = sc.select(
        text.prefixed_id(F.col("system"), F.col("source_id")).alias("id"), "type_code", "system", "source_id"
    )
    return cu.with_class(rows, "system", "source_id", "type_code").select("id", "type_code", "class")


def _addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).source_customers.select("address").distinct()


def extract_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return _addresses(spark, data_dir).select("address", text.extract_city(F.col("address")).alias("city"))


def extract_locality(spark: SparkSession, data_dir: str) -> DataFrame:
    return _addresses(spark, data_dir).select("address", text.extract_locality(F.col("address")).alias("locality"))


def split_province(spark: SparkSession, data_dir: str) -> DataFrame:
    return _addresses(spark, data_dir).select(
        "address",
        text.split_province(F.col("address")).alias("parts"),
        text.before_province(F.col("address")).alias("before_province"),
    )


def climb_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    rows = _addresses(spark, data_dir).withColumn("locality", text.extract_locality(F.col("address")))
    return cu.climb_by_name(rows, "locality", t.area).select(
        "address", "locality", "area_id", F.col("_climbed").alias("city")
    )


def area_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolve_ancestors(Tables(spark, data_dir).area)


def normalize_brackets(spark: SparkSession, data_dir: str) -> DataFrame:
    g = Tables(spark, data_dir).goods
    fixed = ["goodsname", "goodsspetype", "goodsunit", "vendorname", "approvedno"]
    return g.select("goodsid", *[text.normalize_brackets(F.col(c)).alias(c) for c in fixed], "goodstype")


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    sc = Tables(spark, data_dir).source_customers
    return sc.select(
        *[text.blank_to_null(F.col(f.name)).alias(f.name) if f.dataType.simpleString() == "string" else F.col(f.name)
          for f in sc.schema.fields]
    )


def prefix_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    sc = Tables(spark, data_dir).source_customers
    return sc.select("system", "source_id", text.prefixed_id(F.col("system"), F.col("source_id")).alias("id"))


def fill_from(spark: SparkSession, data_dir: str) -> DataFrame:
    sc = Tables(spark, data_dir).source_customers
    return sc.select("system", "source_id", "mobile", "landline",
                     text.fill_from(F.col("mobile"), F.col("landline")).alias("phone"))


def locate_customers(spark: SparkSession, data_dir: str, systems: tuple[str, ...] | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    return cu.locate_new_customers(_conformed_new(t, systems), t.province_city, t.area)


def _write(df: DataFrame, spark: SparkSession, name: str) -> None:
    files.overwrite_table(df, session.table_path(spark, name))


def _store_located(spark: SparkSession, located: DataFrame, suffix: str = "") -> DataFrame:
    """Overwrite the resolved and unresolved tables from located rows; return both, flagged, as stored.

    The located rows are checkpointed first, so both tables come from one computation.
    """
    session.shared_root(spark)
    located = located.checkpoint(eager=True)
    out = None
    for flag, name in ((True, "customers_resolved"), (False, "customers_unresolved")):
        _write(located.where(F.col("resolved") == flag).drop("resolved"), spark, name + suffix)
        stored = spark.read.orc(session.table_path(spark, name + suffix)).withColumn("resolved", F.lit(flag))
        out = stored if out is None else out.unionByName(stored)
    return out


def customer_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate all new customers; overwrite the resolved, unresolved and raw new-customer tables."""
    t = Tables(spark, data_dir)
    out = _store_located(spark, locate_customers(spark, data_dir))
    _write(cu.new_rows(cu.conform(t.source_customers, t.area), t.customer_links), spark, "customers_new_raw")
    return out


def single_source_intake(spark: SparkSession, data_dir: str, system: str = DEFAULT_SYSTEM) -> DataFrame:
    """The intake for one system alone; overwrites that system's resolved and unresolved tables."""
    located = locate_customers(spark, data_dir, (system,)).where(F.col("id").startswith(system))
    return _store_located(spark, located, f"_{system}")


def city_deal_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = locate_customers(spark, data_dir).where(~F.col("resolved"))
    return rows.select("id", "customname", "customtype", "address",
                       text.extract_city(F.col("address")).alias("city"), "contactname", "phone")


def _resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    return locate_customers(spark, data_dir).where("resolved").drop("resolved")


def dedupe_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cu.dedupe(_resolved(spark, data_dir))


def match_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return cu.match_master(_resolved(spark, data_dir), Tables(spark, data_dir).master_customers)


def merge_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge located customers; overwrite the new-master table and the duplicates-and-matches table."""
    merged = cu.merge(_resolved(spark, data_dir), Tables(spark, data_dir).master_customers)
    _write(merged.where(F.col("outcome") == "new"), spark, "master_new")
    _write(merged.where(F.col("outcome") != "new"), spark, "master_set_aside")
    return spark.read.orc(session.table_path(spark, "master_new")).unionByName(
        spark.read.orc(session.table_path(spark, "master_set_aside"))
    ).select(*cu.MERGE_COLUMNS)


def assign_ids(spark: SparkSession, data_dir: str, start: int = 0) -> DataFrame:
    cols = ["system", "source_id", "updated_at", "name", "address"]
    rows = Tables(spark, data_dir).source_customers.select(*cols)
    numbered = number_rows(rows, [F.col(c).asc_nulls_first() for c in cols], start, "seq")
    return numbered.select("seq", *cols)


def master_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master customers that are probably one business entered twice."""
    return masters.master_duplicates(Tables(spark, data_dir).master_customers)


def register_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enter located customers in the master list and link their source ids; return the links.

    What is added to the master and the link table, and the rows set aside for want of an id or a name, are tables of
    their own that a repeated run replaces, so nothing is added twice.
    """
    t = Tables(spark, data_dir)
    session.shared_root(spark)
    located = _resolved(spark, data_dir).checkpoint()
    links, new = masters.register_customers(located, t.master_customers)
    entered = new.select("id", "customname", "province", "city", "customid", F.lit("0").alias("isexcel"), F.localtimestamp().alias("created_at"))
    _write(entered, spark, "master_additions")
    _write(links.withColumn("linked_at", F.localtimestamp()), spark, "link_additions")
    _write(located.where("id IS NULL OR customname IS NULL"), spark, "customers_unnamed")
    return spark.read.schema("master_id BIGINT, customerid STRING, is_new BOOLEAN").orc(session.table_path(spark, "link_additions"))


def customer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which source ids of the seven systems are one business, and how many master customers it has."""
    t = Tables(spark, data_dir)
    rows = cu.conform(t.source_customers, t.area, keep_system=True)
    located = cu.locate_new_customers(rows, t.province_city, t.area).where("resolved")
    return masters.customer_identities(rows.select("id"), located, t.customer_links, t.master_customers)
