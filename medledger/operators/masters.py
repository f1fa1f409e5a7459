"""The master customer list: probable duplicates in it, new customers entered into it, and who is who across systems."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medledger.operators.catalog import current_links
from medledger.operators.components import connected_components
from medledger.operators.ids import assign_ids

PLACE = ["province", "city"]
CUSTOMER = ["customname", *PLACE]


def cleaned_name(name: Column) -> Column:
    """A name without white space of any script and without round brackets; the text inside them stays."""
    return F.regexp_replace(name, r"(?U)[\s()（）]", "")


def master_duplicates(master: DataFrame) -> DataFrame:
    """Pairs of customers of one place whose cleaned names differ by at most one character.

    Two such names have a text in common among themselves and what is left of them without one character.  So each
    distinct name is indexed by those texts, and only names that meet there are compared: no place is compared all
    against all.  Customers of equal names join their pairs last.
    """
    rows = master.where(F.col("province").isNotNull() & F.col("city").isNotNull()).select("id", "customname", *PLACE, cleaned_name("customname").alias("name"))
    rows = rows.where("name <> ''")
    names = rows.select(*PLACE, "name").distinct()
    shorter = F.transform(F.sequence(F.lit(1), F.length("name")), lambda k: F.xxhash64(F.concat(
        F.substring("name", F.lit(1), k - 1), F.substring("name", k + 1, F.length("name")))))
    index = names.select(*PLACE, "name", F.explode(F.array_distinct(F.concat(F.array(F.xxhash64("name")), shorter))).alias("part"))
    near = index.join(index.withColumnRenamed("name", "other"), [*PLACE, "part"]).where("name < other").where(
        F.levenshtein("name", "other", 1) >= 0).select(*PLACE, "name", "other").distinct()
    same = names.select(*PLACE, "name", F.col("name").alias("other"))
    first = rows.select(*PLACE, "name", F.col("id").alias("id_1"), F.col("customname").alias("name_1"))
    second = rows.select(*PLACE, F.col("name").alias("other"), F.col("id").alias("id_2"), F.col("customname").alias("name_2"))
    pairs = near.unionByName(same).join(first, [*PLACE, "name"]).join(second, [*PLACE, "other"])
    pairs = pairs.where((F.col("name") != F.col("other")) | (F.col("id_1") < F.col("id_2")))
    swapped = F.col("id_1") > F.col("id_2")
    return pairs.select(
        F.least("id_1", "id_2").alias("id_a"), F.greatest("id_1", "id_2").alias("id_b"),
        F.when(swapped, F.col("name_2")).otherwise(F.col("name_1")).alias("name_a"),
        F.when(swapped, F.col("name_1")).otherwise(F.col("name_2")).alias("name_b"),
        *PLACE, (F.col("name") != F.col("other")).cast("int").alias("edits"))


def register_customers(located: DataFrame, master: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links of located source customers to master customers, and the master's new rows.

    ``located`` has the resolved rows: ``id`` (the source id), ``customname``, ``province`` and ``city``.  Rows without
    id or name take no part.  A customer is one name, province and city; the master's smallest id of those is its
    own.  New customers are numbered after the master's highest id, by their smallest source id, then by name and place.

    Returns ``master_id, customerid, is_new`` and ``id, customname, province, city, customid``.
    """
    rows = located.where("id IS NOT NULL AND customname IS NOT NULL").select("id", *CUSTOMER).distinct()
    customers = rows.groupBy(*CUSTOMER).agg(F.min("id").alias("customid"))
    known = master.groupBy(*[F.col(c).alias(f"_{c}") for c in CUSTOMER]).agg(F.min("id").alias("master_id"))

    def same(left: DataFrame, prefix: str) -> Column:
        one, two, three = (left[c].eqNullSafe(F.col(f"{prefix}{c}")) for c in CUSTOMER)
        return one & two & three

    matched = customers.join(known, same(customers, "_"), "left").select(*CUSTOMER, "customid", "master_id").checkpoint()
    highest = master.agg(F.max("id")).first()[0] or 0
    order = [F.col("customid"), *[F.col(c).asc_nulls_first() for c in CUSTOMER]]
    new = assign_ids(matched.where("master_id IS NULL").drop("master_id"), order, highest + 1, "new_id").select("new_id", *CUSTOMER, "customid").checkpoint()
    numbered = matched.where("master_id IS NOT NULL").select("master_id", *CUSTOMER, F.lit(False).alias("is_new")).unionByName(
        new.select(F.col("new_id").alias("master_id"), *CUSTOMER, F.lit(True).alias("is_new")))
    numbered = numbered.select("master_id", "is_new", *[F.col(c).alias(f"_{c}") for c in CUSTOMER])
    links = rows.join(numbered, same(rows, "_")).select("master_id", F.col("id").alias("customerid"), "is_new").distinct()
    return links, new.withColumnRenamed("new_id", "id")


def customer_identities(source_ids: DataFrame, located: DataFrame, links: DataFrame, master: DataFrame) -> DataFrame:
    """The business that each source customer belongs to, over all systems.

    ``source_ids`` has the column ``id``, ``located`` the resolved rows of those ids.  A source id belongs to the master
    of its current link, and all customers of one name, province and city (none of them null or empty) are one business;
    chains of any length count.  Each name and place is a node of its own that its customers are tied to, so a common
    one takes as many rows as it has customers, not pairs.

    Returns ``customerid``, ``business`` (its smallest source id), ``master_id`` of the link, and ``sources`` and
    ``masters``, the numbers of source ids and master ids in the business.  Several masters are to be merged.
    """
    own = source_ids.where("id IS NOT NULL").select(F.col("id").alias("customerid")).distinct()
    linked = own.join(current_links(links), "customerid", "left").withColumnRenamed("pcd_id", "master_id")

    def node(kind: str, value: Column) -> Column:
        return F.concat(F.lit(kind), value.cast("string"))

    def named(rows: DataFrame, who: Column) -> DataFrame:
        full = rows.where(" AND ".join(f"{c} <> ''" for c in CUSTOMER))
        return full.select(who.alias("a"), node("place:", F.to_json(F.array(*CUSTOMER))).alias("b"))

    source, of_master = node("source:", F.col("customerid")), node("master:", F.col("master_id"))
    edges = linked.select(source.alias("a"), F.coalesce(of_master, source).alias("b")).unionByName(
        named(located.where("id IS NOT NULL"), node("source:", F.col("id")))).unionByName(named(master, node("master:", F.col("id"))))
    members = connected_components(edges).checkpoint()
    is_source = F.col("node").startswith("source:")
    businesses = members.groupBy("component").agg(
        F.min(F.when(is_source, F.substring("node", 8, 2**31 - 1))).alias("business"),
        F.count(F.when(is_source, 1)).alias("sources"), F.count(F.when(F.col("node").startswith("master:"), 1)).alias("masters"))
    found = members.where(is_source).join(businesses, "component").select(F.substring("node", 8, 2**31 - 1).alias("customerid"), "business", "sources", "masters")
    return linked.join(found, "customerid").select("customerid", "business", "master_id", "sources", "masters")
