"""Product catalog and wholesale-line conforming: code lookups joined onto fact-like rows.

Lookup tables (makers, classes, dosage forms, customer and product maps) are
master data keyed by code, so each lookup is a single left or inner join
that adaptive execution can broadcast when the table is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATALOG_COLUMNS = [
    "id", "approvedno", "goodsname", "goodsspetype", "vendor_name", "gdtype", "classid", "goodsbusname",
    "goodsunit", "prodarea", "barcode", "formula_name", "nt_priceflag", "ephedrineflag", "englishname",
    "brand", "otcflag", "drug_purpose",
]


def goods_catalog(goods: DataFrame, vendors: DataFrame, classes: DataFrame, formulas: DataFrame) -> DataFrame:
    """The 18-column product catalog: maker, class and dosage-form names looked up by code.

    ``goods`` carries ``vendorid``, ``classid`` and ``formulaid`` codes; a code
    with no lookup row gives a null name.  ``classid`` is truncated to an integer.
    """
    v = vendors.select(F.col("id").alias("_vid"), "vendor_name")
    c = classes.select(F.col("id").alias("_cid"), "gdtype")
    f = formulas.select(F.col("id").alias("_fid"), "formula_name")
    out = (
        goods.join(v, goods["vendorid"] == F.col("_vid"), "left")
        .join(c, goods["classid"] == F.col("_cid"), "left")
        .join(f, goods["formulaid"] == F.col("_fid"), "left")
    )
    return out.withColumn("classid", F.col("classid").try_cast("int")).select(*CATALOG_COLUMNS)


SALES_COLUMNS = ["id", "sdate", "goodsid", "customerid", "accountid", "productnumber", "amount", "is_gift"]


def current_links(links: DataFrame) -> DataFrame:
    """One master id per linked customer id: the most recent link, of equally recent ones the greatest id."""
    return links.where(F.col("customerid").isNotNull()).groupBy("customerid").agg(
        F.max_by("master_id", F.struct("linked_at", "master_id")).alias("pcd_id")
    )


def conform_sales(lines: DataFrame, customer_map: DataFrame, goods_map: DataFrame, month: str | None = None) -> DataFrame:
    """Map wholesale lines to master customers and own products.

    ``lines`` has id, sdate (yyyyMMdd), goodsid, customerid, accountid,
    productnumber and amount; ``customer_map`` (customerid, pcd_id);
    ``goods_map`` (bus_goodsid, ownproduct_id, quantity).  Lines of products
    without a mapping are dropped; customers without one get id 0.  The sold
    count is multiplied by the map's quantity.  is_gift is 1 when
    ``amount / count * quantity < 1`` on the unconverted count, else 0 (a zero
    count included).  ``month`` (yyyyMM) takes the lines of one month only.
    """
    rows = lines.where(F.substring("sdate", 1, 6) == month) if month else lines
    cm = customer_map.select(F.col("customerid").alias("_cust"), "pcd_id")
    gm = goods_map.select(F.col("bus_goodsid").alias("_bus"), "ownproduct_id", "quantity")
    joined = rows.join(cm, rows["customerid"] == F.col("_cust"), "left").join(gm, rows["goodsid"] == F.col("_bus"))
    unit_value = F.try_divide(F.col("amount"), F.col("productnumber")) * F.col("quantity")
    return joined.select(
        "id", "sdate",
        F.col("ownproduct_id").cast("string").alias("goodsid"),
        F.coalesce(F.col("pcd_id"), F.lit(0)).cast("bigint").alias("customerid"),
        "accountid",
        (F.col("productnumber") * F.col("quantity")).alias("productnumber"),
        "amount",
        F.when(unit_value < 1, F.lit(1)).otherwise(F.lit(0)).alias("is_gift"),
    )
