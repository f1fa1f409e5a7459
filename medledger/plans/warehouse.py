"""Warehouse jobs: the sales and purchase star schema, its dimensions and loads.

``warehouse_build`` is the flagship: it builds the signed fact, writes it
partitioned by month (replacing only the months present and registering them
in the catalog), and writes the party and goods dimensions beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger import session
from medledger.functions import dates, measures, text
from medledger.operators import warehouse as wh
from medledger.plans.customers import normalize_brackets as clean_goods
from medledger.sources import files
from medledger.sources.tables import Tables

DB = "medledger"
DEFAULT_MONTH = "2019-08"
DEFAULT_CUTOFF = "2018-01-01"


def _fact(spark: SparkSession, data_dir: str, one_per_lot: bool = False) -> DataFrame:
    t = Tables(spark, data_dir)
    return wh.sale_fact(t.ledger, t.stock, t.parties, one_per_lot)


def warehouse_build(spark: SparkSession, data_dir: str, months: list[str] | None = None) -> DataFrame:
    """Build the fact, load it by month, write the party and goods dimensions; return the loaded months.

    With ``months`` (yyyy-MM) only the movements of those months are read and
    only their partitions are replaced, also by nothing where a month is empty.
    """
    t = Tables(spark, data_dir)
    session.catalog_database(spark, DB)
    table, path = f"{DB}.sale_fact", session.table_path(spark, "sale_fact")
    files.overwrite_table(wh.party_dimension(t.parties), session.table_path(spark, "party_dim"))
    files.overwrite_table(wh.goods_dimension(t.goods, t.unit_rates), session.table_path(spark, "goods_dim"))
    if months is not None:
        for month in months:
            rows = wh.sale_fact(t.ledger, t.stock, t.parties, months=[month]).drop("cfr_month")
            load_month(spark, rows, month, table, path, "cfr_month")
        wanted = F.col("cfr_month").isin([month.replace("-", "") for month in months])
        return spark.table(table).where(wanted).select(*wh.FACT_COLUMNS)
    loaded = files.load_partitioned(spark, wh.sale_fact(t.ledger, t.stock, t.parties), table, path, ["cfr_month"])
    # The table keeps months other loads wrote; this load's rows are those of its own months.
    # There is one row per calendar month, however large the ledger, so the list goes to the fact and not the fact to it.
    months = t.ledger.where(F.col("saletype").isin(*wh.MOVEMENT_TYPES)).select(
        dates.ym_compact(F.col("day")).alias("cfr_month")
    ).distinct()
    return loaded.join(F.broadcast(months), "cfr_month", "left_semi").select(*wh.FACT_COLUMNS)


def refresh_sale_fact(spark: SparkSession, data_dir: str, loaded_until: str = "2019-10-01 00:00:00") -> DataFrame:
    """Bring the fact up to date after the load that ended at ``loaded_until``; return the rows of the months it rebuilt.

    Only months that new or late ledger entries change are built and replaced; all others stay as they are.
    """
    t = Tables(spark, data_dir)
    session.catalog_database(spark, DB)
    months = wh.stale_months(t.ledger, loaded_until)
    rows = wh.sale_fact(t.ledger, t.stock, t.parties, months=months)
    if not months:
        return rows
    table, path = f"{DB}.sale_fact", session.table_path(spark, "sale_fact")
    values = [month.replace("-", "") for month in months]
    created = files.register_table(spark, table, rows.schema, path, "orc", ["cfr_month"])
    files.overwrite_partitions(rows, path, ["cfr_month"])
    if created:
        spark.catalog.recoverPartitions(table)
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS " + " ".join(f"PARTITION (cfr_month='{v}')" for v in values))
    spark.catalog.refreshTable(table)
    return spark.table(table).where(F.col("cfr_month").isin(values)).select(*wh.FACT_COLUMNS)


def sale_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The signed fact without writing it."""
    return _fact(spark, data_dir)


def monthly_sale_fact(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Load one month, unsigned, into partition dt=yyyyMM of the monthly fact table; return that month."""
    t = Tables(spark, data_dir)
    session.catalog_database(spark, DB)
    rows = wh.monthly_sale_fact(t.ledger, t.stock, month)
    table = load_month(spark, rows, month, f"{DB}.monthly_sale_fact", session.table_path(spark, "monthly_sale_fact"))
    return table.where(F.col("dt") == month.replace("-", "")).drop("dt")


def load_month(spark: SparkSession, rows: DataFrame, month: str, table: str, path: str, column: str = "dt") -> DataFrame:
    """Replace partition ``column``=yyyyMM of ``month`` with ``rows`` and register it if missing."""
    dt = month.replace("-", "")
    with_dt = rows.withColumn(column, F.lit(dt))
    created = files.register_table(spark, table, with_dt.schema, path, "orc", [column])
    # The month's own folder is replaced as a whole, so a month that is now empty becomes empty.
    rows.hint("rebalance").write.mode("overwrite").orc(f"{path}/{column}={dt}")
    if created:
        spark.catalog.recoverPartitions(table)
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({column}='{dt}')")
    spark.catalog.refreshTable(table)
    return spark.table(table)


def orc_partition_load(spark: SparkSession, data_dir: str, reload: str | None = DEFAULT_MONTH) -> DataFrame:
    """Load every ledger month into its own dt partition, then replace one month again.

    All months are loaded in one pass over the ledger: dynamic partition
    overwrite replaces exactly the months present, and the partitions are
    registered in the catalog.  ``reload`` (yyyy-MM) is then loaded once more
    on its own, which replaces that partition rather than adding to it.
    """
    t = Tables(spark, data_dir)
    session.catalog_database(spark, DB)
    table = f"{DB}.monthly_fact_by_month"
    path = session.table_path(spark, "monthly_fact_by_month")
    facts = wh.monthly_sale_facts(t.ledger, t.stock)
    out = files.load_partitioned(spark, facts.withColumn("dt", F.col("cfr_month")), table, path, ["dt"])
    if reload:
        out = load_month(spark, wh.monthly_sale_fact(t.ledger, t.stock, reload), reload, table, path)
    months = t.ledger.where(F.col("day").isNotNull()).select(dates.ym_compact(F.col("day")).alias("dt")).distinct()
    return out.join(months, "dt", "left_semi").select(*wh.MONTHLY_FACT_COLUMNS, "dt")


def keyed_extract(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Overwrite the keyed ledger extract as ORC files and return it."""
    t = Tables(spark, data_dir)
    path = session.table_path(spark, "ledger_extract")
    files.overwrite_table(wh.keyed_extract(t.ledger, cutoff), path)
    return spark.read.orc(path)


def keyed_stock_extract(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Overwrite the stock extract and the cleaned customer and goods lists as ORC files; return the stock extract."""
    t = Tables(spark, data_dir)
    customers = t.parties.where(F.col("side") == "customer").select(
        F.col("id").alias("customerid"), text.normalize_brackets(F.col("name")).alias("customername"),
        text.normalize_brackets(F.col("business_type")).alias("customertype"))
    files.overwrite_table(customers, session.table_path(spark, "customer_extract"))
    files.overwrite_table(clean_goods(spark, data_dir), session.table_path(spark, "goods_extract"))
    path = session.table_path(spark, "stock_extract")
    files.overwrite_table(wh.keyed_stock_extract(t.stock, cutoff), path)
    return spark.read.orc(path)


def goods_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return wh.goods_dimension(t.goods, t.unit_rates)


def orc_overwrite(spark: SparkSession, data_dir: str, files_count: int = 1) -> DataFrame:
    """Replace the goods dimension's ORC folder as a whole (one file by default) and read it back."""
    path = session.table_path(spark, "goods_dimension")
    files.overwrite_table(goods_dimension(spark, data_dir), path, files=files_count)
    return spark.read.orc(path)


def party_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.party_dimension(Tables(spark, data_dir).parties)


def largest_pack_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return wh.largest_pack_unit(t.goods, t.unit_rates)


def sale_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return wh.sale_detail(
        wh.sale_fact(t.ledger, t.stock, t.parties),
        wh.goods_dimension(t.goods, t.unit_rates),
        wh.party_dimension(t.parties),
    )


def closing_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.closing_calendar(Tables(spark, data_dir).stock)


def month_end_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.month_end_stock(Tables(spark, data_dir).stock)


def attach_stock_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return wh.attach_stock_levels(t.ledger, t.stock)


def attach_lot_supplier(spark: SparkSession, data_dir: str, one_per_lot: bool = False) -> DataFrame:
    t = Tables(spark, data_dir)
    rows = t.ledger.select("saledtlid", "saletype", "goodsid", "lots", "batch")
    out = wh.attach_lot_supplier(rows, t.ledger, t.parties, one_per_lot)
    return out.select("saledtlid", "saletype", "goodsid", "lots", "batch", "suppliername")


def classify_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.party_channels(Tables(spark, data_dir).parties)


def normalize_ledger(spark: SparkSession, data_dir: str, signed: bool = True, truncate_money: bool = True) -> DataFrame:
    return wh.normalize_ledger(Tables(spark, data_dir).ledger, signed, truncate_money)


def normalize_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.normalize_stock(Tables(spark, data_dir).stock)


def filter_movements(
    spark: SparkSession, data_dir: str, types=wh.MOVEMENT_TYPES, start: str = "2019-07-01", end: str = "2019-10-01"
) -> DataFrame:
    return wh.filter_movements(Tables(spark, data_dir).ledger, types, start, end)


def add_row_key(spark: SparkSession, data_dir: str, sep: str = "") -> DataFrame:
    """Stock rows with a key of goods, warehouse, lot, batch and day joined by ``sep``."""
    stock = Tables(spark, data_dir).stock
    key = text.joined_key(
        [
            F.col("goodsid").cast("string"), F.col("warehouseid").cast("string"),
            F.col("lots"), F.col("batch"), dates.ymd(F.col("day")),
        ],
        sep,
    )
    return stock.select(key.alias("rowkey"), *stock.columns)


def add_date_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date, month and previous-month keys of every distinct ledger day."""
    days = Tables(spark, data_dir).ledger.select("day").distinct()
    d = F.col("day")
    return days.select(
        d, dates.ymd(d).alias("ymd"), dates.ym(d).alias("ym"),
        dates.ym_compact(d).alias("ym_compact"), dates.previous_ym(d).alias("last_ym"),
    )


def coerce_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    ledger = Tables(spark, data_dir).ledger
    return ledger.select(
        "saledtlid",
        measures.trunc_int(F.col("qty")).alias("qty_int"),
        F.col("qty").cast("double").alias("qty_double"),
        measures.negate_int(measures.trunc_int(F.col("qty"))).alias("qty_neg"),
        measures.trunc_int(F.col("amount")).alias("amount_int"),
    )


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All movements in one global order: product, then movement id, nulls first.

    A global sort range-partitions on both keys, so a product holding a large
    share of the rows still spreads over several tasks by movement id.
    """
    ledger = Tables(spark, data_dir).ledger
    return ledger.select("saledtlid", "goodsid", "saletype", "day", "qty", "amount").orderBy(
        F.col("goodsid").asc_nulls_first(), F.col("saledtlid").asc_nulls_first()
    )


def first_rows(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The n largest movements by amount; a top-k per task, then a merge of k rows per task."""
    ledger = Tables(spark, data_dir).ledger
    return (
        ledger.select("saledtlid", "goodsid", "saletype", "day", "amount")
        .orderBy(F.col("amount").desc_nulls_last(), F.col("saledtlid").asc())
        .limit(n)
    )


def channel_month_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net sales quantity and money per channel and month."""
    t = Tables(spark, data_dir)
    return wh.channel_month_sales(t.ledger, t.parties)


def approx_buyers_per_goods_month(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct buyers per product and month (HyperLogLog++, ``rsd`` relative error)."""
    sales = Tables(spark, data_dir).ledger.where(F.col("saletype") == wh.SALE)
    return sales.groupBy("goodsid", dates.ym(F.col("day")).alias("month")).agg(
        F.approx_count_distinct("customerid", rsd).alias("buyers")
    )
