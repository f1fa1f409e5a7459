"""File sinks: whole-table and per-partition ORC loads, CSV appends and catalog registration.

Writes stay parallel: one task per input partition writes its own files, and
a partitioned load replaces only the partitions present in the data
(``partitionOverwriteMode=dynamic``), so reloading a month leaves every other
month untouched and a rerun of the same load gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


#: Table property that marks the tables created here.
OWN = "medledger.registered"


def _ddl_columns(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def register_table(
    spark: SparkSession, name: str, schema: StructType, path: str, fmt: str = "orc",
    partition_cols: list[str] | None = None, options: dict[str, str] | None = None,
) -> bool:
    """Create an external catalog table over ``path``, or re-point one registered at another location.

    Returns whether the table was (re)created, in which case the caller
    registers the partitions already under ``path``.  Only an external table
    that this function created is ever re-pointed, which leaves its files; any
    other table of that name is an error.
    """
    if spark.catalog.tableExists(name):
        if _detail(spark, name, "Location").rstrip("/") in (path.rstrip("/"), "file:" + path.rstrip("/")):
            return False
        if _detail(spark, name, "Type") != "EXTERNAL" or f"{OWN}=true" not in _detail(spark, name, "Table Properties"):
            raise ValueError(f"table {name} exists at another location and was not created here")
        spark.sql(f"DROP TABLE {name}")
    parts = partition_cols or []
    data_cols = [f for f in schema.fields if f.name not in parts]
    part_cols = [schema[p] for p in parts]
    ddl = _ddl_columns(StructType(data_cols + part_cols))
    sql = f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING {fmt}"
    if options:
        opts = ", ".join("'{}' '{}'".format(k, v.replace("\\", "\\\\")) for k, v in options.items())
        sql += f" OPTIONS ({opts})"
    if parts:
        sql += " PARTITIONED BY (" + ", ".join(f"`{p}`" for p in parts) + ")"
    sql += f" LOCATION '{path}' TBLPROPERTIES ('{OWN}'='true')"
    spark.sql(sql)
    return True


def _detail(spark: SparkSession, name: str, field: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    return next((r.data_type for r in reversed(rows) if r.col_name == field), "")


def overwrite_table(df: DataFrame, path: str, fmt: str = "orc", files: int | None = None) -> None:
    """Replace everything at ``path``.

    ``files`` fixes the number of output files.  It repartitions rather than
    coalesces, so the stage computing ``df`` keeps its parallelism and only the
    final write narrows.
    """
    out = df.repartition(files) if files else df
    out.write.mode("overwrite").format(fmt).save(path)


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str], fmt: str = "orc") -> None:
    """Replace the partitions present in ``df`` and leave the others.

    Rows go through a ``rebalance`` on the partition columns: each task writes
    one partition folder rather than one file per partition per task, and
    adaptive execution splits a large partition value over several tasks and
    merges small ones, without a sampling pass over the data.
    """
    (
        df.hint("rebalance", *partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .format(fmt)
        .save(path)
    )


def load_partitioned(
    spark: SparkSession, df: DataFrame, table: str, path: str, partition_cols: list[str], fmt: str = "orc"
) -> DataFrame:
    """Load ``df`` into the partitions it covers, register them in the catalog and return the table."""
    register_table(spark, table, df.schema, path, fmt, partition_cols)
    overwrite_partitions(df, path, partition_cols, fmt)
    spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def append_partitions(df: DataFrame, path: str, partition_cols: list[str], fmt: str = "csv", **options) -> None:
    """Append rows under their partition folders (for CSV: headerless by default)."""
    writer = df.write.mode("append").partitionBy(*partition_cols).format(fmt)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save(path)


def text_table_create(
    spark: SparkSession, name: str, schema: StructType, partition: str, path: str, sep: str = "\t"
) -> None:
    """Create a partitioned, delimited text table (CSV source with a custom separator)."""
    register_table(spark, name, schema, path, "csv", [partition], {"sep": sep, "header": "false"})


#: Characters that a field of a text table cannot hold, and what stands for them; the backslash is first in, last out.
_ESCAPES = {"\\": "\\\\", "\t": "\\t", "\n": "\\n", "\r": "\\r"}
_NULL = "\\N"
_PLAIN_TEXT = {"sep": "\t", "header": "false", "quote": "", "escape": "\0", "nullValue": "", "emptyValue": "", "lineSep": "\n",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _escaped(text: Column) -> Column:
    for plain, code in _ESCAPES.items():
        text = F.replace(text, F.lit(plain), F.lit(code))
    return F.coalesce(text, F.lit(_NULL))


def _unescaped(text: Column) -> Column:
    """Undo ``_escaped``: pieces between escaped backslashes hold the other codes only."""
    def plain(piece: Column) -> Column:
        for char, code in list(_ESCAPES.items())[1:]:
            piece = F.replace(piece, F.lit(code), F.lit(char))
        return piece

    text = F.coalesce(text, F.lit(""))  # an empty field is read as null
    joined = F.array_join(F.transform(F.split(text, r"\\\\", -1), plain), "\\")
    return F.when(text != _NULL, joined)


def archive_as_text(spark: SparkSession, df: DataFrame, name: str, path: str, partition: str) -> DataFrame:
    """Replace the partitions of ``df`` in a tab-delimited text table, register them, and return the view ``name``.

    Every record is one line: tabs, line breaks and backslashes in values are written as \\t, \\n, \\r and \\\\, null
    as \\N.  The table ``name``_lines holds the lines' fields as they are; the view ``name`` gives the values back with
    their types.  ``df`` has columns of types that survive a cast to text.
    """
    fields = [f for f in df.schema.fields if f.name != partition]
    lines = df.select(*[_escaped(F.col(f"`{f.name}`").cast("string")).alias(f.name) for f in fields], F.col(partition).cast("string").alias(partition))
    table = f"{name}_lines"
    register_table(spark, table, lines.schema, path, "csv", [partition], _PLAIN_TEXT)
    lines.hint("rebalance", partition).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).options(**_PLAIN_TEXT).csv(path)
    spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)
    read = spark.table(table)
    values = read.select(*[_unescaped(F.col(f"`{f.name}`")).cast(f.dataType).alias(f.name) for f in fields], partition)
    values.createOrReplaceTempView(name.split(".")[-1])
    return spark.table(name.split(".")[-1])
