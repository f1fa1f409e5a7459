"""Delimited text lines split into trimmed, typed fields by a declared schema.

Splitting is done with column expressions rather than a CSV parser, so a
field keeps quotes and other characters as they are; only leading and
trailing spaces go, and an empty field (before or after trimming) is null.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def split_fields(lines: DataFrame, fields: list[tuple[str, str]], sep: str = "|", col: str = "value") -> DataFrame:
    """Parse ``lines[col]`` into ``fields`` (name, Spark SQL type); missing trailing fields are null."""
    parts = F.split(F.col(col), re.escape(sep), -1)
    out = []
    for i, (name, typ) in enumerate(fields):
        raw = F.regexp_replace(F.regexp_replace(F.get(parts, i), r"^ +", ""), r" +\z", "")
        val = F.nullif(raw, F.lit(""))
        out.append((val if typ.lower() == "string" else val.try_cast(typ)).alias(name))
    return lines.select(*out)


def delimited_text_scan(spark: SparkSession, path: str, fields: list[tuple[str, str]], sep: str = "|") -> DataFrame:
    """Read delimited text files under ``path``."""
    return split_fields(spark.read.text(path), fields, sep)
