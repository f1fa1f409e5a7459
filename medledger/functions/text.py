"""Text expressions for ids, addresses and names.

Address markers: 省 (province), 市 (city), 区 (district), 县 (county).  A
marker is *found* when its first occurrence is after the first character,
that is ``instr(text, marker) > 1``.  All positions here are Spark's, which
count from 1.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PROVINCE, CITY, DISTRICT, COUNTY = "省", "市", "区", "县"

# The four municipalities, whose districts stand in for cities.
MUNICIPALITIES = ("北京市", "重庆市", "天津市", "上海市")

# Characters that end a line for a regular expression's dot, as Java regex escapes.
_LINE_BREAKS = r"\n\r\u0085\u2028\u2029"


def control_trim(c: Column) -> Column:
    """Remove leading and trailing characters up to U+0020 (spaces, tabs, control characters)."""
    return F.regexp_replace(F.regexp_replace(c, r"^[\x00-\x20]+", ""), r"[\x00-\x20]+\z", "")


def blank_to_null(c: Column) -> Column:
    """Exactly '' becomes null; values of spaces stay."""
    return F.nullif(c, F.lit(""))


def fill_from(c: Column, fallback: Column) -> Column:
    """``c``, or ``fallback`` where ``c`` is null (an empty value is kept)."""
    return F.coalesce(c, fallback)


def prefixed_id(system: Column, source_id: Column) -> Column:
    """System code followed by the source id; null when the id is null."""
    return F.concat(system, source_id)


def normalize_brackets(c: Column) -> Column:
    """Trim control characters and turn full-width round brackets into ASCII ones."""
    return F.translate(control_trim(c), "（）", "()")


def _found(text: Column, marker: str) -> Column:
    return F.instr(text, marker) > 1


def _through(text: Column, marker: str) -> Column:
    """Text up to and including the first ``marker``."""
    return F.substring(text, F.lit(1), F.instr(text, marker))


def _after(text: Column, marker: str) -> Column:
    """Text after the first ``marker``."""
    return F.substring(text, F.instr(text, marker) + 1, F.lit(1 << 30))


def drop_province_prefix(text: Column) -> Column:
    """Drop everything through a found 省."""
    return F.when(_found(text, PROVINCE), _after(text, PROVINCE)).otherwise(text)


def extract_city(address: Column) -> Column:
    """First-pass city from an address.

    An address that starts with a municipality and continues on the same line
    gives the text after that 市 through the first 区, or the municipality when
    there is no 区.  Any other address gives the text through the first found
    市, minus anything through a found 省; null when 市 is not found.
    """
    municipal = address.rlike(
        "^(?:" + "|".join(MUNICIPALITIES) + ")[^" + _LINE_BREAKS + r"]+\z"
    )
    district_pos = F.instr(address, DISTRICT)
    municipal_city = F.when(
        district_pos > 3, F.substring(address, F.lit(4), district_pos - 3)
    ).otherwise(F.substring(address, 1, 3))
    through_city = _through(address, CITY)
    general_city = F.when(_found(address, CITY), drop_province_prefix(through_city))
    return F.when(address.isNull(), F.lit(None).cast("string")).when(
        municipal, municipal_city
    ).otherwise(general_city)


def extract_locality(address: Column) -> Column:
    """Fallback place: through the first found 市, else 区, else 县; then drop a province prefix."""
    locality = (
        F.when(_found(address, CITY), _through(address, CITY))
        .when(_found(address, DISTRICT), _through(address, DISTRICT))
        .when(_found(address, COUNTY), _through(address, COUNTY))
    )
    return drop_province_prefix(locality)


def split_province(address: Column) -> Column:
    """Pieces between occurrences of 省, trailing empty pieces removed; null without 省."""
    stripped = F.regexp_replace(address, PROVINCE + r"+\z", "")
    pieces = F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, PROVINCE, -1)
    )
    return F.when(F.instr(address, PROVINCE) > 0, pieces)


def before_province(address: Column) -> Column:
    """Text before the first 省 when that 省 is after the first character, else null."""
    return F.when(
        _found(address, PROVINCE), F.substring(address, F.lit(1), F.instr(address, PROVINCE) - 1)
    )


def joined_key(parts: list[Column], sep: str = "") -> Column:
    """Parts joined with ``sep``; null when any part is null (unlike ``concat_ws``)."""
    out: list[Column] = []
    for i, p in enumerate(parts):
        if i and sep:
            out.append(F.lit(sep))
        out.append(p)
    return F.concat(*out)
