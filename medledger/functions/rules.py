"""Rule tables as data: customer classes per source system and sales channels.

Both tables are small and fixed, so jobs join them by broadcast: their size
does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TRADE, MEDICAL, SECOND_TIER, THIRD_TIER, INDUSTRY = "商业", "医疗机构", "二终端", "三终端", "工业"
OTHER_CLASS = "其他"

# Customer class of each source system's type codes, matched as exact text after trimming.
# system -> {class: codes}
CUSTOMER_CLASS_RULES: dict[str, dict[str, tuple[str, ...]]] = {
    "1000": {
        TRADE: ("1", "10"),
        MEDICAL: ("2", "8", "9"),
        SECOND_TIER: ("4",),
        THIRD_TIER: ("3", "5", "6", "7", "11", "16", "17"),
        INDUSTRY: ("12",),
    },
    "2000": {
        TRADE: ("23",),
        MEDICAL: ("28",),
        SECOND_TIER: ("24",),
        THIRD_TIER: ("22", "25", "26", "27"),
    },
    "3000": {
        TRADE: ("经营企业",),
        MEDICAL: ("医疗机构",),
        INDUSTRY: ("生产企业",),
    },
    "4000": {
        TRADE: ("2",),
        MEDICAL: ("0", "1", "4", "7", "8"),
        THIRD_TIER: ("3", "5", "6", "9", "10", "11"),
    },
    "n5000": {
        TRADE: ("批发企业",),
        MEDICAL: ("医疗机构",),
        THIRD_TIER: ("乡卫生院", "农村诊所", "零售及连锁"),
        INDUSTRY: ("生产企业",),
    },
    "6000": {
        TRADE: ("7",),
        MEDICAL: ("3", "4"),
        SECOND_TIER: ("1",),
        THIRD_TIER: ("2", "5", "6", "8", "9"),
    },
    "7000": {
        TRADE: ("0",),
        MEDICAL: ("1", "2"),
        THIRD_TIER: ("3", "4"),
        INDUSTRY: ("5",),
    },
}

SOURCE_SYSTEMS = ("1000", "2000", "3000", "4000", "n5000", "6000", "7000")

RETAIL, CHAINS, MEDICAL_CHANNEL, TRADE_TRANSFER = "终端板块", "连锁板块", "医疗板块", "商业调拨"

# Sales channel of a party's business type, matched as exact text; anything else is trade transfer.
CHANNEL_RULES: dict[str, tuple[str, ...]] = {
    RETAIL: ("零售", "商业零售", "农村药店", "农村诊所"),
    CHAINS: ("零售及连锁",),
    MEDICAL_CHANNEL: ("医疗机构", "医院", "卫生院", "乡卫生院"),
}


def class_rules_frame(spark: SparkSession) -> DataFrame:
    """Rule rows ``(system, code, class)`` for a broadcast join."""
    rows = [
        (system, code, cls)
        for system, classes in CUSTOMER_CLASS_RULES.items()
        for cls, codes in classes.items()
        for code in codes
    ]
    return spark.createDataFrame(rows, "system STRING, code STRING, class STRING")


def channel_of(business_type: Column) -> Column:
    """Sales channel of a business type; padded, empty or null values fall to trade transfer."""
    expr = None
    for channel, types in CHANNEL_RULES.items():
        cond = business_type.isin(*types)
        expr = F.when(cond, channel) if expr is None else expr.when(cond, channel)
    return expr.otherwise(TRADE_TRANSFER)
