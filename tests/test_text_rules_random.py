"""Address and text rules on seeded random strings, against a direct model of each rule."""

import random

from pyspark.sql import functions as F

from medledger.functions import text
from medledger.functions.rules import CUSTOMER_CLASS_RULES, OTHER_CLASS
from medledger.operators import customers as cu

MUNICIPALITIES = ("北京市", "重庆市", "天津市", "上海市")
BREAKS = "\n\r\u0085\u2028\u2029"
# Pieces the random addresses are made of; '𠀀' lies outside the basic plane.
PIECES = ["省", "市", "区", "县", "江苏", "南京", "路", "1号", " ", "\t", "\n", "𠀀", "（", "）", "a"] + list(MUNICIPALITIES)


def model_city(a):
    if a is None:
        return None
    for m in MUNICIPALITIES:
        rest = a[len(m):]
        if a.startswith(m) and rest and not any(c in rest for c in BREAKS):
            p = a.find("区")
            return a[3:p + 1] if p > 2 else a[:3]
    p = a.find("市")
    if p > 0:
        t = a[:p + 1]
        q = t.find("省")
        return t[q + 1:] if q > 0 else t
    return None


def model_locality(a):
    if a is None:
        return None
    for m in "市区县":
        p = a.find(m)
        if p > 0:
            loc = a[:p + 1]
            q = loc.find("省")
            return loc[q + 1:] if q > 0 else loc
    return None


def model_parts(a):
    if a is None or "省" not in a:
        return None
    parts = a.split("省")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def model_before(a):
    if a is None:
        return None
    p = a.find("省")
    return a[:p] if p > 0 else None


def model_trim(s):
    if s is None:
        return None
    i, j = 0, len(s)
    while i < j and s[i] <= " ":
        i += 1
    while j > i and s[j - 1] <= " ":
        j -= 1
    return s[i:j]


def _addresses(n=400, seed=11):
    rng = random.Random(seed)
    out = [None, "", "省", "市", "省省", "北京市", "上海市\n区"]
    for _ in range(n):
        out.append("".join(rng.choice(PIECES) for _ in range(rng.randint(1, 9))))
    return out


def test_address_rules_match_model(spark):
    addrs = _addresses()
    df = spark.createDataFrame([(i, a) for i, a in enumerate(addrs)], "i INT, a STRING")
    rows = df.select(
        "i",
        text.extract_city(F.col("a")).alias("city"),
        text.extract_locality(F.col("a")).alias("loc"),
        text.split_province(F.col("a")).alias("parts"),
        text.before_province(F.col("a")).alias("before"),
        text.normalize_brackets(F.col("a")).alias("brackets"),
    ).collect()
    for r in rows:
        a = addrs[r.i]
        assert r.city == model_city(a), (a, r.city)
        assert r.loc == model_locality(a), (a, r.loc)
        assert r.parts == model_parts(a), (a, r.parts)
        assert r.before == model_before(a), (a, r.before)
        want = None if a is None else model_trim(a).replace("（", "(").replace("）", ")")
        assert r.brackets == want, (a, r.brackets)


def test_classification_matches_rules(spark):
    rng = random.Random(5)
    codes = [c for rules in CUSTOMER_CLASS_RULES.values() for cs in rules.values() for c in cs] + ["99", "x", ""]
    rows = []
    for i in range(300):
        system = rng.choice(list(CUSTOMER_CLASS_RULES) + ["9000"])
        code = rng.choice(codes)
        padded = rng.choice(["", " ", "\t", "\u0001"]) + code + rng.choice(["", " ", "\n"])
        rows.append((i, system, rng.choice([str(i), None]), rng.choice([padded, None])))
    df = spark.createDataFrame(rows, "i INT, system STRING, source_id STRING, type_code STRING")
    got = {r.i: r["class"] for r in cu.with_class(df, "system", "source_id", "type_code").collect()}
    for i, system, source_id, type_code in rows:
        if type_code is None or source_id is None:
            want = ""
        else:
            code = model_trim(type_code)
            want = next((cls for cls, cs in CUSTOMER_CLASS_RULES.get(system, {}).items() if code in cs), OTHER_CLASS)
        assert got[i] == want, (system, type_code, got[i])
