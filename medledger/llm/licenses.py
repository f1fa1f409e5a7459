"""Licence notices in texts, by word-pair similarity to licence templates.

Lines, paragraphs and the whole text are normalised (lower case, only letters
and digits) and compared to each template by the Dice coefficient of their sets
of neighbouring word pairs.  The coefficient of two sets is at most twice the
smaller size over the sum of both, so templates of too different a size are
never compared.  A part must also share two thirds or so of a template's pairs,
so it holds one of any third of them; most of a text holds none of the longest
and is compared to no template.
"""

from __future__ import annotations

import json
import re
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Common notices and licence texts by SPDX identifier.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions: The above copyright notice and this permission notice shall be included in all "
            "copies or substantial portions of the Software."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the "
                         "GNU General Public License as published by the Free Software Foundation, either version 3 of "
                         "the License, or (at your option) any later version."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-3-Clause", "Released under the 3-Clause BSD License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
                "MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
]


def _word_pairs(text: str) -> list[str]:
    found = re.findall(r"[^\W_]+", text.lower())
    return sorted({f"{a} {b}" for a, b in zip(found, found[1:], strict=False)})


def _pairs(words: Column) -> Column:
    return F.array_distinct(F.zip_with(F.slice(words, F.lit(1), F.size(words) - 1), F.slice(words, F.lit(2), F.size(words)),
                                       lambda a, b: F.concat(a, F.lit(" "), b)))


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", threshold: float = 0.8,
                  templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """Parts of each whole text that match a licence template.

    Returns ``<id_column>, part`` (``line``, ``paragraph``: lines up to a blank one, or ``text``), ``position`` (of
    the part among its kind, from 0), ``license`` (of the best template; ties go to the identifier last in order)
    and ``dice``, its coefficient, at least ``threshold``.  Null, empty and one-word texts match nothing; repeated
    rows give repeated results; other columns of ``docs`` play no part.
    """
    known = [{"license": name, "pairs": pairs, "size": len(pairs)}
             for name, text in templates or TEMPLATES if (pairs := _word_pairs(text))]
    if not known:
        raise ValueError("no template holds two words")
    low = min(t["size"] for t in known) * threshold / (2 - threshold)
    high = max(t["size"] for t in known) * (2 - threshold) / threshold
    telling = sorted({pair for t in known for pair in sorted(t["pairs"], key=len, reverse=True)[
        :t["size"] - ceil(t["size"] * threshold / (2 - threshold) - 1e-9) + 1]})
    catalog = F.from_json(F.lit(json.dumps(known)), "array<struct<license string, pairs array<string>, size int>>")

    text = F.col("text")
    lines, paragraphs = F.split(text, "\n"), F.split(text, r"\n[ \t\r]*\n")
    parts = F.concat(
        F.transform(lines, lambda x, i: F.struct(F.lit("line").alias("part"), i.alias("position"), x.alias("own"))),
        F.filter(F.transform(paragraphs, lambda x, i: F.struct(F.lit("paragraph").alias("part"), i.alias("position"), x.alias("own"))),
                 lambda x: F.contains(x["own"], F.lit("\n"))),
        F.when(F.size(paragraphs) > 1, F.array(F.struct(F.lit("text").alias("part"), F.lit(0).alias("position"), text.alias("own"))))
        .otherwise(F.array().cast("array<struct<part string, position int, own string>>")))
    found = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).select("id", F.inline(parts))
    # Each expensive value is made by a generator of one row, so that it is computed once, not wherever it is used.
    words = F.split(F.trim(F.regexp_replace(F.lower("own"), r"[^\p{L}\p{N}]+", " ")), " ")
    found = found.where(F.length("own") > 2 * low).select("id", "part", "position", F.explode(F.array(words)).alias("words"))
    found = found.where(F.size("words") > max(low, 1)).select("id", "part", "position", F.explode(F.array(_pairs(F.col("words")))).alias("pairs"))
    found = found.where(F.size("pairs").between(low, high) & F.arrays_overlap("pairs", F.lit(telling)))

    size = F.size("pairs")
    near = F.filter(catalog, lambda t: 2 * F.least(t["size"], size) >= threshold * (t["size"] + size))
    scored = F.transform(near, lambda t: F.struct(
        (2 * F.size(F.array_intersect("pairs", t["pairs"])) / (t["size"] + size)).alias("dice"), t["license"].alias("license")))
    return found.select("id", "part", "position", F.explode(F.array(F.array_max(scored))).alias("best")).where(
        F.col("best.dice") >= threshold).select(F.col("id").alias(id_column), "part", "position", "best.license", "best.dice")
