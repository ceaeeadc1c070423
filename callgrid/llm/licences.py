"""Find licence notices and licence texts in documents by comparing passages with templates.

A passage and a template are normalized to lower-case words and compared by the
Dice coefficient of their word pairs.  Passages may start and end anywhere, so
a notice is found within a long line and across lines.  A long licence text is
compared in pieces, so an excerpt is found too; each piece has its own row.

A passage that reaches the threshold holds a known share of the template's
pairs, and so at least one of any larger rest.  Only documents with one of each
template's longest pairs, which are seldom common ones, are looked at closely.
"""

from __future__ import annotations

import json
import math
import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callgrid.llm.common import read_table

LEAST_SIMILARITY = 0.8
PIECE_WORDS = 200

# Common notices and file headers of each licence, by SPDX identifier.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
                   "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
                   "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
                   "permissions and limitations under the License."],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license",
                     "Released under the 3-clause BSD License"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0"],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2",
                "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 2 of the License, or (at your "
                "option) any later version."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3",
                "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                "option) any later version."],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
                "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."],
}


def licence_texts() -> dict[str, list[str]]:
    """The full texts in ``licence_texts``, cut into pieces of nearly equal length."""
    pieces = {}
    for file in files("callgrid.llm").joinpath("licence_texts").iterdir():
        words = re.findall("[a-z0-9]+", file.read_text("utf-8").lower())
        n = math.ceil(len(words) / PIECE_WORDS)
        pieces[file.name.removesuffix(".txt")] = [" ".join(words[len(words) * i // n:len(words) * (i + 1) // n]) for i in range(n)]
    return pieces


def _let(value: Column, use) -> Column:
    """``use`` of a value that is computed once."""
    return F.transform(F.array(value), use)[0]


def _passages(t: Column, least: float) -> Column:
    """For each place where a passage like template ``t`` may start, the best one: (less, shorter, off, start, end, licence)."""
    def from_hit(start: Column) -> Column:
        # The best end is where a pair of the template occurs for the first time, so the distinct pairs,
        # in the order of their first places, give the exact score of every such end.
        own = F.slice("pairs", start + 1, t["most"])
        rate = lambda size, j: F.struct((2 * (j + 1) / (size + F.size(t["pairs"]))).alias("similarity"), size.alias("size"))
        shared = lambda seen: F.array_compact(F.transform(seen, lambda pair, k: F.when(F.array_contains(t["pairs"], pair), k + 1)))
        best = lambda seen: F.array_max(F.transform(shared(seen), rate))
        length = lambda seen, found: F.array_position(own, F.get(seen, found["size"] - 1)).cast("int")
        passage = lambda found, length: F.struct(
            (-found["similarity"]).alias("less"), (-F.least(length, t["length"])).alias("shorter"), F.abs(length - t["length"]).alias("off"),
            start.alias("start"), (start + length - 1).alias("end"), t["licence"].alias("licence"))
        return _let(F.array_distinct(own), lambda seen: _let(best(seen), lambda found: _let(
            length(seen, found), lambda length: passage(found, length))))

    def from_hits(hits: Column) -> Column:
        near = lambda i: F.get(hits, i + t["fewest"] - 1) - F.get(hits, i) < t["most"]
        starts = F.filter(F.sequence(F.lit(0), F.size(hits) - 1), near)
        return F.filter(F.transform(starts, lambda i: from_hit(F.get(hits, i))), lambda p: -p["less"] >= least)

    places = F.transform("pairs", lambda pair, i: F.when(F.array_contains(t["pairs"], pair), i))
    return _let(F.array_compact(places), from_hits)


def find_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 notices: dict[str, list[str]] | None = None, least: float = LEAST_SIMILARITY) -> DataFrame:
    """Rows (id, line, licence, similarity), one for each passage that matches, with the licence most similar to it.

    ``line`` is where the passage starts, counted from 0.  Of passages that
    share more than a quarter of the shorter one the most similar is kept, then the
    longest; equally similar licences each have a row.  Null and empty texts have no notices; repeated rows of ``docs`` give
    repeated rows.
    """
    templates, telling = [], set()
    for licence, texts in [*(notices or NOTICES).items(), *(() if notices else licence_texts().items())]:
        for words in (re.findall("[a-z0-9]+", text.lower()) for text in texts):
            pairs = sorted({" ".join(p) for p in zip(words, words[1:])}, key=lambda p: (-len(p), p))
            # A set of n pairs reaches the threshold only with sets of n * low to n / low pairs; the margin is for rounding.
            low = least / (2 - least) - 1e-9
            fewest = math.ceil(len(pairs) * low)
            telling.update(pairs[:len(pairs) - fewest + 1])
            # Repeated pairs may make a passage longer than its set.
            templates.append({"licence": licence, "pairs": pairs, "fewest": fewest, "length": len(words) - 1,
                              "most": math.floor(len(pairs) / low) + len(words) - 1 - len(pairs)})
    constant = lambda value, schema: F.from_json(F.lit(json.dumps(value)), schema)
    held = constant(templates, "array<struct<licence: string, pairs: array<string>, fewest: int, length: int, most: int>>")
    # Words, pairs and passages are generated rows, not projections: a filter on a projected column is evaluated
    # below it, which would compute the column again.
    lines = F.transform(F.split(text_col, "\n"), lambda line: F.regexp_extract_all(F.lower(line), F.lit("[a-z0-9]+"), F.lit(0)))
    rows = (docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.explode(F.array(lines)).alias("lines"))
            .select("id", F.transform("lines", F.size).alias("sizes"), F.explode(F.array(F.flatten("lines"))).alias("words"))
            .select("id", "sizes", F.explode(F.array(F.transform(
                "words", lambda word, i: F.concat_ws(" ", word, F.get("words", i + 1))))).alias("pairs"))
            .where(F.arrays_overlap("pairs", constant(sorted(telling), "array<string>"))))
    alike = F.filter(held, lambda t: F.size(F.array_intersect(t["pairs"], "pairs")) >= t["fewest"])
    found = rows.select("id", "sizes", F.explode(F.array(F.array_sort(F.flatten(
        F.transform(alike, lambda t: _passages(t, least)))))).alias("found")).where(F.size("found") > 0)
    clash = lambda a, b: ((4 * (F.least(a["end"], b["end"]) - F.greatest(a["start"], b["start"]) + 1)
                           > F.least(a["end"] - a["start"], b["end"] - b["start"]) + 1)
                          & ((a["less"] != b["less"]) | (a["licence"] == b["licence"])))
    kept = F.aggregate("found", F.slice("found", 1, 0), lambda kept, p: F.when(
        F.exists(kept, lambda k: clash(k, p)), kept).otherwise(F.concat(kept, F.array(p))))
    # The line of a word is the number of lines that end before it.
    line = F.aggregate("sizes", F.struct(F.lit(0).alias("words"), F.lit(0).alias("line")), lambda at, size: F.struct(
        (at["words"] + size).alias("words"),
        (at["line"] + (at["words"] + size <= F.col("p.start")).cast("int")).alias("line")), lambda at: at["line"])
    return (found.select("id", "sizes", F.explode(kept).alias("p"))
            .select(F.col("id").alias(id_col), line.alias("line"), "p.licence", (-F.col("p.less")).alias("similarity")))


def document_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice and licence text in the documents."""
    return find_notices(read_table(spark, data_dir, "documents"))
