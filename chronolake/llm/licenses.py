"""Licences of files, from their own text or the nearest directory above them.

Lines and paragraphs that speak of licensing, those of comments too, are
compared with known notices, headers and licence titles by the cosine of their
TF-IDF vectors. Each distinct one is compared once. All steps are DataFrame
operations.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronolake.llm.storage import stored

# Short identifiers as files write them, and the licence that each stands for.
IDENTIFIERS = {
    "Apache-2.0": "Apache-2.0", "MIT": "MIT", "BSD-2-Clause": "BSD-2-Clause", "BSD-3-Clause": "BSD-3-Clause",
    "MPL-2.0": "MPL-2.0", "CC-BY-4.0": "CC-BY-4.0", "CC-BY-NC-4.0": "CC-BY-NC-4.0",
    "GPL-2.0": "GPL-2.0", "GPL-2.0-only": "GPL-2.0", "GPL-2.0-or-later": "GPL-2.0",
    "GPL-3.0": "GPL-3.0", "GPL-3.0-only": "GPL-3.0", "GPL-3.0-or-later": "GPL-3.0",
    "LGPL-2.1": "LGPL-2.1", "LGPL-2.1-only": "LGPL-2.1", "LGPL-2.1-or-later": "LGPL-2.1",
    "LGPL-3.0": "LGPL-3.0", "LGPL-3.0-only": "LGPL-3.0", "LGPL-3.0-or-later": "LGPL-3.0",
    "AGPL-3.0": "AGPL-3.0", "AGPL-3.0-only": "AGPL-3.0", "AGPL-3.0-or-later": "AGPL-3.0",
}
# Licences of one family with the name in their headers, the version, and the date in their titles.
FAMILY = [
    ("GPL-2.0", "General", "2", "June 1991"),
    ("GPL-3.0", "General", "3", "29 June 2007"),
    ("LGPL-2.1", "Lesser General", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser General", "3", "29 June 2007"),
    ("AGPL-3.0", "Affero General", "3", "19 November 2007"),
]
# Notices, headers and titles by which files name a licence, a paragraph each.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License. You may obtain a copy of the License at"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "The MIT License (MIT)"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met:"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                     "or promote products derived from this software without specific prior written permission."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
                "MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    *((name, f"SPDX-License-Identifier: {written}") for written, name in IDENTIFIERS.items()),
    *((name, f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} "
             f"Public License as published by the Free Software Foundation, either version {version} of the License, or "
             "(at your option) any later version.") for name, kind, version, _ in FAMILY),
    *((name, f"This work is licensed under the GNU {kind} Public License, version {version}")
      for name, kind, version, _ in FAMILY),
    *((name, f"GNU {kind} Public License Version {version}, {date}") for name, kind, version, date in FAMILY),
]
WORD = r"[a-z0-9]+(?:[.-][a-z0-9]+)*"
SPEAKS_OF_LICENCES = r"(?i)licen[cs]e|copyright|permi(t|ssion)|spdx|redistribut"
# What comments and lists put before the words of a line.
LINE_START = r"(?m)^[ \t]*(?:/?\*+/?|//+|#+|;+|--+|<!--|%+|\d+\.|\(?[a-c]\))?[ \t]*\r?"
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying)(\.[a-z]+)?$"
LEAST_COSINE = 0.6


def _weights(spark, notices: list[tuple[str, str]]) -> tuple[DataFrame, float]:
    """TF-IDF weight of every notice word in every notice, and the rarity of other words.

    The table is as large as the notices, whatever the files.
    """
    bags = [(name, Counter(re.findall(WORD, text.lower()))) for name, text in notices]
    spread = Counter(word for _, bag in bags for word in bag)
    rarity = {word: 1 + math.log((1 + len(bags)) / (1 + n)) for word, n in spread.items()}
    rows = []
    for i, (name, bag) in enumerate(bags):
        norm = math.sqrt(sum((n * rarity[w]) ** 2 for w, n in bag.items()))
        rows += [(word, rarity[word], i, name, n * rarity[word] / norm) for word, n in bag.items()]
    table = spark.createDataFrame(rows, "word string, rarity double, notice int, licence string, weight double")
    return table, 1 + math.log(1 + len(bags))


def match_lines(lines: DataFrame, notices: list[tuple[str, str]]) -> DataFrame:
    """``key``, ``best`` (cosine, licence) for distinct lines that share a word with a notice.

    ``key`` is the line's xxhash64: its words travel with that, not with the line.
    """
    table, unknown = _weights(lines.sparkSession, notices)
    words = (lines.select("line").distinct()
             .select(F.xxhash64("line").alias("key"),
                     F.explode(F.regexp_extract_all(F.lower("line"), F.lit(f"({WORD})"), F.lit(1))).alias("word"))
             .groupBy("key", "word").agg(F.count("*").alias("n")))
    rarity = F.broadcast(table.select("word", "rarity").distinct())
    length = words.join(rarity, "word", "left").groupBy("key").agg(
        F.sqrt(F.sum(F.pow(F.col("n") * F.coalesce("rarity", F.lit(unknown)), F.lit(2)))).alias("length"))
    dots = words.join(F.broadcast(table), "word").groupBy("key", "notice", "licence").agg(
        F.sum(F.col("n") * F.col("rarity") * F.col("weight")).alias("dot"))
    return dots.join(length, "key").groupBy("key").agg(
        F.max(F.struct(F.round(F.col("dot") / F.col("length"), 6).alias("cosine"), "licence")).alias("best"))


def scan_licences(files: DataFrame, notices: list[tuple[str, str]] = NOTICES,
                  least: float = LEAST_COSINE) -> DataFrame:
    """One row per row of ``files`` (``path``, ``text``) with its licence.

    ``own`` is the licence of the best matching line or paragraph if its cosine
    reaches ``least``; ``cosine`` is that match's. Of equal matches the last
    licence by name counts: a text with the third clause of BSD-3-Clause also
    has the first two, which alone make BSD-2-Clause. Other files inherit from the nearest directory at or above theirs
    that holds a licence file with a licence, named in ``inherited_from``; of
    several there, the smallest name counts. ``licence`` is either, or null.
    Null texts have no own licence, null paths inherit nothing.
    """
    is_licence = F.coalesce(F.col("path").rlike(LICENCE_FILE), F.lit(False))
    text = F.regexp_replace(F.coalesce("text", F.lit("")), LINE_START, "")
    lines = F.filter(F.array_union(F.split(text, "\n"), F.split(text, r"\n\s*\n")),
                     lambda x: x.rlike(SPEAKS_OF_LICENCES))
    folder = F.regexp_extract("path", r"^(.*/)[^/]*$", 1)
    numbered = stored(files.select("path", is_licence.alias("is_licence"), folder.alias("folder"),
                                   lines.alias("lines")).withColumn("file", F.monotonically_increasing_id()),
                      "licence_lines")
    spoken = numbered.select("file", F.explode("lines").alias("line"))
    own = (spoken.select("file", F.xxhash64("line").alias("key")).join(match_lines(spoken, notices), "key")
           .groupBy("file").agg(F.max("best").alias("best")))
    scanned = numbered.join(own, "file", "left").select(
        "path", "is_licence", "folder", F.when(F.col("best.cosine") >= least, F.col("best.licence")).alias("own"),
        F.coalesce("best.cosine", F.lit(0.0)).alias("cosine"))
    held = (scanned.filter(F.col("is_licence") & F.col("own").isNotNull()).groupBy("folder")
            .agg(F.min("own").alias("inherited")))
    # Each folder asks once for all folders above it, however many files it has.
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda i: F.when(
        i > 0, F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/"))).otherwise(F.lit("")))
    nearest = (scanned.filter("folder is not null").select("folder").distinct()
               .select(F.col("folder").alias("asking"), F.explode(above).alias("folder")).join(held, "folder")
               .groupBy("asking").agg(F.max(F.struct(F.length("folder"), "folder", "inherited")).alias("near"))
               .select(F.col("asking").alias("folder"), "near.inherited", F.col("near.folder").alias("inherited_from")))
    full = scanned.join(nearest, "folder", "left")
    return full.select("path", "own", "cosine", F.when(F.col("own").isNull(), F.col("inherited_from"))
                       .alias("inherited_from"), F.coalesce("own", "inherited").alias("licence"))
