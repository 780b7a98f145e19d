"""Finding license notices in documents, with DataFrame functions only.

Texts and notices are compared by their five-word shingles. Overlapping windows over a
text retrieve notices through MinHash bands, and a notice is found where a window holds at
least 80% of its shingles. A window is as long as twice to four times the notice, so the
notice always lies whole in one, at a Jaccard similarity of at least 0.19. With
``BANDS`` bands of one value each, such a pair meets with probability 0.9998. A notice of
fewer than five words is one shingle of that length, and each such run of a text that
equals one is a window of its own.

A shared band value is a shared shingle. So texts without a word that every shingle of a
notice has one of, and windows without any notice's shingle, can be left out beforehand
without losing a pair; most texts need nothing but that test.
"""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
BANDS = 40
LEAST_CONTAINED = 0.8
WINDOWS = "array<struct<window: int, begin: int, run: bigint>>"

PROPRIETARY = "proprietary"
#: Short forms and key sentences of common licenses, by license.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("GPL-2.0", "it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("LGPL", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("AGPL-3.0", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted"),
    ("GPL-3.0", "Licensed under the GPLv3"),
    ("GPL-2.0", "Licensed under the GPLv2"),
    *((name, f"SPDX-License-Identifier: {name}") for name in (
        "MIT", "Apache-2.0", "GPL-3.0", "GPL-2.0", "AGPL-3.0", "MPL-2.0", "ISC", "CC0-1.0", "CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-NC-4.0", "Unlicense")),
    ("BSD", "SPDX-License-Identifier: BSD-3-Clause"),
    ("BSD", "SPDX-License-Identifier: BSD-2-Clause"),
    ("LGPL", "SPDX-License-Identifier: LGPL-2.1"),
    ("LGPL", "SPDX-License-Identifier: LGPL-3.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    (PROPRIETARY, "All rights reserved. No part of this publication may be reproduced, distributed, or transmitted in any form or by any means"),
    (PROPRIETARY, "All rights reserved."),
)


def words_of(text: Column) -> Column:
    """Lower-case words of letters and digits; everything else in ASCII separates them."""
    return F.split(F.btrim(F.regexp_replace(F.lower(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")), " ")


def shingles_of(words: Column, length: int = SHINGLE_WORDS) -> Column:
    """A hash for each run of ``length`` words; none if there are fewer."""
    return F.when(F.size(words) >= length, F.transform(
        F.sequence(F.lit(1), F.size(words) - length + 1), lambda k: F.xxhash64(F.slice(words, k, length)))
    ).otherwise(F.array().cast("array<bigint>"))


def telling_words(notices: tuple[tuple[str, str], ...]) -> list[str]:
    """Words of which every shingle of every notice has at least one, the longer the better."""
    open_shingles = set()
    for _, text in notices:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        open_shingles |= {frozenset(words[k:k + SHINGLE_WORDS]) for k in range(max(len(words) - SHINGLE_WORDS, 0) + 1) if words}
    chosen = []
    while open_shingles:
        weight = Counter(w for s in open_shingles for w in s)
        best = max(weight, key=lambda w: (min(len(w), 7), weight[w], w))
        chosen.append(best)
        open_shingles = {s for s in open_shingles if best not in s}
    return sorted(chosen)


def _bands(shingles: Column) -> Column:
    def least(band: int) -> Column:
        return F.array_min(F.transform(shingles, lambda h: F.xxhash64(h, F.lit(band))))
    return F.array(*[least(band) for band in range(BANDS)])


def notice_table(spark: SparkSession, notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """``(notice, license, words, shingles, n, window)``, with the number of words.

    A window is the power of two from twice the notice's length, and 1 for notices of fewer than five words.
    """
    rows = F.array(*[F.struct(F.lit(k).alias("notice"), F.lit(name).alias("license"), F.lit(text).alias("text"))
                     for k, (name, text) in enumerate(notices)])
    return (spark.range(1).select(F.inline(rows))
            .select("notice", "license", words_of(F.col("text")).alias("every")).where("every[0] != ''")
            .select("notice", "license", F.size("every").alias("words"), F.when(F.size("every") < SHINGLE_WORDS, F.array(F.xxhash64("every")))
                    .otherwise(F.array_distinct(shingles_of(F.col("every")))).alias("shingles"))
            .withColumn("n", F.size("shingles"))
            .withColumn("window", F.when(F.col("words") < SHINGLE_WORDS, 1).otherwise(F.pow(F.lit(2), F.ceil(F.log2(2 * F.col("n")))).cast("int"))))


def find_licenses(docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES, id_column: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """``(<id>, license, notice, contained, word, overruled)`` for each license that a whole text has a notice of.

    ``notice`` is the position in ``notices`` of the one that is best contained,
    ``contained`` the share of its shingles found and ``word`` the first word of the
    window where that was. Texts without a notice, null and empty ones have no row, and
    repeated rows count once. A notice of fewer than five words must occur word for word.
    "All rights reserved" also stands beside open licenses; where a text has one,
    ``overruled`` is true for its proprietary notice.
    """
    known = notice_table(docs.sparkSession, notices)
    # As many as the notices have; they become literals of the plan.
    hashes, short, sizes = [], {}, set()
    for r in known.select("words", "window", "shingles").collect():
        if r["window"] == 1:
            short.setdefault(r["words"], []).extend(r["shingles"])
        else:
            hashes.extend(r["shingles"])
            sizes.add(r["window"])

    # A generated column is computed once a row; a plain one would be put into each expression that uses it.
    words = docs.select(F.col(id_column).alias("id"), F.explode(F.array(words_of(F.col(text)))).alias("words"))
    told = words.where(F.arrays_overlap("words", F.array(*[F.lit(w) for w in telling_words(notices)])))
    shingled = told.select("id", "words", F.explode(F.array(shingles_of(F.col("words")))).alias("shingles"))
    marked = F.transform("shingles", lambda h, k: F.when(h.isin(hashes), k))

    def whole_runs(length: int) -> Column:
        return F.array_compact(F.transform(shingles_of(F.col("words"), length), lambda h, k: F.when(h.isin(short[length]), F.struct(
            F.lit(1).alias("window"), k.alias("begin"), h.alias("run")))))

    runs = F.concat(F.array().cast(WINDOWS), *[whole_runs(length) for length in sorted(short)])
    hit = (shingled.select("id", "shingles", F.explode(F.array(F.struct(F.array_compact(marked).alias("places"), runs.alias("runs")))).alias("found"))
           .select("id", "shingles", "found.*").where((F.size("places") > 0) | (F.size("runs") > 0)))

    # Windows of size w begin at every multiple of w / 2; each place lies in two of them.
    def starts(size: int) -> Column:
        half = size // 2
        both = F.transform("places", lambda p: F.array(F.greatest(F.lit(0), F.floor(p / half) - 1), F.floor(p / half)).cast("array<int>"))
        return F.transform(F.array_distinct(F.flatten(both)), lambda b: F.struct(
            F.lit(size).alias("window"), (b * half).alias("begin"), F.lit(None).cast("bigint").alias("run")))

    windows = (hit.select("id", "shingles", F.inline(F.concat("runs", *[starts(s) for s in sorted(sizes)])))
               .select("id", "window", "begin", F.when(F.col("run").isNotNull(), F.array("run"))
                       .otherwise(F.slice("shingles", F.col("begin") + 1, F.col("window"))).alias("part")))
    banded = windows.select("id", "window", "begin", "part", F.posexplode(_bands(F.col("part"))).alias("band", "value"))
    wanted = known.select("notice", "license", "window", "n", F.col("shingles").alias("whole"),
                          F.posexplode(_bands(F.col("shingles"))).alias("band", "value"))
    contained = F.size(F.array_intersect("part", "whole")) / F.col("n")
    best = (banded.join(F.broadcast(wanted), ["window", "band", "value"])
            .select("id", "license", "notice", contained.alias("contained"), F.col("begin").alias("word"))
            .where(F.col("contained") >= LEAST_CONTAINED)
            .groupBy("id", "license").agg(F.min(F.struct((-F.col("contained")).alias("less"), "notice", "word")).alias("best")))
    # A text has at most one row for each known license.
    every = best.groupBy("id").agg(F.collect_list(F.struct("license", "best")).alias("found"))
    has_open = F.exists("found", lambda f: f["license"] != PROPRIETARY)
    return (every.select(F.col("id").alias(id_column), has_open.alias("has open"), F.inline("found"))
            .select(id_column, "license", "best.notice", (-F.col("best.less")).alias("contained"), "best.word",
                    (F.col("has open") & (F.col("license") == PROPRIETARY)).alias("overruled")))
