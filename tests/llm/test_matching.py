"""Searches and near duplicates against brute-force versions. All texts are made up for the tests."""

import random
import re

from pyspark.sql import functions as F

from vitalstar.llm.decontamination import contamination_report, digest, drop_contaminated, find_benchmark_passages
from vitalstar.llm import decontamination, ngram_join
from vitalstar.llm.license_scan import find_licenses
from vitalstar.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from vitalstar.llm.ngram_join import linked_groups
from vitalstar.llm.scratch import Scratch

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def prose(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def hits(text, items):
    def lower(t):  # ASCII letters only
        return (t or "").encode().lower().decode()
    words, covered, found = WORD.findall(lower(text)), set(), set()
    for item, body in items:
        own = WORD.findall(lower(body))
        size = min(13, len(own))
        for k in range(len(own) - size + 1 if own else 0):
            for at in range(len(words) - size + 1):
                if words[at:at + size] == own[k:k + size]:
                    covered |= set(range(at, at + size))
                    found.add(str(item))
    return len(words), len(covered), len(found), digest(sorted(found)), bool(covered) and 20 * len(covered) >= len(words)


def test_contamination_matches_brute_force(spark, docs, monkeypatch):
    rng = random.Random(1)
    items = [(k, prose(rng, 30)) for k in range(12)] + [(90, "Short item"), (91, "w5"), (92, None), (93, "?!"), (94, "é ü")]
    a, b = items[3][1], items[7][1]
    texts = [prose(rng, 60) + " " + a, a.upper().replace(" ", ", "), " ".join(a.split()[:12]), prose(rng, 900) + " " + b[:80], None, "",
             "short ITEM", "É ü é ü", prose(rng, 20_000) + " " + b, a, a]
    table, benchmark = docs(*texts), spark.createDataFrame(items, "item_id long, text string")
    want = {k: hits(t, items) for k, t in enumerate(texts)}
    for block in (decontamination.BLOCK_CHARS, 900):  # the second needs several passes
        monkeypatch.setattr(decontamination, "BLOCK_CHARS", block)
        got = {r[0]: tuple(r[1:6]) for r in contamination_report(table, benchmark).collect()}
        assert got == want
    kept = drop_contaminated(table, benchmark)
    assert kept.columns == table.columns and {r.doc_id for r in kept.collect()} == {k for k, w in want.items() if not w[4]}
    clash = table.withColumnRenamed("source", "n_hit")
    assert find_benchmark_passages(clash, benchmark.limit(0)).where("contaminated or n_hit > 0").count() == 0
    assert contamination_report(table.limit(0), benchmark).count() == 0


def groups(texts, threshold=85, size=5):
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set())
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= threshold * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    return {k: (len(s), root[k], root[k] == k) for k, s in enumerate(sets)}


def copied_texts(rng):
    """Texts of which many are near copies of one, others share a passage, and some are odd."""
    base = prose(rng, 150).split()

    def edited(n):  # a group whose members are linked through its centre, some of them only with each other
        out = list(base)
        for _ in range(n):
            out[rng.randrange(len(out))] = f"e{rng.randrange(10**6)}"
        return " ".join(out)
    texts = [edited(k % 6) for k in range(60)] + [edited(9)] * 3 + [prose(rng, 80) for _ in range(20)]
    texts += [None, "", " \n", "one two", "ONE two", "one two three", "ß ẞ"]
    return texts + [" ".join(base[:100]) + " " + prose(rng, 60) for _ in range(20)]


def test_ngram_join_matches_brute_force(docs):
    texts = copied_texts(random.Random(7))
    table = docs(*texts).withColumn("hub", F.lit(1))
    for threshold, words in ((85, 4), (60, 2)):
        want = {k: w[:2] for k, w in groups(texts, threshold, words).items()}
        assert {r[0]: tuple(r[1:]) for r in linked_groups(table.union(table.limit(5)), threshold, words).collect()} == want
    nameless = table.withColumn("doc_id", F.lit(None).cast("long"))
    assert linked_groups(nameless.union(table.limit(2))).count() == 2
    assert linked_groups(table.limit(0)).count() == 0


def test_ngram_join_makes_full_sets_only_where_links_are_possible(docs, monkeypatch):
    rng = random.Random(5)
    texts = []
    for _ in range(6):  # pairs with seven tenths of their words in common
        shared = prose(rng, 210, 10**6)
        texts += [f"{shared} {prose(rng, 90, 10**6)}" for _ in range(2)]
    texts += [texts[0] + " and more", prose(rng, 300, 10**6)]
    made, save = {}, Scratch.save

    def counted(self, df, name):
        made[name] = save(self, df, name)
        if name == "sets":
            made["nodes"] = {r.node for r in made[name].collect()}
        return made[name]

    monkeypatch.setattr(Scratch, "save", counted)
    found = {r.doc_id: r.component_id for r in linked_groups(docs(*texts)).collect()}
    assert found == {k: 0 if k == 12 else k for k in range(len(texts))}
    assert made["nodes"] == {0, 12}


def test_ngram_join_links_the_same_by_pairs_and_through_hubs(docs, monkeypatch):
    rng = random.Random(6)
    base = [prose(rng, 120, 10**6).split() for _ in range(3)]
    texts = [" ".join(prose(rng, 1, 10**6) if rng.random() < 0.02 else w for w in base[k % 3]) for k in range(45)]
    want = {k: w[:2] for k, w in groups(texts, 85, 4).items()}
    for most in (1, 5, 60):
        monkeypatch.setattr(ngram_join, "MOST_PAIRED", most)
        assert {r[0]: tuple(r[1:]) for r in linked_groups(docs(*texts)).collect()} == want


def test_near_duplicates_match_brute_force(docs):
    texts = copied_texts(random.Random(2))
    table = docs(*texts)
    want = groups(texts)
    assert {r[0]: tuple(r[1:]) for r in near_duplicate_groups(table.union(table.limit(5))).collect()} == want
    kept = drop_near_duplicates(table.union(table))
    assert kept.columns == table.columns
    assert sorted(r.doc_id for r in kept.collect()) == [k for k, w in want.items() if w[2]]
    nameless = table.limit(3).selectExpr("cast(null as long) doc_id", "text", "lang", "source", "n_chars")
    assert drop_near_duplicates(table.limit(1).union(nameless)).count() == 4
    assert near_duplicate_groups(table.limit(0)).count() == 0


def test_licenses_in_odd_texts(docs):
    rng = random.Random(3)
    gpl = "This work is licensed under the GNU General Public License, version 3."
    table = docs(None, "", gpl, prose(rng, 333) + " " + gpl.upper() + " " + prose(rng, 40), "Released### under the MIT$$$ License.",
                 "released under the license", prose(rng, 5000) + " Licensed under CC BY-NC 4.0.", gpl.replace("work", "book"))
    got = {(r.doc_id, r.license) for r in find_licenses(table.union(table)).collect()}
    assert got == {(2, "GPL-3.0"), (3, "GPL-3.0"), (4, "MIT"), (6, "CC-BY-NC-4.0")} | ({(7, "GPL-3.0")} & got)
    assert find_licenses(table.limit(0)).count() == 0


def test_notices_of_fewer_than_five_words(docs):
    table = docs("(c) Example Press. ALL RIGHTS RESERVED.", "All rights reserved", "all seats reserved, rights and all", "rights reserved",
                 "some words before it. All rights reserved. Licensed under CC BY 4.0.")
    got = {(r.doc_id, r.license, r.contained, r.word) for r in find_licenses(table).collect()}
    assert got == {(0, "proprietary", 1.0, 3), (1, "proprietary", 1.0, 0), (4, "proprietary", 1.0, 4), (4, "CC-BY-4.0", 1.0, 6)}
    only_short = (("a", "All rights reserved."), ("b", "Public domain"), ("c", "?"))
    assert {r.license for r in find_licenses(docs("in the public domain"), only_short).collect()} == {"b"}


def test_open_licenses_and_tags(docs):
    bsd = ("Copyright 2020. All rights reserved. Redistribution and use in source and binary forms, with or without modification, "
           "are permitted provided that the following conditions are met:")
    table = docs(bsd, "All rights reserved.", "# SPDX-License-Identifier: Apache-2.0", "// SPDX-License-Identifier: MIT", "SPDX-License-Identifier: GPL-3.0-or-later",
                 "Licensed under the GPLv3.", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted.",
                 "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.")
    found = find_licenses(table).collect()
    assert {r.doc_id for r in found if r.overruled} == {0}
    got = {(r.doc_id, r.license) for r in found if not r.overruled}
    assert got == {(0, "BSD"), (1, "proprietary"), (2, "Apache-2.0"), (3, "MIT"), (4, "GPL-3.0"), (5, "GPL-3.0"), (6, "ISC"), (7, "ISC")}
