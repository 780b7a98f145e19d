"""Rules, models, mixing and surrogates. All texts and personal data are made up for the tests."""

import math
import os
import random
import re
from collections import Counter
from itertools import product
from zlib import crc32

import numpy as np
import pytest

from vitalstar.llm import language_model
from vitalstar.llm.decontamination import drop_contaminated
from vitalstar.llm.language_id import language_report
from vitalstar.llm.pii import MEN, WOMEN, _permute, luhn, may_hold_entities, replace_entities, replace_pii
from vitalstar.llm.quality_classifier import quality_report
from vitalstar.llm.quality_rules import js_distance, quality_rules_report
from vitalstar.llm.recurrent import GatedNetwork
from vitalstar.llm.scratch import Scratch
from vitalstar.llm.source_mixing import mix_sources, repetition_rates
from vitalstar.llm.toxicity import TERMS, Lexicon, toxic_matches, toxicity_report


def tables(spark, folder):
    return [spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels")]


def test_rule_counts_match_plain_ones(spark, odd):
    docs, _ = tables(spark, odd)
    got = {r[0]: tuple(r[1:7]) for r in quality_rules_report(docs).collect()}
    for key, text in docs.select("doc_id", "text").collect():
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        triples = Counter(tuple(words[k:k + 3]) for k in range(len(words) - 2))
        twice = {k + j for k in range(len(words) - 2) if triples[tuple(words[k:k + 3])] > 1 for j in range(3)}
        lines = Counter(line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line))
        assert got[key] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(lines.values()) - len(lines),
                            len(twice), len(words) < 50 or 100 * len(twice) > 50 * len(words))


def test_distance_is_bounded_and_zero_for_equals():
    assert np.allclose(js_distance(np.array([[1.0, 0], [0, 1.0], [0.5, 0.5]]), np.array([1.0, 0]))[:2], [0, 1])


def test_held_out_accuracy(spark, sf001):
    docs, labels = tables(spark, sf001)
    for report, label, least in ((quality_report, "quality", 0.95), (toxicity_report, "toxic", 0.9)):
        found = report(docs, labels).join(labels, "doc_id").where("held_out")
        assert found.where(f"predicted = {label}").count() >= least * found.count()
    found = language_report(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out")
    assert found.where("lang_pred = lang").count() >= 0.97 * found.count()


def test_models_take_odd_and_empty_tables(spark, docs):
    labels = spark.createDataFrame([(0, 1, None), (0, 1, 1), (9, 0, 0)], "doc_id long, quality int, toxic int")
    odd = docs(None, "", "123 ?", "word " * 30_000)
    for some in (odd.union(odd), odd.limit(0)):
        for found in (quality_report(some, labels), toxicity_report(some, labels), language_report(some)):
            assert found.count() == some.count() and found.where("score is null or score not between 0 and 1").count() == 0
    assert {r.doc_id: r.lang_pred for r in language_report(odd).collect()} | {3: ""} == {0: "und", 1: "und", 2: "und", 3: ""}


def test_misspelled_and_quoted_terms():
    lexicon = Lexicon(dict.fromkeys(TERMS, 4.0), {})
    found = {w: lexicon.match(w) for w in ("idiot", "idi0t", "iddiot", "idot", "morons", "worthlss", "scam", "patriotic", "closet")}
    assert [w for w, m in found.items() if not m] == ["scam", "patriotic", "closet"]
    assert [m[3] for m in toxic_matches('He wrote "idiot" there. You are an idiot', lexicon)] == [True, False]


def test_base_score_and_state_over_windows(spark, sf0001, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT", 500)  # so that most words take the joined way
    docs, _ = tables(spark, sf0001)
    docs = docs.union(docs.selectExpr("doc_id + 1000", "cast(null as string)", "lang", "source", "n_chars").limit(3))
    texts = {k: [*(t or "").encode().lower().split(), None] for k, t in docs.select("doc_id", "text").collect()}
    counts = Counter(w for k, ws in texts.items() if crc32(str(k).encode()) % 7 != 2 for w in ws)
    n, v = sum(counts.values()), len(counts)
    for r in language_model.language_model_report(docs).collect():
        words = texts[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words), rel_tol=1e-9)
        assert r.score < 0


def test_network_scores_a_whole_sequence_and_learns():
    network, one = GatedNetwork(4), np.array([1, 2, 3] * 40 + [0])
    h, before, total = np.zeros((1, network.hidden), np.float32), np.array([0]), 0.0
    for target in one:
        h = network._step(h, before)[0]
        total += network._log_shares(h)[0, target]
        before = np.array([target])
    assert np.allclose(network.score([one[:5], one, one[-1:]])[1], total, rtol=1e-4)
    network.train([one] * 50, updates=150)
    assert network.score([one])[0] > 0.2 * total


def test_probabilities_of_classes_add_up():
    network = GatedNetwork(3)
    assert np.isclose(sum(np.exp(network.score([np.array(s)])[0]) for s in product(range(3), repeat=3)), 1, atol=1e-4)


def test_mix_follows_weights_and_repeats_itself(spark):
    docs = spark.range(20_000).selectExpr("id doc_id", "'some text' text", "if(id % 10 = 0, null, if(id % 10 = 1, 'small', 'big')) source", "1 copy")
    mixed = mix_sources(docs, {"small": 0.5, "big": 0.5})
    n = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert n.keys() == {"small", "big"} and all(abs(v - 10_000) < 600 for v in n.values())
    assert mixed.select("doc_id", "copy").distinct().count() == sum(n.values())
    assert mixed.limit(50).collect() == mix_sources(docs, {"small": 0.5, "big": 0.5}).limit(50).collect()
    assert mix_sources(docs.limit(0)).count() == 0


def test_surrogates_keep_form_and_never_meet(docs):
    every = {tuple(_permute(p, [3, 4, 5], b"k", "x")) for p in product(range(3), range(4), range(5))}
    assert len(every) == 60
    assert all(tuple(_permute(p, [3, 4, 5], b"k", "x")) != p for p in product(range(3), range(4), range(5)))
    # Invented persons and numbers; the card number is a public test number.
    text = ("Mrs. Anna Miller <anna.miller@mail.example.com>, +1 (528) 555-3435, 13.124.34.140, card 4111111111111111. "
            'Again anna.miller@mail.example.com; token = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff"')
    new, counts = replace_entities(text, b"key")
    assert counts == {"name": 1, "email": 2, "phone": 1, "ip": 1, "account": 1, "secret": 1}
    assert not re.search(r"Miller|miller|555-3435|13\.124|4111111111111111|24be64439", new) and new.startswith("Mrs. ")
    assert len(set(re.findall(r"[\w.]+@[\w.]+\w", new))) == 1 and luhn(re.search(r"\d{16}", new)[0])
    cards = [f"{n:016d}" for n in range(4000, 6000)]
    new_cards = [replace_entities(c, b"key")[0] for c in cards]
    assert len(set(new_cards)) == len(cards) and all(a != b and luhn(a) == luhn(b) for a, b in zip(cards, new_cards, strict=True))
    long = "password=" + "Ab3" * 5000
    assert len(replace_entities(long, b"key")[0]) == len(long) and "Ab3Ab3" not in replace_entities(long, b"key")[0]
    table = docs(None, "", text, "plain words only")
    got = {r.doc_id: r for r in replace_pii(table, "key").collect()}
    assert (got[0].text, got[1].text, got[2].text, got[3].text) == (None, "", new, "plain words only")
    assert replace_pii(table, "key").columns == [*table.columns, "pii_counts", "n_entities"]


def test_phone_numbers_in_common_forms():
    # Invented numbers.
    for phone in ("06 12 34 56 78", "06.12.34.56.78", "+33 6 12 34 56 78", "+33 (0)6 12 34 56 78", "+33612345678", "5285553435", "15285553435",
                  "0612345678", "+4915112345678", "+49 15112345678", "+1 (528) 555-3435", "528-555-3435", "044 668 18 00", "+41 44 668 18 00",
                  "612 34 56 78", "612345678"):
        new, counts = replace_entities(f"Call {phone}, please.", b"key")
        assert counts == {"phone": 1} and phone not in new and re.sub(r"\d", "9", new) == re.sub(r"\d", "9", f"Call {phone}, please.")
        assert phone[0] != "+" or new[5:].startswith(phone[:2])
    for other in ("On 2024-05-06 at 10.30", "01.02.2024", "1700000000 seconds", "12 34 56", "3.1415926535"):
        assert replace_entities(other, b"key") == (other, {})


def test_names_after_any_punctuation_pass_the_cheap_test():
    # Invented persons.
    for text in ("“Anna Miller left”", "«Anna Miller» left", "¿Anna Miller?", "left—Anna Miller", "„Frau Weber“ left", "¡Señora Lopez!", "Señor Lopez left"):
        assert replace_entities(text, b"key")[1] == {"name": 1} and may_hold_entities(text.encode())
    assert not may_hold_entities("“Nobody” left – señal".encode())


def test_parts_of_a_name_get_the_same_surrogate_throughout_a_text():
    # Invented persons.
    new, counts = replace_entities("Miller's day: Anna Miller called. Later Miller left, and Anna too. Dr. Weber stayed; Weber slept. Millerton is a town.", b"key")
    given, surname, doctor = re.search(r"day: (\w+) (\w+) called.*Dr\. (\w+) stayed", new).groups()
    assert new == (f"{surname}'s day: {given} {surname} called. Later {surname} left, and {given} too. Dr. {doctor} stayed; {doctor} slept. "
                   "Millerton is a town.")
    assert counts == {"name": 6} and not {given, surname, doctor} & {"Anna", "Miller", "Weber"}
    assert replace_entities("Later Miller left.", b"key") == ("Later Miller left.", {})


def test_terms_with_digits_and_signs_in_whole_texts():
    # Made-up abuse with deliberate misspellings.
    lexicon = Lexicon(dict.fromkeys(TERMS, 4.0), {})
    for text, terms in (("You idi0t!", ["idiot"]), ("so worthle$s, you m*ron", ["worthless", "moron"]), ("an idiot@home and stupid2go", ["idiot", "stupid"]),
                        ("iddiot, m0ron.", ["idiot", "moron"]), ("R2D2 and a+b at 10am", [])):
        found = toxic_matches(text, lexicon)
        assert [entry for _, entry, _, _ in found] == terms
        assert all(text[at:at + 1].isalpha() for at, *_ in found)


def test_network_learns_from_all_texts(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FIRST_TEXTS", 10)
    monkeypatch.setattr(language_model, "PART_TOKENS", 50_000)
    early, late = np.array([1, 2] * 60 + [0], np.uint8), np.array([3, 4, 5] * 40 + [0], np.uint8)
    rows = [(k, bytearray((early if k < 10 else late).tobytes())) for k in range(4000)]
    texts = spark.createDataFrame(rows, "place long, classes binary").repartition(4)
    network, first = language_model.train_network(texts, 4000 * 121, 6, Scratch(spark, "test")), GatedNetwork(6)
    first.train([early] * 10)
    # Learning from the first texts alone would leave both equal.
    assert network.score([late])[0] > 0.7 * first.score([late])[0]


def test_misspelled_beginnings_of_learned_stems():
    # Deliberate misspellings, made up for the test.
    lexicon = Lexicon({}, {"schwachkop": 5.0, "dumm": 5.0})
    found = {w: lexicon.match(w) for w in ("schwachkopf", "schwahkopf", "schwazhkopfes", "sschwachkopf", "dummer", "schwarzbrot", "schwachstelle", "damit")}
    assert [w for w, m in found.items() if not m] == ["schwarzbrot", "schwachstelle", "damit"]


def test_rules_for_languages_of_blank_texts(spark, docs):
    words = "the cat sat on a mat and then it ran off again " * 6
    table = docs("", lang="xx").union(docs(None, " \n", lang="yy")).union(docs(words, "", lang="en"))
    for given in (table, table.repartition(5), docs("", lang="xx"), table.limit(0)):
        assert quality_rules_report(given).count() == given.count()
    assert quality_rules_report(docs("")).first().base_failed
    many = spark.createDataFrame([(k, words.replace("cat", f"c{k}"), f"l{k}", "s", 1) for k in range(230)], table.schema)
    assert {r.distance < 0.2 for r in quality_rules_report(many).collect()} == {True}  # every language has a reference


def test_no_two_names_share_a_surrogate():
    # Invented names: all short ones of a form among which known given names and titles lie.
    names = [*WOMEN, *MEN, *(a + b + c + d for a in "LMJ" for b in "aeiou" for c in "bcdfgnrst" for d in "aeiou"), "Ng", "Bo", "O'Brien", "O'Bryan"]
    names = sorted(set(names))
    new = [replace_entities(f"Mrs {n} Miller", b"vitalstar")[0].split()[1] for n in names]
    assert len(set(new)) == len(names) and all(a != b for a, b in zip(names, new, strict=True))
    for text in ("Priya Sharma left.", "Liam O'Brien left.", "My name is Xandra Quill.", "Ich heiße Xandra Quill."):
        new, counts = replace_entities(text, b"key")
        assert counts == {"name": 1} and may_hold_entities(text.encode()) and not re.search("Priya|Sharma|Liam|O'Brien|Xandra|Quill", new)


def test_account_numbers_keep_valid_check_digits_and_their_grouping():
    # Public sample account numbers.
    for iban in ("DE89370400440532013000", "GB82WEST12345698765432", "FR1420041010050500013M02606"):
        new = replace_entities(f"To {iban}.", b"key")[0][3:-1]
        assert new != iban and new[:2] == iban[:2] and int("".join(str(int(c, 36)) for c in new[4:] + new[:4])) % 97 == 1
        grouped = " ".join(iban[k:k + 4] for k in range(0, len(iban), 4))
        assert replace_entities(f"To {grouped}.", b"key")[0][3:-1].replace(" ", "") == new
    wrong = [f"DE{k:02d}370400440532013000" for k in range(100)]
    assert len({replace_entities(w, b"key")[0] for w in wrong}) == 100


def test_keys_that_cannot_be_used_are_refused(docs):
    for key in ("", "k" * 65):
        with pytest.raises(ValueError):
            replace_pii(docs("text"), key)


def test_stages_leave_columns_of_the_input_alone(spark, docs):
    # An invented address.
    own = ["copies", "n_words", "contaminated", "hit_items", "pii_counts", "n_entities", "n_hit", "hit_spans"]
    table = docs("Write to anna@mail.example.com today", "some other text").selectExpr("*", *[f"'own {c}' {c}" for c in own])
    benchmark = spark.createDataFrame([("i", "some other text")], "item_id string, text string")
    for result, rows in ((mix_sources(table), None), (drop_contaminated(table, benchmark), 1), (replace_pii(table, "key", report=False), 2)):
        got = result.collect()
        assert result.columns[:len(table.columns)] == table.columns and (rows is None or len(got) == rows)
        assert all(r[c] == f"own {c}" for r in got for c in own)


def test_sources_held_back_miss_their_target(spark):
    docs = spark.range(1001).selectExpr("id doc_id", "if(id = 0, 'tiny', repeat('long text ', 50)) text", "if(id = 0, 'small', 'big') source")
    free = {r.source: r for r in repetition_rates(docs).collect()}
    held = {r.source: r for r in repetition_rates(docs, most=4).collect()}
    assert free["small"].rate > 100 and free["small"].meets_target and free["big"].meets_target
    assert held["small"].rate == 4 and not held["small"].meets_target and held["big"].meets_target
