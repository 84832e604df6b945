"""Licence signatures against a plain search for phrases.  All texts here are made up for the tests."""

from __future__ import annotations

import re

from eolake.llm.licence_rules import GATES, PHRASES, SENTENCES, keyword, pieces, rules, runs
from eolake.llm.licences import find_licences

TEXTS = {
    1: "Released under the MIT License.",
    2: "Licensed under the Apache License, Version 2.0 (see http://www.apache.org/licenses/LICENSE-2.0).",
    3: "cc BY cc-by, CC\nBY-NC 4.0 xcc by ccby cc byte",
    4: "This work is licensed under the GNU General\n  Public License, version 3. GNU general public license",
    5: None,
    6: "",
    7: "no licence at all, all rights reserved",
    8: "élan 漢字 SPDX-License-Identifier: BSD-3-Clause",
    9: "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    10: "MIT License " * 5000,
}


def by_hand(text):
    words = re.findall("[^\x00-/:-`{-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    phrases = [(label, phrase.split()) for label, phrase in PHRASES.items()]
    places = [(i, label) for i in range(len(words)) for label, p in phrases if words[i : i + len(p)] == p]
    return len(words), sorted(places)


def labels(row):
    return {d["label"] for d in row["detections"] if d["kept"]}


def test_phrases_and_labels(spark):
    docs = spark.createDataFrame([*TEXTS.items(), (1, TEXTS[1]), (None, TEXTS[1])], "doc_id long, text string")
    rows = find_licences(docs.repartition(3)).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        phrases = sorted((d["start"], d["label"]) for d in row["detections"] if d["kind"] == "phrase")
        assert (row["n_words"], phrases) == by_hand(TEXTS[row["doc_id"] or 1])
    found = {r["doc_id"]: labels(r) for r in rows}
    assert found[1] == found[9] == found[10] == found[None] == {"mit"}
    assert found[2] == {"apache-2.0"}
    assert found[3] == {"cc-by", "cc-by-nc-4.0"}
    # The name without a version stands outside the notice.
    assert found[4] == {"gpl-3.0", "gpl"}
    assert found[5] == found[6] == set()
    assert found[7] == {"all-rights-reserved"}
    assert found[8] == {"bsd-3-clause"}


def test_covered_matches_are_set_aside(spark):
    row = find_licences(spark.createDataFrame([(2, TEXTS[2])], "doc_id long, text string")).first()
    kept = [(d["start"], d["end"], d["kind"]) for d in row["detections"] if d["kept"]]
    assert kept == [(0, 8, "notice"), (9, 17, "link")]
    assert ("name", False) in {(d["kind"], d["kept"]) for d in row["detections"]}


def test_signatures():
    found = rules()
    assert len(found) > 300 and all(re.compile(r.pattern) and len(r.keyword) > 1 for r in found)
    assert all(any(gate in piece for piece in pieces(words) for gate in GATES) for _, words in SENTENCES)
    assert keyword("(?:gnu )?general public licen[sc]e(?: v?3)?") == "general"


def test_only_patterns_whose_plain_stretches_stand_in_a_text_are_tried():
    assert runs("(?:gnu )?general public licen[sc]e (?:v|version )?3(?: 0)?") == ["general public licen", "e ", "3"]
    assert runs("beer ?ware licen[sc]e") == ["ware licen", "beer", "e"]
    assert all(rule.runs for rule in rules())
    text = "released under the mit license see the cc by page 1 0"
    tried = [r for r in rules() if r.keyword in text and all(run in text for run in r.runs)]
    assert {r.label for r in tried} == {"mit", "cc-by", "cc0-1.0"}


def test_empty_table(spark):
    assert find_licences(spark.createDataFrame([], "doc_id long, text string")).count() == 0
