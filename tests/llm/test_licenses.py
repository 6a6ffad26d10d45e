"""Licence signatures: every text that one matches passes the checks that come before it."""

from __future__ import annotations

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from loanlens.llm import licenses
from loanlens.llm.license_rules import Rule, rules


@pytest.mark.parametrize("label", sorted({r.label for r in rules()}))
def test_matches_hold_keyword_and_trigger(label):
    for rule in rules():
        if rule.label == label:
            pattern = re.sub(r"\.\{\d+,\d+\}", "any words ", rule.pattern).replace(r"\w+", "[a-z]{3}")

            @settings(max_examples=15, suppress_health_check=list(HealthCheck), database=None, deadline=None)
            @given(st.from_regex(re.compile(pattern, re.ASCII), fullmatch=True))
            def holds(text):
                assert rule.keyword in text and re.search(licenses.TRIGGERS, text + " ")

            holds()


def labels(df):
    return {r["doc_id"]: ([(p["first"], p["label"]) for p in r["places"]], [s["label"] for s in r["statements"]]) for r in df.collect()}


def test_names_without_the_word_license(spark):
    texts = ["Shared as Creative Commons Attribution-ShareAlike 4.0", "under the Mulan PSL v2", "the Expat licence", "CC Zero", "a common sentence"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = labels(licenses.license_statements(docs, {}))
    assert {i: s for i, (_, s) in found.items()} == {0: ["cc-by-sa"], 1: ["mulan"], 2: ["mit"], 3: ["cc0"], 4: []}


def test_own_phrases_and_signatures(spark):
    docs = spark.createDataFrame([(0, "Terms: House Rules, house\nrules apply"), (1, "no such thing"), (2, None)], "doc_id bigint, text string")
    found = licenses.license_statements(docs, {"house rules": "house"}, [Rule("in-house", "rules apply", "(?:house )?rules apply", 0.5)])
    assert labels(found) == {0: ([(1, "house"), (3, "house")], ["in-house"]), 1: ([], []), 2: ([], [])}
    assert labels(licenses.license_statements(docs, {}, []))[0] == ([], [])


def test_signatures_with_gaps_late_in_a_document(spark):
    bsd = "Neither the name of the {} nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
    mit = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in"
        " the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell"
        " copies of the Software, and to permit persons to whom the Software is furnished to do so. The Software is provided as is"
    )
    artistic = "The intent of this document is to state the conditions under which a Package may be copied"
    texts = [bsd.format("University of California, Berkeley"), bsd.format("Universität für Künste"), bsd.format("copyright holder"), mit, artistic]
    docs = spark.createDataFrame([(i, "word " * n + text) for n in (0, 100_000) for i, text in enumerate(texts)], "doc_id bigint, text string")
    found = licenses.license_statements(docs, {}).selectExpr("doc_id", "n_words > 99999 AS late", "statements.label AS labels").collect()
    expected = ["bsd-3-clause", "bsd-3-clause", "bsd-3-clause", "mit-0", "artistic"]
    assert len(found) == 10 and all(expected[r["doc_id"]] in r["labels"] for r in found), found


def test_licence_texts_give_no_label_of_another_licence(spark):
    held = "Copyright (c) 1998, 2003 The Example Authors, Inc. All rights reserved.\n\n"
    redistribution = (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
        " 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
        " 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the"
        " documentation and/or other materials provided with the distribution."
    )
    advertising = " 3. All advertising materials mentioning features or use of this software must display the following acknowledgement: This product includes software developed by the Example Authors."
    endorse = " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software"
    isc = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice appear in all copies."
    texts = {
        "bsd-2-clause": redistribution,
        "bsd-3-clause": redistribution + endorse,
        "bsd-4-clause": redistribution + advertising + endorse,
        "mit": mit,
        "isc": isc,
        "apache": "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "proprietary": "Do not copy.",
    }
    # Each text alone, after copyright lines, and late in a document.
    rows = [(label, before + text) for label, text in texts.items() for before in (held, held + "Portions " + held, "word " * 20_000 + held)]
    found = licenses.license_statements(spark.createDataFrame(rows, "doc_id string, text string"), {}).collect()
    labels = {(r["doc_id"], tuple(sorted({s["label"] for s in r["statements"]} - {"apache-2"}))) for r in found}
    assert labels == {(label, (label,)) for label in texts}
    gpl = "If this is what you want to do, use the GNU Lesser General Public License instead of this License."
    affero = (
        "13. Use with the GNU Affero General Public License. Notwithstanding any other provision of this License, you have permission to link or combine any covered"
        " work with a work licensed under version 3 of the GNU Affero General Public License into a single combined work, and to convey the resulting work. The special"
        " requirements of the GNU Affero General Public License, section 13, will apply to the combination as such."
    )
    found = licenses.license_statements(spark.createDataFrame([("gpl", gpl), ("gpl-3", affero)], "doc_id string, text string"), {}).collect()
    assert {(r["doc_id"], *{s["label"] for s in r["statements"]}) for r in found} == {("gpl", "gpl"), ("gpl-3", "gpl-3")}
