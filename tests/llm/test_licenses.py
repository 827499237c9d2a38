"""Licence notices: the right licence for its own notice and for close wordings only."""

import pytest

from estrela.llm import licenses


@pytest.mark.parametrize("name", licenses.TEMPLATES)
def test_every_template_is_itself(name):
    assert licenses.LicenseMatcher().match(licenses.TEMPLATES[name])[0] == name


@pytest.mark.parametrize("text, found", [
    (None, []), ("", []), ("No notice here.", []), ("You need a driving licence to drive.", []),
    ("Text. This document is licensed under the Apache License, Version 2.0. More text.", ["Apache-2.0"]),
    ("Licensed under the Apache License, Version 1.1.", []),
    ("first line\nLicensed under CC BY-NC 4.0.\nReleased under the MIT License.", ["CC-BY-NC-4.0", "MIT"]),
    ("Licensed under CC BY-NC-SA 4.0.", ["CC-BY-NC-SA-4.0"]), ("İ" * 50 + "\nReleased under the MIT License", ["MIT"])])
def test_texts(spark, text, found):
    matcher = licenses.LicenseMatcher()
    matches = [matcher.match(text[a:b]) for a, b in licenses.candidate_blocks(text)]
    assert sorted(m[0] for m in matches if m) == found


@pytest.mark.parametrize("name", licenses.TEXTS)
def test_whole_texts(name):
    text = "Copyright 2020 Somebody\n\n" + licenses.TEXTS[name].replace("\n", "\n# ") + "\n\nOther text."
    assert [notice[2] for notice in licenses.find_notices(text, licenses.LicenseMatcher())] == [name]


@pytest.mark.parametrize("text, found", [
    ("This article is licensed under CC BY 4.0.", ["CC-BY-4.0"]), ("Photo: Somebody, CC BY-SA 3.0", ["CC-BY-SA-3.0"]),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 2.5 Generic License.", ["CC-BY-SA-2.5"]),
    ("// SPDX-License-Identifier: MIT", ["MIT"]),
    ("# SPDX-License-Identifier: (GPL-2.0-or-later WITH Classpath-exception-2.0) OR Apache-2.0", ["Apache-2.0", "GPL-2.0"]),
    ('Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
     "the License.", ["Apache-2.0"]),
    ("# it under the terms of the GNU Lesser General Public License as published by\n# the Free Software Foundation; either\n"
     "# version 2.1 of the License, or (at your option) any later version.", ["LGPL-2.1"]),
    ("Licensed under either the Apache License, Version 2.0 or the MIT license.", ["Apache-2.0", "MIT"]),
    ("This project uses the MIT License.", ["MIT"]), ("Contracts under the MIT License are enforceable.", []),
    ("Released under" + " the well-known and" * 200 + " permissive MIT License.", ["MIT"]),
    ("Mozilla Public License Version 2.0\n==================================\n\n1. Definitions\n--------------", ["MPL-2.0"]),
    ("We compared the GPL 3.0 with the MIT License.", []),
    ("This is not licensed under the MIT License.", []), ("The MIT License is short.", []), ("Apache 2.4 under load", [])])
def test_notices_among_other_words(text, found):
    assert sorted(notice[2] for notice in licenses.find_notices(text, licenses.LicenseMatcher())) == found


def test_the_terms_of_a_licence_name_no_other_one():
    terms = "You may also choose a work licensed under the MIT License.\n\n" * 2000
    text = ("GNU General Public License\nVersion 3, 29 June 2007\n\n" + terms + "END OF TERMS AND CONDITIONS\n\n"
            "The pictures are released under CC BY 4.0.")
    assert [notice[2] for notice in licenses.find_notices(text, licenses.LicenseMatcher())] == ["GPL-3.0", "CC-BY-4.0"]


def test_a_very_long_text_without_sentences():
    text = "word " * 200_000 + "released under the ISC License " + "word " * 200_000
    assert [notice[2] for notice in licenses.find_notices(text, licenses.LicenseMatcher())] == ["ISC"]


def test_the_nearest_text_wins_as_by_brute_force():
    """The winner for a shortened licence text is the one that shares most runs of five words with it."""
    def runs(text):
        words = text.lower().split()
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}

    matcher = licenses.LicenseMatcher()
    for name, text in licenses.TEXTS.items():
        part = " ".join(text.split()[:-15])
        shared = {other: len(runs(part) & runs(known)) / len(runs(known)) for other, known in licenses.TEXTS.items()}
        assert matcher._ranked(part.lower(), matcher._texts)[0][1] == max(shared, key=shared.get) == name


def test_rows(spark):
    rows = [(1, "a b\nReleased under the MIT License.", "x")] * 2 + [(None, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, licenses string")
    got = licenses.scan_licenses(docs).collect()
    assert sorted(r["licenses"] for r in got) == [[], ["MIT"], ["MIT"]]
    notice = next(r["notices"][0] for r in got if r["notices"])
    assert rows[0][1][notice["start"]:notice["end"]] == "Released under the MIT License."
    assert licenses.scan_licenses(docs.limit(0)).count() == 0
