"""Licence notices in made-up texts that the classifier was not trained on."""

from collections import Counter

from spokes.llm.licence_notices import UNKNOWN, find_notices, variants

#: Notices in words the classifier was not trained on, by licence and version.
NEW_NOTICES = {
    "GPL-2.0": ["This module is free and comes under the GNU General Public License version 2.", "You may copy it under the GNU GPL version 2 or later.",
                "SPDX-License-Identifier: GPL-2.0"],
    "GPL-3.0": ["The program is covered by the GNU General Public License version 3.", "We chose the GNU GPL version 3 for this library."],
    "LGPL-2.1": ["This library is covered by the GNU Lesser General Public License version 2.1."],
    "LGPL-3.0": ["The wrapper may be linked under the GNU Lesser General Public License version 3."],
    "Apache-1.1": ["The old parser is still under the Apache Software License, Version 1.1, as before."],
    "Apache-2.0": ["All modules use the Apache License, Version 2.0, since last year.", "SPDX-License-Identifier: Apache-2.0"],
    "CC-BY-4.0": ["You may reuse the maps under CC BY 4.0 if you name us.", "The images have a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["You may reuse the maps under CC BY-SA 4.0 if you name us.", "The images have a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "MIT": ["THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED."],
}


def test_families_and_unknown(spark):
    texts = {
        1: ("A poem.\nThis library is released under the MIT License. Enjoy.", ["MIT"]),
        2: ("x\n\nFiles here are licensed under the Apache License, Version 2.0 (the License).", ["Apache-2.0"]),
        3: ("The text is licensed under the GNU General Public License, version 3.", ["GPL-3.0"]),
        4: ("Photos: licensed under CC BY-NC 4.0.\nALL RIGHTS RESERVED.", ["CC-BY-NC-4.0", "proprietary"]),
        5: ("The city issued a license for the market and the lake.", ["unknown"]),
        6: ("Licensed under the Banana Public Terms of Bob.", ["unknown"]),
        7: ("Nothing of the kind. " * 5000, []),
        8: ("", []),
        9: (None, []),
        10: ("Photo: CC BY 4.0", ["CC-BY-4.0"]),
        11: ("A tool.\nDistributed under the GNU GPL, version 3", ["GPL-3.0"]),
        12: ("SPDX: MPL-2.0", ["unknown"]),
        13: ("A licence by the name of Carrot", ["unknown"]),
    }
    docs = spark.createDataFrame([(i, t, "x") for i, (t, _) in texts.items()], "doc_id long, text string, family string")
    got = {i: [] for i in texts}
    for r in find_notices(docs).orderBy("doc_id", "paragraph").collect():
        got[r.doc_id].append(r.family)
    assert got == {i: want for i, (_, want) in texts.items()}
    assert find_notices(docs.limit(0)).count() == 0


def test_versions_are_told_apart(spark):
    rows = [(i, text, licence) for i, (licence, text) in enumerate((k, t) for k, texts in NEW_NOTICES.items() for t in texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, licence string")
    found = {r.doc_id: r.family for r in find_notices(docs).collect()}
    assert {text: found.get(i) for i, text, _ in rows} == {text: licence for _, text, licence in rows}


def test_recall_on_held_back_sentences(spark):
    """Measures the whole way, so a sentence that the word pattern skips counts as missed."""
    held = [(i, text, licence) for i, (licence, text, back) in enumerate(variants()) if back and licence != UNKNOWN]
    docs = spark.createDataFrame(held, "doc_id long, text string, licence string")
    found = {(r.doc_id, r.family) for r in find_notices(docs).collect()}
    missed = Counter(licence for i, _, licence in held if (i, licence) not in found)
    assert sum(missed.values()) <= 0.05 * len(held), missed
