import re

import pytest

from wicketline.llm import license_scan


def test_places_match_a_search_word_by_word(spark):
    texts = ["CC BY 4.0, cc--by and ccby. All rights reserved.", "cc by cc by", None, "", "GNU General\nPublic  License",
             "all rights reserved " * 300, "caf\u00e9cc by", "Released under the MIT License."]
    rows = license_scan.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    for row in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[row.doc_id] or ""))
        places = [(i, label) for phrase, label in license_scan.BASE.items() for i in range(len(words))
                  if words[i : i + len(phrase.split())] == phrase.split()]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert row.first_word == min((i for i, _ in places), default=None)
        assert row.last_word == max((i for i, _ in places), default=None)
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
    assert {r.doc_id: r.labels for r in rows}[7] == "mit"


@pytest.mark.parametrize(("expression", "names", "grade"), [
    ("MIT", {"mit"}, 1.0),
    ("MIT OR GPL-2.0-only AND MPL-2.0", {"mit", "gpl-2.0-only", "mpl-2.0"}, 1.0),
    ("(MIT OR GPL-2.0+) AND MPL-2.0", {"mit", "gpl-2.0", "mpl-2.0"}, 0.6),
    ("GPL-2.0 WITH Classpath-exception-2.0", {"gpl-2.0"}, 0.65),
    ("Apache-2.0 */", {"apache-2.0"}, 1.0),
])
def test_expressions(expression, names, grade):
    assert license_scan.evaluate(expression) == (names, pytest.approx(grade))


@pytest.mark.parametrize("expression", ["", "MIT OR", "(MIT", "MIT)", "MIT Apache", "OR MIT", "()", "MIT,", "MIT, Apache-2.0"])
def test_malformed_expressions(expression):
    assert license_scan.evaluate(expression) is None


def test_tag_adds_its_licences(spark):
    text = "// SPDX-License-Identifier: MIT OR Apache-2.0\ncode"
    row = license_scan.scan(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).first()
    assert (row.labels, row.base_labels, row.score) == ("apache-2.0,mit", "", 1.0)
