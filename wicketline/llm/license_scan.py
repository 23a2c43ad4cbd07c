"""Licence notices and licence identifiers in texts.

An Aho-Corasick automaton finds all notice phrases and the ``SPDX-License-Identifier`` tag in
one pass over a text's words. The expression after a tag, such as
``(MIT OR Apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0``, is evaluated by a
shunting-yard parser.

The score says how freely the text may be reused: every licence has a grade from 0 (none) to 1
(permissive), ``OR`` takes the better grade, ``AND`` the worse, ``WITH`` an exception moves a
grade half-way to 1, and the strictest notice of a text decides. Without a notice it is 0.
"""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wicketline.functions.shipping import by_value
from wicketline.llm import corpus

by_value(__name__)
by_value(corpus.__name__)

#: Phrases whose places are counted, and their labels.
BASE = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Further phrases that add labels.
NOTICES = {
    "mit license": "mit",
    "apache license": "apache",
    "bsd license": "bsd",
    "mozilla public license": "mpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "creative commons zero": "cc0",
    "public domain": "public-domain",
}
TAG = "spdx license identifier"
#: How freely a text under each licence may be reused; identifiers match by their beginning, the longest wins.
GRADES = {
    "mit": 1.0, "apache": 1.0, "bsd": 1.0, "isc": 1.0, "cc0": 1.0, "public-domain": 1.0, "unlicense": 1.0,
    "cc-by": 0.9, "cc-by-sa": 0.6, "mpl": 0.6, "lgpl": 0.5, "gpl": 0.3, "agpl": 0.2,
    "cc-by-nc": 0.2, "cc-by-nd": 0.2, "reserved": 0.0,
}
UNKNOWN_GRADE = 0.1
RANKS = {"or": 1, "and": 2, "with": 3}
EXPRESSION = re.compile(r"(?i)spdx-license-identifier:[ \t]*([^\r\n]*)")

#: Maps bytes to what words are made of: lower-case letters, digits and everything beyond ASCII.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def grade(license_id: str) -> float:
    fits = [k for k in GRADES if license_id.startswith(k)]
    return GRADES[max(fits, key=len)] if fits else UNKNOWN_GRADE


def evaluate(expression: str) -> tuple[set[str], float] | None:
    """Licences named by an expression and its grade; None when it is not well formed."""
    values: list[tuple[set[str], float]] = []
    operators: list[str] = []

    def apply() -> None:
        operator, (right, b), (left, a) = operators.pop(), values.pop(), values.pop()
        if operator == "with":
            values.append((left, (a + 1) / 2))
        else:
            values.append((left | right, max(a, b) if operator == "or" else min(a, b)))

    wants_value = True
    for token in re.findall(r"[()]|[^\s()]+", expression.lower()):
        if token == "(":
            if not wants_value:
                return None
            operators.append(token)
        elif token in RANKS or token == ")":
            if wants_value:
                return None
            while operators and operators[-1] != "(" and (token == ")" or RANKS[operators[-1]] >= RANKS[token]):
                apply()
            if token != ")":
                operators.append(token)
                wants_value = True
            elif operators:
                operators.pop()
            else:
                return None
        elif not wants_value:
            if token in ("*/", "-->"):  # the end of a comment that holds the tag
                break
            return None
        elif not re.fullmatch(r"[a-z0-9.+-]+", token):
            return None
        else:
            values.append(({token.rstrip("+")}, grade(token)))
            wants_value = False
    if wants_value or "(" in operators:
        return None
    while operators:
        apply()
    return values[0]


def automaton(base: dict[str, str], notices: dict[str, str]) -> ahocorasick.Automaton:
    """Finds each phrase between two spaces, with its length, label and whether its places count."""
    found = ahocorasick.Automaton()
    for phrase, label in {TAG: "", **notices, **base}.items():
        found.add_word(f" {phrase} ", (len(phrase) + 2, label, phrase in base))
    found.make_automaton()
    return found


def scan_text(text: str, phrases: ahocorasick.Automaton) -> tuple:
    """``n_words, n_base, first_word, last_word, base_labels, labels, score`` of one text."""
    words = text.encode("utf-8", "replace").translate(WORD_BYTES).split()
    line = b" %s " % b" ".join(words)
    base, labels, grades, places = set(), set(), [], []
    at = seen = 0
    tagged = False
    for end, (length, label, counts) in phrases.iter(line.decode("latin-1")):
        if not label:
            tagged = True
            continue
        if label not in labels:
            labels.add(label)
            grades.append(grade(label))
        if counts:
            start = end - length + 1
            seen += line.count(b" ", at, start) if start >= at else -line.count(b" ", start, at)
            at = start
            places.append(seen)
            base.add(label)
    for expression in EXPRESSION.findall(text) if tagged else ():
        if value := evaluate(expression):
            labels |= value[0]
            grades.append(value[1])
    return (
        len(words), len(places), min(places, default=None), max(places, default=None),
        ",".join(sorted(base)), ",".join(sorted(labels)), min(grades, default=0.0),
    )


OUTPUT = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")


def scan(docs: DataFrame, base: dict[str, str] = BASE, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Scans every text; phrases are lower-case words with one space between them.

    ``n_base`` counts the places of ``base`` phrases, ``first_word`` and ``last_word`` are the
    positions of the first and last of them. ``labels`` adds what notices and tags name. A null
    text counts as empty and has no words; repeated rows are scanned each for itself.
    """

    def convert(batch: pa.RecordBatch) -> dict[str, list]:
        phrases = automaton(base, notices)
        rows = [scan_text(text, phrases) for text in batch["text"].to_pylist()]
        return {"doc_id": batch["doc_id"], **dict(zip(OUTPUT, map(list, zip(*rows)), strict=True))}

    schema = ("doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
              "base_labels string, labels string, score double")
    return corpus.map_batches(docs.select("doc_id", corpus.text_or_empty().alias("text")), convert, schema)


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices of all documents."""
    return scan(corpus.table(spark, root, "documents"))
