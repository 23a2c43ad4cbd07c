import re
import time

from pyspark.sql import functions as F

from wicketline.llm import private_data

# All personal data here is made up for the test.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(int(c) if i % 2 == 0 else sum(map(int, str(2 * int(c)))) for i, c in enumerate(reversed(digits))) % 10 == 0


def expected(text):
    found = []
    for kind, pattern in PLAIN.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            if not (kind == "ip" and max(map(int, match[0].split("."))) > 255
                    or kind == "card" and not (13 <= len(digits) <= 19 and luhn(digits))
                    or kind == "phone" and not 9 <= len(digits) <= 15):
                found.append((kind, match.start(), match.end()))
    return found


TEXTS = [
    "mail a.b@c.d.example and x_y@e-f.gh_i@j.kl, not @a.b or a@b", "\U0001f600 café 1.2.3.4 1.2.3.4.5.6.7.8 256.1.1.1 010.0.0.1",
    "4111 1111 1111 1111, 4111-1111-1111-1112 4111  1111 11111111", "+1 (458) 555-2333 +12 3 +1 222 333 4444 5555 666",
    "1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6 7 8 9 0", "", None, "7" * 30_000, "a" * 30_000 + "@", "0000000000000", "a@b.c" * 3, "￿4 1￿2",
]


def test_fixed_patterns_equal_a_plain_search(spark):
    docs = spark.createDataFrame([(i % len(TEXTS), t, "x") for i, t in enumerate(TEXTS * 2)], "doc_id bigint, text string, base string")
    rows = private_data.find(docs).collect()
    assert len(rows) == len(docs.collect())
    for row in rows:
        assert [tuple(s) for s in row.base] == expected(TEXTS[row.doc_id] or "")


def test_contexts_of_seeds_reveal_unseen_identifiers(spark):
    texts = [f"please write to user{i}x@mail.example today" for i in range(20)]
    texts += ["please write to agent-7731-x today", "build version 20.04.11-rc of it", "version 10.04.12-rc"]
    rows = private_data.find(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    added = {r.doc_id: [texts[r.doc_id][s.start : s.stop] for s in r.added] for r in rows if r.added}
    assert added == {20: ["agent-7731-x"]}


def test_masked(spark):
    docs = spark.createDataFrame([("é a@b.cd, 1.2.3.4",), ("none",)], "text string")
    spans = private_data.F.concat(*[private_data.base_spans(docs["text"], kind) for kind in private_data.KINDS])
    assert [r[0] for r in docs.select(private_data.masked(docs["text"], spans)).collect()] == ["é <email>, <ip>", "none"]


def test_empty_table(spark):
    assert private_data.find(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def test_one_text_with_very_many_identifiers(spark):
    """Also checks places and masking against a plain loop, in a text of made-up words."""
    words = [f"é{n}x{n * 7919 % 100_003}" if n % 3 else f"u{n}@b{n % 97}.org" for n in range(160_000)]
    docs = spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")
    start = time.monotonic()
    row = docs.select(private_data.base_spans(F.col("text"), "email").alias("spans"), "text").select(
        "spans", private_data.masked(F.col("text"), F.col("spans")).alias("masked"),
        F.size(private_data.matches(F.col("text"), private_data.CANDIDATE)).alias("candidates")).first()
    assert time.monotonic() - start < 60
    places, at = [], 0
    for word in words:
        if "@" in word:
            places.append((at, at + len(word)))
        at += len(word) + 1
    assert [(s["start"], s["stop"]) for s in row["spans"]] == places and row["candidates"] == len(words)
    assert row["masked"] == " ".join("<email>" if "@" in word else word for word in words)
