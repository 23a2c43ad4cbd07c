import math
import re
from collections import Counter

import numpy as np

from wicketline.llm import ranked_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def by_hand(documents, items, k=20):
    """Scores every pair one by one."""
    counts = [(doc, Counter(words(text))) for doc, text in documents]
    counts = [(doc, own) for doc, own in counts if own]
    size, total = len(counts), sum(own.total() for _, own in counts)
    found = []
    for item, text in items:
        scores = []
        for doc, own in counts:
            m = 100 - 25 + 25 * own.total() * size // total
            score = 0
            for word in words(text):
                df = sum(word in other for _, other in counts)
                weight = math.floor(1000 * math.log((2 * size + 2) / (2 * df + 1)))
                score += weight * (1_000_000_000 * own[word] // (1000 * own[word] + 12 * m))
            if score:
                scores.append((-score, doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


def test_equals_scores_by_hand(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "ITEM_TILE", 3)
    monkeypatch.setattr(ranked_search, "DOCUMENT_TILE", 7)
    monkeypatch.setattr(ranked_search, "ROW_WORDS", 5)
    monkeypatch.setattr(ranked_search, "PIECE", 16)
    random = np.random.default_rng(1)
    known = ["River", "river", "Étude", "étude", "x1", "42", "naïve", "the", "bank", "你好", "a b", "İ"]
    documents = [(i, random.choice([" ", "-", "_\n", "\x1c"]).join(random.choice(known, random.integers(1, 40)))) for i in range(120)]
    documents += [(i, documents[3][1]) for i in range(200, 230)]
    documents += [(300, None), (301, ""), (302, " .,! "), (303, "river " * 500)]
    items = [(i, " ".join(random.choice(known, random.integers(1, 14)))) for i in range(10)]
    items += [(20, None), (21, "..."), (22, "nowhere"), (23, documents[3][1])]
    docs = spark.createDataFrame([(*row, "x") for row in documents], "doc_id bigint, text string, score string").repartition(5)
    asked = spark.createDataFrame([(*row, 1) for row in items], "item_id bigint, text string, doc_id int")
    expected = by_hand(documents, items)
    assert sorted(map(tuple, ranked_search.search(docs, asked).collect())) == expected
    monkeypatch.setattr(ranked_search, "ITEM_BYTES", 200)
    assert sorted(map(tuple, ranked_search.search(docs, asked).collect())) == expected


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "red fox"), (1, "red fox"), (None, "red fox"), (2, "blue")], "doc_id bigint, text string")
    items = spark.createDataFrame([(7, "fox"), (7, "fox"), (None, "blue")], "item_id bigint, text string")
    rows = [(r.item_id, r["rank"], r.doc_id) for r in ranked_search.search(docs, items).collect()]
    assert sorted(rows, key=str) == sorted([(7, 1, 1), (7, 2, 1)] * 2 + [(None, 1, 2)], key=str)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "fox")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "fox")], "item_id bigint, text string")
    assert ranked_search.search(docs.limit(0), items).collect() == []
    assert ranked_search.search(docs, items.limit(0)).collect() == []


def test_query_over_whole_tables(spark, scratch_dir):
    spark.createDataFrame([(i, f"word{i} common") for i in range(30)], "doc_id bigint, text string").write.parquet(
        f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(5, "common"), (6, "WORD7")], "item_id bigint, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    rows = ranked_search.benchmark_matches(spark, scratch_dir)
    assert rows.dtypes == [("item_id", "bigint"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    found = sorted((r.item_id, r["rank"], r.doc_id) for r in rows.collect())
    assert found == [(5, i + 1, i) for i in range(20)] + [(6, 1, 7)]
