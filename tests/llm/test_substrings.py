from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from wicketline.llm import substrings, suffixes


def expected(texts, length):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(r[i : i + length] for r in raw for i in range(len(r) - length + 1))
    found = []
    for r in raw:
        gone = np.zeros(len(r), bool)
        for i in range(len(r) - length + 1):
            if seen[r[i : i + length]] > 1:
                gone[i : i + length] = True
        runs = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        found.append((len(r), int(gone.sum()), runs, bytes(b for b, g in zip(r, gone, strict=True) if not g)))
    return found


@pytest.mark.parametrize("group", [2_000, 3])
def test_equals_counting_all_windows(spark, monkeypatch, group):
    """With groups of three rows, all hot passages are divided down to whole windows."""
    monkeypatch.setattr(substrings, "GROUP", group)
    random = np.random.default_rng(11)
    draw = lambda n: "".join(random.choice(list("ab én"), n))
    passages = [draw(n) for n in (90, 100, 101, 130, 300, 700)]
    texts = [None, "", "ab" * 400, "x" * 99, "x" * 100, draw(5000)]
    for _ in range(60):
        texts.append("".join(part for _ in range(3) for part in (draw(int(random.integers(0, 60))), passages[random.integers(6)])))
    texts += texts[-2:]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, start int")
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in substrings.remove_repeats(docs, 100).collect()}
    assert found == dict(enumerate(expected(texts, 100)))


def test_empty_table(spark):
    assert substrings.remove_repeats(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.text("ab", max_size=30), st.text("ab", max_size=30)), min_size=2, max_size=12))
def test_matches_reach_as_far_as_any_pair(rows):
    backs, forths = [b.encode() for b, _ in rows], [f.encode() for _, f in rows]
    shared = {i: set() for i in range(len(rows))}
    for x, y, before, after in suffixes.matches(backs, forths):
        assert suffixes.common_prefix(backs[x], backs[y]) == before and suffixes.common_prefix(forths[x], forths[y]) >= after
        shared[x].add((before, after))
        shared[y].add((before, after))
    for x in range(len(rows)):
        for y in range(len(rows)):
            if x != y:
                before, after = suffixes.common_prefix(backs[x], backs[y]), suffixes.common_prefix(forths[x], forths[y])
                assert any(b >= before and a >= after for b, a in shared[x])
